"""Quality rules and classifier: measures by brute force, verdicts on labelled texts."""

import random
import zlib
from collections import Counter

import pytest

from pyspark.sql import functions as F

from scorewell.llm import jobs, quality_rules
from scorewell.llm.quality_classifier import score_quality
from scorewell.llm.quality_rules import judge_quality


def brute_force_measures(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines, duplicates = set(), 0
    for line in text.split("\n"):
        if line.encode().split():
            duplicates += line in lines
            lines.add(line)
    letters = sum(len(w.decode()) for w in words)
    return len(words), letters, sum(text.count(c) for c in "#*$%&|<>"), duplicates, len(repeated)


def test_measures(spark, documents, odd_texts):
    chance = random.Random(7)
    texts = [*odd_texts, "a|b # <é>\n\na|b # <é>\r\n x\n x"]
    texts += [" ".join(chance.choices(["a", "b", "c\n", "d\x0b"], k=60)) for _ in range(40)]
    df = documents(texts)
    rows = judge_quality(df, df.select("doc_id").limit(0)).collect()
    for row in rows:
        got = (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words)
        assert got == brute_force_measures(texts[row.doc_id]), texts[row.doc_id][:80]
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert row.kept == (not row.base_failed)  # nothing is trusted, so only the plain rules decide
    assert judge_quality(documents([]), df.select("doc_id")).count() == 0


def test_rules_keep_texts_like_the_trusted_ones(spark, data_root):
    tables = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    trusted = labels.where("quality = 1 and doc_id % 4 <> 0").select("doc_id")
    judged = judge_quality(docs, trusted).join(labels.where("doc_id % 4 = 0"), "doc_id").where("not base_failed")
    rows = judged.select("quality", "kept").collect()
    assert len(rows) > 50
    assert sum(r.kept == bool(r.quality) for r in rows) >= 0.98 * len(rows)


def test_every_trusted_text_counts(spark):
    """With all texts trusted, no n-gram is likelier in trusted texts than in the corpus."""
    words = F.concat_ws(" ", F.lit("w"), F.col("id") % 1000, F.col("id") % 7)
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), words.alias("text"))
    judged = judge_quality(docs, docs.select("doc_id"))
    assert judged.where("likelihood_ratio <> 0").count() == 0


def test_ratios_do_not_depend_on_the_lookup_of_trusted_texts(corpus, monkeypatch):
    trusted = corpus.where("doc_id % 3 = 0").select("doc_id")
    ratios = judge_quality(corpus, trusted).select("doc_id", "likelihood_ratio").collect()
    assert any(ratio for _, ratio in ratios)
    known = (F.col("_id") % 3 == 0).cast("int").alias("in_trusted")
    once = F.lit(1).alias("in_corpus")
    monkeypatch.setattr(quality_rules, "_with_trust", lambda texts, ids: texts.select("text", once, known))
    assert sorted(judge_quality(corpus, trusted).select("doc_id", "likelihood_ratio").collect()) == sorted(ratios)


def test_classifier_on_held_out_labels(spark, data_root):
    tables = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = jobs.quality_scores(spark, tables)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored.collect())
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_scores_without_labels_or_texts(spark, documents, odd_texts):
    none = spark.createDataFrame([(1, None)], "doc_id long, label int")
    rows = score_quality(documents(odd_texts), none).collect()
    assert len(rows) == len(odd_texts) and all(r.score == pytest.approx(0.5) and r.predicted == 0 for r in rows)
    assert score_quality(documents([]), none).count() == 0


def test_ids_that_share_a_mark_do_not_change_the_ratios(spark, monkeypatch):
    words = F.concat_ws(" ", F.lit("w"), F.col("id") % 10, F.when(F.col("id") % 3 == 0, "good").otherwise("bad"))
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), words.alias("text"))
    trusted = docs.where("doc_id % 3 = 0")
    ratios = []
    for bits in (1 << 15, 1 << 26):
        monkeypatch.setattr(quality_rules, "MARK_BITS", bits)
        judged = judge_quality(docs, trusted).select("text", "likelihood_ratio").distinct()
        ratios.append({row.text: row.likelihood_ratio for row in judged.collect()})
    assert ratios[0] == ratios[1] and ratios[0]["w 0 good"] > 0 > ratios[0]["w 0 bad"]
