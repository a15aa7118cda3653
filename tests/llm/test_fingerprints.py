"""Fingerprints against the shingles of the texts themselves."""

import random

from pyspark.sql import functions as F

from scorewell.llm.fingerprints import as_text, containment, fingerprint, likeness, merged


def shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def invented(chance, n):
    return " ".join(f"w{chance.randrange(10**6)}" for _ in range(n))


def compared(spark, pairs):
    prints = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", fingerprint("a").alias("fa"), fingerprint("b").alias("fb")
    )
    return prints.select("*", containment("fa", "fb").alias("held"), likeness("fa", "fb").alias("like")).collect()


def test_containment_of_very_unequal_texts(spark):
    chance = random.Random(2)
    pairs = []
    for share in (0.0, 0.25, 0.5, 1.0):
        part = invented(chance, 3000).split()
        kept = " ".join(part[: int(share * len(part))])
        pairs.append((" ".join(part), f"{invented(chance, 30_000)} {kept} {invented(chance, 30_000)}"))
    for row in compared(spark, pairs):
        exact = len(shingles(row.a) & shingles(row.b)) / len(shingles(row.a))
        assert abs(row.held - exact) < 0.06 and row.like == row.held
        assert abs(len(row.fa) - len(shingles(row.a)) / 4) < 0.15 * len(shingles(row.a)) / 4


def test_equal_short_and_missing_texts(spark, odd_texts):
    for row in compared(spark, [(text, text) for text in odd_texts]):
        assert row.fa == row.fb == sorted(set(row.fa)) and row.like == row.held == 1
        assert bool(row.fa) == bool((row.a or "").split())
    different = compared(spark, [("one", "two"), ("one", ""), (None, "one two three four five six")])
    assert [row.like for row in different] == [0, 0, 0]


def test_fingerprints_of_parts_merge_into_that_of_the_whole(spark):
    chance = random.Random(3)
    pairs = [(invented(chance, n), invented(chance, m)) for n in (0, 1, 4, 6, 9, 300) for m in (0, 1, 7, 200)]
    texts = spark.createDataFrame(pairs, "a string, b string")
    prints = texts.select(fingerprint("a").alias("a"), fingerprint("b").alias("b"))
    for row in prints.select("a", "b", merged("a", "b").alias("both")).collect():
        together = sorted({*row.a, *row.b})
        assert row.both == ([n for n in together if n < 2**31 // 4] or together[:1])


def test_text_form_and_empty_table(spark):
    texts = spark.createDataFrame([("a b c d e f",), ("",)], "text string")
    prints = texts.select(fingerprint("text").alias("f")).select("f", as_text("f").alias("t")).collect()
    assert [row.t for row in prints] == ["".join(f"{n:08x}" for n in row.f) for row in prints]
    assert texts.where("false").select(fingerprint(F.col("text"))).collect() == []
