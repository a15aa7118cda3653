"""Documents followed through all stages of the pipeline."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline


@pytest.fixture(scope="module")
def stages(spark, data_root, tmp_path_factory):
    """The tables after each stage. Made up for the test: a copy, a note with an address, and a text without words."""
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/labels.parquet").write.parquet(f"{folder}/labels.parquet")
    good = corpus_pipeline.keep_good_texts(spark, docs, f"{data_root}/sf0.001")
    first = corpus_pipeline.keep_one_of_near_duplicates(spark, good, folder).where("n_chars > 1500").orderBy("doc_id").first()
    rows = [(10**7, first.text), (10**7 + 1, first.text[::-1] + " mail ann.lee@example.org "), (10**7 + 2, "- " * 9)]
    made_up = spark.createDataFrame(rows, "doc_id long, text string").withColumns(
        {"lang": F.lit("en"), "source": F.lit("new"), "n_chars": F.length("text").cast("long")}
    )
    docs.unionByName(made_up).write.parquet(f"{folder}/documents.parquet")
    tables = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        tables.append(corpus_pipeline.written(stage(spark, tables[-1], folder), name))
    return folder, first.doc_id, tables


def ids(table):
    return sorted(row.doc_id for row in table.select("doc_id").collect())


def test_every_stage_hands_on_what_it_keeps(stages):
    _, original, (docs, good, single, masked, mixed, packed) = stages
    assert all(table.columns == docs.columns for table in (good, single, masked, mixed))
    assert {original, 10**7} <= set(ids(good)) < set(ids(docs)) and 10**7 + 2 not in ids(good)
    assert set(ids(single)) < set(ids(good)) and original in ids(single) and 10**7 not in ids(single)
    assert ids(single) == ids(masked) == ids(mixed) == ids(packed.where("piece = 0"))
    assert masked.where("text like '%@example.org%' or n_chars <> length(text)").count() == 0


def test_sequences_hold_the_masked_texts(spark, stages):
    folder, _, (*_, mixed, _) = stages
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    wanted = {}
    for row in mixed.collect():
        tokens = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0]
        wanted[row.doc_id] = (len(tokens), zlib.crc32(np.array(tokens, "<u4").tobytes()))
    pieces = corpus_pipeline.run(spark, folder).collect()
    lengths = dict.fromkeys(wanted, 0)
    for piece in pieces:
        lengths[piece.doc_id] += piece.length
        if piece.length == wanted[piece.doc_id][0]:
            assert piece.ids_crc32 == wanted[piece.doc_id][1]
    assert lengths == {name: length for name, (length, _) in wanted.items()}
