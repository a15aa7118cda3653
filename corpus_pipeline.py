"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir), works on all that the stage before it kept, and is written
as Parquet before the next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewell.llm.jobs import trusted_documents
from scorewell.llm.mixing import in_mixed_order
from scorewell.llm.packing import pack_sequences
from scorewell.llm.personal_data import mask_personal_data
from scorewell.llm.quality_rules import judge_quality
from scorewell.llm.simhash import keep_first_of_groups
from scorewell.llm.tables import read_documents, with_places, written


#: Rows that Spark hands to Python at a time. Texts are long, and every worker holds a batch several times over.
BATCH_ROWS = 1000

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return stage(spark, docs, tables_dir)

    return run_stage


@in_small_batches
def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs, trusted_documents(spark, tables_dir)).where("kept").select(docs.columns)


@in_small_batches
def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_first_of_groups(docs)


@in_small_batches
def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, their personal data masked and their lengths brought up to date."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


@in_small_batches
def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in the order of the target mix."""
    return in_mixed_order(docs)


@in_small_batches
def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every piece of a document in the training sequences, which follow the order of the mix."""
    return pack_sequences(with_places(docs), place_col="place")


STAGES = [
    ("quality_rules", keep_good_texts),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("personal_data", mask_private_data),
    ("mix_sources", mix),
    ("pack_sequences", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table in ``tables_dir``."""
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, tables_dir), name)
    return STAGES[-1][1](spark, docs, tables_dir)
