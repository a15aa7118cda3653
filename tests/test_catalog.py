"""Refreshing stored tables: re-runs, new sessions, failed writes and schema changes."""

import pytest
from pyspark.sql import functions as F

from scorewell.sources.catalog import (
    EmptyRefreshError,
    SchemaChangeError,
    TableStore,
    list_tables,
)


def _rows(spark, n):
    return spark.range(n).select(F.col("id"), (F.col("id") * 2).alias("twice"))


def test_replace_twice_in_one_session(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_a")
    assert store.replace("t", _rows(spark, 3)) == 3
    assert store.replace("t", _rows(spark, 5)) == 5
    assert spark.table(store.qualified("t")).count() == 5
    assert [r.tableName for r in list_tables(spark, "cat_a").collect()] == ["t"]


def test_a_new_session_finds_the_latest_version(spark, scratch_dir):
    TableStore(spark, root=scratch_dir, database="cat_b").replace("t", _rows(spark, 4))
    spark.sql("DROP TABLE cat_b.t")  # what a new session's empty catalog looks like
    later = TableStore(spark, root=scratch_dir, database="cat_b")
    assert later.read("t").count() == 4
    assert later.replace("t", _rows(spark, 6)) == 6


def test_a_table_can_be_refreshed_from_itself(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_c")
    store.replace("t", _rows(spark, 3))
    current = store.read("t")
    assert store.replace("t", current.unionByName(current)) == 6


def test_a_failed_write_keeps_the_previous_table(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_d")
    store.replace("t", _rows(spark, 3))
    failing = _rows(spark, 3).withColumn(
        "twice", F.when(F.col("id") == 2, F.raise_error(F.lit("boom"))).otherwise(F.col("twice"))
    )
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert store.read("t").count() == 3
    assert spark.table(store.qualified("t")).count() == 3


def test_a_changed_schema_is_refused_unless_allowed(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_e")
    store.replace("t", _rows(spark, 2))
    with pytest.raises(SchemaChangeError):
        store.replace("t", spark.range(2))
    assert store.replace("t", spark.range(2), allow_schema_change=True) == 2


def test_an_empty_refresh_can_be_refused(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_f")
    store.replace("t", _rows(spark, 2))
    with pytest.raises(EmptyRefreshError):
        store.replace("t", _rows(spark, 0), require_rows=True)
    assert store.read("t").count() == 2


def _monthly(spark, rows):
    return spark.createDataFrame(rows, "id long, v string, month string")


def test_partitioned_refresh_rewrites_only_its_partitions(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_p")
    store.replace_partitions("t", _monthly(spark, [(1, "a", "2025-01"), (2, "b", "2025-02")]), "month")
    untouched = store.read("t").where("month = '2025-01'").inputFiles()
    store.replace_partitions("t", _monthly(spark, [(3, "c", "2025-02"), (4, "d", "2025-03")]), "month")
    rows = sorted(tuple(r) for r in store.read("t").collect())
    assert rows == [(1, "a", "2025-01"), (3, "c", "2025-02"), (4, "d", "2025-03")]
    assert store.read("t").where("month = '2025-01'").inputFiles() == untouched
    assert store.replace_partitions("t", _monthly(spark, []), "month") == 0
    assert store.read("t").count() == 3


def test_partitions_can_be_refreshed_from_the_table_itself(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_s")
    store.replace_partitions("t", _monthly(spark, [(1, "a", "2025-01"), (2, "b", "2025-02")]), "month")
    store.replace_partitions("t", store.read("t").where("month = '2025-01'").withColumn("v", F.lit("z")), "month")
    assert sorted(tuple(r) for r in store.read("t").collect()) == [(1, "z", "2025-01"), (2, "b", "2025-02")]


def test_files_replaced_under_a_registered_table_are_read_anew(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_x")
    landed = f"{scratch_dir}/landed"
    for n in (3, 5):
        _rows(spark, n).write.mode("overwrite").parquet(landed)
        assert store.register_external("t", landed).count() == n


def test_partitioned_table_is_rebuilt_in_a_new_session(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_q")
    store.replace_partitions("t", _monthly(spark, [(1, "a", "2025-01")]), "month")
    store.replace_partitions("t", _monthly(spark, [(2, "b", "2025-02")]), "month")
    store.replace_partitions("t", _monthly(spark, [(3, "c", "2025-01")]), "month")
    spark.sql("DROP TABLE cat_q.t")  # what a new session's empty catalog looks like
    later = TableStore(spark, root=scratch_dir, database="cat_q")
    assert sorted(tuple(r) for r in later.read("t").collect()) == [(2, "b", "2025-02"), (3, "c", "2025-01")]
    later.replace_partitions("t", _monthly(spark, [(4, "d", "2025-03")]), "month")
    assert later.read("t").count() == 3


def test_a_catalog_entry_with_other_columns_is_replaced(spark, scratch_dir):
    first = TableStore(spark, root=f"{scratch_dir}/a", database="cat_r")
    first.replace("t", spark.createDataFrame([("x",)], "v string"))
    second = TableStore(spark, root=f"{scratch_dir}/b", database="cat_r")
    second.replace("t", spark.range(3))
    assert second.read("t").dtypes == [("id", "bigint")] and second.read("t").count() == 3
    third = TableStore(spark, root=f"{scratch_dir}/c", database="cat_r")
    third.replace_partitions("t", _monthly(spark, [(1, "a", "2025-01")]), "month")
    assert third.read("t").count() == 1


def test_partition_values_with_special_characters(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_u")
    values = ["a/b", "c=d", "e'f", "g h"]
    rows = [(i, "x", v) for i, v in enumerate(values)]
    store.replace_partitions("t", _monthly(spark, rows), "month")
    got = sorted(r.month for r in store.read("t").collect())
    assert got == sorted(values)
    store.replace_partitions("t", _monthly(spark, [(9, "y", "a/b")]), "month")
    got = sorted((r.month, r.id) for r in store.read("t").collect())
    assert got == [("a/b", 9), ("c=d", 1), ("e'f", 2), ("g h", 3)]


def test_a_new_store_does_not_show_partitions_of_another(spark, scratch_dir):
    first = TableStore(spark, root=f"{scratch_dir}/a", database="cat_v")
    months = ["2025-01", "2025-02"]
    first.replace_partitions("t", _monthly(spark, [(1, "a", months[0]), (2, "b", months[1])]), "month")
    second = TableStore(spark, root=f"{scratch_dir}/b", database="cat_v")
    second.replace_partitions("t", _monthly(spark, [(3, "c", months[1])]), "month")
    assert [r.id for r in second.read("t").collect()] == [3]
    assert sorted(r.id for r in first.read("t").collect()) == [1, 2]


def test_stores_with_other_roots_read_their_own_tables(spark, scratch_dir):
    first = TableStore(spark, root=f"{scratch_dir}/a", database="cat_w")
    second = TableStore(spark, root=f"{scratch_dir}/b", database="cat_w")
    first.replace("t", _rows(spark, 3))
    second.replace("t", _rows(spark, 9))
    assert first.read("t").count() == 3 and second.read("t").count() == 9


def test_partitions_of_delta_tables_are_refused(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="cat_y", fmt="delta")
    with pytest.raises(ValueError, match="Parquet"):
        store.replace_partitions("t", _monthly(spark, []), "month")
