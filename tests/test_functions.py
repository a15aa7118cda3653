"""Shared column expressions."""

import datetime as _dt
import math

from scorewell.functions import all_missing, iso_date_text, nan_to_null, utc_date, year_start
from scorewell.sources.catalog import TableStore, list_tables


def test_utc_date_ignores_the_session_time_zone(spark):
    instant = _dt.datetime(2025, 3, 1, 23, 30, tzinfo=_dt.timezone.utc)
    df = spark.createDataFrame([(instant,)], "ts timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert df.select(utc_date("ts")).first()[0] == _dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_year_start_and_iso_text(spark):
    assert year_start(_dt.date(2025, 6, 1)) == _dt.date(2025, 1, 1)
    df = spark.createDataFrame([(_dt.date(2025, 2, 3),)], "d date")
    assert df.select(iso_date_text("d")).first()[0] == "2025-02-03"


def test_nan_and_missing(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.5, None), (None, 2)], "a double, b long")
    rows = df.select(nan_to_null("a").alias("a"), all_missing(["a", "b"]).alias("m")).collect()
    assert rows[0].a is None and rows[0].m is True
    assert math.isclose(rows[1].a, 1.5) and rows[1].m is False
    assert rows[2].m is False


def test_list_tables_leaves_out_temporary_views(spark, scratch_dir):
    store = TableStore(spark, root=scratch_dir, database="fn_list")
    store.replace("kept", spark.range(1))
    spark.range(1).createOrReplaceTempView("just_a_view")
    assert [r.tableName for r in list_tables(spark, "fn_list").collect()] == ["kept"]


def test_unsuitable_settings_are_reported(spark):
    from scorewell.storage import unsuitable_settings

    assert unsuitable_settings(spark) == {}
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    try:
        assert unsuitable_settings(spark) == {"spark.sql.adaptive.skewJoin.enabled": "false"}
    finally:
        spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
