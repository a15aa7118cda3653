"""The command-line runner."""

import pytest
from pyspark.sql import functions as F

from scorewell.cli import available_jobs, main
from scorewell.plans.market import IncrementalMarketTable, market_bars
from scorewell.sources.catalog import TableStore


def test_every_job_is_listed():
    names = available_jobs()
    assert {"regional_report", "market_refresh", "streaming_feed_upsert"} <= set(names)


def test_state_folder_continues_where_the_last_run_stopped(spark, sf001, scratch_dir):
    feed = spark.read.parquet(f"{sf001}/quote_feed.parquet")
    tables, state = f"{scratch_dir}/tables", f"{scratch_dir}/state"
    landed = f"{tables}/quote_feed.parquet"
    older = F.col("fetched_at") < F.lit("2024-10-01").cast("timestamp")
    feed.where(older).write.parquet(landed)
    main(["market_incremental_refresh", tables, "--state", state, "--output", f"{scratch_dir}/first"])
    first = IncrementalMarketTable(TableStore(spark, root=state)).applied_through()
    # Only newer fetches are left to read, so older bars can only come from the kept table.
    later = f"{scratch_dir}/later"
    feed.where(~older).write.parquet(f"{later}/quote_feed.parquet")
    main(["market_incremental_refresh", later, "--state", state, "--output", f"{scratch_dir}/second"])
    assert IncrementalMarketTable(TableStore(spark, root=state)).applied_through() > first
    found = spark.read.parquet(f"{scratch_dir}/second")
    expected = market_bars(feed)
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


def test_a_job_without_state_refuses_a_state_folder(sf001, scratch_dir):
    with pytest.raises(SystemExit):
        main(["category_counts", sf001, "--state", scratch_dir])


def test_runs_a_job_and_refuses_to_overwrite(spark, sf001, scratch_dir):
    out = f"{scratch_dir}/out"
    main(["category_counts", sf001, "--output", out])
    assert spark.read.parquet(out).count() > 0
    with pytest.raises(Exception):
        main(["category_counts", sf001, "--output", out])
