"""Streams equal the batch jobs and a restart from the checkpoint repeats nothing."""

import pytest

from conftest import assert_same_rows, sf_dir
from headway.operators.history import latest_prediction_per_visit
from headway.plans import latest, runs
from headway.sources.tables import read_current
from headway.schemas import HISTORY_COLUMNS
from test_feed import encode


def write_pb(folder, name, data):
    with open(f"{folder}/{name}", "wb") as fh:
        fh.write(data)


def test_latest_merge_is_idempotent(spark, scratch_dir):
    d = sf_dir("sf0.001")
    history = spark.read.parquet(f"{d}/trip_updates.parquet")
    root = f"{scratch_dir}/latest"
    batches = latest.load_batches(history, 3)
    assert sum(b.count() for b in batches) == history.count()
    for b in batches:
        latest.merge_latest_batch(spark, b, root)
    once = latest.read_latest(spark, root)
    latest.merge_latest_batch(spark, batches[1], root)
    twice = latest.read_latest(spark, root)
    expected = latest_prediction_per_visit(history)
    for df in (once, twice):
        assert df.count() == expected.count()
        assert df.select(*HISTORY_COLUMNS).exceptAll(expected).count() == 0


def test_latest_merge_rewrites_only_touched_buckets(spark, scratch_dir):
    from pyspark.sql import functions as F

    d = sf_dir("sf0.001")
    history = spark.read.parquet(f"{d}/trip_updates.parquet")
    root = f"{scratch_dir}/latest"
    first = latest.merge_latest_batch(spark, history, root)
    one_day = history.where(F.col("start_date") == history.first().start_date)
    second = latest.merge_latest_batch(spark, one_day, root)
    paths = [r.path for r in spark.read.parquet(f"{second}/manifest").collect()]
    assert sum(p.startswith(second) for p in paths) == 1
    assert sum(p.startswith(first) for p in paths) == len(paths) - 1
    expected = latest_prediction_per_visit(history)
    assert latest.read_latest(spark, root).exceptAll(expected).count() == 0
    assert latest.read_latest(spark, root).count() == expected.count()


@pytest.mark.parametrize("run", [
    runs.run_stream_feed_snapshots,
    runs.run_silent_vehicle_alerts,
    runs.run_stream_int_trip_performance,
    runs.run_stream_on_time_by_hour,
    runs.run_stream_on_time_by_route,
    runs.run_vehicle_reporting_spells,
])
def test_streams_follow_tables_stored_as_folders(spark, scratch_dir, run):
    d = sf_dir("sf0.001")
    for name in ("trip_updates", "stop_times", "feed_files"):
        spark.read.parquet(f"{d}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    whole, parts = [run(spark, tables).drop("ingested_at") for tables in (d, scratch_dir)]
    assert_same_rows(parts, (whole.columns, whole.collect()))
