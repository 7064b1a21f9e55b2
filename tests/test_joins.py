"""The schedule side is broadcast only under its measured size limit."""

from headway.operators.joins import measured_size, parse_bytes
from headway.operators.performance import score_predictions
from test_golden import golden_tables


def test_parse_bytes():
    assert parse_bytes("10485760b") == 10485760
    assert parse_bytes("10MB") == 10 << 20
    assert parse_bytes("-1") == -1


def test_measured_size_counts_text(spark):
    df = spark.createDataFrame([("abc", 1), ("", 2), (None, 3)], "s string, n long")
    assert measured_size(df) == 3 * (24 + 16) + 3


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_strategy_follows_the_limit(spark):
    updates, stop_times = golden_tables(spark)
    small = score_predictions(updates, stop_times)
    assert "BroadcastHashJoin" in plan(small)
    big = score_predictions(updates, stop_times, broadcast_bytes=10)
    assert "SortMergeJoin" in plan(big) and "BroadcastHashJoin" not in plan(big)
    assert sorted(map(tuple, small.collect()), key=str) == sorted(map(tuple, big.collect()), key=str)


def test_bucketed_tables_join_without_shuffle(spark):
    from conftest import sf_dir
    from headway.sources.tables import save_bucketed

    d = sf_dir("sf0.001")
    save_bucketed(spark.read.parquet(f"{d}/trip_updates.parquet"), "bucketed_trip_updates", 8)
    save_bucketed(spark.read.parquet(f"{d}/stop_times.parquet"), "bucketed_stop_times", 8)
    updates, calls = spark.table("bucketed_trip_updates"), spark.table("bucketed_stop_times")
    scored = score_predictions(updates, calls, broadcast_bytes=-1)
    text = plan(scored)
    assert "SortMergeJoin" in text
    assert "Exchange hashpartitioning(trip_id" not in text
    expected = score_predictions(spark.read.parquet(f"{d}/trip_updates.parquet"),
                                 spark.read.parquet(f"{d}/stop_times.parquet"))
    assert scored.count() == expected.count()
    assert scored.exceptAll(expected).count() == 0
