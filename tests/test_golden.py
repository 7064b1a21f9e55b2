"""A hand-worked case covering thresholds, re-predictions, loops, rollover and daylight saving."""

import pytest
from pyspark.sql import functions as F

from headway.operators import marts
from headway.operators.performance import int_trip_performance
from headway.schemas import TRIP_UPDATES, STOP_TIMES_COLUMNS

# The schedule and predictions below are made up for the test.
SCHEDULE = [
    ("T1", "S1", "1", "08:00:00", "08:00:30"),
    ("T1", "S2", "2", "8:10:00", "8:10:30"),
    ("T1", "S3", "3", "08:20:00", "08:20:00"),
    ("T1", "007", "4", None, None),
    ("T2", "S1", "1", "18:00:00", "18:00:00"),
    ("T2", "S2", "2", "18:15:00", "18:15:00"),
    ("T2", "S1", "3", "18:30:00", "18:30:00"),
    ("T3", "S1", "1", "23:55:00", "23:55:00"),
    ("T3", "S2", "2", "25:30:00", "25:30:00"),
    ("T4", "S1", "1", "25:59:00", "25:59:00"),
    ("T5", "S1", "1", "12:00:00", "12:00:00"),
]

# (trip, route, start_date, stop, sequence, arrival, departure)
PREDICTIONS = [
    ("T1", "Red", "20240701", "S1", 1, None, 1719835240),
    ("T1", "Red", "20240701", "S2", 2, 1719835679, 1719835830),
    ("T1", "Red", "20240701", "S2", 2, 1719835680, 1719835830),
    ("T1", "Red", "20240701", "S3", 3, 1719836700, None),
    ("T1", "Red", "20240701", "S3", 3, 1719836701, None),
    ("T1", "Red", "20240701", "007", 4, 1719837000, None),
    ("T2", "1", "20240701", "S1", 1, 1719871260, None),
    ("T2", "1", "20240701", "S2", 2, None, None),
    ("T3", "Owl", "20240115", "S1", 1, 1705380900, None),
    ("T3", "Owl", "20240115", "S2", 2, 1705386645, None),
    ("T4", "Owl", "20240309", "S1", 1, 1710054060, None),
    ("ADDED-1", "Red", "", "S1", 0, 1719838800, None),
]

BY_ROUTE = [
    ("1", 2, -840.0, -840.0, 1, 50.0),
    ("Red", 4, 90.0, 90.0, 2, 50.0),
    ("Owl", 3, 1255.0, 45.0, 2, 66.7),
]

BY_HOUR = [
    (1, 2, 1882.5, 1882.5, 1, 50.0),
    (8, 4, 90.0, 90.0, 2, 50.0),
    (18, 2, -840.0, -840.0, 1, 50.0),
    (23, 1, 0.0, 0.0, 1, 100.0),
]


def golden_tables(spark):
    from datetime import datetime
    at = datetime(2024, 8, 1)
    rows = [(t, r, 0, d, "", None, s, q, a, dep, "SCHEDULED", 0, at)
            for t, r, d, s, q, a, dep in PREDICTIONS]
    updates = spark.createDataFrame(rows, TRIP_UPDATES)
    sched = [(t, a, dp, s, q) + (None,) * 7 for t, s, q, a, dp in SCHEDULE]
    cols = ["trip_id", "arrival_time", "departure_time", "stop_id", "stop_sequence"] + \
        STOP_TIMES_COLUMNS[5:]
    stop_times = spark.createDataFrame(sched, ", ".join(f"{c} string" for c in cols)) \
        .select(*STOP_TIMES_COLUMNS)
    return updates, stop_times


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_golden_marts(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        updates, stop_times = golden_tables(spark)
        by_route = [tuple(r) for r in marts.on_time_performance_by_route(updates, stop_times).collect()]
        assert by_route == BY_ROUTE
        by_hour = [tuple(r) for r in marts.on_time_performance_by_hour(updates, stop_times).collect()]
        assert by_hour == BY_HOUR
        perf = int_trip_performance(updates, stop_times)
        assert perf.count() == 12
        delays = perf.where("arrival_delay_seconds is not null")
        assert delays.count() == 9
        median = marts.overall_median_delay(updates, stop_times).first()
        assert (median.measured_events, median.median_delay_seconds) == (9, 45.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_golden_row_values(spark):
    updates, stop_times = golden_tables(spark)
    perf = int_trip_performance(updates, stop_times)
    got = sorted((r.trip_id, r.stop_id, r.arrival_delay_seconds, r.departure_delay_seconds)
                 for r in perf.collect())
    assert ("T1", "S1", None, 10) in got
    assert ("T1", "S2", -121, 0) in got and ("T1", "S2", -120, 0) in got
    assert ("T2", "S1", 60, None) in got and ("T2", "S1", -1740, None) in got
    assert ("T3", "S2", 45, None) in got
    assert ("T4", "S1", 3720, None) in got
    assert not any(t == "ADDED-1" for t, *_ in got)
    sched = perf.where("trip_id = 'T3' and stop_id = 'S2'").first().scheduled_arrival_timestamp
    assert str(sched) == "2024-01-16 01:30:00"


def test_elapsed_delay_removes_clock_change(spark):
    updates, stop_times = golden_tables(spark)
    owl = [r for r in marts.elapsed_delay_by_route(updates, stop_times).collect()
           if r.route_id == "Owl"][0]
    # The T4 prediction really arrived 120 s late: (0 + 45 + 120) / 3.
    assert owl.avg_delay_seconds == 55.0


def test_empty_input_gives_empty_marts_and_one_summary_row(spark):
    updates, stop_times = golden_tables(spark)
    none = updates.where(F.lit(False))
    route = marts.on_time_performance_by_route(none, stop_times)
    assert route.count() == 0
    assert route.columns == ["route_id", "total_stop_events", "avg_delay_seconds",
                             "median_delay_seconds", "on_time_count", "pct_on_time"]
    assert marts.on_time_performance_by_hour(none, stop_times).count() == 0
    summary = marts.network_on_time_summary(none, stop_times).collect()
    assert [tuple(r) for r in summary] == [(0, None, None, 0, None)]


def test_malformed_clock_fails(spark):
    updates, stop_times = golden_tables(spark)
    bad = stop_times.withColumn("arrival_time", F.lit("25:30"))
    with pytest.raises(Exception):
        marts.on_time_performance_by_route(updates, bad).collect()


def test_plan_has_no_python_and_no_nested_loop(spark):
    updates, stop_times = golden_tables(spark)
    for df in [int_trip_performance(updates, stop_times),
               marts.on_time_performance_by_route(updates, stop_times),
               marts.on_time_performance_by_hour(updates, stop_times)]:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "NestedLoop" not in plan and "CartesianProduct" not in plan


@pytest.mark.parametrize("bad", ["", "2026031", "2026-3-1", "20261301", "20260230", "2026030a"])
def test_malformed_service_date_fails_only_when_matched(spark, bad):
    updates, stop_times = golden_tables(spark)
    broken = updates.withColumn("start_date", F.when(F.col("trip_id") == "T1", F.lit(bad))
                                .otherwise(F.col("start_date")))
    with pytest.raises(Exception):
        int_trip_performance(broken, stop_times).collect()
    unmatched = updates.withColumn("start_date", F.when(F.col("trip_id") == "ADDED-1", F.lit(bad))
                                   .otherwise(F.col("start_date")))
    assert int_trip_performance(unmatched, stop_times).count() == 12
