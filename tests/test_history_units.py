"""Small hand-built cases for history operators, under several session zones."""

import re
from datetime import datetime

import pytest

from headway.operators import history
from headway.schemas import TRIP_UPDATES


def row(trip="T1", stop="S1", seq=1, arrival=100, feed=50, at=datetime(2026, 3, 9, 12, 0, 0),
        vehicle="v1", date="20260309"):
    return (trip, "R", 0, date, "08:00:00", vehicle, stop, seq, arrival, None, "SCHEDULED",
            feed, at)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tokyo"])
def test_ingest_lag_drops_fraction_and_ignores_session_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        at = datetime(2026, 3, 9, 12, 0, 0, 900000)
        df = spark.createDataFrame([row(feed=1773057000, at=at), row(feed=0, at=at)], TRIP_UPDATES)
        r = history.ingest_lag_by_load(df).first()
        assert (r.rows, r.min_feed_timestamp, r.max_feed_timestamp) == (2, 1773057000, 1773057000)
        assert r.lag_seconds == 1773057600 - 1773057000
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_latest_prediction_tie_breaks(spark):
    rows = [
        row(arrival=100, feed=50), row(arrival=100, feed=50),            # exact copies
        row(arrival=90, feed=60, at=datetime(2026, 3, 9, 11)),            # newest poll
        row(arrival=95, feed=60, at=datetime(2026, 3, 9, 13)),            # same poll, later load
        row(arrival=80, feed=60, at=datetime(2026, 3, 9, 13), vehicle=None),
        row(seq=2, arrival=70, feed=10),                                  # loop: second call
    ]
    got = sorted((r.stop_sequence, r.arrival_time, r.vehicle_id) for r in
                 history.latest_prediction_per_visit(spark.createDataFrame(rows, TRIP_UPDATES))
                 .collect())
    assert got == [(1, 95, "v1"), (2, 70, "v1")]


def test_coverage_gaps_cross_midnight(spark):
    ts = [86400 * 3 - 100, 86400 * 3 + 5000, 86400 * 3 + 5100, 86400 * 3 + 9000]
    df = spark.createDataFrame([row(feed=t) for t in ts] + [row(feed=0)], TRIP_UPDATES)
    got = sorted(tuple(r) for r in history.feed_coverage_gaps(df).collect())
    assert got == [(86400 * 3 - 100, 86400 * 3 + 5000, 5100), (86400 * 3 + 5100, 86400 * 3 + 9000, 3900)]


def test_predictions_per_visit_spread_ignores_zero(spark):
    rows = [row(arrival=0, feed=1), row(arrival=120, feed=2), row(arrival=100, feed=2),
            row(arrival=None, feed=3)]
    r = history.predictions_per_visit(spark.createDataFrame(rows, TRIP_UPDATES)).first()
    assert (r.predictions, r.polls, r.first_feed_timestamp, r.last_feed_timestamp,
            r.arrival_spread_seconds) == (4, 3, 1, 3, 20)


def _shuffles(df):
    """The columns by which each shuffle of a plan spreads its rows."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", found) for found in re.findall(r"hashpartitioning\((.*), \d+\)", plan)]


def test_deduplication_keeps_the_rows_of_a_poll_together(spark):
    updates = spark.createDataFrame([row()], TRIP_UPDATES)
    assert _shuffles(history.deduplicated_history(updates)) == ["trip_id, start_date, feed_timestamp"]


def test_reloaded_predictions_shuffle_the_history_once(spark):
    updates = spark.createDataFrame([row()], TRIP_UPDATES)
    assert _shuffles(history.reloaded_predictions(updates)) == ["trip_id, start_date, feed_timestamp"]


def test_lead_time_error_shuffles_the_history_once(spark):
    updates = spark.createDataFrame([row()], TRIP_UPDATES)
    assert [s for s in _shuffles(history.prediction_error_by_lead_time(updates)) if "trip_id" in s] == [
        "trip_id, start_date"]
