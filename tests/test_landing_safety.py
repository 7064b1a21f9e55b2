"""Landing keeps every record and accepts only well-formed lines. All inputs are made up for the tests."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from headway.functions.time import service_day
from headway.operators import history
from headway.schemas import FEED_FIELDS, TRIP_UPDATES
from headway.sources import landing


def _records(spark, trips, label="20260301T120000Z"):
    rows = [(t, "1", 0, "20260301", "08:00:00", None, "s", 1, 5, 6, "SCHEDULED", 7) for t in trips]
    return spark.createDataFrame(rows, FEED_FIELDS).withColumn("label", F.lit(label))


def test_a_label_landed_twice_keeps_all_records(spark, scratch_dir):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 2)
    try:
        landing.write_jsonl(_records(spark, "abcde"), scratch_dir)
        landing.write_jsonl(_records(spark, "efg"), scratch_dir)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    got = landing.read_jsonl(spark, scratch_dir).collect()
    assert sorted(r.trip_id for r in got) == list("abcdeefg")
    assert {r.file_name for r in got} == {"trip_updates_20260301T120000Z.jsonl"}


# Deliberately malformed lines, but for the first two.
LINES = [('{"trip_id":"a"}', True), (' {"trip_id":null,"extra":[1,{"b":2}]} ', True), ('{"trip_id":"a"}] garbage', False),
         ('{"trip_id":"a"} x', False), ('{"trip_id":"a"},{"trip_id":"b"}', False), ("[]", False), ("", False),
         ('{"trip_id":"a"', False)]


def test_only_one_whole_object_is_a_line(spark):
    df = spark.createDataFrame([(x, ok) for x, ok in LINES], "line string, ok boolean")
    assert df.where(landing.is_json_object(F.col("line")) != F.col("ok")).collect() == []


def test_text_fields_hold_text(spark, scratch_dir):
    df = spark.createDataFrame([('{"trip_id":1}',), ('{"trip_id":true}',), ('{"trip_id":{"a":1}}',), ('{"trip_id":"1"}',)],
                               "line string")
    assert [r.ok for r in landing.validated_lines(df).collect()] == [False, False, False, True]
    df.write.text(f"{scratch_dir}/lines")
    (spark.read.text(f"{scratch_dir}/lines").coalesce(1).write.text(f"{scratch_dir}/x"))
    import glob, os
    os.rename(glob.glob(f"{scratch_dir}/x/part-*")[0], f"{scratch_dir}/x/bad.jsonl")
    with pytest.raises(Exception, match="malformed line"):
        landing.read_jsonl(spark, f"{scratch_dir}/x").collect()


@pytest.mark.parametrize("text", [" 2021201", "+2021201", "2021201 "])
def test_service_dates_are_eight_digits(spark, text):
    with pytest.raises(Exception):
        spark.createDataFrame([(text,)], "d string").select(service_day("d")).collect()


def _history(spark, rows):
    """Rows of (trip, vehicle arrival, poll, load time) at one stop of one route and day."""
    return spark.createDataFrame([(t, "1", 0, "20260301", "08:00:00", "v", "s", 1, at, None, "SCHEDULED", poll, load)
                                  for t, at, poll, load in rows], TRIP_UPDATES)


def test_late_loads(spark):
    day = datetime(1970, 1, 2)
    got = history.late_load_predictions(_history(spark, [
        ("a", 1, 1, datetime(1970, 1, 2, 0, 0, 1, 999)), ("b", 1, 0, day), ("c", 1, 5, datetime(1970, 1, 2, 0, 1)),
        ("d", 1, 90, datetime(1970, 1, 2, 0, 1))])).collect()
    assert [tuple(r) for r in got] == [(datetime(1970, 1, 2, 0, 1), 2, 1, 86455)]


def test_headways_use_the_last_prediction_of_each_trip(spark):
    now = datetime(2026, 3, 1)
    got = history.headway_regularity_by_route(_history(spark, [
        ("a", 100, 1, now), ("a", 200, 2, now), ("b", 500, 1, now), ("c", 900, 1, now), ("d", 0, 1, now)])).collect()
    assert [tuple(r) for r in got] == [("1", 2, 350.0, 50.0, 50 / 350)]


def test_unreported_trips(spark):
    trips = spark.createDataFrame([("1", "wk", "a"), ("1", "wk", "b"), ("2", "wk", "c"), ("1", "sat", "d")],
                                  "route_id string, service_id string, trip_id string")
    got = history.unreported_trips_by_route_and_date(trips, _history(spark, [("a", 1, 1, datetime(2026, 3, 1))]))
    assert sorted(tuple(r) for r in got.collect()) == [("1", "20260301", 2, 1, 1), ("2", "20260301", 1, 0, 1)]
