"""The declared unique and not-null checks."""

from headway.operators import quality


def test_unique_ignores_nulls_and_counts_empty_text(spark):
    df = spark.createDataFrame([("S1",), ("S1",), ("S2",), (None,), (None,), ("",)], "k string")
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("S1", 2)]
    assert quality.check_not_null(df, "k").count() == 2


def test_report_has_six_checks(spark):
    stops = spark.createDataFrame([("S1",), ("S1",), (None,)], "stop_id string")
    trips = spark.createDataFrame([("T1",), ("T2",)], "trip_id string")
    updates = spark.createDataFrame([("T1", ""), (None, "S1")], "trip_id string, stop_id string")
    got = {(r.model, r.column_name, r.check_name): (r.failures, r.passed) for r in
           quality.quality_report({"stg_stops": stops, "stg_trips": trips,
                                   "stg_trip_updates": updates}).collect()}
    assert got == {
        ("stg_stops", "stop_id", "unique"): (1, False),
        ("stg_stops", "stop_id", "not_null"): (1, False),
        ("stg_trips", "trip_id", "unique"): (0, True),
        ("stg_trips", "trip_id", "not_null"): (0, True),
        ("stg_trip_updates", "trip_id", "not_null"): (1, False),
        ("stg_trip_updates", "stop_id", "not_null"): (0, True),
    }
