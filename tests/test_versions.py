"""Schedule versions in force, and the retiring and checking of published versions."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import sf_dir
from headway.operators import marts
from headway.operators.versions import calls_in_force, score_by_schedule_in_force
from headway.plans import latest, models, runs, schedule
from headway.schemas import STOP_TIMES_COLUMNS, TRIP_UPDATES
from headway.sources import tables
from test_archives import archives_df, zip_bytes

ARCHIVE = "path string, modification_time timestamp, length long, content binary"
DAY = 1767225600  # 2026-01-01 00:00 UTC, 19:00 the day before in New York


def archive(path, at, calls):
    """A schedule archive made up for the test: calls are (trip, stop, clock)."""
    lines = "".join(f"{t},{s},{c},{c},1\r\n" for t, s, c in calls)
    content = zip_bytes({"stops.txt": "stop_id\r\n", "trips.txt": "trip_id\r\n",
                         "stop_times.txt": "trip_id,stop_id,arrival_time,departure_time,stop_sequence\r\n" + lines})
    return path, datetime.fromtimestamp(DAY + at), len(content), bytearray(content)


def stop_times(spark, calls):
    rows = [tuple({"trip_id": t, "stop_id": s, "arrival_time": c, "departure_time": c, "stop_sequence": "1"}.get(n)
                  for n in STOP_TIMES_COLUMNS) for t, s, c in calls]
    return spark.createDataFrame(rows, ", ".join(f"{n} string" for n in STOP_TIMES_COLUMNS))


def predictions(spark, rows):
    """Predictions of arrival at 19:00 New York time on 2025-12-31: (trip, route, feed time)."""
    return spark.createDataFrame([(t, r, 0, "20251231", "", None, "S", 1, DAY, None, "SCHEDULED", DAY + at,
                                   datetime(2026, 1, 1)) for t, r, at in rows], TRIP_UPDATES)


def test_each_prediction_uses_the_version_in_force(spark):
    base = stop_times(spark, [("A", "S", "19:00:00"), ("gone", "S", "18:59:00"), ("never", "S", "bad clock")])
    archives = spark.createDataFrame([
        archive("f/1.zip", 100, [("A", "S", "18:58:00"), ("new", "S", "18:50:00")]),
        archive("f/2.zip", 100, [("A", "S", "18:57:00")]),     # equally old: the greater path counts
        archive("f/3.zip", 200, [("A", "S", "18:57:00")]),     # repeats the calls of the one before
        archive("f/4.zip", 300, [("A", "other", "12:00:00")]),  # lists the trip, but not this stop
    ], ARCHIVE)
    made = predictions(spark, [("A", "before", 99), ("A", "at", 100), ("A", "later", 250), ("A", "last", 300),
                               ("gone", "kept", 999), ("new", "early", 99), ("new", "new", 100), ("none", "none", 1)])
    got = {r.route_id: r.avg_delay_seconds for r in score_by_schedule_in_force(made, base, archives).collect()}
    assert got == {"before": 0, "at": 180, "later": 180, "kept": 60, "new": 600}
    spans = calls_in_force(base, archives).where("trip_id = 'A'")
    assert spans.count() == 3  # the repeated version adds none


def test_laws_of_versions(spark):
    folder = sf_dir("sf0.001")
    updates, calls = runs.table(spark, folder, "trip_updates"), runs.table(spark, folder, "stop_times")
    archives = runs.table(spark, folder, "schedule_archives")
    want = marts.on_time_performance_by_route(updates, calls).collect()
    later = archives.withColumn("modification_time", F.lit(datetime(2099, 1, 1)))
    assert score_by_schedule_in_force(updates, calls, later).collect() == want
    assert score_by_schedule_in_force(updates, calls, archives.limit(0)).collect() == want


def test_malformed_clock_fails_only_where_it_is_matched(spark):
    calls = stop_times(spark, [("A", "S", "19:00:00"), ("B", "S", "19:00")])
    assert marts.on_time_performance_by_route(predictions(spark, [("A", "r", 1)]), calls).count() == 1
    with pytest.raises(Exception, match="malformed scheduled time of trip B"):
        marts.on_time_performance_by_route(predictions(spark, [("B", "r", 1)]), calls).collect()


def test_retired_schedules_leave_no_data(spark, scratch_dir):
    archives, root = archives_df(spark), f"{scratch_dir}/schedule"
    for _ in range(3):
        schedule.refresh_schedule(spark, archives, root)
    before = tables.read_current(spark, root, "stop_times").collect()
    with pytest.raises(ValueError):
        schedule.retire_schedule_versions(spark, root, 0)
    assert len([f for f in os.listdir(root) if f.startswith("v-")]) == 3
    assert {r.versions_left for r in schedule.retire_schedule_versions(spark, root, 2).collect()} == {2}
    for _ in range(2):
        left = schedule.retire_schedule_versions(spark, root).collect()
        assert {r.table_name: r.versions_left for r in left} == {"stops": 1, "trips": 1, "stop_times": 1}
        assert len([f for f in os.listdir(root) if f.startswith("v-")]) == 1
    assert tables.read_current(spark, root, "stop_times").collect() == before


def test_versions_of_other_processes_stay(spark, scratch_dir, monkeypatch):
    table = spark.range(3)
    first = tables.publish_version(spark, {"t": table}, scratch_dir)
    monkeypatch.setattr(tables, "_published", set())
    tables.publish_version(spark, {"t": table}, scratch_dir)
    assert tables.retire_versions(spark, scratch_dir)[0] == first


def test_latest_predictions_survive_retiring(spark, scratch_dir):
    history = runs.table(spark, sf_dir("sf0.001"), "trip_updates")
    merged = latest.merge_latest_predictions(spark, history, f"{scratch_dir}/latest")
    want = sorted(map(str, merged.collect()))
    stored = sum(len(f) for _, _, f in os.walk(f"{scratch_dir}/latest"))
    tables.retire_versions(spark, f"{scratch_dir}/latest")
    assert sum(len(f) for _, _, f in os.walk(f"{scratch_dir}/latest")) < stored
    assert sorted(map(str, latest.read_latest(spark, f"{scratch_dir}/latest").collect())) == want


def test_failed_checks_hold_back_models_and_what_is_built_from_them(spark):
    folder = sf_dir("sf0.001")
    updates, calls, trips = (runs.table(spark, folder, n) for n in ("trip_updates", "stop_times", "trips"))
    stops = runs.table(spark, folder, "stops").where("stop_id is not null").dropDuplicates(["stop_id"])
    trips = trips.dropDuplicates(["trip_id"])

    def publish(updates, stops):
        rows = models.publish_checked_models(spark, updates, calls, stops, trips, "checked-test").collect()
        return {r.model_name: r.failed_checks for r in rows if not r.published}

    broken = updates.withColumn("trip_id", F.when(F.col("stop_sequence") > 3, F.col("trip_id")))
    assert publish(broken, stops) == {"stg_trip_updates": 1, "int_trip_performance": 1,
                                      "on_time_performance_by_route": 1, "on_time_performance_by_hour": 1}
    with pytest.raises(LookupError):
        models.read_shared_model(spark, "int_trip_performance", "checked-test")
    assert publish(updates, stops) == {}
    whole = models.read_shared_model(spark, "stg_stops", "checked-test").count()
    assert publish(updates, stops.unionByName(stops.limit(1))) == {"stg_stops": 1}
    assert models.read_shared_model(spark, "stg_stops", "checked-test").count() == whole
