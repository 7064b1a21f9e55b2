"""Queries without reference SQL, checked against brute-force computations."""

import json
from collections import Counter, defaultdict

import pytest

from conftest import sf_dir
from headway.operators import marts
from headway.plans import cycle, runs
from headway.schemas import FEED_COLUMNS
from headway.sources import feed

FOLDERS = ["sf0.01", "odd"]


def measured_delays(spark, d):
    perf = runs.run_int_trip_performance(spark, d).where("arrival_delay_seconds is not null")
    by_route = defaultdict(list)
    for r in perf.select("route_id", "arrival_delay_seconds").collect():
        by_route[r.route_id].append(r.arrival_delay_seconds)
    return by_route


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_percentiles_are_close_ranks(spark, folder):
    d = sf_dir(folder)
    delays = measured_delays(spark, d)
    for r in runs.run_approx_delay_percentiles_by_route(spark, d).collect():
        xs = delays[r.route_id]
        n = len(xs)
        assert r.total_stop_events == n
        for p, v in [(0.1, r.p10_delay_seconds), (0.5, r.p50_delay_seconds),
                     (0.9, r.p90_delay_seconds)]:
            assert v in xs
            below = sum(1 for x in xs if x < v)
            at_or_below = sum(1 for x in xs if x <= v)
            target = p * n
            gap = 0 if below <= target <= at_or_below else min(abs(below - target),
                                                              abs(at_or_below - target))
            assert gap <= 0.01 * n, (r.route_id, p, v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_vehicles_within_tolerance(spark, folder):
    d = sf_dir(folder)
    tu = runs.table(spark, d, "trip_updates").select("route_id", "vehicle_id").collect()
    exact = defaultdict(set)
    rows = Counter()
    for r in tu:
        rows[r.route_id] += 1
        if r.vehicle_id is not None:
            exact[r.route_id].add(r.vehicle_id)
    for r in runs.run_approx_distinct_vehicles_by_route(spark, d).collect():
        assert r.predictions == rows[r.route_id]
        true = len(exact[r.route_id])
        assert abs(r.approx_vehicles - true) <= 0.1 * true + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_schedule_version_diff_and_impact(spark, folder):
    d = sf_dir(folder)
    from headway.plans.schedule import next_schedule
    nxt = next_schedule(runs.table(spark, d, "schedule_archives"))
    cur_ids = {r.trip_id for r in runs.table(spark, d, "trips").collect() if r.trip_id is not None}
    nxt_ids = {r.trip_id for r in nxt["trips"].collect() if r.trip_id is not None}
    got = {(r.trip_id, r.in_current, r.in_next) for r in runs.run_schedule_version_diff(spark, d).collect()}
    want = {(t, True, False) for t in cur_ids - nxt_ids} | {(t, False, True) for t in nxt_ids - cur_ids}
    assert got == want

    def calls(df):
        c = Counter()
        for r in df.select("trip_id", "stop_id").collect():
            if r.trip_id is not None and r.stop_id is not None:
                c[(r.trip_id, r.stop_id)] += 1
        return c
    cur, new = calls(runs.table(spark, d, "stop_times")), calls(nxt["stop_times"])
    expect = defaultdict(lambda: [0, 0, 0])
    for r in runs.table(spark, d, "trip_updates").select("route_id", "trip_id", "stop_id").collect():
        e = expect[r.route_id]
        e[0] += 1
        e[1] += cur.get((r.trip_id, r.stop_id), 0)
        e[2] += new.get((r.trip_id, r.stop_id), 0)
    got = {r.route_id: [r.predictions, r.matched_current, r.matched_next]
           for r in runs.run_schedule_change_impact(spark, d).collect()}
    assert got == dict(expect)


def _json_object(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


_INTS = {"direction_id": 2 ** 31, "stop_sequence": 2 ** 31, "arrival_time": 2 ** 63,
         "departure_time": 2 ** 63, "feed_timestamp": 2 ** 63}


def _fits(obj):
    for k in FEED_COLUMNS:
        v = obj.get(k)
        if v is None:
            continue
        if k in _INTS:
            if isinstance(v, bool) or not isinstance(v, int) or not -_INTS[k] <= v < _INTS[k]:
                return False
        elif not isinstance(v, str):
            return False
    return True


@pytest.mark.parametrize("folder", FOLDERS)
def test_load_landed_jsonl_matches_python_parser(spark, folder):
    d = sf_dir(folder)
    lines = runs.table(spark, d, "landing_lines").collect()
    files = defaultdict(list)
    for r in lines:
        files[r.file_name].append(r.line)
    want = Counter()
    for name, ls in files.items():
        if all(_json_object(x) and _fits(json.loads(x)) for x in ls):
            for x in ls:
                o = json.loads(x)
                want[tuple(o.get(k) for k in FEED_COLUMNS)] += 1
    got = Counter(tuple(r[k] for k in FEED_COLUMNS)
                  for r in runs.run_load_landed_jsonl(spark, d).collect())
    assert got == want
    bad = {(r.file_name, r.line_number) for r in lines if not _json_object(r.line)}
    assert {(r.file_name, r.line_number) for r in
            runs.run_quarantine_landing_lines(spark, d).collect()} == bad


@pytest.mark.parametrize("folder", FOLDERS)
def test_ingest_rows_match_counts(spark, folder):
    d = sf_dir(folder)
    counts = runs.run_ingest_counts(spark, d).collect()
    rows = runs.run_ingest_feed_snapshots(spark, d)
    assert rows.count() == sum(r.records or 0 for r in counts)
    land = runs.run_land_feed_as_jsonl(spark, d)
    assert land.drop("file_name").exceptAll(rows.drop("ingested_at")).count() == 0
    assert land.count() == rows.count()


def test_live_cycle_loads_each_file_once(spark, scratch_dir):
    d = sf_dir("sf0.001")
    files = runs.table(spark, d, "feed_files")
    base = runs.table(spark, d, "trip_updates")
    stop_times = runs.table(spark, d, "stop_times")
    live = f"{scratch_dir}/live"
    first = [tuple(r) for r in cycle.live_update_cycle(
        spark, files, base, live, stop_times, f"{scratch_dir}/m").collect()]
    second = [tuple(r) for r in cycle.live_update_cycle(
        spark, files, base, live, stop_times, f"{scratch_dir}/m").collect()]
    assert first == second
    new_rows = feed.flatten_feed(feed.decode_feed(files))
    assert cycle.read_live_history(spark, live).count() == new_rows.count()
    history = base.drop("ingested_at").unionByName(new_rows)
    from pyspark.sql import functions as F
    want = marts.on_time_performance_by_hour(
        history.withColumn("ingested_at", F.lit(None).cast("timestamp_ntz")), stop_times)
    assert first == [tuple(r) for r in want.collect()]


def test_incremental_cycle_equals_full_recompute(spark, scratch_dir):
    from pyspark.sql import functions as F
    d = sf_dir("sf0.1")
    files = runs.table(spark, d, "feed_files")
    base = runs.table(spark, d, "trip_updates")
    stop_times = runs.table(spark, d, "stop_times")
    live, root = f"{scratch_dir}/live", f"{scratch_dir}/m"
    early = files.where(F.col("modification_time") < F.lit("2026-03-02").cast("timestamp"))
    first = cycle.live_update_cycle(spark, early, base, live, stop_times, root, incremental=True)
    assert first.count() > 0
    second = [tuple(r) for r in cycle.live_update_cycle(spark, files, base, live, stop_times,
                                                       root, incremental=True).collect()]
    again = [tuple(r) for r in cycle.live_update_cycle(spark, files, base, live, stop_times,
                                                      root, incremental=True).collect()]
    new_rows = feed.flatten_feed(feed.decode_feed(files))
    history = base.drop("ingested_at").unionByName(new_rows).withColumn(
        "ingested_at", F.lit(None).cast("timestamp_ntz"))
    want = [tuple(r) for r in marts.on_time_performance_by_hour(history, stop_times).collect()]
    assert second == want and again == want
