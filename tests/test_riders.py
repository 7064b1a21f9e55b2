"""Vehicle streams over late and repeated loads, and reports for planners, against plain versions."""

import itertools
import math
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from conftest import duck, sf_dir
from headway.operators import reference_sql as R
from headway.operators.summaries import delay_percentiles_by_date_range, delay_summaries
from headway.operators.transfers import EARTH_METRES, stops_within_walking_distance
from headway.operators.trends import levels
from headway.plans import runs
from headway.sources import tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentiles_of_any_range_are_close_in_rank(spark, folder):
    updates, calls = (runs.table(spark, sf_dir(folder), n) for n in ("trip_updates", "stop_times"))
    _, rows = duck(sf_dir(folder), R._SCORED + "select route_id, cast(strptime(start_date, '%Y%m%d') as date), "
                                               "arrival_delay_seconds from measured")
    by_day = {key: own.to_numpy() for key, own in pd.DataFrame(rows).groupby([0, 1])[2]}
    summaries = delay_summaries(updates, calls).cache()
    for ranges in (None, [(date(2026, 1, 1), date(2026, 12, 31)), (date(2026, 3, 1), date(2026, 3, 1))]):
        found = delay_percentiles_by_date_range(summaries, ranges).collect()
        spans = {(r.first_date, r.last_date) for r in found}
        expected = {(route, *span) for route, day in by_day for span in spans if span[0] <= day <= span[1]}
        assert {(r.route_id, r.first_date, r.last_date) for r in found} == expected and len(found) == len(expected)
        for r in found:
            own = np.concatenate([d for (route, day), d in by_day.items()
                                  if route == r.route_id and r.first_date <= day <= r.last_date])
            assert len(own) == r.total_stop_events
            for p, v in ((0.1, r.p10_delay_seconds), (0.5, r.p50_delay_seconds), (0.9, r.p90_delay_seconds)):
                assert (own < v).sum() - 0.01 * len(own) <= p * len(own) <= (own <= v).sum() + 0.01 * len(own)


def test_walking_distances_hold_anywhere_on_earth(spark):
    rng = random.Random(4)
    centres = [(42.35, -71.06), (89.9999, 10.0), (-90.0, 0.0), (0.0, 180.0), (60.0, -179.999)]
    stops = [(f"{i:03}", min(max(lat + rng.gauss(0, 0.003), -90.0), 90.0), lon + rng.gauss(0, 0.003 if abs(lat) < 80 else 90))
             for i, (lat, lon) in enumerate(centres * 12)]
    stops += [("000", 42.351, -71.06), ("x", None, 1.0), (None, 42.35, -71.06)]

    def metres(a, b):
        (_, lat1, lon1), (_, lat2, lon2) = ((s, *map(math.radians, p)) for s, *p in (a, b))
        h = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
        return 2 * EARTH_METRES * math.asin(math.sqrt(min(h, 1)))

    want = {}
    for a, b in itertools.permutations([s for s in stops if None not in s], 2):
        if a[0] != b[0] and metres(a, b) <= 400:
            want[a[0], b[0]] = min(metres(a, b), want.get((a[0], b[0]), math.inf))
    table = spark.createDataFrame(stops, "stop_id string, stop_lat double, stop_lon double")
    got = {(r.from_stop_id, r.to_stop_id): r.distance_metres for r in stops_within_walking_distance(table).collect()}
    assert len(want) > 100 and got == pytest.approx(want, abs=1e-4)
    assert all(got[b, a] == d for (a, b), d in got.items())


def test_levels_cost_least():
    def plain(values, least):
        n = len(values)
        each = 5 * math.log(n) * sum((b - a) ** 2 for a, b in itertools.pairwise(values)) / (n - 1) / 2
        found = []
        for k in range(n // least):
            for cuts in itertools.combinations(range(1, n), k):
                parts = [values[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
                if all(len(p) >= least for p in parts):
                    cost = sum(sum((x - sum(p) / len(p)) ** 2 for x in p) for p in parts) + k * each
                    found.append((round(cost, 6), k, cuts))
        return list(min(found)[2])

    rng = random.Random(6)
    for _ in range(60):
        n = rng.randrange(6, 13)
        values = [rng.choice([0, 300]) * (i > n // 2) + rng.randrange(20) for i in range(n)]
        assert levels(np.array(values, float)) == plain(values, 3)
    assert levels(np.r_[np.full(10, 30.0), np.full(8, 200.0), np.full(9, 30.0)] + np.arange(27) % 3) == [10, 18]
    assert levels(np.full(40, 7.0)) == levels(np.array([1.0, 900, 1])) == levels(np.arange(40) % 4 * 10.0) == []
