"""The two-step measures equal a direct computation on random groups."""

from decimal import ROUND_HALF_UP, Decimal
from statistics import median

from hypothesis import given, settings
from hypothesis import strategies as st

from headway.operators.measures import exact_percentiles, on_time_measures

ROW = st.tuples(st.sampled_from(["A", "B", "", "31"]),
                st.one_of(st.none(), st.integers(-2000, 2000),
                          st.sampled_from([-120, -121, 300, 301, -1771840000])))


def round1(x):
    return float(Decimal(x).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))


def brute(rows):
    groups = {}
    for k, d in rows:
        if d is not None:
            groups.setdefault(k, []).append(d)
    out = {}
    for k, ds in groups.items():
        n = len(ds)
        ok = sum(1 for d in ds if -120 <= d <= 300)
        out[k] = (n, round1(Decimal(sum(ds)) / n), round1(Decimal(str(median(ds)))), ok,
                  round1(Decimal(100 * ok) / n))
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(ROW, max_size=60))
def test_measures_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "route_id string, arrival_delay_seconds long")
    got = {r.route_id: tuple(r)[1:] for r in on_time_measures(df, ["route_id"]).collect()}
    assert got == brute(rows)


def linear_percentile(xs, p):
    xs = sorted(xs)
    pos = (len(xs) - 1) * p
    lo = int(pos)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (xs[hi] - xs[lo]) * (pos - lo)


@settings(max_examples=15, deadline=None)
@given(st.lists(ROW, min_size=1, max_size=60))
def test_exact_percentiles_match_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "route_id string, arrival_delay_seconds long")
    got = {r.route_id: (r.total_stop_events, [round(x, 6) for x in r.pcts]) for r in
           exact_percentiles(df, ["route_id"], [0.1, 0.5, 0.9]).collect()}
    groups = {}
    for k, d in rows:
        if d is not None:
            groups.setdefault(k, []).append(d)
    want = {k: (len(ds), [round(linear_percentile(ds, p), 6) for p in (0.1, 0.5, 0.9)])
            for k, ds in groups.items()}
    assert got == want
