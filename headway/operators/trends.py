"""What past delays say about the timetable: lasting changes of a route, and more realistic times."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway import DEFAULT_TIMEZONE
from headway.functions.time import clock_seconds
from headway.operators.marts import on_time_by_route_and_date, visit_delays
from headway.operators.staging import stg_stop_times

MIN_DATES = 3


def levels(values: np.ndarray, min_dates: int = MIN_DATES) -> list[int]:
    """Where to cut a series into levels, by dynamic programming over the end of the last level.

    The cost is the squared distance to each level's mean, plus ``5 ln(n) s`` for each further
    level, where s is half the mean squared step; the first index of each later level is
    returned. Of equally cheap divisions, the one with the fewest and earliest cuts counts.
    """
    n = len(values)
    if n < 2 * min_dates:
        return []
    values = values - values.mean()
    sums, squares = np.r_[0, np.cumsum(values)], np.r_[0, np.cumsum(values ** 2)]
    each = 5 * np.log(n) * np.mean(np.diff(values) ** 2) / 2
    same = 1e-9 * (1 + squares[-1])
    cost, cuts = np.full(n + 1, np.inf), [()] * (n + 1)
    for end in range(min_dates, n + 1):
        starts = np.r_[0, np.arange(min_dates, end - min_dates + 1)]
        inside = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        total = inside + np.where(starts > 0, cost[starts] + each, 0)
        best = [int(s) for s in starts[total <= total.min() + same]]
        cost[end] = total.min()
        cuts[end] = min(((*cuts[s], s) if s else () for s in best), key=lambda c: (len(c), c))
    return list(cuts[n])


def delay_level_shifts(updates: DataFrame, stop_times: DataFrame, min_dates: int = MIN_DATES,
                       tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Lasting levels of each route's daily median delay, with the shift from the level before.

    One task holds a route's series, a value a day.
    """
    def split(route: pd.DataFrame) -> pd.DataFrame:
        route = route.sort_values("service_date", ignore_index=True)
        values = route["median_delay_seconds"].to_numpy(float)
        edges = [0, *levels(values, min_dates), len(values)]
        means = [values[a:b].mean() for a, b in zip(edges, edges[1:])]
        return pd.DataFrame({
            "route_id": route["route_id"][0],
            "first_date": [route["service_date"][a] for a in edges[:-1]],
            "last_date": [route["service_date"][b - 1] for b in edges[1:]],
            "dates": np.diff(edges), "level_seconds": means,
            "shift_seconds": [None, *np.diff(means)],
        })

    series = on_time_by_route_and_date(updates, stop_times, tz).select("route_id", "service_date", "median_delay_seconds")
    return series.groupBy("route_id").applyInPandas(
        split, "route_id string, first_date date, last_date date, dates long, level_seconds double, "
               "shift_seconds double").withColumn("shift_seconds", F.nanvl("shift_seconds", F.lit(None)))


def _clock(seconds) -> F.Column:
    """Seconds after midnight as HH:MM:SS; hours may pass 23."""
    return F.format_string("%02d:%02d:%02d", F.floor(seconds / 3600), F.floor(seconds / 60) % 60, seconds % 60)


def suggested_schedule_times(updates: DataFrame, stop_times: DataFrame, tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Each scheduled arrival moved by the median delay observed there, never before an earlier stop's.

    Calls without visits keep their time. No suggestion is before midnight of the service day.
    """
    call = ["trip_id", "stop_id", "stop_sequence"]
    calls = (stg_stop_times(stop_times).where("arrival_hour is not null").groupBy(*call).agg(
        F.max(clock_seconds("arrival_hour", "arrival_minute", "arrival_second")).cast("long").alias("scheduled")))
    observed = visit_delays(updates, stop_times, tz).groupBy(*call).agg(
        F.count(F.lit(1)).alias("visits"), F.round(F.median("delay")).cast("long").alias("late"))
    moved = F.greatest(F.col("scheduled") + F.coalesce("late", F.lit(0)), F.lit(0))
    before = Window.partitionBy("trip_id").orderBy("stop_sequence").rangeBetween(Window.unboundedPreceding, -1)
    return (calls.join(observed, call, "left").withColumn("moved", moved)
            .withColumn("suggested", F.greatest("moved", F.max("moved").over(before)))
            .select(*call, F.coalesce("visits", F.lit(0)).alias("visits"),
                    _clock(F.col("scheduled")).alias("scheduled_arrival"),
                    _clock(F.col("suggested")).alias("suggested_arrival")))
