"""The five on-time measures, grouped by any keys.

The measures are: stop events, mean delay, exact median delay, on-time count
and on-time share.  They are computed in two aggregation steps so that no
group, however hot, is ever gathered into one task:

1. ``(keys, delay) -> n``: a plain count with map-side partial aggregation.
   A route holding a third of all rows spreads over its distinct delays.
2. ``keys -> measures`` over those counts, weighted by ``n``.  The exact
   median is ``percentile(delay, 0.5, n)``, whose buffer holds one entry per
   distinct delay of the group, never one per row.

The mean and share are rounded exactly (see ``round_ratio``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway import EARLY_SECONDS, LATE_SECONDS
from headway.functions.rounding import round_ratio

MEASURE_COLUMNS = [
    "total_stop_events", "avg_delay_seconds", "median_delay_seconds",
    "on_time_count", "pct_on_time",
]


def is_on_time(delay: Column, early: int = EARLY_SECONDS, late: int = LATE_SECONDS) -> Column:
    """1 when ``-early <= delay <= late`` (both ends inclusive), else 0."""
    return F.when(delay.between(-early, late), 1).otherwise(0)


def flag_on_time(perf: DataFrame, delay: str = "arrival_delay_seconds",
                 early: int = EARLY_SECONDS, late: int = LATE_SECONDS) -> DataFrame:
    """Adds ``is_on_time`` (1 or 0) for each row."""
    return perf.withColumn("is_on_time", is_on_time(F.col(delay), early, late))


def measured(perf: DataFrame, delay: str = "arrival_delay_seconds") -> DataFrame:
    """Rows that carry a delay; null delays leave numerator and denominator."""
    return perf.where(F.col(delay).isNotNull())


def delay_counts(perf: DataFrame, keys: Sequence[str],
                 delay: str = "arrival_delay_seconds") -> DataFrame:
    """``keys, delay, n``: how many measured rows share each delay per group."""
    return (measured(perf, delay)
            .groupBy(*keys, F.col(delay).alias("delay"))
            .agg(F.count(F.lit(1)).alias("n")))


def measures_from_counts(counts: DataFrame, keys: Sequence[str],
                         early: int = EARLY_SECONDS, late: int = LATE_SECONDS) -> DataFrame:
    """The five measures per group from ``keys, delay, n`` rows."""
    d = F.col("delay")
    n = F.col("n")
    total = F.sum(n)
    on_time = F.sum(F.when(d.between(-early, late), n).otherwise(F.lit(0)))
    weighted = F.sum(d.cast("decimal(20,0)") * n.cast("decimal(20,0)"))
    return counts.groupBy(*keys).agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("total_stop_events"),
        round_ratio(weighted, total).alias("avg_delay_seconds"),
        F.round(F.percentile(d, 0.5, n), 1).alias("median_delay_seconds"),
        F.coalesce(on_time, F.lit(0)).cast("long").alias("on_time_count"),
        round_ratio(on_time * 100, total).alias("pct_on_time"),
    )


def on_time_measures(perf: DataFrame, keys: Sequence[str] = (),
                     delay: str = "arrival_delay_seconds",
                     early: int = EARLY_SECONDS, late: int = LATE_SECONDS) -> DataFrame:
    """The five measures per group of ``keys`` over rows with a non-null ``delay``.

    With no keys the result is one row, also for empty input.
    """
    keys = list(keys)
    return measures_from_counts(delay_counts(perf, keys, delay), keys, early, late)


def exact_percentiles(perf: DataFrame, keys: Sequence[str], probabilities: Sequence[float],
                      delay: str = "arrival_delay_seconds") -> DataFrame:
    """Row count and exact, linearly interpolated percentiles of ``delay`` per group.

    Returns ``keys, total_stop_events, pcts`` where ``pcts`` is an array in the
    order of ``probabilities``.
    """
    counts = delay_counts(perf, keys, delay)
    return counts.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("total_stop_events"),
        F.percentile(F.col("delay"), F.array(*[F.lit(float(p)) for p in probabilities]),
                     F.col("n")).alias("pcts"),
    )
