"""Delay summaries per route and date that answer percentiles over any range of dates.

A summary groups a day's sorted delays into at most ``1 / rank_error`` groups of neighbours,
plus heavy single values, and keeps the greatest delay and the size of each. Counting by
summaries can miss only delays of one group a day, so its error stays the same share of the
rows however many days are added up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from headway import DEFAULT_TIMEZONE
from headway.functions.time import service_day
from headway.operators.measures import delay_counts
from headway.operators.performance import score_predictions

RANK_ERROR = 0.005
PERCENTILES = {"p10_delay_seconds": 0.1, "p50_delay_seconds": 0.5, "p90_delay_seconds": 0.9}


def delay_summaries(updates: DataFrame, stop_times: DataFrame, tz: str = DEFAULT_TIMEZONE,
                    rank_error: float = RANK_ERROR) -> DataFrame:
    """One row per route and service date: route_id, service_date, events and groups (delay, n)."""
    scored = score_predictions(updates, stop_times, tz, extra=["start_date"])
    counts = delay_counts(scored.withColumn("service_date", F.date_from_unix_date(service_day("start_date"))),
                          ["route_id", "service_date"])
    day = Window.partitionBy("route_id", "service_date")
    below = F.sum("n").over(day.orderBy("delay")) - F.col("n")
    group = F.floor(below / (F.sum("n").over(day) * F.lit(rank_error)))
    grouped = counts.withColumn("group", group).groupBy("route_id", "service_date", "group").agg(
        F.max("delay").alias("delay"), F.sum("n").alias("n"))
    return grouped.groupBy("route_id", "service_date").agg(
        F.sum("n").alias("events"), F.sort_array(F.collect_list(F.struct("delay", "n"))).alias("groups"))


def weeks_ending_on(summaries: DataFrame) -> DataFrame:
    """For every service date that occurs, the seven calendar dates that end on it."""
    return summaries.select(F.date_sub("service_date", 6).alias("first_date"),
                            F.col("service_date").alias("last_date")).distinct()


def delay_percentiles_by_date_range(summaries: DataFrame, ranges: DataFrame | Sequence[tuple] | None = None,
                                    percentiles: dict[str, float] | None = None) -> DataFrame:
    """Approximate delay percentiles per route and range of dates, from stored ``delay_summaries`` alone.

    ``ranges`` lists first and last dates, both included; by default ``weeks_ending_on``.
    Each value is one of the delays, and its rank is within the summaries' error.
    """
    if ranges is None:
        ranges = weeks_ending_on(summaries)
    elif not isinstance(ranges, DataFrame):
        ranges = summaries.sparkSession.createDataFrame(list(ranges), "first_date date, last_date date")
    dates = ranges.distinct().where("first_date <= last_date").withColumn(
        "service_date", F.explode(F.sequence("first_date", "last_date")))
    keys = ["route_id", "first_date", "last_date"]
    points = (summaries.join(dates, "service_date").select(*keys, F.inline("groups"))
              .groupBy(*keys, "delay").agg(F.sum("n").alias("n")))
    span = Window.partitionBy(*keys)
    ranked = points.withColumns({"total": F.sum("n").over(span), "upto": F.sum("n").over(span.orderBy("delay"))})
    return ranked.groupBy(*keys).agg(
        F.max("total").alias("total_stop_events"),
        *[F.min(F.when(F.col("upto") >= F.col("total") * F.lit(p), F.col("delay"))).alias(name)
          for name, p in (percentiles or PERCENTILES).items()])
