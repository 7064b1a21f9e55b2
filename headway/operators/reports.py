"""Reported analyses over the marts: dayparts and worst groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hours of day in each reported period.
DAYPARTS = {
    "overnight": [0, 3, 4, 5],
    "morning": [7, 8, 9],
    "afternoon_evening": [14, 15, 16, 17, 18, 19],
    "late_evening": [21, 22, 23],
}


def daypart_of(hour) -> F.Column:
    """The reported period of an hour of day, or null for hours in no period."""
    period = None
    for name, hours in DAYPARTS.items():
        cond = hour.isin(hours)
        period = F.when(cond, F.lit(name)) if period is None else period.when(cond, F.lit(name))
    return period


def daypart_summary(by_hour: DataFrame) -> DataFrame:
    """Per period with at least one hour in the hour mart: hours and min/max share and mean delay."""
    return (by_hour.withColumn("period", daypart_of(F.col("scheduled_hour")))
            .where(F.col("period").isNotNull())
            .groupBy("period").agg(
                F.count(F.lit(1)).alias("hours"),
                F.min("pct_on_time").alias("min_pct_on_time"),
                F.max("pct_on_time").alias("max_pct_on_time"),
                F.min("avg_delay_seconds").alias("min_avg_delay_seconds"),
                F.max("avg_delay_seconds").alias("max_avg_delay_seconds")))


def worst_groups(mart: DataFrame, key: str, k: int = 1) -> DataFrame:
    """The ``k`` rows with the lowest rounded on-time share, ties by ``key`` ascending."""
    return mart.orderBy(F.col("pct_on_time").asc_nulls_last(), F.col(key).asc()).limit(k)
