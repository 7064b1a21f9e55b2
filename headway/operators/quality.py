"""The declared data checks: unique and not-null keys of the staged models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The six declared checks: (model, column, check).
DECLARED_CHECKS = [
    ("stg_stops", "stop_id", "unique"),
    ("stg_stops", "stop_id", "not_null"),
    ("stg_trips", "trip_id", "unique"),
    ("stg_trips", "trip_id", "not_null"),
    ("stg_trip_updates", "trip_id", "not_null"),
    ("stg_trip_updates", "stop_id", "not_null"),
]


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value of ``column`` found in more than one row, with its count."""
    return (df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is null; the empty string passes."""
    return df.where(F.col(column).isNull())


def check_unique_keys(models: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys of the staged stops and trips, one row per model and value."""
    parts = [
        check_unique(models[m], c).select(F.lit(m).alias("model"), F.lit(c).alias("column_name"),
                                          "value", "occurrences")
        for m, c, check in DECLARED_CHECKS if check == "unique"
    ]
    return reduce(DataFrame.unionByName, parts)


def _not_null_counts(models: dict[str, DataFrame]) -> DataFrame:
    """``model, column_name, failures`` for each declared not-null check, one scan per model."""
    by_model: dict[str, list[str]] = {}
    for m, c, check in DECLARED_CHECKS:
        if check == "not_null":
            by_model.setdefault(m, []).append(c)
    parts = []
    for m, cols in by_model.items():
        counts = models[m].agg(*[
            F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("long").alias(c) for c in cols
        ])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).alias("failures"))
            for c in cols
        ])).alias("s"))
        parts.append(stacked.select(F.lit(m).alias("model"), "s.column_name", "s.failures"))
    return reduce(DataFrame.unionByName, parts)


def check_not_null_keys(models: dict[str, DataFrame]) -> DataFrame:
    """Null counts of the four key columns declared not null."""
    return _not_null_counts(models)


def quality_report(models: dict[str, DataFrame]) -> DataFrame:
    """All six checks, one row each: model, column, check, failures, passed."""
    unique = (check_unique_keys(models).groupBy("model", "column_name")
              .agg(F.count(F.lit(1)).alias("failures")))
    expected = models["stg_stops"].sparkSession.createDataFrame(
        [(m, c) for m, c, check in DECLARED_CHECKS if check == "unique"],
        "model string, column_name string")
    unique = (expected.join(unique, ["model", "column_name"], "left")
              .select("model", "column_name", F.lit("unique").alias("check_name"),
                      F.coalesce("failures", F.lit(0)).cast("long").alias("failures")))
    not_null = _not_null_counts(models).select(
        "model", "column_name", F.lit("not_null").alias("check_name"), "failures")
    return unique.unionByName(not_null).withColumn("passed", F.col("failures") == 0)
