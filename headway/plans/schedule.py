"""Schedule refresh: replace the three schedule tables from the newest archives."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.archives import (
    current_archives, list_schedule_members, pick_columns, read_schedule_member, schedule_records,
)
from headway.sources.tables import publish_version, read_current, retire_versions, stored_versions

SCHEDULE_TABLES = ["stops", "trips", "stop_times"]


def next_schedule(archives: DataFrame) -> dict[str, DataFrame]:
    """The three schedule tables that a refresh would write from ``archives``.

    Per feed folder the newest complete archive is used, and the tables are
    the union over feeds; every data row is kept.  Each table parses its own
    member only.
    """
    current, _ = current_archives(archives)
    return {name: read_schedule_member(current, f"{name}.txt").drop("path") for name in SCHEDULE_TABLES}


def refresh_schedule(spark: SparkSession, archives: DataFrame, schedule_root: str) -> DataFrame:
    """Replaces the stops, trips and stop_times tables under ``schedule_root`` together.

    Incomplete archives are written to the new version's ``rejected_archives``
    table.  Returns ``table_name, row_count`` of the rows written.
    """
    members = list_schedule_members(archives).persist(StorageLevel.MEMORY_AND_DISK)
    current, rejected = current_archives(archives, members)
    records = schedule_records(current).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        tables = {name: pick_columns(records, f"{name}.txt").drop("path")
                  for name in SCHEDULE_TABLES}
        version = publish_version(spark, {**tables, "rejected_archives": rejected},
                                  schedule_root)
    finally:
        records.unpersist()
        members.unpersist()
    counts = [
        spark.read.parquet(f"{version}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in SCHEDULE_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)


def retire_schedule_versions(spark: SparkSession, schedule_root: str, keep: int = 1) -> DataFrame:
    """Deletes all but the newest ``keep`` versions of the schedule that this process published.

    Returns ``table_name, versions_left, row_count`` of the current tables.
    """
    retire_versions(spark, schedule_root, keep)
    return spark.createDataFrame(
        [(name, len(stored_versions(spark, schedule_root, name)), read_current(spark, schedule_root, name).count())
         for name in SCHEDULE_TABLES], "table_name string, versions_left long, row_count long")
