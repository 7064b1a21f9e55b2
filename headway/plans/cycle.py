"""One polling cycle: load newly landed snapshots once, then refresh the marts.

The live history table records each row's source file and a sortable load
id, so the set of files already loaded is read from the table itself: a
rerun over the same landing folder finds nothing new and appends nothing.
Parquet job commits make an append all-or-nothing, so a cycle that dies
mid-write is simply run again.

By default both marts are recomputed over all history.  With
``incremental`` the published ``(route, hour, delay) -> n`` cube also records
the schedule's fingerprint and the newest load id it covers; a cycle then
adds only the rows loaded after that id, and rebuilds from all history when
the schedule changed.  The older, archived part of the history is taken as
fixed in that mode.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway import DEFAULT_TIMEZONE
from headway.plans.models import (
    build_marts, extended_cube, publish_cube, published_meta, read_hour_mart,
    schedule_fingerprint,
)
from headway.schemas import FEED_COLUMNS, HISTORY_COLUMNS, TRIP_UPDATES
from headway.sources.feed import decode_snapshots, flatten_snapshots
from headway.sources.tables import stamp_ingested_at, table_exists

_LIVE = T.StructType(TRIP_UPDATES.fields + [T.StructField("source_path", T.StringType()),
                                             T.StructField("load_id", T.StringType()),
                                             T.StructField("load_day", T.StringType())])


def read_live_history(spark: SparkSession, live_path: str) -> DataFrame:
    """The live history table with ``source_path``, ``load_id`` and ``load_day``.

    The table is partitioned by ``load_day`` (the UTC day of the load), so a
    filter on recent loads reads only their partitions.  Empty before the
    first load.
    """
    if not table_exists(spark, live_path):
        return spark.createDataFrame([], _LIVE)
    return spark.read.schema(_LIVE).parquet(live_path)


def new_load_id() -> str:
    """A load id that sorts by load time."""
    return f"{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S%f')}-{uuid.uuid4().hex[:8]}"


def append_new_snapshots(spark: SparkSession, files: DataFrame, live_path: str,
                         at: datetime | None = None) -> str:
    """Appends the records of files not yet in the live history; returns the load id."""
    live = read_live_history(spark, live_path)
    loaded = live.select(F.col("source_path").alias("path")).distinct()
    new_files = files.join(loaded, "path", "left_anti")
    rows = flatten_snapshots(decode_snapshots(new_files))
    rows = stamp_ingested_at(rows.select(F.col("path").alias("source_path"), *FEED_COLUMNS), at)
    load_id = new_load_id()
    rows = rows.withColumns({"load_id": F.lit(load_id), "load_day": F.lit(load_id[:8])})
    rows.select(*[F.col(f.name).cast(f.dataType) for f in _LIVE.fields]) \
        .write.mode("append").partitionBy("load_day").parquet(live_path)
    return load_id


def refresh_cycle_marts(spark: SparkSession, history: DataFrame, live: DataFrame,
                        stop_times: DataFrame, marts_root: str, tz: str = DEFAULT_TIMEZONE) -> str:
    """Extends the published cube by the rows loaded since it was built, or rebuilds it."""
    fingerprint = schedule_fingerprint(stop_times)
    newest = live.agg(F.max("load_id")).first()[0]
    meta = spark.createDataFrame([(fingerprint, newest)],
                                 "schedule_fingerprint string, position string")
    version, prev = published_meta(spark, marts_root)
    if prev is not None and "position" in prev.asDict() and \
            prev["schedule_fingerprint"] == fingerprint:
        position = prev["position"]
        if newest == position:
            return version
        new_rows = live if position is None else live.where(
            (F.col("load_day") >= F.lit(position[:8])) & (F.col("load_id") > F.lit(position)))
        cube = extended_cube(spark, version, new_rows.select(*HISTORY_COLUMNS), stop_times, tz)
        return publish_cube(spark, cube, marts_root, meta)
    return build_marts(spark, history, stop_times, marts_root, tz, meta)


def live_update_cycle(spark: SparkSession, files: DataFrame, archive_history: DataFrame,
                      live_path: str, stop_times: DataFrame, marts_root: str,
                      at: datetime | None = None, tz: str = DEFAULT_TIMEZONE,
                      incremental: bool = False) -> DataFrame:
    """Loads new snapshots, refreshes both marts over all history; returns the hour mart."""
    append_new_snapshots(spark, files, live_path, at)
    live = read_live_history(spark, live_path)
    history = archive_history.select(*HISTORY_COLUMNS).unionByName(
        live.select(*HISTORY_COLUMNS))
    if incremental:
        refresh_cycle_marts(spark, history, live, stop_times, marts_root, tz)
    else:
        build_marts(spark, history, stop_times, marts_root, tz)
    return read_hour_mart(spark, marts_root)
