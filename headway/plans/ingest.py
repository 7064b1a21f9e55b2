"""Loading jobs: snapshots or landed JSON Lines into the prediction history."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from headway.schemas import FEED_COLUMNS
from headway.sources.feed import decode_snapshots, flatten_snapshots
from headway.sources.landing import (
    fetch_labels, landed_records, quarantine_landing_lines, split_landed_files, write_jsonl,
    read_jsonl, read_landed_lines,
)
from headway.sources.tables import append_trip_updates, read_history, stamp_ingested_at


log = logging.getLogger(__name__)


@dataclass
class LoadResult:
    """What a load wrote: the history table's rows, the rejected inputs and the rows appended."""
    rows: DataFrame
    rejected: DataFrame
    appended: int = 0


def _append_observed(rows: DataFrame, history_path: str, name: str) -> int:
    """Appends ``rows`` and returns how many were written, counted during the write itself."""
    seen = Observation(name)
    append_trip_updates(rows.observe(seen, F.count(F.lit(1)).alias("rows")), history_path)
    appended = int(seen.get.get("rows", 0))
    log.info("%s: appended %d rows to %s", name, appended, history_path)
    return appended


def ingest_feed_snapshots(spark: SparkSession, files: DataFrame, history_path: str,
                          at: datetime | None = None,
                          rejects_path: str | None = None) -> LoadResult:
    """Decodes landed snapshots, flattens them and appends them to the history table.

    The append creates the table when it is missing, even with no rows.  A
    file that does not decode adds no rows; its path and error are appended
    to ``rejects_path`` when given.  Duplicates are kept.  The decoded
    snapshots are persisted once so the rows and the reject report share one
    decode.
    """
    snaps = decode_snapshots(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = stamp_ingested_at(flatten_snapshots(snaps).select(*FEED_COLUMNS), at)
        appended = _append_observed(rows, history_path, "snapshot_load")
        rejected = snaps.where(~F.col("decoded")).select("path", "length", "error")
        if rejects_path is not None:
            rejected.write.mode("append").parquet(rejects_path)
            rejected = spark.read.parquet(rejects_path)
        else:
            rejected = rejected.cache()
            rejected.count()
    finally:
        snaps.unpersist()
    return LoadResult(read_history(spark, history_path), rejected, appended)


def land_feed_as_jsonl(spark: SparkSession, files: DataFrame, landing_root: str) -> DataFrame:
    """Writes each decodable snapshot as ``trip_updates_<UTC fetch time>.jsonl``.

    Returns the written records read back, with ``file_name``.
    """
    records = fetch_labels(flatten_snapshots(decode_snapshots(files)))
    write_jsonl(records, landing_root)
    return read_back_jsonl(spark, landing_root)


def read_back_jsonl(spark: SparkSession, landing_root: str) -> DataFrame:
    """Landed JSON Lines files under ``landing_root`` as ``file_name`` plus the 12 fields."""
    return read_jsonl(spark, landing_root).select("file_name", *FEED_COLUMNS)


def load_landed_jsonl(spark: SparkSession, lines: DataFrame, history_path: str,
                      at: datetime | None = None,
                      rejects_path: str | None = None) -> LoadResult:
    """Appends landed JSON Lines to the history, each file all or nothing.

    ``lines`` has ``file_name`` and ``line`` (see ``read_landed_lines``).  Files
    with any bad line are left out and, with ``rejects_path``, reported there.
    """
    accepted, rejected = split_landed_files(lines)
    appended = _append_observed(landed_records(accepted, at), history_path, "jsonl_load")
    if rejects_path is not None:
        rejected.write.mode("append").parquet(rejects_path)
        rejected = spark.read.parquet(rejects_path)
    return LoadResult(read_history(spark, history_path), rejected, appended)


def load_landed_folder(spark: SparkSession, landing_root: str, history_path: str,
                       at: datetime | None = None,
                       rejects_path: str | None = None) -> LoadResult:
    """``load_landed_jsonl`` over the ``*.jsonl`` files of a landing folder."""
    return load_landed_jsonl(spark, read_landed_lines(spark, landing_root), history_path, at,
                             rejects_path)


def quarantine_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Writes the bad landed lines to ``quarantine_path`` and returns them from there."""
    quarantine_landing_lines(lines).write.mode("append").parquet(quarantine_path)
    return lines.sparkSession.read.parquet(quarantine_path)
