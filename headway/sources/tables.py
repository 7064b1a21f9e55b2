"""Tables on shared storage: history appends, versioned replacement, workspaces.

No transactional table format is assumed.  Appends are plain Parquet
appends (loading a batch twice doubles it, as a plain insert does).  Tables
that are replaced whole are written to a fresh version folder and then made
current by adding a line to a pointer table, so readers switch to a complete
new version at once and a failed write leaves the old version current.
``retire_versions`` frees the storage of versions that newer ones replace.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import HISTORY_COLUMNS, TRIP_UPDATES

_POINTER = "_current"
# Version folders that this process published; no others are ever deleted.
_published: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared scratch folder: ``spark.checkpoint.dir``, else the warehouse dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/headway/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def load_time(at: datetime | None = None) -> datetime:
    """The load time as a naive UTC wall-clock value (``timestamp_ntz``)."""
    if at is None:
        at = datetime.now(timezone.utc)
    if at.tzinfo is not None:
        at = at.astimezone(timezone.utc).replace(tzinfo=None)
    return at


def stamp_ingested_at(df: DataFrame, at: datetime | None = None) -> DataFrame:
    """Adds ``ingested_at``, the load time, as ``timestamp_ntz``."""
    return df.withColumn("ingested_at", F.lit(load_time(at)).cast("timestamp_ntz"))


def conform_history(df: DataFrame) -> DataFrame:
    """Selects and casts the 13 history columns, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIP_UPDATES.fields])


def create_history_table(spark: SparkSession, path: str) -> None:
    """Creates the history table at ``path`` if it is missing (an empty append)."""
    spark.createDataFrame([], TRIP_UPDATES).write.mode("append").parquet(path)


def append_trip_updates(df: DataFrame, path: str) -> None:
    """Appends rows to the history table by name, keeping duplicates."""
    conform_history(df).write.mode("append").parquet(path)


def read_history(spark: SparkSession, *paths: str) -> DataFrame:
    """The history tables at ``paths`` as one DataFrame of the 13 columns."""
    df = spark.read.schema(TRIP_UPDATES).parquet(*paths)
    return df.select(*HISTORY_COLUMNS)


def new_version(root: str) -> str:
    """A fresh version folder under ``root``; names sort by creation time."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{root}/v-{stamp}-{uuid.uuid4().hex[:6]}"


def publish_version(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                    version: str | None = None) -> str:
    """Writes each table under a new version folder of ``root``, then makes it current.

    Returns the version folder.  The version is made current last, by adding
    a one-line file to ``root/_current``; readers take the newest entry, so
    they see either the old set of tables or the complete new one, and
    nothing is deleted.  A table named ``manifest`` lists, in its column
    ``path``, folders of earlier versions that this one still needs.
    """
    version = version or new_version(root)
    for name, df in tables.items():
        df.write.parquet(f"{version}/{name}")
    spark.createDataFrame([(version,)], "value string").coalesce(1) \
        .write.mode("append").text(f"{root}/{_POINTER}")
    _published.add(version)
    return version


def _files(spark: SparkSession, folder: str):
    """The Hadoop path of a folder and the file system that holds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def stored_versions(spark: SparkSession, root: str, name: str = "") -> list[str]:
    """Published versions of ``root`` that are still stored, oldest first; with ``name``, those with that table."""
    versions = sorted({r.value for r in spark.read.text(f"{root}/{_POINTER}").collect()})
    return [v for v in versions if (files := _files(spark, f"{v}/{name}"))[1].exists(files[0])]


def read_manifest(spark: SparkSession, version: str) -> list:
    """Rows of the version's ``manifest``, none if it has no such table."""
    path, files = _files(spark, f"{version}/manifest")
    return spark.read.parquet(f"{version}/manifest").collect() if files.exists(path) else []


def retire_versions(spark: SparkSession, root: str, keep: int = 1) -> list[str]:
    """Deletes all but the newest ``keep`` versions under ``root``; returns the versions still stored.

    Folders that a kept version's ``manifest`` names stay.  Only versions that
    this process published are deleted, never what it finds in storage, so a
    scheduler that starts a process for each refresh keeps theirs.  A reader
    still busy with a retired version fails; ``keep`` leaves it time.
    """
    if keep < 1:
        raise ValueError("at least one version must be kept")
    versions = stored_versions(spark, root)
    needed = {r["path"] for v in versions[-keep:] for r in read_manifest(spark, v)}

    def retire(folder: str) -> None:
        path, files = _files(spark, folder)
        if folder in needed:
            return
        if any(n.startswith(f"{folder}/") for n in needed):
            for child in files.listStatus(path):
                retire(f"{folder}/{child.getPath().getName()}")
        else:
            files.delete(path, True)

    for version in versions[:-keep]:
        if version in _published:
            retire(version)
    return stored_versions(spark, root)


def current_version(spark: SparkSession, root: str) -> str:
    """The newest version folder registered under ``root``."""
    return spark.read.text(f"{root}/{_POINTER}").agg(F.max("value")).first()[0]


def _missing(exc: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path)
        return True
    except Exception as exc:
        if _missing(exc):
            return False
        raise


def has_version(spark: SparkSession, root: str) -> bool:
    """Whether any version has been published under ``root``."""
    try:
        return current_version(spark, root) is not None
    except Exception as exc:
        if _missing(exc):
            return False
        raise


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` of the current version under ``root``."""
    return spark.read.parquet(f"{current_version(spark, root)}/{name}")


def save_bucketed(df: DataFrame, table: str, buckets: int,
                  keys: tuple[str, ...] = ("trip_id", "stop_id")) -> None:
    """Appends ``df`` to catalog table ``table``, bucketed and sorted on the join keys.

    When both the history and the schedule are stored this way with the same
    number of buckets, the sort-merge join between them reads matching
    buckets side by side and shuffles neither input: the layout for a
    schedule too large to broadcast.
    """
    (df.write.mode("append").format("parquet")
     .bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(table))
