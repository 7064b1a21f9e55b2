"""A table of the latest prediction per stop visit, merged batch by batch.

Merging is ``latest(current rows + batch)``: picking the maximum per visit is
idempotent, so replaying a batch or restarting after a stop leaves the table
unchanged.

A visit never spans service dates, so the table is split into buckets by a
hash of ``start_date``.  A merge rewrites only the buckets its batch touches
(a polling batch touches the few dates in service), writes them into a new
version folder together with a manifest naming the folder of every bucket,
and then makes that version current.  Untouched buckets are read from the
folders earlier versions wrote, and a failed merge leaves the previous version
current.  ``tables.retire_versions`` deletes the buckets that no kept version names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.time import epoch_ntz, seconds_between
from headway.operators.history import latest_prediction_per_visit
from headway.schemas import HISTORY_COLUMNS, TRIP_UPDATES
from headway.sources.tables import current_version, has_version, new_version, publish_version, read_manifest

LATEST = "latest_prediction_per_visit"
BUCKETS = 64


def bucket_of(start_date) -> F.Column:
    """The bucket of a service date (null dates share one bucket)."""
    return F.pmod(F.xxhash64(F.coalesce(start_date, F.lit(""))), F.lit(BUCKETS)).cast("int")


def _manifest(spark: SparkSession, table_root: str) -> dict[int, str]:
    if not has_version(spark, table_root):
        return {}
    return {r["bucket"]: r["path"] for r in read_manifest(spark, current_version(spark, table_root))}


def read_latest(spark: SparkSession, table_root: str) -> DataFrame:
    """The current latest-prediction table (all buckets)."""
    paths = sorted(_manifest(spark, table_root).values())
    if not paths:
        return spark.createDataFrame([], TRIP_UPDATES)
    return spark.read.schema(TRIP_UPDATES).parquet(*paths).select(*HISTORY_COLUMNS)


def merge_latest_batch(spark: SparkSession, batch: DataFrame, table_root: str) -> str:
    """Upserts one history batch into the latest-prediction table; returns the new version."""
    batch = batch.select(*HISTORY_COLUMNS).withColumn("bucket", bucket_of(F.col("start_date")))
    touched = sorted(r["bucket"] for r in batch.select("bucket").distinct().collect())
    manifest = _manifest(spark, table_root)
    old = [manifest[b] for b in touched if b in manifest]
    current = (spark.read.schema(TRIP_UPDATES).parquet(*old).select(*HISTORY_COLUMNS)
               if old else spark.createDataFrame([], TRIP_UPDATES))
    merged = latest_prediction_per_visit(current.unionByName(batch.drop("bucket")))
    version = new_version(table_root)
    (merged.withColumn("bucket", bucket_of(F.col("start_date")))
     .repartition("bucket").write.partitionBy("bucket").parquet(f"{version}/data"))
    for b in touched:
        manifest[b] = f"{version}/data/bucket={b}"
    entries = spark.createDataFrame(sorted(manifest.items()), "bucket int, path string")
    return publish_version(spark, {"manifest": entries}, table_root, version)


def load_batches(history: DataFrame, batches: int = 4) -> list[DataFrame]:
    """Splits history into ``batches`` consecutive ranges of ``ingested_at``.

    Boundaries are approximate quantiles of the load time (a handful of values
    on the driver); every row falls in exactly one range.
    """
    keyed = history.withColumn("_t", seconds_between(epoch_ntz(), F.col("ingested_at")))
    cuts = keyed.approxQuantile("_t", [i / batches for i in range(1, batches)], 0.001)
    cuts = sorted(set(c for c in cuts if c is not None))
    out = []
    lo = None
    for hi in cuts + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_t") > lo)
        if hi is not None:
            cond = cond & (F.col("_t") <= hi)
        out.append(keyed.where(cond).drop("_t"))
        lo = hi
    nulls = keyed.where(F.col("_t").isNull()).drop("_t")
    out[0] = out[0].unionByName(nulls)
    return out


def merge_latest_predictions(spark: SparkSession, history: DataFrame, table_root: str,
                             batches: int = 4) -> DataFrame:
    """Merges history into the latest-prediction table in load-time order; returns the table."""
    for batch in load_batches(history, batches):
        merge_latest_batch(spark, batch, table_root)
    return read_latest(spark, table_root)
