"""Model refresh: publish the staging and core models, replace both marts.

Both marts come from one scored plan: predictions are scored once and
reduced to ``(route_id, scheduled_hour, delay) -> n``, which is written as a
table (cutting the lineage, and small: routes x hours x distinct delays).
The route and hour marts are then aggregated from it and published
together as a new version.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway import DEFAULT_TIMEZONE
from headway.operators.marts import order_by_hour, order_worst_first
from headway.operators.measures import delay_counts, measures_from_counts
from headway.operators.performance import int_trip_performance, schedule_fits_broadcast, score_predictions
from headway.operators.quality import quality_report
from headway.operators.staging import stg_stop_times, stg_stops, stg_trip_updates, stg_trips
from headway.sources.tables import (
    current_version, has_version, new_version, publish_version, read_current, read_manifest, shared_root,
)

ROUTE_MART = "on_time_performance_by_route"
HOUR_MART = "on_time_performance_by_hour"
# All models, each after those that it is built from.
MODELS = {
    "stg_trip_updates": [],
    "stg_stop_times": [],
    "stg_stops": [],
    "stg_trips": [],
    "int_trip_performance": ["stg_trip_updates", "stg_stop_times"],
    ROUTE_MART: ["int_trip_performance"],
    HOUR_MART: ["int_trip_performance"],
}


def publish_models(updates: DataFrame, stop_times: DataFrame, stops: DataFrame | None = None,
                   trips: DataFrame | None = None, tz: str = DEFAULT_TIMEZONE,
                   broadcast: bool | None = None) -> None:
    """Registers the staging models and ``int_trip_performance`` as session views."""
    stg_trip_updates(updates, tz).createOrReplaceTempView("stg_trip_updates")
    stg_stop_times(stop_times).createOrReplaceTempView("stg_stop_times")
    if stops is not None:
        stg_stops(stops).createOrReplaceTempView("stg_stops")
    if trips is not None:
        stg_trips(trips).createOrReplaceTempView("stg_trips")
    score_predictions(updates, stop_times, tz, broadcast=broadcast) \
        .createOrReplaceTempView("int_trip_performance")


CUBE_KEYS = ["route_id", "scheduled_hour"]


def delay_cube(updates: DataFrame, stop_times: DataFrame, tz: str = DEFAULT_TIMEZONE,
               broadcast: bool | None = None) -> DataFrame:
    """``route_id, scheduled_hour, delay, n``: how many scored predictions share each delay."""
    scored = score_predictions(updates, stop_times, tz, extra=["scheduled_hour"],
                               broadcast=broadcast)
    return delay_counts(scored, CUBE_KEYS)


def publish_cube(spark: SparkSession, cube: DataFrame, marts_root: str,
                 meta: DataFrame | None = None) -> str:
    """Writes the cube, derives both marts from it and publishes them as one new version."""
    version = new_version(marts_root)
    cube.write.parquet(f"{version}/delay_counts")
    cube = spark.read.parquet(f"{version}/delay_counts")
    by_route = cube.groupBy("route_id", "delay").agg(F.sum("n").alias("n"))
    by_hour = cube.groupBy("scheduled_hour", "delay").agg(F.sum("n").alias("n"))
    tables = {
        ROUTE_MART: measures_from_counts(by_route, ["route_id"]),
        HOUR_MART: measures_from_counts(by_hour, ["scheduled_hour"]),
    }
    if meta is not None:
        tables["meta"] = meta
    return publish_version(spark, tables, marts_root, version)


def build_marts(spark: SparkSession, updates: DataFrame, stop_times: DataFrame, marts_root: str,
                tz: str = DEFAULT_TIMEZONE, meta: DataFrame | None = None,
                broadcast: bool | None = None) -> str:
    """Scores all history once and publishes both marts as one new version under ``marts_root``."""
    return publish_cube(spark, delay_cube(updates, stop_times, tz, broadcast), marts_root, meta)


def schedule_fingerprint(stop_times: DataFrame) -> str:
    """An order-independent fingerprint of the schedule rows (count and hash sum)."""
    cols = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in stop_times.columns]
    row = stop_times.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("hash")).first()
    return f"{row['rows']}:{row['hash']}"


def published_meta(spark: SparkSession, marts_root: str):
    """``(version, meta row)`` of the current mart version; ``(None, None)`` before the first."""
    if not has_version(spark, marts_root):
        return None, None
    version = current_version(spark, marts_root)
    try:
        return version, spark.read.parquet(f"{version}/meta").first()
    except Exception:
        return version, None


def extended_cube(spark: SparkSession, version: str, rows: DataFrame, stop_times: DataFrame,
                  tz: str = DEFAULT_TIMEZONE, broadcast: bool | None = None) -> DataFrame:
    """The cube published in ``version`` plus the cube of ``rows``."""
    return (spark.read.parquet(f"{version}/delay_counts")
            .unionByName(delay_cube(rows, stop_times, tz, broadcast))
            .groupBy(*CUBE_KEYS, "delay").agg(F.sum("n").alias("n")))


def update_marts(spark: SparkSession, batch: DataFrame, batch_id: int, history: DataFrame,
                 stop_times: DataFrame, marts_root: str, fingerprint: str,
                 tz: str = DEFAULT_TIMEZONE, broadcast: bool | None = None) -> str | None:
    """Adds one history batch to the published cube, or rebuilds it from all history.

    The cube is additive while the schedule stays the same, so the batch's own
    cube is added to the previous one.  The whole history is re-scored when
    the schedule fingerprint changed (old predictions are re-scored against the
    new schedule) or when the previous version is not the batch just before
    this one.  A batch already included is skipped, so replays count once.
    """
    meta = spark.createDataFrame([(fingerprint, batch_id)],
                                 "schedule_fingerprint string, last_batch_id long")
    version, prev = published_meta(spark, marts_root)
    if prev is not None and "last_batch_id" in prev.asDict():
        if prev["last_batch_id"] >= batch_id:
            return None
        if prev["schedule_fingerprint"] == fingerprint and prev["last_batch_id"] == batch_id - 1:
            return publish_cube(
                spark, extended_cube(spark, version, batch, stop_times, tz, broadcast),
                marts_root, meta)
    return build_marts(spark, history, stop_times, marts_root, tz, meta, broadcast)


def read_route_mart(spark: SparkSession, marts_root: str) -> DataFrame:
    """The published route mart, worst first."""
    return order_worst_first(read_current(spark, marts_root, ROUTE_MART))


def read_hour_mart(spark: SparkSession, marts_root: str) -> DataFrame:
    """The published hour mart, by hour."""
    return order_by_hour(read_current(spark, marts_root, HOUR_MART))


def refresh_models(spark: SparkSession, updates: DataFrame, stop_times: DataFrame,
                   stops: DataFrame, trips: DataFrame, marts_root: str,
                   tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Publishes all seven models over all history and the current schedule.

    Returns the route mart.  Nothing is incremental, so a rerun with no new
    data gives the same rows.
    """
    broadcast = schedule_fits_broadcast(stop_times)
    publish_models(updates, stop_times, stops, trips, tz, broadcast)
    build_marts(spark, updates, stop_times, marts_root, tz, broadcast=broadcast)
    return read_route_mart(spark, marts_root)


def read_shared_model(spark: SparkSession, name: str, schema: str = "analytics") -> DataFrame:
    """Model ``name`` as last published to ``schema``, from any session on the same storage."""
    paths = {r["model_name"]: r["path"] for r in read_manifest(
        spark, current_version(spark, f"{shared_root(spark)}/headway/{schema}"))}
    if name not in paths:
        raise LookupError(f"no model {name} has been published to {schema}")
    return spark.read.parquet(paths[name])


def write_models(updates: DataFrame, stop_times: DataFrame, stops: DataFrame, trips: DataFrame, version: str,
                 tz: str = DEFAULT_TIMEZONE) -> None:
    """Writes all seven models under a version folder that no reader looks at yet.

    Predictions are scored once; both marts are built from the stored core model.
    """
    int_trip_performance(updates, stop_times, tz).write.parquet(f"{version}/int_trip_performance")
    scored = (updates.sparkSession.read.parquet(f"{version}/int_trip_performance")
              .withColumn("scheduled_hour", F.hour("scheduled_arrival_timestamp")))
    for name, model in {
        "stg_trip_updates": stg_trip_updates(updates, tz),
        "stg_stop_times": stg_stop_times(stop_times),
        "stg_stops": stg_stops(stops),
        "stg_trips": stg_trips(trips),
        ROUTE_MART: order_worst_first(measures_from_counts(delay_counts(scored, ["route_id"]), ["route_id"])),
        HOUR_MART: order_by_hour(measures_from_counts(delay_counts(scored, ["scheduled_hour"]), ["scheduled_hour"])),
    }.items():
        model.write.parquet(f"{version}/{name}")


def _publish_models(spark: SparkSession, root: str, version: str, paths: dict[str, str]) -> None:
    """Makes a version current in which each model is read from its path."""
    manifest = spark.createDataFrame(sorted(paths.items()), "model_name string, path string")
    publish_version(spark, {"manifest": manifest}, root, version)


def publish_shared_models(spark: SparkSession, updates: DataFrame, stop_times: DataFrame, stops: DataFrame,
                          trips: DataFrame, schema: str = "analytics", tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """Publishes all seven models to ``schema``, a folder on shared storage, in place of earlier ones.

    Readers see the old models until all new ones are complete. Returns model_name and
    row_count, counted from a session of its own.
    """
    root = f"{shared_root(spark)}/headway/{schema}"
    version = new_version(root)
    write_models(updates, stop_times, stops, trips, version, tz)
    _publish_models(spark, root, version, {name: f"{version}/{name}" for name in MODELS})
    reader = spark.newSession()
    return spark.createDataFrame([(name, read_shared_model(reader, name, schema).count()) for name in MODELS],
                                 "model_name string, row_count long")


def publish_checked_models(spark: SparkSession, updates: DataFrame, stop_times: DataFrame, stops: DataFrame,
                           trips: DataFrame, schema: str = "analytics", tz: str = DEFAULT_TIMEZONE) -> DataFrame:
    """As ``publish_shared_models``, but holds back models whose declared checks fail.

    A failed check also holds back the models built from the one that it is declared on.
    Readers of a held-back model keep the rows last published. The results of the checks are
    stored with the version as ``quality_checks``. Returns one row per model: model_name,
    failed_checks, published and row_count, the rows of the rebuilt model.
    """
    root = f"{shared_root(spark)}/headway/{schema}"
    version = new_version(root)
    write_models(updates, stop_times, stops, trips, version, tz)
    built = {name: spark.read.parquet(f"{version}/{name}") for name in MODELS}
    quality_report(built).write.parquet(f"{version}/quality_checks")
    failed = Counter(r.model for r in spark.read.parquet(f"{version}/quality_checks").where("not passed").collect())
    for name, sources in MODELS.items():
        failed[name] += sum(failed[source] for source in sources)
    before = read_manifest(spark, current_version(spark, root)) if has_version(spark, root) else []
    paths = {r["model_name"]: r["path"] for r in before}
    paths.update({name: f"{version}/{name}" for name in MODELS if not failed[name]})
    _publish_models(spark, root, version, paths)
    return spark.createDataFrame([(name, failed[name], not failed[name], built[name].count()) for name in MODELS],
                                 "model_name string, failed_checks long, published boolean, row_count long")
