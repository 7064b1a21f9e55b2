"""Landed GTFS-realtime snapshots: scan, decode and flatten.

A snapshot is one binary ``FeedMessage`` per poll.  Scanning uses Spark's
``binaryFile`` source with an explicit schema; decoding runs the protobuf
runtime inside ``mapInArrow`` so whole files move as Arrow batches and never
through the driver.  The decoder emits one row per file (with its entities as
a nested array), so undecodable files are reported next to the good ones;
``explode`` then gives entities and stop-time updates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.schemas import BINARY_FILE, DECODED_SNAPSHOT, FEED_COLUMNS
from headway.sources.gtfs_realtime import codec


def scan_feed_snapshots(spark: SparkSession, path: str, glob: str = "*.pb") -> DataFrame:
    """Landed snapshot files under ``path`` as ``path, modificationTime, length, content``."""
    return (spark.read.format("binaryFile").schema(BINARY_FILE)
            .option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .load(path))


def as_snapshots(files: DataFrame) -> DataFrame:
    """Normalizes a table of landed files to ``path, length, fetched_at, content``.

    Accepts both the ``binaryFile`` column names and a stored table whose
    time column is ``modification_time``.
    """
    when = "modificationTime" if "modificationTime" in files.columns else "modification_time"
    return files.select("path", "length", F.col(when).cast("timestamp").alias("fetched_at"),
                        "content")


# Decoded files are passed on once their input adds up to this many bytes.
FLUSH_BYTES = 4 << 20
# Entities are Python objects only in groups of this many; these take some fifty times their input.
ENTITY_GROUP = 200


def _decoder(arrow_schema):
    """Returns a ``mapInArrow`` function that decodes snapshot batches, one row per file."""
    build_classes, entity_row = codec()
    flush_bytes, group = FLUSH_BYTES, ENTITY_GROUP

    def decode(batches):
        import pyarrow as pa

        feed_cls = build_classes()["FeedMessage"]
        entities_type = arrow_schema.field("entities").type
        entity_type = entities_type.value_type

        def entities_of(content):
            msg = feed_cls()
            msg.ParseFromString(content)
            if not msg.HasField("header"):
                raise ValueError("no feed header")
            return pa.concat_arrays([pa.array([], entity_type)] + [
                pa.array([entity_row(e) for e in msg.entity[at:at + group]], entity_type)
                for at in range(0, len(msg.entity), group)])

        def flushed(files, parts):
            # A null offset makes the list that starts there null.
            offsets, end = [], 0
            for part in parts:
                offsets.append(None if part is None else end)
                end += 0 if part is None else len(part)
            values = pa.concat_arrays([pa.array([], entity_type)] + [p for p in parts if p is not None])
            lists = pa.ListArray.from_arrays(pa.array(offsets + [end], pa.int32()), values).cast(entities_type)
            columns = [pa.array(c, arrow_schema.field(i).type) for i, c in enumerate(zip(*files))]
            return pa.RecordBatch.from_arrays([*columns, lists], schema=arrow_schema)

        files, parts, pending = [], [], 0
        for batch in batches:
            # One file at a time becomes Python bytes, however many the batch holds.
            for row in range(batch.num_rows):
                path, length, fetched, content = (batch.column(c)[row].as_py()
                                                  for c in ("path", "length", "fetched_at", "content"))
                if pending >= flush_bytes:
                    yield flushed(files, parts)
                    files, parts, pending = [], [], 0
                pending += len(content or b"")
                try:
                    parts.append(entities_of(content))
                    files.append((path, length, fetched, True, None))
                except Exception as exc:  # bytes that do not parse, text that is not UTF-8, numbers out of range
                    parts.append(None)
                    files.append((path, length, fetched, False, f"{type(exc).__name__}: {exc}"))
        if files:
            yield flushed(files, parts)

    return decode


def decode_snapshots(files: DataFrame) -> DataFrame:
    """One row per landed file: ``path, length, fetched_at, decoded, error, entities``.

    ``entities`` is null for a file that does not decode and an empty list for
    a valid feed without entities.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    return as_snapshots(files).mapInArrow(_decoder(to_arrow_schema(DECODED_SNAPSHOT)),
                                          DECODED_SNAPSHOT)


def decode_feed(files: DataFrame) -> DataFrame:
    """One nested row per entity of each decodable file, with the file's path and length."""
    snaps = decode_snapshots(files).where("decoded")
    return snaps.select("path", "length", F.explode("entities").alias("e")).select(
        "path", "length", "e.*")


def flatten_feed(entities: DataFrame) -> DataFrame:
    """One row per stop-time update of each entity with a trip update, trip fields repeated."""
    rows = (entities.where("has_trip_update")
            .select("*", F.explode("stop_time_updates").alias("u")))
    return rows.select(
        "trip_id", "route_id", "direction_id", "start_date", "start_time", "vehicle_id",
        F.col("u.stop_id").alias("stop_id"), F.col("u.stop_sequence").alias("stop_sequence"),
        F.col("u.arrival_time").alias("arrival_time"),
        F.col("u.departure_time").alias("departure_time"),
        F.col("u.schedule_relationship").alias("schedule_relationship"),
        "feed_timestamp",
    ).select(*FEED_COLUMNS)


def flatten_snapshots(snapshots: DataFrame) -> DataFrame:
    """Flattened feed records of every decodable file, keeping ``path`` and ``fetched_at``."""
    ents = (snapshots.where("decoded")
            .select("path", "fetched_at", F.explode("entities").alias("e"))
            .select("path", "fetched_at", "e.*"))
    rows = ents.where("has_trip_update").select(
        "*", F.explode("stop_time_updates").alias("u"))
    return rows.select(
        "path", "fetched_at",
        "trip_id", "route_id", "direction_id", "start_date", "start_time", "vehicle_id",
        F.col("u.stop_id").alias("stop_id"), F.col("u.stop_sequence").alias("stop_sequence"),
        F.col("u.arrival_time").alias("arrival_time"),
        F.col("u.departure_time").alias("departure_time"),
        F.col("u.schedule_relationship").alias("schedule_relationship"),
        "feed_timestamp",
    )


def ingest_counts(files: DataFrame) -> DataFrame:
    """Per landed file: size, whether it decoded, entities and stop-time records."""
    snaps = decode_snapshots(files)
    records = F.aggregate(
        F.col("entities"), F.lit(0).cast("long"),
        lambda acc, e: acc + F.when(e["has_trip_update"], F.size(e["stop_time_updates"]))
        .otherwise(F.lit(0)).cast("long"))
    return snaps.select(
        "path", "length", "decoded",
        F.when(F.col("decoded"), F.size("entities").cast("long")).alias("entities"),
        F.when(F.col("decoded"), records).alias("records"),
    )

