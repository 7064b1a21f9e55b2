"""Landed JSON Lines batches: write, validate, quarantine and load.

A landed file holds the flattened records of one poll, one JSON object per
line.  Validation stays in the JVM: a line counts as one JSON object when
``from_json`` parses an array of the line and a closing object into exactly two
maps, the second being that object (which rejects blank lines, other JSON
values, cut-off text and trailing content).  For loading, the typed 12-field
parse must also report no corrupt record, and text fields must hold text.
"""

from __future__ import annotations

import functools
import operator
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.functions.time import utc_label
from headway.operators.joins import size_checked
from headway.schemas import FEED_COLUMNS, FEED_FIELDS
from headway.sources.tables import load_time

_CORRUPT = "_corrupt_record"
_TYPED = T.StructType(FEED_FIELDS.fields + [T.StructField(_CORRUPT, T.StringType())])
# Standard JSON only: Spark's parser otherwise also takes single quotes and NaN.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, **_STRICT}


def is_json_object(line) -> F.Column:
    """True when the text is exactly one JSON object, whatever its keys and values."""
    end = F.xxhash64(line).cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), line, F.lit(',{"end":"'), end, F.lit('"}]')),
                          T.ArrayType(T.MapType(T.StringType(), T.StringType())), _STRICT)
    return F.coalesce((F.size(wrapped) == 2) & F.get(wrapped, 0).isNotNull()
                      & (F.get(wrapped, 1)["end"] == end), F.lit(False))


def texts_are_text(line) -> F.Column:
    """True when every text field of a JSON object holds a string or null, or is missing."""
    value = F.try_parse_json(line)
    kinds = [F.schema_of_variant(F.try_variant_get(value, f"$.{f.name}", "variant"))
             for f in FEED_FIELDS.fields if isinstance(f.dataType, T.StringType)]
    return functools.reduce(operator.and_, [
        F.coalesce(k.isin("STRING", "VOID"), F.lit(True)) for k in kinds])


def parse_feed_line(line) -> F.Column:
    """The 12 feed fields of one line by key, plus ``_corrupt_record`` on a type mismatch."""
    return F.from_json(line, _TYPED, _JSON_OPTS)


def validated_lines(lines: DataFrame) -> DataFrame:
    """Adds ``rec`` (typed fields) and ``ok`` (an object whose values fit their types)."""
    parsed = lines.withColumn("rec", parse_feed_line(F.col("line")))
    return parsed.withColumn(
        "ok", is_json_object(F.col("line")) & F.col("rec").isNotNull()
        & F.col(f"rec.{_CORRUPT}").isNull() & texts_are_text(F.col("line")))


def quarantine_landing_lines(lines: DataFrame) -> DataFrame:
    """Distinct landed lines that are not exactly one JSON object, with their copy counts."""
    bad = lines.where(~is_json_object(F.col("line")))
    return bad.groupBy("file_name", "line_number").agg(
        F.first("line").alias("line"), F.count(F.lit(1)).alias("copies"))


def split_landed_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted rows, rejected files)`` of landed lines, each file all or nothing.

    A file is rejected when any of its lines is bad.  The per-file verdict is
    an aggregate (one row per file) joined back to the lines; the list of good
    files is broadcast when its measured size fits the broadcast limit, and the
    join is a sort-merge join (with AQE splitting a hot file) otherwise.
    """
    checked = validated_lines(lines)
    verdict = checked.groupBy("file_name").agg(
        F.min(F.col("ok").cast("int")).alias("all_ok"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(1 - F.col("ok").cast("int")).alias("bad_lines"))
    good = verdict.where(F.col("all_ok") == 1).select("file_name")
    rejected = verdict.where(F.col("all_ok") == 0).select("file_name", "lines", "bad_lines")
    accepted = checked.join(size_checked(good), "file_name", "left_semi")
    return accepted, rejected


def landed_records(accepted: DataFrame, at: datetime | None = None) -> DataFrame:
    """History rows of accepted lines, stamped with the load time."""
    return accepted.select(*[F.col(f"rec.{c}").alias(c) for c in FEED_COLUMNS]).withColumn(
        "ingested_at", F.lit(load_time(at)).cast("timestamp_ntz"))


def read_landed_lines(spark: SparkSession, path: str, glob: str = "*.jsonl") -> DataFrame:
    """Landed JSON Lines files under ``path`` as ``file_name, line`` rows."""
    return (spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
            .text(path)
            .select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))


def read_jsonl(spark: SparkSession, path: str) -> DataFrame:
    """Landed JSON Lines files with the 12-field schema and ``file_name``; a bad line fails."""
    lines = validated_lines(spark.read.option("pathGlobFilter", "*.jsonl").text(path).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")))
    checked = F.when(F.col("ok"), F.col("rec")).otherwise(
        F.raise_error(F.concat(F.lit("malformed line: "), F.col("line"))).cast(_TYPED))
    return lines.select("file_name", checked.alias("rec")).select(
        *[F.col(f"rec.{c}").alias(c) for c in FEED_COLUMNS], "file_name")


def write_jsonl(records: DataFrame, root: str) -> list[str]:
    """Writes flattened records as one ``trip_updates_LABEL.jsonl`` file per fetch label.

    ``records`` carries a ``label`` column and the 12 feed fields.  Spark writes
    each label's rows from one task (nulls written out as ``null``).  Records
    already landed under one of the labels are written again with the new ones.
    The driver then only renames files: the old file moves aside before the new
    one takes its name, and staged files go once every rename has succeeded.
    """
    spark = records.sparkSession
    staged = f"{root}/_staging-{uuid.uuid4().hex}"
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    base = jvm.org.apache.hadoop.fs.Path(staged)
    fs = base.getFileSystem(conf)

    def target(label: str):
        return jvm.org.apache.hadoop.fs.Path(f"{root}/trip_updates_{label}.jsonl")

    def stage(rows: DataFrame, folder: str) -> dict:
        """Writes one file per label under ``folder`` and returns the files by label."""
        (rows.select("label", *FEED_COLUMNS).repartition("label").write.partitionBy("label")
         .option("ignoreNullFields", "false").option("maxRecordsPerFile", 0).json(folder))
        found = {}
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(folder)):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("label="):
                parts = [s.getPath() for s in fs.listStatus(status.getPath())
                         if s.getPath().getName().startswith("part-")]
                if len(parts) != 1:
                    raise RuntimeError(f"{len(parts)} files for {name} in {folder}")
                found[name[len("label="):]] = parts[0]
        return found

    def move(source, to) -> None:
        if not fs.rename(source, to):
            raise RuntimeError(f"could not rename {source} to {to}")

    files = stage(records, f"{staged}/new")
    landed = [label for label in files if fs.exists(target(label))]
    if landed:
        kept = read_jsonl(spark, [str(target(label)) for label in landed]).withColumn(
            "label", F.regexp_extract("file_name", r"^trip_updates_(.*)\.jsonl$", 1))
        new = spark.read.schema(FEED_FIELDS).json([str(files[label]) for label in landed]).withColumn(
            "label", F.regexp_extract(F.col("_metadata.file_path"), "label=([^/]*)/", 1))
        files |= stage(kept.drop("file_name").unionByName(new), f"{staged}/merged")
    for label in landed:
        move(target(label), jvm.org.apache.hadoop.fs.Path(f"{staged}/old-{label}"))
    for label, file in files.items():
        move(file, target(label))
    fs.delete(base, True)
    return [str(target(label)) for label in files]


def fetch_labels(snapshots: DataFrame) -> DataFrame:
    """Adds ``label``, the UTC fetch time as ``yyyyMMdd'T'HHmmss'Z'``."""
    return snapshots.withColumn("label", utc_label(F.col("fetched_at")))
