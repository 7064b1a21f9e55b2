"""Landed GTFS schedule archives: list, extract and parse their members.

Each archive is one zip.  Work is spread one archive per row: executors
open the zip with ``zipfile`` and parse CSV members with the ``csv`` module
(quoted commas, doubled quotes, line breaks, CRLF), emitting each record as
an array of values aligned to the file's standard columns by lower-cased
header name.  Spark then turns the array into columns and nulls the empty
fields and the null tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.schemas import SCHEDULE_COLUMNS

REQUIRED_MEMBERS = ["stops.txt", "trips.txt", "stop_times.txt"]

# Field texts read as missing, besides the empty field (the pandas defaults).
NULL_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

_MEMBERS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("member", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("complete", T.BooleanType()),
])

_RECORDS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("record_number", T.LongType()),
    T.StructField("values", T.ArrayType(T.StringType())),
])


def _time_column(archives: DataFrame) -> str:
    return "modificationTime" if "modificationTime" in archives.columns else "modification_time"


def _member_lister(required):
    def run(batches):
        import io
        import zipfile

        import pyarrow as pa
        for batch in batches:
            out = {"path": [], "modification_time": [], "member": [], "size_bytes": [],
                   "complete": []}
            cols = batch.to_pydict()
            for path, mtime, content in zip(cols["path"], cols["mtime"], cols["content"]):
                try:
                    infos = zipfile.ZipFile(io.BytesIO(content)).infolist()
                except zipfile.BadZipFile:
                    continue
                found = {i.filename: i.file_size for i in infos if i.filename in required}
                complete = len(found) == len(required)
                for name in required:
                    if name in found:
                        out["path"].append(path)
                        out["modification_time"].append(mtime)
                        out["member"].append(name)
                        out["size_bytes"].append(found[name])
                        out["complete"].append(complete)
            yield pa.RecordBatch.from_pydict(out, schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(_MEMBERS)
    return run


def list_schedule_members(archives: DataFrame) -> DataFrame:
    """One row per archive and required member present at its top level.

    Columns ``path, modification_time, member, size_bytes, complete``; an
    archive holding none of the required members gives no rows.
    """
    src = archives.select("path", F.col(_time_column(archives)).alias("mtime"), "content")
    return src.mapInArrow(_member_lister(list(REQUIRED_MEMBERS)), _MEMBERS)


def _csv_reader(members, columns):
    """CSV records of ``members``, each aligned to ``columns[member]`` by lower-cased header name."""
    def run(batches):
        import csv
        import io
        import zipfile

        import pyarrow as pa
        csv.field_size_limit(2 ** 31 - 1)
        for batch in batches:
            cols = batch.to_pydict()
            for path, content in zip(cols["path"], cols["content"]):
                try:
                    z = zipfile.ZipFile(io.BytesIO(content))
                except zipfile.BadZipFile:
                    continue
                names = set(z.namelist())
                for member in members:
                    if member not in names:
                        continue
                    stream = io.TextIOWrapper(z.open(member), encoding="utf-8-sig", newline="")
                    reader = csv.reader(stream)
                    reader = filter(None, reader)  # a blank line is no record
                    header = next(reader, None)
                    if header is None:
                        continue
                    position = {}
                    for i, name in enumerate(h.lower() for h in header):
                        position.setdefault(name, i)
                    picks = [position.get(c) for c in columns[member]]
                    out = {"path": [], "member": [], "record_number": [], "values": []}
                    for n, rec in enumerate(reader, start=1):
                        out["path"].append(path)
                        out["member"].append(member)
                        out["record_number"].append(n)
                        out["values"].append([rec[i] if i is not None and i < len(rec) else None
                                              for i in picks])
                        if len(out["path"]) >= 8192:
                            yield pa.RecordBatch.from_pydict(out, schema=schema)
                            out = {k: [] for k in out}
                    if out["path"]:
                        yield pa.RecordBatch.from_pydict(out, schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(_RECORDS)
    return run


def null_tokens_to_null(c) -> F.Column:
    """Null for an empty field or a whole-field null token; the text otherwise."""
    return F.when((c == F.lit("")) | c.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def _columns_of(member: str, columns=None) -> list[str]:
    return list(columns) if columns is not None else SCHEDULE_COLUMNS[member.removesuffix(".txt")]


def schedule_records(archives: DataFrame, members=REQUIRED_MEMBERS,
                     columns: dict | None = None) -> DataFrame:
    """CSV records of the given members of every archive, in one pass over the zips.

    Columns ``path, member, record_number, values``; ``values`` is aligned to
    the member's columns (``columns[member]``, default the standard columns
    of that file) by lower-cased header name, null where the header lacks one.
    """
    columns = {m: _columns_of(m, (columns or {}).get(m)) for m in members}
    return archives.select("path", "content").mapInArrow(
        _csv_reader(list(members), columns), _RECORDS)


def pick_columns(records: DataFrame, member: str, columns=None) -> DataFrame:
    """The records of one member as ``path`` plus its text columns, null tokens as null."""
    columns = _columns_of(member, columns)
    records = records.where(F.col("member") == member)
    return records.select("path", *[
        null_tokens_to_null(F.col("values")[i]).alias(c) for i, c in enumerate(columns)])


def read_schedule_member(archives: DataFrame, member: str, columns=None) -> DataFrame:
    """Records of ``member`` (such as ``stops.txt``) from every archive that holds it.

    Columns: ``path`` then ``columns`` (default: the standard columns of that
    file), matched by lower-cased header name; a column the header lacks is
    null.
    """
    return pick_columns(schedule_records(archives, [member], {member: columns} if columns else None),
                        member, columns)


def read_schedule_stops(archives: DataFrame) -> DataFrame:
    """``stops.txt`` of every archive, text columns named by the lower-cased header."""
    return read_schedule_member(archives, "stops.txt")


def read_schedule_trips(archives: DataFrame) -> DataFrame:
    """``trips.txt`` of every archive that has one."""
    return read_schedule_member(archives, "trips.txt")


def read_schedule_stop_times(archives: DataFrame) -> DataFrame:
    """``stop_times.txt`` of every archive; clock texts such as 25:30:00 stay text."""
    return read_schedule_member(archives, "stop_times.txt")


def extract_schedule_archives(archives: DataFrame, dest: str | None = None) -> DataFrame:
    """Required members per archive with sizes and completeness.

    With ``dest``, each archive's members are also written under
    ``dest/archive=<path>/member=<member>/`` as text, by Spark's writer, with
    the archive's full path in escaped form, so that feeds stay apart.
    Members are streamed line by line from the zip (one row per line, line
    breaks restored by the writer), so a large member never sits in memory
    or in one row.
    """
    listing = list_schedule_members(archives).select("path", "member", "size_bytes", "complete")
    if dest is not None:
        lines = archives.select("path", "content").mapInArrow(
            _member_lines(list(REQUIRED_MEMBERS)), _LINES)
        (lines.withColumnRenamed("path", "archive")
         .select("archive", "member", "line_number", "text")
         .sortWithinPartitions("archive", "member", "line_number")
         .drop("line_number")
         .write.partitionBy("archive", "member").option("lineSep", "\n").text(dest))
    return listing


_LINES = T.StructType([T.StructField("path", T.StringType()),
                       T.StructField("member", T.StringType()),
                       T.StructField("line_number", T.LongType()),
                       T.StructField("text", T.StringType())])


def _member_lines(members):
    """Lines of each member, streamed from the zip; a line keeps its ``\\r``."""
    def run(batches):
        import io
        import zipfile

        import pyarrow as pa
        for batch in batches:
            cols = batch.to_pydict()
            for path, content in zip(cols["path"], cols["content"]):
                try:
                    z = zipfile.ZipFile(io.BytesIO(content))
                except zipfile.BadZipFile:
                    continue
                names = set(z.namelist())
                for member in members:
                    if member not in names:
                        continue
                    out = {"path": [], "member": [], "line_number": [], "text": []}
                    stream = io.TextIOWrapper(z.open(member), encoding="utf-8",
                                              errors="replace", newline="\n")
                    for n, line in enumerate(stream, start=1):
                        out["path"].append(path)
                        out["member"].append(member)
                        out["line_number"].append(n)
                        out["text"].append(line[:-1] if line.endswith("\n") else line)
                        if len(out["path"]) >= 8192:
                            yield pa.RecordBatch.from_pydict(out, schema=schema)
                            out = {k: [] for k in out}
                    if out["path"]:
                        yield pa.RecordBatch.from_pydict(out, schema=schema)

    from pyspark.sql.pandas.types import to_arrow_schema
    schema = to_arrow_schema(_LINES)
    return run


def complete_archives(archives: DataFrame) -> DataFrame:
    """``path, modification_time`` of the archives that hold all required members."""
    return list_schedule_members(archives).where("complete").select("path", "modification_time").distinct()


def current_archives(archives: DataFrame,
                     members: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(current, rejected)``: per feed folder the newest complete archive; the incomplete ones.

    A feed is the text of ``path`` before its last ``/``; ties in
    modification time go to the greatest path.  ``members`` may pass a
    listing already made by ``list_schedule_members``.
    """
    if members is None:
        members = list_schedule_members(archives)
    per_archive = members.groupBy("path", "modification_time").agg(
        F.count(F.lit(1)).alias("members"))
    status = (archives.select("path", F.col(_time_column(archives)).alias("modification_time"))
              .join(per_archive.drop("modification_time"), "path", "left")
              .withColumn("complete", F.coalesce(F.col("members"), F.lit(0)) == len(REQUIRED_MEMBERS))
              .withColumn("feed", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)))
    rejected = status.where(~F.col("complete")).select("feed", "path", "modification_time")
    newest = (status.where("complete")
              .groupBy("feed")
              .agg(F.max(F.struct("modification_time", "path"))["path"].alias("path")))
    current = archives.join(newest.select("path"), "path", "left_semi")
    return current, rejected


def normalize_headers(df: DataFrame) -> DataFrame:
    """Column names lower-cased, with a leading byte-order mark removed."""
    return df.toDF(*[c.lstrip("﻿").strip().lower() for c in df.columns])


def read_schedule_csv(spark, path: str, multi_line: bool = True) -> DataFrame:
    """An extracted schedule CSV file (or folder of them): header names, every column text.

    Quoted fields keep commas, doubled quotes and line breaks.  ``multi_line``
    allows quoted line breaks but keeps each file in one task; turn it off for
    a very large ``stop_times.txt`` without quoted line breaks so Spark can
    split the file.  Empty fields and the null tokens become null.
    """
    df = (spark.read.option("header", "true").option("inferSchema", "false")
          .option("multiLine", str(multi_line).lower()).option("escape", '"')
          .option("encoding", "UTF-8").csv(path))
    df = normalize_headers(df)
    return df.select(*[null_tokens_to_null(F.col(c)).alias(c) for c in df.columns])
