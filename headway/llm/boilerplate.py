"""Removes lines that many sites share: menus, notices, stock phrases.

How many sites carry a line is counted by a HyperLogLog sketch for each line, which
merges in any order and stays small however often the line occurs. Only lines close to
the threshold, where the sketch may err, get an exact count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from headway.llm.shared import stored

MIN_SITES = 10
LOG_BUCKETS = 10


def _keys(text: Column) -> Column:
    """A hash for each line that has a word; white space around it does not count."""
    lines = F.transform(F.split(text, "\n"), lambda x: F.trim(F.translate(x, "\t\x0b\x0c\r", "    ")))
    return F.transform(F.filter(lines, lambda x: x != ""), lambda x: F.xxhash64(x))


def widespread_lines(docs: DataFrame, min_sites: int = MIN_SITES, log_buckets: int = LOG_BUCKETS) -> DataFrame:
    """Hashes (line) of the lines of ``docs`` (text, source) found on ``min_sites`` sites or more.

    Every text counts for its own site, copies on other sites included.
    """
    lines = docs.where("source is not null").select(
        "source", F.explode(F.array_distinct(_keys(F.col("text")))).alias("line"))
    spread = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg(
        F.col("source").cast("string"), F.lit(log_buckets))).alias("sites"))
    margin = 4 * 1.04 / 2 ** (log_buckets / 2) * min_sites + 1
    spread = stored(spread.where(F.col("sites") >= min_sites - margin))
    close = spread.where(F.col("sites") < min_sites + margin)
    exact = lines.join(close, "line", "left_semi").groupBy("line").agg(F.countDistinct("source").alias("sites"))
    return (spread.where(F.col("sites") >= min_sites + margin)
            .unionByName(exact.where(F.col("sites") >= min_sites)).select("line"))


def without_boilerplate(docs: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``docs`` (doc_id, text, source and any others) without cross-site lines in ``text``.

    Adds lines_removed. A text without any line of its own stays as it is, for
    near-duplicate removal to judge; any other loses all its cross-site lines, however
    much of it they are. Null texts stay null, blank lines stay, a null source counts as
    no site, repeated rows are treated alike, and no rows give no rows. A column
    lines_removed in the input is replaced.
    """
    docs = docs.drop("lines_removed")
    # The input is kept as one column, so that its names can't clash with those made here.
    rows = docs.select(F.struct("*").alias("document"), "text", F.xxhash64("doc_id", "text").alias("row"))
    found = (rows.select("row", F.explode(F.array_distinct(_keys(F.col("text")))).alias("line"))
             .join(widespread_lines(docs, min_sites), "line").groupBy("row").agg(F.collect_set("line").alias("wide")))
    kept = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains(
        F.col("wide"), F.xxhash64(F.trim(F.translate(x, "\t\x0b\x0c\r", "    ")))))
    cut = rows.join(found, "row", "left").withColumn("cut", F.when(F.col("wide").isNotNull(), F.array_join(kept, "\n")))
    changed = F.coalesce(F.trim(F.translate("cut", "\t\n\x0b\x0c\r", "     ")) != "", F.lit(False))
    text = F.when(changed, F.col("cut")).otherwise(F.col("text"))
    lines = lambda c: F.size(F.split(c, "\n"))
    return cut.select(
        *[(text if c == "text" else F.col("document")[c]).alias(c) for c in docs.columns],
        F.when(changed, lines("text") - lines("cut")).otherwise(0).alias("lines_removed"))


def run_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` without the lines that ten sources or more share."""
    return without_boilerplate(spark.read.parquet(f"{sf_dir}/documents.parquet"))
