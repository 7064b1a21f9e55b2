"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, written and read again as
Parquet, and returns documents with the same columns; the last returns sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.llm import boilerplate, decontamination, packing, quality, simhash
from headway.llm.shared import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from all labels, does not reject."""
    model = quality.learn(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return docs.where(quality.score_of(F.col("text"), model) >= quality.CUTOFF)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, less the lines that many sources share; n_chars follows the text."""
    cut = boilerplate.without_boilerplate(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def _with_keys(docs: DataFrame) -> DataFrame:
    """Each document as one column, so that no name can clash, with two hashes of its id and text.

    Ids may be missing or repeat, and one hash of 64 bits is not enough to tell all texts of a large corpus apart.
    """
    return docs.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("key"),
                       F.xxhash64(F.lit(1), "doc_id", "text").alias("second"), "text")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies; of repeated rows, one. Texts without words are one group."""
    keyed = _with_keys(docs)
    groups = simhash.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"),
                                     simhash.SHINGLE_WORDS, simhash.DISTANCE)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key"))
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key", "second"]).select("document.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark; null and empty texts hold none."""
    keyed = _with_keys(docs).withColumn("both", F.concat_ws(" ", "key", "second"))
    leaks = decontamination.contaminated(keyed.select(F.col("both").alias("doc_id"), "text"),
                                         spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return keyed.join(leaks.select(F.col("doc_id").alias("both")), "both", "left_anti").select("document.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the remaining documents, packed into sequences of a fixed number of tokens."""
    return packing.packed_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_boilerplate),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmarks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` of a folder and returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
