"""Mixes sources to target weights in blocks of equal length.

Blocks are awarded by Sainte-Laguë's rule, to the highest of the quotients target / 1,
target / 3, target / 5 and so on: first to sources, then to the shards of each source.
In a shard, documents lie end to end in seeded order and the awarded number of blocks is
drawn from them, so that long documents may be taken in part.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from headway.llm.shared import stored

BLOCK_WORDS = 64
SHARD_WORDS = 1 << 18
MOST_SHARDS = 1 << 16
MOST_REPEATS = 2
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)


def words_in(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: int = MOST_REPEATS) -> np.ndarray:
    """``total`` shared by weight, no share above ``most`` times its size; the excess is shared again."""
    limits, open_ = most * sizes.astype(float), weights > 0
    out = np.zeros(len(sizes))
    while open_.any():
        share = (total - out[~open_].sum()) / weights[open_].sum() * weights
        above = open_ & (share > limits)
        if not above.any():
            out[open_] = share[open_]
            break
        out[above], open_ = limits[above], open_ & ~above
    return out


def awarded(votes: np.ndarray, most: np.ndarray, seats: int) -> np.ndarray:
    """Seats by the highest quotients votes / (2 seats + 1), at most ``most`` each; ties go to the first.

    All quotients above a bound are awarded at once. Halving finds the lowest bound that does
    not award too many; seats left after that belong to equal quotients just below it.
    """
    def above(bound):
        return np.minimum(most, np.floor((votes / bound + 1) / 2)).astype(np.int64) if bound else most * (votes > 0)

    seats = min(seats, int(most[votes > 0].sum()))
    if seats <= 0:
        return np.zeros(len(votes), np.int64)
    low, high = 0.0, 2 * float(votes.max())
    for _ in range(100):
        middle = (low + high) / 2
        if middle in (low, high):
            break
        low, high = (low, middle) if above(middle).sum() <= seats else (middle, high)
    got = above(high)
    got[np.flatnonzero(above(low) > got)[:seats - int(got.sum())]] += 1
    return got


def _blocks(words: np.ndarray, block_words: int) -> np.ndarray:
    return -(-words // block_words)


def _drawn(batches, block_words: int, seed: int):
    """Spans of documents that arrive shard by shard, in order; a document may last over several blocks."""
    shard = None
    for batch in batches:
        columns = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in
                   ("part", "shard", "size", "shard_words", "quota")}
        names = batch.column("part").to_pylist()
        change = np.r_[True, (columns["part"][1:] != columns["part"][:-1]) | (np.diff(columns["shard"]) != 0)]
        starts = np.flatnonzero(change)
        taken, spans = np.zeros(batch.num_rows, np.int64), [[]] * batch.num_rows
        for a, b in zip(starts, np.r_[starts[1:], batch.num_rows]):
            if (names[a], columns["shard"][a]) != shard:
                shard = names[a], columns["shard"][a]
                words, quota = int(columns["shard_words"][a]), int(columns["quota"][a])
                blocks, at = int(_blocks(np.int64(words), block_words)), 0
                times = np.full(blocks, quota // max(blocks, 1))
                rng = np.random.default_rng([seed, zlib.crc32(shard[0].encode()), int(shard[1])])
                times[rng.permutation(blocks)[:quota % max(blocks, 1)]] += 1
                # Blocks next to each other and taken equally often make one run.
                runs = np.flatnonzero(np.r_[True, times[1:] != times[:-1]][:blocks])
                edge, times = np.r_[runs * block_words, words], times[runs]
                before = np.r_[0, np.cumsum(np.diff(edge) * times)] if blocks else np.zeros(1, np.int64)
            ends = at + np.cumsum(columns["size"][a:b])
            begins = ends - columns["size"][a:b]
            at = int(ends[-1])
            if not words:
                continue
            first = np.searchsorted(edge, begins, "right") - 1
            last = np.searchsorted(edge, ends, "left") - 1
            inside = np.minimum(first, len(times) - 1), np.maximum(last, 0)
            taken[a:b] = (before[inside[1]] + (ends - edge[inside[1]]) * times[inside[1]]
                          - before[inside[0]] - (begins - edge[inside[0]]) * times[inside[0]])
            for i in np.flatnonzero(taken[a:b]):
                spans[a + i] = [{"start": int(max(edge[r], begins[i]) - begins[i]),
                                 "end": int(min(edge[r + 1], ends[i]) - begins[i]), "times": int(times[r])}
                                for r in range(first[i], last[i] + 1) if times[r]]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "size", "source_size", "target")), pa.array(taken),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("times", pa.int64())])))],
            ["doc_id", "size", "source_size", "target", "taken", "spans"])


def mixed(docs: DataFrame, weights: DataFrame, share: float = 1.5, most: int = MOST_REPEATS,
          block_words: int = BLOCK_WORDS, seed: int = 1) -> DataFrame:
    """A mix of ``docs`` (doc_id, text, source) of ``share`` times their words, by ``weights`` (source, weight).

    Returns for each document: doc_id, size in words, the size and target of its source,
    taken (words that the mix takes, repeats counted) and spans, the runs of its words that
    are taken and how often. No word is taken more than ``most`` times. Null and empty texts
    have no words, null sources are one source, and sources without a weight are not taken.
    Repeated rows are documents of their own; the same rows and seed give the same mix.
    Extra columns are ignored and no rows give no rows. A source of any size is split into
    shards of at least SHARD_WORDS, about MOST_SHARDS in all; one task holds a row for each
    source, or for each shard of one.
    """
    part = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    sized = stored(docs.select("doc_id", part.alias("part"), words_in(F.col("text")).alias("size"),
                               F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")))
    total = sized.agg(F.sum(F.col("size") + 1)).first()[0] or 0
    shard_words = max(SHARD_WORDS, total // MOST_SHARDS)
    slots = 1 + 4 * total // shard_words
    sized = sized.withColumn("slot", F.pmod("place", F.lit(slots)))
    # Empty documents count too, so that no shard has too many rows.
    cells = sized.groupBy("part", "slot").agg(F.sum("size").alias("size"), F.sum(F.col("size") + 1).alias("load"))
    before = F.sum("load").over(Window.partitionBy("part").orderBy("slot")) - F.col("load")
    cells = stored(cells.withColumn("shard", F.floor(before / shard_words)))
    shards = cells.groupBy("part", "shard").agg(F.sum("size").alias("shard_words"))
    sources = shards.groupBy("part").agg(F.sum("shard_words").alias("source_size")).join(
        weights.select(part.alias("part"), F.col("weight").cast("double")), "part", "left").fillna(0.0, ["weight"])

    def by_source(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part", ignore_index=True)
        sizes = rows["source_size"].to_numpy()
        rows["target"] = targets(sizes, rows["weight"].to_numpy(), share * int(sizes.sum()), most)
        wanted = rows["target"].to_numpy() / block_words
        rows["blocks"] = awarded(wanted, most * _blocks(sizes, block_words), round(wanted.sum()))
        return rows[["part", "source_size", "target", "blocks"]]

    def by_shard(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard", ignore_index=True)
        words = rows["shard_words"].to_numpy()
        rows["quota"] = awarded(words.astype(float), most * _blocks(words, block_words), int(rows["blocks"][0]))
        return rows[["part", "shard", "shard_words", "quota", "source_size", "target"]]

    quotas = stored(sources.groupBy().applyInPandas(by_source, "part string, source_size long, target double, blocks long"))
    by_cell = (shards.join(quotas, "part").groupBy("part")
               .applyInPandas(by_shard, "part string, shard long, shard_words long, quota long, source_size long, "
                              "target double")
               .join(cells.select("part", "slot", "shard"), ["part", "shard"]))
    return (sized.join(by_cell, ["part", "slot"]).repartition("part", "shard")
            .sortWithinPartitions("part", "shard", "place", "doc_id")
            .select("doc_id", "part", "shard", "size", "shard_words", "quota", "source_size", "target")
            .mapInArrow(lambda batches: _drawn(batches, block_words, seed),
                        docs.select("doc_id").schema.simpleString()[7:-1] + ", size long, source_size long, "
                        "target double, taken long, spans array<struct<start: long, end: long, times: long>>"))


def weights_in_turn(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Gives the sources of ``docs``, by code point and null last, the weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return docs.select("source").distinct().select(
        "source", F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights)).alias("weight"))


def run_mixed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents``, with how much of each a mix of half as many words again takes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return mixed(docs, weights_in_turn(docs)).drop("spans")
