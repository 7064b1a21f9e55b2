"""Near-duplicate removal by SimHash fingerprints.

A fingerprint of 64 bits sums up the word shingles of a text; near copies differ in
few bits. Fingerprints are cut into blocks. Two that differ in at most ``distance``
bits agree in all but ``distance`` blocks, so every set of that many agreeing blocks
is a join key that such a pair shares. Pairs that share a key are verified.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.llm.components import connected_components
from headway.llm.shared import byte_slices, stored, text_bytes, words_of

BITS = 64
SHINGLE_WORDS = 3
DISTANCE = 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number; 0 for a text without words.

    A bit is 1 if it is 1 in more than half of the XXH64 values (seed 42) of the
    shingles, repeats included. A text of fewer words is one shingle.
    """
    words = words_of(text)
    if not words:
        return 0
    spans = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=42), map(b" ".join, spans)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Adds up each text of ``docs`` (doc_id, text) to (doc_id, fp)."""
    def run(batches):
        for part in byte_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"),
                 pa.array([fingerprint(t, shingle_words) for t in part.column("text").to_pylist()], pa.int64())],
                ["doc_id", "fp"])

    return (docs.select(F.col("doc_id").cast("long"), text_bytes(F.col("text")).alias("text"))
            .mapInArrow(run, "doc_id long, fp long"))


def block_masks(distance: int = DISTANCE) -> list[int]:
    """Masks of the sets of blocks that two fingerprints within ``distance`` bits may agree in.

    With twice as many blocks as allowed differences, half of the bits make up a key:
    keys stay selective when there are billions of fingerprints.
    """
    blocks = max(2 * distance, 1)
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    block = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    return [sum(block[i] for i in chosen) for chosen in combinations(range(blocks), blocks - distance)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join all values within ``distance`` bits of each other, one fewer than values at most."""
    links, left = [], np.asarray(values, np.int64)
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            node = queue.pop()
            near = np.bitwise_count((left ^ node).view(np.uint64)) <= distance
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(node), int(x)) for x in found]
                queue.extend(found)
    return links


def near_links(distinct: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in ``distinct`` (fp), enough to connect
    all those within ``distance`` bits.

    Fingerprints that share a key form a bucket. Equal fingerprints are one row here,
    so a bucket holds no copies, and each gives a spanning forest rather than all pairs.
    """
    @F.pandas_udf("array<struct<a:long,b:long>>")
    def links(buckets: pd.Series) -> pd.Series:
        return buckets.map(lambda b: [{"a": x, "b": y} for x, y in spanning_links(b, distance)])

    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.col("fp").bitwiseAND(F.lit(_signed(m))).alias("bits"))
                     for i, m in enumerate(block_masks(distance))])
    return (distinct.select("fp", F.explode(keys).alias("key"))
            .groupBy("key").agg(F.collect_list("fp").alias("bucket"))
            .where(F.size("bucket") > 1)
            .select(F.explode(links("bucket")).alias("e")).select("e.a", "e.b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    distance: int = DISTANCE) -> DataFrame:
    """Groups ``docs`` (doc_id, text) whose fingerprints link up within ``distance`` bits.

    Returns one row for each input row: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest doc_id that links lead to, the row's own included.
    Texts without words, null ones too, share the fingerprint 0 and thus one group.
    Repeated rows stay repeated; a null doc_id stays null and is no one's component_id
    unless no other id is in the group. Other columns are ignored; no rows give no rows.
    """
    marked = stored(fingerprints(docs, shingle_words))
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("least"))
    roots = connected_components(near_links(distinct.select("fp"), distance))
    grouped = (distinct.join(roots, distinct.fp == roots.node, "left")
               .select("fp", "least", F.coalesce("component", "fp").alias("root")))
    ids = grouped.groupBy("root").agg(F.min("least").alias("component_id"))
    return (marked.join(grouped.join(ids, "root").select("fp", "component_id"), "fp")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"))


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
