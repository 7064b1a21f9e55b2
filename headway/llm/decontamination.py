"""Finds benchmark items inside training documents.

A test item is short and a document may be very long, so the two as sets of shingles
are hardly alike even if one holds the other. Items are therefore split by size, and
each size is searched in document windows of about that size, where containment shows
as likeness. Windows and items meet on equal MinHash values. The shortest items would
often be missed that way and are looked up by some of their shingles instead. All
shingles then decide.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.llm.shared import byte_slices, membership_filter, passes, stored, text_bytes
from headway.llm.words import Words, mix

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
HASHES = 32
SMALLEST = 16
SLICE = 1 << 20

_SEEDS = np.random.default_rng(11).integers(0, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def size_class(shingles: int) -> int:
    """Items of up to SMALLEST * 2**class shingles are searched together."""
    return max(0, int(np.ceil(np.log2(max(shingles, 1) / SMALLEST))))


def _key(size: int, function: int, least: np.ndarray) -> np.ndarray:
    """One number for a MinHash value, the hash function and the size class it belongs to."""
    return mix(least + np.uint64(1 + function + HASHES * size))


def _looked_up(shingles: int, containment: float) -> int:
    """Of how many shingles, whichever they are, a text with ``containment`` of the item has one at least."""
    return shingles + 1 - next((n for n in range(1, shingles) if n / shingles >= containment), shingles)


def item_shingles(items: DataFrame, shingle_words: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """Distinct shingles and search keys of each item: item_id, size, shingles, hashes, keys.

    Items of class 0 have keys of their last shingles, as many questions begin alike;
    others have MinHash keys.
    """
    def run(batches):
        for part in byte_slices(batches, most=SLICE):
            rows = []
            for key, text in zip(part.column("item_id"), part.column("text").to_pylist()):
                words = Words.of([text])
                hashes, at = words.shingles(shingle_words)
                hashes, first = np.unique(hashes, return_index=True)
                if len(hashes):
                    size = size_class(len(hashes))
                    if size:
                        keys = [int(_key(size, f, (hashes * s).min(keepdims=True)).view(np.int64)[0])
                                for f, s in enumerate(_SEEDS)]
                    else:
                        last = np.argsort(-first)[:_looked_up(len(hashes), containment)]
                        keys = _key(0, 0, hashes[last]).view(np.int64).tolist()
                    rows.append((key.as_py(), size, [words.text(int(i), shingle_words) for i in at[first]],
                                 hashes.view(np.int64).tolist(), keys))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (part.schema.field("item_id").type, pa.int32(),
                                                          pa.list_(pa.string()), pa.list_(pa.int64()),
                                                          pa.list_(pa.int64())))],
                ["item_id", "size", "shingles", "hashes", "keys"])

    kind = items.select("item_id").schema.simpleString()[7:-1]
    return (items.select("item_id", text_bytes(F.col("text")).alias("text"))
            .mapInArrow(run, f"{kind}, size int, shingles array<string>, hashes array<long>, keys array<long>"))


def window_keys(hashes: np.ndarray, text: np.ndarray, sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Search keys of ``hashes``, shingles of several texts in order, and each key's text.

    Class 0 has a key for each shingle, the others have MinHash keys of windows. Windows of a class are three blocks of half its largest item: any run of that many
    shingles lies inside one. Blocks end with their text.
    """
    keys, owners = ([_key(0, 0, hashes)], [text]) if 0 in sizes else ([], [])
    if not any(sizes):
        return np.concatenate(keys), np.concatenate(owners)
    count = np.bincount(text, minlength=int(text[-1]) + 1 if len(text) else 0)
    begin = np.cumsum(count) - count
    within = np.arange(len(text)) - begin[text]
    starts = np.flatnonzero(within % (SMALLEST // 2) == 0)
    for f, seed in enumerate(_SEEDS):
        least, owner, place = np.minimum.reduceat(hashes * seed, starts), text[starts], within[starts] // (SMALLEST // 2)
        for size in range(max(sizes) + 1):
            if size and size in sizes:
                window = least.copy()
                for ahead in (1, 2):
                    same = owner[ahead:] == owner[:-ahead]
                    window[:-ahead] = np.where(same, np.minimum(window[:-ahead], least[ahead:]), window[:-ahead])
                keys.append(_key(size, f, window))
                owners.append(owner)
            pairs = np.flatnonzero(place % 2 == 0)
            least, owner, place = np.minimum.reduceat(least, pairs), owner[pairs], place[pairs] // 2
    return np.concatenate(keys), np.concatenate(owners)


def contaminated(docs: DataFrame, items: DataFrame, shingle_words: int = SHINGLE_WORDS,
                 containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least ``containment``.

    ``docs`` has doc_id and text, ``items`` item_id and text. Returns doc_id, item_id,
    n_shingles (distinct runs of ``shingle_words`` words in the item), n_found (those in
    the document) and containment, their ratio. Case of A to Z and white space do not
    count. Items of fewer words than a shingle, null and empty texts match nothing.
    Repeated rows give repeated pairs; other columns are ignored; ids may be null.
    Broadcasts are two filters of fixed size. Items of up to SMALLEST shingles are never
    missed. For longer ones, a search by 32 MinHash values misses a window with a likeness
    of a quarter once in 10,000 times, and likenesses of half never.
    """
    items = stored(item_shingles(items, shingle_words, containment))
    sizes = [r[0] for r in items.select("size").distinct().collect()]
    known = membership_filter(items.select(F.explode("hashes").alias("v")))
    wanted = membership_filter(items.select(F.explode("keys").alias("v")))
    spark = docs.sparkSession
    filters = spark.sparkContext.broadcast((known, wanted))

    def run(batches):
        known, wanted = filters.value
        number = TaskContext.get().partitionId() << 40
        for part in byte_slices(batches, most=SLICE):
            words = Words.of(part.column("text").to_pylist())
            hashes, at = words.shingles(shingle_words)
            rows = []
            if len(hashes) and sizes:
                text = words.row[at]
                keys, owner = window_keys(hashes, text, sizes)
                hit = passes(wanted, keys)
                keys, owner = keys[hit], owner[hit]
                shared = np.flatnonzero(passes(known, hashes))
                for doc in np.unique(owner):
                    own = shared[np.searchsorted(text[shared], doc):np.searchsorted(text[shared], doc, "right")]
                    rows.append((part.column("doc_id")[int(doc)].as_py(), number + len(rows),
                                 np.unique(keys[owner == doc]).view(np.int64).tolist(),
                                 sorted({words.text(int(i), shingle_words) for i in at[own]})))
            number += len(rows)
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (part.schema.field("doc_id").type, pa.int64(),
                                                          pa.list_(pa.int64()), pa.list_(pa.string())))],
                ["doc_id", "row", "keys", "found"])

    kind = docs.select("doc_id").schema.simpleString()[7:-1]
    candidates = stored(docs.select("doc_id", text_bytes(F.col("text")).alias("text"))
                        .mapInArrow(run, f"{kind}, row long, keys array<long>, found array<string>"))
    pairs = (candidates.select("row", F.explode("keys").alias("key"))
             .join(items.select("item_id", "size", F.explode("keys").alias("key")), "key")
             .select("row", "item_id").distinct())
    found = F.size(F.array_intersect("found", "shingles"))
    return (pairs.join(candidates.select("row", "doc_id", "found"), "row")
            .join(items.select(F.col("item_id").alias("of"), "shingles"), F.col("item_id").eqNullSafe(F.col("of")))
            .select("doc_id", "item_id", F.size("shingles").alias("n_shingles"), found.alias("n_found"))
            .withColumn("containment", F.col("n_found") / F.col("n_shingles"))
            .where(F.col("containment") >= containment))


def run_contaminated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every item of ``benchmark`` that one of the ``documents`` holds."""
    return contaminated(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                        spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
