"""Removes long passages that occur more than once in a corpus.

A passage is repeated if a string of LENGTH bytes in it also starts elsewhere. To find
these strings without comparing everything, each is filed under the least hash among its
short grams: equal strings are filed alike. Neighbouring strings mostly share that hash
and form one stretch of text. Stretches under the same hash meet in one index.

The index is a Burrows-Wheeler transform kept as runs, with the text positions of the
run ends. Between run ends, the length of a position's longest match elsewhere follows
from its left neighbour's, less one; only run ends are compared with their neighbours in
suffix order. Streaming through the text then gives all matching statistics.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F

from headway.llm.shared import byte_slices, membership_filter, passes, stored, text_bytes
from headway.llm.words import mix

LENGTH = 200
GRAM = 32
SLICE = 2 << 20
MOST_STRETCHES = 20_000
SEPARATOR = 255  # no UTF-8 text holds this byte

_BASE = 0x9E3779B97F4A7C1B


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (a minimum or maximum) over each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[:len(values) - (width - reach)], values[width - reach:]) if width > reach else values


def stretches(text: bytes, length: int = LENGTH, gram: int = GRAM):
    """Files each string of ``length`` bytes in a text under its least gram hash.

    Returns arrays: key, first and last start of the strings in each stretch, and whether
    the gram of that hash occurs in it more than once.
    """
    if len(text) < length:
        return tuple(np.empty(0, t) for t in (np.uint64, np.int64, np.int64, bool))
    h, reach = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1), 1
    while reach < gram:
        h, reach = h[:-reach] * np.uint64(pow(_BASE, reach, 1 << 64)) + h[reach:], 2 * reach
    h = mix(h)
    width = length - gram + 1
    least = _sliding(h, width, np.minimum)
    start = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    end = np.r_[start[1:], len(least)] - 1
    # A gram is the least of some string around it exactly if the largest of their minima equals it.
    edge = np.zeros(width - 1, np.uint64)
    chosen = np.flatnonzero(h == _sliding(np.concatenate([edge, least, edge]), width, np.maximum))
    distinct, rank = np.unique(h[chosen], return_inverse=True)
    places = np.sort(rank * (len(h) + 1) + chosen)
    own = np.searchsorted(distinct, least[start]) * (len(h) + 1)
    count = np.searchsorted(places, own + end + width) - np.searchsorted(places, own + start)
    return least[start], start, end, count > 1


def _eight_bytes(b: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number that sorts as they do."""
    out = np.concatenate([b, np.full(8, SEPARATOR, np.uint8)]).astype(np.uint64)
    for reach in (1, 2, 4):
        out = out[:-reach] << np.uint64(8 * reach) | out[reach:]
    return out[:len(b)]


def suffix_order(b: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """Start positions sorted by the ``depth`` bytes that follow, by doubling the sorted length."""
    n = len(b)
    order = np.argsort(eight)
    rank = np.empty(n, np.int64)
    slots, code, reach = np.arange(n), eight[order], 8
    while len(slots):
        first = np.r_[True, code[1:] != code[:-1]]
        group = slots[np.flatnonzero(first)][np.cumsum(first) - 1]
        rank[order[slots]] = group
        if reach >= depth:
            break
        tied = ~first | np.r_[~first[1:], False]
        slots = slots[tied]
        ahead = order[slots] + reach
        code = group[tied] * (n + 1) + np.where(ahead < n, rank[np.minimum(ahead, n - 1)] + 1, 0)
        by = np.argsort(code)
        order[slots], code = order[slots][by], code[by]
        reach *= 2
    return order


def common_lengths(eight: np.ndarray, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
    """For each pair of positions, how many bytes from there on are equal, up to ``most``."""
    out, alive, done = most.copy(), np.arange(len(i)), 0
    while len(alive):
        differ = eight[np.minimum(i[alive] + done, len(eight) - 1)] ^ eight[np.minimum(j[alive] + done, len(eight) - 1)]
        ended = differ != 0
        # Equal leading bytes, from the place of the highest bit that differs.
        equal = (64 - np.frexp(differ[ended].astype(np.float64))[1]).clip(0, 63) // 8
        out[alive[ended]] = np.minimum(done + equal, most[alive[ended]])
        done += 8
        alive = alive[~ended & (most[alive] > done)]
    return out


def matching_statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each position of ``texts``, the length of its longest match that starts anywhere else.

    Returns the lengths over all texts in a row, and where each text begins there.
    """
    mark = bytes([SEPARATOR])
    b = np.frombuffer(mark + mark.join(texts) + mark, np.uint8)
    begins = 1 + np.cumsum([0] + [len(t) + 1 for t in texts])
    eight = _eight_bytes(b)
    order = suffix_order(b, eight, max(map(len, texts)) + 1)
    transform = b[order - 1]
    # Runs of equal letters in the transform; the starts of texts are runs of their own.
    ends = np.flatnonzero((transform[1:] != transform[:-1]) | (transform[1:] == SEPARATOR)) + 1
    above, below = order[ends - 1], order[ends]
    until = np.searchsorted(begins, np.arange(len(b)), side="right").clip(0, len(begins) - 1)
    left = np.maximum(begins[until] - 1 - np.arange(len(b)), 0)
    length = common_lengths(eight, above, below, np.minimum(left[above], left[below]))
    sampled = np.zeros((2, len(b)), np.int64)
    sampled[0, above], sampled[1, below] = length, length
    place = np.arange(len(b))
    return np.maximum.accumulate(sampled.max(axis=0) + place) - place, begins[:-1]


def _filed(docs: DataFrame, length: int) -> DataFrame:
    """Stretches of ``docs`` (row, text) that may repeat: key, digest, row, start, seen and text.

    ``seen`` counts equal stretches of the same partition so far; only the first has its text.
    """
    def count(batches):
        for part in byte_slices(batches, most=SLICE):
            found = [stretches(t, length) for t in part.column("text").to_pylist()]
            keys = np.concatenate([k for k, *_ in found] + [k[again] for k, *_, again in found])
            keys, n = np.unique(keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["v", "n"])

    repeated = (docs.select("text").mapInArrow(count, "v long, n long").groupBy("v").agg(F.sum("n").alias("n"))
                .where("n > 1").select("v"))
    shared = docs.sparkSession.sparkContext.broadcast(membership_filter(repeated))

    def file(batches):
        seen = defaultdict(int)
        for part in byte_slices(batches, most=SLICE):
            rows = []
            for row, text in zip(part.column("row").to_pylist(), part.column("text").to_pylist()):
                key, start, end, _ = stretches(text, length)
                for i in np.flatnonzero(passes(shared.value, key)):
                    own = text[start[i]:end[i] + length]
                    digest = xxhash.xxh3_128_digest(own)
                    rows.append((int(key[i].view(np.int64)), digest, row, int(start[i]), seen[digest],
                                 None if seen[digest] else own))
                    seen[digest] += 1
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                ["key", "digest", "row", "start", "seen", "text"])

    return docs.select("row", "text").mapInArrow(
        file, "key long, digest binary, row long, start long, seen long, text binary")


def _indexed(filed: DataFrame, length: int, most_stretches: int) -> DataFrame:
    """Repeated parts of the ``filed`` stretches: key, digest, low and high.

    One partition sends a stretch twice at most, which is enough to tell that it repeats.
    Where over ``most_stretches`` different ones meet under a key, low is null and text
    has the stretch, for :func:`_counted`.
    """
    def search(stretches_of):
        found, begins = matching_statistics([text for *_, text in stretches_of])
        for (key, digest, copies, text), at in zip(stretches_of, begins):
            strings = len(text) - length + 1
            hit = found[at:at + strings] >= length if copies == 1 else np.ones(strings, bool)
            turn = np.flatnonzero(np.diff(np.r_[0, hit, 0]))
            yield from ((key, digest, int(a), int(b) + length - 1, copies, None) for a, b in zip(turn[::2], turn[1::2]))

    def put_off(stretches_of):
        return ((key, digest, None, None, copies, text) for key, digest, copies, text in stretches_of)

    def run(batches):
        waiting, size, own, crowded = [], 0, [], False
        for part in byte_slices(batches, most=SLICE):
            out = []
            for key, digest, text in zip(*(part.column(c).to_pylist() for c in ("key", "digest", "text"))):
                if own and own[-1][1] == digest and own[-1][0] == key:
                    own[-1][2:] = own[-1][2] + 1, own[-1][3] or text
                    continue
                if own and own[-1][0] != key:
                    if crowded:
                        out += put_off(own)
                    else:
                        waiting += own
                        size += sum(len(t) for *_, t in own)
                    own, crowded = [], False
                    if size >= SLICE:
                        out += search(waiting)
                        waiting, size = [], 0
                elif len(own) >= most_stretches:
                    out += put_off(own)
                    own, crowded = [], True
                own.append([key, digest, 1, text])
            yield batch(out)
        if crowded:
            yield batch(put_off(own))
        else:
            waiting += own
        if waiting:
            yield batch(search(waiting))

    def batch(rows):
        columns = list(zip(*rows)) or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            ["key", "digest", "low", "high", "copies", "text"])

    return (filed.where("seen < 2").select("key", "digest", "text").repartition("key")
            .sortWithinPartitions("key", "digest")
            .mapInArrow(run, "key long, digest binary, low long, high long, copies long, text binary"))


def _counted(crowded: DataFrame, length: int) -> DataFrame:
    """Repeated parts of stretches too many for one index: counts each string by itself."""
    starts = F.explode(F.sequence(F.lit(1), F.length("text") - length + 1)).alias("at")
    strings = crowded.select("key", "digest", "copies", "text", starts).select(
        "key", "digest", "copies", F.col("at").cast("long").alias("at"),
        F.unhex(F.md5(F.expr(f"substring(text, at, {length})"))).alias("string"))
    repeated = strings.groupBy("string").agg(F.sum("copies").alias("times")).where("times > 1")
    return strings.join(repeated, "string").select(
        "key", "digest", (F.col("at") - 1).alias("low"), (F.col("at") - 1 + length).alias("high"))


def without_repeats(docs: DataFrame, length: int = LENGTH, most_stretches: int = MOST_STRETCHES) -> DataFrame:
    """Cuts every string of ``length`` bytes that starts more than once in ``docs`` (doc_id, text), all copies of it.

    Texts are compared as UTF-8 bytes; matches may overlap, may lie in one text, and
    never cross texts. Returns one row for each input row: doc_id, n_bytes, spans (an
    array of low and high byte places that went) and kept, the remaining bytes. A cut may
    part the bytes of a letter. Null texts count as empty, texts shorter than ``length``
    stay whole, repeated rows are copies of each other. Other columns are ignored, no
    rows give no rows, ids may be null.
    """
    docs = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), text_bytes(F.col("text")).alias("text"))
    filed = stored(_filed(docs, length))
    found = stored(_indexed(filed, length, most_stretches))
    marks = found.where("low is not null").select("key", "digest", "low", "high").unionByName(
        _counted(found.where("low is null"), length))
    spans = (filed.select("key", "digest", "row", "start").join(marks, ["key", "digest"])
             .groupBy("row").agg(F.collect_set(F.struct((F.col("start") + F.col("low")).alias("low"),
                                                        (F.col("start") + F.col("high")).alias("high"))).alias("found")))
    kind = docs.select("doc_id").schema.simpleString()[7:-1]

    def cut(batches):
        for part in byte_slices(batches):
            rows = []
            for text, found in zip(part.column("text").to_pylist(), part.column("found").to_pylist()):
                joined = []
                for low, high in sorted((x["low"], x["high"]) for x in found or ()):
                    if joined and low <= joined[-1]["high"]:
                        joined[-1]["high"] = max(high, joined[-1]["high"])
                    else:
                        joined.append({"low": low, "high": high})
                edges = [0, *(x for s in joined for x in s.values()), len(text)]
                rows.append((len(text), joined, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
            n, joined, kept = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(n, pa.int64()),
                 pa.array(joined, pa.list_(pa.struct([("low", pa.int64()), ("high", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return docs.join(spans, "row", "left").select("doc_id", "text", "found").mapInArrow(
        cut, f"{kind}, n_bytes long, spans array<struct<low:long,high:long>>, kept binary")


def run_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each of the ``documents`` is repeated, and the SHA-256 of what is left."""
    left = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                       F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
