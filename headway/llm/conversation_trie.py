"""A prefix tree of conversations: which openings they share, and what storing those once saves.

Conversations are sorted by their turns and dealt to tasks by range. Each task encodes its
turns as numbers and inserts the conversations, median first, in ternary search trees of
bounded size. Only nodes on the first and last path of a tree may also lie in its
neighbours; they are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from headway.llm.mixing import words_in
from headway.llm.shared import stored
from headway.operators.joins import size_checked

TREE_TURNS = 100_000
# A turn in a path: 16 bytes of its SHA-256 and its number of words in 4 bytes.
TURN_BYTES = 20

_STATS = [("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64())]
_NODE = pa.schema([("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
                   ("parent_conv_id", pa.int64()), *_STATS, ("ends", pa.string()), ("task", pa.int32()),
                   ("first_path", pa.binary()), ("last_path", pa.binary())])
_NODE_DDL = ("key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
             "n_children long, n_leaves long, saved_tokens long, ends string, task int, first_path binary, "
             "last_path binary")
_SEAM_DDL = "key binary, n_children long, n_leaves long, saved_tokens long"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _words(path: bytes) -> list[int]:
    """Words of each turn of a path."""
    return np.frombuffer(path, np.uint8).reshape(-1, TURN_BYTES)[:, 16:].copy().view(">u4").ravel().tolist()


def _keys(path: bytes, depth: int | None = None) -> list[bytes]:
    """Keys of the nodes on a path, the root's first: hashes of all turns so far."""
    digest = hashlib.sha256()
    keys = [digest.digest()]
    for at in range(0, len(path) if depth is None else depth * TURN_BYTES, TURN_BYTES):
        digest.update(path[at:at + TURN_BYTES])
        keys.append(digest.copy().digest())
    return keys


class TernaryTree:
    """A ternary search tree over turn numbers; node 0 is the root, and nodes follow their parents."""

    def __init__(self):
        self.turn, self.lower, self.higher, self.below = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [-1], [0], [0]

    def insert(self, turns: list[int], words: list[int]) -> list[int]:
        """Adds a path where it is new and returns its nodes."""
        nodes = [0]
        for turn, size in zip(turns, words):
            above = nodes[-1]
            at, links, link = self.below[above], self.below, above
            while at and self.turn[at] != turn:
                links, link = (self.lower if turn < self.turn[at] else self.higher), at
                at = links[link]
            if not at:
                at = links[link] = len(self.turn)
                for column, value in ((self.turn, turn), (self.lower, 0), (self.higher, 0), (self.below, 0),
                                      (self.parent, above), (self.depth, self.depth[above] + 1), (self.words, size)):
                    column.append(value)
            nodes.append(at)
        return nodes


def median_first(n: int) -> Iterator[int]:
    """0 to n - 1, each middle before the halves beside it."""
    spans = [(0, n)]
    while spans:
        a, b = spans.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            spans += [(middle + 1, b), (a, middle)]


def tree_nodes(ids: np.ndarray, paths: list[bytes]) -> dict[str, list]:
    """All nodes of the tree of some sorted conversations, as columns of the node table."""
    starts = [i for i, p in enumerate(paths) if not i or p != paths[i - 1]]
    distinct = [paths[i] for i in starts]
    turns = np.frombuffer(b"".join(distinct), f"S{TURN_BYTES}")
    numbers = np.unique(turns, return_inverse=True)[1].tolist()
    edges = np.cumsum([0] + [len(p) // TURN_BYTES for p in distinct]).tolist()
    tree, ends, open_ = TernaryTree(), {}, {}
    for i in median_first(len(distinct)):
        nodes = tree.insert(numbers[edges[i]:edges[i + 1]], _words(distinct[i]))
        ends[nodes[-1]] = i
        if i in (0, len(distinct) - 1):
            open_.update(zip(nodes, _keys(distinct[i])))
    size = len(tree.turn)
    members, smallest, children = [0] * size, [None] * size, [0] * size
    leaves, saved, own = [0] * size, [0] * size, [()] * size
    starts.append(len(paths))
    for node in range(size - 1, -1, -1):
        if node in ends:
            i = ends[node]
            own[node] = ids[starts[i]:starts[i + 1]].tolist()
            members[node] += len(own[node])
            smallest[node] = own[node][0] if smallest[node] is None else min(smallest[node], own[node][0])
        leaves[node] = leaves[node] or 1
        saved[node] += (members[node] - 1) * tree.words[node]
        above = tree.parent[node]
        if node:
            members[above] += members[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]
            smallest[above] = smallest[node] if smallest[above] is None else min(smallest[above], smallest[node])
    texts = [",".join(map(str, x)) for x in own]
    return {"key": [open_.get(n) for n in range(size)], "parent_key": [open_.get(p) for p in tree.parent],
            "conv_id": smallest, "depth": tree.depth,
            "parent_conv_id": [None if p < 0 or p in open_ else smallest[p] for p in tree.parent],
            "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
            "ends": [t if n in open_ else _sha(t) for n, t in enumerate(texts)]}


def seam(before: bytes, after: bytes) -> dict[str, list]:
    """What two neighbouring trees count twice, or save too little, in the nodes they share."""
    shared = 0
    while (shared + 1) * TURN_BYTES <= min(len(before), len(after)) and \
            before[shared * TURN_BYTES:(shared + 1) * TURN_BYTES] == after[shared * TURN_BYTES:(shared + 1) * TURN_BYTES]:
        shared += 1
    ended = len(before) == shared * TURN_BYTES
    saved = np.cumsum([0, *_words(before[:shared * TURN_BYTES])[::-1]])[::-1].tolist()
    # The words of a node count for itself and all nodes above it.
    return {"key": _keys(before, shared), "n_children": [-1] * shared + [0], "n_leaves": [-int(ended)] * (shared + 1),
            "saved_tokens": [saved[max(d - 1, 0)] for d in range(shared + 1)]}


def _table(columns: dict[str, list]) -> pa.RecordBatch:
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns.get(f.name, [None] * n), f.type) for f in _NODE], schema=_NODE)


def _trees(batches: Iterator[pa.RecordBatch], tree_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted conversations, seams between the trees of this task, and its first and last path."""
    first = last = None
    ids, paths, load = [], [], 0

    def grown():
        columns = tree_nodes(np.array(ids), paths)
        for at in range(0, len(columns["key"]), 10_000):
            yield _table({c: v[at:at + 10_000] for c, v in columns.items()})
        if last is not None:
            yield _table(seam(last, paths[0]))

    for batch in batches:
        for conv_id, path in zip(batch.column("conv_id").to_pylist(), batch.column("path").to_pylist()):
            ids.append(conv_id)
            paths.append(path)
            load += 1 + len(path) // TURN_BYTES
            if load >= tree_turns:
                yield from grown()
                first, last = paths[0] if first is None else first, paths[-1]
                ids, paths, load = [], [], 0
    if ids:
        yield from grown()
        first, last = paths[0] if first is None else first, paths[-1]
    if last is not None:
        yield _table({"task": [TaskContext.get().partitionId()], "first_path": [first], "last_path": [last]})


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Seams between tasks, whose first and last paths arrive in order."""
    last = None
    for batch in batches:
        for first, end in zip(batch.column("first_path").to_pylist(), batch.column("last_path").to_pylist()):
            if last is not None:
                yield _table(seam(last, first)).select(["key", "n_children", "n_leaves", "saved_tokens"])
            last = end


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined lists of each key, which arrive in order."""
    key, digest = None, None

    def done():
        return pa.RecordBatch.from_pydict({"key": pa.array([key], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for own, text in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if own != key:
                if digest:
                    yield done()
                key, digest = own, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
    if digest:
        yield done()


def paths_of(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation (conv_id, path); ``conversations`` (conv_id) may name some without turns."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    item = F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(words_in(text)), 8, "0"))
    rows = turns.select("conv_id", F.struct("turn", item.alias("item")).alias("at"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    joined = F.array_join(F.sort_array(F.collect_list("at"))["item"], "")
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(joined.alias("path"))
            .select(F.col("conv_id").cast("long"), F.unhex("path").alias("path")))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, tree_turns: int = TREE_TURNS) -> DataFrame:
    """The nodes of the prefix tree of ``turns`` (conv_id, turn, role, text).

    A node is a distinct opening of some turns, equal in role and text. Returns conv_id, its
    smallest member; depth; parent_conv_id, that of its parent; n_convs, its members;
    n_children; n_leaves, childless nodes from here on; saved_tokens, words that need not be
    stored again from here on; and ends_sha256, the hash of the ids of members that end here.

    A null turn comes first, equal ones are ordered by a hash of their texts, a null role or
    text counts as empty. Rows without a conv_id are left out, repeated rows are turns of
    their own, other columns are ignored, and no conversations have no nodes. A conversation
    is one row, of 20 bytes a turn; conversations that share all or part of their turns,
    however many, are split among tasks and trees of about ``tree_turns``.
    """
    paths = stored(paths_of(turns, conversations))
    nodes = stored(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(lambda batches: _trees(batches, tree_turns), _NODE_DDL))
    seams = (nodes.where("task is not null").select("task", "first_path", "last_path").coalesce(1)
             .sortWithinPartitions("task").mapInArrow(_seams, _SEAM_DDL))
    shared = nodes.where("key is not null")
    stats = [name for name, _ in _STATS]
    ends = (shared.where("ends <> ''").select("key", "n_convs", F.col("ends"), "conv_id")
            .withColumn("first_end", F.split_part("ends", F.lit(","), F.lit(1)).cast("long"))
            .repartition("key").sortWithinPartitions("key", "first_end").select("key", "ends")
            .mapInArrow(_hashed, "key binary, ends_sha256 string"))
    merged = stored(
        shared.select("key", "parent_key", "conv_id", "depth", *stats).unionByName(seams, allowMissingColumns=True)
        .groupBy("key").agg(F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"),
                            F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in stats])
        .join(ends, "key", "left").fillna(_sha(""), ["ends_sha256"]))
    inside = nodes.where("key is null and conv_id is not null").withColumnRenamed("ends", "ends_sha256")
    columns = ["conv_id", "depth", "parent_conv_id", *stats, "ends_sha256"]
    above = size_checked(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    return (inside.select("parent_key", *columns)
            .unionByName(merged.drop("key"), allowMissingColumns=True)
            .join(above, "parent_key", "left")
            .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(columns))
