"""Averages copies of a model that tasks trained on their own rows.

A model is a list of tables, ``model.tables()``. The last column of each sums the squared
slopes of its rows: how much was learnt about a row, and so how much a copy's say weighs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BLOCK = 4096  # rows of a table that travel together


def changes(model, old: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Blocks of rows of each table: how far they moved, and how much was learnt about each row as its weight."""
    for t, (new, was) in enumerate(zip(model.tables(), old)):
        for a in range(0, len(new), _BLOCK):
            change = new[a:a + _BLOCK] - was[a:a + _BLOCK]
            weight = change[:, -1].copy()
            change[:, -1] = np.sqrt(weight)
            if weight.any():
                yield _block(t, a, change, weight)


def _block(table: int, start: int, change: np.ndarray, weight: np.ndarray) -> pa.RecordBatch:
    """One row of a few hundred KB: changes in 16 bits, and the logarithm of each weight."""
    with np.errstate(divide="ignore"):
        packed = np.c_[change, np.log2(weight)].astype(np.float16)
    return pa.RecordBatch.from_arrays([pa.array([table], pa.int32()), pa.array([start], pa.int32()),
                                       pa.array([packed.tobytes()], pa.binary())], ["table", "start", "block"])


def _unpacked(block: bytes, rows: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.frombuffer(block, np.float16).reshape(rows, -1).astype(np.float32)
    return values[:, :-1], np.exp2(values[:, -1:])


def _averaged(batches, sizes: list[int]):
    """Weighted means of the blocks of the same rows; at most one whole network is held."""
    sums = {}
    for batch in batches:
        for table, start, block in zip(*(c.to_pylist() for c in batch.columns)):
            change, weight = _unpacked(block, min(_BLOCK, sizes[table] - start))
            total = sums.setdefault((table, start), [np.zeros_like(change), np.zeros_like(weight)])
            total[0] += change * weight
            total[1] += weight
    for (table, start), (change, weight) in sums.items():
        yield _block(table, start, change / np.maximum(weight, 1e-12), weight)


def learn_from(model, rows: DataFrame, run) -> None:
    """Trains copies of ``model`` by ``run``, which maps a task's rows to ``changes``, and moves it to their mean."""
    sizes, blocks = [len(t) for t in model.tables()], "table int, start int, block binary"
    found = (rows.mapInArrow(run, blocks).repartition("table", "start")
             .mapInArrow(lambda b: _averaged(b, sizes), blocks).toArrow())
    for table, start, block in zip(*(c.to_pylist() for c in found.columns)):
        rows = model.tables()[table][start:start + _BLOCK]
        change = _unpacked(block, len(rows))[0]
        change[:, -1] **= 2
        rows += change
