"""Helpers shared by the text operators: tables on shared storage and batches of bounded size."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

SLICE_BYTES = 4 << 20
FILTER_BITS = 1 << 25


def shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``; a temporary one only where the session names none."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="headway-shared-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """Writes ``df`` once to shared storage and reads it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its own tasks. Each call writes to a folder of its own.
    """
    path = f"{shared_folder(df.sparkSession)}/stored-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(text: Column) -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def byte_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into slices of about ``most`` bytes in ``column``, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64)
        part = np.cumsum(lengths) // most
        starts = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
        for a, b in zip(starts, np.r_[starts[1:], batch.num_rows]):
            yield batch.slice(int(a), int(b - a))
        pa.default_memory_pool().release_unused()


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case and all other letters as they are."""
    return text.lower().split()


def remainder_is(key: Column, modulus: int, value: int) -> Column:
    """True where the CRC-32 of the key, as text, leaves ``value`` when divided by ``modulus``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % modulus == value, F.lit(False))


def membership_filter(values: DataFrame) -> np.ndarray:
    """A bit for each hash in ``values`` (v); its FILTER_BITS bits take 4 MB, whatever the number of hashes.

    The fuller it is, the more hashes pass that are not there; those that are always do.
    """
    words = (values.groupBy((F.pmod("v", F.lit(FILTER_BITS)) / 64).cast("int").alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(pmod(v, 64) as int))")).alias("bits")).toArrow().to_pandas())
    out = np.zeros(FILTER_BITS // 64, np.uint64)
    out[words["at"].to_numpy(int)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` may be in a membership filter."""
    at = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
