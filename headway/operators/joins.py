"""Join-side sizing: broadcast a side only when its measured size is under a limit.

Catalyst's own broadcast decision rests on estimates (file sizes times a
factor), which can be far off once filters or projections apply.  Here the
side to broadcast is measured exactly with one aggregate (rows and bytes of
its variable-length columns), and the broadcast hint is given only when that
bound is under the limit; otherwise the join is pinned to a sort-merge join,
whose skewed partitions AQE splits.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Bytes per row of fixed overhead in a broadcast hash relation (row header, null bits, pointer).
ROW_OVERHEAD = 24

_UNITS = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}


def parse_bytes(text: str) -> int:
    """A Spark byte-size setting such as ``10485760b`` or ``10MB`` in bytes (-1 stays -1)."""
    m = re.fullmatch(r"\s*(-?\d+)\s*([a-zA-Z]*)\s*", text or "")
    if not m:
        raise ValueError(f"not a byte size: {text!r}")
    value, unit = int(m.group(1)), m.group(2).lower() or "b"
    return value if value < 0 else value * _UNITS[unit]


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast limit in bytes (``spark.sql.autoBroadcastJoinThreshold``)."""
    return parse_bytes(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB"))


def measured_size(df: DataFrame) -> int:
    """An upper bound of the in-memory size of ``df``: fixed width per column plus text bytes."""
    fixed = ROW_OVERHEAD
    var = []
    for f in df.schema.fields:
        fixed += 8
        if isinstance(f.dataType, (T.StringType, T.BinaryType)):
            var.append(F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)))
    row = F.lit(fixed)
    for v in var:
        row = row + v
    total = df.agg(F.sum(row.cast("long")).alias("bytes")).first()["bytes"]
    return int(total or 0)


def fits_broadcast(side: DataFrame, limit_bytes: int | None = None) -> bool:
    """Whether the measured size of ``side`` is within the broadcast limit."""
    limit = broadcast_limit(side) if limit_bytes is None else limit_bytes
    return limit >= 0 and measured_size(side) <= limit


def size_checked(side: DataFrame, limit_bytes: int | None = None) -> DataFrame:
    """``side`` hinted for broadcast when its measured size is within the limit, else for merge."""
    return F.broadcast(side) if fits_broadcast(side, limit_bytes) else side.hint("merge")
