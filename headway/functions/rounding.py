"""Exact one-decimal rounding of a ratio of two whole numbers.

Means and shares are reported to one decimal, halves away from zero.  Doing
that on a double can land on the wrong side of a tie once sums grow large,
so the ratio is rounded in exact decimal integer arithmetic instead: the
result in tenths is ``floor((20*|num| + den) / (2*den))`` with the sign of
``num``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def round_ratio(num, den, scale: int = 1) -> Column:
    """``round(num / den, scale)`` with halves away from zero, exactly.

    ``num`` and ``den`` are whole-number columns, ``den`` positive.  Null if
    either is null or ``den`` is 0.
    """
    factor = 10 ** scale
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    a = F.abs(n) * (2 * factor) + d
    b = d * 2
    q = (a - a % b) / b
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, (signed / factor).cast("double"))
