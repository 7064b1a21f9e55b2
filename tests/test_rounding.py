"""Exact one-decimal rounding, halves away from zero."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from headway.functions.rounding import round_ratio


def exact_rounding(num, den):
    q = Fraction(abs(num) * 10, den)
    tenths = int(q + Fraction(1, 2))
    return (-tenths if num < 0 else tenths) / 10


def test_ties_and_signs(spark):
    cases = [(1, 20), (3, 20), (-1, 20), (-3, 20), (0, 7), (-1, 1000), (2393, 10),
             (10 ** 20 + 5, 10), (-(10 ** 20) - 5, 10), (5, 0)]
    df = spark.createDataFrame([(str(n), d) for n, d in cases], "n string, d long")
    got = df.select(round_ratio(F.col("n").cast("decimal(38,0)"), F.col("d")).alias("r")).collect()
    for (n, d), row in zip(cases, got):
        assert row.r == (None if d == 0 else exact_rounding(n, d)), (n, d, row.r)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10 ** 12, 10 ** 12), st.integers(1, 10 ** 6)),
                min_size=1, max_size=20))
def test_matches_fraction_arithmetic(spark, pairs):
    df = spark.createDataFrame([(str(n), d) for n, d in pairs], "n string, d long")
    got = df.select(round_ratio(F.col("n").cast("decimal(38,0)"), F.col("d")).alias("r")).collect()
    assert [r.r for r in got] == [exact_rounding(n, d) for n, d in pairs]
