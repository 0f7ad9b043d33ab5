"""Display text and rounding: Python-style float text, half-to-even display rounding, exact means."""

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from calorix.functions.rounding import exact_mean, half_even

VALUES = [0.1, 32.0, 32.013, 1e7, 12345678.123, 1e16, 1.5e-5, 1e-4, 0.001, -0.0, -2.5, 123456789012345.6,
          2.5e-3, 1.2345e20, float("nan"), 0.0125, 7.0, 1e15, -1e-7, 31.009999999999998]


@pytest.mark.parametrize("value,expected", [(0.0125, 0.012), (0.0135, 0.014), (32.0135, 32.014), (2.0005, 2.0), (-1.0005, -1.0)])
def test_half_even_at_shortest_decimal(spark, value, expected):
    assert spark.range(1).select(half_even(F.lit(value), 3).alias("v")).first().v == expected


def test_exact_mean_rounding(spark):
    rows = [(1, 32.00), (1, 32.01), (2, -0.005), (2, -0.005), (3, 0.125), (4, 1.0), (4, 1.0), (4, 1.01), (5, 0.1), (5, 0.2)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r.k: r.m for r in df.groupBy("k").agg(exact_mean(F.col("v")).alias("m")).collect()}
    assert got == {1: 32.01, 2: -0.01, 3: 0.13, 4: 1.0, 5: 0.15}


def test_exact_mean_of_any_mix_of_sizes_equals_fractions(spark):
    groups = [
        [32.004999999999995], [33.3 - 1.295], [-32.005], [0.005, 1e-12], [0.01, -1e-20], [0.01, -1e-11], [1e12, -1e12, 0.5],
        [1e300, -1e300, 5.0], [9999999999.995, 0.005, -3.0], [2.0**53, 0.25], [1e20, 0.01], [-0.004], [1e9, 1.115, 1.115],
        [1.0, -1.01], [-1.0, 1.01], [0.1] * 30, [1e27, -1e27, 0.015, 0.015, 0.015],
    ]
    df = spark.createDataFrame([(k, v) for k, g in enumerate(groups) for v in g], "k long, v double").repartition(7)
    got = {r.k: r.m for r in df.groupBy("k").agg(exact_mean(F.col("v")).alias("m")).collect()}
    for k, group in enumerate(groups):
        mean = sum(Fraction(repr(v)) for v in group) / len(group)
        cents = math.floor(abs(mean) * 100 + Fraction(1, 2))
        assert got[k] == float(Fraction(cents if mean >= 0 else -cents, 100)), group
        assert math.copysign(1, got[k]) == 1 or got[k] < 0
