"""Tests for exact rounding and t-test p-values."""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from formulint.functions import numbers
from tests.helpers import two_sided_p_value


@pytest.mark.parametrize(
    ("to_even", "rule"), [(False, ROUND_HALF_UP), (True, ROUND_HALF_EVEN)]
)
def test_rounded_ratio_rounds_exact_value_once(spark, to_even, rule):
    cases = [
        (Decimal(num), denom)
        for num in range(-40, 700, 7)
        for denom in (1, 3, 8, 11, 200)
    ]
    just_below_midpoint = (Decimal(5 * 10**12 - 1), 10**15)
    cases += [just_below_midpoint, (Decimal("2.675"), 1), (Decimal("693"), 8)]
    ratio = numbers.rounded_ratio(col("top"), col("bottom"), 2, to_even)
    result_df = spark.createDataFrame(cases, "top decimal(30, 10), bottom long").select(
        ratio
    )
    expected = [
        float((num / denom).quantize(Decimal("0.01"), rule)) for num, denom in cases
    ]
    assert [row[0] for row in result_df.collect()] == expected


def test_division_by_zero_returns_null(spark):
    one, zero = lit(1), col("id")
    result_df = spark.range(1).select(
        numbers.rounded_ratio(one, zero, 1), numbers.percent(one, zero)
    )
    assert tuple(result_df.first()) == (None, None)


def test_p_values_match_integrated_density(spark):
    cases = [
        (t, float(dof))
        for t in (0.0, -0.3, 1.96, 2.99, 3.0, -8.0)
        for dof in (1, 2, 18, 5000)
    ]
    p_value = numbers.two_sided_p_value(col("t"), col("freedom"))
    result_df = spark.createDataFrame(cases, "t double, freedom double").select(p_value)
    assert [row[0] for row in result_df.collect()] == pytest.approx(
        [two_sided_p_value(*case) for case in cases], abs=1e-8
    )


@pytest.mark.parametrize("t", [0.001, 1.0, 2.5, 3.5, 40.0])
def test_p_values_match_normal_approximation_for_large_samples(spark, t):
    p_value = (
        spark.range(1).select(numbers.two_sided_p_value(lit(t), lit(1e11))).first()[0]
    )
    assert p_value == pytest.approx(math.erfc(t / math.sqrt(2)), abs=1e-6)
