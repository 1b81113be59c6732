"""Numeric helpers for missing values, flags, exact rounding and significance tests."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    java_method,
    lit,
    nanvl,
    nullif,
    signum,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from formulint.functions.reuse import accepts_names

SIGNIFICANCE_LEVEL = 0.05


@accepts_names
def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(value, lit(None).cast("double"))


@accepts_names
def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


@accepts_names
def flag_positive(count: Column) -> Column:
    """Return 1 if the count is positive, otherwise 0."""
    return flag(count > 0)


@accepts_names
def total(value: Column) -> Column:
    """Sum a column, returning 0 instead of null if there are no values."""
    return coalesce(F.sum(value), lit(0))


def percent(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage, or null if the denominator is 0."""
    return try_divide(numerator * 100.0, denominator)


def rounded_ratio(
    numerator: Column, denominator: Column, scale: int, halves_to_even: bool = False
) -> Column:
    """Round the exact quotient of an integer or decimal and a count; null if the count is 0.

    Ties round away from zero unless ``halves_to_even`` is set. They are detected from the
    remainder, because floating-point and decimal division would both cause double rounding.
    """
    divisor = nullif(denominator, lit(0))
    scaled = F.abs(numerator).cast("decimal(34,10)") * 10**scale
    quotient = call_function("div", scaled, divisor)
    twice_remainder = scaled % divisor * 2
    tie_rounds_up = quotient % 2 == 1 if halves_to_even else lit(True)
    rounds_up = (twice_remainder > divisor) | (
        (twice_remainder == divisor) & tie_rounds_up
    )
    return signum(numerator).cast("long") * (quotient + flag(rounds_up)) / 10**scale


def sample_summary(value: Column) -> Column:
    """Aggregate a sample into a struct of size, mean and sum of squared deviations for t-tests."""
    has_variance = F.min(value) < F.max(value)
    sum_of_squares = when(has_variance, var_pop(value) * F.count(value)).otherwise(0.0)
    return struct(
        F.count(value).alias("size"),
        avg(value).alias("mean"),
        sum_of_squares.alias("squares"),
    )


def pooled_t_test(first: Column, second: Column) -> list[Column]:
    """Run a two-sided, independent-samples Student's t-test on two ``sample_summary`` structs.

    Returns ``t_statistic``, ``p_value`` and ``significant``. All three columns are null if either
    sample is empty or both have zero variance.
    """
    dof = (first["size"] + second["size"] - 2).cast("double")
    pooled_variance = try_divide(first["squares"] + second["squares"], dof)
    standard_error = sqrt(
        try_divide(pooled_variance, first["size"])
        + try_divide(pooled_variance, second["size"])
    )
    t = try_divide(first["mean"] - second["mean"], standard_error)
    p = two_sided_p_value(t, dof)
    significant = p <= SIGNIFICANCE_LEVEL
    return [
        t.alias("t_statistic"),
        p.alias("p_value"),
        significant.alias("significant"),
    ]


def two_sided_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Student's ``t`` with ``dof`` degrees of freedom.

    Uses the regularised beta function from the Commons Math library bundled with Spark. The smaller
    of the two complementary arguments is passed, to preserve precision with billions of rows.
    """

    def regularised_beta(x: Column, a: Column, b: Column) -> Column:
        method = lit("org.apache.commons.math3.special.Beta"), lit("regularizedBeta")
        return java_method(*method, x, a, b).cast("double")

    t_squared, half = t * t, lit(0.5)
    central_prob = regularised_beta(t_squared / (dof + t_squared), half, dof / 2)
    tail_prob = regularised_beta(dof / (dof + t_squared), dof / 2, half)
    return when(t_squared < 9, 1 - central_prob).when(t_squared >= 9, tail_prob)
