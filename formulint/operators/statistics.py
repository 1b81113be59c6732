"""Exact descriptive statistics for tables of any size.

Statistics that are undefined for empty, single-row or constant inputs are null and never raise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    explode,
    expr,
    first,
    floor,
    greatest,
    inline,
    least,
    lit,
    regr_intercept,
    regr_slope,
    row_number,
    sqrt,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType, FloatType

from formulint.functions.numbers import (
    is_finite,
    percent,
    pooled_t_test,
    sample_summary,
    total,
)
from formulint.operators.joins import lookup_join
from formulint.operators.ordering import with_running_total
from formulint.runtime import checkpoint

# Tolerance for treating a value as equal to a bin edge or box plot fence.
BIN_EDGE_TOLERANCE = 1e-9

# Distance of the box plot fences from Q1 and Q3, in interquartile ranges.
IQR_MULTIPLIER = 1.5


def null_counts(df: DataFrame) -> DataFrame:
    """Return the data type, row count and number of null or NaN values for each column."""

    def build_profile_sql(name: str) -> str:
        data_type = df.schema[name].dataType
        is_float = isinstance(data_type, (DoubleType, FloatType))
        is_missing = f"`{name}` IS NULL" + (f" OR isnan(`{name}`)" if is_float else "")
        return (
            f"struct('{name}' AS column_name, '{data_type.simpleString()}' AS data_type,"
            f" count(*) AS row_count, count_if({is_missing}) AS null_count)"
        )

    stats = df.agg(
        expr(f"array({', '.join(map(build_profile_sql, df.columns))})").alias("columns")
    )
    return stats.select(inline("columns")).withColumn(
        "null_pct", percent(col("null_count"), col("row_count"))
    )


def top_values(df: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the most frequent non-null values and their ``count``, smaller value first on ties."""
    counts = df.filter(col(column).isNotNull()).groupBy(column).count()
    return counts.orderBy(desc("count"), column).limit(limit)


def group_stats(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute a column's count, mean and sample standard deviation per group, ignoring nulls."""
    return (
        df.dropna(subset=[*keys, column])
        .groupBy(*keys)
        .agg(
            count("*").alias("product_count"),
            avg(column).alias(f"mean_{column}"),
            stddev_samp(column).alias(f"std_{column}"),
        )
    )


def cohort_means(
    df: DataFrame,
    label_column: str,
    cohorts: Mapping[str | int, Column],
    measures: Sequence[str],
) -> DataFrame:
    """Compute each cohort's count and means in a single pass. Cohorts may overlap or be empty."""
    summaries = (
        struct(
            lit(name).alias(label_column),
            count_if(in_cohort).alias("product_count"),
            *(avg(when(in_cohort, col(m))).alias(f"mean_{m}") for m in measures),
        )
        for name, in_cohort in cohorts.items()
    )
    return df.agg(array(*summaries).alias("cohorts")).select(inline("cohorts"))


def compare_means_by_flag(
    df: DataFrame, flags: Sequence[str], column: str
) -> DataFrame:
    """For each 0/1 flag, run a pooled t-test on ``column`` between flagged and unflagged rows."""
    samples = (
        struct(
            lit(name).alias("flag"),
            sample_summary(when(col(name) == 1, col(column))).alias("flagged"),
            sample_summary(when(col(name) == 0, col(column))).alias("others"),
        )
        for name in flags
    )
    flagged = col("flagged")
    unflagged = col("others")
    return (
        df.agg(array(*samples).alias("samples"))
        .select(inline("samples"))
        .select(
            "flag",
            flagged["size"].alias("count_with"),
            flagged["mean"].alias("mean_with"),
            unflagged["size"].alias("count_without"),
            unflagged["mean"].alias("mean_without"),
            *pooled_t_test(flagged, unflagged),
        )
    )


def histogram(
    df: DataFrame, column: str, bins: int, weights: Mapping[str, Column]
) -> DataFrame:
    """Bucket a column's finite values into equal-width bins, including empty bins.

    ``weights`` maps each output column to its per-row weight. Bins include their lower edge, and
    the last bin includes both edges. If all values are equal, the range is padded by 0.5 each way.
    """
    sums = [F.sum(name).alias(name) for name in weights]
    weighted = df.filter(is_finite(column)).select(
        column, *(c.alias(n) for n, c in weights.items())
    )
    bounds = Observation()
    value_counts = checkpoint(
        weighted.groupBy(column)
        .agg(*sums)
        .observe(bounds, F.min(column).alias("low"), F.max(column).alias("high"))
    )
    low, high = bounds.get["low"], bounds.get["high"]
    all_bins = df.sparkSession.range(0, 0 if low is None else bins, numPartitions=1)
    if low == high:
        low, high = (low or 0) - 0.5, (high or 0) + 0.5
    width = (high - low) / bins

    index = least(
        floor((col(column) - low + BIN_EDGE_TOLERANCE) / width), lit(bins - 1)
    )
    populated_bins = value_counts.select(index.alias("id"), *weights)
    binned = populated_bins.unionByName(
        all_bins.withColumns(dict.fromkeys(weights, lit(0)))
    )
    bin_no = col("id").cast("int") + 1
    return (
        binned.groupBy("id")
        .agg(*sums)
        .select(
            bin_no.alias("bin_no"),
            (low + (bin_no - 1) * width).alias("lower_edge"),
            when(bin_no < bins, low + bin_no * width)
            .otherwise(high)
            .alias("upper_edge"),
            *weights,
        )
        .orderBy("bin_no")
    )


def describe(df: DataFrame, column: str) -> DataFrame:
    """Return one row of count, mean, spread, interpolated quartiles and bias-adjusted skewness."""
    ranked = _ranked_values(
        df.select(lit("").alias("group"), col(column).alias("value"))
    )
    x, weight = col("value"), col("count")
    mean = F.sum(x * weight) / F.sum(weight)
    deviations = ranked.withColumn("deviation", x - ranked.agg(mean).scalar())
    summary = deviations.agg(
        total(weight).alias("n"),
        mean.alias("mean"),
        F.min(x).alias("low"),
        F.max(x).alias("high"),
        *(
            F.sum(col("deviation") ** power * weight).alias(f"sum{power}")
            for power in (2, 3)
        ),
        *_quartiles(),
    )
    n = col("n").cast("double")
    is_non_constant = col("low") < col("high")
    std = sqrt(col("sum2") / (n - 1))
    skewness = try_divide(n / ((n - 1) * (n - 2)) * col("sum3"), std**3)
    return summary.select(
        col("n").alias("product_count"),
        col("mean").alias(f"mean_{column}"),
        col("median").alias(f"median_{column}"),
        when(n >= 2, when(is_non_constant, std).otherwise(0.0)).alias(f"std_{column}"),
        col("low").alias(f"min_{column}"),
        col("high").alias(f"max_{column}"),
        "q1",
        "q3",
        (col("q3") - col("q1")).alias("iqr"),
        when(n >= 3, when(is_non_constant, skewness).otherwise(0.0)).alias("skewness"),
    )


def box_stats(
    df: DataFrame, column: str, by: str, overall_label: str = "All"
) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per group, plus an ``overall_label`` row."""
    groups = explode(array_compact(array(by, lit(overall_label))))
    ranked = _ranked_values(
        df.select(groups.alias("group"), col(column).alias("value"))
    )
    quartiles = ranked.groupBy("group").agg(*_quartiles())

    x = col("value")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = IQR_MULTIPLIER * (q3 - q1) + BIN_EDGE_TOLERANCE
    is_inlier = x.between(q1 - fence_offset, q3 + fence_offset)
    return (
        lookup_join(ranked.select("group", "value", "count"), quartiles, ["group"])
        .groupBy(col("group").alias(by))
        .agg(
            F.sum("count").alias("product_count"),
            first(q1).alias("q1"),
            first("median").alias(f"median_{column}"),
            first(q3).alias("q3"),
            F.min(least(when(is_inlier, x), q1)).alias("whisker_low"),
            F.max(greatest(when(is_inlier, x), q3)).alias("whisker_high"),
            total(when(~is_inlier, col("count"))).alias("outlier_count"),
        )
    )


def _ranked_values(df: DataFrame) -> DataFrame:
    """Return each group's distinct values with their counts and ranks.

    This avoids Spark's exact ``percentile``, which holds a group's values in one task's memory.
    """
    counts = df.filter(col("value").isNotNull()).groupBy("group", "value").count()
    return with_running_total(counts, ["group"], ["value"], "count")


def _quartiles() -> list[Column]:
    """Build quartile aggregates over ``_ranked_values``, interpolating between adjacent ranks."""

    def value_at(rank: str) -> str:
        return f"max(CASE WHEN weight_before <= {rank} THEN value END)"

    def quantile(probability: float) -> Column:
        rank = f"{probability}D * (group_weight - 1)"
        lower = value_at(f"floor({rank})")
        upper = value_at(f"ceil({rank})")
        return expr(f"{lower} + ({upper} - {lower}) * max({rank} % 1)")

    return [
        quantile(0.25).alias("q1"),
        quantile(0.5).alias("median"),
        quantile(0.75).alias("q3"),
    ]


def fit_trend_line(df: DataFrame, x: str, y: str) -> DataFrame:
    """Return one row with the least-squares fit of ``y`` on ``x`` and their correlation."""
    return df.dropna(subset=[x, y]).agg(
        count("*").alias("product_count"),
        when(_is_non_constant(x), regr_slope(y, x)).alias("slope"),
        when(_is_non_constant(x), regr_intercept(y, x)).alias("intercept"),
        _pearson(x, y).alias("r"),
    )


def correlations(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute Pearson's r for every ordered pair of columns, using rows where both are non-null.

    ``{target}_place`` ranks the other columns by their signed correlation with the target.
    """
    stack_args = ", ".join(
        f"'{a}', '{b}', double(`{a}`), double(`{b}`)"
        for a, b in combinations_with_replacement(columns, 2)
    )
    num_pairs = len(columns) * (len(columns) + 1) // 2
    upper_triangle = (
        df.selectExpr(f"stack({num_pairs}, {stack_args}) AS (a, b, x, y)")
        .dropna()
        .groupBy("a", "b")
        .agg(count("*").alias("pair_count"), _pearson("x", "y").alias("r"))
    )

    names = lit(list(columns))
    pairs = df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(names).alias("column_a")
    )
    pairs = pairs.withColumn("column_b", explode(names))
    symmetric = upper_triangle.selectExpr(
        "stack(2, a, b, b, a) AS (column_a, column_b)", "pair_count", "r"
    )
    matrix = (
        pairs.unionByName(symmetric, allowMissingColumns=True)
        .repartition("column_b")
        .groupBy("column_a", "column_b")
        .agg(
            coalesce(F.max("pair_count"), lit(0)).alias("pair_count"),
            F.max("r").alias("r"),
        )
    )

    column_a = col("column_a")
    column_b = col("column_b")
    r = col("r")
    # Round so that equal correlations tie regardless of floating-point summation order.
    score = when((column_b == target) & (column_a != target), F.round(r, 12))
    rank = row_number().over(
        Window.partitionBy(column_b).orderBy(score.desc(), column_a)
    )
    return matrix.withColumns(
        {
            "r": when(r.isNotNull() & (column_a == column_b), 1.0).otherwise(r),
            f"{target}_place": when(score.isNotNull(), rank),
        }
    )


def _is_non_constant(column: str) -> Column:
    """Check that a column varies using min and max, which unlike variance have no rounding error."""
    return F.min(column) < F.max(column)


def _pearson(x: str, y: str) -> Column:
    """Return Pearson's r, or null for a constant column, where Spark's ``corr`` would raise."""
    denom = stddev_pop(x) * stddev_pop(y)
    return when(
        _is_non_constant(x) & _is_non_constant(y), try_divide(covar_pop(x, y), denom)
    )
