"""Approximate statistics computed with bounded-memory sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    percentile_approx,
    posexplode,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
)


def approx_quartiles(
    df: DataFrame, group_col: str, measure_cols: Sequence[str], accuracy: int = 2000
) -> DataFrame:
    """Estimate each measure's quartiles per group, with relative rank error near ``1 / accuracy``."""
    values_df = df.unpivot(group_col, list(measure_cols), "measure", "value").filter(
        col("value").isNotNull()
    )
    quartiles_df = values_df.groupBy(group_col, "measure").agg(
        count("*").alias("value_count"),
        percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("estimates"),
    )
    return quartiles_df.select(
        "*", posexplode("estimates").alias("index", "estimate")
    ).select(
        group_col,
        "measure",
        (col("index") + 1).alias("quartile"),
        "value_count",
        "estimate",
    )


def approx_distinct_counts(
    df: DataFrame, group_col: str, value_col: str, log2_size: int = 13
) -> DataFrame:
    """Return the row count and estimated distinct count per group.

    The estimate is exact up to ``2 ** log2_size`` distinct values, with about 1% error beyond that.
    A theta sketch starts small, which suits millions of small groups, and its estimate is
    independent of input order and duplicates.
    """
    estimate = theta_sketch_estimate(theta_sketch_agg(value_col, log2_size))
    return df.groupBy(group_col).agg(
        count("*").alias("row_count"), estimate.alias("distinct_estimate")
    )


def approx_frequent_values(
    df: DataFrame, value_col: str, min_support: float = 0.001
) -> DataFrame:
    """Estimate counts for values found in at least a ``min_support`` fraction of non-null rows.

    Values with a frequency below ``min_support / 2`` are never returned, and the frequency error is
    at most ``min_support / 4``. Only fixed-size sketches are shuffled, regardless of cardinality.
    They are merged in two stages, so no task has to merge one sketch per input partition.
    """
    # A sketch that tracks n values overestimates by at most 3.5 / n of all rows.
    max_items_tracked = math.ceil(3.5 / (min_support / 4))
    max_results = math.ceil(2 / min_support)
    num_buckets = math.isqrt(df.sparkSession.sparkContext.defaultParallelism) * 4

    bucketed_df = df.filter(col(value_col).isNotNull()).withColumn(
        "lane", spark_partition_id() % num_buckets
    )
    sketches_df = bucketed_df.groupBy("lane").agg(
        expr(f"approx_top_k_accumulate(`{value_col}`, {max_items_tracked})").alias(
            "sketch"
        ),
        count("*").alias("total_rows"),
    )
    # Group by a constant so empty partitions do not emit an untyped sketch, which causes a failure.
    merged_df = sketches_df.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("total_rows").alias("total_rows"),
    )
    return (
        merged_df.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_results}))", "total_rows"
        )
        .filter(col("count") >= 0.75 * min_support * col("total_rows"))
        .toDF(value_col, "count_estimate", "total_rows")
    )
