"""Row numbering and running totals that avoid moving a whole table or group into one task.

A window function sends each group to a single task. These operators range-partition the rows into
similarly sized partitions instead, so a skewed group spans many tasks, and then add each
partition's cumulative offset.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from formulint.runtime import checkpoint

# ``monotonically_increasing_id`` stores the row index in these low bits, the partition ID above.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with a position column, and its row count."""

    rows: DataFrame
    size: int


def row_index_in_partition(increasing_id: Column) -> Column:
    """Extract the zero-based row index within a partition from a ``monotonically_increasing_id``."""
    return increasing_id.bitwiseAND(2**_ROW_BITS - 1)


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> NumberedRows:
    """Add consecutive zero-based row numbers sorted by ``order_by``, which must have no ties."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumn(name, monotonically_increasing_id())
    )
    partition_id = shiftright(name, _ROW_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(i, 0) for i in range(max(row_counts, default=0) + 1)
        ),
    ]
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return NumberedRows(
        sorted_df.withColumn(name, offset + row_index_in_partition(col(name))),
        offsets[-1],
    )


def regroup_positions(df: DataFrame, group_col: str, size: int) -> DataFrame:
    """Renumber the output of ``with_position`` by group, above ``size`` and without a shuffle.

    Order is preserved within each group, and a group's positions are consecutive within one
    ``position_range_id``.
    """
    base_position = ((size >> _ROW_BITS) + 1) << _ROW_BITS
    sorted_df = df.sortWithinPartitions(group_col, "position")
    return checkpoint(
        sorted_df.withColumn("position", base_position + monotonically_increasing_id())
    )


def position_range_id() -> Column:
    """Return an ID for the range partition in which ``regroup_positions`` numbered a row."""
    return shiftright("position", _ROW_BITS)


def with_running_total(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add each group's exclusive running total (``weight_before``) and total (``group_weight``).

    Group keys must not be null, and ``order_by`` must have no ties within a group.
    """
    partition_keys = [*by, "_range"]
    partitioned_df = df.repartitionByRange(*by, *order_by)
    checkpointed_df = checkpoint(
        partitioned_df.withColumn("_range", spark_partition_id())
    )

    group_window = Window.partitionBy(*by)
    subtotals_df = checkpointed_df.groupBy(*partition_keys).agg(
        F.sum(weight).alias(weight)
    )
    offsets_df = subtotals_df.select(
        *partition_keys,
        (F.sum(weight).over(group_window.orderBy("_range")) - col(weight)).alias(
            "_offset"
        ),
        F.sum(weight).over(group_window).alias("group_weight"),
    )

    local_total = F.sum(weight).over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    ) - col(weight)
    return (
        checkpointed_df.join(offsets_df, partition_keys)
        .withColumn("weight_before", col("_offset") + local_total)
        .drop("_range", "_offset")
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, keeping the last row by ``order_by``. Null keys compare equal."""
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    """Deduplicate by aggregation, which unlike a ranking window reduces hot keys before the shuffle."""

    def struct_sql(names: Iterable[str]) -> str:
        return f"struct({', '.join(f'`{name}`' for name in names)})"

    value_struct = struct_sql(name for name in df.columns if name not in keys)
    deduplicated_df = df.groupBy(*keys).agg(
        expr(f"{agg_func}({value_struct}, {struct_sql(order_by)}) AS _row")
    )
    return deduplicated_df.selectExpr(
        *(f"`{n}`" if n in keys else f"_row.`{n}`" for n in df.columns)
    )
