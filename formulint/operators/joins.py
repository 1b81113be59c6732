"""Many-to-few joins that keep partitions balanced when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from formulint.functions.numbers import total
from formulint.runtime import checkpoint, checkpoint_and_release, shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20

# Salts are hash-partitioned, so an even distribution needs several salts per partition.
_SALTS_PER_PARTITION = 8

# A hot key must have more than 1/_MAX_HOT_KEYS of all rows, which bounds the number of hot keys.
_MAX_HOT_KEYS = 20_000
_ROWS_PER_SALT = 64


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join that salts each key to spread its rows across all shuffle partitions.

    Lookup rows are replicated only for the salts that occur with their key, so a rare key costs
    one copy and the lookup may be as large as ``df``. The salt is a hash of the row, so it is
    deterministic across task retries. ``df`` is read twice.
    """
    num_salts = _SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    salted_df = df.withColumn("_salt", pmod(xxhash64(*df.columns), lit(num_salts)))
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner or left join to a typically small lookup table, such as one built from the watchlist.

    The lookup is materialized and its size measured first. It is broadcast if it fits within
    ``max_broadcast_bytes``; otherwise this falls back to ``salted_join``.
    """
    observation = Observation()
    size_bytes = total(octet_length(to_json(struct("*")))).alias("bytes")
    lookup = checkpoint(lookup.observe(observation, size_bytes))
    if observation.get["bytes"] <= max_broadcast_bytes:
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def skew_aware_join(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join that salts only the hot keys and reads ``df`` once.

    ``groups`` must have one row per key, with that key's row count in ``df`` as ``group_size``.
    The hot keys are broadcast. Their number is bounded, so keys only need to be of bounded width.
    """
    size = col("group_size")
    observation = Observation()
    groups = checkpoint_and_release(
        groups.observe(
            observation, total(size).alias("rows"), F.max(size).alias("largest")
        )
    )
    skew_threshold = max(_ROWS_PER_SALT, observation.get["rows"] // _MAX_HOT_KEYS)
    if (observation.get["largest"] or 0) <= skew_threshold:
        return df.join(groups, list(keys), how)

    max_salts = lit(_SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession))
    num_salts = when(
        size > skew_threshold, least(ceil(size / _ROWS_PER_SALT), max_salts)
    )
    hot_keys_df = broadcast(
        groups.filter(size > skew_threshold).select(*keys, num_salts.alias("_salt"))
    )
    row_salt = coalesce(pmod(xxhash64(*df.columns), col("_salt")), lit(0))
    salted_df = df.join(hot_keys_df, list(keys), "left").withColumn("_salt", row_salt)
    all_salts = explode(sequence(lit(0), coalesce(num_salts, lit(1)) - 1))
    return salted_df.join(
        groups.withColumn("_salt", all_salts), [*keys, "_salt"], how
    ).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    having: Column | str = "true",
) -> DataFrame:
    """Add ``group_size`` and the given group-level aggregates to each row.

    Unlike a window function, this does not need a whole group in one task. Rows with a null key
    and groups that fail ``having`` are dropped. ``df`` is read twice.
    """
    groups_df = df.groupBy(*keys).agg(count("*").alias("group_size"), *agg_exprs)
    return skew_aware_join(df, groups_df.filter(having), keys)
