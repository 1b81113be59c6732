"""Temperature-based sampling of sources into a training mixture.

A source's weight is its token share raised to an exponent, then normalised. Exponent 1 keeps the
original proportions and 0 weights all sources equally; bisection finds the exponent that meets the
targets. Each source then fills its token quota from blocks of documents, reshuffled every epoch.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    to_json,
    try_divide,
    xxhash64,
)

from formulint.functions.generators import select_where
from formulint.llm.words import WORD_PATTERN
from formulint.operators.joins import lookup_join
from formulint.operators.ordering import with_running_total
from formulint.runtime import checkpoint


@dataclass(frozen=True)
class MixSettings:
    """Targets and limits for source mixing.

    ``target_entropy`` is the entropy of the weights as a fraction of its maximum. ``max_epochs``
    caps the number of passes over a source and takes precedence if the two conflict. ``budget`` is
    the size of the mixture as a multiple of the corpus token count.
    """

    target_entropy: float = 0.97
    max_epochs: float = 3.0
    budget: float = 0.9
    block_tokens: int = 32_768
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError(
                "The budget must be positive and attainable within max_epochs"
            )


class MixResult(NamedTuple):
    """The sampled rows, the per-source sampling plan, and the selected exponent."""

    rows: DataFrame
    sources: DataFrame
    exponent: float


def find_exponent(
    sizes: np.ndarray, counts: np.ndarray, settings: MixSettings
) -> float:
    """Find the sampling exponent, given ``counts[i]`` sources with ``sizes[i]`` tokens each."""
    if len(sizes) < 2:
        return 1.0

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def is_below_target_entropy(exponent: float) -> bool:
        entropy = -counts @ (weights(exponent) * np.log(weights(exponent)))
        return entropy < settings.target_entropy * math.log(counts.sum())

    def is_within_max_epochs(exponent: float) -> bool:
        epochs = settings.budget * (counts @ sizes) * weights(exponent) / sizes
        return epochs.max() <= settings.max_epochs

    return max(_bisect(is_below_target_entropy), _bisect(is_within_max_epochs))


def mix_sources(
    docs: DataFrame, settings: MixSettings = MixSettings(), tokens: Column | None = None
) -> MixResult:
    """Sample documents, repeating as needed, so each ``source`` gets its share of the budget.

    ``rows`` has one row per sample: ``document`` (a struct of all input columns), ``n_tokens``, the
    zero-based ``epoch``, and ``progress`` (the fraction of the source's quota filled before it).
    Sorting by ``progress`` interleaves the sources evenly. Each source ends within half a document
    of its quota, and the sample counts of its documents differ by at most one.

    ``tokens`` defaults to the word count of ``text``. Documents with a zero or null token count are
    never sampled, and long documents are never truncated. Null is treated as its own source, and
    duplicate rows as separate documents. Sampling is deterministic given the rows and the seed.
    Other columns may have any name, and empty input returns no rows.
    """
    token_count = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    keyed_docs = docs.select(
        struct("*").alias("document"),
        to_json(struct("source")).alias("source_key"),
        select_where(token_count.cast("long"), lambda n: n > 0).alias("n_tokens"),
        xxhash64(lit(settings.seed), "doc_id", "text").alias("draw"),
    )
    doc_sizes = checkpoint(
        keyed_docs.select("document.source", *keyed_docs.columns[1:])
    )
    plan, exponent = _plan_sources(doc_sizes, settings)

    def assign_blocks(df: DataFrame) -> DataFrame:
        joined = lookup_join(df, plan.select("source_key", "blocks"), ["source_key"])
        return joined.withColumn("block", pmod("draw", "blocks")).drop("blocks")

    block_keys = ["source_key", "block"]
    running_window = Window.partitionBy(*block_keys).orderBy("draw", "n_tokens")
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset = col("block_offset") + col("block_tokens") - col("n_tokens")
    sampled = (
        assign_blocks(keyed_docs)
        .withColumn("block_tokens", F.sum("n_tokens").over(running_window))
        .join(
            _schedule_block_epochs(assign_blocks(doc_sizes), plan, settings.seed),
            block_keys,
        )
        .filter(offset + col("n_tokens") / 2 < col("quota"))
        .select(
            "document", "n_tokens", "epoch", (offset / col("quota")).alias("progress")
        )
    )
    return MixResult(
        sampled, plan.select("source", "tokens", "weight", "quota"), exponent
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] satisfying a monotonic predicate, or 1 if none."""
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        low, high = (low, middle) if predicate(middle) else (middle, high)
    return high


def _plan_sources(
    doc_sizes: DataFrame, settings: MixSettings
) -> tuple[DataFrame, float]:
    """Compute each source's weight, token quota and block count, plus the sampling exponent.

    Only distinct source sizes are collected to the driver: at most sqrt(2n) for n tokens.
    """
    totals = checkpoint(
        doc_sizes.groupBy("source_key", "source").agg(F.sum("n_tokens").alias("tokens"))
    )
    size_histogram = sorted(totals.groupBy("tokens").count().collect())
    sizes, counts = np.array(size_histogram, float).reshape(-1, 2).T
    exponent = find_exponent(sizes, counts, settings)
    weight = try_divide(F.pow("tokens", exponent), lit(float(counts @ sizes**exponent)))
    plan_columns = {
        "weight": weight,
        "quota": weight * (settings.budget * float(counts @ sizes)),
        "blocks": ceil(col("tokens") / settings.block_tokens),
    }
    return totals.withColumns(plan_columns), exponent


def _schedule_block_epochs(
    doc_blocks: DataFrame, plan: DataFrame, seed: int
) -> DataFrame:
    """Return each (block, epoch) that starts within its source's quota, with its token offset."""
    block_sizes = doc_blocks.groupBy("source_key", "block").agg(
        F.sum("n_tokens").alias("size")
    )
    last_epoch = floor(col("quota") / col("tokens")).cast("int")
    block_epochs = (
        lookup_join(
            block_sizes, plan.select("source_key", "tokens", "quota"), ["source_key"]
        )
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("turn", xxhash64(lit(seed), "source_key", "epoch", "block"))
    )
    return (
        with_running_total(
            block_epochs, ["source_key"], ["epoch", "turn", "block"], "size"
        )
        .filter("weight_before < quota")
        .select(
            "source_key",
            "block",
            "epoch",
            "quota",
            col("weight_before").alias("block_offset"),
        )
    )
