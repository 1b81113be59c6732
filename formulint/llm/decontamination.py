"""Detect benchmark contamination in a corpus using spaced seeds, tolerating word substitutions.

A seed is the hash of the words at a mask's 1 positions; words at 0 positions are ignored (Ma et
al., "PatternHunter", 2002). Corpus seeds are joined with benchmark seeds, and each hit is verified
by comparing the surrounding text word by word.

Almost no corpus seeds have a match. A size-bounded Bloom filter prunes them map-side, so only the
few candidates reach the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    least,
    length,
    lit,
    struct,
    when,
)

from formulint.functions.generators import select_where
from formulint.llm.batches import (
    to_list_array,
    map_texts,
    select_doc_texts,
    text_or_empty,
)
from formulint.llm.words import Words, normalize_texts
from formulint.operators.joins import lookup_join
from formulint.runtime import checkpoint

MAX_FILTER_BYTES = 32 * 2**20

# Offsets of the three 6-bit seed fields that select bits within one 64-bit Bloom filter word.
_FILTER_SHIFTS = (46, 52, 58)


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as at least ``matches`` equal words out of ``window`` aligned words.

    A benchmark item shorter than ``matches`` words must match in full. The masks are validated on
    construction to guarantee that every such overlap produces a seed hit.
    """

    window: int = 16
    matches: int = 13
    masks: tuple[str, ...] = ("1111111", "11010111", "11100010011")

    def __post_init__(self) -> None:
        if not 0 < self.matches <= self.window <= 32:
            raise ValueError(
                "The window has up to 32 words, and at least one of them must match"
            )
        seed_positions = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatches in combinations(range(self.window), self.window - self.matches):
            if not any(
                positions.isdisjoint(mismatches) for positions in seed_positions
            ):
                raise ValueError(
                    f"The masks miss an overlap with substitutions at {mismatches}"
                )


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule | None = None,
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return one row per overlapping ``doc_id`` and ``item_id`` pair, with its word span.

    The half-open span from ``start_word`` to ``end_word`` covers the document's first through last
    matching word across the pair's overlaps. Words are case-insensitive alphanumeric runs, and
    texts are searched in full. Null and empty texts never match, nor do items shorter than an
    all-ones mask. Documents with a null id are skipped, a null ``item_id`` is treated as a valid
    id, and duplicate rows count once. A smaller Bloom filter sends more rows to the join but never
    changes the result. Other columns are ignored, and the result is empty if either input is empty.
    """
    rule = rule or OverlapRule()
    observation = Observation()
    items = benchmark.select(col("item_id").cast("long"), text_or_empty().alias("text"))
    item_seeds = _extract_seeds(items.distinct(), rule)
    item_seeds = checkpoint(item_seeds.observe(observation, count("*").alias("seeds")))
    bloom = _build_bloom_filter(
        item_seeds, min(4 * observation.get["seeds"], max_filter_bytes // 8)
    )
    candidates = checkpoint(
        _extract_seeds(select_doc_texts(docs), rule, bloom).drop("n_words")
    )

    min_matches = least("n_words", lit(rule.matches)).alias("needed")
    lookup = item_seeds.select(
        "item_id", "seed", min_matches, col("context").alias("expected")
    )
    context_start = col("place") - (rule.window - 1)
    lowest_bit = col("verified").bitwiseAND(-col("verified"))
    return (
        lookup_join(candidates, lookup, ["seed"])
        .withColumn("equal", _word_match_mask(rule))
        .withColumn(
            "verified", select_where(_verified_match_mask(rule), lambda bits: bits != 0)
        )
        .groupBy("doc_id", "item_id")
        .agg(
            F.min(context_start + bit_count(lowest_bit - 1)).alias("start_word"),
            F.max(context_start + length(F.bin("verified"))).alias("end_word"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule | None = None
) -> DataFrame:
    """Drop rows whose id is null or overlaps a benchmark item, preserving all columns."""
    contaminated = find_overlaps(docs, benchmark, rule).select("doc_id")
    rows = docs.select("doc_id", struct("*").alias("row")).dropna(subset="doc_id")
    return rows.join(contaminated, "doc_id", "left_anti").select("row.*")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


def _extract_seeds(
    texts: DataFrame, rule: OverlapRule, bloom: np.ndarray | None = None
) -> DataFrame:
    """Extract seeds that pass the optional Bloom filter, along with their context words.

    The context covers every window that contains the seed's start position.
    """
    key = texts.columns[0]
    schema = f"{key} long, seed long, place long, n_words long, context array<int>"
    return map_texts(
        texts, partial(_seed_batch, key=key, rule=rule, bloom=bloom), schema
    )


def _seed_batch(
    batch: pa.RecordBatch, key: str, rule: OverlapRule, bloom: np.ndarray | None
) -> Sequence:
    words = Words(normalize_texts(batch["text"]))
    seeds_per_mask = []
    for mask_idx, mask in enumerate(rule.masks):
        starts = words.window_starts(len(mask))
        seeds = words.grams(_mask_offsets(mask))[starts] + mask_idx
        selection = slice(None) if bloom is None else _may_contain(bloom, seeds)
        seeds_per_mask.append((starts[selection], seeds[selection].view(np.int64)))
    starts, seeds = map(np.concatenate, zip(*seeds_per_mask))

    context_offsets = np.arange(1 - rule.window, rule.window)
    context = words.around(starts, context_offsets)
    context = np.where(context == 0, 0, context.astype(np.int32) | 1)
    text_idx = words.text_no[starts]
    contexts = to_list_array(
        context.ravel(), np.full(len(starts), len(context_offsets))
    )
    return (
        batch[key].take(text_idx),
        seeds,
        words.place[starts],
        words.counts[text_idx],
        contexts,
    )


def _build_bloom_filter(seeds: DataFrame, max_words: int) -> np.ndarray:
    bloom = np.zeros(2 ** (max(max_words, 1).bit_length() - 1), np.int64)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _FILTER_SHIFTS
    )
    bitmasks = seeds.groupBy(col("seed").bitwiseAND(len(bloom) - 1)).agg(
        bit_or(expr(bits))
    )
    indices, values = (column.to_numpy() for column in bitmasks.toArrow().columns)
    bloom[indices] = values
    return bloom.view(np.uint64)


def _may_contain(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    bitmasks = bloom[seeds.view(np.int64) & (len(bloom) - 1)]
    bits = (bitmasks >> (seeds >> shift & 63) for shift in _FILTER_SHIFTS)
    return reduce(np.bitwise_and, bits) & 1 == 1


def _word_match_mask(rule: OverlapRule) -> Column:
    """Build a bitmask of context positions where both texts match, ignoring zero padding."""
    bits = (
        expr(f"IF(context[{n}] = expected[{n}] AND context[{n}] != 0, {1 << n}L, 0L)")
        for n in range(2 * rule.window - 1)
    )
    return reduce(add, bits)


def _verified_match_mask(rule: OverlapRule) -> Column:
    """Keep the ``equal`` bits that fall in a window with at least ``needed`` matches."""
    windows = (
        col("equal").bitwiseAND((2**rule.window - 1) << n) for n in range(rule.window)
    )
    verified = (
        when(bit_count(bits) >= col("needed"), bits).otherwise(0) for bits in windows
    )
    return reduce(Column.bitwiseOR, verified)
