"""Quality filtering of repetitive and incompressible text by zstandard compression ratio.

The compression ratio of prose falls in a narrow, length-dependent band. Text far below the band is
repetitive, and text far above it is noise such as encoded data. Fixed-size chunks are also checked,
because a document that is half repetition and half noise has a normal overall ratio.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    log2,
    sqrt,
    transform,
    try_divide,
    when,
)

from formulint.llm.batches import map_texts, text_or_empty
from formulint.llm.words import WHITE_SPACE, Words, span_mask, mix64, to_utf8_bytes
from formulint.runtime import checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = b"#*$%&|<>"

_NON_CHARACTER_BYTES = WHITE_SPACE + bytes(range(0x80, 0xC0))
# Texts are bucketed into length classes by floor(log2(bytes)). Chunks use the class after the last.
_CHUNK_CLASS = 32
_BINS_PER_UNIT = 200
# Prior for each class: the number of pseudo-observations and their spread around typical prose.
_PRIOR_TEXTS = 20
_PRIOR_REACH = 0.08


@dataclass(frozen=True)
class BandSettings:
    """Settings for the accepted compression ratio bands.

    A band extends ``deviations`` robust standard deviations from the median log ratio of its length
    class, by at least ``min_below`` and ``min_above``, capped at ``max_reach`` from typical prose.
    ``max_odd_chunks`` is the fraction of a document's chunks allowed outside the chunk band.
    """

    level: int = 3
    chunk_bytes: int = 1024
    deviations: float = 5.0
    min_below: float = 0.1
    min_above: float = 0.25
    max_reach: float = 0.6
    max_odd_chunks: float = 0.3


def assess_quality(
    docs: DataFrame, settings: BandSettings = BandSettings()
) -> DataFrame:
    """Compute full-text quality metrics, a ``kept`` flag and a rejection ``reason`` for each row.

    The base rules reject texts with fewer than ``MIN_WORDS`` words, including null and empty ones,
    or with more than ``MAX_REPEAT_PERCENT`` of their words in repeated n-grams. The bands are
    fitted on all distinct texts that pass these rules, and their bounds are inclusive. Every row
    gets a result regardless of its id, and identical texts get identical results. Other columns are
    ignored, and empty input returns no rows.
    """
    metrics = checkpoint(
        map_texts(
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text")),
            partial(
                _compute_text_metrics,
                level=settings.level,
                chunk_bytes=settings.chunk_bytes,
            ),
            "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
            " n_repeat_words long, n_bytes long, packed_bytes long, packed_chunks array<int>",
        )
    )
    too_short = col("n_words") < MIN_WORDS
    too_many_repeats = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    length_class = floor(log2("n_bytes")).cast("int")
    doc_log_ratio = _log_size_ratio(col("packed_bytes"), col("n_bytes"))
    chunk_log_ratios = transform(
        "packed_chunks", lambda size: _log_size_ratio(size, lit(settings.chunk_bytes))
    )

    valid_metrics = (
        metrics.filter(~(too_short | too_many_repeats)).drop("doc_id").distinct()
    )
    samples = valid_metrics.select(length_class, doc_log_ratio).union(
        valid_metrics.select(lit(_CHUNK_CLASS), explode(chunk_log_ratios))
    )
    lower_bounds, upper_bounds = _fit_bands(
        samples.toDF("length_class", "excess"), settings
    )

    chunk_lower = lower_bounds[_CHUNK_CLASS]
    chunk_upper = upper_bounds[_CHUNK_CLASS]
    n_outliers = F.size(
        F.filter(chunk_log_ratios, lambda x: ~x.between(chunk_lower, chunk_upper))
    )
    max_outliers = greatest(settings.max_odd_chunks * F.size(chunk_log_ratios), lit(1))
    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(doc_log_ratio < lit(lower_bounds)[length_class], "repetitive")
        .when(doc_log_ratio > lit(upper_bounds)[length_class], "incompressible")
        .when(n_outliers > max_outliers, "odd_chunks")
    )
    return metrics.withColumn("reason", reason).select(
        *metrics.columns[:6],
        (too_short | too_many_repeats).alias("base_failed"),
        isnull("reason").alias("kept"),
        "reason",
        try_divide("packed_bytes", "n_bytes").alias("ratio"),
    )


def _log_size_ratio(compressed_bytes: Column, n_bytes: Column) -> Column:
    """Return log(compressed size / expected size for prose), including the frame header."""
    expected_bytes = 9 + least(n_bytes, 0.4 * n_bytes + 3.9 * sqrt(n_bytes))
    return log(compressed_bytes / expected_bytes)


def _fit_bands(
    samples: DataFrame, settings: BandSettings
) -> tuple[list[float], list[float]]:
    """Fit lower and upper bounds per length class from a bounded-size histogram of all samples."""
    histogram = samples.groupBy(
        "length_class", F.round(col("excess") * _BINS_PER_UNIT)
    ).count()
    classes, bins, counts = np.array(histogram.collect(), float).reshape(-1, 3).T
    prior_samples = np.linspace(-_PRIOR_REACH, _PRIOR_REACH, _PRIOR_TEXTS)
    lower_bounds, upper_bounds = [], []
    for length_class in range(_CHUNK_CLASS + 1):
        values = np.append(
            prior_samples, bins[classes == length_class] / _BINS_PER_UNIT
        )
        weights = np.append(np.ones(_PRIOR_TEXTS), counts[classes == length_class])
        median = _weighted_median(values, weights)
        margin = (
            settings.deviations
            * 1.4826
            * _weighted_median(np.abs(values - median), weights)
        )
        lower_bounds.append(
            max(median - max(margin, settings.min_below), -settings.max_reach)
        )
        upper_bounds.append(
            min(median + max(margin, settings.min_above), settings.max_reach)
        )
    return lower_bounds, upper_bounds


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))


def _compute_text_metrics(
    batch: pa.RecordBatch, level: int, chunk_bytes: int
) -> Sequence:
    texts = to_utf8_bytes(batch["text"])
    words = Words(texts)
    compress = zstandard.ZstdCompressor(level=level).compress

    def get_compressed_chunk_sizes(text: bytes) -> list[int]:
        """Return each chunk's compressed size. The last chunk overlaps to keep lengths equal."""
        last_start = len(text) - chunk_bytes
        starts = (
            [*range(0, last_start, chunk_bytes), last_start] if last_start >= 0 else []
        )
        return [len(compress(text[start : start + chunk_bytes])) for start in starts]

    return (
        batch["doc_id"],
        words.counts,
        [len(text.translate(None, _NON_CHARACTER_BYTES)) for text in texts],
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        [_count_duplicate_lines(text) for text in texts],
        _count_repeated_words(words),
        [len(text) for text in texts],
        [len(compress(text)) for text in texts],
        [get_compressed_chunk_sizes(text) for text in texts],
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by n-grams that occur more than once in that text."""
    starts = words.window_starts(REPEAT_WINDOW)
    ngram_hashes = words.grams(range(REPEAT_WINDOW))[starts] + mix64(
        words.text_no[starts]
    )
    _, ngram_ids, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = starts[counts[ngram_ids] > 1]
    return words.count_per_text(
        span_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(words))
    )
