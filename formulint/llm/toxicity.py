"""Detect toxic passages as maximal-scoring segments of word log-odds.

Each word is scored by its log-odds of appearing in a toxic document, using Dirichlet priors (Monroe
et al., "Fightin' Words", 2008). A single pass finds all maximal segments of a text (Ruzzo and
Tompa, 1999). The top segment scores in clean text follow an extreme value distribution (Karlin and
Altschul, 1990), which converts each segment's score into a p-value for a text of that length. A
document's evidence is the total surprisal of its segments, so length neither dilutes a toxic
passage nor produces false positives.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    col,
    count_if,
    desc,
    exp,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log,
    log1p,
    pmod,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from formulint.functions.numbers import total
from formulint.llm.batches import (
    map_texts,
    select_doc_texts,
    column_to_numpy,
    make_text_udf,
)
from formulint.llm.logistic import fit_logistic, probability
from formulint.llm.words import Words, mix64, normalize_texts
from formulint.operators.joins import with_group_totals
from formulint.runtime import checkpoint

THRESHOLD = 0.3
MAX_TRAINING_DOCUMENTS = 200_000
MAX_LEXICON_ENTRIES = 500_000
SIGNIFICANCE = 0.05

_STEM_CHARS = 4
_FORMS_PER_TEXT = 4
_PRIOR_COUNT = 2.0
# A word or stem must meet both a minimum odds ratio and a minimum log-likelihood ratio. The latter
# is high enough that almost no term in a large vocabulary passes by chance.
_MIN_ODDS_FACTOR = 4.0
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
# Per-word penalty that gives the cumulative score of ordinary text a negative drift.
_WORD_COST = 0.05
_FOLDS = 3
_SKETCH_SIZE = 3

_SCAN_SCHEMA = (
    "n_words long, segments array<struct<start: long, end: long, log_odds: double>>"
)


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores before and after it.

    ``lower`` is the index of the nearest preceding candidate with a smaller ``before`` score.
    """

    start: int
    end: int
    before: float
    after: float
    lower: int


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """Return all maximal-scoring segments in order as (start, end, score). Runs in linear time."""
    prefix_sums = np.append(0.0, np.cumsum(scores))
    candidates: list[_Candidate] = []
    for position in np.flatnonzero(scores > 0).tolist():
        start = position
        before = prefix_sums[position]
        after = prefix_sums[position + 1]
        prev_idx = len(candidates) - 1
        while True:
            while prev_idx >= 0 and candidates[prev_idx].before >= before:
                prev_idx = candidates[prev_idx].lower
            if prev_idx < 0 or candidates[prev_idx].after >= after:
                break
            start, _, before, _, lower_idx = candidates[prev_idx]
            del candidates[prev_idx:]
            prev_idx = lower_idx
        candidates.append(_Candidate(start, position + 1, before, after, prev_idx))
    return [
        (segment.start, segment.end, segment.after - segment.before)
        for segment in candidates
    ]


class Lexicon(NamedTuple):
    """Log-odds sorted by term hash. A word's score is the sum of its own and its stem's entries."""

    keys: np.ndarray
    log_odds: np.ndarray

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple]]]:
        """Return each text's word count and its maximal segments with code point offsets."""
        words = Words(normalize_texts(texts))
        scores = self._of(words.hashes) + self._of(_hash_stems(words)) - _WORD_COST
        continuation_offsets = np.flatnonzero(
            np.frombuffer(words.data, np.uint8) >> 6 == 2
        )
        segments: list[list[tuple]] = [[] for _ in words.counts]
        for text_idx in np.unique(words.text_no[scores > 0]):
            word_offset = words.firsts[text_idx]
            for start, end, score in maximal_segments(
                scores[word_offset : word_offset + words.counts[text_idx]]
            ):
                text_start = words.text_starts[text_idx]
                byte_offsets = np.array(
                    [
                        text_start,
                        words.starts[word_offset + start],
                        words.ends[word_offset + end - 1],
                    ]
                )
                text_start, char_start, char_end = byte_offsets - np.searchsorted(
                    continuation_offsets, byte_offsets
                )
                segments[text_idx].append(
                    (char_start - text_start, char_end - text_start, score)
                )
        return words.counts, segments

    def _of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(hashes))
        lookup_keys = hashes.view(np.int64)
        indices = np.searchsorted(self.keys[:-1], lookup_keys)
        return np.where(self.keys[indices] == lookup_keys, self.log_odds[indices], 0.0)


class ExtremeValueDistribution(NamedTuple):
    """The null distribution of segment scores in clean text.

    The expected number of segments per word scoring at least ``s`` is ``rate * exp(-decay * s)``.
    """

    rate: float
    decay: float

    def surprise(self, log_odds: Column, n_words: Column) -> Column:
        """Return a segment score's surprisal (negative log p-value) given the text's word count."""
        neg_log_e_value = self.decay * log_odds - log(self.rate * n_words)
        return when(neg_log_e_value > 30, neg_log_e_value).otherwise(
            -log(-expm1(-exp(-neg_log_e_value)))
        )

    def evidence(self, scan: Column) -> Column:
        """Return the total surprisal of all segments in a scanned text."""

        def add_surprisal(acc: Column, segment: Column) -> Column:
            return acc + self.surprise(segment["log_odds"], scan["n_words"])

        return aggregate(scan["segments"], lit(0.0), add_surprisal)


class ToxicityModel(NamedTuple):
    """A lexicon, its null distribution, and a logistic calibration from evidence to toxicity."""

    lexicon: Lexicon
    law: ExtremeValueDistribution
    intercept: float
    slope: float

    def assess(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, toxicity ``score`` from 0 to 1, and significant passages.

        Each entry in ``passages`` has half-open code point offsets and a ``p_value``. The score
        depends only on the full text, so identical texts get the same score. Null or empty text is
        scored as having no evidence. Rows with null or duplicate ids are scored normally. Other
        columns are ignored, and empty input produces empty output.
        """
        scored_df = self._scanned(docs.select("doc_id", "text"))

        def add_p_value(segment: Column) -> Column:
            surprisal = self.law.surprise(segment["log_odds"], col("scan.n_words"))
            return segment.withField("p_value", exp(-surprisal))

        passages = transform("scan.segments", add_p_value)
        significant = F.filter(
            passages, lambda passage: passage["p_value"] <= SIGNIFICANCE
        )
        return scored_df.select("row.doc_id", "score", significant.alias("passages"))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, preserving all input columns."""
        return self._scanned(docs).filter(col("score") < threshold).select("row.*")

    def _scanned(self, docs: DataFrame) -> DataFrame:
        scan = make_text_udf(self.lexicon.scan, _SCAN_SCHEMA)(col("text"))
        score = probability(
            self.intercept + self.slope * self.law.evidence(col("scan"))
        )
        scanned_df = docs.select(struct("*").alias("row"), scan.alias("scan"))
        return scanned_df.withColumn("score", score)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_entries: int = MAX_LEXICON_ENTRIES,
) -> ToxicityModel:
    """Fit a model on up to ``max_documents`` rows of ``labels`` (doc_id, toxic), sampled by hash.

    Calibration uses out-of-fold scores. Only the ``max_entries`` most frequent entries across all
    lexicons are kept. Null ids and labels are ignored, and an id with conflicting labels is treated
    as toxic. If there are no toxic examples, every score is 0.
    """
    examples_df = _build_training_examples(docs, labels, max_documents)
    *fold_lexicons, lexicon = _fit_lexicons(examples_df, max_entries)
    scan_batch = partial(_scan_out_of_fold, lexicons=fold_lexicons)
    is_clean = col("toxic") == 0
    observation = Observation()
    total_score = aggregate(
        "segments.log_odds", lit(0.0), lambda acc, score: acc + score
    )
    scanned_df = checkpoint(
        map_texts(examples_df, scan_batch, f"toxic int, {_SCAN_SCHEMA}").observe(
            observation,
            total(when(is_clean, col("n_words"))).alias("words"),
            total(when(is_clean, size("segments"))).alias("segments"),
            F.sum(when(is_clean, total_score)).alias("gained"),
            count_if(~is_clean).alias("toxic"),
        )
    )
    metrics = observation.get
    # Smooth with one pseudo-segment of score 1. If the clean text has no segments, this falls back
    # to the distribution for exact log-odds (decay = 1).
    num_segments = metrics["segments"] + 1
    null_distribution = ExtremeValueDistribution(
        num_segments / (metrics["words"] + 1),
        num_segments / ((metrics["gained"] or 0) + 1),
    )
    if not metrics["toxic"]:
        return ToxicityModel(lexicon, null_distribution, -math.inf, 0.0)

    evidence_bin = expm1(
        F.round(log1p(null_distribution.evidence(struct("n_words", "segments"))), 2)
    )
    bins = scanned_df.groupBy(evidence_bin).agg(avg("toxic"), F.count("*")).collect()
    evidence, toxic_rates, counts = np.array(sorted(bins), float).T
    coefficients = fit_logistic(
        np.column_stack([np.ones(len(bins)), evidence]), toxic_rates, counts, 0.1
    )
    return ToxicityModel(lexicon, null_distribution, *coefficients.tolist())


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample labelled texts, remove near-duplicates, and assign each remaining text a ``fold``.

    Without deduplication, a heavily duplicated text would bias all its rare words toward its label.
    Both broadcast tables contain at most ``max_documents`` ids.
    """
    sampled_labels_df = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("int") > 0).cast("int").alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts_df = select_doc_texts(docs)
    schema = "doc_id long, toxic int, sketch array<long>"
    deduplicated_df = (
        map_texts(
            texts_df.join(broadcast(sampled_labels_df), "doc_id"),
            _compute_minhashes,
            schema,
        )
        .select("doc_id", "toxic", explode("sketch").alias("smallest"))
        .groupBy("toxic", "smallest")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id", "toxic")
        .count()
        .filter(col("count") >= _SKETCH_SIZE)
        .select("doc_id", "toxic", pmod(F.hash("doc_id"), lit(_FOLDS)).alias("fold"))
    )
    return texts_df.join(broadcast(checkpoint(deduplicated_df)), "doc_id")


def _compute_minhashes(batch: pa.RecordBatch) -> Sequence:
    """Compute a MinHash sketch for each text from its word trigrams and its full-text hash."""
    texts = normalize_texts(batch["text"])
    words = Words(texts)
    seeds = np.arange(_SKETCH_SIZE, dtype=np.uint64)
    starts = words.window_starts(3)
    minhashes = mix64(
        np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64) + seeds[:, None]
    )
    for seed_minhashes, trigram_hashes in zip(
        minhashes, mix64(words.grams(range(3))[starts] + seeds[:, None])
    ):
        np.minimum.at(seed_minhashes, words.text_no[starts], trigram_hashes)
    sketches = minhashes.T.view(np.int64).tolist()
    return batch["doc_id"], batch["toxic"], sketches


def _hash_stems(words: Words) -> np.ndarray:
    data = np.frombuffer(words.data, np.uint8)
    ends = words.starts.copy()
    for _ in range(_STEM_CHARS):
        lead_bytes = data.take(ends, mode="clip")
        ends += (
            np.uint8(1)
            + (lead_bytes >= 0xC0)
            + (lead_bytes >= 0xE0)
            + (lead_bytes >= 0xF0)
        )
    return ~words.hash_beginnings(np.minimum(ends, words.ends) - words.starts)


def _count_terms(batch: pa.RecordBatch) -> Sequence:
    """Compute the toxic and clean document frequencies of each word and stem, per fold.

    A text contributes to a stem's count once per distinct word form, up to ``_FORMS_PER_TEXT``.
    """
    words = Words(normalize_texts(batch["text"]))
    stems = _hash_stems(words)
    text_salts = mix64(words.text_no)
    _, form_idx = np.unique(words.hashes + text_salts, return_index=True)
    _, first_form_idx, form_counts = np.unique(
        (stems + text_salts)[form_idx], return_index=True, return_counts=True
    )
    word_idx = np.append(form_idx, form_idx[first_form_idx])
    terms = np.append(words.hashes[form_idx], stems[form_idx[first_form_idx]])
    weights = np.append(
        np.ones_like(form_idx), np.minimum(form_counts, _FORMS_PER_TEXT)
    )

    labels, folds = (
        column_to_numpy(batch, name)[words.text_no[word_idx]]
        for name in ("toxic", "fold")
    )
    _, first_idx, inverse_idx = np.unique(
        terms + mix64(folds), return_index=True, return_inverse=True
    )
    key_columns = (
        hashes[first_idx].view(np.int64) for hashes in (terms, stems[word_idx])
    )
    counts = (
        np.bincount(inverse_idx, weights * (labels == label)).astype(int)
        for label in (1, 0)
    )
    return *key_columns, folds[first_idx], *counts


def _fit_lexicons(examples_df: DataFrame, max_entries: int) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all examples.

    A stem's prior is the overall toxic rate, and a word's prior is its stem's estimate, so unseen
    word forms back off to their stem. A stem must be significant across both documents and word
    forms, so that a single long text or frequent insult cannot dominate its score.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    schema = "term long, stem long, fold int, toxic long, clean long"
    toxic_count = col("toxic")
    clean_count = col("clean")
    observation = Observation()

    def overall_log_odds(condition: Column) -> Column:
        return log(
            (total(when(condition, toxic_count)) + 1)
            / (total(when(condition, clean_count)) + 1)
        )

    prior_exprs = (
        overall_log_odds(col("left_out") == fold).alias(str(fold))
        for fold in range(_FOLDS + 1)
    )
    counts_df = checkpoint(
        map_texts(examples_df, _count_terms, schema)
        .groupBy("term", "stem", "fold")
        .agg(*sum_exprs)
        .withColumn("left_out", explode(sequence(lit(0), lit(_FOLDS))))
        .filter("fold != left_out")
        .groupBy("left_out", "term", "stem")
        .agg(*sum_exprs)
        .observe(observation, *prior_exprs)
    )
    prior_log_odds = lit([observation.get[str(fold)] for fold in range(_FOLDS + 1)])[
        col("left_out")
    ]

    is_stem = col("term") == col("stem")
    doc_counts = (total(when(is_stem, count)) for count in (toxic_count, clean_count))
    form_counts = (
        total(when(~is_stem, count / (toxic_count + clean_count)))
        for count in (toxic_count, clean_count)
    )
    min_shift = least(
        _log_odds_shift(*doc_counts, prior_log_odds),
        _log_odds_shift(*form_counts, prior_log_odds, burden=0.5),
    )
    stem_shift = greatest(min_shift, lit(0.0))
    word_shift = _log_odds_shift(
        toxic_count, clean_count, prior_log_odds + col("stem_shift")
    )
    entries = (
        with_group_totals(
            counts_df, ["left_out", "stem"], stem_shift.alias("stem_shift")
        )
        .withColumn("shift", when(is_stem, col("stem_shift")).otherwise(word_shift))
        .filter("shift != 0")
        .orderBy(desc(toxic_count + clean_count), "term", "left_out")
        .limit(max_entries)
        .toArrow()
        .sort_by("term")
    )
    held_out, terms, shifts = (
        entries[name].to_numpy() for name in ("left_out", "term", "shift")
    )
    return [
        Lexicon(terms[held_out == fold], shifts[held_out == fold])
        for fold in range(_FOLDS + 1)
    ]


def _log_odds_shift(
    toxic_count: Column,
    clean_count: Column,
    prior_log_odds: Column,
    burden: float = 1.0,
) -> Column:
    """Return the log-odds shift from a Dirichlet prior, or 0 if it is small or not significant.

    ``burden`` is the fraction of ``_MIN_LOG_LIKELIHOOD_RATIO`` required for significance.
    """
    prior = probability(prior_log_odds)
    posterior = (toxic_count + _PRIOR_COUNT * prior) / (
        toxic_count + clean_count + _PRIOR_COUNT
    )
    toxic_log_ratio = log(posterior / prior)
    clean_log_ratio = log((1 - posterior) / (1 - prior))
    is_large = F.abs(toxic_log_ratio - clean_log_ratio) >= math.log(_MIN_ODDS_FACTOR)
    is_significant = (
        toxic_count * toxic_log_ratio + clean_count * clean_log_ratio
        >= burden * _MIN_LOG_LIKELIHOOD_RATIO
    )
    return when(is_large & is_significant, toxic_log_ratio - clean_log_ratio).otherwise(
        0.0
    )


def _scan_out_of_fold(batch: pa.RecordBatch, lexicons: Sequence[Lexicon]) -> Sequence:
    batch = batch.sort_by("fold")
    folds = column_to_numpy(batch, "fold")
    scans = [
        lexicon.scan(batch["text"].filter(folds == fold))
        for fold, lexicon in enumerate(lexicons)
    ]
    word_counts, segments = zip(*scans)
    return (
        batch["toxic"],
        np.concatenate(word_counts),
        [
            text_segments
            for fold_segments in segments
            for text_segments in fold_segments
        ],
    )
