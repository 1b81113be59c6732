"""Weakly supervised PII detection and redaction, using only built-in DataFrame functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. With no
ground-truth labels, labeler accuracies are estimated from their agreement by
expectation-maximisation (Ratner et al., "Data Programming", 2016). The resulting soft labels train
a logistic span classifier. Both models are fitted on every candidate in the corpus, aggregated to
counts per distinct feature combination, so the feature space bounds the training table's size.
"""

from __future__ import annotations

import codecs
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    coalesce,
    collect_list,
    concat,
    decode,
    desc,
    element_at,
    encode,
    flatten,
    floor,
    format_string,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    regexp_extract_all,
    right,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from formulint.llm import pii_labelers
from formulint.llm.logistic import fit_logistic, probability, sigmoid
from formulint.llm.pii_labelers import CONTEXT_CHARS, RULES
from formulint.runtime import checkpoint

THRESHOLD = 0.6

# Prior pseudo-counts of correct and incorrect votes for each labeler.
_PRIOR_RIGHT, _PRIOR_WRONG = 8.0, 2.0
_LENGTH_CLASSES = 7
# The decoder strips one leading byte-order mark, so prepend one to keep each text slice intact.
_UTF32_BOM = codecs.BOM_UTF32_BE


class DetectionResult(NamedTuple):
    """The detected spans, one row per document, and each labeler's estimated accuracy."""

    documents: DataFrame
    reliabilities: dict[str, float]


def find_personal_data(
    docs: DataFrame, threshold: float = THRESHOLD
) -> DetectionResult:
    """Return each row's ``doc_id`` and the PII ``spans`` detected in its full text.

    A span has a ``kind``, half-open code point offsets, ``is_base`` and the classifier's
    ``probability``. Base spans are always included; other candidates must reach the threshold and
    overlap no base span. Spans are sorted by kind, in ``RULES`` order, then by start offset.
    Null or empty text has no spans. Each input row produces one output row, even with a null or
    duplicate id, and identical texts get identical spans. Other columns are ignored, and empty
    input returns no rows.
    """
    return _detect_spans(docs.select("doc_id", "text"), "doc_id", threshold)


def redact_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with its kind, e.g. ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, with ties broken
    alphabetically. All other characters, rows and columns are preserved, including null or empty
    texts and duplicate rows. Texts are redacted in full regardless of length.
    """
    detected = _detect_spans(
        docs.select(struct("*").alias("row"), "text"), "row", threshold
    ).documents
    # Fixed-width UTF-32 can be sliced without scanning from the start, keeping the runtime linear.
    encoded = detected.select(
        "row",
        when(F.size("spans") > 0, encode("row.text", "UTF-32")).alias("wide"),
        sort_array(transform("spans", lambda s: struct(s.start, s.kind))).alias(
            "openings"
        ),
        array_prepend(sort_array("spans.end"), lit(0).cast("long")).alias(
            "resumptions"
        ),
    )

    def slice_text(start: Column, end: Column) -> Column:
        sliced = substring(
            "wide", (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return decode(concat(lit(_UTF32_BOM), sliced), "UTF-32")

    def redact_span(span: Column, index: Column) -> Column:
        """Return the preceding text and the span's label, or null if an earlier span overlaps."""
        prev_end = F.col("resumptions")[index]
        label = format_string("[%s]", upper(span.kind))
        return when(
            prev_end <= span.start, concat(slice_text(prev_end, span.start), label)
        )

    suffix = slice_text(element_at("resumptions", -1), length("wide") / 4)
    redacted = concat(array_join(transform("openings", redact_span), ""), suffix)
    row = F.col("row").withField("text", coalesce(redacted, "row.text"))
    return encoded.select(row.alias("row")).select("row.*")


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and the posterior PII probability for each row of ``votes``.

    Assumes that labelers make independent errors and are no worse than random.
    """
    total_votes = counts @ (votes != 0) + _PRIOR_RIGHT + _PRIOR_WRONG
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / (_PRIOR_RIGHT + _PRIOR_WRONG))
    while True:
        posteriors = sigmoid(votes @ np.log(accuracies / (1 - accuracies)))
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        previous = accuracies
        accuracies = np.maximum((correct + _PRIOR_RIGHT) / total_votes, 0.5)
        if np.abs(accuracies - previous).max() < 1e-7:
            return accuracies, posteriors


def _detect_spans(
    docs: DataFrame, passthrough_col: str, threshold: float
) -> DetectionResult:
    matches = _extract_candidates(docs, passthrough_col)
    indexed = checkpoint(matches.withColumn("row_no", monotonically_increasing_id()))
    votes = pii_labelers.labeler_votes()
    length_class = least(floor(log2(length("value"))), lit(_LENGTH_CLASSES - 1))
    candidates = checkpoint(
        _with_offsets(indexed).select(
            "row_no",
            "start",
            "end",
            pii_labelers.is_base().alias("is_base"),
            "rule",
            length_class.cast("int").alias("length_class"),
            *(vote.alias(name) for name, vote in votes.items()),
        )
    )
    accuracies, logit = _fit_span_classifier(candidates, list(votes))
    spans = _select_accepted_spans(
        candidates.withColumn("probability", probability(logit)), threshold
    )
    documents = indexed.select("row_no", passthrough_col).join(spans, "row_no", "left")
    return DetectionResult(
        documents.select(passthrough_col, coalesce("spans", array()).alias("spans")),
        accuracies,
    )


def _extract_candidates(docs: DataFrame, passthrough_col: str) -> DataFrame:
    """Extract each row's candidates, with their context and relative offsets.

    ``advance`` is the distance from the end of the rule's previous match to the end of this one.
    Splitting on a pattern yields the gaps between matches, which avoids locating each match again.
    """
    text = coalesce("text", lit(""))
    values = [regexp_extract_all(text, lit(rule.pattern), 0) for rule in RULES]
    gaps = [
        when(F.size(F.col("values")[rule_index]) > 0, split("text", rule.pattern))
        for rule_index, rule in enumerate(RULES)
    ]

    def build_rule_candidates(matches: Column, rule_index: Column) -> Column:
        def build_candidate(value: Column, index: Column) -> Column:
            gap = F.col("gaps")[rule_index][index]
            next_gap = F.col("gaps")[rule_index][index + 1]
            return struct(
                rule_index.alias("rule"),
                index.alias("place"),
                value.alias("value"),
                (length(gap) + length(value)).alias("advance"),
                right(gap, lit(CONTEXT_CHARS)).alias("before"),
                left(next_gap, lit(2)).alias("after"),
            )

        return transform(matches, build_candidate)

    return (
        docs.select(passthrough_col, "text", array(*values).alias("values"))
        .select(passthrough_col, "values", array(*gaps).alias("gaps"))
        .select(
            passthrough_col,
            flatten(transform("values", build_rule_candidates)).alias("candidates"),
        )
    )


def _with_offsets(matches: DataFrame) -> DataFrame:
    end = F.sum("advance").over(Window.partitionBy("row_no", "rule").orderBy("place"))
    candidates = matches.select("row_no", inline("candidates")).withColumn("end", end)
    return candidates.withColumn("start", F.col("end") - length("value"))


def _fit_span_classifier(
    candidates: DataFrame, labelers: Sequence[str]
) -> tuple[dict[str, float], Column]:
    """Fit the span classifier and return the labeler accuracies and a logit column.

    Candidates with no positive votes are treated as negative examples.
    """
    features = {name: (F.col(name) + 1, 3) for name in labelers} | {
        "is_backed": ((greatest(*labelers) > 0).cast("int"), 2),
        "rule": (F.col("rule"), len(RULES)),
        "length_class": (F.col("length_class"), _LENGTH_CLASSES),
    }
    feature_cols, cardinalities = zip(*features.values())
    table = np.array(sorted(candidates.groupBy(*feature_cols).count().collect()), int)
    table = table.reshape(-1, len(features) + 1)
    votes = table[:, : len(labelers)] - 1
    counts = table[:, -1]
    accuracies, posteriors = estimate_reliabilities(votes, counts)

    one_hot = np.hstack(
        [np.eye(size)[table[:, i]] for i, size in enumerate(cardinalities)]
    )
    weights = fit_logistic(
        one_hot, posteriors * (votes > 0).any(axis=1), counts, ridge=0.1
    )
    feature_weights = np.split(weights, np.cumsum(cardinalities)[:-1])
    logit = sum(
        lit(coefs.tolist())[col] for coefs, col in zip(feature_weights, feature_cols)
    )
    return dict(zip(labelers, accuracies.tolist())), logit


def _select_accepted_spans(scored: DataFrame, threshold: float) -> DataFrame:
    window = Window.partitionBy("row_no")
    base_end = F.max(when(F.col("is_base"), F.col("end"))).over(window.orderBy("start"))
    base_start = F.min(when(F.col("is_base"), F.col("start"))).over(
        window.orderBy(desc("start"))
    )
    overlaps_base = (base_end > F.col("start")) | (base_start < F.col("end"))

    kinds = [rule.kind for rule in RULES]
    kind_index = lit([kinds.index(kind) for kind in kinds])[F.col("rule")]
    kind = pii_labelers.kind_of(F.col("rule")).alias("kind")
    span = struct(kind, "start", "end", "is_base", "probability").alias("span")
    return (
        scored.filter(F.col("is_base") | (F.col("probability") >= threshold))
        .withColumn("overlaps_base", overlaps_base)
        .filter("is_base OR overlaps_base IS NOT TRUE")
        .groupBy("row_no")
        .agg(sort_array(collect_list(struct(kind_index, span)))["span"].alias("spans"))
    )
