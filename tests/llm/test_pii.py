"""Tests for PII base spans against a regex reference, weakly supervised detection and redaction.

All names, addresses, numbers and credentials here are synthetic.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from formulint.llm import queries
from formulint.llm.pii import (
    estimate_reliabilities,
    find_personal_data,
    redact_personal_data,
)
from tests.llm import corpus
from tests.llm.corpus import documents, sort_rows


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + n % 2), 10))
        for n, d in enumerate(reversed(extract_digits(value)))
    )
    return 13 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}

EXTENDED_PII_CASES = {
    "Write to jo.doe [at] mail [dot] example [dot] com today": (
        "email",
        "jo.doe [at] mail",
    ),
    "Please call 202 555 0143 after six": ("phone", "202 555 0143"),
    "or (202) 555-0188, evenings": ("phone", "(202) 555-0188"),
    "SSN: 219-09-9999.": ("national_id", "219-09-9999"),
    "pay to DE89 3704 0044 0532 0130 00 now": ("iban", "DE89 3704 0044 0532 0130 00"),
    "she was born on 1984-02-29 in town": ("birth_date", "1984-02-29"),
    "lives at 12 Old Mill Road, upstairs": ("address", "12 Old Mill Road"),
    'token = "0a1b2c3d4e5f60718293a4b5"': ("secret", "0a1b2c3d4e5f60718293a4b5"),
    "ask Dr. Zelda Quorn about it": ("name", "Zelda Quorn"),
    "Contact Maria Quorn first": ("name", "Maria Quorn"),
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "the meeting of 2024-05-01 in New York",
    "order 2025550143 has shipped",
    "commit 0a1b2c3d4e5f60718293a4b5 fixes it",
    "version 300.1.2.3 and 1234 5678 9012 3456",
]


def find_base_spans(text):
    return [
        (kind, match.start(), match.end())
        for kind, (pattern, is_valid) in BASE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_regex_reference(spark):
    rng = random.Random(0)
    fragments = [
        *"a@.- +(\n😀é7",
        "a@b.c",
        "10.0.",
        "255",
        "256",
        "0001",
        "4111111111111111",
        "+1 202 555",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    rows = [
        *enumerate(texts),
        (None, None),
        (None, ""),
        (1, "a@b.c_d@e.f"),
        (1, "a@b.c_d@e.f"),
    ]
    docs_df = corpus.with_conflicting_columns(documents(spark, rows))
    result_rows = find_personal_data(docs_df).documents.collect()
    base_spans = (
        (row.doc_id, [span[:3] for span in row.spans if span.is_base])
        for row in result_rows
    )
    assert sort_rows(base_spans) == sort_rows(
        (doc_id, find_base_spans(text)) for doc_id, text in rows
    )


def test_handles_long_character_runs_and_many_matches(spark):
    runs = [
        "a" * 500_000,
        "1" * 500_000,
        "1 " * 250_000,
        "a@b" + ".c" * 250_000,
        "Aa " * 20_000,
    ]
    rows = [(1, " x ".join(runs)), (2, "é a@b.c " * 30_000)]
    spans_by_id = dict(find_personal_data(documents(spark, rows)).documents.collect())
    assert [span[:3] for span in spans_by_id[1]] == [("email", 1_500_009, 2_000_012)]
    assert [span[:3] for span in spans_by_id[2]] == find_base_spans(rows[1][1])


def test_classifier_detects_extended_pii_without_false_positives(spark, small_data):
    texts = [*EXTENDED_PII_CASES, *NON_PII_TEXTS]
    sample_rows = corpus.read_sample_rows(small_data, "documents", "text")
    rows = [*enumerate(texts), *((None, text) for (text,) in sample_rows)]
    spans_by_id = dict(find_personal_data(documents(spark, rows)).documents.collect())
    for doc_id, text in enumerate(texts):
        spans = [
            (span.kind, text[span.start : span.end]) for span in spans_by_id[doc_id]
        ]
        if text in EXTENDED_PII_CASES:
            [(kind, value)] = spans
            assert (
                kind,
                value[: len(EXTENDED_PII_CASES[text][1])],
            ) == EXTENDED_PII_CASES[text]
        else:
            assert spans == []


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = rng.choice([-1, 1], (40_000, 1))
    votes = np.where(rng.random((40_000, 4)) < accuracies, true_labels, -true_labels)
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_reliabilities(patterns, counts)[0] == pytest.approx(
        accuracies, abs=0.015
    )


def test_query_counts_and_hashes_base_spans_on_sample_corpus(spark, medium_data):
    text_by_id = dict(
        corpus.read_sample_rows(medium_data, "documents", "doc_id", "text")
    )
    rows = queries.personal_data(spark, medium_data).collect()
    assert len(rows) == len(text_by_id)
    for row in rows:
        spans = find_base_spans(text_by_id[row.doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in BASE_DETECTORS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        secrets = re.finditer(
            r'(?<=password=)\w+|(?<=token = ")\w+|AKIA\w+', text_by_id[row.doc_id]
        )
        assert row.spans == ",".join(
            serialized_spans + [f"secret:{m.start()}:{m.end()}" for m in secrets]
        )


def redact_spans(text, spans):
    parts, cursor = [], 0
    for start, kind, end in sorted((span.start, span.kind, span.end) for span in spans):
        if start >= cursor:
            parts.append(f"{text[cursor:start]}[{kind.upper()}]")
        cursor = max(cursor, end)
    return text and "".join(parts) + text[cursor:]


def test_redaction_replaces_only_detected_spans(spark):
    rng = random.Random(1)
    fragments = [
        *"a@. +\n😀\ufeff",
        "a@b.c",
        "10.0.0.1",
        "4111111111111111",
        "+378282246310005",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(1000)]
    texts = [
        "é a@b.c, 10.0.0.1@b.c!",
        *texts,
        *EXTENDED_PII_CASES,
        *corpus.EDGE_CASE_TEXTS,
        "é a@b.c " * 30_000,
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, texts[0]), (None, texts[0])])
    spans_by_id = dict(find_personal_data(docs_df).documents.collect())
    docs_df = corpus.with_conflicting_columns(docs_df)
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    actual = corpus.collect_sorted_tuples(redacted_df.select("doc_id", "text"))
    assert dict(actual)[0] == "é [EMAIL], [EMAIL]!"
    assert actual == sort_rows(
        (row.doc_id, redact_spans(row.text, spans_by_id[row.doc_id]))
        for row in docs_df.collect()
    )


def test_empty_input_returns_no_rows(spark):
    assert redact_personal_data(documents(spark, [])).collect() == []
    assert find_personal_data(documents(spark, [])).documents.collect() == []
