"""Deduplicate passages across documents using prefix-partitioned suffix trees.

The full suffix tree of the corpus is never materialized. Suffixes are counted by prefix, and each
sufficiently small group forms a subtree that one task builds in memory (Mansour et al., "ERA",
2011). An oversized group is first processed in separate partitions, which resolves most of its
duplicates. The unresolved suffixes are then regrouped by longer prefixes.

The tree is sparse. Each window of words is represented by its minimizer: of the suffixes whose
prefix lies entirely within the window, the one with the smallest prefix hash. Identical windows
select the same minimizer, and adjacent windows usually share one. The depth of an internal node
gives the common prefix length of its leaves; extending that match left yields a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    lit,
    pmod,
    posexplode,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
    xxhash64,
)

from formulint.llm.batches import (
    to_list_array,
    map_groups,
    map_texts,
    select_doc_texts,
    column_to_numpy,
)
from formulint.llm.words import Words, span_mask, run_starts, to_utf8_bytes
from formulint.operators.joins import with_group_totals
from formulint.runtime import checkpoint, checkpoint_and_release

WINDOW_WORDS = 50
SUBTREE_LEAVES = 2048

# The checksum distinguishes texts that share an id. A passage starts at a word offset in a text.
# In periodic text it represents a run of overlapping copies, the last ``stretch`` words later.
_TEXT_KEYS = ["doc_id", "checksum"]
_PASSAGE_KEYS = [*_TEXT_KEYS, "stretch", "start"]
_PASSAGE_SCHEMA = "doc_id long, checksum int, stretch int, start int"


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_WORDS, subtree_leaves: int = SUBTREE_LEAVES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Each output row contains ``doc_id``, ``n_words``, ``n_removed``, ``removed`` (the maximal
    removed spans as half-open word offsets) and ``text`` (the remaining text with its original
    whitespace).

    Words are split on ASCII whitespace and matched against the original input without
    normalization. Repeats within a document are kept, so rows that share an id are not deduplicated
    against each other. Null text is treated as empty, texts shorter than the window are unchanged,
    and long texts are searched without truncation. Rows with a null id are dropped.
    ``subtree_leaves`` limits memory use per task and does not affect the result.
    """
    if window < 1:
        raise ValueError("A window needs a word or more")
    texts_df = select_doc_texts(docs).withColumn("checksum", F.hash("text"))
    spans_df = reduce(
        DataFrame.unionByName, _find_repeated_spans(texts_df, window, subtree_leaves)
    )
    span = struct("start", (col("end") + col("stretch")).alias("end"))
    spans_by_text_df = spans_df.groupBy(*_TEXT_KEYS).agg(
        collect_set(span).alias("spans")
    )
    return map_texts(
        texts_df.join(spans_by_text_df, _TEXT_KEYS, "left"),
        _remove_spans,
        "doc_id long, n_words long, n_removed long,"
        " removed array<struct<start: int, end: int>>, text string",
    )


def words_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of a text's words joined by single spaces."""
    return sha2(
        trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")), 256
    )


def _find_repeated_spans(
    texts_df: DataFrame, window: int, subtree_leaves: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of overlapping spans whose union covers exactly the duplicate windows."""
    passages_df = texts_df.withColumns({"stretch": lit(0), "start": lit(0)})
    for prefix_words in sorted({window - window // 2, window - window // 10, window}):
        observation = Observation()
        results_df = map_groups(
            _find_shared_suffixes(passages_df, window, prefix_words, subtree_leaves),
            ["prefix", "part"],
            partial(_search_subtrees, window=window, prefix_words=prefix_words),
            f"{_PASSAGE_SCHEMA}, end int, text binary",
        )
        results_df = checkpoint_and_release(
            results_df.observe(observation, count("text").alias("open"))
        )
        yield results_df.filter("text IS NULL").drop("text")
        if not observation.get["open"]:
            return
        passages_df = results_df.filter("text IS NOT NULL").distinct()

    # A prefix as long as the window identifies a matching node on its own. Compare the earliest
    # leaves from each of its partitions.
    leaves_df = passages_df.select(
        *_PASSAGE_KEYS, "end", unhex(words_digest("text")).alias("node")
    )
    leaves_df = with_group_totals(
        leaves_df, ["node"], F.min("doc_id").alias("first_id")
    )
    yield leaves_df.filter("doc_id > first_id").select(*_PASSAGE_KEYS, "end")


def _find_shared_suffixes(
    passages_df: DataFrame, window: int, prefix_words: int, subtree_leaves: int
) -> DataFrame:
    """Return suffixes whose prefix occurs in multiple documents, with the text of their windows.

    Prefixes are counted by hash to avoid shuffling text for suffixes that cannot match.
    """
    minimizer_kwargs = {"window": window, "prefix_words": prefix_words}
    schema = f"{_PASSAGE_SCHEMA}, prefixes array<long>"
    prefixes_df = checkpoint(
        map_texts(passages_df, partial(_list_prefixes, **minimizer_kwargs), schema)
    )
    shared_df = with_group_totals(
        prefixes_df.select(
            *_PASSAGE_KEYS, posexplode("prefixes").alias("suffix_no", "prefix")
        ),
        ["prefix"],
        (F.min("doc_id") < F.max("doc_id")).alias("in_several"),
        having="in_several",
    )
    candidate = struct(
        "suffix_no", ceil(col("group_size") / subtree_leaves).alias("parts")
    )
    candidates_df = shared_df.groupBy(*_PASSAGE_KEYS).agg(
        collect_set(candidate).alias("chosen")
    )
    suffixes_df = map_texts(
        passages_df.join(checkpoint_and_release(candidates_df), _PASSAGE_KEYS),
        partial(_extract_suffixes, **minimizer_kwargs),
        f"{_PASSAGE_SCHEMA}, end int, lead int, prefix long, parts long, text binary",
    )
    return suffixes_df.withColumn("part", pmod(xxhash64(*_PASSAGE_KEYS), col("parts")))


class _Suffixes(NamedTuple):
    """The first word index, prefix hash and covered word span of each minimizer suffix."""

    word: np.ndarray
    prefix: np.ndarray
    start: np.ndarray
    end: np.ndarray
    stretch: np.ndarray


def _select_minimizer_suffixes(
    words: Words, window: int, prefix_words: int
) -> _Suffixes:
    """Select the leftmost suffix with the smallest prefix hash in each window.

    The sliding-window minimum is computed by repeatedly doubling the width it covers.
    """
    prefixes = words.grams(range(prefix_words))
    min_keys = (prefixes << 32) | np.arange(len(words), dtype=np.uint64)
    width = 1
    num_candidates = window - prefix_words + 1
    while width < num_candidates:
        step = min(width, num_candidates - width)
        min_keys[:-step] = np.minimum(min_keys[:-step], min_keys[step:])
        width += step
    window_starts = words.window_starts(window)
    minimizers = (min_keys[window_starts] & 0xFFFFFFFF).astype(np.int64)
    run_offsets = run_starts(minimizers)
    window_counts = np.diff(run_offsets, append=len(window_starts))
    word_idx = minimizers[run_offsets]
    start = window_starts[run_offsets]
    end = start + window_counts + window - 1

    last = end - prefix_words
    fingerprints = (
        prefixes[position] for position in (start, (start + last) // 2, last)
    )
    distinct_idx = run_starts(words.text_no[start], window_counts, *fingerprints)
    stretch = (np.diff(distinct_idx, append=len(start)) - 1) * window_counts[
        distinct_idx
    ]
    return _Suffixes(
        word_idx[distinct_idx],
        prefixes[word_idx[distinct_idx]].view(np.int64),
        start[distinct_idx],
        end[distinct_idx],
        stretch,
    )


def _list_prefixes(batch: pa.RecordBatch, window: int, prefix_words: int) -> Sequence:
    words = Words(to_utf8_bytes(batch["text"]))
    suffixes = _select_minimizer_suffixes(words, window, prefix_words)
    prefixes = to_list_array(suffixes.prefix, words.count_per_text(suffixes.word))
    return *(batch[name] for name in _PASSAGE_KEYS), prefixes


def _extract_suffixes(
    batch: pa.RecordBatch, window: int, prefix_words: int
) -> Sequence:
    words = Words(to_utf8_bytes(batch["text"]))
    suffixes = _select_minimizer_suffixes(words, window, prefix_words)
    row_idx = batch["chosen"].value_parent_indices().to_numpy()
    suffix_idx, partition_counts = batch["chosen"].flatten().flatten()
    selected_idx = (
        np.searchsorted(suffixes.word, words.firsts)[row_idx] + suffix_idx.to_numpy()
    )
    word_idx, prefix, start, end, stretch = (
        column[selected_idx] for column in suffixes
    )

    texts = _passage_texts(words, start, end)
    doc_offset = column_to_numpy(batch, "start")[row_idx] + words.place[start]
    key_columns = (batch[name].take(row_idx) for name in _TEXT_KEYS)
    stretch += column_to_numpy(batch, "stretch")[row_idx]
    return (
        *key_columns,
        stretch,
        doc_offset,
        doc_offset + end - start,
        word_idx - start,
        prefix,
        partition_counts,
        texts,
    )


class _SuffixTree:
    """A compressed word trie, stored as sorted leaves and a longest common prefix (LCP) array."""

    def __init__(self, sequences: np.ndarray) -> None:
        num_sequences = len(sequences)
        terminated = np.column_stack(
            [sequences, np.arange(num_sequences, dtype=np.uint64)]
        )
        self._leaves = np.argsort(
            terminated.view(f"S{8 * terminated.shape[1]}").ravel()
        )
        sorted_sequences = terminated[self._leaves]
        self._fork_depths = (sorted_sequences[1:] != sorted_sequences[:-1]).argmax(
            axis=1
        )

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of the first node on each sequence's path with at least the given depth."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._fork_depths < depth)
        return node_ids


def _search_subtrees(batch: pa.RecordBatch, window: int, prefix_words: int) -> Sequence:
    """Find the spans around each suffix that also occur in documents with smaller ids.

    Two leaves share a window starting ``lead`` words before them if they have a common ancestor at
    depth ``window - lead`` in the forward tree and at depth ``lead`` in the backward tree of
    preceding words. Confirmed duplicates are returned with null text. Unresolved windows, which may
    still match in another partition, are returned with their text.
    """
    batch = batch.sort_by("doc_id")
    doc_ids = column_to_numpy(batch, "doc_id")
    leads = column_to_numpy(batch, "lead")
    words = Words(to_utf8_bytes(batch["text"]))
    max_lead = window - prefix_words
    forward_tree = _SuffixTree(words.around(words.firsts + leads, np.arange(window)))
    backward_tree = _SuffixTree(
        words.around(words.firsts + leads, -1 - np.arange(max_lead))
    )

    has_window = np.arange(max_lead + 1) + window <= words.counts[:, None]
    is_duplicate = np.zeros_like(has_window)
    for lead in range(max_lead + 1):
        leaves = np.flatnonzero(
            (lead <= leads) & (leads - lead + window <= words.counts)
        )
        node_ids = forward_tree.nodes_at(window - lead) * len(
            batch
        ) + backward_tree.nodes_at(lead)
        _, first_idx, inverse_idx = np.unique(
            node_ids[leaves], return_index=True, return_inverse=True
        )
        is_duplicate[leaves, leads[leaves] - lead] = (
            doc_ids[leaves] > doc_ids[leaves[first_idx]][inverse_idx]
        )

    duplicate_spans = _window_runs(is_duplicate, window)
    unresolved_spans = _window_runs(
        has_window & ~is_duplicate & (column_to_numpy(batch, "parts") > 1)[:, None],
        window,
    )
    start, end = words.firsts[unresolved_spans[0]] + unresolved_spans[1:]
    texts = [None] * duplicate_spans.shape[1] + _passage_texts(words, start, end)
    leaf_idx, start, end = np.hstack([duplicate_spans, unresolved_spans])
    doc_offset = column_to_numpy(batch, "start")[leaf_idx]
    key_columns = (batch[name].take(leaf_idx) for name in (*_TEXT_KEYS, "stretch"))
    return *key_columns, doc_offset + start, doc_offset + end, texts


def _window_runs(mask: np.ndarray, window: int) -> np.ndarray:
    """Return the row index and half-open word span of each run of windows set in ``mask``."""
    row_idx, edges = np.nonzero(np.diff(mask, prepend=False, append=False))
    return np.stack([row_idx[0::2], edges[0::2], edges[1::2] + window - 1])


def _passage_texts(words: Words, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [
        words.data[start:end]
        for start, end in zip(words.starts[starts], words.ends[ends - 1])
    ]


def _remove_spans(batch: pa.RecordBatch) -> Sequence:
    texts = to_utf8_bytes(batch["text"])
    words = Words(texts)
    word_offsets = words.firsts[batch["spans"].value_parent_indices().to_numpy()]
    starts, ends = (
        word_offsets + field.to_numpy() for field in batch["spans"].flatten().flatten()
    )
    removed_idx = np.flatnonzero(span_mask(starts, ends, len(words)))

    run_offsets = run_starts(
        removed_idx - np.arange(len(removed_idx)), words.text_no[removed_idx]
    )
    first = removed_idx[run_offsets]
    last = first + np.diff(run_offsets, append=len(removed_idx)) - 1
    bounds_by_text: dict[int, list[int]] = {}
    for text_idx, start, end in zip(
        words.text_no[first], words.starts[first], words.ends[last]
    ):
        offset = words.text_starts[text_idx]
        bounds_by_text.setdefault(text_idx, [0]).extend(
            [start - offset, end - offset + 1]
        )
    for text_idx, bounds in bounds_by_text.items():
        retained_ranges = zip(bounds[0::2], [*bounds[1::2], None])
        texts[text_idx] = b"".join(
            texts[text_idx][start:end] for start, end in retained_ranges
        )

    spans = pa.StructArray.from_arrays(
        [words.place[first], words.place[last] + 1], ["start", "end"]
    )
    spans = to_list_array(spans, words.count_per_text(first))
    return (
        batch["doc_id"],
        words.counts,
        words.count_per_text(removed_idx),
        spans,
        texts,
    )
