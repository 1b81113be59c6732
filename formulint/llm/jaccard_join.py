"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate shingle sets, and prune those with too many shingles that occur in no other set.
2. Merge shingles that occur in exactly the same sets into one weighted token, and sort tokens
   globally by ascending frequency. Each set becomes a short token path; deduplicate these too.
3. Apply prefix filtering: similar paths share a prefix token, so assign each path to the tries
   that own its prefix tokens. Split any trie that is too large for one task into blocks.
4. Search each trie with ``PrefixTree``. Tasks return link counts and a spanning forest instead of
   materializing the matching pairs.

A large trie is mostly a single cluster of near-duplicates. All its paths first probe the most
central one; those that match are already in one component and are not compared with each other.

Shingles are compared by 64-bit hashes, which only need to be collision-free per document pair.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    max_by,
    md5,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    unhex,
    when,
    xxhash64,
)

from formulint.llm.batches import (
    BatchTransform,
    to_list_array,
    map_groups,
    map_texts,
    select_doc_texts,
    column_to_numpy,
)
from formulint.llm.prefix_tree import OrderedSets, PrefixTree, is_similar
from formulint.llm.words import Words, mix64, run_starts, to_utf8_bytes
from formulint.operators.components import connected_components
from formulint.operators.joins import skew_aware_join, with_group_totals
from formulint.runtime import checkpoint, checkpoint_and_release

SHINGLE_WORDS = 5
MIN_PERCENT = 80
BLOCK_PATHS = 512

_BLOCK_TOKENS = 2**19
# A token's high bits hold its log frequency; this many low bits hash the sets that contain it.
_DOC_HASH_BITS = 53
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_CELL_KEYS = ["trie", "stored_block", "probing_block"]


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_PERCENT,
    block_paths: int = BLOCK_PATHS,
    count_links: bool = False,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its
    connected component. ``count_links`` adds ``n_links``, the number of other rows it matches, at
    a cost proportional to the number of links between distinct texts.

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle counts
    as a single shingle; a null or blank text has none and never matches. Long texts are not
    truncated. Rows with a null ID are dropped. Rows with a duplicate ID each get a result, but form
    a single vertex in the link graph. ``block_paths`` limits the comparisons per task and does not
    affect the result.
    """
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word or more, and the similarity must be 1 to 100 percent"
        )
    texts = select_doc_texts(docs)
    # Sample well above the unshared fraction a match allows, so fully unique texts can be pruned.
    sample_fraction = min(1.0, (100 - min_percent) / 60)
    profiles = checkpoint(
        _build_shingle_profiles(texts, shingle_words, sample_fraction)
    )
    sets = _deduplicate_sets(profiles, min_percent)
    set_paths = _build_token_paths(
        texts, sets.filter("may_link"), shingle_words, min_percent
    )
    linked_sets = _find_set_components(set_paths, min_percent, block_paths, count_links)

    set_results = sets.join(linked_sets, "set_no", "left").select(
        *_DIGEST_COLUMNS,
        col("copies").alias("group_size"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", col("copies") - 1).alias("n_links"),
    )
    doc_digests = profiles.drop("shingles")
    empty_docs = doc_digests.filter("n_shingles = 0").selectExpr(
        "doc_id", "n_shingles", "doc_id", "0L"
    )
    nonempty_docs = skew_aware_join(
        doc_digests.filter("n_shingles > 0"), set_results, _DIGEST_COLUMNS
    )
    result = nonempty_docs.select(
        "doc_id", "n_shingles", "component_id", "n_links"
    ).union(empty_docs)
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Keep the document with the smallest ID in each connected component, preserving all columns.

    Documents with no words form their own components. Rows with a null ID are dropped. Rows with
    the same ID and text are deduplicated, keeping the first when sorted by their other values.
    """
    components = jaccard_join(docs, shingle_words, min_percent)
    rows = docs.select("doc_id", struct("*").alias("row"))
    canonical = rows.join(
        components.filter("doc_id = component_id"), "doc_id", "left_semi"
    )
    tiebreaker = col("row").dropFields("text").cast("string")
    window = Window.partitionBy("doc_id", xxhash64("row.text")).orderBy(tiebreaker)
    return (
        canonical.withColumn("n", row_number().over(window))
        .filter("n = 1")
        .select("row.*")
    )


def _build_shingle_profiles(
    texts: DataFrame, width: int, fraction: float = 1.0
) -> DataFrame:
    """Compute the size, 128-bit digest and a hash sample of each text's shingle set.

    The sample contains the hashes in the lowest ``fraction`` of the hash range.
    """
    transform = partial(
        _shingle_batch, width=width, highest=round(fraction * 2**32) * 2**32 - 1
    )
    key_schema = ", ".join(f"{name} long" for name in texts.columns if name != "text")
    profile_schema = (
        "n_shingles long, digest_high long, digest_low long, shingles array<long>"
    )
    return map_texts(texts, transform, f"{key_schema}, {profile_schema}")


def _shingle_batch(batch: pa.RecordBatch, width: int, highest: int) -> Sequence:
    words = Words([text.lower() for text in to_utf8_bytes(batch["text"])])
    ngrams = words.grams(range(width))
    short_starts = words.firsts[(words.counts > 0) & (words.counts < width)]
    ngrams[short_starts] = mix64(
        words.around(short_starts, np.arange(width)) + mix64(np.arange(width))
    ).sum(axis=1)
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)

    sorted_ngrams = (
        np.sort(ngrams[start : start + n]) for start, n in zip(words.firsts, counts)
    )
    sets = [shingles[run_starts(shingles)] for shingles in sorted_ngrams]
    digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
    samples = [shingles[shingles <= highest] for shingles in sets]
    shingles = to_list_array(
        np.concatenate(samples).view(np.int64), [len(sample) for sample in samples]
    )
    keys = batch.drop_columns("text").columns
    return (
        *keys,
        [len(shingle_set) for shingle_set in sets],
        digests[0::2],
        digests[1::2],
        shingles,
    )


def _deduplicate_sets(profiles: DataFrame, percent: int) -> DataFrame:
    """Assign an ID to each distinct set, clearing ``may_link`` if it has too many unique shingles.

    Only part of the hash range is sampled, the same for all documents. This undercounts unique
    shingles, so the filter can produce false positives but never false negatives.
    """
    shingle_stats = (
        profiles.select("doc_id", "digest_high", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("digest_high").alias("digest_high"),
            F.max("digest_high").alias("last_digest"),
        )
    )
    unique_counts = (
        shingle_stats.filter("digest_high = last_digest")
        .groupBy("doc_id", "digest_high")
        .count()
    )
    sets = (
        profiles.filter("n_shingles > 0")
        .groupBy(*_DIGEST_COLUMNS, "n_shingles")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("copies"))
    )
    max_overlap = col("n_shingles") - coalesce("count", lit(0))
    return checkpoint_and_release(
        sets.join(unique_counts, ["doc_id", "digest_high"], "left").select(
            *sets.columns,
            (100 * max_overlap >= percent * col("n_shingles")).alias("may_link"),
            monotonically_increasing_id().alias("set_no"),
        )
    )


def _build_token_paths(
    texts: DataFrame, sets: DataFrame, width: int, percent: int
) -> DataFrame:
    """Build a globally ordered ``path`` of weighted tokens for sets with enough shared shingles."""
    candidates = sets.select("doc_id", "set_no", col("digest_high").alias("wanted"))
    full_sets = _build_shingle_profiles(
        texts.join(candidates, "doc_id").distinct(), width
    ).filter("digest_high = wanted")
    full_sets = checkpoint_and_release(full_sets.select("set_no", "shingles"))
    shared_shingles = with_group_totals(
        full_sets.select("set_no", explode("shingles").alias("shingle")),
        ["shingle"],
        bit_xor(xxhash64("set_no")).alias("holders"),
        having="group_size > 1",
    )
    freq_bits = shiftleft(floor(16 * log2("group_size")), _DOC_HASH_BITS)
    token = freq_bits.bitwiseOR(
        shiftrightunsigned("holders", 64 - _DOC_HASH_BITS)
    ).alias("token")
    paths = (
        shared_shingles.groupBy("set_no", token)
        .agg(count("*").cast("int").alias("weight"))
        .groupBy("set_no")
        .agg(
            sort_array(collect_list(struct("token", "weight"))).alias("path"),
            F.sum("weight").alias("n_shared"),
        )
    )
    path_key = unhex(md5(struct("n_shingles", "path").cast("string"))).alias("route")
    return checkpoint_and_release(
        paths.join(sets, "set_no")
        .filter(100 * col("n_shared") >= percent * col("n_shingles"))
        .select(
            "set_no", "doc_id", "copies", "n_shingles", "n_shared", "path", path_key
        )
    )


def _find_set_components(
    set_paths: DataFrame, percent: int, block_paths: int, count_links: bool
) -> DataFrame:
    """Compute ``component_id`` and ``n_links`` for each set that matches another set.

    Sets with the same size and path differ only in unique shingles, so only one representative
    is searched.
    """
    paths = checkpoint(
        set_paths.groupBy("route", "n_shingles", "n_shared").agg(
            F.min("set_no").alias("path_no"),
            F.min("doc_id").alias("doc_id"),
            F.sum("copies").alias("documents"),
            count("*").alias("group_size"),
            any_value("path").alias("path"),
        )
    )
    matches = _search_tries(paths, percent, block_paths, count_links)
    components = connected_components(matches.select("doc_id", "joined_to"))
    match_counts = matches.groupBy("path_no").agg(F.sum("partners").alias("partners"))

    size = col("n_shingles")
    path_results = (
        paths.join(match_counts, "path_no", "left")
        .join(components.toDF("doc_id", "component_id"), "doc_id", "left")
        .select(
            "route",
            "group_size",
            coalesce("component_id", "doc_id").alias("component_id"),
            coalesce("partners", lit(0)).alias("partners"),
            when(
                is_similar(col("n_shared"), size, size, percent), col("documents")
            ).alias("clique"),
        )
        .filter("partners > 0 OR clique IS NOT NULL")
    )
    return skew_aware_join(
        set_paths.select("set_no", "copies", "route"), path_results, ["route"]
    ).selectExpr(
        "set_no", "component_id", "partners + coalesce(clique, copies) - 1 AS n_links"
    )


def _assign_to_tries(paths: DataFrame, percent: int) -> DataFrame:
    """Assign each path to every trie that may contain a match for it.

    The first common token of two similar paths is a prefix token (``openers``) of both: its weight
    plus that of all later tokens still meets the threshold. Each prefix token belongs to the trie
    of the lowest document ID that has it, so a cluster of near-duplicates lands in only a few
    tries regardless of text length.
    """
    size = col("n_shingles")
    path_window = Window.partitionBy("path_no")
    freq_score = F.sum(col("weight") * shiftright("token", _DOC_HASH_BITS)).over(
        path_window
    )
    prefix_tokens = checkpoint(
        paths.select("path_no", "doc_id", size, inline("path"))
        .withColumns(
            {
                "from_here": F.sum("weight").over(path_window.orderBy(desc("token"))),
                "n_tokens": count("*").over(path_window),
                "centrality": freq_score / sqrt(size),
            }
        )
        .filter(100 * col("from_here") >= percent * size)
    )
    aggregates = F.min("doc_id").alias("trie"), F.min(size).alias("smallest")
    return checkpoint(
        with_group_totals(
            prefix_tokens, ["token"], *aggregates, having="group_size > 1"
        )
        .filter(is_similar(col("from_here"), size, col("smallest"), percent))
        .groupBy("trie", "path_no", "n_tokens", "centrality")
        .agg(collect_list("token").alias("openers"))
    )


def _search_tries(
    paths: DataFrame, percent: int, block_paths: int, count_links: bool
) -> DataFrame:
    """Search all tries, starting large ones at their central path unless ``count_links`` is set."""

    def count_blocks(condition: Column) -> Column:
        n_tokens = F.sum(when(condition, col("n_tokens")))
        return ceil(
            greatest(count_if(condition) / block_paths, n_tokens / _BLOCK_TOKENS)
        )

    members = _assign_to_tries(paths, percent)
    n_blocks = col("blocks")
    centre = max_by("path_no", struct("centrality", "path_no")).alias("centre")
    tries = with_group_totals(
        members, ["trie"], count_blocks(lit(True)).alias("blocks"), centre
    )
    is_large = (n_blocks > 1) & lit(not count_links)
    observation = Observation()
    tries = checkpoint(
        tries.observe(observation, count_if(is_large).alias("in_large_tries"))
    )
    first_pass_columns = {
        "is_open": ~is_large | (col("path_no") == col("centre")),
        "open_blocks": when(is_large, 1).otherwise(n_blocks),
        # Only the central path is replicated to every block, so small blocks are cheap here.
        "closed_blocks": when(is_large, 8 * n_blocks).otherwise(0),
    }
    search = partial(_search_cells, percent=percent, each_once=count_links)
    matches = _search_blocks(tries.withColumns(first_pass_columns), paths, search)
    if not observation.get["in_large_tries"]:
        return matches

    matched_paths = matches.select("trie", "path_no", lit(False).alias("is_open"))
    non_central = (
        tries.filter(is_large).filter("path_no != centre").select(members.columns)
    )
    non_central = checkpoint(
        non_central.join(matched_paths, ["trie", "path_no"], "left").fillna(
            True, "is_open"
        )
    )
    is_open = col("is_open")
    block_counts = count_blocks(is_open).alias("open_blocks"), count_blocks(
        ~is_open
    ).alias("closed_blocks")
    return matches.union(
        _search_blocks(
            with_group_totals(non_central, ["trie"], *block_counts), paths, search
        )
    )


def _search_blocks(
    members: DataFrame, paths: DataFrame, search: BatchTransform
) -> DataFrame:
    """Compare each trie's ``is_open`` paths with all its paths, one cell (block pair) at a time."""
    is_open, open_blocks, closed_blocks = map(
        col, ("is_open", "open_blocks", "closed_blocks")
    )
    bucket = pmod(
        xxhash64("path_no"), when(is_open, open_blocks).otherwise(closed_blocks)
    )
    n_paired_blocks = open_blocks + when(is_open, closed_blocks).otherwise(0)
    path_data = paths.select("path_no", "doc_id", "documents", "n_shingles", "path")
    cells = (
        members.filter(open_blocks > 0)
        .join(path_data, "path_no")
        .withColumn("block", bucket + when(is_open, 0).otherwise(open_blocks))
        .withColumn("other", explode(sequence(lit(0), n_paired_blocks - 1)))
        .withColumn("stored_block", least("block", "other"))
        .withColumn("probing_block", greatest("block", "other"))
        .select(*_CELL_KEYS, "block", "openers", *path_data.columns)
    )
    schema = "trie long, path_no long, doc_id long, joined_to long, partners long"
    return checkpoint_and_release(map_groups(cells, _CELL_KEYS, search, schema))


def _search_cells(batch: pa.RecordBatch, percent: int, each_once: bool) -> Sequence:
    """Return the matching document count and smallest connected ID per cell and matched path.

    With ``each_once``, a pair is counted only in the trie that owns its first common token.
    """
    trie, stored_block, probing_block = (
        column_to_numpy(batch, name) for name in _CELL_KEYS
    )
    block, sizes, doc_counts, doc_ids = (
        column_to_numpy(batch, name)
        for name in ("block", "n_shingles", "documents", "doc_id")
    )
    component_ids = doc_ids.copy()
    match_counts = np.zeros(len(batch), np.int64)
    for start, end in pairwise(
        [*run_starts(trie, stored_block, probing_block), len(batch)]
    ):
        cell = slice(start, end)
        sets, is_owned = _build_ordered_sets(
            batch["path"][cell], sizes[cell], batch["openers"][cell]
        )
        tree = PrefixTree(sets, np.flatnonzero(block[cell] == stored_block[start]))
        probes = np.flatnonzero(block[cell] == probing_block[start])
        labels = component_ids[cell]
        for leaf, matches in tree.search(probes, is_owned | (not each_once), percent):
            match_counts[start + leaf] += doc_counts[start + matches].sum()
            match_counts[start + matches] += doc_counts[start + leaf]
            if (labels[matches] != labels[leaf]).any():
                labels_to_merge = np.append(labels[matches], labels[leaf])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    columns = (
        trie,
        column_to_numpy(batch, "path_no"),
        doc_ids,
        component_ids,
        match_counts,
    )
    return [column[match_counts > 0] for column in columns]


def _build_ordered_sets(
    paths: pa.ListArray, sizes: np.ndarray, prefix_tokens: pa.ListArray
) -> tuple[OrderedSets, np.ndarray]:
    """Dense-rank a cell's tokens from 0 in global order, and flag those owned by its trie."""
    tokens, weights = (field.to_numpy() for field in paths.flatten().flatten())
    unique_tokens, first_idx, ranks = np.unique(
        tokens, return_index=True, return_inverse=True
    )
    offsets = paths.offsets.to_numpy()
    is_owned = np.zeros(len(unique_tokens), bool)
    is_owned[np.searchsorted(unique_tokens, prefix_tokens.flatten().to_numpy())] = True
    return (
        OrderedSets(
            np.split(ranks, offsets[1:-1] - offsets[0]), sizes, weights[first_idx]
        ),
        is_owned,
    )
