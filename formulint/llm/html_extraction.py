"""Extract the main text of web pages with a recurrent block labeller.

Each page is a sequence of leaf blocks. A bidirectional LSTM takes each block's tag path and hashed
words and classifies it as main text or boilerplate, with the whole page as context (Leonhardt et
al., "Boilerplate Removal using a Neural Sequence Labeling Model", 2020).

Training is weakly supervised: labels are inferred from each page's own markup. Data augmentation
strips or randomizes that markup and inserts extra boilerplate, so that the labeller generalizes
to pages with little semantic markup or different conventions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, xxhash64

from formulint.llm.batches import map_texts, text_or_empty
from formulint.llm.html_blocks import (
    FURNITURE,
    PATH_BITS,
    TEXT_TAGS,
    Block,
    extract_leaf_blocks,
)
from formulint.llm.lstm import BiLstm, DirectionWeights
from formulint.llm.words import Words

MAX_TRAINING_PAGES = 1000
MAX_TRAINING_BLOCKS = 64

_HIDDEN_UNITS = 24
_TRAINING_STEPS = 300
_PAGES_PER_STEP = 32
_TITLE_WEIGHT = 8

# Layout of a block's feature vector. The first seven columns are role and shape features.
_IN_FURNITURE, _IN_MAIN, _IN_ARTICLE, _LENGTH, _LINKED, _SHARE, _CONTINUES = range(7)
_WORD_BINS = 32
_ROLES = slice(_IN_FURNITURE, _LENGTH)
_SHAPE = slice(_LENGTH, _CONTINUES + 1)
_PATH = slice(_SHAPE.stop, _SHAPE.stop + PATH_BITS)
_TAG = slice(_PATH.stop, _PATH.stop + len(TEXT_TAGS) + 1)
_WORDS = slice(_TAG.stop, _TAG.stop + _WORD_BINS)
_NUM_FEATURES = _WORDS.stop

_TAG_IDS = {tag: tag_id for tag_id, tag in enumerate(TEXT_TAGS, start=1)}


def fit_block_labeller(
    pages: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_blocks: int = MAX_TRAINING_BLOCKS,
    seed: int = 0,
) -> BiLstm:
    """Train on up to ``max_pages`` distinct, hash-sampled pages and ``max_blocks`` blocks per page.

    If the sampled pages contain no text, the labeller rejects every block.
    """
    texts = pages.filter(length("html") > 0).select(col("html").alias("text"))
    hashed = texts.withColumn("draw", xxhash64(lit(seed), "text"))
    lowest_hashes = hashed.select("draw").distinct().orderBy("draw").limit(max_pages)
    sample = hashed.filter(
        col("draw") <= lowest_hashes.agg(F.max("draw")).scalar()
    ).distinct()
    encoded = map_texts(
        sample, partial(_build_training_examples, max_blocks=max_blocks), "page binary"
    )
    schema = "weights binary, shape array<long>"
    weight_rows = (
        encoded.repartition(1).mapInArrow(partial(_train, seed=seed), schema).collect()
    )
    weights = [
        np.frombuffer(row.weights, np.float32).reshape(row.shape) for row in weight_rows
    ]
    return BiLstm(DirectionWeights(*weights[:4]), DirectionWeights(*weights[4:]))


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Return each row's ``page_id``, ``url``, main ``text`` and text length in code points.

    Character references in ``html`` are decoded, whitespace within a block is collapsed, and blocks
    are joined by a blank line. Null or empty pages yield an empty string, malformed markup is
    parsed on a best-effort basis, and long pages are never truncated. IDs and URLs pass through
    even if null or duplicated, and identical pages yield identical text. Other columns are ignored,
    and an empty input returns no rows.
    """
    texts = pages.select(
        col("page_id").cast("long"), "url", text_or_empty("html").alias("text")
    )
    schema = "page_id long, url string, text string, n_chars long"
    return map_texts(texts, partial(_extract_batch, labeller=labeller), schema)


def infer_markup_labels(blocks: Sequence[Block]) -> np.ndarray:
    """Label blocks in the page's article or main region as main text, excluding boilerplate.

    If no region is marked up, fall back to the container with the most text, giving extra weight
    to containers with an ``h1`` heading.
    """
    roles = np.array([block.roles for block in blocks], int)
    is_title = np.array([block.tag == "h1" for block in blocks], bool)
    is_content = roles & FURNITURE == 0
    if region := roles[is_content & ~is_title].max(initial=0):
        return is_content & ((roles >= region) | is_title & (roles > 0))
    is_prose = is_content & np.array(
        [2 * block.link_chars < len(block.text) for block in blocks], bool
    )
    if not is_prose.any():
        return is_prose
    containers = np.array([block.container for block in blocks])
    scores = np.bincount(containers, is_prose * [len(block.text) for block in blocks])
    scores[containers[is_prose & is_title]] *= _TITLE_WEIGHT
    in_best = containers == scores.argmax()
    return is_prose & (np.cumsum(in_best) > 0) & (np.cumsum(in_best[::-1])[::-1] > 0)


def _extract_batch(batch: pa.RecordBatch, labeller: BiLstm) -> Sequence:
    pages = [extract_leaf_blocks(html) for html in batch["text"].to_pylist()]
    lengths = np.array([len(page) for page in pages])
    masks = np.split(
        labeller.logits(_featurize_blocks(pages), lengths) > 0, np.cumsum(lengths)
    )
    texts = [
        "\n\n".join(block.text for block in compress(*pair))
        for pair in zip(pages, masks)
    ]
    return batch["page_id"], batch["url"], texts, [len(text) for text in texts]


def _featurize_blocks(pages: Sequence[Sequence[Block]]) -> np.ndarray:
    """Build a feature matrix with one row per block, concatenating pages in order."""
    blocks = [block for page in pages for block in page]
    features = np.zeros((len(blocks), _NUM_FEATURES), np.float32)
    if not blocks:
        return features
    texts, tags, paths, roles, containers, link_chars = zip(*blocks)
    features[:, _ROLES] = _unpack_bits(roles, _ROLES.stop)
    features[:, _PATH] = _unpack_bits(paths, PATH_BITS)
    features[
        np.arange(len(blocks)), [_TAG.start + _TAG_IDS.get(tag, 0) for tag in tags]
    ] = 1

    words = Words([text.lower().encode() for text in texts])
    bin_idx = words.text_no * _WORD_BINS + (words.hashes % _WORD_BINS).astype(np.int64)
    bin_counts = np.bincount(bin_idx, minlength=len(blocks) * _WORD_BINS).reshape(
        -1, _WORD_BINS
    )
    features[:, _WORDS] = bin_counts / words.counts[:, None]

    n_chars = np.array([len(text) for text in texts])
    prose_chars = n_chars - link_chars
    page_idx = np.repeat(np.arange(len(pages)), [len(page) for page in pages])
    _, container_idx = np.unique((page_idx << 32) + containers, return_inverse=True)
    page_totals = np.bincount(page_idx, prose_chars)[page_idx]
    features[:, _LENGTH] = np.log(n_chars) / 8
    features[:, _LINKED] = link_chars / n_chars
    features[:, _SHARE] = np.bincount(container_idx, prose_chars)[container_idx] / (
        page_totals + 1
    )
    features[:, _CONTINUES] = np.diff(container_idx, prepend=-1) == 0
    return features


def _unpack_bits(values: Sequence[int], n_bits: int) -> np.ndarray:
    return (
        np.array(values, np.uint64)[:, None] >> np.arange(n_bits, dtype=np.uint64) & 1
    )


def _build_training_examples(batch: pa.RecordBatch, max_blocks: int) -> Sequence:
    """Serialize each page's features, with the label in the last column.

    Long pages are downsampled, mostly in the middle.
    """
    encoded = []
    for html in batch["text"].to_pylist():
        blocks = extract_leaf_blocks(html)
        page = np.column_stack(
            [_featurize_blocks([blocks]), infer_markup_labels(blocks)]
        )
        if len(page) > max_blocks:
            cosine_grid = (1 - np.cos(np.linspace(0, np.pi, max_blocks))) / 2
            page = page[np.unique(np.rint(cosine_grid * (len(page) - 1)).astype(int))]
        encoded.append(page.astype(np.float16).tobytes())
    return [encoded]


def _train(batches: Iterable[pa.RecordBatch], seed: int) -> Iterator[pa.RecordBatch]:
    """Fit the labeller to the bounded sample in one task, and return its weight arrays as rows."""
    pages = sorted(
        page for batch in batches for page in batch["page"].to_pylist() if page
    )
    examples = [
        np.frombuffer(page, np.float16).reshape(-1, _NUM_FEATURES + 1) for page in pages
    ]
    rng = np.random.default_rng(seed)
    labeller = BiLstm.untrained(_NUM_FEATURES, _HIDDEN_UNITS, rng)
    if examples:
        labeller.train(_training_batches(examples, rng), _TRAINING_STEPS)
    weight_rows = [
        {"weights": array.tobytes(), "shape": array.shape}
        for weights in labeller
        for array in weights
    ]
    yield pa.RecordBatch.from_pylist(weight_rows)


def _training_batches(
    examples: Sequence[np.ndarray], rng: np.random.Generator
) -> Iterator[tuple]:
    while True:
        indices = rng.integers(len(examples), size=_PAGES_PER_STEP)
        pages = [
            _augment_page(examples[idx].astype(np.float32), rng) for idx in indices
        ]
        rows = np.concatenate(pages)
        yield rows[:, :-1], np.array([len(page) for page in pages]), rows[:, -1]


def _augment_page(page: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Randomly leave a page unchanged, or insert negative blocks and alter its markup.

    Only pages that mark up their main region are augmented.
    """
    main_idx = np.flatnonzero(page[:, -1])
    mode_draw = rng.random()
    if mode_draw < 0.3 or not page[main_idx, _ROLES].any():
        return page
    positions = rng.choice(
        [*rng.integers(len(page) + 1, size=3), 0, main_idx[-1] + 1], rng.integers(12)
    )
    negatives = page[rng.integers(len(page), size=len(positions))]
    negatives[:, -1] = 0
    in_main_span = (positions > main_idx[0]) & (positions <= main_idx[-1])
    if mode_draw < 0.5:
        return _strip_semantic_markup(
            page, positions[~in_main_span], negatives[~in_main_span], rng
        )

    # Article-like text is still a negative if it is inside boilerplate or outside the main region.
    in_region = in_main_span | (rng.random(len(positions)) < 0.3)
    negatives[:, _ROLES] = page[main_idx[-1], _ROLES] * in_region[:, None]
    negatives[:, _IN_FURNITURE] = in_region | (rng.random(len(positions)) < 0.5)
    return _randomize_markup(np.insert(page, positions, negatives, axis=0), rng)


def _strip_semantic_markup(
    page: np.ndarray,
    positions: np.ndarray,
    negatives: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Simulate generic containers, inserting each negative block in its own small container."""
    page[:, _SHARE] *= rng.uniform(0.3, 1) if len(negatives) else 1
    negatives[:, _SHARE] = rng.random(len(negatives)) * page[:, _SHARE].max() / 2
    negatives[:, _CONTINUES] = rng.random(len(negatives)) < 0.4
    page = np.insert(page, positions, negatives, axis=0)
    page[np.flatnonzero(np.diff(page[:, -1])) + 1, _CONTINUES] = 0
    page[:, _ROLES] = 0
    page[:, _PATH] = rng.random((len(page), PATH_BITS)) < 0.08
    return page


def _randomize_markup(page: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Randomize the page's path, tag and shape features while preserving its role structure."""
    if page[:, _IN_ARTICLE].any() and (page[:, _IN_MAIN] == page[:, _IN_ARTICLE]).all():
        region_draw = rng.random()
        page[:, _IN_MAIN] = np.maximum(page[:, _IN_MAIN], region_draw < 0.25)
        page[:, _IN_ARTICLE] *= region_draw < 0.75
    page[:, _SHAPE] = page[rng.permutation(len(page)), _SHAPE]
    page[:, _PATH] = rng.random((len(page), PATH_BITS)) < rng.uniform(0.03, 0.4)
    title_tag_id = _TAG_IDS["h1"]
    non_title_idx = np.flatnonzero(
        page[:, _TAG.start + title_tag_id] * page[:, -1] == 0
    )
    non_title_tags = np.delete(np.eye(len(TEXT_TAGS) + 1), title_tag_id, axis=0)
    page[non_title_idx, _TAG] = rng.choice(non_title_tags, len(non_title_idx))
    return page
