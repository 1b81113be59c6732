"""Per-task trie index for the Jaccard similarity join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Probes traverse the trie in batches whose token-by-probe matrix has at most this many cells.
_TABLE_CELLS = 2**22


class OrderedSets(NamedTuple):
    """Sets encoded as ascending token ids. Each token represents ``weights[token]`` elements.

    A set's size may exceed the weight of its path, because it also counts elements unique to it.
    """

    paths: Sequence[np.ndarray]
    sizes: np.ndarray
    weights: np.ndarray


def is_similar(overlap, size, other_size, percent: int):
    """Return whether Jaccard similarity is at least ``percent``. Accepts integers or columns."""
    return 100 * overlap >= percent * (size + other_size - overlap)


class PrefixTree:
    """A path-compressed trie over the sets selected by ``members``.

    Leaves are sorted lexicographically, so each node is a range of leaves. A node branches at the
    minimum common prefix length of adjacent leaves in its range.
    """

    def __init__(self, sets: OrderedSets, members: np.ndarray) -> None:
        self._sets = sets
        self._leaves = sorted(
            members, key=lambda set_id: sets.paths[set_id].astype(">u4").tobytes()
        )
        self._paths = [sets.paths[leaf] for leaf in self._leaves]
        self._forks = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(self._paths)], int
        )
        self._path_weights = np.array(
            [sets.weights[path].sum() for path in self._paths]
        )
        self._sizes = sets.sizes[self._leaves]
        self._ranks = np.full(len(sets.paths), -1)
        self._ranks[self._leaves] = np.arange(len(self._leaves))

    def search(
        self, probes: np.ndarray, first_token_mask: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets with the probes similar to them. Each pair is emitted at most once.

        A pair is emitted only if its first common token is set in ``first_token_mask``.
        """
        batch_size = max(1, _TABLE_CELLS // len(self._sets.weights))
        for start in range(0, len(probes) if self._leaves else 0, batch_size):
            yield from self._walk(
                probes[start : start + batch_size], first_token_mask, percent
            )

    def _walk(
        self, probes: np.ndarray, first_token_mask: np.ndarray, percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse depth-first, computing each edge-probe overlap once for the whole subtree."""
        paths, sizes, weights = self._sets
        probe_weights = np.zeros((len(weights), len(probes)), np.int32)
        for column, probe in enumerate(probes):
            probe_weights[paths[probe], column] = weights[paths[probe]]
        suffix_weights = probe_weights.sum(
            axis=0, dtype=np.int32
        ) - probe_weights.cumsum(axis=0, dtype=np.int32)
        probe_sizes = sizes[probes]
        probe_ranks = self._ranks[probes]

        probe_indices = np.arange(len(probes))
        stack = [
            (0, len(self._leaves), 0, 0, probe_indices, np.zeros(len(probes), np.int64))
        ]
        while stack:
            low, high, depth, prefix_weight, active, overlap = stack.pop()
            branch_depths = self._forks[low : high - 1]
            end_depth = (
                branch_depths.min() if len(branch_depths) else len(self._paths[low])
            )
            edge = self._paths[low][depth:end_depth]
            prefix_weight += weights[edge].sum()
            max_gain = self._path_weights[low:high].max() - prefix_weight
            is_candidate = probe_ranks[active] < high - 1
            if len(edge):
                edge_weights = probe_weights[edge[:, None], active]
                gain = edge_weights.sum(axis=0)
                first_hits = np.flatnonzero((overlap == 0) & (gain > 0))
                is_candidate[first_hits] &= first_token_mask[
                    edge[(edge_weights[:, first_hits] > 0).argmax(axis=0)]
                ]
                overlap = overlap + gain
                max_gain = np.minimum(max_gain, suffix_weights[edge[-1], active])
            min_size = self._sizes[low:high].min()
            is_candidate &= is_similar(
                overlap + max_gain, probe_sizes[active], min_size, percent
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active) and len(branch_depths):
                children = pairwise(
                    [low, *(low + 1 + np.flatnonzero(branch_depths == end_depth)), high]
                )
                stack += [
                    (*child, end_depth, prefix_weight, active, overlap)
                    for child in children
                ]
            elif len(active):
                yield self._leaves[low], probes[active]


def _common_prefix_length(path: np.ndarray, other: np.ndarray) -> int:
    length = min(len(path), len(other))
    mismatches = np.flatnonzero(path[:length] != other[:length])
    return mismatches[0] if len(mismatches) else length
