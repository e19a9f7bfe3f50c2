"""A path-compressed trie of ordered sets that runs a batch of set similarity probes in a single traversal."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import groupby

import numpy as np


@dataclass
class _Node:
    """A trie node. ``edge`` holds the tokens on the edge from its parent; the bounds cover all sets in its subtree."""

    edge: np.ndarray
    least_size: int
    most_remaining: int
    ending: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


class PrefixTree:
    """An index of sets given as ascending, non-empty token arrays. Sizes may include additional, unshared elements."""

    def __init__(self, token_lists: Sequence[np.ndarray], sizes: Sequence[int]):
        self.sizes = sizes
        self.vocabulary, ranks = np.unique(
            np.concatenate(token_lists), return_inverse=True
        )
        paths = np.split(
            ranks, np.cumsum([len(tokens) for tokens in token_lists[:-1]], dtype=int)
        )
        sorted_ids = sorted(
            range(len(paths)), key=lambda set_id: paths[set_id].astype(">u4").tobytes()
        )

        self.root = _Node(ranks[:0], min(sizes), max(map(len, paths)))
        stack = [(self.root, sorted_ids, 0)]
        while stack:
            node, set_ids, depth = stack.pop()
            node.ending = [set_id for set_id in set_ids if len(paths[set_id]) == depth]
            for _, branch in groupby(
                set_ids[len(node.ending) :], lambda set_id: paths[set_id][depth]
            ):
                subtree_ids = list(branch)
                edge = _common_prefix(
                    paths[subtree_ids[0]][depth:], paths[subtree_ids[-1]][depth:]
                )
                max_length = max(len(paths[set_id]) for set_id in subtree_ids)
                child = _Node(
                    edge,
                    min(sizes[set_id] for set_id in subtree_ids),
                    max_length - depth - len(edge),
                )
                node.children.append(child)
                stack.append((child, subtree_ids, depth + len(edge)))

    def similar(
        self,
        token_lists: Sequence[np.ndarray],
        sizes: Sequence[int],
        threshold: Fraction,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets, each with the probes whose Jaccard similarity to it is at least ``threshold``.

        A probe's overlap with an edge is computed once for all sets in the subtree. A probe is pruned when its
        maximum possible overlap, bounded by its own remaining tokens and those of the subtree's longest set, cannot
        meet the threshold even for the smallest set. Uses one byte of memory per (probe, distinct indexed token) pair.
        """
        vocab_size = len(self.vocabulary)
        probe_sizes = np.array(sizes)
        tokens = np.concatenate(token_lists)
        ranks = np.minimum(np.searchsorted(self.vocabulary, tokens), vocab_size - 1)
        probe_ids = np.repeat(
            np.arange(len(sizes)), [len(probe_tokens) for probe_tokens in token_lists]
        )
        in_vocab = self.vocabulary[ranks] == tokens
        ranks = ranks[in_vocab]
        probe_ids = probe_ids[in_vocab]
        membership = np.zeros((vocab_size, len(sizes)), bool)
        membership[ranks, probe_ids] = True
        sorted_keys = probe_ids * vocab_size + ranks
        ends = np.cumsum(np.bincount(probe_ids, minlength=len(sizes)))

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        all_probes = np.arange(len(sizes))
        stack = [(child, all_probes, 0) for child in self.root.children]
        while stack:
            node, probes, overlap = stack.pop()
            overlap = overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[
                probes
            ].astype(np.int64)
            remaining = ends[probes] - np.searchsorted(
                sorted_keys, probes * vocab_size + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(remaining, node.most_remaining)
            is_candidate = meets_threshold(
                max_overlap, probe_sizes[probes] + node.least_size
            )
            probes, overlap = probes[is_candidate], overlap[is_candidate]
            if len(probes):
                for set_id in node.ending:
                    yield set_id, probes[
                        meets_threshold(
                            overlap, probe_sizes[probes] + self.sizes[set_id]
                        )
                    ]
                stack += [(child, probes, overlap) for child in node.children]


def _common_prefix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return left[: mismatches[0] if len(mismatches) else min_length]
