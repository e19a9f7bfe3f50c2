"""Task-local suffix operations: sample suffixes at minimisers and compare them in sorted order.

A *window* is a run of ``min_words`` words. Its *minimiser* is its n-gram of ``head_words`` words with the smallest
hash, so identical windows have their minimisers at the same offset. Only suffixes that start at a minimiser are
sampled. Each stores the hash of its *head* (that n-gram) and the context words covered by the windows that selected
it. A suffix's window ``n`` is the one that starts ``n`` words before the head.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardshift.llm.batches import pack, ragged_range, find_run_starts, unpack
from shardshift.llm.words import TokenizedTexts, hash_ngrams, mix_bits

MARK_SCHEMA = "doc long, variant long, position int, repeated long, later long, undecided long, words long"

_LOW_32_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class SuffixSampling:
    """Suffix sampling parameters that guarantee every repeat of ``min_words`` words is detected."""

    min_words: int

    @property
    def slack(self) -> int:
        """Number of words in a window outside its head. About one suffix in ``slack / 2 + 1`` is sampled."""
        return min(31, 2 * (self.min_words - 1) // 3)

    @property
    def head_words(self) -> int:
        return self.min_words - self.slack


class SparseSuffixes:
    """Sampled suffixes of a batch of texts, each with its ``text`` index, word ``position`` and ``head`` hash."""

    def __init__(self, texts: list[bytes], sampling: SuffixSampling):
        tokenized = TokenizedTexts(texts)
        self._sampling = sampling
        self._codes = tokenized.codes()
        head_hashes = hash_ngrams(self._codes, sampling.head_words)

        text_idx, offsets = ragged_range(
            np.maximum(np.diff(tokenized.first) - sampling.min_words + 1, 0)
        )
        window_starts = tokenized.first[text_idx] + offsets
        minimisers = _sliding_argmin(head_hashes, sampling.slack + 1)[window_starts]
        run_starts = find_run_starts(minimisers)
        self._start = minimisers[run_starts]
        self._first_window = window_starts[run_starts]
        self._windows = np.diff(run_starts, append=len(minimisers))

        self.text = text_idx[run_starts]
        self.position = (self._start - tokenized.first[self.text]).astype(np.int32)
        self.head = head_hashes[self._start].view(np.int64)

    def surroundings(self, selection: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """Return 32-bit hashes of the words before and after each selected suffix's head, nearest first."""
        starts = self._start[selection]
        word_hashes = self._codes.astype(np.uint32)
        n_before = starts - self._first_window[selection]
        n_after = self._sampling.slack - n_before + self._windows[selection] - 1
        suffix_idx, offsets = ragged_range(n_before)
        before = pack(word_hashes[starts[suffix_idx] - 1 - offsets], n_before)
        suffix_idx, offsets = ragged_range(n_after)
        return before, pack(
            word_hashes[starts[suffix_idx] + self._sampling.head_words + offsets],
            n_after,
        )


def compare_neighbours(
    suffixes: pa.Table, slack: int, location_cols: list[str]
) -> Iterator[pa.Table]:
    """Find repeated windows in complete blocks of suffixes sorted by ``block``, ``head`` and ``after``.

    A match extends right by the longest common prefix of ``after`` between adjacent suffixes in this order, and
    left by that of ``before`` between adjacent suffixes when sorted by ``before`` instead. Two suffixes share a
    window if they belong to the same run in both sort orders.

    Yields ``MARK_SCHEMA`` rows whose bitmasks have one bit per window index. A window is ``repeated`` if it also
    occurs at another location, and ``later`` if it occurs at an earlier one. If a head is salted into multiple
    buckets (``pieces``), each window's first occurrence in this bucket is still ``undecided``. It is emitted as a
    separate row with the window's hash in ``words``.
    """
    before_order = pc.sort_indices(
        suffixes, [(name, "ascending") for name in ("block", "head", "before")]
    ).to_numpy()
    after = _SuffixContext(suffixes, "after", slack)
    before = _SuffixContext(suffixes.take(before_order), "before", slack)
    inverse_order = np.argsort(before_order)
    location_ranks = _dense_rank(suffixes.select(location_cols))
    before_lengths = before.reach[inverse_order]
    is_salted = suffixes["pieces"].to_numpy() > 1
    head_hashes = suffixes["head"].to_numpy().view(np.uint64)

    repeated, later = np.zeros((2, len(suffixes)), np.int64)
    for n_before in range(slack + 1):
        n_after = slack - n_before
        rows = np.flatnonzero((before_lengths >= n_before) & (after.reach >= n_after))
        group_keys = (
            after.runs(n_after)[rows] << 32 | before.runs(n_before)[inverse_order[rows]]
        )
        order = np.argsort(group_keys)
        rows, group_starts = rows[order], find_run_starts(group_keys[order])
        sizes = np.diff(group_starts, append=len(rows))
        min_rank, max_rank = (
            np.repeat(ufunc.reduceat(location_ranks[rows], group_starts), sizes)
            for ufunc in (np.minimum, np.maximum)
        )
        repeated[rows[min_rank < max_rank]] |= 1 << n_before
        later[rows[min_rank < location_ranks[rows]]] |= 1 << n_before

        undecided = rows[is_salted[rows] & (min_rank == location_ranks[rows])]
        if len(undecided):
            window_hashes = mix_bits(
                head_hashes[undecided] + before.code(inverse_order[undecided], n_before)
            ) + after.code(undecided, n_after)
            yield _build_marks_table(
                suffixes, undecided, 0, 0, 1 << n_before, window_hashes.view(np.int64)
            )
    marked = np.flatnonzero(repeated)
    yield _build_marks_table(suffixes, marked, repeated[marked], later[marked], 0, 0)


class _SuffixContext:
    """Context words on one side of each head, for suffixes sorted by that side. ``reach`` holds the word counts."""

    def __init__(self, suffixes: pa.Table, side: str, slack: int):
        word_hashes, self.reach = unpack(suffixes[side], np.uint32)
        self._words = np.zeros((len(suffixes), slack + 1), np.uint32)
        self._words[np.arange(slack + 1) < self.reach[:, None]] = word_hashes
        mismatches = self._words[1:] != self._words[:-1]
        mismatches[
            np.arange(len(mismatches)), np.minimum(self.reach[1:], self.reach[:-1])
        ] = True
        self._agreeing = np.concatenate([[0], mismatches.argmax(axis=1)])
        for group_col in ("block", "head"):
            self._agreeing[find_run_starts(suffixes[group_col].to_numpy())] = -1

    def runs(self, n_words: int) -> np.ndarray:
        """Assign an id to each run of adjacent suffixes whose first ``n_words`` context words match."""
        return np.cumsum(self._agreeing < n_words)

    def code(self, rows: np.ndarray, n_words: int) -> np.ndarray:
        """Hash the first ``n_words`` context words of each given row."""
        return mix_bits(
            self._words[rows, :n_words]
            | np.arange(1, n_words + 1, dtype=np.uint64) << np.uint64(32)
        ).sum(1)


def _build_marks_table(
    suffixes: pa.Table, rows: np.ndarray, *values: np.ndarray | int
) -> pa.Table:
    locations = suffixes.select(["doc", "variant", "position"]).take(rows)
    columns = [
        *locations.columns,
        *(np.full(len(rows), value, np.int64) for value in values),
    ]
    return pa.table(
        columns, [*locations.column_names, "repeated", "later", "undecided", "words"]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of ``width`` hashes, by high 32 bits. Ties go to the leftmost."""
    minima = (hashes & ~_LOW_32_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return (minima & _LOW_32_MASK).view(np.int64)


def _dense_rank(rows: pa.Table) -> np.ndarray:
    values = np.array([column.to_numpy() for column in rows.columns])
    order = np.lexsort(values[::-1])
    ranks = np.zeros(len(order), np.int64)
    ranks[order[1:]] = np.cumsum(
        (values[:, order[1:]] != values[:, order[:-1]]).any(axis=0)
    )
    return ranks
