"""Tokenization and 64-bit hashing of words and word n-grams for small batches of texts.

A word is a run of bytes other than ASCII whitespace. Hashes are deterministic across machines, and
distinct words collide with probability 2^-64.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from shardshift.llm.batches import ragged_range, find_run_starts

# The odd multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` has the words from ``first[t]`` up to ``first[t + 1]``.
    """

    def __init__(self, texts: Sequence[bytes]):
        # Pad with trailing spaces so that an 8-byte read from any word stays in bounds.
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(
            self.starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
        )

    def codes(self) -> np.ndarray:
        """Return one hash per word, computed over all its bytes in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        sizes = self.ends - self.starts
        hashes = mix_bits(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        )

        long_words = np.flatnonzero(sizes > 8)
        parent_indices, chunk_indices = ragged_range((sizes[long_words] - 1) // 8)
        word_indices = long_words[parent_indices]
        offsets = 8 * (chunk_indices + 1)
        chunk_hashes = mix_bits(
            uint64_view[self.starts[word_indices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_indices] - offsets, 8)]
        )
        np.add.at(
            hashes, word_indices, mix_bits(chunk_hashes + offsets.view(np.uint64))
        )
        return mix_bits(hashes + sizes.view(np.uint64))


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of ``length`` consecutive hashes. The window size doubles, so it takes log2(length) steps."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        window_size += step
        hashes = mix_bits(
            hashes[:-step] * _GOLDEN + hashes[step:] + np.uint64(window_size)
        )
    return hashes


def build_shingle_sets(texts: Sequence[bytes], length: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``length``-word shingles, after ASCII lowercasing.

    A text with fewer than ``length`` words has one shingle, and a text with no words has none.
    """
    tokenized = TokenizedTexts([text.lower() for text in texts])
    word_hashes = tokenized.codes()
    ngram_hashes = hash_ngrams(word_hashes, length)
    shingle_sets = []
    for start, stop in pairwise(tokenized.first.tolist()):
        if stop - start < length:
            shingle_sets.append(hash_ngrams(word_hashes[start:stop], stop - start))
        else:
            shingles = np.sort(ngram_hashes[start : stop - length + 1])
            shingle_sets.append(shingles[find_run_starts(shingles)])
    return shingle_sets


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values ^= values >> np.uint64(27)
    values *= _SECOND
    values ^= values >> np.uint64(31)
    return values
