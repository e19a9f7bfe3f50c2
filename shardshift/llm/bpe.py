"""Byte-level BPE encoding and decoding using a token rank file.

Text is pre-tokenized into pieces with a regex, then the bytes of each piece are merged, always taking the leftmost
lowest-ranked pair (see ``merge_trees``). Special tokens are not supported and are encoded as ordinary text.
Neither encoding nor decoding shuffles, and only the vocabulary is shipped to tasks.

Edge cases:

- Null or empty text produces no tokens. Long texts and pieces are never truncated; a piece of n bytes takes
  O(n log n). Invalid UTF-8 is read as U+FFFD.
- Letters and digits follow Unicode 16, as in tiktoken. Those added in later versions are split like symbols.
- A null list decodes to empty bytes. A null or unknown id decodes to U+FFFD.
- Results depend only on the text, so null ids and duplicate rows need no special handling.
- Empty input produces empty output. Other columns pass through; one with the output column's name is overwritten.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator, Mapping
from itertools import chain, filterfalse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from shardshift.llm.batches import slice_by_bytes, iter_decoded, pack
from shardshift.llm.frames import to_utf8_bytes
from shardshift.llm.merge_trees import Merger

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points that became letters or digits after Unicode 16.
_NEWER_UNICODE_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_RANGES = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_CODE_POINTS
)
# For speed, the lookbehind only runs on code points high enough to fall in these ranges.
_NEWER_UNICODE_CHARACTER = re.compile(
    f"[^\\0-{chr(ord(_NEWER_UNICODE_RANGES[0]) - 1)}](?<=[{_NEWER_UNICODE_RANGES}])"
)

# Approximate memory limit of each task's piece-to-ids cache, and the per-entry overhead beyond its text and ids.
_MEMO_BYTES, _ENTRY_BYTES = 96 << 20, 150
_STEP_BYTES = 1 << 20


class Vocabulary:
    """Token ranks, which also serve as token ids, and the pre-tokenization pattern."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if regex.compile(pattern).groups:
            raise ValueError("The split pattern must have no capturing groups")
        self.merger = Merger(dict(ranks))
        self.pattern = pattern

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local file in which each line holds a Base64-encoded token, a space, and the token's rank."""
        with open(path, "rb") as file:
            entries = (line.rpartition(b" ") for line in file if line.strip())
            return cls(
                {base64.b64decode(token): int(rank) for token, _, rank in entries},
                pattern,
            )


class Encoder:
    """Per-task BPE encoder. Most pieces recur, so their token ids are kept in a size-limited cache."""

    def __init__(self, vocabulary: Vocabulary):
        self._merger = vocabulary.merger
        self._pattern = regex.compile(vocabulary.pattern)
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token id lists for a column of UTF-8 bytes, one slice of rows at a time."""
        for row_slice in slice_by_bytes(texts, _STEP_BYTES):
            if self._memo_bytes > _MEMO_BYTES:
                self._memo, self._memo_bytes = {}, 0
            pieces_by_row = list(map(self._split, iter_decoded(texts[row_slice])))
            uncached = list(
                set(
                    filterfalse(
                        self._memo.__contains__, chain.from_iterable(pieces_by_row)
                    )
                )
            )
            encoded = self._merger.encode([piece.encode() for piece in uncached])
            self._memo.update(zip(uncached, encoded))
            self._memo_bytes += (
                _ENTRY_BYTES * len(uncached)
                + sum(map(len, uncached))
                + sum(map(len, encoded))
            )

            packed = [
                b"".join(map(self._memo.__getitem__, pieces))
                for pieces in pieces_by_row
            ]
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            yield pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed), "<i4")
            )

    def _split(self, text: str) -> list[str]:
        if text.isascii() or not _NEWER_UNICODE_CHARACTER.search(text):
            return self._pattern.findall(text, concurrent=False)
        masked_text = _NEWER_UNICODE_CHARACTER.sub("\ufffd", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]


class Decoder:
    """Vectorized decoder from token id lists to bytes."""

    def __init__(self, vocabulary: Vocabulary):
        by_id = {rank: token for token, rank in vocabulary.merger.ranks.items()}
        self._unknown = vocabulary.merger.none
        self._tokens = pa.array(
            [by_id.get(rank, "\ufffd".encode()) for rank in range(self._unknown + 1)],
            pa.binary(),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = np.minimum(
            id_lists.flatten().fill_null(self._unknown).to_numpy().view(np.uint32),
            self._unknown,
        )
        offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())]
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._tokens.take(ids)), b""
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text and add the result as a ``token_ids`` array column."""

    @arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return chain.from_iterable(map(Encoder(vocabulary).encode, batches))

    return docs.withColumn("token_ids", _apply_udf_once(token_ids, text_col))


def decode(
    rows: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a binary ``decoded`` column. It can be cast to string if the ids cover a whole text."""
    decoder = Decoder(vocabulary)

    @arrow_udf("binary")
    def token_bytes(id_lists: pa.Array) -> pa.Array:
        return decoder.decode(id_lists)

    return rows.withColumn("decoded", token_bytes(col(ids_col).cast("array<int>")))


def encode_and_decode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine ``encode`` and ``decode`` in a single UDF, using one Python worker per task instead of two.

    Also adds ``packed_ids``, the ids as little-endian unsigned 32-bit integers.
    """
    decoder = Decoder(vocabulary)
    output_cols = ["token_ids", "packed_ids", "decoded"]

    @arrow_udf("token_ids array<int>, packed_ids binary, decoded binary")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in chain.from_iterable(map(Encoder(vocabulary).encode, batches)):
            packed = pack(
                id_lists.values.to_numpy(), pc.list_value_length(id_lists).to_numpy()
            )
            yield pa.StructArray.from_arrays(
                [id_lists, packed, decoder.decode(id_lists)], output_cols
            )

    round_tripped = docs.withColumn("decoded", _apply_udf_once(token_ids, text_col))
    return round_tripped.withColumns(
        {name: col("decoded")[name] for name in output_cols}
    )


def _apply_udf_once(udf: Callable[[Column], Column], text_col: str) -> Column:
    # Mark the UDF nondeterministic, or the optimizer may inline it into every expression that uses its result.
    return udf.asNondeterministic()(to_utf8_bytes(text_col))
