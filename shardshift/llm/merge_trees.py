"""Byte-pair encoding (BPE) merges using segment trees.

A piece starts as one token per byte. Its tree has a leaf per byte position, holding ``rank * width + position``
for the pair that starts there, and each internal node holds the minimum of its children. The root therefore
identifies the leftmost pair with the lowest rank. A merge updates three leaves (the removed token, the merged token
and its live left neighbour), and each update propagates to the root in log2(width) steps.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence

import numpy as np

from shardshift.llm.batches import pack

# Maximum number of leaves across all trees in one vectorized batch.
_MAX_FOREST_LEAVES = 1 << 17
# Below this many trees, NumPy's per-call overhead outweighs the gain from vectorizing.
_MIN_TREES = 24


class Merger:
    """Encodes pieces of text as token ids, packed as little-endian 32-bit integers."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        # Sentinel for a removed token or a pair that is not in the vocabulary.
        self.none = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pairs = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pair_keys, self.pair_ranks = np.array(
            [*pairs, (2**63 - 1, self.none)]
        ).T.copy()

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each piece. Pieces that are already in the vocabulary skip merging."""
        encoded = np.empty(len(pieces), object)
        indices_by_width: dict[int, list[int]] = {}
        for index, piece in enumerate(pieces):
            if piece in self.ranks:
                encoded[index] = self.ranks[piece].to_bytes(4, "little")
            else:
                indices_by_width.setdefault(
                    1 << (len(piece) - 1).bit_length(), []
                ).append(index)
        for width, indices in indices_by_width.items():
            batch_size = max(1, _MAX_FOREST_LEAVES // width)
            for start in range(0, len(indices), batch_size):
                batch = indices[start : start + batch_size]
                if len(batch) >= _MIN_TREES:
                    encoded[batch] = self._merge_in_step(
                        [pieces[index] for index in batch], width
                    )
                else:
                    for index in batch:
                        encoded[index] = self._merge_alone(pieces[index], width)
        return encoded.tolist()

    def _merge_alone(self, piece: bytes, width: int) -> bytes:
        size = len(piece)
        get_rank = self.ranks.get
        sentinel = self.none
        next_pos = array("i", range(1, size + 2))
        prev_pos = array("i", range(-1, size))
        tree = array("q", [sentinel * width]) * (2 * width)

        def update(position: int, end: int) -> None:
            node = width + position
            tree[node] = (
                get_rank(piece[position:end], sentinel) if end <= size else sentinel
            ) * width + position
            while node > 1 and tree[node >> 1] != (
                min_value := min(tree[node], tree[node ^ 1])
            ):
                node >>= 1
                tree[node] = min_value

        for position in range(size - 1):
            update(position, position + 2)
        while tree[1] < sentinel * width:
            left = tree[1] % width
            removed = next_pos[left]
            right = next_pos[left] = next_pos[removed]
            prev_pos[right] = left
            update(removed, size + 1)
            update(left, next_pos[right])
            if left:
                update(prev_pos[left], right)

        ids, position = [], 0
        while position < size:
            ids.append(self.ranks[piece[position : next_pos[position]]])
            position = next_pos[position]
        return np.array(ids, "<u4").tobytes()

    def _merge_in_step(self, pieces: Sequence[bytes], width: int) -> np.ndarray:
        """Vectorized ``_merge_alone``: each iteration applies one merge to every tree that has a mergeable pair."""
        n_pieces = len(pieces)
        sizes = np.fromiter(map(len, pieces), np.int64)
        # Each row ends with a padding slot, which is also the left neighbour of the next row's first token.
        tokens = np.full((n_pieces, width + 1), self.none)
        is_used = np.arange(width + 1) < sizes[:, None]
        tokens[is_used] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]

        trees = np.full((n_pieces, 2 * width), self.none)
        leaves = trees[:, width:]
        has_pair = is_used[:, 1:]
        leaves[has_pair] = self._pair_rank(
            tokens[:, :-1][has_pair], tokens[:, 1:][has_pair]
        )
        leaves[:] = leaves * width + np.arange(width)
        level = width
        while level := level // 2:
            children = trees[:, 2 * level : 4 * level]
            trees[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )

        flat_tokens = tokens.ravel()
        flat_trees = trees.ravel()
        next_pos = np.arange(1, flat_tokens.size + 1)
        prev_pos = np.arange(-1, flat_tokens.size - 1)

        def update(
            rows: np.ndarray, flat_positions: np.ndarray, ranks: np.ndarray | int
        ) -> None:
            offset = rows * (2 * width)
            position = flat_positions - rows * (width + 1)
            node = width + position
            min_value = ranks * width + position
            for _ in range(width.bit_length() - 1):
                flat_trees[offset + node] = min_value
                min_value = np.minimum(min_value, flat_trees[offset + (node ^ 1)])
                node >>= 1
            flat_trees[offset + 1] = min_value

        rows = np.arange(n_pieces)
        while len(rows := rows[trees[rows, 1] < self.none * width]):
            merged, position = np.divmod(trees[rows, 1], width)
            left = rows * (width + 1) + position
            removed = next_pos[left]
            right = next_pos[left] = next_pos[removed]
            prev_pos[right], flat_tokens[left], flat_tokens[removed] = (
                left,
                merged,
                self.none,
            )
            update(rows, removed, self.none)
            update(rows, left, self._pair_rank(merged, flat_tokens[right]))
            has_prev = position > 0
            neighbour = prev_pos[left[has_prev]]
            update(
                rows[has_prev],
                neighbour,
                self._pair_rank(flat_tokens[neighbour], merged[has_prev]),
            )

        is_live = tokens != self.none
        return pack(tokens[is_live].astype("<u4"), is_live.sum(axis=1)).to_numpy(
            zero_copy_only=False
        )

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(self.pair_keys, keys)
        return np.where(
            self.pair_keys[indices] == keys, self.pair_ranks[indices], self.none
        )
