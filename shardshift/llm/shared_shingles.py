"""Build shingle sets in global frequency order, rarest first, dropping shingles unique to one document.

Counting shingles row by row would shuffle several times the size of the corpus. Instead, texts are hash-partitioned
into blocks and pre-aggregated: each block sends each counting bucket one packed row with its distinct shingles, as
four-byte keys, and their counts. The buckets return to each block only the shingles that occur more than once. A
bucket receives a shingle at most once per block, regardless of its frequency. Shingles whose keys collide are
counted together; this may retain a unique shingle, but never inflates the similarity of two sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from hashlib import blake2b
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, expr, lit, pmod, xxhash64

from shardshift.llm.batches import slice_by_bytes, pack, find_run_starts, unpack
from shardshift.llm.words import build_shingle_sets
from shardshift.session import union_all
from shardshift.workspace import materialize

# Bytes of text a task holds in memory at a time. Counting its shingles needs about ten times as much.
BLOCK_BYTES = 8 << 20

_DOCUMENT_KEY = ["doc", "variant"]
_INT64_LIST_TYPE = pa.list_(pa.int64())
_SHINGLE_SET_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_key": pa.binary(),
        "least": _INT64_LIST_TYPE,
        "tokens": _INT64_LIST_TYPE,
    }
)


def build_ordered_sets(
    texts: DataFrame, shingle_words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Map each ``(doc, variant, id, text)`` row to ``(doc, variant, id, n_shingles, set_key, least, tokens)``.

    ``tokens`` are the shingles shared with other rows, as ascending integers whose high bits increase with
    frequency. ``least`` holds their two smallest hashes. Rows with the same ``set_key`` have the same size and
    tokens, so they are equally similar to any other row; within a block, only the first stores the tokens. The last
    three columns are null for rows that share too few shingles to reach ``threshold`` with any other row.

    Hash partitioning cannot separate duplicate rows. If they would overflow a block, only two copies are counted,
    which is enough to mark their shingles as shared, and all copies get the same result.
    """
    key_stats = texts.groupBy(*_DOCUMENT_KEY).agg(
        expr("sum(length(text) + 64) AS bytes"), expr("count(*) AS copies")
    )
    is_skewed = expr(f"copies > 2 AND bytes > {block_bytes}")
    total_bytes, has_skew = key_stats.agg(F.sum("bytes"), bool_or(is_skewed)).first()
    n_blocks = max(
        2 * texts.sparkSession.sparkContext.defaultParallelism,
        ceil((total_bytes or 0) / block_bytes),
    )
    counter = _ShingleCounter(
        shingle_words, threshold, bucket_bits=(n_blocks - 1).bit_length()
    )
    if not has_skew:
        return _ordered_in_blocks(texts, counter, n_blocks)

    skewed_keys = materialize(
        key_stats.filter(is_skewed).select(*_DOCUMENT_KEY), "crowded"
    )
    skewed_rows = texts.join(skewed_keys, _DOCUMENT_KEY, "semi")
    deduplicated = materialize(
        skewed_rows.dropDuplicates(_DOCUMENT_KEY), "crowded-texts"
    )
    capped_texts = union_all(
        [texts.join(skewed_keys, _DOCUMENT_KEY, "anti"), deduplicated, deduplicated]
    )
    sets = materialize(
        _ordered_in_blocks(capped_texts, counter, n_blocks), "thinned-sets"
    )
    skewed_sets = sets.join(skewed_keys, _DOCUMENT_KEY, "semi").groupBy(
        *_DOCUMENT_KEY, "n_shingles", "set_key", "least"
    )
    skewed_sets = materialize(
        skewed_sets.agg(F.max("tokens").alias("tokens")), "crowded-sets"
    )
    return sets.join(skewed_keys, _DOCUMENT_KEY, "anti").unionByName(
        skewed_rows.drop("text").join(skewed_sets, _DOCUMENT_KEY)
    )


def _ordered_in_blocks(
    texts: DataFrame, census: _ShingleCounter, count: int
) -> DataFrame:
    def group_by_block():
        return texts.withColumn(
            "block", pmod(xxhash64(*_DOCUMENT_KEY), lit(count))
        ).groupBy("block")

    # Wrap the methods because Spark inspects a UDF's signature and would count self as a parameter.
    def count_shingles(block: pa.Table) -> pa.Table:
        return census.ask(block)

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        return census.answer(partial_counts)

    def build_sets(block: pa.Table, frequencies: pa.Table) -> pa.Table:
        return census.order(block, frequencies)

    partial_counts = group_by_block().applyInArrow(
        count_shingles, "bucket long, asker long, keys binary, counts binary"
    )
    frequencies = partial_counts.groupBy("bucket").applyInArrow(
        merge_counts, "asker long, area long, keys binary, levels binary"
    )
    schema = "doc long, variant long, id long, n_shingles long, set_key binary, least array<long>, tokens array<long>"
    return (
        group_by_block()
        .cogroup(frequencies.groupBy("asker"))
        .applyInArrow(build_sets, schema)
    )


@dataclass(frozen=True)
class _ShingleCounter:
    """Distributed shingle counting in three stages.

    ``ask`` computes partial counts per block, ``answer`` merges them per bucket, and ``order`` builds the
    frequency-ordered sets. A shingle's *slot* is the high bits of its hash: a bucket id and a 32-bit key.
    """

    shingle_words: int
    threshold: Fraction
    bucket_bits: int

    def ask(self, block: pa.Table) -> pa.Table:
        slots = self._slots(np.concatenate(list(self._sets(block))))
        slots.sort()
        run_starts = find_run_starts(slots)
        counts = np.minimum(np.diff(run_starts, append=len(slots)), 255).astype(
            np.uint8
        )
        slots = slots[run_starts]
        bucket_starts = find_run_starts(slots >> 32)
        sizes = np.diff(bucket_starts, append=len(slots))
        return pa.table(
            {
                "bucket": slots[bucket_starts] >> 32,
                "asker": pa.repeat(block["block"][0], len(bucket_starts)),
                "keys": pack(slots.astype(np.uint32), sizes),
                "counts": pack(counts, sizes),
            }
        )

    def answer(self, partial_counts: pa.Table) -> pa.Table:
        (keys, sizes), (counts, _) = unpack(partial_counts["keys"], np.uint32), unpack(
            partial_counts["counts"], np.uint8
        )
        # Sorting keys packed with their indices is several times faster than an argsort.
        indexed_keys = np.sort(keys.astype(np.int64) << 31 | np.arange(len(keys)))
        order = indexed_keys & (2**31 - 1)
        run_starts = find_run_starts(indexed_keys >> 31)
        frequency = np.add.reduceat(counts[order], run_starts, dtype=np.float32)
        levels = np.empty(len(keys), np.uint8)
        levels[order] = np.repeat(
            np.ceil(3 * np.log2(frequency)).astype(np.uint8),
            np.diff(run_starts, append=len(keys)),
        )

        is_shared = levels > 0
        sizes = np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
        columns = [
            partial_counts["asker"],
            partial_counts["bucket"],
            pack(keys[is_shared], sizes),
            pack(levels[is_shared], sizes),
        ]
        return pa.table(columns, ["asker", "area", "keys", "levels"]).filter(sizes > 0)

    def order(self, block: pa.Table, frequencies: pa.Table) -> pa.Table:
        frequencies = frequencies.sort_by("area")
        (keys, sizes), (levels, _) = unpack(frequencies["keys"], np.uint32), unpack(
            frequencies["levels"], np.uint8
        )
        shared_slots = np.append(
            np.repeat(frequencies["area"].to_numpy(), sizes) << 32 | keys,
            np.iinfo(np.int64).max,
        )
        rows, seen = [], set()
        for hashes in self._sets(block):
            slots = self._slots(hashes)
            lookup_idx = np.searchsorted(shared_slots, slots)
            shared_idx = np.flatnonzero(shared_slots[lookup_idx] == slots)
            if (
                not len(hashes)
                or len(shared_idx) * self.threshold.denominator
                < len(hashes) * self.threshold.numerator
            ):
                rows.append((len(hashes), None, None, None))
                continue
            shingle_ids = (hashes[shared_idx] >> np.uint64(7)).view(np.int64)
            tokens = np.sort(
                (levels[lookup_idx[shared_idx]].astype(np.int64) - 64) << 57
                | shingle_ids
            )
            set_key = blake2b(np.append(tokens, len(hashes)), digest_size=16).digest()
            rows.append(
                (
                    len(hashes),
                    set_key,
                    shingle_ids[:2].tolist(),
                    None if set_key in seen else tokens,
                )
            )
            seen.add(set_key)
        columns = [
            *block.select(["doc", "variant", "id"]).columns,
            *pa.array(rows, _SHINGLE_SET_TYPE).flatten(),
        ]
        return pa.table(columns, ["doc", "variant", "id", *_SHINGLE_SET_TYPE.names])

    def _sets(self, block: pa.Table) -> Iterator[np.ndarray]:
        for chunk in slice_by_bytes(block["text"]):
            yield from build_shingle_sets(
                block["text"][chunk].to_pylist(), self.shingle_words
            )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> np.uint64(32 - self.bucket_bits)).view(np.int64)
