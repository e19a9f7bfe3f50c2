"""Passage-level deduplication using a sparse, word-level suffix array.

Suffixes are sampled only at minimisers (see ``suffixes``), about one in sixteen. They are sorted in two stages:
first by head (the leading n-gram), which eliminates suffixes with a unique head, then by the words that follow.
Tasks compare adjacent suffixes in sorted order and extend matches in both directions. A word is marked if and only
if it lies in a run of ``min_words`` words that also occurs elsewhere, the same result as comparing all suffixes.
Words are compared by hash; matching is case-sensitive and ignores whitespace.

Edge cases:

- Null text is treated as empty, and texts shorter than ``min_words`` are unchanged. Long texts are not truncated.
- The occurrence with the smallest id is kept. Null ids sort last.
- Rows with the same id and text are treated as one document: each gets the same result, and they do not count as
  duplicates of each other. Different texts with the same id are separate documents, ordered by hash.
- Empty input returns no rows. Other columns are ignored, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from shardshift.llm.batches import slice_by_bytes, find_run_starts
from shardshift.llm.frames import releasing_shuffles, row_key_columns, to_utf8_bytes
from shardshift.llm.suffixes import (
    MARK_SCHEMA,
    SuffixSampling,
    SparseSuffixes,
    compare_neighbours,
)
from shardshift.llm.words import TokenizedTexts
from shardshift.operators.graph_blocks import whole_blocks
from shardshift.workspace import materialize

MIN_WORDS = 50
# Heads with more suffixes than this are salted into buckets of about this size to spread the sort across tasks.
SUFFIXES_PER_BUCKET = 1_000

_DOCUMENT_KEY = ["doc", "variant"]
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32(), "removed": pa.bool_()})
_DEDUP_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "repeated": pa.int64(),
        "removed": pa.int64(),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    within_documents: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_suffixes: int = SUFFIXES_PER_BUCKET,
) -> DataFrame:
    """Return each input row's id, ``repeated_words``, ``removed_words``, ``spans`` and deduplicated ``text``.

    ``spans`` lists the repeated ranges as ``(start, end, removed)``, using zero-based word offsets with an exclusive
    end. The first occurrence of a passage is listed and counted as repeated, but not removed.

    :param within_documents: whether to also deduplicate passages repeated within a single document.
    :param bucket_suffixes: suffix groups larger than this are split across tasks; does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    sampling = SuffixSampling(min_words)
    place = [*_DOCUMENT_KEY, "position"] if within_documents else _DOCUMENT_KEY
    texts = docs.select(
        *row_key_columns(id_col, text_col),
        col(id_col).alias("id"),
        to_utf8_bytes(text_col).alias("text"),
    )

    with releasing_shuffles(docs.sparkSession):
        candidates = _find_candidate_suffixes(texts, sampling, bucket_suffixes)
    marks = _resolve_undecided_windows(
        _sort_and_compare(
            _add_context_words(texts, candidates, sampling), sampling, place
        ),
        place,
    )
    marks = marks.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("position", "repeated", "later")).alias("marks")
    )
    marked_text = when(col("marks").isNotNull(), col("text"))

    @arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def remove_spans_udf(texts: pa.Array, marks: pa.Array) -> pa.Array:
        return pa.array(
            (
                _remove_duplicate_spans(text.as_py(), doc_marks.values, sampling)
                for text, doc_marks in zip(texts, marks)
            ),
            _DEDUP_RESULT_TYPE,
        )

    return (
        texts.join(marks, _DOCUMENT_KEY, "left")
        .withColumn("cut", remove_spans_udf(marked_text, "marks"))
        .select(
            col("id").alias(id_col),
            col("cut.repeated").alias("repeated_words"),
            col("cut.removed").alias("removed_words"),
            "cut.spans",
            coalesce("cut.text", "text").cast("string").alias("text"),
        )
    )


def _find_candidate_suffixes(
    texts: DataFrame, sampling: SuffixSampling, bucket_suffixes: int
) -> DataFrame:
    """Return ``(doc, variant, positions, pieces)`` for the sampled suffixes whose head is not unique."""

    def sample_suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                sampled = SparseSuffixes(batch["text"][chunk].to_pylist(), sampling)
                yield _build_suffix_batch(batch[chunk], sampled, slice(None))

    suffixes = texts.drop("id").mapInArrow(
        sample_suffixes, "doc long, variant long, position int, head long"
    )
    suffixes = materialize(suffixes, "suffixes")
    duplicate_heads = materialize(
        suffixes.groupBy("head").count().where("count > 1"), "heads"
    )
    entry = struct("position", ceil(col("count") / bucket_suffixes).alias("pieces"))
    candidates = (
        suffixes.join(duplicate_heads, "head")
        .groupBy(*_DOCUMENT_KEY)
        .agg(sort_array(collect_set(entry)).alias("own"))
    )
    return materialize(
        candidates.selectExpr(
            *_DOCUMENT_KEY, "own.position AS positions", "own.pieces"
        ),
        "unsettled",
    )


def _add_context_words(
    texts: DataFrame, candidates: DataFrame, sampling: SuffixSampling
) -> DataFrame:
    """Return the candidate suffixes with the context words ``before`` and ``after`` their heads."""

    def extract_context(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _deduplicate_documents(batches):
            for chunk in slice_by_bytes(batch["text"]):
                sampled = SparseSuffixes(batch["text"][chunk].to_pylist(), sampling)
                positions = batch["positions"][chunk]
                candidate_keys = (
                    pc.list_parent_indices(positions).to_numpy() << 32
                    | positions.flatten().to_numpy()
                )
                is_candidate = np.isin(
                    sampled.text << 32 | sampled.position, candidate_keys
                )
                before, after = sampled.surroundings(is_candidate)
                rows = _build_suffix_batch(batch[chunk], sampled, is_candidate)
                rows = rows.append_column("pieces", batch["pieces"][chunk].flatten())
                yield rows.append_column("before", before).append_column("after", after)

    schema = "doc long, variant long, position int, head long, pieces long, before binary, after binary"
    return texts.join(candidates, _DOCUMENT_KEY).mapInArrow(extract_context, schema)


def _deduplicate_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate documents within a task, since suffixes of duplicate rows would all hash to the same buckets."""
    seen = set()
    for batch in batches:
        doc_keys = zip(*(batch[name].to_pylist() for name in _DOCUMENT_KEY))
        unseen_rows = {
            doc_key: row for row, doc_key in enumerate(doc_keys) if doc_key not in seen
        }
        seen.update(unseen_rows)
        yield (
            batch
            if len(unseen_rows) == len(batch)
            else batch.take(np.fromiter(unseen_rows.values(), np.int64))
        )


def _build_suffix_batch(
    texts: pa.RecordBatch, sampled: SparseSuffixes, selection: np.ndarray | slice
) -> pa.RecordBatch:
    rows = texts.select(_DOCUMENT_KEY).take(sampled.text[selection])
    return rows.append_column("position", sampled.position[selection]).append_column(
        "head", sampled.head[selection]
    )


def _sort_and_compare(
    suffixes: DataFrame, sampling: SuffixSampling, place: list[str]
) -> DataFrame:
    """Sort the suffixes and return the marks from ``compare_neighbours``. A block is one salt bucket of one head."""

    def compare_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for blocks in whole_blocks(batches):
            for marks in compare_neighbours(blocks, sampling.slack, place):
                yield from marks.to_batches()

    salted = suffixes.withColumn(
        "block", xxhash64("head", pmod(xxhash64(*_DOCUMENT_KEY, "position"), "pieces"))
    )
    return (
        salted.repartition("block")
        .sortWithinPartitions("block", "head", "after")
        .mapInArrow(compare_blocks, MARK_SCHEMA)
    )


def _resolve_undecided_windows(marks: DataFrame, place: list[str]) -> DataFrame:
    """Resolve undecided windows across buckets. Each bucket sends only a window's first occurrence, limiting skew."""
    partition_key = when(col("undecided") != 0, col("words")).otherwise(
        xxhash64(*_DOCUMENT_KEY, "position")
    )
    window_spec = Window.partitionBy("meeting")
    bounds = {
        "least": F.min("here").over(window_spec),
        "greatest": F.max("here").over(window_spec),
    }
    with_bounds = marks.withColumns(
        {"meeting": partition_key, "here": struct(*place)}
    ).withColumns(bounds)
    resolved = with_bounds.selectExpr(
        *_DOCUMENT_KEY,
        "position",
        "repeated | IF(least < greatest, undecided, 0) AS repeated",
        "later | IF(least < here, undecided, 0) AS later",
    )
    return resolved.where("repeated != 0")


def _remove_duplicate_spans(
    text: bytes | None, marks: pa.StructArray | None, sampling: SuffixSampling
) -> tuple:
    """Remove duplicate spans and their trailing whitespace, returning one ``_DEDUP_RESULT_TYPE`` value."""
    if marks is None:
        return None, 0, 0, []
    offsets = np.append(TokenizedTexts([text]).starts - 1, len(text))
    position, *masks = (column.to_numpy() for column in marks.flatten())
    repeated, removed = (
        _build_coverage_mask(position, mask, len(offsets) - 1, sampling)
        for mask in masks
    )
    runs = pairwise([*find_run_starts(repeated + 2 * removed).tolist(), len(repeated)])
    spans = [
        (start, end, bool(removed[start])) for start, end in runs if repeated[start]
    ]
    boundaries = [
        0,
        *(
            offsets[word]
            for *endpoints, is_removed in spans
            if is_removed
            for word in endpoints
        ),
        len(text),
    ]
    deduplicated_text = b"".join(
        text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    )
    return deduplicated_text, int(repeated.sum()), int(removed.sum()), spans


def _build_coverage_mask(
    position: np.ndarray, mask: np.ndarray, n_words: int, sampling: SuffixSampling
) -> np.ndarray:
    suffix_idx, left_offsets = np.nonzero(
        mask[:, None] >> np.arange(sampling.slack + 1) & 1
    )
    starts = position[suffix_idx] - left_offsets
    start_counts, end_counts = (
        np.bincount(bounds, minlength=n_words + 1)
        for bounds in (starts, starts + sampling.min_words)
    )
    return np.cumsum(start_counts - end_counts)[:n_words] > 0
