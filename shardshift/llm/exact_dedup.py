"""Exact deduplication in stages: by length, then by prefix hash, then by full hash.

Texts are duplicates if they are identical after removing ASCII whitespace. The first scan computes each row's
length and prefix hash. Rows with a unique length, or a unique length and prefix, cannot be duplicates.
Only the remaining candidates are read again to compute a SHA-256 of their full content.

Edge cases:

- Null, empty and whitespace-only texts are duplicates of each other. Long texts are compared in full.
- Each group keeps the text with the most code points (including whitespace), breaking ties by smallest id.
  Null ids sort last.
- Identical rows are ordinary duplicates: every input row gets a result, and one row per group is kept.
- Empty input produces empty output. Other columns are ignored or passed through, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from shardshift.llm.frames import (
    WHITE_SPACE,
    filter_by_verdicts,
    null_safe_id,
    releasing_shuffles,
    row_key_columns,
    text_or_empty,
    with_group_totals,
)
from shardshift.workspace import materialize

PREFIX_CHARS = 64


def content_digest(text_col: str) -> Column:
    """Return the lowercase hex SHA-256 of the text with whitespace removed."""
    return sha2(_normalize_text(text_col), 256)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = PREFIX_CHARS,
    extras: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return each input row's id, ``keep_id`` (the id retained for its group), ``group_size`` and ``kept``.

    :param extras: small per-row values to include in the output. They do not affect deduplication.
    """
    payload = struct(
        col(id_col), *(value.alias(name) for name, value in (extras or {}).items())
    )
    unique_rows, compared = _find_duplicates_in_stages(
        docs, id_col, text_col, prefix_chars, payload
    )
    row_id = col("report")[id_col]
    unique = unique_rows.select(
        "report",
        row_id.alias("keep_id"),
        expr("1L AS group_size"),
        lit(True).alias("kept"),
    )
    results = unique.unionByName(compared.select(*unique.columns))
    extra_cols = (col("report")[name].alias(name) for name in extras or ())
    return results.select(
        row_id.alias(id_col), "keep_id", "group_size", "kept", *extra_cols
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Deduplicate ``docs``, returning the rows that ``exact_duplicates`` marks as kept, unchanged."""
    _, compared = _find_duplicates_in_stages(
        docs, id_col, text_col, prefix_chars, struct(id_col)
    )
    return filter_by_verdicts(docs, compared, id_col, text_col)


def _find_duplicates_in_stages(
    docs: DataFrame, id_col: str, text_col: str, prefix_chars: int, payload: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the rows that are unique by length and prefix, and the deduplication results for all other rows."""
    texts = docs.select(
        payload.alias("report"),
        null_safe_id(id_col).alias("doc"),
        text_or_empty(text_col).alias("text"),
    )
    content = _normalize_text("text")
    fingerprint = octet_length(content).alias("length"), xxhash64(
        content.substr(1, prefix_chars)
    ).alias("prefix")
    with releasing_shuffles(docs.sparkSession):
        fingerprints = materialize(
            texts.select("report", "doc", *fingerprint), "outlines"
        )
        same_length = materialize(
            _filter_duplicate_keys(fingerprints.drop("report"), ["length"]),
            "same-length",
        )
        candidates = materialize(
            _filter_duplicate_keys(same_length, ["length", "prefix"]).select("doc"),
            "same-prefix",
        )
        digests = texts.join(candidates, "doc", "semi").select(
            "report",
            *row_key_columns("doc", "text"),
            unhex(content_digest("text")).alias("digest"),
            length("text").alias("chars"),
            monotonically_increasing_id().alias("row_no"),
        )
        digests = materialize(digests, "digests")

    sort_key = struct(
        -col("chars"), "doc", "variant", "row_no", col("report")[id_col].alias("id")
    )
    groups = with_group_totals(
        digests,
        ["digest"],
        "row_no",
        group_size=(F.sum, lit(1)),
        keeper=(F.min, sort_key),
    )
    compared = groups.selectExpr(
        "*", "keeper.id AS keep_id", "keeper.row_no = row_no AS kept"
    )
    return fingerprints.join(candidates, "doc", "anti"), compared


def _normalize_text(text_col: str) -> Column:
    return regexp_replace(text_or_empty(text_col), WHITE_SPACE, "")


def _filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows that share ``keys`` with at least one other row."""
    return (
        with_group_totals(df, keys, "doc", members=(F.sum, lit(1)))
        .filter("members > 1")
        .drop("members")
    )
