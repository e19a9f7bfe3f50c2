from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from shardshift.llm import exact_dedup, queries
from shardshift.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from tests.llm.corpus import create_documents, split_words
from tests.support import assert_matches_sql, assert_rows

LONG_TEXT = "long text " * 200_000
ROWS = [
    (1, "a b c"),
    (2, "abc"),
    (3, "a\tb\r\n\v\fc"),
    (4, "a\u00a0bc"),
    (5, "ABC"),
    (6, "abd"),
    (8, "tie  s"),
    (7, "t i es"),
    (None, "tie s "),
    (9, None),
    (10, ""),
    (11, " \n"),
    (12, LONG_TEXT + "x"),
    (13, LONG_TEXT + "y"),
    (14, LONG_TEXT.replace(" ", "") + "x"),
    (15, "repeated"),
    (15, "repeated"),
    (15, "same id, other text"),
    (None, "no id"),
    (16, "😀😀 é"),
    (17, "😀😀é  "),
]


def brute_force_dedup(rows):
    """Return the expected ``(row, keep_id, group_size, kept)`` for each input row."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
    ):
        groups["".join(split_words(row[1]))].append(row)
    return [
        (row, group[0][0], len(group), i == 0)
        for group in groups.values()
        for i, row in enumerate(group)
    ]


def test_edge_case_rows_match_brute_force(spark):
    assert_rows(
        exact_duplicates(create_documents(spark, ROWS)),
        [(row[0], *result) for row, *result in brute_force_dedup(ROWS)],
    )


def test_dedup_keeps_one_unchanged_row_per_group(spark):
    docs_df = create_documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (*row, "own kept") for row, _, _, is_kept in brute_force_dedup(ROWS) if is_kept
    ]
    assert_rows(deduplicated_df.select("doc_id", "text", "kept"), expected)


def test_hashes_full_text_only_when_length_and_prefix_match(spark):
    docs_df = create_documents(
        spark,
        [(1, "unique length"), (2, "abcx"), (3, "abcy"), (4, "abcx"), (5, "zbcx")],
    )
    unique_df, hashed_df = exact_dedup._find_duplicates_in_stages(
        docs_df, "doc_id", "text", 3, struct("doc_id")
    )
    assert_rows(unique_df.select("doc"), [(1,), (5,)])
    assert_rows(hashed_df.select("doc", "keep_id"), [(2, 2), (3, 3), (4, 2)])


def test_skewed_duplicate_group(spark):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'common', string(id)) AS text"
    )
    group_sizes_df = (
        exact_duplicates(docs_df)
        .groupBy("group_size", "kept")
        .agg(count("*"), F.min("keep_id"))
    )
    assert_rows(
        group_sizes_df,
        [(1, True, 20_000, 0), (10_000, True, 1, 1), (10_000, False, 9_999, 1)],
    )


def test_empty_table(spark):
    assert_rows(exact_duplicates(create_documents(spark, [])), [])


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.find_exact_duplicates(spark, sample_dir),
        sample_dir,
        queries.EXACT_DUPLICATES_SQL,
    )
