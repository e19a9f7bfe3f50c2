from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import substring_index

from shardshift.llm.token_counts import count_document_tokens, list_token_files
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, create_df

EOS_TOKEN_ID = 0x0102
TOKEN_FILES = {
    "plain.bin": [5, 6, EOS_TOKEN_ID, 7, EOS_TOKEN_ID],
    "with blank and 100%.bin": [EOS_TOKEN_ID, EOS_TOKEN_ID, 1, EOS_TOKEN_ID],
    "open.bin": [1, EOS_TOKEN_ID, 2, 3],
    "endless.bin": [9] * 1000,
    "empty.bin": [],
    # The EOS byte sequence appears across the boundary between two tokens.
    "straddling.bin": [0x0200, 0x0001, EOS_TOKEN_ID],
    "random.bin": np.random.default_rng(0)
    .choice([EOS_TOKEN_ID, 3, 4], 2000, p=[0.05, 0.5, 0.45])
    .tolist(),
}


def expected_document_spans(file_name, tokens):
    start = doc_index = 0
    for position, token in enumerate(tokens):
        if token == EOS_TOKEN_ID:
            yield file_name, doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(tokens):
        yield file_name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    ("token_type", "block_tokens"),
    [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u4", 1 << 20)],
)
def test_document_spans_are_independent_of_block_size(
    spark, tmp_path, token_type, block_tokens
):
    for file_name, tokens in TOKEN_FILES.items():
        np.array(tokens, token_type).tofile(tmp_path / file_name)
    counts_df = count_document_tokens(
        list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID, token_type, block_tokens
    )
    expected = [
        row
        for file_name, tokens in TOKEN_FILES.items()
        for row in expected_document_spans(file_name, tokens)
    ]
    assert_rows(
        counts_df.withColumn("path", substring_index("path", "/", -1)), expected
    )


def test_edge_case_listing_and_file_truncated_mid_token(spark, tmp_path):
    (tmp_path / "cut.bin").write_bytes(
        np.array([1] * 5_000_000 + [EOS_TOKEN_ID, 2], "<u2").tobytes()[:-1]
    )
    files_df = list_token_files(spark, str(tmp_path))
    invalid_df = create_df(
        spark, "path string, length long", [(None, 4), ("file:/nowhere.bin", None)]
    )
    counts_df = count_document_tokens(
        with_conflicting_columns(files_df.union(files_df).union(invalid_df)),
        EOS_TOKEN_ID,
    )
    assert_rows(counts_df.drop("path"), [(0, 0, 5_000_000, True)])


def test_no_files(spark, tmp_path):
    assert_rows(
        count_document_tokens(list_token_files(spark, str(tmp_path)), EOS_TOKEN_ID), []
    )
