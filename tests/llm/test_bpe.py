from __future__ import annotations

import random
import sys
from hashlib import sha256
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from shardshift.llm import bpe, queries
from shardshift.llm.merge_trees import Merger
from tests.llm.corpus import create_documents
from tests.support import assert_rows, create_df, get_physical_plan, read_records


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_corpus_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    ranks = vocabulary.merger.ranks
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encode_locally(vocabulary, texts):
    return [
        ids
        for batch in bpe.Encoder(vocabulary).encode(pa.array(texts, pa.binary()))
        for ids in batch.to_pylist()
    ]


def reference_bpe_merge(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while pairs := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        i = min(pairs)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return np.array([ranks[part] for part in parts], "<u4").tobytes()


def test_merges_leftmost_lowest_rank_pair_for_single_and_batched_input():
    rng = random.Random(0)
    tokens = [bytes([byte]) for byte in range(256)]
    tokens += [bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(30)]
    ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
    pieces = [bytes(rng.choices(b"aab", k=rng.randint(1, 70))) for _ in range(1_500)]
    merger = Merger(ranks)
    expected = [reference_bpe_merge(piece, ranks) for piece in pieces]
    assert merger.encode(pieces) == expected
    assert [merger.encode([piece])[0] for piece in pieces] == expected


def test_random_texts_match_tiktoken_when_cache_overflows(
    vocabulary, expected_ids, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 20_000)
    monkeypatch.setattr(bpe, "_STEP_BYTES", 5_000)
    rng = random.Random(1)
    alphabet = [
        *"aeinst  '\n\t09.,!=éß語жश्😀\0\x1c\x85\u00a0\u2028\u3000²Ⅷ",
        "'ll",
        "'S",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(80))) for _ in range(1_500)]
    assert encode_locally(vocabulary, texts) == list(map(expected_ids, texts))


def test_pretokenization_matches_tiktoken_for_all_letters_and_digits(
    vocabulary, expected_ids
):
    characters = regex.findall(
        r"[\p{L}\p{N}\s]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The apostrophe is grouped with the preceding character only if that character is a symbol.
    texts = [
        "".join(f"{character}'s" for character in batch)
        for batch in batched(characters, 500)
    ]
    assert encode_locally(vocabulary, texts) == list(map(expected_ids, texts))


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "ab" * 10_000),
        (5, "a b " * 300_000),
    ]
    round_trip_df = bpe.decode(
        bpe.encode(create_documents(spark, rows), vocabulary), vocabulary
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows(round_trip_df.select("doc_id", "token_ids", "decoded"), expected)
    assert_rows(
        bpe.decode(bpe.encode(create_documents(spark, []), vocabulary), vocabulary), []
    )


def test_invalid_utf8_and_token_ids_become_replacement_characters(
    spark, vocabulary, expected_ids
):
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS text")
    assert_rows(
        bpe.encode(invalid_utf8_df, vocabulary).select("token_ids"),
        [(expected_ids("a\ufffd"),)],
    )
    ids_df = create_df(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([*expected_ids("a"), None, -1, 10**6],)],
    )
    assert_rows(
        bpe.decode(ids_df, vocabulary).select("decoded"),
        [(b"",), (b"",), (("a" + "\ufffd" * 3).encode(),)],
    )


def test_query_encodes_once_and_matches_tiktoken(spark, sample_dir, expected_ids):
    expected = []
    for doc in read_records(sample_dir, "documents"):
        ids = np.array(expected_ids(doc["text"]), "<u4")
        expected.append(
            (
                doc["doc_id"],
                len(ids),
                sha256(ids).hexdigest(),
                sha256(doc["text"].encode()).hexdigest(),
            )
        )
    digests_df = queries.compute_token_digests(spark, sample_dir)
    assert get_physical_plan(digests_df).count("token_ids(") == 1
    assert_rows(digests_df, expected)
