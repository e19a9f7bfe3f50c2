from __future__ import annotations

import random
from collections import defaultdict

import pytest

from shardshift.llm import passage_dedup, queries
from shardshift.llm.passage_dedup import remove_repeated_passages
from shardshift.llm.suffixes import SuffixSampling, SparseSuffixes
from tests.llm.corpus import create_documents, generate_words, split_words
from tests.support import assert_rows, read_records, collect_rows, settings


def brute_force_dedup(rows, length, within_documents=False):
    """Return the repeated word count, removed word count and remaining words for each document."""
    occurrences_by_hash = defaultdict(list)
    repeated = defaultdict(set)
    removed = defaultdict(set)
    words_by_doc = {doc_id: split_words(text) for doc_id, text in sorted(rows)}
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - length + 1):
            occurrences_by_hash[hash(tuple(words[start : start + length]))].append(
                (doc_id, start)
            )
    key_length = 2 if within_documents else 1
    for occurrences in occurrences_by_hash.values():
        for doc_id, start in (
            occurrences
            if occurrences[0][:key_length] != occurrences[-1][:key_length]
            else ()
        ):
            repeated[doc_id].update(range(start, start + length))
            if (doc_id, start)[:key_length] != occurrences[0][:key_length]:
                removed[doc_id].update(range(start, start + length))
    return {
        doc_id: (
            len(repeated[doc_id]),
            len(removed[doc_id]),
            [word for i, word in enumerate(words) if i not in removed[doc_id]],
        )
        for doc_id, words in words_by_doc.items()
    }


def summary(df):
    return {
        doc_id: (repeated, removed, split_words(text))
        for doc_id, repeated, removed, _, text in collect_rows(df)
    }


@pytest.mark.parametrize(
    ("length", "within_documents", "bucket_suffixes"),
    [
        (50, False, 1000),
        (50, True, 3),
        (12, False, 1000),
        (12, True, 1000),
        (12, False, 40),
        (1, False, 50),
    ],
)
def test_texts_with_shared_passages_match_brute_force(
    spark, length, within_documents, bucket_suffixes
):
    rng = random.Random(length)
    source_texts = [
        generate_words(rng, 160, vocab_size) for vocab_size in (1, 2, 2, 3, 1000, 1000)
    ]
    rows = []
    for doc_id in range(60):
        words = []
        for _ in range(rng.randrange(5)):
            start = rng.randrange(100)
            words += rng.choice(source_texts)[
                start : start + rng.randrange(90)
            ] + generate_words(rng, rng.randrange(30), 2)
        rows.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    result_df = remove_repeated_passages(
        create_documents(spark, rows),
        length,
        within_documents,
        bucket_suffixes=bucket_suffixes,
    )
    assert summary(result_df) == brute_force_dedup(rows, length, within_documents)


def test_length_threshold_spans_and_edge_case_rows(spark):
    rng = random.Random(1)
    passage, short_passage, same_id_text, long_text = (
        " ".join(generate_words(rng, length)) for length in (50, 49, 60, 200_000)
    )
    rows = [
        (2, f"é {passage}\n\nend"),
        (1, f"{passage} first"),
        (None, passage),
        (3, f"{long_text} {passage}"),
        (4, f"a {short_passage} b"),
        (5, f"c {short_passage} d"),
        (6, same_id_text),
        (6, same_id_text),
        (7, None),
        (8, ""),
        (9, passage.upper()),
    ]
    result_df = remove_repeated_passages(create_documents(spark, rows))
    spans_expr = "transform(spans, s -> array(s.start, s.end, int(s.removed)))"
    expected = [
        (1, 50, 0, [[0, 50, 0]], f"{passage} first"),
        (2, 50, 50, [[1, 51, 1]], "é end"),
        (None, 50, 50, [[0, 50, 1]], ""),
        (3, 50, 50, [[200_000, 200_050, 1]], f"{long_text} "),
        *((doc_id, 0, 0, [], text or "") for doc_id, text in rows[4:]),
    ]
    assert_rows(
        result_df.selectExpr(
            "doc_id", "repeated_words", "removed_words", spans_expr, "text"
        ),
        expected,
    )


def test_duplicate_rows_do_not_skew_suffix_sort(spark, monkeypatch):
    passage = " ".join(generate_words(random.Random(3), 50))
    suffix_counts = []
    original_compare = passage_dedup._sort_and_compare

    def compare_spy(suffixes_df, *args):
        suffix_counts.append(suffixes_df.count())
        return original_compare(suffixes_df, *args)

    monkeypatch.setattr(passage_dedup, "_sort_and_compare", compare_spy)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        result_df = remove_repeated_passages(
            create_documents(spark, [(1, passage)] + [(None, passage)] * 3_000)
        )
        assert_rows(
            result_df.select("doc_id", "removed_words"), [(1, 0)] + [(None, 50)] * 3_000
        )
    assert suffix_counts[0] < 20


def test_suffix_sampling_is_sparse():
    text = " ".join(generate_words(random.Random(2), 50_000)).encode()
    assert len(SparseSuffixes([text], SuffixSampling(50)).head) < 50_000 / 15


def test_empty_table(spark):
    assert_rows(remove_repeated_passages(create_documents(spark, [])), [])


def test_query_matches_brute_force(spark, sample_dir):
    rows = [
        (doc["doc_id"], doc["text"]) for doc in read_records(sample_dir, "documents")
    ]
    assert summary(
        queries.deduplicate_corpus_passages(spark, sample_dir)
    ) == brute_force_dedup(rows, 50)
