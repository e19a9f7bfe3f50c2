from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from shardshift.llm import queries, shared_shingles
from shardshift.llm.jaccard_join import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from shardshift.llm.prefix_tree import PrefixTree
from shardshift.llm.words import TokenizedTexts, build_shingle_sets
from tests.llm.corpus import create_documents, find_connected_components, generate_words
from tests.support import assert_rows, read_records, collect_rows


def build_shingles(text, length=5):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, bool(words)))
    }


def brute_force_similar_pairs(shingle_sets, threshold=Fraction(4, 5)):
    inverted_index = defaultdict(list)
    for doc_id in sorted(shingle_sets):
        for shingle in shingle_sets[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap
        >= threshold * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def expected_groups(shingle_sets, pairs):
    component_ids = find_connected_components(pairs)
    return [
        (doc_id, len(shingles), component_ids.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets.items()
    ]


def generate_near_duplicates(rng, count):
    """Generate (doc_id, text) rows by slightly editing earlier texts, so many pairs fall near any threshold."""
    texts = [generate_words(rng, length, 30) for length in (4, 12, 40, 70, 120)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = generate_words(
                rng, rng.randrange(3), 30
            )
        texts.append(words)
    return list(zip(rng.sample(range(count), count), map(" ".join, texts)))


def test_word_codes_are_one_to_one():
    rng = random.Random(0)
    words = [
        bytes(rng.choices(b"a\x00", k=rng.randrange(1, 28))) for _ in range(20_000)
    ]
    codes = (
        TokenizedTexts([b"\t".join(words[:7]), b"", b" \r\n".join(words[7:])])
        .codes()
        .tolist()
    )
    assert (
        len(set(zip(words, codes, strict=True))) == len(set(words)) == len(set(codes))
    )


def test_short_texts_have_distinct_shingles():
    texts = [
        b"a",
        b"a a",
        b"a a a",
        b"a a a a",
        b"a a a a a",
        b"a b c",
        b"a b b c",
        b"ab c",
    ]
    assert len(set(np.concatenate(build_shingle_sets(texts, 5)))) == len(texts)


@pytest.mark.parametrize("threshold", [Fraction(1, 3), Fraction(4, 5), Fraction(1)])
def test_prefix_tree_matches_brute_force(threshold):
    rng = random.Random(1)
    sets = [set(rng.sample(range(-4, 5), rng.randrange(1, 10))) for _ in range(200)]
    sizes = [len(items) + rng.randrange(2) for items in sets]
    arrays = [np.array(sorted(items)) for items in sets]
    results = PrefixTree(arrays[:80], sizes[:80]).similar(arrays, sizes, threshold)
    overlaps = {(a, b): len(sets[a] & sets[b]) for a in range(80) for b in range(200)}
    expected = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if overlap >= threshold * (sizes[a] + sizes[b] - overlap)
    ]
    assert (
        sorted((member, match) for member, matches in results for match in matches)
        == expected
    )


@pytest.mark.parametrize(
    ("threshold", "length", "tuning"),
    [("4/5", 5, {"tile_sets": 2, "block_bytes": 900}), ("2/3", 2, {})],
)
def test_links_and_groups_match_brute_force(spark, threshold, length, tuning):
    rows = generate_near_duplicates(random.Random(length), 400)
    threshold = Fraction(threshold)
    shingle_sets = {doc_id: build_shingles(text, length) for doc_id, text in rows}
    expected_pairs = brute_force_similar_pairs(shingle_sets, threshold)
    join = JaccardJoin.build(
        create_documents(spark, rows),
        threshold=float(threshold),
        shingle_words=length,
        **tuning,
    )

    members = defaultdict(list)
    for doc_id, set_key in collect_rows(join.members.select("id", "set_key")):
        members[set_key].append(doc_id)
    doc_pairs = [
        (a, b)
        for left, right in collect_rows(join.links())
        for a in members[left]
        for b in members[right]
    ]
    assert {
        (min(pair), max(pair)) for pair in doc_pairs if pair[0] != pair[1]
    } == expected_pairs
    degrees = Counter(doc_id for pair in expected_pairs for doc_id in pair)
    assert_rows(
        join.link_counts(), [(doc_id, degrees[doc_id]) for doc_id in shingle_sets]
    )
    assert_rows(
        join.groups().select("id", "n_shingles", "component_id"),
        expected_groups(shingle_sets, expected_pairs),
    )


def test_threshold_boundary_and_edge_case_rows(spark):
    rng = random.Random(2)
    eight_words, seven_words, long_text = (
        " ".join(generate_words(rng, length)) for length in (8, 7, 150_000)
    )
    cases = [
        (2, eight_words, 4, 1, False),
        (1, f"{eight_words} more", 5, 1, True),
        (None, eight_words.upper(), 4, 1, False),
        (3, seven_words, 3, 3, True),
        (4, f"{seven_words} more", 4, 4, True),
        (5, "Two words", 1, 5, True),
        (6, "two\n\tWORDS", 1, 5, False),
        (7, "É", 1, 7, True),
        (8, "é", 1, 8, True),
        (9, None, 0, 9, True),
        (10, "", 0, 10, True),
        (11, " ", 0, 11, True),
        (None, "no id", 1, None, True),
        (12, long_text, 149_996, 12, True),
        (13, f"a {long_text}", 149_997, 12, False),
        (14, "said twice", 1, 14, True),
        (14, "said twice", 1, 14, False),
        (6, "same id, other text", 1, 6, True),
    ]
    docs_df = create_documents(spark, [case[:2] for case in cases])
    assert_rows(
        near_duplicate_groups(docs_df).drop("component_size"),
        [(case[0], *case[2:]) for case in cases],
    )
    deduplicated_df = drop_near_duplicates(docs_df).select("doc_id", "text", "kept")
    assert_rows(
        deduplicated_df, [(*case[:2], "own kept") for case in cases if case[-1]]
    )


def test_connects_large_near_duplicate_group_without_probing_all_tiles(
    spark, monkeypatch
):
    rng = random.Random(3)
    base_words, rows = generate_words(rng, 150), []
    for doc_id in range(3_000):
        edits = {rng.randrange(150): f"edit{doc_id}" for _ in range(2)}
        rows.append(
            (doc_id, " ".join(edits.get(i, word) for i, word in enumerate(base_words)))
        )
    probe_counts = []
    original_search = JaccardJoin._search

    def search_spy(join, routes_df, spanning):
        probe_counts.append(routes_df.count())
        return original_search(join, routes_df, spanning)

    monkeypatch.setattr(JaccardJoin, "_search", search_spy)
    groups_df = near_duplicate_groups(create_documents(spark, rows), tile_sets=64)
    assert_rows(
        groups_df.select("component_id", "component_size").distinct(), [(0, 3_000)]
    )
    assert sum(probe_counts) < 3 * len(rows)


def test_duplicate_rows_exceeding_block_size_do_not_skew_blocks(spark, monkeypatch):
    rng = random.Random(4)
    common_text, isolated_text, unique_text = (
        " ".join(generate_words(rng, 40)) for _ in range(3)
    )
    cases = (
        [(None, common_text, 36, 1)] * 300
        + [(5, isolated_text, 36, 5)] * 100
        + [(6, "", 0, 6)] * 100
    )
    cases += [
        (1, f"{common_text} more", 37, 1),
        (2, common_text, 36, 1),
        (3, unique_text, 36, 3),
    ]
    input_counts = []
    original_order = shared_shingles._ordered_in_blocks

    def order_spy(texts_df, *args):
        input_counts.append(texts_df.count())
        return original_order(texts_df, *args)

    monkeypatch.setattr(shared_shingles, "_ordered_in_blocks", order_spy)
    groups_df = near_duplicate_groups(
        create_documents(spark, [case[:2] for case in cases]), block_bytes=5_000
    )
    assert_rows(
        groups_df.select("doc_id", "n_shingles", "component_id"),
        [(case[0], *case[2:]) for case in cases],
    )
    assert_rows(
        groups_df.filter("kept").select("doc_id", "component_size"),
        [(1, 302), (3, 1), (5, 100)] + [(6, 1)] * 100,
    )
    assert input_counts == [9]


def test_empty_table(spark):
    assert_rows(near_duplicate_groups(create_documents(spark, [])), [])


def test_query_matches_brute_force(spark, sample_dir):
    shingle_sets = {
        doc["doc_id"]: build_shingles(doc["text"])
        for doc in read_records(sample_dir, "documents")
    }
    result_df = queries.find_near_duplicates(spark, sample_dir).select(
        "doc_id", "n_shingles", "component_id"
    )
    assert_rows(
        result_df,
        expected_groups(shingle_sets, brute_force_similar_pairs(shingle_sets)),
    )
