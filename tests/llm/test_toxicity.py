"""Tests for toxicity scoring. All abusive and obfuscated texts in this module are synthetic."""

from __future__ import annotations

import random
import zlib

import pytest

from shardshift.llm import queries, toxicity
from shardshift.llm.folding import normalize_text
from shardshift.llm.toxicity import (
    ENGLISH_ABUSE,
    Lexicon,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from tests.llm.corpus import create_documents, generate_words
from tests.support import assert_rows, create_df, read_records, collect_rows

LEXICON = Lexicon(
    {"idiot": 3, "loser": 3, "trash": 3, "moron*": 3, "shut up": 1, "shut up now": 4}
)


@pytest.mark.parametrize(
    ("text", "folded"),
    [
        ("1d10t, ID!OT and p@thet1c", "idiot idiot and pathetic"),
        ("іdіоt ΙDΙΟΤ ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭", "idiot idiot idiot idiot"),
        ("id\u200bi\u00adot i\u0336d\u0336iot", "idiot idiot"),
        (
            "$tupid worthle$$ idiot$$$ idiot!! @idiot",
            "stupid worthless idiot idiot idiot",
        ),
        ("in 1984, $5 for 455", "in 1984 5 for 455"),
        ("«Élan»—e\u0301lan\u00a0Straße", "élan élan straße"),
        ("", ""),
    ],
)
def test_normalize_text(text, folded):
    assert normalize_text(text) == folded


def test_strips_long_runs_of_combining_marks():
    assert normalize_text("id" + "\u0316\u0305\u0336" * 300_000 + "iot") == "idiot"


def test_term_matches_exceptions_and_edge_case_rows(spark):
    cases = [
        (1, "You 1D10T!", 1, 1),
        (2, "idiotic anti-morons", 1, 1),
        (3, "Empty the trash can.", 0, 0),
        (4, "trash trash can trash", 2, 1),
        (5, "shut up", 1, 0),
        (6, "Shut   up, now", 1, 1),
        (7, "what a 1oser", 1, 1),
        (8, "idiot " + "calm " * 500, 1, 0),
        (9, "calm " * 200_000 + "idiot " * 5_000, 5_000, 1),
        (10, None, 0, 0),
        (None, "", 0, 0),
        (1, "You 1D10T!", 1, 1),
    ]
    docs_df = create_documents(spark, [case[:2] for case in cases])
    scored_df = score_toxicity(docs_df, LEXICON)
    assert_rows(scored_df.select("doc_id", "text", "n_matches", "predicted"), cases)
    assert all(0 <= score <= 1 for (score,) in collect_rows(scored_df.select("score")))
    non_toxic_rows = [
        (doc_id, text, "own score")
        for doc_id, text, _, is_toxic in cases
        if not is_toxic
    ]
    assert_rows(
        drop_toxic(docs_df, LEXICON).select("doc_id", "text", "score"), non_toxic_rows
    )


def test_learns_words_and_stems_without_overfitting_to_duplicated_text(spark):
    rng = random.Random(0)
    neutral_words = ["".join(rng.choices("bcdfgaeiou", k=5)) for _ in range(400)]
    toxic_words = [f"zorp{suffix}" for suffix in "abcdefghkm"]
    texts = [
        " ".join(
            [*rng.choices(neutral_words, k=60), "snarf", *rng.sample(toxic_words, 2)]
        )
        for _ in range(40)
    ]
    texts += [" ".join(rng.choices(neutral_words, k=60)) for _ in range(260)]
    texts += ["snarf said the unlucky bystander"] * 50
    labels = [(i, int(i < 40 or i >= 300)) for i in range(350)] + [
        (None, 1),
        (50, None),
        (0, 0),
    ]
    lexicon = fit_lexicon(
        create_documents(spark, enumerate(texts)),
        create_df(spark, "doc_id long, toxic int", labels),
    )
    assert lexicon.weights.keys() == {"snarf", "zorp*"}


def test_detects_english_abuse_without_labels(spark):
    cases = [
        (1, "Shut up, you w0rthless m0r0n.", 1),
        (2, "I hope you die", 1),
        (3, "The garbage collector emptied the trash can.", 0),
        (4, "A clown came to the party.", 0),
        (5, "Die Katze schläft.", 0),
    ]
    docs_df = create_documents(spark, [case[:2] for case in cases])
    lexicon = fit_lexicon(
        docs_df, create_df(spark, "doc_id long, toxic int", []), suggested=ENGLISH_ABUSE
    )
    assert lexicon == Lexicon(ENGLISH_ABUSE)
    assert_rows(
        score_toxicity(docs_df, lexicon).select("doc_id", "text", "predicted"), cases
    )


def test_labels_override_suggested_terms_but_not_initial_lexicon(spark):
    rng = random.Random(2)
    neutral_words = ["".join(rng.choices("bcdfgaeiou", k=5)) for _ in range(400)]
    texts = [
        " ".join(
            [*rng.choices(neutral_words, k=60), "snarf" if i < 40 else "clown dolt"]
        )
        for i in range(300)
    ]
    labels_df = create_df(
        spark, "doc_id long, toxic int", [(i, int(i < 40)) for i in range(300)]
    )
    suggested = {"snarf": 0.5, "Clown": 2.0, "dolt": 2.0, "unseen": 3.0}
    lexicon = fit_lexicon(
        create_documents(spark, enumerate(texts)),
        labels_df,
        Lexicon({"dolt": 0.1}),
        suggested=suggested,
    )
    assert lexicon.weights.keys() == {"snarf", "dolt", "unseen"}
    assert (
        lexicon.weights["snarf"] > 4
        and lexicon.weights["dolt"] == 0.1
        and lexicon.weights["unseen"] == 3
    )


def test_samples_one_training_example_per_id(spark):
    rng = random.Random(1)
    rows = [(0, " ".join(["snarf", *generate_words(rng, 9)])) for _ in range(200)]
    rows += [(doc_id, " ".join(generate_words(rng, 10))) for doc_id in range(1, 3)]
    labels_df = create_df(spark, "doc_id long, toxic int", [(0, 1), (1, 0), (2, 0)])
    texts_df = create_documents(spark, rows).selectExpr(
        "doc_id AS id", "binary(text) AS text"
    )
    examples_df = toxicity._sample_training_examples(
        texts_df,
        labels_df.selectExpr("doc_id AS id", "toxic = 1 AS toxic"),
        max_examples=8,
    )
    assert_rows(examples_df.select("toxic"), [(True,), (False,), (False,)])


def test_no_positive_labels_and_empty_inputs(spark):
    docs_df = create_documents(spark, [(1, "fine")])
    labels_df = create_df(spark, "doc_id long, toxic int", [(1, 0)])
    assert fit_lexicon(docs_df, labels_df, LEXICON) == LEXICON
    assert fit_lexicon(docs_df.limit(0), labels_df.limit(0)) == Lexicon()
    assert_rows(score_toxicity(docs_df, Lexicon()).select("predicted"), [(0,)])
    assert_rows(score_toxicity(docs_df.limit(0), LEXICON), [])


def test_held_out_recall_and_precision(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = {
        label["doc_id"]: label["toxic"] for label in read_records(data_dir, "labels")
    }
    scores = collect_rows(
        queries.compute_toxicity_scores(spark, data_dir).select(
            "doc_id", "held_out", "predicted"
        )
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in scores
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in scores
        if held_out and doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 1))
    )
    assert (
        true_pos / (true_pos + false_neg) >= 0.88
        and true_pos / (true_pos + false_pos) >= 0.95
    )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    queries.read_table(spark, sample_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = queries.read_table(spark, sample_dir, "labels")
    flipped_df = labels_df.withColumn(
        "toxic", labels_df.toxic.bitwiseXOR(queries.is_held_out().cast("int"))
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert queries.fit_corpus_lexicon(
        spark, str(tmp_path)
    ) == queries.fit_corpus_lexicon(spark, sample_dir)
