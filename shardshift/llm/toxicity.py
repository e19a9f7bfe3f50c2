"""Toxicity scoring with a weighted lexicon.

Each text is normalized (see ``folding``) and scanned once with an Aho-Corasick automaton for all terms and exception
phrases. The weights of the terms matched outside exceptions are summed and divided by the text length, and a
logistic curve maps that density to a score. ``fit_lexicon`` learns the terms, weights and curve from labels;
use ``Lexicon(ENGLISH_ABUSE)`` for English when no labels are available.

Edge cases:

- A null or empty text has no matches and gets the lowest score. Long texts are not truncated.
- The score depends only on the text, so rows with null ids and duplicate rows are scored normally.
- When matches are nested, only the longer one counts. A score of exactly 0.5 is classified as toxic.
- Empty input returns no rows. Other columns pass through; those named like an output column are overwritten.
- Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Unless both classes are
  present, training is skipped and the supplied terms are returned. For duplicate ids, training uses the minimum text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    exp,
    explode,
    length,
    lit,
    rtrim,
    split,
    when,
    xxhash64,
)

from shardshift.llm.batches import slice_by_bytes, iter_decoded
from shardshift.llm.folding import normalize_text
from shardshift.llm.frames import to_utf8_bytes
from shardshift.llm.logistic import fit_logistic
from shardshift.llm.words import build_shingle_sets
from shardshift.workspace import materialize, ensure_min_partitions

# Common abusive English terms: words that also have a benign meaning, explicit insults, and threats.
_DISPARAGING = (
    "clown",
    "creep",
    "disgusting",
    "dumb",
    "filth",
    "fool",
    "freak",
    "garbage",
    "jerk",
    "pathetic",
    "scum",
    "shut up",
    "trash",
    "ugly",
    "vermin",
    "worthless",
)
_INSULTING = (
    "arsehole",
    "asshole",
    "assholes",
    "bastard",
    "bastards",
    "bitch",
    "bitches",
    "cretin",
    "cretins",
    "dickhead",
    "dimwit",
    "dumbass",
    "fuck off",
    "fuck you",
    "halfwit",
    "idiot",
    "idiots",
    "imbecile",
    "imbeciles",
    "jackass",
    "loser",
    "losers",
    "lowlife",
    "moron",
    "morons",
    "piece of shit",
    "scumbag",
    "scumbags",
    "stupid",
    "wanker",
)
_THREATENING = (
    "drop dead",
    "hope you die",
    "i will kill you",
    "kill yourself",
    "you deserve to die",
)
ENGLISH_ABUSE = (
    dict.fromkeys(_DISPARAGING, 2.0)
    | dict.fromkeys(_INSULTING, 4.0)
    | dict.fromkeys(_THREATENING, 8.0)
)

# Benign English phrases that contain an abusive term and would otherwise be false positives.
HARMLESS_PHRASES = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "garbage collector",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pathetic fallacy",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
)

# Smoothing constant added to every word count, so that a single match does not flag a very short text.
_LENGTH_PRIOR = 100
_STEM_LENGTHS = range(4, 11)
# A learned term must reach this lift in toxic texts, even at three standard errors below its estimate.
_LEAST_LIFT, _STANDARD_ERRORS = 4.0, 3.0


@dataclass(frozen=True)
class Lexicon:
    """Term weights, exception phrases and calibration used to score toxicity.

    :param weights: keyed by word, phrase, or stem with a trailing ``*``. Terms are normalized like the texts.
    :param exceptions: phrases within which term matches are ignored.
    :param curve: intercept and slope of the score's logit as a function of the weight per 100 words.
    """

    weights: Mapping[str, float] = field(default_factory=dict)
    exceptions: Sequence[str] = HARMLESS_PHRASES
    curve: tuple[float, float] = (-4.0, 2.0)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least 0.5, else 0) and ``n_matches``."""
    match_stats = _compute_match_stats(lexicon, text_col)
    score = _compute_score(lexicon, match_stats)
    return docs.withColumns(
        {
            "score": score,
            "predicted": (score >= 0.5).cast("int"),
            "n_matches": match_stats["matches"],
        }
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Return the rows of ``docs`` that score below 0.5, unchanged."""
    return docs.filter(
        _compute_score(lexicon, _compute_match_stats(lexicon, text_col)) < 0.5
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = Lexicon(),
    max_examples: int = 16_000,
    max_terms: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    suggested: Mapping[str, float] | None = None,
) -> Lexicon:
    """Extend ``base_lexicon`` with the words and stems that predict label 1, and fit its calibration curve.

    A term's weight is its log lift: the logarithm of how much more frequent it is in toxic documents.

    :param max_examples: maximum number of labelled documents to train on, sampled by id hash. A quarter
        of this limit is reserved for toxic documents.
    :param max_terms: maximum number of candidate terms, most discriminative first.
    :param suggested: fallback weights, such as ``ENGLISH_ABUSE``, for terms with too few examples. Unlike those in
        ``base_lexicon``, they are overridden by learned weights, and words too frequent in clean examples are dropped.
    """
    suggested = suggested or {}
    labels = labels.select(
        col(id_col).alias("id"), (col(label_col).cast("int") == 1).alias("toxic")
    ).dropna()
    labels = materialize(
        labels.groupBy("id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    examples = _sample_training_examples(
        docs.select(col(id_col).alias("id"), to_utf8_bytes(text_col).alias("text")),
        labels,
        max_examples,
    )
    words = examples.select(
        "toxic", explode(array_distinct(split("text", " "))).alias("word")
    )
    word_counts = words.groupBy("word").agg(
        count_if("toxic").alias("bad"), count_if(~col("toxic")).alias("good")
    )
    word_counts = materialize(word_counts.filter("word != ''"), "word-uses")
    total_toxic, total_clean = word_counts.agg(F.sum("bad"), F.sum("good")).first()
    if not total_toxic or not total_clean:
        return replace(base_lexicon, weights={**suggested, **base_lexicon.weights})

    prior_odds = total_toxic / total_clean
    learned_weights = _choose_terms(
        _find_discriminative_terms(word_counts, prior_odds, max_terms), prior_odds
    )
    lexicon = replace(
        base_lexicon,
        weights={
            **_filter_suggested_terms(suggested, word_counts, prior_odds),
            **learned_weights,
            **base_lexicon.weights,
        },
    )
    return replace(
        lexicon,
        curve=_fit_platt_scaling(
            lexicon, examples, dict(labels.groupBy("toxic").count().collect())
        ),
    )


def _compute_score(lexicon: Lexicon, match_stats: Column) -> Column:
    intercept, slope = lexicon.curve
    return 1 / (1 + exp(-(intercept + slope * match_stats["density"])))


def _compute_match_stats(lexicon: Lexicon, text_col: str) -> Column:
    """Return a struct with the number of ``matches`` and their ``density``, the weight per 100 words."""

    @arrow_udf("matches long, density double")
    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = _build_automaton(lexicon)
        for texts in batches:
            match_stats = [
                _score_matches(automaton, normalize_text(text))
                for text in iter_decoded(texts)
            ]
            yield pa.array(
                match_stats, pa.struct({"matches": pa.int64(), "density": pa.float64()})
            )

    return match_terms(to_utf8_bytes(text_col))


def _build_automaton(lexicon: Lexicon) -> ahocorasick.Automaton:
    """Build an automaton with spaces as word boundaries. Values hold offsets from the match end, and the weight."""
    automaton = ahocorasick.Automaton()
    for term, weight in {
        **lexicon.weights,
        **dict.fromkeys(lexicon.exceptions, 0.0),
    }.items():
        normalized = normalize_text(term)
        suffix = "" if term.endswith("*") else " "
        if normalized:
            entry = (len(normalized) + len(suffix), len(suffix), weight)
            automaton.add_word(f" {normalized}{suffix}", entry)
            # The digit 1 is normalized to i, but in leetspeak it can also stand for l.
            leet_variant = f" {normalized.replace('l', 'i')}{suffix}"
            if leet_variant not in automaton:
                automaton.add_word(leet_variant, entry)
    automaton.make_automaton()
    return automaton


def _score_matches(
    automaton: ahocorasick.Automaton, normalized_text: str
) -> tuple[int, float]:
    matches = automaton.iter(f" {normalized_text} ") if len(automaton) else ()
    spans = [
        (end - start_offset, end - stop_offset, weight)
        for end, (start_offset, stop_offset, weight) in matches
    ]
    match_weights, max_stop = [], 0
    for _, stop, weight in sorted(spans, key=lambda span: (span[0], -span[1], span[2])):
        if stop > max_stop and weight:
            match_weights.append(weight)
        max_stop = max(max_stop, stop)
    return len(match_weights), 100 * sum(match_weights) / (
        normalized_text.count(" ") + 1 + _LENGTH_PRIOR
    )


def _sample_training_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample normalized ``(toxic, text)`` rows, dropping near-duplicates so their words do not look discriminative."""

    def normalize_and_hash(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                normalized = [
                    normalize_text(text).encode()
                    for text in iter_decoded(batch["text"][chunk])
                ]
                min_hashes = [
                    hashes[:1].tobytes() for hashes in build_shingle_sets(normalized, 3)
                ]
                columns = [
                    batch["toxic"][chunk],
                    pa.array(normalized, pa.string()),
                    min_hashes,
                ]
                yield pa.record_batch(columns, ["toxic", "text", "min_hash"])

    shuffled = labels.orderBy(xxhash64("id"), "id")
    toxic_quota = max_examples // 4
    sampled_labels = shuffled.filter("toxic").limit(toxic_quota)
    sampled_labels = sampled_labels.union(
        shuffled.filter("NOT toxic").limit(max_examples - toxic_quota)
    )
    # Safe to broadcast: at most max_examples rows.
    sample = (
        texts.join(broadcast(sampled_labels), "id")
        .groupBy("id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    normalized = sample.mapInArrow(
        normalize_and_hash, "toxic boolean, text string, min_hash binary"
    )
    deduplicated = (
        normalized.groupBy("toxic", "min_hash")
        .agg(F.min("text").alias("text"))
        .drop("min_hash")
    )
    return ensure_min_partitions(materialize(deduplicated, "examples"))


def _wilson_lower_odds(n_toxic: Column | int, n_clean: Column | int) -> Column | float:
    """Return the lower bound of the Wilson score interval for the toxic proportion, as odds."""
    total, z = n_toxic + n_clean, _STANDARD_ERRORS
    lower_bound = (
        n_toxic + z * z / 2 - z * (n_toxic * n_clean / total + z * z / 4) ** 0.5
    ) / (total + z * z)
    return lower_bound / (1 - lower_bound)


def _find_discriminative_terms(
    word_counts: DataFrame, prior_odds: float, max_terms: int
) -> list[Row]:
    """Return ``(term, bad, good)`` for high-lift words and stems, by descending Wilson lower bound, then length."""
    word = col("word")
    stems = [
        when(length(word) >= size, concat(word.substr(1, size), lit("*")))
        for size in _STEM_LENGTHS
    ]
    terms = word_counts.select(
        explode(array(word, *stems)).alias("term"), "bad", "good"
    ).filter("term IS NOT NULL")
    terms = terms.groupBy("term").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")
    )
    lower_odds = _wilson_lower_odds(col("bad"), col("good"))
    sort_keys = lower_odds.desc(), length(rtrim("term", lit("*"))).desc(), "term"
    return (
        terms.filter(lower_odds >= _LEAST_LIFT * prior_odds)
        .orderBy(*sort_keys)
        .limit(max_terms)
        .collect()
    )


def _choose_terms(candidates: Iterable[Row], prior_odds: float) -> dict[str, float]:
    """Greedily select and weight terms that no selected stem covers and whose residual counts have enough lift."""
    weights = {}
    covered_toxic = Counter()
    covered_clean = Counter()
    for term, total_toxic, total_clean in candidates:
        base_term = term.rstrip("*")
        stems = [
            f"{base_term[:size]}*" for size in _STEM_LENGTHS if size <= len(base_term)
        ]
        n_toxic = total_toxic - covered_toxic[term]
        n_clean = total_clean - covered_clean[term]
        if (
            n_toxic
            and weights.keys().isdisjoint(stems)
            and _wilson_lower_odds(n_toxic, n_clean) >= _LEAST_LIFT * prior_odds
        ):
            weights[term] = round(log(n_toxic / (n_clean + 1) / prior_odds), 4)
            covered_toxic.update(dict.fromkeys(stems, n_toxic))
            covered_clean.update(dict.fromkeys(stems, n_clean))
    return weights


def _filter_suggested_terms(
    suggested: Mapping[str, float], word_counts: DataFrame, prior_odds: float
) -> dict[str, float]:
    """Return ``suggested`` without the words that occur in clean examples and fall below the minimum lift."""
    if not suggested:
        return {}
    suggested_counts = word_counts.filter(
        col("word").isin([normalize_text(term) for term in suggested])
    )
    low_lift_words = {
        row.word
        for row in suggested_counts.filter(
            col("bad") < _LEAST_LIFT * prior_odds * col("good")
        ).collect()
    }
    return {
        term: weight
        for term, weight in suggested.items()
        if normalize_text(term) not in low_lift_words
    }


def _fit_platt_scaling(
    lexicon: Lexicon, examples: DataFrame, class_counts: Mapping[bool, int]
) -> tuple[float, float]:
    """Fit Platt scaling, reweighting the examples to match the class distribution of the full label set."""
    scored = examples.select(
        "toxic", _compute_match_stats(lexicon, "text")["density"]
    ).toArrow()
    is_toxic, density = (column.to_numpy() for column in scored.columns)
    n_toxic = is_toxic.sum()
    n_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    weights = np.where(
        is_toxic, class_counts[True] / n_toxic, class_counts[False] / n_clean
    )
    features = np.column_stack([np.ones(len(density)), density])
    return fit_logistic(
        features, targets, weights / weights.mean(), lexicon.curve, pull=0.1
    )
