"""Pipeline that turns raw documents into a tokenized training mix.

It filters toxic documents, removes exact duplicates and near-duplicates, resamples to the target source weights
and tokenizes the result. Each stage is a function ``(spark, docs, sf_dir) -> DataFrame`` applied to the previous
stage's full output, where ``sf_dir`` is the directory containing the ``documents`` and ``labels`` tables.

All stages except the last preserve row values and pass through extra columns, regardless of their names. Null
text is treated as empty, long texts are not truncated, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from shardshift.llm.exact_dedup import drop_exact_duplicates
from shardshift.llm.frames import to_utf8_bytes
from shardshift.llm.jaccard_join import drop_near_duplicates
from shardshift.llm.mixing import apply_mix
from shardshift.llm.queries import (
    fit_corpus_lexicon,
    plan_corpus_mix,
    load_corpus_vocabulary,
    read_table,
    with_token_digests,
)
from shardshift.llm.toxicity import drop_toxic
from shardshift.workspace import materialize_step, ensure_min_partitions


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity lexicon fitted on ``labels``. Empty texts and duplicate rows are kept."""
    return drop_toxic(ensure_min_partitions(docs), fit_corpus_lexicon(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the smallest id (nulls last).

    All empty texts therefore collapse to one row, as do duplicate rows.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster linked by 0.8 Jaccard similarity, choosing the smallest id (nulls last).

    Texts with no words never match, so they are all kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source weights, emitting each document zero to three times with its original id.

    A null source is treated as a separate source, and duplicate rows are sampled together.
    """
    return apply_mix(docs, plan_corpus_mix(docs, read_table(spark, sf_dir, "labels")))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per input row with its token ids, their digests and a round-trip decoding check.

    Empty text produces no tokens. Null ids and sources are passed through, and other columns are dropped.
    """
    encoded = with_token_digests(
        ensure_min_partitions(docs.select("doc_id", "source", "text")),
        load_corpus_vocabulary(),
    )
    round_trip = (col("decoded_sha256") == sha2(to_utf8_bytes("text"), 256)).alias(
        "round_trip"
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        round_trip,
        "source",
        "token_ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory.

    A stage's intermediate tables are deleted as soon as its result is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(partial(stage, spark, docs, sf_dir), name)
    return docs
