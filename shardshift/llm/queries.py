"""Predefined corpus jobs over a folder of Parquet tables. Each query is a function ``(spark, data_dir) -> DataFrame``.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic) for a subset of documents,
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Queries expressible in SQL are followed by a
constant with a DuckDB reference implementation, which is not designed to scale; the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, sha2, size

from shardshift.llm import bpe
from shardshift.llm.exact_dedup import content_digest, exact_duplicates
from shardshift.llm.html_extraction import extract_main_text, fit_block_classifier
from shardshift.llm.jaccard_join import near_duplicate_groups
from shardshift.llm.mixing import plan_mix, word_count
from shardshift.llm.passage_dedup import remove_repeated_passages
from shardshift.llm.toxicity import ENGLISH_ABUSE, Lexicon, fit_lexicon, score_toxicity
from shardshift.llm.url_filter import filter_urls
from shardshift.llm.vector_search import top_k
from shardshift.operators.numbering import add_row_numbers
from shardshift.session import create_local_dataframe
from shardshift.workspace import materialize, ensure_min_partitions

# Crawl policy rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Mixing weights, assigned round-robin to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and return each document's canonical id and content digest."""
    docs = ensure_min_partitions(read_table(spark, data_dir, "documents"))
    return exact_duplicates(docs, extras={"text_sha256": content_digest("text")})


EXACT_DUPLICATES_SQL = r"""
    SELECT doc_id, first_value(doc_id) OVER best_first AS keep_id, count(*) OVER copies AS group_size,
           row_number() OVER best_first = 1 AS kept, sha256(content) AS text_sha256
    FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content FROM documents)
    WINDOW copies AS (PARTITION BY content),
           best_first AS (PARTITION BY content ORDER BY length(coalesce(text, '')) DESC, doc_id)
"""


def evaluate_url_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether ``URL_RULES`` allow or block each page, based on its URL or its aliases."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return filter_urls(read_table(spark, data_dir, "pages"), rules)


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_corpus_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Fit a toxicity lexicon from the labelled documents outside the holdout set and common English abusive terms."""
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return fit_lexicon(
        ensure_min_partitions(read_table(spark, data_dir, "documents")),
        train_labels,
        suggested=ENGLISH_ABUSE,
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with the lexicon from ``fit_corpus_lexicon`` and flag held-out documents."""
    scored = score_toxicity(
        ensure_min_partitions(read_table(spark, data_dir, "documents")),
        fit_corpus_lexicon(spark, data_dir),
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted", "n_matches"
    )


def deduplicate_corpus_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    return remove_repeated_passages(
        ensure_min_partitions(read_table(spark, data_dir, "documents"))
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours of every 100th vector by inner product, in fixed point with 10 fractional bits."""
    fixed_point = "transform(embedding, x -> IF(abs(double(x)) < double('inf'), floor(1024 * double(x)), NULL))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{fixed_point} AS embedding"
    )
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


NEAREST_NEIGHBOURS_SQL = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
        FROM embeddings WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 100 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scores QUALIFY rank <= 10
"""


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates by linking documents whose five-word shingle sets have Jaccard similarity >= 0.8."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def extract_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a block classifier to the pages and use it to extract each page's main text."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(
        ensure_min_partitions(pages), fit_block_classifier(pages)
    ).select("page_id", "url", "text", "n_chars")


def load_corpus_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual vocabulary from ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def with_token_digests(docs: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Encode and decode the texts, adding ``token_ids``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``."""
    digests = {
        "n_tokens": size("token_ids").cast("long"),
        "ids_sha256": sha2("packed_ids", 256),
        "decoded_sha256": sha2("decoded", 256),
    }
    return (
        bpe.encode_and_decode(docs, vocabulary)
        .withColumns(digests)
        .drop("packed_ids", "decoded")
    )


def compute_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the digests of its token ids and decoded bytes."""
    encoded = with_token_digests(
        ensure_min_partitions(read_table(spark, data_dir, "documents")),
        load_corpus_vocabulary(),
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def plan_corpus_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Plan a mix of ``docs`` by ``SOURCE_WEIGHTS``, targeting their total word count in at most three epochs.

    Relative to unlabelled documents, those labelled high quality get twice the quality weight and those labelled
    low quality get half.
    """
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    sources = materialize(doc_sizes.select("source").distinct(), "names")
    sources = sources.selectExpr("source", "0 AS mix", "source IS NULL AS last")
    weight_idx = (col("position") - 1) % len(SOURCE_WEIGHTS)
    weights = add_row_numbers(sources, ["mix"], ["last", "source"]).withColumn(
        "weight", lit(list(SOURCE_WEIGHTS))[weight_idx]
    )
    quality_weights = labels.groupBy("doc_id").agg(
        expr("CASE max(quality) WHEN 1 THEN 2 WHEN 0 THEN 0.5 END AS quality")
    )
    return plan_mix(
        doc_sizes.join(quality_weights, "doc_id", "left"),
        weights,
        max_epochs=3,
        quality_col="quality",
    )


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that ``plan_corpus_mix`` selects from each document."""
    return plan_corpus_mix(
        ensure_min_partitions(read_table(spark, data_dir, "documents")),
        read_table(spark, data_dir, "labels"),
    )
