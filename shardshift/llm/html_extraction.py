"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A logistic classifier gives each block the log odds of being content, based on its features and page region
(see ``html_regions``). These set the capacity of the block's source or sink edge. Smoothness edges connect
consecutive blocks and blocks that are close in the element tree. The minimum cut then gives the optimal labelling
of the whole page: a short line between paragraphs is kept, while a sentence in a menu is dropped.

Pages are processed independently, so extraction requires no shuffle.

Edge cases:

- Null or empty HTML and pages without an article produce empty text. Long and deeply nested pages are parsed in full.
- A block is dropped when keeping and dropping it have equal cost.
- Results depend only on the HTML, so null ids, null URLs and duplicate rows need no special handling.
- Empty input produces empty output. Other columns pass through; those with an output column's name are overwritten.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from math import log1p
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, length, xxhash64

from shardshift.llm.batches import iter_decoded
from shardshift.llm.frames import to_utf8_bytes
from shardshift.llm.html_blocks import HEADING_TAGS, Block, Element, parse_blocks
from shardshift.llm.html_regions import get_container, assign_regions
from shardshift.llm.logistic import fit_logistic
from shardshift.llm.min_cut import find_source_side

# Classifier weights before fitting, in the feature order of _featurize_block.
DEFAULT_WEIGHTS = (-4.0, 0.8, -5.0, 0.8, 0.8, 1.5, 3.0)

# Log odds added per region. Feature scores are clipped to _FEATURE_SCORE_LIMIT, so clear markup outweighs them.
_MARKUP_LOG_ODDS = {
    "furniture": -16.0,
    "beside": -4.0,
    "": 0.0,
    "content": 1.5,
    "article": 4.0,
}
_FEATURE_SCORE_LIMIT = 6.0
# Penalties for assigning different labels to consecutive blocks and to sibling blocks, respectively.
_ADJACENCY, _KINSHIP = 1.5, 0.5
_CAPACITY_PER_ODDS = 100
_BLOCKS_PER_EXAMPLE_PAGE = 64


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS, html_col: str = "html"
) -> DataFrame:
    """Add ``text`` (the content blocks in page order, joined by single spaces) and its length, ``n_chars``."""

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html, weights) for html in iter_decoded(html_batch)),
            pa.string(),
        )

    return pages.withColumn("text", extract(to_utf8_bytes(html_col))).withColumn(
        "n_chars", length("text").cast("long")
    )


def fit_block_classifier(
    pages: DataFrame,
    max_pages: int = 1_000,
    id_col: str = "page_id",
    html_col: str = "html",
) -> tuple[float, ...]:
    """Fit the classifier weights to a crawl, using explicit article and boilerplate markup as training labels.

    :param max_pages: maximum number of training pages, sampled by id hash. Each contributes at most 64 blocks.
        The default weights are returned unless the sample contains labelled blocks of both classes.
    """

    def label_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row
                for html in iter_decoded(batch["html"])
                for row in _sample_training_examples(html)
            ]
            yield pa.record_batch({"example": pa.array(rows, pa.list_(pa.float64()))})

    pages = pages.select(
        xxhash64(id_col).alias("draw"), to_utf8_bytes(html_col).alias("html")
    )
    # Safe to broadcast: the row count is bounded by max_pages.
    sampled_keys = broadcast(pages.select("draw").orderBy("draw").limit(max_pages))
    sample = (
        pages.join(sampled_keys, "draw", "semi")
        .groupBy("draw")
        .agg(F.min("html").alias("html"))
    )
    examples = (
        sample.mapInArrow(label_blocks, "example array<double>")
        .toArrow()["example"]
        .combine_chunks()
    )
    examples = examples.flatten().to_numpy().reshape(-1, 1 + len(DEFAULT_WEIGHTS))
    is_content = examples[:, 0]
    features = examples[:, 1:]
    if is_content.all() or not is_content.any():
        return DEFAULT_WEIGHTS
    # Scale regularization toward the defaults with the sample size, because pages in a crawl repeat a few templates.
    return fit_logistic(
        features,
        is_content,
        np.ones(len(features)),
        DEFAULT_WEIGHTS,
        pull=10 + len(features) / 20,
    )


def extract_page_text(html: str, weights: Sequence[float] = DEFAULT_WEIGHTS) -> str:
    """Extract the main text of a single page."""
    blocks, regions, features = _featurize_page(html)
    scores = (
        max(
            -_FEATURE_SCORE_LIMIT,
            min(_FEATURE_SCORE_LIMIT, sum(map(mul, weights, vector))),
        )
        for vector in features
    )
    capacities = [
        round(_CAPACITY_PER_ODDS * (score + _MARKUP_LOG_ODDS[region]))
        for score, region in zip(scores, regions)
    ]
    return " ".join(
        blocks[i].text
        for i in find_source_side(capacities, _build_smoothness_edges(blocks, regions))
    )


def _featurize_page(html: str) -> tuple[list[Block], list[str], list[tuple]]:
    """Return a page's blocks, their regions (keys of ``_MARKUP_LOG_ODDS``) and their feature vectors."""
    elements, blocks = parse_blocks(html)
    regions, in_body = assign_regions(elements, blocks)
    return blocks, regions, list(map(_featurize_block, blocks, in_body))


def _featurize_block(block: Block, in_body: bool) -> tuple:
    """Return the features: intercept, log length, link density, and sentence, paragraph, heading and in-body flags."""
    text, tag = block.text, block.element.tag
    is_sentence = text.rstrip("\"'”’»)").endswith(
        (".", "!", "?", ":", "…", "。", "！", "？")
    )
    # Ignore links in a headline, which often links to its own page.
    link_density = 0 if tag == "h1" else block.link_share
    return (
        1,
        log1p(len(text) / 6),
        link_density,
        is_sentence,
        tag in ("p", "pre"),
        tag in HEADING_TAGS,
        in_body,
    )


def _build_smoothness_edges(
    blocks: list[Block], regions: list[str]
) -> Iterator[tuple[int, int, int]]:
    """Yield edges to each block's predecessor (weight decays with tree distance) and the last block in its container.

    Marked boilerplate is skipped, so an ad inside an article neither disconnects nor penalizes its neighbours.
    """
    prev_index, last_index_by_container = None, {}
    for index, block in enumerate(blocks):
        if regions[index] == "furniture":
            continue
        container = get_container(block)
        if prev_index is not None:
            distance = _tree_distance(get_container(blocks[prev_index]), container)
            yield prev_index, index, round(
                _CAPACITY_PER_ODDS * _ADJACENCY / (1 + distance)
            )
        if container in last_index_by_container:
            yield last_index_by_container[container], index, round(
                _CAPACITY_PER_ODDS * _KINSHIP
            )
        prev_index = last_index_by_container[container] = index


def _tree_distance(left: Element, right: Element) -> int:
    distance = 0
    while left is not right:
        left, right = (
            (left.parent, right) if left.depth >= right.depth else (left, right.parent)
        )
        distance += 1
    return distance


def _sample_training_examples(html: str) -> list[list[float]]:
    """Return ``[label, *features]`` for an evenly spaced sample of the blocks with unambiguous markup."""
    _, regions, features = _featurize_page(html)
    labels = {"article": 1, "furniture": 0}
    examples = [
        (labels[region], *vector)
        for region, vector in zip(regions, features)
        if region in labels
    ]
    return [
        list(map(float, example))
        for example in examples[:: 1 + len(examples) // _BLOCKS_PER_EXAMPLE_PAGE]
    ]
