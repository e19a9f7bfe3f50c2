"""Mix sources to target weights using Efraimidis-Spirakis sampling.

The budget is allocated to the sources by weight. Each source first contributes as many full epochs as fit in its
target. To fill the remainder, each document draws an exponential key divided by its quality, and documents are
selected in key order until their sizes add up to the remainder. This is weighted sampling without replacement
(Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir", 2006). Documents are never split, so a source
ends within half a document of its target.

The cumulative sum is computed at two levels, across key ranges and within each range, so no task sorts a whole
source. Keys are hashes of the seed and id, so results are deterministic across reruns and task retries.

Edge cases:

- A null source is treated as a separate source. A source without a positive weight gets no budget.
- A null or negative size counts as 0. Such a document is repeated with its source's epochs and uses no budget.
- A null quality counts as 1. A document whose quality is not a positive number is sampled last.
- Rows with the same id, source and quality get the same key and are selected or skipped together. A null id is
  treated like any other id.
- The mix falls short of the budget if the sources cannot fill it within ``max_epochs``.
- Empty input returns no rows. Other columns are ignored or passed through, regardless of their names.
"""

from __future__ import annotations

from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_count,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from shardshift.llm.frames import WORD, null_safe_id, text_or_empty
from shardshift.workspace import materialize, materialize_with_count

# Upper bound on the average number of documents per key range. Ranges are never wider than 1 / _LEAST_RESOLUTION.
_RANGE_ROWS, _LEAST_RESOLUTION = 500_000, 32


def word_count(text_col: str) -> Column:
    """Count the words in a text, or 0 for null. This is the usual size measure when token counts are unavailable."""
    return regexp_count(text_or_empty(text_col), lit(WORD)).cast("long")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    size_col: str = "size",
    quality_col: str | None = None,
) -> DataFrame:
    """Return one row per input row: its id, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and source.

    :param weights: ``(source, weight)``; the weights of a repeated source are summed.
    :param budget: the total size of the mix; defaults to the total size of all documents.
    :param max_epochs: caps each target at this multiple of its source's size; the excess goes to the other sources.
    """
    quality = coalesce(
        col(quality_col).cast("double") if quality_col else lit(None), lit(1.0)
    )
    uniform = (shiftrightunsigned(xxhash64(lit(seed), id_col), 12) + 0.5) / 2**52
    # The log of the key preserves the order and spreads keys evenly regardless of the scale of the quality scores.
    key = log(-log(uniform)) - log(
        least(greatest(nanvl(quality, lit(0)), lit(1e-300)), lit(1e300))
    )
    keyed = docs.select(
        col(id_col).alias("id"),
        _null_safe_source_key(source_col),
        greatest(col(size_col).cast("long"), lit(0)).alias("size"),
        key.alias("key"),
    )
    keyed, row_count = materialize_with_count(keyed, "draws")
    keyed = keyed.withColumn(
        "range", floor(col("key") * max(_LEAST_RESOLUTION, row_count // _RANGE_ROWS))
    )
    ranges = materialize(
        keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size")),
        "key-ranges",
    )

    weights = weights.groupBy(_null_safe_source_key("source")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = ranges.groupBy("source").agg(F.sum("range_size").alias("source_size"))
    sources = sources.join(
        weights.filter("weight > 0 AND weight < double('inf')"), "source", "left"
    )
    targets = _allocate_budget(
        materialize(sources.fillna({"weight": 0}), "sources"), budget, max_epochs
    )

    range_start = F.sum("range_size").over(
        Window.partitionBy("source").orderBy("range")
    ) - col("range_size")
    ranges = ranges.withColumn("range_start", range_start).join(targets, "source")
    range_window = Window.partitionBy("source", "range").orderBy("key", "id")
    tied_size = F.sum("size").over(
        range_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    midpoint = col("range_start") + F.sum("size").over(range_window) - tied_size / 2
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    copies = epochs + (midpoint < col("target") - epochs * col("source_size")).cast(
        "long"
    )
    return (
        keyed.join(ranges, ["source", "range"])
        .withColumn("copies", copies.cast("int"))
        .select(
            col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "copies",
            col("source.name").alias(source_col),
        )
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, id_col: str = "doc_id", source_col: str = "source"
) -> DataFrame:
    """Return each row of ``docs``, unchanged, once for each copy that ``plan_mix`` assigned to it."""
    join_keys = null_safe_id(id_col).alias("doc"), _null_safe_source_key(source_col)
    counts = materialize(
        plan.filter("copies > 0")
        .groupBy(*join_keys)
        .agg(F.max("copies").alias("copies")),
        "wanted",
    )
    sampled = docs.select(struct("*").alias("row"), *join_keys).join(
        counts, ["doc", "source"]
    )
    return sampled.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _null_safe_source_key(source_col: str) -> Column:
    """Wrap the source in a struct so that joins also match null sources."""
    return struct(col(source_col).alias("name")).alias("source")


def _allocate_budget(
    sources: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its weight times a common rate, which is increased until the budget is used."""
    cap = col("source_size") * max_epochs
    weight = col("weight")
    rate = 0.0
    while rate < inf:
        is_capped = weight * rate >= cap
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        total_budget = (total_size or 0) if budget is None else budget
        next_rate = (
            (total_budget - (capped_size or 0)) / uncapped_weight
            if uncapped_weight
            else inf
        )
        if next_rate <= rate:
            break
        rate = next_rate
    target = when(weight > 0, least(cap.cast("double"), weight * rate)).otherwise(0.0)
    return sources.select("source", "source_size", target.alias("target"))
