"""Count tokens per document in flat, unindexed token files.

Each file contains only fixed-width token ids, with a separator id after each document. Files are split into
blocks that tasks read by byte range and search with one vectorised comparison. A document may span any number
of blocks, so a prefix scan over the block summaries gives each block the number of documents that ended before it
and the end offset of the last one. The tokens themselves are never shuffled.

Edge cases:

- Two consecutive separators delimit an empty document. Long documents are not truncated.
- Tokens after a file's last separator form a document with ``terminated`` set to false. Documents never span files.
- An empty file contains no documents, and an empty file listing returns no rows.
- Files with a null path or length are ignored, and files listed more than once are read once.
- A file that ends mid-token is read up to its last complete token.
- Other columns in the listing are ignored, regardless of their names.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, sequence

from shardshift.sources.files import resolve_arrow_path, read_files
from shardshift.workspace import materialize, materialize_with_count

BLOCK_TOKENS = 1 << 22
_BLOCKS_PER_TASK = 32


def list_token_files(
    spark: SparkSession, directory: str, pattern: str = "*.bin"
) -> DataFrame:
    """Return ``(path, length)`` for files under ``directory`` whose names match the glob, without opening them."""
    return read_files(spark, directory, pattern).select("path", "length")


def count_document_tokens(
    files: DataFrame,
    separator: int,
    token_type: str = "<u2",
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``path``, zero-based ``doc_index``, ``token_offset``, ``n_tokens`` and ``terminated`` for each document.

    :param files: ``(path, length)`` rows as returned by ``list_token_files``, on a file system that PyArrow can read.
    :param separator: the end-of-document token id. It is excluded from the counts.
    :param token_type: the NumPy dtype of the stored token ids.
    """
    token_count = expr(f"length DIV {np.dtype(token_type).itemsize}")
    file_sizes = (
        files.filter("path IS NOT NULL")
        .groupBy("path")
        .agg(F.max(token_count).alias("tokens"))
        .filter("tokens > 0")
    )
    block_starts = sequence(lit(0), col("tokens") - 1, lit(block_tokens))
    blocks, n_blocks = materialize_with_count(
        file_sizes.withColumn("start", explode(block_starts)), "token-blocks"
    )

    n_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism,
        ceil(n_blocks / _BLOCKS_PER_TASK),
    )
    scan_blocks = partial(
        _find_document_ends,
        separator=separator,
        token_type=np.dtype(token_type),
        block_tokens=block_tokens,
    )
    schema = "path string, start long, ends array<int>, open_end boolean"
    doc_ends = materialize(
        blocks.repartition(n_partitions).mapInArrow(scan_blocks, schema), "separators"
    )

    preceding_blocks = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    summaries = doc_ends.selectExpr(
        "path",
        "start",
        "size(ends) AS documents",
        "start + element_at(ends, -1) AS last_end",
    )
    block_offsets = summaries.select(
        "path",
        "start",
        coalesce(F.sum("documents").over(preceding_blocks), lit(0)).alias(
            "documents_before"
        ),
        coalesce(F.max("last_end").over(preceding_blocks), lit(-1)).alias("end_before"),
    )
    documents_expr = """inline(transform(ends, (stop, i) -> struct(
        documents_before + i AS doc_index,
        IF(i = 0, end_before, start + ends[i - 1]) + 1 AS token_offset,
        start + stop AS token_end,
        NOT (open_end AND i = size(ends) - 1) AS terminated)))"""
    return (
        doc_ends.join(block_offsets, ["path", "start"])
        .selectExpr("path", documents_expr)
        .selectExpr(
            "path",
            "doc_index",
            "token_offset",
            "token_end - token_offset AS n_tokens",
            "terminated",
        )
    )


def _find_document_ends(
    batches: Iterable[pa.RecordBatch],
    separator: int,
    token_type: np.dtype,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each block's document end offsets, relative to the block start. Blocks with none are skipped."""
    for batch in batches:
        for block in batch.to_pylist():
            path, start = block["path"], block["start"]
            n_tokens = min(block_tokens, block["tokens"] - start)
            filesystem, fs_path = resolve_arrow_path(path)
            with filesystem.open_input_file(fs_path) as file:
                content = file.read_at(
                    n_tokens * token_type.itemsize, start * token_type.itemsize
                )
            is_separator = (
                np.frombuffer(content, token_type, count=n_tokens) == separator
            )
            is_unterminated = (
                start + n_tokens == block["tokens"] and not is_separator[-1]
            )
            ends = np.flatnonzero(np.append(is_separator, is_unterminated)).astype(
                np.int32
            )
            if len(ends):
                yield pa.record_batch(
                    {
                        "path": [path],
                        "start": [start],
                        "ends": [ends],
                        "open_end": [is_unterminated],
                    }
                )
