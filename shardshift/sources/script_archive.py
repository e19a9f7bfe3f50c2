"""Read and write an archive of raw schema dumps, stored as one ``KIND/DUMP_ID.sql`` file per dump."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, regexp_extract, sha2

from shardshift.functions.text import replace
from shardshift.sources.files import read_files, write_files

_KIND_AND_ID_PATTERN = r"([^/]*)/([^/]*)\.sql\z"


def write_archive(dumps_df: DataFrame, archive_dir: str) -> int:
    """Write each non-null ``sql_text`` to a file, byte for byte; return the file count."""
    files_df = dumps_df.filter("sql_text IS NOT NULL").selectExpr(
        "concat(kind, '/', dump_id, '.sql') AS path", "sql_text AS content"
    )
    return write_files(files_df, archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read non-empty scripts as ``(dump_id, kind, sql_text)``. Non-numeric file names yield a null ``dump_id``."""
    return read_files(spark, archive_dir, "*.sql").select(
        regexp_extract("path", _KIND_AND_ID_PATTERN, 2)
        .try_cast("long")
        .alias("dump_id"),
        regexp_extract("path", _KIND_AND_ID_PATTERN, 1).alias("kind"),
        col("content").cast("string").alias("sql_text"),
    )


def index_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the byte count, newline count and SHA-256 checksum of each script under ``archive_dir``."""
    sql_text = col("sql_text")
    byte_count = octet_length(sql_text).cast("long")
    return read_archive(spark, archive_dir).select(
        "dump_id",
        "kind",
        byte_count.alias("byte_count"),
        (byte_count - octet_length(replace(sql_text, "\n", ""))).alias("line_feeds"),
        sha2(sql_text, 256).alias("content_sha256"),
    )
