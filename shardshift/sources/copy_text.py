"""Read and write the database's COPY text format: one line per row, tab-delimited, with backslash escapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    format_string,
    lit,
    raise_error,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from shardshift.functions.sql import quote_identifier
from shardshift.functions.text import replace
from shardshift.functions.value_text import (
    from_text,
    is_escape_free,
    to_text,
    raise_parse_error,
)
from shardshift.operators.compare import verify_row_counts
from shardshift.operators.copying import append_by_name
from shardshift.sources.warehouse import Table

NULL_MARKER = r"\N"

# Control characters and their COPY escape sequences.
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\b": r"\b", "\f": r"\f", "\v": r"\v"}

# Octal and hex escapes encode single bytes. Exports never contain them, so reject them rather than misparse them.
_BYTE_ESCAPE_PATTERN = r"\\(?:[0-7]|x\p{XDigit})"


def copy_line(schema: StructType) -> Column:
    """Serialize the columns of ``schema`` as one COPY line, without the trailing newline."""
    return concat_ws(
        "\t", *(coalesce(_encode_field(field), lit(NULL_MARKER)) for field in schema)
    )


def write_copy_text(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory as UTF-8 COPY files that a database can load independently."""
    df.select(copy_line(df.schema)).write.text(path, lineSep="\n")


def read_copy_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines into a ``copy_line`` column. Rows never span lines, so large files are splittable."""
    return spark.read.text(path).toDF("copy_line")


def parse_copy_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``copy_line`` into typed columns. A wrong field count or a malformed value fails the job."""
    fields = split("copy_line", "\t")
    error_message = format_string(
        f"Expected {len(schema)} fields but found %d in: %.200s",
        size(fields),
        "copy_line",
    )
    validated_fields = when(size(fields) == len(schema), fields).otherwise(
        raise_error(error_message)
    )
    return (
        lines_df.select(validated_fields.alias("fields"))
        .select(
            *(
                _unescape(col("fields")[i], field).alias(field.name)
                for i, field in enumerate(schema)
            )
        )
        .select(
            *(
                from_text(col(quote_identifier(f.name)), f.dataType, f.name).alias(
                    f.name
                )
                for f in schema
            )
        )
    )


def load_copy_text(path: str, schema: StructType, target: Table) -> int:
    """Load COPY files with ``schema`` into an empty table; return the row count, verified against the line count."""
    lines_df = read_copy_lines(target.spark, path)
    append_by_name(parse_copy_lines(lines_df, schema), target)
    return verify_row_counts(target, lines_df, path)


def _encode_field(field: StructField) -> Column:
    text = to_text(col(quote_identifier(field.name)), field.dataType)
    if not is_escape_free(field.dataType):
        for character, escape in {"\\": "\\\\", **ESCAPES}.items():
            text = replace(text, character, escape)
    return text


def _unescape(text: Column, field: StructField) -> Column:
    """Decode a field's escape sequences, returning null for the null marker.

    After splitting on doubled backslashes, every remaining backslash starts an escape sequence,
    so each segment can be decoded independently.
    """

    def decode_segment(segment: Column) -> Column:
        for character, escape in ESCAPES.items():
            segment = replace(segment, escape, character)
        # Any other escaped character is a literal.
        return replace(segment, "\\", "")

    if is_escape_free(field.dataType):
        return when(text != NULL_MARKER, text)
    return (
        when(~text.contains("\\"), text)
        .when(text == NULL_MARKER, None)
        .when(
            replace(text, "\\\\", "").rlike(_BYTE_ESCAPE_PATTERN),
            raise_parse_error(text, field.name),
        )
        .otherwise(array_join(transform(split(text, r"\\\\"), decode_segment), "\\"))
    )
