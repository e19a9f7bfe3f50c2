"""Convert values to and from PostgreSQL-style text format: ``t``, ``\\x00ff``, ``{a,NULL}``, ``(web,7)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    date_format,
    format_string,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    struct,
    substr,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shardshift.functions.arrays import once

_BYTES_PREFIX = r"\x"
_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSSxxxxx"

_QUOTED = r'"(?:[^"\\]++|\\(?s:.)|"")*+"'
_ARRAY_ELEMENT = rf'(?:{_QUOTED}|[^,"{{}}]++)'
_STRUCT_FIELD = rf'(?:{_QUOTED}|[^,"()]*+)'


def is_escape_free(kind: DataType) -> bool:
    """Return whether the type's text format never contains backslashes or control characters."""
    return isinstance(
        kind, (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)
    )


def to_text(value: Column, kind: DataType) -> Column:
    """Serialize a value to text that round-trips exactly through ``from_text``. Nulls stay null."""
    _require_supported(kind)
    if isinstance(kind, BooleanType):
        return when(value, "t").when(~value, "f")
    if isinstance(kind, BinaryType):
        return concat(lit(_BYTES_PREFIX), F.hex(value))
    if isinstance(kind, TimestampType):
        return date_format(value, _TIMESTAMP_FORMAT)
    if isinstance(kind, ArrayType):
        elements = transform(
            value, lambda element: _quote(to_text(element, kind.elementType))
        )
        return concat(lit("{"), array_join(elements, ",", "NULL"), lit("}"))
    if isinstance(kind, StructType):
        fields = array(
            *(_quote(to_text(value[field.name], field.dataType)) for field in kind)
        )
        return when(
            value.isNotNull(), concat(lit("("), array_join(fields, ",", ""), lit(")"))
        )
    return value.cast("string")


def from_text(text: Column, kind: DataType, col_name: str) -> Column:
    """Parse ``text`` as the given type. Malformed input fails the job with an error that names the column."""
    _require_supported(kind)
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, BinaryType):
        value = when(
            text.startswith(_BYTES_PREFIX),
            unhex(substr(text, lit(len(_BYTES_PREFIX) + 1))),
        )
    elif isinstance(kind, ArrayType):
        value = _array_from_text(text, kind, col_name)
    elif isinstance(kind, StructType):
        value = _struct_from_text(text, kind, col_name)
    else:
        value = text.try_cast(kind)
    return when(text.isNotNull(), coalesce(value, raise_parse_error(text, col_name)))


def raise_parse_error(text: Column, col_name: str) -> Column:
    """Return an expression that fails the job with a parse error for the column ``col_name``."""
    return raise_error(
        format_string("Cannot read %s from: %.200s", lit(col_name), text)
    )


def _array_from_text(text: Column, kind: ArrayType, col_name: str) -> Column:
    def parse_element(token: Column) -> Column:
        return from_text(
            when(token != "NULL", _unquote(token)), kind.elementType, col_name
        )

    is_array = text.rlike(rf"\A\{{(?:{_ARRAY_ELEMENT}(?:,{_ARRAY_ELEMENT})*+)?\}}\z")
    return when(
        is_array,
        transform(regexp_extract_all(text, lit(_ARRAY_ELEMENT), 0), parse_element),
    )


def _struct_from_text(text: Column, kind: StructType, col_name: str) -> Column:
    def parse_fields(tokens: Column) -> Column:
        texts = (when(tokens[i] != "", _unquote(tokens[i])) for i in range(len(kind)))
        return struct(
            *(
                from_text(raw, field.dataType, col_name).alias(field.name)
                for raw, field in zip(texts, kind)
            )
        )

    is_struct = text.rlike(rf"\A\({','.join([_STRUCT_FIELD] * len(kind))}\)\z")
    return when(
        is_struct,
        once(regexp_extract_all(text, lit(rf"[(,]({_STRUCT_FIELD})"), 1), parse_fields),
    )


def _quote(text: Column) -> Column:
    return concat(lit('"'), regexp_replace(text, r'["\\]', r"\\$0"), lit('"'))


def _unquote(token: Column) -> Column:
    return regexp_replace(token, r'(?s)\A"|"\z|\\(.)|"(")', "$1$2")


def _require_supported(kind: DataType) -> None:
    """Reject maps and nested arrays. The database has no map type and, unlike Spark, requires rectangular arrays."""
    is_nested_array = isinstance(kind, ArrayType) and isinstance(
        kind.elementType, ArrayType
    )
    if is_nested_array or isinstance(kind, MapType):
        raise ValueError(f"The database has no text form for {kind.simpleString()}")
