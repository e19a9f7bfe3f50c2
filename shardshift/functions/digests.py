"""Row digests and aggregate checksums for comparing tables without shuffling their rows.

Values that are equal in SQL get the same 64-bit digest. Values that differ in any way, even by a
single null array element, collide with a probability of one in 2^64.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat_ws,
    count,
    map_entries,
    md5,
    shiftright,
    sort_array,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from shardshift.functions.sql import quote_identifier

# Digests are summed in chunks of this many bits, allowing two trillion rows per sum without overflow.
_CHUNK_BITS = 22


def digest(fields: Iterable[StructField]) -> Column:
    """Hash a row's values in the given columns into a single bigint."""
    parts = (
        part
        for field in fields
        for part in _parts(col(quote_identifier(field.name)), field.dataType)
    )
    return xxhash64(*parts)


def checksum(digests: Column) -> Column:
    """Aggregate a group's row digests into an order-independent checksum of 32 hex digits.

    Digests are summed rather than XORed so that duplicate rows do not cancel out. The sums are combined map-side.
    """
    chunks = (
        shiftright(digests, offset).bitwiseAND(2**_CHUNK_BITS - 1)
        for offset in range(0, 64, _CHUNK_BITS)
    )
    return md5(concat_ws(":", count("*"), *map(F.sum, chunks)))


def _parts(value: Column, kind: DataType) -> list[Column]:
    """Return the hash inputs for a value. Spark's hash functions skip nulls, so each nesting level adds a null flag."""
    if isinstance(kind, VariantType):
        return [value.isNull(), to_json(value)]
    if isinstance(kind, MapType):
        entry_type = StructType(
            [StructField("key", kind.keyType), StructField("value", kind.valueType)]
        )
        return _parts(sort_array(map_entries(value)), ArrayType(entry_type))
    if isinstance(kind, StructType):
        return [
            value.isNull(),
            *(
                part
                for field in kind
                for part in _parts(value[field.name], field.dataType)
            ),
        ]
    if (
        isinstance(kind, ArrayType)
        and isinstance(kind.elementType, AtomicType)
        and kind.elementType != VariantType()
    ):
        # The two strings differ exactly at the null positions. Unlike a lambda, this preserves whole-stage codegen.
        return [
            value.isNull(),
            value,
            *(array_join(value.cast("array<string>"), ",", marker) for marker in "01"),
        ]
    if isinstance(kind, ArrayType):
        element_hashes = transform(
            value, lambda element: xxhash64(*_parts(element, kind.elementType))
        )
        return [value.isNull(), array_size(value), element_hashes]
    return [value.isNull(), value]
