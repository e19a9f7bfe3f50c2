"""Row-level helpers built on array functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def group_by_owner(
    items: Column, get_owner_no: Callable[[Column], Column], owners: Column
) -> Column:
    """Group ``items`` into one array per element of ``owners``, preserving item order.

    ``get_owner_no`` returns the 1-based position of an item's owner. Items are sorted by owner once, and each
    group is then sliced from the first to the last occurrence of its owner number.
    """

    def add_sort_key(item: Column, position: Column) -> Column:
        return struct(
            get_owner_no(item).alias("owner_no"),
            position.alias("position"),
            item.alias("item"),
        )

    def unzip(keyed: Column) -> Column:
        numbers = keyed["owner_no"]
        return struct(
            keyed["item"].alias("items"),
            numbers.alias("forward"),
            reverse(numbers).alias("backward"),
        )

    def slice_group(ordered: Column, owner_no: Column) -> Column:
        first, from_end = (
            array_position(ordered[field], owner_no).cast("int")
            for field in ("forward", "backward")
        )
        length = size(ordered["items"]) + 2 - first - from_end
        return when(first > 0, F.slice(ordered["items"], first, length)).otherwise(
            array()
        )

    by_owner = once(sort_array(transform(items, add_sort_key)), unzip)
    return once(
        by_owner,
        lambda ordered: transform(
            owners, lambda _, index: slice_group(ordered, index + 1)
        ),
    )
