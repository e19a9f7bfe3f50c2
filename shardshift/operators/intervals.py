"""Point-in-interval range joins that use time bins to avoid a Cartesian product per join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
)

SLOT_SECONDS = 60

# Bin widths: a minute, an hour, a week and about four years. An interval uses the largest that fits its duration.
_SLOT_WIDTHS = (SLOT_SECONDS, 3_600, 604_800, 200 * 604_800)
# Sentinel width and bin index for open-ended intervals.
_OPEN = 0


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two ``timestamp_ntz`` values, to the microsecond, in any session time zone."""
    return (end - start).cast("decimal(20, 6)").cast("double")


def time_slot(timestamp: Column, width: Column | int = SLOT_SECONDS) -> Column:
    """Return the time bin index of a ``timestamp_ntz``. The index is monotonically non-decreasing in time."""
    return floor((timestamp - expr("TIMESTAMP_NTZ '1970-01-01'")).cast("long") / width)


def join_within_interval(
    points: DataFrame,
    intervals: DataFrame,
    join_keys: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Join each point to the intervals with matching ``join_keys`` that contain it.

    Both bounds are inclusive, and a null end is unbounded. ``points`` may be a streaming DataFrame.
    """
    in_interval = col(at).between(col(start), coalesce(end, at))
    return get_candidate_pairs(points, intervals, join_keys, at, start, end).filter(
        in_interval
    )


def get_candidate_pairs(
    points: DataFrame,
    intervals: DataFrame,
    join_keys: Sequence[str],
    at: str,
    start: str,
    end: str,
) -> DataFrame:
    """Return the candidate pairs for ``join_within_interval``: those with the same join keys and time bin.

    An interval of a minute or more is at least as long as its bin width. A point therefore matches at most
    two of a key's non-overlapping intervals per width, regardless of their number or length.

    Points are binned only at the widths used by their key's intervals. That is usually one width or none,
    which avoids replicating the points before the shuffle and sort.
    """
    duration = seconds_between(col(start), col(end))
    width_cases = (when(duration >= width, width) for width in reversed(_SLOT_WIDTHS))
    bin_width = coalesce(
        when(col(end).isNull(), _OPEN), *width_cases, lit(SLOT_SECONDS)
    )

    def get_bin(column: str) -> Column:
        return when(col("width") == _OPEN, _OPEN).otherwise(
            time_slot(col(column), col("width"))
        )

    binned = intervals.filter(col(start) <= coalesce(end, start)).withColumn(
        "width", bin_width
    )
    # One row per width rather than an array per key: Spark cannot split a skewed key if this side is grouped by it.
    widths_by_key = binned.select(*join_keys, "width").distinct()
    return (
        points.join(widths_by_key, list(join_keys))
        .withColumn("slot", get_bin(at))
        .join(
            binned.withColumn("slot", explode(sequence(get_bin(start), get_bin(end)))),
            [*join_keys, "width", "slot"],
        )
        .drop("width", "slot")
    )
