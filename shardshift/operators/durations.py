"""Predict load durations to estimate how long writes must be paused.

A load has fixed, per-row and per-byte costs, so its duration is not linear in its size on any scale.
The model therefore fits a piecewise linear curve per task kind, interpolating between the mean
log-durations of log-size bins. It has a few dozen points regardless of the size of the task log.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import fsum

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, exp, explode, expr, lit, log1p, when

from shardshift.operators.intervals import seconds_between
from shardshift.sources.fleet import HAS_ERROR, IS_COPYABLE
from shardshift.workspace import materialize

# Candidate values for the per-row overhead, expressed in equivalent payload bytes.
_ROW_OVERHEAD_CANDIDATES = tuple(2**power for power in range(4, 13))

# Fallback width in bytes for a column or table with no statistics.
_DEFAULT_COLUMN_WIDTH = 32

# Logarithms are summed as fixed-point integers with three decimal places.
_FIXED_POINT_SCALE = 1000


def get_successful_loads(tasks: DataFrame) -> DataFrame:
    """Return the successful copy and insert tasks with their ``actual_seconds``."""
    loads = tasks.filter(
        f"kind IN ('copy', 'insert') AND NOT {HAS_ERROR} AND ended_at > started_at"
    )
    return loads.withColumn(
        "actual_seconds", seconds_between(col("started_at"), col("ended_at"))
    )


@dataclass(frozen=True)
class DurationModel:
    """A model of log-duration as a function of log-size. The kind ``None`` pools all task kinds.

    :param type_widths: ``(type_name, type_width)`` fallback widths for columns without statistics.
    :param row_cost: the per-row overhead in bytes, added to the column widths when sizing a task.
    :param curves: the ``(log_size, log_seconds)`` points for each kind, sorted by ascending size.
    :param typical: the mean log-seconds for each kind, used for tasks of unknown size.
    """

    type_widths: DataFrame
    row_cost: int
    curves: Mapping[str | None, Sequence[tuple[float, float]]]
    typical: Mapping[str | None, float]

    @classmethod
    def fit(cls, loads: DataFrame, attributes: DataFrame) -> DurationModel:
        """Fit on ``get_successful_loads`` output, choosing the row cost that minimizes within-bin variance.

        One aggregation evaluates all candidates. Its sums are exact, so the result is independent of row order.
        """
        loaded_columns = attributes.join(
            loads.selectExpr("rel_oid AS attrelid").distinct(), "attrelid", "semi"
        )
        type_widths = loaded_columns.groupBy("type_name").agg(
            expr("bigint(avg(stats.avg_width)) AS type_width")
        )
        type_widths = materialize(type_widths, "widths")
        bins = (
            _with_row_width(loads, attributes, type_widths)
            .withColumn("y", expr(f"bigint(ln(actual_seconds) * {_FIXED_POINT_SCALE})"))
            .withColumn("row_cost", explode(lit(list(_ROW_OVERHEAD_CANDIDATES))))
            .withColumn(
                "x", (_log_size(col("row_cost")) * _FIXED_POINT_SCALE).cast("long")
            )
            .groupBy("row_cost", "kind", expr(f"x div {_FIXED_POINT_SCALE} AS band"))
            .agg(
                *map(
                    expr,
                    ("count(*) AS n", "sum(x) AS x", "sum(y) AS y", "sum(y * y) AS yy"),
                )
            )
            .collect()
        )
        row_cost = min(
            _ROW_OVERHEAD_CANDIDATES,
            key=lambda cost: fsum(
                b.yy - b.y**2 / b.n for b in bins if b.row_cost == cost
            ),
        )
        bins_by_kind = defaultdict(list)
        for bin_stats in bins:
            if bin_stats.row_cost == row_cost:
                bins_by_kind[bin_stats.kind].append(bin_stats)
                bins_by_kind[None].append(bin_stats)
        curves = {kind: _fit_curve(group) for kind, group in bins_by_kind.items()}
        return cls(
            type_widths,
            row_cost,
            curves,
            {kind: _weighted_mean(group, "y") for kind, group in bins_by_kind.items()},
        )

    def predict(self, tasks: DataFrame, attributes: DataFrame) -> DataFrame:
        """Add ``predicted_seconds``, which is positive even with missing inputs, and 1 with no training data."""
        cases = (
            when(col("kind") == kind, self._log_seconds(kind))
            for kind in self.typical
            if kind is not None
        )
        return (
            _with_row_width(tasks, attributes, self.type_widths)
            .withColumn("log_size", _log_size(lit(self.row_cost)))
            .select(
                *tasks.columns,
                exp(coalesce(*cases, self._log_seconds(None))).alias(
                    "predicted_seconds"
                ),
            )
        )

    def _log_seconds(self, kind: str | None) -> Column:
        """Interpolate log-duration. Duration is constant below the fitted range and proportional to size above it."""
        fallback = lit(self.typical.get(kind, 0.0))
        points = self.curves.get(kind)
        if not points:
            return fallback
        # Each segment is (x, y, slope), where (x, y) is its inclusive right endpoint.
        segments = [
            (*points[0], 0.0),
            *(
                (x1, y1, (y1 - y0) / (x1 - x0))
                for (x0, y0), (x1, y1) in pairwise(points)
            ),
        ]
        segments.append((*points[-1], 1.0))
        *bounded, unbounded = (
            f"struct({x}D AS x, {y}D AS y, {slope}D AS slope)"
            for x, y, slope in segments
        )
        candidates = f"array_append(filter(array({', '.join(bounded)}), line -> log_size <= line.x), {unbounded})"
        prediction = f"transform({candidates}, line -> line.y + line.slope * (log_size - line.x))[0]"
        return coalesce(expr(prediction), fallback)


def _fit_curve(bins: Sequence[Row]) -> list[tuple[float, float]]:
    bin_ids = sorted({b.band for b in bins} - {None})
    groups = ([b for b in bins if b.band == bin_id] for bin_id in bin_ids)
    return [
        (_weighted_mean(group, "x"), _weighted_mean(group, "y")) for group in groups
    ]


def _weighted_mean(bins: Sequence[Row], sum_column: str) -> float:
    return (
        sum(b[sum_column] for b in bins) / sum(b.n for b in bins) / _FIXED_POINT_SCALE
    )


def _with_row_width(
    tasks: DataFrame, attributes: DataFrame, type_widths: DataFrame
) -> DataFrame:
    """Add the estimated row ``width`` of each task's table, in bytes."""
    widths = (
        attributes.filter(IS_COPYABLE)
        .join(type_widths, "type_name", "left")
        .groupBy(col("attrelid").alias("rel_oid"))
        .agg(
            expr(
                f"sum(coalesce(stats.avg_width, type_width, {_DEFAULT_COLUMN_WIDTH})) AS width"
            )
        )
    )
    return tasks.join(materialize(widths, "widths"), "rel_oid", "left").fillna(
        {"width": _DEFAULT_COLUMN_WIDTH}
    )


def _log_size(row_cost: Column) -> Column:
    """Return the log of a task's size in bytes, or null if its row count is unknown."""
    return log1p(
        expr("total_rows / greatest(num_buckets, 1)") * (row_cost + col("width"))
    )
