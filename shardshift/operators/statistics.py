"""Query planner column statistics for migrated tables, and skew metrics for candidate hash keys."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, inline
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shardshift.functions.sql import quote_identifier, quote_identifiers, literal
from shardshift.session import union_all
from shardshift.sources.warehouse import PROFILE_PROPERTY, Table
from shardshift.workspace import write_and_read_parquet

# 2^14 HyperLogLog registers give a standard error of 0.8% in 16 KB per column.
_SKETCH_LOG_REGISTERS = 14
# The quantile sketch and the quantiles sampled from it each have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Per-partition sketches are first merged into this many groups, which bounds the input of the final single-task merge.
_MERGE_GROUPS = 256

_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)
_ANALYZABLE_TYPES = (
    NumericType,
    StringType,
    BinaryType,
    BooleanType,
    DateType,
    *_TIMESTAMP_TYPES,
)


def refresh_statistics(table: Table) -> None:
    """Run ANALYZE TABLE to store the row count and column statistics for Spark's cost-based optimizer."""
    columns = [
        field.name
        for field in table.read().schema
        if isinstance(field.dataType, _ANALYZABLE_TYPES)
    ]
    columns_clause = (
        f"FOR COLUMNS {', '.join(quote_identifiers(columns))}" if columns else ""
    )
    table.spark.sql(f"ANALYZE TABLE {table.sql} COMPUTE STATISTICS {columns_clause}")


def save_profile(table: Table, columns: Sequence[str], path: str) -> DataFrame:
    """Write the table's ``column_profile`` to ``path``, record the path as a table property and return the profile."""
    profile = write_and_read_parquet(column_profile(table.scan(), columns), path)
    table.set_properties({PROFILE_PROPERTY: path})
    return profile


def column_profile(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's exact null and distinct counts, min and max as strings, and average string size.

    Each column is read once, batched with others of the same type to preserve its native sort order.
    Values are counted with map-side partial aggregation before the shuffle.
    """
    columns_by_type = defaultdict(list)
    for name in columns:
        columns_by_type[rows.schema[name].dataType].append(name)
    return union_all(
        _profile_columns_of_type(rows, names, data_type)
        for data_type, names in columns_by_type.items()
    )


def _profile_columns_of_type(
    rows: DataFrame, columns: Sequence[str], kind: DataType
) -> DataFrame:
    unpivoted = rows.selectExpr(
        f"posexplode(array({', '.join(quote_identifiers(columns))})) AS (column_no, value)"
    )
    # A zero count for every column keeps it in the result when the table is empty.
    zero_counts = rows.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    size_expr = "octet_length(value)" if isinstance(kind, StringType) else "int(NULL)"
    return (
        unpivoted.groupBy("column_no", "value")
        .count()
        .union(zero_counts)
        .groupBy("column_no")
        .agg(
            expr(
                f"array({', '.join(map(literal, columns))})[column_no] AS column_name"
            ),
            expr("sum(count) AS row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr(f"{_cast_to_string('min(value)', kind)} AS min_value"),
            expr(f"{_cast_to_string('max(value)', kind)} AS max_value"),
            expr(
                f"sum({size_expr} * count) / sum(IF(value IS NULL, NULL, count)) AS avg_bytes"
            ),
        )
        .drop("column_no")
    )


def estimate_distinct_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact ``non_null_count`` and HLL ``distinct_estimate``, shuffling only sketches."""
    hash_exprs = [
        f"nvl2({column}, xxhash64({column}), NULL)"
        for column in quote_identifiers(columns)
    ]
    partial_aggregates = _aggregate_by_merge_group(
        rows, hash_exprs, f"hll_sketch_agg({{0}}, {_SKETCH_LOG_REGISTERS}) AS sketch"
    )

    def build_stats_expr(index: int, name: str) -> str:
        non_null_count = f"coalesce(sum(parts[{index}].filled), 0)"
        estimate = f"hll_sketch_estimate(hll_union_agg(parts[{index}].sketch, true))"
        return f"""struct({literal(name)} AS column_name, {non_null_count} AS non_null_count,
                          least({estimate}, {non_null_count}) AS distinct_estimate)"""

    return _aggregate_and_unpivot(
        partial_aggregates, starmap(build_stats_expr, enumerate(columns))
    )


def compute_histograms(
    rows: DataFrame, columns: Sequence[str], num_bins: int = 100
) -> DataFrame:
    """Compute equi-height histogram bounds 0 to ``num_bins`` for each numeric column, ignoring nulls and NaN.

    The outer bounds are exact. For the inner bounds, each merge group samples evenly spaced quantiles from its
    sketch, weighted by its non-null count. The bounds come from a cumulative sum over all groups' sorted samples.
    """
    numeric_exprs = [
        f"nanvl(double({column}), NULL)" for column in quote_identifiers(columns)
    ]
    num_quantiles = _QUANTILE_ACCURACY // 2
    probabilities = ", ".join(
        f"{(i + 0.5) / num_quantiles!r}D" for i in range(num_quantiles)
    )
    quantiles_template = (
        f"percentile_approx({{0}}, array({probabilities}), {_QUANTILE_ACCURACY})"
    )
    partial_aggregates = _aggregate_by_merge_group(
        rows,
        numeric_exprs,
        f"min({{0}}) AS least, max({{0}}) AS greatest, {quantiles_template} AS marks",
    )
    quantiles = (
        partial_aggregates.selectExpr("posexplode(parts)")
        .selectExpr("pos", "col.*")
        .withColumn("mark", explode("marks"))
    )

    column_window = "OVER (PARTITION BY pos)"
    cumulative_weights = quantiles.selectExpr(
        f"array({', '.join(map(literal, columns))})[pos] AS column_name",
        "mark",
        "filled",
        "sum(filled) OVER (PARTITION BY pos ORDER BY mark ROWS UNBOUNDED PRECEDING) AS reached",
        f"sum(filled) {column_window} AS total",
        f"min(least) {column_window} AS least",
        f"max(greatest) {column_window} AS greatest",
    )
    first_bound = (
        f"IF(reached = filled, 0, int({num_bins} * ((reached - filled) / total)) + 1)"
    )
    last_bound = f"int({num_bins} * (reached / total))"
    return (
        cumulative_weights.filter(f"{first_bound} <= {last_bound}")
        .selectExpr("*", f"explode(sequence({first_bound}, {last_bound})) AS bound_no")
        .selectExpr(
            "column_name",
            "bound_no",
            f"CASE bound_no WHEN 0 THEN least WHEN {num_bins} THEN greatest ELSE mark END AS bound_value",
            f"total div {num_quantiles} AS value_count",
        )
    )


def find_most_common_values(
    rows: DataFrame, columns: Sequence[str], min_frequency: float = 0.01
) -> DataFrame:
    """Return every non-null value found in at least ``min_frequency`` of the rows, with its exact ``frequency``.

    The first scan finds candidates with a heavy-hitter sketch, which has no false negatives and keeps at
    most ``2 / min_frequency`` hashes per column. The second scan counts only those candidates.
    """
    hashes = rows.selectExpr(
        *(
            f"xxhash64({column}) AS hash{i}"
            for i, column in enumerate(quote_identifiers(columns))
        )
    )
    candidates = hashes.freqItems(hashes.columns, min_frequency / 2).first()
    stack_args = (
        f"{literal(name)}, IF(xxhash64({quote_identifier(name)}) IN ({', '.join([*map(str, candidate_hashes), 'NULL'])}), "
        f"{_cast_to_string(quote_identifier(name), rows.schema[name].dataType)}, NULL)"
        for name, candidate_hashes in zip(columns, candidates)
    )
    return (
        rows.selectExpr(
            f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, value_text)"
        )
        .filter("value_text IS NOT NULL")
        .groupBy("column_name", "value_text")
        .agg((count("*") / rows.count()).alias("frequency"))
        .filter(col("frequency") >= min_frequency)
    )


def measure_key_skew(rows: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame:
    """For each candidate hash key, return its hottest value's row count and the most tablets it can fill evenly."""

    def compute_skew(key: Sequence[str]) -> DataFrame:
        key_counts = rows.groupBy(*quote_identifiers(key)).agg(
            count("*").alias("key_rows")
        )
        return key_counts.selectExpr(
            f"{literal(','.join(key))} AS key_name",
            "count(*) AS key_count",
            "max(key_rows) AS heaviest_rows",
            "max(key_rows) / sum(key_rows) AS heaviest_share",
            "sum(key_rows) div max(key_rows) AS max_even_tablets",
        )

    return union_all(map(compute_skew, keys)).filter("key_count > 0")


def _aggregate_by_merge_group(
    rows: DataFrame, value_exprs: Sequence[str], agg_template: str
) -> DataFrame:
    """Pre-aggregate into at most ``_MERGE_GROUPS`` rows.

    For each value expression, ``parts`` holds its non-null count (``filled``) and the aggregates in
    ``agg_template``, where ``{0}`` is the placeholder for the value.
    """
    aliases = [f"value{i}" for i in range(len(value_exprs))]
    with_merge_group = rows.selectExpr(
        f"spark_partition_id() % {_MERGE_GROUPS}", *value_exprs
    ).toDF("merge_group", *aliases)
    struct_exprs = ", ".join(
        f"struct(count({alias}) AS filled, {agg_template.format(alias)})"
        for alias in aliases
    )
    return with_merge_group.groupBy("merge_group").agg(
        expr(f"array({struct_exprs}) AS parts")
    )


def _aggregate_and_unpivot(rows: DataFrame, struct_exprs: Iterable[str]) -> DataFrame:
    """Compute several structs of aggregates in one pass and return one row per struct."""
    return rows.selectExpr(f"array({', '.join(struct_exprs)}) AS entries").select(
        inline("entries")
    )


def _cast_to_string(value_expr: str, kind: DataType) -> str:
    if isinstance(kind, _TIMESTAMP_TYPES):
        # Pad a plain cast to preserve the local time; formatting would apply a time zone conversion.
        return f"rpad(rpad(string({value_expr}), greatest(length(string({value_expr})), 20), '.'), 26, '0')"
    return f"string({value_expr})"
