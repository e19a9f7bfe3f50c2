"""Fleet-wide dry run: validate each migration run and plan what it will migrate."""

from __future__ import annotations

import logging
from functools import cached_property
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from shardshift.functions.buckets import choose_copy_method
from shardshift.operators.graph import Graph
from shardshift.operators.numbering import add_row_numbers
from shardshift.plans.foreign_keys import (
    LoadOrder,
    foreign_keys,
    find_internal_foreign_keys,
)
from shardshift.plans.manifests import PreviousManifests
from shardshift.plans.requests import (
    ERROR_ACTIONS,
    get_planned_tables,
    resolve_requests,
    get_run_sources,
)
from shardshift.plans.views import (
    DependentViews,
    find_relations_with_view_cycles,
    reads,
    build_view_graph,
)
from shardshift.session import run_concurrently, union_all
from shardshift.sources.fleet import Fleet
from shardshift.workspace import (
    materialize,
    materialize_with_count,
    write_and_read_parquet,
)

log = logging.getLogger(__name__)

# Validation checks in order of precedence; the first failure determines the verdict.
_VERDICT_EXPR = """
    CASE WHEN requested_tables = 0 THEN 'no_tables'
         WHEN db_colocated IS NOT TRUE THEN 'database_not_colocated'
         WHEN first_fault IS NOT NULL THEN first_fault
         WHEN planned_tables = 0 THEN 'nothing_to_migrate'
         WHEN inbound_keys > 0 THEN 'inbound_fk'
         WHEN materialized_view THEN 'materialized_view'
         WHEN view_cycle THEN 'view_cycle'
         WHEN fk_cycle THEN 'fk_cycle'
         WHEN copy_threads < 1 OR batch_size < 1 THEN 'bad_option'
         ELSE 'ok' END"""

# Aggregations for migration blockers, applied first per relation and then per run.
_BLOCKER_AGGREGATES = (
    "sum(inbound_keys) AS inbound_keys",
    "any(materialized_view) AS materialized_view",
    "any(view_cycle) AS view_cycle",
)


class FleetPlan:
    """Plans all runs in a fleet in one batch. Runs are independent, and no table is modified.

    Validation happens on construction: ``runs`` then holds every run with its options, table counts
    and ``verdict``, which is ``ok`` or the first failed check. Everything else is computed lazily.
    """

    def __init__(self, fleet: Fleet):
        def plan_load_order() -> tuple[DataFrame, LoadOrder]:
            requests = materialize(resolve_requests(fleet), "requests")
            return requests, LoadOrder(fleet, get_planned_tables(requests))

        def analyze_catalog() -> tuple[Graph, DataFrame]:
            graph = build_view_graph(fleet)
            return graph, materialize(_find_blockers(fleet, graph), "obstacles")

        load_order_result, catalog_result = run_concurrently(
            fleet.runs.sparkSession, call, [plan_load_order, analyze_catalog]
        )
        self.fleet = fleet
        self._requests, self._load_order = load_order_result
        self._view_graph, blockers = catalog_result
        self.runs = materialize(self._verdicts(blockers), "verdicts")
        self.accepted_runs = self.runs.filter("verdict = 'ok'")

    @cached_property
    def tables(self) -> DataFrame:
        """The tables of the accepted runs, with their load order, copy method and whether they will be analyzed."""
        analyzed_tables = self.fleet.attributes.filter("stats IS NOT NULL").selectExpr(
            "attrelid AS source_oid", "true AS analyzed"
        )
        accepted_tables = get_planned_tables(self._requests).join(
            self.accepted_runs.select("run_id", "no_analyze"), "run_id"
        )
        return (
            self._load_order.numbered(accepted_tables)
            .join(
                materialize(analyzed_tables.distinct(), "analyzed"),
                "source_oid",
                "left",
            )
            .select(
                "run_id",
                "rel_oid",
                "load_order",
                "table_total",
                "schema_name",
                "rel_name",
                "source_oid",
                "resuming",
                "backup_name",
                expr("source_rows AS row_count"),
                choose_copy_method(col("source_rows")).alias("copy_method"),
                expr("IF(no_analyze, NULL, analyzed IS TRUE) AS had_statistics"),
                expr("NOT no_analyze AND analyzed IS TRUE AS will_analyze"),
                expr("backup_oid IS NOT NULL AS has_backup"),
            )
        )

    @cached_property
    def views(self) -> DataFrame:
        """The views that each accepted run drops and recreates, in order.

        Views that a resumed run already dropped exist only in its previous manifest. They sort first and take
        precedence over catalog views of the same name. Only they have a ``ddl_path``, the previously saved DDL file.
        """
        # Levels are non-negative, so a rank starting with -1 sorts before every catalog view.
        manifest_views = (
            PreviousManifests(self.accepted_runs.filter("resumes"), self.fleet.files)
            .views()
            .selectExpr(
                "*",
                "manifest_oid AS view_oid",
                "'manifest' AS origin",
                "array(-1L, create_order) AS rank",
            )
        )
        _, dependent_views = self.touched_by(self.accepted_runs)
        catalog_views = dependent_views.describe(dependent_views.ranks).withColumn(
            "origin", lit("catalog")
        )
        merged_views = (
            union_all([manifest_views, catalog_views])
            .groupBy("run_id", "schema_name", "view_name")
            .agg(
                expr(
                    "min(struct(rank, origin, view_oid, depends_on, ddl_path)) AS first"
                )
            )
            .select("run_id", "schema_name", "view_name", "first.*")
        )
        merged_views, view_count = materialize_with_count(merged_views, "views")
        return (
            add_row_numbers(merged_views, ["run_id"], ["rank"], at_most=view_count)
            .selectExpr(
                "*", "position AS create_order", "total + 1 - position AS drop_order"
            )
            .drop("rank", "position", "total")
        )

    def touched_by(self, runs: DataFrame) -> tuple[DataFrame, DependentViews]:
        """Return the planned tables and dependent views for the given runs."""
        planned_tables = get_planned_tables(self._requests).join(runs, "run_id", "semi")
        return planned_tables, DependentViews(
            self.fleet, get_run_sources(planned_tables), self._view_graph
        )

    def save(self, output_dir: str) -> DataFrame:
        """Write the plan to ``tables`` and the rejected runs to ``refused`` as Parquet; return the saved plan."""
        self.runs.filter("verdict != 'ok'").select("run_id", "verdict").write.parquet(
            f"{output_dir}/refused"
        )
        return write_and_read_parquet(self.tables, f"{output_dir}/tables")

    def warn_of_lost_views(self) -> DataFrame:
        """Log and return the resumed runs that have no views, which may indicate a missing manifest."""
        runs_with_views = self.views.select("run_id").distinct()
        runs_without_views = (
            self.accepted_runs.filter("resumes")
            .join(runs_with_views, "run_id", "anti")
            .select("run_id")
        )
        run_count, first_run_id = runs_without_views.selectExpr(
            "count(*)", "min(run_id)"
        ).first()
        if run_count:
            log.warning(
                "%d resuming runs have no views to recreate, run %d among them",
                run_count,
                first_run_id,
            )
        return runs_without_views

    def _verdicts(self, blockers: DataFrame) -> DataFrame:
        """Compute each run's validation verdict.

        Inbound foreign keys are counted without listing them: all keys referencing the run's sources, minus
        those defined on one of its sources.
        """
        fleet = self.fleet
        sources = get_run_sources(get_planned_tables(self._requests))
        validation_inputs = (
            self._requests.select("run_id", "list_no", "action"),
            sources.join(blockers, "source_oid"),
            find_internal_foreign_keys(fleet, sources).selectExpr(
                "run_id", "-1 AS inbound_keys"
            ),
            self._load_order.ranks.filter("level IS NULL").selectExpr(
                "scope AS run_id", "true AS fk_cycle"
            ),
        )
        run_summary = (
            union_all(validation_inputs)
            .groupBy("run_id")
            .agg(
                expr("count(action) AS requested_tables"),
                expr("count_if(action IN ('migrate', 'resume')) AS planned_tables"),
                expr("any(action = 'resume') AS resumes"),
                expr(
                    f"min_by(action, list_no) FILTER (WHERE action IN {ERROR_ACTIONS}) AS first_fault"
                ),
                expr("any(fk_cycle) AS fk_cycle"),
                *map(expr, _BLOCKER_AGGREGATES),
            )
        )
        count_columns = ["requested_tables", "planned_tables"]
        option_columns = ["do_execute", "copy_threads", "no_analyze", "work_dir"]
        runs = fleet.runs.join(run_summary, "run_id", "left").fillna(0, count_columns)
        return runs.selectExpr(
            "run_id",
            *option_columns,
            *count_columns,
            "resumes",
            f"{_VERDICT_EXPR} AS verdict",
        )


def _find_blockers(fleet: Fleet, view_graph: Graph) -> DataFrame:
    """Find potential migration blockers once per relation, regardless of how many runs request it."""
    blockers = (
        foreign_keys(fleet).selectExpr("parent_oid AS source_oid", "1 AS inbound_keys"),
        reads(fleet, "m").selectExpr(
            "read_oid AS source_oid", "true AS materialized_view"
        ),
        find_relations_with_view_cycles(fleet, view_graph).selectExpr(
            "read_oid AS source_oid", "true AS view_cycle"
        ),
    )
    return (
        union_all(blockers).groupBy("source_oid").agg(*map(expr, _BLOCKER_AGGREGATES))
    )
