"""Resolve the views that depend on migrated tables and the order in which to recreate them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_set, expr, sort_array

from shardshift.functions.names import display_name
from shardshift.operators.graph import Graph, get_topological_order
from shardshift.sources.fleet import Fleet


def reads(fleet: Fleet, relkind: str) -> DataFrame:
    """Filter ``Fleet.reads`` to the dependencies of views (v) or materialized views (m)."""
    return fleet.reads.filter(col("relkind") == relkind).drop("relkind")


def build_view_graph(fleet: Fleet) -> Graph:
    """Build the fleet's view dependency graph, with an edge from each view to the views that read it."""
    return Graph.build(
        fleet.views.selectExpr("rel_oid AS node", "db_id", "schema_name"),
        reads(fleet, "v").selectExpr("read_oid AS parent", "reader_oid AS node"),
        near=["db_id", "schema_name"],
    )


def find_relations_with_view_cycles(fleet: Fleet, graph: Graph) -> DataFrame:
    """Return the ``read_oid`` of every relation that has a cycle among its dependent views.

    In the reversed graph, the views that lead to a cycle are those with a null level.
    """
    blocked_views = (
        graph.reversed()
        .levels()
        .filter("level IS NULL")
        .selectExpr("node AS reader_oid")
    )
    return (
        reads(fleet, "v").join(blocked_views, "reader_oid", "semi").select("read_oid")
    )


def find_direct_dependents(fleet: Fleet) -> DataFrame:
    """Return one row per table and directly dependent view, with the number of table columns the view uses."""
    return (
        reads(fleet, "v")
        .join(fleet.tables.selectExpr("rel_oid AS read_oid"), "read_oid", "semi")
        .select("read_oid", "reader_oid", "schema_name", "rel_name", "columns_used")
        .toDF("table_oid", "view_oid", "view_schema", "view_name", "columns_used")
    )


def compute_view_levels(fleet: Fleet) -> DataFrame:
    """Compute each view's level (its longest chain of upstream views); null in or downstream of a cycle."""
    graph = build_view_graph(fleet)
    return (
        fleet.views.selectExpr("rel_oid AS node", "db_id")
        .join(graph.levels(), "node")
        .join(graph.edges.groupBy("node").count(), "node", "left")
        .selectExpr(
            "node AS view_oid",
            "db_id",
            "coalesce(count, 0) AS dependency_count",
            "level AS view_level",
        )
    )


def compute_table_view_impact(fleet: Fleet) -> DataFrame:
    """Compute each colocated table's direct and transitive dependent view counts and maximum dependency depth."""
    tables = fleet.tables.filter("is_colocated").selectExpr("rel_oid AS origin")
    readers = reads(fleet, "v").selectExpr("read_oid AS origin", "reader_oid AS node")
    reachable_views = build_view_graph(fleet).reach_in_passing(
        readers.join(tables, "origin", "semi")
    )
    return (
        reachable_views.unionByName(tables, allowMissingColumns=True)
        .groupBy(col("origin").alias("table_oid"))
        .agg(
            expr("count_if(hops = 1) AS direct_views"),
            expr("count(node) AS all_views"),
            expr("coalesce(max(hops), 0) AS max_hops"),
        )
    )


def find_blocking_matviews(fleet: Fleet, sources: DataFrame) -> DataFrame:
    """Find the materialized views that directly read a run's sources, given as ``(run_id, source_oid)``."""
    return (
        sources.join(
            reads(fleet, "m").withColumnRenamed("read_oid", "source_oid"), "source_oid"
        )
        .groupBy("run_id", "reader_oid", "schema_name", "rel_name")
        .count()
        .toDF("run_id", "matview_oid", "schema_name", "matview_name", "sources_read")
    )


class DependentViews:
    """The views that each run drops because they depend on its source tables, directly or transitively.

    :param sources: distinct ``(run_id, source_oid)`` pairs.
    :param graph: the result of ``build_view_graph`` for the fleet, if already available.
    """

    def __init__(self, fleet: Fleet, sources: DataFrame, graph: Graph | None = None):
        graph = graph or build_view_graph(fleet)
        readers = reads(fleet, "v").selectExpr(
            "read_oid AS source_oid", "reader_oid AS node"
        )
        reachable_views = graph.reach(
            sources.join(readers, "source_oid").selectExpr("run_id AS origin", "node")
        )
        self._fleet = fleet
        self._sources = sources
        self._names = fleet.views.selectExpr(
            "rel_oid AS view_oid", "schema_name", "rel_name AS view_name"
        )
        self._members = reachable_views.toDF("run_id", "view_oid", "hops")
        self._run_graph = graph.per_origin(reachable_views)

    def closure(self) -> DataFrame:
        """Return each run's dependent views, with the length of the shortest path to a source table."""
        return self._members.join(self._names, "view_oid").select(
            "run_id", "view_oid", "schema_name", "view_name", "hops"
        )

    @cached_property
    def ranks(self) -> DataFrame:
        """``Graph.ranks`` of the dependent views, scoped by run."""
        return self._run_graph.ranks()

    def describe(self, views: DataFrame) -> DataFrame:
        """Add names and sorted ``depends_on`` lists to rows of ``ranks``, keyed by ``(run_id, view_oid)``."""
        label = display_name(col("schema_name"), col("view_name"))
        depends_on = (
            self._run_graph.edges.join(
                self._names.withColumnRenamed("view_oid", "parent"), "parent"
            )
            .groupBy("scope", "node")
            .agg(sort_array(collect_set(label)).alias("depends_on"))
        )
        return (
            views.join(depends_on, ["scope", "node"], "left")
            .withColumn("depends_on", coalesce("depends_on", array()))
            .withColumnsRenamed({"scope": "run_id", "node": "view_oid"})
            .join(self._names, "view_oid")
        )

    def create_order(self) -> DataFrame:
        """Return the create and drop order of each run's views. Runs with a cycle produce no rows."""
        return self.describe(
            get_topological_order(self.ranks, self._run_graph.scope_rows)
        ).selectExpr(
            "run_id",
            "view_oid",
            "schema_name",
            "view_name",
            "position AS create_order",
            "total + 1 - position AS drop_order",
            "depends_on",
        )

    def cycles(self) -> DataFrame:
        """Return the views in or downstream of a cycle, each with its number of blocked dependencies."""
        blocked_views = (
            self._run_graph.levels()
            .filter("level IS NULL")
            .selectExpr("scope", "node AS parent")
        )
        return (
            self._run_graph.edges.join(blocked_views, ["scope", "parent"], "semi")
            .groupBy("scope", "node")
            .count()
            .toDF("run_id", "view_oid", "waits_for")
            .join(self._names, "view_oid")
            .select("run_id", "view_oid", "schema_name", "view_name", "waits_for")
        )

    def matviews_above(self) -> DataFrame:
        """Return the materialized views that read a dependent view and so prevent it from being dropped."""
        views = self._members.selectExpr("run_id", "view_oid AS read_oid", "view_oid")
        sources = self._sources.selectExpr(
            "run_id", "source_oid AS read_oid", "NULL AS view_oid"
        )
        return (
            views.union(sources)
            .join(reads(self._fleet, "m"), "read_oid")
            .groupBy("run_id", col("reader_oid").alias("matview_oid"))
            .agg(
                expr("count(view_oid) AS views_read"),
                expr("min(view_oid) AS first_view_oid"),
                expr("any(view_oid IS NULL) AS also_direct"),
            )
            .filter("views_read > 0")
        )
