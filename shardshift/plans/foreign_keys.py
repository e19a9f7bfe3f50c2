"""Foreign key dependencies among a run's tables and with the rest of their database.

Foreign keys follow a table when it is renamed, so a resumed table's keys are found on its backup.
Lookups therefore start from ``sources``, the distinct ``(run_id, source_oid)`` pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shardshift.functions.names import display_name
from shardshift.operators.graph import Graph, get_topological_order
from shardshift.operators.numbering import add_row_numbers
from shardshift.sources.fleet import Fleet
from shardshift.workspace import materialize


def foreign_keys(fleet: Fleet) -> DataFrame:
    """Return ``(con_oid, conname, child_oid, parent_oid)`` for every foreign key."""
    return fleet.constraints.filter("contype = 'f'").selectExpr(
        "con_oid", "conname", "conrelid AS child_oid", "confrelid AS parent_oid"
    )


def find_inbound_foreign_keys(fleet: Fleet, sources: DataFrame) -> DataFrame:
    """Find foreign keys that reference a run's sources from outside the run and would block dropping its backups."""
    child_names = fleet.relations.select(
        col("rel_oid").alias("child_oid"),
        display_name(col("schema_name"), col("rel_name")).alias("child_name"),
    )
    return (
        _get_referencing_keys(fleet, sources)
        .join(_rename_source_oid(sources, "child_oid"), ["run_id", "child_oid"], "anti")
        .join(child_names, "child_oid", "left")
        .select("run_id", "con_oid", "conname", "child_oid", "child_name", "parent_oid")
    )


def find_internal_foreign_keys(fleet: Fleet, sources: DataFrame) -> DataFrame:
    """Find foreign keys whose child and parent tables are both sources of the same run."""
    outbound_keys = _rename_source_oid(sources, "child_oid").join(
        foreign_keys(fleet), "child_oid"
    )
    return outbound_keys.join(
        _rename_source_oid(sources, "parent_oid"), ["run_id", "parent_oid"], "semi"
    )


def find_required_tables(fleet: Fleet, sources: DataFrame) -> DataFrame:
    """Find the tables a run must add, transitively, to eliminate all inbound foreign keys."""
    relations = fleet.relations.selectExpr(
        "rel_oid AS node", "db_id", "schema_name", "rel_name", "is_colocated"
    )
    edges = _get_foreign_key_edges(fleet)
    # Include child tables missing from the catalog. They inherit a parent's db_id for partition locality.
    endpoints = edges.selectExpr(
        "node", "explode(array(node, parent)) AS rel_oid"
    ).join(fleet.relations, "rel_oid", "left")
    child_nodes = endpoints.groupBy("node").agg(
        expr("min(db_id) AS db_id"),
        expr("min(xxhash64(schema_name)) FILTER (WHERE rel_oid = node) AS schema"),
    )
    start_nodes = _get_referencing_keys(fleet, sources).selectExpr(
        "run_id AS origin", "child_oid AS node"
    )
    return (
        Graph.build(child_nodes, edges, near=["db_id", "schema"])
        .reach(start_nodes)
        .join(sources.toDF("origin", "node"), ["origin", "node"], "anti")
        .join(relations, "node", "left")
        .selectExpr(
            "origin AS run_id",
            "node AS rel_oid",
            "hops",
            "schema_name",
            "rel_name",
            "is_colocated",
        )
    )


def find_migration_groups(fleet: Fleet) -> DataFrame:
    """Group colocated tables into connected components by foreign key, with table and row counts per group."""
    tables = fleet.tables.filter("is_colocated").selectExpr(
        "rel_oid AS node", "db_id", "schema_name", "live_rows"
    )
    components = Graph.build(
        tables, _get_foreign_key_edges(fleet), near=["db_id", "schema_name"]
    ).components()
    totals = (
        components.join(tables, "node")
        .groupBy("component")
        .agg(
            expr("count(*) AS group_tables"),
            expr("coalesce(sum(live_rows), 0) AS group_rows"),
        )
    )
    return components.join(materialize(totals, "groups"), "component").selectExpr(
        "node AS rel_oid", "component AS group_oid", "group_tables", "group_rows"
    )


class LoadOrder:
    """Topological load order of each run's planned tables, with parent tables before their children."""

    def __init__(self, fleet: Fleet, planned_tables: DataFrame):
        children = planned_tables.selectExpr(
            "run_id", "source_oid AS child_oid", "rel_oid AS node"
        )
        parents = planned_tables.selectExpr(
            "run_id", "source_oid AS parent_oid", "rel_oid AS parent"
        )
        cross_table_keys = foreign_keys(fleet).filter("child_oid != parent_oid")
        edges = children.join(cross_table_keys, "child_oid").join(
            parents, ["run_id", "parent_oid"]
        )
        nodes = planned_tables.selectExpr("run_id", "rel_oid AS node", "schema_name")
        self._graph = Graph.build(
            nodes, edges, near=["run_id", "schema_name"], scope="run_id"
        )
        self.ranks = self._graph.ranks()

    def numbered(self, planned_tables: DataFrame) -> DataFrame:
        """Add ``load_order`` and ``table_total``. Each input run must be acyclic and include all its planned tables."""
        ranks = self.ranks.selectExpr("scope AS run_id", "node AS rel_oid", "rank")
        ranked = planned_tables.join(ranks, ["run_id", "rel_oid"])
        numbered = add_row_numbers(
            ranked, ["run_id"], ["rank"], at_most=self._graph.scope_rows
        )
        return numbered.withColumnsRenamed(
            {"position": "load_order", "total": "table_total"}
        ).drop("rank")

    def tables(self) -> DataFrame:
        """Return each run's tables numbered from 1 in load order, excluding runs with a foreign key cycle."""
        parent_counts = self._graph.edges.groupBy("scope", "node").count()
        return (
            get_topological_order(self.ranks, self._graph.scope_rows)
            .join(parent_counts, ["scope", "node"], "left")
            .selectExpr(
                "scope AS run_id",
                "node AS rel_oid",
                "position AS load_order",
                "coalesce(count, 0) AS parent_count",
                "level AS load_level",
                "total AS table_total",
            )
        )


def _get_foreign_key_edges(fleet: Fleet) -> DataFrame:
    return foreign_keys(fleet).selectExpr("parent_oid AS parent", "child_oid AS node")


def _get_referencing_keys(fleet: Fleet, sources: DataFrame) -> DataFrame:
    return _rename_source_oid(sources, "parent_oid").join(
        foreign_keys(fleet), "parent_oid"
    )


def _rename_source_oid(sources: DataFrame, new_name: str) -> DataFrame:
    return sources.withColumnRenamed("source_oid", new_name)
