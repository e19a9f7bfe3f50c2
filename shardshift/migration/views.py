"""Find, save and recreate the catalog views that depend on the tables being migrated."""

from __future__ import annotations

import json
import logging
import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from dataclasses import asdict
from graphlib import CycleError, TopologicalSorter

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from shardshift.errors import MigrationError, PlanValidationError
from shardshift.functions.sql import quote_identifier
from shardshift.migration.plan import PlannedView
from shardshift.session import run_concurrently
from shardshift.sources.files import read_text, write_text
from shardshift.sources.warehouse import Table

log = logging.getLogger(__name__)

# Matches references to session catalog tables and views in an analyzed query plan.
_PLAN_TABLE_REFERENCE = re.compile(
    r"SubqueryAlias spark_catalog\.`?(\w+)`?\.`?(\w+)`?$", re.MULTILINE
)
_VIEW_TEXT_MARKER = "\nView Text: "
_ENTRY_MARK = "-- "
_SAVED_HEAD = "CREATE OR REPLACE VIEW "


def topological_sort(dependencies: Mapping[str, Collection[str]]) -> list[str]:
    """Return the names in FIFO topological order, breaking ties by name. Ignore dependencies outside the mapping."""
    names = sorted(dependencies)
    sorter = TopologicalSorter(dict.fromkeys(names, ()))
    for name in names:
        sorter.add(name, *(dependencies.keys() & dependencies[name]) - {name})
    try:
        return list(sorter.static_order())
    except CycleError as error:
        raise PlanValidationError(
            f"These depend on each other in a cycle: {', '.join(error.args[1][1:])}"
        ) from None


def capture_views(
    spark: SparkSession,
    tables: Collection[str],
    schemas: Iterable[str],
    work_dir: str,
    known: Iterable[PlannedView] = (),
) -> list[PlannedView]:
    """Save the DDL of each view in ``schemas`` that depends on ``tables``, and return the views in creation order.

    Views ``known`` from an interrupted run keep their previously saved definitions.
    """
    planned_views = {str(view): view for view in known}
    candidates = [
        view
        for view in _find_candidate_views(spark, tables, schemas)
        if str(view) not in planned_views
    ]
    deps_by_view = {
        view: deps
        for view, deps in zip(candidates, run_concurrently(spark, _reads, candidates))
        if deps.intersection(tables)
    }
    view_names = planned_views.keys() | set(map(str, deps_by_view))

    def capture_view(view: Table) -> PlannedView:
        details = view.describe().details
        [(statement,)] = spark.sql(f"SHOW CREATE TABLE {view.sql}").collect()
        planned_view = PlannedView(
            view.schema,
            view.name,
            depends_on=sorted(deps_by_view[view] & view_names),
            ddl_file=f"view_{view}.sql",
            namespace=details.get(
                "view_catalog_and_namespace", quote_identifier(view.schema)
            ),
            settings=details.get("view_creation_spark_configuration", {}),
            statement=_SAVED_HEAD + statement.removeprefix("CREATE VIEW "),
        )
        save_definition(spark, planned_view, work_dir)
        return planned_view

    planned_views |= {
        str(view): view for view in run_concurrently(spark, capture_view, deps_by_view)
    }
    return [
        planned_views[name]
        for name in topological_sort(
            {name: set(view.depends_on) for name, view in planned_views.items()}
        )
    ]


def save_definition(spark: SparkSession, view: PlannedView, work_dir: str) -> None:
    """Write the view's DDL file, with metadata in a header comment so it can be recovered without the manifest."""
    metadata = {
        name: value for name, value in asdict(view).items() if name != "statement"
    }
    write_text(
        spark,
        f"{work_dir}/{view.ddl_file}",
        f"{_ENTRY_MARK}{json.dumps(metadata)}\n{view.statement}",
    )


def parse_view_file(text: str) -> PlannedView | None:
    """Parse the contents of a DDL file written by ``save_definition``. Return None if they are malformed."""
    header, _, statement = text.partition("\n")
    try:
        view = PlannedView(
            **json.loads(header.removeprefix(_ENTRY_MARK)), statement=statement
        )
    except (TypeError, ValueError):
        return None
    return view if statement.startswith(_SAVED_HEAD) else None


def load_definition(spark: SparkSession, view: PlannedView, work_dir: str) -> str:
    """Read and validate the idempotent ``CREATE OR REPLACE VIEW`` statement in the view's DDL file."""
    text = read_text(spark, f"{work_dir}/{view.ddl_file}") or ""
    statement = text.partition("\n")[2] if text.startswith(_ENTRY_MARK) else text
    is_truncated = (
        statement.strip() != view.statement.strip()
        and view.statement.startswith(statement)
    )
    if is_truncated or not statement.startswith(_SAVED_HEAD):
        raise MigrationError(
            f"{work_dir}/{view.ddl_file} does not hold the definition of {view}"
        )
    return statement


def recreate_view(spark: SparkSession, view: PlannedView, work_dir: str) -> None:
    """Recreate the view with its original namespace and settings, in a new session to avoid altering the caller's."""
    session = spark.newSession()
    for setting, value in view.settings.items():
        if session.conf.isModifiable(setting):
            session.conf.set(setting, value)
    session.sql(f"USE {view.namespace}")
    session.sql(load_definition(spark, view, work_dir))


def _find_candidate_views(
    spark: SparkSession, tables: Collection[str], schemas: Iterable[str]
) -> list[Table]:
    """Find views whose SQL mentions any of ``tables``, directly or transitively, using one query per schema."""
    views_by_token = defaultdict(list)
    for schema in schemas:
        tables_df = spark.sql(
            f"SHOW TABLE EXTENDED IN {quote_identifier(schema)} LIKE '*'"
        ).filter("NOT isTemporary")
        for view in tables_df.filter(
            col("information").contains(_VIEW_TEXT_MARKER)
        ).collect():
            for token in set(
                re.findall(
                    r"\w+", view.information.partition(_VIEW_TEXT_MARKER)[2].lower()
                )
            ):
                views_by_token[token].append(Table(spark, schema, view.tableName))

    # IDENTIFIER() can build any name dynamically, so every view that uses it is a candidate.
    search_names = ["identifier", *(table.rpartition(".")[2] for table in tables)]
    candidates = {}
    for name in search_names:
        matching_views = views_by_token.pop(name, [])
        search_names += [view.name.lower() for view in matching_views]
        candidates |= {str(view): view for view in matching_views}
    return list(candidates.values())


def _reads(view: Table) -> set[str]:
    """Return the view's transitive dependencies from its analyzed plan, since Spark does not track them."""
    try:
        [(plan,)] = view.spark.sql(
            f"EXPLAIN EXTENDED SELECT * FROM {view.sql}"
        ).collect()
    except AnalysisException as error:
        log.warning("Leaving the broken view %s alone: %s", view, error.getCondition())
        return set()
    return {
        f"{schema}.{name}".lower()
        for schema, name in _PLAN_TABLE_REFERENCE.findall(plan)
    } - {str(view)}
