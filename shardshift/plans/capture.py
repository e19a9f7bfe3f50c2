"""Convert raw schema dumps into one cleaned, rewritten DDL script per table and view.

Each dump is a single row that lists its own objects, so cleaning, splitting, owner resolution and
reassembly all happen within that row, without a shuffle. Only the run options require a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    element_at,
    exists,
    explode,
    expr,
    format_string,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from shardshift.functions import ddl, scripts
from shardshift.functions.arrays import group_by_owner, once
from shardshift.functions.names import display_name
from shardshift.functions.owners import build_name_lookup, table_owner, view_owner
from shardshift.functions.text import caseless

_IS_PER_OBJECT = "capture_mode <=> 'per-object'"
_OBJECT_KEY = ("run_id", "dump_id", "object_no", "schema_name")
_SECTION_PATTERN = r"(?s).{1,1000}+[^\n]*+\n?"
# An anchor is a prefilter token: a quote and the next word, or a dot and its surrounding words.
# Any reference to an object contains all anchors of the name form it uses (quoted or unquoted).
_ANCHOR_PATTERN = r'(?iu)(?=("[a-z0-9_]*+|(?<![a-z0-9_])[a-z0-9_]*+\.[a-z0-9_]*+))'


def with_run_options(dumps: DataFrame, runs: DataFrame) -> DataFrame:
    """Add the ``capture_mode`` and ``split_tablets`` of each dump's run; null if the run is unknown."""
    return dumps.join(
        runs.select("run_id", "capture_mode", "split_tablets"), "run_id", "left"
    )


def executable_statements(dumps: DataFrame) -> DataFrame:
    """Return the statements in each dump that an unprivileged role can run, numbered from 1."""
    statements = dumps.select(
        "dump_id", posexplode(_executable_statements()).alias("pos", "stmt")
    )
    verb = scripts.extract_verb(col("stmt"))
    return statements.select(
        "dump_id", expr("pos + 1 AS stmt_no"), verb.alias("verb"), "stmt"
    )


def resolve_statement_owners(dumps: DataFrame) -> DataFrame:
    """Return the table that owns each executable statement and the rule that matched it."""
    owners = transform(
        _executable_statements(),
        lambda statement: table_owner(statement, col("listed")),
    )
    named_owners = transform(
        owners,
        lambda owner: owner.withField("object", element_at("names", owner.object_no)),
    )
    return (
        _with_object_lookup(dumps)
        .select("dump_id", posexplode(named_owners))
        .selectExpr(
            "dump_id",
            "pos + 1 AS stmt_no",
            "coalesce(col.matched_by, 'none') AS matched_by",
            "col.object.*",
        )
    )


def build_table_scripts(dumps: DataFrame) -> DataFrame:
    """Concatenate each listed table's statements into one script, without rewriting them."""
    return _group_statements_by_object(dumps, table_owner).select(
        "dump_id",
        "schema_name",
        "rel_name",
        size("statements").alias("statement_count"),
        scripts.join_statements(col("statements")).alias("table_sql"),
    )


def extract_table_statements(dumps: DataFrame) -> DataFrame:
    """Return ``(run_id, schema_name, rel_name, statement)`` for each statement owned by a listed table."""
    per_table = _group_statements_by_object(dumps, table_owner)
    return per_table.select(
        "run_id", "schema_name", "rel_name", explode("statements").alias("statement")
    )


def extract_index_statements(dumps: DataFrame) -> DataFrame:
    """Return one row per CREATE INDEX statement of each table, numbered and named for progress reports."""
    per_table = _group_statements_by_object(
        dumps, table_owner, F.filter(_executable_statements(), ddl.creates_index)
    )
    return per_table.select(
        "*", size("statements").alias("index_total"), posexplode("statements")
    ).select(
        "run_id",
        "dump_id",
        "schema_name",
        "rel_name",
        expr("pos + 1 AS index_no"),
        "index_total",
        ddl.index_name(col("col")).alias("index_name"),
        ddl.creates_unique_index(col("col")).alias("is_unique"),
    )


def check_object_definitions(dumps: DataFrame) -> DataFrame:
    """Check whether each dump contains a CREATE statement for each of its listed objects (``is_defined``)."""

    def resolve_created_object(statement: Column, name_lookup: Column) -> Column:
        created_table = when(
            ddl.creates_table(statement), table_owner(statement, name_lookup)
        )
        return when(
            col("kind") == "view", view_owner(statement, name_lookup)
        ).otherwise(created_table)

    return _group_statements_by_object(dumps, resolve_created_object).selectExpr(
        "run_id",
        "kind",
        "schema_name",
        "rel_name",
        "size(statements) > 0 AS is_defined",
    )


def rewrite_backup_references(script: Column, objects: Column) -> Column:
    """Replace backup table references in a dump with live table names, processing the objects in order.

    The script is split into short sections at line boundaries, and a section is searched for an object only if it
    contains one of the object's anchors. If any name contains a newline, the whole script is one section.
    """

    def with_anchors(obj: Column) -> Column:
        name_forms = array(
            format_string('"%s"', obj.rel_name),
            display_name(obj.schema_name, obj.rel_name),
        )
        anchors = transform(
            name_forms, lambda name: caseless(regexp_extract(name, _ANCHOR_PATTERN, 1))
        )
        return obj.withField("anchors", anchors)

    def index_section(text: Column) -> Column:
        anchors = array_distinct(regexp_extract_all(text, lit(_ANCHOR_PATTERN), 1))
        return struct(text.alias("text"), transform(anchors, caseless).alias("anchors"))

    def rewrite_section(section: Column, obj: Column) -> Column:
        rewritten = ddl.replace_backup_references(
            section.text, obj.schema_name, obj.rel_name, obj.live_name
        )
        has_quoted, has_unquoted = (
            array_contains(section.anchors, obj.anchors[i]) for i in (0, 1)
        )
        return when(
            has_quoted | has_unquoted, once(rewritten, index_section)
        ).otherwise(section)

    def rewrite_script(backups: Column) -> Column:
        has_multiline_name = exists(
            backups,
            lambda obj: display_name(obj.schema_name, obj.rel_name).contains("\n"),
        )
        sections = when(has_multiline_name, array(script)).otherwise(
            regexp_extract_all(script, lit(_SECTION_PATTERN), 0)
        )
        return array_join(
            transform(
                sections,
                lambda text: aggregate(
                    backups, index_section(text), rewrite_section
                ).text,
            ),
            "",
        )

    return once(transform(objects, with_anchors), rewrite_script)


def capture_tables(dumps: DataFrame, *extra_columns: str) -> DataFrame:
    """Build each table's ``create_sql`` for the new layout and the ``post_sql`` to run after loading it.

    ``dumps`` holds table dumps passed through ``with_run_options``. A table absent from its dump gets the
    ``status`` ``missing``. In all ``capture_*`` functions, ``extra_columns`` may name dump columns and the
    object's raw ``statements``.
    """

    def rewrite_create_table(statement: Column) -> Column:
        rewritten = ddl.with_hash_keys(
            ddl.disable_colocation(statement, col("split_tablets"))
        )
        return ddl.with_new_object_names(rewritten)

    create_sql = scripts.join_statements(
        transform(F.filter("statements", ddl.creates_table), rewrite_create_table)
    )
    return _group_statements_by_object(
        dumps, table_owner, whole=expr(_IS_PER_OBJECT)
    ).select(
        *_OBJECT_KEY,
        "rel_name",
        expr("IF(size(statements) = 0, 'missing', 'ok') AS status"),
        create_sql.alias("create_sql"),
        scripts.join_statements(
            transform(_post_load_statements(), ddl.with_new_object_names)
        ).alias("post_sql"),
        *extra_columns,
    )


def capture_backups(dumps: DataFrame, *extra_columns: str) -> DataFrame:
    """Rebuild the ``post_sql`` of each resumed table from the dump of its backup.

    Indexes and constraints stayed with the backup when it was renamed, so their statements are
    rewritten to target the live table.
    """
    schema = col("schema_name")
    backup_name = col("rel_name")

    def retarget_to_live_table(statement: Column) -> Column:
        return ddl.with_new_object_names(
            ddl.replace_backup_references(
                statement, schema, backup_name, col("live_name")
            )
        )

    matching_objects = F.filter(
        "objects",
        lambda obj: obj.schema_name.eqNullSafe(schema)
        & obj.rel_name.eqNullSafe(backup_name),
    )
    return (
        _group_statements_by_object(dumps, table_owner, whole=expr(_IS_PER_OBJECT))
        .withColumns(
            {
                "live_name": matching_objects[0]["live_name"],
                "after_load": _post_load_statements(),
            }
        )
        .select(
            *_OBJECT_KEY,
            backup_name.alias("backup_name"),
            "live_name",
            scripts.join_statements(
                transform("after_load", retarget_to_live_table)
            ).alias("post_sql"),
            size("after_load").alias("statement_count"),
            *extra_columns,
        )
    )


def capture_views(dumps: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the ``view_sql`` that defines each view. Per-object dumps are cleaned but otherwise used in full."""
    cleaned_dump = when(expr(_IS_PER_OBJECT), scripts.remove_noise(col("sql_text")))
    view_sql = coalesce("whole_export", scripts.join_statements(col("statements")))
    return _group_statements_by_object(
        dumps.withColumn("whole_export", cleaned_dump), view_owner
    ).select(
        *_OBJECT_KEY,
        expr("rel_name AS view_name"),
        size("statements").alias("statement_count"),
        view_sql.alias("view_sql"),
        *extra_columns,
    )


def extract_view_statements(script: Column) -> Column:
    """Extract the CREATE VIEW statements from a saved script and make them idempotent."""
    return transform(
        F.filter(scripts.extract_executable_statements(script), ddl.creates_view),
        ddl.replacing_view,
    )


def extract_saved_view_statements(files: DataFrame) -> DataFrame:
    """Apply ``extract_view_statements`` to each ``view_*.sql`` file. A file with no views gets one ``no_view`` row."""
    return (
        files.filter(col("file_path").rlike(r"(?:\A|/)view_[^/]*\.sql\z"))
        .select(
            "run_id",
            "file_path",
            posexplode_outer(extract_view_statements(col("body"))),
        )
        .selectExpr(
            "run_id",
            "file_path",
            "coalesce(pos + 1, 0) AS stmt_no",
            "col AS stmt",
            "IF(pos IS NULL, 'no_view', 'ok') AS status",
        )
    )


def _executable_statements() -> Column:
    """Return a dump's executable statements, excluding any views included in a table dump."""
    script = when(col("kind") == "view", col("sql_text")).otherwise(
        scripts.remove_view_sections(col("sql_text"))
    )
    return scripts.extract_executable_statements(script)


def _with_object_lookup(dumps: DataFrame) -> DataFrame:
    """Add each dump's distinct object ``names`` and the name lookup built from them (``listed``)."""
    names = expr(
        "array_distinct(transform(objects, o -> struct(o.schema_name, o.rel_name)))"
    )
    return dumps.withColumn("names", names).withColumn(
        "listed", build_name_lookup(col("names"))
    )


def _post_load_statements() -> Column:
    return F.filter("statements", lambda statement: ~ddl.creates_table(statement))


def _group_statements_by_object(
    dumps: DataFrame,
    resolve_owner: Callable[[Column, Column], Column],
    statements: Column | None = None,
    whole: Column | None = None,
) -> DataFrame:
    """Return one row per dump and distinct listed object, with its name, ``object_no`` and ``statements``.

    Where ``whole`` is true, an object gets all of the dump's statements instead of only those it owns.
    """

    def assign_statements(dump_statements: Column) -> Column:
        by_owner = group_by_owner(
            dump_statements,
            lambda statement: resolve_owner(statement, col("listed")).object_no,
            col("names"),
        )
        return (
            by_owner
            if whole is None
            else when(whole, array_repeat(dump_statements, size("names"))).otherwise(
                by_owner
            )
        )

    statement_groups = once(
        _executable_statements() if statements is None else statements,
        assign_statements,
    )
    objects = zip_with(
        "names",
        statement_groups,
        lambda name, group: name.withField("statements", group),
    )
    exploded = _with_object_lookup(dumps).select(*dumps.columns, posexplode(objects))
    return exploded.selectExpr(*dumps.columns, "pos + 1 AS object_no", "col.*")
