"""Compare the script queries with a pure-Python reference implementation on full schema exports."""

from __future__ import annotations

from functools import cache

import pytest

from shardshift.plans import capture
from shardshift.queries import risks, scripts
from shardshift.queries.sql import expand_subqueries
from tests import script_rules as rules
from tests.support import (
    assert_rows,
    duck,
    create_df,
    get_physical_plan,
    read_records,
    collect_rows,
)

TABLE_EXPORT_KINDS = ("table", "backup")


class SchemaExport:
    """A schema export with its statements and their owning tables, as parsed by the reference implementation."""

    def __init__(self, dump: dict, run: dict):
        self.id = dump["dump_id"]
        self.run_id = dump["run_id"]
        self.kind = dump["kind"]
        self.text = dump["sql_text"] or ""
        self.tablets = run.get("split_tablets", 1)
        self.per_object = run.get("capture_mode") == "per-object"
        self.entries = [tuple(item.values()) for item in dump["objects"]]
        self.names = list(dict.fromkeys(entry[:2] for entry in self.entries))
        self.statements = rules.extract_runnable_statements(
            self.text, keep_views=self.kind == "view"
        )
        self.owners = [
            rules.resolve_owner_table(statement, self.names)
            for statement in self.statements
        ]


@cache
def exports(data_dir: str) -> list[SchemaExport]:
    runs_by_id = {
        run["run_id"]: run for run in read_records(data_dir, "migration_runs")
    }
    return [
        SchemaExport(dump, runs_by_id.get(dump["run_id"], {}))
        for dump in read_records(data_dir, "schema_dumps")
    ]


def get_exports_by_kind(data_dir: str, *kinds: str) -> list[SchemaExport]:
    return [export for export in exports(data_dir) if export.kind in kinds]


def get_owned_statements(
    export: SchemaExport, name: tuple, include_all: bool = False
) -> list[str]:
    return [
        statement
        for statement, (_, owner) in zip(export.statements, export.owners)
        if include_all or owner == name
    ]


def creates_table(statement: str) -> bool:
    return rules.starts(statement, "CREATE TABLE ")


def test_strip_restore_blocks(spark, data_dir):
    expected = [(e.id, *rules.drop_restore_blocks(e.text)) for e in exports(data_dir)]
    assert_rows(scripts.strip_restore_blocks(spark, data_dir), expected)


def test_strip_dump_noise(spark, data_dir):
    expected = [(e.id, *rules.drop_noise_lines(e.text)) for e in exports(data_dir)]
    assert_rows(scripts.strip_dump_noise(spark, data_dir), expected)


def test_strip_view_statements(spark, data_dir):
    expected = [
        (e.id, *rules.drop_views(e.text))
        for e in get_exports_by_kind(data_dir, *TABLE_EXPORT_KINDS)
    ]
    assert_rows(scripts.strip_view_statements(spark, data_dir), expected)


def test_executable_statements(spark, data_dir):
    expected = [
        (e.id, n, rules.first_word(s), s)
        for e in exports(data_dir)
        for n, s in enumerate(e.statements, 1)
    ]
    assert_rows(scripts.executable_statements(spark, data_dir), expected)


def test_statement_owner(spark, data_dir):
    expected = [
        (e.id, n, rule, *(owner or (None, None)))
        for e in get_exports_by_kind(data_dir, *TABLE_EXPORT_KINDS)
        for n, (rule, owner) in enumerate(e.owners, 1)
    ]
    assert {row[2] for row in expected} == {"create", "alter", "on", "mention", "none"}
    assert_rows(scripts.statement_owner(spark, data_dir), expected)


def test_partition_table_dump(spark, data_dir):
    expected = [
        (
            e.id,
            *name,
            len(get_owned_statements(e, name)),
            "\n\n".join(get_owned_statements(e, name)),
        )
        for e in get_exports_by_kind(data_dir, *TABLE_EXPORT_KINDS)
        for name in e.names
    ]
    assert_rows(scripts.partition_table_dump(spark, data_dir), expected)


def test_index_statements(spark, data_dir):
    expected = []
    for e in get_exports_by_kind(data_dir, *TABLE_EXPORT_KINDS):
        for name in e.names:
            index_ddls = [
                s
                for s in get_owned_statements(e, name)
                if rules.starts(s, "CREATE INDEX>", "CREATE UNIQUE INDEX>")
            ]
            for n, s in enumerate(index_ddls, 1):
                expected.append(
                    (
                        e.id,
                        *name,
                        n,
                        len(index_ddls),
                        rules.parse_index_name(s),
                        rules.starts(s, "CREATE UNIQUE"),
                    )
                )
    assert_rows(scripts.index_statements(spark, data_dir), expected)


def test_export_gaps(spark, data_dir):
    def has_definition(e, name) -> bool:
        return (
            name in map(rules.view_of, e.statements)
            if e.kind == "view"
            else any(map(creates_table, get_owned_statements(e, name)))
        )

    requested = {
        (e.run_id, e.kind, *name) for e in exports(data_dir) for name in e.names
    }
    defined = {
        (e.run_id, e.kind, *name)
        for e in exports(data_dir)
        for name in e.names
        if has_definition(e, name)
    }
    required_objects_sql = """
        FROM (SELECT run_id, IF(resuming, 'backup', 'table'), schema_name, source_name FROM {{_planned}}
              UNION ALL SELECT run_id, 'view', schema_name, view_name FROM {{dependent_view_closure}})
        SEMI JOIN schema_dumps USING (run_id)"""
    gaps = (
        set(duck(data_dir).sql(expand_subqueries(required_objects_sql)).fetchall())
        - defined
    )
    assert gaps
    expected = [
        (*gap, "not_in_script" if gap in requested else "not_requested") for gap in gaps
    ]
    assert_rows(risks.export_gaps(spark, data_dir), expected)


def test_rewrite_storage_options(spark, data_dir):
    expected = [
        (e.id, n, rules.squeeze(rules.rewrite_storage_clauses(definition, e.tablets)))
        for e in exports(data_dir)
        for n, definition in enumerate(rules.definitions(e.text), 1)
    ]
    result_df = scripts.rewrite_storage_options(spark, data_dir)
    assert_rows(result_df.drop("ddl"), expected)
    assert all(
        rules.squeeze(ddl) == normalized_ddl
        for *_, ddl, normalized_ddl in collect_rows(result_df)
    )


def test_primary_key_to_hash(spark, data_dir):
    expected = [
        (e.id, *rules.rewrite_hash_keys(e.text))
        for e in get_exports_by_kind(data_dir, "table")
    ]
    assert_rows(scripts.primary_key_to_hash(spark, data_dir), expected)


def test_suffix_object_names(spark, data_dir):
    expected = [
        (e.id, *rules.rewrite_object_names(e.text))
        for e in get_exports_by_kind(data_dir, *TABLE_EXPORT_KINDS)
    ]
    assert_rows(scripts.suffix_object_names(spark, data_dir), expected)


def test_rename_backup_references(spark, data_dir):
    expected = []
    for e in get_exports_by_kind(data_dir, "backup"):
        text = e.text
        for entry in e.entries:
            text = rules.retarget_references(text, *entry)
        expected.append((e.id, text, text != e.text))
    assert_rows(scripts.rename_backup_references(spark, data_dir), expected)


@pytest.mark.parametrize("odd_name", ["ΟΔΟΣ é", "two\nlines"])
def test_chained_renames_apply_in_order_on_large_export(spark, odd_name):
    entries = [
        ("s", odd_name, "t0"),
        *(("s", f"t{n}", f"t{n + 1}") for n in range(0, 40) if n % 5 < 4),
    ]
    entries += [(None, "t4", "never"), ("s", "t9", None), ("s", "t14", "t14")]
    text = "".join(
        f'ON S.{old.upper()} x_s.{old} "s"."{old}"\n-- "{old}";\n'
        for _, old, _ in entries * 20
    )
    schema = "text string, objects array<struct<schema_name: string, rel_name: string, live_name: string>>"
    export_df = create_df(spark, schema, [(text, entries)])
    for entry in entries:
        text = rules.retarget_references(text, *entry)
    assert_rows(
        export_df.select(
            capture.rewrite_backup_references(export_df.text, export_df.objects)
        ),
        [(text,)],
    )


def test_capture_table_ddl(spark, data_dir):
    expected = []
    for e in get_exports_by_kind(data_dir, "table"):
        for name in e.names:
            statements = get_owned_statements(e, name, e.per_object)
            create_ddls = [
                rules.rewrite_hash_keys(rules.rewrite_storage_clauses(s, e.tablets))[0]
                for s in statements
                if creates_table(s)
            ]
            post_ddls = [s for s in statements if not creates_table(s)]
            create_sql, post_sql = (
                "\n\n".join(rules.rewrite_object_names(s)[0] for s in ddls)
                for ddls in (create_ddls, post_ddls)
            )
            expected.append(
                (
                    e.id,
                    *name,
                    "ok" if statements else "missing",
                    rules.squeeze(create_sql),
                    post_sql,
                )
            )
    assert_rows(scripts.capture_table_ddl(spark, data_dir).drop("create_sql"), expected)


def test_capture_resume_ddl(spark, data_dir):
    expected = []
    for e in get_exports_by_kind(data_dir, "backup"):
        for name in e.names:
            entry = next(entry for entry in e.entries if entry[:2] == name)
            post_ddls = [
                rules.retarget_references(s, *entry)
                for s in get_owned_statements(e, name, e.per_object)
                if not creates_table(s)
            ]
            expected.append(
                (
                    e.id,
                    *entry,
                    "\n\n".join(rules.rewrite_object_names(s)[0] for s in post_ddls),
                    len(post_ddls),
                )
            )
    assert_rows(scripts.capture_resume_ddl(spark, data_dir), expected)


def test_capture_view_ddl(spark, data_dir):
    expected = []
    for e in get_exports_by_kind(data_dir, "view"):
        views = [rules.view_of(s) for s in e.statements]
        for name in e.names:
            view_ddls = [s for s, view in zip(e.statements, views) if view == name]
            expected.append(
                (
                    e.id,
                    *name,
                    len(view_ddls),
                    (
                        rules.drop_noise_lines(e.text)[0]
                        if e.per_object
                        else "\n\n".join(view_ddls)
                    ),
                )
            )
    assert_rows(scripts.capture_view_ddl(spark, data_dir), expected)


def test_view_recreate_statements(spark, data_dir):
    expected = []
    for file in read_records(data_dir, "work_files"):
        key, filename = (file["run_id"], file["file_path"]), file[
            "file_path"
        ].rpartition("/")[2]
        if filename.startswith("view_") and filename.endswith(".sql"):
            view_ddls = []
            for statement in rules.extract_runnable_statements(
                file["body"], keep_views=True
            ):
                if (cursor := rules.Cursor(statement)).take("CREATE VIEW>"):
                    view_ddls.append("CREATE OR REPLACE VIEW" + statement[cursor.at :])
                elif cursor.take("CREATE OR REPLACE VIEW>"):
                    view_ddls.append(statement)
            expected += [(*key, n, s, "ok") for n, s in enumerate(view_ddls, 1)] or [
                (*key, 0, None, "no_view")
            ]
    assert_rows(scripts.view_recreate_statements(spark, data_dir), expected)


def test_export_is_cleaned_once_without_python_udfs_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(scripts.partition_table_dump(spark, sample_dir))
    assert plan.count("set_config") == 1
    assert "Python" not in plan and "hashpartitioning" not in plan
