"""Tests for work folders and risk reports, using small databases with hand-computed expected results."""

from __future__ import annotations

import json
import re

import pytest

from shardshift.plans import manifests, risks, work_folders
from shardshift.plans.fleet_plan import FleetPlan
from shardshift.queries import planning
from shardshift.queries import risks as risk_queries
from shardshift.queries.sql import load_query_sql
from tests.support import assert_rows, duck, create_fleet, create_df, collect_rows
from tests.test_script_queries import exports, get_owned_statements

LONG_NAME = "é" * 31
CREATE_A = f"""
    CREATE TABLE s.a (x int PRIMARY KEY, CONSTRAINT Positive CHECK (x > 0), y text DEFAULT 'CONSTRAINT quoted');
    create unique index concurrently if not exists "My ""Index" on s.a (y);
    CREATE INDEX {LONG_NAME}éx ON s.a (x);
    CREATE TRIGGER audit AFTER INSERT ON s.a EXECUTE FUNCTION f();"""


def run(run_id: int, tables: str, **overrides) -> dict:
    defaults = dict(
        db_id=1,
        db_colocated=True,
        do_execute=True,
        copy_threads=4,
        batch_size=32,
        no_analyze=False,
    )
    return (
        dict(
            run_id=run_id,
            table_args=[tables],
            work_dir="/w",
            split_tablets=2,
            **defaults,
        )
        | overrides
    )


def make_relation_row(
    oid: int, name: str, kind: str = "r", colocated: bool | None = True
) -> tuple:
    return oid, 1, "s", name, kind, colocated, 1, 5, -oid


def make_listing_rows(*names: str) -> list[tuple]:
    return [("s", name, None) for name in names]


@pytest.fixture(scope="module")
def plan(spark) -> FleetPlan:
    """Run 1 migrates a table whose two dependent views share a file stem, run 2 resumes, and run 3 lacks an export."""
    manifest = json.dumps(
        {
            "views_create_order": [
                {"schema": "s", "name": "old", "ddl_file": "/w/old.sql"}
            ]
        }
    )
    views_ddl = 'CREATE VIEW s."v w" AS SELECT 1; CREATE VIEW s.v_w AS SELECT 2;'
    indexes = {
        10: ('My "Index', 1),
        11: (LONG_NAME, 1),
        12: ("audit", 1),
        13: ("j", 3),
        14: ("k", 3),
        15: ("by_hand", 2),
    }
    fleet = create_fleet(
        spark,
        cat_relations=[
            *(
                make_relation_row(1, "a"),
                make_relation_row(2, "b", colocated=False),
                make_relation_row(3, "b_colocated_bak"),
                make_relation_row(4, "c"),
            ),
            *(
                make_relation_row(5, "v w", "v", None),
                make_relation_row(6, "v_w", "v", None),
            ),
            *(make_relation_row(oid, name, "i") for oid, (name, _) in indexes.items()),
        ],
        cat_depends=[
            *(
                (-view_oid, "pg_rewrite", ref_oid, "pg_class", 1, "n")
                for view_oid, ref_oid in ((5, 1), (6, 5))
            ),
            *(
                (oid, "pg_class", table_oid, "pg_class", n, "a")
                for oid, (_, table_oid) in indexes.items()
                for n in (1, 2)
            ),
        ],
        cat_constraints=[
            (oid, name, kind, table_oid, None, None)
            for oid, name, kind, table_oid in (
                (20, "a_pkey", "p", 1),
                (21, "positive", "c", 1),
                (22, "quoted", "c", 1),
            )
        ]
        + [(23, "b_pkey", "p", 3, None, None)],
        cat_table_objects=[
            (30, 1, "trigger", "audit"),
            (31, 1, "policy", "audit"),
            (32, 4, "policy", "of_stopped"),
        ],
        migration_runs=[
            run(1, "s.a", capture_mode="per-object"),
            run(2, "s.b"),
            run(3, "s.a, s.c"),
        ],
        schema_dumps=[
            (1, 1, "table", "CREATE TABLE s.a (outdated int);", make_listing_rows("a")),
            (2, 1, "table", CREATE_A, make_listing_rows("a")),
            *(
                (3 + n, 1, "view", views_ddl.split("; ")[n], make_listing_rows(name))
                for n, name in enumerate(("v w", "v_w"))
            ),
            (
                5,
                2,
                "backup",
                "CREATE INDEX J ON s.b_colocated_bak (x);",
                [("s", "b_colocated_bak", "b")],
            ),
            (6, 3, "table", CREATE_A, make_listing_rows("a", "c")),
        ],
        work_files=[
            (2, "/w/manifest.json", None, manifest),
            (2, "/w/old.sql", None, "CREATE VIEW s.old AS SELECT 0"),
        ],
    )
    return FleetPlan(fleet)


def test_rewritten_work_folder_preserves_all_views_for_retry(
    spark, plan, tmp_path, caplog
):
    folders = work_folders.WorkFolders(plan)
    root = str(tmp_path)
    runs = folders.write(root)
    assert_rows(folders.missing, [(3, 2, "s", "c")])
    assert "s.c of run 3" in caplog.text
    written_paths = sorted(tmp_path.glob("*/*"))
    (tmp_path / "1" / "manifest.json").write_text("outdated")
    work_folders.write_plans(plan, runs, root)
    assert sorted(tmp_path.glob("*/*")) == written_paths and {
        path.parent.name for path in written_paths
    } == {"1", "2"}

    scripts = {
        row[:3]: row[5].strip()
        for row in collect_rows(work_folders.read_scripts(runs, root))
    }
    assert "Positive_n" in scripts.pop(
        (1, "create", 1)
    ) and "CREATE TRIGGER" in scripts.pop((1, "post", 1))
    assert scripts == {
        (1, "view", 1): 'CREATE VIEW s."v w" AS SELECT 1',
        (1, "view", 2): "CREATE VIEW s.v_w AS SELECT 2;",
        (2, "post", 1): "CREATE INDEX J_n ON s.b (x);",
        (2, "view", 1): "CREATE VIEW s.old AS SELECT 0",
    }

    file_rows = [
        (int(path.parent.name), str(path), path.read_text(encoding="utf-8"))
        for path in written_paths
    ]
    retry_runs = create_df(
        spark, "run_id long, work_dir string", [(n, f"{root}/{n}") for n in (1, 2)]
    )
    previous_manifests = manifests.PreviousManifests(
        retry_runs,
        create_df(spark, "run_id long, file_path string, body string", file_rows),
    )
    assert_rows(
        previous_manifests.views().select("run_id", "view_name"),
        [(1, "v w"), (1, "v_w"), (2, "old")],
    )


@pytest.mark.parametrize(
    "tail", [', "dry_run": false', ', "complete": true', ', "manifest": {}']
)
def test_manifest_with_trailing_json_members_is_ignored(spark, tail):
    body = (
        json.dumps(
            {
                "views_create_order": [
                    {"schema": "s", "name": "v", "ddl_file": "/w/v.sql"}
                ]
            }
        )
        + tail
    )
    files = [(1, "/w/manifest.json", None, body), (1, "/w/v.sql", None, "")]
    fleet = create_fleet(spark, migration_runs=[run(1, "a")], work_files=files)
    assert_rows(manifests.PreviousManifests(fleet.runs, fleet.files).views(), [])


def test_uncaptured_objects_are_identified_by_kind_and_catalog_name(plan):
    expected = [
        *(
            (1, 1, "index", 12, "audit"),
            (1, 1, "constraint", 22, "quoted"),
            (1, 1, "policy", 31, "audit"),
        ),
        *((2, 2, "index", 14, "k"), (2, 2, "constraint", 23, "b_pkey")),
    ]
    assert_rows(risks.find_uncaptured_objects(plan), expected)


def test_index_name_collisions_cover_constraints_case_folding_and_other_relations(
    spark,
):
    script = f"""
        CREATE TABLE s.t (x int, CONSTRAINT pk_n PRIMARY KEY (x), CONSTRAINT no_index_n CHECK (x > 0));
        ALTER TABLE ONLY s.t ADD CONSTRAINT u_n UNIQUE (x);
        CREATE INDEX u ON s.t (x); CREATE INDEX Foo ON s.t (x); CREATE INDEX "Bar" ON s.t (x);
        CREATE INDEX free ON s.t (x); CREATE INDEX {LONG_NAME}x ON s.t (x);"""
    fleet = create_fleet(
        spark,
        cat_relations=[
            make_relation_row(1, "foo_n", "S"),
            make_relation_row(2, "bar_n"),
            (3, 2, "s", "free_n", "i", None, 0, 0, 0),
        ],
        migration_runs=[run(1, "s.t")],
        schema_dumps=[(1, 1, "table", script, make_listing_rows("t"))],
    )
    expected = [
        *(("pk_n", "pk_n", "already_suffixed"), ("u_n", "u_n", "already_suffixed")),
        *(
            ("u", "u_n", "taken"),
            ("foo", "foo_n", "taken"),
            (f"{LONG_NAME}x", f"{LONG_NAME}x", "too_long"),
        ),
    ]
    assert_rows(
        risks.find_index_name_collisions(fleet).select(
            "index_name", "new_name", "reason"
        ),
        expected,
    )


def test_dry_and_rejected_runs_do_not_merge_conflict_queues(spark):
    runs = [
        run(1, "s.a"),
        run(2, "s.b"),
        run(3, "s.a, s.b", do_execute=False),
        run(4, "s.a, s.b, s.no"),
        run(5, "s.b"),
    ]
    fleet = create_fleet(
        spark,
        cat_relations=[make_relation_row(1, "a"), make_relation_row(2, "b")],
        migration_runs=runs,
    )
    assert_rows(
        risks.build_conflict_queues(FleetPlan(fleet)),
        [(1, 1, 1, 1), (2, 2, 1, 2), (5, 2, 2, 2)],
    )


def test_sample_fleet_has_scripts_for_all_planned_objects(spark, sample_dir, tmp_path):
    latest_exports = {
        (e.run_id, e.kind, *name): e
        for e in sorted(exports(sample_dir), key=lambda e: e.id)
        for name in e.names
    }
    tables = duck(sample_dir).sql(load_query_sql("migration_plan"))
    expected, missing, ddl_by_table = [], [], {}
    for table in (dict(zip(tables.columns, row)) for row in tables.fetchall()):
        run_id, table_key = table["run_id"], (
            table["load_order"],
            table["schema_name"],
            table["rel_name"],
        )
        kind, name = (
            ("backup", table["backup_name"])
            if table["resuming"]
            else ("table", table["rel_name"])
        )
        export = latest_exports.get((run_id, kind, table_key[1], name))
        statements = (
            get_owned_statements(export, (table_key[1], name), export.per_object)
            if export
            else []
        )
        ddl_by_table[run_id, table["rel_oid"]] = " ".join(statements)
        missing += [(run_id, "missing", *table_key)] * (
            not statements and not table["resuming"]
        )
        expected += [
            (run_id, script_kind, *table_key)
            for script_kind in ("create", "post")[table["resuming"] :]
        ]
    views = duck(sample_dir).sql(load_query_sql("migration_plan_views"))
    expected += views.select(
        "run_id, 'view', create_order, schema_name, view_name"
    ).fetchall()
    blocked_run_ids = {row[0] for row in missing}

    result_df = planning.prepare_work_folders(spark, sample_dir, str(tmp_path))
    expected = [(*row, False) for row in expected if row[0] not in blocked_run_ids] + [
        (*row, True) for row in missing
    ]
    assert_rows(
        result_df.selectExpr(*result_df.columns[:5], "script IS NULL"), expected
    )

    uncaptured_rows = collect_rows(risk_queries.uncaptured_objects(spark, sample_dir))
    assert uncaptured_rows and blocked_run_ids.isdisjoint(
        row[0] for row in uncaptured_rows
    )
    for run_id, rel_oid, kind, _, name in uncaptured_rows:
        assert not re.search(
            rf'(?i:{kind}) "{re.escape(name)}" ', ddl_by_table[run_id, rel_oid]
        )
