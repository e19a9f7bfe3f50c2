"""Tests for planning fresh, resumed and rejected runs against a small hand-written database."""

from __future__ import annotations

import json

import pytest

from shardshift.plans import work_folders
from shardshift.plans.fleet_plan import FleetPlan
from shardshift.plans.schedule import build_execution_steps
from tests.support import assert_rows, create_fleet, collect_rows

# (OID, name, relkind, is colocated, row count)
RELATIONS = [
    (1, "orders", "r", True, 100_000),
    (2, "customers", "r", True, 0),
    (3, "open_orders", "v", None, None),
    (4, "late_orders", "v", None, None),
    (5, "events", "r", False, 3),
    (6, "events_colocated_bak", "r", True, 9),
]
TABLES_BY_RUN = {
    1: "orders, customers",
    2: "events",
    3: "customers",
    4: "events;orders;customers",
    5: "events",
}


@pytest.fixture(scope="module")
def plan(spark) -> FleetPlan:
    options = dict(
        db_id=1,
        db_colocated=True,
        do_execute=True,
        copy_threads=4,
        batch_size=32,
        no_analyze=False,
    )
    manifest = json.dumps(
        {
            "views_create_order": [
                {"schema": "public", "name": "recent", "ddl_file": "/w/v.sql"}
            ]
        }
    )
    fleet = create_fleet(
        spark,
        cat_relations=[
            (oid, 1, "public", name, kind, colocated, 1, n, -oid)
            for oid, name, kind, colocated, n in RELATIONS
        ],
        cat_attributes=[dict(attrelid=6, attnum=1, stats=(0.0, 8))],
        cat_constraints=[(1, "placed_by", "f", 1, 2, [1])],
        cat_depends=[
            (-view, "pg_rewrite", referenced, "pg_class", 1, "n")
            for view, referenced in ((3, 1), (4, 3))
        ],
        migration_runs=[
            dict(run_id=n, table_args=[names], work_dir="/w", **options)
            for n, names in TABLES_BY_RUN.items()
        ],
        work_files=[(2, "/w/manifest.json", None, manifest), (2, "/w/v.sql", None, "")],
    )
    return FleetPlan(fleet)


def test_builds_execution_steps_for_each_run(plan):
    steps = sorted(collect_rows(build_execution_steps(plan)))

    def format_steps(run_id: int) -> str:
        return ", ".join(
            f"{action} {name}"
            for step_run_id, _, action, _, name in steps
            if step_run_id == run_id
        )

    assert format_steps(1) == (
        "drop_view late_orders, drop_view open_orders, "
        "rename customers, create_shell customers, post_create customers, verify customers, drop_backup customers, "
        "rename orders, create_shell orders, copy orders, post_create orders, verify orders, drop_backup orders, "
        "create_view open_orders, create_view late_orders"
    )
    assert format_steps(2) == (
        "truncate events, insert events, post_create events, verify events, drop_backup events, analyze events, "
        "create_view recent"
    )
    assert (format_steps(3), format_steps(4)) == ("", "refuse None")


def test_rejected_runs_are_saved_with_reasons(spark, plan, tmp_path):
    assert_rows(
        plan.save(str(tmp_path)).select("run_id").distinct(), [(1,), (2,), (4,), (5,)]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "refused")), [(3, "inbound_fk")])


def test_warns_when_resumed_run_has_no_views(plan, caplog):
    assert_rows(plan.warn_of_lost_views(), [(5,)])
    assert "run 5" in caplog.text


def test_manifest_contains_state_needed_to_resume(plan, tmp_path):
    work_folders.write_plans(plan, plan.accepted_runs, str(tmp_path))
    manifest = json.loads(
        (tmp_path / "2" / "manifest.json").read_text(encoding="utf-8")
    )
    expected_table = dict(
        name="events",
        oid=5,
        source_oid=6,
        resuming=True,
        row_count=9,
        data_copy_method="insert",
    )
    assert (expected_table | dict(relkind="r", is_colocated=False)).items() <= manifest[
        "tables"
    ][0].items()
    [view_ddl_path] = (tmp_path / "2").glob("view_*.sql")
    expected_view = dict(
        schema="public",
        name="recent",
        oid=0,
        depends_on=[],
        ddl_file=str(view_ddl_path),
    )
    assert (
        manifest["views_create_order"]
        == manifest["views_drop_order"]
        == [expected_view]
    )
