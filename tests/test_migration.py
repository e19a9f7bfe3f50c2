"""Tests for catalog table migration: planning, crash recovery, rollback and plan validation."""

from __future__ import annotations

import json
import os
import subprocess
import sys
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shardshift.cli import main
from shardshift.errors import (
    ConstraintViolationError,
    ContentMismatchError,
    MigrationError,
    PlanValidationError,
    RowCountMismatchError,
)
from shardshift.migration import (
    ForeignKey,
    Migration,
    Options,
    Plan,
    State,
    TableDefinition,
    migrate,
    views,
)
from shardshift.migration.states import TableMove, derive_batch_state
from shardshift.migration.verification import compute_table_summaries
from shardshift.migration.views import topological_sort
from shardshift.operators.copying import CopyOptions, append_by_name
from shardshift.operators.statistics import save_profile
from shardshift.sources.warehouse import Layout, Schema, computed_columns
from tests.support import (
    assert_rows,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
)

OWNERS = [(1, "ann"), (2, None)]
ITEMS = [(1, n, n, 10) for n in range(1, 6)] + [(2, 1, None, 10)]
ITEM_KEY = ["owner_id", "item_id"]
TABLE_DEFINITIONS = {
    "owners": TableDefinition(["owner_id"]),
    "items": TableDefinition(
        ITEM_KEY,
        foreign_keys={"owned": ForeignKey(["owner_id"], "owners", ["owner_id"])},
    ),
}


class SimulatedCrash(BaseException):
    """Simulates a process crash by bypassing the exception handlers that would clean up."""


class ShopDatabase:
    """Test database with two related tables and two nested views, one of which uses unqualified names."""

    def __init__(self, schema: Schema, work_dir: Path):
        self.spark = schema.spark
        self.schema = schema
        self.work_dir = work_dir
        schema["owners"].create("owner_id int, name string")
        schema["items"].create(
            "owner_id int, item_id int, size int COMMENT 'cm', priority int DEFAULT 10"
        )
        append_by_name(
            create_df(self.spark, "owner_id int, name string", OWNERS), schema["owners"]
        )
        items_df = create_df(
            self.spark,
            "owner_id int, item_id int, size int",
            [item[:3] for item in ITEMS],
        )
        append_by_name(items_df, schema["items"])
        session = self.spark.newSession()
        session.sql(f"USE {schema.name}")
        session.sql("CREATE VIEW sizes AS SELECT item_id, size FROM items")
        session.sql(
            f"CREATE VIEW large AS SELECT * FROM {schema.name}.sizes WHERE size > 2"
        )
        session.sql("CREATE VIEW unrelated AS SELECT 'items' AS word")

    def migrate(
        self,
        tables="items;owners",
        definitions=TABLE_DEFINITIONS,
        execute=True,
        on_step=None,
        **options,
    ):
        migration_args = (
            str(self.work_dir),
            definitions,
            Options(**options),
            self.schema.name,
        )
        return migrate(self.spark, [tables], *migration_args, execute, on_step)

    def stop_after(
        self, action: str, table_name: str, error: BaseException, **options
    ) -> None:
        def inject_failure(step):
            if (step.action, step.name) == (action, str(self.schema[table_name])):
                raise error

        with pytest.raises(type(error)):
            self.migrate(on_step=inject_failure, **options)

    def state(self, name: str) -> State:
        return TableMove(
            self.schema[name], self.schema[f"{name}_colocated_bak"]
        ).state()

    def assert_whole(self) -> None:
        catalog_rows = (
            self.spark.sql(f"SHOW TABLES IN {self.schema.name}")
            .filter("NOT isTemporary")
            .collect()
        )
        assert {row.tableName for row in catalog_rows} == {
            "owners",
            "items",
            "sizes",
            "large",
            "unrelated",
        }
        assert_rows(self.schema["owners"].read(), OWNERS)
        assert_rows(self.schema["items"].read(), ITEMS)
        assert_rows(self.schema["large"].read(), [(3, 3), (4, 4), (5, 5)])


@pytest.fixture
def shop(schema, tmp_path) -> ShopDatabase:
    return ShopDatabase(schema, tmp_path / "work")


@contextmanager
def killed_before_change(number: int):
    """Simulate a crash just before the ``number``-th (zero-based) statement that modifies the catalog or a table."""
    change_counter = count()
    original_sql = SparkSession.sql

    def crashing_sql(session, statement, *args, **kwargs):
        if (
            statement.startswith(
                ("CREATE", "ALTER", "DROP", "INSERT", "TRUNCATE", "ANALYZE")
            )
            and next(change_counter) == number
        ):
            raise SimulatedCrash
        return original_sql(session, statement, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(SparkSession, "sql", crashing_sql)
        yield


def test_dry_run_writes_manifest_without_modifying_catalog(shop):
    plan = shop.migrate("ITEMS, owners;items", execute=False).plan
    assert collect_rows(plan.summary(shop.spark)) == [
        ("owners", 1, 2, "insert", "owners_colocated_bak"),
        ("items", 2, 6, "insert", "items_colocated_bak"),
    ]
    manifest = json.loads((shop.work_dir / "manifest.json").read_text())
    assert manifest["dry_run"]
    assert [view["name"] for view in manifest["views_drop_order"]] == ["large", "sizes"]
    assert manifest["views_drop_order"][0]["depends_on"] == [str(shop.schema["sizes"])]
    assert shop.state("items") == State.READY
    shop.assert_whole()


def test_migration_preserves_rows_views_defaults_and_statistics(shop):
    items = shop.schema["items"]
    shop.spark.sql(f"ANALYZE TABLE {items.sql} COMPUTE STATISTICS")
    columns = items.describe().details["columns"]
    steps = shop.migrate(copy=CopyOptions(threshold=5), tablets=3).steps

    shop.assert_whole()
    assert items.describe().layout == Layout(3, ("owner_id",), ("owner_id", "item_id"))
    assert items.describe().details["columns"] == columns
    assert [
        f"{step.action} {step.name.split('.')[1]}"
        for step in steps
        if step.action != "detect"
    ] == [
        *("drop_view large", "drop_view sizes"),
        *("create_shell owners", "load owners", "verify owners", "drop_backup owners"),
        *(
            "create_shell items",
            "commit_buckets items",
            "load items",
            "verify items",
            "drop_backup items",
        ),
        *("analyze items", "create_view sizes", "create_view large"),
    ]


def test_analyze_is_triggered_by_saved_profile_but_not_size_statistics(shop, tmp_path):
    shop.spark.sql(
        f"ANALYZE TABLE {shop.schema['owners'].sql} COMPUTE STATISTICS NOSCAN"
    )
    save_profile(shop.schema["items"], ["size"], str(tmp_path / "profile"))
    assert [
        table.will_analyze for table in shop.migrate(execute=False).plan.tables
    ] == [False, True]
    assert [
        table.will_analyze
        for table in shop.migrate(execute=False, analyze=False).plan.tables
    ] == [False, False]


def test_migration_preserves_char_and_varchar_lengths(spark, schema, tmp_path):
    codes = schema["codes"].create(
        "id int, code varchar(3) COMMENT 'short', flag char(2), more array<varchar(2)>"
    )
    spark.sql(f"INSERT INTO {codes.sql} VALUES (1, 'a', 'b', array('c'))")
    columns = codes.describe().details["columns"]
    rows = collect_rows(codes.read())
    migrate(spark, [str(codes)], str(tmp_path), execute=True)
    assert (codes.describe().details["columns"], collect_rows(codes.scan())) == (
        columns,
        rows,
    )


def test_rerunning_completed_migration_does_not_rewrite_data(shop):
    shop.migrate()
    data_files = shop.schema["items"].read().inputFiles()
    assert {step.action for step in shop.migrate().steps} == {
        "detect",
        "skip",
        "create_view",
    }
    assert shop.schema["items"].read().inputFiles() == data_files


@pytest.mark.parametrize("change", range(11))
def test_migration_resumes_after_crash_at_any_statement(shop, change):
    shop.spark.sql(f"ANALYZE TABLE {shop.schema['items'].sql} COMPUTE STATISTICS")
    with killed_before_change(change):
        shop.migrate("items")
    # An intervening dry run must preserve the dropped views and the primary key in the manifest.
    shop.migrate("items", {}, execute=False)
    shop.migrate("items", {})
    shop.assert_whole()
    metadata = shop.schema["items"].describe()
    assert (metadata.layout.sort_columns, metadata.properties) == (tuple(ITEM_KEY), {})
    assert shop.schema["items"].has_statistics()


@pytest.mark.parametrize("change", range(4))
def test_rollback_can_be_retried_after_crash_at_any_statement(shop, change):
    shop.stop_after("load", "items", SimulatedCrash())
    with killed_before_change(change):
        Migration(shop.spark, Plan.load(shop.spark, str(shop.work_dir))).roll_back()
    assert main(["rollback", "--work-dir", str(shop.work_dir)], shop.spark) == 0
    shop.assert_whole()


def test_resume_from_relocated_work_dir_discards_partial_load(shop, tmp_path):
    shop.stop_after(
        "commit_buckets",
        "items",
        SimulatedCrash(),
        copy=CopyOptions(threshold=5, buckets_per_commit=2),
    )
    assert 0 < shop.schema["items"].read().count() < len(ITEMS)
    shop.work_dir = shop.work_dir.rename(tmp_path / "moved")
    shop.migrate()
    shop.assert_whole()


@pytest.mark.parametrize(
    "rollback, state", [(True, State.READY), (False, State.HALF_DONE)]
)
def test_failure_leaves_completed_tables_migrated(shop, rollback, state):
    shop.stop_after("load", "items", RuntimeError("disk full"), rollback=rollback)
    assert (shop.state("owners"), shop.state("items")) == (State.COMPLETE, state)
    assert shop.schema["large"].exists() == rollback


def test_row_count_mismatch_triggers_rollback(shop):
    def insert_extra_row(step):
        if (step.action, step.name) == ("load", str(shop.schema["items"])):
            shop.spark.sql(
                f"INSERT INTO {shop.schema['items'].sql} VALUES (2, 9, 9, 9)"
            )

    with pytest.raises(
        RowCountMismatchError,
        match="target has 7 rows, backup items_colocated_bak has 6 rows",
    ):
        shop.migrate(on_step=insert_extra_row)
    shop.assert_whole()


def test_content_mismatch_retains_backup(shop):
    def corrupt_target(step):
        if (step.action, step.name) == ("load", str(shop.schema["items"])):
            shop.schema["items"].truncate()
            corrupted_df = shop.schema["items_colocated_bak"].read().fillna({"size": 0})
            append_by_name(corrupted_df, shop.schema["items"])

    with pytest.raises(ContentMismatchError):
        shop.migrate("items", on_step=corrupt_target, rollback=False)
    assert_rows(shop.schema["items_colocated_bak"].read(), ITEMS)


def test_row_constraints_count_and_checksum_share_one_scan_per_table(shop):
    move = TableMove(
        shop.schema["items"].create_like(shop.schema["copy"]), shop.schema["items"]
    )
    assert (
        get_physical_plan(
            compute_table_summaries(move, [f"size != {n}" for n in range(30)])
        ).count("FileScan")
        == 2
    )


@pytest.mark.parametrize("key, tablets", [(["id"], 2), (["v"], 16)])
def test_rejects_table_with_conflicting_bucket_layout(
    spark, schema, tmp_path, key, tablets
):
    table = schema["t"].create("id int, v int", Layout(2, ("v",), ("v",)))
    with pytest.raises(PlanValidationError, match="not as requested"):
        migrate(
            spark,
            [str(table)],
            str(tmp_path),
            {str(table): TableDefinition(key)},
            Options(tablets=tablets),
        )


@pytest.mark.parametrize("stop", [("drop_view", "large"), ("create_shell", "items")])
def test_corrupt_manifest_is_backed_up_and_views_are_recovered(shop, stop):
    shop.stop_after(*stop, SimulatedCrash())
    manifest_path = shop.work_dir / "manifest.json"
    manifest_path.write_bytes(truncated_bytes := manifest_path.read_bytes()[:500])
    assert shop.migrate(execute=False).plan.warnings == ["unreadable_manifest"]
    shop.migrate()
    shop.assert_whole()
    assert [
        path.read_bytes() for path in shop.work_dir.glob("manifest.json.damaged-*")
    ] == [truncated_bytes]


def test_truncated_view_ddl_file_is_regenerated(shop):
    shop.stop_after("create_shell", "items", SimulatedCrash())
    [ddl_path] = shop.work_dir.glob("view_*.large.sql")
    ddl_path.write_text(ddl_path.read_text().partition(" WHERE")[0])
    assert shop.migrate().plan.warnings == ["missing_view_file"]
    shop.assert_whole()


def test_resume_with_missing_work_dir_warns_and_reports_timings(shop, tmp_path, caplog):
    shop.stop_after("create_shell", "items", SimulatedCrash())
    shop.work_dir = tmp_path / "empty"
    shop.migrate(execute=False)
    assert "will not be recreated" in caplog.text
    with caplog.at_level("INFO", "shardshift"):
        migration = shop.migrate()
    assert (
        migration.plan.warnings == ["views_lost"]
        and "Finished 2 tables and 0 views" in caplog.text
    )
    assert 0 < migration.elapsed()["load"] < migration.elapsed()["total"]


def test_dependency_analysis_skips_views_not_mentioning_migrated_tables(
    shop, monkeypatch
):
    shop.spark.sql(
        f"CREATE VIEW {shop.schema['people'].sql} AS SELECT * FROM {shop.schema['owners'].sql}"
    )
    analyzed_views, original_reads = [], views._reads
    monkeypatch.setattr(
        views,
        "_reads",
        lambda view: analyzed_views.append(view.name) or original_reads(view),
    )
    plan = shop.migrate("items", execute=False).plan
    assert sorted(analyzed_views) == ["large", "sizes", "unrelated"]
    assert [view.name for view in plan.views_create_order] == ["sizes", "large"]


def test_new_process_resumes_from_persisted_state(tmp_path):
    def run_attempt(attempt_name: str) -> str:
        command = [
            sys.executable,
            "-m",
            "tests.two_processes",
            attempt_name,
            str(tmp_path),
        ]
        environment = {
            name: value
            for name, value in os.environ.items()
            if not name.startswith("PYSPARK_GATEWAY")
        }
        environment["PYTHONPATH"] = str(Path(__file__).parents[1])
        result = subprocess.run(
            command,
            cwd=tmp_path,
            env=environment,
            capture_output=True,
            text=True,
            timeout=300,
        )
        assert result.returncode == 0, result.stderr[-2000:]
        return result.stdout.splitlines()[-1]

    assert run_attempt("first") == "stopped after load"
    assert (
        run_attempt("second") == "found phase1_done, 100 rows, 10 in the view, 1 table"
    )


def test_reports_all_constraint_violations(shop):
    foreign_keys = {
        "sized": ForeignKey(["size"], "owners", ["owner_id"]),
        "own": ForeignKey(["size"], "items", ["item_id"]),
    }
    strict_definition = TableDefinition(
        ["item_id"],
        ["size"],
        {"one_size": ["size"]},
        {"small": "size < 4"},
        foreign_keys,
    )
    with pytest.raises(ConstraintViolationError) as exc_info:
        shop.migrate("items", {"items": strict_definition})
    assert exc_info.value.violations == {
        "primary key": 1,
        "size not null": 1,
        "small": 2,
        "sized": 3,
    }
    shop.assert_whole()


def test_rollback_failure_preserves_original_error(shop, monkeypatch):
    monkeypatch.setattr(TableMove, "restore", lambda move: 1 / 0)
    error = RuntimeError("disk full")
    shop.stop_after("load", "items", error)
    assert "rollback failed" in error.__notes__[0]


def test_backup_name_collision_does_not_truncate_live_table(shop):
    shop.migrate("items")
    shop.schema["items_colocated_bak"].create("x int")
    with pytest.raises(PlanValidationError, match="is taken"):
        shop.migrate("items")
    assert_rows(shop.schema["items"].read(), ITEMS)


@pytest.mark.parametrize(
    "tables, reason",
    [
        (" ,;", "No table"),
        ("nothing", "There is no table"),
        ("sizes", "is a view"),
        ("owners", "move them together"),
    ],
)
def test_rejects_invalid_table_selection(shop, tables, reason):
    with pytest.raises(PlanValidationError, match=reason):
        shop.migrate(tables)
    assert not shop.work_dir.exists()


@pytest.mark.parametrize(
    "definitions, reason",
    [
        ({"items": TableDefinition(["id"])}, "has no column id"),
        ({"itmes": TableDefinition()}, "no such tables"),
    ],
)
def test_dry_run_rejects_definition_with_unknown_table_or_column(
    shop, definitions, reason
):
    with pytest.raises(PlanValidationError, match=reason):
        shop.migrate("items", definitions, execute=False)


def test_rejects_work_dir_of_another_unfinished_run(shop):
    shop.stop_after("create_shell", "owners", SimulatedCrash())
    with pytest.raises(PlanValidationError, match="unfinished run"):
        shop.migrate("items")


def test_views_are_not_dropped_if_saved_ddl_is_corrupt(shop):
    migration = shop.migrate(execute=False)
    (shop.work_dir / migration.plan.views_create_order[0].ddl_file).write_text("")
    with pytest.raises(MigrationError, match="does not hold the definition"):
        migration.run()
    shop.assert_whole()


def test_recreated_view_preserves_original_sql_config(shop):
    ratios = shop.schema["ratios"]
    with settings(shop.spark, {"spark.sql.ansi.enabled": "false"}):
        shop.spark.sql(
            f"CREATE VIEW {ratios.sql} AS SELECT max(size / 0) AS ratio FROM {shop.schema['items'].sql}"
        )
    shop.migrate("items")
    assert collect_rows(ratios.read()) == [(None,)]


def test_migration_handles_partitions_computed_columns_and_empty_tables(
    spark, schema, tmp_path
):
    properties = computed_columns({"b": "2 * `a b`"})
    partitioned_table = schema["parts"].create(
        "`a b` int, b int, day string", None, properties, ["day"], "it's kept"
    )
    append_by_name(
        create_df(spark, "`a b` int, day string", [(1, "x"), (2, None)]),
        partitioned_table,
    )
    schema["empty"].create("id int")
    steps = migrate(
        spark, ["parts", "empty"], str(tmp_path), schema=schema.name, execute=True
    ).steps

    assert [step.detail for step in steps if step.action == "load"] == [
        "skip",
        "insert",
    ]
    assert_rows(partitioned_table.read(), [(1, 2, "x"), (2, 4, None)])
    metadata = partitioned_table.describe()
    assert (
        metadata.partition_columns,
        metadata.details["comment"],
        metadata.properties,
    ) == (["day"], "it's kept", properties)


def test_cli_defaults_to_dry_run_and_executes_only_valid_requests(shop, tmp_path):
    (tmp_path / "keys.json").write_text(
        json.dumps({"items": {"primary_key": ITEM_KEY}})
    )
    (tmp_path / "wrong.json").write_text(
        json.dumps({"items": {"primary_key": ["owner_id"]}})
    )
    command = [
        "migrate",
        "--table",
        "items",
        "--schema",
        shop.schema.name,
        "--work-dir",
        str(shop.work_dir),
    ]

    def run_cli(*extra_args: str) -> tuple[int, State]:
        return main([*command, *extra_args], shop.spark), shop.state("items")

    assert run_cli() == (0, State.READY)
    assert run_cli("--execute", "--workers", "0") == (1, State.READY)
    assert run_cli("--execute", "--definitions", str(tmp_path / "none.json")) == (
        1,
        State.READY,
    )
    assert run_cli("--execute", "--definitions", str(tmp_path / "wrong.json")) == (
        1,
        State.READY,
    )
    assert run_cli("--execute", "--definitions", str(tmp_path / "keys.json")) == (
        0,
        State.COMPLETE,
    )


def test_batch_state_accepts_only_reachable_state_combinations():
    ready, half_done, complete = State
    assert derive_batch_state({"a": complete, "b": complete}) == complete
    assert derive_batch_state({"a": ready, "b": complete}) == ready
    assert derive_batch_state({"a": complete, "b": half_done, "c": ready}) == half_done
    with pytest.raises(PlanValidationError, match="a: ready, b: phase1_done"):
        derive_batch_state({"a": ready, "b": half_done})


def test_topological_sort_uses_fifo_order_and_rejects_cycles():
    dependencies = {
        "d": {"a"},
        "c": {"b"},
        "b": {"b", "elsewhere"},
        "a": set(),
        "e": {"a", "c"},
    }
    assert topological_sort(dependencies) == ["a", "b", "d", "c", "e"]
    with pytest.raises(PlanValidationError, match="cycle"):
        topological_sort({"a": {"b"}, "b": {"a"}})
