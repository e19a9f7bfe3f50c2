"""Tests for reading and writing COPY text, whole files, script archives and manifests."""

from __future__ import annotations

import json
import uuid
from datetime import UTC, datetime

import pytest
from pyspark.sql.types import StructType
from shardshift.plans import capture, manifests, script_files
from shardshift.sources import copy_text, files, script_archive
from shardshift.sources.fleet import read_table
from tests.awkward_fleet import EDGE_CASE_STRINGS
from tests.support import assert_rows, create_fleet, create_df, collect_rows


def parse(spark, schema_ddl: str, *lines: str):
    lines_df = create_df(spark, "copy_line string", [(line,) for line in lines])
    return collect_rows(
        copy_text.parse_copy_lines(lines_df, StructType.fromDDL(schema_ddl))
    )


@pytest.mark.parametrize("table", ["ledger_accounts", "ledger_entries"])
def test_copy_text_round_trip(spark, awkward_dir, schema, tmp_path, table):
    source_df = read_table(spark, awkward_dir, table)
    copy_text.write_copy_text(source_df, str(tmp_path / "text"))
    target = schema["t"].create(source_df.schema)
    assert (
        copy_text.load_copy_text(str(tmp_path / "text"), source_df.schema, target)
        == source_df.count()
    )
    assert_rows(target.read(), collect_rows(source_df))


def test_copy_text_round_trips_timestamps_in_dst_overlap(spark):
    timestamps_df = create_df(
        spark,
        "at timestamp",
        [(datetime(2025, 11, 2, hour, 30, tzinfo=UTC),) for hour in (5, 6)],
    )
    lines_df = timestamps_df.select(
        copy_text.copy_line(timestamps_df.schema).alias("copy_line")
    )
    assert_rows(
        copy_text.parse_copy_lines(lines_df, timestamps_df.schema),
        collect_rows(timestamps_df),
    )


def test_parses_escape_sequences_left_to_right(spark):
    lines = r"\\n", r"\\\n", r"\\N", r"\N", r"a\qb", ""
    assert parse(spark, "text string", *lines) == [
        ("\\n",),
        ("\\\n",),
        ("\\N",),
        (None,),
        ("aqb",),
        ("",),
    ]


def test_parses_postgres_array_and_composite_literals(spark):
    schema_ddl = "tags array<string>, origin struct<channel: string, terminal: int>"
    lines = '{a,NULL,"NULL","b,c",""}\t("say ""hi""",7)', "{}\t(,)", '\\N\t("",)'
    assert [
        (tags, *origin.values()) for tags, origin in parse(spark, schema_ddl, *lines)
    ] == [
        (["a", None, "NULL", "b,c", ""], 'say "hi"', 7),
        ([], None, None),
        (None, "", None),
    ]


def test_copy_text_round_trips_edge_case_strings_in_nested_types(spark):
    texts = [*EDGE_CASE_STRINGS, '"', '""', ",", "{}", "()", None]
    nested_df = create_df(
        spark,
        "v array<struct<a: string, b: array<string>>>",
        [([(t, [t, t]), None],) for t in texts],
    )
    lines_df = nested_df.select(
        copy_text.copy_line(nested_df.schema).alias("copy_line")
    )
    assert_rows(
        copy_text.parse_copy_lines(lines_df, nested_df.schema), collect_rows(nested_df)
    )


# These lines are intentionally malformed.
@pytest.mark.parametrize(
    "columns, line, complaint",
    [
        ("n int, text string", "1", "Expected 2 fields"),
        ("n int, text string", "1\ta\tb", "Expected 2 fields"),
        ("n int", "x", "Cannot read n"),
        ("text string", r"\101", "Cannot read text"),
        ("tags array<int>", "{1,,2}", "Cannot read tags"),
        ("origin struct<a: int>", "(1,2)", "Cannot read origin"),
    ],
)
def test_rejects_malformed_copy_line(spark, columns, line, complaint):
    with pytest.raises(Exception, match=complaint):
        parse(spark, columns, line)


def test_archive_round_trip_preserves_exact_content(spark, tmp_path):
    dumps = [
        (1, "table", " é\r\n;\n"),
        (2, "view", " é\r\n;\n"),
        (3, "view", ""),
        (4, "view", None),
    ]
    archive_dir = str(tmp_path / "a folder")
    assert (
        script_archive.write_archive(
            create_df(spark, "dump_id long, kind string, sql_text string", dumps),
            archive_dir,
        )
        == 3
    )
    assert_rows(script_archive.read_archive(spark, archive_dir), dumps[:2])


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a path below"):
        files.write_files(
            create_df(spark, "path string, content string", [("../out", "")]),
            str(tmp_path / "in"),
        )
    assert not (tmp_path / "out").exists()


def test_write_table_scripts_avoids_filename_collisions_and_reports_missing_tables(
    spark, tmp_path
):
    table_names = [("a", "b_c"), ("a_b", "c"), ("a", "../c")]
    script = "".join(
        f'CREATE TABLE "{schema}"."{name}" (é int);\n' for schema, name in table_names
    )
    fleet = create_fleet(
        spark,
        schema_dumps=[
            (
                1,
                9,
                "table",
                script,
                [(*name, None) for name in [*table_names, ("a", "x")]],
            )
        ],
    )
    script_files.write_table_scripts(
        capture.capture_tables(capture.with_run_options(fleet.dumps, fleet.runs)),
        str(tmp_path),
    )

    contents = sorted(
        path.read_text(encoding="utf-8")
        for path in (tmp_path / "scripts" / "1").iterdir()
    )
    ddl_suffix = "(é int) WITH (COLOCATION = false) SPLIT INTO 1 TABLETS;\n"
    assert contents == [""] * 3 + sorted(
        f'CREATE TABLE "{schema}"."{name}" {ddl_suffix}' for schema, name in table_names
    )
    assert collect_rows(spark.read.parquet(str(tmp_path / "errors"))) == [
        (9, 1, "a", "x")
    ]


def test_manifest_is_overwritten_and_readable_by_later_attempt(spark, tmp_path):
    view = {
        "schema": 'é "x"',
        "name": "v",
        "oid": 5,
        "depends_on": [],
        "ddl_file": "/old/v.sql",
    }
    initial_documents = [
        {"run_id": run_id, "copy_threads": 1, "views_create_order": []}
        for run_id in (1, 2)
    ]
    for documents in (
        initial_documents,
        [{"run_id": 2, "copy_threads": 8, "views_create_order": [view]}],
    ):
        manifests.write_manifests(
            create_df(spark, manifests.MANIFEST_SCHEMA, documents), str(tmp_path)
        )
    runs_df = spark.range(1, 4).toDF("run_id")
    assert_rows(
        manifests.read_manifests(runs_df, str(tmp_path)).select(
            "run_id", "copy_threads"
        ),
        [(1, 1), (2, 8)],
    )

    work_files = [
        (2, "/w/manifest.json", None, (tmp_path / "2/manifest.json").read_text()),
        (2, "/w/v.sql", None, None),
    ]
    fleet = create_fleet(
        spark, migration_runs=[{"run_id": 2, "work_dir": "/w"}], work_files=work_files
    )
    previous_manifests = manifests.PreviousManifests(fleet.runs, fleet.files)
    assert collect_rows(previous_manifests.views()) == [
        (2, 1, 1, 'é "x"', "v", 5, [], "/w/v.sql")
    ]


def test_manifest_problems_are_reported(spark, caplog):
    bodies = {
        1: "{",
        2: json.dumps(
            {
                "views_create_order": [
                    {"schema": "s", "name": "v", "ddl_file": "/w/v.sql"}
                ]
            }
        ),
    }
    fleet = create_fleet(
        spark,
        migration_runs=[{"run_id": run_id, "work_dir": "/w"} for run_id in (1, 2, 3)],
        work_files=[
            (run_id, "/w/manifest.json", None, body) for run_id, body in bodies.items()
        ],
    )
    previous_manifests = manifests.PreviousManifests(fleet.runs, fleet.files)
    expected = [
        (1, "unreadable_manifest", "/w/manifest.json"),
        (2, "missing_view_file", "/w/v.sql"),
    ]
    assert_rows(previous_manifests.problems(), expected)
    previous_manifests.warn_of_problems()
    assert "missing_view_file: 1" in caplog.text
