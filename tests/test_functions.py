"""Tests for column expressions, including their behaviour on very long strings."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, size, transform

from shardshift.functions import buckets, ddl, names, scripts
from shardshift.sources.fleet import Fleet
from tests import awkward_fleet
from tests.support import create_df, collect_rows


def apply(spark, column_fn, *values, kind: str = "string") -> list:
    input_df = create_df(spark, f"value {kind}", [(value,) for value in values])
    return [
        result
        for (result,) in collect_rows(
            input_df.select(column_fn(col("value")).alias("result"))
        )
    ]


def assert_rewrites(spark, column_fn, cases: dict[str, str]) -> None:
    assert dict(zip(cases, apply(spark, column_fn, *cases))) == cases


def test_backup_names(spark):
    cases = {"orders": "orders", "a" * 49: "a" * 49, "a" * 50: "a" * 40 + "_f6c45839"}
    assert_rewrites(
        spark,
        names.backup_name,
        {name: stem + "_colocated_bak" for name, stem in cases.items()},
    )


def test_backup_names_do_not_split_multibyte_characters(spark):
    table_names = [
        "a" * n + char * 3 + "b" * 20 for n in range(26, 43) for char in "é倉😀"
    ]
    backup_names = apply(spark, names.backup_name, *table_names)
    assert backup_names == [awkward_fleet.backup_name(name) for name in table_names]
    assert max(len(name.encode()) for name in backup_names) == 63


def test_parses_table_lists(spark):
    arguments = ['s.b, a;;"My ""X""" .\t"Y"', None, "public.a,s.x.y,."]
    [parsed] = apply(spark, names.table_list, arguments, kind="array<string>")
    expected = [("s", "b"), ("public", "a"), ('My "X"', "Y"), ("s", "x.y"), ("", "")]
    assert [tuple(name.values()) for name in parsed] == expected


def test_bucket_row_estimates_sum_to_total(spark):
    assert apply(
        spark,
        lambda n: buckets.estimate_bucket_rows(lit(10), lit(3), n),
        0,
        1,
        2,
        kind="int",
    ) == [4, 3, 3]
    assert apply(
        spark,
        lambda n: buckets.estimate_bucket_rows(lit(10), n, lit(0)),
        0,
        -1,
        kind="int",
    ) == [10, 10]


def test_splits_statements_on_semicolons_outside_string_literals(spark):
    statements = apply(
        spark,
        scripts.statements,
        "a ';''' ;\r\n; b -- c; d",
        "x 'open; \n",
        " \n",
        None,
    )
    assert statements == [["a ';''' ;", ";", "b -- c;", "d;"], ["x 'open;"], [], []]


def test_disable_colocation_rewrites_storage_options(spark):
    table = "CREATE TABLE t (a int)"
    split = "SPLIT INTO 8 TABLETS;"
    partition = "CREATE TABLE p PARTITION OF t FOR VALUES WITH (modulus 2, remainder 0)"
    cases = {
        f"{table};": f"{table} WITH (COLOCATION = false) {split}",
        f"{table} with(fillfactor=80);": f"{table} WITH (COLOCATION = false, fillfactor=80) {split}",
        f"{table} WITH (colocation=TRUE, colocation_id='7');": f"{table} WITH (colocation = false) {split}",
        f"{table} WITH (colocation_id='7') SPLIT INTO 3 TABLETS;": f"{table} WITH (COLOCATION = false) {split}",
        f"{table} WITH (colocation=false, SPLIT INTO 3 TABLETS);": f"{table} WITH (colocation=false) {split}",
        f"{partition};": f"{partition} WITH (COLOCATION = false);",
    }
    assert_rewrites(
        spark, lambda definition: ddl.disable_colocation(definition, lit(8)), cases
    )


def test_rewrites_primary_keys_to_hash_sharding(spark):
    cases = {
        "PRIMARY KEY (id ASC, at ASC)": "PRIMARY KEY (id HASH, at ASC)",
        'primary key("Id" )': 'primary key("Id" HASH )',
        "PRIMARY KEY ((a, b) ASC, c)": "PRIMARY KEY ((a, b) HASH, c)",
    }
    unchanged = (
        "PRIMARY KEY (id DESC)",
        "PRIMARY KEY ((a, b))",
        "CREATE INDEX i ON t (id ASC)",
    )
    assert_rewrites(spark, ddl.with_hash_keys, cases | {sql: sql for sql in unchanged})


def test_adds_suffix_to_constraint_and_index_names(spark):
    cases = {
        'add\n constraint "a""b" CHECK (x)': 'ADD CONSTRAINT "a""b_n" CHECK (x)',
        "CONSTRAINT k_N UNIQUE (x)": "CONSTRAINT k_N_n UNIQUE (x)",
        "create unique index concurrently if not exists i ON t (x)": "create unique index i_n ON t (x)",
    }
    assert_rewrites(spark, ddl.with_new_object_names, cases)


@pytest.mark.parametrize("rewrite", [ddl.with_hash_keys, ddl.with_new_object_names])
def test_ddl_rewrites_are_idempotent(spark, data_dir, rewrite):
    script = col("sql_text")
    assert (
        Fleet.read(spark, data_dir)
        .dumps.filter(rewrite(rewrite(script)) != rewrite(script))
        .isEmpty()
    )


def test_large_adversarial_input_does_not_cause_stack_overflow_or_quadratic_runtime(
    spark,
):
    # Deliberately malformed synthetic scripts, designed to trigger regex backtracking.
    fragments = [
        "SELECT 1;",
        "''",
        "DO $$ x ",
        " ",
        "\n",
        "$",
        ", ",
        "PRIMARY KEY ((",
        '""',
        "CREATE TABLE t\n",
        "ON ",
    ]
    sql_texts = [
        f'CREATE TABLE s.t (CONSTRAINT "{fragment * (1_000_000 // len(fragment))} x'
        for fragment in fragments
    ]

    def count_rewritten_statements(script):
        def rewrite(statement):
            return ddl.with_new_object_names(
                ddl.with_hash_keys(ddl.disable_colocation(statement, lit(1)))
            )

        return size(
            transform(
                scripts.extract_executable_statements(
                    scripts.remove_view_sections(script)
                ),
                rewrite,
            )
        )

    assert apply(spark, count_rewritten_statements, *sql_texts) == [111_111] + [1] * 10
