"""Command-line interface: ``migrate``, ``rollback``, ``query`` and ``watch``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from shardshift.errors import MigrationError, PlanValidationError
from shardshift.functions.buckets import DEFAULT_WORKERS, PARALLEL_COPY_ROWS
from shardshift.migration import Migration, Options, Plan, TableDefinition, migrate
from shardshift.operators.copying import CopyOptions
from shardshift.queries import get_all_queries
from shardshift.session import build_session
from shardshift.sources.files import read_text
from shardshift.sources.fleet import Fleet
from shardshift.streaming import progress
from shardshift.streaming.matching import TaskLog

log = logging.getLogger("shardshift")

_WATCH_STREAMS = {
    "copies": progress.follow_copies,
    "indexes": progress.follow_index_builds,
    "failures": progress.alert_on_copy_failures,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a validation or execution failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.command(spark or build_session(args.master, dict(args.conf)), args)
    except (MigrationError, PySparkException, Py4JJavaError) as error:
        log.error("\n".join([str(error), *getattr(error, "__notes__", ())]))
        return 1
    return 0


def _migrate(spark: SparkSession, args: argparse.Namespace) -> None:
    copy_options = CopyOptions(args.workers, args.threshold, args.buckets_per_commit)
    options = Options(
        copy_options, args.tablets, args.analyze, args.rollback, args.view_schema
    )
    definitions = _read_definitions(spark, args.definitions) if args.definitions else {}
    plan = migrate(
        spark,
        args.table,
        args.work_dir,
        definitions,
        options,
        args.schema,
        args.execute,
    ).plan
    plan.summary(spark).show(len(plan.tables), truncate=False)
    print("Dependent views:", ", ".join(map(str, plan.views_create_order)) or "none")
    print(
        "Migration finished."
        if args.execute
        else "Dry run: nothing was changed. Add --execute to migrate."
    )


def _read_definitions(spark: SparkSession, path: str) -> dict[str, TableDefinition]:
    text = read_text(spark, path)
    if text is None:
        raise PlanValidationError(f"There is no file {path}")
    try:
        return {
            name: TableDefinition.from_json(fields)
            for name, fields in json.loads(text).items()
        }
    except (AttributeError, TypeError, ValueError) as error:
        raise PlanValidationError(
            f"{path} does not hold table definitions: {error}"
        ) from error


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    plan = Plan.load(spark, args.work_dir)
    if plan is None or not plan.in_progress:
        raise PlanValidationError(f"{args.work_dir} holds no unfinished run")
    Migration(spark, plan).roll_back()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    task_log = TaskLog(
        lambda: Fleet.read(spark, args.data).tasks, args.log_lag, args.expected_tasks
    )
    polls = progress.read_poll_stream(spark, args.polls)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.interval}
    _WATCH_STREAMS[args.what](task_log, polls, args.output, args.checkpoint).trigger(
        **trigger
    ).start().awaitTermination()


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shardshift", description="Move tables into hash-split storage with Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit chose"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    flag_kwargs = {"action": argparse.BooleanOptionalAction, "default": True}

    migrate_cmd = subparsers.add_parser(
        "migrate", help="plan, execute or resume a move of catalog tables"
    )
    migrate_cmd.set_defaults(command=_migrate)
    migrate_cmd.add_argument(
        "--table",
        action="append",
        default=[],
        help="tables, between commas; may be repeated",
    )
    migrate_cmd.add_argument(
        "--work-dir",
        required=True,
        help="shared folder for the manifest; reuse it to resume",
    )
    migrate_cmd.add_argument(
        "--execute",
        action="store_true",
        help="carry the plan out instead of only showing it",
    )
    migrate_cmd.add_argument(
        "--definitions", help="JSON file with each table's keys and constraints"
    )
    migrate_cmd.add_argument("--schema", help="schema of the names that have none")
    migrate_cmd.add_argument(
        "--view-schema",
        action="append",
        default=[],
        help="a schema to search for views too, or *",
    )
    migrate_cmd.add_argument(
        "--tablets",
        type=int,
        help="pieces of each new table; by default chosen from its size",
    )
    migrate_cmd.add_argument(
        "--workers",
        type=int,
        default=DEFAULT_WORKERS,
        help="hash buckets of a parallel copy",
    )
    migrate_cmd.add_argument(
        "--threshold",
        type=int,
        default=PARALLEL_COPY_ROWS,
        help="rows from which a copy is parallel",
    )
    migrate_cmd.add_argument(
        "--buckets-per-commit",
        type=int,
        help="copy in several jobs to limit shuffle space",
    )
    migrate_cmd.add_argument(
        "--analyze",
        **flag_kwargs,
        help="refresh the statistics of tables that had some",
    )
    migrate_cmd.add_argument(
        "--rollback",
        **flag_kwargs,
        help="restore the half-done table and the views after a failure",
    )

    rollback_cmd = subparsers.add_parser(
        "rollback", help="undo the unfinished part of an interrupted move"
    )
    rollback_cmd.set_defaults(command=_rollback)
    rollback_cmd.add_argument(
        "--work-dir", required=True, help="the work folder of that move"
    )

    query_cmd = subparsers.add_parser(
        "query", help="run a ready-made job over a folder of Parquet tables"
    )
    query_cmd.set_defaults(command=_query)
    query_cmd.add_argument(
        "name",
        choices=list(get_all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_cmd.add_argument(
        "--data", required=True, help="folder with one NAME.parquet per table"
    )
    query_cmd.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its first rows are shown",
    )

    watch_cmd = subparsers.add_parser(
        "watch", help="keep a progress or alert table current as polls arrive"
    )
    watch_cmd.set_defaults(command=_watch)
    watch_cmd.add_argument("what", choices=list(_WATCH_STREAMS))
    watch_cmd.add_argument(
        "--data", required=True, help="folder with run_tasks.parquet"
    )
    watch_cmd.add_argument(
        "--polls", required=True, help="folder in which Parquet files of polls arrive"
    )
    watch_cmd.add_argument(
        "--output", required=True, help="folder of the table to keep"
    )
    watch_cmd.add_argument(
        "--checkpoint", required=True, help="folder from which a restart continues"
    )
    watch_cmd.add_argument(
        "--interval", default="10 seconds", help="time between batches"
    )
    watch_cmd.add_argument(
        "--log-lag",
        type=float,
        default=TaskLog.lag_seconds,
        help="seconds the task log may be behind",
    )
    watch_cmd.add_argument(
        "--expected-tasks",
        type=int,
        help="size that the log will reach; it sizes the table's parts",
    )
    watch_cmd.add_argument(
        "--once", action="store_true", help="stop after the polls that are there now"
    )
    return parser
