"""Run one migration attempt in a separate process with a file-backed Hive metastore.

The first attempt simulates a crash after the load step.
"""

from __future__ import annotations

import os
import sys

from shardshift.migration import Options, Step, migrate
from shardshift.session import build_session


def die_after_load(step: Step) -> None:
    if step.action == "load":
        print("stopped after load", flush=True)
        os._exit(0)


def main(attempt: str, base_dir: str) -> None:
    spark_conf = {
        "spark.sql.catalogImplementation": "hive",
        "spark.sql.warehouse.dir": f"{base_dir}/warehouse",
        "spark.sql.shuffle.partitions": "2",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
    }
    spark = build_session("local[2]", spark_conf)
    migrate_args = (
        spark,
        ["numbers"],
        f"{base_dir}/work",
        None,
        Options(view_schemas=["*"]),
    )
    if attempt == "first":
        spark.range(100).write.saveAsTable("numbers", format="parquet")
        spark.sql("CREATE SCHEMA reports")
        spark.sql(
            "CREATE VIEW reports.small AS SELECT * FROM default.numbers WHERE id < 10"
        )
        migrate(*migrate_args, execute=True, on_step=die_after_load)

    detected_state = migrate(*migrate_args, execute=True).steps[0].detail
    table_row_count = spark.table("numbers").count()
    view_row_count = spark.table("reports.small").count()
    print(
        f"found {detected_state}, {table_row_count} rows, {view_row_count} in the view, {spark.sql('SHOW TABLES').count()} table"
    )


if __name__ == "__main__":
    main(*sys.argv[1:])
