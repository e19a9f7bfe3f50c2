"""Generate a small synthetic fleet dataset that consists mostly of edge cases.

Names need quoting or truncation, references dangle or cross databases, views and foreign keys form cycles,
scripts and manifests are deliberately corrupted, and process ids are reused by overlapping tasks.
"""

from __future__ import annotations

import hashlib
import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardshift.sources.fleet import SCHEMAS

ACCOUNT_COLUMNS = """
    account_id bigint, parent_id bigint, handle string, holder string, tier int, credit_limit decimal(14, 2),
    opened_on date, is_active boolean, note string"""
ENTRY_COLUMNS = """
    entry_id bigint, account_id bigint, posted_at timestamp_ntz, kind string, quantity int,
    unit_price decimal(12, 2), currency string, fx_rate double, external_ref string, reverses_id bigint,
    memo string, tags array<string>, origin struct<channel: string, terminal: int>, seal binary"""
_KEY_ONLY_TABLES = {
    "region": ["r_regionkey"],
    "nation": ["n_nationkey", "n_regionkey"],
    "customer": ["c_custkey", "c_nationkey"],
    "supplier": ["s_suppkey", "s_nationkey"],
    "part": ["p_partkey"],
    "orders": ["o_orderkey", "o_custkey"],
    "events": ["event_id"],
    "documents": ["doc_id"],
    "embeddings": ["vec_id"],
}
COLUMNS = {
    **SCHEMAS,
    **{
        table: ", ".join(f"{key} bigint" for key in keys)
        for table, keys in _KEY_ONLY_TABLES.items()
    },
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int",
    "ledger_accounts": ACCOUNT_COLUMNS,
    "ledger_entries": ENTRY_COLUMNS,
    "ledger_entries_partial": ENTRY_COLUMNS,
}

# 30 minutes before the daylight saving transition in New York (02:00 to 03:00).
START_TIME = datetime(2025, 3, 9, 1, 30)
EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "a ",
    "NULL",
    r"\N",
    "tab\there",
    "two\r\nlines",
    "end\\",
    r"\\t",
    "\b\f\v",
    "倉庫",
    "😀",
]

_COUNTER_COLUMNS = (
    "tuples_processed bytes_processed bytes_total tuples_total tuples_done partitions_total partitions_done"
).split()
_SCHEMA_NAMES = ["public", "Public", "a_b", "a"]
_EDGE_CASE_NAMES = [
    "T",
    "b_c",
    "c",
    "b.c",
    'say "hi"',
    "two words",
    "x$1",
    "a" * 49,
    "a" * 50,
    "a" * 38 + "é" * 8,
    "倉" * 21,
]
_SCRIPT_TABLES = [
    ("s", "t"),
    ("s", "t2"),
    ("s", "T"),
    ("S", "a.b$"),
    ("s", "größe"),
    ("s", 'q"q'),
    ("s", r"x\E"),
]
_SCRIPT_LINES = r"""
CREATE TABLE @ (id int, CONSTRAINT pk PRIMARY KEY (id ASC, v DESC));
CREATE TABLE @ (~    id int,~    PRIMARY KEY((a, b) asc, c)~)~WITH (colocation=true, colocation_id='7', fillfactor=1);
create  table if not exists only @ ("Id" int, primary key ( "Id" , v)) with(COLOCATION_ID = 3) SPLIT INTO 3 TABLETS;
  CREATE TABLE @ (a text DEFAULT 'x;~y', PRIMARY KEY (a DESC)) WITH (Colocation = FALSE, SPLIT INTO 2 TABLETS) ;
CREATE TABLE @ PARTITION OF @ FOR VALUES WITH (modulus 2, remainder 0);
CREATE TABLE @ (asc_no int, PRIMARY KEY (asc_no ascending), PRIMARY KEY ((a)), PRIMARY KEY (é.b))
ALTER TABLE ONLY @~    add~ constraint "K ""1"" _n" FOREIGN KEY (a) REFERENCES @(id) ON DELETE CASCADE;
ALTER TABLE @ ADD CONSTRAINT k_N CHECK (a > 0), DROP CONSTRAINT "k_n""x", ADD  CONSTRAINT (;
CREATE UNIQUE INDEX CONCURRENTLY IF NOT EXISTS größe_ix ON ONLY @ (a);
create index "I x" on @ (a); create index "I x_n" on @ (a);
CREATE INDEX an_index_whose_name_takes_all_of_the_sixty_three_bytes_that_fit ON @ (a);
CREATE INDEX ON @ (a); CREATE INDEX 'ix' ON @ (b);; CREATE INDEX "" ON @ (c); CREATE INDEX s.i_n ON @ (d);
CREATE TRIGGER g AFTER INSERT ON @ FOR EACH ROW EXECUTE FUNCTION f();
COMMENT ON COLUMN @.a IS 'it''s; here~-- not a comment~end';
GRANT SELECT ON TABLE @ TO reader;
GRANT SELECT ON TABLE @, @ TO reader;
CREATE VIEW @ AS~ SELECT 'create view x' FROM @;
create or  replace view @ AS SELECT 1;
CREATE VIEWER @; ALTER VIEW @ OWNER TO x;
ALTER~VIEW @ SET (a);
-- Name: it's; Type: TABLE; Owner: -
   \connect db
SET yb_mode = on;
set  local YB_x = 1;
SET lock_timeout = 0; SETTLE; Owner: -;
SELECT pg_catalog.set_config ( 'yb_a', '', false);
SELECT set_config('search_path', '', false);
SELECT Binary_Upgrade_next(1);
SELECT pg_reload_conf ();
SELECT pg_cancel_backend~ (1);
SELECT 'pg_reload_conf' AS unconstraint x;
DO $$ BEGIN~SET yb_x = 1; END $$;
do~$$ BEGIN ruby_gate; éyb_x; yb_ ; $ END $$$;
DO $$;
'never closed
""".strip().split("\n")


def backup_name(name: str) -> str:
    """Return the expected backup table name, using a character-by-character reference implementation."""
    full_name = name + "_colocated_bak"
    if len(full_name.encode()) <= 63:
        return full_name
    prefix = max((name[:n] for n in range(41) if len(name[:n].encode()) <= 40), key=len)
    if len(prefix.encode()) == 40 and not prefix[-1].isascii():
        prefix = prefix[:-1]
    return (
        f"{prefix}_{hashlib.sha256(full_name.encode()).hexdigest()[:8]}_colocated_bak"
    )


def write(output_dir: Path, seed: int | None) -> str:
    """Write all tables to ``output_dir``. Tables are empty if ``seed`` is None, and omitted columns are null."""
    tables = {} if seed is None else _FleetGenerator(seed).tables()
    for name, schema_ddl in COLUMNS.items():
        schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class _FleetGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        relations = self.relations()
        constraints = [self.constraint(con_oid, relations) for con_oid in range(260)]
        runs = [self.run(run_id, relations) for run_id in range(1, 251)]
        dependents = [relation for relation in relations if relation["rule_oid"]]
        entries = [self.entry(2 * n) for n in range(300)]
        tables = {
            "cat_relations": relations,
            "cat_attributes": [
                self.attribute(r, n)
                for r in relations
                for n in range(-1, self.randint(-1, 5))
            ],
            "cat_constraints": constraints,
            "cat_depends": [
                self.dependency(r, relations)
                for r in dependents
                for _ in range(self.randint(1, 4))
            ],
            "migration_runs": runs,
            "schema_dumps": [self.dump(dump_id) for dump_id in range(300)],
            "work_files": [
                file for run in runs for file in self.files(run["run_id"], relations)
            ],
            "run_tasks": [self.task(task_id) for task_id in range(400)],
            "progress_polls": self.polls(),
            "ledger_accounts": [
                self.account(account_id) for account_id in range(-5, 25)
            ],
            "ledger_entries": entries,
            "ledger_entries_partial": [
                self.stale(self.choice(entries)) for _ in range(350)
            ]
            + [self.entry(1)] * 2,
            "lineitem": [
                dict(l_orderkey=self.randint(1, 9), l_linenumber=self.pick(1, 2, None))
                for _ in range(30)
            ],
            **{
                name: [{keys[0]: n} for n in range(i)]
                for i, (name, keys) in enumerate(_KEY_ONLY_TABLES.items())
            },
        }
        # Add a foreign key cycle explicitly: random data rarely has one that passes all the earlier checks.
        for oid, referenced_oid, name in ((3000, 3001, "hen"), (3001, 3000, "egg")):
            table = dict(
                rel_oid=oid,
                db_id=0,
                schema_name="public",
                rel_name=name,
                relkind="r",
                is_colocated=True,
            )
            relations.append(table)
            constraints.append(
                dict(
                    con_oid=oid,
                    conname="k",
                    contype="f",
                    conrelid=oid,
                    confrelid=referenced_oid,
                )
            )
        runs.append(
            runs[0] | dict(run_id=0, db_id=0, db_colocated=True, table_args=["hen,egg"])
        )
        return tables

    def pick(self, *values):
        return self.choice(values)

    def mostly(self, default, *alternatives):
        """Return ``default`` 93% of the time, otherwise one of ``alternatives`` (None if there are none)."""
        return default if self.random() < 0.93 else self.choice(alternatives or [None])

    def relations(self) -> list[dict]:
        kinds = {}
        for db_id in range(1, 13):
            for name in self.sample(_EDGE_CASE_NAMES, 6) + [f"t{n}" for n in range(12)]:
                schema = self.choice(_SCHEMA_NAMES)
                kinds[db_id, schema, name] = self.mostly(
                    self.pick("r", "v"), "m", "m", "p"
                )
                if self.random() < 0.3:
                    kinds[db_id, self.mostly(schema, "a"), backup_name(name)] = (
                        self.mostly("r", "v")
                    )
        return [
            dict(
                rel_oid=oid,
                db_id=db_id,
                schema_name=schema,
                rel_name=name,
                relkind=kind,
                is_colocated=self.mostly(self.pick(True, True, False)),
                num_hash_key_columns=self.pick(None, -1, 0, 1, 2, 9),
                live_rows=self.pick(None, 0, 1, 99_999, 100_000, 2**40 + 1),
                rule_oid=oid + 5000 if kind != "r" or oid % 7 == 0 else None,
            )
            for oid, ((db_id, schema, name), kind) in zip(
                self.sample(range(-20, 1000), len(kinds)), kinds.items()
            )
        ]

    def neighbour(self, relation: dict, relations: list[dict], kinds: str) -> int:
        same_db = [
            other
            for other in relations
            if other["db_id"] == relation["db_id"] and other["relkind"] in kinds
        ]
        return self.mostly(
            self.choice(same_db)["rel_oid"],
            self.choice(relations)["rel_oid"],
            2000 + self.randint(0, 2),
        )

    def attribute(self, relation: dict, attnum: int) -> dict:
        return dict(
            attrelid=relation["rel_oid"],
            attnum=attnum,
            attname=self.pick("id", 'a"b', "Col") + str(attnum),
            type_name=self.pick("text", None),
            attnotnull=False,
            attisdropped=self.mostly(False, True),
            attgenerated=self.pick("", None, "s"),
            stats=self.mostly(None, (None, None), (0.5, 8)),
        )

    def constraint(self, con_oid: int, relations: list[dict]) -> dict:
        child = self.choice(
            [relation for relation in relations if relation["relkind"] == "r"]
        )
        return dict(
            con_oid=con_oid,
            conname="k",
            contype=self.pick("p", "p", "f", "f", "u"),
            conrelid=self.mostly(child["rel_oid"], 2000, 2001),
            confrelid=self.mostly(self.neighbour(child, relations, "r")),
            conkey=self.mostly(
                [self.mostly(self.randint(1, 4)) for _ in range(self.randint(0, 3))]
            ),
        )

    def dependency(self, dependent: dict, relations: list[dict]) -> dict:
        return dict(
            objid=self.mostly(dependent["rule_oid"], 1),
            classid=self.mostly("pg_rewrite", "pg_class"),
            refobjid=self.neighbour(dependent, relations, "rvm"),
            refclassid=self.mostly("pg_class", "pg_proc"),
            refobjsubid=self.randint(-1, 2),
            deptype=self.mostly("n", "i"),
        )

    def run(self, run_id: int, relations: list[dict]) -> dict:
        db_id = self.randint(1, 12)
        candidates = [
            relation
            for relation in relations
            if relation["db_id"] == db_id and self.may_ask_for(relation)
        ]
        selected = self.sample(
            candidates, min(len(candidates), self.pick(0, 1, 1, 1, 2, 3, 99, 99, 99))
        )
        names = [
            self.typed_name(rel["schema_name"], rel["rel_name"])
            for rel in selected + selected[:1]
        ]
        return dict(
            run_id=run_id,
            db_id=db_id,
            started_at=self.moment(),
            db_colocated=self.mostly(True, False, None),
            table_args=[
                ",".join(names[:2]),
                None,
                " ;\t".join(names[2:]),
                self.mostly("", ".", '"', 'no.such, "".x'),
            ],
            do_execute=self.pick(True, True, False),
            copy_threads=self.mostly(self.pick(1, 3, 4), 0, -2),
            split_tablets=self.pick(1, 24),
            capture_mode=self.pick("batched", "per-object"),
            batch_size=self.mostly(self.pick(2, 32), 0),
            no_analyze=self.mostly(False, True),
            no_rollback=self.pick(True, False),
            work_dir=self.mostly(f"/w/{run_id}"),
            host="gate",
            port=9,
            servers=self.mostly([self.server() for _ in range(5)] + [None], [], None),
        )

    def may_ask_for(self, relation: dict) -> bool:
        is_valid_table = (
            relation["relkind"] == "r" and relation["is_colocated"] is not None
        )
        return self.mostly(is_valid_table, False, False, True)

    def server(self) -> tuple:
        host = self.pick("n1", " n1", "n2\t", "N1", " ", None)
        return host, self.pick(1, 2, None), self.mostly("primary", None, "replica")

    def typed_name(self, schema: str, name: str) -> str:
        quoted = '"' + name.replace('"', '""') + '"'
        if schema == "public" and "." not in name:
            return self.pick(name, quoted)
        return self.pick(f"{schema}.{name}", f'\n"{schema}" . {quoted} ')

    def script(self) -> str | None:
        """Build a random, often truncated script from ``_SCRIPT_LINES``, where ``@`` is a table and ``~`` a newline."""
        sql_text = ""
        for line in self.choices(_SCRIPT_LINES, k=self.randint(0, 14)):
            while "@" in line:
                schema, name = self.choice(_SCRIPT_TABLES)
                name_template = self.pick(
                    "{0}.{1}", '"{0}"."{1}"', '{0} . "{1}"', "{0}.{2}"
                )
                line = line.replace(
                    "@", name_template.format(schema, name, name.title()), 1
                )
            sql_text += self.mostly("", "\n ", "\v") + f"{line}~".replace(
                "~", self.mostly("\n", "\r\n")
            )
        return self.mostly(
            sql_text[: self.pick(None, None, -1, -self.randint(2, 40))], None, " \n"
        )

    def dump(self, dump_id: int) -> dict:
        objects = [
            (self.mostly(schema), name, self.pick("live", "li$1ve", "l\\v", name, None))
            for schema, name in self.choices(_SCRIPT_TABLES, k=self.randint(0, 5))
        ]
        kind = self.pick("table", "backup", "view")
        return dict(
            dump_id=dump_id,
            run_id=self.randint(1, 270),
            kind=kind,
            sql_text=self.script(),
            objects=objects,
        )

    def manifest(self, work_dir: str, relations: list[dict]) -> str | None:
        entries = []
        for relation in self.choices(relations, k=self.randint(0, 6)):
            entry = dict(
                schema=relation["schema_name"],
                name=relation["rel_name"],
                oid=7,
                depends_on=["z", "a", "z"],
            )
            entry["ddl_file"] = (
                self.pick(f"{work_dir}/", "/old/", "/gone/", "")
                + f"view_{self.randint(0, 3)}.sql"
            )
            mutated_entry = {
                key: self.mostly(value)
                for key, value in entry.items()
                if self.mostly(True)
            }
            entries += [mutated_entry] * self.pick(1, 2)
        text = json.dumps(
            dict(
                views_create_order=self.mostly([*entries, None, 5], None, {}), tables=[]
            ),
            indent=2,
        )
        malformed = (
            text[:-2],
            text + "}",
            text * 2,
            f"[{text}]",
            text.replace('"', "'"),
            text.replace("],", "]"),
            "",
            None,
        )
        return self.pick(text, text, text + "\n", self.choice(malformed))

    def files(self, run_id: int, relations: list[dict]) -> list[dict]:
        work_dir = f"/w/{run_id}"
        bodies = {
            f"{folder}/manifest.json": self.manifest(work_dir, relations)
            for folder in (work_dir, "/elsewhere")
        }
        for path in (
            f"{work_dir}/view_0.sql",
            f"{work_dir}/view_1.sql",
            "/old/view_1.sql",
            "/view_2/a.sql",
            "/preview_.sql",
        ):
            bodies[path] = self.script() if run_id < 40 else None
        return [
            dict(run_id=run_id, file_path=path, modified_at=START_TIME, body=body)
            for path, body in bodies.items()
        ]

    def moment(self) -> datetime:
        return START_TIME + timedelta(
            seconds=20 * self.randint(0, 400), microseconds=self.pick(0, 0, 1)
        )

    def task(self, task_id: int) -> dict:
        started_at = self.moment()
        return dict(
            task_id=task_id,
            run_id=self.pick(1, 2, 999),
            rel_oid=self.randint(1, 25),
            kind=self.pick(
                "copy",
                "copy",
                "copy",
                "index",
                "index",
                "ddl",
                "drop_view",
                "create_view",
                "insert",
            ),
            total_rows=self.mostly(self.pick(0, 10, 1001)),
            num_buckets=self.mostly(self.pick(3, 4), 0, None),
            bucket_no=self.mostly(self.randint(0, 11)),
            src_pid=self.mostly(self.randint(1, 5)),
            dst_pid=self.mostly(self.randint(1, 5)),
            started_at=started_at,
            ended_at=self.mostly(
                started_at + timedelta(seconds=self.pick(-90, 0, 20, 200, 900, 5000))
            ),
            error_code=self.pick(None, None, None, None, "42710", "42P07", "57014"),
            error_text=self.mostly(None, "", "two\nlines"),
        )

    def polls(self) -> list[dict]:
        keys = sorted(
            {
                (self.pick(1, 2, 999), self.randint(1, 4), self.moment())
                for _ in range(1500)
            }
        )
        polls = [
            dict(
                run_id=run_id,
                pid=pid,
                polled_at=polled_at,
                command=self.pick("COPY", " BUILD\t", " ", None),
                status=self.pick(
                    *["IN PROGRESS"] * 12, "SUCCESS", "ERROR", "error", "", None
                ),
                phase=self.pick("scan", "", None),
                **{
                    name: self.pick(None, 0, *self.sample(range(1, 2000), 2))
                    for name in _COUNTER_COLUMNS
                },
            )
            for run_id, pid, polled_at in keys
        ]
        return self.sample(polls, len(polls)) + self.choices(polls, k=200)

    def text(self) -> str | None:
        return self.pick(*EDGE_CASE_STRINGS, None, None)

    def account(self, account_id: int) -> dict:
        return dict(
            account_id=account_id,
            parent_id=self.pick(None, 1, 99),
            handle=self.text(),
            holder=self.text(),
            tier=self.pick(None, 9, 10),
            credit_limit=self.pick(
                None, Decimal("-0.50"), Decimal("0.00"), Decimal("999999999999.99")
            ),
            opened_on=self.pick(None, date(2024, 2, 29)),
            is_active=self.pick(True, True, False, None),
            note=self.text(),
        )

    def entry(self, entry_id: int) -> dict:
        return dict(
            entry_id=entry_id,
            account_id=self.pick(7, self.randint(-5, 200)),
            posted_at=self.mostly(self.moment()),
            kind=self.pick("fee", "Fee", "charge", "", None),
            quantity=self.pick(None, -1, 0, 3, 2**31 - 1),
            unit_price=self.pick(
                None, Decimal("-1.00"), Decimal("0.05"), Decimal("9999999999.99")
            ),
            currency=self.text(),
            fx_rate=self.pick(
                None, float("nan"), float("inf"), 0.1 + 0.2, 1e-300, self.random()
            ),
            external_ref=self.text(),
            reverses_id=self.pick(None, entry_id, 3),
            memo=self.text(),
            tags=self.pick(
                None, [], [None], [""], ["a", None], [None, "a"], ["a", "b"], ["b", "a"]
            ),
            origin=self.pick(None, (None, None), ("", None), ("web", 1)),
            seal=self.pick(None, b"", b"\x00\xff"),
        )

    def stale(self, entry: dict) -> dict:
        """Return ``entry``, or occasionally a copy with one column regenerated."""
        column = self.choice(list(entry))
        return self.pick(
            entry, entry, entry | {column: self.entry(entry["entry_id"])[column]}
        )
