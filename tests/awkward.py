"""Generate small random tables that cover the edge cases of the raw data.

All data is synthetic, including the deliberately malformed JSON. Values are drawn from small
pools so that nulls, ties, duplicates, unmatched keys and boundary values occur frequently.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow
import pyarrow.parquet
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martworks.sources.schemas import SCHEMAS

Records = list[dict[str, Any]]

TEXTS = ["", "  ", "\t", "Price by date.", "Größe_2 größe", 'a,b "c"', "x9.x9", None]
RUN_IDS = [
    "r1",
    "R1",
    "2024-03-01T06:00:00+00:00",
    "back/a=b*c ~50% #ü",
    "r2",
    "r3",
    "r4",
]
TASK_IDS = ["a", "B", "a.b", "ä", "z"]
PROJECTS = ["p", "q"]
COLUMN_NAMES = ["id", "ID", "amount", "größe", None]
NODE_IDS = [f"n{number}" for number in range(30)]
MALFORMED_BODIES = [
    None,
    "",
    " ",
    "[]",
    "null",
    '"a"',
    "7",
    "{}",
    "{'a': 1}",
    '{"a": NaN}',
    "{} {}",
]
AMOUNTS = ["0", "-5.25", "10", "10.01", "999.99", "1000", "2500.50"]
MONTH_ENDS = [
    date(2021, 1, 30),
    date(2022, 1, 30),
    date(2022, 12, 30),
    date(2023, 11, 29),
]
MESSAGES = [
    None,
    "",
    " \t ",
    "\nsecond line only",
    "Connection to host-7 hit a TIMEOUT",
    "timeout_connection\r\n\tat a.b(C:1) connection",
    "reconnection timeouts",
    "ätimeoutä connection 📦 \x7f\\\x85\u2028",
    'took  12ms\tfor "q1" \x1b[0m\x00',
]


class _RandomDataGenerator(random.Random):
    def pick(self, *values: Any) -> Any:
        return self.choice(values)

    def maybe(self, value: Any) -> Any:
        return None if self.random() < 0.15 else value

    def some(self, factory, max_length: int) -> list | None:
        return self.maybe(
            [self.maybe(factory()) for _ in range(self.randint(0, max_length))]
        )

    def key(self, row_count: int) -> int | None:
        """Return a foreign key into `row_count` rows; it may be null or unmatched."""
        return self.maybe(self.randint(0, row_count + 1))

    def money(self) -> Decimal | None:
        return self.maybe(Decimal(self.choice(AMOUNTS)))

    def rate(self) -> Decimal | None:
        return self.maybe(
            Decimal(self.pick("0", "0", "0.08", "0.10", "0.11", "-0.01", "1"))
        )

    def day(self) -> date | None:
        start = self.choice(MONTH_ENDS)
        return self.maybe(start + timedelta(days=self.randint(0, 4)))

    def moment(self) -> datetime:
        """Return a timestamp biased toward midnight and the US Eastern daylight saving gap."""
        start = self.pick(datetime(2024, 2, 28, 23, 50), datetime(2024, 3, 10, 2, 0))
        offset = timedelta(
            hours=self.pick(0, 0, 0, 6, 24, 25), minutes=5 * self.randint(0, 3)
        )
        return start + offset + timedelta(microseconds=self.pick(0, 0, 1))

    def fqn(self) -> str:
        return f"db.{self.pick('t', 'T', 'Ä b', 'ä b')}{self.randint(0, 4)}"


def _make_warehouse_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def random_text() -> str | None:
        return rng.choice(TEXTS)

    def make_party(key: int) -> tuple:
        return key, random_text(), random_text(), rng.key(4), random_text(), rng.money()

    def make_part(key: int) -> tuple:
        category = rng.maybe("M"), rng.pick("B", "b "), "T"
        return (
            key,
            random_text(),
            *category,
            rng.key(3),
            rng.maybe("BOX"),
            rng.money(),
            random_text(),
        )

    def make_order(key: int) -> tuple:
        priority = rng.pick("1-URGENT", "5-low ", None)
        status = rng.pick("F", "o", None)
        return (
            key,
            rng.key(40),
            status,
            rng.money(),
            rng.day(),
            priority,
            random_text(),
            0,
            random_text(),
        )

    def make_line_item() -> tuple:
        keys = rng.randint(0, 130), rng.key(3), rng.key(10), rng.key(6)
        amounts = (
            rng.maybe(Decimal(rng.pick(0, 1, 7, 50, 51))),
            rng.money(),
            rng.rate(),
            rng.rate(),
        )
        flags = rng.pick("R", "r", "A", "N", None), rng.pick("F", "O", "O ")
        shipping = rng.pick("NONE", "COLLECT COD", "none"), rng.pick(
            "AIR", "AIR ", "SHIP", None
        )
        return (
            *keys,
            *amounts,
            *flags,
            rng.day(),
            rng.day(),
            rng.day(),
            *shipping,
            random_text(),
        )

    part_suppliers = [
        (rng.randint(1, 13), rng.randint(0, 8), rng.key(2), rng.money(), random_text())
        for _ in range(90)
    ]
    line_items = [make_line_item() for _ in range(300)]
    return {
        "region": [(0, "NORTH"), (1, "SOUTH"), (2, "EMPTY")],
        "nation": [
            (0, "A", 0),
            (1, "B", 0),
            (2, "C", 1),
            (3, "D", 1),
            (4, "ADRIFT", 9),
        ],
        "src_supplier": [(*make_party(key), random_text()) for key in range(7)],
        "src_customer": [
            (*make_party(key), random_text(), random_text()) for key in range(-2, 40)
        ],
        "src_part": [make_part(key) for key in range(11)],
        "src_partsupp": part_suppliers + part_suppliers[:10],
        "src_orders": [make_order(key) for key in range(120)],
        "src_lineitem": line_items + line_items[:20],
    }


def _make_upload_body(rng: _RandomDataGenerator) -> str | None:
    def drop_random_fields(fields: dict) -> dict:
        return {name: value for name, value in fields.items() if rng.random() > 0.04}

    def maybe_corrupt(value: Any, *invalid_values: Any) -> Any:
        return rng.pick(None, *invalid_values) if rng.random() < 0.1 else value

    def make_result() -> Any:
        fields = {
            "unique_id": maybe_corrupt(
                rng.pick(*NODE_IDS[:3] * 10, *NODE_IDS), 5, "unknown"
            ),
            "status": maybe_corrupt(
                rng.pick(*["success"] * 12, "pass", "error", "fail"), True, "Error"
            ),
            "execution_time": maybe_corrupt(
                rng.pick(0, 1, 1.5, 2, 3, 4.25, -1, 1e-7), "2", True, [1]
            ),
            "message": maybe_corrupt('ünï "q"\n', {"a": 1}, 3),
            "failures": maybe_corrupt(rng.randint(0, 3), "1", 1.5),
        }
        return maybe_corrupt(drop_random_fields(fields), 1, "text", [])

    if rng.random() < 0.07:
        return rng.choice(MALFORMED_BODIES)
    payload = {
        "metadata": maybe_corrupt(
            {"invocation_id": maybe_corrupt(f"i{rng.randint(0, 99)}", 7)}, "text"
        ),
        "args": maybe_corrupt({"which": maybe_corrupt("run", ["run"])}, []),
        "elapsed_time": 99,
        "results": maybe_corrupt(
            [make_result() for _ in range(rng.randint(0, 4))], {"status": "error"}, "[]"
        ),
    }
    json_options = {"indent": rng.pick(None, 1), "ensure_ascii": rng.pick(True, False)}
    body = json.dumps(drop_random_fields(payload), **json_options)
    return rng.pick(*[body] * 50, body[:-1], f"{body}]", f"{body},1")


def _runs(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_node(index: int) -> tuple:
        preceding_ids = NODE_IDS[max(index - 4, 0) : index] * 8
        dependencies = rng.some(
            lambda: rng.pick(*preceding_ids, *NODE_IDS[index : index + 3], "unknown"), 3
        )
        column_docs = rng.some(lambda: (rng.choice(COLUMN_NAMES), rng.choice(TEXTS)), 4)
        tags = rng.some(lambda: rng.pick("pii", "PII", "gold", ""), 2)
        resource_type = rng.pick("model", "model", "source", "test")
        base_fields = (
            NODE_IDS[index],
            rng.choice(PROJECTS),
            resource_type,
            rng.maybe("view"),
            rng.maybe(rng.fqn()),
        )
        return *base_fields, rng.choice(TEXTS), tags, dependencies, column_docs

    def make_upload(upload_id: int) -> tuple:
        run_key = rng.choice(PROJECTS), rng.pick(*RUN_IDS * 3, f"solo{upload_id}")
        return (
            upload_id,
            *run_key,
            rng.choice(TASK_IDS),
            rng.moment(),
            _make_upload_body(rng),
        )

    return {
        "manifest_nodes": [make_node(index) for index in range(len(NODE_IDS))],
        "run_shards": [
            make_upload(upload_id)
            for upload_id in rng.sample(range(0, 6_000_000, 1000), 160)
        ],
    }


def _make_catalog_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_column() -> tuple:
        return rng.choice(COLUMN_NAMES), rng.pick("int", "INT", None)

    def make_entry(fqn: str) -> tuple:
        tags = rng.some(lambda: rng.pick("pii", "Gold", "ü"), 3)
        columns = rng.some(lambda: (*make_column(), rng.choice(TEXTS)), 4)
        service = rng.pick("s1", "s2", "never crawled")
        table_type = rng.pick("table", "view")
        is_deleted = rng.random() < 0.3
        return fqn, service, table_type, rng.choice(TEXTS), tags, is_deleted, columns

    column_lists = [None, [], [None], *(rng.some(make_column, 4) for _ in range(5))]

    def make_listing(listing_id: int) -> tuple:
        crawl_key = rng.pick("s1", "s2", "new"), datetime(
            2024, 3, 10, rng.randint(0, 4), 30
        )
        metadata = None, [("id", "int")]
        if rng.random() < 0.4:
            metadata = rng.pick(None, "", "d"), rng.choice(column_lists)
        return listing_id, *crawl_key, rng.fqn(), "table", *metadata

    def make_ingestion_event(record_id: int) -> tuple:
        start_ms = rng.pick(
            -300_000,
            86_100_000,
            86_100_000,
            150_900_000,
            rng.randint(0, 20) * 21_600_000,
        )
        ts_ms = start_ms + 5000 * rng.randint(0, 180) + rng.pick(0, 0, 0, 1, -1)
        final_status = rng.pick(
            "success", "partialSuccess", "failed", "error", "Success", None
        )
        event_type = rng.pick("trigger", "status", "status", "other")
        return (
            record_id,
            rng.pick("i", "I", "j"),
            event_type,
            ts_ms,
            rng.pick("running", final_status),
        )

    events = [
        make_ingestion_event(record_id) for record_id in rng.sample(range(1000), 500)
    ]
    return {
        "catalog_entries": [
            make_entry(fqn) for fqn in sorted({rng.fqn() for _ in range(30)})
        ],
        "catalog_crawls": [
            make_listing(listing_id) for listing_id in rng.sample(range(1000), 400)
        ],
        "ingestion_events": events + events[:40],
    }


def _make_log_tables(rng: _RandomDataGenerator) -> dict[str, list[tuple]]:
    def make_event(event_id: int, received_at: datetime) -> tuple:
        task_key = (rng.choice(PROJECTS), rng.choice(RUN_IDS), rng.choice(TASK_IDS))
        pod = (
            rng.pick("pod", "pod", "Pod", None),
            rng.maybe("db"),
            *rng.pick(task_key, task_key, (None,) * 3),
        )
        severity = rng.pick("ERROR", "error ", " Fatal", "ERROR\n", "INFO", None)
        timestamps = rng.maybe(rng.moment()), received_at
        return (
            event_id,
            *timestamps,
            severity,
            rng.choice(TEXTS),
            rng.choice(MESSAGES),
            rng.maybe(pod),
        )

    deliveries = sorted({(rng.randint(0, 400), rng.moment()) for _ in range(600)})
    events = [make_event(*delivery) for delivery in deliveries]
    return {"log_events": events + events[:30]}


def make_tables(seed: int) -> dict[str, Records]:
    """Generate every raw table as a list of records in random order."""
    rng = _RandomDataGenerator(seed)
    tables = (
        _make_warehouse_tables(rng)
        | _runs(rng)
        | _make_catalog_tables(rng)
        | _make_log_tables(rng)
    )
    columns = {name: StructType.fromDDL(SCHEMAS[name]).names for name in tables}
    return {
        name: [
            dict(zip(columns[name], row, strict=True))
            for row in rng.sample(rows, len(rows))
        ]
        for name, rows in tables.items()
    }


def write_tables(data_dir: Path, tables: dict[str, Records]) -> None:
    """Append the records to their tables in `data_dir`, writing one new Parquet file per table."""
    for name, records in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        file_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pyarrow.parquet.write_table(
            pyarrow.Table.from_pylist(records, schema), file_path
        )
