"""Small data lakes for tests. All data is synthetic, and much of it is intentionally malformed."""

import base64
import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from changeflow.queries.lake import TABLE_KEYS, SCHEMAS, get_dataset_name

EDGE_CASE_STRINGS = [
    "",
    " ",
    " edge ",
    'say "hi"',
    "a,b",
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "é嵐😀",
    "null",
    "#x",
    "a b\x01",
]
CHANGE_TYPES = ["insert"] * 4 + ["update"] * 8 + ["delete"] * 3 + ["merge"] * 2
EDGE_CASE_CHANGE_TYPES = [
    None,
    "",
    "other",
    "INSERT",
    "update_preimage",
    "update_postimage",
]
LARGE_INT = 2**62
EDGE_CASE_BYTES = [
    b"",
    b"\x00",
    b"\x80",
    b"\xff" * 20,
    b"\x00" * 30 + b"\x07",
    b"\x7f" * 16,
    b"\x12" * 15,
    bytes(range(200)),
]
BOUNDARY_TIMESTAMPS = [
    datetime(2025, month, day, tzinfo=UTC)
    for month, day in [(1, 15), (2, 1), (2, 2), (2, 15), (3, 1)]
]
TABLE_NAMES = [*TABLE_KEYS, "ACCOUNTS", "accounts ", "retired", "x" * 150]

VALUES_BY_COLUMN = {
    "account_id": [7] * 14
    + [-1, -100, -101, 0, 99, 100, LARGE_INT, LARGE_INT + 1, *range(200, 220)],
    "payment_id": list(range(60)),
    "plan_code": ["A", "a", "A ", "", "B"],
    "account_status": ["active", "ACTIVE", "active ", "", "n/a", "007", "a=b%20"],
    "balance": [
        Decimal(text)
        for text in ("0.00", "-0.50", "1.28", "-1.28", "-128.00", "9999999999999999.99")
    ],
    "premium": [Decimal(text) for text in ("0.00", "-7.25", "99999999.99")],
    "risk_score": [0.0, 0.1, 1e10, 1e-300, math.nan, math.inf, -math.inf],
    "copay_rate": [0.0, 0.1, 3e38, math.nan, math.inf],
    "is_paperless": [True, False],
    "tier": [-128, -1, 1, 127],
    "dependents": [0, 32767],
    "address": [
        {"street": text, "city": None, "postal_code": "1"}
        for text in EDGE_CASE_STRINGS[3:9]
    ]
    + [{}],
    "tags": [[], [None], ["b", "a"], ["a", "b"], EDGE_CASE_STRINGS],
    "card_token": EDGE_CASE_BYTES,
    "amount_bytes": EDGE_CASE_BYTES,
    "fee_base64": [
        *(base64.b64encode(data).decode() for data in EDGE_CASE_BYTES),
        *("AB==", "A===", "AAA", "AAA\n", "AA=A", "-_-_"),
    ],
    "paid_text": [
        *(
            "2025-1-2",
            "2025-01-02T3:4:5",
            "2024-02-29 23:59:59",
            "0001-01-01",
            "1582-10-10",
            "2025-02-29",
        ),
        *(
            "2025-01-02 24:00:00",
            "2025-01-02 00:00:60",
            "0000-01-01",
            "2025-01-02\n",
            "2025-01-02Z",
            "２０２５-01-02",
        ),
    ],
    "receipt_uri": [
        "s3://b/",
        "s3://b",
        "s3:///p",
        "S3://b/p",
        " s3://b/p",
        "s3://b//p q?x#y",
        "s3://b\n/p\nq\n",
    ],
    "line_items": [
        [],
        [None],
        [{"service_code": '"/é', "units": None, "charge": Decimal("1.50")}, {}],
    ],
    "extras": [[], [("z", None), ("a", "tab\t")]],
    **dict.fromkeys(
        ("opened_on", "starts_on", "ends_on"),
        [date(1900, 1, 1), date(2024, 2, 29), date(2199, 12, 31)],
    ),
    "updated_at": [
        datetime(2025, 1, 1, 0, 0, 0, micros, UTC) for micros in (0, 1, 120000, 999999)
    ],
    "destination_type": ["s3"] * 3 + ["sqlserver"] * 3 + ["SQLServer"],
    "group_name": ["one", "two"],
    "layer": ["silver"] * 4 + ["Gold"],
    "source_table": [*TABLE_NAMES, "", " \t"],
    "target_table": ["", "renamed"],
    "merge_keys": [["account_id"], []],
    "output_format": ["JSON", "csv", "parquet", "", "avro"],
    "auto_find": ["false"] * 4 + ["", "\tYes\n", "1"],
    "bucket_keyword": ["outbox", "　"],
    "bucket_url": ["s3://made-up//a/", "made-up", "/", " "],
}


def write_empty_lake(folder: Path) -> None:
    for dataset in SCHEMAS:
        _write(folder, dataset, [])


def write_hostile_lake(folder: Path, seed: int = 0) -> None:
    """Write a lake with key skew, duplicate rows, duplicate and null keys, and commits on every window boundary."""
    rng = random.Random(seed)
    history = [
        _commit("retired", 3, BOUNDARY_TIMESTAMPS[0]),
        _commit("accounts ", 0, BOUNDARY_TIMESTAMPS[1]),
    ]
    for table in TABLE_KEYS:
        timestamps = sorted(
            [
                *BOUNDARY_TIMESTAMPS,
                *BOUNDARY_TIMESTAMPS[:2],
                *(_random_timestamp(rng) for _ in range(190)),
            ]
        )
        commits = list(zip(sorted(rng.sample(range(500), len(timestamps))), timestamps))
        history += [
            _commit(table, *commit, rng.choice(["MERGE", "OPTIMIZE"]))
            for commit in rng.sample(commits, 185)
        ]
        _write(
            folder,
            get_dataset_name(table, "changes"),
            _feed(rng, get_dataset_name(table, "changes"), commits),
        )
    _write(folder, "commit_history", history)
    for table in ("accounts", "coverages"):
        rows = [_row(rng, get_dataset_name(table, "snapshot")) for _ in range(40)]
        drifted_rows = [_mutate_row(rng, row) for row in rows[10:]] + [
            _row(rng, get_dataset_name(table, "replica")) for _ in range(8)
        ]
        _write(folder, get_dataset_name(table, "snapshot"), rows + rows[:3])
        _write(
            folder, get_dataset_name(table, "replica"), drifted_rows + drifted_rows[:3]
        )
    for dataset in ("sync_status", "export_status"):
        _write(folder, dataset, [_random_status_row(rng) for _ in range(22)])
    _write(
        folder,
        "outbound_config",
        [
            {**_row(rng, "outbound_config"), "entry_id": entry_id}
            for entry_id in range(90)
        ],
    )
    _write(folder, "source_columns", _random_column_descriptions(rng))


def _feed(rng: random.Random, dataset: str, commits: list) -> list[dict]:
    rows = []
    for version, committed_at in (
        rng.choices(commits, k=220)
        + [commit for commit in commits if commit[1] in BOUNDARY_TIMESTAMPS] * 4
    ):
        for _ in range(rng.choice([1, 1, 3])):
            row = _row(rng, dataset)
            change_type = rng.choice(
                EDGE_CASE_CHANGE_TYPES if rng.random() < 0.1 else CHANGE_TYPES
            )
            images = [(row, change_type)]
            if change_type == "update":
                images = [
                    (row, "update_preimage"),
                    (_mutate_row(rng, row), "update_postimage"),
                ]
            for values, image_type in images:
                timestamp = (
                    committed_at if rng.random() < 0.97 else _random_timestamp(rng)
                )
                cdc_metadata = {
                    "_change_id": len(rows),
                    "_change_type": image_type,
                    "_commit_version": version,
                }
                rows.append({**values, **cdc_metadata, "_commit_timestamp": timestamp})
    rows += rng.choices(rows, k=30) + [rng.choice(rows)] * 40
    rng.shuffle(rows)
    return rows


def _row(rng: random.Random, dataset: str) -> dict:
    columns = [column.split()[0] for column in SCHEMAS[dataset].split(", ")]
    return {
        column: _random_value(rng, column)
        for column in columns
        if not column.startswith("_")
    }


def _random_value(rng: random.Random, column: str):
    return (
        None
        if rng.random() < 0.1
        else rng.choice(VALUES_BY_COLUMN.get(column, EDGE_CASE_STRINGS))
    )


def _mutate_row(rng: random.Random, row: dict) -> dict:
    return {
        **row,
        **{
            column: _random_value(rng, column)
            for column in rng.sample(sorted(row), rng.randrange(5))
        },
    }


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2024, 12, 30, tzinfo=UTC) + timedelta(days=rng.uniform(0, 99))


def _commit(
    table: str, version: int, committed_at: datetime, operation: str = "WRITE"
) -> dict:
    return {
        "table_name": table,
        "commit_version": version,
        "commit_timestamp": committed_at,
        "operation_name": operation,
    }


def _random_status_row(rng: random.Random) -> dict:
    timestamp = rng.choice(
        [
            None,
            *BOUNDARY_TIMESTAMPS,
            _random_timestamp(rng),
            datetime(2026, 1, 1, tzinfo=UTC),
        ]
    )
    return {
        "table_name": rng.choice(TABLE_NAMES),
        "destination_type": rng.choice(VALUES_BY_COLUMN["destination_type"]),
        "latest_updated_timestamp": timestamp,
        "last_run_time": timestamp,
        "last_processed_version": rng.choice([None, 40, 250, 251, 9000]),
    }


def _random_column_descriptions(rng: random.Random) -> list[dict]:
    names = [
        "Id",
        " id",
        "ID ",
        "Éa b",
        "éa b",
        "",
        "\t",
        "# Partition Information",
        " #x",
        "Other",
        "Id",
    ]
    names += [
        "Notes ",
        "holder_name",
        "account_status",
        "plan_code",
        "sponsor",
        "network",
    ]
    types = [
        "varchar(5)",
        "char(2)",
        "VARCHAR(5)",
        "decimal(9,2)",
        "int",
        "tinyint",
        "map<int,int>",
        "void",
        "",
    ]
    return [
        {
            "table_name": table,
            "row_no": row_no,
            "col_name": name,
            "data_type": rng.choice(types),
        }
        for table in TABLE_NAMES
        for row_no, name in enumerate(rng.sample(names, len(names)))
    ]


def _write(folder: Path, dataset: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[dataset]))
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{dataset}.parquet")
