"""Generate synthetic tables with nulls, duplicates, ties, boundary values and malformed CSV.

Values are sampled from small pools so that every kind of collision occurs in a few hundred rows.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from packlane.model import ENTITIES, EVENTS, Entity
from packlane.sources.stage import RECORD_SCHEMA
from tests.building import make_arrow_table, at, day

LOAD_DATES = [day(1), day(29), day(43), day(57), day(85)]
TEXTS = [
    "a",
    "A",
    "a ",
    "",
    "NULL",
    r"\N",
    'say "hi", ok',
    "two\nlines",
    "é",
    "￿",
    "\U0001f4e6",
]
DATE_STRINGS = [
    "31-01-2020",
    "01-12-2024",
    "29-02-2023",
    "29-02-2024",
    "1-3-2021",
    "2024-01-05",
    "",
]
SHIFTS = [
    "10-03-2024 01:59",
    "10-03-2024 02:30",
    "2024-03-10 02:30:00",
    "2024-03-10 09:01",
    "10-03-2024",
    "11-03-2024",
    "10-03-2024 24:00",
    "30-02-2024 08:00",
    "2024-03-10",
    "10-03-2024 08:00\n",
]
ORDER_DATES = [day(n) for n in (-1, 1, 29, 42, 43, 57, 69, 70, 84)]
QUANTITIES = [-1, 0, 0, 3, 5, 5, 9, 40, 2**31 - 1]

VALUE_POOLS = {
    "customer_id": list(range(-1, 30)),
    "employee_id": list(range(14)),
    "order_id": [*range(-2, 60), 2**63 - 1],
    "event_id": [*range(-5, 500), -(2**63), 2**63 - 1],
    "inventory_id": list(range(70)),
    "sku_id": list(range(12)),
    "warehouse_id": list(range(5)),
    "hub_id": list(range(4)),
    "email": [
        "",
        "none",
        "É@x",
        "é@x",
        " B@X ",
        "b@x",
        *(f"{n}@test.example" for n in range(25)),
    ],
    "phone": [Decimal(n) for n in (0, -7, 10**38 - 1, *range(5550, 5575))],
    "segment": ["Retail", "retail", "Trade", ""],
    "registration_date": DATE_STRINGS,
    "join_date": DATE_STRINGS,
    "role": ["picker", "Picker"],
    "shift_start": SHIFTS,
    "shift_end": SHIFTS,
    "order_date": ORDER_DATES,
    "promised_ship_date": [
        day(43),
        day(70),
        day(71),
        day(84),
        day(85),
        date(2099, 12, 31),
    ],
    "order_value": [
        Decimal(v) for v in ("-0.01", "0.00", "1.50", "7.25", "19.99", "99999999.99")
    ],
    "item_count": [0, 1, 1, 2, 3, 8, 2**31 - 1],
    "order_channel": ["web", "WEB", "app"],
    "priority_flag": [0, 1],
    "on_hand_qty": QUANTITIES,
    "reserved_qty": QUANTITIES,
    "reorder_level": [-(2**31), 0, 4, 2**31 - 1],
    "last_restock_date": ORDER_DATES[:3],
    "event_type": [
        *["pick", "pack", "qc", "ship"] * 3,
        "qc_failed",
        "rework",
        "PICK",
        "pack ",
    ],
    "event_time": [
        datetime(1970, 1, 1),
        datetime(2024, 3, 10, 0, 0, 0, 1),
        *(at(n, hours) for n in (2, 43, 70, 71, 84) for hours in (0, 2.5, 9)),
    ],
}


def write_edge_case_tables(output_dir: Path, seed: int = 0, rows: int = 150) -> None:
    """Write all input tables as Parquet. Pass ``rows=0`` for empty tables."""
    rng = random.Random(seed)

    def write_table(name: str, schema: str, data: list[tuple]) -> None:
        rng.shuffle(data)
        pq.write_table(make_arrow_table(schema, data), output_dir / f"{name}.parquet")

    records = []
    for entity in ENTITIES:
        n_rows = rows * 5 if entity is EVENTS else rows
        data = [
            (*row, rng.choice(LOAD_DATES))
            for row in _generate_rows(entity, n_rows, rng)
        ]
        write_table(entity.raw_table, entity.raw_schema, data + data[: n_rows // 10])
        for file_index in range(4 if rows else 0):
            records += _generate_file_records(
                entity,
                file_index,
                _generate_rows(entity, n_rows * file_index // 5, rng),
                rng,
            )
    if rows:
        records += [
            (name, 1, "x,y", at(1)) for name in ("notes.txt", "a/ORDERS_MASTER.CSV")
        ]
    write_table("stage_records", RECORD_SCHEMA, records)
    grants = [("A", 0), ("A", 0), ("A", 1), ("a", 2), ("B", None), (None, 1), ("C", 99)]
    write_table(
        "employee_role_map", "role_name string, hub_id bigint", grants if rows else []
    )


def _generate_rows(entity: Entity, n_rows: int, rng: random.Random) -> list[tuple]:
    """Generate random rows; about a third copy an earlier row with one column resampled."""

    def sample_value(column: str) -> object:
        return (
            None if rng.random() < 0.05 else rng.choice(VALUE_POOLS.get(column, TEXTS))
        )

    rows: list[dict] = []
    for _ in range(n_rows):
        if rows and rng.random() < 1 / 3:
            column = rng.choice(entity.columns)
            rows.append(rng.choice(rows) | {column: sample_value(column)})
        else:
            rows.append({column: sample_value(column) for column in entity.columns})
    return [tuple(row.values()) for row in rows]


def _generate_file_records(
    entity: Entity, file_index: int, rows: list[tuple], rng: random.Random
) -> list[tuple]:
    """Generate CSV records. File 0 is header-only, file 2 forces quoting, file 3 is malformed."""
    csv_records = ['any "header']
    for row in rows:
        fields = [_format_csv_field(value, file_index == 2, rng) for value in row]
        if file_index == 3 and rng.random() < 0.5:
            corrupt_values = [
                "1,2",
                '"open',
                'in"side',
                '"a"b',
                '""',
                " 1",
                "1.5",
                "1e3",
                "9" * 39,
                "+7",
            ]
            fields[rng.randrange(len(fields))] = rng.choice(
                corrupt_values + DATE_STRINGS
            )
        csv_records.append(",".join(fields))
    file_name = f"batch {file_index}/{entity.file_suffix}"
    return [
        (file_name, n, text, at(file_index, n / 10))
        for n, text in enumerate(csv_records, start=1)
    ]


def _format_csv_field(value: object, force_quotes: bool, rng: random.Random) -> str:
    if value is None:
        return rng.choice(["", r"\N"])
    if isinstance(value, datetime):
        text = f"{value:%Y-%m-%d %H:%M:%S}"
    else:
        text = f"{value:%d-%m-%Y}" if isinstance(value, date) else str(value)
    needs_quotes = text in ("", r"\N") or any(char in text for char in '",\n')
    return '"' + text.replace('"', '""') + '"' if force_quotes or needs_quotes else text
