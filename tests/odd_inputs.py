"""Extend the sample inputs with duplicates, nulls, conflicting records and edge-case values.

All values here, including the malformed dates and lines, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Non-null columns and unique keys for each table.
NON_NULL_COLUMNS = {
    "availability_history": "building_availability_id load_date",
    "availability_periods": "building_availability_id period_id load_date",
    "rental_units": "unit_id load_date",
    "rental_properties": "property_id load_date",
    "comp_portfolio": "comp_id load_date",
    "bronze_leases": "batch_no",
    "crm_contacts": "contact_no row_version",
    "landed_lines": "line_id feed load_date",
    "load_control": "workspace_id sheet",
    "load_log": "run_id workspace_id process_name start_time end_time status",
    "column_catalog": "workspace_id table_schema table_name ordinal column_name data_type is_alias",
    "lake_files": "workspace_id folder path listing",
}
UNIQUE_KEYS = {
    "crm_contacts": "contact_no",
    "landed_lines": "line_id",
    "column_catalog": "workspace_id table_schema table_name ordinal",
    "lake_files": "workspace_id folder path listing",
}

EDGE_AMOUNTS = [
    Decimal(text)
    for text in ("0.00", "-1.00", "0.01", "200.00", "20000.00", "99999999.99")
]
EDGE_DATES = [
    date(1500, 3, 1),
    date(1969, 12, 31),
    date(2024, 2, 29),
    date(2025, 6, 15),
    date(2041, 1, 1),
]
EDGE_TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 6, 1),
    datetime(2025, 6, 24),
    datetime(2025, 7, 1),
]
EDGE_STRINGS = [
    "",
    " ",
    "a||b",
    "||",
    "<null>",
    "Unknown",
    "Ünï",
    "ｚ",
    "😀",
    "two\nlines",
]
EDGE_VALUES = {
    **dict.fromkeys(
        [
            "price",
            "max_price",
            "effective_price",
            "max_effective_price",
            "rent",
            "deposit",
        ],
        EDGE_AMOUNTS,
    ),
    **dict.fromkeys(
        ["from_date", "to_date", "enter_market", "exit_market", "lease_start"],
        EDGE_DATES,
    ),
    **dict.fromkeys(
        ["modified_at", "start_time", "end_time", "load_time"], EDGE_TIMESTAMPS
    ),
    **dict.fromkeys(
        [
            "notes",
            "home_phone",
            "floor_plan",
            "city",
            "state",
            "error_class",
            "column_name",
        ],
        EDGE_STRINGS,
    ),
    "sqft": [0, -8, 1, 8, 2**31 - 1],
    "days_on_market": [-1, 0, 2**31 - 1],
    "ordinal": [4095, 4096, 9000],
    "data_type": ["XML", "xml ", "VarBinary", "IMAGE", "NText", "alias"],
    "table_name": [
        "ERP_x",
        "erp_a__b__c",
        "erp_b__B",
        "erpx__b",
        "erp_c___d",
        "erp_d__",
    ],
    "control_key": [" 1 ", "1\t", "01", "", " "],
    "tgt_table": ["pmx_FACTa_PMX_Factb", "xPMX_DIMy_PMX_Fact", "PMXxDim", "pmx_dim"],
    "last_extract": [
        "02/29/2024 07:05",
        "2/29/2025 0:00",
        "1/1/2025 24:00",
        "1/1/2025 0:00 ",
        "3/9/2025 2:30",
    ],
    "folder": ["", "_hidden", ".hidden", "loose"],
    "path": ["_delta_log/0.json", "_delta_logs/x", "a/_b/c", "a/.b", "a_b/c.d", ""],
    "size_bytes": [0, 2**26, 25 * 2**20, 2**41],
    "row_count": [0, -199, 99],
    "status": ["success", "Cancelled", "Failure", "Failure"],
}
INVALID_LOAD_DATES = [
    "20250229",
    "20251301",
    "20250600",
    "+2025060",
    "2025060 ",
    "20250602\n",
    "２０２５０６０２",
    "00000101",
]
EDGE_LOAD_DATES = ["20240229", "09990101"]

JSON_LINES = [
    "{}",
    "null",
    "7",
    '[{"id":1}]',
    '{"id":1} trailing',
    '{"id":1}{"id":2}',
    '{"id":1},{"id":2}',
    "{'id':1}",
    ' {"id":1,"amount":12.34,"payee":"ÉCLAIR"} ',
    '{"id":901,"amount":12.34,"payee":"ÉCLAIR"}',
    '{"ID":902,"Amount":"1234567890123.00","payee":"éclair","memo":"\\"amount\\": 5"}',
    '{"id":903,"amount":"-0.50","payee":"ｅclair","memo":"\\u00e9\\n\\\\, \\"amount\\":1"}',
    '{"id":904,"amount":"7.00","payee":"éclair","detail":{"amount":7}}',
    '{"id":905,"feed":"its own","Load_Date":"its own","line_id":0}',
    '{"id":"1","new.field":"x","with space":"y","zz":null,"memo":""}',
]
CSV_LINES = [
    ",,,,,,,,",
    '"1","2","3","a,b","say ""hi""","",x, y ,01/02/2025 03:04',
    '1,2,3,a"b,,,,,',
    '1,2,3,"a"b,,,,,',
    '1,2,3,"open,,,,,',
    "1,2147483648,1,,,,,,",
    "1,0002147483647,1,,,,,,",
    "-1,2,3,,,,,,",
    " 1,2,3,,,,,,",
    "1,٢,3,,,,,,",
    "\ufeff1,2,3,,,,,,",
    "1,2,3,,,,,,2/30/2025 0:00",
    '1,2,3,"""",,,,,',
    " ",
]


def _generate_mutated_rows(
    table_name: str, rows: list[dict], rng: random.Random
) -> list[dict]:
    """Return ``len(rows) // 2`` new rows, each a copy of a random input row with up to three values changed."""
    mutated_rows = []
    for i in range(len(rows) // 2):
        row = dict(rng.choice(rows))
        for column in rng.sample(list(row), rng.randrange(4)):
            choices = [
                rng.choice(rows)[column],
                *([] if column in NON_NULL_COLUMNS[table_name].split() else [None]),
            ]
            if (table_name, column) == ("bronze_leases", "load_date"):
                choices.append(rng.choice(INVALID_LOAD_DATES + EDGE_LOAD_DATES))
            elif column in EDGE_VALUES:
                choices.append(rng.choice(EDGE_VALUES[column]))
            row[column] = rng.choice(choices)
            if table_name == "load_log":
                row["run_id"] = f"odd-{i}"
        if table_name in ("crm_contacts", "landed_lines"):
            row[UNIQUE_KEYS[table_name]] = -i - 1
        mutated_rows.append(row)
    return mutated_rows


def _build_edge_case_lines() -> list[dict]:
    feeds = {
        "erp_east__ledger": JSON_LINES,
        "erp_South__Odd.Name": JSON_LINES[:5],
        "control_csv": CSV_LINES,
    }
    lines = [(feed, line) for feed, feed_lines in feeds.items() for line in feed_lines]
    return [
        {
            "line_id": 10**9 + i,
            "feed": feed,
            "load_date": date(2025, 6, 16),
            "line": line,
        }
        for i, (feed, line) in enumerate(lines)
    ]


def write_edge_case_inputs(source_dir: Path, target_dir: Path, seed: int = 1) -> str:
    """Copy each input table with edge-case rows added, preserving non-null and unique key constraints."""
    rng = random.Random(seed)
    for table_name in NON_NULL_COLUMNS:
        table = pq.read_table(source_dir / f"{table_name}.parquet")
        rows = table.to_pylist()
        rows += _generate_mutated_rows(table_name, rows, rng) + (
            _build_edge_case_lines() if table_name == "landed_lines" else []
        )
        if table_name in UNIQUE_KEYS:
            rows = list(
                {
                    tuple(
                        row[column] for column in UNIQUE_KEYS[table_name].split()
                    ): row
                    for row in rows
                }.values()
            )
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{table_name}.parquet",
        )
    return str(target_dir)
