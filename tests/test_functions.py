"""Tests for date parsing, hashing, column name resolution and schema validation."""

import hashlib
import re
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from tests.compare import assert_rows_equal, collect_rows
from tierhouse.functions.dates import (
    parse_load_date,
    parse_compact_date,
    parse_sheet_time,
)
from tierhouse.functions.hashing import fingerprint, row_hash, surrogate_key
from tierhouse.functions.names import parse_names, resolve, resolve_keys
from tierhouse.functions.schemas import (
    SchemaMismatch,
    common_type,
    require_same_names,
    require_same_positions,
)
from tierhouse.operators.versions import add_row_hash


def parse_datetime_strict(text, pattern, datetime_format):
    try:
        return (
            datetime.strptime(text, datetime_format)
            if re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def sha256_hex(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_parse_compact_date_accepts_only_valid_calendar_dates(frame):
    years = ["0000", "0001", "0999", "1900", "2000", "2024", "2025", "9999"]
    texts = [
        f"{year}{month:02}{day:02}"
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    parsed_df = frame("t string", *zip(texts)).select(
        "t", parse_compact_date("t"), parse_compact_date("t").isNull()
    )
    expected = {
        text: parse_datetime_strict(
            f"{text[:4]}-{text[4:6]}-{text[6:]}", ".*", "%Y-%m-%d"
        )
        for text in texts
    }
    assert_rows_equal(
        parsed_df,
        [(text, day and day.date(), day is None) for text, day in expected.items()],
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    strategies.lists(
        strategies.text("012 +-.e\n٢", min_size=7, max_size=9),
        min_size=100,
        max_size=100,
    )
)
def test_parse_compact_date_requires_eight_ascii_digits(frame, texts):
    texts = [text for text in texts if not re.fullmatch("[0-9]{8}", text)] + [
        "+1010101",
        "1010101 ",
        "010101.0",
    ]
    assert (
        frame("t string", *zip(texts))
        .filter(parse_compact_date("t").isNotNull())
        .isEmpty()
    )


@pytest.mark.parametrize(
    "kind, value",
    [
        ("string", "20250602"),
        ("int", 20250602),
        ("date", date(2025, 6, 2)),
        ("timestamp_ntz", datetime(2025, 6, 2, 23)),
    ],
)
def test_parse_load_date_handles_supported_types(frame, kind, value):
    df = frame(f"`Load.Date` {kind}", (value,), (None,))
    assert_rows_equal(
        df.select(parse_load_date(df, "load.date")), [(date(2025, 6, 2),), (None,)]
    )


def test_parse_sheet_time_enforces_strict_format(frame):
    texts = [
        "1/1/1900 0:00",
        "02/29/2024 07:05",
        "2/29/2025 0:00",
        "13/1/2025 0:00",
        "1/1/2025 24:00",
        "1/1/2025 1:60",
    ]
    texts += [
        "1/1/2025 1:5",
        " 1/1/2025 0:00",
        "1/1/25 0:00",
        "1/1/2025 0:00\n",
        "never",
        "",
    ]
    parsed_df = frame("t string", *zip(texts)).select("t", parse_sheet_time(col("t")))
    assert_rows_equal(
        parsed_df,
        [
            (
                text,
                parse_datetime_strict(
                    text, r"\d\d?/\d\d?/\d{4} \d\d?:\d\d", "%m/%d/%Y %H:%M"
                ),
            )
            for text in texts
        ],
    )


def test_row_hash_skips_nulls_unless_given_a_token(frame):
    df = frame(
        "a string, b string, c decimal(10,2), d date",
        ("é", None, Decimal("5.00"), date(2025, 1, 2)),
    )
    hashes_df = df.select(
        row_hash(df, df.columns), row_hash(df, df.columns, "it's"), row_hash(df, [])
    )
    assert collect_rows(hashes_df) == [
        (
            sha256_hex("é||5.00||2025-01-02"),
            sha256_hex("é||it's||5.00||2025-01-02"),
            sha256_hex(""),
        )
    ]


def test_row_hash_excludes_key_and_metadata_columns_case_insensitively(frame):
    df = frame(
        "ID int, tags array<int>, ELT_VALID_TO date",
        (1, [1, 2], date.max - timedelta(1)),
    )
    assert collect_rows(add_row_hash(df, "id"), "elt_scd_hash") == [
        (sha256_hex("[1,2]"),)
    ]


def test_fingerprint_distinguishes_null_positions(frame):
    df = frame(
        "a string, b string",
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        (None, None),
    )
    assert df.select(fingerprint(df, df.columns)).distinct().count() == 5


def test_surrogate_keys_have_known_values(frame):
    day = date(2024, 1, 1)
    date_df = frame("id int, start date", (1, day), (2, day), (None, day), (3, None))
    expected = [
        (1, 384259231389108614),
        (2, 1662714185819280425),
        (None, 5451209672428930665),
        (3, None),
    ]
    assert_rows_equal(
        date_df.select("id", surrogate_key(date_df, ["id"], "start")), expected
    )
    timestamp_df = frame(
        "id int, kind string, start timestamp_ntz",
        (7, "A", datetime(2024, 3, 5, 10, 20, 30)),
    )
    assert collect_rows(
        timestamp_df.select(surrogate_key(timestamp_df, ["id", "kind"], "start"))
    ) == [(6598998978047966356,)]


def test_key_lists_are_trimmed_and_validated(frame):
    df = frame("Id int, Name string")
    assert parse_names(" a ,, b") == ["a", "b"]
    assert resolve(df, "name, ID") == ["Name", "Id"]
    with pytest.raises(ValueError, match="no such column: age"):
        resolve(df, "id, age")
    with pytest.raises(ValueError, match="empty"):
        resolve_keys(df, " , ")


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize(
    "left, right, expected",
    [
        ("int", "bigint", "bigint"),
        ("int", "decimal(4,2)", "decimal(12,2)"),
        ("int", "float", "double"),
        ("bigint", "double", "string"),
        ("decimal(38,0)", "decimal(5,2)", "string"),
        ("int", "string", "string"),
        ("void", "date", "date"),
    ],
)
def test_common_type_widens_without_data_loss(left, right, expected):
    types = [DataType.fromDDL(name) for name in (left, right)]
    assert (
        common_type(*types).simpleString()
        == common_type(*reversed(types)).simpleString()
        == expected
    )


def test_schema_validation_rejects_name_and_position_mismatches():
    require_same_names(["a", "b"], ["B", "a"])
    with pytest.raises(SchemaMismatch, match="missing"):
        require_same_names(["a", "b"], ["a"])
    for incoming_columns in (["b", "a"], ["a"], ["a", "b", "c"], ["A", "b"]):
        with pytest.raises(SchemaMismatch, match="position"):
            require_same_positions(["a", "b"], incoming_columns)
