"""All credentials in these tests are synthetic and randomly generated."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import pytest

from tests.llm.corpus import LONG_TEXT, WORDS, get_physical_plan, generate_text
from tierhouse.llm.jobs import credential_findings
from tierhouse.llm.secret_scan import (
    _count_dictionary_chars,
    get_common_words,
    fit_secret_model,
    redact_secrets,
    scan_secrets,
    find_secret_candidates,
)

FINDINGS_SCHEMA = "path string, before string, value string, after string, label int"
FILES_SCHEMA = "doc_id long, text string, file string"


def finding(seed: int) -> tuple[str, str, str, str, int]:
    rng = random.Random(seed)
    digest = rng.randbytes(20).hex()
    random_token = "".join(rng.choices(string.ascii_letters + string.digits, k=30))
    path, before, value, label = rng.choice(
        [
            ("app/main.py", 'token = "', digest, 1),
            ("app/.env", "PASSWORD=", random_token[:12], 1),
            ("app/main.py", "api_key: ", random_token, 1),
            ("tests/data.py", "api_key: ", random_token, 0),
            ("app/main.py", "commit ", digest, 0),
            (
                "app/main.py",
                'token = "',
                "_".join(rng.choices(["your", "access", "token", "here"], k=4)),
                0,
            ),
            (
                "app/main.py",
                "",
                "".join(rng.choices([word for word in WORDS if word.isascii()], k=4)),
                0,
            ),
        ]
    )
    return (
        path,
        f"{generate_text(seed, 3)} {before}",
        value,
        f'" {generate_text(-seed, 3)}',
        label,
    )


@pytest.fixture(scope="module")
def model(frame):
    invalid_rows = [
        (None, None, None, None, 1),
        (None, None, "abc", None, None),
        (None, None, "abcdefgh", None, 0),
    ]
    return fit_secret_model(
        frame(FINDINGS_SCHEMA, *map(finding, range(1000)), *invalid_rows), WORDS
    )


def test_classifies_held_out_findings_by_value_path_and_context(frame, model):
    held_out = [finding(seed) for seed in range(1000, 1400)]
    docs_df = frame(
        FILES_SCHEMA,
        *((i, "".join(sample[1:4]), sample[0]) for i, sample in enumerate(held_out)),
    )
    assert find_secret_candidates(docs_df, "file").count() == len(held_out)
    findings_df = scan_secrets(docs_df, model, "file")
    expected = {
        (i, len(before), len(before + value))
        for i, (_, before, value, _, label) in enumerate(held_out)
        if label
    }
    assert len({row[:3] for row in findings_df.collect()} ^ expected) <= 4
    assert not re.search("Python|UDF|Exchange", get_physical_plan(findings_df))


def test_candidates_include_offsets_and_line_context(numbered):
    text = (
        "😀\0 first\nkey='abcd#efgh' then 0123456789abcdef== end\nlast 0123456789abcdef"
    )
    candidates = find_secret_candidates(numbered(text)).collect()
    assert all(text[row.start : row.end] == row.value for row in candidates)
    assert [(row.before, row.value, row.after) for row in candidates] == [
        ("key='", "abcd#efgh", "' then "),
        ("' then ", "0123456789abcdef==", " end"),
        ("last ", "0123456789abcdef", ""),
    ]


def test_common_words_and_dictionary_coverage(numbered, frame):
    assert get_common_words(numbered("Tree tree sea of x1y", None, "sky sea"), 2) == [
        "sea",
        "tree",
    ]
    values_df = frame("value string", ("9TreeSea_x",), ("season",), ("",), ("tre",))
    assert [
        row[0]
        for row in values_df.select(
            _count_dictionary_chars(["sea", "tree", "ason"])
        ).collect()
    ] == [7, 6, 0, 0]


def test_scan_handles_long_texts_long_values_and_many_findings(numbered, model):
    line = f'token = "{random.Random(0).randbytes(20).hex()}"\n'
    findings_df = scan_secrets(
        numbered(f"{LONG_TEXT} {line}", line * 5000, "a" * 300_000), model
    )
    assert sorted(map(tuple, findings_df.groupBy("doc_id").count().collect())) == [
        (0, 1),
        (1, 5000),
    ]


def test_redaction_masks_only_secrets_detected_in_each_file(
    frame, odd_docs, no_docs, model
):
    rng = random.Random(0)
    digest = rng.randbytes(20).hex()
    random_token = "".join(rng.choices(string.ascii_letters + string.digits, k=30))
    code = f'😀 token = "{digest}"\ncommit {digest}\ntoken = "{digest}"'
    setting = f'api_key: {random_token}" '
    rows = [
        *[(None, code, None)] * 2,
        (1, setting, "app/main.py"),
        (1, setting, "tests/data.py"),
    ]
    redacted_df = redact_secrets(frame(FILES_SCHEMA, *rows), model, "file")
    assert Counter(map(tuple, redacted_df.collect())) == {
        (None, f'😀 token = "[SECRET]"\ncommit {digest}\ntoken = "[SECRET]"', None): 2,
        (1, 'api_key: [SECRET]" ', "app/main.py"): 1,
        rows[3]: 1,
    }
    assert not re.search("Python|UDF", get_physical_plan(redacted_df))
    assert Counter(redact_secrets(odd_docs, model, "path").collect()) == Counter(
        odd_docs.collect()
    )
    assert redact_secrets(no_docs, model).collect() == []


def test_job_trains_on_findings_in_input_directory(spark, frame, tmp_path):
    digest = random.Random(0).randbytes(20).hex()
    docs_df = frame(
        FILES_SCHEMA,
        (1, f'token = "{digest}"', "app/main.py"),
        (2, f"commit {digest}", "app/main.py"),
    )
    docs_df.withColumnRenamed("file", "source").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    frame(FINDINGS_SCHEMA, *map(finding, range(300))).write.parquet(
        str(tmp_path / "findings.parquet")
    )
    assert [row[:3] for row in credential_findings(spark, str(tmp_path)).collect()] == [
        (1, 9, 49)
    ]


def test_edge_case_rows(odd_docs, frame, model):
    assert scan_secrets(odd_docs, model, "path").collect() == []
    row = (None, f'token = "{random.Random(0).randbytes(20).hex()}"', None)
    assert [
        result[:3]
        for result in scan_secrets(
            frame(FILES_SCHEMA, row, row), model, "file"
        ).collect()
    ] == [(None, 9, 49)] * 2


def test_empty_tables(no_docs, numbered, frame, model):
    assert (
        scan_secrets(no_docs, model).collect() == [] and get_common_words(no_docs) == []
    )
    assert (
        scan_secrets(numbered("pin=12345678"), fit_secret_model(frame(FINDINGS_SCHEMA)))
        .first()
        .score
        == 0.5
    )
