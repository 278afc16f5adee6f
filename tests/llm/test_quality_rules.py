from __future__ import annotations

import random
import re
from collections import Counter

from tests.llm.corpus import EDGE_CASE_ROWS, get_physical_plan, generate_text
from tierhouse.llm.jobs import quality_rule_report, read_table
from tierhouse.llm.quality_rules import apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_metrics(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force(numbered):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "b\n",
        "A\t",
        "\n",
        "#|",
        "😀\v",
        " ",
        "\r\n",
        "<é>\f",
        "!",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randrange(3, 14)], k=rng.randrange(80)))
        for _ in range(400)
    ]
    for row in apply_quality_rules(numbered(*texts)).collect():
        assert tuple(row[name] for name in METRIC_COLUMNS) == compute_expected_metrics(
            row.text
        )


def test_failing_lines_are_removed_and_counted_by_rule(numbered):
    body = generate_text(0, 100)
    policy_mention = f"{generate_text(1, 30)} Their privacy policy was discussed."
    failing_lines = [
        "Home | News | About us",
        "© Nobody. All Rights Reserved.",
        "no sentence",
        "BUY!! NOW!!",
        "a### b$$$.",
    ]
    row = apply_quality_rules(
        numbered(
            "\n".join([failing_lines[0], body, "", *failing_lines[1:], policy_mention])
        )
    ).first()
    assert row.clean_text == f"{body}\n\n{policy_mention}"
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
        row.kept,
    ) == (1, 1, 3, True)


def test_document_is_kept_at_removal_threshold_and_rejected_above_it(numbered):
    valid_line = "a b c d e f g h i j k l m."
    rows = apply_quality_rules(
        numbered(f"{valid_line}\nabcdef", f"{valid_line}\nabcdefg")
    ).collect()
    assert [(row.base_failed, row.kept) for row in rows] == [
        (False, True),
        (False, False),
    ]


def test_filter_decisions_agree_with_quality_labels(spark, sample_dir):
    labelled_df = quality_rule_report(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in labelled_df.filter("NOT base_failed").collect()
    )
    assert (
        confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )


def test_handles_edge_case_rows(odd_docs):
    report_df = apply_quality_rules(odd_docs)
    rows = report_df.collect()
    assert [tuple(row[name] for name in METRIC_COLUMNS) for row in rows] == [
        compute_expected_metrics(text or "") for _, text in EDGE_CASE_ROWS
    ]
    assert all(row.kept != row.base_failed and row.words == "mine" for row in rows)
    assert report_df.filter("kept").count() == 7
    assert not re.search("Python|Exchange", get_physical_plan(report_df))


def test_handles_empty_input(no_docs):
    assert apply_quality_rules(no_docs).collect() == []
