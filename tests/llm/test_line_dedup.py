from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    SCHEMA,
    apply_random_edits,
    get_physical_plan,
    generate_text,
)
from tierhouse.llm.line_dedup import _with_edit_distance, dedup_lines, duplicate_lines


def edit_distance(left: list[str], right: list[str]) -> int:
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def random_words(rng: random.Random, length_limit: int) -> list[str]:
    return rng.choices("abc", k=rng.randrange(length_limit))


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_duplicate_lines_and_edit_distances_match_brute_force(numbered, max_edits):
    rng = random.Random(max_edits)
    lines = [" ".join(random_words(rng, 11)) for _ in range(200)]
    lines += [
        apply_random_edits(generate_text(seed % 12, 6 + seed % 12), seed, seed % 5)
        for seed in range(120)
    ]
    rng.shuffle(lines)
    words_by_pos = {divmod(i, 8): line.split() for i, line in enumerate(lines)}

    def is_near_duplicate(left: list[str], right: list[str]) -> bool:
        return left == right or (
            min(len(left), len(right)) >= 5 and edit_distance(left, right) <= max_edits
        )

    expected_positions = {
        pos
        for pos, words in words_by_pos.items()
        if words
        and any(
            is_near_duplicate(words, words_by_pos[other_pos])
            for other_pos in words_by_pos
            if other_pos < pos
        )
    }
    docs = numbered(*("\n".join(lines[i : i + 8]) for i in range(0, len(lines), 8)))
    duplicates = duplicate_lines(docs, max_edits, min_words=5).collect()
    assert sorted(row[:2] for row in duplicates) == sorted(expected_positions)
    assert all(
        row[2:4] < row[:2]
        and edit_distance(words_by_pos[row[:2]], words_by_pos[row[2:4]]) == row.edits
        for row in duplicates
    )


def test_edit_distance_is_null_above_max_edits(frame):
    rng = random.Random(0)
    pairs = [(random_words(rng, 7), random_words(rng, 7)) for _ in range(600)]
    for row in _with_edit_distance(
        frame("words array<string>, earlier_words array<string>", *pairs), 2
    ).collect():
        assert row.edits == (
            distance
            if (distance := edit_distance(row.words, row.earlier_words)) <= 2
            else None
        )


def test_keeps_first_occurrence_and_preserves_remaining_text(frame):
    line = "one two three four five six seven eight"
    docs = frame(
        SCHEMA,
        (None, line),
        (9, f"{line} nine\n\n  Yes. \n{line.replace(' ', '  ')}\r\n"),
        (3, f"{line}\n\nNo.\nNo."),
    )
    assert {row.doc_id: row[1:] for row in dedup_lines(docs).collect()} == {
        3: (f"{line}\n\nNo.", 1),
        9: ("\n  Yes. \n", 2),
        None: ("", 1),
    }


def test_deduplicates_templated_line_across_all_documents(numbered):
    duplicates_df = duplicate_lines(
        numbered(
            *(f"You are on page {page} of our long catalogue." for page in range(3000))
        )
    )
    assert Counter(row.earlier_doc_id for row in duplicates_df.collect()) == {0: 2999}


def test_lines_of_five_words_or_more_match_within_one_edit(numbered):
    lines = [generate_text(length, length) for length in range(4, 8)]
    edited_lines = [f"other {line.partition(' ')[2]}" for line in lines]
    docs = numbered("\n".join(lines), "\n".join(edited_lines))
    assert sorted(map(tuple, duplicate_lines(docs).collect())) == [
        (1, i, 0, i, 1) for i in (1, 2, 3)
    ]
    assert dedup_lines(docs).filter("doc_id = 1").first()[1:] == (edited_lines[0], 3)


def test_very_long_lines_match_within_one_edit(numbered):
    assert list(
        map(tuple, duplicate_lines(numbered(LONG_TEXT, f"{LONG_TEXT} more")).collect())
    ) == [(1, 0, 0, 0, 1)]


def test_handles_edge_case_rows(odd_docs):
    deduped_df = dedup_lines(odd_docs)
    expected = [
        (5, "", 1) if doc_id == 5 else (doc_id, text, 0)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_removed_lines) for row in deduped_df.collect()
    ) == Counter(expected)
    assert sorted(deduped_df.columns) == sorted(odd_docs.columns)
    assert "Python" not in get_physical_plan(deduped_df)


def test_handles_empty_input(no_docs):
    assert dedup_lines(no_docs).collect() == []
