from __future__ import annotations

import numpy as np
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    apply_random_edits,
    get_physical_plan,
    generate_text,
)
from tierhouse.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    align,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def brute_force_alignment_score(item: list, passage: list) -> int:
    best_score, row = 0, [0] * (len(passage) + 1)
    for item_word in item:
        prev_row, row = row, [0]
        for j, passage_word in enumerate(passage):
            row.append(
                max(
                    0,
                    prev_row[j] + (MATCH if item_word == passage_word else MISMATCH),
                    prev_row[j + 1] + GAP,
                    row[-1] + GAP,
                )
            )
        best_score = max(best_score, *row)
    return best_score


def test_alignment_score_and_span_match_brute_force():
    rng = np.random.default_rng(0)
    for _ in range(300):
        item = rng.integers(0, 5, rng.integers(1, 15))
        passage = rng.integers(0, 5, rng.integers(1, 40))
        score, start, end = align(item, passage)
        assert (
            score
            == brute_force_alignment_score(item, passage)
            == brute_force_alignment_score(item, passage[start:end])
        )


@pytest.mark.parametrize("block_bytes", [2**20, 600])
def test_leaks_match_all_pairs_alignment(numbered, frame, block_bytes):
    items = [generate_text(("item", i), 15 + 5 * i) for i in range(8)]
    texts = [
        f"{generate_text(i, 20)} {apply_random_edits(items[i % 8], i, i // 8)} {generate_text(-i, 20)}"
        for i in range(48)
    ]
    texts += [generate_text(("clean", i), 80) for i in range(20)]
    texts += [" ".join(items[7].split()[:9]), items[0] + " " + items[1]]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            words = item.replace(".", "").split()
            score = brute_force_alignment_score(words, text.replace(".", "").split())
            if score >= min(len(words), 26):
                expected[doc_id, item_id] = score / (2 * len(words))
    result_df = find_contamination(
        numbered(*texts),
        frame(BENCHMARK_SCHEMA, *enumerate(items)),
        block_bytes=block_bytes,
    )
    assert {
        (row.doc_id, leak.item_id): leak.score
        for row in result_df.collect()
        for leak in row.leaks
    } == expected
    assert len(expected) == 50 and get_physical_plan(result_df).count("in_slices(") <= 2


def test_shared_template_is_not_flagged(numbered, frame):
    items = [
        f"{generate_text('template', 15)} {generate_text(i, 15)}" for i in range(40)
    ]
    result_df = find_contamination(
        numbered(f"{generate_text('template', 15)} so", items[3]),
        frame(BENCHMARK_SCHEMA, *enumerate(items)),
    )
    assert [[leak.item_id for leak in row.leaks] for row in result_df.collect()] == [
        [],
        [3],
    ]
    assert "Exchange" not in get_physical_plan(result_df)


def test_template_is_detected_across_benchmark_blocks(numbered, frame):
    items = [
        f"{generate_text('template', 15)} {generate_text(i, 15)}" for i in range(20)
    ]
    docs = numbered(f"{generate_text('template', 15)} so", items[3])
    block_bytes = sum(map(len, items)) * 2 // 3
    result_df = find_contamination(
        docs, frame(BENCHMARK_SCHEMA, *enumerate(items)), block_bytes=block_bytes
    )
    assert {
        row.doc_id: [leak.item_id for leak in row.leaks] for row in result_df.collect()
    } == {0: [], 1: [3]}


@pytest.mark.parametrize(
    ("count", "block_bytes"), [(16, 2**20), (17, 2**20), (40, 40_000)]
)
def test_shared_passage_matches_all_items_regardless_of_item_count(
    numbered, frame, count, block_bytes
):
    passage = generate_text("passage", 200)
    items = [
        " ".join([passage, generate_text(i, 10)][:: 1 if i % 2 else -1])
        for i in range(count)
    ]
    excerpt = " ".join(passage.split()[50:90])
    texts = [
        f"{generate_text('before', 20)} {passage}",
        apply_random_edits(passage, 0, 30),
        excerpt,
        items[3],
    ]
    docs = numbered(*texts, generate_text("clean", 5000))
    result_df = find_contamination(
        docs, frame(BENCHMARK_SCHEMA, *enumerate(items)), block_bytes=block_bytes
    )
    assert {
        (row.doc_id, leak.item_id): leak.score
        for row in result_df.collect()
        for leak in row.leaks
    } == {
        (doc_id, item_id): brute_force_alignment_score(
            item.replace(".", "").split(), text.replace(".", "").split()
        )
        / 420
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
    }


def test_drops_shared_passages_but_keeps_template_prefix(numbered, frame):
    template = generate_text("template", 15)
    passages = [generate_text(("passage", i), 100) for i in range(3)]
    items = [f"{template} {passages[i % 3]} {generate_text(i, 10)}" for i in range(60)]
    clean_df = drop_contaminated(
        numbered(template, *passages), frame(BENCHMARK_SCHEMA, *enumerate(items))
    )
    assert [row.doc_id for row in clean_df.collect()] == [0]


def test_finds_item_via_template_when_all_unique_seeds_are_edited(numbered, frame):
    items = [
        f"{generate_text('template', 15)} {generate_text(i, 15)}" for i in range(40)
    ]
    edited_item = " ".join(
        "other" if i >= 15 and i % 3 == 0 else word
        for i, word in enumerate(items[3].split())
    )
    row = find_contamination(
        numbered(edited_item), frame(BENCHMARK_SCHEMA, *enumerate(items))
    ).first()
    assert list(map(tuple, row.leaks)) == [(3, 0.75, 0, 30)]


def test_template_with_single_item_word_is_not_flagged(numbered, frame):
    items = [
        f"{generate_text('template', 15)} {generate_text(i, 15)}" for i in range(40)
    ]
    docs = numbered(f"{generate_text('template', 15)} so {items[3].split()[16]}")
    assert (
        find_contamination(docs, frame(BENCHMARK_SCHEMA, *enumerate(items)))
        .first()
        .leaks
        == []
    )


def test_finds_passage_shared_by_many_documents_and_items(numbered, frame):
    passage = generate_text("passage", 200)
    docs = numbered(*(f"{'so ' * i}{passage}" for i in range(60))).coalesce(1)
    result_df = find_contamination(
        docs,
        frame(BENCHMARK_SCHEMA, *((i, f"{passage} question {i}") for i in range(300))),
    )
    assert {row.doc_id: list(map(tuple, row.leaks)) for row in result_df.collect()} == {
        i: [(item_id, 200 / 202, i, i + 200) for item_id in range(300)]
        for i in range(60)
    }


def test_finds_item_despite_case_punctuation_and_wording_changes(numbered, frame):
    item = "Which river flows through the old capital of the northern province, and where does it meet the sea?"
    paraphrase = "Q: “WHICH river runs through the old capital of that northern province — and where does it reach the sea”"
    row = find_contamination(
        numbered(paraphrase), frame(BENCHMARK_SCHEMA, (7, item))
    ).first()
    assert row.contaminated and list(map(tuple, row.leaks)) == [(7, 0.75, 1, 19)]


def test_finds_item_leaked_into_every_document(numbered, frame):
    item = generate_text("item", 20)
    docs = numbered(
        *(
            f"{generate_text(i, 5)} {apply_random_edits(item, 0, 3)}"
            for i in range(2000)
        )
    )
    assert drop_contaminated(docs, frame(BENCHMARK_SCHEMA, (1, item))).count() == 0


def test_handles_edge_case_rows(odd_docs, frame):
    suffix = " ".join(LONG_TEXT.split()[-20:])
    benchmark_df = frame(
        BENCHMARK_SCHEMA,
        (9, generate_text(4, 30)),
        (8, generate_text(4, 30)),
        (None, suffix),
        (1, None),
        (2, ""),
        (3, "x y"),
    )
    leaks = [
        (row.doc_id, *leak)
        for row in find_contamination(odd_docs, benchmark_df).collect()
        for leak in row.leaks
    ]
    assert leaks == [
        (4, 8, 1.0, 0, 30),
        (4, 8, 1.0, 0, 30),
        (5, 8, 1.0, 0, 30),
        (2**62, None, 1.0, 199_980, 200_000),
    ]
    clean_df = drop_contaminated(odd_docs, benchmark_df)
    assert clean_df.columns == odd_docs.columns and clean_df.count() == 8


def test_handles_empty_inputs(no_docs, odd_docs, frame):
    assert (
        find_contamination(
            no_docs, frame(BENCHMARK_SCHEMA, (1, generate_text(4, 30)))
        ).collect()
        == []
    )
    assert (
        find_contamination(odd_docs, frame(BENCHMARK_SCHEMA))
        .filter("NOT contaminated")
        .count()
        == odd_docs.count()
    )
