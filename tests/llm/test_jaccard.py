from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import LONG_TEXT, apply_random_edits, generate_text
from tierhouse.llm import jaccard
from tierhouse.llm.jaccard import drop_near_duplicates, jaccard_groups, jaccard_pairs
from tierhouse.llm.signatures import PrefixSignatures


def shingles(text: str, size: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_jaccard_groups(
    texts: list[str], shingle_size: int, threshold_pct: int
) -> list[tuple[int, int, int, int]]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    adjacency = [
        [
            j
            for j, right in enumerate(shingle_sets)
            if i != j
            and left
            and 100 * len(left & right) >= threshold_pct * len(left | right)
        ]
        for i, left in enumerate(shingle_sets)
    ]
    component_ids = list(range(len(texts)))
    while component_ids != (
        updated_ids := [
            min(component_ids[j] for j in (i, *neighbours))
            for i, neighbours in enumerate(adjacency)
        ]
    ):
        component_ids = updated_ids
    return [
        (i, len(shingle_sets[i]), component_ids[i], len(adjacency[i]))
        for i in range(len(texts))
    ]


def generate_mixed_corpus() -> list[str]:
    cluster = [
        apply_random_edits(generate_text("family", 120), seed, seed % 6)
        for seed in range(150)
    ]
    chain = [generate_text("chain", 80)]
    for seed in range(25):
        chain.append(apply_random_edits(chain[-1], seed, 2))
    varied_length_texts = [
        apply_random_edits(generate_text(length, length), seed, seed)
        for length in range(1, 70, 3)
        for seed in range(3)
    ]
    shared_passage_texts = [
        f"{generate_text(seed, 3 + seed % 12)}\n{generate_text('passage', 60)}"
        for seed in range(100, 140)
    ]
    edge_cases = [
        "A b",
        "a\tB",
        "É b",
        "é b",
        "a b c d e f g",
        "a b c d e f g h",
        "a a a a a a",
    ]
    texts = cluster + chain + varied_length_texts + shared_passage_texts + edge_cases
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("size", "percent", "cell_tokens"), [(5, 75, 2**17), (5, 75, 4000), (2, 40, 20_000)]
)
def test_groups_and_link_counts_match_brute_force(numbered, size, percent, cell_tokens):
    texts = generate_mixed_corpus()
    groups_df = jaccard_groups(numbered(*texts), size, percent, cell_tokens)
    assert sorted(map(tuple, groups_df.collect())) == brute_force_jaccard_groups(
        texts, size, percent
    )


def test_groups_without_link_counts_match_brute_force(numbered):
    texts = generate_mixed_corpus()
    groups_df = jaccard_groups(numbered(*texts), cell_tokens=4000, count_links=False)
    assert sorted(map(tuple, groups_df.collect())) == [
        row[:3] for row in brute_force_jaccard_groups(texts, 5, 75)
    ]


def test_tile_count_is_linear_for_large_near_duplicate_cluster(numbered, monkeypatch):
    tile_counts = []
    original_check_tiles = jaccard._check_tiles

    def check_tiles_spy(indexed_df, tiles, *args):
        tile_counts.append(tiles.count())
        return original_check_tiles(indexed_df, tiles, *args)

    monkeypatch.setattr(jaccard, "_check_tiles", check_tiles_spy)
    docs = numbered(*(f"{generate_text('family', 76)} {i}" for i in range(2000)))
    groups_df = jaccard_groups(docs, cell_tokens=4020, count_links=False)
    assert {row.component_id for row in groups_df.collect()} == {0} and tile_counts == [
        3 * 100 - 2,
        0,
    ]


@pytest.mark.parametrize("percent", [10, 50, 75, 90, 100])
def test_sets_at_threshold_share_signature_across_frequency_classes(percent):
    rng = np.random.default_rng(percent)
    signatures = PrefixSignatures(percent)
    for _ in range(1500):
        union_size = int(rng.integers(1, 200))
        levels = np.sort(rng.choice(rng.choice([1, 3, 6, 9, 12, 20], 2), union_size))
        tokens = rng.integers(0, 2**64, union_size, np.uint64)
        # The sets differ in their rarest tokens, which is the worst case for prefix filtering.
        membership = rng.choice(rng.choice([1, 2], 2), union_size) * (
            np.arange(union_size) < union_size - signatures.least_overlap(union_size)
        )
        small_mask, large_mask = sorted((membership != 1, membership != 2), key=np.sum)
        entries = signatures.entries(
            tokens[small_mask], levels[small_mask], int(small_mask.sum())
        )
        assert np.isin(
            entries,
            signatures.probes(
                tokens[large_mask], levels[large_mask], int(large_mask.sum())
            ),
        ).any()


def test_single_shared_frequent_token_yields_no_candidate_pair():
    left, right = np.random.default_rng(0).integers(1, 2**64, (2, 100), np.uint64)
    right[0] = left[0]

    def is_candidate_pair(level: int) -> bool:
        levels = np.full(100, level)
        return np.isin(
            PrefixSignatures().entries(left, levels, 100),
            PrefixSignatures().probes(right, levels, 100),
        ).any()

    assert (
        is_candidate_pair(1) and not is_candidate_pair(8) and not is_candidate_pair(15)
    )


def test_pairs_link_distinct_texts_and_members_include_exact_duplicates(numbered):
    pairs_df, members_df = jaccard_pairs(
        numbered("a b c d e f g h", "a b c d e f g", "a b c d e f g", "other")
    )
    assert list(map(tuple, pairs_df.collect())) == [(0, 1, 0.75)]
    assert sorted(map(tuple, members_df.collect())) == [(0, 0), (1, 1), (2, 1), (3, 3)]


def test_links_very_long_near_duplicates(numbered):
    groups_df = jaccard_groups(
        numbered(LONG_TEXT, apply_random_edits(LONG_TEXT, 0, 500))
    )
    assert [(row.component_id, row.n_links) for row in groups_df.collect()] == [
        (0, 1),
        (0, 1),
    ]


def test_handles_edge_case_rows(odd_docs):
    assert Counter(map(tuple, jaccard_groups(odd_docs).collect())) == {
        (1, 0, 1, 0): 1,
        (2, 0, 2, 0): 1,
        (3, 0, 3, 0): 1,
        (4, 26, 4, 2): 2,
        (5, 26, 4, 2): 1,
        (6, 26, 6, 0): 2,
        (None, 26, None, 0): 1,
        (None, 0, None, 0): 1,
        (-7, 1, -7, 0): 1,
        (2**62, len(shingles(LONG_TEXT, 5)), 2**62, 0): 1,
    }
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 2, 3, 4, 6, 6, None, None, -7, 2**62]
    )


def test_handles_empty_input(no_docs):
    assert jaccard_groups(no_docs).collect() == []
