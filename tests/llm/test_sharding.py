from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tierhouse.llm.sharding import assign_shards, pack_bins, write_shards


def compute_relative_shard_loads(rows: list) -> np.ndarray:
    """Return each shard's byte, token and row counts relative to the mean. Slots must be contiguous."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard)))
        for shard in shards.values()
    )
    totals = np.array(
        [
            np.sum([(row.size, row.n_tokens, 1) for row in shard], axis=0)
            for shard in shards.values()
        ]
    )
    return totals / totals.mean(axis=0)


def generate_varied_texts(count: int) -> list[str]:
    rng = random.Random(0)
    texts = [
        generate_text(i, int(rng.lognormvariate(3.5, 1.1)) + 1).replace(
            " ", " -"[i % 3 == 0]
        )
        for i in range(count)
    ]
    return texts + rng.choices(texts[:50], k=count // 10)


def test_pack_bins_picks_highest_dot_product_among_bins_with_capacity():
    capacity = np.array([[5.0, 1, 9], [5, 9, 1], [1, 99, 99]])
    assert pack_bins(
        np.array([[2.0, 0, 1], [2, 3, 0], [9, 0, 0]]), capacity
    ).tolist() == [1, 1, 0]
    assert capacity.tolist() == [[-4, 1, 9], [1, 6, 0], [1, 99, 99]]


@pytest.mark.parametrize("lane_groups", [20_000, 400])
def test_balances_bytes_tokens_and_rows_and_colocates_duplicates(numbered, lane_groups):
    texts = generate_varied_texts(6000)
    rows = assign_shards(numbered(*texts), 6, lane_groups=lane_groups).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    assert (
        abs(compute_relative_shard_loads(rows) - 1).max(axis=0) < [0.01, 0.03, 0.03]
    ).all()
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(set(texts))


def test_shard_sizes_stay_balanced_when_a_third_of_rows_are_duplicates(numbered):
    rows = assign_shards(
        numbered(*generate_varied_texts(2000), *[generate_text("hot", 70)] * 1100), 24
    ).collect()
    assert (
        len(compute_relative_shard_loads(rows)) == 24
        and abs(compute_relative_shard_loads(rows)[:, 0] - 1).max() < 0.02
    )


def test_shard_assignment_is_independent_of_partitioning(numbered):
    docs_df = numbered(*(f"text {i % 900:03}" for i in range(3000)))
    assert sorted(assign_shards(docs_df, 2).collect()) == sorted(
        assign_shards(docs_df.repartition(5), 2).collect()
    )


def test_edge_case_rows(spark, odd_docs, tmp_path):
    rows = assign_shards(odd_docs, 24).collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    expected = Counter(
        (doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert (
        Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == expected
        and len(compute_relative_shard_loads(rows)) > 1
    )

    write_shards(odd_docs, str(tmp_path / "shards"), 24)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text, row.size) for row in written_rows) == Counter(
        (*row, "mine") for row in EDGE_CASE_ROWS
    )
    assert {(row.shard, row.slot): row.doc_id for row in written_rows} == {
        (row.shard, row.slot): row.doc_id for row in rows
    }


def test_empty_table(no_docs):
    assert assign_shards(no_docs, 24).collect() == []
