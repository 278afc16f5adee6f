"""Exact Jaccard self-join on word shingles, using token-combination prefix filtering.

1. Deduplicate identical texts and rank shingles by frequency (:mod:`.shingles`).
2. Prune texts that share too few shingles with the corpus, and compute :mod:`.signatures` for the rest.
3. Partition the remaining sets into cells of bounded size, co-locating likely matches. A large family
   (sets with the same blocking key, typically near-duplicates) is split across many cells.
4. Join on signatures to find the tiles: pairs of cells that contain a candidate pair. Each tile is verified
   independently: a signature index generates the candidates, and their full sets are compared.

Similar pairs (links) are only emitted from a tile when requested. Counting the links within a family of
distinct near-duplicates still takes time proportional to the link count, distributed over its tiles. When only
the groups are needed, a first pass compares each cell of a large family with one reference cell. The resulting
components skip further internal comparisons, so even a family covering much of the corpus takes linear time.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    when,
    xxhash64,
)

from tierhouse.llm.arrays import flatten, offsets_to_segment_ids, run_start_mask
from tierhouse.llm.columns import temp_column_name, text_digest, text_or_empty
from tierhouse.llm.runtime import (
    get_shuffle_partitions,
    store,
    materialize_with_metrics,
)
from tierhouse.llm.shingles import RankedShingleSets, map_ranked_shingle_sets
from tierhouse.llm.signatures import PrefixSignatures
from tierhouse.operators.graphs import connected_components
from tierhouse.operators.joins import lookup_join
from tierhouse.operators.unions import union_all

CELL_TOKENS = 2**17
# Fixed cost added to each set's token count, which also bounds the number of sets per cell.
SET_OVERHEAD_TOKENS = 128
# Maximum number of smaller cells that a full cell is split into.
MAX_SPLIT_FACTOR = 4
# Batch size for candidate comparisons, in 64-bit words.
COMPARISON_BATCH_WORDS = 2**18

SIGNATURE_SCHEMA = "digest binary, size long, family long, tokens array<long>, probes array<long>, entries array<long>"
FOREST_SCHEMA = "digest binary, root binary, links long"


class SimilarPairs(NamedTuple):
    """Row indices of the similar pairs in a tile, with their intersection and union sizes."""

    larger: np.ndarray
    smaller: np.ndarray
    intersection: np.ndarray
    union: np.ndarray


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    cell_tokens: int = CELL_TOKENS,
    count_links: bool = True,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, ``component_id`` and, if ``count_links``, ``n_links``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A document's shingle set contains its
    distinct windows of ``shingle_words`` words, or its whole word sequence if that is shorter. Two rows are
    linked when their intersection is at least ``percent`` of their union; shingles are compared by 64-bit
    hash. ``component_id`` is the minimum ``doc_id`` in the connected component, and ``n_links`` counts the
    other directly linked rows, including exact duplicates.

    Null, empty and blank texts have no links. Duplicate rows link to each other and each produces an output
    row. A null ``doc_id`` links normally, but is the ``component_id`` only if the component has no other id.
    """
    return _compute_groups(docs, shingle_words, percent, cell_tokens, count_links).drop(
        "digest"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each of the :func:`jaccard_groups`, with all its columns.

    Rows with the same id and text are deduplicated. Distinct texts that tie for the minimum id are all kept.
    """
    groups = _compute_groups(
        docs, shingle_words, percent, CELL_TOKENS, count_links=False
    )
    digest_col = temp_column_name()
    representatives = groups.filter("doc_id <=> component_id").select(
        "doc_id", col("digest").alias(digest_col)
    )
    retained_docs = lookup_join(
        docs.withColumn(digest_col, text_digest()),
        representatives,
        ["doc_id", digest_col],
        "left_semi",
        nulls_match=True,
    )
    return retained_docs.dropDuplicates(["doc_id", digest_col]).drop(digest_col)


def jaccard_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 75,
    cell_tokens: int = CELL_TOKENS,
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`jaccard_groups` links between distinct texts, and a document-to-text mapping.

    A text is identified by its minimum ``doc_id``. The first DataFrame has ``text_a``, ``text_b`` and
    ``similarity``, with one row per pair; the second has ``doc_id`` and ``text_id`` for every input row.
    """

    def build_pair_table(tile: pa.Table, links: SimilarPairs) -> pa.Table:
        endpoints = {
            "a": tile["digest"].take(links.larger),
            "b": tile["digest"].take(links.smaller),
        }
        return pa.table({**endpoints, "similarity": links.intersection / links.union})

    rows, sets = _build_signature_sets(docs, shingle_words, percent)
    assigned_sets = _assign_cells(rows, sets, cell_tokens)
    pairs = _check_tiles(
        assigned_sets,
        _candidate_tiles(assigned_sets),
        percent,
        build_pair_table,
        "a binary, b binary, similarity double",
    )
    text_ids = rows.groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    for side in "ab":
        pairs = lookup_join(
            pairs, text_ids.withColumnRenamed("text_id", f"id_{side}"), {side: "digest"}
        )
    return (
        pairs.selectExpr(
            "least(id_a, id_b) AS text_a",
            "greatest(id_a, id_b) AS text_b",
            "similarity",
        ),
        lookup_join(rows, text_ids, ["digest"]).select("doc_id", "text_id"),
    )


def _compute_groups(
    docs: DataFrame,
    shingle_words: int,
    percent: int,
    cell_tokens: int,
    count_links: bool,
) -> DataFrame:
    rows, sets = _build_signature_sets(docs, shingle_words, percent)
    assigned_sets = _assign_cells(rows, sets, cell_tokens)
    forests = []
    if (
        not count_links
        and not (first_pass := _first_pass_tiles(assigned_sets)).isEmpty()
    ):
        forests.append(
            _check_tiles(
                assigned_sets,
                first_pass,
                percent,
                _build_spanning_forest,
                FOREST_SCHEMA,
            )
        )
        initial_components = _with_components(
            store(forests[0].groupBy("digest").agg(_distinct_roots()), "roots")
        )
        assigned_sets = _assign_cells(
            rows,
            _isolate_large_components(sets, initial_components, cell_tokens),
            cell_tokens,
        )
    forest = union_all(
        [
            *forests,
            _check_tiles(
                assigned_sets,
                _candidate_tiles(assigned_sets),
                percent,
                _build_spanning_forest,
                FOREST_SCHEMA,
            ),
        ]
    )
    partial_stats = (
        rows.selectExpr("digest", "doc_id", "1L AS links")
        .unionByName(sets.select("digest", "size"), allowMissingColumns=True)
        .unionByName(forest, allowMissingColumns=True)
    )
    texts = partial_stats.groupBy("digest").agg(
        F.min("doc_id").alias("least_id"),
        F.max("size").alias("n_shingles"),
        (F.sum("links") - 1).alias("links"),
        _distinct_roots(),
    )
    texts = _with_components(store(texts, "texts"))
    component_ids = texts.groupBy("component").agg(F.min("least_id").alias("name"))
    return lookup_join(
        rows, lookup_join(texts, component_ids, ["component"]), ["digest"]
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_shingles = 0, doc_id, name) AS component_id",
        *["IF(n_shingles = 0, 0L, links) AS n_links"] * count_links,
        "digest",
    )


def _build_signature_sets(
    docs: DataFrame, shingle_words: int, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest and each distinct text's shingle set. Only sets that could match include tokens."""
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    rows = docs.select(
        "doc_id",
        text_digest().alias("digest"),
        octet_length(text_or_empty()).alias("bytes"),
    )
    rows, metrics = materialize_with_metrics(rows, "digests", bytes=F.sum("bytes"))
    sets = map_ranked_shingle_sets(
        docs,
        metrics["bytes"] or 0,
        shingle_words,
        lambda ranked: _compute_signatures(ranked, PrefixSignatures(percent)),
        SIGNATURE_SCHEMA,
    )
    return rows.drop("bytes"), store(sets, "sets").withColumn("settled", lit(False))


def _compute_signatures(
    ranked: RankedShingleSets, prefixes: PrefixSignatures
) -> pa.Table:
    hashes, offsets = ranked.shingles
    sizes = np.diff(offsets)
    shared_indices = np.flatnonzero(ranked.levels)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    families = [None] * len(sizes)
    list_columns = {
        name: [None] * len(sizes) for name in ("tokens", "probes", "entries")
    }
    for i in np.flatnonzero(
        (np.diff(shared_offsets) >= prefixes.least_overlap(sizes)) & (sizes > 0)
    ):
        token_indices = shared_indices[shared_offsets[i] : shared_offsets[i + 1]]
        token_indices = token_indices[
            np.argsort(ranked.levels[token_indices], kind="stable")
        ]
        tokens = hashes[token_indices]
        levels = ranked.levels[token_indices]
        size = int(sizes[i])
        # Near-duplicates usually share this blocking key: edits are rarer than the median, and boilerplate is more common.
        families[i] = int(
            tokens.view(np.int64)[np.searchsorted(levels, levels[len(levels) // 2])]
        )
        list_columns["tokens"][i] = tokens.view(np.int64)
        list_columns["probes"][i] = prefixes.probes(tokens, levels, size).view(np.int64)
        list_columns["entries"][i] = prefixes.entries(tokens, levels, size).view(
            np.int64
        )
    columns = {
        name: pa.array(values, pa.list_(pa.int64()))
        for name, values in list_columns.items()
    }
    return pa.table(
        {
            "digest": ranked.digests,
            "size": sizes,
            "family": pa.array(families, pa.int64()),
            **columns,
        }
    )


def _assign_cells(rows: DataFrame, sets: DataFrame, cell_tokens: int) -> DataFrame:
    """Return the sets that could match, each with its assigned ``cell`` and its text's row count as ``copies``."""
    sets = sets.filter("family IS NOT NULL")
    cells_for_size = F.sum(col("size") + SET_OVERHEAD_TOKENS) / cell_tokens
    # Split a family into more cells than its size requires if that spreads its tiles across all tasks.
    cells_for_parallelism = least(
        MAX_SPLIT_FACTOR * cells_for_size,
        lit(math.sqrt(2 * get_shuffle_partitions(rows.sparkSession))),
    )
    cell_counts = sets.groupBy("family").agg(
        ceil(greatest(cells_for_size, cells_for_parallelism)).alias("cells")
    )
    copy_counts = rows.groupBy("digest").agg(count("*").alias("copies"))
    assignments = lookup_join(
        lookup_join(sets.select("digest", "family"), cell_counts, ["family"]),
        copy_counts,
        ["digest"],
    ).select(
        "digest",
        "copies",
        xxhash64("family", pmod(xxhash64("digest"), "cells")).alias("cell"),
    )
    return store(sets.join(assignments, "digest"), "cells")


def _first_pass_tiles(filed: DataFrame) -> DataFrame:
    """Pair each cell of a multi-cell family with itself and, in both directions, with the family's first cell."""
    cells = filed.select("family", "cell").distinct()
    first_cells = (
        cells.groupBy("family")
        .agg(F.min("cell").alias("first"), count("*").alias("cells"))
        .filter("cells > 1")
    )
    cell_pairs = lookup_join(cells, first_cells, ["family"], "inner")
    return cell_pairs.selectExpr(
        "stack(3, cell, cell, cell, first, first, cell) AS (guest, host)"
    ).distinct()


def _isolate_large_components(
    sets: DataFrame, components: DataFrame, cell_tokens: int
) -> DataFrame:
    """Give each component that fills a cell its own ``settled`` family, which needs no more internal comparisons."""
    members = components.join(sets.select("digest", "size"), "digest")
    component_sizes = members.groupBy("component").agg(
        F.sum(col("size") + SET_OVERHEAD_TOKENS).alias("total")
    )
    large_components = lookup_join(
        components,
        component_sizes.filter(col("total") >= cell_tokens / MAX_SPLIT_FACTOR),
        ["component"],
        "left_semi",
    )
    in_large_component = col("component").isNotNull()
    column_updates = {
        "family": when(in_large_component, xxhash64("component")).otherwise(
            col("family")
        ),
        "settled": in_large_component,
    }
    return (
        lookup_join(sets, large_components, ["digest"])
        .withColumns(column_updates)
        .drop("component")
    )


def _distinct_roots() -> Column:
    """Collect a text's distinct roots, at most one for each tile it appeared in."""
    return collect_set("root").alias("roots")


def _with_components(texts: DataFrame) -> DataFrame:
    """Replace ``roots`` with ``component``. Graph traversal only covers the few roots that share a text with another."""
    root_edges = (
        texts.selectExpr("array_min(roots) AS a", "explode(roots) AS b")
        .filter("a <> b")
        .distinct()
    )
    root_components = store(
        connected_components(store(root_edges, "ties")), "components"
    )
    labelled = lookup_join(
        texts.withColumn("root", coalesce(array_min("roots"), "digest")),
        root_components,
        {"root": "node"},
    )
    return labelled.withColumn("component", coalesce("component", "root")).drop(
        "roots", "root"
    )


def _candidate_tiles(filed: DataFrame) -> DataFrame:
    """Return cell pairs where a ``guest`` probe matches a ``host`` index entry, except within a ``settled`` family."""
    probes = filed.selectExpr(
        "cell AS guest",
        "IF(settled, family, NULL) AS own",
        "explode(probes) AS signature",
    )
    entries = filed.selectExpr(
        "cell AS host", "family", "explode(entries) AS signature"
    ).distinct()
    family_matches = lookup_join(
        probes.distinct(),
        entries.select("signature", "family").distinct(),
        ["signature"],
        "inner",
    )
    candidates = family_matches.filter("NOT own <=> family")
    return (
        lookup_join(candidates, entries, ["signature", "family"], "inner")
        .select("guest", "host")
        .distinct()
    )


def _check_tiles(
    filed: DataFrame,
    tiles: DataFrame,
    percent: int,
    report: Callable[[pa.Table, SimilarPairs], pa.Table],
    schema: str,
) -> DataFrame:
    """Find each tile's links, apply ``report`` and materialize the result. Each link belongs to exactly one tile."""
    tile_cells = tiles.selectExpr(
        "guest", "host", "explode(array_distinct(array(guest, host))) AS cell"
    )
    tile_rows = tile_cells.join(filed, "cell").selectExpr(
        "guest",
        "host",
        "digest",
        "copies",
        "size",
        "tokens",
        "IF(cell = guest, probes, NULL) AS probes",
        "IF(cell = host, entries, NULL) AS entries",
    )
    # A tile's compute cost is not proportional to its bytes, so partitions must not be coalesced by size.
    grouped_tiles = tile_rows.repartition(
        get_shuffle_partitions(filed.sparkSession), "guest", "host"
    ).groupBy("guest", "host")
    return store(
        grouped_tiles.applyInArrow(
            lambda tile: report(tile, _verify_candidates(tile, percent)), schema
        ),
        "links",
    )


def _verify_candidates(tile: pa.Table, percent: int) -> SimilarPairs:
    """Return the tile's candidate pairs whose full shingle sets meet the Jaccard threshold."""
    sizes = tile["size"].to_numpy()
    rank = np.argsort(
        pc.sort_indices(
            tile, [("size", "ascending"), ("digest", "ascending")]
        ).to_numpy()
    )
    larger, smaller = _find_candidate_pairs(tile)
    is_eligible = (rank[smaller] < rank[larger]) & (
        100 * sizes[smaller] >= percent * sizes[larger]
    )
    larger = larger[is_eligible]
    smaller = smaller[is_eligible]

    tokens, offsets = flatten(tile["tokens"])
    vocabulary, token_ids = np.unique(tokens, return_inverse=True)
    bitmaps = _build_bitmaps(
        offsets_to_segment_ids(offsets), token_ids, len(tile), len(vocabulary)
    )
    intersection = np.zeros(len(larger), np.int64)
    batch_size = COMPARISON_BATCH_WORDS // bitmaps.shape[1] + 1
    for start in range(0, len(larger), batch_size):
        batch = slice(start, start + batch_size)
        intersection[batch] = np.bitwise_count(
            bitmaps[larger[batch]] & bitmaps[smaller[batch]]
        ).sum(axis=1)
    union = sizes[larger] + sizes[smaller] - intersection
    is_similar = 100 * intersection >= percent * union
    return SimilarPairs(
        larger[is_similar],
        smaller[is_similar],
        intersection[is_similar],
        union[is_similar],
    )


def _find_candidate_pairs(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs where a probe signature of the first matches an index entry of the second."""
    entries, entry_offsets = flatten(tile["entries"])
    probes, probe_offsets = flatten(tile["probes"])
    index_keys, key_ids = np.unique(entries, return_inverse=True)
    postings = _build_bitmaps(
        key_ids, offsets_to_segment_ids(entry_offsets), len(index_keys), len(tile)
    )
    hits = np.flatnonzero(np.isin(probes, index_keys))
    probe_rows = offsets_to_segment_ids(probe_offsets)[hits]
    run_starts = np.flatnonzero(run_start_mask(probe_rows))
    match_bitmaps = np.bitwise_or.reduceat(
        postings[np.searchsorted(index_keys, probes[hits])], run_starts
    )
    run_indices, matched_rows = np.nonzero(
        np.unpackbits(match_bitmaps.view(np.uint8), axis=1, bitorder="little")
    )
    return probe_rows[run_starts][run_indices], matched_rows


def _build_bitmaps(
    rows: np.ndarray, bits: np.ndarray, num_rows: int, num_bits: int
) -> np.ndarray:
    """Build a matrix of 64-bit words with the given bits set in the given rows."""
    matrix = np.zeros((num_rows, num_bits // 64 + 1), "<u8")
    np.bitwise_or.at(
        matrix.reshape(-1),
        rows * matrix.shape[1] + bits // 64,
        1 << (bits % 64).astype(np.uint64),
    )
    return matrix


def _build_spanning_forest(tile: pa.Table, links: SimilarPairs) -> pa.Table:
    """Return one row per linked text in a tile, with its component ``root`` and its number of linked documents."""
    root = np.arange(len(tile))
    src, dst = links.larger, links.smaller
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    copy_counts = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, links.larger, copy_counts[links.smaller])
    np.add.at(link_counts, links.smaller, copy_counts[links.larger])
    return pa.table(
        {
            "digest": tile["digest"],
            "root": tile["digest"].take(root),
            "links": link_counts,
        }
    ).filter(link_counts > 0)
