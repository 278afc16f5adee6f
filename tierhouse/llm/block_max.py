"""Exact nearest neighbour search by dot product, using a block-max inverted index.

All posting lists are segmented by the same blocks of examples, and each segment stores its maximum weight.
These maxima give an upper bound on the score of any example in a block, so a search visits blocks in
descending order of that bound and prunes those that cannot enter the current top k. See Ding and Suel,
"Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tierhouse.llm.arrays import offsets_to_segment_ids, concat_ranges, run_start_mask

# Round scores to this precision so that floating-point summation order does not affect ties.
DECIMAL_PLACES = 12


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout. Vector ``i`` has the terms and weights from ``bounds[i]`` to ``bounds[i + 1]``."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray


class BlockMaxIndex:
    """An inverted index of vectors with positive weights over the terms ``0`` to ``n_terms - 1``."""

    def __init__(
        self, vectors: SparseVectors, n_terms: int, block_size: int = 64
    ) -> None:
        example_ids = offsets_to_segment_ids(vectors.bounds)
        # Sort examples by their highest-weighted term to concentrate high weights in a few blocks.
        weight_order = np.lexsort((-vectors.weights, example_ids))
        top_term_idx = weight_order[run_start_mask(example_ids[weight_order])]
        sorted_ids = example_ids[top_term_idx][
            np.lexsort((-vectors.weights[top_term_idx], vectors.terms[top_term_idx]))
        ]
        block_ids = np.zeros(len(vectors.bounds) - 1, np.int64)
        block_ids[sorted_ids] = np.arange(len(sorted_ids)) // block_size

        order = np.lexsort((block_ids[example_ids], vectors.terms))
        terms = vectors.terms[order]
        self.examples = example_ids[order]
        self.weights = vectors.weights[order]
        self.piece_starts = np.flatnonzero(
            run_start_mask(terms) | run_start_mask(block_ids[self.examples])
        )
        self.piece_lengths = np.diff(self.piece_starts, append=len(terms))
        self.piece_blocks = block_ids[self.examples[self.piece_starts]]
        self.piece_maxima = np.maximum.reduceat(self.weights, self.piece_starts)
        self.term_pieces = np.searchsorted(
            terms[self.piece_starts], np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and scores of the top ``k`` examples with positive scores. Ties go to the lower index."""
        counts = self.term_pieces[terms + 1] - self.term_pieces[terms]
        segments = concat_ranges(self.term_pieces[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self.piece_blocks[segments]
        upper_bounds = np.bincount(
            blocks, query_weights * self.piece_maxima[segments]
        ).round(DECIMAL_PLACES)
        ranks = np.argsort(np.argsort(-upper_bounds, kind="stable"))[blocks]

        top_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        next_rank = 0
        while True:
            threshold = scores[-1] if len(top_ids) == k else 0
            batch = np.flatnonzero(
                (ranks >= next_rank)
                & (ranks <= 4 * next_rank)
                & (upper_bounds[blocks] >= threshold)
            )
            if not len(batch):
                return top_ids, scores
            lengths = self.piece_lengths[segments[batch]]
            postings = concat_ranges(self.piece_starts[segments[batch]], lengths)
            batch_ids, inverse = np.unique(self.examples[postings], return_inverse=True)
            batch_scores = np.bincount(
                inverse,
                np.repeat(query_weights[batch], lengths) * self.weights[postings],
            ).round(DECIMAL_PLACES)
            top_ids = np.concatenate([top_ids, batch_ids])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((top_ids, -scores))[:k]
            top_ids = top_ids[top_k]
            scores = scores[top_k]
            next_rank = 4 * next_rank + 1
