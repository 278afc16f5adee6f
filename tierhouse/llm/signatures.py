"""Token-combination prefix signatures: similar sets always share a signature, and dissimilar sets rarely do.

Tokens are ordered from rare to frequent and divided into classes by frequency. A rare token is a
signature by itself; tokens of class ``k`` form signatures in combinations of ``k``. To limit the number of
combinations, each class is hash-partitioned into groups, and only tokens in the same group are combined.

Two sets with no common signature share at most ``k - 1`` tokens per group, so each additional prefix
token in a group implies one more token missing from the other set. The prefix is extended until it has
more such tokens than a similar set could be missing. This follows the partitioned k-wise signatures of
Wang et al., "Local Similarity Search for Unstructured Text" (2016).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tierhouse.llm.arrays import GOLDEN, mix64, concat_ranges, run_start_mask

# Each class gets roughly one group per this many tokens in a set. Smaller sets use only single-token signatures.
TOKENS_PER_GROUP = 8


class PrefixSignatures(NamedTuple):
    """Signature scheme for a minimum Jaccard similarity of ``percent``.

    Tokens in more than ``2 ** pair_level`` texts are combined in pairs, and those above ``triple_level`` in triples.
    """

    percent: int = 75
    pair_level: int = 4
    triple_level: int = 10

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum overlap with any similar set, which is also the minimum size of such a set."""
        return -(-self.percent * size // 100)

    def entries(self, tokens: np.ndarray, levels: np.ndarray, size: int) -> np.ndarray:
        """Return the signatures used to index a set, for probing by sets of equal or larger size.

        ``size`` is the full set size. ``tokens`` holds only the shared tokens, ordered by level and hash.
        """
        min_overlap = -(-2 * self.percent * size // (100 + self.percent))
        return self._signatures(tokens, levels, min_overlap, self._groups(size))

    def probes(self, tokens: np.ndarray, levels: np.ndarray, size: int) -> np.ndarray:
        """Return the signatures used to probe for sets of equal or smaller size, for each group count they may use."""
        min_overlap = self.least_overlap(size)
        min_groups = self._groups(min_overlap)
        max_groups = self._groups(size)
        group_counts = {
            min_groups,
            *(
                max_groups >> shift
                for shift in range(max_groups.bit_length())
                if max_groups >> shift >= min_groups
            ),
        }
        return np.concatenate(
            [
                self._signatures(tokens, levels, min_overlap, num_groups)
                for num_groups in sorted(group_counts)
            ]
        )

    def _groups(self, size: int) -> int:
        """Return the number of groups per class: a power of two, or 0.

        A pair group and a triple group can together hold three tokens without producing a signature,
        so the minimum overlap must exceed three times the group count.
        """
        max_groups = min(size // TOKENS_PER_GROUP, (self.least_overlap(size) - 1) // 3)
        return 1 << max_groups.bit_length() >> 1

    def _signatures(
        self, tokens: np.ndarray, levels: np.ndarray, min_overlap: int, num_groups: int
    ) -> np.ndarray:
        required_coverage = len(tokens) - min_overlap + 1
        if required_coverage <= 0:
            return tokens[:0]
        arity = 1 + bool(num_groups) * (
            (levels > self.pair_level).astype(np.int64) + (levels > self.triple_level)
        )
        group_ids = (tokens & max(num_groups - 1, 0)).astype(np.int64) * 4 + arity
        order = np.argsort(group_ids, kind="stable")
        rank_in_group = np.arange(len(order))
        rank_in_group -= np.maximum.accumulate(
            rank_in_group * run_start_mask(group_ids[order])
        )
        prefix_end = np.sort(order[rank_in_group >= arity[order] - 1])[
            required_coverage - 1
        ]
        prefix = order[order <= prefix_end]
        return _hash_combinations(tokens[prefix], group_ids[prefix], arity[prefix])


def _hash_combinations(
    tokens: np.ndarray, group_ids: np.ndarray, arity: np.ndarray
) -> np.ndarray:
    """Hash every combination of ``arity`` tokens within each group. Inputs must be sorted by group."""
    group_end = np.searchsorted(group_ids, group_ids, side="right")
    hashes = tokens
    last_indices = np.arange(len(tokens))
    signatures = []
    for combination_size in range(1, arity.max() + 1):
        is_complete = arity[last_indices] == combination_size
        signatures.append(hashes[is_complete])
        num_extensions = np.where(
            is_complete, 0, group_end[last_indices] - last_indices - 1
        )
        last_indices = concat_ranges(last_indices + 1, num_extensions)
        hashes = mix64(
            np.repeat(hashes, num_extensions) * GOLDEN + tokens[last_indices]
        )
    return np.concatenate(signatures)
