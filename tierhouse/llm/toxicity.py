"""Toxicity scoring by k-nearest neighbours, with the nearest labelled examples returned as evidence.

Texts are represented as TF-IDF vectors of word stems. The vocabulary is limited to stems associated with
the toxic label: abuse is usually a small part of a text, so with a full vocabulary neighbours would
match on topic instead. The nearest examples by exact cosine similarity (:mod:`.block_max`) cast a
distance-weighted vote. A logistic regression, fitted on cross-validated votes, calibrates it to a probability.

The model holds a bounded number of examples and terms and is broadcast, so scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, struct

from tierhouse.llm.additive import sigmoid
from tierhouse.llm.arrays import (
    KeySet,
    Tokens,
    to_list_array,
    lengths_to_offsets,
    flatten,
    offsets_to_segment_ids,
    tokenize_alphanumeric,
    concat_ranges,
)
from tierhouse.llm.block_max import BlockMaxIndex, SparseVectors
from tierhouse.llm.columns import valid_utf8_text, with_struct_fields
from tierhouse.llm.labels import labelled_examples
from tierhouse.llm.runtime import (
    count_over_corpus,
    sliced_udf,
    materialize_with_metrics,
)

# Words are stemmed by truncating to this many bytes, which is language-independent.
STEM_BYTES = 7
NUM_FOLDS = 5
# The minimum lift in toxic examples and minimum log-likelihood ratio (p < 0.0001) for a term to be selected.
MIN_LIFT, MIN_EVIDENCE = 4, 15.1
# Added to each distance so that an exact match has a finite vote weight.
NEAREST_DISTANCE = 0.1
MAX_EVIDENCE_EXAMPLES = 3
EVIDENCE_SCHEMA = "array<struct<doc_id: long, label: int, cosine: double>>"


class TermCounts(NamedTuple):
    """Vocabulary term counts and the total word count for each text in a batch."""

    vectors: SparseVectors
    n_words: np.ndarray

    def part(self, text_mask: np.ndarray, term_mask: np.ndarray) -> TermCounts:
        """Return the counts for the texts and terms selected by the two boolean masks."""
        terms, weights, offsets = self.vectors
        positions = concat_ranges(offsets[:-1][text_mask], np.diff(offsets)[text_mask])
        is_selected = term_mask[terms[positions]]
        new_offsets = lengths_to_offsets(is_selected)[
            lengths_to_offsets(np.diff(offsets)[text_mask])
        ]
        return TermCounts(
            SparseVectors(
                terms[positions][is_selected],
                weights[positions][is_selected],
                new_offsets,
            ),
            self.n_words[text_mask],
        )


@dataclass
class ToxicityModel:
    """Indexed examples with their ids and labels, and the logistic regression weights that calibrate their votes."""

    vocabulary: KeySet
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(3))

    def votes(self, counts: TermCounts) -> tuple[np.ndarray, pa.Array]:
        """Return the calibration features and nearest examples for each text.

        The features are an intercept, the vote, and the vote scaled by the text's vocabulary coverage.
        """
        terms, weights, offsets = tf_idf(counts.vectors, self.idf)
        votes = np.zeros(len(counts.n_words))
        evidence_counts = np.zeros(len(counts.n_words), np.int64)
        examples = [np.zeros(0, np.int64)]
        cosines = [np.zeros(0)]
        for idx, (start, end) in enumerate(pairwise(offsets.tolist())):
            if start < end:
                nearest, cosine = self.index.nearest(
                    terms[start:end], weights[start:end], self.neighbours
                )
                vote_weights = cosine / (1 - cosine + NEAREST_DISTANCE)
                # Smooth with one non-toxic pseudo-vote so that a few distant neighbours cannot decide the result.
                votes[idx] = (
                    vote_weights @ self.labels[nearest] / (vote_weights.sum() + 1)
                )
                examples.append(nearest[:MAX_EVIDENCE_EXAMPLES])
                cosines.append(cosine[:MAX_EVIDENCE_EXAMPLES])
                evidence_counts[idx] = len(examples[-1])
        example_indices = np.concatenate(examples)
        evidence = [
            self.doc_ids[example_indices],
            self.labels[example_indices].astype(np.int32),
            np.concatenate(cosines),
        ]
        coverage = np.diff(
            lengths_to_offsets(counts.vectors.weights)[offsets]
        ) / np.maximum(counts.n_words, 1)
        return (
            np.column_stack(
                [np.ones(len(votes)), votes, votes * np.sqrt(100 * coverage)]
            ),
            to_list_array(
                pa.StructArray.from_arrays(evidence, ["doc_id", "label", "cosine"]),
                lengths_to_offsets(evidence_counts),
            ),
        )

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score and evidence for each text."""
        features, evidence = self.votes(count_terms(texts, self.vocabulary))
        scores = sigmoid((features * self.calibration).sum(axis=1))
        return pa.StructArray.from_arrays(
            [scores, evidence], ["toxicity_score", "evidence"]
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 5000,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on at most ``max_examples`` labelled documents, with a vocabulary of at most ``max_terms`` stems.

    Document frequencies are computed over all of ``docs``. Near-duplicate examples count once.
    Null and conflicting labels are skipped. With no training examples, every text scores 0.5.
    """
    examples, fold_counts = _deduplicate_examples(
        labelled_examples(docs, labels, label, max_examples)
    )
    selected_terms = _select_vocabulary(examples, fold_counts, max_terms).toArrow()
    stems, stem_indices = np.unique(
        selected_terms["stem"].to_numpy().view(np.uint64), return_inverse=True
    )
    vocabulary = KeySet(stems)
    term_masks = np.zeros((NUM_FOLDS + 1, len(stems)), bool)
    term_masks[selected_terms["left_out"].to_numpy(), stem_indices] = True
    idf = _compute_idf(docs, vocabulary)
    rows, counts = _collect_term_counts(examples, vocabulary)
    doc_ids, targets, fold_ids = (
        rows[name].to_numpy() for name in ("doc_id", "label", "fold")
    )

    def build_fold_model(held_out: int) -> ToxicityModel:
        train_mask = fold_ids != held_out
        index = BlockMaxIndex(
            tf_idf(counts.part(train_mask, term_masks[held_out]).vectors, idf),
            len(stems),
        )
        return ToxicityModel(
            vocabulary, idf, index, doc_ids[train_mask], targets[train_mask], neighbours
        )

    features = np.zeros((len(rows), 3))
    for held_out in range(NUM_FOLDS):
        features[fold_ids == held_out] = build_fold_model(held_out).votes(
            counts.part(fold_ids == held_out, term_masks[held_out])
        )[0]

    final_mask = term_masks[NUM_FOLDS]
    terms, weights, offsets = counts.part(np.ones(len(rows), bool), final_mask).vectors
    index = BlockMaxIndex(
        tf_idf(
            SparseVectors(lengths_to_offsets(final_mask)[terms], weights, offsets),
            idf[final_mask],
        ),
        final_mask.sum(),
    )
    return ToxicityModel(
        KeySet(stems[final_mask]),
        idf[final_mask],
        index,
        doc_ids,
        targets,
        neighbours,
        _fit_logistic_regression(features, targets),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity_score`` (the probability of label 1) and ``evidence`` (the three nearest examples).

    Each example has a ``doc_id``, ``label`` and ``cosine``; ties are broken by lowest id. The score depends
    only on the text. Texts with no vocabulary terms, including null and empty ones, have no
    evidence and get the base rate for such texts.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return_type = f"struct<toxicity_score: double, evidence: {EVIDENCE_SCHEMA}>"
    return with_struct_fields(
        docs,
        sliced_udf(
            docs.sparkSession,
            lambda texts: broadcast_model.value.score(texts),
            return_type,
        )(valid_utf8_text()),
    )


def count_terms(texts: pa.Array, vocabulary: KeySet) -> TermCounts:
    """Count the occurrences of each vocabulary stem in each text."""
    stems = tokenize_alphanumeric(texts, STEM_BYTES)
    match_positions, terms = vocabulary.find(stems.hashes)
    distinct, counts = Tokens(
        terms, np.searchsorted(match_positions, stems.bounds)
    ).counted()
    return TermCounts(
        SparseVectors(distinct.hashes, counts, distinct.bounds), np.diff(stems.bounds)
    )


def tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    """Weight counts as ``(1 + log count) * idf`` and L2-normalize each vector."""
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    vector_ids = offsets_to_segment_ids(counts.bounds)
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(vector_ids, weights**2))[vector_ids]
    )


def _deduplicate_examples(labelled: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return one example per MinHash value and label, with its ``fold``, and the example counts by label and fold."""

    def compute_minhash(texts: pa.Array) -> pa.Array:
        shingles = tokenize_alphanumeric(texts).grams(5, keep_short=True)
        min_hashes = np.full(len(texts), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes,
            offsets_to_segment_ids(shingles.bounds),
            shingles.hashes.view(np.int64),
        )
        return pa.array(min_hashes)

    minhash = sliced_udf(labelled.sparkSession, compute_minhash, "long")(col("text"))
    examples = (
        labelled.withColumn("family", minhash)
        .groupBy("family", "label")
        .agg(F.min(struct("doc_id", "text")).alias("first"))
        .select("first.*", "label", pmod("family", lit(NUM_FOLDS)).alias("fold"))
    )
    return materialize_with_metrics(examples, "examples", **_label_fold_count_exprs())


def _label_fold_count_exprs() -> dict[str, Column]:
    label_fold_pairs = [(label, fold) for label in (0, 1) for fold in range(NUM_FOLDS)]
    return {
        f"n_{label}_{fold}": F.expr(f"count_if(label = {label} AND fold = {fold})")
        for label, fold in label_fold_pairs
    }


def _select_vocabulary(
    examples: DataFrame, fold_counts: dict[str, int], max_terms: int
) -> DataFrame:
    """Select a vocabulary per held-out fold (``left_out``). Fold ``NUM_FOLDS`` is empty, so it gives the final one."""

    def get_distinct_stems(texts: pa.Array) -> pa.Array:
        hashes, offsets = tokenize_alphanumeric(texts, STEM_BYTES).counted()[0]
        return to_list_array(hashes.view(np.int64), offsets)

    def build_contingency_sql(held_out: int) -> str:
        toxic_cols, harmless_cols = (
            [f"n_{label}_{fold}" for fold in range(NUM_FOLDS) if fold != held_out]
            for label in (1, 0)
        )
        total_toxic, total_harmless = (
            sum(fold_counts[name] for name in names)
            for names in (toxic_cols, harmless_cols)
        )
        return f"{held_out}, {' + '.join(toxic_cols)}, {' + '.join(harmless_cols)}, {total_toxic}L, {total_harmless}L"

    def build_entropy_sql(*count_exprs: str) -> str:
        """Build SQL for the entropy of the given counts, multiplied by their sum."""
        return " + ".join(
            f"IF({expr} > 0, ({expr}) * ln(({' + '.join(count_exprs)}) / ({expr})), 0)"
            for expr in count_exprs
        )

    stems = sliced_udf(examples.sparkSession, get_distinct_stems, "array<long>")(
        col("text")
    )
    conditional_entropy = f"{build_entropy_sql('toxic', 'harmless')} + {build_entropy_sql('all_toxic - toxic', 'all_harmless - harmless')}"
    return (
        examples.withColumn("stems", stems)
        .select("label", "fold", explode("stems").alias("stem"))
        .groupBy("stem")
        .agg(
            *(
                count_expr.alias(name)
                for name, count_expr in _label_fold_count_exprs().items()
            )
        )
        .selectExpr(
            "stem",
            f"stack({NUM_FOLDS + 1}, {', '.join(map(build_contingency_sql, range(NUM_FOLDS + 1)))})"
            " AS (left_out, toxic, harmless, all_toxic, all_harmless)",
        )
        .filter(f"toxic * all_harmless > {MIN_LIFT} * harmless * all_toxic")
        .withColumn(
            "evidence",
            F.expr(
                f"2 * ({build_entropy_sql('all_toxic', 'all_harmless')} - ({conditional_entropy}))"
            ),
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
        .withColumn(
            "rank",
            F.expr(
                "row_number() OVER (PARTITION BY left_out ORDER BY evidence DESC, stem)"
            ),
        )
        .filter(col("rank") <= max_terms)
        .select("left_out", "stem")
    )


def _compute_idf(docs: DataFrame, vocabulary: KeySet) -> np.ndarray:
    """Compute each term's inverse document frequency over the whole corpus."""
    num_terms = len(vocabulary.keys)

    def count_doc_frequencies(texts: pa.Array) -> np.ndarray:
        return np.append(
            np.bincount(
                count_terms(texts, vocabulary).vectors.terms, minlength=num_terms
            ),
            len(texts),
        )

    totals = count_over_corpus(docs, count_doc_frequencies, num_terms + 1) + 1
    return np.log(totals[-1] / totals[:-1]) + 1


def _collect_term_counts(
    examples: DataFrame, vocabulary: KeySet
) -> tuple[pa.Table, TermCounts]:
    """Collect the examples and their vocabulary term counts to the driver, sorted by ``doc_id``."""

    def count_batch(texts: pa.Array) -> pa.Array:
        (terms, counts, offsets), n_words = count_terms(texts, vocabulary)
        columns = [
            to_list_array(terms, offsets),
            to_list_array(counts, offsets),
            n_words,
        ]
        return pa.StructArray.from_arrays(columns, ["terms", "counts", "n_words"])

    count_udf = sliced_udf(
        examples.sparkSession,
        count_batch,
        "struct<terms: array<long>, counts: array<long>, n_words: long>",
    )
    rows = (
        with_struct_fields(examples, count_udf(col("text")))
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    terms, offsets = flatten(rows["terms"])
    return rows, TermCounts(
        SparseVectors(terms, flatten(rows["counts"])[0], offsets),
        rows["n_words"].to_numpy(),
    )


def _fit_logistic_regression(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.1,
    num_iterations: int = 30,
) -> np.ndarray:
    """Fit an L2-regularized logistic regression with Newton's method and return its weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(num_iterations):
        probs = sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(weights)
        )
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - l2_penalty * weights
        )
    return weights
