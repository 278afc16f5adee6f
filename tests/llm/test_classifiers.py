"""Tests for the quality and toxicity classifiers. All insults and corrupted texts are synthetic."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tierhouse.llm import jobs
from tierhouse.llm.additive import BoostingParams, fit_additive
from tierhouse.llm.arrays import lengths_to_offsets
from tierhouse.llm.block_max import DECIMAL_PLACES, BlockMaxIndex, SparseVectors
from tierhouse.llm.labels import labelled_examples
from tierhouse.llm.quality_model import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tierhouse.llm.toxicity import fit_toxicity_model, score_toxicity

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [
    (1, 0, 0),
    (2, 0, 0),
    (3, None, None),
    *[(4, 1, 1)] * 2,
    (5, 0, 0),
    (5, 1, 1),
    (6, 1, 0),
    (None, 1, 1),
]
CLASSIFIERS = [
    (fit_quality_model, score_quality, "quality_score"),
    (fit_toxicity_model, score_toxicity, "toxicity_score"),
]


def test_block_max_search_matches_brute_force_with_ties():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (900, 25)) * (rng.random((900, 25)) < 0.1)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    vectors = SparseVectors(
        dense.nonzero()[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )
    index = BlockMaxIndex(vectors, 25, block_size=8)
    for query in dense[:300]:
        scores = (dense @ query).round(DECIMAL_PLACES)
        expected = [i for i in np.argsort(-scores, kind="stable")[:7] if scores[i] > 0]
        neighbours, similarities = index.nearest(
            query.nonzero()[0], query[query > 0], 7
        )
        assert neighbours.tolist() == expected and np.allclose(
            similarities, scores[expected]
        )


def test_additive_model_needs_pairwise_interactions_to_learn_xor():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)

    def compute_accuracy(num_pairs: int) -> float:
        model = fit_additive(
            features[:3000], labels[:3000], BoostingParams(pairs=num_pairs)
        )
        return np.mean(
            (model.probability(model.contributions(features[3000:])) > 0.5)
            == labels[3000:]
        )

    assert compute_accuracy(0) < 0.6 and compute_accuracy(1) > 0.95


@pytest.mark.parametrize(
    ("job", "label"),
    [(jobs.quality_scores, "quality"), (jobs.toxicity_scores, "toxic")],
)
def test_held_out_scores_are_accurate_and_calibrated(spark, data_root, job, label):
    data_dir = str(data_root / "sf0.1")
    rows = (
        job(spark, data_dir)
        .join(jobs.read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    y_true, y_score, y_pred = np.array(
        [(row[label], row.score, row.predicted) for row in rows if row.held_out]
    ).T
    assert all(
        np.mean(y_pred[y_true == class_label] == class_label) > 0.9
        for class_label in (0, 1)
    )
    assert np.mean(y_pred == y_true) > 0.98 and np.mean((y_score - y_true) ** 2) < 0.015


def test_toxic_texts_get_toxic_neighbours_as_evidence(numbered, frame):
    rng = random.Random(0)
    insults = ["Dolt!", "oaf", "NINNY,", "nincompoops"]
    texts = [
        " ".join([generate_text(i, 60), *rng.sample(insults, 2 * (i % 4 == 0))])
        for i in range(300)
    ]
    model = fit_toxicity_model(
        numbered(*texts),
        frame(LABELS_SCHEMA, *((i, 1, int(i % 4 == 0)) for i in range(300))),
    )
    toxic_row, clean_row = score_toxicity(
        numbered(generate_text("a", 50) + " dolt nincompoop", generate_text("a", 50)),
        model,
    ).collect()
    assert (
        toxic_row.toxicity_score > 0.9
        and clean_row.toxicity_score < 0.1
        and clean_row.evidence == []
    )
    similar_ids = [
        doc_id
        for doc_id, text in enumerate(texts)
        if "Dolt" in text and "nincompoop" in text
    ]
    assert list(map(tuple, toxic_row.evidence)) == [
        (doc_id, 1, 1.0) for doc_id in similar_ids[:3]
    ]


def test_drops_low_quality_documents_and_reports_weakest_feature(numbered, frame):
    texts = [
        generate_text(i, 20 + i).replace(" ", "### " if i % 5 == 0 else " ")
        for i in range(200)
    ]
    model = fit_quality_model(
        numbered(*texts),
        frame(LABELS_SCHEMA, *((i, int(i % 5 > 0), 0) for i in range(150))),
    )
    assert [
        row.doc_id for row in drop_low_quality(numbered(*texts), model, 0.3).collect()
    ] == [i for i in range(200) if i % 5]
    assert score_quality(numbered(texts[195]), model).first().weakest_feature in (
        "symbols",
        "log_word_length",
    )


def test_labelled_examples_exclude_invalid_labels_and_respect_limit(odd_docs, frame):
    labels = frame(LABELS_SCHEMA, *EDGE_CASE_LABELS, (2**62, 7, 7), (99, 1, 1))
    examples = labelled_examples(odd_docs, labels, "quality", 100).collect()
    assert sorted((row.doc_id, row.label) for row in examples) == [
        (1, 0),
        (2, 0),
        (4, 1),
        (6, 1),
    ]
    assert (
        labelled_examples(odd_docs, labels.filter("doc_id < 9"), "quality", 2).count()
        == 2
    )


@pytest.mark.parametrize(("fit", "score", "column"), CLASSIFIERS)
def test_handles_edge_case_rows(odd_docs, frame, fit, score, column):
    labels = frame(LABELS_SCHEMA, *EDGE_CASE_LABELS).withColumns(
        {"text": lit("mine"), "label": lit(1)}
    )
    rows = score(odd_docs, fit(odd_docs, labels)).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in EDGE_CASE_ROWS]
    assert all(0 < row[column] < 1 and row.label == "mine" for row in rows)
    assert rows[0][column] == rows[1][column] and rows[3][column] == rows[5][column]


@pytest.mark.parametrize(("fit", "score", "column"), CLASSIFIERS)
def test_handles_empty_inputs(no_docs, numbered, frame, fit, score, column):
    model = fit(no_docs, frame(LABELS_SCHEMA))
    assert score(no_docs, model).collect() == []
    assert score(numbered("anything"), model).first()[column] == 0.5
