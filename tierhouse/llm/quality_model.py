"""An interpretable quality classifier: additive lookup tables over simple text features.

The tables are fitted on a bounded sample of labelled documents (:mod:`.additive`). Scoring extracts features
from each full text and sums their bin contributions, one batch at a time, without a shuffle.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tierhouse.llm.additive import AdditiveModel, BoostingParams, fit_additive
from tierhouse.llm.arrays import (
    to_list_array,
    tokenize_whitespace,
    flatten,
    concat_utf8_bytes,
    offsets_to_segment_ids,
)
from tierhouse.llm.columns import valid_utf8_text, with_struct_fields
from tierhouse.llm.labels import labelled_examples
from tierhouse.llm.runtime import sliced_udf

# Each class defines one feature: the fraction of a text's bytes in that class.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "symbols": "#*$%&@^~=+_",
    "markup": "|<>{}[]/\\",
    "line_breaks": "\n",
}
FEATURES = (
    "log_words",
    "log_word_length",
    "byte_entropy",
    "repeated_words",
    "repeated_trigrams",
    "commonest_word",
    *CHARACTER_CLASSES,
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model on at most ``max_examples`` labelled documents. Its feature indices refer to ``FEATURES``.

    Null and conflicting labels are ignored. With no training examples, every text scores 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_list_array(
            text_features(texts).reshape(-1), np.arange(len(texts) + 1) * len(FEATURES)
        )

    features = sliced_udf(docs.sparkSession, extract_features, "array<double>")(
        col("text")
    ).alias("features")
    sample_df = labelled_examples(docs, labels, label, max_examples).select(
        "doc_id", "label", features
    )
    examples = sample_df.toArrow().sort_by("doc_id")
    feature_matrix = flatten(examples["features"])[0].reshape(-1, len(FEATURES))
    return fit_additive(feature_matrix, examples["label"].to_numpy(), boosting)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score`` (the probability of label 1) and ``weakest_feature`` (the lowest-contributing term).

    The score depends only on the text, so identical texts tie. A null or empty text is scored with all features 0.
    """
    return with_struct_fields(docs, _quality_score_column(docs, model))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float
) -> DataFrame:
    """Keep documents whose :func:`score_quality` score is at least ``threshold``. The schema is unchanged."""
    return docs.filter(_quality_score_column(docs, model)["quality_score"] >= threshold)


def _quality_score_column(docs: DataFrame, model: AdditiveModel) -> Column:
    term_names = pa.array(
        [" and ".join(FEATURES[i] for i in term) for term in model.tables]
    )

    def score(texts: pa.Array) -> pa.Array:
        contributions = model.contributions(text_features(texts))
        columns = [
            model.probability(contributions),
            term_names.take(contributions.argmin(axis=1)),
        ]
        return pa.StructArray.from_arrays(columns, ["quality_score", "weakest_feature"])

    return sliced_udf(
        docs.sparkSession,
        score,
        "struct<quality_score: double, weakest_feature: string>",
    )(valid_utf8_text())


def text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    text_bytes, offsets = concat_utf8_bytes(texts)
    byte_values = np.frombuffer(text_bytes, np.uint8)
    byte_counts = np.zeros((len(texts), 256))
    for i in range(len(texts)):
        byte_counts[i] = np.bincount(
            byte_values[offsets[i] + 1 : offsets[i + 1]], minlength=256
        )
    n_bytes = np.diff(offsets) - 1
    byte_freqs = byte_counts / np.maximum(n_bytes, 1)[:, None]

    words = tokenize_whitespace(texts)
    trigrams = words.grams(3)
    distinct_words, word_counts = words.counted()
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(
        max_repeats, offsets_to_segment_ids(distinct_words.bounds), word_counts - 1
    )
    n_words = np.diff(words.bounds)
    inv_n_words = 1 / np.maximum(n_words, 1)
    return np.column_stack(
        [
            np.log1p(n_words),
            np.log1p(n_bytes * inv_n_words),
            -(byte_freqs * np.log2(np.where(byte_freqs > 0, byte_freqs, 1))).sum(
                axis=1
            ),
            (n_words - np.diff(distinct_words.bounds)) * inv_n_words,
            (np.diff(trigrams.bounds) - np.diff(trigrams.counted()[0].bounds))
            * inv_n_words,
            max_repeats * inv_n_words,
            *(
                byte_freqs[:, list(chars.encode())].sum(axis=1)
                for chars in CHARACTER_CLASSES.values()
            ),
        ]
    )
