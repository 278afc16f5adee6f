"""Predefined corpus jobs with the signature ``(spark, data_dir)``, and the corpus pipeline stages.

``data_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``), ``labels.parquet``
(``doc_id``, ``quality``, ``toxic``) and ``benchmark.parquet`` (``item_id``, ``text``). Where all or part of a job's
result can be expressed in SQL, ``sql/<job>.sql`` provides a DuckDB reference query.

Every stage accepts empty tables and texts of any length, and all but the last pass extra columns through unchanged.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    inline,
    length,
    sha2,
    size,
    transform,
    when,
)

from tierhouse.functions.names import quote_all
from tierhouse.llm.additive import AdditiveModel
from tierhouse.llm.columns import has_word, temp_column_name
from tierhouse.llm.decontamination import drop_contaminated, find_contamination
from tierhouse.llm.jaccard import drop_near_duplicates, jaccard_groups
from tierhouse.llm.labels import held_out
from tierhouse.llm.line_dedup import dedup_lines
from tierhouse.llm.pieces import load_piece_model, round_trip_pieces
from tierhouse.llm.pii import BASE_KINDS, find_pii
from tierhouse.llm.quality_model import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from tierhouse.llm.quality_rules import apply_quality_rules
from tierhouse.llm.secret_scan import get_common_words, fit_secret_model, scan_secrets
from tierhouse.llm.sharding import assign_shards
from tierhouse.llm.toxicity import fit_toxicity_model, score_toxicity

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
NUM_SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"


def expected_sql(job: str) -> str:
    """Return the DuckDB query for a job's expected output. It reads views named after the input tables."""
    return (
        resources.files(__package__)
        .joinpath("sql", f"{job}.sql")
        .read_text(encoding="utf-8")
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_groups(read_table(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples. Training excludes the 20% holdout set."""
    docs = read_table(spark, data_dir)
    scored = score_toxicity(
        docs, fit_toxicity_model(docs, _read_training_labels(spark, data_dir))
    )
    return scored.select(
        *_prediction_columns("toxicity_score", TOXICITY_THRESHOLD), "evidence"
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII as ``kind:start:end`` spans, with counts and a digest for the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
        )

    return find_pii(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, failed lines, quality rule result and cleaned-text digest."""
    report = apply_quality_rules(read_table(spark, data_dir).select("doc_id", "text"))
    return report.withColumn("clean_sha256", sha2("clean_text", 256)).drop(
        "text", "clean_text"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per benchmark item found in a document, with the matching passage's score and position."""
    contamination = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return contamination.select("doc_id", inline("leaks"))


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines within one word edit of an earlier line."""
    return dedup_lines(read_table(spark, data_dir).select("doc_id", "text"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_stage(spark, read_table(spark, data_dir), data_dir).drop("piece_ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Training excludes the 20% holdout set."""
    docs = read_table(spark, data_dir)
    scored = score_quality(docs, _train_quality_model(spark, docs, data_dir))
    return scored.select(
        *_prediction_columns("quality_score", QUALITY_THRESHOLD), "weakest_feature"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, approximately balancing bytes, tokens and rows across 24 shards."""
    return assign_shards(read_table(spark, data_dir), NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials in each document, learned from the labelled ``findings.parquet``. ``source`` is the path."""
    docs = read_table(spark, data_dir)
    model = fit_secret_model(
        read_table(spark, data_dir, "findings"), get_common_words(docs)
    )
    return scan_secrets(docs, model, path="source")


def quality_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null and empty texts are scored normally, and duplicate rows get the same result. Without labels, all rows are kept.
    """
    return drop_low_quality(
        docs, _train_quality_model(spark, docs, data_dir), QUALITY_THRESHOLD
    )


def line_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left without words, and update ``n_chars`` for changed texts.

    Texts that were already null or blank are unchanged. Rows with the same id and text count as one document.
    """
    removed_count_col = temp_column_name()
    is_changed = col(removed_count_col) > 0
    cleaned = dedup_lines(docs, count_as=removed_count_col).filter(
        ~is_changed | has_word(col("text"))
    )
    n_chars = when(is_changed, length("text")).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).select(quote_all(docs.columns))


def near_duplicate_stage(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group.

    Null and empty texts belong to no group and are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def decontamination_stage(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; an empty benchmark drops nothing."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each document as ``piece_ids``, with a token count and digests for round-trip validation.

    Every input row produces an output row. A null or empty text has no token ids.
    """
    model = load_piece_model(PIECE_MODEL)
    return round_trip_pieces(docs, model).select(
        "doc_id",
        size("piece_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("piece_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded_text", 256).alias("decoded_sha256"),
        "piece_ids",
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def _train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> AdditiveModel:
    return fit_quality_model(docs, _read_training_labels(spark, data_dir))


def _prediction_columns(score_col: str, threshold: float) -> list[Column]:
    predicted = (col(score_col) >= threshold).cast("int")
    return [
        col("doc_id"),
        held_out().alias("held_out"),
        col(score_col).alias("score"),
        predicted.alias("predicted"),
    ]
