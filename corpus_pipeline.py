"""Corpus pipeline: quality filtering, deduplication, benchmark decontamination and tokenization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.llm import jobs
from tierhouse.llm.runtime import store

STAGES = [
    ("quality_classifier", jobs.quality_stage),
    ("line_dedup", jobs.line_stage),
    ("near_duplicates", jobs.near_duplicate_stage),
    ("decontamination", jobs.decontamination_stage),
    ("sentencepiece", jobs.encode_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
