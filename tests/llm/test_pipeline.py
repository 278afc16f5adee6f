from __future__ import annotations

import duckdb
import pytest
from pyspark.sql.functions import length, lit, sha2

import corpus_pipeline
from tests.llm.corpus import apply_random_edits, generate_text
from tierhouse.llm import jobs
from tierhouse.llm.__main__ import main

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
BENCHMARK_SCHEMA = "item_id long, text string"


def with_document_metadata(docs):
    return docs.withColumns(
        {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    )


def write_tables(output_dir, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(
    spark, numbered, frame, tmp_path
):
    clean_texts = [
        f"{generate_text(i, 150)}\n{generate_text(-i - 1, 20 + i)}" for i in range(60)
    ]
    # Synthetic low-quality text, deliberately corrupted for this test.
    corrupted_texts = [
        generate_text(i, 100 + i).replace(" ", "$$$ ") for i in range(60, 90)
    ]
    item = generate_text("item", 25)
    unique_line = generate_text("own", 150)
    near_duplicate = apply_random_edits(clean_texts[2].replace("\n", " "), 0, 3)
    injected_texts = [
        clean_texts[0],
        f"{generate_text(1, 150)}\n{unique_line}",
        near_duplicate,
        f"{generate_text(93, 150)}\n{item}",
    ]
    docs = with_document_metadata(
        numbered(*clean_texts, *corrupted_texts, *injected_texts)
    )
    labels = frame(LABELS_SCHEMA, *((i, int(i < 60), 0) for i in range(85)))
    data_dir = write_tables(
        tmp_path,
        documents=docs,
        labels=labels,
        benchmark=frame(BENCHMARK_SCHEMA, (0, item)),
    )

    removed_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        prev_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == prev_docs.dtypes
        removed_ids.append(
            sorted(
                {row.doc_id for row in prev_docs.collect()}
                - {row.doc_id for row in docs.collect()}
            )
        )
    assert removed_ids == [list(range(60, 90)), [90], [92], [93]]
    expected_texts = {**dict(enumerate(clean_texts)), 91: unique_line}
    assert {
        row.doc_id: row.text for row in docs.filter("n_chars = length(text)").collect()
    } == expected_texts

    encoded_df = corpus_pipeline.run(spark, data_dir).select("doc_id", "decoded_sha256")
    assert sorted(encoded_df.collect()) == sorted(
        docs.select("doc_id", sha2("text", 256)).collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows(spark, odd_docs, frame, tmp_path, name, stage):
    data_dir = write_tables(
        tmp_path,
        labels=frame(LABELS_SCHEMA, (None, None, None)),
        benchmark=frame(BENCHMARK_SCHEMA, (None, None)),
    )
    docs = with_document_metadata(odd_docs)
    result_df = stage(spark, docs, data_dir)
    assert len(result_df.collect()) == {"line_dedup": 11, "near_duplicates": 10}.get(
        name, 12
    )
    assert name == "sentencepiece" or result_df.dtypes == docs.dtypes


def test_handles_empty_inputs(spark, no_docs, frame, tmp_path):
    data_dir = write_tables(
        tmp_path,
        documents=with_document_metadata(no_docs),
        labels=frame(LABELS_SCHEMA),
        benchmark=frame(BENCHMARK_SCHEMA),
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.near_duplicate_groups, "near_duplicate_groups"),
        (jobs.quality_rule_report, "quality_rule_counts"),
    ],
)
def test_jobs_match_reference_sql(spark, sample_dir, job, statement):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{sample_dir}/documents.parquet'"
    )
    expected = connection.sql(jobs.expected_sql(statement))
    assert sorted(
        map(tuple, job(spark, sample_dir).select(expected.columns).collect())
    ) == sorted(expected.fetchall())


def test_cli_finds_all_benchmark_leaks_in_sample_data(spark, sample_dir, tmp_path):
    main(["benchmark_leaks", sample_dir, str(tmp_path / "leaks")])
    docs, items = (
        jobs.read_table(spark, sample_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    exact_matches = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    assert exact_matches and exact_matches == {
        row[:2] for row in spark.read.parquet(str(tmp_path / "leaks")).collect()
    }
