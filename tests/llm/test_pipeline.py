"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from stallbook.llm.__main__ import main
from stallbook.storage.scratch import materialize
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    with_clashing_columns,
)
from tests.llm.test_decontamination import reference_overlaps
from tests.llm.test_jaccard_join import reference_clusters
from tests.llm.test_line_dedup import reference_line_dedup
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_token_files import reference_token_ids


def test_each_stage_transforms_previous_stage_output(spark, sample_dir):
    sample_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    edge_case_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS, start=-100))
    docs = with_clashing_columns(
        sample_df.unionByName(edge_case_df, allowMissingColumns=True),
        "label",
        "key",
        "row",
        "class_id",
    )
    rows_by_stage = [collect_sorted_tuples(docs, "doc_id", "text")]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, sample_dir), name)
        rows_by_stage.append(collect_sorted_tuples(docs, "doc_id", "text"))
        assert docs.dtypes == input_df.dtypes and len(rows_by_stage[-1]) < len(
            rows_by_stage[-2]
        )

    raw, quality_filtered, line_deduped, doc_deduped, decontaminated = rows_by_stage
    assert (
        set(quality_filtered) < set(raw)
        and len(quality_filtered) > 0.8 * len(raw)
        and all(text.strip() for _, text in quality_filtered)
    )
    assert line_deduped == [
        (doc_id, text)
        for doc_id, text, _, _ in reference_line_dedup(quality_filtered)
        if text.strip()
    ]
    assert doc_deduped == [
        row
        for row, (doc_id, class_id, _) in zip(
            line_deduped, reference_clusters(line_deduped)
        )
        if doc_id == class_id
    ]
    overlaps = reference_overlaps(
        doc_deduped, read_sample_rows(sample_dir, "benchmark", "item_id", "text"), 13
    )
    assert decontaminated == [
        row
        for row, (_, word_count, matches, *_) in zip(doc_deduped, overlaps)
        if not 0 < 20 * len(matches) >= word_count
    ]
    assert docs.where("NOT n_chars <=> length(text)").isEmpty()

    doc_ids, texts = zip(*decontaminated)
    assert_valid_packing(
        corpus_pipeline.pack(spark, docs, sample_dir),
        dict(zip(doc_ids, map(len, reference_token_ids(texts)))),
    )


def test_run_handles_empty_input(spark, sample_dir, tmp_path):
    schema = pq.read_schema(f"{sample_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    for table in ("labels", "benchmark"):
        shutil.copy(f"{sample_dir}/{table}.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_query_runs_from_command_line(spark, sample_dir, tmp_path):
    main(
        [
            "benchmark_contamination",
            "--data",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert len(pq.read_table(tmp_path / "out")) == len(
        read_sample_rows(sample_dir, "documents", "doc_id")
    )
