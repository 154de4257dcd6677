"""Test that each corpus pipeline stage takes effect and that clean documents pass through unchanged."""

import corpus_pipeline
from odograph.runtime import materialize
from tests.llm.corpora import collect_by_doc_id, make_edge_case_df, make_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_ITEM = make_text("benchmark item", 30)


def write_inputs(spark, input_dir, docs_df):
    docs_df.write.parquet(f"{input_dir}/documents.parquet")
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{input_dir}/benchmark.parquet")
    return str(input_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    footer = "All rights are reserved by the made-up publisher"
    texts = {
        1: f"{make_text(1, 200)}\n{footer}",
        2: "12345 !!!",
        3: f"{make_text(3, 60)}\n{footer}.",
        4: f"{make_text(1, 200)}\n{footer}",
        5: f"{make_text(1, 200)} with a longer ending",
        6: f"{make_text(6, 40)} {BENCHMARK_ITEM}",
        7: make_text(7, 3000),
    }
    rows = [(doc_id, text, "xx", "web", len(text)) for doc_id, text in texts.items()]
    docs_df = spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)
    input_dir = write_inputs(spark, tmp_path, docs_df)
    schema = docs_df.dtypes
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, input_dir))
        assert docs_df.dtypes == schema
        doc_ids_by_stage.append(sorted(collect_by_doc_id(docs_df)))
    assert doc_ids_by_stage == [
        [1, 3, 4, 5, 6, 7],
        [1, 3, 5, 6, 7],
        [1, 3, 6, 7],
        [1, 3, 7],
    ]
    row_without_footer = (3, make_text(3, 60), "xx", "web", len(make_text(3, 60)))
    assert sorted(map(tuple, docs_df.collect())) == [
        rows[0],
        row_without_footer,
        rows[-1],
    ]
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.start == 0) == [1, 3, 7]


def test_handles_edge_cases(spark, tmp_path):
    input_dir = write_inputs(
        spark, tmp_path, make_edge_case_df(spark).selectExpr("*", "'xx' AS lang")
    )
    packed = collect_by_doc_id(corpus_pipeline.run(spark, input_dir).where("start = 0"))
    assert sorted(packed) == [-(2**63), 2, 3, 5, 6, 7, 8, 9]


def test_handles_empty_input(spark, tmp_path):
    input_dir = write_inputs(
        spark, tmp_path, spark.createDataFrame([], DOCUMENT_SCHEMA)
    )
    assert corpus_pipeline.run(spark, input_dir).collect() == []
