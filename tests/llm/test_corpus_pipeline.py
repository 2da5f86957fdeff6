"""Tests for the corpus pipeline, using documents with an injected case for each stage."""

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_doc_id,
    run_in_parallel,
    generate_text,
    table,
)
from tests.llm.test_piece_codec import REFERENCE_TOKENIZER
from tests.support import before_storing, rows, list_scratch_tables

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Synthetic data: a benchmark item, a footer, and a near duplicate with different line breaks.
ITEM = generate_text(500, 30)
FOOTER = "kalo minu sate rivo"
CLEAN_DOCS = {i: generate_text(i, 80, ["aa", "bb"][i % 2]) for i in range(20)}
INJECTED_DOCS = {
    20: None,
    21: "404 - 1234",
    22: f"{generate_text(22)}\n{FOOTER}",
    24: f"{generate_text(24)}\n{FOOTER}",
    26: CLEAN_DOCS[0],
    28: CLEAN_DOCS[2][:200] + CLEAN_DOCS[2][200:].replace(" ", "\n", 1),
    30: f"{generate_text(30)} {ITEM}",
}
EXPECTED_DOCS = CLEAN_DOCS | {22: INJECTED_DOCS[22], 24: generate_text(24)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    records = [
        (i, text, ["aa", "bb"][i % 2], None, text and len(text))
        for i, text in (CLEAN_DOCS | INJECTED_DOCS).items()
    ]
    table(spark, records, DOCUMENT_SCHEMA).write.parquet(
        f"{tables_dir}/documents.parquet"
    )
    benchmark = table(spark, [(1, ITEM)], "item_id long, text string")
    benchmark.write.parquet(f"{tables_dir}/benchmark.parquet")
    return str(tables_dir)


def test_each_stage_drops_expected_docs_and_preserves_schema(spark, folder):
    extra_columns = {column: F.lit("extra") for column in CONFLICTING_COLUMNS}
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(extra_columns)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage_output = stage(spark, docs, folder).checkpoint()
        assert stage_output.dtypes == docs.dtypes
        dropped_ids[name], docs = (
            collect_by_doc_id(docs).keys() - collect_by_doc_id(stage_output),
            stage_output,
        )
    assert dropped_ids == {
        "language_id": {20, 21},
        "line_dedup": {26},
        "near_dedup": {28},
        "decontamination": {30},
    }
    actual = {
        i: (row.text, row.n_chars, row.score, row.doc)
        for i, row in collect_by_doc_id(docs).items()
    }
    assert actual == {
        i: (text, len(text), "extra", "extra") for i, text in EXPECTED_DOCS.items()
    }


def test_run_produces_token_ids_when_every_write_task_is_retried(spark, folder):
    @F.udf("boolean")
    def fail_first_attempt():
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")
        return True

    with before_storing(
        spark, lambda df: df.where(fail_first_attempt.asNondeterministic()())
    ):
        actual = collect_by_doc_id(corpus_pipeline.run(spark, folder))
    expected = {
        i: REFERENCE_TOKENIZER.encode(text, add_eos=True)
        for i, text in EXPECTED_DOCS.items()
    }
    assert {i: row.ids for i, row in actual.items()} == expected
    assert all(row.lossless and row.n_tokens == len(row.ids) for row in actual.values())


def test_resumed_job_skips_completed_stages(
    spark, folder, tmp_path, monkeypatch, capsys
):
    def failing_stage(spark, docs, sf_dir):
        return docs.withColumn("source", F.raise_error("stopped").cast("string"))

    initial_scratch_tables = list_scratch_tables(spark)
    argv = [folder, str(tmp_path)]
    (first_stage, remove_leaks), (second_stage, encode) = corpus_pipeline.STAGES[-2:]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_stage, remove_leaks), (second_stage, failing_stage)],
    )
    with pytest.raises(PySparkException, match="stopped"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(first_stage, failing_stage), (second_stage, encode)],
    )
    corpus_pipeline.main(argv)
    assert (
        capsys.readouterr().out
        == f"{first_stage}: 26 documents\n{second_stage}: 26 documents\n"
    )
    assert list_scratch_tables(spark) <= initial_scratch_tables


@pytest.mark.parametrize(
    ("records", "n_kept"),
    [
        ([], [0, 0, 0, 0, 0]),
        ([(None,) * 5], [0, 0, 1, 1, 1]),
        ([(1, CLEAN_DOCS[0], "aa", None, None)] * 2, [2, 2, 1, 2, 2]),
        (
            [(1, CLEAN_DOCS[0], None, None, None), (2, "42", None, None, None)],
            [1, 2, 2, 2, 2],
        ),
    ],
    ids=["no rows", "a row of nulls", "a repeated row", "no languages"],
)
def test_every_stage_handles_edge_case_inputs(spark, folder, records, n_kept):
    docs = table(spark, records, DOCUMENT_SCHEMA)
    stages = [stage for _, stage in corpus_pipeline.STAGES]
    assert (
        run_in_parallel(lambda stage: len(rows(stage(spark, docs, folder))), stages)
        == n_kept
    )
