"""Tests for every operator on empty tables, null rows and conflicting column names."""

import pytest
from pyspark.sql import functions as F

from affinery.llm.decontamination import flag_contaminated
from affinery.llm.exact_dedup import exact_duplicates
from affinery.llm.language_id import fit_language_model, identify_languages
from affinery.llm.line_dedup import dedupe_lines
from affinery.llm.lm_scoring import cross_entropy_difference
from affinery.llm.near_dedup import near_duplicates
from affinery.llm.piece_codec import encode_pieces
from affinery.llm.token_counts import count_tokens
from affinery.llm.toxicity import fit_toxicity_model, score_toxicity
from affinery.llm.warc import read_warc, write_warc
from affinery.sources.checkpoints import scratch_path
from tests.llm.support import CONFLICTING_COLUMNS, run_in_parallel, generate_text, table
from tests.support import rows


def archived(docs):
    warc_dir = scratch_path(docs.sparkSession, "warc")
    write_warc(
        docs.selectExpr("*", "doc_id AS page_id", "lang AS url", "text AS html"),
        warc_dir,
    )
    return read_warc(docs.sparkSession, warc_dir).select(
        "page_id", "refers_to", "payload"
    )


def toxicity(docs):
    labels = docs.selectExpr("*", "int(doc_id % 2) AS toxic")
    return score_toxicity(docs, fit_toxicity_model(docs, labels))


OPERATORS = {
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "toxicity": toxicity,
    "archives": archived,
    "lines": dedupe_lines,
    "near copies": near_duplicates,
    "exact copies": exact_duplicates,
    "token counts": count_tokens,
    "leaks": lambda docs: flag_contaminated(
        docs, docs.selectExpr("*", "doc_id AS item_id")
    ),
    "pieces": lambda docs: encode_pieces(docs, decode=True),
    "selection": lambda docs: cross_entropy_difference(docs, F.col("doc_id") < 2),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_conflicting_columns_empty_input_and_null_rows(spark, name):
    schema = "doc_id long, text string, lang string"
    base_docs = table(
        spark, [(i, generate_text(i // 2), "aa") for i in range(6)], schema
    )
    inputs = [
        base_docs,
        base_docs.withColumns(
            {column: F.lit("extra") for column in CONFLICTING_COLUMNS}
        ),
        table(spark, [], schema),
        table(spark, [(None, None, None)] * 2, schema),
    ]

    def run_operator(docs):
        result = OPERATORS[name](docs)
        return result.columns, [row.asDict() for row in result.collect()]

    (columns, expected), (_, conflict_rows), empty_result, (_, null_rows) = (
        run_in_parallel(run_operator, inputs)
    )
    actual = [{column: row[column] for column in columns} for row in conflict_rows]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert {
        row[column] for row in conflict_rows for column in row.keys() - columns
    } <= {"extra"}
    assert empty_result == (columns, [])
    assert (len(expected), len(null_rows)) == (6, 2)


def test_duplicate_column_names_pass_through(spark):
    docs = spark.sql("SELECT 1L AS doc_id, 'a\\na' AS text, 1 AS note, 2 AS note")
    assert rows(dedupe_lines(docs)) == [(1, "a", 1, 2, 2, 1)]
