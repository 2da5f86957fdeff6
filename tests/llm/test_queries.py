"""Tests for the built-in corpus queries on the sample tables."""

import hashlib
import zlib

import pytest

from affinery.llm import queries, queries_sql
from tests.llm.support import collect_by_doc_id
from tests.llm.test_piece_codec import REFERENCE_TOKENIZER
from tests.support import to_sorted_tuples, explain_plan, rows


@pytest.fixture(scope="module")
def texts(duck):
    return dict(duck.sql("SELECT doc_id, text FROM documents").fetchall())


@pytest.mark.parametrize(
    "name", ["archived_pages", "exact_duplicate_documents", "near_duplicate_documents"]
)
def test_query_matches_reference_sql(spark, duck, data_dir, name):
    result = getattr(queries, name)(spark, data_dir)
    expected = duck.sql(getattr(queries_sql, f"{name.upper()}_SQL"))
    assert result.columns == expected.columns
    assert rows(result) == to_sorted_tuples(expected.fetchall())


def test_language_id_accuracy_on_held_out_documents(spark, duck, data_dir):
    languages = dict(duck.sql("SELECT doc_id, lang FROM documents").fetchall())
    result = queries.document_languages(spark, data_dir)
    assert "Exchange" not in explain_plan(result)
    held_out = collect_by_doc_id(result.where("held_out"))
    assert held_out.keys() == {i for i in languages if zlib.crc32(b"%d" % i) % 5 == 0}
    assert sum(
        row.lang_pred == languages[i] for i, row in held_out.items()
    ) > 0.98 * len(held_out)


def test_toxicity_f1_score_on_held_out_documents(spark, duck, data_dir):
    labels = dict(duck.sql("SELECT doc_id, toxic FROM labels").fetchall())
    held_out = collect_by_doc_id(
        queries.document_toxicity(spark, data_dir).where("held_out")
    )
    assert all(zlib.crc32(b"%d" % i) % 4 == 2 for i in held_out)
    toxic_ids = {i for i in held_out if labels.get(i)}
    flagged_ids = {i for i, row in held_out.items() if row.predicted and i in labels}
    assert 2 * len(toxic_ids & flagged_ids) / (len(toxic_ids) + len(flagged_ids)) > 0.75


def test_line_dedup_returns_unique_subset_of_input_lines(spark, data_dir, texts):
    result = collect_by_doc_id(
        queries.documents_without_repeated_lines(spark, data_dir)
    )
    input_lines = {
        line for text in texts.values() for line in text.split("\n") if line.strip()
    }
    output_lines = [
        line for row in result.values() for line in row.text.split("\n") if line.strip()
    ]
    assert result.keys() == texts.keys()
    assert (
        0.9 * len(input_lines)
        < len(output_lines)
        == len(input_lines.intersection(output_lines))
        < len(input_lines)
    )


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, duck, data_dir, texts
):
    benchmark = duck.sql("SELECT text FROM benchmark").fetchall()
    items = [" ".join(text.split()) for (text,) in benchmark]
    normalized_texts = {i: " ".join(text.split()) for i, text in texts.items()}
    expected_ids = {
        i for i, text in normalized_texts.items() if any(item in text for item in items)
    }
    result = collect_by_doc_id(
        queries.contaminated_documents(spark, data_dir).where("contaminated")
    )
    assert expected_ids <= result.keys() and 0 < len(result) <= 1.1 * len(expected_ids)


def test_digests_match_sentencepiece_and_unigram_counts_are_close(
    spark, data_dir, texts
):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = {
        i: REFERENCE_TOKENIZER.encode(text, add_eos=True) for i, text in texts.items()
    }
    assert rows(queries.encoded_documents(spark, data_dir)) == to_sorted_tuples(
        (
            i,
            len(ids),
            sha256_hex(" ".join(map(str, ids))),
            sha256_hex(REFERENCE_TOKENIZER.decode(ids)),
        )
        for i, ids in encoded.items()
    )
    total_tokens = sum(
        row.n_tokens for row in queries.document_token_counts(spark, data_dir).collect()
    )
    assert total_tokens == pytest.approx(sum(map(len, encoded.values())), rel=0.05)


def test_low_quality_documents_have_higher_cross_entropy_difference(
    spark, duck, data_dir
):
    scores = queries.document_selection_scores(spark, data_dir).toArrow()
    duck.register("scores", scores)
    median_sql = "SELECT quality, median(score) FROM scores JOIN labels USING (doc_id) GROUP BY 1"
    medians = dict(duck.sql(median_sql).fetchall())
    assert medians[0] > medians[1] + 1
