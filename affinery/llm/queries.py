"""Queries that run each operator with its default settings on the tables in a data directory.

The tables are `documents` `(doc_id, text, lang, source, n_chars)`, `labels` `(doc_id, quality,
toxic)`, `benchmark` `(item_id, text)` and `pages` `(page_id, url, html)`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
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
from affinery.operators.joins import LookupTable
from affinery.sources.checkpoints import scratch_path
from affinery.sources.tables import read_table


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the `held_out` 20% from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, of=5)
    )
    model = fit_language_model(docs.where("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, excluding the labels of the `held_out` 25% from training."""
    held_out = _in_fold(2, of=4)
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", "held_out", "score", "predicted", "toxic_windows")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC archives and return each payload's size and digest."""
    warc_dir = scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    header_digest = F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)
    digest = F.coalesce(F.sha2("payload", 256), header_digest).alias("payload_digest")
    records = read_warc(spark, warc_dir)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    deduped = dedupe_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped.select("doc_id", "n_lines", "n_removed", "text")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the unigram model of the default vocabulary."""
    token_counts = count_tokens(read_table(spark, data_dir, "documents"))
    return token_counts.select("doc_id", "n_pretokens", "n_tokens", "log_probability")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag, coverage and matched item ids."""
    docs = read_table(spark, data_dir, "documents")
    flagged = flag_contaminated(docs, read_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "coverage", "item_ids")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    return encode_pieces(read_table(spark, data_dir, "documents"), decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_selection_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled as good as the target."""
    good_ids = (
        read_table(spark, data_dir, "labels")
        .where("quality = 1")
        .select("doc_id")
        .distinct()
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = LookupTable(good_ids.withColumn("is_good", F.lit(True))).join_to(
        docs, ["doc_id"], "left"
    )
    return cross_entropy_difference(flagged, F.col("is_good"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo `of`, is `fold`. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
