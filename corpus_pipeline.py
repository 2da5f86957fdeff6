"""Convert raw documents to token IDs: filter by language, deduplicate, decontaminate, encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and
processes the previous stage's full output. All stages but the last preserve their input columns.

As a script, `corpus_pipeline.py TABLES OUTPUT` runs the stages not yet written to OUTPUT.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.llm.decontamination import flag_contaminated
from affinery.llm.frames import has_words, unwrap_rows, wrap_rows
from affinery.llm.language_id import fit_language_model, identify_languages
from affinery.llm.line_dedup import dedupe_lines
from affinery.llm.near_dedup import drop_near_duplicates
from affinery.llm.piece_codec import encode_pieces
from affinery.session import build_session
from affinery.sources.checkpoints import scratch_scope
from affinery.sources.tables import read_table
from affinery.sources.versioned import VersionedTable

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores too low in every known language.

    The language model is trained on rows with a `lang` label. If there are none, every text that
    contains a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    scored_docs = identify_languages(wrap_rows(docs, "text"), model)
    return scored_docs.where(F.col("score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, recompute `n_chars`, and drop documents with no words left."""
    # Blank the text in the wrapped row to avoid shuffling it twice.
    doc_without_text = F.col("doc").withField("text", F.lit(""))
    wrapped_docs = wrap_rows(docs, "doc_id", "text").withColumn("doc", doc_without_text)
    deduped = dedupe_lines(wrapped_docs).where(has_words())
    return unwrap_rows(
        deduped, text=F.col("text"), n_chars=F.length("text").cast("long")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact or near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with an item from the `benchmark` table."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    flagged = flag_contaminated(wrap_rows(docs, "doc_id", "text"), benchmark)
    return flagged.where("NOT contaminated").select("doc.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with token `ids`, `n_tokens` and a `lossless` round-trip flag.

    Null text is treated as an empty string.
    """
    encoded = encode_pieces(wrap_rows(docs, "text"), decode=True)
    return unwrap_rows(
        encoded,
        ids=F.col("ids"),
        n_tokens=F.size("ids").cast("long"),
        lossless=F.col("decoded") == F.coalesce("text", F.lit("")),
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        # The stage's input belongs to this scope, so it is released once the output is written.
        with scratch_scope(spark) as scratch:
            return scratch.keep(stage(spark, run_stages(n_stages - 1), sf_dir))

    return run_stages(len(STAGES))


def publish(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Like `run`, but write each stage's output to a `VersionedTable` at `<output>/<stage name>`.

    Completed stages are skipped, so an interrupted job resumes, even if it stopped mid-write.
    New input therefore requires a new `output`. Returns the DataFrames keyed by stage name.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_outputs = {}
    for name, stage in STAGES:
        table = VersionedTable(spark, f"{output}/{name}")
        if not table.exists():
            with scratch_scope(spark):
                table.replace(stage(spark, docs, sf_dir))
        docs = stage_outputs[name] = table.read()
    return stage_outputs


def main(argv: list[str] | None = None) -> None:
    """Publish each stage's output and print its document count."""
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for a table per stage; give it again to resume"
    )
    args = parser.parse_args(argv)
    for name, docs in publish(build_session(), args.tables, args.output).items():
        print(f"{name}: {docs.count():,} documents")


if __name__ == "__main__":
    main()
