"""Remove exact and near-duplicate lines across a corpus."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinery.llm.frames import unwrap_rows, wrap_rows
from affinery.llm.shingles import Banding, Shingling
from affinery.llm.similarity import SimilarityConfig, cluster_similar_texts
from affinery.sources.checkpoints import scratch_scope

# This LSH banding has a recall of 0.998 at the threshold and nearly 1 at a similarity of 0.9.
DEFAULT_LINE_SIMILARITY = SimilarityConfig(
    Shingling("character", 8), Banding(bands=16, rows=5), threshold=0.8
)

TRIM_CHARS = " \t\v\f\r"


def dedupe_lines(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_LINE_SIMILARITY,
    min_chars: int = 1,
) -> DataFrame:
    """Rewrite `text` to keep one line per duplicate cluster; add `n_lines` and `n_removed`.

    Lines are split on line feeds and trimmed before comparison. Lines that are equal or connected
    by exactly verified `similarity` matches form a cluster, and the first by `doc_id` and position
    is kept. Blank lines and lines shorter than `min_chars` characters are always kept.

    Every row is returned. A text with all lines removed becomes empty, and a null text stays null
    with zero lines. Null IDs sort first. Rows with the same ID and text are treated as one document
    and rewritten identically. Full texts are shuffled once, to join with their kept line numbers.
    """

    def is_eligible(line: Column) -> Column:
        return F.length(F.left(_trim_line(line), F.lit(min_chars))) >= max(min_chars, 1)

    doc_key = F.struct("doc_id", F.xxhash64("text").alias("text_key")).alias("document")
    lines = F.split("text", "\n").alias("lines")
    line_key = F.struct("document", "line_no").alias("place")
    eligible_lines = (
        docs.select("doc_id", doc_key, lines)
        .select("doc_id", "document", F.posexplode("lines").alias("line_no", "line"))
        .where(is_eligible(F.col("line")))
        .select("doc_id", line_key, _trim_line(F.col("line")).alias("text"))
    )
    with scratch_scope(docs.sparkSession) as scratch:
        first_occurrences = scratch.keep(
            cluster_similar_texts(eligible_lines, similarity)
            .groupBy("component")
            .agg(F.min("place").alias("place"))
            .groupBy("place.document")
            .agg(F.collect_list("place.line_no").alias("firsts"))
        )

    exempt_line_nos = F.transform(
        "lines", lambda line, line_no: F.when(~is_eligible(line), line_no)
    )
    kept_line_nos = F.sort_array(
        F.concat(F.array_compact(exempt_line_nos), F.coalesce("firsts", F.array()))
    )
    text = F.array_join(
        F.transform("kept", lambda line_no: F.get("lines", line_no)), "\n"
    )
    rewritten = (
        wrap_rows(docs, doc_key)
        .join(first_occurrences.hint("shuffle_hash"), "document", "left")
        .withColumn("lines", _evaluate_once(F.split("doc.text", "\n")))
        .withColumn("kept", kept_line_nos)
        .withColumn("text", _evaluate_once(text))
    )
    n_lines = _array_size_or_zero("lines")
    return unwrap_rows(
        rewritten,
        text=F.col("text"),
        n_lines=n_lines,
        n_removed=n_lines - _array_size_or_zero("kept"),
    )


def _evaluate_once(value: Column) -> Column:
    """Wrap `value` in a one-row generator so it is evaluated once. Catalyst would otherwise inline
    the expression into a caller's filter and repeat the split for every line.
    """
    return F.stack(F.lit(1), value)


def _trim_line(line: Column) -> Column:
    """Trim a line only if it is padded, since `btrim` indexes every character to find the last."""
    padding_checks = (
        check(char) for char in TRIM_CHARS for check in (line.startswith, line.endswith)
    )
    return F.when(
        reduce(or_, padding_checks), F.btrim(line, F.lit(TRIM_CHARS))
    ).otherwise(line)


def _array_size_or_zero(array_col: str) -> Column:
    return F.coalesce(F.array_size(array_col), F.lit(0)).cast("long")
