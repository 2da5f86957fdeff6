"""DataFrame helpers for adding result columns and prefiltering documents without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The prefilter is a bitmap of 64-bit words. At maximum size, its broadcast has a million rows.
BITMAP_BITS_PER_KEY = 32
MAX_BITMAP_WORDS = 2**20

FINGERPRINT_COLUMNS = ["text_key", "text_check"]


def fingerprint(text: Column | str = "text") -> list[Column]:
    """Return the two `FINGERPRINT_COLUMNS`, a 128-bit hash of the text used as a join key."""
    hashes = F.xxhash64(text), F.xxhash64(F.lit("check"), text)
    return [column.alias(name) for column, name in zip(hashes, FINGERPRINT_COLUMNS)]


def has_words(text: Column | str = "text") -> Column:
    """Return whether the text contains anything other than ASCII whitespace. False for null."""
    return F.coalesce(F.rlike(text, F.lit(r"[^\x20\x09-\x0D]")), F.lit(False))


def with_struct_fields(
    docs: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add the given fields of `struct` as columns, replacing any with the same names."""
    return _add_fields(docs, "*", struct, field_names)


def wrap_rows(docs: DataFrame, *keys: Column | str) -> DataFrame:
    """Nest each row in a `doc` struct alongside `keys` to avoid column name collisions in joins."""
    return docs.select(F.struct("*").alias("doc"), *keys)


def unwrap_rows(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `doc` struct and add `results`, replacing any columns with the same names."""
    struct = F.struct(*(column.alias(name) for name, column in results.items()))
    return _add_fields(df, "doc.*", struct, list(results))


def _add_fields(
    df: DataFrame, wildcard: str, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    temp_col = "_" * (1 + max(map(len, [*df.select(wildcard).columns, *field_names])))
    # Use two steps so the columns expanded from `wildcard` don't shadow those that `struct` reads.
    expanded = df.withColumn(temp_col, struct).select(wildcard, temp_col)
    return expanded.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def flag_bitmap_matches(
    df: DataFrame, key_col: str, lookup_keys: DataFrame, n_keys: int
) -> DataFrame:
    """Add `passes`: true where the hash in `key_col` is in `lookup_keys`, plus false positives.

    The keys are broadcast as a bitmap of bounded size, so `df` is not shuffled. Beyond roughly ten
    million keys the false positive rate grows, which increases downstream work.
    """
    n_words = min(n_keys * BITMAP_BITS_PER_KEY // 64 + 1, MAX_BITMAP_WORDS)
    word_idx = F.pmod(F.shiftright(key_col, 6), F.lit(n_words)).alias("sieve_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_col, F.lit(64)).cast("int")
    )
    bitmap = lookup_keys.groupBy(word_idx).agg(F.bit_or(bit_mask).alias("sieve_bits"))
    passes = F.coalesce(F.col("sieve_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    return (
        df.select("*", word_idx)
        .join(F.broadcast(bitmap), "sieve_word", "left")
        .select(*df.columns, passes.alias("passes"))
    )
