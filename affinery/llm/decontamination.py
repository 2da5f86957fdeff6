"""Detect benchmark contamination in a corpus, including reordered or fragmented passages.

Each document's word n-grams are joined with the benchmark's n-grams (seeds). When the shared seeds
span enough of an item, the pair is aligned with greedy string tiling. Coverage is the fraction of
the item's words covered by tiles. Words are runs of letters and digits, so matching ignores case,
punctuation and line breaks.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from affinery.functions.metrics import total
from affinery.llm.arrays import (
    RaggedArray,
    split_into_runs,
    slice_by_weight,
    window_coverage,
    window_hashes,
    window_starts,
)
from affinery.llm.batches import (
    SMALL_CHUNK_BYTES,
    split_batches,
    map_texts,
    struct_array,
    apply_text_kernel,
)
from affinery.llm.frames import FINGERPRINT_COLUMNS, fingerprint, unwrap_rows, wrap_rows
from affinery.llm.text import tokenize_by_category
from affinery.llm.tiling import greedy_tiles
from affinery.operators.joins import LookupTable
from affinery.sources.checkpoints import materialize, scratch_scope

TILE_TYPE = pa.struct(
    {"item_start": pa.int64(), "doc_start": pa.int64(), "length": pa.int64()}
)
MATCH_SCHEMA = pa.schema({"coverage": pa.float64(), "tiles": pa.list_(TILE_TYPE)})

# Number of seed join rows that a task holds in memory at once.
JOIN_CHUNK_ROWS = 2**20

# Bytes of benchmark text sent to the tasks per block.
BLOCK_BYTES = 8 * 2**20

# Sentinel word hash that replaces a run of document words that no tile can cover.
GAP_TOKEN = np.uint64(0)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for treating a document as contaminated by a benchmark item.

    Tiles of at least `min_match` words must cover `min_coverage` of the item, and either at least
    `min_words` words or the entire item. Items shorter than `min_match` words never match.
    """

    min_match: int = 4
    min_coverage: float = 0.5
    min_words: int = 8


class SeedIndex:
    """Inverted index of one benchmark block. `places` maps each seed to its word positions."""

    def __init__(self, items: pa.Table, criteria: ContaminationCriteria) -> None:
        self.min_match = criteria.min_match
        self.item_ids = items["item_id"].combine_chunks()
        self.words = _hash_words(items["text"].combine_chunks())
        lengths = self.words.lengths
        seeds = window_hashes(self.words, criteria.min_match)
        self.needed = np.maximum(
            criteria.min_coverage * lengths, np.minimum(criteria.min_words, lengths)
        )
        seed_ids, unique_seeds = pd.factorize(seeds.values)
        order = np.argsort(seed_ids)
        self.seeds = pd.Index(unique_seeds)
        self.item_seeds = seeds.with_values(seed_ids)
        starts = window_starts(self.words, criteria.min_match).values
        self.places = split_into_runs(seed_ids[order]).with_values(starts[order])

    def matches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit a row per document-item match, replacing `text` with `item_id` and match details."""
        for batch in split_batches(batches, SMALL_CHUNK_BYTES):
            doc_indices, item_ids, details = self._leaks(batch["text"])
            keys = batch.drop_columns("text").take(doc_indices)
            columns = [*keys.columns, item_ids, *details.columns]
            yield pa.record_batch(
                columns, [*keys.column_names, "item_id", *MATCH_SCHEMA.names]
            )

    def verdicts(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's matching `item_ids` and their maximum `coverage` (0 if none)."""
        doc_indices, item_ids, details = self._leaks(texts)
        coverage = np.zeros(len(texts))
        np.maximum.at(coverage, doc_indices, details["coverage"].to_numpy())
        offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        return struct_array(
            item_ids=pa.ListArray.from_arrays(offsets, item_ids), coverage=coverage
        )

    def _leaks(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.RecordBatch]:
        """Return the text index, item ID and `MATCH_SCHEMA` row of each match, in text order."""
        words = _hash_words(texts)
        windows = window_hashes(words, self.min_match)
        seeds = windows.with_values(self.seeds.get_indexer(windows.values))
        pairs, details = [], []
        for doc_idx, item_idx in self._candidates(seeds):
            tiles = self._tiles(words[doc_idx], seeds[doc_idx], item_idx)
            n_covered = sum(tile["length"] for tile in tiles)
            if n_covered >= self.needed[item_idx]:
                pairs.append((doc_idx, item_idx))
                details.append(
                    {"coverage": n_covered / len(self.words[item_idx]), "tiles": tiles}
                )
        doc_indices, item_indices = np.array(pairs, np.int64).reshape(-1, 2).T
        return (
            doc_indices,
            self.item_ids.take(item_indices),
            pa.RecordBatch.from_pylist(details, MATCH_SCHEMA),
        )

    def _candidates(self, seeds: RaggedArray) -> Iterator[tuple[int, int]]:
        """Yield (document, item) index pairs whose shared seeds cover enough of the item's words.

        Every tiled word is also covered by a shared seed, so there are no false negatives. A phrase
        common to many items, such as an instruction, does not by itself make them candidates.
        """
        hits = seeds.where(seeds.values >= 0)
        n_positions = len(self.words.values)
        distinct_hits = np.unique(hits.owners() * len(self.seeds) + hits.values)
        doc_indices, seed_ids = np.divmod(distinct_hits, max(len(self.seeds), 1))
        join_sizes = split_into_runs(doc_indices).with_values(
            self.places.lengths[seed_ids]
        )
        for doc_slice in slice_by_weight(join_sizes.sums(), JOIN_CHUNK_ROWS):
            hit_slice = slice(
                join_sizes.offsets[doc_slice.start], join_sizes.offsets[doc_slice.stop]
            )
            joined = self.places.take(seed_ids[hit_slice])
            encoded_hits = np.sort(
                np.repeat(doc_indices[hit_slice], joined.lengths) * n_positions
                + joined.values
            )
            yield from self._spanned(*np.divmod(encoded_hits, n_positions))

    def _spanned(
        self, doc_indices: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return candidate pairs from each document's shared seed positions, sorted ascending."""
        item_indices = np.searchsorted(self.words.offsets, positions, "right") - 1
        pairs = split_into_runs(doc_indices, item_indices).with_values(positions)
        meets_threshold = (
            window_coverage(pairs, self.min_match)
            >= self.needed[item_indices[pairs.starts]]
        )
        pair_starts = pairs.starts[meets_threshold]
        return zip(
            doc_indices[pair_starts].tolist(), item_indices[pair_starts].tolist()
        )

    def _tiles(
        self, words: np.ndarray, seeds: np.ndarray, item_idx: int
    ) -> list[dict[str, int]]:
        """Tile the item against the words its seeds cover, collapsing each gap to `GAP_TOKEN`."""
        hits = np.flatnonzero(seeds >= 0)
        starts = hits[np.isin(seeds[hits], self.item_seeds[item_idx])]
        covered = np.unique(starts[:, None] + np.arange(self.min_match))
        positions = np.insert(covered, np.flatnonzero(np.diff(covered) > 1) + 1, -1)
        tokens = np.where(positions < 0, GAP_TOKEN, words[positions])
        tiles = greedy_tiles(self.words[item_idx], tokens, self.min_match)
        return [
            {
                "item_start": item_start,
                "doc_start": positions[token_start],
                "length": length,
            }
            for item_start, token_start, length in sorted(tiles)
        ]


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return `(doc_id, item_id, coverage, tiles)` for each item `(item_id, text)` in a document.

    Tile positions are zero-based word offsets. Rows also include the `FINGERPRINT_COLUMNS` of the
    document's text. Null and empty texts never match. Duplicate items count once, while duplicate
    documents each produce their own rows.

    The corpus is never shuffled. The benchmark is measured and sent to the tasks in blocks of about
    `block_bytes` of text, and the corpus is scanned once per block.
    """
    texts = docs.select("doc_id", *fingerprint(), "text")
    schema = texts.drop("text").schema.add(
        _distinct_benchmark_items(benchmark).schema["item_id"]
    )
    for field in from_arrow_schema(MATCH_SCHEMA):
        schema = schema.add(field)

    with scratch_scope(docs.sparkSession) as scratch:
        items = materialize(_distinct_benchmark_items(benchmark))
        n_blocks = _count_blocks(items, block_bytes)
        item_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        block_matches = []
        for block in range(n_blocks):
            index = SeedIndex(items.where(item_block == block).toArrow(), criteria)
            block_matches.append(scratch.keep(map_texts(texts, index.matches, schema)))
    return functools.reduce(DataFrame.union, block_matches)


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `contaminated`, the sorted matching `item_ids`, and their maximum `coverage`.

    Clean, empty and null texts get false, an empty array and 0. Rows with the same text get the
    same result regardless of their IDs.

    A benchmark of at most `block_bytes` is matched in a single scan without a shuffle. For a larger
    one, matches are computed per block and joined back to the documents.
    """
    items = _distinct_benchmark_items(benchmark)
    if _count_blocks(items, block_bytes) == 1:
        result_schema = (
            f"item_ids array<{dict(items.dtypes)['item_id']}>, coverage double"
        )
        result = apply_text_kernel(
            docs, SeedIndex(items.toArrow(), criteria).verdicts, result_schema
        )
        scored = wrap_rows(docs, result.alias("verdict")).select("doc", "verdict.*")
    else:
        matches = _aggregate_matches_by_text(
            find_benchmark_matches(docs, benchmark, criteria, block_bytes)
        )
        scored = matches.join_to(
            wrap_rows(docs, *fingerprint()), FINGERPRINT_COLUMNS, "left"
        )
    coverage = F.coalesce("coverage", F.lit(0.0))
    item_ids = F.array_distinct(F.array_compact(F.coalesce("item_ids", F.array())))
    return unwrap_rows(
        scored,
        contaminated=coverage > 0,
        item_ids=F.sort_array(item_ids),
        coverage=coverage,
    )


def _aggregate_matches_by_text(matches: DataFrame) -> LookupTable:
    return LookupTable(
        matches.groupBy(FINGERPRINT_COLUMNS).agg(
            F.collect_set("item_id").alias("item_ids"),
            F.max("coverage").alias("coverage"),
            F.count("*").alias("n_matches"),
        ),
        demand="n_matches",
    )


def _distinct_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select("item_id", "text").where(F.col("text") != "").distinct()


def _count_blocks(items: DataFrame, block_bytes: int) -> int:
    [n_bytes] = items.agg(total(F.octet_length("text"))).first()
    return max(math.ceil(n_bytes / block_bytes), 1)


def _hash_words(texts: pa.Array) -> RaggedArray:
    return tokenize_by_category(texts, categories="LMN").hashes()
