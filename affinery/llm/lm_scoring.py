"""Data selection by cross-entropy difference (Moore and Lewis, 2010).

A target and a background n-gram model are estimated from corpus-wide counts, without pruning. Both
use the same vocabulary, order and smoothing, and their counts are scaled to the same total.

Neither model fits on one machine, so neither is ever collected. The corpus is tokenised into
blocks. Each block's n-gram counts are partitioned by hash into shards, summed per shard, and
shuffled back to the block to score its documents. Counts are pre-aggregated within each block, so
even a frequent n-gram is shuffled only once per block.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinery.functions.metrics import total
from affinery.llm.arrays import (
    HASH_BASE,
    RaggedArray,
    factorize_rows,
    split_into_runs,
    mix64,
)
from affinery.llm.batches import split_batches, map_texts, unpack_values
from affinery.llm.text import tokenize_by_whitespace
from affinery.operators.joins import shuffle_partitions
from affinery.sources.checkpoints import (
    materialize_with_metrics,
    materialize_columns,
    scratch_scope,
)

BLOCKS = (
    "doc_ids array<long>, in_target array<boolean>, lengths array<long>, "
    "tokens binary, words binary, "
    "n_target_tokens long, n_tokens long, n_target_docs long, n_docs long"
)
COUNTS = "block long, order long, shard long, keys binary, small binary, large binary"
SUMS = "block long, order long, shard long, n_words long, small binary, large binary"
SCORES = "doc_id long, in_target boolean, n_tokens long, target_loss double, background_loss double"

BLOCK_BYTES = 8 * 2**20
TOKENS_PER_SHARD = 1_000_000

# Number of hash bytes used as an n-gram's key within a shard. The high bytes select the shard.
KEY_BYTES = 6

# Most counts fit in one byte. This sentinel means the count is the next value in `large`.
LARGE_COUNT = 255

START_OF_TEXT, END_OF_TEXT = 1, 2


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for the n-gram models.

    Unigrams use additive smoothing with `pseudo_count`. Higher orders use Dirichlet smoothing, with
    the lower-order estimate as a prior worth `prior_weight` observations of the context.
    """

    order: int = 2
    pseudo_count: float = 0.1
    prior_weight: float = 100.0


@dataclass(frozen=True)
class TokenBlock:
    """A block of documents, each stored as a row of word hashes ending in END_OF_TEXT."""

    doc_ids: pa.Array
    in_target: np.ndarray
    tokens: RaggedArray

    @classmethod
    def read(cls, row: pa.Table | pa.RecordBatch) -> TokenBlock:
        """Deserialise a single BLOCKS row produced by `_build_token_blocks`."""
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_buffer()), np.uint8
        )
        ids = np.ascontiguousarray(byte_planes.reshape(4, -1).T).view(np.int32).ravel()
        hashes = unpack_values(row["words"], np.uint64)[ids]
        return cls(
            row["doc_ids"][0].values,
            row["in_target"][0].values.to_numpy(zero_copy_only=False),
            RaggedArray.of_lengths(hashes, row["lengths"][0].values.to_numpy()),
        )

    def ngrams(self, max_order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted distinct n-gram hashes and inverse indices for orders 1 to `max_order`.

        The inverse indices map each token to the n-gram that ends at it.
        """
        history = np.zeros_like(self.tokens.values)
        for _ in range(max_order):
            hashes = mix64(history * HASH_BASE + self.tokens.values)
            yield np.unique(hashes, return_inverse=True)
            history = np.roll(hashes, 1)
            history[self.tokens.starts] = START_OF_TEXT


@dataclass(frozen=True)
class CrossEntropyScorer:
    """Scores documents using corpus-wide totals. Tuple fields are `(target, background)`."""

    smoothing: Smoothing
    n_words: int
    n_tokens: tuple[int, int]
    n_docs: tuple[int, int]

    def score(self, row: pa.Table, sums: pa.Table) -> pa.Table:
        """Return SCORES rows for a block's documents, given its SUMS rows from the shards."""
        block = TokenBlock.read(row)
        sums = sums.sort_by([("order", "ascending"), ("shard", "ascending")])
        counts = _unpack_counts(sums)
        doc_indices = block.tokens.owners()
        order_counts = []
        for unique_ngrams, ngram_ids in block.ngrams(self.smoothing.order):
            doc_ngrams = doc_indices << 32 | ngram_ids
            _, inverse, doc_counts = np.unique(
                doc_ngrams, return_inverse=True, return_counts=True
            )
            order_counts.append((counts[ngram_ids], doc_counts[inverse]))
            counts = counts[len(unique_ngrams) :]
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "in_target": block.in_target,
                "n_tokens": block.tokens.lengths,
                "target_loss": self._loss(block, order_counts, 0, block.in_target),
                "background_loss": self._loss(
                    block, order_counts, 1, np.ones_like(block.in_target)
                ),
            }
        )

    def _loss(
        self,
        block: TokenBlock,
        order_counts: list[tuple],
        model: int,
        in_model: np.ndarray,
    ) -> np.ndarray:
        """Return each document's leave-one-out cross-entropy under one model, in bits per token."""
        lengths = block.tokens.lengths
        alpha = self.smoothing.pseudo_count
        mu = self.smoothing.prior_weight
        mass = self.n_tokens[0] - lengths * block.in_target
        scale = mass / np.maximum(self.n_tokens[model] - lengths * in_model, 1)
        weights = np.repeat(scale, lengths)
        token_in_model = np.repeat(in_model, lengths)
        probs = context_counts = None
        for counts, doc_counts in order_counts:
            scaled_counts = (
                np.maximum(counts[:, model] - doc_counts * token_in_model, 0) * weights
            )
            if context_counts is None:
                probs = (scaled_counts + alpha) / np.repeat(
                    mass + alpha * self.n_words, lengths
                )
            else:
                probs = (scaled_counts + mu * probs) / (context_counts + mu)
            context_counts = np.roll(scaled_counts, 1)
            context_counts[block.tokens.starts] = (
                self.n_docs[model] - in_model
            ) * scale
        return block.tokens.with_values(-np.log2(probs)).sums() / lengths


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, smoothing: Smoothing = Smoothing()
) -> DataFrame:
    """Return `(doc_id, in_target, n_tokens, target_loss, background_loss, score)` for every row.

    The target model is trained on the rows where `in_target` is true, and the background model on
    all rows. Losses are in bits per token, and `score` is `target_loss - background_loss`: lower
    means more similar to the target. Each document's own counts are excluded when it is scored
    (leave-one-out), so that they do not bias its score.

    Text is split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended. A
    null or empty text has only that token. Duplicate rows are counted separately. If no row is in
    the target, every score is 0.
    """
    is_target = F.coalesce(in_target, F.lit(False)).alias("in_target")
    texts = docs.select(F.col("doc_id").cast("long"), is_target, "text")
    with scratch_scope(docs.sparkSession) as scratch:
        metric_names = ("n_target_tokens", "n_tokens", "n_target_docs", "n_docs")
        blocks, totals = materialize_with_metrics(
            map_texts(texts, _build_token_blocks, BLOCKS).withColumn(
                "block", F.monotonically_increasing_id()
            ),
            materialize_columns,
            **{name: total(name) for name in metric_names},
        )
        n_shards = max(
            math.ceil(totals["n_tokens"] / TOKENS_PER_SHARD), shuffle_partitions(docs)
        )
        sums, vocab_metrics = materialize_with_metrics(
            blocks.mapInArrow(
                functools.partial(_count_ngrams, smoothing.order, n_shards), COUNTS
            )
            .groupBy("order", "shard")
            .applyInArrow(_sum_shard_counts, SUMS),
            functools.partial(materialize_columns, compression="zstd"),
            n_words=total("n_words"),
        )
        scorer = CrossEntropyScorer(
            smoothing,
            vocab_metrics["n_words"],
            n_tokens=(totals["n_target_tokens"], totals["n_tokens"]),
            n_docs=(totals["n_target_docs"], totals["n_docs"]),
        )
        return scratch.keep(
            blocks.groupBy("block")
            .cogroup(sums.groupBy("block"))
            .applyInArrow(lambda row, block_sums: scorer.score(row, block_sums), SCORES)
            .withColumn("score", F.col("target_loss") - F.col("background_loss"))
        )


def _build_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BLOCK_BYTES):
        words = tokenize_by_whitespace(batch["text"])
        in_target = batch["in_target"].to_numpy(False)
        ids = np.insert(words.ids.values, words.ids.offsets[1:], len(words.vocabulary))
        lengths = words.ids.lengths + 1
        list_offsets = [0, len(batch)]
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(list_offsets, batch["doc_id"]),
                "in_target": pa.ListArray.from_arrays(list_offsets, batch["in_target"]),
                "lengths": pa.ListArray.from_arrays(list_offsets, lengths),
                # Split the ids into byte planes so that the mostly zero high bytes compress well.
                "tokens": [
                    zstandard.compress(ids.view(np.uint8).reshape(-1, 4).T.tobytes(), 1)
                ],
                "words": [
                    np.append(
                        words.vocabulary.hashes(), np.uint64(END_OF_TEXT)
                    ).tobytes()
                ],
                "n_target_tokens": [lengths[in_target].sum()],
                "n_tokens": [lengths.sum()],
                "n_target_docs": [in_target.sum()],
                "n_docs": [len(batch)],
            }
        )


def _count_ngrams(
    max_order: int, n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each block's target and background n-gram counts, sharded by hash range."""
    for row in (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    ):
        block = TokenBlock.read(row)
        in_target = np.repeat(block.in_target, block.tokens.lengths)
        for order, (hashes, ngram_ids) in enumerate(block.ngrams(max_order), 1):
            counts = np.stack(
                [np.bincount(ngram_ids, in_target), np.bincount(ngram_ids)], axis=1
            )
            shards = split_into_runs(((hashes >> 32) * n_shards >> 32).astype(np.int64))
            keys = shards.with_values(
                hashes.view(np.uint8).reshape(-1, 8)[:, :KEY_BYTES]
            )
            yield pa.record_batch(
                {
                    "block": pa.repeat(row["block"][0], len(shards)),
                    "order": pa.repeat(order, len(shards)),
                    "shard": shards.values[shards.starts],
                    "keys": keys.to_binary().cast(pa.binary()),
                    **_pack_counts(counts, shards.offsets),
                }
            )


def _sum_shard_counts(shard: pa.Table) -> pa.Table:
    """Return the corpus-wide n-gram counts for each COUNTS row, preserving its key order."""
    keys = RaggedArray.from_binary(shard["keys"])
    key_ids = factorize_rows(keys.values.reshape(-1, KEY_BYTES))
    sums = np.stack(
        [np.bincount(key_ids, counts) for counts in _unpack_counts(shard).T], axis=1
    )
    n_words = np.zeros(len(shard), np.int64)
    n_words[0] = len(sums) if shard["order"][0].as_py() == 1 else 0
    id_columns = {name: shard[name] for name in ("block", "order", "shard")}
    count_columns = _pack_counts(sums[key_ids], keys.offsets // KEY_BYTES)
    return pa.table({**id_columns, "n_words": n_words, **count_columns})


def _pack_counts(pairs: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Encode count pairs as the `small` and `large` columns, split into rows at `offsets`."""
    counts = RaggedArray(pairs.astype(np.int64).ravel(), 2 * offsets)
    columns = {
        "small": counts.with_values(
            np.minimum(counts.values, LARGE_COUNT).astype(np.uint8)
        ),
        "large": counts.where(counts.values >= LARGE_COUNT),
    }
    return {
        name: column.to_binary().cast(pa.binary()) for name, column in columns.items()
    }


def _unpack_counts(rows: pa.Table) -> np.ndarray:
    counts = unpack_values(rows["small"], np.uint8).astype(np.int64)
    counts[counts == LARGE_COUNT] = unpack_values(rows["large"], np.int64)
    return counts.reshape(-1, 2)
