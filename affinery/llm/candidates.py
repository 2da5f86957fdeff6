"""MinHash LSH candidate generation that emits groups instead of pairs.

Each bucket has one member as its leader, and a candidate group is the union of all buckets with
the same leader. Any two texts that share a bucket therefore share a group, and the output has at
most one row per text and band regardless of bucket size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.functions.metrics import total
from affinery.llm.arrays import split_into_runs
from affinery.llm.batches import (
    LARGE_CHUNK_BYTES,
    SMALL_CHUNK_BYTES,
    pack_by_shard,
    split_batches,
    map_texts,
    slice_by_text_size,
    unpack_values,
)
from affinery.llm.shingles import Banding, Shingling
from affinery.operators.joins import shuffle_partitions
from affinery.sources.checkpoints import materialize_with_metrics, materialize_columns

# Sample one in PROBE_EVERY documents up front to size the shuffle and detect hot (skewed) buckets.
# Sampling only affects partitioning: every entry is still generated and assigned to its leader.
PROBE_EVERY = 128
CROWDED_FROM_PROBES = 8
MAX_CROWDED_BUCKETS = 2**16

ENTRIES_PER_SHARD = 250_000


@dataclass(frozen=True)
class BucketPartitioner:
    """Partition `(bucket, text_key)` entries into shards and assign each its bucket's leader.

    `crowded` maps hot buckets to precomputed leaders, so their members need not be co-located.
    They are spread across all shards by text key, salted with the input partition ID so that
    even duplicates of a single text are distributed.
    """

    shingling: Shingling
    banding: Banding
    n_shards: int = 1
    crowded: pd.Series = field(default_factory=lambda: pd.Series([], dtype=np.int64))

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one `(bucket, text_key)` entry per band for each distinct text in a batch."""
        for batch in split_batches(batches, LARGE_CHUNK_BYTES):
            keys, first_indices = np.unique(
                batch["text_key"].to_numpy(), return_index=True
            )
            texts = batch["text"].take(first_indices)
            chunks = slice_by_text_size(texts, SMALL_CHUNK_BYTES)
            buckets = np.concatenate(
                [self.banding.keys(texts[s], self.shingling) for s in chunks]
            )
            yield pa.record_batch(
                {
                    "bucket": buckets.ravel(),
                    "text_key": np.repeat(keys, self.banding.bands),
                }
            )

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Generate bucket entries and pack them by destination shard."""
        for entries in self.entries(batches):
            buckets = entries["bucket"].to_numpy()
            keys = entries["text_key"].to_numpy()
            is_hot = self.crowded.index.get_indexer(buckets) >= 0
            shard_keys = np.where(
                is_hot, keys + TaskContext.get().partitionId(), buckets
            )
            yield pack_by_shard(
                shard_keys % self.n_shards, buckets=buckets, text_keys=keys
            )

    def gather(self, shard: pa.Table) -> pa.Table:
        """Return `(leader, text_key)` rows for a shard, excluding singleton buckets."""
        buckets = unpack_values(shard["buckets"], np.int64)
        order = np.argsort(buckets)
        members = split_into_runs(buckets[order]).with_values(
            unpack_values(shard["text_keys"], np.int64)[order]
        )
        leaders = np.minimum.reduceat(members.values, members.starts)
        hot_indices = self.crowded.index.get_indexer(buckets[order[members.starts]])
        leaders[hot_indices >= 0] = self.crowded.to_numpy()[
            hot_indices[hot_indices >= 0]
        ]
        leaders = np.repeat(leaders, members.lengths)
        is_follower = members.values != leaders
        followers = members.values[is_follower]
        leaders = leaders[is_follower]
        unique_leaders = np.unique(leaders)
        return pa.table(
            {
                "leader": np.append(leaders, unique_leaders),
                "text_key": np.append(followers, unique_leaders),
            }
        )


def find_candidate_groups(
    texts: DataFrame, shingling: Shingling, banding: Banding
) -> DataFrame:
    """Return distinct `(leader, text_key)` rows for texts that share an LSH bucket.

    `texts` must have `doc_id`, `text_key` and `text` columns.
    """
    partitioner = BucketPartitioner(shingling, banding)
    sample_counts, metrics = materialize_with_metrics(
        texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(PROBE_EVERY)) == 0)
        .select("text_key", "text")
        .transform(map_texts, partitioner.entries, "bucket long, text_key long")
        .groupBy("bucket")
        .agg(F.count("*").alias("n_probes"), F.min("text_key").alias("leader")),
        materialize_columns,
        n_entries=total("n_probes"),
    )
    ranked_buckets = sample_counts.where(
        F.col("n_probes") >= CROWDED_FROM_PROBES
    ).orderBy(F.desc("n_probes"))
    hot_buckets = ranked_buckets.limit(MAX_CROWDED_BUCKETS).toArrow()
    required_shards = math.ceil(metrics["n_entries"] * PROBE_EVERY / ENTRIES_PER_SHARD)
    partitioner = replace(
        partitioner,
        n_shards=max(required_shards, 2 * shuffle_partitions(texts)),
        crowded=pd.Series(
            hot_buckets["leader"].to_numpy(), hot_buckets["bucket"].to_numpy()
        ),
    )
    return (
        texts.select("text_key", "text")
        .transform(
            map_texts, partitioner.deal, "shard long, buckets binary, text_keys binary"
        )
        .groupBy("shard")
        .applyInArrow(
            lambda shard: partitioner.gather(shard), "leader long, text_key long"
        )
        .distinct()
    )
