"""Exact deduplication using a sharded cuckoo filter index of text digests.

A digest that misses its shard's filter is guaranteed to be new, so its text is neither shuffled nor
compared. Only hits are verified against the stored content in the digest's bucket.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinery.functions.metrics import total
from affinery.llm.batches import pack_by_shard, unpack_values
from affinery.llm.cuckoo import ResizableCuckooFilter
from affinery.llm.frames import flag_bitmap_matches
from affinery.operators.joins import LookupTable, shuffle_join, shuffle_partitions
from affinery.sources.checkpoints import (
    materialize_with_metrics,
    materialize_columns,
    scratch_scope,
)

SHARDS = "shard long, slots binary, keys binary"
KEYS_PER_SHARD = 1_000_000

# Matches any run of ASCII whitespace except a single space, which is already normalized.
IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class DigestIndex:
    """Immutable index of the texts currently in a corpus. Each update returns a new index.

    Texts are compared after collapsing each run of ASCII whitespace to one space and treating null
    as empty. Each row of `shards` holds a filter and its keys. `content` holds the indexed texts
    with their digest, smallest `doc_id` and `n_copies`; until saved, it is a view over the inserted
    DataFrames.
    """

    shards: DataFrame
    content: DataFrame
    n_shards: int

    @classmethod
    def empty(cls, spark: SparkSession, n_shards: int) -> DigestIndex:
        """Create an empty index. Use one shard per million expected texts."""
        docs = spark.sql("SELECT 0L AS doc_id, '' AS text LIMIT 0")
        shards = spark.sql("SELECT 0L AS shard, X'' AS slots, X'' AS keys LIMIT 0")
        return cls(shards, _build_content_rows(docs, n_shards), n_shards)

    def insert(self, docs: DataFrame) -> tuple[DigestIndex, DataFrame]:
        """Return the index with `docs` added, and a row per document as in `exact_duplicates`.

        Duplicate groups include copies that were already indexed.
        """
        incoming = _build_content_rows(docs, self.n_shards)
        shards, n_hits = self._visit(
            self.shards, incoming, ResizableCuckooFilter.insert
        )
        rows = _store_with_candidate_texts(incoming, shards, n_hits)
        keep_id = F.coalesce("keep_id", "doc_id")
        results = _verify_duplicates(rows, self._live_hits(shards, n_hits)).select(
            "doc_id",
            keep_id.alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
            "text_sha256",
        )
        content = self.content.unionByName(incoming)
        return replace(self, shards=shards.drop("hits"), content=content), results

    def lookup(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, keep_id, group_size)` per document, with null and 0 if not indexed.

        Reads the filters (about three bytes per text) but not the stored keys.
        """
        queries = _build_content_rows(docs, self.n_shards)
        filters = self.shards.withColumn("keys", F.lit(b""))
        shards, n_hits = self._visit(filters, queries, _probe_filter)
        rows = _store_with_candidate_texts(queries, shards, n_hits)
        return _verify_duplicates(
            rows, self._live_hits(shards, n_hits), rows_count=False
        ).select(
            "doc_id", "keep_id", F.coalesce("group_size", F.lit(0)).alias("group_size")
        )

    def delete(self, docs: DataFrame) -> DigestIndex:
        """Return the index with all copies of these texts removed, ignoring any not indexed.

        A key stays in its filter if it collides with the key of a remaining text.
        """
        to_delete, metrics = materialize_with_metrics(
            _build_content_rows(docs, self.n_shards).select("key", "text").distinct(),
            materialize_columns,
            n_texts=F.count("*"),
        )
        content = flag_bitmap_matches(
            self.content, "key", to_delete, metrics["n_texts"]
        )
        retained = materialize_columns(
            shuffle_join(
                _group_by_text(content.where("passes")),
                to_delete,
                ["key", "text"],
                "left_anti",
            )
        )
        unused_keys = shuffle_join(
            to_delete.select("key"), retained, ["key"], "left_anti"
        )
        shards, _ = self._visit(self.shards, unused_keys, ResizableCuckooFilter.delete)
        content = content.where("NOT passes").drop("passes").unionByName(retained)
        return replace(self, shards=shards.drop("hits"), content=content)

    def save(self, folder: str) -> DigestIndex:
        """Write the index to a new folder, with content deduplicated and partitioned by shard."""
        buckets = (
            _group_by_text(self.content)
            .repartition("shard")
            .sortWithinPartitions("shard", "key")
        )
        buckets.write.partitionBy("shard").parquet(f"{folder}/content")
        self.shards.write.parquet(f"{folder}/shards")
        spark = self.shards.sparkSession
        spark.range(1).select(F.lit(self.n_shards).alias("n_shards")).write.json(
            f"{folder}/layout"
        )
        return self.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DigestIndex:
        """Load a saved index from `folder`."""
        index = cls.empty(spark, spark.read.json(f"{folder}/layout").first().n_shards)
        return replace(
            index,
            shards=spark.read.schema(SHARDS).parquet(f"{folder}/shards"),
            content=spark.read.schema(index.content.schema).parquet(
                f"{folder}/content"
            ),
        )

    def _visit(
        self,
        shards: DataFrame,
        keyed_rows: DataFrame,
        action: Callable[..., np.ndarray | None],
    ) -> tuple[DataFrame, int]:
        """Apply `action` to each shard and its keys, materialize the result and count `hits`."""
        partition_keys = functools.partial(_partition_keys, self.n_shards)
        incoming_keys = keyed_rows.select("key").mapInArrow(
            partition_keys, "shard long, arrivals binary"
        )

        def process_shard(
            group_key: tuple, stored: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            slots = unpack_values(stored["slots"], np.uint16)
            shard_filter = ResizableCuckooFilter(
                slots, unpack_values(stored["keys"], np.int64)
            )
            hits = action(shard_filter, unpack_values(incoming["arrivals"], np.int64))
            return pa.table(
                {
                    "shard": [group_key[0].as_py()],
                    "slots": [shard_filter.filter.buckets.tobytes()],
                    "keys": [shard_filter.keys.tobytes()],
                    "hits": pa.array([hits], pa.list_(pa.int64())),
                }
            )

        cogrouped = shards.groupBy("shard").cogroup(incoming_keys.groupBy("shard"))
        processed_shards, metrics = materialize_with_metrics(
            cogrouped.applyInArrow(process_shard, f"{SHARDS}, hits array<long>"),
            materialize_columns,
            n_hits=total(F.array_size("hits")),
        )
        return processed_shards, metrics["n_hits"]

    def _live_hits(self, shards: DataFrame, n_hits: int) -> DataFrame:
        """Return the indexed content for the filter hits, reading only shards that had hits."""
        hit_shards = [
            row.shard
            for row in shards.where("size(hits) > 0").select("shard").collect()
        ]
        buckets = self.content.where(F.col("shard").isin(hit_shards))
        return (
            flag_bitmap_matches(buckets, "key", _hit_keys(shards), n_hits)
            .where("passes")
            .drop("passes")
        )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, text_sha256)` for every row.

    Among equal texts, as defined by `DigestIndex`, the row with the smallest ID is kept. Identical
    rows are each counted and get the same result. Null IDs sort last.
    """
    n_shards = max(math.ceil(docs.count() / KEYS_PER_SHARD), shuffle_partitions(docs))
    with scratch_scope(docs.sparkSession) as scratch:
        _, results = DigestIndex.empty(docs.sparkSession, n_shards).insert(docs)
        return scratch.keep(results)


def _digest(text: str) -> Column:
    return F.sha2(text, 256)


def _build_content_rows(docs: DataFrame, n_shards: int) -> DataFrame:
    """Build one content row per document, with the first 60 bits of the digest as `key`."""
    text = F.regexp_replace(F.coalesce("text", F.lit("")), IRREGULAR_SPACE, " ")
    return (
        docs.select(F.col("doc_id").cast("long"), text.alias("text"))
        .withColumns(
            {"n_copies": F.lit(1).cast("long"), "text_sha256": _digest("text")}
        )
        .withColumn(
            "key", F.conv(F.left("text_sha256", F.lit(15)), 16, 10).cast("long")
        )
        .withColumn("shard", F.col("key") % n_shards)
    )


def _partition_keys(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition keys by shard. A batch emits at most two copies of a key, enough to cause a hit."""
    for batch in batches:
        keys, counts = np.unique(batch["key"].to_numpy(), return_counts=True)
        keys = np.append(keys, keys[counts > 1])
        yield pack_by_shard(keys % n_shards, arrivals=keys)


def _probe_filter(shard_filter: ResizableCuckooFilter, keys: np.ndarray) -> np.ndarray:
    return np.unique(keys[shard_filter.filter.contains(keys)])


def _hit_keys(shards: DataFrame) -> DataFrame:
    return shards.select(F.explode("hits").alias("key"))


def _store_with_candidate_texts(
    content: DataFrame, shards: DataFrame, n_hits: int
) -> DataFrame:
    """Materialize the rows, setting `text` to null for those that cannot have a duplicate."""
    flagged = flag_bitmap_matches(content, "key", _hit_keys(shards), n_hits)
    hit_text = F.when(F.col("passes"), F.col("text"))
    return materialize_columns(flagged.withColumn("text", hit_text).drop("passes"))


def _group_by_text(content: DataFrame) -> DataFrame:
    """Aggregate content to one row per text. Duplicates are combined before the shuffle."""
    return content.groupBy("shard", "key", "text_sha256", "text").agg(
        F.min("doc_id").alias("doc_id"), F.sum("n_copies").alias("n_copies")
    )


def _verify_duplicates(
    rows: DataFrame, indexed: DataFrame, rows_count: bool = True
) -> DataFrame:
    """Compute each row's `keep_id` and `group_size` from equal texts in `rows` and `indexed`.

    When a digest maps to a single text (always, barring a SHA-256 collision), the text is omitted
    from the lookup side of the join. If `rows_count` is false, `rows` are compared but do not
    contribute to their groups.
    """
    candidates = rows.where(F.col("text").isNotNull())
    if not rows_count:
        candidates = candidates.withColumns(
            {"doc_id": F.lit(None), "n_copies": F.lit(None)}
        )
    has_collision = F.count("*").over(Window.partitionBy("text_sha256")) > 1
    variants = LookupTable(
        _group_by_text(candidates.unionByName(indexed))
        .withColumn("text", F.when(has_collision, F.col("text")))
        .groupBy("text_sha256")
        .agg(F.collect_list(F.struct("text", "doc_id", "n_copies")).alias("variants"))
    )
    row_text = F.col("text")
    matches = F.filter(
        "variants",
        lambda variant: variant["text"].isNull() | (variant["text"] == row_text),
    )
    return variants.join_to(rows, ["text_sha256"], "left").select(
        "doc_id",
        F.get(matches, 0)["doc_id"].alias("keep_id"),
        F.get(matches, 0)["n_copies"].alias("group_size"),
        "text_sha256",
    )
