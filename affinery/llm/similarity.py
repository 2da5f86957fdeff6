"""Near-duplicate clustering: merge exact duplicates, verify candidates, find connected components.

Candidates are verified in size-bounded comparison groups, keyed by the `panel` column. Each panel
is processed by one task, which emits only the links needed to connect its similar texts, so text
pairs are never materialized as rows. Most candidate groups fit in a single panel. Larger groups are
first verified block by block, which merges a set of near-duplicates into one component. Only texts
outside that component are then compared with the rest. If there are many of those, texts that
cannot have any further links are pruned first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinery.llm.arrays import concat_ranges, split_into_runs, slice_by_weight
from affinery.llm.batches import map_texts, rebatch_by_group
from affinery.llm.candidates import find_candidate_groups
from affinery.llm.frames import FINGERPRINT_COLUMNS, fingerprint, flag_bitmap_matches
from affinery.llm.overlap_bound import filter_by_overlap_bound
from affinery.llm.shingles import Banding, Shingling, intersection_sizes
from affinery.llm.union_find import LINK_SCHEMA, contract_links, union_find
from affinery.operators.joins import LookupTable, shuffle_join
from affinery.sources.checkpoints import materialize_with_metrics, materialize_columns

# Limits on the text bytes and pair count of the panels verified in one batch.
BYTES_PER_STEP = 2**18
PAIRS_PER_STEP = 2**19

# Expected members per block that are replicated to a second block to connect the two.
# At this value, about one block in nine million is left unconnected.
TIES_PER_BLOCK = 8

# Takes texts and pairs of indices into them; returns a mask of the pairs to compare exactly.
PairPrefilter = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have Jaccard similarity >= `threshold`.

    A panel holds one or two blocks, each limited to roughly `block_rows` texts and `block_bytes`.
    If more than `max_outer_blocks` blocks fall outside a candidate group's largest component, it is
    cheaper to prune by overlap bound before comparing. These three settings only affect performance.
    """

    shingling: Shingling
    banding: Banding
    threshold: float
    block_rows: int = 256
    block_bytes: int = 2**20
    max_outer_blocks: int = 8

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, to avoid floating-point rounding in comparisons."""
        return Fraction(self.threshold).limit_denominator()


@dataclass(frozen=True)
class PairVerifier:
    """Verifies candidate pairs in ordered `(panel, side, node, text)` rows and emits node links."""

    similarity: SimilarityConfig
    screen: PairPrefilter | None

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield links by comparing the rows in each panel that differ in both `side` and `node`."""
        for batch in rebatch_by_group(batches, "panel", BYTES_PER_STEP):
            panels = split_into_runs(batch["panel"].to_numpy())
            for chunk in slice_by_weight(panels.lengths**2 // 2, PAIRS_PER_STEP):
                yield self._links(
                    batch[panels.offsets[chunk.start] : panels.offsets[chunk.stop]]
                )

    def _links(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        panel_ids, side_ids, nodes = (
            rows[name].to_numpy() for name in ("panel", "side", "node")
        )
        panels = split_into_runs(panel_ids)
        sides = split_into_runs(panel_ids, side_ids)
        side_ends = np.repeat(sides.offsets[1:], sides.lengths)
        pair_counts = np.repeat(panels.offsets[1:], panels.lengths) - side_ends
        left = np.repeat(np.arange(len(rows)), pair_counts)
        right = concat_ranges(side_ends, pair_counts)
        is_candidate = nodes[left] != nodes[right]
        if self.screen:
            is_candidate[is_candidate] = self.screen(
                rows["text"], left[is_candidate], right[is_candidate]
            )
        left = left[is_candidate]
        right = right[is_candidate]
        is_similar = self._are_similar(rows["text"], panels.owners(), left, right)
        return contract_links(nodes[left[is_similar]], nodes[right[is_similar]])

    def _are_similar(
        self,
        texts: pa.Array,
        panel_ids: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Check exact Jaccard similarity against the threshold, shingling only the paired texts."""
        is_paired = np.zeros(len(texts), bool)
        is_paired[left] = is_paired[right] = True
        filtered_indices = np.cumsum(is_paired) - 1
        left = filtered_indices[left]
        right = filtered_indices[right]
        sets = self.similarity.shingling.sets(texts.filter(is_paired))
        intersection = intersection_sizes(sets, panel_ids[is_paired], left, right)
        union = sets.lengths[left] + sets.lengths[right] - intersection
        threshold = self.similarity.exact_threshold
        return intersection * threshold.denominator >= union * threshold.numerator


def cluster_similar_texts(
    items: DataFrame, config: SimilarityConfig, prefilter: PairPrefilter | None = None
) -> DataFrame:
    """Cluster `items` `(doc_id, place, text)` by text similarity. Texts must be non-empty.

    Returns one row per distinct text, with its `FINGERPRINT_COLUMNS`, minimum `place`, `n_copies`
    and connected `component` ID. `is_candidate` is false for texts known to have no links. Only
    candidate texts are shuffled. The result depends on materialized tables, so use it within a
    `scratch_scope`.
    """
    items = items.select("doc_id", "place", *fingerprint(), "text")
    members, metrics = materialize_with_metrics(
        find_candidate_groups(items, config.shingling, config.banding),
        materialize_columns,
        n_rows=F.count("*"),
    )
    texts = materialize_columns(
        flag_bitmap_matches(items, "text_key", members, metrics["n_rows"])
        .groupBy(
            *FINGERPRINT_COLUMNS, F.when(F.col("passes"), F.col("text")).alias("text")
        )
        .agg(F.min("place").alias("place"), F.count("*").alias("n_copies"))
        .withColumns(
            {"node": F.monotonically_increasing_id(), "n_bytes": F.octet_length("text")}
        )
    )
    candidates = texts.where(F.col("n_bytes").isNotNull())
    nodes = candidates.select("text_key", "node", "n_bytes")
    members = materialize_columns(shuffle_join(members, nodes, ["text_key"], "inner"))
    components = _find_components(members, candidates, PairVerifier(config, prefilter))
    return shuffle_join(texts.drop("text"), components, ["node"], "left").select(
        *FINGERPRINT_COLUMNS,
        "place",
        "n_copies",
        F.coalesce("component", "node").alias("component"),
        F.col("n_bytes").isNotNull().alias("is_candidate"),
    )


def _find_components(
    members: DataFrame, texts: DataFrame, verifier: PairVerifier
) -> DataFrame:
    """Return `(node, component)` rows based on the verified links within each candidate group."""
    config = verifier.similarity

    def verify_panels(assignments: DataFrame, texts: DataFrame) -> DataFrame:
        return (
            shuffle_join(assignments, texts.select("node", "text"), ["node"], "inner")
            .select("panel", "side", F.col("component").alias("node"), "text")
            .repartition("panel")
            .sortWithinPartitions("panel", "side")
            .transform(map_texts, verifier.links, LINK_SCHEMA)
        )

    large_groups = LookupTable(
        members.groupBy("leader")
        .agg(F.count("*").alias("n_members"), F.sum("n_bytes").alias("all_bytes"))
        .withColumn(
            "n_blocks", _required_blocks(F.col("n_members"), F.col("all_bytes"), config)
        )
        .where("n_blocks > 1"),
        demand="n_members",
        n_members=F.sum("n_members"),
    )
    members = large_groups.join_to(members, ["leader"], "left")
    components = union_find(verify_panels(_assign_blocks(members), texts))
    if not large_groups.n_rows:
        return components

    members = materialize_columns(
        shuffle_join(members.where("n_blocks > 1"), components, ["node"], "left")
        .withColumn("component", F.coalesce("component", "node"))
        .select("leader", "node", "component", "text_key", "n_bytes")
    )
    member_texts = flag_bitmap_matches(
        texts, "text_key", members, large_groups.metrics["n_members"]
    ).where("passes")
    members, group_stats = _find_cross_block_candidates(
        members, member_texts.select("node", "text"), config
    )
    if not group_stats.n_rows:
        return components
    assignments = _seats_across_blocks(group_stats.join_to(members, ["leader"]))
    cross_block_links, metrics = materialize_with_metrics(
        verify_panels(assignments, member_texts),
        materialize_columns,
        n_links=F.count("*"),
    )
    return (
        union_find(cross_block_links.union(components))
        if metrics["n_links"]
        else components
    )


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to a block in its group, replicating a sample to connect the blocks.

    A text is assigned to at most two blocks regardless of group size, and no single text needs to
    be similar to all the others.
    """
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    primary = _block_id(n_blocks)
    sample_hash = F.xxhash64("leader", "text_key", F.lit("tie"))
    is_replicated = F.pmod(sample_hash, F.col("n_members")) < TIES_PER_BLOCK * n_blocks
    secondary = (
        primary
        + 1
        + F.pmod(F.xxhash64(sample_hash), F.greatest(n_blocks - 1, F.lit(1)))
    ) % n_blocks
    blocks = F.when(is_replicated, F.array(primary, secondary)).otherwise(
        F.array(primary)
    )
    return members.withColumn("block", F.explode(blocks)).select(
        "node",
        F.xxhash64("leader", "block").alias("panel"),
        F.col("node").alias("side"),
        F.col("node").alias("component"),
    )


def _find_cross_block_candidates(
    members: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, LookupTable]:
    """Return the members that may have cross-block links, and their multi-component groups."""
    group_stats = _find_multi_component_groups(members, config)
    if not group_stats.metrics["n_vast"]:
        return members, group_stats
    flagged = group_stats.select("leader", "is_vast").join_to(members, ["leader"])
    oversized, regular = (
        flagged.where(condition).drop("is_vast")
        for condition in ("is_vast", "NOT is_vast")
    )
    filtered = filter_by_overlap_bound(
        oversized, texts, config.shingling, config.exact_threshold
    )
    members = materialize_columns(regular.unionByName(filtered))
    return members, _find_multi_component_groups(members, config)


def _find_multi_component_groups(
    members: DataFrame, config: SimilarityConfig
) -> LookupTable:
    """Find the candidate groups that contain more than one component.

    Each row has the group's largest component, `main`, and the block counts inside and outside it.
    """
    main = F.col("main")
    outer_size = (
        F.col("n_members") - main["n_members"],
        F.col("n_bytes") - main["n_bytes"],
    )
    return LookupTable(
        members.groupBy("leader", "component")
        .agg(F.count("*").alias("n_members"), F.sum("n_bytes").alias("n_bytes"))
        .groupBy("leader")
        .agg(
            F.max(F.struct("n_members", "n_bytes", "component")).alias("main"),
            F.sum("n_members").alias("n_members"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        .where(outer_size[0] > 0)
        .select(
            "leader",
            "n_members",
            main["component"].alias("main"),
            _required_blocks(main["n_members"], main["n_bytes"], config).alias(
                "n_inner"
            ),
            _required_blocks(*outer_size, config).alias("n_outer"),
        )
        .withColumn("is_vast", F.col("n_outer") > config.max_outer_blocks),
        demand="n_members",
        n_vast=F.count_if("is_vast"),
    )


def _seats_across_blocks(members: DataFrame) -> DataFrame:
    """Assign members to one panel per block pair, skipping pairs within the main component."""
    n_outer = F.col("n_outer")
    is_inner = F.col("component") == F.col("main")
    block = F.when(is_inner, n_outer + _block_id(F.col("n_inner"))).otherwise(
        _block_id(n_outer)
    )
    n_partners = F.when(is_inner, n_outer).otherwise(n_outer + F.col("n_inner"))
    partner = F.col("partner")
    return members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
    ).select(
        "node",
        F.xxhash64("leader", F.least(block, partner), F.greatest(block, partner)).alias(
            "panel"
        ),
        F.when(block == partner, F.col("component")).otherwise(block).alias("side"),
        "component",
    )


def _required_blocks(
    n_rows: Column, n_bytes: Column, config: SimilarityConfig
) -> Column:
    fill_ratio = F.greatest(n_rows / config.block_rows, n_bytes / config.block_bytes)
    return F.least(F.ceil(fill_ratio), n_rows)


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("text_key", "leader"), n_blocks)
