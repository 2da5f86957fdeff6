"""Linear-time pruning of candidates that only share boilerplate.

A fixed fraction of the texts containing a licence or template fall into the same MinHash bucket,
and comparing them pairwise would take quadratic time. But two texts in different components can
only share *common* shingles, those that occur in several components. All other shingles are
exclusive to one component, so

    similarity(x, y) <= common(x) / (size(x) + exclusive(y)).

If this upper bound is below the threshold even for the neighbour with the fewest exclusive
shingles, the text cannot match a neighbour in another component and is pruned.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.llm.batches import apply_text_kernel
from affinery.llm.shingles import Shingling
from affinery.operators.joins import LookupTable, shuffle_join
from affinery.sources.checkpoints import materialize_columns


def filter_by_overlap_bound(
    members: DataFrame, texts: DataFrame, shingling: Shingling, threshold: Fraction
) -> DataFrame:
    """Return the `members` `(leader, node, component)` that may match one in another component.

    Both nodes of every such pair with the same leader are returned. `texts` has `(node, text)`.
    """
    nodes = members.select("node", "component").distinct()
    counts = _count_common_shingles(
        shuffle_join(texts, nodes, ["node"], "inner"), shingling
    )
    members_with_counts = materialize_columns(
        shuffle_join(members, counts, ["node"], "inner")
    )
    n_common = F.col("n_common")
    n_shingles = F.col("n_shingles")
    leader_stats = LookupTable(
        members_with_counts.groupBy("leader").agg(
            F.min(n_shingles - n_common).alias("fewest_own"),
            F.count("*").alias("n_neighbours"),
        ),
        demand="n_neighbours",
    )
    min_union_size = n_shingles + F.col("fewest_own")
    return (
        leader_stats.join_to(members_with_counts, ["leader"])
        .where(n_common * threshold.denominator >= min_union_size * threshold.numerator)
        .select(members.columns)
    )


def _count_common_shingles(texts: DataFrame, shingling: Shingling) -> DataFrame:
    """Return `(node, n_shingles, n_common)` for texts sharing a shingle with another component."""
    shingles = apply_text_kernel(
        texts, lambda batch: shingling.hashed_sets(batch).to_list(), "array<long>"
    )
    shingle_sets = texts.select("node", "component", shingles.alias("shingles"))
    exploded = materialize_columns(
        shingle_sets.withColumn("n_shingles", F.size("shingles"))
    ).select("node", "component", "n_shingles", F.explode("shingles").alias("shingle"))
    common_shingles = LookupTable(
        exploded.groupBy("shingle")
        .agg(
            F.count("*").alias("n_holders"),
            (F.min("component") != F.max("component")).alias("is_common"),
        )
        .where("is_common"),
        demand="n_holders",
    )
    return (
        common_shingles.join_to(exploded.drop("component"), ["shingle"])
        .groupBy("node", "n_shingles")
        .agg(F.count("*").alias("n_common"))
    )
