"""Connected components of an edge list, using hooking and pointer jumping."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.operators.joins import shuffle_join
from affinery.sources.checkpoints import materialize_with_metrics, materialize_columns


def connected_components(
    links: DataFrame, contract: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return `(node, component)` for all nodes except each component's smallest, which is its id.

    `links` has the columns `node` and `parent`, either of which may be larger. In each iteration, a
    node keeps its smallest parent, hooks its other parents to it, and jumps to its grandparent,
    which halves every path. Links are grouped by their larger endpoint, so a component of any size
    is distributed across all tasks. Pointer jumping is a plain sort-merge join, so Spark can split
    the skewed partitions where a root has many children.

    Before each iteration, `contract` may replace the links with others of the same connectivity.
    """
    links = links.where(F.col("node") != F.col("parent")).select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    while True:
        nodes = materialize_columns(
            (contract(links) if contract else links)
            .groupBy("node")
            .agg(
                F.min("parent").alias("parent"),
                F.collect_set("parent").alias("parents"),
            )
        )
        grandparents = nodes.select(
            F.col("node").alias("parent"), F.col("parent").alias("grandparent")
        )
        other_parents = F.array_remove("parents", F.col("parent"))
        links, metrics = materialize_with_metrics(
            shuffle_join(nodes, grandparents, ["parent"], "left").select(
                F.explode(F.array_append(other_parents, F.col("node"))).alias("node"),
                F.coalesce("grandparent", "parent").alias("parent"),
                (F.col("grandparent").isNotNull() | (F.size("parents") > 1)).alias(
                    "moved"
                ),
            ),
            materialize_columns,
            n_moved=F.count_if("moved"),
        )
        links = links.drop("moved")
        if not metrics["n_moved"]:
            return links.withColumnRenamed("parent", "component")
