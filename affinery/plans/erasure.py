"""Delete entities from the stored tables and re-mine the rules without their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinery.functions.item_sets import collect_item_set
from affinery.operators.cleaning import dedupe_pairs
from affinery.operators.joins import LookupTable
from affinery.operators.pruning import find_giant_entities
from affinery.operators.rules import association_rules
from affinery.plans.preparation import MAX_OUTLIER_BASKET, prepare_baskets
from affinery.plans.publishing import rule_table
from affinery.settings import JobSettings
from affinery.sources.checkpoints import scratch_scope
from affinery.sources.versioned import VersionedTable


class ViewingStore:
    """Three tables under `path`: an event log's unpruned `pairs` and `baskets`, and its `rules`.

    `baskets` has `(entity_id, items)`. A basket too large for one task is split into multiple rows.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: JobSettings = JobSettings()
    ) -> None:
        self.spark, self.settings = spark, settings
        self.pairs = VersionedTable(spark, f"{path}/pairs")
        self.baskets = VersionedTable(spark, f"{path}/baskets")
        self.rules = rule_table(spark, f"{path}/rules")

    def publish(self, events: DataFrame) -> None:
        """Write all three tables from valid `events` and clean up any intermediate copies."""
        with scratch_scope(self.spark):
            self.pairs.replace(dedupe_pairs(events))
            self.baskets.replace(_build_basket_rows(self.pairs.read()))
            self._republish_rules()

    def forget(self, entities: DataFrame) -> list[str]:
        """Delete every `entity_id` in `entities` and re-mine the rules from the remaining data.

        Null, unknown and duplicate ids have no effect, so an interrupted erasure is safe to rerun.
        Rows are hard-deleted by rewriting the table, and older versions written by this instance
        are removed. Returns the directories of older versions from other runs: the erasure is
        complete only once their owner has removed those too.
        """
        with scratch_scope(self.spark):
            ids_to_delete = LookupTable(
                entities.select("entity_id").dropna().distinct()
            )
            for table in (self.pairs, self.baskets):
                if not ids_to_delete.join_to(
                    table.read(), ["entity_id"], "left_semi"
                ).isEmpty():
                    table.replace(
                        ids_to_delete.join_to(table.read(), ["entity_id"], "left_anti")
                    )
                table.remove_own_history()
            self._republish_rules()
        return self.pairs.superseded_folders() + self.baskets.superseded_folders()

    def _republish_rules(self) -> None:
        tag = f"pairs-{self.pairs.version}"
        if not self.rules.has(tag):
            baskets = prepare_baskets(self.pairs.read(), self.settings.pruning).baskets
            self.rules.replace(
                association_rules(baskets, self.settings.thresholds), tag
            )


def _build_basket_rows(pairs: DataFrame) -> DataFrame:
    oversized_entities = find_giant_entities(pairs, MAX_OUTLIER_BASKET)
    salt = F.pmod(F.xxhash64("item"), F.ceil(F.col("n_items") / MAX_OUTLIER_BASKET))
    return (
        oversized_entities.join_to(pairs, ["entity_id"], "left")
        .groupBy("entity_id", salt.alias("part"))
        .agg(collect_item_set("item").alias("items"))
        .drop("part")
    )
