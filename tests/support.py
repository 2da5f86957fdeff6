"""Sample data, pure-Python reference implementations and comparison helpers."""

import hashlib
import math
import random
import re
from collections import Counter
from contextlib import contextmanager
from fractions import Fraction
from itertools import combinations
from pathlib import Path
from unittest.mock import patch
from urllib.parse import urlparse

# Ten baskets that yield 13 itemsets and 13 rules at support 0.2 and confidence 0.5.
TRAINING = {
    "t01": ["champions", "sports"],
    "t02": ["champions", "sports"],
    "t03": ["champions", "movies", "sports"],
    "t04": ["movies", "tv show"],
    "t05": ["movies", "tv show"],
    "t06": ["kids", "movies", "tv show"],
    "t07": ["kids", "movies", "tv show"],
    "t08": ["kids", "vlog"],
    "t09": ["kids", "vlog"],
    "t10": ["movies", "sports"],
}

TEST = {
    "v1": ["champions", "sports"],
    "v2": ["kids", "vlog"],
    "v3": ["movies", "sports"],
    "v4": ["news", "vlog"],
    "v5": ["kids", "movies", "tv show"],
    "v6": ["sports", "vlog"],
}


class Stopped(Exception):
    """Raised to simulate a killed job."""


def to_sorted_tuples(records):
    """Return the records as a sorted list of tuples, converting list values to tuples."""
    tuples = (
        tuple(tuple(v) if isinstance(v, list) else v for v in record)
        for record in records
    )
    return sorted(tuples, key=repr)


def rows(table):
    return to_sorted_tuples(table.collect())


def explain_plan(table):
    """Return the output of `explain("formatted")` without using the shared stdout."""
    explain = table.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(table._jdf.queryExecution(), "formatted")


def shuffled_columns(table):
    """Return the set of input column names for each shuffle in the query plan."""
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", explain_plan(table)
    )
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@contextmanager
def before_storing(spark, transform):
    """Apply `transform` to every DataFrame before it is checkpointed or written."""
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write.fget
    with (
        patch.object(
            df_class, "checkpoint", lambda table: checkpoint(transform(table))
        ),
        patch.object(
            df_class, "write", property(lambda table: write(transform(table)))
        ),
    ):
        yield


def list_scratch_tables(spark):
    """Return the set of paths in the session's checkpoint directory."""
    return set(Path(urlparse(spark.sparkContext.getCheckpointDir()).path).iterdir())


def count_rows_by_folder(spark, path):
    """Return the row count of each write to a versioned table, keyed by data folder."""
    return {
        folder: spark.read.parquet(str(folder)).count()
        for folder in Path(path).glob("data/*")
    }


def make_baskets_df(spark, baskets, item_type="string"):
    return spark.createDataFrame(
        list(baskets.items()), f"entity_id string, items array<{item_type}>"
    ).checkpoint()


def make_pairs_df(spark, baskets):
    pairs = [(entity, item) for entity, items in baskets.items() for item in items]
    return spark.createDataFrame(pairs, "entity_id string, item string").checkpoint()


def make_events_df(spark, baskets):
    return make_pairs_df(spark, baskets).toDF("hash_watcher_id", "category_name")


def random_baskets(seed, n_baskets=200, n_items=12, max_size=6):
    """Generate random baskets heavily skewed towards low-numbered genres."""
    rng = random.Random(seed)
    items = [f"genre {i:02}" for i in range(n_items)]
    weights = [1 / (i + 1) for i in range(n_items)]
    return {
        f"u{i}": sorted(set(rng.choices(items, weights, k=rng.randint(1, max_size))))
        for i in range(n_baskets)
    }


def brute_force_baskets(
    items_by_entity, min_entities=50, quantile="0.99", max_share="0.7"
):
    """Return each entity's sorted items after pruning.

    Drops, in order: rare items, outlier entities, overly common items and baskets with fewer
    than two items.
    """
    item_counts = Counter(item for items in items_by_entity.values() for item in items)
    frequent = {
        e: [i for i in items if item_counts[i] >= min_entities]
        for e, items in items_by_entity.items()
    }
    sizes = sorted(len(items) for items in frequent.values() if items)
    cutoff = sizes[math.ceil(Fraction(quantile) * len(sizes)) - 1] if sizes else 0
    baskets = {
        entity: items for entity, items in frequent.items() if 0 < len(items) <= cutoff
    }
    item_counts = Counter(item for items in baskets.values() for item in items)
    max_count = Fraction(max_share) * len(baskets)
    pruned = {
        e: sorted(i for i in items if item_counts[i] <= max_count)
        for e, items in baskets.items()
    }
    return {entity: items for entity, items in pruned.items() if len(items) >= 2}


def is_hashed_to_training(entity):
    return int(hashlib.md5(f"42:{entity}".encode()).hexdigest()[:8], 16) % 10_000 < 8000


def brute_force_itemsets(baskets, min_support):
    counts = Counter(
        subset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for subset in combinations(sorted(basket), size)
    )
    min_count = Fraction(str(min_support)) * len(baskets)
    return {items: freq for items, freq in counts.items() if freq >= min_count}


def brute_force_rules(baskets, min_support, min_confidence):
    """Return (antecedent, consequent, support count, support, confidence, lift) tuples."""
    freq = brute_force_itemsets(baskets, min_support)
    n = len(baskets)
    rules = []
    for items, count in freq.items():
        for item in items:
            antecedent = tuple(other for other in items if other != item)
            if (
                antecedent
                and (confidence := count / freq[antecedent]) >= min_confidence
            ):
                lift = confidence / (freq[(item,)] / n)
                rules.append((antecedent, (item,), count, count / n, confidence, lift))
    return to_sorted_tuples(rules)


def brute_force_ranking(history, rules):
    """Return all recommendations for a history, ordered by descending confidence."""
    max_confidence = {}
    for antecedent, (item,), _, _, confidence, _ in rules:
        if item not in history and set(antecedent) <= set(history):
            max_confidence[item] = max(max_confidence.get(item, 0), confidence)
    return sorted(max_confidence, key=lambda item: (-max_confidence[item], item))
