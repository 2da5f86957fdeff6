"""Near-duplicate document detection using MinHash LSH with sequential Bayesian verification.

The signatures of two candidates are compared a batch of hashes at a time. After each batch the pair
is pruned if the posterior probability that it reaches the threshold has become negligible, as in
BayesLSH-Lite (Satuluri and Parthasarathy, 2012). The remaining pairs are verified on their full
shingle sets.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinery.llm.batches import apply_text_kernel
from affinery.llm.frames import FINGERPRINT_COLUMNS, fingerprint, has_words, wrap_rows
from affinery.llm.shingles import Banding, Shingling
from affinery.llm.similarity import SimilarityConfig, cluster_similar_texts
from affinery.operators.joins import LookupTable
from affinery.sources.checkpoints import materialize_columns, scratch_scope

# This banding has a false negative rate of 2 in 100,000 at the threshold, and far lower at 0.8.
DEFAULT_DOCUMENT_SIMILARITY = SimilarityConfig(
    Shingling("word", 5), Banding(bands=56, rows=6), threshold=0.75
)
MISS_PROBABILITY = 1e-5


@dataclass(frozen=True)
class BayesianPrefilter:
    """Prunes candidate pairs, splitting `miss_probability` evenly across `n_batches` tests."""

    similarity: SimilarityConfig
    miss_probability: float = MISS_PROBABILITY
    batch_hashes: int = 32
    n_batches: int = 6

    def fewest_matches(self, n_hashes: int) -> int:
        """Return the minimum number of matches out of `n_hashes` needed to avoid pruning.

        With a uniform prior, m matches out of n give a Beta(m + 1, n - m + 1) posterior. Its mass
        above the threshold t is the probability of at most m successes in n + 1 trials at t.
        """
        t = self.similarity.threshold
        trials = n_hashes + 1
        pmf = [
            math.comb(trials, m) * t**m * (1 - t) ** (trials - m)
            for m in range(n_hashes)
        ]
        return int(
            np.searchsorted(np.cumsum(pmf), self.miss_probability / self.n_batches)
        )

    def __call__(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the pairs of `texts` that pass every test."""
        # Use a new seed, since candidates were selected for matching on the LSH band hashes. Only
        # one byte per hash is compared: collisions can only add matches, never cause pruning.
        n_hashes = self.batch_hashes * self.n_batches
        hashes = self.similarity.shingling.signatures(texts, n_hashes, seed=1)
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for end in range(self.batch_hashes, n_hashes + 1, self.batch_hashes):
            batch = (hashes[:, end - self.batch_hashes : end] >> 1).astype(
                np.uint8, order="C"
            )
            matches += (batch[left[active]] == batch[right[active]]).sum(
                axis=1, dtype=np.uint16
            )
            has_enough_matches = matches >= self.fewest_matches(end)
            active = active[has_enough_matches]
            matches = matches[has_enough_matches]
        return np.bincount(active, minlength=len(left)) > 0


def near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_DOCUMENT_SIMILARITY,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for every row.

    `component_id` is the smallest id in the row's connected component, and the document with that
    id is `kept`. A text that is null or has no words has no shingles and matches nothing. Duplicate
    rows get the same result. A null id sorts last, and is kept only if it matches no other
    document.
    """
    shingle_sets = similarity.shingling.sets
    n_shingles = apply_text_kernel(
        docs, lambda texts: pa.array(shingle_sets(texts).lengths), "long"
    )
    shingle_counts = docs.select(
        "doc_id", *fingerprint(), n_shingles.alias("n_shingles")
    )
    return (
        _component_ids(docs, similarity, miss_probability)
        .join_to(shingle_counts, FINGERPRINT_COLUMNS, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            _is_representative().alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = DEFAULT_DOCUMENT_SIMILARITY,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return the rows that `near_duplicates` keeps, with all columns and no duplicate rows."""
    components = _component_ids(docs, similarity, miss_probability)
    rows = components.join_to(
        wrap_rows(docs, "doc_id", *fingerprint()), FINGERPRINT_COLUMNS, "left"
    )
    rows = rows.where(_is_representative())
    # A component can retain several rows only if ids are duplicated. Otherwise skip this step to
    # avoid shuffling the retained texts.
    if not docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        has_component = F.col("component").isNotNull()
        deduped = rows.where(has_component).dropDuplicates(["component"])
        rows = rows.where(~has_component).unionByName(deduped)
    return rows.select("doc.*")


def _is_representative() -> Column:
    return F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id"))


def _component_ids(
    docs: DataFrame, similarity: SimilarityConfig, miss_probability: float
) -> LookupTable:
    """Map text fingerprints to the smallest id in their component, for multi-row components."""
    items = docs.where(has_words()).select(
        "doc_id", F.col("doc_id").alias("place"), "text"
    )
    prefilter = BayesianPrefilter(similarity, miss_probability)
    with scratch_scope(docs.sparkSession) as scratch:
        texts = materialize_columns(
            cluster_similar_texts(items, similarity, prefilter).where(
                "is_candidate OR n_copies > 1"
            )
        )
        components = LookupTable(
            texts.groupBy("component")
            .agg(
                F.min("place").alias("component_id"), F.sum("n_copies").alias("n_rows")
            )
            .where("n_rows > 1"),
            demand="n_rows",
        )
        members = components.join_to(texts, ["component"])
        with scratch.keeping():
            return LookupTable(
                members.select(
                    *FINGERPRINT_COLUMNS, "component", "component_id", "n_copies"
                ),
                demand="n_copies",
            )
