"""Word-based language identification with character n-gram backoff for unseen words.

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word is scored by the mean log frequency of its n-grams, at the highest order with
any known n-grams. This is the backoff method of Jauhiainen, Lindén and Jauhiainen (2016).
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinery.llm.arrays import (
    RaggedArray,
    concat_ranges,
    split_into_runs,
    window_coverage,
    window_hashes,
)
from affinery.llm.batches import (
    LARGE_CHUNK_BYTES,
    split_batches,
    map_texts,
    struct_array,
    apply_text_kernel,
)
from affinery.llm.frames import with_struct_fields
from affinery.llm.text import SPACE, tokenize_by_category, sanitize_utf8
from affinery.sources.checkpoints import materialize_columns, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

# Sentinel n-gram order used to count whole words alongside character n-grams.
WHOLE_WORD_ORDER = 0


@dataclass(frozen=True)
class LanguageModel:
    """Per-language likelihood ratios of known words and n-grams relative to unseen ones.

    Row `i` of `speakers` lists the languages that have an entry for `features[i]`, and `gains`
    holds the corresponding log-likelihood ratios.
    """

    languages: list[str]
    max_order: int
    features: pd.Index
    speakers: RaggedArray
    gains: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `(lang_pred, score)` for each text."""
        if not self.languages:
            zero_scores = np.zeros(len(texts))
            return struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=zero_scores
            )
        words = tokenize_by_category(texts)
        log_ratios, coverage = self._word_gains(words.vocabulary)
        n_words = np.maximum(words.ids.lengths, 1)
        # Words are far from independent, so confidence grows only with the square root of the count.
        logits = np.array(
            [words.spread(column).sums() for column in log_ratios.T]
        ) / np.sqrt(n_words)
        posterior = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        score = posterior * words.spread(coverage).sums() / n_words
        has_letter = pc.match_substring_regex(sanitize_utf8(texts), r"\pL").fill_null(
            False
        )
        best_language = pa.array(self.languages).take(logits.argmax(axis=0))
        return struct_array(
            lang_pred=pc.if_else(has_letter, best_language, UNDETERMINED),
            score=pc.if_else(has_letter, score, 0.0),
        )

    def _word_gains(self, words: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihood ratios and its coverage at the order that scored it."""
        log_ratios = np.zeros((len(words), len(self.languages)))
        coverage = np.zeros(len(words))
        for order in (WHOLE_WORD_ORDER, *range(self.max_order, 0, -1)):
            pending = np.flatnonzero(coverage == 0)
            keys = _hash_ngrams(words.take(pending), order)
            feature_ids = keys.with_values(self.features.get_indexer(keys.values))
            known_ids = feature_ids.where(feature_ids.values >= 0)
            log_ratios[pending] = (
                self._summed_gains(known_ids)
                / np.maximum(known_ids.lengths, 1)[:, None]
            )
            coverage[pending] = self._familiarity(feature_ids, order)
        return log_ratios, coverage

    def _familiarity(self, feature_ids: RaggedArray, order: int) -> np.ndarray:
        """Return the fraction of each word covered by known features, halved per backoff step."""
        if order == WHOLE_WORD_ORDER:
            return feature_ids.values >= 0
        n_covered = window_coverage(
            feature_ids.with_values(feature_ids.positions()).where(
                feature_ids.values >= 0
            ),
            order,
        )
        return (
            n_covered
            / (feature_ids.lengths + order - 1)
            / 2 ** (self.max_order - order)
        )

    def _summed_gains(self, feature_ids: RaggedArray) -> np.ndarray:
        n_languages = len(self.languages)
        entry_counts = self.speakers.lengths[feature_ids.values]
        entries = concat_ranges(self.speakers.starts[feature_ids.values], entry_counts)
        flat_indices = (
            np.repeat(feature_ids.owners(), entry_counts) * n_languages
            + self.speakers.values[entries]
        )
        return np.bincount(
            flat_indices, self.gains[entries], len(feature_ids) * n_languages
        ).reshape(-1, n_languages)


def fit_language_model(
    docs: DataFrame,
    documents_per_language: int = 5_000,
    max_entries: int = 300_000,
    max_order: int = 5,
) -> LanguageModel:
    """Train a model on full document texts, ignoring rows with a null `lang`.

    Up to roughly `documents_per_language` rows are sampled per language, using a hash of `doc_id`.
    The model keeps the `max_entries` words and n-grams with the highest relative frequency within
    their language, which bounds the size of the model sent to the executors.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text")
    doc_counts = sorted(labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    languages = [language for language, _ in doc_counts]
    sample_rates = F.lit(
        [documents_per_language / n_docs for _, n_docs in doc_counts]
    ).cast("array<double>")
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    sample = labelled.where(hash_fraction < F.get(sample_rates, language_idx)).select(
        language_idx.alias("language"), "text"
    )

    with scratch_scope(docs.sparkSession):
        counts = materialize_columns(
            map_texts(
                sample,
                functools.partial(_count_features, max_order),
                "language long, order long, key long, count double",
            )
            .groupBy("language", "order", "key")
            .agg(F.sum("count").alias("count"))
        )
        totals = counts.groupBy("language", "order").agg(F.sum("count").alias("total"))
        entries = (
            counts.join(F.broadcast(totals), ["language", "order"])
            .select("key", "language", (F.col("count") / F.col("total")).alias("share"))
            .orderBy(F.desc("share"), "key", "language")
            .limit(max_entries)
            .toArrow()
            .sort_by([("key", "ascending"), ("language", "ascending")])
        )

    keys = split_into_runs(entries["key"].to_numpy().view(np.uint64))
    frequencies = entries["share"].to_numpy()
    unseen_frequency = frequencies.min(initial=1.0) / 2
    return LanguageModel(
        languages,
        max_order,
        features=pd.Index(keys.values[keys.starts]),
        speakers=keys.with_values(entries["language"].to_numpy().astype(np.int16)),
        gains=np.log(frequencies / unseen_frequency).astype(np.float32),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score`, computed from the full text alone without a shuffle.

    The score is the top language's probability times the words' mean coverage by known features.
    Text in an unknown script therefore scores 0, and gibberish in a known script scores low even if
    one language fits far better than the others. Ties are broken by language name. Null texts and
    texts without letters get `und` with score 0, as do all texts if the model has no languages.
    Duplicate rows get the same result.
    """
    prediction = apply_text_kernel(
        docs, model.predict, "lang_pred string, score double"
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def _hash_ngrams(words: RaggedArray, order: int) -> RaggedArray:
    """Hash each word's n-grams, padding the word with a space on both sides if `order` > 1."""
    if order == WHOLE_WORD_ORDER:
        return RaggedArray(words.hashes(), np.arange(len(words) + 1))
    if order > 1:
        padded = np.insert(words.values, np.repeat(words.offsets, 2)[1:-1], SPACE)
        words = RaggedArray.of_lengths(padded, words.lengths + 2)
    return window_hashes(words, order)


def _count_features(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, LARGE_CHUNK_BYTES):
        for language in batch["language"].unique():
            words = tokenize_by_category(
                batch["text"].filter(pc.equal(batch["language"], language))
            )
            word_counts = np.bincount(words.ids.values)
            for order in range(max_order + 1):
                features = _hash_ngrams(words.vocabulary, order)
                feature_ids, keys = pd.factorize(features.values)
                yield pa.record_batch(
                    {
                        "language": pa.repeat(language, len(keys)),
                        "order": pa.repeat(order, len(keys)),
                        "key": keys.view(np.int64),
                        "count": np.bincount(
                            feature_ids, word_counts[features.owners()]
                        ).astype(float),
                    }
                )
