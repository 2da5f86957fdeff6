"""Toxicity classification based on compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Every window of a
document is compressed with both, and the bytes that the toxic dictionary saves beyond a calibrated
threshold count as evidence of toxicity.

In raw text, a few insults save fewer bytes than random syllable matches do. Both the training text
and the windows are therefore encoded first. Each word becomes fixed-width hash codes of its stems
and of the full word, which rules out partial matches, and codes that do not discriminate between
the two classes are dropped.

Only the dictionaries are trained on a sample. The threshold and the scores are calibrated on every
labelled document, using out-of-fold dictionaries trained without that document or its duplicates.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinery.llm.arrays import RaggedArray, split_into_runs, mix64
from affinery.llm.batches import (
    SMALL_CHUNK_BYTES,
    struct_array,
    apply_text_kernel,
    slice_by_text_size,
)
from affinery.llm.calibration import CalibrationCurve
from affinery.llm.frames import flag_bitmap_matches, with_struct_fields
from affinery.llm.text import tokenize_by_category
from affinery.operators.joins import LookupTable
from affinery.sources.checkpoints import scratch_scope

STEM_LENGTHS = (3, 4, 5, 6)
WINDOW_WORDS = 32
DICTIONARY_BYTES = 2**17

# A word or stem is discriminative if its class rates differ by at least this factor and its
# log-likelihood ratio reaches this critical value (0.1% significance level).
MIN_RATE_RATIO = 20
MIN_LIKELIHOOD_RATIO = 10.83

# Zstandard stores very short input uncompressed. This padding makes every window compressible.
WINDOW_PREFIX = bytes(32)

CALIBRATION_FOLDS = 4
WINDOW_THRESHOLDS = range(0, 24, 2)

# Calibration counts documents in evidence bins of this width. Evidence is a pair of logarithms, so
# a corpus of any size fills fewer than a million bins.
EVIDENCE_BIN_WIDTH = 1 / 16
EVIDENCE_BINS_TYPE = (
    "array<struct<threshold long, saved double, saved_per_window double>>"
)

# Maximum fraction of a class's sample byte budget that a single document may use.
MAX_SHARE_OF_SAMPLE = 1 / 8


@dataclass(frozen=True)
class EncodedTexts:
    """One row of `words` per text. Each word indexes a row of `codes`: stem hashes, then its hash."""

    words: RaggedArray
    codes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedTexts:
        """Tokenize and encode any amount of text, one chunk at a time."""
        words, codes = [], []
        for chunk in [slice(0, 0), *slice_by_text_size(texts, SMALL_CHUNK_BYTES)]:
            tokens = tokenize_by_category(texts[chunk])
            words.append(
                tokens.ids.with_values(tokens.ids.values + sum(map(len, codes)))
            )
            columns = [*_stem_codes(tokens.vocabulary), tokens.vocabulary.hashes()]
            codes.append(np.stack(columns, axis=1))
        return cls(RaggedArray.concatenate(words), np.concatenate(codes))

    def filter(self, mask: np.ndarray) -> EncodedTexts:
        """Return the texts selected by the boolean `mask`."""
        return EncodedTexts(self.words.take(np.flatnonzero(mask)), self.codes)


@dataclass(frozen=True)
class CompressionDictionaries:
    """The selected feature codes (`cues`) and a compression dictionary for each class."""

    cues: pd.Index
    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(
        cls, texts: EncodedTexts, is_toxic: np.ndarray
    ) -> CompressionDictionaries:
        """Train each dictionary on its class's texts, using only that class's features."""
        ordinary_features, toxic_features = _select_class_features(texts, is_toxic)
        ordinary, _ = _encode_windows(texts.filter(~is_toxic), ordinary_features)
        toxic, _ = _encode_windows(texts.filter(is_toxic), toxic_features)
        return cls(
            ordinary_features.union(toxic_features),
            _train_dictionary(ordinary),
            _train_dictionary(toxic),
        )

    def savings(self, texts: EncodedTexts) -> RaggedArray:
        """Return the bytes the toxic dictionary saves over the ordinary one, per text and window."""
        windows, per_text = _encode_windows(texts, self.cues)
        distinct = windows.dictionary_encode()
        frames = [WINDOW_PREFIX + window for window in distinct.dictionary.to_pylist()]
        bytes_saved = _compressed_sizes(frames, self.ordinary) - _compressed_sizes(
            frames, self.toxic
        )
        return per_text.with_values(bytes_saved[distinct.indices.to_numpy()])


@dataclass(frozen=True)
class ToxicityModel:
    """Compression dictionaries, a per-window savings threshold and a score calibration curve."""

    dictionaries: CompressionDictionaries
    window_threshold: int
    curve: CalibrationCurve

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return `(score, toxic_windows)` for each text."""
        encoded = EncodedTexts.of(texts)
        savings = self.dictionaries.savings(encoded)
        n_words = encoded.words.lengths
        score = self.curve.probabilities(
            _compute_evidence(savings, n_words, self.window_threshold)
        )
        toxic_windows = savings.where(savings.values > self.window_threshold).lengths
        return struct_array(score=score * (n_words > 0), toxic_windows=toxic_windows)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    documents_per_class: int = 4_000,
    bytes_per_class: int = 8 * 2**20,
) -> ToxicityModel:
    """Fit a model on the documents that `labels` `(doc_id, toxic)` marks with 0 or 1.

    The dictionaries are trained on whole texts sampled by a hash of `doc_id`, limited to
    `documents_per_class` ids and `bytes_per_class` bytes per class. The model is then calibrated on
    all labelled documents without shuffling their texts. Null ids, labels and texts are ignored,
    duplicate documents each count, and a document with conflicting labels is toxic. If a class has
    no examples, all texts get the same score, which is low unless every label is toxic.
    """
    doc_labels = (
        labels.where(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("is_toxic"))
    )
    with scratch_scope(docs.sparkSession):
        label_lookup = LookupTable(doc_labels)
        sample = _sample_training_docs(
            docs, label_lookup.table, documents_per_class, bytes_per_class
        )
        texts = sample["text"].combine_chunks()
        is_toxic = sample["is_toxic"].to_numpy() == 1
        encoded = EncodedTexts.of(texts)
        fold_ids = _assign_folds(texts)
        fold_dictionaries = [
            CompressionDictionaries.train(
                encoded.filter(fold_ids != fold), is_toxic[fold_ids != fold]
            )
            for fold in range(CALIBRATION_FOLDS)
        ]
        calibration = _calibrate(
            _count_evidence_bins(docs, label_lookup, fold_dictionaries)
        )
    return ToxicityModel(CompressionDictionaries.train(encoded, is_toxic), *calibration)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add `score` (0 to 1), `toxic_windows` and `predicted` (1 if `score >= threshold`, else 0).

    The results depend only on the full text and need no shuffle, so duplicate rows get the same
    values. A text that is null or has no words scores 0.
    """
    prediction = apply_text_kernel(
        docs, model.predict, "score double, toxic_windows long"
    )
    scored = with_struct_fields(docs, prediction, ["score", "toxic_windows"])
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, n_documents: int, n_bytes: int
) -> pa.Table:
    hashed_labels = labels.withColumn("draw", F.xxhash64("doc_id"))
    toxic, ordinary = (
        hashed_labels.where(F.col("is_toxic") == label)
        .orderBy("draw")
        .limit(n_documents)
        for label in (True, False)
    )
    text_bytes = F.octet_length("text")
    sort_cols = ["is_toxic", "draw", "text"]
    cumulative_window = Window.partitionBy("is_toxic").orderBy("draw", "text")
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic.union(ordinary)), "doc_id")
        .where(text_bytes <= n_bytes * MAX_SHARE_OF_SAMPLE)
        .distinct()
        .withColumn("fits", F.sum(text_bytes).over(cumulative_window) <= n_bytes)
        .where("fits")
        .select(sort_cols)
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_cols])
    )


def _stem_codes(words: RaggedArray) -> Iterator[np.ndarray]:
    """Yield the hash of every word's prefix for each length in STEM_LENGTHS."""
    codes = np.zeros(len(words), np.uint64)
    lengths = words.lengths
    for position in range(max(STEM_LENGTHS)):
        letters = words.values.take(words.starts + position, mode="clip")
        codes = mix64(codes + letters * (position < lengths))
        if position + 1 in STEM_LENGTHS:
            yield codes


def _select_class_features(texts: EncodedTexts, is_toxic: np.ndarray) -> list[pd.Index]:
    """Return the codes strongly overrepresented in non-toxic text and in toxic text, in that order.

    A word counts once per distinct pair of neighbours, so duplicated passages count only once.
    """
    words = texts.words.values
    word_is_toxic = np.repeat(is_toxic, texts.words.lengths)
    word_hashes = texts.codes[words, -1]
    contexts = (
        mix64(mix64(np.roll(word_hashes, 1)) + word_hashes)
        + np.roll(word_hashes, -1)
        + word_is_toxic
    )
    word_class_ids = (2 * words + word_is_toxic)[~pd.Series(contexts).duplicated()]
    counts = np.bincount(word_class_ids, minlength=2 * len(texts.codes)).reshape(-1, 2)
    observed = np.flatnonzero(counts[:, 0] + counts[:, 1])
    features = [
        _find_discriminative_codes(codes[observed], counts[observed])
        for codes in texts.codes.T
    ]
    return [
        pd.Index(np.unique(np.concatenate(class_codes)))
        for class_codes in zip(*features)
    ]


def _find_discriminative_codes(
    codes: np.ndarray, word_counts: np.ndarray
) -> list[np.ndarray]:
    code_ids, unique_codes = pd.factorize(codes)
    counts = np.stack(
        [np.bincount(code_ids, class_counts) for class_counts in word_counts.T], axis=1
    )
    totals = np.maximum(counts.sum(axis=0), 1)
    expected = counts.sum(axis=1, keepdims=True) * totals / totals.sum()
    likelihood_ratio = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(
        axis=1
    )
    rates = (counts + totals / totals.sum()) / totals
    is_significant = likelihood_ratio >= MIN_LIKELIHOOD_RATIO
    is_overrepresented = rates >= MIN_RATE_RATIO * rates[:, ::-1]
    return [
        unique_codes[is_significant & class_mask] for class_mask in is_overrepresented.T
    ]


def _encode_windows(
    texts: EncodedTexts, features: pd.Index
) -> tuple[pa.Array, RaggedArray]:
    """Return the non-empty encoded windows and a ragged array that groups them by text."""
    is_feature = (
        features.get_indexer(texts.codes.ravel()).reshape(texts.codes.shape) >= 0
    )
    word_features = RaggedArray.of_lengths(
        texts.codes[is_feature], is_feature.sum(axis=1)
    )
    words = texts.words
    positions = np.flatnonzero(word_features.lengths[words.values])
    text_ids = np.searchsorted(words.offsets, positions, "right") - 1
    windows = split_into_runs(
        text_ids, (positions - words.starts[text_ids]) // WINDOW_WORDS
    )
    codes = word_features.take(words.values[positions])
    text_ids = text_ids[windows.starts]
    per_text = RaggedArray.of_lengths(
        text_ids, np.bincount(text_ids, minlength=len(words))
    )
    return (
        RaggedArray(codes.values, codes.offsets[windows.offsets]).to_binary(),
        per_text,
    )


def _train_dictionary(windows: pa.Array) -> bytes:
    samples = windows.to_pylist()
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=64, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        # Too little data to train on, so fall back to the raw samples as the dictionary.
        return b"".join(samples)[:DICTIONARY_BYTES]


def _compressed_sizes(frames: list[bytes], dictionary: bytes) -> np.ndarray:
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=6,
        min_match=6,
    )
    # Use raw content only. Per-dictionary entropy tables would bias every window towards one class.
    raw_dict = zstandard.ZstdCompressionDict(dictionary, zstandard.DICT_TYPE_RAWCONTENT)
    raw_dict.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=raw_dict, compression_params=parameters
    )
    return np.array([len(compressor.compress(frame)) for frame in frames], np.int64)


def _compute_evidence(
    savings: RaggedArray, n_words: np.ndarray, threshold: int
) -> np.ndarray:
    """Return log1p of each text's bytes saved beyond `threshold`, in total and per window."""
    excess = savings.with_values(np.maximum(savings.values - threshold, 0)).sums()
    return np.log1p(
        np.stack([excess, excess / np.maximum(n_words / WINDOW_WORDS, 1)], axis=1)
    )


def _assign_folds(texts: pa.Array) -> np.ndarray:
    return RaggedArray.from_binary(texts).hashes() % CALIBRATION_FOLDS


def _bin_evidence(
    fold_dictionaries: list[CompressionDictionaries], texts: pa.Array
) -> pa.ListArray:
    """Return each text's binned out-of-fold evidence at every threshold, as EVIDENCE_BINS_TYPE."""
    encoded = EncodedTexts.of(texts)
    fold_ids = _assign_folds(texts)
    evidence = np.zeros((len(texts), len(WINDOW_THRESHOLDS), 2))
    for fold, dictionaries in enumerate(fold_dictionaries):
        held_out = encoded.filter(fold_ids == fold)
        savings = dictionaries.savings(held_out)
        n_words = held_out.words.lengths
        for column, threshold in enumerate(WINDOW_THRESHOLDS):
            evidence[fold_ids == fold, column] = _compute_evidence(
                savings, n_words, threshold
            )
    saved, per_window = (
        np.round(evidence.reshape(-1, 2).T / EVIDENCE_BIN_WIDTH) * EVIDENCE_BIN_WIDTH
    )
    thresholds = np.tile(WINDOW_THRESHOLDS, len(texts))
    bins = struct_array(threshold=thresholds, saved=saved, saved_per_window=per_window)
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(WINDOW_THRESHOLDS), bins
    )


def _count_evidence_bins(
    docs: DataFrame,
    labels: LookupTable,
    fold_dictionaries: list[CompressionDictionaries],
) -> pa.Table:
    """Count all labelled documents by threshold, evidence bin and class."""
    key = F.xxhash64(F.col("doc_id").cast("string")).alias("key")
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text", key)
    labelled = flag_bitmap_matches(
        texts, "key", labels.table.select(key), labels.n_rows
    ).where("passes")
    bins = apply_text_kernel(
        labelled,
        functools.partial(_bin_evidence, fold_dictionaries),
        EVIDENCE_BINS_TYPE,
    )
    return (
        labels.join_to_computed(
            labelled.select("doc_id", bins.alias("cells")), ["doc_id"]
        )
        .select("is_toxic", F.inline("cells"))
        .groupBy("threshold", "saved", "saved_per_window", "is_toxic")
        .count()
        .toArrow()
    )


def _calibrate(bin_counts: pa.Table) -> tuple[int, CalibrationCurve]:
    """Return the window threshold and calibration curve with the lowest loss."""
    sorted_bins = bin_counts.to_pandas().sort_values(bin_counts.column_names)
    curves = {}
    for threshold in WINDOW_THRESHOLDS:
        rows = sorted_bins[sorted_bins["threshold"] == threshold]
        evidence = rows[["saved", "saved_per_window"]]
        labels = rows["is_toxic"]
        curves[threshold] = CalibrationCurve.fit(
            evidence.to_numpy(float),
            labels.to_numpy(bool),
            rows["count"].to_numpy(float),
        )
    return min(curves.items(), key=lambda item: item[1].loss)
