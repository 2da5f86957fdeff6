"""Tests for logistic calibration curves on synthetic data."""

import numpy as np
import pytest

from affinery.llm.calibration import CalibrationCurve

FEATURES = np.array([[0.0], [0.0], [1.0], [1.0]])
LABELS = np.array([True, False, True, False])


def test_probabilities_match_label_frequencies():
    curve = CalibrationCurve.fit(FEATURES, LABELS, np.array([1e9, 9e9, 8e9, 2e9]))
    assert curve.probabilities(FEATURES) == pytest.approx([0.1, 0.1, 0.8, 0.8])


def test_counts_are_equivalent_to_repeated_rows():
    counts = np.array([1, 9, 8, 2])
    unweighted_curve = CalibrationCurve.fit(
        FEATURES.repeat(counts, axis=0), LABELS.repeat(counts), np.ones(20)
    )
    assert CalibrationCurve.fit(FEATURES, LABELS, counts).weights == pytest.approx(
        unweighted_curve.weights
    )


def test_fit_is_finite_on_large_perfectly_separable_data():
    curve = CalibrationCurve.fit(FEATURES, LABELS, np.array([0, 1e10, 1e9, 0]))
    assert curve.probabilities(FEATURES) == pytest.approx([0, 0, 1, 1], abs=1e-6)


def test_empty_training_set_gives_low_probabilities():
    curve = CalibrationCurve.fit(FEATURES[:0], LABELS[:0], np.zeros(0))
    assert curve.probabilities(FEATURES).max() < 0.02
