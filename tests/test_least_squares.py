"""Tests for moments and the closed-form least squares solver. These do not require Spark."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tablewright.models.least_squares import solve, two_sided_p_value
from tablewright.operators.moments import Moments
from tests import brute_force

VALUES = st.floats(-1e3, 1e3) | st.sampled_from([math.nan, math.inf])


@settings(deadline=None, database=None)
@given(arrays(float, (12, 3), elements=VALUES), st.integers(0, 12))
def test_merged_moments_match_full_matrix_moments(matrix, split_index):
    expected = Moments.of_matrix(matrix)
    merged = Moments.of_matrix(matrix[:split_index]).merge(
        Moments.of_matrix(matrix[split_index:])
    )
    assert merged.n == expected.n and (merged.varies == expected.varies).all()
    np.testing.assert_allclose(merged.mean, expected.mean, atol=1e-9)
    np.testing.assert_allclose(merged.scatter, expected.scatter, atol=1e-6)


@settings(deadline=None, database=None)
@given(
    st.integers(0, 1_000),
    st.sampled_from([0, 0.3, 20]),
    st.sampled_from([1e-9, 1, 1e9]),
)
def test_fit_and_r2_are_invariant_to_feature_scale(seed, penalty, scale):
    matrix = np.random.default_rng(seed).normal(5, 2, size=(60, 4))
    train, test = matrix[:40], matrix[40:]
    expected = brute_force.fit(train[:, :3], train[:, 3], penalty)
    column_scales = np.array([scale, 1, 1, 1])

    solution = solve(Moments.of_matrix(train * column_scales), penalty)
    assert solution.unique
    np.testing.assert_allclose(solution.estimates * column_scales, expected, atol=1e-9)
    assert solution.errors_on(
        Moments.of_matrix(test * column_scales)
    ).r2 == pytest.approx(
        brute_force.r2(test[:, 3], brute_force.predict(expected, test[:, :3])), abs=1e-9
    )


def test_constant_and_collinear_features_do_not_affect_predictions():
    x = np.arange(10.0)
    matrix = np.column_stack([x, 0.3 * x + 1, np.full(10, 0.1), 2 * x - 5])
    solution = solve(Moments.of_matrix(matrix))
    assert not solution.unique and solution.estimates[2] == 0
    np.testing.assert_allclose(
        brute_force.predict(solution.estimates, matrix[:, :3]), matrix[:, 3]
    )


@pytest.mark.parametrize("penalty", [0, 0.3])
def test_constant_label_yields_intercept_only_fit(penalty):
    moments = Moments.of_matrix(np.column_stack([np.arange(7.0), np.full(7, 0.1)]))
    solution = solve(moments, penalty)
    assert solution.estimates.tolist() == [0, 0.1]
    assert solution.errors_on(moments).r2 is None


def test_empty_input_yields_nan_estimates():
    solution = solve(Moments.empty(3))
    assert np.isnan(solution.estimates).all()
    assert solution.errors_on(Moments.of_matrix(np.eye(3))).sse is None


@pytest.mark.parametrize("t", [0, 0.3, -1.96, 8, 1e6])
def test_p_values_match_closed_form(t):
    assert two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 * math.atan(abs(t)) / math.pi, abs=1e-12
    )
    assert two_sided_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), abs=1e-12
    )
    assert two_sided_p_value(t, 10**13) == pytest.approx(
        math.erfc(abs(t) / 2**0.5), abs=1e-12
    )
