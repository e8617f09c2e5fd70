"""Property-based tests for the running mean and standard deviation update."""

import math

import numpy as np
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from pulseward.operators import recurrence


def step(n, prev_mean, prev_stddev, x):
    """Reference implementation: return the count, mean and standard deviation after adding one value."""
    if n == 0:
        return 1, x, 0.0
    mean = (prev_mean * n + x) / (n + 1)
    stddev = math.sqrt(
        (prev_stddev * prev_stddev * n + (x - mean) * (x - mean)) / (n + 1)
    )
    return n + 1, math.floor(mean * 10 + 0.5) / 10, math.floor(stddev * 10 + 0.5) / 10


@settings(database=None, deadline=None, derandomize=True, max_examples=500)
@given(
    st.integers(2, 10**7),
    st.integers(-3000, 3000),
    st.integers(0, 500),
    st.floats(-1.2, 1.2),
)
def test_converged_baseline_is_unchanged_by_update(
    count, mean_tenths, stddev_tenths, offset_ratio
):
    mean = mean_tenths / 10
    stddev = stddev_tenths / 10
    value = mean + offset_ratio * min(
        0.05 * count, math.sqrt(0.05 * count * (2 * stddev + 0.05))
    )
    assume(
        recurrence.is_converged(
            recurrence.SeriesTrackingState(count, mean, stddev), value, value
        )
    )
    assert step(count, mean, stddev, value) == (count + 1, mean, stddev)


@settings(database=None, deadline=None, derandomize=True)
@given(*[st.lists(st.floats(-300, 300), min_size=1, max_size=25)] * 2)
def test_split_series_matches_single_pass(head, tail):
    expected_output, expected_state = recurrence.advance(
        recurrence.SeriesTrackingState(), np.array(head + tail)
    )
    head_output, head_state = recurrence.advance(
        recurrence.SeriesTrackingState(), np.array(head)
    )
    tail_output, final_state = recurrence.advance(head_state, np.array(tail))
    assert final_state == expected_state
    assert np.array_equal(np.hstack([head_output, tail_output]), expected_output)
