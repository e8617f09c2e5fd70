"""Incremental updates of a series' running statistics, computed on in-memory arrays within a task."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from pulseward.vocabulary import HISTORY_SIZE, TREND_MIN_VALUES

# A rounded value only changes with a step of at least 0.05. The lower threshold leaves a margin for
# floating-point error, provided values stay below the magnitude limit.
_MAX_NEGLIGIBLE_STEP = 0.04
_MAX_EXACT_MAGNITUDE = 1e9
_BLOCK_SIZE = 256
_MAX_SUMMARY_EXTREMES = 128


class SeriesTrackingState(NamedTuple):
    """The state carried from one value of a series to the next."""

    sample_count: int = 0
    mean: float = 0.0
    stddev: float = 0.0
    recent: Sequence[float] = ()


class RunningStats(NamedTuple):
    """Running statistics of a series, with one element per input value."""

    counts: Sequence[int]
    rates: Sequence[float]
    means: Sequence[float]
    stddevs: Sequence[float]


class SegmentSummary(NamedTuple):
    """A compact summary of a series segment: its outliers, their indices and the range of the inliers."""

    size: int
    places: Sequence[int]
    unusual: Sequence[float]
    calm_range: Sequence[float]
    recent: Sequence[float]


def outline(values: np.ndarray) -> SegmentSummary:
    """Summarize a possibly empty segment, treating the values farthest from the median as outliers."""
    distances = np.abs(values - np.median(values)) if len(values) else values
    outlier_indices = np.sort(np.argsort(distances)[-_MAX_SUMMARY_EXTREMES:])
    inliers = np.delete(values, outlier_indices)
    inlier_range = [float(inliers.min()), float(inliers.max())] if len(inliers) else []
    return SegmentSummary(
        len(values),
        outlier_indices.tolist(),
        values[outlier_indices].tolist(),
        inlier_range,
        values[-HISTORY_SIZE:].tolist(),
    )


def skip(
    state: SeriesTrackingState, stretch: SegmentSummary
) -> SeriesTrackingState | None:
    """Return the state after a summarized segment, or None if one of its inliers could change the baseline."""
    start_count = state.sample_count
    for index, value in zip([*stretch.places, stretch.size], [*stretch.unusual, None]):
        if state.sample_count < start_count + index and not is_converged(
            state, *stretch.calm_range
        ):
            return None
        state = state._replace(sample_count=start_count + index)
        if value is not None:
            (mean,), (stddev,) = _compute_baselines(state, [value])
            state = SeriesTrackingState(
                state.sample_count + 1, mean, stddev, state.recent
            )
    return state._replace(recent=[*state.recent, *stretch.recent][-HISTORY_SIZE:])


def current(state: SeriesTrackingState) -> tuple[float, float]:
    """Return the latest value of a series and its rate of change, or NaN for both if the series is empty."""
    if not state.recent:
        return math.nan, math.nan
    return (
        state.recent[-1],
        _compute_change_rates(np.array(state.recent), len(state.recent) - 1)[0],
    )


def advance(
    state: SeriesTrackingState, values: np.ndarray
) -> tuple[RunningStats, SeriesTrackingState]:
    """Return the running statistics at each of ``values`` and the updated state."""
    history = np.concatenate([state.recent, values])
    counts = state.sample_count + np.arange(1, len(values) + 1)
    means, stddevs = _compute_baselines(state, values.tolist())
    new_state = SeriesTrackingState(
        int(counts[-1]), means[-1], stddevs[-1], history[-HISTORY_SIZE:].tolist()
    )
    return (
        RunningStats(
            counts, _compute_change_rates(history, len(state.recent)), means, stddevs
        ),
        new_state,
    )


def is_converged(state: SeriesTrackingState, low: float, high: float) -> bool:
    """Check that no sequence of values from ``low`` to ``high`` can change the rounded mean or standard deviation.

    One value shifts the mean by at most its distance divided by the new count, raises the variance by at
    most that distance squared divided by the count, and lowers the standard deviation by at most
    ``stddev`` divided by the count. All three bounds shrink as the count grows.
    """
    count, mean, stddev, _ = state
    max_distance = max(abs(low - mean), abs(high - mean))
    tolerance = _MAX_NEGLIGIBLE_STEP * (count + 1)
    return (
        count > 1
        and abs(mean) + stddev < _MAX_EXACT_MAGNITUDE
        and max(max_distance, stddev) < tolerance
        and max_distance * max_distance
        < tolerance * (2 * stddev + _MAX_NEGLIGIBLE_STEP)
    )


def _compute_change_rates(history: np.ndarray, start_index: int) -> np.ndarray:
    """Return the rounded percent change at each value from ``start_index`` on; vectorized ``history_percent_change``."""
    window_ends = np.arange(start_index, len(history))
    window_starts = np.maximum(window_ends - (HISTORY_SIZE - 1), 0)
    with np.errstate(all="ignore"):
        start_avg = (
            history[window_starts] + history[np.minimum(window_starts + 1, window_ends)]
        ) / 2
        end_avg = (history[window_ends - 1] + history[window_ends]) / 2
        is_valid = (window_ends - window_starts + 1 >= TREND_MIN_VALUES) & (
            start_avg > 0
        )
        percent_change = np.where(
            is_valid, ((end_avg - start_avg) / start_avg) * 100, 0.0
        )
        return np.floor(percent_change * 10 + 0.5) / 10


def _compute_baselines(
    state: SeriesTrackingState, values: list[float]
) -> tuple[list[float], list[float]]:
    count, mean, stddev, _ = state
    means, stddevs = [], []
    for block_start in range(0, len(values), _BLOCK_SIZE):
        block = values[block_start : block_start + _BLOCK_SIZE]
        if is_converged(
            SeriesTrackingState(count, mean, stddev), min(block), max(block)
        ):
            means += [mean] * len(block)
            stddevs += [stddev] * len(block)
            count += len(block)
            continue
        for value in block:
            if count:
                unrounded_mean = (mean * count + value) / (count + 1)
                variance = (
                    stddev * stddev * count
                    + (value - unrounded_mean) * (value - unrounded_mean)
                ) / (count + 1)
                mean = _round_to_tenth(unrounded_mean)
                stddev = _round_to_tenth(math.sqrt(variance))
            else:
                mean = value
            count += 1
            means.append(mean)
            stddevs.append(stddev)
    return means, stddevs


def _round_to_tenth(number: float) -> float:
    scaled = number * 10 + 0.5
    return math.floor(scaled) / 10 if math.isfinite(scaled) else scaled
