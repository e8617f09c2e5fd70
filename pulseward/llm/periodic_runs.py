"""Detect periodic repetitions in text with string synchronising sets (Kempa and Kociumaka, STOC 2019).

A *run* (maximal repetition) is a word sequence that spans at least two of its smallest period and can't
be extended. The shortest periods are found by comparing a text with shifted copies of itself. For longer
ones, each scale τ = 4, 8, 16, ... samples about two in every τ positions, based on hashes of the 2τ words
that follow them (their context). Equal contexts are sampled consistently, so a run with a period from
3τ - 1 to 6τ - 2 has two sampled positions one period apart, unless its period is itself highly periodic.
Such a run spans two adjacent runs of a smaller scale, which generate its candidate instead. Every
candidate is then extended to its maximal length.

Windows are compared by exact ids, so hashes only affect which positions are sampled, never the result.
The running time is about O(n log n) for n words, and no shuffle is needed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from pulseward.llm.arrays import (
    to_list_array,
    to_struct_array,
    rebatch_by_bytes,
    changes,
    combine_hashes,
    pack_ragged,
    concat_ranges,
    offsets_to_row_indices,
    sliding_minimum,
    stable_argsort,
)
from pulseward.llm.frames import clean_text_column, with_struct_fields
from pulseward.llm.words import Words, remove_word_ranges, split_words

_COLLAPSED_SCHEMA = "text string, n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>"
_FIRST_LEVEL = 2
_SENTINEL_HASH = np.uint64(2**64 - 1)
# Id assigned to any window that occurs only once.
_UNIQUE_ID = -1


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Find all runs of at least ``min_words`` words, and drop every word after a run's first period.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. Replaces ``text``, keeping
    the whitespace on both sides of each removed range, and adds ``n_words``, ``n_dropped`` and the
    ``runs`` with their ``start``, ``length`` and ``period``, ordered by start and then period. Runs can
    overlap and nest. Rows are processed independently, so ids are not used. A text without words has no runs.
    """

    def collapse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(partial(_collapse_batch, min_words), rebatch_by_bytes(batches))

    return with_struct_fields(
        docs, arrow_udf(collapse_batches, _COLLAPSED_SCHEMA)(clean_text_column())
    )


def find_maximal_repetitions(symbols: np.ndarray) -> np.ndarray:
    """Return the starts, ends and periods of all runs in ``symbols``.

    The symbols must be non-negative integers, and the first and last must be unique sentinels.
    """
    window_ids = _compute_window_ids(symbols)
    short_periods = range(1, min(3 * (1 << _FIRST_LEVEL) - 1, len(symbols)))
    runs = _deduplicate_runs(
        np.empty((3, 0), np.int64),
        *(_find_runs_with_period(symbols, period) for period in short_periods)
    )
    for level in range(_FIRST_LEVEL, len(window_ids) - 1):
        scale = 1 << level
        periods = range(3 * scale - 1, 6 * scale - 1)
        starts, ends, _ = runs[:, (3 * runs[2] <= scale) & (runs[1] - runs[0] >= scale)]
        sync_positions = _build_synchronising_set(
            window_ids[level], window_ids[level + 1], starts, ends, scale
        )
        candidates = [
            *_iter_context_matches(sync_positions, window_ids[level + 1], periods),
            _find_cross_region_candidates(starts, ends, periods),
        ]
        runs = _deduplicate_runs(runs, _extend_runs(window_ids, *np.hstack(candidates)))
    return runs


def _collapse_batch(min_words: int, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    symbols, text_starts = _encode_words(words)
    runs = find_maximal_repetitions(symbols)
    runs = runs[:, runs[1] - runs[0] >= min_words]
    starts, ends, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    row_indices = np.searchsorted(text_starts, starts, "right") - 1
    collapsed = remove_word_ranges(
        texts, words, starts + periods - row_indices - 1, ends - row_indices - 1
    )
    run_structs = to_struct_array(
        start=starts - text_starts[row_indices], length=ends - starts, period=periods
    )
    return to_struct_array(
        text=collapsed.texts,
        n_words=np.diff(words.offsets),
        n_dropped=collapsed.n_removed,
        runs=to_list_array(
            run_structs, np.searchsorted(row_indices, np.arange(len(texts) + 1))
        ),
    )


def _encode_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode a batch's words, and return the symbols and each text's start offset.

    No two texts share a symbol, and each text is delimited by unique sentinels.
    """
    words_and_gaps = pack_ragged(
        words.data,
        np.append(np.column_stack([words.starts, words.ends]), len(words.data)),
    )
    encoded = pc.dictionary_encode(
        words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))
    )
    stride = len(encoded.dictionary) + 1
    text_indices = np.arange(len(words.offsets))
    symbols = (
        offsets_to_row_indices(words.offsets) * stride + encoded.indices.to_numpy() + 1
    )
    return (
        np.insert(symbols, words.offsets, text_indices * stride),
        words.offsets + text_indices + 1,
    )


def _compute_window_ids(symbols: np.ndarray) -> list[np.ndarray]:
    """Assign ids to windows of 1, 2, 4, ... symbols by prefix doubling, so that equal windows share an id.

    Only windows whose halves both occur more than once are sorted.
    """
    levels = []
    positions = np.arange(len(symbols))
    keys = symbols
    while len(positions):
        order = stable_argsort(keys)
        is_group_start = changes(keys[order])
        is_repeated = ~(is_group_start & np.roll(is_group_start, -1))
        ids = np.full(len(symbols), _UNIQUE_ID, np.int32)
        ids[positions[order[is_repeated]]] = np.cumsum(is_group_start & is_repeated)[
            is_repeated
        ]
        width = 1 << len(levels)
        levels.append(ids)
        positions = np.flatnonzero(
            (ids[:-width] != _UNIQUE_ID) & (ids[width:] != _UNIQUE_ID)
        )
        keys = ids[positions].astype(np.int64) * len(symbols) + ids[positions + width]
    return levels


def _find_runs_with_period(symbols: np.ndarray, period: int) -> np.ndarray:
    """Return the maximal ranges that have the given period and span it at least twice."""
    match_positions = np.flatnonzero(symbols[:-period] == symbols[period:])
    group_starts = np.flatnonzero(
        changes(match_positions - np.arange(len(match_positions)))
    )
    sizes = np.diff(group_starts, append=len(match_positions))
    starts = match_positions[group_starts[sizes >= period]]
    sizes = sizes[sizes >= period]
    return np.stack([starts, starts + sizes + period, np.full_like(starts, period)])


def _deduplicate_runs(*run_arrays: np.ndarray) -> np.ndarray:
    """Deduplicate runs by range and sort them by start. Multiples of a run's period produce the same range."""
    runs = np.hstack(run_arrays)
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, changes(runs[0]) | changes(runs[1])]


def _build_synchronising_set(
    window_ids: np.ndarray,
    context_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    scale: int,
) -> np.ndarray:
    """Return the positions whose context is repeated and has its minimum hash in its first or last window.

    Windows inside the highly periodic regions from ``starts`` to ``ends`` are excluded. All windows of
    a repeated context are repeated, so they stay adjacent when the unique ones are filtered out.
    """
    positions = np.flatnonzero(window_ids != _UNIQUE_ID)
    hashes = combine_hashes(
        window_ids[positions].astype(np.uint64), np.uint64(scale)
    ) >> np.uint64(1)
    is_periodic = np.searchsorted(starts, positions, "right") > np.searchsorted(
        ends, positions + scale
    )
    hashes[is_periodic] = _SENTINEL_HASH
    min_hashes = sliding_minimum(hashes, scale + 1)
    selected = positions[:-scale][
        (min_hashes == np.minimum(hashes[:-scale], hashes[scale:]))
        & (min_hashes != _SENTINEL_HASH)
    ]
    return selected[context_ids[selected] != _UNIQUE_ID]


def _iter_context_matches(
    sync_positions: np.ndarray, context_ids: np.ndarray, periods: range
) -> Iterator[np.ndarray]:
    """Yield positions and the distances within ``periods`` at which their contexts recur.

    No sampled context is highly periodic, so fewer than 18 equal contexts lie within that distance.
    """
    keys = np.sort(context_ids[sync_positions].astype(np.int64) << 32 | sync_positions)
    for lag in count(1):
        distances = keys[lag:] - keys[:-lag]
        if not (distances < periods.stop).any():
            return
        in_range = np.flatnonzero(
            (distances >= periods.start) & (distances < periods.stop)
        )
        yield np.stack([keys[in_range] & 0xFFFFFFFF, distances[in_range]])


def _find_cross_region_candidates(
    starts: np.ndarray, ends: np.ndarray, periods: range
) -> np.ndarray:
    """Return candidate positions and periods for runs whose first two periods lie in adjacent highly periodic regions."""
    long_enough = ends - starts >= periods.start
    starts = starts[long_enough]
    ends = ends[long_enough]
    left = np.flatnonzero(starts[1:] <= ends[:-1])
    max_periods = np.minimum(
        ends[left] - starts[left], ends[left + 1] - starts[left + 1]
    )
    counts = np.minimum(max_periods + 1, periods.stop) - periods.start
    candidate_periods = concat_ranges(np.full_like(counts, periods.start), counts)
    left = np.repeat(left, counts)
    return np.stack(
        [
            np.maximum(starts[left], starts[left + 1] - candidate_periods),
            candidate_periods,
        ]
    )


def _extend_runs(
    window_ids: list[np.ndarray], positions: np.ndarray, periods: np.ndarray
) -> np.ndarray:
    """Extend each candidate to its maximal periodic range, and keep those that span at least two periods."""

    def matches_next_period(level: int, window_starts: np.ndarray) -> np.ndarray:
        ids = window_ids[level][window_starts]
        return (ids != _UNIQUE_ID) & (ids == window_ids[level][window_starts + periods])

    starts, ends = positions.copy(), positions.copy()
    for level in reversed(range(len(window_ids) if len(positions) else 0)):
        width = 1 << level
        ends += width * matches_next_period(level, ends)
        starts -= width * matches_next_period(level, np.maximum(starts - width, 0))
    return np.stack([starts, ends + periods, periods])[:, ends - starts >= periods]
