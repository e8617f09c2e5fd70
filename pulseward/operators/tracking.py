"""Running statistics per series: the change over the last ten values, and the personal baseline.

The baseline's mean and standard deviation are rounded to one decimal after every value and fed into the
next step. No window function can express that, so it is a fold over Arrow batches.

The rounding also allows hot series to be processed in parallel. Once a series is long, only outliers can
change the rounded statistics. So each slice is reduced to a segment summary, which lists its few outliers
and the range of the rest, and one task replays a key's summaries to find the initial state of every
slice. Only a slice with more outliers than a summary holds has to be folded for that.
"""

import json
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pulseward.functions.sql import is_in
from pulseward.operators.recurrence import (
    RunningStats,
    SegmentSummary,
    SeriesTrackingState,
    advance,
    current,
    outline,
    skip,
)
from pulseward.operators.timeline import (
    IS_LAST_COLUMN,
    IS_FIRST_COLUMN,
    SLICE_COLUMN,
    Batch,
    Timeline,
)
from pulseward.relational import aggregate, project, union_by_name
from pulseward.sources.scratch import materialize

_STATE_SCHEMA = (
    "struct<sample_count bigint, mean double, stddev double, recent array<double>>"
)
_ARROW_STATE_TYPE = pa.struct(
    {
        "sample_count": pa.int64(),
        "mean": pa.float64(),
        "stddev": pa.float64(),
        "recent": pa.list_(pa.float64()),
    }
)

# The initial states of a key's series, serialized as JSON because Spark is slow to convert nested columns to Arrow.
_SEED_COLUMN = "_seed"
_VALUES_PER_STEP = 100_000


def track_series(
    timeline: Timeline,
    values: Sequence[str],
    *,
    keep_state: bool = False,
    carry: bool = False,
) -> Timeline:
    """Compute running statistics for each of the ``values`` columns as a separate series, skipping nulls.

    For a column ``v`` this adds ``v_rate`` (the rounded percent change), ``v_count``, ``v_mean``
    and ``v_stddev``, all null where ``v`` is. Series resume from the seed rows added by
    :func:`with_seed_rows`. ``keep_state`` prepares the result for :func:`get_final_states`.
    ``carry`` forward-fills the series' latest value and its rate, as ``v_current`` and ``v_current_rate``.
    """
    if _SEED_COLUMN not in timeline.rows.columns:
        timeline = timeline.derive(**{_SEED_COLUMN: "string(NULL)"})
    if timeline.is_sliced:
        timeline = _attach_slice_seeds(timeline, _compute_slice_seeds(timeline, values))
    tracked = _fold_series(timeline, values, keep_state=keep_state, carry=carry).where(
        f"{timeline.order[0]} IS NOT NULL"
    )
    return tracked.with_rows(tracked.rows.drop(_SEED_COLUMN))


def with_seed_rows(
    df: DataFrame,
    states_df: DataFrame | None,
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Add a seed row with the stored state for each key in ``df``. Its timestamp is null, so it sorts first."""
    if states_df is None:
        return df
    matched_states_df = states_df.join(
        df.select(*keys).distinct(), list(keys), "left_semi"
    )
    return union_by_name(
        df, project(matched_states_df, *keys, **{_SEED_COLUMN: _seed_json_expr(values)})
    )


def get_final_states(
    tracked_df: DataFrame, keys: Sequence[str], values: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return one row per key, with a ``<v>_state`` to resume each series from and ``extra_aggs`` over the last rows."""
    last_rows_df = tracked_df.where(f"{values[0]}_state IS NOT NULL")
    return aggregate(
        last_rows_df,
        keys,
        **{f"{value}_state": f"max({value}_state)" for value in values},
        **extra_aggs,
    )


def _fold_series(
    timeline: Timeline, values: Sequence[str], *, keep_state: bool, carry: bool = False
) -> Timeline:
    output_types = {
        "count": "bigint",
        "rate": "double",
        "mean": "double",
        "stddev": "double",
    }
    if carry:
        output_types |= {"current": "double", "current_rate": "double"}
    if keep_state:
        output_types["state"] = _STATE_SCHEMA
    output_ddl = ", ".join(
        f"{value}_{suffix} {data_type}"
        for value in values
        for suffix, data_type in output_types.items()
    )
    return timeline.fold(
        partial(_track_batches, tuple(values), keep_state, carry),
        [_SEED_COLUMN, *values],
        output_ddl,
    )


def _seed_json_expr(values: Sequence[str]) -> str:
    return f"to_json(array({', '.join(f'{value}_state' for value in values)}))"


def _deserialize_seed(seed: str | None, num_series: int) -> list[SeriesTrackingState]:
    if seed is None:
        return [SeriesTrackingState()] * num_series
    return [
        SeriesTrackingState(
            s["sample_count"], float(s["mean"]), float(s["stddev"]), s["recent"]
        )
        for s in json.loads(seed)
    ]


def _track_batches(
    values: Sequence[str], keep_state: bool, carry: bool, batches: Iterator[Batch]
) -> Iterator[list[pa.Array]]:
    """Advance every series over each key's segment of a batch. A key can span multiple batches."""
    states = []
    for batch in batches:
        is_first, is_last, *columns = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in (IS_FIRST_COLUMN, IS_LAST_COLUMN, *values)
        )
        is_null = np.isnan(columns)
        stats = np.zeros((len(values), len(RunningStats._fields), len(is_first)))
        final_states = [[None] * len(is_first) for _ in values]
        segment_starts = np.union1d([0], np.flatnonzero(is_first)).tolist()
        initial_values = []
        for start, stop in zip(segment_starts, [*segment_starts[1:], len(is_first)]):
            if is_first[start]:
                states = _deserialize_seed(
                    batch[_SEED_COLUMN][start].as_py(), len(values)
                )
            if carry:
                initial_values.append([current(state) for state in states])
            for series_idx, numbers in enumerate(columns):
                valid_indices = start + np.flatnonzero(~is_null[series_idx, start:stop])
                if len(valid_indices):
                    stats[series_idx][:, valid_indices], states[series_idx] = advance(
                        states[series_idx], numbers[valid_indices]
                    )
                if is_last[stop - 1]:
                    final_states[series_idx][stop - 1] = states[series_idx]
        arrays = []
        for series_idx, ((counts, *float_stats), null_mask) in enumerate(
            zip(stats, is_null)
        ):
            arrays += [
                pa.array(stat, mask=null_mask)
                for stat in (counts.astype(np.int64), *float_stats)
            ]
            if carry:
                arrays += _forward_fill_series(
                    columns[series_idx],
                    float_stats[0],
                    segment_starts,
                    np.array(initial_values)[:, series_idx],
                )
            if keep_state:
                arrays.append(pa.array(final_states[series_idx], _ARROW_STATE_TYPE))
        yield arrays


def _forward_fill_series(
    numbers: np.ndarray,
    rates: np.ndarray,
    segment_starts: list[int],
    initial_values: np.ndarray,
) -> list[pa.Array]:
    """Forward-fill a series and its rates, starting each key's segment from its entry in ``initial_values``."""
    pairs = np.column_stack([numbers, rates])
    is_source = ~np.isnan(numbers)
    pairs[segment_starts] = np.where(
        is_source[segment_starts, None], pairs[segment_starts], initial_values
    )
    is_source[segment_starts] = True
    filled_values, filled_rates = pairs[
        np.maximum.accumulate(np.where(is_source, np.arange(len(pairs)), 0))
    ].T
    return [
        pa.array(column, mask=np.isnan(filled_values))
        for column in (filled_values, filled_rates)
    ]


def _attach_slice_seeds(timeline: Timeline, seeds_df: DataFrame) -> Timeline:
    joined_df = timeline.rows.join(
        broadcast(seeds_df.select(SLICE_COLUMN, "_start")), SLICE_COLUMN, "left"
    )
    seeded = timeline.with_rows(joined_df).derive(
        **{_SEED_COLUMN: f"coalesce(_start, {_SEED_COLUMN})"}
    )
    return seeded.with_rows(seeded.rows.drop("_start"))


def _compute_slice_seeds(timeline: Timeline, values: Sequence[str]) -> DataFrame:
    """Return one row per slice, with its initial state in ``_start``."""
    keys = list(timeline.keys)
    sort_keys = [(name, "ascending") for name in timeline.order]
    folded_end_states: dict[int, str] = {}

    def summarize(table: pa.Table) -> pa.Table:
        return _summarize_slice(table.sort_by(sort_keys), keys, values)

    def propagate_seeds(summaries: pa.Table) -> pa.Table:
        return _propagate_slice_seeds(
            summaries.sort_by(SLICE_COLUMN), len(values), folded_end_states
        )

    hot_df = timeline.hot_rows.select(
        *keys, SLICE_COLUMN, *timeline.order, _SEED_COLUMN, *values
    )
    schema = project(
        hot_df,
        *keys,
        SLICE_COLUMN,
        _SEED_COLUMN,
        _outlines=_SEED_COLUMN,
        _end_if_first=_SEED_COLUMN,
    ).schema
    summaries_df = materialize(
        hot_df.groupBy(SLICE_COLUMN).applyInArrow(summarize, schema), "outlines"
    )
    while True:
        propagated_df = summaries_df.groupBy(*keys).applyInArrow(
            propagate_seeds, f"{SLICE_COLUMN} long, _start string, _stuck boolean"
        )
        seeds_df = materialize(propagated_df, "starts")
        unresolved_ids = [
            row[SLICE_COLUMN] for row in seeds_df.where("_stuck").collect()
        ]
        if not unresolved_ids:
            return seeds_df
        unresolved = _attach_slice_seeds(
            timeline.with_rows(timeline.hot_rows).where(
                is_in(SLICE_COLUMN, unresolved_ids)
            ),
            seeds_df,
        )
        end_states_df = get_final_states(
            _fold_series(unresolved, values, keep_state=True).rows,
            [SLICE_COLUMN],
            values,
        )
        folded_end_states.update(
            project(end_states_df, SLICE_COLUMN, _seed_json_expr(values)).collect()
        )


def _serialize_seed(states: Sequence[SeriesTrackingState]) -> str:
    return json.dumps([state._asdict() for state in states])


def _advance_state(
    state: SeriesTrackingState, numbers: np.ndarray
) -> SeriesTrackingState:
    for offset in range(0, len(numbers), _VALUES_PER_STEP):
        _, state = advance(state, numbers[offset : offset + _VALUES_PER_STEP])
    return state


def _summarize_slice(
    table: pa.Table, keys: list[str], values: Sequence[str]
) -> pa.Table:
    """Return a slice's segment summaries, and its end state if it were the key's first, where no baseline is stable yet."""
    stored_seed = next(iter(table[_SEED_COLUMN].drop_null().to_pylist()), None)
    series = [table[value].drop_null().to_numpy() for value in values]
    initial_states = _deserialize_seed(stored_seed, len(values))
    end_states = list(map(_advance_state, initial_states, series))
    summary = table.select([*keys, SLICE_COLUMN]).slice(0, 1)
    json_columns = {
        _SEED_COLUMN: stored_seed,
        "_outlines": json.dumps(list(map(outline, series))),
        "_end_if_first": _serialize_seed(end_states),
    }
    for name, text in json_columns.items():
        summary = summary.append_column(name, pa.array([text], pa.string()))
    return summary


def _propagate_slice_seeds(
    summaries: pa.Table, num_series: int, folded_end_states: dict[int, str]
) -> pa.Table:
    """Return the seeds of one key's slices, stopping at the first slice whose end state still requires a fold."""
    slice_ids = summaries[SLICE_COLUMN].to_pylist()
    end_states = {
        slice_ids[0]: summaries["_end_if_first"][0].as_py()
    } | folded_end_states
    seeds = [summaries[_SEED_COLUMN][0].as_py()]
    for slice_id, segments_json in zip(slice_ids[:-1], summaries["_outlines"]):
        if slice_id not in end_states:
            segments = (
                SegmentSummary(*fields) for fields in json.loads(segments_json.as_py())
            )
            states = list(map(skip, _deserialize_seed(seeds[-1], num_series), segments))
            if None in states:
                break
            end_states[slice_id] = _serialize_seed(states)
        seeds.append(end_states[slice_id])
    is_unresolved = [False] * (len(seeds) - 1) + [len(seeds) < len(slice_ids)]
    return pa.table(
        {
            SLICE_COLUMN: slice_ids[: len(seeds)],
            "_start": pa.array(seeds, pa.string()),
            "_stuck": is_unresolved,
        }
    )
