"""Trends that compare each stored measurement with earlier ones in its series."""

from pyspark.sql import DataFrame

from pulseward.functions.clinical import (
    history_percent_change,
    is_rapid_change,
    percent_change,
    classify_trend,
)
from pulseward.functions.numbers import round_to_tenth
from pulseward.functions.times import MINUTE, SECOND, micros_between
from pulseward.operators.points import (
    POINT_KEY,
    SERIES_KEY,
    filter_finite_points,
    build_point_timeline,
)
from pulseward.operators.timeline import Timeline, recent, running_sum, next_non_null
from pulseward.relational import aggregate, project
from pulseward.vocabulary import HISTORY_SIZE


def compute_short_term_trends(vital_points: DataFrame) -> DataFrame:
    """Compute the percent change over each point's last ten values, and its trend after and before rounding."""
    timeline = build_point_timeline(vital_points).scan(
        history=recent("value", HISTORY_SIZE)
    )
    return project(
        timeline.derive(change=history_percent_change("history")).rows,
        *POINT_KEY,
        "value",
        history_size="size(history)",
        change_rate=round_to_tenth("change"),
        trend=classify_trend("change_rate"),
        raw_trend=classify_trend("change"),
    )


def compute_time_window_trends(
    vital_points: DataFrame, seconds: int = 300
) -> DataFrame:
    """Compute each point's change from the oldest point of its series that is at most ``seconds`` older.

    Each point gets a marker row at the start of its window. On a timeline of both, the next point after
    the marker is the oldest in the window, and the points between marker and point make up the window.
    This way a dense series is sliced by row count, and no window is ever collected in memory.
    """
    marker_and_point_expr = f"array(struct(0, unix_micros(ts) - {seconds * SECOND}L), struct(1, unix_micros(ts)))"
    exploded_df = project(
        filter_finite_points(vital_points),
        *POINT_KEY,
        "value",
        "write_id",
        f"inline({marker_and_point_expr}) AS (is_point, micros)",
    )
    timeline = Timeline.of(
        exploded_df, SERIES_KEY, ["micros", "is_point"], version="write_id"
    ).scan(
        number=running_sum("is_point"),
        next_point=next_non_null("IF(is_point = 1, struct(ts, value), NULL)"),
    )
    windowed_df = aggregate(
        timeline.rows,
        [*POINT_KEY, "value"],
        window_points="max(number) - min(number)",
        start_ts="max(next_point.ts) FILTER (WHERE is_point = 0)",
        start_value="max(next_point.value) FILTER (WHERE is_point = 0)",
    )
    elapsed_minutes = f"({micros_between('start_ts', 'ts')} / {MINUTE}D)"
    return project(
        windowed_df,
        *POINT_KEY,
        "value",
        "window_points",
        "start_ts",
        change_pct=percent_change("start_value", "value"),
        change_per_minute=f"IF(window_points > 1, (value - start_value) / {elapsed_minutes}, 0D)",
        abnormal=is_rapid_change("change_pct"),
    )
