"""Operators for the vitals and MEWS time-series stores. Both are write logs where the highest ``write_id`` wins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from pulseward.functions.numbers import is_finite
from pulseward.functions.sql import literal, is_in, struct
from pulseward.operators import records
from pulseward.operators.timeline import Timeline, latest
from pulseward.relational import (
    aggregate,
    derive,
    get_latest_per_key,
    project,
    union_by_name,
)
from pulseward.vocabulary import SCORE_COMPONENTS, VITAL_COLUMNS

SERIES_KEY = ("patient_id", "parameter")
POINT_KEY = (*SERIES_KEY, "ts")
SCORE_KEY = ("patient_id", "ts")

# Defaults for a stored score with a null total or risk level.
SCORE_DEFAULTS = {
    "total_score": "coalesce(total_score, 0)",
    "risk_level": "coalesce(risk_level, 'STABLE')",
}

# Characters that must be stripped or escaped in line protocol tag values.
_TAG_ESCAPES = {"\r": "", "\n": "", ",": r"\,", " ": r"\ ", "=": r"\="}


def filter_finite_points(
    vital_points: DataFrame, parameters: tuple[str, ...] | None = None
) -> DataFrame:
    """Return the writes with a finite value, optionally restricted to ``parameters``."""
    finite_df = vital_points.where(is_finite("value"))
    return (
        finite_df
        if parameters is None
        else finite_df.where(is_in("parameter", parameters))
    )


def deduplicate_points(
    vital_points: DataFrame,
    parameters: tuple[str, ...] | None = None,
    *,
    key: Sequence[str] = POINT_KEY,
) -> DataFrame:
    """Return the latest finite write per patient, parameter and timestamp.

    ``key`` may include extra columns derived from those three, such as a store's partition columns.
    """
    return get_latest_per_key(
        filter_finite_points(vital_points, parameters), key, "write_id"
    )


def deduplicate_scores(mews_points: DataFrame) -> DataFrame:
    """Return the latest score per patient and timestamp, with defaults for a null total or risk level."""
    return derive(
        get_latest_per_key(mews_points, SCORE_KEY, "write_id"), **SCORE_DEFAULTS
    )


def build_point_timeline(vital_points: DataFrame) -> Timeline:
    """Build a timeline of deduplicated points per patient and parameter, ordered by timestamp."""
    writes_df = project(
        filter_finite_points(vital_points), *POINT_KEY, "value", "write_id"
    )
    timeline = Timeline.of(writes_df, SERIES_KEY, ["ts"], version="write_id")
    return timeline.with_rows(timeline.rows.drop("write_id"))


def build_score_timeline(mews_points: DataFrame) -> Timeline:
    """Build a timeline of deduplicated ``total_score`` values per patient, ordered by timestamp."""
    writes_df = project(
        mews_points, *SCORE_KEY, "write_id", total_score=SCORE_DEFAULTS["total_score"]
    )
    timeline = Timeline.of(writes_df, ["patient_id"], ["ts"], version="write_id")
    return timeline.with_rows(timeline.rows.drop("write_id"))


def reading_points(snapshots: DataFrame, later: str = "message_id") -> DataFrame:
    """Convert snapshots with units to one point per reading. The highest ``later`` value breaks timestamp ties.

    Deduplicates before unpivoting, because there are several times fewer snapshots than readings.
    """
    latest_exprs = {
        name: f"max_by({name}, {later}) FILTER (WHERE {column} IS NOT NULL)"
        for column in VITAL_COLUMNS
        for name in (column, f"{column}_unit")
        if name in snapshots.columns
    }
    return records.readings(
        aggregate(snapshots, ["patient_id", "event_ts AS ts"], **latest_exprs), "ts"
    ).selectExpr(*POINT_KEY, f"* EXCEPT ({', '.join(POINT_KEY)})")


def to_score_points(scored_df: DataFrame, later: str = "message_id") -> DataFrame:
    """Convert scored snapshots to score points. The highest ``later`` value breaks timestamp ties."""
    scores_df = project(
        scored_df,
        "patient_id",
        "event_ts AS ts",
        "risk_level",
        "total_score",
        *SCORE_COMPONENTS.values(),
        later,
    )
    return get_latest_per_key(scores_df, SCORE_KEY, later).drop(later)


def union_writes(vital_points: DataFrame, mews_points: DataFrame) -> DataFrame:
    """Union the writes of both stores into one table or stream. Score rows have a null ``parameter``."""
    return union_by_name(
        project(
            filter_finite_points(vital_points),
            "write_id",
            "patient_id",
            "ts",
            "parameter",
            "value",
        ),
        project(
            mews_points, "write_id", "patient_id", "ts", "total_score", "risk_level"
        ),
    )


def with_as_of_score(writes_df: DataFrame) -> DataFrame:
    """Enrich each point in the unioned writes with the patient's latest score as of its timestamp.

    The as-of join runs as a single ordered scan. Scores sort before points with the same timestamp.
    """
    score_struct = struct(ts="ts", total_score="total_score", risk_level="risk_level")
    timeline = Timeline.of(
        writes_df, ["patient_id"], ["ts", "parameter"], version="write_id"
    )
    joined_timeline = timeline.scan(
        score=latest(f"IF(parameter IS NULL, {score_struct}, NULL)")
    ).where("parameter IS NOT NULL")
    flattened_df = project(
        joined_timeline.rows,
        *POINT_KEY,
        "value",
        "score.ts AS score_ts",
        "score.total_score",
        "score.risk_level",
    )
    return derive(flattened_df, **SCORE_DEFAULTS)


def to_line_protocol(vital_points: DataFrame, mews_points: DataFrame) -> DataFrame:
    """Serialize each write to ``line_text``: measurement, tags, fields and a nanosecond timestamp."""
    nanos_expr = "concat(unix_micros(ts), IF(unix_micros(ts) = 0, '', '000'))"
    vital_tags = _tag_exprs(patientId="patient_id", parameter="parameter", unit="unit")
    score_tags = _tag_exprs(patientId="patient_id", riskLevel="risk_level")
    score_fields = {"totalScore": SCORE_DEFAULTS["total_score"]} | SCORE_COMPONENTS
    score_field_exprs = ", ".join(
        f"concat('{name}=', {value}, 'i')" for name, value in score_fields.items()
    )

    def format_lines(
        writes_df: DataFrame, measurement: str, tags: str, fields: str
    ) -> DataFrame:
        line_expr = f"concat_ws(' ', concat_ws(',', '{measurement}', {tags}), concat_ws(',', {fields}), {nanos_expr})"
        return project(
            writes_df,
            measurement=literal(measurement),
            write_id="write_id",
            line_text=line_expr,
        )

    return union_by_name(
        format_lines(
            filter_finite_points(vital_points),
            "vitals",
            vital_tags,
            "concat('value=', string(value))",
        ),
        format_lines(mews_points, "mews", score_tags, score_field_exprs),
    )


def _tag_exprs(**columns: str) -> str:
    """Build ``name=value`` tag expressions with separators escaped. An empty value yields null."""
    tags = []
    for name, value in columns.items():
        for character, replacement in _TAG_ESCAPES.items():
            value = f"replace({value}, {literal(character)}, {literal(replacement)})"
        tags.append(f"nullif(concat('{name}=', {value}), '{name}=')")
    return ", ".join(tags)
