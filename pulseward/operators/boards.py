"""Ward and wall dashboards. Each aggregates the stored points to one row per patient before any join."""

from pyspark.sql import DataFrame

from pulseward.functions.clinical import display_band
from pulseward.functions.sql import lookup
from pulseward.functions.times import Period, format_utc_timestamp
from pulseward.operators.history import latest_point_aggs
from pulseward.operators.points import (
    SCORE_DEFAULTS,
    deduplicate_scores,
    union_writes,
    filter_finite_points,
)
from pulseward.relational import aggregate, derive, project, union_by_name
from pulseward.sources.scratch import materialize_if_large
from pulseward.vocabulary import RISK_LEVELS, VITAL_COLUMNS

_LATEST_SCORE = "max(struct(ts, write_id, total_score, risk_level))"
_VITAL_VALUE_EXPRS = {column: f"{column}.value" for column in VITAL_COLUMNS}


def discover_patients(
    vital_points: DataFrame, mews_points: DataFrame, period: Period
) -> DataFrame:
    """Return the patients with data in either store, flagging which stores contain them."""
    return aggregate(
        _filter_displayable_writes(union_writes(vital_points, mews_points), period),
        ["patient_id"],
        has_scores="bool_or(parameter IS NULL)",
        has_vitals="bool_or(parameter IS NOT NULL)",
        first_seen="min(ts)",
        last_seen="max(ts)",
    )


def build_compact_board(writes: DataFrame, period: Period) -> DataFrame:
    """Return each patient's latest score, display band and vitals from the output of ``points.union_writes``."""
    latest_by_patient = aggregate(
        _filter_displayable_writes(writes, period),
        ["patient_id"],
        score=f"{_LATEST_SCORE} FILTER (WHERE parameter IS NULL)",
        **latest_point_aggs(),
    )
    with_defaults = derive(
        project(
            latest_by_patient,
            "patient_id",
            "score.total_score",
            "score.risk_level",
            **_VITAL_VALUE_EXPRS,
        ),
        **SCORE_DEFAULTS,
    )
    return project(
        with_defaults,
        "patient_id",
        "total_score",
        "risk_level",
        f"{display_band('total_score')} AS display_band",
        *VITAL_COLUMNS,
    )


def count_by_risk_level(board: DataFrame) -> DataFrame:
    """Count the patients at each risk level. The four known levels always have a row."""
    levels = board.sparkSession.sql(f"SELECT explode(array{RISK_LEVELS}) AS risk_level")
    counts = aggregate(
        union_by_name(board.select("risk_level", "patient_id"), levels),
        ["risk_level"],
        patients="count(patient_id)",
    )
    rank_expr = lookup(
        "risk_level", {level: rank for rank, level in enumerate(RISK_LEVELS)}
    )
    return project(counts, "risk_level", level_rank=rank_expr, patient_count="patients")


def ward_overview(
    vital_points: DataFrame, mews_points: DataFrame, patients: DataFrame, period: Period
) -> DataFrame:
    """Return each scored patient's ward, bed, latest score and latest vitals.

    If the period has no scores at all (a scoring outage), fall back to listing the patients with
    measurements as stable, with null vitals.
    """
    scores = _filter_displayable_writes(mews_points, period)
    vital_writes = _filter_displayable_writes(
        filter_finite_points(vital_points), period
    )
    if scores.select("patient_id").isEmpty():
        defaults = {
            "total_score": "0",
            "risk_level": "'STABLE'",
            "last_update": "CAST(NULL AS timestamp_ltz)",
        }
        patient_status = derive(
            vital_writes.select("patient_id").distinct(),
            **defaults,
            **dict.fromkeys(VITAL_COLUMNS, "double(NULL)"),
        )
    else:
        latest_by_patient = aggregate(scores, ["patient_id"], score=_LATEST_SCORE).join(
            aggregate(vital_writes, ["patient_id"], **latest_point_aggs()),
            "patient_id",
            "left",
        )
        patient_status = project(
            latest_by_patient,
            "patient_id",
            "score.total_score",
            "score.risk_level",
            last_update="score.ts",
            **_VITAL_VALUE_EXPRS,
        )
    return project(
        derive(patient_status.join(patients, "patient_id", "left"), **SCORE_DEFAULTS),
        "patient_id",
        "ward_id",
        "bed_id",
        "total_score",
        "risk_level",
        "last_update",
        *VITAL_COLUMNS,
    )


def summarize_wards(overview: DataFrame, patients: DataFrame) -> DataFrame:
    """Count patients per ward and risk level, with a row for unassigned patients and a grand total row."""
    unassigned_placeholder = overview.sparkSession.sql("SELECT string(NULL) AS ward_id")
    ward_rows = union_by_name(
        overview.select("ward_id", "risk_level"),
        patients.select("ward_id"),
        unassigned_placeholder,
    )
    with_scope = project(
        ward_rows,
        "ward_id",
        "risk_level",
        scope="explode(array(IF(ward_id IS NULL, 'unassigned', 'ward'), 'all'))",
    )
    return aggregate(
        with_scope,
        ["scope", "IF(scope = 'ward', ward_id, '') AS ward_id"],
        total_patients="count(risk_level)",
        **{level.lower(): f"count_if(risk_level = '{level}')" for level in RISK_LEVELS},
    )


def build_wall_board(
    vital_points: DataFrame,
    mews_points: DataFrame,
    period: Period,
    trend_scores: int = 10,
    trend_reach: int = 10,
) -> DataFrame:
    """Return each patient's latest score and vitals, with the score trend in ``steps``.

    The trend holds the oldest ``trend_scores`` of the latest ``trend_reach`` scores, in chronological order.
    """
    # Spark also applies the row_number limit before the shuffle, which reduces skew from high-volume patients.
    ranked_scores = derive(
        deduplicate_scores(_filter_displayable_writes(mews_points, period)),
        age="row_number() OVER (PARTITION BY patient_id ORDER BY ts DESC)",
    ).where(f"age <= {trend_reach}")
    step_expr = (
        f"struct(ts, right({format_utc_timestamp('ts')}, 8) AS clock, total_score)"
    )
    scores = aggregate(
        ranked_scores,
        ["patient_id"],
        total_score="min_by(total_score, age)",
        risk_level="min_by(risk_level, age)",
        steps=f"slice(sort_array(collect_list({step_expr})), 1, {trend_scores})",
    )
    vitals = aggregate(
        _filter_displayable_writes(filter_finite_points(vital_points), period),
        ["patient_id"],
        **latest_point_aggs(),
    )
    joined = scores.join(vitals, "patient_id", "full")
    return project(
        joined,
        "patient_id",
        **SCORE_DEFAULTS,
        **_VITAL_VALUE_EXPRS,
        steps="coalesce(steps, array())",
    )


def build_wall_display(
    vital_points: DataFrame,
    mews_points: DataFrame,
    period: Period,
    trend_scores: int = 10,
    trend_reach: int = 10,
) -> DataFrame:
    """Return :func:`build_wall_board` rows with the trend as text, plus occupied bed and risk level totals."""
    board = materialize_if_large(
        build_wall_board(vital_points, mews_points, period, trend_scores, trend_reach),
        "board",
    )
    level_counts = aggregate(board, ["risk_level"], patients="count(*)")
    totals = project(
        level_counts,
        totals="map_from_entries(collect_list(struct(risk_level, patients)))",
    )
    return project(
        board.withColumn("totals", totals.scalar()),
        "patient_id",
        "total_score",
        "risk_level",
        *VITAL_COLUMNS,
        score_trend="array_join(transform(steps, step -> concat(step.clock, '=', step.total_score)), ',')",
        level_patients="totals[risk_level]",
        occupied_beds="aggregate(map_values(totals), 0L, (beds, patients) -> beds + patients)",
    )


def _filter_displayable_writes(writes: DataFrame, period: Period) -> DataFrame:
    return writes.where(f"{period.holds()} AND patient_id <> ''")
