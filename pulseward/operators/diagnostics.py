"""Per-record assessment: score, trends, anomalies and the final risk level."""

from pyspark.sql import DataFrame

from pulseward.functions.clinical import (
    deviates,
    is_rapid_change,
    escalate_risk_level,
    classify_risk_level,
    classify_trend,
)
from pulseward.functions.sql import conditional_array, literal, struct
from pulseward.operators import scoring, tracking
from pulseward.operators.timeline import Timeline
from pulseward.relational import derive, project
from pulseward.vocabulary import HISTORY_SIZE, REPORT_ORDER, VITAL_COLUMNS

# Minimum total score at which a baseline deviation raises the escalated level.
ESCALATION_MIN_SCORE = 3


def assess(timeline: Timeline, *, keep_state: bool = False) -> DataFrame:
    """Assess each snapshot's own readings against the patient's earlier readings."""
    return classify(
        tracking.track_series(timeline, VITAL_COLUMNS, keep_state=keep_state).result()
    )


def assess_fused_state(timeline: Timeline) -> DataFrame:
    """Assess the patient's fused state at each record.

    The score uses the latest value of every vital, and ``<column>_current_rate`` is the change rate
    of that value. Anomalies still come from the record's own readings, so a forward-filled value
    never counts twice. Rows that don't yet satisfy ``fusion.HAS_REQUIRED_VITALS`` are included.
    """
    tracked_df = (
        tracking.track_series(timeline, VITAL_COLUMNS, carry=True)
        .result()
        .drop(*VITAL_COLUMNS)
    )
    return classify(
        tracked_df.withColumnsRenamed(
            {f"{column}_current": column for column in VITAL_COLUMNS}
        )
    )


def assess_without_history(snapshots: DataFrame) -> DataFrame:
    """Assess snapshots by their score alone: every trend is stable and nothing is anomalous."""
    default_stats = {"rate": "0D", "count": "0L", "mean": "0D", "stddev": "0D"}
    return classify(
        derive(
            snapshots,
            **{
                f"{column}_{stat}": default
                for column in VITAL_COLUMNS
                for stat, default in default_stats.items()
            },
        )
    )


def classify(tracked_df: DataFrame) -> DataFrame:
    """Add the score, each vital's ``_trend``, ``_rapid`` and ``_deviates``, and the risk levels.

    A rapid change raises a stable ``risk_level`` to a warning. A baseline deviation doesn't change
    ``risk_level``, but raises ``escalated_level`` one level above it.
    """
    indicator_exprs = {}
    for column in VITAL_COLUMNS:
        indicator_exprs[f"{column}_trend"] = classify_trend(f"{column}_rate")
        indicator_exprs[f"{column}_rapid"] = (
            f"{is_rapid_change(f'{column}_rate')} IS TRUE"
        )
        indicator_exprs[f"{column}_deviates"] = deviates(
            column, f"{column}_count", f"{column}_mean", f"{column}_stddev"
        )
    flagged_df = derive(
        scoring.score(tracked_df).drop("risk_level"),
        **indicator_exprs,
        rapid_changes=_count_flagged_vitals_expr("rapid"),
        deviations=_count_flagged_vitals_expr("deviates"),
    )
    should_escalate = f"deviations > 0 AND total_score >= {ESCALATION_MIN_SCORE}"
    return derive(
        flagged_df,
        anomaly_count="rapid_changes + deviations",
        risk_level=classify_risk_level(
            "total_score", otherwise="IF(rapid_changes > 0, 'WARNING', 'STABLE')"
        ),
        escalated_level=f"IF({should_escalate}, {escalate_risk_level('risk_level')}, risk_level)",
    )


def anomaly_array_expr() -> str:
    """Return a SQL expression for the array of an assessed row's anomalies, in reporting order."""
    candidates = []
    for vital in REPORT_ORDER:
        name, column = vital.parameter, vital.column
        rules = (
            (
                f"{column}_rapid",
                "rapid_change",
                "WARNING",
                f"concat('{name} changed by ', {column}_rate, '% within {HISTORY_SIZE} readings')",
            ),
            (
                f"{column}_deviates",
                "baseline_deviation",
                "CRITICAL",
                f"concat('{name} of ', {column}, ' is far from its baseline ', {column}_mean, ' ± ', {column}_stddev)",
            ),
        )
        for condition, anomaly_type, severity, description in rules:
            anomaly = struct(
                parameter=literal(name),
                anomaly_type=literal(anomaly_type),
                severity=literal(severity),
                value=column,
                change_rate=f"{column}_rate",
                description=description,
            )
            candidates.append((condition, anomaly))
    return f"IF(anomaly_count = 0, array(), {conditional_array(candidates)})"


def explode_anomalies(assessed: DataFrame) -> DataFrame:
    """Return one row per anomaly, numbered from 1 within its record."""
    exploded_df = project(
        assessed,
        "message_id",
        "patient_id",
        f"posexplode({anomaly_array_expr()}) AS (place, anomaly)",
    )
    return project(
        exploded_df, "message_id", "place + 1 AS anomaly_no", "patient_id", "anomaly.*"
    )


def _count_flagged_vitals_expr(flag: str) -> str:
    """Return a SQL expression that counts the vitals whose ``<column>_<flag>`` is true.

    The lambda also breaks whole-stage code generation here. If fused with the adjacent operators,
    this projection becomes a single method that is too large for the JIT compiler.
    """
    return f"size(filter(array({', '.join(f'{column}_{flag}' for column in VITAL_COLUMNS)}), shown -> shown))"
