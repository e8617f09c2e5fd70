"""Generate alerts from assessed records."""

from pyspark.sql import DataFrame

from pulseward.functions.clinical import (
    history_percent_change,
    classify_risk_level,
    classify_trend,
)
from pulseward.functions.numbers import round_to_tenth
from pulseward.functions.sql import (
    conditional_array,
    literal,
    lookup,
    is_in,
    deterministic_id,
    struct,
)
from pulseward.operators import fusion, records, silencing
from pulseward.operators.records import EVENT_ORDER
from pulseward.operators.timeline import SLICE_COLUMN, Timeline, latest, recent
from pulseward.relational import aggregate, derive, project
from pulseward.sources.scratch import materialize_if_large
from pulseward.vocabulary import (
    DEVIATION_SIGMAS,
    DRIFT_PERCENT,
    HEART_RATE,
    HISTORY_SIZE,
    MIN_SCORE_BY_RISK_LEVEL,
    RAPID_PERCENT,
    REPORT_ORDER,
    SPO2,
    SYS_BP,
    UNKNOWN,
    VITAL_COLUMNS,
)

# Instructions for staff by severity: resuscitate immediately, examine immediately, monitor closely.
SUGGESTED_ACTIONS = {
    "EMERGENCY": "立即抢救！",
    "CRITICAL": "立即检查！",
    "WARNING": "密切观察。",
}

# Dangerous cross-parameter trends, as (heart rate direction, vital that falls at the same time).
CROSS_PATTERNS = {"hr_down_sbp_down": (-1, SYS_BP), "hr_up_spo2_down": (1, SPO2)}

# Threshold for each alert type. The units are, in order: score points, percent, standard deviations, percent.
_THRESHOLDS = {
    "MEWS_THRESHOLD": MIN_SCORE_BY_RISK_LEVEL["WARNING"],
    "TREND_ABNORMAL": RAPID_PERCENT,
    "BASELINE_DEVIATION": DEVIATION_SIGMAS,
    "CROSS_PARAMETER": DRIFT_PERCENT,
}
_FINDING_MESSAGES = {
    "MEWS_THRESHOLD": " is at a raised level",
    "TREND_ABNORMAL": " is changing rapidly",
    "BASELINE_DEVIATION": " is far from the patient's baseline",
    "CROSS_PARAMETER": ": two vital signs are moving together dangerously",
}


def get_primary_cause() -> str:
    """Return SQL for a record's first anomalous vital (default: heart rate), with its value, threshold and trend."""
    when_clauses = " ".join(
        f"WHEN {vital.column}_{flag} THEN {_build_cause(vital.parameter, vital.column, MIN_SCORE_BY_RISK_LEVEL[severity])}"
        for vital in REPORT_ORDER
        for flag, severity in (("rapid", "WARNING"), ("deviates", "CRITICAL"))
    )
    return f"CASE {when_clauses} ELSE {_build_cause(HEART_RATE.parameter, HEART_RATE.column, 0)} END"


def classify_alert_type(by_score: bool = False) -> str:
    """Return SQL for the alert type of an assessed record; see :func:`generate_alerts`."""
    is_threshold = (
        f"total_score >= {MIN_SCORE_BY_RISK_LEVEL['WARNING']}"
        if by_score
        else "anomaly_count > 0"
    )
    return f"IF({is_threshold}, 'MEWS_THRESHOLD', 'TREND_ABNORMAL')"


def generate_alerts(
    assessed: DataFrame, *passthrough_columns: str, type_by_score: bool = False
) -> DataFrame:
    """Generate one alert, with the columns of ``schemas.ALERT_EVENTS``, for every record that isn't stable.

    The first anomaly is the primary cause, and the other anomalous vitals are listed in ``contributing``.
    Consumers expect alerts with anomalies to be ``MEWS_THRESHOLD`` and those without to be
    ``TREND_ABNORMAL``. With ``type_by_score``, the type instead reflects what raised the risk level:
    the score or a trend.
    """
    at_risk = derive(
        assessed.where("risk_level <> 'STABLE'"), cause=get_primary_cause()
    )
    contributing = conditional_array(
        (
            f"({vital.column}_rapid OR {vital.column}_deviates) AND cause.parameter <> '{vital.parameter}'",
            struct(
                parameter=literal(vital.parameter),
                value=vital.column,
                trend=f"{vital.column}_trend",
                deviation_pct=f"{vital.column}_rate",
            ),
        )
        for vital in REPORT_ORDER
    )
    return project(
        at_risk,
        "message_id",
        "trace_id",
        "patient_id",
        "risk_level",
        *passthrough_columns,
        alert_id=deterministic_id("alert", "message_id"),
        ts="event_ts",
        alert_type=classify_alert_type(type_by_score),
        severity="risk_level",
        mews_score="total_score",
        trigger_param="cause.parameter",
        trigger_value="cause.value",
        trigger_threshold="cause.threshold",
        trigger_trend="cause.trend",
        description="concat('Patient ', patient_id, ' is at risk level ', risk_level, ' with MEWS ', total_score)",
        suggested_action=lookup("risk_level", SUGGESTED_ACTIONS),
        vital_snapshot=f"struct({', '.join(VITAL_COLUMNS)})",
        contributing=f"IF(anomaly_count < 2, array(), {contributing})",
    )


def explode_contributors(alerts: DataFrame) -> DataFrame:
    """Return one row per alert and contributing vital, numbered from 1."""
    exploded = project(
        alerts,
        "message_id",
        "patient_id",
        "trigger_param",
        "posexplode(contributing) AS (place, other)",
    )
    return project(
        exploded,
        "message_id",
        "other.parameter",
        "patient_id",
        "trigger_param",
        "place + 1 AS contributor_no",
        "other.value",
        "other.trend",
        "other.deviation_pct",
    )


def detect_cross_patterns(timeline: Timeline) -> DataFrame:
    """Return one row per snapshot and matching cross-parameter pattern. Needs three change rates and no baseline."""
    vitals = (
        HEART_RATE,
        *(paired_vital for _, paired_vital in CROSS_PATTERNS.values()),
    )
    order_columns = (*EVENT_ORDER, SLICE_COLUMN) if timeline.is_sliced else EVENT_ORDER
    readings = records.readings(timeline.rows, *order_columns).where(
        is_in("parameter", (vital.parameter for vital in vitals))
    )
    histories = (
        timeline.with_rows(readings)
        .split_by("parameter")
        .scan(history=recent("value", HISTORY_SIZE))
    )
    rates = aggregate(
        histories.derive(change=history_percent_change("history")).rows,
        ["patient_id", *order_columns],
        **{
            f"{v.column}_rate": f"max({round_to_tenth('change')}) FILTER (WHERE parameter = '{v.parameter}')"
            for v in vitals
        },
    )
    rate_timeline = timeline.with_rows(
        materialize_if_large(rates, "rates") if timeline.is_sliced else rates
    )
    current_rates = rate_timeline.scan(
        **{
            f"{vital.column}_current_rate": latest(f"{vital.column}_rate")
            for vital in vitals
        }
    ).rows
    patterns = conditional_array(
        (
            _matches_pattern(name),
            struct(
                pattern_name=literal(name),
                hr_rate="heart_rate_current_rate",
                other_rate=f"{paired_vital.column}_current_rate",
            ),
        )
        for name, (_, paired_vital) in CROSS_PATTERNS.items()
    )
    matches = project(
        current_rates, "message_id", "patient_id", "event_ts", f"inline({patterns})"
    )
    return project(
        matches,
        "message_id",
        "pattern_name",
        "patient_id",
        "event_ts",
        "hr_rate",
        "other_rate",
    )


def typed_alerts(fused_state: DataFrame) -> DataFrame:
    """Generate score, trend, baseline and cross-parameter alerts, silenced per patient, type and cause.

    All four alert types are computed in one pass over the output of ``diagnostics.assess_fused_state``.
    The alerts have the columns of ``schemas.ALERT_EVENTS`` and include the patient's latest vitals.
    """
    has_high_score = f"{fusion.HAS_REQUIRED_VITALS} AND total_score >= {MIN_SCORE_BY_RISK_LEVEL['WARNING']}"
    rules = [
        (has_high_score, "MEWS_THRESHOLD", "mews", classify_risk_level("total_score")),
        *(
            (f"{vital.column}_rapid", "TREND_ABNORMAL", vital.parameter, "'WARNING'")
            for vital in REPORT_ORDER
        ),
        *(
            (
                f"{vital.column}_deviates",
                "BASELINE_DEVIATION",
                vital.parameter,
                "'CRITICAL'",
            )
            for vital in REPORT_ORDER
        ),
        *(
            (_matches_pattern(name), "CROSS_PARAMETER", name, "'CRITICAL'")
            for name in CROSS_PATTERNS
        ),
    ]
    triggered_rules = conditional_array(
        (
            condition,
            struct(
                alert_type=literal(alert_type), cause=literal(cause), severity=severity
            ),
        )
        for condition, alert_type, cause, severity in rules
    )
    anomaly_clauses = " ".join(
        f"WHEN {v.column}_rapid OR {v.column}_deviates THEN '{v.parameter}'"
        for v in REPORT_ORDER
    )
    candidates = project(
        fused_state,
        "message_id",
        "trace_id",
        "patient_id",
        "event_ts",
        f"inline({triggered_rules})",
        mews_score=f"IF({fusion.HAS_REQUIRED_VITALS}, total_score, NULL)",
        first_anomaly=f"CASE {anomaly_clauses} ELSE '{HEART_RATE.parameter}' END",
        vital_snapshot=f"struct({', '.join(VITAL_COLUMNS)})",
        rates=struct(**{column: f"{column}_current_rate" for column in VITAL_COLUMNS}),
    )

    def get_trigger_field(struct_column: str) -> str:
        when_clauses = " ".join(
            f"WHEN '{vital.parameter}' THEN {struct_column}.{vital.column}"
            for vital in REPORT_ORDER
        )
        return f"CASE trigger_param {when_clauses} END"

    return derive(
        silencing.sent_alerts(
            materialize_if_large(candidates, "typed-alerts"),
            (*silencing.ALERT_TYPE_KEY, "cause"),
            EVENT_ORDER,
        ),
        alert_id=deterministic_id("alert", "message_id", "alert_type", "cause"),
        ts="event_ts",
        risk_level=f"IF(mews_score IS NULL, NULL, {classify_risk_level('mews_score')})",
        trigger_param=f"""CASE alert_type WHEN 'MEWS_THRESHOLD' THEN first_anomaly
                                          WHEN 'CROSS_PARAMETER' THEN '{HEART_RATE.parameter}' ELSE cause END""",
        trigger_value=get_trigger_field("vital_snapshot"),
        trigger_rate=get_trigger_field("rates"),
        trigger_trend=classify_trend("trigger_rate"),
        trigger_threshold=f"double({lookup('alert_type', _THRESHOLDS)})",
        description=f"concat(cause, {lookup('alert_type', _FINDING_MESSAGES)})",
        suggested_action=lookup("severity", SUGGESTED_ACTIONS),
    ).drop("first_anomaly", "rates", "trigger_rate")


def build_signal_loss_alerts(signal_losses: DataFrame) -> DataFrame:
    """Map ``devices.detect_signal_losses`` rows to ``schemas.ALERT_EVENTS``, timestamped at their deadline."""
    null_vitals = struct(**dict.fromkeys(VITAL_COLUMNS, "double(NULL)"))
    return derive(
        signal_losses,
        alert_id=deterministic_id("alert", "event_id", "alert_type"),
        patient_id=f"coalesce(patient_id, '{UNKNOWN}')",
        ts="alert_ts",
        description="concat('Device ', device_id, ' has been silent for twice its reporting period')",
        suggested_action="'Check the device, its sensors and its connection.'",
        vital_snapshot=null_vitals,
        mews_score="int(NULL)",
        **dict.fromkeys(
            ("trace_id", "risk_level", "trigger_param", "trigger_trend"), "string(NULL)"
        ),
        **dict.fromkeys(("trigger_value", "trigger_threshold"), "double(NULL)"),
    )


def _build_cause(parameter: str, column: str, threshold: int) -> str:
    return struct(
        parameter=literal(parameter),
        value=f"coalesce({column}, 0D)",
        threshold=literal(float(threshold)),
        trend=f"coalesce({column}_trend, 'stable')",
    )


def _matches_pattern(pattern_name: str) -> str:
    """Return a SQL predicate: both current rates match the pattern, and the record measured at least one of the two."""
    direction, paired_vital = CROSS_PATTERNS[pattern_name]
    return f"""{direction} * heart_rate_current_rate > {DRIFT_PERCENT}
               AND {paired_vital.column}_current_rate < -{DRIFT_PERCENT}
               AND (heart_rate_rate IS NOT NULL OR {paired_vital.column}_rate IS NOT NULL)"""
