"""SQL expressions for the JSON documents that the jobs publish, and builders for their keyed topic entries."""

from datetime import datetime

from pyspark.sql import DataFrame

from pulseward import schemas
from pulseward.functions.json_text import to_json_line
from pulseward.functions.numbers import finite_or_null, is_finite
from pulseward.functions.sql import conditional_array, literal, struct
from pulseward.functions.times import format_iso_timestamp
from pulseward.operators.diagnostics import anomaly_array_expr
from pulseward.relational import aggregate, derive, with_expensive_column, project
from pulseward.vocabulary import RISK_LEVELS, SCORE_COMPONENTS, VITALS


def entries(
    df: DataFrame, document: str, *headers: str, key: str, ts: str, entry_id: str
) -> DataFrame:
    """Build topic entries (``schemas.TOPIC``) with the ``document`` struct as their JSON value, plus any ``headers``."""
    return project(
        df,
        *headers,
        entry_id=entry_id,
        msg_key=key,
        msg_value=to_json_line(document),
        published_at=ts,
    )


def with_topic_columns(
    df: DataFrame, *, key: str, ts: str, identity: tuple[str, ...]
) -> DataFrame:
    """Add the topic entry columns to flat rows. The document has one camelCase property per column."""
    properties = {}
    for name, dtype in df.dtypes:
        first, *rest = name.split("_")
        properties[first + "".join(map(str.capitalize, rest))] = (
            format_iso_timestamp(name) if dtype == "timestamp" else name
        )
    entry_id = f"xxhash64({', '.join(identity)})"
    return derive(
        df,
        entry_id=entry_id,
        msg_key=key,
        msg_value=to_json_line(struct(**properties)),
        published_at=ts,
    )


def read(entries_df: DataFrame, schema: str) -> DataFrame:
    """Parse each entry's JSON value into a ``document`` column, using the given document schema."""
    return with_expensive_column(
        entries_df, "document", f"from_json(msg_value, {literal(schema)})"
    )


def record_document_expr(
    *, times_as_sent: bool = False, **extra_properties: str
) -> str:
    """Return a SQL expression for a standardized record's document, with any ``extra_properties``.

    ``times_as_sent`` uses the timestamp strings that ``messages.standardize`` preserves, so that an
    unparseable timestamp reaches consumers instead of becoming null.
    """
    source = struct(
        deviceId="source.device_id",
        deviceType="source.device_type",
        deviceModel="source.device_model",
        bedId="source.bed_id",
        wardId="source.ward_id",
    )
    patient = struct(
        patientId="patient.patient_id",
        assignedBedId="patient.assigned_bed_id",
        mrn="patient.mrn",
    )
    observation = struct(
        loincCode="o.loinc_code",
        displayName="o.display_name",
        value=finite_or_null("o.value"),
        unit="o.unit",
        effectiveTimestamp=(
            "o.effective_text"
            if times_as_sent
            else format_iso_timestamp("o.effective_ts")
        ),
        deviceTimestamp=(
            "o.device_text" if times_as_sent else format_iso_timestamp("o.device_ts")
        ),
        status="o.status",
        bodySite="o.body_site",
        method="o.method",
    )
    quality = struct(
        signalQuality="processing.data_quality.signal_quality",
        artifactsDetected="processing.data_quality.artifacts_detected",
        signalLost="processing.data_quality.signal_lost",
    )
    processing = struct(
        receivedAt=format_iso_timestamp("processing.received_at"),
        processingLatencyMs=finite_or_null("processing.latency_ms"),
        validationStatus="processing.validation_status",
        dataQuality=f"IF(processing.data_quality IS NULL, NULL, {quality})",
    )
    return struct(
        schemaVersion="schema_version",
        messageId="message_id",
        traceId="trace_id",
        source=f"IF(source IS NULL, NULL, {source})",
        patient=f"IF(patient IS NULL, NULL, {patient})",
        observations=f"transform(observations, o -> IF(o IS NULL, NULL, {observation}))",
        processing=f"IF(processing IS NULL, NULL, {processing})",
        **extra_properties,
    )


def diagnostic_entries(
    assessed: DataFrame, entry_id: str = "xxhash64(message_id)"
) -> DataFrame:
    """Build a diagnostic entry for each assessed snapshot, keyed by patient. Requires the unit columns."""
    vitals = conditional_array(
        (
            f"{vital.column} IS NOT NULL",
            struct(
                key=literal(vital.parameter),
                value=struct(
                    value=vital.column,
                    unit=f"{vital.column}_unit",
                    trend=f"{vital.column}_trend",
                    changeRate=f"{vital.column}_rate",
                    isAnomalous=f"{vital.column}_rapid",
                ),
            ),
        )
        for vital in VITALS
    )
    anomaly = struct(
        parameter="a.parameter",
        type="a.anomaly_type",
        severity="a.severity",
        description="a.description",
        details=struct(changeRate="a.change_rate"),
    )
    document = struct(
        schemaVersion=literal(schemas.DIAGNOSTIC_VERSION),
        messageId="message_id",
        traceId="trace_id",
        patientId="patient_id",
        timestamp="_time",
        windowStart="_time",
        windowEnd="_time",
        vitals=f"map_from_entries({vitals})",
        mews=struct(
            totalScore="total_score",
            components=struct(**SCORE_COMPONENTS),
            riskLevel="risk_level",
        ),
        anomalies=f"transform({anomaly_array_expr()}, a -> {anomaly})",
        activeDevices=(
            "device_ids"
            if "device_ids" in assessed.columns
            else "array_compact(array(device_id))"
        ),
        dataQuality=struct(
            overall="'good'", signalLost="false", artifactsDetected="false"
        ),
    )
    timestamped_df = derive(assessed, _time=format_iso_timestamp("event_ts"))
    return entries(
        timestamped_df, document, key="patient_id", ts="event_ts", entry_id=entry_id
    )


def alert_entries(alerts: DataFrame, *headers: str) -> DataFrame:
    """Build an entry for each alert, keyed by patient. Includes ``updated`` and ``withdrawn`` if those columns exist."""
    primary = struct(
        parameter="trigger_param",
        value=finite_or_null("trigger_value"),
        threshold=finite_or_null("trigger_threshold"),
        trend="trigger_trend",
    )
    contributor = struct(
        parameter="c.parameter",
        value="c.value",
        trend="c.trend",
        deviationPercent="c.deviation_pct",
    )
    contributing = (
        f"transform(contributing, c -> {contributor})"
        if "contributing" in alerts.columns
        else "array()"
    )
    document = struct(
        alertId="alert_id",
        traceId="trace_id",
        patientId="patient_id",
        timestamp="_time",
        type="alert_type",
        severity="severity",
        mewsScore="mews_score",
        riskLevel="risk_level",
        trigger=struct(primary=primary, contributing=contributing),
        description="description",
        suggestedAction="suggested_action",
        vitalSnapshot=snapshot_map_expr(),
        windowStart="_time",
        windowEnd="_time",
        **{flag: flag for flag in ("updated", "withdrawn") if flag in alerts.columns},
    )
    timestamped_df = derive(alerts, _time=format_iso_timestamp("ts"))
    return entries(
        timestamped_df,
        document,
        *headers,
        key="patient_id",
        ts="ts",
        entry_id="xxhash64(alert_id)",
    )


def build_ward_entries(
    board: DataFrame, patients: DataFrame, as_of: datetime, total_beds: int
) -> DataFrame:
    """Build a display entry for each ward in ``patients``, keyed by ward, from ``boards.build_wall_board`` output."""
    patient_card = struct(
        patientId="patient_id",
        bedId="bed_id",
        riskLevel="risk_level",
        mewsScore="total_score",
        vitals=struct(**{vital.parameter: vital.column for vital in VITALS}),
        mewsTrend=f"transform(steps, step -> {struct(t='step.clock', s='step.total_score')})",
    )
    wards_df = aggregate(
        patients.join(board, "patient_id", "left"),
        ["ward_id"],
        cards=f"sort_array(collect_list({patient_card}) FILTER (WHERE risk_level IS NOT NULL))",
        summary=struct(
            **{level: f"count_if(risk_level = '{level}')" for level in RISK_LEVELS}
        ),
    )
    as_of_expr = literal(as_of)
    document = struct(
        wardId="ward_id",
        timestamp=format_iso_timestamp(as_of_expr),
        totalBeds=literal(total_beds),
        occupiedBeds="size(cards)",
        summary="summary",
        patients="cards",
    )
    return entries(
        wards_df,
        document,
        key="ward_id",
        ts=as_of_expr,
        entry_id=f"xxhash64(ward_id, {as_of_expr})",
    )


def snapshot_map_expr() -> str:
    """Return a SQL expression for an alert's ``vital_snapshot`` as a map from parameter to finite value."""
    map_entries = conditional_array(
        (
            is_finite(f"vital_snapshot.{vital.column}"),
            struct(
                key=literal(vital.parameter), value=f"vital_snapshot.{vital.column}"
            ),
        )
        for vital in VITALS
    )
    return f"map_from_entries({map_entries})"
