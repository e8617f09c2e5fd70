"""The collector's rules for device messages: parse, validate, normalize, enrich and route.

Every step is a row-wise transformation, so none requires a shuffle.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from pulseward import schemas
from pulseward.functions.clinical import plausible_range
from pulseward.functions.json_text import is_number, to_json_line, parse_json_object
from pulseward.functions.numbers import parse_decimal
from pulseward.functions.sql import (
    conditional_array,
    literal,
    lookup,
    matches,
    is_in,
    deterministic_id,
    struct,
)
from pulseward.functions.times import (
    MILLISECOND,
    floor_timestamp,
    format_iso_timestamp,
    parse_iso_timestamp,
)
from pulseward.operators.timeline import Timeline, preceding_max
from pulseward.relational import aggregate, derive, with_expensive_column, project
from pulseward.sources.scratch import materialize_if_large
from pulseward.sources.tables import repartition_if_small
from pulseward.vocabulary import SPO2, UNKNOWN, VITALS, Limits

# Output topic names, the default device model, and the supported message types.
RECORD_TOPIC = "standardized.vitals"
DEAD_LETTER_TOPIC = "dead.letter.queue"
DEFAULT_DEVICE_MODEL = "Simulator-v1.0"
MESSAGE_TYPES = ("auth", "vitals", "disconnect")

# Standard units mapped to their case-insensitive aliases.
UNIT_ALIASES = {
    "/min": ("bpm", "beats/min", "beats per minute", "breaths/min"),
    "°C": ("celsius",),
}


def parse_headers(frames: DataFrame) -> DataFrame:
    """Parse the header of ``payload`` into ``message``, which is null unless the payload is exactly one JSON object."""
    return with_expensive_column(
        repartition_if_small(frames),
        "message",
        parse_json_object("payload", schemas.MESSAGE_HEADER),
    )


def parse_messages(
    frames: DataFrame, unit_aliases: Mapping[str, Sequence[str]] = UNIT_ALIASES
) -> DataFrame:
    """Add each message's ``verdict``, and its ``observations`` with defaults and standard units.

    The verdict is the first match among ``invalid_json``, ``unsupported_type``,
    ``missing_field`` and ``bad_value``, otherwise ``ok``.
    """
    # A missing value defaults to 0. A JSON null, or anything but a number or a decimal string, is invalid.
    value = f"""CASE WHEN o IS NULL THEN NULL
                     WHEN o.value IS NULL THEN 0D
                     WHEN {is_number("o.value")} THEN try_cast(o.value AS double)
                     ELSE {parse_decimal("try_cast(o.value AS string)")} END"""
    observation = struct(
        loinc_code="coalesce(o.code, '')",
        display_name="coalesce(o.name, '')",
        value=value,
        unit=_standard_unit_expr("o.unit", unit_aliases),
        device_text="nullif(o.deviceTimestamp, '')",
    )
    full_message = parse_json_object(
        "payload", f"{schemas.MESSAGE_HEADER}, {schemas.MESSAGE_OBSERVATIONS}"
    )
    # Header fields accept any JSON value. So if the header parses but the full message
    # doesn't, the observations must be what violates the schema.
    header = coalesce(
        col("_whole").dropFields("observations"),
        F.expr(parse_json_object("payload", schemas.MESSAGE_HEADER)),
    )
    parsed_df = derive(
        with_expensive_column(
            repartition_if_small(frames), "_whole", full_message
        ).withColumn("message", header),
        observations=f"transform(coalesce(_whole.observations, array()), o -> {observation})",
    )
    verdict = """CASE
        WHEN message IS NULL THEN 'invalid_json'
        WHEN NOT message.type <=> 'vitals' THEN 'unsupported_type'
        WHEN (message.deviceId <> '' AND message.deviceType <> '' AND message.patientId <> '') IS NOT TRUE
            THEN 'missing_field'
        WHEN _whole IS NULL OR exists(observations, o -> o.value IS NULL) THEN 'bad_value'
        ELSE 'ok' END"""
    return with_expensive_column(parsed_df, "verdict", verdict).drop("_whole")


def get_valid_messages(frames: DataFrame) -> DataFrame:
    """Return the parsed messages whose verdict is ``ok``."""
    return parse_messages(frames).where("verdict = 'ok'")


def observations(parsed_df: DataFrame) -> DataFrame:
    """Explode to one row per observation, with its index ``obs_no`` and the ``parameter`` for its LOINC code."""
    exploded_df = project(
        parsed_df, "* EXCEPT (observations)", "posexplode(observations) AS (obs_no, o)"
    )
    parameter = lookup(
        "o.loinc_code", {vital.loinc_code: vital.parameter for vital in VITALS}
    )
    return project(
        exploded_df,
        "* EXCEPT (o)",
        "o.*",
        patient_id="message.patientId",
        parameter=parameter,
    )


def with_timestamps(parsed_df: DataFrame, *, ignore_offsets: bool = False) -> DataFrame:
    """Add the message's timestamp as ``event_ts`` and as a ``normalized`` string, and its ``latency_ms``.

    A missing timestamp defaults to the arrival time; an unparseable one is kept as a string. ``ignore_offsets``
    interprets the wall-clock time as UTC, for devices that label UTC with a local offset.
    """
    raw_ts = "message.timestamp"
    cleaned_ts = (
        rf"regexp_replace({raw_ts}, r'[+-]\d\d:\d\d\z', '')"
        if ignore_offsets
        else raw_ts
    )
    is_missing = f"coalesce({raw_ts}, '') = ''"
    latency = "greatest(unix_millis(received_at) - unix_millis(event_ts), 0)"
    return derive(
        parsed_df,
        event_ts=f"IF({is_missing}, {floor_timestamp('received_at', MILLISECOND)}, {parse_iso_timestamp(cleaned_ts)})",
        ts_state=f"CASE WHEN {is_missing} THEN 'defaulted' WHEN event_ts IS NULL THEN 'unparsed' ELSE 'parsed' END",
        normalized=_normalized_timestamp_expr(raw_ts, "event_ts"),
        latency_ms=f"double(IF(size(observations) > 0, {latency}, 0))",
    )


def standardize(
    parsed_df: DataFrame,
    id_columns: Sequence[str],
    limits: Limits | None = None,
    *,
    ignore_offsets: bool = False,
) -> DataFrame:
    """Add the columns of a standardized record (``schemas.VITAL_RECORDS``) to parsed messages.

    Ids are derived from ``id_columns`` and the arrival time, so they are deterministic across reruns.
    Observations also keep their timestamps as strings. Rejected messages get null ids, event time and processing.
    """
    out_of_range, signal_lost = _validation_conditions("o", limits)
    validated_df = derive(
        with_timestamps(parsed_df, ignore_offsets=ignore_offsets),
        _status=f"""CASE WHEN exists(observations, o -> {out_of_range}) THEN 'failed'
                         WHEN exists(observations, o -> {signal_lost}) THEN 'warning' ELSE 'passed' END""",
        _poor="exists(observations, o -> o.value = 0)",
        _device_times=f"transform(observations, o -> {parse_iso_timestamp('o.device_text')})",
    )
    observation = struct(
        loinc_code="o.loinc_code",
        display_name="o.display_name",
        value="o.value",
        unit="o.unit",
        effective_ts="event_ts",
        device_ts="IF(o.device_text IS NULL, event_ts, device_ts)",
        status="'final'",
        body_site="string(NULL)",
        method="string(NULL)",
        effective_text="normalized",
        device_text=f"coalesce({_normalized_timestamp_expr('o.device_text', 'device_ts')}, normalized)",
    )
    source = struct(
        device_id="message.deviceId",
        device_type="message.deviceType",
        device_model=f"coalesce(message.deviceModel, '{DEFAULT_DEVICE_MODEL}')",
        bed_id="string(NULL)",
        ward_id="string(NULL)",
    )
    quality = struct(
        signal_quality="IF(_poor, 'poor', 'good')",
        artifacts_detected="_poor",
        signal_lost="_poor",
    )
    record_exprs = {
        "message_id": deterministic_id("msg", *id_columns, "unix_micros(received_at)"),
        "trace_id": deterministic_id("trace", *id_columns, "unix_micros(received_at)"),
        "event_ts": "event_ts",
        "source": source,
        "patient": struct(
            patient_id="message.patientId",
            assigned_bed_id="string(NULL)",
            mrn="string(NULL)",
        ),
        "observations": f"zip_with(observations, _device_times, (o, device_ts) -> {observation})",
        "processing": struct(
            received_at="received_at",
            latency_ms="latency_ms",
            validation_status="_status",
            data_quality=quality,
        ),
    }
    return derive(
        validated_df,
        schema_version=literal(schemas.RECORD_VERSION),
        published_at="received_at",
        **{
            name: f"IF(verdict = 'ok', {expr}, NULL)"
            for name, expr in record_exprs.items()
        },
    ).drop("_status", "_poor", "_device_times", "latency_ms", "ts_state", "normalized")


def route(
    frames: DataFrame, id_columns: Sequence[str], limits: Limits | None = None
) -> DataFrame:
    """Run all the rules, and add each message's ``outcome``, ``topic``, ``dlq_reason`` and ``msg_key``."""
    return derive(
        standardize(parse_messages(frames), id_columns, limits),
        outcome="coalesce(processing.validation_status, verdict)",
        dlq_reason="CASE WHEN verdict <> 'ok' THEN verdict WHEN outcome = 'failed' THEN 'validation_failed' END",
        topic=f"IF(dlq_reason IS NULL, '{RECORD_TOPIC}', '{DEAD_LETTER_TOPIC}')",
        msg_key=f"coalesce(message.patientId, '{UNKNOWN}')",
        device_id="message.deviceId",
        device_type="message.deviceType",
    ).drop("message")


def restore_payloads(dead_letters: DataFrame) -> DataFrame:
    """Add the ``payload`` of each dead-letter entry, whether it holds a raw payload or a failed record.

    A failed record is converted back to a message that yields the same record when reprocessed.
    """
    # A null value in the document means that the number overflowed a double.
    value = "coalesce(CAST(o.value AS variant), CAST(repeat('9', 400) AS variant))"
    observation = struct(
        code="o.loincCode",
        name="o.displayName",
        value=value,
        unit="o.unit",
        deviceTimestamp="o.deviceTimestamp",
    )
    message = struct(
        type="'vitals'",
        **{
            name: f"_letter.source.{name}"
            for name in ("deviceId", "deviceType", "deviceModel")
        },
        patientId="_letter.patient.patientId",
        timestamp="get(_letter.observations, 0).effectiveTimestamp",
        observations=f"transform(_letter.observations, o -> {observation})",
    )
    combined_schema = literal(f"{schemas.RECORD_CORE}, rawPayload string")
    parsed_df = with_expensive_column(
        dead_letters, "_letter", f"from_json(msg_value, {combined_schema})"
    )
    payload = (
        f"IF(_letter.messageId IS NULL, _letter.rawPayload, {to_json_line(message)})"
    )
    return derive(parsed_df, payload=payload).drop("_letter")


def findings(frames: DataFrame) -> DataFrame:
    """Return one row for each rejected message and for each validation rule that an observation violates."""
    exploded_df = project(
        parse_messages(frames),
        "frame_id",
        "received_at",
        "verdict",
        "message.patientId AS patient_id",
        "posexplode_outer(IF(verdict = 'ok', observations, NULL)) AS (obs_no, o)",
    )
    low, high = plausible_range("o.loinc_code")
    out_of_range, signal_lost = _validation_conditions("o")
    rules = (
        (
            "verdict <> 'ok'",
            "verdict",
            "failed",
            "concat('Message rejected: ', replace(verdict, '_', ' '))",
        ),
        (
            out_of_range,
            "'out_of_range'",
            "failed",
            f"concat('Value ', o.value, ' of ', o.loinc_code, ' is outside ', {low}, ' to ', {high})",
        ),
        (
            f"o.loinc_code = '{SPO2.loinc_code}' AND o.value > 100",
            "'spo2_above_100'",
            "failed",
            "concat('Oxygen saturation of ', o.value, '% is impossible')",
        ),
        (
            signal_lost,
            "'signal_loss'",
            "warning",
            "'Oxygen saturation is 0; the probe may have come off'",
        ),
    )
    violations = conditional_array(
        (
            condition,
            struct(
                finding=finding, severity=literal(severity), description=description
            ),
        )
        for condition, finding, severity, description in rules
    )
    return project(
        exploded_df,
        "frame_id",
        "received_at",
        f"inline({violations})",
        obs_no="coalesce(obs_no, -1)",
        patient_id="IF(verdict = 'ok', patient_id, NULL)",
        loinc_code="o.loinc_code",
        value="o.value",
    )


def extract_device_events(frames: DataFrame) -> DataFrame:
    """Return the login, vitals and disconnect events that have a device id, without validating observations."""
    events_df = parse_headers(frames).where(
        f"{is_in('message.type', MESSAGE_TYPES)} AND message.deviceId <> ''"
    )
    return project(
        events_df,
        "frame_id",
        "conn_id",
        event_kind="message.type",
        device_id="message.deviceId",
        device_type="nullif(message.deviceType, '')",
        patient_id="nullif(message.patientId, '')",
        reason="IF(message.type = 'disconnect', message.reason, NULL)",
        ts="received_at",
    )


def sequence_gaps(frames: DataFrame) -> DataFrame:
    """Count the missing, resent and out-of-order messages of each connection from their sequence numbers."""
    sequence_number = "try_cast(sent AS bigint)"
    is_integer = f"{is_number('sent')} AND {sequence_number} = try_cast(sent AS double)"
    # Not every JSON value fits a variant, so parse the sequence number separately to keep it from affecting the verdict.
    messages_df = with_expensive_column(
        get_valid_messages(frames),
        "sent",
        "from_json(payload, 'sequence variant').sequence",
    )
    sequenced_df = messages_df.where(
        f"{is_integer} AND {sequence_number} BETWEEN 0 AND {2**62}"
    )
    projected_df = materialize_if_large(
        project(
            sequenced_df, "conn_id", "received_at", "frame_id", number=sequence_number
        ),
        "sequences",
    )
    timeline = Timeline.of(projected_df, ["conn_id"], ["received_at", "frame_id"]).scan(
        highest=preceding_max("number")
    )
    return aggregate(
        timeline.result(),
        ["conn_id"],
        messages="count(*)",
        first_sequence="min(number)",
        last_sequence="max(number)",
        resent="count(*) - count(DISTINCT number)",
        missing="max(number) - min(number) + 1 - count(DISTINCT number)",
        out_of_order="count_if(number < highest)",
    )


def _validation_conditions(
    observation: str, limits: Limits | None = None
) -> tuple[str, str]:
    """Return the out-of-range and signal-loss SQL predicates for an observation."""
    low, high = plausible_range(f"{observation}.loinc_code", limits)
    return (
        f"{observation}.value < {low} OR {observation}.value > {high}",
        f"{observation}.loinc_code = '{SPO2.loinc_code}' AND {observation}.value = 0",
    )


def _standard_unit_expr(unit: str, unit_aliases: Mapping[str, Sequence[str]]) -> str:
    when_clauses = " ".join(
        f"WHEN {matches(unit, '(?i)' + '|'.join(map(re.escape, aliases)))} THEN {literal(standard_unit)}"
        for standard_unit, aliases in unit_aliases.items()
    )
    return f"CASE {when_clauses} ELSE coalesce({unit}, '') END"


def _normalized_timestamp_expr(raw_ts: str, parsed_ts: str) -> str:
    """Format a timestamp as a UTC string. Input that is unparseable or already ends in Z is left unchanged."""
    return f"IF({parsed_ts} IS NULL OR endswith({raw_ts}, 'Z'), {raw_ts}, {format_iso_timestamp(parsed_ts)})"
