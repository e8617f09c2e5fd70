"""Parse standardized records from the topic and flatten them to one column per vital sign."""

from pyspark.sql import DataFrame

from pulseward import schemas
from pulseward.functions.json_text import parse_json_object
from pulseward.functions.numbers import is_finite
from pulseward.functions.sql import conditional_array, literal, is_in, struct
from pulseward.functions.times import parse_iso_timestamp
from pulseward.operators.timeline import Timeline, running_sum
from pulseward.relational import aggregate, derive, with_expensive_column, project
from pulseward.sources.scratch import materialize_if_large
from pulseward.sources.tables import repartition_if_small
from pulseward.vocabulary import UNKNOWN, VITALS

EVENT_ORDER = ("event_ts", "message_id")
ARRIVAL_ORDER = ("published_at", "message_id")
PATIENT_ID_EXPR = f"coalesce(patient.patient_id, '{UNKNOWN}')"

# Allowed values for the enum fields of the record schema.
ALLOWED_VALUES = {
    "device_type": ("Monitor", "TempSensor"),
    "validation_status": ("passed", "warning", "failed"),
    "signal_quality": ("good", "fair", "poor"),
    "schema_version": (schemas.RECORD_VERSION,),
    "status": ("final", "interim", "amended"),
    "loinc_code": tuple(vital.loinc_code for vital in VITALS),
}


def parse_entries(entries: DataFrame, *, device_times: bool = True) -> DataFrame:
    """Parse topic entries, adding ``read_state`` and the record columns, which are populated when it is ``ok``.

    An entry is ``empty`` if it has no payload. It is ``malformed`` unless it is a single JSON object with
    a message ID, objects and arrays matching the schema, and numeric values. Neither state fails the job.
    Spark can't prune unused fields inside an array, so jobs that use arrival time should disable
    ``device_times``, which leaves both timestamps of each observation null.
    """
    # Read the processing fields as strings first, so a type mismatch doesn't invalidate the whole record.
    processing_schema = """processing struct<receivedAt string, processingLatencyMs string, validationStatus string,
                                   dataQuality string>"""
    parsed_df = with_expensive_column(
        repartition_if_small(entries),
        "_record",
        parse_json_object("msg_value", f"{schemas.RECORD_CORE}, {processing_schema}"),
    )
    is_valid = "_record.messageId IS NOT NULL AND exists(_record.observations, o -> o IS NULL) IS NOT TRUE"
    classified_df = derive(
        parsed_df,
        read_state=f"CASE WHEN {is_valid} THEN 'ok' WHEN msg_value <> '' THEN 'malformed' ELSE 'empty' END",
        r="IF(read_state = 'ok', _record, NULL)",
    )
    return project(
        classified_df, "* EXCEPT (_record, r)", **_record_column_exprs(device_times)
    )


def _record_column_exprs(device_times: bool) -> dict[str, str]:
    """Return the expressions that map the parsed document ``r`` to the stored record columns."""
    source = struct(
        device_id="r.source.deviceId",
        device_type="r.source.deviceType",
        device_model="r.source.deviceModel",
        bed_id="r.source.bedId",
        ward_id="r.source.wardId",
    )
    patient = struct(
        patient_id="r.patient.patientId",
        assigned_bed_id="r.patient.assignedBedId",
        mrn="r.patient.mrn",
    )
    observation = struct(
        loinc_code="o.loincCode",
        display_name="o.displayName",
        value="o.value",
        unit="o.unit",
        effective_ts=(
            parse_iso_timestamp("o.effectiveTimestamp")
            if device_times
            else "timestamp(NULL)"
        ),
        device_ts=(
            parse_iso_timestamp("o.deviceTimestamp")
            if device_times
            else "timestamp(NULL)"
        ),
        status="o.status",
        body_site="o.bodySite",
        method="o.method",
    )
    quality_schema = (
        "struct<signal_quality string, artifacts_detected boolean, signal_lost boolean>"
    )
    processing = struct(
        received_at=parse_iso_timestamp("r.processing.receivedAt"),
        latency_ms="try_cast(r.processing.processingLatencyMs AS double)",
        validation_status="r.processing.validationStatus",
        data_quality=f"CAST(from_json(r.processing.dataQuality, '{schemas.DATA_QUALITY}') AS {quality_schema})",
    )
    return {
        "message_id": "r.messageId",
        "trace_id": "r.traceId",
        "schema_version": "r.schemaVersion",
        "source": f"IF(r.source IS NULL, NULL, {source})",
        "patient": f"IF(r.patient IS NULL, NULL, {patient})",
        "observations": f"transform(r.observations, o -> {observation})",
        "processing": f"IF(r.processing IS NULL, NULL, {processing})",
    }


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by ``message_id``. Select the needed columns first to minimize the shuffle."""
    return df.dropDuplicates(["message_id"])


def with_patient_and_time(records: DataFrame) -> DataFrame:
    """Add ``patient_id`` and ``event_ts``, the earliest observation time with arrival time as the fallback."""
    return derive(
        records,
        patient_id=PATIENT_ID_EXPR,
        event_ts="coalesce(array_min(observations.effective_ts), published_at)",
    )


def to_snapshots(
    records: DataFrame, *extra_columns: str, units: bool = False
) -> DataFrame:
    """Flatten each record to one column per vital sign, holding its reading or null.

    The reading is the last observation with the vital's LOINC code and a finite value. With ``units``,
    each vital also gets a ``<column>_unit`` column. Does not deduplicate.
    """
    # Extract the array fields in a separate projection so the scan can prune the other nested fields.
    arrays_df = project(
        with_patient_and_time(records),
        "message_id",
        "patient_id",
        "event_ts",
        "source.device_id",
        *extra_columns,
        _codes=f"""reverse(zip_with(observations.loinc_code, observations.value,
                                    (code, value) -> IF({is_finite("value")}, code, NULL)))""",
        _values="reverse(observations.value)",
        _units="reverse(observations.unit)",
    )
    vital_exprs = {}
    for vital in VITALS:
        index_expr = f"int(array_position(_codes, '{vital.loinc_code}')) - 1"
        vital_exprs[vital.column] = f"get(_values, {index_expr})"
        if units:
            vital_exprs[f"{vital.column}_unit"] = f"get(_units, {index_expr})"
    return project(arrays_df, "* EXCEPT (_codes, _values, _units)", **vital_exprs)


def build_snapshot_timeline(
    records: DataFrame, *extra_columns: str, units: bool = False
) -> Timeline:
    """Build a timeline of deduplicated snapshots per patient, ordered by event time."""
    return Timeline.of(
        to_snapshots(records, *extra_columns, units=units),
        ["patient_id"],
        EVENT_ORDER,
        distinct=True,
    )


def readings(snapshots: DataFrame, *extra_columns: str) -> DataFrame:
    """Unpivot snapshots to one row per reading, with ``parameter``, ``value`` and, if available, ``unit``."""
    elements = []
    for vital in VITALS:
        fields = {"parameter": literal(vital.parameter), "value": vital.column}
        if f"{vital.column}_unit" in snapshots.columns:
            fields["unit"] = f"{vital.column}_unit"
        elements.append((f"{vital.column} IS NOT NULL", struct(**fields)))
    return project(
        snapshots,
        "patient_id",
        *extra_columns,
        f"inline({conditional_array(elements)})",
    )


def to_ordered_log(records: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each record its patient's ``partition_no``, a ``patient_seq`` and a gapless ``log_offset``.

    Both sequences follow arrival order. They are computed on the IDs alone and joined back, so the
    full records are shuffled only once.
    """
    ids_df = project(records, *ARRIVAL_ORDER, patient_id=PATIENT_ID_EXPR)
    patient_timeline = Timeline.of(
        ids_df, ["patient_id"], ARRIVAL_ORDER, distinct=True
    ).scan(patient_seq=running_sum("1"))
    partitioned_df = materialize_if_large(
        derive(
            patient_timeline.result(),
            partition_no=f"int(pmod(xxhash64(patient_id), {num_partitions}))",
        ),
        "log",
    )
    partition_timeline = Timeline.of(
        partitioned_df, ["partition_no"], ARRIVAL_ORDER
    ).scan(log_offset=running_sum("1"))
    offsets_df = (
        partition_timeline.derive(log_offset="log_offset - 1")
        .result()
        .drop("published_at")
    )
    return deduplicate_records(records).join(offsets_df, "message_id")


def count_enum_values(records: DataFrame) -> DataFrame:
    """Count the occurrences of each value per enum field, and flag whether the schema allows it."""
    field_exprs = {
        "device_type": "array(source.device_type)",
        "validation_status": "array(processing.validation_status)",
        "signal_quality": "array(processing.data_quality.signal_quality)",
        "schema_version": "array(schema_version)",
        "status": "observations.status",
        "loinc_code": "observations.loinc_code",
    }
    unpivoted_df = deduplicate_records(
        project(records, "message_id", **field_exprs)
    ).unpivot([], list(field_exprs), "field_name", "found")
    counts_df = aggregate(
        project(unpivoted_df, "field_name", "explode(found) AS value"),
        ["field_name", "coalesce(value, '') AS field_value"],
        occurrences="count(*)",
    )
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {is_in('field_value', values)}"
        for name, values in ALLOWED_VALUES.items()
    )
    return derive(counts_df, allowed=f"CASE field_name {when_clauses} END")
