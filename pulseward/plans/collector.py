"""Collector batch jobs: ingest captured connection bytes and replay dead letters."""

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.functions.json_text import to_json_line, without_secrets
from pulseward.functions.sql import struct
from pulseward.functions.times import format_iso_timestamp
from pulseward.operators import documents, messages, wire
from pulseward.plans.runs import run_concurrently, is_batch_output, resolve_run_number
from pulseward.relational import derive, project, union_by_name
from pulseward.sources.outputs import BATCH_COLUMN, AppendOnlyTable, SnapshotTable
from pulseward.sources.scratch import materialize, scratch_scope
from pulseward.sources.tables import read_parquet
from pulseward.vocabulary import Limits

# Columns required to replay an entry. Its IDs are derived from ``origin``.
_DEAD_LETTER_SCHEMA = f"{schemas.TOPIC}, origin string, first_reason string, retry_count bigint, topic string"
_IS_RECORD = f"topic = '{messages.RECORD_TOPIC}'"
_IS_LETTER = f"topic = '{messages.DEAD_LETTER_TOPIC}'"


class CollectorOutputs:
    """The record and dead-letter topics, stored as two partitions of each batch.

    A single write covers both, so they are committed together. In addition to the ``schemas.TOPIC`` columns,
    entries carry headers with their origin and validation result, so they can be traced without parsing
    the documents. The collector writes to ``topics``, and replays write to ``replayed``.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None):
        table_cls = SnapshotTable if is_batch_output(spark, root) else AppendOnlyTable
        self.topics = table_cls(
            spark, f"{root}/routed", partition_by=["topic"], schema=schema
        )
        self.replayed = AppendOnlyTable(
            spark, f"{root}/replayed", partition_by=["topic"], schema=schema
        )
        self._root = root

    def write(
        self,
        routed: DataFrame,
        identity: tuple[str, ...],
        batch_id: int,
        *,
        redact_secrets: bool = False,
    ) -> None:
        """Write each row returned by ``messages.route`` to its topic."""
        with_headers = derive(
            routed,
            entry_id=(
                identity[0]
                if len(identity) == 1
                else f"xxhash64({', '.join(identity)})"
            ),
            origin=f"concat_ws('|', {', '.join(identity)})",
            first_reason="dlq_reason",
            retry_count="0L",
            payload=without_secrets("payload") if redact_secrets else "payload",
        )
        self.topics.write(_to_topic_entries(with_headers, *identity), batch_id)

    def records(self) -> DataFrame:
        """Return the record topic's entries, including those recovered by replays."""
        routed = self.topics.read()
        if not self.replayed.batches():
            return routed.where(_IS_RECORD)
        recovered = (
            self.replayed.read()
            .where(_IS_RECORD)
            .join(routed.where(_IS_LETTER), "entry_id", "semi")
        )
        return union_by_name(routed.where(_IS_RECORD), recovered)

    def dead_letters(self) -> DataFrame:
        """Return the outstanding dead letters, one row each, as of the latest replay."""
        dlq_entries = self.topics.read().where(_IS_LETTER)
        replay_batches = self.replayed.batches()
        if not replay_batches:
            return dlq_entries
        reprocessed = self.replayed.read().where(
            f"{_IS_RECORD} OR {BATCH_COLUMN} = {replay_batches[-1]}"
        )
        return union_by_name(
            dlq_entries.join(reprocessed, "entry_id", "anti"),
            reprocessed.where(_IS_LETTER).join(dlq_entries, "entry_id", "semi"),
        )

    def record_location(self) -> str:
        """Return the path glob that downstream jobs use to consume a running collector's record topic."""
        return f"{self._root}/*/{BATCH_COLUMN}=*/topic={messages.RECORD_TOPIC}"


def collect_capture(
    spark: SparkSession, chunks: str, output: str, redact_secrets: bool = False
) -> DataFrame:
    """Run the collector on captured bytes and return each message's routing result, read from the output."""
    run = resolve_run_number(spark, output, [chunks], redact_secrets)
    outputs = CollectorOutputs(spark, output)
    identity = ("conn_id", "frame_no")
    with scratch_scope():
        decoded = wire.decode_frames(read_parquet(spark, chunks, schemas.TCP_CHUNKS))
        frames = materialize(
            derive(decoded, raw="IF(payload IS NULL, raw, NULL)"), "frames"
        )
        routed = messages.route(wire.filter_authenticated_frames(frames), identity)
        with_utf8_payload = derive(
            routed, payload="coalesce(payload, make_valid_utf8(string(raw)))"
        )
        outputs.write(with_utf8_payload, identity, run, redact_secrets=redact_secrets)
    return project(
        outputs.topics.read_batch(run),
        *identity,
        "published_at AS received_at",
        "msg_key",
        "outcome",
        "topic",
        "observation_count",
    )


def replay_collector(
    spark: SparkSession, output: str, limits: Limits | None = None
) -> DataFrame:
    """Revalidate the collector's dead letters under ``output``, for example after correcting a limit.

    Valid messages are added to the record topic exactly once, with their original IDs and timestamps. The
    rest are dead-lettered again with an incremented retry count. Returns the entries written by this replay.
    """
    outputs = CollectorOutputs(spark, output, _DEAD_LETTER_SCHEMA)
    if not outputs.topics.batches():
        raise ValueError(f"no collector has written to {output}")
    dlq_entries = project(
        messages.restore_payloads(outputs.dead_letters()),
        "entry_id",
        "origin",
        "first_reason",
        "retry_count",
        "payload",
        "published_at AS received_at",
    )
    routed = derive(
        messages.route(dlq_entries, ["origin"], limits),
        retry_count="retry_count + int(dlq_reason IS NOT NULL)",
    )
    return outputs.replayed.publish(
        _to_topic_entries(routed), len(outputs.replayed.batches())
    )


def replay_dead_letters(
    spark: SparkSession, dead_letters: str, output: str
) -> DataFrame:
    """Revalidate dead letters, recovering the valid ones and incrementing the retry count of the rest.

    Valid messages that no earlier run recovered are appended to ``recovered`` as standardized records.
    Invalid ones are written to ``parked`` in the input's format, ready for the next replay. Returns each
    dead letter's outcome, read from the output.
    """
    recovered_table = AppendOnlyTable(spark, f"{output}/recovered")
    dlq_table = SnapshotTable(spark, f"{output}/parked")
    run = resolve_run_number(spark, output, [dead_letters])
    dlq_entries = project(
        read_parquet(spark, dead_letters, schemas.DEAD_LETTERS),
        "letter_id",
        "payload",
        "failed_at AS received_at",
        "struct(device_id, patient_id) AS stored",
        retries="bigint(coalesce(retry_count, 0))",
    )
    with scratch_scope():
        routed = materialize(
            messages.route(dlq_entries, ["'letter'", "letter_id"]), "replayed"
        )
        recovered = project(
            routed.where("dlq_reason IS NULL"),
            *schemas.RECORD_COLUMNS,
            "letter_id",
            "outcome",
            "retries",
        )
        if recovered_table.batches():
            recovered = recovered.join(
                recovered_table.read(), "letter_id", "anti"
            ).select(recovered.columns)
        still_invalid = project(
            derive(routed.where("dlq_reason IS NOT NULL"), retries="retries + 1"),
            "letter_id",
            "payload",
            "outcome",
            "retries",
            error_reason="dlq_reason",
            device_id="coalesce(source.device_id, stored.device_id)",
            patient_id="coalesce(patient.patient_id, stored.patient_id)",
            failed_at="received_at",
            retry_count=f"int(least(retries, {2**31 - 1}))",
        )
        run_concurrently(
            spark,
            lambda: recovered_table.write(recovered, run),
            lambda: dlq_table.write(still_invalid, run),
        )
    recovered_from_input = recovered_table.read().join(dlq_entries, "letter_id", "semi")
    outcomes = union_by_name(
        project(
            recovered_from_input,
            "letter_id",
            "patient.patient_id",
            "outcome",
            "true AS recovered",
            "retries",
        ),
        project(
            dlq_table.read(),
            "letter_id",
            "patient_id",
            "outcome",
            "false AS recovered",
            "retries",
        ),
    )
    return outcomes.withColumnRenamed("retries", "retry_count")


def _to_topic_entries(routed: DataFrame, *identity: str) -> DataFrame:
    unparsed_document = struct(
        rawPayload="payload",
        dlqReason="dlq_reason",
        routedAt=format_iso_timestamp("received_at"),
    )
    rejected_document = documents.record_document_expr(
        times_as_sent=True, dlqReason="dlq_reason"
    )
    return project(
        routed,
        *identity,
        "entry_id",
        "origin",
        "topic",
        "msg_key",
        "published_at",
        "outcome",
        "dlq_reason",
        "first_reason",
        "retry_count",
        "message_id",
        "trace_id",
        "event_ts",
        "processing.validation_status",
        "processing.latency_ms",
        signal_quality="processing.data_quality.signal_quality",
        observation_count="array_size(observations)",
        msg_value=f"""CASE WHEN verdict <> 'ok' THEN {to_json_line(unparsed_document)}
                           WHEN dlq_reason IS NOT NULL THEN {to_json_line(rejected_document)}
                           ELSE {to_json_line(documents.record_document_expr(times_as_sent=True))} END""",
    )
