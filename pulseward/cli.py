"""Command-line interface. See ``python -m pulseward <command> --help``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from pulseward import queries, schemas
from pulseward.plans import (
    audit,
    captures,
    collector,
    exports,
    incremental,
    learning,
    lookups,
    monitoring,
    stores,
    wide_requests,
)
from pulseward.session import get_or_create_session
from pulseward.sources import kafka
from pulseward.sources.scratch import scratch_scope
from pulseward.sources.tables import read_parquet, stream_parquet
from pulseward.streaming.alerts import AlertReminderStream, AlertSilencingStream
from pulseward.streaming.boards import LiveBoard, PointsWithScore
from pulseward.streaming.collector import CollectorCounters, CollectorStream
from pulseward.streaming.devices import DeviceHealth, DeviceStatus, SignalLoss
from pulseward.streaming.intake import DiagnosisIntake
from pulseward.streaming.journal import JournaledStream
from pulseward.streaming.monitoring import FallbackStream, MonitoringStream
from pulseward.streaming.ordered import OrderedStream
from pulseward.streaming.records import (
    LateRecordSplit,
    RecordDeduplicationStream,
    WindowFusion,
)
from pulseward.streaming.sessions import SessionFusion
from pulseward.streaming.trimming import HISTORY_DAYS
from pulseward.vocabulary import Limits

BATCH_JOBS = {
    "collect-capture": collector.collect_capture,
    "export-captures": captures.export_captures,
    "decode-captures": captures.decode_captures,
    "replay-dead-letters": collector.replay_dead_letters,
    "replay-collector": collector.replay_collector,
    "backfill": monitoring.backfill,
    "devices-to-alerts": monitoring.devices_to_alerts,
    "audit-traces": audit.audit_traces,
    "archive-topic": exports.archive_topic,
    "export-records": exports.export_records,
    "export-alerts": exports.export_alerts,
    "export-diagnostics": exports.export_diagnostics,
    "export-typed-alerts": exports.export_typed_alerts,
    "export-alert-topic": exports.export_alert_topic,
    "export-ward-displays": exports.export_ward_displays,
    "export-findings": exports.export_findings,
    "export-status-changes": exports.export_status_changes,
    "export-line-protocol": exports.export_line_protocol,
    "export-ordered-log": exports.export_ordered_log,
    "load-points": stores.load_points,
    "upsert-readings": stores.upsert_readings,
    "load-wide-rows": stores.load_wide_rows,
    "upsert-wide-vitals": stores.upsert_wide_vitals,
    "upsert-wide-alerts": stores.upsert_wide_alerts,
    "migrate-wide-keys": stores.migrate_wide_keys,
    "apply-retention": stores.apply_retention,
    "load-topics": stores.load_topics,
    "expire-topics": stores.expire_topics,
    "expire-wide-vitals": stores.expire_wide_vitals,
    "expire-wide-alerts": stores.expire_wide_alerts,
    "advance-series": incremental.advance_series,
    "repair-series": incremental.repair_series,
    "learn-ranges": learning.learn_ranges,
    "train-deterioration": learning.train_deterioration,
    "predict-deterioration": learning.predict_deterioration,
}

# Maps each command to its streaming job class and source tables.
STREAM_JOBS = {
    "stream-collector": (CollectorStream, ["device_frames"]),
    "stream-counters": (CollectorCounters, ["device_frames"]),
    "stream-monitoring": (MonitoringStream, ["record_topic"]),
    "stream-fallback": (FallbackStream, ["record_topic"]),
    "stream-redeliveries": (RecordDeduplicationStream, ["record_topic"]),
    "stream-late-records": (LateRecordSplit, ["vital_records"]),
    "stream-windows": (WindowFusion, ["vital_records"]),
    "stream-sessions": (SessionFusion, ["vital_records"]),
    "stream-intake": (DiagnosisIntake, ["topic_entries"]),
    "stream-silences": (AlertSilencingStream, ["alert_events"]),
    "stream-reminders": (AlertReminderStream, ["alert_events"]),
    "stream-device-status": (DeviceStatus, ["device_events"]),
    "stream-device-health": (DeviceHealth, ["device_events"]),
    "stream-signal-loss": (SignalLoss, ["device_events"]),
    "stream-live-board": (LiveBoard, ["vital_points", "mews_points"]),
    "stream-scored-points": (PointsWithScore, ["vital_points", "mews_points"]),
}

REPAIR_JOBS = {
    name.replace("stream-", "repair-"): (job_class, tables[0])
    for name, (job_class, tables) in STREAM_JOBS.items()
    if issubclass(job_class, OrderedStream)
}

TRIM_JOBS = {
    name.replace("stream-", "trim-"): job_class
    for name, (job_class, _) in STREAM_JOBS.items()
    if issubclass(job_class, OrderedStream | JournaledStream)
}

LOOKUPS = {
    "patient": lookups.ask_about_patient,
    "wide-history": wide_requests.wide_history,
    "wide-range": wide_requests.wide_range,
    "wide-requests": wide_requests.answer_wide_requests,
}

_OPTION_HELP = {
    name: f"Parquet file or folder of {name.replace('_', ' ')}"
    for name in schemas.TABLES
} | {
    "archive": "Parquet file or folder of standardized records",
    "chunks": "Parquet file or folder of connection bytes",
    "frames": "Parquet file or folder of raw device messages",
    "topic": "Parquet file or folder of topic entries",
    "data_dir": "folder that holds each table as <name>.parquet",
    "output": "folder that the job writes below",
    "table": "folder of the table to change",
    "model": "output folder of train-deterioration",
    "as_of": "ISO time that counts as now; UTC unless it names a zone",
    "captures": "folder of capture files",
    "part_bytes": "how much of a file one task reads at a time",
    "vitals_table": "folder of the wide vitals table",
    "alerts_table": "folder of the wide alert table",
    "already_sent": "the alerts have been silenced already",
    "hold_late": "let overtaken rows wait for the job's repair command",
    "keep_days": f"for how many days back a late row can still take effect (default: {HISTORY_DAYS})",
    "publish_to": "Kafka servers that also get the diagnostic and alert topics",
    "limits": "plausible ranges in place of the usual ones, like 8867-4=0:250,8310-5=25:45",
    "redact_secrets": "blank login secrets in the dead letters",
    "buckets": "key buckets of a new table; by default one for every 16 cores",
    "parameters": "vital signs to show, like heartRate,spo2; else all",
    "timed": "note when each batch starts and ends",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the arguments and run the selected command. CLI options map to the underlying job's parameters."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    master = options.pop("master")
    if spark is None:
        logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
        logging.getLogger("pulseward").setLevel(logging.INFO)
        spark = get_or_create_session(master)
    if command in BATCH_JOBS:
        BATCH_JOBS[command](spark, **options)
    elif command in STREAM_JOBS:
        _run_stream_job(spark, command, **options)
    elif command in REPAIR_JOBS:
        job_class, table = REPAIR_JOBS[command]
        extra_path = options.pop(table)
        job_class(spark, **options).repair(
            extra_path and read_parquet(spark, extra_path, schemas.TABLES[table])
        )
    elif command in TRIM_JOBS:
        _run_trim_job(spark, command, **options)
    elif command in LOOKUPS:
        _run_query(spark, LOOKUPS[command], **options)
    else:
        _run_query(spark, queries.discover_queries()[options.pop("name")], **options)


def _run_stream_job(
    spark: SparkSession,
    command: str,
    once: bool,
    interval: str | None,
    **options: object,
) -> None:
    job_class, tables = STREAM_JOBS[command]
    batch_limits = options.pop("files_per_batch"), options.pop("entries_per_batch")
    streams = [
        _read_stream(spark, options.pop(table), table, *batch_limits)
        for table in tables
    ]
    job = job_class(spark, **_load_table_options(spark, options))
    query = job.catch_up(*streams) if once else job.start(*streams, interval=interval)
    query.awaitTermination()


def _run_trim_job(
    spark: SparkSession,
    command: str,
    as_of: datetime,
    keep_days: int = HISTORY_DAYS,
    **options: object,
) -> None:
    job = TRIM_JOBS[command](spark, **_load_table_options(spark, options))
    job.trim(as_of, keep_days)
    for path in job.superseded():
        logging.getLogger(__name__).info("%s is no longer read", path)


def _load_table_options(
    spark: SparkSession, options: dict[str, object]
) -> dict[str, object]:
    """Return ``options`` with each table option's path replaced by the DataFrame read from it."""
    tables = options.keys() & schemas.TABLES.keys()
    return options | {
        table: read_parquet(spark, options[table], schemas.TABLES[table])
        for table in tables
    }


def _read_stream(
    spark: SparkSession,
    source: str,
    table: str,
    max_files: int | None,
    max_entries: int,
) -> DataFrame:
    if table == "record_topic" and source.startswith("kafka://"):
        return kafka.subscribe(
            spark,
            *source.removeprefix("kafka://").split("/", 1),
            entries_per_batch=max_entries,
        )
    return stream_parquet(spark, source, schemas.TABLES[table], max_files)


def _run_query(
    spark: SparkSession,
    query: Callable[..., DataFrame],
    save_to: str | None,
    **options: object,
) -> None:
    with scratch_scope():
        result_df = query(spark, **options)
        if save_to:
            result_df.write.parquet(save_to)
        else:
            result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pulseward", description="Bedside monitoring on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in BATCH_JOBS.items():
        _add_options_from_signatures(
            subparsers.add_parser(name, **_get_help_kwargs(job)), job
        )
    for name, (job_class, tables) in STREAM_JOBS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(job_class))
        for table in tables:
            subparser.add_argument(
                _to_cli_flag(table),
                required=True,
                help="Parquet file or folder to follow",
            )
        _add_options_from_signatures(subparser, job_class)
        subparser.add_argument(
            "--once",
            action="store_true",
            help="stop when the input so far is processed",
        )
        subparser.add_argument(
            "--interval", help=f"time between batches (default: {job_class.interval})"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, help="most input files in one micro-batch"
        )
        subparser.add_argument(
            "--entries-per-batch",
            type=int,
            default=kafka.ENTRIES_PER_BATCH,
            help="most Kafka entries in one",
        )
    for name, (job_class, table) in REPAIR_JOBS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(job_class.repair))
        subparser.add_argument(
            _to_cli_flag(table),
            help="Parquet file or folder of further rows, such as released dead letters",
        )
        _add_options_from_signatures(subparser, job_class)
    for name, job_class in TRIM_JOBS.items():
        subparser = subparsers.add_parser(name, **_get_help_kwargs(job_class.trim))
        _add_options_from_signatures(subparser, job_class, job_class.trim)
    for name, lookup in LOOKUPS.items():
        _add_query_options(
            subparsers.add_parser(name, **_get_help_kwargs(lookup)), lookup
        )
    query_parsers = subparsers.add_parser(
        "query", help="Run a query over a folder of tables."
    )
    query_parsers = query_parsers.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, query in queries.discover_queries().items():
        _add_query_options(
            query_parsers.add_parser(name, **_get_help_kwargs(query)), query
        )
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    _add_options_from_signatures(parser, query)
    parser.add_argument(
        "--save-to",
        help="new folder for the result as Parquet; else its first rows are shown",
    )


def _add_options_from_signatures(
    parser: argparse.ArgumentParser, *functions: Callable
) -> None:
    """Add an option for each function parameter except the first. On a name clash, the last function overrides."""
    parameters = (
        item
        for function in functions
        for item in list(inspect.signature(function).parameters.items())[1:]
    )
    for name, parameter in dict(parameters).items():
        param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
        if param_type is bool:
            kwargs = {"action": "store_true"}
        else:
            converter = {
                int: int,
                float: float,
                datetime: _parse_timestamp,
                Limits: _limits,
            }.get(param_type, str)
            kwargs = {
                "type": converter,
                "required": parameter.default is parameter.empty,
            }
        parser.add_argument(
            _to_cli_flag(name),
            default=argparse.SUPPRESS,
            help=_OPTION_HELP.get(name),
            **kwargs,
        )


def _get_help_kwargs(function: Callable) -> dict[str, str]:
    docstring = inspect.getdoc(function).replace("``", "")
    return {"help": docstring.splitlines()[0], "description": docstring}


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _limits(text: str) -> Limits:
    """Parse comma-separated ranges of the form ``code=low:high``."""
    parts = (item.replace("=", ":").split(":") for item in text.split(","))
    return {code: (float(low), float(high)) for code, low, high in parts}


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
