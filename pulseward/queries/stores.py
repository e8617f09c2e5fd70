"""Queries that load, scan and maintain the time-series and wide tables."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.functions.times import to_utc_date
from pulseward.operators import wide
from pulseward.operators.points import SERIES_KEY
from pulseward.plans import exports, stores, wide_requests
from pulseward.plans.runs import run_concurrently
from pulseward.queries import REPORT_TIME
from pulseward.relational import aggregate, project
from pulseward.sources.scratch import materialize, new_scratch_path
from pulseward.sources.tables import read_table, table_path
from pulseward.vocabulary import UNKNOWN

RETENTION_TIME = datetime(2026, 4, 18, tzinfo=UTC)
SECOND_TOPIC_RETENTION_TIME = datetime(2026, 4, 11, 12, tzinfo=UTC)
SECOND_ALERT_RETENTION_TIME = datetime(2026, 7, 8, 12, tzinfo=UTC)


def vital_points_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived readings into the points table and return daily aggregates per series."""
    target_path = new_scratch_path(spark, "point-table")
    stores.load_points(spark, table_path(data_dir, "vital_points"), target_path)
    return aggregate(
        stores.upsert_readings(
            spark, table_path(data_dir, "vital_records"), target_path
        ).read(),
        [*SERIES_KEY, "point_date"],
        points="count(*)",
        new_points="count_if(from_record)",
        value_sum="sum(value)",
        last_ts="max(ts)",
        latest_value="max_by(value, ts)",
        latest_unit="max_by(unit, ts)",
    )


def line_protocol_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export both time series as line protocol for bulk loading and return the line for each write."""
    return exports.export_line_protocol(
        spark,
        table_path(data_dir, "vital_points"),
        table_path(data_dir, "mews_points"),
        new_scratch_path(spark, "lines"),
    )


def wide_vitals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the archived readings and scores into the wide vitals table and return its rows."""
    target_path = new_scratch_path(spark, "wide-vitals")
    stores.load_wide_rows(spark, table_path(data_dir, "wide_rows"), target_path)
    return stores.upsert_wide_vitals(
        spark, table_path(data_dir, "vital_records"), target_path
    ).read()


def wide_alerts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the sent alerts into an empty wide alert table and return its rows."""
    table = stores.upsert_wide_alerts(
        spark,
        table_path(data_dir, "alert_events"),
        new_scratch_path(spark, "wide-alerts"),
    )
    return table.read().drop("a_alert_id")


def wide_alerts_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the wide alert table in row key order."""
    return wide.preview_alerts(wide_alerts_upsert(spark, data_dir))


def wide_latest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest wide rows for each patient, decoded."""
    return wide.get_latest_rows(read_table(spark, data_dir, "wide_rows"))


def wide_range_scan(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the vitals from all wide rows in the hour ending at ``as_of``."""
    return wide.get_rows_between(
        read_table(spark, data_dir, "wide_rows"), as_of - timedelta(hours=1), as_of
    )


def wide_history_requests(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Load both wide tables and return the latest row, vitals in range and latest alerts for each request."""
    vitals_path = new_scratch_path(spark, "wide-vitals")
    alerts_path = new_scratch_path(spark, "wide-alerts")
    run_concurrently(
        spark,
        lambda: stores.load_wide_rows(
            spark, table_path(data_dir, "wide_rows"), vitals_path
        ),
        lambda: stores.upsert_wide_alerts(
            spark, table_path(data_dir, "alert_events"), alerts_path
        ),
    )
    return wide_requests.answer_wide_requests(
        spark, vitals_path, alerts_path, table_path(data_dir, "patient_requests"), as_of
    )


def wide_preview_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 50 wide rows in row key order, with values decoded and rounded for display."""
    return wide.preview_vitals(read_table(spark, data_dir, "wide_rows"))


def wide_key_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the wide table to one zero-padded row key per patient and second."""
    return project(
        stores.migrate_wide_keys(
            spark,
            table_path(data_dir, "wide_rows"),
            new_scratch_path(spark, "migration"),
        ),
        "row_key",
        "patient_id",
        "row_ts",
        "merged_rows",
        *schemas.VALUE_CELLS,
        "m_total_score",
        "m_risk_level",
    )


def retention_job(
    spark: SparkSession, data_dir: str, as_of: datetime = RETENTION_TIME
) -> DataFrame:
    """Apply each store's TTL and count the expired rows per day."""
    return stores.apply_retention(
        spark, data_dir, new_scratch_path(spark, "retained"), as_of
    )


def topic_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    second_as_of: datetime = SECOND_TOPIC_RETENTION_TIME,
) -> DataFrame:
    """Load all topics, apply retention twice, and count expired and retained entries per topic and day."""
    table = stores.load_topics(
        spark, table_path(data_dir, "topic_entries"), new_scratch_path(spark, "topics")
    )

    def compute_stats() -> DataFrame:
        return aggregate(
            table.read(),
            ["topic", f"{to_utc_date('published_at')} AS entry_date"],
            held="count(*)",
            bytes="sum(octet_length(msg_value))",
            oldest_kept_ts="min(published_at)",
        )

    return project(
        _compare_retention_runs(
            compute_stats, ["topic", "entry_date"], table.expire, as_of, second_as_of
        ),
        "topic",
        "entry_date",
        "before AS entries_before",
        "expired_first",
        "expired_second",
        "after AS entries_after",
        "coalesce(bytes, 0) AS bytes_after",
        "oldest_kept_ts",
    )


def wide_alerts_retention(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    second_as_of: datetime = SECOND_ALERT_RETENTION_TIME,
) -> DataFrame:
    """Write the wide alert table, apply retention twice, and count expired and retained rows per patient."""
    table = stores.upsert_wide_alerts(
        spark,
        table_path(data_dir, "alert_events"),
        new_scratch_path(spark, "wide-alerts"),
    )

    def compute_stats() -> DataFrame:
        patient_expr = f"coalesce(patient_id, '{UNKNOWN}') AS patient_id"
        oldest_row_expr = "min_by(struct(row_key, a_type), row_ts)"
        return aggregate(
            wide.with_key_parts(table.read()),
            [patient_expr],
            held="count(*)",
            oldest=oldest_row_expr,
        )

    return project(
        _compare_retention_runs(
            compute_stats, ["patient_id"], table.expire, as_of, second_as_of
        ),
        "patient_id",
        "before AS rows_before",
        "expired_first",
        "expired_second",
        "after AS rows_after",
        "oldest.row_key AS oldest_row_key",
        "oldest.a_type AS oldest_type",
    )


def _compare_retention_runs(
    compute_stats: Callable[[], DataFrame],
    keys: Sequence[str],
    expire: Callable[[datetime], object],
    first_as_of: datetime,
    second_as_of: datetime,
) -> DataFrame:
    """Compare row counts (``held``) before, between and after two retention runs. Keeps the final stats columns."""
    initial_counts = materialize(
        project(compute_stats(), *keys, before="held"), "census"
    )
    expire(first_as_of)
    intermediate_counts = materialize(
        project(compute_stats(), *keys, midway="held"), "census"
    )
    expire(second_as_of)
    return project(
        initial_counts.join(intermediate_counts, list(keys), "left").join(
            compute_stats(), list(keys), "left"
        ),
        "*",
        after="coalesce(held, 0)",
        expired_first="before - coalesce(midway, 0)",
        expired_second="coalesce(midway, 0) - after",
    )
