"""Table maintenance jobs: upserts, row key migration and retention."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.functions.row_keys import parse_key_patient_id, parse_key_timestamp
from pulseward.functions.sql import literal, lookup
from pulseward.functions.times import HOUR, MINUTE, day_order, add_micros, to_utc_date
from pulseward.operators import points, records, scoring, silencing, wide
from pulseward.plans.runs import run_concurrently, resolve_run_number
from pulseward.relational import aggregate, derive, project, union_by_name
from pulseward.sources.outputs import BATCH_COLUMN, RETRACTED_COLUMN, SnapshotTable
from pulseward.sources.scratch import materialize_if_large, scratch_scope
from pulseward.sources.stores import UNDATED_PARTITION, MergeOnReadTable
from pulseward.sources.tables import read_parquet, read_table, table_path
from pulseward.vocabulary import UNKNOWN

_log = logging.getLogger(__name__)


class RetentionPolicy(NamedTuple):
    """A retention period of ``days``, measured from the timestamp expression ``time``.

    If ``cells`` is set, only those columns are nulled on expiry. Otherwise the whole row is deleted.
    """

    days: int
    time: str
    cells: tuple[str, ...] = ()

    def expired(self, as_of: datetime) -> str:
        """Return a SQL predicate that is true for rows older than the cutoff, and null if the timestamp is null."""
        return f"{self.time} < {literal(as_of - timedelta(days=self.days))}"

    def border_day(self, as_of: datetime) -> str:
        """Return the UTC date of the retention cutoff."""
        return (as_of.astimezone(UTC) - timedelta(days=self.days)).date().isoformat()

    def apply(self, rows: DataFrame, as_of: datetime) -> DataFrame:
        """Filter out expired rows, or null their expired cells if ``cells`` is set."""
        if not self.cells:
            return rows.where(f"NOT {self.expired(as_of)} OR {self.time} IS NULL")
        cell_exprs = {cell: f"IF(_expired, NULL, {cell})" for cell in self.cells}
        return derive(derive(rows, _expired=self.expired(as_of)), **cell_exprs).select(
            rows.columns
        )


RETENTION_POLICIES = {
    "wide_rows": RetentionPolicy(
        30, parse_key_timestamp("row_key"), schemas.VALUE_CELLS
    ),
    "alert_events": RetentionPolicy(90, "ts"),
    "dead_letters": RetentionPolicy(30, "failed_at"),
    "vital_records": RetentionPolicy(7, "published_at"),
}

WIDE_ALERT_RETENTION = RetentionPolicy(90, parse_key_timestamp("row_key"))

# Time to live (TTL) of each topic's entries, in days.
TOPIC_RETENTION_DAYS = {
    "standardized.vitals": 7,
    "device.status": 3,
    "validation.alert": 3,
    "dead.letter.queue": 30,
    "ai.diagnostic.input": 7,
    "ai.alerts": 30,
}
_TOPIC_RETENTION = RetentionPolicy(
    0,
    add_micros(
        "published_at", f"{lookup('topic', TOPIC_RETENTION_DAYS)} * {24 * HOUR}"
    ),
)


class ExpiringStore(MergeOnReadTable):
    """A table partitioned by the date of its ``retention`` timestamp that persists an expiry watermark.

    Later writes are filtered against the watermark, so a load cannot restore expired rows or cells.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        retention: RetentionPolicy,
        **options: object,
    ):
        super().__init__(spark, path, keys, to_utc_date(retention.time), **options)
        self.retention = retention

    def expired_as_of(self) -> datetime | None:
        """Return the expiry watermark: the latest ``as_of`` passed to ``expire``, if any."""
        watermark_iso = self.notes().get("expired_as_of")
        return watermark_iso and datetime.fromisoformat(watermark_iso)

    def upsert(self, rows: DataFrame, batch: int, **options: object) -> bool:
        as_of = self.expired_as_of()
        return super().upsert(
            self.retention.apply(rows, as_of) if as_of else rows, batch, **options
        )

    def expire(self, as_of: datetime) -> "ExpiringStore":
        """Remove expired data and return the table.

        Only the partition containing the cutoff is scanned for expired rows. Earlier partitions are
        dropped without being read, or rewritten once if the policy only expires individual cells.
        """
        policy = self.retention
        watermark = self.expired_as_of()
        if watermark and watermark >= as_of:
            return self
        days = [day for day in self.parts() if day != UNDATED_PARTITION]
        cutoff_day = policy.border_day(as_of)
        lower_bound = day_order(policy.border_day(watermark)) if watermark else ()
        expired_days = [
            day for day in days if lower_bound <= day_order(day) < day_order(cutoff_day)
        ]
        has_values = (
            " OR ".join(f"{cell} IS NOT NULL" for cell in policy.cells) or "true"
        )
        rewrite_cutoff_day = (
            cutoff_day in days
            and not self.read([cutoff_day])
            .where(f"{policy.expired(as_of)} AND ({has_values})")
            .isEmpty()
        )
        self.rewrite(
            [cutoff_day] * rewrite_cutoff_day + (expired_days if policy.cells else []),
            lambda rows: policy.apply(rows, as_of),
            dropping=() if policy.cells else expired_days,
            expired_as_of=as_of.isoformat(),
        )
        return self


class WideTable(ExpiringStore):
    """A wide table, partitioned by date and bucketed by patient, with last-write-wins semantics per cell.

    Writes are ordered by ``wide.WRITE_VERSIONS_COLUMN``, regardless of load order. Unversioned rows
    rank below all versioned rows, and among unversioned rows the later batch wins.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        cells: Sequence[str],
        retention: RetentionPolicy,
        buckets: int | None,
    ):
        # Row keys that differ only in their last six digits fall in the same 1,000-second window.
        layout = {
            "bucket_by": parse_key_patient_id("row_key"),
            "run_by": ["left(row_key, length(row_key) - 6)"],
        }
        super().__init__(
            spark,
            path,
            ["row_key"],
            retention,
            **layout,
            buckets=buckets,
            merge=self._newest,
        )
        self._cells = cells

    def upsert(self, rows: DataFrame, batch: int, **options: object) -> bool:
        missing_columns = (
            {}
            if wide.WRITE_VERSIONS_COLUMN in rows.columns
            else {
                wide.WRITE_VERSIONS_COLUMN: f"CAST(NULL AS {wide.WRITE_VERSIONS_TYPE})"
            }
        )
        return super().upsert(derive(rows, **missing_columns), batch, **options)

    def _newest(self, column: str) -> str:
        if column == wide.WRITE_VERSIONS_COLUMN:
            all_equal = f"count({column}) = count(*) AND min({column}) = max({column})"
            max_cell_versions = ", ".join(
                f"max({wide.written_at(cell, self._cells)})" for cell in self._cells
            )
            return f"IF({all_equal}, max({column}), array({max_cell_versions}))"
        if column not in self._cells:
            return f"max({column})"
        version_expr = f"struct({wide.written_at(column, self._cells)}, {BATCH_COLUMN})"
        value_expr = f"IF({RETRACTED_COLUMN}, NULL, {column})"
        return f"max_by({value_expr}, {version_expr}) FILTER (WHERE {column} IS NOT NULL OR {RETRACTED_COLUMN} IS NOT NULL)"


def point_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> MergeOnReadTable:
    """Open the measurements table, partitioned by date and bucketed by patient. The latest write per point wins."""
    merge_template = (
        f"max_by({{}}, struct(from_record, _write_id, _message_id, {BATCH_COLUMN}))"
    )
    run_keys = ["parameter", f"unix_micros(ts) div {10 * MINUTE}"]
    return MergeOnReadTable(
        spark,
        path,
        points.POINT_KEY,
        to_utc_date("ts"),
        run_by=run_keys,
        buckets=buckets,
        merge=merge_template.format,
    )


def open_wide_vitals_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> WideTable:
    """Open the wide table of readings and scores. Its value cells expire after 30 days."""
    return WideTable(
        spark, path, schemas.WIDE_CELLS, RETENTION_POLICIES["wide_rows"], buckets
    )


def wide_alerts_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> WideTable:
    """Open the wide table of sent alerts. Its rows expire after 90 days."""
    return WideTable(spark, path, schemas.ALERT_CELLS, WIDE_ALERT_RETENTION, buckets)


def open_topic_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> ExpiringStore:
    """Open the table of topic entries, partitioned by expiry date. Entries of topics without a TTL never expire."""
    return ExpiringStore(
        spark, path, ["entry_id", "topic"], _TOPIC_RETENTION, buckets=buckets
    )


def load_topics(
    spark: SparkSession, topic_entries: str, table: str, buckets: int | None = None
) -> ExpiringStore:
    """Upsert complete entries from any topic into a topic table and return the table."""
    entries_df = read_parquet(spark, topic_entries, schemas.TOPIC_ENTRIES)
    return _upsert(open_topic_table(spark, table, buckets), entries_df, topic_entries)


def load_points(
    spark: SparkSession, vital_points: str, table: str, buckets: int | None = None
) -> MergeOnReadTable:
    """Upsert a time-series write log into a point table and return the table. The highest write ID wins."""
    target = point_table(spark, table, buckets)
    writes_df = target.arrange(read_parquet(spark, vital_points, schemas.VITAL_POINTS))
    deduplicated_df = points.deduplicate_points(writes_df, key=target.layout)
    return _upsert(
        target,
        _to_versioned_points(deduplicated_df, target.layout, write_id="write_id"),
        vital_points,
    )


def upsert_readings(
    spark: SparkSession, archive: str, table: str, buckets: int | None = None
) -> MergeOnReadTable:
    """Upsert archived readings into a point table and return the table. They take precedence over the write log."""
    snapshots_df = records.to_snapshots(
        read_parquet(spark, archive, schemas.VITAL_RECORDS), units=True
    )
    target = point_table(spark, table, buckets)
    writes_df = target.arrange(
        records.readings(snapshots_df, "event_ts AS ts", "message_id")
    )
    return _upsert(
        target,
        target.combine(
            _to_versioned_points(writes_df, target.layout, message_id="message_id")
        ),
        archive,
    )


def load_wide_rows(
    spark: SparkSession, wide_rows: str, table: str, buckets: int | None = None
) -> WideTable:
    """Upsert existing wide rows into a wide vitals table and return the table. Writes from records take precedence."""
    rows = read_parquet(spark, wide_rows, schemas.WIDE_ROWS)
    return _upsert(open_wide_vitals_table(spark, table, buckets), rows, wide_rows)


def upsert_wide_vitals(
    spark: SparkSession, archive: str, table: str, buckets: int | None = None
) -> WideTable:
    """Upsert archived readings and their scores into a wide vitals table in event-time order and return the table."""
    target = open_wide_vitals_table(spark, table, buckets)
    snapshots_df = records.to_snapshots(
        read_parquet(spark, archive, schemas.VITAL_RECORDS)
    )
    scored_df = scoring.score(
        target.arrange(wide.with_row_key(snapshots_df, "event_ts"))
    )
    return _upsert(
        target, wide.vitals_cells(scored_df, versioned=True, key=target.layout), archive
    )


def upsert_wide_alerts(
    spark: SparkSession,
    alert_events: str,
    table: str,
    buckets: int | None = None,
    already_sent: bool = False,
) -> WideTable:
    """Apply silencing, upsert the sent alerts into a wide alert table in event-time order, and return the table."""
    alerts_df = read_parquet(spark, alert_events, schemas.ALERT_EVENTS)
    target = wide_alerts_table(spark, table, buckets)
    with scratch_scope():
        sent_df = (
            alerts_df
            if already_sent
            else materialize_if_large(silencing.sent_alerts(alerts_df), "sent")
        )
        writes_df = target.arrange(wide.with_row_key(sent_df, "ts"))
        return _upsert(
            target,
            wide.alert_cells(writes_df, versioned=True, key=target.layout),
            alert_events,
        )


def migrate_wide_keys(spark: SparkSession, wide_rows: str, output: str) -> DataFrame:
    """Migrate a wide table to one padded row key per second, write it to ``migrated``, and return it.

    Rows with malformed keys are written to ``quarantine``.
    """
    rows = read_parquet(spark, wide_rows, schemas.WIDE_ROWS)
    migrated_table = SnapshotTable(spark, f"{output}/migrated")
    quarantine_table = SnapshotTable(spark, f"{output}/quarantine")
    run_number = resolve_run_number(spark, output, [wide_rows])
    run_concurrently(
        spark,
        lambda: migrated_table.write(wide.migrate_keys(rows), run_number),
        lambda: quarantine_table.write(wide.find_malformed_rows(rows), run_number),
    )
    return migrated_table.read_batch(run_number)


def apply_retention(
    spark: SparkSession, data_dir: str, output: str, as_of: datetime
) -> DataFrame:
    """Write each store in ``RETENTION_POLICIES`` without its expired data, and return row counts per store and day.

    The inputs in ``data_dir`` are not modified. Each output is partitioned by ``row_day`` and replaces the previous one.
    """
    run_number = resolve_run_number(
        spark,
        output,
        [table_path(data_dir, store) for store in RETENTION_POLICIES],
        as_of,
        RETENTION_POLICIES,
    )
    audit_dfs = {}

    def apply_policy(store: str, policy: RetentionPolicy) -> None:
        rows = derive(
            read_table(spark, data_dir, store), row_day=to_utc_date(policy.time)
        )
        retained_df = policy.apply(rows, as_of).hint("rebalance", "row_day")
        written_df = SnapshotTable(
            spark, f"{output}/{store}", partition_by=["row_day"]
        ).publish(retained_df, run_number)
        group_columns = {"store": literal(store), "day": "row_day"}
        before_df = project(
            rows, **group_columns, expired=f"({policy.expired(as_of)}) IS TRUE"
        )
        audit_dfs[store] = union_by_name(
            before_df, project(written_df, **group_columns, written="true")
        )

    run_concurrently(
        spark,
        *(
            lambda entry=entry: apply_policy(*entry)
            for entry in RETENTION_POLICIES.items()
        ),
    )
    counts_df = aggregate(
        union_by_name(*(audit_dfs[store] for store in RETENTION_POLICIES)),
        ["store", "day"],
        rows_before="count(expired)",
        rows_expired="count_if(expired)",
        rows_after="count(written)",
    )
    return project(
        counts_df,
        "store",
        f"coalesce(string(day), '{UNKNOWN}') AS row_day",
        "* EXCEPT (store, day)",
    )


def expire_topics(spark: SparkSession, table: str, as_of: datetime) -> MergeOnReadTable:
    """Delete entries older than their topic's TTL from a topic table."""
    return _log_table_status(open_topic_table(spark, table).expire(as_of))


def expire_wide_vitals(
    spark: SparkSession, table: str, as_of: datetime
) -> MergeOnReadTable:
    """Null the value cells older than 30 days in a wide vitals table."""
    return _log_table_status(open_wide_vitals_table(spark, table).expire(as_of))


def expire_wide_alerts(
    spark: SparkSession, table: str, as_of: datetime
) -> MergeOnReadTable:
    """Delete rows older than 90 days from a wide alert table."""
    return _log_table_status(wide_alerts_table(spark, table).expire(as_of))


def _log_table_status(table: MergeOnReadTable) -> MergeOnReadTable:
    for path in table.superseded():
        _log.info("%s is no longer part of the table and can be deleted", path)
    return table


def _to_versioned_points(
    writes_df: DataFrame,
    key_columns: Sequence[str],
    write_id: str = "bigint(NULL)",
    message_id: str = "string(NULL)",
) -> DataFrame:
    return project(
        writes_df,
        *key_columns,
        "unit",
        "value",
        from_record=f"{message_id} IS NOT NULL",
        point_date=to_utc_date("ts"),
        _write_id=write_id,
        _message_id=message_id,
    )


def _upsert[Table: MergeOnReadTable](
    table: Table, rows: DataFrame, source_path: str
) -> Table:
    """Upsert ``rows``, retrying with a new run number if this run failed earlier and a later run has since committed."""
    run_number = resolve_run_number(
        table.spark, table.path, [source_path], cumulative=True
    )
    while (
        not table.upsert(rows, run_number) and (run_number, 0) not in table.versions()
    ):
        run_number = resolve_run_number(
            table.spark, table.path, [source_path], run_number, cumulative=True
        )
    return table
