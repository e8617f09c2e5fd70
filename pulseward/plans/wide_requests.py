"""Serve per-patient requests from the wide tables using row key range scans.

A period is pruned to its date partitions and its patient's bucket, then pushed down as row key bounds so
that Parquet skips all other pages. Latest-row lookups scan backwards from the most recent partition, and
continue only for patients that still need more rows.

DataFrames that grow with the number of requests use shuffle joins. Without a hint, Spark would estimate
their size from the compressed files and broadcast them.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.functions.row_keys import key_range_predicate
from pulseward.functions.sql import any_of, literal
from pulseward.functions.times import HOUR, day_order, add_micros, to_utc_date
from pulseward.operators import wide
from pulseward.operators.timeline import Timeline, attach_salted, running_sum
from pulseward.plans.stores import wide_alerts_table, open_wide_vitals_table
from pulseward.relational import derive, project, union_by_name
from pulseward.sources.scratch import materialize, materialize_if_large
from pulseward.sources.stores import PART, UNDATED_PARTITION, MergeOnReadTable
from pulseward.sources.tables import read_parquet
from pulseward.vocabulary import VITAL_COLUMNS

LATEST_ALERTS_LIMIT = 10

# Row key bounds are pushed down for up to this many distinct periods. Above that, only partition and bucket pruning apply.
_MAX_PUSHDOWN_PERIODS = 100
_ROW_KEY_COLUMNS = ("patient_id", "row_key", "row_ts")


def answer_wide_requests(
    spark: SparkSession,
    vitals_table: str,
    alerts_table: str,
    patient_requests: str,
    as_of: datetime | None = None,
) -> DataFrame:
    """For each request in a table, return the patient's latest row, vitals in the period and ten latest alerts."""
    requests_df = read_parquet(spark, patient_requests, schemas.PATIENT_REQUESTS)
    return answer(
        requests_df,
        open_wide_vitals_table(spark, vitals_table),
        wide_alerts_table(spark, alerts_table),
        as_of,
    )


def wide_history(
    spark: SparkSession,
    vitals_table: str,
    alerts_table: str,
    patient_id: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Return one patient's latest wide row, vitals in a period (default: the last hour) and ten latest alerts."""
    time_bounds = {"start_ts": start, "end_ts": end}
    request_df = project(
        spark.range(1, numPartitions=1),
        request_id="id",
        patient_id=literal(patient_id),
        **{
            name: "timestamp(NULL)" if ts is None else literal(ts)
            for name, ts in time_bounds.items()
        },
    )
    result_df = answer(
        request_df,
        open_wide_vitals_table(spark, vitals_table),
        wide_alerts_table(spark, alerts_table),
    )
    return result_df.drop("request_id").orderBy("section", "recency")


def wide_range(
    spark: SparkSession, vitals_table: str, start: datetime, end: datetime
) -> DataFrame:
    """Return the vitals of all patients in ``(start, end]``, reading only the matching date partitions."""
    partition_filter = f"try_cast({PART} AS date) BETWEEN {to_utc_date(literal(start))} AND {to_utc_date(literal(end))}"
    return wide.get_rows_between(
        open_wide_vitals_table(spark, vitals_table).scan().where(partition_filter),
        start,
        end,
    )


def answer(
    requests_df: DataFrame,
    vitals: MergeOnReadTable,
    alerts: MergeOnReadTable,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row per request, ``section`` and stored row, ranked newest first in ``recency``.

    Periods are start-exclusive and end-inclusive. By default a period ends at ``as_of`` and lasts one hour.
    """
    periods_df = project(
        requests_df,
        "request_id",
        "patient_id",
        until=f"coalesce(end_ts, {literal(as_of or datetime.now(UTC))})",
        after=f"coalesce(start_ts, {add_micros('until', -HOUR)})",
    )
    patients_df = periods_df.select("patient_id").distinct()
    latest_vitals_df = project(
        read_latest_rows(vitals, patients_df, 1),
        *_ROW_KEY_COLUMNS,
        "recency",
        **wide.VALUE_DECODE_EXPRS,
        **wide.SCORE_DECODE_EXPRS,
    )
    latest_alerts_df = read_latest_rows(alerts, patients_df, LATEST_ALERTS_LIMIT)
    latest_alerts_df = project(
        latest_alerts_df,
        *_ROW_KEY_COLUMNS,
        "recency",
        severity="a_severity",
        description="a_description",
    )
    per_patient_df = union_by_name(
        derive(latest_vitals_df, section="'latest'"),
        derive(latest_alerts_df, section="'alerts'"),
    ).hint("merge")
    per_request_df = attach_salted(
        periods_df, per_patient_df, ["patient_id"], ["request_id"]
    ).where("section IS NOT NULL")
    return project(
        union_by_name(
            per_request_df,
            derive(read_rows_in_periods(vitals, periods_df), section="'range'"),
        ),
        "request_id",
        "section",
        "row_key",
        "recency",
        "patient_id",
        "row_ts",
        *VITAL_COLUMNS,
        "total_score",
        "risk_level",
        "severity",
        "description",
    )


def read_latest_rows(
    table: MergeOnReadTable, patients_df: DataFrame, limit: int
) -> DataFrame:
    """Return each patient's latest ``limit`` rows, widening the lookback exponentially until all have enough."""
    remaining_days = _list_date_partitions(table)
    lookback_days = 2
    latest_df = None
    pending_patients_df = patients_df
    while True:
        rows_df = wide.with_key_parts(
            table.lookup(pending_patients_df, remaining_days[-lookback_days:])
        )
        # Spark applies the limit within each task before the shuffle, which reduces skew from hot patient keys.
        recency_expr = (
            "row_number() OVER (PARTITION BY patient_id ORDER BY row_ts DESC, row_key)"
        )
        latest_df = derive(
            union_by_name(rows_df, latest_df), recency=recency_expr
        ).where(f"recency <= {limit}")
        remaining_days = remaining_days[:-lookback_days]
        lookback_days = 16 * lookback_days
        if not remaining_days:
            return latest_df
        latest_df = materialize(latest_df, "newest")
        pending_patients_df = patients_df.join(
            latest_df.where(f"recency = {limit}").hint("merge"), "patient_id", "anti"
        )
        if pending_patients_df.isEmpty():
            return latest_df


def scan_periods(table: MergeOnReadTable, periods_df: DataFrame) -> DataFrame:
    """Return the candidate rows for the periods, each defined by ``patient_id``, ``after`` and ``until``."""
    bounds_df = project(
        periods_df, "patient_id", "unix_millis(after)", "unix_millis(until)"
    ).distinct()
    collected_bounds = bounds_df.limit(_MAX_PUSHDOWN_PERIODS + 1).collect()
    key_filter = (
        any_of([key_range_predicate("row_key", *period) for period in collected_bounds])
        if len(collected_bounds) <= _MAX_PUSHDOWN_PERIODS
        else "true"
    )
    return table.lookup(
        _by_day(periods_df, table).select("patient_id", "part"), where=key_filter
    )


def read_rows_in_periods(table: MergeOnReadTable, periods_df: DataFrame) -> DataFrame:
    """Return the decoded rows in each request's period that have at least one value.

    The range join runs as an equi-join on patient and hour bucket. Each period expands only to its non-empty hours.
    """
    non_empty_df = scan_periods(table, periods_df).where(
        any_of([f"{cell} IS NOT NULL" for cell in schemas.VALUE_CELLS])
    )
    rows_df = project(
        wide.with_key_parts(non_empty_df),
        *_ROW_KEY_COLUMNS,
        hour=_hour_bucket_expr("row_ts"),
        **wide.VALUE_DECODE_EXPRS,
    )
    rows_df = materialize_if_large(rows_df, "period-rows")
    populated_hours_df = project(
        rows_df, "patient_id", "hour", part=to_utc_date("row_ts")
    ).distinct()
    period_hours_df = (
        _by_day(periods_df, table)
        .hint("merge")
        .join(populated_hours_df, ["patient_id", "part"])
        .drop("part")
    )
    period_hours_df = period_hours_df.where(
        f"hour BETWEEN {_hour_bucket_expr('after')} AND {_hour_bucket_expr('until')}"
    )
    joined_df = attach_salted(
        rows_df, period_hours_df.hint("merge"), ["patient_id", "hour"], ["row_key"]
    )
    in_period_df = joined_df.where("row_ts > after AND row_ts <= until")
    with_sort_key_df = project(
        in_period_df,
        "request_id",
        *_ROW_KEY_COLUMNS,
        *VITAL_COLUMNS,
        age="-unix_millis(row_ts)",
    )
    return (
        Timeline.of(with_sort_key_df, ["request_id"], ["age", "row_key"])
        .scan(recency=running_sum("1"))
        .result()
        .drop("age")
    )


def _list_date_partitions(table: MergeOnReadTable) -> list[str]:
    return sorted(set(table.parts()) - {UNDATED_PARTITION}, key=day_order)


def _by_day(periods_df: DataFrame, table: MergeOnReadTable) -> DataFrame:
    """Explode each period into one row per existing date partition (``part``) that it overlaps."""
    partition_dates = f"CAST(array({', '.join(map(literal, _list_date_partitions(table)))}) AS array<date>)"
    overlapping_dates = f"filter({partition_dates}, day -> day BETWEEN {to_utc_date('after')} AND {to_utc_date('until')})"
    return derive(
        periods_df.where("after < until"), part=f"explode({overlapping_dates})"
    )


def _hour_bucket_expr(ts: str) -> str:
    return f"floor(unix_seconds({ts}) / 3600)"
