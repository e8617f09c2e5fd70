"""Tests for the cost and order independence of loads, lookups and expiry on stored tables."""

import re
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pulseward import cli, schemas
from pulseward.functions.row_keys import row_key
from pulseward.functions.sql import literal
from pulseward.plans import stores, wide_requests
from pulseward.queries import REPORT_TIME
from pulseward.queries.alerts_sql import ALERTS_WITH_SENT_FLAG
from pulseward.queries.common_sql import POINTS
from pulseward.sources.stores import MAX_PUSHDOWN_KEYS, MergeOnReadTable
from pulseward.sources.tables import SMALL_INPUT_SETTING, table_path
from tests import awkward_tables
from tests.support import (
    apply_settings,
    assert_matches_sql,
    assert_same_rows,
    column,
    get_file_stats,
    get_physical_plan,
    count_scanned_rows,
    run_sql,
    settings,
)

pytestmark = pytest.mark.side_by_side

STATIC_PLAN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.maxMetadataStringLength": "5000",
}


def numbered(spark, start, stop, step=1):
    return spark.range(start, stop, step).selectExpr(
        "concat('P', id) AS key", "xxhash64(id) AS value"
    )


def write_interleaved_files(rows, sort_columns, output_dir, parts=3):
    """Write sorted rows round-robin to ``parts`` files, spreading each key's writes across them, and yield the paths."""
    rows = rows.sort_by([(name, "descending") for name in sort_columns])
    for part in range(parts):
        pq.write_table(
            rows.take(list(range(part, len(rows), parts))),
            output_dir / f"{part}.parquet",
        )
        yield str(output_dir / f"{part}.parquet")


def make_wide_row_key(patient_id, ts):
    return f"{patient_id}_{2**63 - 1 - int(ts.timestamp() * 1000):020}"


def count_load_shuffles(spark, load_fn, source_path, target_path):
    """Run a load on the large-input code path and return the shuffle count of the job with the most stages."""
    apply_settings(spark, STATIC_PLAN_SETTINGS | {SMALL_INPUT_SETTING: "0"})
    spark.sparkContext.setJobGroup(target_path, "load")
    load_fn(spark, source_path, target_path, buckets=3)
    tracker = spark.sparkContext.statusTracker()
    return (
        max(
            len(tracker.getJobInfo(job_id).stageIds)
            for job_id in tracker.getJobIdsForGroup(target_path)
        )
        - 1
    )


def test_highest_write_id_wins_regardless_of_load_order(spark, awkward, tmp_path):
    for input_path in write_interleaved_files(
        pq.read_table(table_path(awkward, "vital_points")), ["write_id"], tmp_path
    ):
        table = stores.load_points(spark, input_path, f"{tmp_path}/table", buckets=3)
    expected = run_sql(
        f"SELECT patient_id, parameter, ts, unit, value FROM ({POINTS})", awkward
    )
    assert_same_rows(table.read().select(expected.column_names), expected)


def test_older_record_fills_only_cells_missing_from_newer_records(
    spark, awkward, tmp_path
):
    for input_path in write_interleaved_files(
        pq.read_table(table_path(awkward, "vital_records")), ["published_at"], tmp_path
    ):
        stores.upsert_wide_vitals(spark, input_path, f"{tmp_path}/table", buckets=3)
    table = stores.load_wide_rows(
        spark, table_path(awkward, "wide_rows"), f"{tmp_path}/table"
    )
    assert_matches_sql(table.read(), "wide_vitals_upsert", awkward)
    table.rewrite(None, lambda df: df)
    Path(input_path).touch()
    assert_matches_sql(
        stores.upsert_wide_vitals(spark, input_path, table.path).read(),
        "wide_vitals_upsert",
        awkward,
    )


def test_sent_alerts_can_be_loaded_in_any_order(spark, awkward, tmp_path):
    for input_path in write_interleaved_files(
        run_sql(f"FROM ({ALERTS_WITH_SENT_FLAG}) WHERE sent", awkward),
        ["ts", "alert_id"],
        tmp_path,
    ):
        table = stores.upsert_wide_alerts(
            spark, input_path, f"{tmp_path}/table", already_sent=True
        )
    assert_matches_sql(table.read().drop("a_alert_id"), "wide_alerts_upsert", awkward)


def test_small_upsert_write_volume_does_not_grow_with_table_size(spark, tmp_path):
    bytes_written = []
    for size in (20_000, 200_000):
        table_dir = tmp_path / str(size)
        MergeOnReadTable(spark, str(table_dir), ["key"], buckets=2).upsert(
            numbered(spark, 0, size), 0
        )
        stats_before = get_file_stats(table_dir)
        for batch_id in range(1, 7):
            table = MergeOnReadTable(spark, str(table_dir), ["key"], merge_after=3)
            table.upsert(
                numbered(spark, 100 * batch_id, 100 * batch_id + 100), batch_id
            )
        bytes_written.append(
            sum(
                stats[0]
                for path, stats in get_file_stats(table_dir).items()
                if path not in stats_before
            )
        )
        assert table.read().count() == size and len(table.read().inputFiles()) < 14
    assert bytes_written[1] < 1.05 * bytes_written[0]


def test_deleted_key_stays_deleted_after_partial_compaction(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ["key"], merge_after=3)
    table.upsert(numbered(spark, 0, 5000), 0)
    for batch_id in range(1, 6):
        table.upsert(
            numbered(spark, batch_id, batch_id + 2).selectExpr(
                "*", f"key = 'P{batch_id}' AS withdrawn"
            ),
            batch_id,
        )
    assert len(table.read().inputFiles()) < 6 and table.read().count() == 4995
    assert column(table.lookup(numbered(spark, 0, 8)), "key") == ["P0", "P6", "P7"]


def test_lookup_scan_size_does_not_grow_with_table_size(spark, tmp_path):
    scanned_row_counts = []
    for size in (30_000, 300_000):
        table = MergeOnReadTable(spark, f"{tmp_path}/{size}", ["key"], buckets=2)
        table.upsert(numbered(spark, 0, size), 0)
        with settings(spark, STATIC_PLAN_SETTINGS):
            scanned_row_counts.append(
                count_scanned_rows(table.lookup(numbered(spark, 7, 30_000, 2500)))
            )
    assert max(scanned_row_counts) <= 12 * 2000
    assert (
        table.lookup(numbered(spark, -5, 2 * MAX_PUSHDOWN_KEYS)).count()
        == 2 * MAX_PUSHDOWN_KEYS
    )


def test_expiry_reads_only_cutoff_partition_and_expired_rows_stay_expired(
    spark, tmp_path
):
    alerts = [
        {
            "alert_id": str(hours),
            "patient_id": "p",
            "alert_type": "t",
            "ts": REPORT_TIME + timedelta(hours=hours),
        }
        for hours in (-30, 11, 12, 40)
    ]
    initial_source, reload_source = (
        awkward_tables.write(tmp_path / name, {"alert_events": alerts})
        for name in ("first", "again")
    )
    table = stores.upsert_wide_alerts(spark, initial_source, f"{tmp_path}/table")
    other_day_files = {
        path: path.read_bytes()
        for path in tmp_path.glob("table/*/*/*/part-*")
        if "04-10" not in str(path)
    }
    # Deliberately corrupt these files so that expiry fails if it reads any of them.
    for path in other_day_files:
        path.write_bytes(b"unreadable")
    table = stores.expire_wide_alerts(
        spark, table.path, REPORT_TIME + timedelta(days=90, hours=12)
    )
    for path, content in other_day_files.items():
        path.write_bytes(content)
    assert len(other_day_files) == 2 and column(table.read(), "a_alert_id") == [
        "12",
        "40",
    ]
    assert column(
        stores.upsert_wide_alerts(spark, reload_source, table.path).read(), "a_alert_id"
    ) == ["12", "40"]
    assert column(table.expire(REPORT_TIME).read(), "a_alert_id") == ["12", "40"]


def test_expired_values_and_entries_stay_expired_after_reload(spark, awkward, tmp_path):
    as_of = REPORT_TIME + timedelta(days=30, hours=-1)
    for name, load_fn in {
        "wide_rows": stores.load_wide_rows,
        "topic_entries": stores.load_topics,
    }.items():
        table = load_fn(spark, table_path(awkward, name), f"{tmp_path}/{name}")
        before_expiry = table.read().toArrow()
        after_expiry = table.expire(as_of).read().toArrow()
        pq.write_table(before_expiry, tmp_path / f"{name}.parquet")
        assert_same_rows(
            load_fn(spark, table_path(tmp_path, name), table.path).read(), after_expiry
        )
        assert len(after_expiry.column(1).drop_null()) < len(
            before_expiry.column(1).drop_null()
        )


def test_time_range_scan_prunes_partitions_and_pushes_down_key_bounds(spark, tmp_path):
    apply_settings(spark, STATIC_PLAN_SETTINGS)
    timestamps = [REPORT_TIME - timedelta(seconds=5 * step) for step in range(40_000)]
    rows = [
        {"row_key": make_wide_row_key(patient_id, ts), "v_spo2": "97.0"}
        for patient_id in ("P1", "P1_2", "P2")
        for ts in timestamps
    ]
    source = awkward_tables.write(tmp_path / "source", {"wide_rows": rows})
    table = stores.load_wide_rows(spark, source, f"{tmp_path}/vitals", buckets=2)
    period = (
        "P1",
        REPORT_TIME - timedelta(hours=30),
        REPORT_TIME - timedelta(hours=29),
    )
    period_df = wide_requests.scan_periods(
        table, spark.createDataFrame([period], ["patient_id", "after", "until"])
    )
    assert (
        f"GreaterThanOrEqual(row_key,{make_wide_row_key('P1', period[2])})"
        in get_physical_plan(period_df)
    )
    assert (
        len(period_df.inputFiles()) == 1
        and period_df.count() == 720
        and count_scanned_rows(period_df) <= 6000
    )

    one_day_df = table.scan().where("part = '2026-04-10'")
    assert (
        re.search(
            r"PartitionFilters: \[[^]]*= 2026-04-10", get_physical_plan(one_day_df)
        )
        and count_scanned_rows(one_day_df) == 3
    )
    latest_df = wide_requests.read_latest_rows(
        table, spark.createDataFrame([("P1",)], ["patient_id"]), 2
    )
    assert column(latest_df, "row_key", by="recency") == [
        make_wide_row_key("P1", ts) for ts in timestamps[:2]
    ]


def test_all_patient_range_query_applies_partition_filter_to_every_scan(
    spark, awkward, tmp_path
):
    apply_settings(spark, STATIC_PLAN_SETTINGS)
    for input_path in write_interleaved_files(
        pq.read_table(table_path(awkward, "wide_rows")), ["row_key"], tmp_path, parts=2
    ):
        table = stores.load_wide_rows(spark, input_path, f"{tmp_path}/table")
    last_hour_df = wide_requests.wide_range(
        spark, table.path, REPORT_TIME - timedelta(hours=1), REPORT_TIME
    )
    partition_filters = re.findall(
        r"PartitionFilters: \[(.*?)\]", get_physical_plan(last_hour_df)
    )
    assert partition_filters and all(
        "2026-04-09" in predicate for predicate in partition_filters
    )
    assert_matches_sql(last_hour_df, "wide_range_scan", awkward)


def test_wide_history_cli_returns_single_patient_history(spark, awkward, tmp_path):
    vitals = stores.load_wide_rows(
        spark, table_path(awkward, "wide_rows"), f"{tmp_path}/vitals"
    )
    alerts = stores.upsert_wide_alerts(
        spark, table_path(awkward, "alert_events"), f"{tmp_path}/alerts"
    )
    options = [
        "--vitals-table",
        vitals.path,
        "--alerts-table",
        alerts.path,
        "--save-to",
        f"{tmp_path}/answer",
    ]
    cli.main(
        ["wide-history", *options, "--patient-id", "ER_4", "--end", "2026-04-10"], spark
    )
    tables = {
        name: pq.read_table(table_path(awkward, name)).to_pylist()
        for name in ("wide_rows", "alert_events")
    }
    reference_source = awkward_tables.write(
        tmp_path,
        tables | {"patient_requests": [{"request_id": 0, "patient_id": "ER_4"}]},
    )
    result_df = spark.read.parquet(f"{tmp_path}/answer")
    assert set(column(result_df, "section")) == {"latest", "range", "alerts"}
    assert_matches_sql(
        result_df.selectExpr("0L AS request_id", "*"),
        "wide_history_requests",
        reference_source,
    )


def test_requests_and_their_hours_are_not_broadcast(spark, awkward, tmp_path):
    vitals = stores.load_wide_rows(
        spark, table_path(awkward, "wide_rows"), f"{tmp_path}/vitals"
    )
    alerts = stores.upsert_wide_alerts(
        spark, table_path(awkward, "alert_events"), f"{tmp_path}/alerts"
    )
    requests_path = table_path(awkward, "patient_requests")
    result_df = wide_requests.answer_wide_requests(
        spark, vitals.path, alerts.path, requests_path, REPORT_TIME
    )
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, "wide_history_requests", awkward)


def test_large_lookup_does_not_broadcast_keys(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), ["key"])
    table.upsert(numbered(spark, -10, 1000), 0)
    matched_df = table.lookup(numbered(spark, 0, 150_000))
    assert (
        "Broadcast" not in get_physical_plan(matched_df) and matched_df.count() == 1000
    )


def test_large_loads_shuffle_once(spark, awkward, tmp_path):
    assert (
        count_load_shuffles(
            spark,
            stores.load_points,
            table_path(awkward, "vital_points"),
            f"{tmp_path}/points",
        )
        == 1
    )
    expected = run_sql(
        f"SELECT patient_id, parameter, ts, unit, value FROM ({POINTS})", awkward
    )
    assert_same_rows(
        stores.point_table(spark, f"{tmp_path}/points")
        .read()
        .select(expected.column_names),
        expected,
    )

    assert (
        count_load_shuffles(
            spark,
            stores.upsert_wide_vitals,
            table_path(awkward, "vital_records"),
            f"{tmp_path}/wide",
        )
        == 1
    )
    table = stores.load_wide_rows(
        spark, table_path(awkward, "wide_rows"), f"{tmp_path}/wide"
    )
    assert_matches_sql(table.read(), "wide_vitals_upsert", awkward)


def test_large_upsert_is_merged_in_one_shuffle_without_broadcast(spark, tmp_path):
    apply_settings(spark, STATIC_PLAN_SETTINGS | {SMALL_INPUT_SETTING: "0"})
    table = MergeOnReadTable(spark, str(tmp_path), ["key"])
    table.upsert(numbered(spark, 0, 150_000).selectExpr("key", "0L AS value"), 0)
    table.upsert(numbered(spark, 50_000, 200_000), 1)
    assert re.findall(r"\w*Exchange", get_physical_plan(table.read())) == ["Exchange"]
    assert tuple(
        table.read().selectExpr("count(*)", "count_if(value = 0)").first()
    ) == (200_000, 50_000)


def create_table_with_duplicate_keys(spark, table, make_rows):
    """Upsert the same keys twice with different values and return the merged DataFrame.

    The second layer is too large to broadcast. Asserts that the read scans each layer once,
    shuffles once and produces balanced partitions.
    """
    table.upsert(make_rows(0), 0)
    table.upsert(make_rows(1), 1)
    expected = table.read().toArrow()
    apply_settings(spark, STATIC_PLAN_SETTINGS | {SMALL_INPUT_SETTING: "0"})
    merged_df = table.read()
    assert re.findall(r"\w*Exchange", get_physical_plan(merged_df)) == ["Exchange"]
    assert (
        "rangepartitioning" not in get_physical_plan(merged_df)
        and count_scanned_rows(merged_df) == 2 * expected.num_rows
    )
    assert_same_rows(merged_df, expected)
    partition_sizes = column(
        table.read().selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < expected.num_rows / 4
    return merged_df


def test_reloaded_skewed_points_are_scanned_once_and_evenly_partitioned(
    spark, tmp_path
):
    def make_points(batch_id):
        return spark.range(-80_000, 80_000).selectExpr(
            "CASE WHEN id % 1000 = 1 THEN NULL WHEN id < 0 THEN concat('P', id) ELSE 'P1' END AS patient_id",
            "IF(id % 1000 = 2, NULL, 'spo2') AS parameter",
            "IF(id < 0, NULL, timestamp_seconds(id)) AS ts",
            f"double(xxhash64(id, {batch_id})) AS value",
            "false AS from_record",
            f"xxhash64({batch_id}, id) AS _write_id",
            "string(NULL) AS _message_id",
        )

    assert (
        create_table_with_duplicate_keys(
            spark, stores.point_table(spark, str(tmp_path)), make_points
        ).count()
        == 160_000
    )


def test_reloaded_skewed_wide_rows_are_scanned_once_and_evenly_partitioned(
    spark, tmp_path
):
    def make_rows(batch_id):
        # The malformed keys are synthetic test data.
        malformed_key_expr = "CASE id WHEN -1 THEN NULL WHEN -2 THEN '' WHEN -3 THEN 'P' ELSE concat(id, ' is malformed') END"
        key_expr = f"IF(id < 0, {malformed_key_expr}, {row_key(literal('P1'), 'timestamp_seconds(id)')})"
        cell_exprs = (
            f"IF(id % 3 = {batch_id}, NULL, string(xxhash64(id, '{cell}'))) AS {cell}"
            for cell in schemas.ALERT_CELLS
        )
        return spark.range(-20_000, 40_000).selectExpr(
            f"{key_expr} AS row_key", *cell_exprs
        )

    merged_df = create_table_with_duplicate_keys(
        spark, stores.wide_alerts_table(spark, str(tmp_path)), make_rows
    )
    assert merged_df.where("a_alert_id IS NOT NULL").count() == 60_000


def test_large_readings_upsert_shuffles_once(spark, awkward, tmp_path):
    archive_path = table_path(awkward, "vital_records")
    expected = (
        stores.upsert_readings(spark, archive_path, f"{tmp_path}/small")
        .read()
        .toArrow()
    )
    assert (
        count_load_shuffles(
            spark, stores.upsert_readings, archive_path, f"{tmp_path}/large"
        )
        == 1
    )
    assert_same_rows(stores.point_table(spark, f"{tmp_path}/large").read(), expected)
