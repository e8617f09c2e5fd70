"""Tests for the scan cost and page boundaries of batched patient requests."""

from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import udf

from pulseward import schemas
from pulseward.functions.times import Period
from pulseward.operators import patient_pages
from pulseward.sources.tables import SMALL_INPUT_SETTING
from tests.support import parametrize_slicing, settings

START = datetime(2026, 4, 9, tzinfo=UTC)
DAY = Period(START, START + timedelta(days=1))
SECONDS = 50


def at(second):
    return START + timedelta(seconds=second)


def tables(spark, requests):
    """Build the request, vitals, score and (empty) alert DataFrames.

    One synthetic patient has a heart rate and a score every second. Rows with a null ID or timestamp are included.
    """
    keys = [
        *(("P1", at(second)) for second in range(SECONDS)),
        ("P1", None),
        (None, START),
    ]
    vitals = [
        (index, patient_id, "heartRate", "bpm", float(index), ts)
        for index, (patient_id, ts) in enumerate(keys)
    ]
    scores = [
        (index, patient_id, None, index, *[None] * 5, ts)
        for index, (patient_id, ts) in enumerate(keys)
    ]
    return (
        spark.createDataFrame(requests, schemas.PATIENT_REQUESTS),
        spark.createDataFrame(vitals * 2, schemas.VITAL_POINTS),
        spark.createDataFrame(scores * 2, schemas.MEWS_POINTS),
        spark.createDataFrame([], schemas.ALERT_EVENTS),
    )


def test_vital_points_are_scanned_once(spark):
    requests, vitals, *other_dfs = tables(spark, [(1, "P1", None, None, None, None, 5)])
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(
        lambda write_id: rows_read.add(1) or write_id, "long"
    ).asNondeterministic()
    with settings(spark, {SMALL_INPUT_SETTING: "0"}):
        pages = patient_pages.answer(
            requests,
            vitals.withColumn("write_id", counting_udf("write_id")),
            *other_dfs,
            DAY,
        )
        assert pages.where("section = 'vitals'").count() == 5
    assert 0 < rows_read.value <= vitals.count()


@parametrize_slicing
def test_pages_contain_expected_entries_for_any_start_and_size(spark, slicing):
    page_specs = [
        (start, size)
        for start in (0, 1, 15, 16, 17, 49, 50)
        for size in (-1, 0, 1, 15, 16, 17, 33, 100)
    ]
    requests = [
        (request_id, "P1", at(start), None, None, None, size)
        for request_id, (start, size) in enumerate(page_specs)
    ]
    edge_cases = [
        requests[3],
        (-1, None, None, None, None, None, None),
        (None, "P1", None, None, None, None, 10_001),
    ]
    with settings(spark, slicing):
        pages = patient_pages.answer(*tables(spark, requests + edge_cases), DAY).where(
            "section <> 'alerts'"
        )
        value_expr = "coalesce(int(heart_rate), total_score)"
        rows = pages.selectExpr(
            *pages.columns[:3], "total_entries", "unix_seconds(ts)", value_expr
        ).collect()

    expected = []
    for section, direction in (("vitals", 1), ("mews", -1)):
        expected += [
            (-1, section, 0, 0, None, None),
            (None, section, 0, None, None, None),
        ]
        for request_id, (start, size) in enumerate(page_specs):
            seconds = range(start, SECONDS)[::direction]
            page = [
                (entry_no, at(second).timestamp(), second)
                for entry_no, second in enumerate(seconds[: max(size, 0)], 1)
            ]
            expected += [
                (request_id, section, entry_no, len(seconds), *entry)
                for entry_no, *entry in page or [(0, None, None)]
            ]
    assert len(rows) == len(expected) and set(map(tuple, rows)) == set(expected)
