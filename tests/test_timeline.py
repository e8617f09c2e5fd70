"""Tests for ordered scans against plain Python loops, and for slicing skewed keys."""

import random
from itertools import groupby

import pytest

from pulseward.operators.paging import top_n_per_key
from pulseward.operators.timeline import (
    SLICE_COLUMN,
    Timeline,
    preceding_max,
    latest,
    previous_non_null,
    recent,
    running_sum,
    next_non_null,
)
from tests.support import (
    TINY_SLICE_SETTINGS,
    apply_settings,
    parametrize_slicing,
    settings,
)

pytestmark = pytest.mark.side_by_side


@parametrize_slicing
def test_scans_match_reference_loop(spark, slicing):
    apply_settings(spark, slicing)
    rng = random.Random(3)
    # The sparse column is null across several consecutive slices.
    rows = [
        (
            rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"]),
            i // 9,
            i,
            rng.randrange(-9, 9),
        )
        + (rng.choice([None] * 25 + [i % 77]),)
        for i in range(400)
    ]
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda row: str(row[0])), key=lambda row: row[0]
    ):
        _, _, ids, dense, sparse = zip(*group)
        for index, row_id in enumerate(ids):
            preceding, through_current, following = (
                [value for value in frame if value is not None]
                for frame in (sparse[:index], sparse[: index + 1], sparse[index + 1 :])
            )
            expected[row_id] = (
                through_current[-1] if through_current else None,
                preceding[-1] if preceding else None,
                following[0] if following else None,
                max(preceding, default=None),
                sum(dense[: index + 1]),
                list(dense[: index + 1][-30:]),
            )

    df = spark.createDataFrame(
        rows + rows[:50], "key string, time int, id int, dense int, sparse int"
    )
    scans = {
        "a": latest("sparse"),
        "b": previous_non_null("sparse"),
        "c": next_non_null("sparse"),
        "d": preceding_max("sparse"),
        "e": running_sum("dense"),
        "f": recent("dense", 30),
    }
    result_df = (
        Timeline.of(df, ["key"], ["time", "id"], distinct=True).scan(**scans).result()
    )
    assert sorted(
        (row[0], row[1:]) for row in result_df.select("id", *scans).collect()
    ) == sorted(expected.items())


@parametrize_slicing
def test_deduplication_keeps_highest_version(spark, slicing):
    apply_settings(spark, slicing)
    writes_df = spark.range(300).selectExpr(
        "'hot' AS key", "id % 100 AS time", "id AS version", "-id AS value"
    )
    deduplicated_df = Timeline.of(
        writes_df, ["key"], ["time"], version="version"
    ).result()
    assert sorted(row.value for row in deduplicated_df.collect()) == list(
        range(-299, -199)
    )


def test_skewed_key_with_identical_timestamps_is_sliced(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, -1, id % 1000) AS key", "0 AS time", "id"
    )
    with settings(spark, TINY_SLICE_SETTINGS):
        timeline = Timeline.of(df, ["key"], ["time", "id"])
    slice_sizes = timeline.rows.groupBy("key", SLICE_COLUMN).count().collect()
    assert max(row["count"] for row in slice_sizes) < 30_000 / 16
    assert {row["key"] for row in slice_sizes if row[SLICE_COLUMN]} == {-1}


def test_evenly_distributed_keys_are_not_sliced(spark):
    with settings(spark, TINY_SLICE_SETTINGS):
        assert not Timeline.of(
            spark.range(5000).selectExpr("id % 100 AS key", "id"), ["key"], ["id"]
        ).is_sliced


def test_top_n_per_key_reports_total_row_count(spark):
    df = spark.range(9000).selectExpr("IF(id < 2, 'small', 'hot') AS key", "id")
    page_df = top_n_per_key(df, ["key"], "id DESC", size=3, row_id="id", number="place")
    assert sorted(map(tuple, page_df.collect())) == [
        ("hot", 8997, 3, 8998),
        ("hot", 8998, 2, 8998),
        ("hot", 8999, 1, 8998),
        ("small", 0, 2, 2),
        ("small", 1, 1, 2),
    ]
