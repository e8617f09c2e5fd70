"""Streaming jobs over the writes to both time-series stores. Each takes measurements first and scores second."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.functions.sql import literal
from pulseward.functions.times import Period, to_utc_date
from pulseward.operators import boards, points
from pulseward.plans.runs import Action
from pulseward.relational import derive, get_latest_per_key, union_by_name
from pulseward.sources.outputs import AppendOnlyTable
from pulseward.sources.stores import MergeOnReadTable
from pulseward.streaming.job import ClockedJob
from pulseward.streaming.journal import Journal, JournaledStream

# Retain superseded boards for this many batches so that in-flight reads can finish.
_MAX_RETAINED_BOARDS = 20


class LiveBoard(ClockedJob):
    """Publishes the compact board of all patients and the patient count per risk level on every batch.

    State is limited to rows that can still be displayed: the latest write for each series within the
    lookback window, and future-dated writes.
    """

    interval = "3 seconds"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        as_of: datetime | None = None,
        hours: float = 2,
    ):
        super().__init__(spark, output, as_of)
        self.board = AppendOnlyTable(spark, f"{output}/board")
        self.levels = AppendOnlyTable(spark, f"{output}/levels")
        self._newest = AppendOnlyTable(spark, f"{output}/state/newest")
        self._hours = hours

    def prepare(self, vital_points: DataFrame, mews_points: DataFrame) -> DataFrame:
        return points.union_writes(vital_points, mews_points)

    def compute(self, batch_df: DataFrame, batch_id: int) -> list[Action]:
        period = Period.before(self.now(), hours=self._hours)
        for table in (self.board, self.levels, self._newest):
            table.discard_before(batch_id - _MAX_RETAINED_BOARDS)
        combined_df = union_by_name(
            batch_df, self._newest.read_batch(batch_id - 1) if batch_id else None
        )
        unexpired_df = combined_df.where(f"ts >= {literal(period.start)}")
        with_due_df = derive(
            unexpired_df, due=f"IF(ts >= {literal(period.end)}, ts, NULL)"
        )
        latest_df = get_latest_per_key(
            with_due_df, [*points.SERIES_KEY, "due"], "struct(ts, write_id)"
        ).drop("due")
        board = boards.build_compact_board(
            self._newest.publish(latest_df, batch_id), period
        )
        return [
            lambda: self.board.write(board, batch_id),
            lambda: self.levels.write(boards.count_by_risk_level(board), batch_id),
        ]

    def result(self) -> DataFrame:
        return self.board.read_newest()


class PointsWithScore(JournaledStream):
    """Enriches each measurement with the patient's latest score as of its timestamp.

    A stream-stream join would require bounds on score age and row lateness. This job has neither:
    a late score rewrites the patient's points from its timestamp onward.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        super().__init__(spark, output)
        self.table = MergeOnReadTable(
            spark,
            f"{output}/points",
            points.POINT_KEY,
            to_utc_date("ts"),
            buckets=buckets,
        )
        self.journal = Journal(
            spark,
            f"{output}/state/writes",
            "patient_id",
            "is_score",
            ["write_id"],
            buckets,
        )

    def prepare(self, vital_points: DataFrame, mews_points: DataFrame) -> DataFrame:
        return derive(
            points.union_writes(vital_points, mews_points), is_score="parameter IS NULL"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> list[Action]:
        affected_df = self.store(
            self.journal.context(batch_df, batch_id).where("is_score OR NOT lead_in"),
            "context",
        )
        return [
            lambda: self.table.upsert(points.with_as_of_score(affected_df), batch_id)
        ]

    def result(self) -> DataFrame:
        return self.table.read()
