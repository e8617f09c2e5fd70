"""Streaming jobs over standardized records: deduplication, late-record detection and windowed fusion."""

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.functions.times import MILLISECOND, SECOND, micros_between, to_utc_date
from pulseward.operators import fusion, records
from pulseward.operators.timeline import Timeline, preceding_max
from pulseward.plans.runs import Action
from pulseward.relational import aggregate, derive, project, union_by_name
from pulseward.sources.outputs import Publication, ChangelogTable
from pulseward.sources.stores import MergeOnReadTable
from pulseward.streaming.job import StreamJob
from pulseward.streaming.ordered import OrderedStream
from pulseward.streaming.seen import IDENTITY_COLUMN, SeenIdIndex

_LATENESS_MICROS = micros_between("event_ts", "newest_seen_ts")


class RecordDeduplicationStream(StreamJob):
    """Deduplicates the at-least-once record topic into a table with one row per message.

    The first delivery, delivery count and last arrival time are mergeable aggregates, so the table's merge
    function handles deduplication. The stream needs no state, regardless of how far apart duplicates arrive.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        super().__init__(spark, output)
        self.table = MergeOnReadTable(
            spark,
            f"{output}/records",
            ["message_id"],
            buckets=buckets,
            merge=_merge_deliveries_sql,
        )

    def compute(self, df: DataFrame, batch_id: int) -> list[Action]:
        deliveries_df = project(
            records.parse_entries(df).where("read_state = 'ok'"),
            *schemas.RECORD_COLUMNS,
            "entry_id",
            deliveries="1L",
            last_published_at="published_at",
        )
        return [lambda: self.table.upsert(self.table.combine(deliveries_df), batch_id)]

    def result(self) -> DataFrame:
        return project(
            self.table.read(),
            "message_id",
            "entry_id",
            "published_at",
            f"{records.PATIENT_ID_EXPR} AS patient_id",
            "coalesce(array_size(observations), 0) AS observation_count",
            "deliveries",
            "last_published_at",
        )


def _merge_deliveries_sql(column: str) -> str:
    agg_exprs = {
        "deliveries": "sum(deliveries)",
        "last_published_at": "max(last_published_at)",
    }
    return agg_exprs.get(column, f"min_by({column}, struct(published_at, entry_id))")


class LateRecordSplit(OrderedStream):
    """Splits a stream of records, in arrival order, into ``in_time`` and ``late``.

    Lateness is measured against each patient's latest event time instead of a global watermark, so
    one device with a fast clock doesn't cause every other patient's records to be marked late.

    Redelivered records are deduplicated. A record delivered out of order is evaluated at its original
    position in arrival order, and can reclassify subsequent records from on time to late.
    """

    order = records.ARRIVAL_ORDER

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tolerance_seconds: int = 10,
        *,
        hold_late: bool = False,
        buckets: int | None = None,
    ):
        super().__init__(spark, output, hold_late=hold_late, buckets=buckets)
        self.in_time = ChangelogTable(spark, f"{output}/in_time", ["message_id"])
        self.late = ChangelogTable(spark, f"{output}/late", ["message_id"])
        self._tolerance = tolerance_seconds * SECOND

    def arrivals(self, df: DataFrame) -> DataFrame:
        return records.with_patient_and_time(df)

    def advance(self, df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        # Union in each patient's stored max event time as a row with a null arrival time, so it sorts first.
        combined_df = union_by_name(
            df, None if state_df is None else state_df.drop(*self.order)
        )
        timeline = Timeline.of(combined_df, self.keys, self.order, distinct=True)
        with_running_max = timeline.scan(
            newest_seen_ts=preceding_max("event_ts")
        ).where("message_id IS NOT NULL")
        return with_running_max.derive(
            is_late=f"({_LATENESS_MICROS} > {self._tolerance}) IS TRUE"
        ).result()

    def states(self, processed_df: DataFrame, state_df: DataFrame | None) -> DataFrame:
        last_arrival_exprs = {
            name: f"max_by({name}, struct({', '.join(self.order)}))"
            for name in self.order
        }
        return aggregate(
            processed_df,
            self.keys,
            event_ts="max(greatest(event_ts, newest_seen_ts))",
            **last_arrival_exprs,
        )

    def publications(self) -> list[Publication]:
        def select_late_records(processed_df: DataFrame) -> DataFrame:
            return project(
                processed_df.where("is_late"),
                "* EXCEPT (is_late)",
                behind_ms=f"{_LATENESS_MICROS} div {MILLISECOND}",
            )

        return [
            Publication.to(
                self.in_time,
                lambda processed_df: processed_df.where("NOT is_late").select(
                    *schemas.RECORD_COLUMNS
                ),
            ),
            Publication.to(self.late, select_late_records),
        ]

    def result(self) -> DataFrame:
        return project(
            self.late.read(),
            "message_id",
            "patient_id",
            "event_ts",
            "newest_seen_ts",
            "behind_ms",
        )


class WindowFusion(StreamJob):
    """Maintains one fused snapshot per patient and two-second window, updating it when late records arrive.

    No record is dropped for lateness or clock skew. The table's merge function combines partial window
    aggregates, so the only state the stream needs is the set of message IDs it has already seen.
    """

    def __init__(self, spark: SparkSession, output: str, buckets: int | None = None):
        super().__init__(spark, output)
        keys = ["patient_id", "window_start"]
        partition_expr = to_utc_date("window_start")
        self.table = MergeOnReadTable(
            spark,
            f"{output}/windows",
            keys,
            partition_expr,
            buckets=buckets,
            merge=fusion.merge_shares,
        )
        self._seen = SeenIdIndex(spark, f"{output}/state/messages", buckets=buckets)

    def compute(self, df: DataFrame, batch_id: int) -> list[Action]:
        snapshots_df = self.store(
            derive(
                records.to_snapshots(df).drop("device_id"),
                **{IDENTITY_COLUMN: "message_id"},
            )
        )
        new_df = self.store(self._seen.unseen(snapshots_df, batch_id), "new")
        return [
            lambda: self.table.upsert(
                self.table.combine(fusion.to_partial_windows(new_df)), batch_id
            ),
            *self._seen.writes(new_df.select(IDENTITY_COLUMN), batch_id),
        ]

    def result(self) -> DataFrame:
        return fusion.windows(self.table.read())
