"""Base classes for streaming jobs.

Counts use Spark's built-in state store. State that must be updated in order or corrected later, such as
a patient's baseline, is kept in tables instead: ``applyInPandasWithState`` would send all rows of a hot
patient key to one task, unsorted, whereas a micro-batch can run the same skew-safe operators as the batch
jobs. Each batch reads the state as of the previous batch, so retrying it after a failure produces
the same output.
"""

from abc import ABC, abstractmethod
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulseward.functions.sql import literal
from pulseward.plans.runs import Action, run_concurrently, resolve_ledger_path
from pulseward.relational import project, union_by_name
from pulseward.session import set_defaults
from pulseward.sources.folders import Folder
from pulseward.sources.outputs import AppendOnlyTable, KeyedTable
from pulseward.sources.scratch import materialize, scratch_scope
from pulseward.sources.tables import coalesce_if_small

# RocksDB allows state larger than memory, and changelog checkpointing uploads only the changes on commit.
# No job emits rows when the watermark advances, so no-data micro-batches are unnecessary.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamJob(ABC):
    """A streaming query that stores its outputs, state and checkpoint under one directory.

    With ``timed``, the ``timings`` table records when each batch started, finished computing and finished writing.
    """

    output_mode = "append"
    interval = "1 second"

    def __init__(self, spark: SparkSession, output: str, *, timed: bool = False):
        self.spark = spark
        self.output = output
        self.timings = AppendOnlyTable(spark, f"{output}/timings")
        self._timed = timed

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into the single stream passed to ``foreachBatch``."""
        return union_by_name(*streams)

    @abstractmethod
    def compute(self, batch_df: DataFrame, batch_id: int) -> list[Action]:
        """Process one micro-batch and return its idempotent write actions."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its outputs."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Run until stopped, triggering a micro-batch every ``interval``."""
        return self._start(streams, processingTime=interval or self.interval)

    def catch_up(self, *streams: DataFrame) -> StreamingQuery:
        """Process all data that has arrived since the last run, then stop."""
        return self._start(streams, availableNow=True)

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, wait for the query to terminate, and return the result."""
        self.catch_up(*streams).awaitTermination()
        return self.result()

    def next_batch(self) -> int:
        """Return the ID of the next micro-batch. The stream must have committed its last batch."""
        log_dirs = (
            Folder(self.spark, f"{self.output}/_checkpoint/{name}")
            for name in ("offsets", "commits")
        )
        last_started_id, last_committed_id = (
            max(map(int, log_dir.names("[0-9]")), default=-1) for log_dir in log_dirs
        )
        if last_committed_id < 0 or last_started_id > last_committed_id:
            raise ValueError(
                f"the stream at {self.output} has no batch or is in the middle of one; let it catch up"
            )
        return last_committed_id + 1

    def store(self, df: DataFrame, label: str = "batch") -> DataFrame:
        """Materialize ``df`` and bind it to the job's session, where adaptive query execution is enabled."""
        return coalesce_if_small(materialize(df, label, self.spark))

    def _source(self, streams: tuple[DataFrame, ...]) -> DataFrame:
        return self.prepare(*streams)

    def _start(
        self, streams: tuple[DataFrame, ...], **trigger_options: object
    ) -> StreamingQuery:
        writer = (
            self._source(streams)
            .writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                resolve_ledger_path(self.spark, self.output, "_checkpoint"),
            )
            .trigger(**trigger_options)
            .foreachBatch(self._run_batch)
        )
        # A query copies the session config at startup, so the defaults can be unset right afterwards.
        applied_keys = set_defaults(self.spark, _STREAM_DEFAULTS)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                self.spark.conf.unset(key)

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        started_at = datetime.now(UTC)
        with scratch_scope():
            writes = self.compute(batch_df, batch_id)
            computed_at = datetime.now(UTC)
            run_concurrently(self.spark, *writes)
        if self._timed:
            timestamps = {
                "started_at": started_at,
                "computed_at": computed_at,
                "written_at": datetime.now(UTC),
            }
            single_row_df = self.spark.range(1, numPartitions=1)
            self.timings.write(
                project(
                    single_row_df,
                    **{name: literal(ts) for name, ts in timestamps.items()},
                ),
                batch_id,
            )


class ClockedJob(StreamJob):
    """A job whose result depends on processing time as well as on its input.

    By default it uses the wall clock and runs a batch on every trigger, even without new data. Setting
    ``as_of`` freezes the clock at that time, for replaying recorded data.
    """

    def __init__(self, spark: SparkSession, output: str, as_of: datetime | None = None):
        super().__init__(spark, output)
        self._as_of = as_of
        self._noted_time: Folder | None = None

    def now(self) -> datetime:
        """Return the evaluation time for the current batch."""
        return self._as_of or datetime.now(UTC)

    def time_of(self, batch_id: int) -> datetime:
        """Return :meth:`now` as of the batch's first attempt, persisted so that retries are deterministic."""
        clock_dir = Folder(self.spark, f"{self.output}/state/clock")
        if not clock_dir.names(f"{batch_id}_"):
            if self._noted_time:
                self._noted_time.discard()
            now = self.now().astimezone(UTC)
            self._noted_time = Folder(
                self.spark, f"{clock_dir.path}/{batch_id}_{now:%Y%m%dT%H%M%S.%fZ}"
            )
            self._noted_time.create()
        return datetime.fromisoformat(
            clock_dir.names(f"{batch_id}_")[0].partition("_")[2]
        )

    def _source(self, streams: tuple[DataFrame, ...]) -> DataFrame:
        input_df = self.prepare(*streams)
        if self._as_of:
            return input_df
        heartbeat_df = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return union_by_name(input_df, heartbeat_df.where("value < 0").select())


class AggregateJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into ``table``."""

    output_mode = "update"
    table: KeyedTable

    def compute(self, batch_df: DataFrame, batch_id: int) -> list[Action]:
        def upsert() -> None:
            if not self.table.upsert(batch_df, batch_id):
                # This is a retry of an already written batch. It must still execute for the state store to advance.
                batch_df.write.format("noop").mode("append").save()

        return [upsert]

    def result(self) -> DataFrame:
        return self.table.read()
