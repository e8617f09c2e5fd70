"""Streaming collector jobs for device messages (``schemas.DEVICE_FRAMES``)."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators import messages, metrics
from pulseward.plans.collector import CollectorOutputs
from pulseward.plans.runs import Action
from pulseward.relational import project
from pulseward.sources.outputs import open_state_table
from pulseward.streaming.job import AggregateJob, StreamJob
from pulseward.vocabulary import Limits


class CollectorStream(StreamJob):
    """Standardizes each message and routes it to the record topic or the dead-letter queue."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        limits: Limits | None = None,
        *,
        redact_secrets: bool = False,
        timed: bool = False,
    ):
        super().__init__(spark, output, timed=timed)
        self.outputs = CollectorOutputs(spark, output)
        self._limits = limits
        self._redact_secrets = redact_secrets

    def compute(self, batch_df: DataFrame, batch_id: int) -> list[Action]:
        routed_df = messages.route(batch_df, ["frame_id"], self._limits)
        return [
            lambda: self.outputs.write(
                routed_df, ("frame_id",), batch_id, redact_secrets=self._redact_secrets
            )
        ]

    def result(self) -> DataFrame:
        return project(
            self.outputs.topics.read(),
            "frame_id",
            "topic",
            "msg_key",
            "dlq_reason",
            "validation_status",
            "signal_quality",
            "event_ts",
            "latency_ms",
            "message_id",
        )


class CollectorCounters(AggregateJob):
    """Maintains running counts of received, processed and dead-lettered messages."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = open_state_table(spark, f"{output}/counters", ["metric", "label"])

    def prepare(self, frames: DataFrame) -> DataFrame:
        return metrics.compute_collector_counters(messages.route(frames, ["frame_id"]))
