"""Per-message latency tracing across the running collector and monitoring jobs."""

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.functions.sql import conditional_array, literal
from pulseward.operators.metrics import LATENCY_BUDGETS_MS, elapsed_ms_expr
from pulseward.relational import project
from pulseward.sources.outputs import BATCH_COLUMN, RETRACTED_COLUMN
from pulseward.sources.tables import stream_parquet
from pulseward.streaming.collector import CollectorStream
from pulseward.streaming.job import StreamJob
from pulseward.streaming.monitoring import MonitoringStream

# The start and end timestamp of each stage, taken from the batch timings that the two jobs record.
_STAGES = {
    "publish": ("collector.started_at", "collector.written_at"),
    "queue": ("collector.written_at", "monitor.started_at"),
    "compute": ("monitor.started_at", "monitor.computed_at"),
    "output": ("monitor.computed_at", "monitor.written_at"),
    "end_to_end": ("collector.started_at", "monitor.written_at"),
}
_LATENCY_SCHEMA = f"""
    trace_id string, frame_id bigint, patient_id string, {", ".join(f"{stage}_ms double" for stage in _STAGES)},
    stages_over_budget string, within_budget boolean"""


def run_traced(
    spark: SparkSession, frames_df: DataFrame, output_path: str
) -> DataFrame:
    """Run both jobs concurrently until all device messages are processed, and return the latencies."""
    collector = CollectorStream(spark, f"{output_path}/collector", timed=True)
    monitor = MonitoringStream(spark, f"{output_path}/monitor", timed=True)
    topic_df = stream_parquet(spark, collector.outputs.record_location(), schemas.TOPIC)
    monitor_query = monitor.start(topic_df, interval="50 milliseconds")
    try:
        collector.drain(frames_df)
        monitor_query.processAllAvailable()
    finally:
        monitor_query.stop()
    return trace_latencies(collector, monitor)


def trace_latencies(collector: CollectorStream, monitor: MonitoringStream) -> DataFrame:
    """Return one row per trace processed by both timed jobs, with its stage latencies and the stages over budget."""
    if not monitor.timings.batches():
        return monitor.spark.createDataFrame([], _LATENCY_SCHEMA)
    collector_df = _join_batch_timings(
        collector.outputs.records().select("trace_id", "frame_id", BATCH_COLUMN),
        collector,
        "collector",
    )
    initial_decisions_df = monitor.decisions.log().where(f"{RETRACTED_COLUMN} IS NULL")
    monitor_df = _join_batch_timings(
        initial_decisions_df.select("trace_id", "patient_id", BATCH_COLUMN),
        monitor,
        "monitor",
    )
    over_budget_expr = conditional_array(
        (f"{stage}_ms >= {LATENCY_BUDGETS_MS[stage]}", literal(stage))
        for stage in _STAGES
    )
    return project(
        collector_df.join(monitor_df, "trace_id"),
        "trace_id",
        "frame_id",
        "patient_id",
        **{
            f"{stage}_ms": elapsed_ms_expr(*bounds) for stage, bounds in _STAGES.items()
        },
        stages_over_budget=f"array_join({over_budget_expr}, ',')",
        within_budget=f"end_to_end_ms < {LATENCY_BUDGETS_MS['end_to_end']}",
    )


def _join_batch_timings(traces_df: DataFrame, job: StreamJob, alias: str) -> DataFrame:
    timings_df = project(
        job.timings.read(),
        BATCH_COLUMN,
        f"struct(started_at, computed_at, written_at) AS {alias}",
    )
    return traces_df.join(timings_df, BATCH_COLUMN).drop(BATCH_COLUMN)
