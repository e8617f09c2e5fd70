"""Trace ID reconciliation: check that every record has a diagnostic, and every diagnostic and alert has a record."""

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.functions.json_text import parse_json_object
from pulseward.functions.sql import is_in
from pulseward.functions.times import MILLISECOND, micros_between
from pulseward.operators.messages import RECORD_TOPIC
from pulseward.operators.metrics import LATENCY_BUDGETS_MS
from pulseward.plans.monitoring import ALERT_TOPIC, DIAGNOSTIC_TOPIC
from pulseward.plans.runs import run_concurrently, resolve_run_number
from pulseward.relational import aggregate, derive, with_expensive_column, project
from pulseward.sources.outputs import SnapshotTable
from pulseward.sources.scratch import materialize, scratch_scope
from pulseward.sources.tables import read_parquet, repartition_if_small

_TOPIC_BY_STAGE = {
    "record": RECORD_TOPIC,
    "diagnostic": DIAGNOSTIC_TOPIC,
    "alert": ALERT_TOPIC,
}
_DIAGNOSIS_BUDGET_MS = sum(
    LATENCY_BUDGETS_MS[stage] for stage in ("queue", "compute", "output")
)


def audit_traces(spark: SparkSession, topic_entries: str, output: str) -> DataFrame:
    """Write and return the ``chains`` table: one row per trace with its per-topic counts, completeness and latency.

    Entries that aren't a single JSON object with a non-empty string ``traceId`` are written to ``quarantine``.
    """
    chains_table = SnapshotTable(spark, f"{output}/chains")
    quarantine_table = SnapshotTable(spark, f"{output}/quarantine")
    run = resolve_run_number(spark, output, [topic_entries])
    entries = read_parquet(spark, topic_entries, schemas.TOPIC_ENTRIES).where(
        is_in("topic", _TOPIC_BY_STAGE.values())
    )
    parsed = with_expensive_column(
        repartition_if_small(entries),
        "named",
        f"{parse_json_object('msg_value', 'traceId variant')}.traceId",
    )
    trace_entries = derive(
        parsed,
        trace_id="IF(schema_of_variant(named) = 'STRING', nullif(string(named), ''), NULL)",
    )
    with scratch_scope():
        trace_entries = materialize(
            derive(
                trace_entries, msg_value="IF(trace_id IS NULL, msg_value, NULL)"
            ).drop("named"),
            "traced",
        )
        run_concurrently(
            spark,
            lambda: chains_table.write(
                _summarize_traces(trace_entries.where("trace_id IS NOT NULL")), run
            ),
            lambda: quarantine_table.write(
                trace_entries.where("trace_id IS NULL").select(entries.columns), run
            ),
        )
    return chains_table.read()


def _summarize_traces(trace_entries: DataFrame) -> DataFrame:
    trace_stats = aggregate(
        trace_entries,
        ["trace_id"],
        **{
            f"{stage}s": f"count_if(topic = '{topic}')"
            for stage, topic in _TOPIC_BY_STAGE.items()
        },
        **{
            f"{stage}_ts": f"min(published_at) FILTER (WHERE topic = '{topic}')"
            for stage, topic in _TOPIC_BY_STAGE.items()
        },
    )
    delay_micros = micros_between("record_ts", "diagnostic_ts")
    return project(
        trace_stats,
        "*",
        chain_state="""CASE WHEN records = 0 THEN 'no_record' WHEN diagnostics = 0 THEN 'no_diagnostic'
                            ELSE 'complete' END""",
        delay_ms=f"({delay_micros} - pmod({delay_micros}, {MILLISECOND})) div {MILLISECOND}",
        over_budget=f"delay_ms >= {_DIAGNOSIS_BUDGET_MS}",
    )
