"""Operational metrics for the pipeline: message counters, latencies and activity."""

from pyspark.sql import DataFrame

from pulseward.functions.numbers import is_finite
from pulseward.functions.sql import conditional_array, literal, struct
from pulseward.functions.times import (
    HOUR,
    MILLISECOND,
    floor_timestamp,
    micros_between,
    format_utc_timestamp,
)
from pulseward.operators.records import deduplicate_records
from pulseward.relational import aggregate, project
from pulseward.vocabulary import UNKNOWN

# Upper bounds of the latency histogram buckets, in milliseconds.
LATENCY_BUCKETS_MS = (1, 2, 5, 10, 20, 50, 100, 200, 500)

# Latency budget for each stage between a device and a published diagnostic.
# The publish budget covers the collector's 5 ms of processing and 10 ms of sending.
LATENCY_BUDGETS_MS = {
    "network": 10,
    "publish": 15,
    "queue": 50,
    "compute": 100,
    "output": 10,
    "end_to_end": 200,
}


def compute_collector_counters(routed_df: DataFrame) -> DataFrame:
    """Count messages received per device type, processed per status and dead-lettered per reason.

    Takes the output of ``messages.route``, as either a batch or a streaming DataFrame.
    """
    label_exprs = {
        "received": f"coalesce(nullif(device_type, ''), '{UNKNOWN}')",
        "processed": "processing.validation_status",
        "dead_letter": "dlq_reason",
    }
    unpivoted_df = (
        project(routed_df, **label_exprs)
        .unpivot([], list(label_exprs), "metric", "label")
        .where("label IS NOT NULL")
    )
    return aggregate(unpivoted_df, ["metric", "label"], messages="count(*)")


def latency_histogram(records: DataFrame) -> DataFrame:
    """Return the cumulative histogram of collector processing latency, including empty buckets."""
    upper_bounds = {str(bound): str(bound) for bound in LATENCY_BUCKETS_MS} | {
        "+Inf": "double('inf')"
    }
    latencies_df = deduplicate_records(
        project(records, "message_id", "processing.latency_ms").where(
            is_finite("latency_ms")
        )
    )
    bucket_exprs = (
        struct(
            upper_ms=literal(label),
            records=f"count_if(latency_ms <= {bound})",
            latency_sum_ms=f"coalesce(sum(latency_ms) FILTER (WHERE latency_ms <= {bound}), 0D)",
        )
        for label, bound in upper_bounds.items()
    )
    return project(
        project(latencies_df, buckets=f"array({', '.join(bucket_exprs)})"),
        "inline(buckets)",
    )


def compare_latency_to_budget(records: DataFrame) -> DataFrame:
    """Return latency budget breaches and approximate percentiles per ingest stage and device type."""
    stages = (
        ("network", "sent_at", "received_at"),
        ("publish", "received_at", "published_at"),
    )
    durations_expr = conditional_array(
        (
            f"{start} IS NOT NULL AND {end} IS NOT NULL",
            struct(
                stage=literal(stage),
                budget_ms=str(LATENCY_BUDGETS_MS[stage]),
                ms=elapsed_ms_expr(start, end),
            ),
        )
        for stage, start, end in stages
    )
    timestamps_df = project(
        records,
        "message_id",
        "processing.received_at",
        "published_at",
        device_type=f"coalesce(source.device_type, '{UNKNOWN}')",
        sent_at="array_min(observations.device_ts)",
    )
    summary_df = aggregate(
        project(timestamps_df.distinct(), "device_type", f"inline({durations_expr})"),
        ["stage", "device_type", "budget_ms"],
        records="count(*)",
        over_budget="count_if(ms >= budget_ms)",
        found="percentile_approx(ms, array(0.5, 0.95, 0.99), 4000)",
    )
    return project(
        summary_df,
        "* EXCEPT (found)",
        p50_ms="found[0]",
        p95_ms="found[1]",
        p99_ms="found[2]",
    )


def elapsed_ms_expr(start: str, end: str) -> str:
    """Return SQL for the milliseconds from ``start`` to ``end``, clamped to 0 if clock skew makes it negative."""
    return f"greatest({micros_between(start, end)}, 0) / {MILLISECOND}D"


def estimate_active_counts(device_events: DataFrame) -> DataFrame:
    """Count data messages and estimate distinct devices and patients per hour, per day and overall.

    Builds hourly HyperLogLog sketches and merges them for the coarser grains. IDs are hashed first
    because the sketch ignores empty strings.
    """
    messages_df = device_events.where("event_kind = 'vitals'")
    hashed_id_exprs = {
        name: f"IF({name}_id IS NULL, NULL, xxhash64({name}_id))"
        for name in ("device", "patient")
    }
    hourly_df = aggregate(
        project(
            messages_df,
            "event_id",
            hour_start=floor_timestamp("ts", HOUR),
            **hashed_id_exprs,
        ).distinct(),
        ["hour_start"],
        messages="count(*)",
        **{name: f"hll_sketch_agg({name}, 14)" for name in hashed_id_exprs},
    )
    formatted_hour = format_utc_timestamp("hour_start")
    grains_expr = f"""stack(3, 'hour', replace(substring_index({formatted_hour}, ':', 1), ' ', 'T'),
                          'day', substring_index({formatted_hour}, ' ', 1),
                          'all', 'all') AS (grain, period_label)"""
    return aggregate(
        project(hourly_df, "*", grains_expr),
        ["grain", "period_label"],
        messages="sum(messages)",
        **{
            f"{name}_estimate": f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in hashed_id_exprs
        },
    )
