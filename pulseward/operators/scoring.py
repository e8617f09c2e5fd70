"""Compute the modified early warning score (MEWS) for snapshots."""

from pyspark.sql import DataFrame

from pulseward.functions.clinical import classify_risk_level, score_component
from pulseward.operators.timeline import Timeline, previous_non_null
from pulseward.relational import derive
from pulseward.vocabulary import SCORE_TERMS, TERM_COLUMNS


def score(snapshots: DataFrame) -> DataFrame:
    """Add the component scores, the ``total_score`` and its ``risk_level``.

    A missing vital is treated as 0, so it scores as a dangerously low reading.
    ``tolerant_score`` and ``tolerant_level`` assign no points to a missing vital instead.
    """
    tolerant_component_exprs = (
        f"IF({term.vital.column} IS NULL, 0, {term.column})" for term in SCORE_TERMS
    )
    return derive(
        snapshots,
        **{
            term.column: score_component(term, f"coalesce({term.vital.column}, 0D)")
            for term in SCORE_TERMS
        },
        avpu_score="0",
        total_score=" + ".join((*TERM_COLUMNS, "avpu_score")),
        risk_level=classify_risk_level("total_score"),
        tolerant_score=" + ".join(tolerant_component_exprs),
        tolerant_level=classify_risk_level("tolerant_score"),
    )


def with_previous_score(timeline: Timeline) -> DataFrame:
    """Score each snapshot and add the previous one's ID, score (default 0) and risk level (default stable)."""
    lagged_timeline = timeline.with_rows(score(timeline.rows)).scan(
        previous_message_id=previous_non_null("message_id"),
        _before=previous_non_null("total_score"),
    )
    return derive(
        lagged_timeline.result(),
        previous_score="coalesce(_before, 0)",
        previous_level=classify_risk_level("_before"),
    ).drop("_before")
