"""Predict which stable patients will reach the warning level within a minute.

The model is a logistic regression on a patient's recent scores. Its features are small integers, so
the examples are pre-aggregated into a count per feature combination. Training then takes one pass over
the data plus a fit on a table whose size is bounded regardless of input size, and is deterministic.
"""

import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pulseward.functions.sql import literal
from pulseward.functions.times import SECOND, micros_between
from pulseward.operators.points import build_score_timeline
from pulseward.operators.timeline import previous_non_null, recent, next_non_null
from pulseward.relational import aggregate, derive, project
from pulseward.sources.outputs import AppendOnlyTable
from pulseward.vocabulary import HISTORY_SIZE, MIN_SCORE_BY_RISK_LEVEL

HORIZON_SECONDS = 60
_WARNING_SCORE = MIN_SCORE_BY_RISK_LEVEL["WARNING"]
# Examples from one patient are highly correlated, so the effective sample size is below the row count.
_REGULARIZATION = 0.2


def _clamp(value: str, upper_bound: int) -> str:
    return f"int(least(greatest({value}, 0), {upper_bound}))"


def _log2_seconds_since(start_ts: str) -> str:
    """Return SQL for the log2 bucket of the seconds since ``start_ts``. Null maps to the highest bucket."""
    return _clamp(
        f"coalesce(log2(1 + {micros_between(start_ts, 'ts')} / {SECOND}), 99)", 12
    )


# Each feature uses only the patient's scores up to the example's timestamp. There are at most
# 5 * 10 * 13 * 10 * 13 * 13 feature combinations.
FEATURES = {
    "score": _clamp("total_score", _WARNING_SCORE - 1),
    "recent_peak": _clamp("array_max(history)", 9),
    "recent_mean": _clamp(
        "2 * aggregate(history, 0D, (total, past) -> total + past) / size(history)", 12
    ),
    "recent_raised": f"size(filter(history, past -> past >= {_WARNING_SCORE}))",
    "since_raised": _log2_seconds_since("last_raised_ts"),
    "pace": _log2_seconds_since("previous_ts"),
}


class Model(NamedTuple):
    """A fitted logistic regression."""

    intercept: float
    weights: dict[str, float]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of deterioration to a DataFrame that has the feature columns."""
        terms = [
            literal(self.intercept),
            *(f"{literal(weight)} * {name}" for name, weight in self.weights.items()),
        ]
        return derive(df, probability=f"1 / (1 + exp(-({' + '.join(terms)})))")

    def save(self, spark: SparkSession, path: str, version: int = 0) -> None:
        """Save the model as a single-row table."""
        coefficients = {"intercept": self.intercept} | self.weights
        row = project(
            spark.range(1, numPartitions=1),
            **{name: literal(value) for name, value in coefficients.items()},
        )
        AppendOnlyTable(spark, path).write(row, version)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load the latest saved version of the model."""
        weights = AppendOnlyTable(spark, path).read_newest().first().asDict()
        return cls(weights.pop("intercept"), weights)


def examples(mews_points: DataFrame) -> DataFrame:
    """Return each stable score with its features and ``label`` (null if no score follows within the horizon)."""
    elevated_ts = f"IF(total_score >= {_WARNING_SCORE}, ts, NULL)"
    timeline = build_score_timeline(mews_points).scan(
        history=recent("total_score", HISTORY_SIZE),
        previous_ts=previous_non_null("ts"),
        last_raised_ts=previous_non_null(elevated_ts),
        next_ts=next_non_null("ts"),
        next_raised_ts=next_non_null(elevated_ts),
    )
    horizon = HORIZON_SECONDS * SECOND
    label = f"""CASE WHEN {micros_between("ts", "next_raised_ts")} <= {horizon} THEN 1
                     WHEN {micros_between("ts", "next_ts")} <= {horizon} THEN 0 END"""
    stable_scores = timeline.where(f"total_score < {_WARNING_SCORE}").rows
    return project(
        stable_scores, "patient_id", "ts", "total_score", label=label, **FEATURES
    )


def fit(labelled_examples: DataFrame) -> Model:
    """Train on labelled examples. If either class is missing, the model predicts the smoothed base rate."""
    example_counts = aggregate(
        labelled_examples, [*FEATURES, "label"], weight="count(*)"
    )
    # A single sorted partition makes the summation order deterministic. Its size is bounded by the feature grid.
    sorted_counts = example_counts.repartition(1).sortWithinPartitions(
        *FEATURES, "label"
    )
    training = sorted_counts.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(FEATURES)})"))
    ).persist()
    try:
        positives, negatives = project(
            training, "sum(weight * label)", "sum(weight * (1 - label))"
        ).first()
        if not positives or not negatives:
            return Model(
                math.log(((positives or 0) + 1) / ((negatives or 0) + 1)),
                dict.fromkeys(FEATURES, 0.0),
            )
        lr_model = LogisticRegression(
            weightCol="weight", regParam=_REGULARIZATION, maxIter=30, tol=1e-4
        ).fit(training)
        return Model(
            float(lr_model.intercept),
            dict(zip(FEATURES, map(float, lr_model.coefficients))),
        )
    finally:
        training.unpersist()
