"""Model training and batch inference jobs."""

from pyspark.sql import DataFrame, SparkSession

from pulseward import schemas
from pulseward.models import deterioration, personal_ranges
from pulseward.plans.runs import resolve_run_number
from pulseward.sources.outputs import SnapshotTable
from pulseward.sources.scratch import scratch_scope
from pulseward.sources.tables import read_parquet


def learn_ranges(spark: SparkSession, vital_points: str, output: str) -> DataFrame:
    """Fit, write and return each patient's personal normal ranges."""
    ranges = personal_ranges.fit_ranges(
        read_parquet(spark, vital_points, schemas.VITAL_POINTS)
    )
    return SnapshotTable(spark, output).publish(
        ranges, resolve_run_number(spark, output, [vital_points])
    )


def train_deterioration(
    spark: SparkSession, mews_points: str, output: str
) -> deterioration.Model:
    """Train the deterioration model on all patients and save it as the next version."""
    with scratch_scope():
        examples = deterioration.examples(
            read_parquet(spark, mews_points, schemas.MEWS_POINTS)
        )
        model = deterioration.fit(examples.where("label IS NOT NULL"))
    model.save(spark, output, resolve_run_number(spark, output, [mews_points]))
    return model


def predict_deterioration(
    spark: SparkSession, mews_points: str, model: str, output: str
) -> DataFrame:
    """Write and return the saved model's predicted probability of deterioration for each stable score."""
    loaded_model = deterioration.Model.load(spark, model)
    with scratch_scope():
        examples = deterioration.examples(
            read_parquet(spark, mews_points, schemas.MEWS_POINTS)
        )
        predictions = loaded_model.predict(examples).select(
            "patient_id", "ts", "total_score", "probability"
        )
        return SnapshotTable(spark, output).publish(
            predictions, resolve_run_number(spark, output, [mews_points], loaded_model)
        )
