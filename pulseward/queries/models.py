"""Model training and inference queries."""

from pyspark.sql import DataFrame, SparkSession

from pulseward.models import deterioration, personal_ranges, profiles
from pulseward.relational import project
from pulseward.sources.outputs import AppendOnlyTable
from pulseward.sources.scratch import new_scratch_path, materialize_if_large
from pulseward.sources.tables import read_table

# Split by patient to avoid leakage between the training and holdout sets.
HOLDOUT_CONDITION = "right(patient_id, 1) IN ('1', '4', '7')"


def personal_range_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save each patient's normal ranges, then count the archived readings outside them."""
    fitted_ranges = personal_ranges.fit_ranges(
        read_table(spark, data_dir, "vital_points")
    )
    saved_ranges = AppendOnlyTable(
        spark, new_scratch_path(spark, "personal-ranges")
    ).publish(fitted_ranges)
    return personal_ranges.count_out_of_range(
        read_table(spark, data_dir, "vital_records"), saved_ranges
    )


def deterioration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the deterioration model, then return its predictions on the holdout set."""
    labelled_df = deterioration.examples(
        read_table(spark, data_dir, "mews_points")
    ).where("label IS NOT NULL")
    labelled_df = materialize_if_large(labelled_df, "examples")
    model = deterioration.fit(labelled_df.where(f"NOT {HOLDOUT_CONDITION}"))
    model.save(spark, new_scratch_path(spark, "deterioration-model"))
    return project(
        model.predict(labelled_df.where(HOLDOUT_CONDITION)),
        "patient_id",
        "ts",
        "total_score",
        "label",
        "probability",
    )


def patient_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients and return each patient's typical vitals and clinical profile."""
    return profiles.cluster_patients(read_table(spark, data_dir, "vital_points"))
