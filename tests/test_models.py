"""Tests for the ML models: accuracy on held-out data, determinism, and degenerate input."""

from datetime import timedelta

import numpy as np
import pytest

from pulseward.functions.sql import literal
from pulseward.models import deterioration
from pulseward.plans import learning
from pulseward.queries import REPORT_TIME
from pulseward.queries.common_sql import POINTS, SCORES, render_per_vital
from pulseward.queries.models import deterioration_model, patient_profiles
from pulseward.sources.tables import read_table, table_path
from pulseward.vocabulary import PARAMETERS, VITAL_COLUMNS
from tests import awkward_tables
from tests.support import assert_same_rows, column, data_dir, run_sql, settings

pytestmark = pytest.mark.side_by_side

ALTERNATE_SHUFFLE_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.enabled": "false",
}

LABELS_SQL = f"""
WITH scores AS ({SCORES})
SELECT s.patient_id, s.ts, s.total_score, CAST(max(later.total_score) >= 5 AS INTEGER) AS label
FROM scores s JOIN scores later
    ON later.patient_id = s.patient_id AND later.ts > s.ts AND later.ts <= s.ts + INTERVAL 60 SECOND
WHERE s.total_score < 5 GROUP BY ALL"""

MEANS_SQL = f"""
SELECT * FROM (
    SELECT patient_id, {render_per_vital("avg(value) FILTER (parameter = '{parameter}') AS {column}")}
    FROM ({POINTS}) WHERE value <> 0 GROUP BY patient_id)
WHERE COLUMNS(*) IS NOT NULL"""


def test_deterioration_model_meets_holdout_auc_and_is_deterministic(spark):
    input_dir = data_dir("sf0.01")
    predictions = deterioration_model(spark, input_dir).toArrow()
    held_out = run_sql(
        f"FROM ({LABELS_SQL}) WHERE patient_id[-1] IN ('1', '4', '7')", input_dir
    )
    assert_same_rows(predictions.drop_columns("probability"), held_out)
    label = predictions["label"].to_numpy()
    probability = predictions["probability"].to_numpy()
    pair_concordance = np.sign(
        probability[label == 1][:, None] - probability[label == 0]
    )
    assert (pair_concordance.mean() + 1) / 2 >= 0.65
    assert 0 <= probability.min() and probability.max() <= 1
    with settings(spark, ALTERNATE_SHUFFLE_SETTINGS):
        assert_same_rows(deterioration_model(spark, input_dir), predictions)


def test_labels_use_one_minute_horizon_and_features_do_not_leak(spark, awkward):
    scores = read_table(spark, awkward, "mews_points")
    examples = deterioration.examples(scores)
    assert_same_rows(
        examples.where("label IS NOT NULL").drop(*deterioration.FEATURES),
        run_sql(LABELS_SQL, awkward),
    )
    cutoff_filter = f"ts <= {literal(REPORT_TIME - timedelta(minutes=20))}"
    assert_same_rows(
        deterioration.examples(scores.where(cutoff_filter)).drop("label"),
        examples.where(cutoff_filter).drop("label"),
    )


@pytest.mark.parametrize("seen", ["label = 0", "label = 1", "false"])
def test_model_fit_on_single_class_or_empty_data_predicts_and_round_trips(
    spark, awkward, tmp_path, seen
):
    examples = deterioration.examples(read_table(spark, awkward, "mews_points"))
    model = deterioration.fit(examples.where(seen))
    (probability,) = set(column(model.predict(examples), "probability"))
    assert 0 < probability < 1
    model.save(spark, str(tmp_path))
    assert deterioration.Model.load(spark, str(tmp_path)) == model


def test_saved_model_predictions_match_trained_model(spark, awkward, tmp_path):
    scores_path = table_path(awkward, "mews_points")
    model = learning.train_deterioration(spark, scores_path, f"{tmp_path}/model")
    predictions = learning.predict_deterioration(
        spark, scores_path, f"{tmp_path}/model", f"{tmp_path}/predictions"
    )
    expected = model.predict(
        deterioration.examples(read_table(spark, awkward, "mews_points"))
    )
    assert_same_rows(predictions, expected.select(predictions.columns))


def test_profiles_explain_most_variance_and_are_deterministic(spark):
    input_dir = data_dir("sf0.01")
    clustered = patient_profiles(spark, input_dir).toArrow()
    assert_same_rows(
        clustered.drop_columns(["profile", "distance"]), run_sql(MEANS_SQL, input_dir)
    )
    means = np.column_stack([clustered[name].to_numpy() for name in VITAL_COLUMNS])
    standardized = (means - means.mean(axis=0)) / means.std(axis=0)
    cluster_ids = clustered["profile"].to_numpy()
    centroids = np.array(
        [
            standardized[cluster_ids == cluster_id].mean(axis=0)
            for cluster_id in cluster_ids
        ]
    )
    distances = np.linalg.norm(standardized - centroids, axis=1)
    assert set(cluster_ids) <= set(range(8))
    assert clustered["distance"].to_numpy() == pytest.approx(distances, abs=1e-9)
    assert (distances**2).sum() <= 0.35 * (standardized**2).sum()
    with settings(spark, ALTERNATE_SHUFFLE_SETTINGS):
        assert_same_rows(patient_profiles(spark, input_dir), clustered)


@pytest.mark.parametrize("patients", [1, 7])
def test_patients_with_identical_vitals_share_a_profile(spark, tmp_path, patients):
    points = [
        {
            "write_id": 1,
            "patient_id": f"P{index}",
            "parameter": parameter,
            "value": 36.7,
            "ts": REPORT_TIME,
        }
        for index in range(patients)
        for parameter in PARAMETERS
    ]
    clustered = patient_profiles(
        spark, awkward_tables.write(tmp_path, {"vital_points": points})
    )
    assert column(clustered, "(profile, distance)") == [(0, 0)] * patients
