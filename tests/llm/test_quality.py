"""Test the quality classifier's held-out accuracy, solver convergence and edge-case handling."""

import random

import numpy as np
import pyarrow as pa
import pytest

from pulseward.llm import quality, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    load_sample_rows,
    prose,
    with_clashing_columns,
)
from tests.support import data_dir

pytestmark = pytest.mark.side_by_side


def create_labels_df(spark, rows):
    columns = {
        name: pa.array([row[i] for row in rows], pa.int64())
        for i, name in enumerate(("doc_id", "quality"))
    }
    return spark.createDataFrame(pa.table(columns))


def generate_text(rng, is_high_quality):
    """Generate synthetic prose, corrupting it unless ``is_high_quality`` is true."""
    return prose(rng, 30) if is_high_quality else prose(rng, 30).replace(" ", "$$$ ")


def test_held_out_accuracy_on_sample_documents(spark):
    true_labels = {
        row["doc_id"]: row["quality"] for row in load_sample_rows("labels", "sf0.01")
    }
    rows = queries.score_quality(spark, data_dir("sf0.01")).collect()
    assert len(rows) == len(load_sample_rows("documents", "sf0.01"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and true_labels.get(row.doc_id) == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_are_excluded_from_training(spark):
    assert (
        queries.read_training_labels(spark, data_dir("sf0.01"))
        .where("crc32(string(doc_id)) % 5 = 0")
        .isEmpty()
    )


def test_solver_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 2))
    signs = np.sign(points @ [1, -2] + 0.5 + rng.normal(size=60))

    def objective(weights):
        return (
            weights @ weights / 2
            + np.maximum(1 - signs * (points @ weights[:2] + weights[2]), 0).sum()
        )

    solution = quality.solve_svm_dual(
        [(np.arange(2), *row) for row in zip(points, signs)], 1.0, 1e-7
    )[[0, 1, -1]]
    assert all(
        objective(solution) <= objective(solution + step) + 1e-5
        for step in rng.normal(size=(500, 3)) / 50
    )


def test_ratios_and_margins_match_dense_reference_fit(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, doc_id % 3) for doc_id in range(150)]
    labels = np.array([(doc_id % 3 > 0) != (doc_id % 17 == 0) for doc_id in range(150)])
    docs = documents(spark, list(enumerate(texts)))
    model = quality.fit(
        docs, create_labels_df(spark, list(enumerate(labels.astype(int).tolist())))
    )

    train_ids = [
        row.doc_id
        for row in docs.where(
            "abs(shiftright(xxhash64('lot', doc_id), 1)) % 5 > 0"
        ).collect()
    ]
    features, offsets = quality._extract_features(pa.array(texts))
    feature_ids = np.unique(features)
    signs = 2 * labels[train_ids] - 1
    dense = np.array(
        [
            np.isin(feature_ids, doc_features)
            for doc_features in np.split(features, offsets[1:-1])
        ]
    )
    smoothing = 1 / (min((signs > 0).sum(), (signs < 0).sum()) + 1)
    freqs = [
        dense[train_ids][signs == sign].sum(axis=0) / ((signs == sign).sum() + 1)
        + smoothing
        for sign in (1, -1)
    ]
    assert np.allclose(model.ratios[feature_ids], np.log(freqs[0] / freqs[1]))

    feature_groups = np.split(
        dense * model.ratios[feature_ids],
        [np.searchsorted(feature_ids, 1 << 18)],
        axis=1,
    )
    points = np.hstack(
        [
            *(
                group / np.sqrt((group**2).sum(1, keepdims=True) + 1)
                for group in feature_groups
            ),
            np.ones((150, 1)),
        ]
    )
    signed_points = points[train_ids] * signs[:, None]
    duals = np.zeros(len(train_ids))
    kernel = signed_points @ signed_points.T
    step = 1 / np.linalg.eigvalsh(kernel)[-1]
    for _ in range(5000):
        duals = np.clip(duals - step * (kernel @ duals - 1), 0, 0.3)
    assert np.allclose(
        model.margins(features, offsets), points @ (duals @ signed_points), atol=0.05
    )


def test_handles_training_limits_invalid_labels_and_edge_case_rows(spark):
    rng = random.Random(0)
    rows = [(doc_id, generate_text(rng, doc_id % 3)) for doc_id in range(240)]
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (4, 1),
        (999, 0),
    ]
    edge_cases = [
        (None, None),
        rows[4],
        (500, prose(rng, 100_000)),
        *enumerate(EDGE_CASE_TEXTS, 600),
    ]
    docs = with_clashing_columns(documents(spark, rows + edge_cases))
    model = quality.fit(
        docs,
        with_clashing_columns(create_labels_df(spark, labels)),
        max_rows=150,
        max_indicators=6000,
    )

    scored = collect_and_check_passthrough(quality.classify(docs, model))
    assert len(scored) == len(rows + edge_cases) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    by_id = {row["doc_id"]: row for row in scored}
    assert all(
        by_id[doc_id]["predicted"] == (doc_id % 3 > 0)
        for doc_id in (*range(200, 240), 500)
    )
    assert by_id[None]["score"] == by_id[600]["score"]
    assert quality.drop_low_quality(docs, model).count() == sum(
        row["predicted"] for row in scored
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([0] * 30, 0), ([1] * 30, 1)]
)
def test_handles_empty_or_single_class_labels(spark, labels, predicted):
    docs = documents(
        spark, [(doc_id, prose(random.Random(doc_id), 10)) for doc_id in range(40)]
    )
    scored = quality.classify(
        docs, quality.fit(docs, create_labels_df(spark, list(enumerate(labels))))
    ).collect()
    assert {row.predicted for row in scored} == {predicted}
    assert labels or {row.score for row in scored} == {0.5}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    assert (
        quality.classify(
            docs, quality.fit(docs, create_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )
