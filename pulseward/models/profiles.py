"""Cluster patients into clinical profiles by their mean vital signs."""

from collections.abc import Iterable

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from pulseward.functions.sql import literal
from pulseward.operators.points import deduplicate_points
from pulseward.relational import aggregate, derive, project
from pulseward.sources.scratch import materialize
from pulseward.vocabulary import PARAMETERS, VITAL_COLUMNS, VITALS

_PATIENTS_PER_PARTITION = 250_000
_Z_SCORE_COLUMNS = tuple(f"{column}_z" for column in VITAL_COLUMNS)
# Relative tolerance: smaller differences between means are treated as floating-point error.
_EPSILON = 1e-12


def typical_vitals(vital_points: DataFrame) -> DataFrame:
    """Compute the mean of each vital for patients who have all six. Zeros indicate signal loss and are excluded."""
    means = aggregate(
        deduplicate_points(vital_points, PARAMETERS).where("value <> 0"),
        ["patient_id"],
        **{
            vital.column: f"avg(value) FILTER (WHERE parameter = '{vital.parameter}')"
            for vital in VITALS
        },
    )
    return means.dropna(subset=list(VITAL_COLUMNS))


def cluster_patients(vital_points: DataFrame, num_clusters: int = 8) -> DataFrame:
    """Assign each patient a ``profile`` by k-means on standardized means, with the ``distance`` to its centroid."""
    patients, num_patients = _standardize(
        materialize(typical_vitals(vital_points), "typical-vitals")
    )
    centroids = (
        _fit_centroids(patients, num_patients, num_clusters)
        if num_patients > 1 and num_clusters > 1
        else [[0.0] * len(VITALS)]
    )
    distances = ", ".join(
        f"struct({_squared_distance(map(literal, centroid))} AS d, {cluster_id} AS profile)"
        for cluster_id, centroid in enumerate(centroids)
    )
    clustered = derive(patients, profile=f"array_min(array({distances})).profile")
    profile_means = aggregate(
        clustered,
        ["profile"],
        **{f"{name}_mean": f"avg({name})" for name in _Z_SCORE_COLUMNS},
    )
    return project(
        clustered.join(broadcast(profile_means), "profile"),
        "patient_id",
        *VITAL_COLUMNS,
        "profile",
        distance=f"sqrt({_squared_distance(f'{name}_mean' for name in _Z_SCORE_COLUMNS)})",
    )


def _standardize(patients: DataFrame) -> tuple[DataFrame, int]:
    """Return the patients with a z-score column added for each vital, and the patient count."""
    moment_aggs = {
        column: f"struct(avg({column}), stddev_pop({column}))"
        for column in VITAL_COLUMNS
    }
    moments = project(patients, patients="count(*)", **moment_aggs).first()
    z_score_exprs = {}
    for column, z_column in zip(VITAL_COLUMNS, _Z_SCORE_COLUMNS):
        mean, stddev = moments[column]
        has_variance = stddev is not None and stddev > _EPSILON * abs(mean)
        z_score_exprs[z_column] = (
            f"({column} - {literal(mean)}) / {literal(stddev)}"
            if has_variance
            else "0D"
        )
    return derive(patients, **z_score_exprs), moments["patients"]


def _fit_centroids(
    patients: DataFrame, num_patients: int, num_clusters: int
) -> list[list[float]]:
    """Return sorted k-means centroids. Rounding and a fixed seed, partitioning and row order make them reproducible."""
    features_expr = (
        f"array({', '.join(f'round({name}, 6)' for name in _Z_SCORE_COLUMNS)})"
    )
    training = (
        project(patients, "patient_id", point=features_expr)
        .repartition(num_patients // _PATIENTS_PER_PARTITION + 1, "patient_id")
        .sortWithinPartitions("patient_id")
        .select(array_to_vector("point").alias("features"))
    )
    kmeans_model = KMeans(k=num_clusters, seed=1, maxIter=20, tol=1e-2).fit(training)
    return sorted(
        centroid.round(6).tolist() for centroid in kmeans_model.clusterCenters()
    )


def _squared_distance(centroid: Iterable[str]) -> str:
    return " + ".join(
        f"pow({name} - {coordinate}, 2)"
        for name, coordinate in zip(_Z_SCORE_COLUMNS, centroid)
    )
