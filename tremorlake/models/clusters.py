"""Source areas from k-means on epicenters, run on the unit sphere to handle the antimeridian."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    floor,
    get,
    lit,
    sqrt,
    var_pop,
)

from tremorlake.functions.geo import AXES, is_valid_coordinate, unit_vector
from tremorlake.schemas import INT
from tremorlake.workspace import materialize

# Epicenters are pre-aggregated into grid cells this many times smaller than their spread.
_CELLS_PER_SPREAD = 200

# k-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 3
_MAX_REFINEMENT_STEPS = 50


def epicenter_clusters(
    events: DataFrame, clusters: int = 20, tolerance: float = 0.002, seed: int = 0
) -> DataFrame:
    """Assign each event with valid coordinates to the nearest of up to `clusters` centers.

    The centers are fitted on weighted grid cells, which are far fewer than the events. They are
    then refined on all events until the relative reduction in squared distance is at most
    `tolerance`.
    """
    points = materialize(
        events.filter(is_valid_coordinate())
        .withColumns(unit_vector())
        .select("id", *AXES)
    )
    centers = _refine_centers(
        points, _fit_initial_centers(points, clusters, seed), tolerance
    )
    x, y, z = centers.T
    latitudes, longitudes = np.degrees(
        [np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]
    ).tolist()
    return points.withColumn("cluster_id", _nearest_center_index(centers)).select(
        "id",
        "cluster_id",
        get(lit(latitudes), "cluster_id").alias("center_latitude"),
        get(lit(longitudes), "cluster_id").alias("center_longitude"),
    )


def _fit_initial_centers(points: DataFrame, clusters: int, seed: int) -> np.ndarray:
    spread = points.agg(sqrt(sum(map(var_pop, AXES)))).first()[0]
    if not spread:
        return np.array([[1.0, 0.0, 0.0]])
    cell_size = max(spread / _CELLS_PER_SPREAD, 1e-12)
    cell_keys = (floor(col(axis) / cell_size).alias(f"cell_{axis}") for axis in AXES)
    centroid = array_to_vector(array(*map(avg, AXES))).alias("features")
    cells = materialize(
        points.groupBy(*cell_keys).agg(F.count("*").alias("events"), centroid)
    )
    kmeans = KMeans(k=clusters, distanceMeasure="cosine", weightCol="events")
    models = [
        kmeans.setSeed(seed + run).fit(cells) for run in range(_NUM_INITIALIZATIONS)
    ]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return _normalize_vectors(np.array(best_model.clusterCenters()))


def _refine_centers(
    points: DataFrame, centers: np.ndarray, tolerance: float
) -> np.ndarray:
    """Refine the centers with spherical k-means. Each iteration collects one row per center."""
    for _ in range(_MAX_REFINEMENT_STEPS):
        sums, num_events = np.zeros_like(centers), 0
        cluster_stats = points.groupBy(_nearest_center_index(centers)).agg(
            F.count("*"), *map(F.sum, AXES)
        )
        for cluster, count, *vector in cluster_stats.collect():
            sums[cluster], num_events = vector, num_events + count
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        # Between unit vectors, the squared distance is 2 minus twice the dot product.
        cost = 2 * (num_events - (sums * centers).sum())
        improvement = cost - 2 * (num_events - norms.sum())
        if improvement <= tolerance * cost or improvement <= 1e-15 * num_events:
            return centers
        centers = _normalize_vectors(np.where(norms > 0, sums, centers))
    raise RuntimeError(f"The centers did not converge in {_MAX_REFINEMENT_STEPS} steps")


def _nearest_center_index(centers: np.ndarray) -> Column:
    x, y, z = map(col, AXES)
    similarities = array(*(x * cx + y * cy + z * cz for cx, cy, cz in centers.tolist()))
    return (array_position(similarities, array_max(similarities)) - 1).cast(INT)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
