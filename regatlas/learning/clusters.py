"""Cluster register blocks by how their fields are accessed, so that each cluster can share a test plan."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from regatlas.functions import access
from regatlas.functions.columns import with_sql_columns, aliased_exprs
from regatlas.operators.lanes import Lane
from regatlas.operators.normalize import yielding_rows
from regatlas.operators.registers import decode_access
from regatlas.operators.sheets import SHEET_KEY, RegisterRows, per_sheet
from regatlas.storage.scratch import materialize
from regatlas.storage.tables import Table

SHARE_FEATURES = {
    "read_only_share": "access = 'read-only'",
    "read_write_share": "access = 'read-write'",
    "write_only_share": "access = 'write-only'",
    "side_effect_share": access.has_side_effect(),
}

Point = Sequence[float]


@per_sheet
def access_profiles(sheets: Lane) -> DataFrame:
    """Compute the `SHARE_FEATURES` of each sheet over its fields with a known access code."""
    rows = decode_access(yielding_rows(sheets)).where("access IS NOT NULL")
    share_exprs = {
        name: f"sum(if({condition}, n_elements, 0)) / sum(n_elements)"
        for name, condition in SHARE_FEATURES.items()
    }
    return rows.groupBy(*SHEET_KEY).agg(*aliased_exprs(**share_exprs))


def cluster_blocks(
    register_rows: RegisterRows, output: str, k: int = 8, seed: int = 1
) -> DataFrame:
    """Return each sheet's profile with its k-means `cluster_id`, and write centroids and sizes to the `clusters` table.

    Produces `k` non-empty clusters, or one per distinct profile if there are fewer than `k`.
    """
    profiles = materialize(access_profiles(register_rows))
    # Deduplicate profiles into weighted points, so that k-means doesn't iterate over copies of a sheet.
    points = profiles.groupBy(*SHARE_FEATURES).agg(*aliased_exprs(weight="count(*)"))
    centroids = sorted(map(tuple, points.select(*SHARE_FEATURES).take(k + 1)))
    if len(centroids) > k:
        vectors = VectorAssembler(
            inputCols=list(SHARE_FEATURES), outputCol="features"
        ).transform(points)
        fitted_centroids = (
            KMeans(k=k, seed=seed, weightCol="weight", tol=1e-3)
            .fit(vectors)
            .clusterCenters()
        )
        centroids = reseed_empty_clusters(
            points, [centroid.tolist() for centroid in fitted_centroids], k
        )

    clustered = with_sql_columns(
        profiles, cluster_id=f"{_nearest_centroid_expr(centroids)}.cluster_id"
    )
    mean_exprs = {feature: f"avg({feature})" for feature in SHARE_FEATURES}
    Table(profiles.sparkSession, f"{output}/clusters").replace(
        clustered.groupBy("cluster_id").agg(
            *aliased_exprs(n_sheets="count(*)", **mean_exprs)
        )
    )
    return clustered


def reseed_empty_clusters(
    points: DataFrame, centroids: list[Point], k: int
) -> list[Point]:
    """Reseed each cluster that k-means left empty at the point farthest from its nearest centroid."""
    while True:
        points_by_cluster = with_sql_columns(
            points, nearest=_nearest_centroid_expr(centroids)
        ).groupBy("nearest.cluster_id")
        non_empty_clusters = sorted(
            points_by_cluster.agg(
                *aliased_exprs(
                    edge=f"max(struct(nearest.distance, {', '.join(SHARE_FEATURES)}))"
                )
            ).collect()
        )
        centroids = [centroids[cluster.cluster_id] for cluster in non_empty_clusters]
        if len(centroids) == k:
            return centroids
        centroids.append(max(cluster.edge for cluster in non_empty_clusters)[1:])


def _nearest_centroid_expr(centroids: Sequence[Point]) -> str:
    def squared_distance_expr(centroid: Point) -> str:
        return " + ".join(
            f"pow({feature} - {value!r}D, 2)"
            for feature, value in zip(SHARE_FEATURES, centroid)
        )

    candidates = (
        f"struct({squared_distance_expr(centroid)} AS distance, {cluster_id} AS cluster_id)"
        for cluster_id, centroid in enumerate(centroids)
    )
    return f"array_min(array({', '.join(candidates) or 'struct(0 AS cluster_id)'}))"
