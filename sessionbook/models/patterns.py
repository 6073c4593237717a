"""Cluster sessions by publication pattern."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, array_position

from sessionbook.clock import RunClock
from sessionbook.operators.day_sets import collect_days_by_key, gaps
from sessionbook.schemas import SESSION_KEY
from sessionbook.sources.scratch import Scratch, materialize_for_session

# The ``silence`` feature saturates at 1 after this many days of inactivity.
_SILENCE_CAP_DAYS = 90
_CLUSTER_FEATURES = {
    "density": "day_count / span",
    "gap_share": "longest_pause / span",
    "silence": f"least(greatest(datediff(run_day, last_day) / {_SILENCE_CAP_DAYS}, 0), 1)",
}
# Restart k-means if a cluster is empty or the cost exceeds this fraction of the total sum of squares.
_MAX_COST = 0.5
_MAX_INITIALIZATIONS = 5


def cluster_sessions(
    feed_df: DataFrame, clock: RunClock, num_clusters: int = 4
) -> DataFrame:
    """Cluster sessions by fraction of days published, longest gap and time since last publication.

    All three features are scaled to [0, 1]. Cluster IDs are ordered by centroid ``density``.
    """
    spark = feed_df.sparkSession
    features_df = materialize_for_session(
        compute_publication_patterns(feed_df)
        .withColumns(clock.columns())
        .selectExpr(
            *SESSION_KEY,
            *(f"{expr} as {name}" for name, expr in _CLUSTER_FEATURES.items()),
        )
    )
    with Scratch(spark) as scratch:
        centroids = _centres(
            scratch.store(features_df.groupBy(*_CLUSTER_FEATURES).count()), num_clusters
        )
    return features_df.withColumn("cluster_id", _nearest_centroid(centroids))


def compute_publication_patterns(feed_df: DataFrame) -> DataFrame:
    """Compute each session's distinct day count, longest gap, date span and last day."""
    return (
        collect_days_by_key(feed_df, SESSION_KEY)
        .withColumn("gaps", gaps("days"))
        .selectExpr(
            *SESSION_KEY,
            "size(days) as day_count",
            "coalesce(array_max(gaps), 1) - 1 as longest_pause",
            "datediff(element_at(days, -1), days[0]) + 1 as span",
            "element_at(days, -1) as last_day",
        )
    )


def _centres(points_df: DataFrame, num_clusters: int) -> list[tuple[float, ...]]:
    """Fit k-means to distinct points weighted by ``count`` and return the sorted centroids."""
    total_sum_of_squares = " + ".join(
        f"sum(count * {name} * {name}) - pow(sum(count * {name}), 2) / sum(count)"
        for name in _CLUSTER_FEATURES
    )
    point_count, cost_threshold = points_df.selectExpr(
        "count(*)", f"({total_sum_of_squares}) * {_MAX_COST}"
    ).first()
    if point_count <= num_clusters:
        return sorted(map(tuple, points_df.select(*_CLUSTER_FEATURES).collect()))

    vectors_df = points_df.select(
        array_to_vector(array(*_CLUSTER_FEATURES)).alias("features"), "count"
    )
    fits = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=num_clusters, weightCol="count", seed=seed, maxIter=100, tol=1e-3
        ).fit(vectors_df)
        num_empty = num_clusters - sum(size > 0 for size in model.summary.clusterSizes)
        centroids = sorted(
            tuple(map(float, centroid)) for centroid in model.clusterCenters()
        )
        fits.append((num_empty, model.summary.trainingCost, centroids))
        if not num_empty and model.summary.trainingCost <= cost_threshold:
            break
    return min(fits)[-1]


def _nearest_centroid(centroids: list[tuple[float, ...]]) -> Column:
    distances = ", ".join(
        " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_CLUSTER_FEATURES, centroid)
        )
        for centroid in centroids
    )
    distances = F.expr(f"cast(array({distances}) as array<double>)")
    return (array_position(distances, array_min(distances)) - 1).cast("int")
