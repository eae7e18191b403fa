"""K-means clustering of currency pairs by volatility, from pegged to highly volatile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratehouse.frames import checkpoint_and_count
from ratehouse.models.moves import compute_daily_moves
from ratehouse.schemas import PAIR, STAGING
from ratehouse.sources.inputs import read_input

_FEATURE_COLUMNS = ("mean_move", "sd_move")
_POINTS_PER_TASK = 200_000
_SEEDS = range(20)


def _fit_centroids(
    points: DataFrame, n_points: int, n_clusters: int
) -> list[tuple[float, ...]]:
    """Return the centroids of ``n_clusters`` non-empty clusters, or the distinct points if at most that many exist."""
    weighted_points = points.groupBy(*_FEATURE_COLUMNS).count()
    sample = weighted_points.select(*_FEATURE_COLUMNS).take(n_clusters + 1)
    if len(sample) <= n_clusters:
        return [tuple(point) for point in sample]

    # K-means initialisation samples by row position, so partition and sort by the features to make it deterministic.
    partitioned = weighted_points.repartition(
        n_points // _POINTS_PER_TASK + 1, *_FEATURE_COLUMNS
    ).sortWithinPartitions(*_FEATURE_COLUMNS)
    vectors = VectorAssembler(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features"
    ).transform(partitioned)
    for seed in _SEEDS:
        model = KMeans(
            k=n_clusters, seed=seed, weightCol="count", maxIter=200, tol=1e-9
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]
    raise RuntimeError(f"k-means left a cluster empty with each of {len(_SEEDS)} seeds")


def with_cluster(points: DataFrame, n_clusters: int) -> DataFrame:
    """Add the k-means ``cluster_no`` of each ``mean_move, sd_move`` point, numbered from 1 by ascending mean move."""
    points, n_points = checkpoint_and_count(points)
    centroids = sorted(_fit_centroids(points, n_points, n_clusters))
    distances = F.array(
        *[
            F.hypot(F.col("mean_move") - mean, F.col("sd_move") - sd)
            for mean, sd in centroids
        ]
    )
    distances = distances.cast("array<double>")
    return points.withColumn(
        "cluster_no", F.array_position(distances, F.array_min(distances)).cast("int")
    )


def cluster_pairs(
    staged: DataFrame, n_clusters: int = 4, min_moves: int = 20
) -> DataFrame:
    """Cluster pairs by the mean and standard deviation of their daily moves."""
    points = (
        compute_daily_moves(staged)
        .groupBy(*PAIR)
        .agg(
            F.avg("move").alias("mean_move"),
            F.stddev_samp("move").alias("sd_move"),
            F.count("*").alias("n_moves"),
        )
    )
    return with_cluster(
        points.filter(F.col("n_moves") >= min_moves).drop("n_moves"), n_clusters
    )


def pair_behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the staged pairs to four volatility clusters."""
    return cluster_pairs(read_input(spark, data_dir, STAGING))
