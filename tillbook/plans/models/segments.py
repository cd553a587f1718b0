"""Clustering of tills by their hourly sales profile."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import sales
from tillbook.schemas import INT
from tillbook.sources.tables import Source, Tables, open_tables
from tillbook.storage.folders import cached, materialize

HOURS = range(24)
# K-means can converge to a poor local optimum, so fit once per seed and keep the best model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 300
TILLS_PER_TASK = 200_000


def till_segments(
    spark: SparkSession, source: Source, n_segments: int = 4, min_tickets: int = 50
) -> DataFrame:
    """Assign each till to a segment using k-means over its 24 hourly ticket shares.

    ``distance`` is the Euclidean distance from the till to its segment's centroid. Segments are
    numbered in order of their centroid's peak hour.
    """
    profiles = materialize(
        _build_hourly_profiles(open_tables(spark, source), min_tickets), "profiles"
    )
    centroids = sorted(
        _fit_segment_centroids(profiles, n_segments), key=lambda c: (c.index(max(c)), c)
    )
    distances = F.array(*map(_distance_to_centroid, centroids))
    return profiles.withColumn("distances", distances.cast("array<double>")).select(
        "device_id",
        "n_tickets",
        _index_of(F.array_max("profile"), "profile").alias("peak_hour"),
        _index_of(F.array_min("distances"), "distances").alias("segment"),
        F.array_min("distances").alias("distance"),
    )


def _build_hourly_profiles(tables: Tables, min_tickets: int) -> DataFrame:
    shares = (F.count_if(F.col("hour") == hour) / F.count("*") for hour in HOURS)
    return (
        sales.compute_ticket_totals(tables.tickets, tables.lines)
        .select("device_id", F.hour("sold_at").alias("hour"))
        .groupBy("device_id")
        .agg(F.count("*").alias("n_tickets"), F.array(*shares).alias("profile"))
        .filter(F.col("n_tickets") >= min_tickets)
    )


def _fit_segment_centroids(profiles: DataFrame, n_segments: int) -> list[list[float]]:
    distinct_profiles = profiles.select("profile").distinct().take(n_segments + 1)
    if len(distinct_profiles) <= n_segments:
        return [row.profile for row in distinct_profiles]
    # K-means initialisation samples by partition and row position, so make both deterministic.
    features = (
        profiles.repartition(profiles.count() // TILLS_PER_TASK + 1, "device_id")
        .sortWithinPartitions("device_id")
        .select(array_to_vector(F.col("profile")).alias("features"))
    )
    with cached(features):
        best_model = min(
            (_fit_kmeans(features, n_segments, seed) for seed in SEEDS),
            key=_training_cost,
        )
    return [center.tolist() for center in best_model.clusterCenters()]


def _fit_kmeans(features: DataFrame, n_segments: int, seed: int) -> KMeansModel:
    kmeans = KMeans(
        k=n_segments, seed=seed, initSteps=n_segments, maxIter=MAX_ITERATIONS, tol=1e-9
    )
    return kmeans.fit(features)


def _training_cost(model: KMeansModel) -> float:
    return model.summary.trainingCost


def _distance_to_centroid(mean: list[float]) -> Column:
    squared_diffs = F.zip_with("profile", F.lit(mean), lambda x, y: (x - y) ** 2)
    return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))


def _index_of(value: Column, array: str) -> Column:
    return (F.array_position(array, value) - 1).cast(INT)
