"""Clustering of boards into peer groups with similar volume and cycle times."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowgauge.operators.cycles import timed_cycles
from flowgauge.operators.lookups import card_boards
from flowgauge.scale.concurrency import run_concurrently
from flowgauge.scale.percentiles import count_durations, percentiles, rank_durations
from flowgauge.sources.files import materialize

_CLUSTERING_FEATURES = ("cycles", "median_minutes", "p85_minutes")


def peer_groups(
    events: DataFrame,
    cards: DataFrame,
    num_groups: int = 4,
    min_cycles: int = 20,
    num_runs: int = 8,
) -> DataFrame:
    """Assign a `peer_group` to each board with at least `min_cycles` non-negative cycle times.

    Boards are clustered by k-means on the standardised logarithms of their cycle count, median
    and p85. K-means can converge to a poor local optimum, so the best of `num_runs` runs is used.
    """
    cycles = timed_cycles(events, card_boards(cards)).where(F.col("seconds") >= 0)
    profiles = materialize(
        rank_durations(cycles, ["board_id"])
        .groupBy("board_id")
        .agg(count_durations().alias("cycles"), *percentiles(50, 85))
        .where(F.col("cycles") >= min_cycles),
        "board-profiles",
    )
    if profiles.isEmpty():
        return profiles.withColumn("peer_group", F.lit(0))
    log_features = profiles.withColumn(
        "logs", array_to_vector(F.array(*map(F.log1p, _CLUSTERING_FEATURES)))
    )
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled_features = scaler.fit(log_features).transform(log_features)

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_groups, seed=seed, tol=0.01, predictionCol="peer_group"
        ).fit(scaled_features)

    models = run_concurrently(events.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_features).select(
        "board_id", *_CLUSTERING_FEATURES, "peer_group"
    )
