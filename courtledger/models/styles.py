"""Playing-style models: player similarity search and archetype clustering of player-seasons."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtledger.functions.dates import season
from courtledger.operators.neighbours import nearest_neighbours
from courtledger.stats.games import with_short_names
from courtledger.storage.scratch import pin
from courtledger.warehouse import Warehouse

STYLE_STATS = ("pts", "tpa", "trb", "ast", "stl", "blk")
MIN_MINUTES = 200

_FEATURE_INDICES = range(len(STYLE_STATS))
_PROFILES_PER_TASK = 500_000


def style_profiles(box_scores: DataFrame) -> DataFrame:
    """Build a ``vector`` of standardised per-minute rates for each qualifying player-season.

    A player-season qualifies with at least ``MIN_MINUTES`` minutes played.
    """
    rates = pin(
        with_short_names(box_scores.dropna(subset=("player_name", "game_date")))
        .groupBy(season().alias("season"), "player_name")
        .agg(
            F.sum("mp").alias("minutes"),
            *(
                F.expr(f"try_divide(zeroifnull(sum({s})), sum(mp)) AS {s}")
                for s in STYLE_STATS
            ),
        )
        .filter(F.col("minutes") >= MIN_MINUTES)
    )
    feature_stats = rates.selectExpr(
        *(
            f"struct(avg({s}), stddev_pop({s}), min({s}) < max({s}))"
            for s in STYLE_STATS
        )
    ).first()
    z_scores = [
        (F.col(stat) - mean) / stddev if has_variance else F.lit(0.0)
        for stat, (mean, stddev, has_variance) in zip(STYLE_STATS, feature_stats)
    ]
    return rates.select(
        "season", "player_name", "minutes", F.array(*z_scores).alias("vector")
    )


def similar_players(box_scores: DataFrame, k: int = 5) -> DataFrame:
    """Return each profile's ``k`` approximate nearest neighbours within the same season."""
    points = style_profiles(box_scores).selectExpr(
        "season pool", "player_name name", "vector"
    )
    return nearest_neighbours(points, len(STYLE_STATS), k).toDF(
        "season", "player_name", "place", "similar_name", "distance"
    )


def cluster_archetypes(
    box_scores: DataFrame, warehouse: Warehouse, k: int = 6
) -> DataFrame:
    """Cluster the profiles with k-means, store the centroids and return each profile's cluster."""
    profiles = style_profiles(box_scores)
    num_profiles = profiles.count()
    if num_profiles:
        # K-means initialisation samples per partition. Deterministic partitioning and row order
        # make the clusters reproducible across runs and sessions.
        points = (
            profiles.repartition(
                num_profiles // _PROFILES_PER_TASK + 4, "player_name", "season"
            )
            .sortWithinPartitions("player_name", "season")
            .withColumn("features", array_to_vector(F.col("vector")))
        )
        k_means = KMeans(k=k, seed=0, maxIter=100, tol=5e-3, predictionCol="archetype")
        assignments = pin(k_means.fit(points).transform(points).drop("features"))
    else:
        assignments = profiles.withColumn("archetype", F.lit(0))

    centroid = F.array(*(F.avg(F.col("vector")[i]) for i in _FEATURE_INDICES)).alias(
        "centre"
    )
    warehouse.archetype_centres.replace(
        assignments.groupBy("archetype").agg(F.count("*").alias("members"), centroid)
    )
    squared_distance = " + ".join(
        f"pow(vector[{i}] - centre[{i}], 2)" for i in _FEATURE_INDICES
    )
    # Safe to broadcast: the table has one row per cluster.
    centroids = F.broadcast(warehouse.archetype_centres.read())
    return assignments.join(centroids, "archetype").selectExpr(
        "season",
        "player_name",
        "minutes",
        "archetype",
        f"sqrt({squared_distance}) AS distance",
    )
