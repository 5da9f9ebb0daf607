"""Customer segmentation by purchase behavior, complementing the fixed bands.

Merchant categories are free text, so their cardinality is unbounded. Lloyd's algorithm is therefore implemented as
joins between long-format profile and centroid tables, which takes every category into account. To converge in one or
two iterations, it is initialized from the best of several K-means runs on feature-hashed profiles of fixed dimension.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.concurrency import map_concurrently
from tallyhouse.operators.activity import join_account_owners
from tallyhouse.operators.hot_keys import skew_join
from tallyhouse.sources.scratch import materialize
from tallyhouse.sources.stored import StoredTable

HASHED_AXES = 1024
# One in four initializations converges to a poor local optimum, so try several.
N_RESTARTS = 8
# Stop iterating when at most this fraction of customers would be reassigned.
CONVERGENCE_THRESHOLD = 0.005
# Differences in squared distance below this tolerance are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-13


def purchase_profiles(
    transactions: DataFrame, accounts: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return each customer's `share` of purchases by merchant category, with one row per category they bought in."""
    purchases = transactions.filter(
        "transaction_type = 'purchase' AND merchant_category IS NOT NULL"
    )
    return (
        join_account_owners(purchases, accounts, customers)
        .groupBy("customer_id", "merchant_category")
        .agg(F.expr("count(*) AS purchases"))
        .selectExpr(
            "*", "sum(purchases) OVER (PARTITION BY customer_id) AS purchase_count"
        )
        .selectExpr(
            "customer_id",
            "purchase_count",
            "merchant_category",
            "purchases / purchase_count AS share",
        )
    )


def cluster_customers(
    profiles: DataFrame,
    centroids_table: StoredTable,
    num_clusters: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Return each customer's cluster and squared distance to its centroid, and write the centroids to `centroids_table`.

    The result has fewer than `num_clusters` clusters only if there are fewer distinct profiles. Clusters are numbered
    by descending size, so that their IDs are stable across runs.
    """
    profiles = materialize(profiles, "purchase_profiles")
    members = _initial_assignments(profiles, num_clusters, seed)
    while True:
        members = materialize(members, "cluster_members")
        centroids = materialize(_compute_centroids(profiles, members), "cluster_means")
        distances = materialize(
            _with_distances(profiles, members, centroids, num_clusters),
            "cluster_distances",
        )
        cluster_stats = distances.groupBy("cluster_no").agg(
            F.expr("count(*) AS size"),
            F.expr("count_if(nearest != cluster_no) AS leaving"),
            F.expr("max(struct(sq_distance, customer_id)) AS farthest"),
        )
        cluster_stats = sorted(
            cluster_stats.collect(), key=lambda row: (-row.size, row.cluster_no)
        )
        clusters_by_size = [row.cluster_no for row in cluster_stats]
        max_sq_distance, farthest_customer_id = max(
            (row.farthest for row in cluster_stats), default=(0, None)
        )
        num_reassigned = sum(row.leaving for row in cluster_stats)
        can_fill_empty_cluster = (
            len(cluster_stats) < num_clusters and max_sq_distance > _ROUNDING_TOLERANCE
        )
        if can_fill_empty_cluster and not num_reassigned:
            empty_cluster = min(set(range(num_clusters)).difference(clusters_by_size))
            next_cluster = F.when(
                F.col("customer_id") == farthest_customer_id, empty_cluster
            ).otherwise(F.col("cluster_no"))
        elif can_fill_empty_cluster or num_reassigned > CONVERGENCE_THRESHOLD * sum(
            row.size for row in cluster_stats
        ):
            next_cluster = F.col("nearest")
        else:
            size_rank = (
                F.array_position(
                    F.lit(clusters_by_size).cast("array<int>"), F.col("cluster_no")
                ).cast("int")
                - 1
            )
            centroids_table.replace(centroids.withColumn("cluster_no", size_rank))
            return distances.select(
                "customer_id",
                "purchase_count",
                size_rank.alias("cluster_no"),
                "sq_distance",
            )
        members = distances.select("customer_id", next_cluster.alias("cluster_no"))


def _compute_centroids(profiles: DataFrame, members: DataFrame) -> DataFrame:
    assigned_profiles = profiles.join(members, "customer_id")
    share_sums = assigned_profiles.groupBy("cluster_no", "merchant_category").agg(
        F.sum("share").alias("sum")
    )
    cluster_sizes = members.groupBy("cluster_no").agg(
        F.expr("count(*) AS customer_count")
    )
    return share_sums.join(F.broadcast(cluster_sizes), "cluster_no").selectExpr(
        "cluster_no",
        "customer_count",
        "merchant_category",
        "sum / customer_count AS mean_share",
    )


def _with_distances(
    profiles: DataFrame, members: DataFrame, centroids: DataFrame, num_clusters: int
) -> DataFrame:
    """Return each customer's `sq_distance` to their assigned centroid, and the cluster with the `nearest` centroid."""
    cluster_ids = range(num_clusters)
    # Adding the centroid's squared norm accounts for the categories that are absent from a customer's profile.
    sq_norms = dict(
        centroids.groupBy("cluster_no")
        .agg(F.expr("sum(mean_share * mean_share)"))
        .collect()
    )
    pivoted_centroids = centroids.groupBy("merchant_category").agg(
        *(
            F.expr(f"sum(if(cluster_no = {i}, mean_share, 0)) AS mean_{i}")
            for i in cluster_ids
        )
    )
    distances = (
        F.expr(f"sum(share * (share - 2 * mean_{i}))") + sq_norms.get(i, float("inf"))
        for i in cluster_ids
    )
    has_closer_centroid = (
        f"array_min(distances) < distances[cluster_no] - {_ROUNDING_TOLERANCE}"
    )
    return (
        skew_join(profiles, pivoted_centroids, ["merchant_category"], "customer_id")
        .groupBy("customer_id", "purchase_count")
        .agg(F.array(*distances).alias("distances"))
        .join(members, "customer_id")
        .selectExpr(
            "customer_id",
            "purchase_count",
            "cluster_no",
            "greatest(distances[cluster_no], 0) AS sq_distance",
            f"if({has_closer_centroid}, int(array_position(distances, array_min(distances))) - 1, cluster_no) AS nearest",
        )
    )


def _initial_assignments(
    profiles: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    hashed = profiles.withColumn(
        "axis", F.pmod(F.xxhash64("merchant_category"), F.lit(HASHED_AXES))
    )
    feature_indices = F.lit(
        sorted(row.axis for row in hashed.select("axis").distinct().collect())
    ).cast("array<bigint>")
    # Round so that identical profiles produce identical vectors regardless of summation order.
    feature_values = F.transform(
        feature_indices,
        lambda index: F.round(F.coalesce(F.col("shares")[index], F.lit(0.0)), 9),
    )
    feature_arrays = (
        hashed.groupBy("customer_id", "axis")
        .agg(F.sum("share").alias("share"))
        .groupBy("customer_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("axis", "share"))).alias(
                "shares"
            )
        )
        .select("customer_id", feature_values.alias("position"))
        .sortWithinPartitions("customer_id")
    )
    feature_arrays = materialize(feature_arrays, "customer_positions")
    num_clusters = (
        feature_arrays.select(F.xxhash64("position"))
        .distinct()
        .limit(num_clusters)
        .count()
    )
    if num_clusters < 2:
        return feature_arrays.selectExpr("customer_id", "0 AS cluster_no")
    vectors = feature_arrays.withColumn("features", array_to_vector("position"))

    def fit(restart: int) -> KMeansModel:
        return KMeans(
            k=num_clusters,
            seed=seed + restart,
            maxIter=60,
            tol=1e-3,
            predictionCol="cluster_no",
        ).fit(vectors)

    best_model = min(
        map_concurrently(profiles.sparkSession, range(N_RESTARTS), fit),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(vectors).select("customer_id", "cluster_no")
