"""Work pattern clustering based on each mailbox's activity distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.operators.categories import activity_links
from hourbook.operators.joins import skew_aware_join
from hourbook.operators.lookups import active
from hourbook.operators.ordering import number_rows
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Store

_MIN_TASKS = 8
_MAILBOXES_PER_TASK = 100_000


def cluster_work_patterns(
    spark: SparkSession, data_dir: str, *, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Cluster mailboxes by each activity's share of their activity links.

    Keeps the lowest-cost model from several seeded k-means runs, so results are deterministic.
    ``distance`` is the Euclidean distance from a mailbox's profile to its cluster centroid.
    """
    calendar = Store.open(spark, data_dir).calendar()
    link_counts = materialize(
        active(calendar.events)
        .join(activity_links(calendar), "event_id")
        .groupBy("user_email", "activity_name")
        .agg(F.count("*").alias("links"))
    )
    assignments = materialize(
        _cluster_profiles(_build_activity_profiles(link_counts), num_clusters, num_runs)
    )
    centroids = (
        assignments.select("cluster_no", F.posexplode("profile").alias("axis", "share"))
        .groupBy("cluster_no", "axis")
        .agg(F.avg("share").alias("share"))
        .groupBy("cluster_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("axis", "share")))["share"].alias(
                "mean"
            )
        )
    )
    diffs = F.zip_with("profile", "mean", lambda share, mean: share - mean)
    distance = F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x * x))
    return skew_aware_join(
        assignments, centroids, "cluster_no", spread_by="user_email"
    ).select("user_email", "activity_links", "cluster_no", distance.alias("distance"))


def _build_activity_profiles(link_counts: DataFrame) -> DataFrame:
    """Build each mailbox's ``profile``: an array of activity shares, ordered by activity name."""
    activity_index = number_rows(
        link_counts.select("activity_name").distinct(), ["activity_name"]
    )
    return materialize(
        skew_aware_join(
            link_counts, activity_index, "activity_name", spread_by="user_email"
        )
        .groupBy("user_email")
        .agg(
            F.sum("links").alias("activity_links"),
            F.map_from_entries(F.collect_list(F.struct("row_no", "links"))).alias(
                "by_axis"
            ),
        )
        .selectExpr(
            "user_email",
            "activity_links",
            f"transform(sequence(1L, {activity_index.count()}L),"
            " axis -> coalesce(by_axis[axis], 0) / activity_links) AS profile",
        )
    )


def _cluster_profiles(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    mailbox_count = profiles.count()
    if mailbox_count == 0:
        return profiles.withColumn("cluster_no", F.lit(0))
    # Sampling is seeded per partition, so partitioning must depend on the data, not the Spark cluster.
    training_data = (
        profiles.repartition(
            _MIN_TASKS + mailbox_count // _MAILBOXES_PER_TASK, "user_email"
        )
        .sortWithinPartitions("user_email")
        .withColumn("features", array_to_vector("profile"))
    )
    kmeans = KMeans(k=num_clusters, predictionCol="cluster_no", maxIter=100, tol=1e-6)
    models = [kmeans.setSeed(seed).fit(training_data) for seed in range(num_runs)]
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(training_data).drop("features")
