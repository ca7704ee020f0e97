"""Approximate aggregations using fixed-size sketches, built per task before the shuffle."""

from math import isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_columns
from hourbook.functions.times import minutes_between, format_month
from hourbook.operators.categories import activity_links, filter_events_without_project
from hourbook.operators.lookups import active
from hourbook.operators.timesheets import project_entries
from hourbook.plans.defaults import REPORT_ZONE
from hourbook.sources.store import Overwrite, Store
from hourbook.sources.tables import Table

PROJECT_REACH = Table(
    "project_reach",
    {
        "project_name": "string",
        "period": "string",
        "events": "bigint",
        "sketch": "binary",
    },
    key=("project_name", "period"),
)

# 2^14 HyperLogLog registers: a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
# Keeps the count error for frequent subjects below 0.03% of all events.
_MAX_TRACKED_SUBJECTS = 10_000


def approx_project_reach(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    zone: str = REPORT_ZONE,
) -> DataFrame:
    """Estimate the distinct mailbox count per project, by month and overall (period ``all``).

    Monthly sketches are written to ``project_reach``. ``hll_union_agg`` can roll them up to any
    longer period without rescanning the events, as it does here for ``all``.
    """
    store = Store.open(spark, data_dir).continued_in(store_dir)
    sketch = F.hll_sketch_agg(F.xxhash64("user_email"), _HLL_LG_CONFIG_K)
    sketches = (
        project_entries(store.calendar(), zone)
        .groupBy("project_name", format_month("event_date").alias("period"))
        .agg(F.count("*").alias("events"), sketch.alias("sketch"))
    )
    monthly = store.commit(Overwrite(PROJECT_REACH, sketches)).read(PROJECT_REACH)
    overall = monthly.groupBy("project_name", F.lit("all").alias("period")).agg(
        *sum_columns("events"), F.hll_union_agg("sketch").alias("sketch")
    )
    periods = monthly.unionByName(overall)
    return periods.withColumn("mailboxes", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of event duration for each activity."""
    calendar = Store.open(spark, data_dir).calendar()
    percentiles = (50, 90, 99)
    quantiles = F.percentile_approx(
        minutes_between(), [p / 100 for p in percentiles], _PERCENTILE_ACCURACY
    )
    return (
        active(calendar.events)
        .join(activity_links(calendar), "event_id", "left")
        .groupBy("activity_name")
        .agg(
            F.count("*").alias("events"),
            *(
                quantiles[index].alias(f"p{p}_minutes")
                for index, p in enumerate(percentiles)
            ),
        )
    )


def approx_frequent_subjects(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.005
) -> DataFrame:
    """Return subjects that occur in at least ``min_share`` of the events without a project.

    Subjects are lowercased and trimmed. The threshold is lowered by 10% to avoid false negatives
    from estimation error, so slightly rarer subjects are returned too.
    """
    if not 0.003 <= min_share <= 1:
        raise ValueError("The sketch can vouch for shares from 0.003 to 1")
    threshold = 0.9 * min_share
    calendar = Store.open(spark, data_dir).calendar()
    # Merge sketches in two stages so that no single task receives all of them. The second stage
    # groups by a constant because Spark fails when merging sketches over empty input.
    num_merge_groups = isqrt(int(spark.conf.get("spark.sql.shuffle.partitions")))
    merged_sketch = f"approx_top_k_combine(sketch, {_MAX_TRACKED_SUBJECTS})"
    return (
        filter_events_without_project(active(calendar.events), calendar)
        .selectExpr("lower(trim(subject)) AS subject_key")
        .filter("subject_key <> ''")
        .groupBy(F.spark_partition_id() % num_merge_groups)
        .agg(
            F.expr(
                f"approx_top_k_accumulate(subject_key, {_MAX_TRACKED_SUBJECTS}) AS sketch"
            ),
            F.count("*").alias("events"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.expr(
                f"approx_top_k_estimate({merged_sketch}, {int(2 / threshold)}) AS commonest"
            ),
            F.sum("events").alias("total"),
        )
        .selectExpr("inline(commonest) AS (subject_key, events)", "total")
        .filter(F.col("events") >= threshold * F.col("total"))
        .drop("total")
    )
