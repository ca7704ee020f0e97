"""Archiving of landed pages, to reduce what a sync reads without losing data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.operators.joins import skew_aware_join, filter_by_keys
from hourbook.operators.normalize import normalize
from hourbook.sources.pages import (
    FETCH_KEY,
    PAGE_KEY,
    decode,
    deduplicate_pages,
    explode_entries,
    summarize_fetches,
    read_pages,
    filter_usable_pages,
)
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Merge, Overwrite, Store, again_if_overtaken
from hourbook.sources.tables import ARCHIVED_PAGES, EVENT_PAGES
from hourbook.sources.zones import build_zone_lookup

_IS_ARCHIVED = "reason IN ('failed', 'superseded')"


@again_if_overtaken
def archive_landed_pages(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Split landed pages into retained and archived pages, and return each fetch's location.

    A fetch is retained if it is its mailbox's latest, its latest usable one, or the last to contain
    a valid version of some event. Retained pages are written to the store's ``event_pages``, which
    a batch sync can read instead of the input pages, and all others to ``archived_pages``. The
    input directory is not modified.
    """
    input_store = Store.open(spark, data_dir)
    store = input_store.continued_in(store_dir)
    archive = store.read_or_empty(ARCHIVED_PAGES)
    archived_fetches = materialize(archive.select(*FETCH_KEY, "reason").distinct())
    landed_pages = read_pages(input_store)
    unclassified_pages = skew_aware_join(
        landed_pages, archived_fetches, FETCH_KEY, "left_anti", spread_by="page_no"
    )
    reasons = materialize(
        _classify_fetch_retention(unclassified_pages, input_store).unionByName(
            archived_fetches.withColumn("last_versions", F.lit(0))
        )
    )
    unarchived_pages = deduplicate_pages(
        filter_by_keys(landed_pages, archive.select(*PAGE_KEY), "left_anti")
    )
    pages = skew_aware_join(
        materialize(unarchived_pages), reasons, FETCH_KEY, spread_by="page_no"
    )
    store = store.commit(
        Overwrite(EVENT_PAGES, pages.filter(f"NOT {_IS_ARCHIVED}")),
        Merge.record(ARCHIVED_PAGES, pages.filter(_IS_ARCHIVED)),
    )
    retained_pages, archived_pages = (
        store.read(table).selectExpr(*FETCH_KEY, "payload", f"'{location}' AS location")
        for table, location in ((EVENT_PAGES, "landing"), (ARCHIVED_PAGES, "archive"))
    )
    return (
        retained_pages.union(archived_pages)
        .groupBy(*FETCH_KEY, "location")
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("sum(nvl(length(payload), 0)) AS payload_chars"),
        )
        .join(reasons, list(FETCH_KEY))
        .select(
            *FETCH_KEY, "reason", "location", "last_versions", "pages", "payload_chars"
        )
    )


def _classify_fetch_retention(pages: DataFrame, input_store: Store) -> DataFrame:
    """Return why each fetch is retained or archived, and its count of latest valid versions."""
    decoded = materialize(decode(pages))
    latest_version_counts = (
        normalize(
            explode_entries(filter_usable_pages(decoded)),
            build_zone_lookup(input_store),
        )
        .filter("reject_reason IS NULL")
        .groupBy("user_email", "event_id")
        .agg(F.max("run_id").alias("run_id"))
        .groupBy(*FETCH_KEY)
        .agg(F.count("*").alias("last_versions"))
    )
    # Each window partition has one row per run, regardless of how many pages the mailbox has.
    mailbox_window = Window.partitionBy("user_email")
    run_id = F.col("run_id")
    reason = (
        F.when(run_id == F.max(run_id).over(mailbox_window), "latest")
        .when(
            run_id == F.max(F.when(F.col("usable"), run_id)).over(mailbox_window),
            "latest_usable",
        )
        .when(F.col("last_versions") > 0, "last_version")
        .when(F.col("usable"), "superseded")
        .otherwise("failed")
    )
    fetches = summarize_fetches(decoded).join(
        latest_version_counts, list(FETCH_KEY), "left"
    )
    return fetches.fillna(0).select(*FETCH_KEY, reason.alias("reason"), "last_versions")
