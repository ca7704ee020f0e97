"""Monitoring reports for mailbox fetches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourbook.operators.joins import skew_aware_join
from hourbook.operators.normalize import normalize
from hourbook.operators.ordering import number_rows
from hourbook.sources.directory import read_listed_mailboxes
from hourbook.sources.pages import (
    FETCH_KEY,
    PAGE_KEY,
    decode,
    deduplicate_pages,
    explode_entries,
    summarize_fetches,
    get_latest_usable_fetches,
    parse_page_outcomes,
    read_pages,
    filter_usable_pages,
)
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENT_PAGES, EVENTS
from hourbook.sources.zones import build_zone_lookup


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page and entry counts, the first failure and a usable flag per run and mailbox."""
    pages = parse_page_outcomes(
        read_pages(Store.open(spark, data_dir)), count_entries=True
    )
    failed_page = F.when(~F.col("is_good"), F.col("page_no"))
    return (
        deduplicate_pages(pages)
        .groupBy(*FETCH_KEY)
        .agg(
            F.count("*").alias("pages"),
            F.count(failed_page).alias("failed_pages"),
            F.min(failed_page).alias("first_failed_page"),
            F.min_by("status", failed_page).alias("first_failed_status"),
            F.sum("entries").alias("entries"),
            F.bool_and("is_good").alias("usable"),
        )
    )


def sync_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetch status and accepted and rejected event counts per run and listed mailbox."""
    inputs = Store.open(spark, data_dir)
    pages = materialize(decode(read_pages(inputs)))
    accepted_id = F.when(F.isnull("reject_reason"), F.col("event_id"))
    counts = (
        normalize(
            explode_entries(deduplicate_pages(filter_usable_pages(pages))),
            build_zone_lookup(inputs),
        )
        .groupBy(*FETCH_KEY)
        .agg(
            F.count("*").alias("fetched"),
            F.count(accepted_id).alias("accepted"),
            F.count("reject_reason").alias("rejected"),
            F.count_distinct(accepted_id).alias("distinct_events"),
        )
    )
    status = F.expr(
        "CASE WHEN usable IS NULL THEN 'not_fetched' WHEN NOT usable THEN 'failed'"
        " WHEN fetched IS NULL THEN 'empty' ELSE 'synced' END"
    )
    metrics = ("fetched", "accepted", "rejected", "distinct_events")
    return (
        _build_expected_fetches(inputs)
        .join(summarize_fetches(pages), list(FETCH_KEY), "left")
        .join(counts, list(FETCH_KEY), "left")
        .withColumn("status", status)
        .selectExpr(
            *FETCH_KEY,
            "status",
            *(f"IF(status = 'synced', {c}, 0) AS {c}" for c in metrics),
        )
    )


def fetch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events added, removed or changed between consecutive usable fetches of a mailbox."""
    compared_fields = ("id", "subject", "start", "end", "categories")
    pages = materialize(
        decode(read_pages(Store.open(spark, data_dir)), *compared_fields)
    )
    mailbox_window = Window.partitionBy("user_email").orderBy("run_id")
    adjacent_runs = (
        summarize_fetches(pages)
        .filter("usable")
        .select(
            *FETCH_KEY,
            F.lag("run_id").over(mailbox_window).alias("previous_run"),
            F.lead("run_id").over(mailbox_window).alias("next_run"),
        )
    )
    usable_pages = skew_aware_join(
        pages, materialize(adjacent_runs), FETCH_KEY, spread_by=PAGE_KEY
    )
    snapshots = (
        explode_entries(usable_pages)
        .filter("entry.id <> ''")
        .groupBy(
            *FETCH_KEY, "previous_run", "next_run", F.col("entry.id").alias("event_id")
        )
        .agg(F.max_by("entry", F.struct("page_no", "position")).alias("entry"))
    )
    event_window = Window.partitionBy("user_email", "event_id").orderBy("run_id")
    event_history = snapshots.withColumns(
        {
            "earlier": F.lag("entry").over(event_window),
            "last_seen": F.lag("run_id").over(event_window),
            "next_seen": F.lead("run_id").over(event_window),
        }
    )
    times_unchanged = " AND ".join(
        f"entry.`{boundary}`.{field} <=> earlier.`{boundary}`.{field}"
        for boundary in ("start", "end")
        for field in ("dateTime", "timeZone")
    )
    # Each snapshot can emit two changes: an add or update in its own fetch, a removal in the next.
    return (
        event_history.selectExpr(
            "*",
            f"""CASE WHEN previous_run IS NULL THEN NULL
                     WHEN NOT last_seen <=> previous_run THEN 'added'
                     WHEN NOT ({times_unchanged}) THEN 'moved'
                     WHEN NOT entry.categories <=> earlier.categories THEN 'recategorised'
                     WHEN NOT entry.subject <=> earlier.subject THEN 'retitled' END AS coming""",
            "CASE WHEN NOT next_seen <=> next_run THEN 'removed' END AS going",
        )
        .selectExpr(
            "user_email",
            "event_id",
            "stack(2, run_id, previous_run, coming, next_run, run_id, going)"
            " AS (run_id, previous_run_id, change)",
        )
        .filter("change IS NOT NULL")
        .select("user_email", "run_id", "event_id", "previous_run_id", "change")
    )


def mailbox_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each known mailbox as unlisted, never synced, stale or fresh, and report its lag."""
    inputs = Store.open(spark, data_dir)
    listed = read_listed_mailboxes(inputs).selectExpr(
        "user_email", "true AS listed", "false AS active"
    )
    fetched = inputs.read(EVENT_PAGES).selectExpr("user_email", "false", "false")
    stored = inputs.read(EVENTS).selectExpr("user_email", "false", "NOT is_deleted")
    mailboxes = (
        listed.union(fetched)
        .union(stored)
        .groupBy("user_email")
        .agg(
            F.bool_or("listed").alias("listed"),
            F.count_if("active").alias("active_events"),
        )
        .join(
            get_latest_usable_fetches(parse_page_outcomes(read_pages(inputs))),
            "user_email",
            "left",
        )
    )
    runs = number_rows(_read_run_ids(inputs), [F.desc("run_id")])
    runs_behind = F.coalesce(F.col("row_no") - 1, runs.agg(F.count("*")).scalar())
    return (
        skew_aware_join(mailboxes, runs, "run_id", "left", spread_by="user_email")
        .withColumn("runs_behind", runs_behind)
        .selectExpr(
            "user_email",
            "CASE WHEN NOT listed THEN 'unlisted' WHEN run_id IS NULL THEN 'never_synced'"
            " WHEN runs_behind > 0 THEN 'stale' ELSE 'fresh' END AS status",
            "run_id AS last_good_run",
            "ended_at AS last_good_at",
            "runs_behind",
            "active_events",
        )
    )


def _read_run_ids(inputs: Store) -> DataFrame:
    return inputs.read(EVENT_PAGES).select("run_id").distinct()


def _build_expected_fetches(inputs: Store) -> DataFrame:
    """Cross join listed mailboxes with runs, replicating runs per hash bucket for parallelism."""
    num_buckets = int(inputs.spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("user_email"), F.lit(num_buckets))
    all_buckets = F.expr(f"explode(sequence(0L, {num_buckets - 1}L))")
    return (
        read_listed_mailboxes(inputs)
        .withColumn("bucket", bucket)
        .join(
            _read_run_ids(inputs).withColumn("bucket", all_buckets).hint("merge"),
            "bucket",
        )
        .drop("bucket")
    )
