"""Streaming health metrics and failure alerts for page fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.aggregates import preceding_rows_window
from hourbook.sources.pages import (
    FETCH_KEY,
    STATUS_THROTTLED,
    deduplicate_pages,
    summarize_fetches,
    parse_page_outcomes,
    repartition_pages,
)
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Merge, Store
from hourbook.sources.tables import EVENT_PAGES, Table
from hourbook.streaming.runner import (
    CATCH_UP_TRIGGER,
    TriggerConfig,
    upsert_stream,
    run_stream,
)

FETCH_HEALTH = Table(
    "fetch_health",
    {
        "window_start": "timestamp_ntz",
        "pages": "bigint",
        "mailboxes": "bigint",
        "failed_pages": "bigint",
        "throttled_pages": "bigint",
        "entries": "bigint",
        "failure_rate": "double",
    },
    key=("window_start",),
    month_of="window_start",
)
FETCH_HISTORY = Table(
    "fetch_history",
    {
        "run_id": "bigint",
        "user_email": "string",
        "usable": "boolean",
        "began_at": "timestamp_ntz",
    },
    key=(*FETCH_KEY, "usable"),
    month_of="began_at",
)
FAILURE_ALERTS = Table(
    "failure_alerts",
    {
        "user_email": "string",
        "first_run_id": "bigint",
        "last_run_id": "bigint",
        "failures": "bigint",
        "recovered_run_id": "bigint",
    },
    key=("user_email", "first_run_id"),
)

HEALTH_INTERVAL = "5 minutes"
FAILURES_FOR_ALERT = 2


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    trigger_config: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Aggregate page volume, failures and throttling over five-minute windows of fetch time."""
    input_store = Store.open(spark, data_dir)
    raw_pages = input_store.landing.stream(
        EVENT_PAGES, trigger_config.files_per_batch
    ).withColumn("window_start", F.window("fetched_at", HEALTH_INTERVAL)["start"])
    pages = deduplicate_pages(parse_page_outcomes(raw_pages, count_entries=True))
    # Streaming does not support distinct aggregations, so deduplicate first and then count.
    mailboxes = raw_pages.selectExpr(
        "window_start", "user_email AS mailbox"
    ).dropDuplicates()
    metrics = (
        pages.unionByName(mailboxes, allowMissingColumns=True)
        .groupBy("window_start")
        .agg(
            F.count("page_no").alias("pages"),
            F.count("mailbox").alias("mailboxes"),
            F.count_if(~F.col("is_good")).alias("failed_pages"),
            F.count_if(F.col("status") == STATUS_THROTTLED).alias("throttled_pages"),
            F.sum("entries").alias("entries"),
        )
        .withColumn("failure_rate", F.expr("failed_pages / pages"))
    )
    store = upsert_stream(
        metrics, input_store.continued_in(store_dir), FETCH_HEALTH, trigger_config
    )
    return store.read(FETCH_HEALTH)


def stream_failure_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    trigger_config: TriggerConfig = CATCH_UP_TRIGGER
) -> DataFrame:
    """Maintain alerts for consecutive fetch failures per mailbox, resolved by the next success.

    A late page can turn a success into a failure and merge two failure streaks, so fetch outcomes
    are persisted and each batch recomputes the alerts for potentially affected mailboxes.
    """

    def process_batch(pages: DataFrame, snapshot: Store) -> Store:
        outcomes = parse_page_outcomes(repartition_pages(pages))
        fetches = materialize(
            summarize_fetches(outcomes).select(*FETCH_HISTORY.columns)
        )
        # A success can only resolve or split an alert that is still open or recovered in a later run.
        affects_alert = F.expr(
            "user_email = alerted AND coalesce(run_id < recovered_run_id, true)"
        )
        alerts = snapshot.read(FAILURE_ALERTS).withColumnRenamed(
            "user_email", "alerted"
        )
        relevant_fetches = fetches.filter("NOT usable").union(
            fetches.join(alerts, affects_alert, "left_semi")
        )
        affected_mailboxes = materialize(
            relevant_fetches.select("user_email").distinct()
        )
        history = (
            snapshot.read(FETCH_HISTORY)
            .union(fetches)
            .join(affected_mailboxes, "user_email", "left_semi")
            .groupBy(*FETCH_KEY)
            .agg(F.bool_and("usable").alias("usable"))
        )
        return snapshot.commit(
            Merge.record(FETCH_HISTORY, fetches),
            Merge(
                FAILURE_ALERTS,
                _find_failure_streaks(history),
                removing=affected_mailboxes,
            ),
        )

    input_store = Store.open(spark, data_dir)
    store = input_store.continued_in(store_dir).create(FETCH_HISTORY, FAILURE_ALERTS)
    source = input_store.landing.stream(EVENT_PAGES, trigger_config.files_per_batch)
    return run_stream(
        FAILURE_ALERTS.name, source, store, process_batch, trigger_config
    ).read(FAILURE_ALERTS)


def _find_failure_streaks(history: DataFrame) -> DataFrame:
    # Gaps and islands: a failure streak and the success that ends it share the same count of
    # preceding successes. The window has one row per run, regardless of the mailbox's page count.
    preceding_runs = preceding_rows_window(["user_email"], "run_id")
    failed_run_id = F.when(~F.col("usable"), F.col("run_id"))
    return (
        history.withColumn("streak", F.count_if("usable").over(preceding_runs))
        .groupBy("user_email", "streak")
        .agg(
            F.min(failed_run_id).alias("first_run_id"),
            F.max(failed_run_id).alias("last_run_id"),
            F.count(failed_run_id).alias("failures"),
            F.max(F.when(F.col("usable"), F.col("run_id"))).alias("recovered_run_id"),
        )
        .filter(F.col("failures") >= FAILURES_FOR_ALERT)
    )
