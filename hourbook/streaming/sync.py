"""Streaming sync of fetched pages. A fetch may span several files, but they arrive together."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.times import timestamp_literal, parse_date
from hourbook.operators.categories import (
    collect_keys_as_text,
    list_categories_for_all_events,
    list_categories_for_events,
)
from hourbook.operators.intake import (
    DAMAGED_LINES,
    page_verdicts,
    take_in,
    worst_outcomes,
)
from hourbook.operators.joins import prefilter_by_events
from hourbook.operators.sync_windows import RADIUS_DAYS, SyncDays
from hourbook.sources.pages import FETCH_KEY, parse_page_outcomes
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Merge, Overwrite, Store, again_if_overtaken
from hourbook.sources.tables import EVENTS, PAGE_LINES, STORED_TABLES, Table
from hourbook.streaming.ledger import define_ledger_table, merge_in_order
from hourbook.streaming.runner import (
    CATCH_UP_TRIGGER,
    DEFAULT_INTERVAL_MINUTES,
    TriggerConfig,
    BatchHandler,
    run_stream,
)

_FETCH_KEY_COLUMNS = {"run_id": "bigint", "user_email": "string"}
_COUNT_COLUMNS = ("damaged_pages", "current_events", "deleted_events")

FETCH_LOG = Table(
    "fetch_log",
    _FETCH_KEY_COLUMNS | {"began_at": "timestamp_ntz", "outcome": "string"},
    key=(*FETCH_KEY, "outcome"),
    month_of="began_at",
)
FETCH_JOURNAL = Table(
    "fetch_journal",
    _FETCH_KEY_COLUMNS
    | {"outcome": "string"}
    | dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    FETCH_KEY,
)

_PAGE_ARRIVAL_TYPE = (
    "struct<run_id: bigint, user_email: string, page_no: bigint, position: int>"
)
_CONTINUOUS_ARRIVALS = define_ledger_table(
    "continuous_sync_arrivals", _PAGE_ARRIVAL_TYPE
)


def keep_in_sync(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    interval_minutes: float = DEFAULT_INTERVAL_MINUTES,
) -> None:
    """Run :func:`continuous_sync` as a service: immediately, then at an interval until stopped."""
    continuous_sync(
        spark, data_dir, store_dir=store_dir, pace=TriggerConfig(interval_minutes)
    )


def continuous_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    radius_days: int = RADIUS_DAYS,
    pace: TriggerConfig = CATCH_UP_TRIGGER,
) -> DataFrame:
    """Sync incoming pages into the stored tables and return the events on termination.

    Each page's sync window is centred on its fetch date. The latest version of each id takes
    precedence, even if an older one is delivered late. Events no longer listed are left unchanged.
    """
    input_store = Store.open(spark, data_dir)
    sync_window = SyncDays.around(F.col("fetched_at"), radius_days)
    handler = _make_merge_handler(input_store, _CONTINUOUS_ARRIVALS, sync_window, pace)
    store = _run_page_stream(
        input_store, store_dir, _CONTINUOUS_ARRIVALS, handler, pace
    )
    return list_categories_for_all_events(
        store.calendar(), collect_keys_as_text()
    ).drop("created_at")


def sync_service(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    radius_days: int = RADIUS_DAYS,
    pace: TriggerConfig = TriggerConfig(interval_minutes=None, retries=2),
) -> DataFrame:
    """Sync pages like :func:`continuous_sync` and return a journal of fetch outcomes.

    The outcome is ``damaged``, ``failed``, ``unlisted`` or ``merged``. For each fetch, the journal
    counts the corrupt pages, the events whose latest version it supplied, and how many of those
    are soft-deleted. It is written after each batch, and again on termination if another job has
    changed the events.
    """
    input_store = Store.open(spark, data_dir)
    sync_window = SyncDays.around(F.col("fetched_at"), radius_days)
    merge_batch = _make_merge_handler(
        input_store, _CONTINUOUS_ARRIVALS, sync_window, pace
    )

    def process_batch(page_lines: DataFrame, snapshot: Store) -> Store:
        return _write_journal(merge_batch(page_lines, snapshot))

    store = _run_page_stream(
        input_store, store_dir, _CONTINUOUS_ARRIVALS, process_batch, pace
    )
    return _write_journal(store).read(FETCH_JOURNAL)


def backfill_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    centre_date: date | str = date(2024, 11, 1),
    radius_days: int = RADIUS_DAYS,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sync all available pages for a window around ``centre_date`` and return the affected events.

    A date string must be ``YYYY-MM-DD``. An interrupted backfill resumes from its checkpoint.
    """
    centre = parse_date(centre_date) if isinstance(centre_date, str) else centre_date
    input_store = Store.open(spark, data_dir)
    sync_window = SyncDays.around(centre, radius_days)
    ledger = define_ledger_table(
        f"backfill_{centre:%Y%m%d}_{radius_days}_arrivals", _PAGE_ARRIVAL_TYPE
    )
    pace = TriggerConfig(interval_minutes=None, files_per_batch=files_per_batch)
    store = _run_page_stream(
        input_store,
        store_dir,
        ledger,
        _make_merge_handler(input_store, ledger, sync_window, pace),
        pace,
    )
    calendar = store.calendar()
    affected_events = store.read(ledger)
    return (
        list_categories_for_events(affected_events, calendar, collect_keys_as_text())
        .join(prefilter_by_events(calendar.events, affected_events), "event_id")
        .selectExpr(
            "event_id",
            "IF(inserted, 'inserted', 'updated') AS action",
            "user_email",
            "user_name",
            "subject",
            "start_date",
            "end_date",
            "category_keys",
        )
    )


def _run_page_stream(
    input_store: Store,
    store_dir: str | None,
    ledger: Table,
    handler: BatchHandler,
    pace: TriggerConfig,
) -> Store:
    store = input_store.continued_in(store_dir).create(*STORED_TABLES, ledger)
    source = input_store.landing.stream(PAGE_LINES, pace.files_per_batch)
    return run_stream(ledger.name, source, store, handler, pace)


def _make_merge_handler(
    input_store: Store, ledger: Table, sync_window: SyncDays, pace: TriggerConfig
) -> BatchHandler:
    def process_batch(page_lines: DataFrame, snapshot: Store) -> Store:
        snapshot = snapshot.create(*STORED_TABLES)
        # Failures are persisted because a valid page of a failed fetch may be redelivered on its own.
        known_outcomes = snapshot.read_or_empty(FETCH_LOG).filter(
            "outcome IN ('damaged', 'failed')"
        )
        if pace.files_per_batch:
            known_outcomes = known_outcomes.unionByName(
                _classify_fetches_in_runs(page_lines, input_store)
            )
        ingest_result = take_in(page_lines, input_store, sync_window, known_outcomes)
        # A fetch with only corrupt lines may have no start timestamp.
        began_at = F.coalesce("began_at", timestamp_literal(date(1970, 1, 1)))
        return snapshot.commit(
            *merge_in_order(snapshot, ledger, ingest_result.versions.winners).changes,
            *ingest_result.set_aside(),
            Merge.record(
                FETCH_LOG, ingest_result.fetches.withColumn("began_at", began_at)
            ),
        )

    return process_batch


def _classify_fetches_in_runs(page_lines: DataFrame, input_store: Store) -> DataFrame:
    """Classify all available pages in the batch's runs, since a file limit can split a fetch."""
    min_run_id, max_run_id = page_lines.agg(F.min("run_id"), F.max("run_id")).first()
    in_run_range = F.coalesce(
        F.col("run_id").between(min_run_id, max_run_id), F.lit(True)
    )
    outcomes = materialize(
        parse_page_outcomes(input_store.landing.read(PAGE_LINES).filter(in_run_range))
    )
    return page_verdicts(outcomes, can_be_damaged=True)


@again_if_overtaken
def _write_journal(store: Store) -> Store:
    store = store.continued_in(store.path)
    if store.is_current(FETCH_JOURNAL):
        return store
    corrupt_lines_by_fetch = store.read_or_empty(DAMAGED_LINES).groupBy(*FETCH_KEY)
    corrupt_page_counts = corrupt_lines_by_fetch.agg(
        F.count_distinct("page_no").alias("damaged_pages")
    )
    arrivals = store.read_or_empty(_CONTINUOUS_ARRIVALS)
    events = prefilter_by_events(
        store.read(EVENTS).select("event_id", "is_deleted"), arrivals
    )
    event_counts = (
        arrivals.join(events, "event_id")
        .groupBy("arrival.run_id", "arrival.user_email")
        .agg(
            F.count("*").alias("current_events"),
            F.count_if("is_deleted").alias("deleted_events"),
        )
    )
    journal = (
        worst_outcomes(store.read_or_empty(FETCH_LOG))
        .join(corrupt_page_counts, list(FETCH_KEY), "left")
        .join(event_counts, list(FETCH_KEY), "left")
        .fillna(0, list(_COUNT_COLUMNS))
    )
    return store.commit(Overwrite(FETCH_JOURNAL, journal))
