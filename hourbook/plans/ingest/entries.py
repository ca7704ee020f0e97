"""Jobs for inspecting each ingestion stage, from landed page to validated event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.functions.iso import written_time
from hourbook.operators.normalize import TEXT_PATHS, normalize, with_utc_times
from hourbook.sources.pages import (
    ENTRY_KEY,
    PAGE_KEY,
    decode,
    deduplicate_pages,
    explode_entries,
    parse_page_outcomes,
    read_pages,
    filter_usable_pages,
)
from hourbook.sources.scratch import materialize
from hourbook.sources.store import Store
from hourbook.sources.zones import build_zone_lookup


def read_calendar_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of every valid page as raw text, even if the rest of its fetch failed."""
    pages = deduplicate_pages(decode(read_pages(Store.open(spark, data_dir))))
    return explode_entries(pages).selectExpr(
        *ENTRY_KEY,
        "entry.id AS event_id",
        "entry.subject",
        f"{TEXT_PATHS['user_name']} AS organizer_name",
        f"{TEXT_PATHS['description']} AS body_content",
        "entry.start.dateTime AS start_text",
        "entry.start.timeZone AS start_zone",
        "entry.`end`.dateTime AS end_text",
        "entry.`end`.timeZone AS end_zone",
        "entry.lastModifiedDateTime AS modified_text",
        "entry.categories",
    )


def drop_failed_mailboxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that a sync may use: those from fetches with no failed pages."""
    outcomes = materialize(parse_page_outcomes(read_pages(Store.open(spark, data_dir))))
    return filter_usable_pages(outcomes).select(*PAGE_KEY, "fetched_at").distinct()


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each fetched entry's start and end as both the source wall-clock time and UTC."""
    input_store = Store.open(spark, data_dir)
    entries = explode_entries(
        deduplicate_pages(decode(read_pages(input_store), "start", "end"))
    )
    return with_utc_times(entries, build_zone_lookup(input_store)).select(
        *ENTRY_KEY,
        written_time("entry.start.dateTime").alias("start_written"),
        written_time("entry.end.dateTime").alias("end_written"),
        F.col("start_date").alias("start_utc"),
        F.col("end_date").alias("end_utc"),
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each entry of the usable fetches into a UTC event, with its reject reason if any."""
    input_store = Store.open(spark, data_dir)
    entries = explode_entries(
        deduplicate_pages(
            filter_usable_pages(materialize(decode(read_pages(input_store))))
        )
    )
    return normalize(
        entries.select(*ENTRY_KEY, "fetched_at", "entry"),
        build_zone_lookup(input_store),
    )
