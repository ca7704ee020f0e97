"""A common schema for the two sources of event versions: landed pages and staged rows.

A *version* has an event's fields and ``categories``, a ``reject_reason``, an ``arrival`` that
orders it within its source, and an ``arrived_at`` timestamp. An id's *winner* is its latest valid
version by arrival order, regardless of ``last_modified``.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.rules import reject_reason
from hourbook.functions.times import timestamp_literal
from hourbook.operators.joins import (
    fits_broadcast,
    skew_aware_join,
    split_by_bloom_filter,
)
from hourbook.operators.normalize import normalize
from hourbook.operators.sync_windows import SyncDays, in_window, with_window
from hourbook.sources.pages import ENTRY_KEY, FETCH_KEY, explode_entries
from hourbook.sources.scratch import COMPACT_CODEC, materialize
from hourbook.sources.store import Store
from hourbook.sources.tables import EVENT_FIELDS, STAGED_EVENTS, Table
from hourbook.sources.zones import build_zone_lookup

REJECTED_ENTRIES = Table(
    "rejected_page_entries",
    {
        "run_id": "bigint",
        "page_no": "bigint",
        "position": "int",
        "fetched_at": "timestamp_ntz",
    }
    | EVENT_FIELDS
    | {"categories": "array<string>", "reject_reason": "string"},
    key=ENTRY_KEY,
    month_of="fetched_at",
)
REJECTED_STAGED = Table(
    "rejected_staged_events",
    STAGED_EVENTS.columns | {"reject_reason": "string"},
    key=STAGED_EVENTS.key,
    month_of="staged_at",
)

_DEDUP_KEY = ("event_id", "_apart")


@dataclass(frozen=True)
class DeduplicatedBatch:
    """The latest valid version of each event in a batch, and the batch's distinct rejects.

    Winners also have ``updated_at`` (their own arrival time), ``created_at`` (that of the id's
    earliest valid version) and ``versions`` (the id's number of valid versions).
    """

    winners: DataFrame
    rejects: DataFrame


def extract_page_versions(
    pages: DataFrame,
    fetches: DataFrame,
    input_store: Store,
    sync_days: SyncDays,
    near: DataFrame | None = None,
) -> DataFrame:
    """Extract the versions from decoded pages that overlap the sync window or are rejected.

    Only the given fetches are used, each with its mailbox's ``zone_name``. If ``near`` is given,
    entries are Bloom-filtered by its ``ENTRY_KEY`` rows, so a few false positives may remain.
    """
    zones = fetches.select(*FETCH_KEY, "zone_name")

    def add_sync_window(df: DataFrame) -> DataFrame:
        with_zones = skew_aware_join(df, zones, FETCH_KEY, spread_by="page_no")
        return with_window(with_zones, sync_days).drop("zone_name")

    def flatten_pages(df: DataFrame) -> DataFrame:
        entries = explode_entries(df)
        return normalize(
            entries if near is None else split_by_bloom_filter(entries, near)[0],
            build_zone_lookup(input_store),
        )

    # Flatten before a shuffle join: pages are shuffled whole, while flat rows allow column pruning.
    flattened = (
        flatten_pages(add_sync_window(pages))
        if fits_broadcast(zones)
        else add_sync_window(flatten_pages(pages))
    )
    return (
        flattened.filter(F.isnotnull("reject_reason") | in_window())
        .withColumn("is_deleted", F.lit(False))
        .select(
            *REJECTED_ENTRIES.columns,
            F.struct(*ENTRY_KEY).alias("arrival"),
            F.col("fetched_at").alias("arrived_at"),
        )
    )


def extract_staged_versions(
    staged: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Convert staged rows to versions. ``arrived_at`` is ``now`` if given, else ``staged_at``."""
    return staged.withColumns(
        {
            "reject_reason": reject_reason(),
            "arrival": F.col("arrival_no"),
            "arrived_at": F.col("staged_at") if now is None else timestamp_literal(now),
        }
    )


def winners(versions: DataFrame) -> DataFrame:
    """Return :class:`DeduplicatedBatch` winners, for callers that read once and need no rejects."""
    return _get_latest_arrivals(versions.filter("reject_reason IS NULL"), "event_id")


def deduplicate_versions(versions: DataFrame) -> DeduplicatedBatch:
    """Find winners and rejects in one pass, so that the source is read and parsed only once."""
    return _split_winners_and_rejects(
        _get_latest_arrivals(_with_reject_dedup_key(versions), *_DEDUP_KEY)
    )


def deduplicate_page_versions(
    pages: DataFrame, fetches: DataFrame, input_store: Store, sync_days: SyncDays
) -> DeduplicatedBatch:
    """Apply :func:`extract_page_versions` and :func:`deduplicate_versions` to materialized pages.

    Every run refetches its whole window, so most versions are superseded. Large inputs are first
    deduplicated on key and arrival columns alone, so that only candidate winners are sorted and
    shuffled as full rows.
    """
    versions = extract_page_versions(pages, fetches, input_store, sync_days)
    if fits_broadcast(pages):
        return deduplicate_versions(versions)
    version_keys = _with_reject_dedup_key(versions).select(
        *_DEDUP_KEY, "arrival", "arrived_at"
    )
    version_stats = materialize(
        _get_latest_arrivals(version_keys, *_DEDUP_KEY).drop("updated_at"),
        COMPACT_CODEC,
    )
    candidates = extract_page_versions(
        pages, fetches, input_store, sync_days, near=version_stats.select("arrival.*")
    )
    combined = _with_reject_dedup_key(candidates).unionByName(
        version_stats.drop("arrival"), allowMissingColumns=True
    )
    fields = F.struct(*versions.drop("event_id").columns)
    aggregated = combined.groupBy(*_DEDUP_KEY).agg(
        F.max_by(fields, "arrival").alias("last"),
        F.min("created_at").alias("created_at"),
        F.sum("versions").alias("versions"),
    )
    return _split_winners_and_rejects(_flatten_versions(aggregated, *_DEDUP_KEY))


def _with_reject_dedup_key(versions: DataFrame) -> DataFrame:
    """Add a key so that a rejected version is only deduplicated against copies of itself."""
    return versions.withColumn(
        "_apart", F.when(F.isnotnull("reject_reason"), F.col("arrival"))
    )


def _split_winners_and_rejects(latest_arrivals: DataFrame) -> DeduplicatedBatch:
    deduplicated = materialize(latest_arrivals.drop("_apart"), COMPACT_CODEC)
    return DeduplicatedBatch(
        winners=deduplicated.filter("reject_reason IS NULL"),
        rejects=deduplicated.filter("reject_reason IS NOT NULL"),
    )


def _get_latest_arrivals(versions: DataFrame, *keys: str) -> DataFrame:
    value_columns = [name for name in versions.columns if name not in keys]
    aggregated = versions.groupBy(*keys).agg(
        F.max_by(F.struct(*value_columns), "arrival").alias("last"),
        F.min("arrived_at").alias("created_at"),
        F.count("*").alias("versions"),
    )
    return _flatten_versions(aggregated, *keys)


def _flatten_versions(aggregated: DataFrame, *keys: str) -> DataFrame:
    flattened = aggregated.select(*keys, "last.*", "created_at", "versions")
    return flattened.withColumnRenamed("arrived_at", "updated_at")
