"""Merge event versions that arrive out of order across batches.

A ledger table tracks, for each event id in a feed, the latest merged arrival and when the id was
first seen. This is enough to prevent a late or duplicate version from overwriting a newer one.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.joins import (
    materialize_unless_small,
    prefilter_by_events,
    filter_by_events,
)
from hourbook.operators.merge import BatchMerge, merge_matched, with_replaced_event
from hourbook.sources.scratch import COMPACT_CODEC, materialize
from hourbook.sources.store import Merge, Store
from hourbook.sources.tables import EVENTS, Table


def define_ledger_table(name: str, arrival_type: str) -> Table:
    """Define a ledger table. ``inserted`` is true if this feed first added the id to the store."""
    columns = {
        "event_id": "string",
        "arrival": arrival_type,
        "first_seen_at": "timestamp_ntz",
        "inserted": "boolean",
    }
    return Table(name, columns, key=("event_id",), month_of="first_seen_at")


@dataclass(frozen=True)
class OrderedMerge:
    """The merge result for versions newer than the ledger, plus all changes to commit for the batch."""

    news: BatchMerge
    changes: list[Merge]


def merge_in_order(
    store: Store, ledger: Table, latest_versions: DataFrame
) -> OrderedMerge:
    """Merge a batch's latest versions, skipping those that are not newer than their ledger entry."""
    events = store.read(EVENTS)
    existing_entries = prefilter_by_events(store.read_or_empty(ledger), latest_versions)
    flagged_versions = materialize(
        with_replaced_event(events, latest_versions)
        .join(
            existing_entries.selectExpr("event_id", "struct(*) AS known"),
            "event_id",
            "left",
        )
        .withColumns(
            {
                "is_news": F.expr("known IS NULL OR arrival > known.arrival"),
                "is_backdated": F.expr(
                    "known.inserted AND created_at < known.first_seen_at"
                ),
            }
        ),
        COMPACT_CODEC,
    )
    batch_merge = merge_matched(store, flagged_versions.filter("is_news"))
    changed_versions = flagged_versions.filter("is_news OR is_backdated")
    new_entries = changed_versions.selectExpr(
        "event_id",
        "greatest(arrival, known.arrival) AS arrival",
        "least(created_at, known.first_seen_at) AS first_seen_at",
        "coalesce(known.inserted, replaced IS NULL) AS inserted",
    )
    stale_entries = changed_versions.filter("known IS NOT NULL").select(
        "event_id", "known.first_seen_at"
    )
    final_merge = _merge_with_backdating(
        batch_merge, events, flagged_versions.filter("is_backdated")
    )
    return OrderedMerge(
        batch_merge,
        [*final_merge.changes(), Merge(ledger, new_entries, removing=stale_entries)],
    )


def _merge_with_backdating(
    batch_merge: BatchMerge, stored_events: DataFrame, backdated: DataFrame
) -> BatchMerge:
    """Backdate ``created_at`` when a late version, even a superseded one, has an earlier value."""
    if backdated.isEmpty():
        return batch_merge
    backdated = materialize_unless_small(
        backdated.select("event_id", "created_at", "is_news")
    )
    backdate_only_events = materialize_unless_small(
        filter_by_events(stored_events, backdated.filter("NOT is_news"))
    )
    events = (
        batch_merge.events.unionByName(backdate_only_events)
        .join(
            backdated.selectExpr("event_id", "created_at AS earlier"),
            "event_id",
            "left",
        )
        .withColumn("created_at", F.coalesce("earlier", "created_at"))
    )
    replaced = batch_merge.replaced.unionByName(
        backdate_only_events, allowMissingColumns=True
    )
    return replace(batch_merge, replaced=replaced, events=events)
