"""Upsert a deduplicated batch of event versions into the event, category and link tables."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.functions.names import category_key
from hourbook.operators.joins import (
    skew_aware_join,
    filter_by_keys,
    materialize_unless_small,
    prefilter_by_events,
    filter_by_events,
)
from hourbook.operators.ordering import number_rows
from hourbook.sources.scratch import COMPACT_CODEC, materialize
from hourbook.sources.store import Merge, Store
from hourbook.sources.tables import (
    CATEGORIES,
    DATED_LINKS,
    EVENTS,
    LINKS,
    Calendar,
    with_event_start,
)

# Fields whose changes are reported. last_modified is excluded because it changes on every edit.
TRACKED_FIELDS = (
    "user_email",
    "user_name",
    "subject",
    "description",
    "start_date",
    "end_date",
    "is_deleted",
)
# Columns pruned from the events a batch replaces, to avoid reading them.
_TEXT_FIELDS = ("subject", "description")


@dataclass(frozen=True)
class LinkDiff:
    """The changes needed to sync a batch's event links with their incoming category lists.

    ``links`` holds every existing and new link for those events, with an ``action`` (kept, added
    or removed) and the event's ``old_start`` and new ``event_start``. ``categories`` is the full
    category table, including ``new_categories``.
    """

    new_categories: DataFrame
    categories: DataFrame
    links: DataFrame

    def changes(self) -> list[Merge]:
        """Return category and link merges. Kept links are rewritten only if the event start changed."""
        changed_links = self.links.filter("NOT old_start <=> event_start")
        return [
            Merge(CATEGORIES, self.new_categories),
            _build_link_merge(changed_links),
        ]


@dataclass(frozen=True)
class BatchMerge:
    """A batch's merge result: the stored events it ``replaced``, its upserts and the link diff."""

    replaced: DataFrame
    events: DataFrame
    relinking: LinkDiff

    def changes(self) -> list[Merge]:
        """Return the merges for the event, category and link tables."""
        delete_keys = self.replaced.select("event_id", EVENTS.month_of)
        return [
            Merge(EVENTS, self.events, removing=delete_keys),
            *self.relinking.changes(),
        ]

    def before(self) -> Calendar:
        """Return the pre-merge state of only the batch's events and their links."""
        links = self.relinking.links.filter("action <> 'added'")
        return Calendar(self.replaced, self.relinking.categories, links)

    def after(self) -> Calendar:
        """Return the post-merge state of only the batch's events and their links."""
        links = self.relinking.links.filter("action <> 'removed'")
        return Calendar(self.events, self.relinking.categories, links)


def merge_batch(store: Store, updates: DataFrame) -> BatchMerge:
    """Plan an upsert of each incoming event and its categories, leaving other rows unchanged.

    Every field of a stored event except ``created_at`` is overwritten, even by nulls.
    """
    replaced = materialize_unless_small(
        filter_by_events(store.read(EVENTS).drop(*_TEXT_FIELDS), updates)
    )
    return _build_batch_merge(
        store, updates, _join_previous_values(replaced, updates), replaced
    )


def with_replaced_event(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Add a ``replaced`` struct holding the stored event without its text fields, or null if new."""
    return _join_previous_values(
        prefilter_by_events(stored.drop(*_TEXT_FIELDS), updates), updates
    )


def merge_matched(store: Store, matched: DataFrame) -> BatchMerge:
    """Like :func:`merge_batch`, but use materialized :func:`with_replaced_event` output to save joins."""
    replaced = matched.filter("replaced IS NOT NULL").select("replaced.*")
    return _build_batch_merge(store, matched, matched, replaced)


def drop_noop_changes(store: Store, batch: BatchMerge) -> list[Merge]:
    """Return the batch's merges without unchanged events, to avoid rewriting their month partitions.

    Text columns are read only if some event matches on all other columns.
    """
    if EVENTS.name not in store.folders:
        return batch.changes()
    candidates = materialize(filter_by_keys(batch.events, batch.replaced))
    if candidates.isEmpty():
        return batch.changes()
    unchanged_ids = materialize(
        filter_by_keys(
            filter_by_events(store.read(EVENTS), candidates), candidates
        ).select("event_id")
    )
    replaced, events = (
        df.join(unchanged_ids, "event_id", "left_anti")
        for df in (batch.replaced, batch.events)
    )
    return replace(batch, replaced=replaced, events=events).changes()


def update_link_dates(links: DataFrame, events: DataFrame) -> Merge:
    """Build a merge that updates dated links to their event's new start time."""
    new_starts = materialize_unless_small(
        events.selectExpr("event_id", "start_date AS event_start")
    )
    matched_links = links.withColumnRenamed("event_start", "old_start").join(
        new_starts, "event_id"
    )
    return _build_link_merge(
        materialize(matched_links.filter("old_start <> event_start"))
    )


def with_previous_values(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Add ``is_new`` and ``old_<field>`` columns to the updates, preserving stored ``created_at``."""
    previous = filter_by_events(stored, updates).selectExpr(
        "event_id",
        *(f"{name} AS old_{name}" for name in (*TRACKED_FIELDS, "created_at")),
    )
    return updates.join(previous, "event_id", "left").withColumns(
        {
            "is_new": F.isnull("old_created_at"),
            "created_at": F.coalesce("old_created_at", "created_at"),
        }
    )


def changed_fields() -> Column:
    """Return comma-separated changed fields for :func:`with_previous_values` rows, or null if new."""
    changed_names = (
        F.expr(f"IF({name} <=> old_{name}, NULL, '{name}')") for name in TRACKED_FIELDS
    )
    return F.when(~F.col("is_new"), F.concat_ws(",", *changed_names))


def explode_category_names(versions: DataFrame) -> DataFrame:
    """Explode each version's categories into one row per ``name``, with ``category_key`` and ``order``."""
    return versions.select(
        "*", F.posexplode("categories").alias("_place", "name")
    ).withColumns(
        {"category_key": category_key(), "order": F.struct("arrival", "_place")}
    )


def get_first_spellings(category_names: DataFrame, seen_at: Column) -> DataFrame:
    """Return the first spelling of ``name`` and the first-seen time for each category key."""
    return category_names.groupBy("category_key").agg(
        F.min_by("name", "order").alias("name"), F.min(seen_at).alias("created_at")
    )


def resolve_categories_by_key(categories: DataFrame) -> DataFrame:
    """Deduplicate categories by key, keeping the one with the lowest id."""
    return categories.groupBy(category_key().alias("category_key")).agg(
        F.min("category_id").alias("category_id"),
        F.min_by("name", "category_id").alias("name"),
    )


def new_categories(categories: DataFrame, spellings: DataFrame) -> DataFrame:
    """Build category rows for new keys, assigning ids in key order after the highest stored id."""
    existing_keys = categories.select(category_key().alias("category_key"))
    unmatched = spellings.join(existing_keys, "category_key", "left_anti")
    max_id = categories.selectExpr("greatest(max(category_id), 0)").first()[0]
    return number_rows(unmatched, ["category_key"]).select(
        (F.col("row_no") + max_id).alias("category_id"),
        "name",
        "created_at",
        F.col("created_at").alias("updated_at"),
    )


def diff_links(categories: DataFrame, links: DataFrame, updates: DataFrame) -> LinkDiff:
    """Diff incoming category lists against dated links. A null or empty list clears an event's links."""
    return _build_link_diff(categories, prefilter_by_events(links, updates), updates)


def _join_previous_values(replaced: DataFrame, updates: DataFrame) -> DataFrame:
    previous = replaced.selectExpr("event_id", "struct(*) AS replaced")
    return updates.join(previous, "event_id", "left")


def _build_batch_merge(
    store: Store, updates: DataFrame, matched: DataFrame, replaced: DataFrame
) -> BatchMerge:
    events = matched.withColumn(
        "created_at", F.coalesce("replaced.created_at", "created_at")
    )
    if LINKS.name in store.folders:
        links = prefilter_by_events(store.read(DATED_LINKS), updates)
    else:
        # Links not yet written by a job have no event dates. Only this batch's links need them here.
        links = with_event_start(
            prefilter_by_events(store.read(LINKS), updates), replaced
        )
    link_diff = _build_link_diff(store.read(CATEGORIES), links, updates)
    return BatchMerge(replaced, events.select(*EVENTS.columns), link_diff)


def _build_link_diff(
    categories: DataFrame, links: DataFrame, updates: DataFrame
) -> LinkDiff:
    spellings = get_first_spellings(
        explode_category_names(updates), F.col("updated_at")
    )
    added_categories = new_categories(categories, spellings)
    all_categories = categories.unionByName(added_categories)

    # Shuffle each side once into one array per event, then compare the arrays within each row.
    link_struct = F.struct("category_id", "created_at", "updated_at", "event_start")
    existing_links = links.groupBy("event_id").agg(
        F.collect_list(link_struct).alias("linked")
    )
    added_links_sql = (
        "transform(array_except(wanted, linked.category_id), id -> struct(id AS category_id,"
        " NULL AS created_at, NULL AS updated_at, NULL AS event_start))"
    )
    link_actions = (
        _resolve_target_categories(all_categories, updates)
        .join(existing_links, "event_id", "left")
        .withColumn("linked", F.coalesce("linked", F.array()))
        .selectExpr(
            "event_id",
            "start_date",
            "at",
            "wanted",
            f"inline(concat(linked, {added_links_sql}))",
        )
        .withColumn("is_wanted", F.expr("array_contains(wanted, category_id) IS TRUE"))
        .selectExpr(
            *LINKS.key,
            "coalesce(created_at, IF(is_wanted, at, NULL)) AS created_at",
            "coalesce(updated_at, IF(is_wanted, at, NULL)) AS updated_at",
            "event_start AS old_start",
            "IF(is_wanted, start_date, NULL) AS event_start",
            "CASE WHEN NOT is_wanted THEN 'removed' WHEN created_at IS NULL THEN 'added'"
            " ELSE 'kept' END AS action",
        )
    )
    return LinkDiff(
        added_categories, all_categories, materialize(link_actions, COMPACT_CODEC)
    )


def _resolve_target_categories(categories: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each event's id, start, update time (``at``) and target category ids (``wanted``)."""
    event_cols = ("event_id", "start_date", "at")
    keys = F.array_compact(F.array_distinct(F.transform("categories", category_key)))
    keyed_updates = updates.withColumns(
        {"at": F.col("updated_at"), "keys": F.coalesce(keys, F.array())}
    )
    resolved = skew_aware_join(
        keyed_updates.select(*event_cols, F.explode("keys").alias("category_key")),
        resolve_categories_by_key(categories).drop("name"),
        "category_key",
        spread_by="event_id",
    )
    return (
        resolved.unionByName(
            keyed_updates.filter("size(keys) = 0").select(*event_cols),
            allowMissingColumns=True,
        )
        .groupBy("event_id")
        .agg(
            F.max("start_date").alias("start_date"),
            F.max("at").alias("at"),
            F.collect_list("category_id").alias("wanted"),
        )
    )


def _build_link_merge(links: DataFrame) -> Merge:
    """Build a merge that deletes links at ``old_start`` and inserts them at ``event_start``, if non-null."""
    existing_links = links.filter("old_start IS NOT NULL")
    delete_keys = existing_links.selectExpr(*LINKS.key, "old_start AS event_start")
    return Merge(
        DATED_LINKS, links.filter("event_start IS NOT NULL"), removing=delete_keys
    )
