"""A versioned store of Parquet tables with atomic multi-table commits.

A store starts from its *base*, a plain folder of tables that jobs never modify. A job writes the
month partitions it changes to new folders, then publishes a small manifest,
``_revisions/<n>.json``, listing the current folders of every changed table. Readers use the
latest manifest, so they see all of a job's changes or none, and a job that fails partway leaves
the tables unchanged. If two jobs write concurrently, the second to commit must retry.
"""

import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass, field, replace
from datetime import date
from functools import cached_property, wraps
from typing import ParamSpec, TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from hourbook.functions.times import as_utc, format_month
from hourbook.operators.joins import (
    prefilter_for_join,
    fits_broadcast,
    filter_by_keys,
    materialize_unless_small,
    split_by_bloom_filter,
)
from hourbook.sources.files import SharedPath
from hourbook.sources.landing import LandingZone
from hourbook.sources.scratch import COMPACT_CODEC, new_scratch_path
from hourbook.sources.tables import (
    ARCHIVED_PAGES,
    CATEGORIES,
    DATED_LINKS,
    EVENTS,
    INPUT_TABLES,
    LINKS,
    STORED_TABLES,
    Calendar,
    MissingTableError,
    Table,
    with_event_start,
    create_literal_df,
)

log = logging.getLogger(__name__)

Folders = dict[str, str]
"""A table's data folders, keyed by month, or a single folder keyed by ``_UNPARTITIONED``."""

_UNPARTITIONED = "all"

_Arguments = ParamSpec("_Arguments")
_Result = TypeVar("_Result")


class ConcurrentCommitError(FileExistsError):
    """Another job published a revision after this one had read the tables."""


def again_if_overtaken(
    job: Callable[_Arguments, _Result],
) -> Callable[_Arguments, _Result]:
    """Retry a job on commit conflicts to avoid lost updates. It must open the latest revision."""

    @wraps(job)
    def run_with_retry(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> _Result:
        while True:
            try:
                return job(*args, **kwargs)
            except ConcurrentCommitError as error:
                log.info("Starting over, because another job wrote %s", error)

    return run_with_retry


@dataclass(frozen=True)
class Overwrite:
    """A change that replaces a table's contents with ``rows``."""

    table: Table
    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """A change that deletes matching rows from a table and inserts ``rows``.

    An existing row is deleted if it matches a row of ``removing`` on all of that DataFrame's
    columns, using null-safe equality. ``removing`` defaults to the keys of ``rows``, which makes
    the merge an upsert. Including the table's month column in ``removing`` avoids scanning the
    table to find the partitions to rewrite.
    """

    table: Table
    rows: DataFrame
    removing: DataFrame | None = None

    @classmethod
    def record(cls, table: Table, df: DataFrame) -> "Merge":
        """Build a merge that idempotently appends immutable rows to a log table."""
        return cls(table, df, removing=df.select(*table.key, table.month_of))

    def applied_to(self, existing: DataFrame) -> DataFrame:
        """Return the table's contents after the merge."""
        unshuffled, remaining = self.parts(existing)
        return unshuffled.unionByName(remaining)

    def parts(self, existing: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the merge result into existing rows retained without a shuffle, and the rest."""
        inserts = self.rows.select(*self.table.columns)
        if fits_broadcast(self._gone):
            return filter_by_keys(existing, self._gone, "left_anti"), inserts
        candidates, unmatched = split_by_bloom_filter(existing, self._gone)
        return unmatched, self._spared(candidates).unionByName(inserts)

    def touched_months(self, existing: DataFrame) -> set[str]:
        """Return the months with deletes or inserts. A row that changes month affects both."""
        month_column = self.table.month_of
        deletes = self._gone
        if self.removing is None or month_column not in deletes.columns:
            deletes = filter_by_keys(prefilter_for_join(existing, deletes), deletes)
        timestamps = deletes.select(month_column).union(self.rows.select(month_column))
        return {
            month
            for (month,) in timestamps.select(format_month(month_column))
            .distinct()
            .collect()
        }

    def _spared(self, candidates: DataFrame) -> DataFrame:
        """Return the candidates that match no delete key (Bloom filter false positives).

        Nearly all candidates are deleted, so for wide rows only the join keys are shuffled.
        """
        join_keys = self._gone.columns
        if len(candidates.columns) <= 2 * len(join_keys):
            return filter_by_keys(candidates, self._gone, "left_anti")
        retained_keys = materialize_unless_small(
            filter_by_keys(candidates.select(join_keys), self._gone, "left_anti")
        )
        return filter_by_keys(
            prefilter_for_join(candidates, retained_keys), retained_keys
        )

    @cached_property
    def _gone(self) -> DataFrame:
        delete_keys = (
            self.rows.select(*self.table.key)
            if self.removing is None
            else self.removing
        )
        return materialize_unless_small(delete_keys)


Change = Overwrite | Merge


@dataclass(frozen=True)
class Store:
    """A snapshot of a folder's tables at one revision. Writes return the next revision.

    ``restarts`` counts how often the store was emptied; streaming checkpoints are keyed by it.
    """

    spark: SparkSession
    path: str
    base: str
    revision: int = 0
    folders: dict[str, Folders | None] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)
    restarts: int = 0

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Store":
        """Open the latest revision at ``path``, which may also be a plain folder of tables."""
        path = SharedPath(spark, path).qualified()
        manifest_name = SharedPath(spark, f"{path}/_revisions/*.json").last_match()
        if manifest_name is None:
            return cls(spark, path, base=path)
        manifest_json = SharedPath(
            spark, f"{path}/_revisions/{manifest_name}"
        ).read_text()
        return cls(spark, path, **json.loads(manifest_json))

    def continued_in(self, path: str | None) -> "Store":
        """Open the store at ``path``, starting from this snapshot if it has no revisions yet.

        ``None`` selects a new path in the cluster's shared folder, which is useful for trial runs.
        """
        target = Store.open(self.spark, path or new_scratch_path(self.spark, "store"))
        return target if target.revision else replace(self, path=target.path)

    @property
    def landing(self) -> LandingZone:
        """The base folder, used for any table that no job has written."""
        return LandingZone(self.spark, self.base)

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        if table.name in self.folders:
            return self.folders[table.name] is not None
        return self.landing.format_of(table) is not None

    def read(
        self, table: Table, since: date = date.min, until: date = date.max
    ) -> DataFrame:
        """Read a table with its declared schema.

        ``since`` and ``until`` only prune month partitions outside the range. Callers must still
        filter the rows.
        """
        if table.name not in self.folders:
            if table is DATED_LINKS:
                return with_event_start(self.read(LINKS), self.read_or_empty(EVENTS))
            return self.landing.read(table)
        folders = self.folders[table.name]
        if folders is None:
            raise MissingTableError(f"Table {table.name} was dropped from {self.path}")
        first_month, last_month = (
            as_utc(bound).isoformat()[:7] for bound in (since, until)
        )
        partitions = [
            month
            for month in folders
            if month == _UNPARTITIONED or first_month <= month <= last_month
        ]
        return self._scan(table, [folders[month] for month in partitions])

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist."""
        return self.read(table) if self.has(table) else self._scan(table, [])

    def calendar(self, since: date = date.min, until: date = date.max) -> Calendar:
        """Read the three calendar tables, pruning partitions by event start as in :meth:`read`."""
        return Calendar(*(self.read(table, since, until) for table in STORED_TABLES))

    def is_current(self, derived_table: Table) -> bool:
        """Return whether a derived table is at least as recent as all three calendar tables."""
        source_revision = max(
            self.changed_in.get(table.name, 0) for table in STORED_TABLES
        )
        return (
            self.has(derived_table)
            and self.changed_in.get(derived_table.name, -1) >= source_revision
        )

    def create(self, *tables: Table) -> "Store":
        """Create any missing tables as empty tables, so that all are readable at this path."""
        missing = {table.name: {} for table in tables if not self.has(table)}
        return self._publish(missing) if missing or self.is_new() else self

    def is_new(self) -> bool:
        """Return whether no revision has been published at this path yet."""
        return not SharedPath(self.spark, self._listing_path(self.revision)).exists()

    def emptied(self) -> "Store":
        """Return a snapshot with the calendar tables truncated, to be published by the next commit.

        Ledgers, logs and timesheets are dropped, and streams restart from the first input file.
        """
        folders = dict.fromkeys(self.folders) | {
            table.name: {} for table in STORED_TABLES
        }
        return replace(
            self, folders=folders | self._own_inputs(), restarts=self.restarts + 1
        )

    def drop(self) -> "Store":
        """Drop the calendar tables and all derived tables without deleting their files."""
        if not any(map(self.has, STORED_TABLES)):
            return self
        return self.emptied()._publish({table.name: None for table in STORED_TABLES})

    def overwrite(self, calendar: Calendar) -> "Store":
        """Overwrite the three calendar tables in a single commit."""
        return self.commit(
            Overwrite(EVENTS, calendar.events),
            Overwrite(CATEGORIES, calendar.categories),
            Overwrite(DATED_LINKS, with_event_start(calendar.links, calendar.events)),
        )

    def commit(self, *changes: Change) -> "Store":
        """Write the changes (at most one per table) in parallel and publish them atomically."""
        if len({change.table.name for change in changes}) < len(changes):
            raise ValueError("A commit takes at most one change per table")
        next_manifest = SharedPath(self.spark, self._listing_path(self.revision + 1))
        if next_manifest.exists():
            raise ConcurrentCommitError(next_manifest.qualified())
        inherit_properties = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                change.table.name: pool.submit(
                    copy_context().run, inherit_properties(self._write), change
                )
                for change in changes
            }
        return self._publish(
            {name: future.result() for name, future in futures.items()}
        )

    def unused_folders(self) -> list[str]:
        """List the unreferenced folders left by earlier revisions or unfinished jobs.

        The store never deletes them, because only their owner knows when all readers are done.
        """
        referenced = {
            path
            for folders in self.folders.values()
            for path in (folders or {}).values()
        }
        written = []
        for name in self.folders:
            for attempt in SharedPath(self.spark, f"{self.path}/{name}/*").matches():
                folder = f"{self.path}/{name}/{attempt}"
                written += self._months_in(folder).values() or [folder]
        return sorted(set(written) - referenced)

    def _own_inputs(self) -> dict[str, Folders | None]:
        input_names = {table.name for table in (*INPUT_TABLES, ARCHIVED_PAGES)}
        return {
            name: folders
            for name, folders in self.folders.items()
            if name in input_names
        }

    def _listing_path(self, revision: int) -> str:
        return f"{self.path}/_revisions/{revision:08d}.json"

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, table.columns).limit(0)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def _write(self, change: Change) -> Folders:
        table = change.table
        if isinstance(change, Overwrite) or not self.has(table):
            return self._write_rows(table, change.rows)
        folders = self.folders.get(table.name)
        if (
            folders is None
            and table.month_of
            and not fits_broadcast(self.landing.read(table))
        ):
            unshuffled, remaining = change.parts(self.read(table))
            return self._write_rows(table, remaining, unshuffled)
        if not folders or _UNPARTITIONED in folders:
            return self._write_rows(table, change.applied_to(self.read(table)))
        affected_months = change.touched_months(self.read(table))
        if not affected_months:
            return folders
        affected_paths = [
            path for month, path in folders.items() if month in affected_months
        ]
        unchanged_folders = {
            month: path
            for month, path in folders.items()
            if month not in affected_months
        }
        existing = self._scan(table, affected_paths)
        if fits_broadcast(existing):
            return unchanged_folders | self._write_rows(
                table, change.applied_to(existing)
            )
        unshuffled, remaining = change.parts(existing)
        return unchanged_folders | self._write_rows(table, remaining, unshuffled)

    def _write_rows(
        self, table: Table, df: DataFrame, unshuffled: DataFrame | None = None
    ) -> Folders:
        """Write to a new folder. ``unshuffled`` rows are copied as one file per task and month."""
        folder = f"{self.path}/{table.name}/{self.revision + 1:08d}-{uuid4().hex[:8]}"
        df = df.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in table.columns.items()
            )
        )
        if table.month_of is None:
            df.hint("rebalance").write.parquet(folder, compression=COMPACT_CODEC)
            return {_UNPARTITIONED: folder}
        # Sorting spreads a large month evenly across tasks, keeps a small month in one file, and
        # lets readers skip row groups by timestamp.
        month = format_month(table.month_of)
        sort_columns = ["month", table.month_of, *table.key]
        df = df.withColumn("month", month)
        if unshuffled is None:
            df = df.orderBy(sort_columns)
        else:
            copied = unshuffled.withColumn("month", month)
            df = (
                df.repartitionByRange(*sort_columns)
                .unionByName(copied)
                .sortWithinPartitions(sort_columns)
            )
        df.write.partitionBy("month").parquet(folder, compression=COMPACT_CODEC)
        return self._months_in(folder)

    def _months_in(self, folder: str) -> Folders:
        names = SharedPath(self.spark, f"{folder}/month=*").matches()
        return {name.removeprefix("month="): f"{folder}/{name}" for name in names}

    def _publish(self, changed: dict[str, Folders | None]) -> "Store":
        revision = self.revision + 1
        manifest = {
            "base": self.base,
            "revision": revision,
            "folders": self.folders | changed,
            "changed_in": self.changed_in | dict.fromkeys(changed, revision),
            "restarts": self.restarts,
        }
        manifest_path = SharedPath(self.spark, self._listing_path(revision))
        try:
            manifest_path.publish_text(
                json.dumps(manifest, indent=1), f".{uuid4().hex}.draft"
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(*error.args) from None
        log.info(
            "Published revision %d of %s: %s", revision, self.path, ", ".join(changed)
        )
        return replace(self, **manifest)
