"""Join helpers for skewed data, where one mailbox, category or meeting may have most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.sources.scratch import materialize

ColumnNames = str | Sequence[str]

# A key is hot if it would fill a quarter of an average shuffle partition. Hot keys are salted
# into even smaller buckets so they distribute evenly across partitions.
_HOT_KEYS_PER_PARTITION = 4
_SALT_BUCKETS_PER_PARTITION = 64

# Spark's default minimum file split size, and the smallest input worth a compute-heavy task.
_SPLIT_BYTES = 4 * 1024 * 1024
_TASK_BYTES = 8 * 1024

# Maximum Bloom filter size in 64-bit words. More keys only raise the false positive rate.
_SIEVE_WORDS = 1 << 20


def skew_aware_join(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    spread_by: ColumnNames,
    broadcast_limit: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``table`` (inner, left, left_semi or left_anti).

    Broadcasts ``table`` if it passes :func:`fits_broadcast`; otherwise salts the hot keys.
    """
    if fits_broadcast(table, broadcast_limit):
        return rows.join(F.broadcast(table), _as_list(on), how)
    return SaltedFrame(rows, on, spread_by).join(table, how)


class SaltedFrame:
    """A DataFrame prepared for shuffle joins on potentially skewed keys.

    Only hot keys are salted, by hashing ``spread_by`` into a number of buckets proportional to their
    row count, so replication of the other side is bounded by the number of shuffle partitions.
    """

    def __init__(
        self, rows: DataFrame, on: ColumnNames, spread_by: ColumnNames
    ) -> None:
        self._rows = rows
        self._keys = _as_list(on)
        self._spread_by = _as_list(spread_by)
        self._hot = (
            None
            if fits_broadcast(rows)
            else materialize(_find_hot_keys(rows, self._keys))
        )

    def join(self, table: DataFrame, how: str = "inner") -> DataFrame:
        """Join to ``table``, returning the same rows as an unsalted join."""
        if self._hot is None:
            return self._rows.join(table, self._keys, how)
        num_buckets = F.coalesce("_splits", F.lit(1))
        salted = self._with_salt(
            self._rows, F.pmod(F.xxhash64(*self._spread_by), num_buckets)
        )
        replicated = self._with_salt(
            table, F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.join(F.broadcast(self._hot), self._keys, "left")
        return with_bucket_counts.withColumn("_salt", salt).drop("_splits")


def fits_broadcast(table: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether the estimated size is within ``max_bytes`` (default: the broadcast threshold).

    Estimates come from input file sizes. A join is estimated as the product of its sides, so pass
    a small join result through :func:`materialize_unless_small` before using it as a lookup table.
    """
    if max_bytes is None:
        max_bytes = (
            table.sparkSession._jsparkSession.sessionState()
            .conf()
            .autoBroadcastJoinThreshold()
        )
    return _estimate_size_in_bytes(table) <= max_bytes


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize the table to get accurate size statistics, unless it is known to be small."""
    return table if fits_broadcast(table) else materialize(table)


def filter_by_events(table: DataFrame, events: DataFrame) -> DataFrame:
    """Filter a large table to the rows that belong to the given events.

    Spark cannot estimate filter or join selectivity and would shuffle the whole table for a few
    ids. Once their size is known, the ids are broadcast if they fit, or else used in a Bloom filter.
    """
    event_ids = materialize_unless_small(events.select("event_id"))
    return prefilter_for_join(table, event_ids).join(event_ids, "event_id", "left_semi")


def prefilter_by_events(table: DataFrame, events: DataFrame) -> DataFrame:
    """Approximate :func:`filter_by_events` without shuffling ``table``, allowing false positives."""
    event_ids = materialize_unless_small(events.select("event_id"))
    return (
        filter_by_events(table, event_ids)
        if fits_broadcast(event_ids)
        else prefilter_for_join(table, event_ids)
    )


def prefilter_for_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Apply a Bloom filter to ``rows`` if joining them to ``keys`` would require a shuffle."""
    return rows if fits_broadcast(keys) else split_by_bloom_filter(rows, keys)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches on all columns of ``keys``.

    Each key sets two bits in a size-bounded Bloom filter, which is broadcast so ``rows`` is not
    shuffled. A row cannot match if either of its bits is unset.
    """
    key_hash = F.xxhash64(
        *(F.col(name).cast(rows.schema[name].dataType) for name in keys.columns)
    )
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(_SIEVE_WORDS)).alias("_word")
    first_bit, second_bit = (
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(hash_part, F.lit(64)).cast("int")
        )
        for hash_part in (key_hash, F.shiftright(key_hash, 6))
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    joined = rows.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return joined.filter(might_match).select(*rows.columns), joined.filter(
        ~might_match
    ).select(*rows.columns)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Filter ``rows`` with a null-safe semi or anti join on all columns of ``keys``."""
    join_condition = F.expr(
        " AND ".join(f"own.{name} <=> wanted.{name}" for name in keys.columns)
    )
    return rows.alias("own").join(keys.alias("wanted"), join_condition, how)


def repartition_if_small(rows: DataFrame, by: ColumnNames) -> DataFrame:
    """Repartition an input too small to give each core a split, ahead of expensive per-row work.

    Larger inputs are returned unchanged, without a shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimate_size_in_bytes(rows)
    if not 2 * _TASK_BYTES <= size_bytes < cores * _SPLIT_BYTES:
        return rows
    return rows.repartition(min(cores, size_bytes // _TASK_BYTES), *_as_list(by))


def _find_hot_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the hot keys (at most a few per shuffle partition) with their salt bucket counts."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    partitions_filled = (
        F.col("_rows") / counts.agg(F.sum("_rows")).scalar() * num_partitions
    )
    hot_keys = counts.filter(partitions_filled > 1 / _HOT_KEYS_PER_PARTITION)
    return hot_keys.select(
        *keys, F.ceil(partitions_filled * _SALT_BUCKETS_PER_PARTITION).alias("_splits")
    )


def _estimate_size_in_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
