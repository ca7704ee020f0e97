"""Ranks and running sums for groups of any size.

A window function sorts an entire group in one task. These operators split each group across
partitions, process the partitions independently, and exchange only one total per partition.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourbook.functions import ColumnOrName
from hourbook.functions.aggregates import sum_columns
from hourbook.operators.joins import filter_by_keys
from hourbook.sources.scratch import materialize

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_ROW_ID_PARTITION_STRIDE = 2**33


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a task receives at most ``limit`` rows
    per group from each upstream task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def number_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``row_no``, a global 1-based row number in the given order."""
    sorted_df = _sort_into_partitions(df, order_by)
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    partition_ids = range(max(partition_sizes, default=0))
    offsets = list(
        accumulate(
            (partition_sizes.get(index, 0) for index in partition_ids), initial=1
        )
    )
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), "_slice")
    return sorted_df.withColumn("row_no", offset + F.col("_place")).drop(
        "_slice", "_place"
    )


def number_in_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add ``row_no``, a 1-based row number within each group, and ``group_size``.

    Keys must not be null.
    """
    sorted_df = _sort_into_partitions(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    offsets = (
        sorted_df.groupBy("_slice", *keys)
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            "_slice",
            *keys,
            (
                _exclusive_prefix_sum("_rows", keys, "_slice") - F.col("_first") + 1
            ).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_size"),
        )
    )
    return (
        sorted_df.join(offsets, ["_slice", *keys])
        .withColumn("row_no", F.col("_place") + F.col("_shift"))
        .drop("_slice", "_place", "_shift")
    )


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute each group's exact ``median`` of a non-null column.

    For even-sized groups, this is the mean of the two middle values.
    """
    return (
        number_in_groups(df.select(*keys, value_col), keys, [value_col])
        .filter("abs(2 * row_no - group_size - 1) <= 1")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias("median"))
    )


def collapse_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order_by: str, value_cols: Sequence[str]
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with equal ``value_cols`` in a group.

    Adds a 1-based ``run_no``, ``run_length`` and ``next_run_at``, the next run's first ``order_by``
    value. Adjacent rows are found by joining on row numbers, so large groups cause no skew.
    """
    numbered = number_in_groups(df, keys, [order_by])
    lagged = numbered.selectExpr(*keys, "row_no + 1 AS row_no", *value_cols)
    run_starts = filter_by_keys(numbered, lagged, "left_anti")
    runs = number_in_groups(
        run_starts.withColumnsRenamed({"row_no": "_opens", "group_size": "_total"}),
        keys,
        [order_by],
    )
    next_runs = runs.selectExpr(
        *keys, "row_no - 1 AS row_no", "_opens AS _closes", f"{order_by} AS next_run_at"
    )
    return runs.join(next_runs, [*keys, "row_no"], "left").selectExpr(
        *df.columns,
        "row_no AS run_no",
        "coalesce(_closes, _total + 1) - _opens AS run_length",
        "next_run_at",
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``<value>_so_far``, the group's running sum including the current row and any ties.

    ``bucket_col`` must be non-decreasing in the sort order, such as the day of a timestamp. Each
    bucket of a group is summed in its own window partition.
    """
    offsets = (
        df.groupBy(*keys, bucket_col)
        .agg(*sum_columns(*value_cols))
        .select(
            *keys,
            bucket_col,
            *(
                _exclusive_prefix_sum(c, keys, bucket_col).alias(f"_{c}")
                for c in value_cols
            ),
        )
    )
    bucket_window = Window.partitionBy(*keys, bucket_col).orderBy(*order_by)
    running_sums = {
        f"{c}_so_far": F.sum(c).over(bucket_window) + F.col(f"_{c}") for c in value_cols
    }
    return (
        df.join(offsets, [*keys, bucket_col])
        .withColumns(running_sums)
        .drop(*(f"_{c}" for c in value_cols))
    )


def _exclusive_prefix_sum(value_col: str, keys: Sequence[str], order_by: str) -> Column:
    return F.sum(value_col).over(Window.partitionBy(*keys).orderBy(order_by)) - F.col(
        value_col
    )


def _sort_into_partitions(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort into evenly sized range partitions and materialize each row's partition id and index."""
    return materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id() % _ROW_ID_PARTITION_STRIDE,
            }
        )
    )
