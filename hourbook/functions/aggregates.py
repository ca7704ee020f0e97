"""Aggregation and window helpers."""

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from hourbook.functions import ColumnOrName, as_column


def sum_if(condition: ColumnOrName, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match the condition; other rows contribute 0."""
    return F.sum(F.when(as_column(condition), as_column(value)).otherwise(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum expression for each column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def preceding_rows_window(
    partition_cols: Sequence[str], *order_cols: str
) -> WindowSpec:
    """Return a window over all preceding rows in the partition, excluding the current row."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
