"""Grid partitioning for skewed keys in a similarity join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.frames import write_staging_table
from hourbook.operators.joins import skew_aware_join

# Approximate number of sampled rows in a full cell.
_COUNTED_PER_CELL = 64


def assign_grid_cells(
    rows: DataFrame, join_keys: list[str], max_residents: int, max_visitors: int
) -> DataFrame:
    """Add a ``cell`` column that splits each join key's rows into groups of bounded size.

    Rows have a ``node`` id and a ``visitor`` flag that separates the two sides of the join,
    residents and visitors. A cell holds up to roughly ``max_residents`` and ``max_visitors`` of
    them. A skewed key becomes a grid, with each resident replicated across one row and each visitor
    across one column, so every pair still shares exactly one cell. Skew is estimated from a sample
    of nodes, which affects only load balancing.
    """
    sample_step = max(1, max_residents // _COUNTED_PER_CELL)
    sampled_groups = rows.filter(f"pmod(hash(node), {sample_step}) = 0").groupBy(
        *join_keys
    )
    grid_sizes = sampled_groups.agg(
        F.expr(
            f"count_if(NOT visitor) * {sample_step} div {max_residents} + 1 AS height"
        ),
        F.expr(f"count_if(visitor) * {sample_step} div {max_visitors} + 1 AS width"),
    )
    skewed_keys = write_staging_table(grid_sizes.filter("height * width > 1"))
    if skewed_keys.isEmpty():
        return rows.withColumn("cell", F.lit(0).cast("long"))
    bucket_expr = "pmod(xxhash64(node), if(visitor, width, height))"
    return (
        skew_aware_join(rows, skewed_keys, join_keys, "left", spread_by="node")
        .fillna(1, ["height", "width"])
        .withColumn(
            "other", F.expr("explode(sequence(0, if(visitor, height, width) - 1))")
        )
        .withColumn(
            "cell",
            F.expr(
                f"if(visitor, other * width + {bucket_expr}, {bucket_expr} * width + other)"
            ),
        )
        .drop("height", "width", "other")
    )
