"""Spark catalog registration of the stored tables, for SQL and BI tools."""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import SparkSession

from hourbook.operators.categories import published
from hourbook.sources.files import SharedPath
from hourbook.sources.tables import PUBLISHED_TABLES, Calendar


def register_views(calendar: Calendar) -> None:
    """Register the published tables as temporary views, including the two category flags."""
    for table, df in published(calendar).items():
        df.createOrReplaceTempView(table.name)


def create_tables(
    spark: SparkSession, database: str, location: str, num_buckets: int | None = None
) -> None:
    """Create the database and empty published tables if they do not exist.

    Each table gets a unique directory under ``location``, so a dropped and recreated table does not
    pick up its old data. With ``num_buckets``, events and links can be joined without a shuffle.
    """
    location = SharedPath(spark, location).qualified()
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        args={"database": database, "location": location},
    )
    for table in PUBLISHED_TABLES:
        is_bucketed = num_buckets and "event_id" in table.key
        bucket_clause = (
            f"CLUSTERED BY (event_id) INTO {num_buckets:d} BUCKETS"
            if is_bucketed
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema})"
            f" USING parquet {bucket_clause} LOCATION :folder",
            args={
                "name": f"{database}.{table.name}",
                "folder": f"{location}/{table.name}-{uuid4().hex[:8]}",
            },
        )


def load_tables(
    calendar: Calendar,
    database: str,
    num_buckets: int | None = None,
    skip: Collection[str] = (),
) -> None:
    """Append all rows to the catalog tables not in ``skip``, one file per bucket if bucketed."""
    for table, df in published(calendar).items():
        if table.name not in skip:
            is_bucketed = num_buckets and "event_id" in table.key
            output_df = df.repartition(num_buckets, "event_id") if is_bucketed else df
            output_df.write.insertInto(f"{database}.{table.name}")


def read_tables(spark: SparkSession, database: str) -> Calendar:
    """Read the events, categories and links tables from the catalog."""
    return Calendar(
        *(spark.table(f"{database}.{table.name}") for table in PUBLISHED_TABLES)
    )


def drop_tables(spark: SparkSession, database: str) -> None:
    """Drop links, categories and events, in that order, if they exist. Data files are kept."""
    for table in reversed(PUBLISHED_TABLES):
        name = f"{database}.{table.name}"
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", args={"name": name})


def count_table_rows(spark: SparkSession, database: str) -> dict[str, int | None]:
    """Return each published table's row count, or ``None`` if the table does not exist."""
    names = {table.name: f"{database}.{table.name}" for table in PUBLISHED_TABLES}
    return {
        name: (
            spark.table(full_name).count()
            if spark.catalog.tableExists(full_name)
            else None
        )
        for name, full_name in names.items()
    }
