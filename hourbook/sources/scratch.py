"""Working tables in the cluster's shared folder, the one named by ``spark.checkpoint.dir``.

A result that is used more than once, or that ends a pass of a loop, is written there and read
back. That cuts its lineage, survives the loss of any executor and tells Spark its true size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from hourbook.sources.files import SharedPath

COMPACT_CODEC = "zstd"
"""Compression codec for tables where size matters more than write speed."""

_application_folders: dict[str, str] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("scoped_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="hourbook-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/hourbook-{purpose}-{uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, so it is computed only once.

    The table is deleted when the application or the enclosing :func:`short_lived_tables` block
    exits. ``compression`` defaults to the session's codec.
    """
    spark = df.sparkSession
    path = f"{_scoped_folder.get() or _get_application_folder(spark)}/{uuid4().hex}"
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so streaming jobs do not accumulate them."""
    path = new_scratch_path(spark, "work")
    folder = SharedPath(spark, path)
    folder.make_temporary()
    token = _scoped_folder.set(path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.discard_temporary()


def _get_application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        path = new_scratch_path(spark, "work")
        SharedPath(spark, path).make_temporary()
        _application_folders[app_id] = path
    return _application_folders[app_id]
