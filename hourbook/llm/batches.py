"""Helpers for running NumPy code on a DataFrame's Arrow batches in bounded-size chunks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import hourbook
from hourbook.llm.arrays import split_by_weight, find_runs
from hourbook.sources.files import SharedPath
from hourbook.sources.scratch import new_scratch_path

Batches = Iterator[pa.RecordBatch]
Columns = Mapping[str, Any]

# Sized so that working arrays, at eight bytes per byte of text, still fit in the CPU cache.
DEFAULT_CHUNK_BYTES = 1 << 17


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to array-likes."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            batch = pa.RecordBatch.from_pydict(dict(columns), arrow_schema)
            if batch.num_rows:
                yield batch
        # Workers are reused, and Arrow's allocator would otherwise retain memory this task freed.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    text: str = "text",
    chunk_bytes: int = DEFAULT_CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows with at most ``chunk_bytes`` of text, plus one row."""

    def process_chunks(batches: Batches) -> Iterator[Columns]:
        return map(func, split_batches(batches, text, chunk_bytes))

    return map_partitions(df, process_chunks, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        columns = func(pa.concat_batches(group.to_batches()))
        return pa.Table.from_pydict(dict(columns), arrow_schema)

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def split_batches(
    batches: Batches, text: str = "text", chunk_bytes: int = DEFAULT_CHUNK_BYTES
) -> Batches:
    """Split batches by the byte size of a string or binary column, which must not contain nulls."""
    for batch in batches:
        for row_slice in split_by_weight(
            pc.binary_length(batch[text]).to_numpy(), chunk_bytes
        ):
            yield batch[row_slice]


def coalesce_batches_by_key(batches: Batches, key: str, min_bytes: int) -> Batches:
    """Coalesce batches sorted by ``key`` into larger batches without splitting any group."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        last_group_start = int(find_runs(batch[key].to_numpy())[0][-1])
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes and (
            last_group_start or buffer and buffer[-1][key][-1] != batch[key][0]
        ):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            batch = batch[last_group_start:]
            buffer, buffered_bytes = [], batch.nbytes
        buffer.append(batch)
    if buffer:
        yield pa.concat_batches(buffer)


@cache
def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that executors can import it without having it installed."""
    package_dir = Path(hourbook.__file__).parent
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module_path in package_dir.rglob("*.py"):
            zip_file.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    archive_path = SharedPath(spark, f"{new_scratch_path(spark, 'code')}.zip")
    archive_path.write_temporary(archive.getvalue())
    spark.sparkContext.addPyFile(archive_path.qualified())
