"""DataFrame helpers shared by all corpus operators."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.operators.joins import repartition_if_small, fits_broadcast
from hourbook.sources.files import SharedPath
from hourbook.sources.scratch import new_scratch_path, materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Broadcasting a few million ids is still far cheaper than shuffling all the texts.
_MAX_ID_LIST_BYTES = 16 << 20


def deduplicate_by_id(rows: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with a null id and deduplicate the rest, keeping the row whose content sorts last.

    Only the ids and the rows with duplicate ids are shuffled. Falls back to a full shuffle if there
    are too many duplicate ids to broadcast.
    """
    valid_rows = rows.filter(F.col(id_col).isNotNull())
    duplicate_ids = (
        valid_rows.groupBy(id_col).count().filter("count > 1").select(id_col)
    )
    if duplicate_ids.isEmpty():
        return valid_rows
    duplicate_ids = write_staging_table(duplicate_ids)
    if not fits_broadcast(duplicate_ids):
        return _keep_last_per_key(valid_rows, id_col, content_col)
    unique_rows, duplicate_rows = (
        valid_rows.join(
            F.broadcast(duplicate_ids), valid_rows[id_col] == duplicate_ids[id_col], how
        )
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(
        write_staging_table(_keep_last_per_key(duplicate_rows, id_col, content_col))
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return one row per document, with ``doc_id`` and a non-null ``text``."""
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )
    return repartition_if_small(deduplicate_by_id(texts, "doc_id", "text"), "doc_id")


def write_staging_table(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialise the rows in shared storage and clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, compression)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def passing_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary table that is deleted on exit, for intermediate data too large to keep."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "work")
    temp_dir = SharedPath(spark, path)
    temp_dir.make_temporary()
    try:
        rows.write.parquet(f"{path}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{path}/rows")
    finally:
        temp_dir.discard_temporary()


def join_document_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join per-document results with a shuffle hash join to avoid sorting the texts.

    ``results`` has at most one narrow row per document. It grows with the corpus, so it is never
    broadcast and the query plan is the same at any scale.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def drop_rejected_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Deduplicate documents and drop those whose id is in ``rejected``, preserving all columns."""
    rejected_ids = write_staging_table(rejected.select("doc_id"))
    docs = deduplicate_by_id(docs, "doc_id", "text")
    if fits_broadcast(rejected_ids, _MAX_ID_LIST_BYTES):
        return docs.join(F.broadcast(rejected_ids), "doc_id", "left_anti")
    return join_document_results(docs, rejected_ids, "left_anti")


def _keep_last_per_key(rows: DataFrame, key_col: str, content_col: str) -> DataFrame:
    sort_key = F.struct(content_col, F.struct("*").cast("string"))
    return (
        rows.groupBy(key_col)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )
