"""Report queries that run each corpus operator with production settings on a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.decontamination import build_contamination_report
from hourbook.llm.embeddings import cluster_embeddings
from hourbook.llm.main_text import extract_main_text
from hourbook.llm.packing import pack_documents
from hourbook.llm.quality import QualityModel, train_quality_model
from hourbook.llm.simhash import cluster_by_simhash
from hourbook.llm.substring_dedup import remove_repeated_words
from hourbook.llm.suffix_dedup import remove_repeated_bytes
from hourbook.llm.token_matrices import pack_token_matrices, write_token_matrices
from hourbook.sources.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.7


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's token ids and its position in the 1,024-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate cluster."""
    return cluster_by_simhash(read_table(spark, data_dir, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and the first vector in its cluster.

    Uses a cosine similarity threshold of 0.95.
    """
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in characters."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings.

    Returns per-document removal counts and a digest of the remaining text.
    """
    return remove_repeated_bytes(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences that also occur elsewhere in the corpus.

    Returns per-document removal counts and a digest of the remaining text.
    """
    return remove_repeated_words(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept, 256) AS kept_sha256"
    )


def token_shards(
    spark: SparkSession, data_dir: str, *, shards_dir: str | None = None
) -> DataFrame:
    """Write the documents as packed token id matrices, then read back and return all rows.

    If ``shards_dir`` is omitted, files are written to a new directory in the shared scratch space.
    """
    packed_df = pack_token_matrices(read_table(spark, data_dir, "documents"))
    return write_token_matrices(
        packed_df, shards_dir or new_scratch_path(spark, "token-shards")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document is contaminated with benchmark items, and which ones."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return build_contamination_report(docs, benchmark)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = train_with_holdout(docs, read_table(spark, data_dir, "labels")).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def train_with_holdout(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train the quality classifier, holding out a quarter of the labels for evaluation."""
    return train_quality_model(docs, labels.filter(~_is_holdout()))


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
