"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output, and the directory containing the
auxiliary tables ``labels`` and ``benchmark``. All stages but the last preserve their input
columns. Rows with a null id are dropped, rows are deduplicated by id, null text is treated as
empty, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbook.llm.decontamination import drop_contaminated
from hourbook.llm.frames import write_staging_table
from hourbook.llm.packing import pack_documents
from hourbook.llm.queries import QUALITY_THRESHOLD, train_with_holdout, read_table
from hourbook.llm.simhash import drop_near_duplicates
from hourbook.llm.suffix_dedup import remove_repeated_text


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents and drop low-quality documents."""
    model = train_with_holdout(docs, read_table(spark, sf_dir, "labels"))
    return model.keep_good(docs, QUALITY_THRESHOLD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and drop documents that become empty."""
    deduplicated_df = remove_repeated_text(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak a benchmark item, either verbatim or with different values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and position in a 1,024-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_staging_table(stage(spark, docs, sf_dir))
    return docs
