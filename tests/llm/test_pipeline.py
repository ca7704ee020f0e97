import numpy as np

from corpus_pipeline import STAGES, run
from hourbook.llm.frames import write_staging_table
from hourbook.llm.packing import assemble_sequences
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    read_table_rows,
)


def run_stages(spark, docs_df, data_dir):
    for _, stage in STAGES:
        docs_df = write_staging_table(stage(spark, docs_df, data_dir))
        yield docs_df


def test_each_stage_removes_expected_documents_and_passages(spark, tmp_path):
    benchmark_item = generate_text(1, 30)
    passage = generate_text(2, 60)
    clean = {n: generate_text(n, 200) for n in range(100, 130)}
    # Deliberately corrupted texts, which the labels mark as low quality.
    low_quality = {
        n: generate_text(n, 80).replace(" ", "### ") for n in range(200, 215)
    }
    injected = {
        300: clean[100],
        301: clean[101].replace(" ", "  "),
        302: f"{generate_text(3, 200)} {passage}",
        303: f"{generate_text(4, 200)}!{passage}",
        304: f"{generate_text(5, 200)} {benchmark_item}",
    }
    labels = [
        *((n, 1) for n in range(100, 120)),
        *((n, 0) for n in range(200, 210)),
        (-4, 1),
    ]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    spark.createDataFrame(
        [(1, benchmark_item)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *(clean | low_quality | injected).items()]
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")

    *filtered_dfs, packed_df = run_stages(spark, docs_df, str(tmp_path))

    rows_by_stage = [
        by_id(df, "text", "n_chars", *CONFLICTING_COLUMNS) for df in filtered_dfs
    ]
    assert all(df.dtypes == docs_df.dtypes for df in filtered_dfs)
    assert [
        rows.keys() & (low_quality | injected).keys() for rows in rows_by_stage
    ] == [
        {300, 301, 302, 303, 304},
        {302, 303, 304},
        {302, 303, 304},
        {302, 303},
    ]
    for doc_id, text in (
        clean | {302: injected[302], 303: f"{generate_text(4, 200)}!"}
    ).items():
        assert rows_by_stage[-1][doc_id] == (text, len(text), *CONFLICTING_COLUMNS)
    assert {row.doc_id for row in packed_df.collect()} == rows_by_stage[-1].keys()


def test_packing_stage_preserves_every_token(spark, corpus_dir, token_ids):
    texts = {n: generate_text(n, 150 * n) for n in range(8)}
    _, pack = STAGES[-1]
    packed_df = write_staging_table(
        pack(spark, documents(spark, list(texts.items())), corpus_dir)
    )
    sequences = by_id(assemble_sequences(packed_df), "ids")
    tokens_by_doc = {doc_id: [] for doc_id in texts}
    for piece in packed_df.orderBy("doc_id", "start").collect():
        ids = np.frombuffer(*sequences[piece.sequence_id], "<u4")
        tokens_by_doc[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*token_ids(text), 2] for doc_id, text in texts.items()
    }


def test_drops_low_quality_and_keeps_most_high_quality_sample_documents(
    spark, corpus_dir
):
    packed_ids = {row.doc_id for row in run(spark, corpus_dir).collect()}
    labels = read_table_rows(corpus_dir, "labels", "doc_id", "quality")
    positive_ids, negative_ids = (
        {doc_id for doc_id, quality in labels if quality == label} for label in (1, 0)
    )
    assert len(packed_ids & negative_ids) <= 1 and len(
        packed_ids & positive_ids
    ) >= 0.75 * len(positive_ids)


def test_empty_table_passes_through_every_stage(spark, corpus_dir):
    stage_dfs = run_stages(spark, documents(spark, []), corpus_dir)
    assert all(df.isEmpty() for df in stage_dfs)
