from hourbook.llm.frames import deduplicate_by_id
from tests.support import values

SCHEMA = "text string, doc_id long, count int"
ROWS = [
    ("a", 1, 0),
    ("b", 2, 0),
    ("c", 2, 1),
    (None, 2, 2),
    *[("d", 3, 0)] * 2,
    ("e", None, 0),
]
EXPECTED_ROWS = [("a", 1, 0), ("c", 2, 1), ("d", 3, 0)]


def test_deduplication_avoids_full_shuffle_with_few_duplicate_ids(spark, capsys):
    deduplicated_df = deduplicate_by_id(
        spark.createDataFrame(ROWS, SCHEMA), "doc_id", "text"
    )
    deduplicated_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert values(deduplicated_df) == EXPECTED_ROWS


def test_deduplication_returns_same_rows_when_too_large_to_broadcast(
    spark, as_if_large
):
    assert (
        values(deduplicate_by_id(spark.createDataFrame(ROWS, SCHEMA), "doc_id", "text"))
        == EXPECTED_ROWS
    )
