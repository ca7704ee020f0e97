"""Check tiled word-to-label scoring against a brute-force pass over all event-label pairs."""

from random import Random

import pytest

from hourbook.operators import evidence
from hourbook.operators.suggestions import suggest_labels
from tests.support import get_rows_written_by_stage, values

QUESTION_SCHEMA = "event_id string, scope string, words array<string>"
CUE_SCHEMA = "scope string, word string, label string, uses bigint, ratio double"


@pytest.mark.parametrize("tile", [25, 10_000])
def test_label_scores_match_brute_force_for_any_tile_size(spark, monkeypatch, tile):
    monkeypatch.setattr(evidence, "TILE_CUES", tile)
    monkeypatch.setattr(evidence, "TILE_QUESTIONS", tile)
    rng = Random(3)
    word_weights = [
        (scope, word, f"l{label}", 1 + label % 3, rng.choice([1.5, 2.0, 3.0]))
        for scope in ("one", "two", "unasked")
        for word in "abcdef"
        for label in rng.sample(range(20), rng.randint(1, 20))
    ]
    scopes = rng.choices(["one", "two", "untaught", None], k=200)
    queries = [
        (f"e{n}", query_scope, rng.sample("abcdefgh", n % 6))
        for n, query_scope in enumerate(scopes)
    ]
    expected = []
    for event_id, query_scope, words in sorted(queries):
        odds = {}
        for scope, word, label, label_count, ratio in word_weights:
            if scope == query_scope and word in words:
                odds[label, label_count] = max(
                    odds.get((label, label_count), 0), label_count * ratio
                )
        if odds:
            best = min(odds, key=lambda key: (-odds[key], key))
            excess_odds = sum(
                value - label_count for (_, label_count), value in odds.items()
            )
            expected.append((event_id, best[0], odds[best], excess_odds))

    queries_df = spark.createDataFrame(queries, QUESTION_SCHEMA)
    weights_df = spark.createDataFrame(word_weights, CUE_SCHEMA)
    assert values(evidence.score_labels(queries_df, weights_df)) == expected


def test_rows_written_scale_linearly_with_mailbox_size(spark):
    def count_rows_written(num_projects):
        training_df = spark.range(20 * num_projects).selectExpr(
            "'shared' AS scope",
            "string(IF(id % 2 = 0, id DIV 20, -id)) AS label",
            "IF(id % 2 = 0, array('review'), array()) AS words",
        )
        queries_df = spark.range(10 * num_projects).selectExpr(
            "string(id) AS event_id", "'shared' AS scope", "array('review') AS words"
        )
        before = get_rows_written_by_stage(spark)
        assert (
            len(suggest_labels(training_df, queries_df).collect()) == 10 * num_projects
        )
        return (get_rows_written_by_stage(spark) - before).total()

    assert count_rows_written(200) < 2.2 * count_rows_written(100)
