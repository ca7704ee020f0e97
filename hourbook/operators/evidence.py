"""Score candidate labels from each event's words without materializing event-label pairs.

Each scope's features (word-label statistics) and queries (events to score) are cogrouped in one
task, which emits one row per query. A large scope is partitioned into *tiles*, each pairing one
block of queries with the features for one block of labels.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.functions.aggregates import sum_columns
from hourbook.operators.joins import skew_aware_join
from hourbook.sources.scratch import materialize

TILE_CUES = 1 << 20
TILE_QUESTIONS = 1 << 13

# Tiles with many features take more queries, capping the replicated features per query at this value.
_CUES_PER_QUESTION = 16
_TILE_KEYS = ("scope", "question_block", "label_block")
_SCORES_SCHEMA = "event_id string, hinted string, odds double, extra_odds double"


def score_labels(queries: DataFrame, features: DataFrame) -> DataFrame:
    """Return the top label (``hinted``) and its ``odds`` for each event whose ``words`` match a feature.

    A label's odds are its ``uses`` times its highest ``ratio`` across the event's words within
    the ``scope``. ``extra_odds`` is the total gain in odds over ``uses`` across all labels.
    """
    queries = queries.filter("scope IS NOT NULL").select("event_id", "scope", "words")
    grids = materialize(_compute_tile_grids(queries, features))
    tiled_queries = _assign_and_replicate_blocks(
        queries, grids, "event_id", "question_block", "label_block"
    )
    tiled_features = _assign_and_replicate_blocks(
        features, grids, "label", "label_block", "question_block"
    )
    return (
        tiled_queries.groupBy(*_TILE_KEYS)
        .cogroup(tiled_features.groupBy(*_TILE_KEYS))
        .applyInArrow(_make_tile_scorer(), _SCORES_SCHEMA)
        .groupBy("event_id")
        .agg(
            F.expr("min_by(hinted, struct(-odds, hinted)) AS hinted"),
            F.max("odds").alias("odds"),
            *sum_columns("extra_odds"),
        )
    )


def _compute_tile_grids(queries: DataFrame, features: DataFrame) -> DataFrame:
    """Return the query and label block counts for scopes that need more than one tile."""
    queries_per_tile = (
        f"greatest({TILE_QUESTIONS}, least(cues, {TILE_CUES}) / {_CUES_PER_QUESTION})"
    )
    return (
        queries.selectExpr("scope", "1 AS questions", "0 AS cues")
        .union(features.selectExpr("scope", "0", "1"))
        .groupBy("scope")
        .agg(*sum_columns("questions", "cues"))
        .selectExpr(
            "scope",
            f"greatest(ceil(questions / {queries_per_tile}), 1) AS question_blocks",
            f"greatest(ceil(cues / {TILE_CUES}), 1) AS label_blocks",
        )
        .filter("question_blocks > 1 OR label_blocks > 1")
    )


def _assign_and_replicate_blocks(
    rows: DataFrame, grids: DataFrame, by: str, own: str, other: str
) -> DataFrame:
    """Hash each row to one block on its ``own`` axis and replicate it across the ``other`` axis."""
    return skew_aware_join(rows, grids, "scope", "left", spread_by=by).selectExpr(
        *(f"{name} AS {name}" for name in rows.columns),
        f"pmod(xxhash64({by}), coalesce({own}s, 1)) AS {own}",
        f"explode(sequence(0L, coalesce({other}s, 1) - 1)) AS {other}",
    )


def _make_tile_scorer() -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Build the tile scorer as a nested function so executors need not import this package."""

    def score_tile(queries: pa.Table, features: pa.Table) -> pa.Table:
        odds = features["uses"].to_numpy() * features["ratio"].to_numpy()
        sort_keys = [
            ("word", "ascending"),
            ("odds", "descending"),
            ("label", "ascending"),
        ]
        features = features.append_column("odds", pa.array(odds)).sort_by(sort_keys)
        words = features["word"].combine_chunks().dictionary_encode()
        labels = features["label"].combine_chunks().dictionary_encode()
        odds, label_indices = features[
            "odds"
        ].to_numpy(), labels.indices.to_numpy().astype(np.intp)
        gains = odds - features["uses"].to_numpy()
        label_names = labels.dictionary.to_pylist()
        sizes = np.bincount(words.indices.to_numpy())
        spans = zip(sizes.tolist(), (sizes.cumsum() - sizes).tolist())
        span_by_word = dict(zip(words.dictionary.to_pylist(), spans))

        spans_by_event = {}
        for event_id, event_words in zip(
            queries["event_id"].to_pylist(), queries["words"]
        ):
            spans_by_event.setdefault(event_id, set()).update(
                filter(None, map(span_by_word.get, event_words.as_py()))
            )
        # Put words with the most labels first so queries with a common prefix reuse that work.
        paths = [
            (sorted(matches, reverse=True), event_id)
            for event_id, matches in spans_by_event.items()
            if matches
        ]
        paths.sort(key=lambda path: path[0])

        max_gains = np.zeros(len(label_names))
        prefix = []
        undo_stack = []
        rows = []
        for path, event_id in paths:
            while prefix != path[: len(prefix)]:
                prefix.pop()
                indices, old_gains, _ = undo_stack.pop()
                max_gains[indices] = old_gains
            for size, start in path[len(prefix) :]:
                indices = label_indices[start : start + size]
                old_gains = max_gains[indices]
                max_gains[indices] = new_gains = np.maximum(
                    old_gains, gains[start : start + size]
                )
                prefix.append((size, start))
                undo_stack.append((indices, old_gains, (new_gains - old_gains).sum()))
            negated_odds, best_label = min(
                (-odds[start], label_names[label_indices[start]]) for _, start in path
            )
            rows.append(
                (
                    event_id,
                    best_label,
                    -negated_odds,
                    sum(entry[2] for entry in undo_stack),
                )
            )
        field_types = {
            "event_id": "string",
            "hinted": "string",
            "odds": "double",
            "extra_odds": "double",
        }
        return pa.table(
            pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(field_types)))
        )

    return score_tile
