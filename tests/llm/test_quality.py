import zlib

import numpy as np
import pyarrow as pa
import pytest

from hourbook.llm.quality import FtrlParams, HashedNgrams, train_quality_model
from hourbook.llm.queries import train_with_holdout, quality_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    read_table_rows,
)

# Even IDs are clean prose; odd IDs are deliberately corrupted with uppercase and exclamation marks.
ROWS = [
    (
        n,
        (
            generate_text(n, 60).upper().replace(" ", "!! ")
            if n % 2
            else generate_text(n, 60)
        ),
    )
    for n in range(60)
]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["same same", "same words", "", "words"]
    offsets, indices, values = HashedNgrams().vectors(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        _, expected_indices, expected_values = HashedNgrams().vectors(pa.array([text]))
        assert indices[start:end].tolist() == expected_indices.tolist()
        assert values[start:end].tolist() == expected_values.tolist()


def test_ftrl_without_regularisation_matches_adagrad():
    rng = np.random.default_rng(1)
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0, l2=0)
    state = np.zeros((2, 5))
    weights = np.zeros(5)
    squared_gradient_sum = np.zeros(5)
    for features, label in zip(rng.random((50, 5)), rng.integers(0, 2, 50)):
        ftrl.learn(state, np.arange(5), features, label)
        gradients = (1 / (1 + np.exp(-weights @ features)) - label) * features
        squared_gradient_sum += gradients**2
        weights -= 0.5 / (1 + np.sqrt(squared_gradient_sum)) * gradients
    assert ftrl.weights(*state) == pytest.approx(weights)


def test_l1_penalty_zeroes_small_weights():
    weights = FtrlParams(l1=1).weights(np.array([0.9, -1.0, -2.0]), np.ones(3))
    assert np.sign(weights).tolist() == [0, 0, 1]


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    scores = by_id(quality_scores(spark, sample_dir), "held_out", "score", "predicted")
    assert len(scores) == len(read_table_rows(sample_dir, "documents", "doc_id"))
    for doc_id, (held_out, score, predicted) in scores.items():
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.7)
        )
    label_rows = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    is_correct = [
        scores[doc_id][2] == quality
        for doc_id, quality in label_rows
        if is_held_out(doc_id)
    ]
    assert np.mean(is_correct) >= 0.97


def test_held_out_labels_do_not_influence_the_model(spark):
    true_labels = [(n, 1 - n % 2) for n, _ in ROWS]
    flipped_labels = [(n, quality ^ is_held_out(n)) for n, quality in true_labels]
    docs_df = documents(spark, ROWS)
    baseline_model, flipped_model = (
        train_with_holdout(docs_df, labels(spark, rows))
        for rows in (true_labels, flipped_labels)
    )
    assert (baseline_model.weights == flipped_model.weights).all()


def test_scores_edge_case_rows_and_long_texts_without_truncation(spark):
    corrupted_tail_text = f"{generate_text(1, 300)} {' '.join([ROWS[1][1]] * 500)}"
    docs_df = documents(
        spark,
        [
            *ROWS,
            *EDGE_CASE_ROWS,
            (100, corrupted_tail_text),
            (101, generate_text(2, 30_000)),
        ],
    )
    label_rows = [
        *((n, 1 - n % 2) for n, _ in ROWS),
        (1, 1),
        (2, None),
        (None, 1),
        (4, 7),
        (999, 1),
    ]
    model = train_quality_model(docs_df, labels(spark, label_rows), most_examples=40)
    scores = {
        doc_id: score
        for doc_id, (score,) in by_id(model.score(docs_df), "score").items()
    }
    assert model.examples == 40 and len(scores) == len(ROWS) + len(EDGE_CASE_ROWS) + 2
    assert all((scores[n] >= 0.7) == (n % 2 == 0) for n, _ in ROWS)
    assert scores[100] < 0.3 < 0.7 < scores[101]
    assert 0 < scores[-5] == scores[-4] == scores[-3] < 1


def test_model_without_examples_scores_neutrally_and_keeps_all_documents(spark):
    docs_df = documents(spark, ROWS[:4])
    model = train_quality_model(docs_df, labels(spark, []))
    assert set(by_id(model.score(docs_df), "score").values()) == {(0.5,)}
    assert model.keep_good(docs_df, 0.7).count() == 4
