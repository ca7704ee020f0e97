"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
Features are n-grams of both words and word shapes. Shapes let the model generalise patterns such
as all-caps text, symbol runs and repeated words to vocabulary not seen in training.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import SliceHashes, mix64, get_sequence_ids, find_runs
from hourbook.llm.batches import (
    Batches,
    Columns,
    split_batches,
    map_chunks,
    map_partitions,
)
from hourbook.llm.frames import (
    select_document_texts,
    drop_rejected_documents,
    write_staging_table,
)
from hourbook.llm.texts import Words

_EXAMPLES_PER_TASK = 2500

# Word shapes use one class each for lowercase letters, uppercase letters, digits and non-ASCII.
_BYTE_CLASSES = np.minimum(np.arange(256, dtype=np.uint64), 128)
for _first, _last in (b"az", b"AZ", b"09"):
    _BYTE_CLASSES[_first : _last + 1] = _first


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of up to ``longest`` words to ``2**bits`` buckets."""

    bits: int = 18
    longest: int = 2

    @property
    def size(self) -> int:
        """The number of weights. The last is the intercept."""
        return (1 << self.bits) + 1

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors in CSR format: row offsets, feature indices and values.

        Every row includes the intercept. To normalise for text length, each value is the square
        root of the ratio of the n-gram's count to the word count.
        """
        words = Words.of(texts)
        hashes = words.hashes()
        row_starts = np.arange(len(texts) + 1) * self.size
        word_row_starts = row_starts[get_sequence_ids(words.offsets)]
        flat_indices = [row_starts[1:] - 1]
        for hasher in map(SliceHashes, (hashes, _hash_word_shapes(words, hashes))):
            for n in range(1, self.longest + 1):
                features = (hasher.sliding(n) >> (64 - self.bits)).view(np.int64)
                ngram_row_starts = word_row_starts[: len(features)]
                flat_indices.append(
                    (ngram_row_starts + features)[
                        ngram_row_starts == word_row_starts[n - 1 :]
                    ]
                )
        flat_indices = np.sort(np.concatenate(flat_indices))
        starts, counts = find_runs(flat_indices)
        offsets = (flat_indices := flat_indices[starts]).searchsorted(row_starts)
        row_sizes = np.diff(offsets)
        values = np.sqrt(
            counts / np.maximum(np.diff(words.offsets), 1).repeat(row_sizes)
        )
        values[offsets[1:] - 1] = 1
        return offsets, flat_indices - row_starts[:-1].repeat(row_sizes), values


@dataclass(frozen=True)
class FtrlParams:
    """FTRL learning rate parameters and L1/L2 penalties.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights, which are zero wherever ``abs(z) <= l1``.

        As in the paper, ``z`` accumulates adjusted gradients and ``n`` squared gradients.
        """
        thresholded_z = z - z.clip(-self.l1, self.l1)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        """Update the two rows of ``state``, ``z`` and ``n``, in place with one training example."""
        z, n = state[0][features], state[1][features]
        weights = self.weights(z, n)
        gradients = (_sigmoid((weights * values).sum()) - label) * values
        new_n = n + gradients**2
        sigma = (np.sqrt(new_n) - np.sqrt(n)) / self.alpha
        state[0][features], state[1][features] = z + gradients - sigma * weights, new_n


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A trained classifier, with its weights and the number of training examples."""

    features: HashedNgrams
    weights: np.ndarray
    examples: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``score``, the probability of label 1 given only its full text.

        Null or empty text is scored using only the intercept. No text is shuffled.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        score_fn = partial(_score_chunk, features=self.features, weights=weights)
        return map_chunks(
            select_document_texts(docs), score_fn, "doc_id long, score double"
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return documents scoring at least ``threshold``, or all if there was no training data."""
        min_score = threshold if self.examples else 0.0
        return drop_rejected_documents(
            docs, self.score(docs).filter(F.col("score") < min_score)
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    features: HashedNgrams = HashedNgrams(),
    learner: FtrlParams = FtrlParams(),
    epochs: int = 3,
    most_examples: int = 20_000,
) -> QualityModel:
    """Train a classifier on the documents that have a ``quality`` of 0 or 1 in ``labels``.

    Null and other labels are ignored, and conflicting labels for a document resolve to 0. The
    training set is capped at ``most_examples``, sampled by a hash of the document id. With no
    training examples, every score is 0.5.

    In each epoch, every task trains on its partition in a deterministic order, and the states are
    averaged (iterative parameter mixing). The state size is fixed, regardless of the input text.
    """
    texts = select_document_texts(docs)
    sampled_labels = write_staging_table(
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most_examples)
    )
    num_examples = sampled_labels.count()
    num_partitions = num_examples // _EXAMPLES_PER_TASK + 1
    train_df = write_staging_table(texts.join(F.broadcast(sampled_labels), "doc_id"))
    partitioned_df = train_df.repartitionById(
        num_partitions, F.pmod(F.hash("doc_id"), F.lit(num_partitions))
    )
    state = np.zeros((2, features.size))
    for epoch in range(epochs if num_examples else 0):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        train_fn = partial(
            _train_partition, start=broadcast_state, features=features, learner=learner
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            F.xxhash64("doc_id", F.lit(epoch)), "doc_id"
        )
        states = map_partitions(sorted_df, train_fn, "state binary").collect()
        state = np.mean(
            [np.frombuffer(row.state, np.float32) for row in states], 0, dtype=float
        )
        state = state.reshape(2, features.size)
        broadcast_state.unpersist()
    return QualityModel(features, learner.weights(*state), num_examples)


def _train_partition(
    batches: Batches, start: Broadcast, features: HashedNgrams, learner: FtrlParams
) -> Iterator[Columns]:
    state = start.value.copy()
    for chunk in split_batches(batches):
        offsets, indices, values = features.vectors(chunk["text"])
        for row_start, row_end, label in zip(
            offsets, offsets[1:], chunk["label"].to_pylist()
        ):
            learner.learn(
                state, indices[row_start:row_end], values[row_start:row_end], label
            )
    yield {"state": [state.astype(np.float32).tobytes()]}


def _score_chunk(
    chunk: pa.RecordBatch, features: HashedNgrams, weights: Broadcast
) -> Columns:
    offsets, indices, values = features.vectors(chunk["text"])
    margins = np.add.reduceat(weights.value[indices] * values, offsets[:-1])
    return {"doc_id": chunk["doc_id"], "score": _sigmoid(margins)}


def _hash_word_shapes(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's length, outer byte classes and whether it repeats the previous word."""
    starts, ends = words.starts[:-1], words.ends
    shapes = np.minimum((ends - starts) // 2, 6).astype(np.uint64) << 1
    shapes[1:] |= (hashes[1:] == hashes[:-1]) & (
        np.diff(get_sequence_ids(words.offsets)) == 0
    )
    for positions in (starts, np.maximum(ends - 2, starts), ends - 1):
        shapes = shapes << 8 | _BYTE_CLASSES[words.data[positions]]
    return mix64(shapes)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
