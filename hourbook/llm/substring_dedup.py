"""Remove all occurrences of long repeated word sequences, using one FM-index per shard."""

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.batches import Columns, map_chunks
from hourbook.llm.fm_index import FmIndex
from hourbook.llm.frames import join_document_results, select_document_texts
from hourbook.llm.passages import WindowConfig, find_repeated_spans
from hourbook.llm.texts import Words, to_binary_column

_SCHEMA = """
    doc_id long, n_words long, n_removed long,
    spans array<struct<start: int, end: int>>, kept string
"""


def remove_repeated_words(
    docs: DataFrame, *, width: int = 35, shard_bytes: int = 1 << 16
) -> DataFrame:
    """Remove every word covered by a window of ``width`` words that occurs more than once.

    Duplicates within a document count, and the first occurrence is removed too. Words are split
    on ASCII whitespace and compared without normalization. A null text has no words.
    ``shard_bytes`` only affects partitioning, not the result.

    Returns one row per document with ``n_words``, ``n_removed``, the maximal removed ``spans`` as
    word offsets, and the remaining words joined by single spaces in ``kept``.
    """
    texts = select_document_texts(docs)
    config = WindowConfig(Words, width, probe=2, block=128, shard_bytes=shard_bytes)
    with_spans = join_document_results(
        texts, find_repeated_spans(texts, config, matched_elsewhere), "left"
    )
    with_spans = with_spans.withColumn("spans", F.coalesce("spans", F.array()))
    return map_chunks(with_spans, _remove_word_spans, _SCHEMA, chunk_bytes=1 << 21)


def matched_elsewhere(passages: pa.RecordBatch, width: int) -> np.ndarray:
    """Return a mask of the words that start a duplicated window of ``width`` words.

    The passages are queried against their own index, so every window matches itself. A match
    must therefore occur at least twice, unless its passage represents multiple copies.
    """
    words = Words.of(passages["text"])
    symbols = (
        to_binary_column(words.data, words.starts)
        .dictionary_encode()
        .indices.to_numpy()
    )
    min_occurrences = np.where(passages["copies"].to_numpy() > 1, 1, 2)
    index = FmIndex(symbols, words.offsets)
    return index.matching_statistics(symbols, words.offsets, min_occurrences) >= width


def _remove_word_spans(chunk: pa.RecordBatch) -> Columns:
    word_counts = []
    removed_counts = []
    kept_texts = []
    for text, spans in zip(
        chunk["text"].cast(pa.binary()).to_pylist(), chunk["spans"].to_pylist()
    ):
        words = text.split()
        bounds = [0, *(bound for span in spans for bound in span.values()), len(words)]
        kept_words = list(
            chain.from_iterable(words[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        )
        word_counts.append(len(words))
        removed_counts.append(len(words) - len(kept_words))
        kept_texts.append(b" ".join(kept_words))
    return {
        "doc_id": chunk["doc_id"],
        "n_words": word_counts,
        "n_removed": removed_counts,
        "spans": chunk["spans"],
        "kept": kept_texts,
    }
