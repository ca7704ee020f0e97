"""Deduplicate byte substrings, keeping the first occurrence, using one suffix array per shard.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022), for the task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import (
    split_by_weight,
    lengths_to_offsets,
    find_runs,
    expand_ranges,
    window_start_mask,
)
from hourbook.llm.frames import (
    join_document_results,
    deduplicate_by_id,
    select_document_texts,
)
from hourbook.llm.passages import WindowConfig, find_repeated_spans
from hourbook.llm.suffix_arrays import build_suffix_arrays
from hourbook.llm.texts import Bytes, flatten_to_bytes

_SORT_BYTES = 1 << 20
_COMPARE_BYTES = 1 << 20


def remove_repeated_bytes(
    docs: DataFrame, *, width: int = 100, shard_bytes: int = 1 << 13
) -> DataFrame:
    """Remove every byte covered by a window of ``width`` bytes that has an earlier occurrence.

    An earlier occurrence is in a document with a smaller id, or at a lower offset in the same
    document, even if the two overlap. Matches never cross document boundaries and are evaluated
    on the original input. Nothing is removed from null, empty or short texts. ``shard_bytes``
    only affects partitioning, not the result.

    Returns one row per document with its UTF-8 length in ``n_bytes``, the maximal removed
    ``spans``, and the remaining bytes in ``kept``.
    """
    texts = select_document_texts(docs)
    spans = _find_repeated_byte_spans(texts, width, shard_bytes)
    with_spans = join_document_results(
        texts.selectExpr("doc_id", "binary(text) AS bytes"), spans, "left"
    )
    return with_spans.select(
        "doc_id",
        F.length("bytes").cast("long").alias("n_bytes"),
        F.coalesce("spans", F.array()).alias("spans"),
        F.coalesce(
            _concat_gap_bytes("gap.start", "gap.end").cast("binary"), "bytes"
        ).alias("kept"),
    )


def remove_repeated_text(
    docs: DataFrame, *, width: int = 100, shard_bytes: int = 1 << 13
) -> DataFrame:
    """Remove repeated bytes from each document's ``text``, preserving all other columns.

    If any byte of a character is removed, the whole character is, so the text stays valid UTF-8.
    Documents whose text is fully removed are dropped; those that had no text are unchanged.
    """
    docs = deduplicate_by_id(docs, "doc_id", "text")
    spans = _find_repeated_byte_spans(select_document_texts(docs), width, shard_bytes)
    row_without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    rows = docs.select(
        "doc_id", F.col("text").cast("binary").alias("bytes"), row_without_text
    )
    is_char_start = "substring(bytes, i + 1, 1) NOT BETWEEN X'80' AND X'BF'"
    char_boundary = f"filter(sequence({{}}), i -> {is_char_start})[0]"
    kept_text = _concat_gap_bytes(
        char_boundary.format("gap.start, gap.start + 3"),
        char_boundary.format("gap.end, gap.end - 3"),
    )
    return (
        join_document_results(rows, spans, "left")
        .select("row", "bytes", F.explode(F.array(kept_text)).alias("kept"))
        .filter("kept IS NULL OR kept <> ''")
        .withColumn(
            "row",
            F.col("row").withField("text", F.expr("coalesce(kept, string(bytes))")),
        )
        .select("row.*")
    )


def later_occurrences(passages: pa.RecordBatch, width: int) -> np.ndarray:
    """Return a mask of the bytes that start a window seen earlier in the same shard."""
    data, offsets = flatten_to_bytes(passages["text"])
    is_window_start = window_start_mask(offsets, width)
    is_duplicate = np.zeros(len(data), bool)
    first_rows, counts = find_runs(passages["shard"].to_numpy())
    can_repeat = (counts > 1) | ~passages["one_anchor"].to_numpy(zero_copy_only=False)[
        first_rows
    ]
    starts = offsets[first_rows[can_repeat]]
    sizes = offsets[(first_rows + counts)[can_repeat]] - starts
    # Batch shards of similar size together, since they need a similar number of sorting steps.
    by_size = sizes.argsort()
    for batch in split_by_weight(sizes[by_size], _SORT_BYTES):
        positions = expand_ranges(starts[by_size[batch]], sizes[by_size[batch]])
        suffix_array = positions[
            build_suffix_arrays(
                data[positions], lengths_to_offsets(sizes[by_size[batch]])
            )
        ]
        suffix_array = suffix_array[is_window_start[suffix_array]]
        is_duplicate[suffix_array] = True
        is_duplicate[
            np.minimum.reduceat(
                suffix_array, _find_window_run_boundaries(data, suffix_array, width)
            )
        ] = False
    return is_duplicate


def _find_window_run_boundaries(
    data: np.ndarray, suffix_array: np.ndarray, width: int
) -> np.ndarray:
    """Return the start index of each run of suffixes that share their first ``width`` bytes."""
    windows = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=(1,))
    is_run_start = np.ones(len(suffix_array), bool)
    step = _COMPARE_BYTES // width + 1
    for start in range(0, len(suffix_array), step):
        batch = windows[suffix_array[start : start + step + 1]]
        is_run_start[start + 1 : start + step + 1] = batch[1:] != batch[:-1]
    return is_run_start.nonzero()[0]


def _find_repeated_byte_spans(
    texts: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    config = WindowConfig(Bytes, width, probe=4, block=512, shard_bytes=shard_bytes)
    return find_repeated_spans(texts, config, later_occurrences)


def _concat_gap_bytes(start: str, end: str) -> Column:
    """Concatenate the ``bytes`` outside the removed spans, or return null if ``spans`` is null.

    ``start`` and ``end`` are SQL expressions for the byte range to take from each ``gap``.
    """
    gaps = """zip_with(array_prepend(spans.end, 0), array_append(spans.start, length(bytes)),
        (opens, closes) -> named_struct('start', opens, 'end', closes))"""
    gap_text = f"string(substring(bytes, {start} + 1, {end} - {start}))"
    return F.expr(f"array_join(transform({gaps}, gap -> {gap_text}), '')")
