"""Detect benchmark contamination in a corpus, including items with changed numbers, names or units.

Items and documents are converted to templates, whose sliding windows are joined by hash. Each text
is templated in three modes (the ``reading`` column), so that one kind of change cannot mask
another: literal, with slots for numbers and units, and with additional slots for names, which are
detected only by capitalisation.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import lengths_to_offsets, get_sequence_ids_at
from hourbook.llm.batches import Batches, Columns, split_batches, map_partitions
from hourbook.llm.frames import (
    select_document_texts,
    drop_rejected_documents,
    write_staging_table,
)
from hourbook.llm.templates import NAME, UNIT, WORD, Tokens
from hourbook.operators.joins import skew_aware_join

_WINDOWS_SCHEMA = """
    hash long, reading int, width int, doc_id long, place int, tokens int,
    words_before int, words int, slots array<long>
"""
# The broadcast Bloom filter uses 128 bits per benchmark window, capped at 32 MB.
_BLOOM_LOG2_SIZES = range(16, 29)
# A template with fewer literal words, such as "2, 4, 6 or 8", matches any list of numbers or names.
_MIN_WORDS = 2


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 8,
    min_tokens: int = 13,
    min_item_tokens: int = 5,
    min_consistency: float = 0.75,
) -> DataFrame:
    """Return the (``doc_id``, ``item_id``) pairs where the document leaks the benchmark item.

    Windows of ``width`` tokens that match at the same relative offset form an alignment. Its
    consistency measures how well the item's slot values map one-to-one to the document's: a name
    repeated in the item must map to a single name in the document. Consistent alignments must cover
    ``min_tokens`` of the item, or all of a shorter item. ``matched_tokens`` is the number of tokens
    covered, and ``reparameterised`` is true if a literal comparison would have covered fewer.

    Windows count regardless of how many slots they have. To avoid false positives on numeric
    tables, an alignment must match at least ``width / 3`` literal words, or all of those in the
    item. An item with fewer than two literal words is too generic to match by template, so its
    values must match too.

    Case, punctuation and whitespace are ignored. Null and empty texts never match, nor do items
    shorter than ``min_item_tokens``, which could appear in any text by chance. Items are keyed by
    their text, so those with null or duplicate ids are still matched.
    """
    keyed_items = write_staging_table(
        benchmark.selectExpr("item_id", "xxhash64(text) AS item", "text")
    )
    items = select_document_texts(keyed_items.selectExpr("item AS doc_id", "text"))
    candidate_widths = range(min(min_item_tokens, width), width + 1)
    item_columns = ("place", "tokens", "words_before", "words", "slots")
    item_windows = write_staging_table(
        map_partitions(
            items,
            partial(_generate_template_windows, widths=candidate_widths, wanted=None),
            _WINDOWS_SCHEMA,
        )
        .filter(
            f"width = least(tokens, {width}) AND words >= least(tokens, {_MIN_WORDS})"
        )
        .toDF(
            "hash",
            "reading",
            "width",
            "item",
            *(f"item_{name}" for name in item_columns),
        )
    )
    widths = [row.width for row in item_windows.select("width").distinct().collect()]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_windows)
    )
    generate_windows = partial(
        _generate_template_windows, widths=widths, wanted=bloom_filter
    )
    doc_windows = map_partitions(
        select_document_texts(docs), generate_windows, _WINDOWS_SCHEMA
    )
    hits = skew_aware_join(
        write_staging_table(doc_windows),
        item_windows,
        ["hash", "reading", "width"],
        spread_by="doc_id",
    )
    matches = write_staging_table(
        _aggregate_consistent_matches(hits, min_tokens, min_consistency)
    )
    item_ids = keyed_items.select("item", "item_id").distinct()
    return skew_aware_join(matches, item_ids, "item", spread_by="doc_id").select(
        "doc_id", "item_id", "matched_tokens", "reparameterised"
    )


def build_contamination_report(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Summarise :func:`find_benchmark_matches` for every document, with a ``contaminated`` flag."""
    matches_by_doc = find_benchmark_matches(docs, benchmark, **options).groupBy(
        "doc_id"
    )
    summary = matches_by_doc.agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.sum("matched_tokens").alias("matched_tokens"),
        F.bool_or("reparameterised").alias("reparameterised"),
    )
    return (
        select_document_texts(docs)
        .join(summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "item_ids IS NOT NULL AS contaminated",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(matched_tokens, 0) AS matched_tokens",
            "coalesce(reparameterised, false) AS reparameterised",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop documents that match any benchmark item, preserving all columns."""
    return drop_rejected_documents(
        docs,
        find_benchmark_matches(docs, benchmark, **options).select("doc_id").distinct(),
    )


def _aggregate_consistent_matches(
    hits: DataFrame, min_tokens: int, min_consistency: float
) -> DataFrame:
    """Group matching windows into alignments, then aggregate those per document-item pair."""
    is_consistent = f"""
        least(size(array_distinct(pairs.item_slots)), size(array_distinct(pairs.slots)))
        >= {min_consistency} * size(pairs)"""
    union_expr = "array_distinct(flatten(collect_list({})))".format
    words_expr = "slice(sequence(item_words_before, item_words_before + width), 1, width - size(slots))"
    # Also score an alignment's prose separately, so changed values in a list cannot mask a match.
    scope_expr = (
        "explode(if(3 * size(slots) <= 2 * width, array('all', 'prose'), array('all')))"
    )
    pair_keys = ["doc_id", "item"]
    shift = F.col("place") - F.col("item_place")
    return (
        hits.repartition(*pair_keys)
        .withColumn("scope", F.expr(scope_expr))
        .groupBy(
            *pair_keys, "reading", "item_tokens", "item_words", "width", "scope", shift
        )
        .agg(
            F.expr(union_expr("sequence(item_place, item_place + width - 1)")).alias(
                "covered"
            ),
            F.expr(union_expr("arrays_zip(item_slots, slots)")).alias("pairs"),
            F.size(F.expr(union_expr(words_expr))).alias("matched_words"),
        )
        .filter(is_consistent)
        .filter("3 * matched_words >= width OR matched_words = item_words")
        .groupBy(*pair_keys, "reading", "item_tokens")
        .agg(F.size(F.expr(union_expr("covered"))).alias("tokens"))
        .filter(f"tokens >= least(item_tokens, {min_tokens})")
        .groupBy(*pair_keys)
        .agg(
            F.max("tokens").alias("matched_tokens"),
            F.expr(
                f"max(tokens) > max(if(reading = {WORD}, tokens, 0)) AS reparameterised"
            ),
        )
    )


def _generate_template_windows(
    batches: Batches, widths: Sequence[int], wanted: Broadcast | None
) -> Iterator[Columns]:
    """Yield template windows for every mode, filtered by the ``wanted`` Bloom filter if given."""
    for batch in batches:
        parts = []
        for chunk in split_batches([batch]):
            tokens = Tokens.of(chunk["text"].to_pylist())
            for mode in (WORD, UNIT, NAME):
                parts += _hash_token_windows(
                    chunk["doc_id"].to_numpy(), tokens, mode, widths, wanted
                )
        if parts:
            columns = {
                name: np.concatenate([part[name] for part in parts])
                for name in parts[0]
            }
            offsets = lengths_to_offsets(columns.pop("slot_counts"))
            yield {
                **columns,
                "slots": pa.ListArray.from_arrays(offsets, columns["slots"]),
            }


def _hash_token_windows(
    doc_ids: np.ndarray,
    tokens: Tokens,
    mode: int,
    widths: Sequence[int],
    wanted: Broadcast | None,
) -> Iterator[Columns]:
    template = tokens.template(mode)
    sequences = template.window_hashes()
    offsets = template.offsets
    slot_positions = (template.kinds != WORD).nonzero()[0]
    word_offsets = offsets - slot_positions.searchsorted(offsets)
    for width in widths:
        hashes = sequences.sliding(width)
        starts = (
            np.arange(len(hashes))
            if wanted is None
            else _probe_bloom_filter(hashes, wanted.value)
        )
        rows = get_sequence_ids_at(offsets, starts)
        in_bounds = starts + width <= offsets[rows + 1]
        starts, rows = starts[in_bounds], rows[in_bounds]
        positions = starts[:, None] + np.arange(width)
        is_slot = template.kinds[positions] != WORD
        yield {
            "hash": hashes[starts].view(np.int64),
            "reading": np.full(len(rows), mode),
            "width": np.full(len(rows), width),
            "doc_id": doc_ids[rows],
            "place": starts - offsets[rows],
            "tokens": offsets[rows + 1] - offsets[rows],
            "words_before": starts
            - slot_positions.searchsorted(starts)
            - word_offsets[rows],
            "words": word_offsets[rows + 1] - word_offsets[rows],
            "slot_counts": is_slot.sum(axis=1),
            "slots": template.values[positions[is_slot]].view(np.int64),
        }


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter with two probes per benchmark window, used only to prune join input."""
    log2_size = int(
        np.clip(
            item_windows.count().bit_length() + 7,
            _BLOOM_LOG2_SIZES[0],
            _BLOOM_LOG2_SIZES[-1],
        )
    )
    probes = ", ".join(
        f"shiftrightunsigned(shiftleft(hash, {n}), {64 - log2_size})"
        for n in (0, log2_size)
    )
    nonzero_words = (
        item_windows.selectExpr(f"explode(array({probes})) AS bit")
        .groupBy(F.expr("bit div 64").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS ones"))
        .toArrow()
    )
    words = np.zeros(1 << log2_size - 6, "<i8")
    words[nonzero_words["word"].to_numpy()] = nonzero_words["ones"].to_numpy()
    return words.view(np.uint8)


def _probe_bloom_filter(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes for which both probe bits are set."""
    log2_size = len(bloom_filter).bit_length() + 2

    def is_set(probes: np.ndarray) -> np.ndarray:
        bit = (probes >> 64 - log2_size).view(np.int64)
        return (bloom_filter.take(bit >> 3) >> (bit.astype(np.uint8) & 7) & 1).view(
            bool
        )

    indices = is_set(hashes).nonzero()[0]
    return indices[is_set(hashes[indices] << log2_size)]
