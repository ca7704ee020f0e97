"""Content-based corpus sharding, so that per-shard text indexes find every duplicate window.

A window is a fixed number of consecutive bytes or words. Its anchor is a substring selected using
only the window's content, so identical windows have identical anchors:

1. A window whose anchor is unique in the corpus cannot be a duplicate. The rest are candidates.
2. Candidates with the same anchor go to the same shard, keyed by a text block containing that
   anchor. Adjacent windows usually map to the same block and are shuffled as a single passage.
3. Passages are deduplicated within each shard, keeping a count. Shards that are still too large
   are repartitioned by longer anchors, and finally by whole windows.
4. Each shard is indexed to determine from the actual text which of its windows are duplicates.

Hashes are only used for shard assignment. Collisions add work but cannot change the result.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import (
    SliceHashes,
    get_sequence_ids_at,
    find_runs_from_mask,
    find_runs,
    expand_ranges,
    window_start_mask,
)
from hourbook.llm.batches import (
    Batches,
    Columns,
    map_chunks,
    map_partitions,
    coalesce_batches_by_key,
)
from hourbook.llm.frames import (
    join_document_results,
    passing_table,
    write_staging_table,
)
from hourbook.llm.texts import Bytes, Words
from hourbook.operators.joins import skew_aware_join

# Takes complete shards of passages, each in corpus order, and the window width. Returns a mask
# with one entry per byte or word, true where the window starting there is a duplicate.
RepeatFinder = Callable[[pa.RecordBatch, int], np.ndarray]

_PASSAGES_SCHEMA = (
    "shard long, text binary, one_anchor boolean, doc_id long, start int, copies long"
)
_BYTES_PER_BATCH = 3 << 20
_WINDOWS_AT_ONCE = 1 << 18
_HIGH_32_BITS_MASK = np.uint64(0xFFFFFFFF00000000)


@dataclass(frozen=True)
class WindowConfig:
    """Sharding settings for windows of ``width`` units.

    ``probe`` must be long enough for substrings of that many units to hash in effectively random
    order. A shard initially holds the candidates for ``block`` units of one document, and is
    repartitioned if it exceeds ``shard_bytes``.
    """

    unit: type[Bytes] | type[Words]
    width: int
    probe: int
    block: int
    shard_bytes: int

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("A window must not be empty")

    @property
    def anchor_lengths(self) -> list[int]:
        """Anchor length for each sharding pass: just over 50%, about 90% and 100% of the window."""
        initial_length = min(self.width, self.width // 2 + self.probe)
        return [initial_length, max(initial_length, self.width * 9 // 10), self.width]

    def anchored(self, units: Bytes | Words, length: int) -> tuple[np.ndarray, ...]:
        """Return the anchor hash, start and window count of each run of windows sharing an anchor.

        Long texts are processed in segments, and runs split at a segment boundary are merged.
        """
        start_mask = window_start_mask(units.offsets, self.width)
        if not start_mask.any():
            return (np.empty(0, np.int64),) * 3
        symbols, runs = units.hashes(), []
        for offset in range(0, len(start_mask) - self.width + 1, _WINDOWS_AT_ONCE):
            segment = slice(offset, offset + _WINDOWS_AT_ONCE + self.width - 1)
            anchors, anchor_pos, starts, counts = self._picked(
                symbols[segment], start_mask[segment], length
            )
            runs.append((anchors, anchor_pos + offset, starts + offset, counts))
        anchors, anchor_pos, starts, counts = map(np.concatenate, zip(*runs))
        run_starts, _ = find_runs(anchor_pos)
        return (
            anchors[run_starts],
            starts[run_starts],
            np.add.reduceat(counts, run_starts),
        )

    def _picked(
        self, symbols: np.ndarray, start_mask: np.ndarray, length: int
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor hash, anchor position, start and window count of each run in a segment.

        Uses the mod-minimizer of Groot Koerkamp and Pibiri (2024). The anchor's offset in a window
        is that of the probe with the lowest hash, modulo the number of possible anchor offsets.
        """
        hashes = SliceHashes(symbols)
        num_offsets = self.width - length + 1
        probe_length = min(length, self.probe + (length - self.probe) % num_offsets)
        min_pos = _sliding_argmin(
            hashes.sliding(probe_length), self.width - probe_length + 1
        )
        anchor_pos = (
            min_pos
            - (min_pos - np.arange(len(min_pos), dtype=np.uint32))
            // num_offsets
            * num_offsets
        )
        starts, counts = find_runs(anchor_pos, start_mask[: len(anchor_pos)])
        starts, counts = starts[start_mask[starts]], counts[start_mask[starts]]
        anchor_pos = anchor_pos[starts]
        return (
            hashes.between(anchor_pos, anchor_pos + length).view(np.int64),
            anchor_pos,
            starts,
            counts,
        )


def find_repeated_spans(
    texts: DataFrame, windows: WindowConfig, find_repeats: RepeatFinder
) -> DataFrame:
    """Return the maximal duplicate ``spans`` (``start``, ``end``) of each document that has any."""
    candidates = _find_candidate_ranges(texts, windows)
    extract_fn = partial(_extract_passages, windows=windows)
    passages = map_chunks(
        join_document_results(texts, candidates, "inner"), extract_fn, _PASSAGES_SCHEMA
    )
    shards = (
        _split_oversized_shards(passages, windows)
        .repartition("shard")
        .sortWithinPartitions("shard", "doc_id", "start")
    )
    verify_fn = partial(
        _find_non_duplicate_ranges, windows=windows, find_repeats=find_repeats
    )
    non_duplicates = map_partitions(
        shards, verify_fn, "doc_id long, start int, count int"
    )
    ranges = (
        candidates.selectExpr("doc_id", "inline(ranges)")
        .drop("shard")
        .unionByName(non_duplicates)
    )
    return write_staging_table(_build_duplicate_spans(ranges, windows.width))


def _find_candidate_ranges(texts: DataFrame, windows: WindowConfig) -> DataFrame:
    """Return each document's ``ranges`` of candidate window starts, with their assigned shards."""
    schema = "anchor long, doc_id long, start int, count int, places int"
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_id = F.expr(f"shiftright(xxhash64(doc_id), 1) + start div {windows.block}")
    with passing_table(
        map_chunks(texts, partial(_compute_anchors, windows=windows), schema)
    ) as anchors:
        anchor_shards = write_staging_table(
            anchors.groupBy("anchor")
            .agg(F.min(block_id).alias("shard"), F.sum("places").alias("total"))
            .filter("total > 1")
        )
        # At most eight anchors per partition can exceed this threshold, so broadcasting is safe.
        hot_keys = F.broadcast(
            anchor_shards.filter(F.col("total") > anchors.count() / num_partitions / 4)
        )
        non_skewed = anchors.join(hot_keys, "anchor", "left_anti")
        non_skewed = non_skewed.join(anchor_shards.hint("shuffle_hash"), "anchor")
        ranges = (
            non_skewed.unionByName(anchors.join(hot_keys, "anchor"))
            .select("doc_id", "shard", "start", "count")
            .repartition("doc_id")
            .sortWithinPartitions("doc_id", "start")
        )
        merge_fn = partial(_merge_ranges, longest=2 * windows.block)
        return write_staging_table(
            map_partitions(
                ranges, merge_fn, "doc_id long, shard long, start int, count int"
            )
            .groupBy("doc_id")
            .agg(F.collect_list(F.struct("shard", "start", "count")).alias("ranges"))
        )


def _split_oversized_shards(passages: DataFrame, windows: WindowConfig) -> DataFrame:
    """Deduplicate passages and split shards until each fits ``shard_bytes`` or has one window."""
    finalized_dfs, passages = [], _deduplicate_passages(passages)
    for length in windows.anchor_lengths[1:]:
        shard_sizes = passages.groupBy("shard").agg(
            F.sum(F.length("text")).alias("bytes")
        )
        oversized_shards = write_staging_table(
            shard_sizes.filter(F.col("bytes") > windows.shard_bytes).select("shard")
        )
        if oversized_shards.isEmpty():
            break
        within_limit_df, oversized_df = (
            skew_aware_join(
                passages, oversized_shards, "shard", how, spread_by=["doc_id", "start"]
            )
            for how in ("left_anti", "left_semi")
        )
        finalized_dfs.append(within_limit_df)
        split_fn = partial(_split_passages_by_anchor, windows=windows, length=length)
        passages = _deduplicate_passages(
            map_chunks(oversized_df, split_fn, _PASSAGES_SCHEMA)
        )
    return reduce(DataFrame.unionByName, finalized_dfs, passages)


def _deduplicate_passages(passages: DataFrame) -> DataFrame:
    """Keep the first occurrence of each passage per shard, in corpus order, and sum ``copies``."""
    return write_staging_table(
        passages.groupBy("shard", "text", "one_anchor")
        .agg(
            F.min(F.struct("doc_id", "start")).alias("first"),
            F.sum("copies").alias("copies"),
        )
        .select("shard", "text", "one_anchor", "first.*", "copies")
    )


def _build_duplicate_spans(ranges: DataFrame, width: int) -> DataFrame:
    """Subtract non-duplicate ranges from their enclosing candidate ranges and merge overlaps.

    The boundaries of the difference are the positions where an odd number of ranges start or end.
    """
    extend_ends_expr = f"transform(edges, (edge, i) -> edge + i % 2 * {width - 1})"
    merge_overlaps_expr = """filter(edges, (edge, i) -> coalesce(
        if(i % 2 = 0, get(edges, i - 1) < edge, edge < get(edges, i + 1)), true))"""
    spans_expr = """transform(sequence(0, size(edges) - 2, 2),
        i -> named_struct('start', edges[i], 'end', edges[i + 1]))"""
    return (
        ranges.repartition("doc_id")
        .selectExpr("doc_id", "explode(array(start, start + count)) AS edge")
        .groupBy("doc_id", "edge")
        .count()
        .filter("count % 2 = 1")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list("edge")).alias("edges"))
        .selectExpr("doc_id", f"{extend_ends_expr} AS edges")
        .selectExpr("doc_id", f"{merge_overlaps_expr} AS edges")
        .selectExpr("doc_id", f"{spans_expr} AS spans")
    )


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the first on ties."""
    keys = hashes & _HIGH_32_BITS_MASK | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, window_size - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return keys.astype(np.uint32)


def _compute_anchors(chunk: pa.RecordBatch, windows: WindowConfig) -> Columns:
    """Return one row per run of equal anchors; ``places`` counts its occurrences, capped at 2."""
    units = windows.unit.of(chunk["text"])
    anchors, starts, counts = windows.anchored(units, windows.anchor_lengths[0])
    row_indices = get_sequence_ids_at(units.offsets, starts)
    run_starts, occurrences = find_runs(anchors, row_indices)
    return {
        "anchor": anchors[run_starts],
        "doc_id": chunk["doc_id"].take(row_indices[run_starts]),
        "start": (starts - units.offsets[row_indices])[run_starts],
        "count": np.add.reduceat(counts, run_starts),
        "places": np.minimum(occurrences, 2),
    }


def _merge_ranges(batches: Batches, longest: int) -> Iterator[Columns]:
    """Merge adjacent ranges in the same shard into ranges of at most ``longest`` windows."""
    for batch in batches:
        doc_ids, shards, starts, counts = (
            column.to_numpy() for column in batch.columns
        )
        run_starts, _ = find_runs(doc_ids, shards, starts + counts - counts.cumsum())
        totals = np.add.reduceat(counts, run_starts)
        num_splits = -(-totals // longest)
        split_offsets = expand_ranges(np.zeros_like(num_splits), num_splits) * longest
        run_starts = run_starts.repeat(num_splits)
        yield {
            "doc_id": doc_ids[run_starts],
            "shard": shards[run_starts],
            "start": starts[run_starts] + split_offsets,
            "count": np.minimum(totals.repeat(num_splits) - split_offsets, longest),
        }


def _extract_passages(chunk: pa.RecordBatch, windows: WindowConfig) -> Columns:
    units = windows.unit.of(chunk["text"])
    shards, starts, counts = (
        field.to_numpy() for field in chunk["ranges"].flatten().flatten()
    )
    row_indices = np.arange(chunk.num_rows).repeat(chunk["ranges"].value_lengths())
    chunk_offsets = units.offsets[row_indices] + starts
    return {
        "shard": shards,
        "text": units.joined(chunk_offsets, chunk_offsets + counts + windows.width - 1),
        "one_anchor": np.zeros(len(row_indices), bool),
        "doc_id": chunk["doc_id"].take(row_indices),
        "start": starts,
        "copies": np.ones(len(row_indices), np.int64),
    }


def _split_passages_by_anchor(
    chunk: pa.RecordBatch, windows: WindowConfig, length: int
) -> Columns:
    """Split passages so that each has a single longer anchor and cannot contain a window twice."""
    units = windows.unit.of(chunk["text"])
    anchors, chunk_offsets, counts = windows.anchored(units, length)
    row_indices = get_sequence_ids_at(units.offsets, chunk_offsets)
    return {
        "shard": anchors,
        "text": units.joined(chunk_offsets, chunk_offsets + counts + windows.width - 1),
        "one_anchor": np.ones(len(row_indices), bool),
        "doc_id": chunk["doc_id"].take(row_indices),
        "start": chunk["start"].to_numpy()[row_indices]
        + chunk_offsets
        - units.offsets[row_indices],
        "copies": chunk["copies"].take(row_indices),
    }


def _find_non_duplicate_ranges(
    batches: Batches, windows: WindowConfig, find_repeats: RepeatFinder
) -> Iterator[Columns]:
    """Yield the candidate ranges that are not duplicates. Later copies of a passage yield none."""
    for passages in coalesce_batches_by_key(batches, "shard", _BYTES_PER_BATCH):
        offsets = windows.unit.of(passages["text"]).offsets
        is_non_duplicate = window_start_mask(offsets, windows.width) & ~find_repeats(
            passages, windows.width
        )
        is_run_start = np.diff(is_non_duplicate, prepend=False)
        is_run_start[offsets[:-1]] = True
        starts, counts = find_runs_from_mask(is_run_start)
        starts, counts = (
            starts[is_non_duplicate[starts]],
            counts[is_non_duplicate[starts]],
        )
        row_indices = get_sequence_ids_at(offsets, starts)
        yield {
            "doc_id": passages["doc_id"].take(row_indices),
            "start": passages["start"].to_numpy()[row_indices]
            + starts
            - offsets[row_indices],
            "count": counts,
        }
