"""SimHash near-duplicate detection using a similarity join on the anchor points of a covering code.

The join is the anchor-points algorithm of Afrati et al., "Fuzzy Joins Using MapReduce" (2012).
Anchors are the 32-bit words whose set bit positions XOR to zero: a Hamming code, with covering
radius 1. Each word emits a build row for its home anchor, which lies within that radius, and probe
rows (flagged ``visitor``) for the anchors within the radius plus the distance threshold. Any two
words within the threshold therefore probe each other's home anchor.

A code over all 64 bits would need thousands of probes per fingerprint. But two fingerprints that
differ in 4 bits differ in at most 2 of the low half or at most 1 of the high half, so each half is
joined separately with that smaller threshold, and full fingerprints are compared at the anchors.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hourbook.llm.arrays import split_by_weight, find_runs, expand_ranges
from hourbook.llm.batches import Batches, Columns, map_chunks, map_partitions
from hourbook.llm.components import Links, to_star_edges, find_min_reachable_ids
from hourbook.llm.frames import (
    select_document_texts,
    drop_rejected_documents,
    write_staging_table,
)
from hourbook.llm.grids import assign_grid_cells
from hourbook.llm.texts import Words
from hourbook.operators.joins import skew_aware_join

_SEED = 42
_HALF_BITS = 32
_COVERING_RADIUS = 1
_SYNDROME_EXPR = " + ".join(
    f"bit_count(bits & {sum(1 << bit for bit in range(_HALF_BITS) if bit >> k & 1)}L) % 2 * {2**k}"
    for k in range(5)
)
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)

_PROBE_ROWS_PER_BUILD_ROW = 32
_PAIRS_PER_BATCH = 1 << 20
_SHINGLES_PER_BATCH = 1 << 15


def cluster_by_simhash(
    docs: DataFrame,
    *,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = 2048,
) -> DataFrame:
    """Return each document's 64-bit ``fingerprint`` and ``component_id``, its cluster's lowest id.

    All fingerprints within Hamming distance ``max_distance`` are linked, with no false negatives.
    Null texts and texts without words have fingerprint zero and so form one cluster. Fingerprints
    are deduplicated before the join, and each task compares at most about ``cell_size`` build rows
    per anchor.
    """
    fingerprints = write_staging_table(compute_fingerprints(docs, shingle_words))
    distinct_df = write_staging_table(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = find_min_reachable_ids(
        link_similar_fingerprints(distinct_df, max_distance, cell_size)
    )
    clusters = distinct_df.join(components, "node", "left").selectExpr(
        "fingerprint", "coalesce(component_id, node) AS component_id"
    )
    clustered_df = skew_aware_join(
        fingerprints, clusters, "fingerprint", spread_by="doc_id"
    )
    return clustered_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the lowest-id document of each :func:`cluster_by_simhash` cluster, with all columns."""
    return drop_rejected_documents(
        docs, cluster_by_simhash(docs, **options).filter("doc_id <> component_id")
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Compute each document's SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Repeated shingles count once per occurrence, and a text with
    fewer than ``shingle_words`` words is treated as a single shingle.
    """
    fingerprint_fn = partial(_fingerprint_chunk, shingle_words=shingle_words)
    return map_chunks(
        select_document_texts(docs), fingerprint_fn, "doc_id long, fingerprint long"
    )


def link_similar_fingerprints(
    distinct_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) connecting each ``node`` to those with a similar fingerprint."""
    replicated_df = _replicate_to_anchors(distinct_df, max_distance)
    # Sort by a total order so that a retried task produces exactly the same edges.
    sorted_df = (
        assign_grid_cells(
            replicated_df, ["anchor"], cell_size, cell_size * _PROBE_ROWS_PER_BUILD_ROW
        )
        .repartition("anchor", "cell")
        .sortWithinPartitions("anchor", "cell", "visitor", "node")
    )
    return map_partitions(
        sorted_df, partial(_link_cells, max_distance=max_distance), "a long, b long"
    )


def _fingerprint_chunk(chunk: pa.RecordBatch, shingle_words: int) -> Columns:
    words = Words.of(pc.ascii_lower(chunk["text"]))
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    starts = expand_ranges(words.offsets[:-1], shingle_counts)
    ends = starts + np.minimum(word_counts, shingle_words).repeat(shingle_counts)
    split_points = range(_SHINGLES_PER_BATCH, len(starts), _SHINGLES_PER_BATCH)
    shingles = chain.from_iterable(
        map(words.joined, np.split(starts, split_points), np.split(ends, split_points))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(starts)
    )
    bin_offsets = (256 * np.arange(len(shingle_counts))).repeat(shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(shingle_counts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(
        2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1, bitorder="little"
    )
    return {"doc_id": chunk["doc_id"], "fingerprint": bits.view("<i8").ravel()}


def _build_bit_flip_table(max_distance: int) -> pa.Table:
    """Build a lookup of XOR masks for the home and probe anchors, keyed by half and syndrome."""
    thresholds = [max_distance // 2, (max_distance - 1) // 2]
    rows = []
    for half, threshold in enumerate(thresholds[: max_distance + 1]):
        build_flips = [(), *((bit,) for bit in range(1, _HALF_BITS))]
        probe_flips = [
            flips
            for distance in range(_COVERING_RADIUS + threshold + 1)
            for flips in combinations(range(_HALF_BITS), distance)
        ]
        rows += [
            (half, reduce(xor, flips, 0), sum(1 << bit for bit in flips), is_probe)
            for is_probe, flip_sets in ((False, build_flips), (True, probe_flips))
            for flips in flip_sets
        ]
    return pa.table(dict(zip(("half", "syndrome", "move", "visitor"), zip(*rows))))


def _replicate_to_anchors(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Replicate fingerprints to their home and probe anchors.

    A pair only needs to be compared once, so only the higher of its two home anchors is used.
    """
    bit_flips_df = distinct_df.sparkSession.createDataFrame(
        _build_bit_flip_table(max_distance)
    )
    halves_expr = f"fingerprint & {2**_HALF_BITS - 1}, shiftrightunsigned(fingerprint, {_HALF_BITS})"
    return (
        distinct_df.selectExpr(
            "node", "fingerprint", f"posexplode(array({halves_expr})) AS (half, bits)"
        )
        .withColumn("syndrome", F.expr(_SYNDROME_EXPR))
        .join(F.broadcast(bit_flips_df), ["half", "syndrome"])
        .filter("(bits ^ move) >= (bits ^ (shiftleft(1L, syndrome) & -2))")
        .selectExpr(
            "(bits ^ move) * 2 + half AS anchor", "visitor", "node", "fingerprint"
        )
    )


def _link_cells(batches: Batches, max_distance: int) -> Iterator[Columns]:
    """Stream each cell's probe rows against its build rows and yield edges for the matches.

    Build rows sort first and are the only rows buffered across batches.
    """
    build_buffer: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*build_buffer, batch])
        starts, sizes = find_runs(rows["anchor"].to_numpy(), rows["cell"].to_numpy())
        is_probe = rows["visitor"].to_numpy(zero_copy_only=False)
        build_counts = sizes - np.add.reduceat(is_probe, starts)
        candidate_counts = build_counts.repeat(sizes) * is_probe
        a, b = to_star_edges(
            _iter_similar_pairs(
                rows, starts.repeat(sizes), candidate_counts, max_distance
            )
        )
        build_buffer = [rows.slice(starts[-1], build_counts[-1])]
        yield {"a": a, "b": b}


def _iter_similar_pairs(
    rows: pa.RecordBatch, starts: np.ndarray, counts: np.ndarray, max_distance: int
) -> Iterator[Links]:
    """Yield similar node pairs, comparing row ``i`` with ``counts[i]`` rows from ``starts[i]``."""
    nodes = rows["node"].to_numpy()
    fingerprints = rows["fingerprint"].to_numpy().view(np.uint64)
    for row_slice in split_by_weight(counts, _PAIRS_PER_BATCH):
        probe_indices = np.arange(row_slice.start, row_slice.stop).repeat(
            counts[row_slice]
        )
        build_indices = expand_ranges(starts[row_slice], counts[row_slice])
        distances = np.bitwise_count(
            fingerprints[probe_indices] ^ fingerprints[build_indices]
        )
        is_match = (distances > 0) & (distances <= max_distance)
        yield nodes[probe_indices[is_match]], nodes[build_indices[is_match]]
