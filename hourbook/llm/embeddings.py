"""Find near-duplicate embeddings by exact cosine similarity, prefiltered with int8 tile products.

A unit vector ``x`` is quantised as ``scale * codes``, and ``e`` is the norm of the residual. By the
Cauchy-Schwarz inequality, the cosine similarity of ``x`` and ``y`` is at most their quantised dot
product plus ``e(x) + e(y) + e(x) e(y)``. Only pairs whose upper bound reaches the threshold are
recomputed in double precision, so there are no false negatives or false positives.

Vectors are partitioned into regions, as in Das Sarma, He and Chaudhuri, "ClusterJoin" (2014), and
regions are split into tiles. Each vector is a "resident" of its nearest pivot's region, its home.
If two matching vectors have different homes, one lies within half the distance threshold of the
hyperplane between their pivots, so a vector is replicated as a "visitor" only to regions within
that distance.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.arrays import split_by_weight, lengths_to_offsets
from hourbook.llm.batches import Batches, Columns, map_groups, map_partitions
from hourbook.llm.components import Links, to_star_edges, find_min_reachable_ids
from hourbook.llm.frames import deduplicate_by_id, write_staging_table
from hourbook.llm.grids import assign_grid_cells
from hourbook.llm.texts import to_binary_column, flatten_to_bytes
from hourbook.operators.joins import skew_aware_join

_VALID_VECTOR_PREDICATE = """forall(vector, x -> coalesce(abs(x) < double('infinity'), false))
    AND exists(vector, x -> x <> 0)"""
_ASSIGNED_VECTORS_SCHEMA = """
    node long, copies long, vector array<double>, home int, visits array<int>,
    codes binary, scale double, error double
"""
_TILE_PAIR_KEYS = ["region", "tiles"]
# Cap the pivots at 32 MB, since they are collected to the driver and broadcast.
_MAX_PIVOT_ELEMENTS = 1 << 22
# Much larger than the rounding error in the bounds, and much smaller than any quantisation error.
_ROUNDING_TOLERANCE = 1e-7
_CELLS_PER_BATCH = 1 << 19


class QuantisedVectors(NamedTuple):
    """Unit vectors quantised as int8 ``codes`` times ``scales``, with residual norms ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        unit_vectors = _l2_normalize(vectors)
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def possible_pairs(self, other: Self, threshold: float) -> Iterator[Links]:
        """Yield batches of (self, other) row indices whose similarity may reach the threshold."""
        # These float types represent sums of int8 products exactly and allow fast BLAS routines.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        min_estimates = (
            threshold
            - _ROUNDING_TOLERANCE
            - self.errors
            - (1 + self.errors) * other.errors.max()
        )
        min_products = np.where(
            min_estimates > 0,
            min_estimates // (self.scales * other.scales.max()) - 1,
            -np.inf,
        )
        min_products = min_products.astype(dtype)[:, None]
        other_codes = other.codes.T.astype(dtype)
        batch_size = _CELLS_PER_BATCH // len(other.codes) + 1
        for start in range(0, len(self.codes), batch_size):
            products = (
                self.codes[start : start + batch_size].astype(dtype) @ other_codes
            )
            cells = np.flatnonzero(products >= min_products[start : start + batch_size])
            a, b = np.divmod(cells + start * len(other.codes), len(other.codes))
            estimate = products.ravel()[cells] * self.scales[a] * other.scales[b]
            error_bound = (
                self.errors[a] + other.errors[b] + self.errors[a] * other.errors[b]
            )
            is_candidate = estimate + error_bound >= threshold - _ROUNDING_TOLERANCE
            yield a[is_candidate], b[is_candidate]


def cluster_embeddings(
    vectors: DataFrame, *, threshold: float = 0.95, tile_rows: int = 4096
) -> DataFrame:
    """Cluster rows by linking those with ``embedding`` cosine similarity of at least ``threshold``.

    For each ``vec_id``, returns ``n_links``, the smallest id in its connected component as
    ``component_id``, and a ``kept`` flag marking the component's representative. Null, empty and
    zero vectors, and those with null or non-finite elements, have no links. Vectors of different
    dimensions are never linked.

    Identical vectors are deduplicated before comparison. Each unit of work pairs a tile of up to
    roughly ``tile_rows`` residents of a region with a tile of its visitors, and returns counts and
    a spanning forest instead of all pairs. Only int8 codes are replicated across regions. Pivots
    are sampled, which affects performance but not results.
    """
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    )
    rows = deduplicate_by_id(rows, "vec_id", "vector")
    is_valid = F.coalesce(F.expr(_VALID_VECTOR_PREDICATE), F.lit(False))
    by_vector = rows.filter(is_valid).groupBy("vector")
    distinct_vectors = write_staging_table(
        by_vector.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    assign_vectors = partial(
        _place,
        pivots=_broadcast_pivots(distinct_vectors, tile_rows),
        threshold=threshold,
    )
    assigned_vectors = write_staging_table(
        map_partitions(distinct_vectors, assign_vectors, _ASSIGNED_VECTORS_SCHEMA)
    )
    tile_links = write_staging_table(
        _link_tiles(assigned_vectors, threshold, tile_rows)
    )
    components = find_min_reachable_ids(
        tile_links.selectExpr("node AS a", "centre AS b").filter("a <> b")
    )
    vector_clusters = (
        distinct_vectors.join(
            tile_links.groupBy("node").agg(F.sum("links").alias("links")),
            "node",
            "left",
        )
        .join(components, "node", "left")
        .selectExpr(
            "vector",
            f"coalesce(links, 0) + if({threshold} <= 1, copies - 1, 0) AS n_links",
            "coalesce(component_id, node) AS component_id",
        )
    )
    invalid_rows = rows.filter(~is_valid).selectExpr(
        "vec_id", "0L AS n_links", "vec_id AS component_id"
    )
    return (
        skew_aware_join(
            rows.filter(is_valid), vector_clusters, "vector", spread_by="vec_id"
        )
        .select(*invalid_rows.columns)
        .unionByName(invalid_rows)
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def assign_regions(
    unit_vectors: np.ndarray, pivots: np.ndarray, threshold: float
) -> tuple[np.ndarray, ...]:
    """Return each vector's home region and a mask of the regions to probe, including its home."""
    similarities = unit_vectors @ pivots.T
    home_regions = similarities.argmax(axis=1)
    pivot_distances = np.sqrt(np.maximum(2 - 2 * pivots[home_regions] @ pivots.T, 0))
    half_max_distance = np.sqrt(max(2 - 2 * threshold, 0)) / 2
    similarity_gaps = similarities.max(axis=1, keepdims=True) - similarities
    return (
        home_regions,
        similarity_gaps <= half_max_distance * pivot_distances + _ROUNDING_TOLERANCE,
    )


def _broadcast_pivots(distinct_vectors: DataFrame, tile_rows: int) -> Broadcast:
    """Broadcast unit pivots keyed by dimension, sampled so that regions average half a tile."""
    count, max_dims = distinct_vectors.agg(
        F.count("*"), F.max(F.size("vector"))
    ).first()
    num_pivots = min(2 * count // tile_rows, _MAX_PIVOT_ELEMENTS // (max_dims or 1)) + 1
    sample = distinct_vectors.filter(
        f"pmod(xxhash64(node, 0), {count // num_pivots + 1}) = 0"
    ).limit(num_pivots)
    batches = sample.toArrow().combine_chunks().to_batches()
    pivots = {
        dims: _l2_normalize(_to_scaled_matrix(rows))
        for dims, rows in _split_by_dimension(batches)
    }
    return distinct_vectors.sparkSession.sparkContext.broadcast(pivots)


def _place(batches: Batches, pivots: Broadcast, threshold: float) -> Iterator[Columns]:
    """Assign vectors to regions and quantise them. A dimension with no pivots uses one region."""
    for dims, rows in _split_by_dimension(batches):
        dim_pivots = pivots.value.get(dims, np.eye(1, dims))
        for part in split_by_weight(
            np.full(rows.num_rows, len(dim_pivots)), _CELLS_PER_BATCH
        ):
            vectors = _to_scaled_matrix(rows[part])
            home_regions, probe_mask = assign_regions(
                _l2_normalize(vectors), dim_pivots, threshold
            )
            codes, scales, errors = QuantisedVectors.of(vectors)
            yield {
                **{name: rows[part][name] for name in ("node", "copies", "vector")},
                "home": home_regions,
                "visits": pa.ListArray.from_arrays(
                    lengths_to_offsets(probe_mask.sum(1)), probe_mask.nonzero()[1]
                ),
                "codes": to_binary_column(
                    codes.ravel(), np.arange(len(codes) + 1) * dims
                ),
                "scale": scales,
                "error": errors,
            }


def _link_tiles(
    assigned_vectors: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return each linked ``node``, its ``links`` count and tree root (``centre``) per tile pair."""
    exploded = assigned_vectors.selectExpr(
        "*", "posexplode(array_prepend(visits, home)) AS (turn, pivot)"
    )
    rows = exploded.selectExpr(
        "shiftleft(bigint(length(codes)), 32) + pivot AS region",
        "turn > 0 AS visitor",
        "node",
        "codes",
        "scale",
        "error",
    )
    prefilter = partial(_filter_candidates, threshold=threshold)
    verify = partial(_verify_candidates, threshold=threshold)
    tiles = assign_grid_cells(
        rows, ["region"], tile_rows, 4 * tile_rows
    ).withColumnRenamed("cell", "tiles")
    candidate_schema = "region long, tiles long, visitor boolean, node long"
    candidates = write_staging_table(
        map_groups(tiles, _TILE_PAIR_KEYS, prefilter, candidate_schema)
    )
    # Use much smaller tiles here: in a large group of near duplicates, every pair is a candidate.
    subtile_rows = tile_rows // 16 + 1
    subtiles = assign_grid_cells(
        candidates, _TILE_PAIR_KEYS, subtile_rows, subtile_rows
    ).join(assigned_vectors, "node")
    return map_groups(
        subtiles,
        [*_TILE_PAIR_KEYS, "cell"],
        verify,
        "node long, links long, centre long",
    )


def _filter_candidates(rows: pa.RecordBatch, threshold: float) -> Columns:
    """Return the rows of a tile pair that belong to at least one candidate pair."""
    is_candidate = np.zeros(rows.num_rows, bool)
    for visitors, residents in _iter_candidate_pairs(rows, threshold):
        is_candidate[visitors] = is_candidate[residents] = True
    return {
        name: rows[name].filter(is_candidate)
        for name in (*_TILE_PAIR_KEYS, "visitor", "node")
    }


def _verify_candidates(rows: pa.RecordBatch, threshold: float) -> Columns:
    """Verify the candidate pairs between two tiles in full precision."""
    nodes, copies, home_regions = (
        rows[name].to_numpy() for name in ("node", "copies", "home")
    )
    vectors = _to_scaled_matrix(rows)
    link_counts = np.zeros(rows.num_rows, np.int64)
    norms = np.linalg.norm(vectors, axis=1)
    probe_rows = np.arange(rows.num_rows).repeat(rows["visits"].value_lengths())
    probe_keys = probe_rows << 32 | rows["visits"].flatten().to_numpy()

    def iter_verified_pairs() -> Iterator[Links]:
        for visitor, resident in _iter_candidate_pairs(rows, threshold):
            # Vectors that probe each other's regions are paired twice. Keep the pair whose visitor
            # has the lower id.
            reverse_keys = resident << 32 | home_regions[visitor]
            is_mutual = (
                probe_keys.take(probe_keys.searchsorted(reverse_keys), mode="clip")
                == reverse_keys
            )
            pairs = np.stack((visitor, resident))[
                :, ~is_mutual | (nodes[visitor] < nodes[resident])
            ]
            num_batches = pairs.size * vectors.shape[1] // _CELLS_PER_BATCH + 1
            for a, b in np.array_split(pairs, num_batches, axis=1):
                is_match = (
                    np.vecdot(vectors[a], vectors[b]) / (norms[a] * norms[b])
                    >= threshold
                )
                np.add.at(link_counts, a[is_match], copies[b[is_match]])
                np.add.at(link_counts, b[is_match], copies[a[is_match]])
                yield a[is_match], b[is_match]

    members, roots = to_star_edges(iter_verified_pairs())
    root_ids = nodes.copy()
    root_ids[members] = nodes[roots]
    return {
        "node": nodes[link_counts > 0],
        "links": link_counts[link_counts > 0],
        "centre": root_ids[link_counts > 0],
    }


def _iter_candidate_pairs(rows: pa.RecordBatch, threshold: float) -> Iterator[Links]:
    """Yield (visitor, resident) row indices that pass the int8 prefilter, excluding self-pairs."""
    is_visitor = rows["visitor"].to_numpy(zero_copy_only=False)
    nodes = rows["node"].to_numpy()
    visitors = np.flatnonzero(is_visitor)
    residents = np.flatnonzero(~is_visitor)
    if not len(residents):
        return
    codes = flatten_to_bytes(rows["codes"])[0].view(np.int8).reshape(rows.num_rows, -1)
    fields = (codes, rows["scale"].to_numpy(), rows["error"].to_numpy())
    left, right = (
        QuantisedVectors(*(field[side] for field in fields))
        for side in (visitors, residents)
    )
    for left_indices, right_indices in left.possible_pairs(right, threshold):
        a = visitors[left_indices]
        b = residents[right_indices]
        yield a[nodes[a] != nodes[b]], b[nodes[a] != nodes[b]]


def _split_by_dimension(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        lengths = batch["vector"].value_lengths().to_numpy()
        for dims in np.unique(lengths).tolist():
            yield dims, batch.filter(lengths == dims)


def _to_scaled_matrix(rows: pa.RecordBatch) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two so squares do not overflow or underflow."""
    vectors = rows["vector"].flatten().to_numpy().reshape(rows.num_rows, -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
