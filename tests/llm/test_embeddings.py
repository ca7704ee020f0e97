import numpy as np
import pyarrow as pa
import pytest

from hourbook.llm.embeddings import QuantisedVectors, cluster_embeddings, assign_regions
from hourbook.llm.queries import embedding_duplicates
from tests.llm.support import by_id, reference_connected_components, read_table_rows

RESULT_COLUMNS = ("n_links", "component_id", "kept")


def make_embeddings_df(spark, rows):
    columns = {
        "vec_id": pa.array([vec_id for vec_id, _ in rows], pa.int64()),
        "embedding": pa.array([vector for _, vector in rows], pa.list_(pa.float64())),
        **dict.fromkeys(("vector", "node", "n_links"), pa.nulls(len(rows), pa.int32())),
    }
    return spark.createDataFrame(pa.table(columns))


def brute_force_deduplicate(rows):
    ids = [vec_id for vec_id, _ in rows]
    vectors = np.array([vector for _, vector in rows])
    norms = np.linalg.norm(vectors, axis=1)
    is_similar = vectors @ vectors.T / np.outer(norms, norms) >= 0.95
    component_ids = reference_connected_components(
        ids, [(ids[a], ids[b]) for a, b in np.argwhere(is_similar)]
    )
    return {
        vec_id: (n - 1, component_ids[vec_id], vec_id == component_ids[vec_id])
        for vec_id, n in zip(ids, is_similar.sum(axis=1))
    }


def make_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= unit * (unit @ orthogonal)
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


@pytest.mark.parametrize("dims", [2, 64, 1100])
@pytest.mark.parametrize("threshold", [-0.2, 0.3, 0.95])
def test_quantised_bound_keeps_all_similar_pairs_and_prunes_dissimilar_pairs(
    dims, threshold
):
    rng = np.random.default_rng(dims)
    left = rng.standard_t(3, (150, dims))
    right = np.array(
        [make_vector_at_cosine(rng, vector, threshold + 1e-10) for vector in left]
    )
    cosines = left @ right.T / np.linalg.norm(left, axis=1)[:, None]
    is_candidate = np.zeros(cosines.shape, bool)
    for pairs in QuantisedVectors.of(left).possible_pairs(
        QuantisedVectors.of(right), threshold
    ):
        is_candidate[pairs] = True
    assert is_candidate[cosines >= threshold].all()
    assert not is_candidate[cosines < threshold - 0.2].any()


def test_region_assignment_colocates_similar_vectors_with_few_probes():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(5000, 64))
    pivots, left = np.split(
        points / np.linalg.norm(points, axis=1, keepdims=True), [4000]
    )
    right = np.array([make_vector_at_cosine(rng, vector, 0.95) for vector in left])
    (left_regions, left_probes), (right_regions, right_probes) = (
        assign_regions(x, pivots, 0.95) for x in (left, right)
    )
    assert (
        left_probes[range(1000), right_regions]
        | right_probes[range(1000), left_regions]
    ).all()
    assert (left_regions != right_regions).any() and left_probes.mean() < 0.06


def test_links_are_exact_at_threshold_across_tiles_and_among_duplicates(
    spark, as_if_large
):
    rng = np.random.default_rng(1)
    centres = list(rng.normal(size=(60, 16)))
    near_threshold = [
        make_vector_at_cosine(rng, v, 0.95 + (-1) ** n * 1e-9) * 7
        for n, v in enumerate(centres)
    ]
    chain = [np.r_[np.cos(n / 4), np.sin(n / 4), np.zeros(14)] for n in range(10)]
    dense_cluster = [make_vector_at_cosine(rng, centres[0], 0.98) for _ in range(60)]
    vectors = [*centres, *near_threshold, *chain, *dense_cluster, *[centres[2]] * 90]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    result_df = cluster_embeddings(make_embeddings_df(spark, rows), tile_rows=50)
    assert by_id(result_df, *RESULT_COLUMNS) == brute_force_deduplicate(rows)


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    valid_vectors = [[1.0, 0.0], [1e300, 1e298], [1e-300, -0.0], [1.0, 0.0, 0.0]]
    rows = list(enumerate([*valid_vectors, *invalid_vectors]))
    embeddings_df = make_embeddings_df(
        spark, [*rows, rows[0], (None, valid_vectors[0])]
    )
    actual = by_id(cluster_embeddings(embeddings_df, tile_rows=1), *RESULT_COLUMNS)
    singletons = {vec_id: (0, vec_id, True) for vec_id in range(3, len(rows))}
    assert actual == {0: (2, 0, True), 1: (2, 0, False), 2: (2, 0, False), **singletons}


def test_sample_matches_brute_force_comparison(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    assert by_id(
        embedding_duplicates(spark, corpus_dir), *RESULT_COLUMNS
    ) == brute_force_deduplicate(rows)


def test_empty_input_returns_no_rows(spark):
    assert cluster_embeddings(make_embeddings_df(spark, [])).isEmpty()
