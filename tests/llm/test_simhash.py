from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from hourbook.llm.components import find_min_reachable_ids
from hourbook.llm.queries import simhash_duplicates
from hourbook.llm.simhash import link_similar_fingerprints, cluster_by_simhash
from tests.llm.support import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    reference_connected_components,
    read_table_rows,
)
from tests.support import session_settings, values


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def cluster_fingerprints_reference(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    similar_pairs = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_connected_components(fingerprints, similar_pairs)


def find_close_fingerprint_pairs(spark, fingerprints, max_distance, cell_size):
    signed_fingerprints = pa.array(fingerprints.values(), pa.uint64()).view(pa.int64())
    fingerprints_df = spark.createDataFrame(
        pa.table({"node": list(fingerprints), "fingerprint": signed_fingerprints})
    )
    return values(link_similar_fingerprints(fingerprints_df, max_distance, cell_size))


def flip_random_bits(rng, value, n_bits):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 5])
def test_anchor_links_match_brute_force_hamming_distance_clusters(spark, distance):
    rng = Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    neighbours = [
        flip_random_bits(rng, centre, distance + n % 3 // 2)
        for n, centre in enumerate(centres)
    ]
    fingerprints = dict(enumerate({*centres, *neighbours}))
    links = find_close_fingerprint_pairs(spark, fingerprints, distance, cell_size=2048)
    assert reference_connected_components(
        fingerprints, links
    ) == cluster_fingerprints_reference(fingerprints, distance)


def test_skewed_anchor_is_split_and_streamed_without_losing_links(spark):
    rng = Random(1)
    same_low_bits = [rng.getrandbits(32) << 32 | 0xABCD for _ in range(150)]
    fingerprints = dict(
        enumerate([*same_low_bits, *(value ^ 0xF << 40 for value in same_low_bits)])
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        links = find_close_fingerprint_pairs(spark, fingerprints, 4, cell_size=4)
    assert reference_connected_components(
        fingerprints, links
    ) == cluster_fingerprints_reference(fingerprints)


def test_large_cluster_avoids_quadratic_link_count(spark):
    rng = Random(2)
    fingerprints = dict(
        enumerate({flip_random_bits(rng, 12345, 2) for _ in range(800)})
    )
    links = find_close_fingerprint_pairs(spark, fingerprints, 4, cell_size=2048)
    assert set(reference_connected_components(fingerprints, links).values()) == {0}
    assert len(links) < 10 * len(fingerprints)


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_single_task_and_join_based_connected_components_match_reference(
    spark, links_per_task
):
    chain = Random(3).sample(range(-30, 30), 60)
    links = [
        *zip(chain, chain[1:]),
        *((100 + n, 150) for n in range(40)),
        (7, 7),
        (150, 100),
    ]
    result_df = find_min_reachable_ids(
        spark.createDataFrame(links, "a long, b long"), links_per_task
    )
    expected = reference_connected_components(
        {node for link in links for node in link}, links
    )
    assert dict(values(result_df)) == {
        node: component_id
        for node, component_id in expected.items()
        if node != component_id
    }


def test_clusters_edge_case_long_and_duplicate_documents(spark, as_if_large):
    base_text = generate_text(1, 400)
    duplicates = [(n, base_text) for n in range(3, 60)]
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(2, 30_000)),
        (2, f"{base_text} end"),
        *duplicates,
    ]
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    actual = by_id(
        cluster_by_simhash(documents(spark, rows)), "fingerprint", "component_id"
    )
    assert {
        doc_id: value % 2**64 for doc_id, (value, _) in actual.items()
    } == fingerprints
    assert {
        doc_id: component_id for doc_id, (_, component_id) in actual.items()
    } == cluster_fingerprints_reference(fingerprints)
    assert (actual[-3], actual[59][1], actual[2**62 + 1][1]) == ((0, -5), 2, 2**62)


def test_sample_matches_brute_force_comparison(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    assert by_id(
        simhash_duplicates(spark, corpus_dir), "fingerprint", "component_id"
    ) == {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in cluster_fingerprints_reference(fingerprints).items()
    }
