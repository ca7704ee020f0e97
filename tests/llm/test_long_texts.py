"""Tests for texts much longer than the chunks they are processed in."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from hourbook.llm import passages
from hourbook.llm.arrays import SliceHashes, mix64
from hourbook.llm.simhash import compute_fingerprints
from hourbook.llm.texts import Bytes, Words
from tests.llm.support import by_id, documents, generate_text
from tests.llm.test_simhash import fingerprint


def test_slice_hash_is_independent_of_position():
    symbols = np.random.default_rng(1).integers(0, 256, 200_000, np.uint8)
    starts = np.array([0, 65_500, 65_535, 65_536, 131_071, 199_950])
    hashes = SliceHashes(symbols)
    expected = np.concatenate(
        [SliceHashes(symbols[start : start + 50]).sliding(50) for start in starts]
    )
    assert hashes.sliding(50)[starts].tolist() == expected.tolist()
    assert hashes.between(starts, starts + 50).tolist() == mix64(expected).tolist()


@pytest.mark.parametrize("unit", [Bytes, Words])
@pytest.mark.parametrize("stretch", [1, 7, 500])
def test_anchors_are_independent_of_chunk_boundaries(monkeypatch, unit, stretch):
    units = unit.of(
        pa.array(
            ["", generate_text(1, 120), "short", "a " * 90, generate_text(2, 60), "end"]
        )
    )
    window_config = passages.WindowConfig(
        unit, 35, probe=2, block=128, shard_bytes=1000
    )

    def compute_anchored_runs():
        return [
            np.stack(window_config.anchored(units, n)).tolist()
            for n in window_config.anchor_lengths
        ]

    single_chunk_runs = compute_anchored_runs()
    monkeypatch.setattr(passages, "_WINDOWS_AT_ONCE", stretch)
    assert compute_anchored_runs() == single_chunk_runs


def test_anchoring_long_text_has_bounded_peak_and_retained_memory():
    units = Bytes.of(pa.array([generate_text(1, 20_000) * 64]))
    window_config = passages.WindowConfig(
        Bytes, 100, probe=4, block=512, shard_bytes=1000
    )
    tracemalloc.start()
    try:
        window_config.anchored(units, window_config.anchor_lengths[0])
        retained_bytes, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * len(units.data) and retained_bytes < 2 << 20


def test_fingerprint_includes_every_shingle_of_long_text(spark):
    text = generate_text(1, 70_000)
    (actual,) = by_id(
        compute_fingerprints(documents(spark, [(1, text)])), "fingerprint"
    )[1]
    assert actual % 2**64 == fingerprint(text)
