"""Tests for byte- and word-level substring deduplication against brute-force references."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hourbook.llm.arrays import lengths_to_offsets
from hourbook.llm.fm_index import FmIndex, WaveletTree
from hourbook.llm.frames import select_document_texts
from hourbook.llm.passages import WindowConfig, find_repeated_spans
from hourbook.llm.queries import repeated_bytes, repeated_words
from hourbook.llm.substring_dedup import remove_repeated_words
from hourbook.llm.suffix_arrays import build_suffix_arrays
from hourbook.llm.suffix_dedup import (
    remove_repeated_text,
    later_occurrences,
    remove_repeated_bytes,
)
from hourbook.llm.texts import Bytes
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    read_table_rows,
)

SHORT_TEXTS = st.lists(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=30).map(bytes), min_size=1
)


def concat_with_offsets(texts):
    return np.frombuffer(b"".join(texts), np.uint8), lengths_to_offsets(
        np.array(list(map(len, texts)))
    )


@settings(deadline=None)
@given(SHORT_TEXTS)
def test_suffix_arrays_sort_suffixes_within_each_text(texts):
    data, offsets = concat_with_offsets(texts)
    suffixes = [
        (n, t[start:], offsets[n] + start)
        for n, t in enumerate(texts)
        for start in range(len(t))
    ]
    assert build_suffix_arrays(data, offsets).tolist() == [
        position for _, _, position in sorted(suffixes)
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=200))
def test_wavelet_tree_ranks_match_stable_sort(symbols):
    sequence = np.array(symbols)
    ranks = WaveletTree(sequence).sorted_rank(sequence, np.arange(len(symbols)))
    assert ranks.tolist() == sequence.argsort(kind="stable").argsort().tolist()


@settings(deadline=None, max_examples=60)
@given(SHORT_TEXTS, SHORT_TEXTS, st.integers(1, 3))
def test_matching_statistics_are_longest_matches_meeting_min_count(
    indexed_texts, query_texts, min_count
):
    counts = Counter(
        t[a:b] for t in indexed_texts for b in range(len(t) + 1) for a in range(b)
    )
    expected = [
        sum(
            counts[text[start:end]] >= min_count
            for end in range(start + 1, len(text) + 1)
        )
        for text in query_texts
        for start in range(len(text))
    ]
    data, offsets = concat_with_offsets(query_texts)
    index = FmIndex(*concat_with_offsets(indexed_texts))
    min_counts = np.full(len(query_texts), min_count)
    assert (
        index.matching_statistics(data.astype(int), offsets, min_counts).tolist()
        == expected
    )


def compute_removals(sequences, width, keep_first):
    """Return the removed spans and remaining units for each ID by checking every window."""
    windows = {
        doc_id: [
            units[offset : offset + width] for offset in range(len(units) - width + 1)
        ]
        for doc_id, units in sorted(sequences.items())
    }
    counts = Counter(w for doc_windows in windows.values() for w in doc_windows)
    seen = set()
    result = {}
    for doc_id, doc_windows in windows.items():
        removal_mask = np.zeros(len(sequences[doc_id]), bool)
        for offset, window in enumerate(doc_windows):
            if window in seen or (counts[window] > 1 and not keep_first):
                removal_mask[offset : offset + width] = True
            seen.add(window)
        span_bounds = (
            np.flatnonzero(np.diff(removal_mask, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        remaining = [
            unit
            for unit, removed in zip(sequences[doc_id], removal_mask)
            if not removed
        ]
        result[doc_id] = [
            {"start": start, "end": end} for start, end in span_bounds
        ], remaining
    return result


def remove_repeated_bytes_reference(rows, width):
    removals = compute_removals(
        {doc_id: (text or "").encode() for doc_id, text in rows}, width, keep_first=True
    )
    return {
        doc_id: (spans, bytes(remaining))
        for doc_id, (spans, remaining) in removals.items()
    }


def remove_repeated_words_reference(rows, width):
    words = {doc_id: tuple((text or "").encode().split()) for doc_id, text in rows}
    removals = compute_removals(words, width, keep_first=False)
    return {
        doc_id: (spans, b" ".join(remaining).decode())
        for doc_id, (spans, remaining) in removals.items()
    }


def make_repetitive_corpus():
    """Build rows with exact and near duplicates, a shared passage, periodic text and a long document."""
    rng = Random(1)
    base_words = generate_text(1, 300).split()
    passage = generate_text(2, 45)
    long_text = generate_text(3, 25_000)
    near_duplicates = [
        [word if rng.random() > 0.02 else "edit" for word in base_words]
        for _ in range(25)
    ]
    texts = [
        *(" ".join(words) for words in [base_words, base_words, *near_duplicates]),
        "\n \t".join(base_words),
        *(
            f"{generate_text(n, n % 50)} {passage} {generate_text(-n, n % 40)}"
            for n in range(100, 250)
        ),
        *(
            f"{generate_text(n, 40)} {passage[:70 + n % 160]}{generate_text(n + 500, 40)}"
            for n in range(300, 460)
        ),
        *(
            "a" * 99,
            "b" * 100,
            "c" * 101,
            "d" * 5000,
            "la " * 35,
            "lo " * 36,
            "la di da " * 900,
        ),
        f"{long_text} {long_text[5000:9000]}",
    ]
    return [*EDGE_CASE_ROWS, *zip(rng.sample(range(10_000), len(texts)), texts)]


def test_removes_later_occurrences_of_repeated_bytes(spark, as_if_large):
    rows = make_repetitive_corpus()
    result_df = remove_repeated_bytes(documents(spark, rows), shard_bytes=2000)
    assert by_id(result_df, "spans", "kept") == remove_repeated_bytes_reference(
        rows, 100
    )


def test_removes_all_occurrences_of_repeated_words(spark):
    rows = make_repetitive_corpus()
    result_df = remove_repeated_words(documents(spark, rows), shard_bytes=2000)
    assert by_id(result_df, "spans", "kept") == remove_repeated_words_reference(
        rows, 35
    )


@pytest.mark.parametrize("width", [1, 11])
def test_small_windows_over_binary_alphabet_match_reference(spark, width):
    rng = Random(width)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(30)]
    docs_df = documents(spark, rows)
    result_df = remove_repeated_bytes(docs_df, width=width)
    assert by_id(result_df, "spans", "kept") == remove_repeated_bytes_reference(
        rows, width
    )
    result_df = remove_repeated_words(docs_df, width=width)
    assert by_id(result_df, "spans", "kept") == remove_repeated_words_reference(
        rows, width
    )


def test_shards_stay_within_size_limit_for_frequent_passages(spark):
    def find_repeats_with_size_check(passages, width):
        for _, shard in groupby(passages.to_pylist(), lambda passage: passage["shard"]):
            if sum(len(passage["text"]) for passage in shard) > 1500:
                raise MemoryError("the shard is too large")
        return later_occurrences(passages, width)

    rows = [
        (
            n,
            f"{generate_text(n, 12)} {generate_text(0, 30)} {generate_text(n + 900, 12)}",
        )
        for n in range(1, 400)
    ]
    window_config = WindowConfig(Bytes, 100, probe=4, block=512, shard_bytes=1500)
    spans_df = find_repeated_spans(
        select_document_texts(documents(spark, rows)),
        window_config,
        find_repeats_with_size_check,
    )
    assert spans_df.count() == len(rows) - 1


def test_removal_respects_utf8_boundaries_and_preserves_columns(spark):
    # "é" and "è" share their first byte, and "é" and "©" their last.
    rows = [
        (1, "é0123456789é"),
        (2, "<©0123456789è>"),
        (3, "0123456789"),
        (4, None),
        (5, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_repeated_text(docs_df, width=10)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {1: rows[0][1], 2: "<>", 4: None, 5: ""}
    assert by_id(deduplicated_df, "text", *CONFLICTING_COLUMNS) == {
        doc_id: (text, *CONFLICTING_COLUMNS) for doc_id, text in expected.items()
    }


def test_sample_reports_match_reference(spark, corpus_dir):
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    texts = {doc_id: text.encode() for doc_id, text in rows}
    report_df = repeated_bytes(spark, corpus_dir)
    assert by_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256") == {
        doc_id: (
            len(texts[doc_id]),
            len(texts[doc_id]) - len(remaining),
            len(spans),
            sha256(remaining).hexdigest(),
        )
        for doc_id, (spans, remaining) in remove_repeated_bytes_reference(
            rows, 100
        ).items()
    }
    assert by_id(
        repeated_words(spark, corpus_dir), "n_words", "n_removed", "kept_sha256"
    ) == {
        doc_id: (
            len(texts[doc_id].split()),
            sum(span["end"] - span["start"] for span in spans),
            sha256(remaining.encode()).hexdigest(),
        )
        for doc_id, (spans, remaining) in remove_repeated_words_reference(
            rows, 35
        ).items()
    }


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(documents(spark, [])).isEmpty()
