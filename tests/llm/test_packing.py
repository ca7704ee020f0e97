import os
import zlib
from collections import Counter, defaultdict
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourbook.llm.packing import assemble_sequences, pack_documents, pack_pieces
from hourbook.llm.packing_plan import plan_packing, round_up_in_groups
from hourbook.llm.queries import packed_sequences
from hourbook.llm.token_matrices import best_fit
from hourbook.llm.tokens import Encoder, load_tokenizer_definition
from tests.llm.support import (
    EDGE_CASE_ROWS,
    by_id,
    documents,
    generate_text,
    read_table_rows,
)

FRAGMENTS = [
    *" \n\t\u00a0\u2003\u3000\x85\x1c'sé大1<.",
    "  ",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    definition = load_tokenizer_definition(
        f"{os.environ['TOKENIZER_DIR']}/{request.param}"
    )
    return Encoder(definition, "<u4"), Tokenizer.from_str(definition)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(encoders, texts):
    encoder, tokenizer = encoders
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def execute_packing_plan(lengths, capacity, groups, largest_small):
    """Build and apply a packing plan, assert that it is valid, and return the sequence count."""
    sequences = defaultdict(list)
    ranks = []
    sorted_lengths = sorted(lengths)
    counts = np.bincount(np.array(lengths, int), minlength=capacity + 1)
    for run in plan_packing(counts, groups, largest_small):
        for piece_index in range(run.pieces):
            sequence_index, position = divmod(piece_index, run.per_sequence)
            offset = run.first_offset + position * run.length
            sequences[run.first_sequence + sequence_index].append((offset, run.length))
            ranks.append(run.first_rank + piece_index)
            assert sorted_lengths[ranks[-1]] == run.length
    assert sorted(ranks) == list(range(len(lengths)))
    assert_contiguous(sequences, capacity)
    return len(sequences)


def assert_contiguous(sequences, capacity):
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert list(offsets) == [
            sum(lengths[:position]) for position in range(len(lengths))
        ]
        assert sum(lengths) <= capacity


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), max_size=200), st.integers(1, 30), st.integers(0, 20)
)
def test_every_plan_produces_valid_packing(lengths, groups, largest_small):
    execute_packing_plan(lengths, 40, groups, largest_small)


def test_groups_have_equal_cardinality_and_round_up_to_max_length():
    sizes, demands = round_up_in_groups(
        np.bincount([3, 4, 4, 5, 7, 8, 8, 8, 9]), groups=3
    )
    assert (sizes.tolist(), demands.tolist()) == ([4, 8, 9], [3, 3, 3])


def test_configuration_packing_is_optimal_where_best_fit_is_not():
    lengths = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert best_fit(lengths, 100).max() + 1 == 110
    assert execute_packing_plan(lengths, 100, groups=10, largest_small=12) == 90


def test_plan_for_trillions_of_pieces_is_compact_and_near_optimal():
    counts = np.random.default_rng(1).integers(10**10, 2 * 10**10, 257) * (
        np.arange(257) > 0
    )
    plan = plan_packing(counts, 64, 32)
    n_sequences = max(
        run.first_sequence + run.pieces // run.per_sequence for run in plan
    )
    assert len(plan) < 5000 and sum(run.pieces for run in plan) == counts.sum()
    assert n_sequences < 1.03 * (counts @ np.arange(257)) / 256


def assert_valid_packing(pieces, rows, encode, capacity):
    expected = []
    for doc_id, text in rows:
        ids = np.array([*encode(text), 2], "<u4")
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        expected += [
            (
                doc_id,
                piece_index,
                start,
                end - start,
                zlib.crc32(ids[start:end].tobytes()),
            )
            for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    actual = [(p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces]
    assert Counter(actual) == Counter(expected)
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    assert_contiguous(sequences, capacity)
    return len(sequences)


def test_packs_edge_case_long_and_duplicate_documents_losslessly(
    spark, token_ids, as_if_large
):
    boundary_rows = [
        (n, " the" * n_words) for n, n_words in enumerate((62, 63, 64, 127))
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (9, generate_text(1, 60_000)),
        *((n, "a tie") for n in range(10, 400)),
    ]
    packed_df = pack_documents(documents(spark, rows), capacity=64)
    pieces = packed_df.collect()
    sequences = by_id(assemble_sequences(packed_df), "ids")
    assert_valid_packing(pieces, rows, token_ids, 64)
    for piece in pieces:
        (ids,) = sequences[piece.sequence_id]
        assert (
            zlib.crc32(ids[4 * piece.offset :][: 4 * piece.length]) == piece.ids_crc32
        )


def test_sample_sequence_count_is_near_lower_bound(spark, corpus_dir, token_ids):
    pieces = packed_sequences(spark, corpus_dir).collect()
    rows = read_table_rows(corpus_dir, "documents", "doc_id", "text")
    n_tokens = sum(piece.length for piece in pieces)
    assert assert_valid_packing(pieces, rows, token_ids, 1024) <= 1.02 * n_tokens / 1024
    assert all(len(piece.ids) == 4 * piece.length for piece in pieces)


def test_staged_token_ids_use_under_three_bytes_each(spark):
    ids = np.random.default_rng(1).integers(50_000, size=(400, 1000), dtype="<u4")
    rows = [
        (doc_id, 0, len(doc_tokens), doc_tokens.tobytes())
        for doc_id, doc_tokens in enumerate(ids)
    ]
    pieces_df = spark.createDataFrame(
        rows, "doc_id long, piece int, length long, ids binary"
    )
    files = pack_pieces(pieces_df, 1024).inputFiles()
    assert (
        ids.size
        < sum(os.path.getsize(urlparse(file).path) for file in files)
        < 3 * ids.size
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).isEmpty()
