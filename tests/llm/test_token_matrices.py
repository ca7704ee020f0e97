from collections import defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hourbook.llm.__main__ import main
from hourbook.llm.token_matrices import (
    to_token_matrices,
    best_fit,
    pack_token_matrices,
    write_token_matrices,
)
from hourbook.llm.tokens import load_tokenizer_definition
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import values

EOS_TOKEN_ID = 50256
ROWS = [
    *EDGE_CASE_ROWS,
    (1, generate_text(1, 20_000)),
    *((n, generate_text(n % 40, n % 40)) for n in range(2, 200)),
]


@settings(deadline=None)
@given(
    st.integers(1, 33).flatmap(
        lambda w: st.tuples(st.just(w), st.lists(st.integers(1, w)))
    )
)
def test_best_fit_selects_fullest_row_with_capacity(case):
    width, lengths = case
    remaining_capacity = []
    for length, row in zip(lengths, best_fit(lengths, width)):
        if candidates := [
            capacity for capacity in remaining_capacity if capacity >= length
        ]:
            assert remaining_capacity[row] == min(candidates)
        else:
            assert row == len(remaining_capacity)
            remaining_capacity.append(width)
        remaining_capacity[row] -= length


def test_shards_round_trip_all_documents(spark, token_ids, tmp_path):
    packed_df = pack_token_matrices(
        documents(spark, ROWS), width=128, shard_bytes=40_000
    )
    write_token_matrices(packed_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("*.parquet"))
    chunks_by_doc = defaultdict(dict)
    for shard in map(pq.read_table, files):
        assert len(set(shard["shard"].to_pylist())) == 1
        assert shard["row"].to_pylist() == list(range(shard.num_rows))
        matrices = to_token_matrices(shard)
        assert matrices.input_ids.shape == (shard.num_rows, 128)
        assert matrices.input_ids.dtype == "uint16"
        for ids, positions, offsets, row in zip(*matrices, shard.to_pylist()):
            assert offsets[-1] == row["n_tokens"] and set(ids[offsets[-1] :]) <= {
                EOS_TOKEN_ID
            }
            assert list(positions) == [
                n for a, b in pairwise([*offsets, 128]) for n in range(b - a)
            ]
            for doc_id, start, (a, b) in zip(
                row["doc_ids"], row["doc_starts"], pairwise(offsets)
            ):
                assert start not in chunks_by_doc[doc_id]
                chunks_by_doc[doc_id][start] = ids[a:b].tolist()
    reassembled = {
        key: [n for start in sorted(chunks) for n in chunks[start]]
        for key, chunks in chunks_by_doc.items()
    }
    assert len(files) > 2
    assert reassembled == {
        doc_id: [*token_ids(text), EOS_TOKEN_ID] for doc_id, text in ROWS
    }


def test_literal_eos_token_is_encoded_as_plain_text(spark):
    text = "Documents end in <|endoftext|>, as in a<|endoftext|>b."
    table = pack_token_matrices(documents(spark, [(1, text)])).toArrow()
    *ids, last_id = (
        to_token_matrices(table).input_ids[0][: table["n_tokens"][0].as_py()].tolist()
    )
    assert last_id == EOS_TOKEN_ID and EOS_TOKEN_ID not in ids
    assert Tokenizer.from_str(load_tokenizer_definition()).decode(ids) == text


def test_packing_is_independent_of_input_order(spark):
    first, second = (
        values(pack_token_matrices(documents(spark, rows), width=64, shard_bytes=9_000))
        for rows in (ROWS[8:], ROWS[:7:-1])
    )
    assert first == second


def test_cli_writes_sample_shards_with_low_padding(
    spark, corpus_dir, token_ids, tmp_path
):
    main(
        [
            "token_shards",
            corpus_dir,
            f"{tmp_path}/report",
            "--shards-dir",
            f"{tmp_path}/shards",
        ]
    )
    token_counts = pq.read_table(tmp_path / "report")["n_tokens"].to_pylist()
    assert to_token_matrices(pq.read_table(tmp_path / "shards")).input_ids.shape == (
        len(token_counts),
        2048,
    )
    texts = read_table_rows(corpus_dir, "documents", "text")
    assert sum(token_counts) == sum(len(token_ids(text)) + 1 for (text,) in texts)
    assert sum(token_counts) > 0.98 * 2048 * len(token_counts)


def test_empty_input_returns_no_rows(spark, tmp_path):
    packed_df = pack_token_matrices(documents(spark, []))
    assert write_token_matrices(packed_df, str(tmp_path / "shards")).isEmpty()


def test_rejects_unknown_end_token(spark):
    with pytest.raises(ValueError, match="no token"):
        pack_token_matrices(documents(spark, []), end_token="<|nothing|>")
