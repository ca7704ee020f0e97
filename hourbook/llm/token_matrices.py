"""Build binary training shards of token id matrices with best-fit decreasing bin packing.

The method follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hourbook.llm.arrays import split_by_weight, lengths_to_offsets, expand_ranges
from hourbook.llm.batches import Batches, Columns, map_partitions
from hourbook.llm.frames import select_document_texts
from hourbook.llm.texts import to_binary_column, flatten_to_bytes
from hourbook.llm.tokens import (
    PieceFormat,
    tokenize_into_pieces,
    load_tokenizer_definition,
)

_SCHEMA = """
    shard long, row int, width int, n_tokens int, input_ids binary, position_ids binary,
    cu_seqlens array<int>, doc_ids array<long>, doc_starts array<long>
"""
_CELLS_PER_BATCH = 1 << 18
# Per-piece overhead on top of its tokens. It also bounds shard size for very short documents.
_BYTES_PER_PIECE = 32


class TokenMatrices(NamedTuple):
    """Rows of a shard in model input format."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[list[int]]


def pack_token_matrices(
    docs: DataFrame,
    *,
    tokenizer_file: str | None = None,
    width: int = 2048,
    end_token: str = "<|endoftext|>",
    shard_bytes: int = 1 << 24,
) -> DataFrame:
    """Tokenize and pack documents, returning one record per ``shard`` and matrix ``row``.

    ``end_token`` is appended to every document, so a null or empty text yields one token. Special
    token strings inside a text are encoded as plain text. Documents longer than ``width`` are split
    into full-length pieces and a remainder, so no tokens are dropped. Each row contains:

    * ``input_ids``: ``width`` little-endian unsigned integers, 16-bit if the vocabulary size and
      width allow and 32-bit otherwise, padded with ``end_token`` after ``n_tokens``;
    * ``position_ids``: the same dtype, restarting at 0 for each piece and for the padding;
    * ``cu_seqlens``: the cumulative piece lengths, starting at 0;
    * ``doc_ids`` and ``doc_starts``: each piece's source document and token offset within it.

    Pieces are hash-partitioned into one shard per ``shard_bytes`` of text. This shuffles the
    corpus, bounds task memory regardless of document length, and makes the output deterministic.
    Pieces of equal length are packed in document id order. Empty input produces no rows.
    """
    definition = load_tokenizer_definition(tokenizer_file)
    tokenizer = Tokenizer.from_str(definition)
    if (end_id := tokenizer.token_to_id(end_token)) is None:
        raise ValueError(f"The tokenizer has no token {end_token!r}")
    id_type = "<u2" if max(tokenizer.get_vocab_size(), width) <= 1 << 16 else "<u4"
    piece_format = PieceFormat(width, end_id, id_type, short_first=False)
    texts = select_document_texts(docs)
    doc_bytes = F.octet_length("text") + _BYTES_PER_PIECE
    n_shards = (texts.agg(F.sum(doc_bytes)).first()[0] or 0) // shard_bytes + 1

    def pack_partition(batches: Batches) -> Iterator[Columns]:
        if shard := list(batches):
            yield from _pack_shard(pa.concat_batches(shard), piece_format)

    pieces = (
        tokenize_into_pieces(texts, definition, piece_format)
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_shards)))
        .repartitionById(n_shards, F.col("shard").cast("int"))
    )
    return map_partitions(pieces, pack_partition, _SCHEMA)


def write_token_matrices(rows: DataFrame, path: str) -> DataFrame:
    """Write packed rows to a new directory, one Parquet file per shard, and read them back.

    Spark commits the files, so a lost executor leaves no partial or duplicate shards.
    """
    rows.write.option("parquet.enable.dictionary", "false").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def to_token_matrices(rows: pa.Table) -> TokenMatrices:
    """Convert one or more packed rows, such as those of a shard file, to 2D arrays."""
    shape = (rows.num_rows, rows["width"][0].as_py())

    def decode_matrix(column_name: str) -> np.ndarray:
        data, _ = flatten_to_bytes(rows[column_name].combine_chunks())
        return data.view(f"<u{len(data) // (shape[0] * shape[1])}").reshape(shape)

    cu_seqlens = rows["cu_seqlens"].to_pylist()
    return TokenMatrices(
        decode_matrix("input_ids"), decode_matrix("position_ids"), cu_seqlens
    )


class BestFitTree:
    """A max segment tree over free space, used to find the fullest row that can fit a piece.

    Leaf ``i`` holds ``i`` if some row has exactly that much free space, and 0 otherwise. Each
    internal node holds the maximum of its children.
    """

    def __init__(self, width: int) -> None:
        self._leaves = 1 << width.bit_length()
        self._most = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = defaultdict(list)

    def put(self, row: int, free_space: int) -> None:
        self._rows[free_space].append(row)
        self._set(free_space, free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit ``(row, free_space)`` for ``length``, or return None if no row fits."""
        if self._most[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._most[2 * node] < length)
        free_space = node - self._leaves
        if len(self._rows[free_space]) == 1:
            self._set(free_space, 0)
        return self._rows[free_space].pop(), free_space

    def _set(self, free_space: int, value: int) -> None:
        node = self._leaves + free_space
        while node and self._most[node] != value:
            self._most[node] = value
            value = max(value, self._most[node ^ 1])
            node //= 2


def best_fit(lengths: list[int], width: int) -> np.ndarray:
    """Assign each piece in turn to the fullest row that can fit it, and return the row indices."""
    tree, rows, n_rows = BestFitTree(width), [], 0
    for length in lengths:
        row, free_space = tree.take(length) or (n_rows, width)
        n_rows = max(n_rows, row + 1)
        tree.put(row, free_space - length)
        rows.append(row)
    return np.array(rows, np.int64)


def _pack_shard(pieces: pa.RecordBatch, piece_format: PieceFormat) -> Iterator[Columns]:
    lengths = pieces["length"].to_numpy()
    by_length_desc = np.lexsort(
        (pieces["piece"].to_numpy(), pieces["doc_id"].to_numpy(), -lengths)
    )
    rows = best_fit(lengths[by_length_desc].tolist(), piece_format.capacity)
    by_row = by_length_desc[rows.argsort(kind="stable")]
    counts = np.bincount(rows)
    offsets = lengths_to_offsets(counts)
    for batch in split_by_weight(
        np.full(len(counts), piece_format.capacity), _CELLS_PER_BATCH
    ):
        batch_pieces = pieces.take(by_row[offsets[batch.start] : offsets[batch.stop]])
        yield {
            "row": np.arange(batch.start, batch.stop),
            **_fill_rows(batch_pieces, counts[batch], piece_format),
        }


def _fill_rows(
    pieces: pa.RecordBatch, counts: np.ndarray, piece_format: PieceFormat
) -> Columns:
    """Build padded matrix rows, where row ``i`` holds the next ``counts[i]`` pieces."""
    width = piece_format.capacity
    lengths = pieces["length"].to_numpy()
    offsets = lengths_to_offsets(counts)
    token_offsets = lengths_to_offsets(lengths)[offsets]
    n_tokens = np.diff(token_offsets)
    ids = np.full((len(counts), width), piece_format.end_id, piece_format.id_type)
    ids[np.arange(width) < n_tokens[:, None]] = flatten_to_bytes(pieces["ids"])[0].view(
        piece_format.id_type
    )
    segment_lengths = np.insert(lengths, offsets[1:], width - n_tokens)
    positions = expand_ranges(np.zeros_like(segment_lengths), segment_lengths).astype(
        piece_format.id_type
    )
    cu_seqlens = np.insert(
        lengths.cumsum() - token_offsets[:-1].repeat(counts), offsets[:-1], 0
    )
    row_starts = np.arange(len(offsets)) * width
    return {
        "shard": np.full(len(counts), pieces["shard"][0].as_py()),
        "width": np.full(len(counts), width),
        "n_tokens": n_tokens,
        "input_ids": to_binary_column(ids.ravel(), row_starts),
        "position_ids": to_binary_column(positions, row_starts),
        "cu_seqlens": pa.ListArray.from_arrays(
            lengths_to_offsets(counts + 1), cu_seqlens.astype(np.int32)
        ),
        "doc_ids": pa.ListArray.from_arrays(offsets, pieces["doc_id"]),
        "doc_starts": pa.ListArray.from_arrays(offsets, pieces["start"]),
    }
