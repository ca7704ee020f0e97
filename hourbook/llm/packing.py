"""Best-fit packing of a whole corpus into as few training sequences as possible."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourbook.llm.frames import select_document_texts, write_staging_table
from hourbook.llm.packing_plan import Placement, plan_packing
from hourbook.llm.tokens import (
    PieceFormat,
    tokenize_into_pieces,
    load_tokenizer_definition,
)
from hourbook.operators.ordering import number_rows
from hourbook.sources.scratch import COMPACT_CODEC

_PIECE_KEY = ["doc_id", "piece"]


def pack_documents(
    docs: DataFrame,
    *,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    groups: int = 256,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenise documents and assign each piece a ``sequence_id`` and an ``offset`` within it.

    Each document is encoded as its token ids followed by ``end_id``, so null or empty text yields
    one token. Only documents longer than ``capacity`` are split, with the short piece first. Each
    row has the piece number, its ``start`` in the document, its ``length``, the ``ids`` as
    little-endian 32-bit integers and their ``ids_crc32`` checksum. If ``with_ids`` is false, token
    ids are neither stored nor shuffled.
    """
    piece_format = PieceFormat(capacity, end_id, "<u4", short_first=True)
    pieces = tokenize_into_pieces(
        select_document_texts(docs),
        load_tokenizer_definition(tokenizer_file),
        piece_format,
    )
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(pieces if with_ids else pieces.drop("ids"), capacity, groups)


def pack_pieces(
    pieces: DataFrame, capacity: int, groups: int = 256, small_fraction: float = 1 / 8
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Pieces longer than ``small_fraction`` of the capacity are rounded up within ``groups`` groups of
    equal cardinality. The rounded sizes are packed optimally and the pieces are assigned to the
    resulting slots. Small and leftover pieces are placed by best fit. Ties in length are broken by
    ``doc_id`` and ``piece``.

    Only the length histogram is collected to the driver, and the size of the broadcast plan is
    bounded by the capacity. Pieces are matched to placements by rank, using a range-partitioned
    sort to avoid skew on common lengths.
    """
    # The upper two bytes of 32-bit ids are mostly zero, which the default codec barely exploits.
    pieces = write_staging_table(pieces, COMPACT_CODEC)
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        length_counts[length] = count
    placements = np.array(
        plan_packing(length_counts, groups, int(capacity * small_fraction)), np.int64
    )
    plan_columns = placements.reshape(-1, len(Placement._fields)).T
    plan_df = pieces.sparkSession.createDataFrame(
        pa.table(dict(zip(Placement._fields, plan_columns)))
    )
    metadata_df = pieces.drop("ids")
    assigned_df = (
        number_rows(metadata_df, ["length", *_PIECE_KEY])
        .join(F.broadcast(plan_df), "length")
        .withColumn("turn", F.expr("row_no - 1 - first_rank"))
        .filter("turn >= 0 AND turn < pieces")
        .selectExpr(
            *metadata_df.columns,
            "first_sequence + turn div per_sequence AS sequence_id",
            "first_offset + turn % per_sequence * length AS offset",
        )
    )
    if "ids" not in pieces.columns:
        return assigned_df
    return assigned_df.hint("shuffle_hash").join(
        pieces.select(*_PIECE_KEY, "ids"), _PIECE_KEY
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids``, ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "reduce(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
