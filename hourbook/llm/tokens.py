"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from hourbook.llm.arrays import split_by_weight, lengths_to_offsets, expand_ranges
from hourbook.llm.batches import DEFAULT_CHUNK_BYTES, Columns, map_chunks
from hourbook.llm.texts import SPACE, to_binary_column, flatten_to_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODE_BYTES = 3 << 20
# Each worker caches the token ids of the first words it sees, which include all common words.
_MAX_CACHE_BYTES = 24 << 20
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


@dataclass(frozen=True)
class PieceFormat:
    """Settings for splitting a document's token ids, followed by ``end_id``, into pieces.

    Pieces hold ``capacity`` tokens. At most one per document is shorter: the first if
    ``short_first`` is set, otherwise the last.
    """

    capacity: int
    end_id: int
    id_type: str
    short_first: bool


def load_tokenizer_definition(path: str | None = None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to the one in the ``TOKENIZER_DIR`` directory."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return file.read_text(encoding="utf-8")


def tokenize_into_pieces(
    texts: DataFrame, definition: str, piece_format: PieceFormat
) -> DataFrame:
    """Tokenize texts and split them into one row per piece.

    Each row has the piece's index and ``start`` in the document, its ``length`` and binary ``ids``.
    """
    if piece_format.capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    definition_bc = texts.sparkSession.sparkContext.broadcast(definition)

    def tokenize_chunk(chunk: pa.RecordBatch) -> Columns:
        ids, offsets = _get_encoder(
            definition_bc.value, piece_format.id_type, piece_format.end_id
        ).encode(chunk["text"])
        ids = np.insert(ids, offsets[1:], piece_format.end_id)
        doc_lengths = np.diff(offsets) + 1
        counts = -(-doc_lengths // piece_format.capacity)
        piece = expand_ranges(np.zeros_like(counts), counts)
        shift = (
            -doc_lengths % piece_format.capacity * piece_format.short_first
        ).repeat(counts)
        start = np.maximum(piece * piece_format.capacity - shift, 0)
        length = (
            np.minimum(
                (piece + 1) * piece_format.capacity - shift, doc_lengths.repeat(counts)
            )
            - start
        )
        return {
            "doc_id": chunk["doc_id"].to_numpy().repeat(counts),
            "piece": piece,
            "start": start,
            "length": length,
            "ids": to_binary_column(ids, lengths_to_offsets(length)),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(texts, tokenize_chunk, schema, chunk_bytes=_ENCODE_BYTES)


class Encoder:
    """A columnar equivalent of ``Tokenizer.encode`` that does not add special tokens.

    A byte-level tokenizer never merges across a space that precedes a word, so texts are split
    there and each distinct word is encoded once. Other tokenizers receive the full texts.

    If ``end_id`` is a special token, special token strings are encoded as plain text, so a text
    cannot inject an end-of-document token.
    """

    def __init__(
        self, definition: str, id_type: str, end_id: int | None = None
    ) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._id_type = id_type
        self._known_words = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.from_numpy_dtype(id_type)))
        settings = json.loads(definition)
        special_ids = [
            token["id"] for token in settings["added_tokens"] if token["special"]
        ]
        self._tokenizer.encode_special_tokens = end_id in special_ids
        self._by_word = _splits_before_spaces(settings)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._opens_word = np.arange(256) > SPACE
        self._opens_word[_UNICODE_WHITESPACE_LEAD_BYTES] = False
        for token in settings["added_tokens"]:
            self._token_bytes[token["id"]] = len(token["content"].encode())
            self._opens_word[token["content"].encode()[0]] = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offset of each text."""
        data, offsets = flatten_to_bytes(texts)
        if not self._by_word or not len(data):
            return self._encode_whole(data, offsets)
        words, word_offsets = self._split(data, offsets)
        encoded = self._ids_of(words.dictionary).take(words.indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[
            word_offsets
        ].astype(np.int64)

    def _split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.Array, np.ndarray]:
        """Return the dictionary-encoded words and the index of each text's first word."""
        is_boundary = self._cuts(data)
        is_boundary[offsets] = True
        bounds = is_boundary.nonzero()[0]
        return to_binary_column(data, bounds).dictionary_encode(), bounds.searchsorted(
            offsets
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of length ``len(data) + 1`` marking the spaces that precede a word."""
        is_boundary = np.zeros(len(data) + 1, bool)
        np.logical_and(
            data[:-1] == SPACE, self._opens_word[data[1:]], out=is_boundary[:-2]
        )
        return is_boundary

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, encoding only the cache misses."""
        matches = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        indices = np.full(len(words), -1)
        indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(indices < 0)
        ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        indices[indices < 0] = np.arange(len(matches), len(ids))
        if self._known_words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = ids
        return ids.take(indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words concatenated into lines for speed, then split the ids by byte length."""
        data, offsets = flatten_to_bytes(words)
        is_line_start = ~self._cuts(data)[offsets]
        is_line_start[:-1] |= np.diff(offsets) == 1
        is_line_start[::64] = True
        ids, _ = self._encode_whole(data, offsets[is_line_start])
        starts = lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), ids)

    def _encode_whole(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = to_binary_column(data, offsets).view(pa.string())
        id_batches = [np.empty(0, self._id_type)]
        lengths = []
        for batch_slice in split_by_weight(np.diff(offsets), DEFAULT_CHUNK_BYTES):
            batch = texts[batch_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids = chain.from_iterable(encoding.ids for encoding in encodings)
            id_batches.append(np.fromiter(ids, self._id_type))
            lengths.extend(map(len, encodings))
        return np.concatenate(id_batches), lengths_to_offsets(
            np.array(lengths, np.int64)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, id_type: str, end_id: int) -> Encoder:
    return Encoder(definition, id_type, end_id)


def _splits_before_spaces(settings: dict) -> bool:
    """Return whether this is a plain byte-level tokenizer whose tokens concatenate to the input."""
    pre_tokenizer = settings["pre_tokenizer"] or {}
    model = settings["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not settings["normalizer"]
        and not (model.get("unk_token") or model.get("continuing_subword_prefix"))
        and not model.get("end_of_word_suffix")
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in settings["added_tokens"]
        )
    )
