"""Convert text columns to flat byte arrays and split them into words."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from hourbook.llm.arrays import SliceHashes

SPACE = 0x20
_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def flatten_to_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column, which must have no nulls."""
    _, offsets, data = (column := column.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from flat data; the inverse of :func:`flatten_to_bytes`.

    ``data`` may have any dtype, and ``offsets`` are measured in elements rather than bytes.
    """
    buffers = [
        None,
        pa.py_buffer((offsets * data.itemsize).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Bytes:
    """A batch of texts as bytes, sharing an interface with :class:`Words`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        return cls(*flatten_to_bytes(column))

    def hashes(self) -> np.ndarray:
        """Return the bytes unchanged, as an identity hash."""
        return self.data

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes in each ``[start, end)`` range."""
        return _slice_bytes(self.data, starts, ends)


@dataclass(frozen=True)
class Words:
    """A batch of texts split into words on ASCII whitespace.

    In ``data`` each word is followed by one space. Word ``i`` starts at ``starts[i]``, and the
    words of text ``t`` are those from ``offsets[t]`` up to ``offsets[t + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        data, offsets = flatten_to_bytes(column)
        terminated = (
            np.insert(data, offsets[1:], SPACE)
            .tobytes()
            .translate(_WHITESPACE_TO_SPACE)
        )
        data = np.frombuffer(terminated, np.uint8)
        keep_mask = data != SPACE
        ends = (keep_mask[:-1] > keep_mask[1:]).nonzero()[0] + 1
        keep_mask[ends] = True
        word_offsets = ends.searchsorted(offsets + np.arange(len(offsets)))
        if not keep_mask.all():
            data = data[keep_mask]
            ends = (data == SPACE).nonzero()[0]
        return cls(data, np.concatenate(([0], ends + 1)), word_offsets)

    @property
    def ends(self) -> np.ndarray:
        return self.starts[1:] - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return SliceHashes(self.data).between(self.starts[:-1], self.starts[1:])

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Join the words in each range with single spaces. Ranges must be non-empty."""
        return _slice_bytes(self.data, self.starts[starts], self.starts[ends] - 1)


def _slice_bytes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    buffer = data.tobytes()
    return [buffer[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
