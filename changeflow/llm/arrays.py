"""Vectorised helpers for code that runs inside tasks on Arrow batches."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Which bytes belong to words, as tables for `bytes.translate`.
NOT_BLANK = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LEADING_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class RaggedArray(NamedTuple):
    """Many lists in one array: list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """For each value, the number of its list."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def lists(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def sums(self) -> np.ndarray:
        """The sum of each list of integers; zero for an empty one."""
        return np.diff(sizes_to_offsets(self.values)[self.offsets])


class HashPrefixFilter:
    """A table of the leading bits of some hashes, which rules out most others far faster than a search."""

    def __init__(self, hashes: np.ndarray, bits: int = 20):
        self._shift = 64 - bits
        self._taken = np.zeros(1 << bits, bool)
        self._taken[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._taken[(hashes >> self._shift).view(np.int64)]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Where pieces of these sizes start when laid end to end, and where the last ends."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows."""
    edges = np.zeros(len(columns[0]) + 1, bool)
    edges[[0, -1]] = True
    for values in columns:
        edges[1:-1] |= values[1:] != values[:-1]
    return np.flatnonzero(edges)


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, in ascending order."""
    ordered = np.sort(values)
    return ordered[run_offsets(ordered)[:-1]]


def find(ordered: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the wanted values that a sorted array holds, and their places in it."""
    if not len(ordered):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    places = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    found = np.flatnonzero(ordered[places] == wanted)
    return found, places[found]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The hashes of ordered pairs of hashes."""
    return mix64(first * GOLDEN_RATIO_64 + second)


def text_bytes(texts: pa.Array) -> RaggedArray:
    """The bytes of strings or binary values. A null has none."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Consecutive slices whose sizes add up to less than the budget plus their last item."""
    bounds = run_offsets(sizes_to_offsets(sizes)[:-1] // budget)
    return [slice(start, stop) for start, stop in pairwise(bounds.tolist())]


def slice_by_bytes(texts: pa.Array, budget: int = 1 << 18) -> list[slice]:
    """Slices of about equal bytes. The default keeps the arrays derived from a slice in the processor's cache."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, budget)


def split_batches(
    batches: Iterable[pa.RecordBatch], budget: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches of about so many bytes of `text`."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], budget):
            yield batch[rows]


def word_hashes(texts: pa.Array, word_bytes: bytes) -> RaggedArray:
    """A 64-bit hash of each word of each text. Words are runs of word bytes, with A-Z lower-cased."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes()
    inside = np.frombuffer(b"\0" + raw.translate(word_bytes) + b"\0", bool)
    joined = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside[1:] & ~joined)
    ends = np.flatnonzero(inside[:-1] & ~joined)
    return RaggedArray(
        span_hashes(raw.lower(), starts, ends), np.searchsorted(starts, offsets)
    )


def span_hashes(raw: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span, none of which may be empty."""
    # A span is read in blocks of eight bytes, and each is hashed together with its distance from the end.
    blocks = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=1)
    block_counts = (ends - starts + 7) >> 3
    first_blocks = sizes_to_offsets(block_counts)
    positions = np.repeat(starts - 8 * first_blocks[:-1], block_counts) + 8 * np.arange(
        first_blocks[-1]
    )
    remaining = np.repeat(ends, block_counts) - positions
    hashed = combine_hashes(
        remaining.view(np.uint64),
        blocks[positions] & _LEADING_BYTE_MASKS[np.minimum(remaining, 8)],
    )
    return np.add.reduceat(hashed, first_blocks[:-1])


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Recut batches, sorted by an integer key, so that none splits a group. Each comes with its groups' offsets."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*waiting, batch])
        if not len(rows):
            continue
        bounds = run_offsets(rows[key].to_numpy())[:-1]
        waiting = [rows[bounds[-1] :]]
        if bounds[-1]:
            yield rows[: bounds[-1]], bounds
    for rows in waiting:
        yield rows, np.array([0, len(rows)])
