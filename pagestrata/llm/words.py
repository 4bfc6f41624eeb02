"""Represent texts as flat NumPy arrays of bytes, words and hashes for use inside Spark tasks.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage
return. Null text is treated as empty.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Batches are processed in chunks of about this much text so that the arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-dependent hashes."""
    return mix64(left * HASH_MULTIPLIER + right)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` hashes in O(log width) steps."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for all pairs."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gap = starts[1:] > max_ends[:-1]
    return np.append(starts[:1], starts[1:][gap]), np.append(
        max_ends[:-1][gap], max_ends[-1:]
    )


class Texts(NamedTuple):
    """Concatenated UTF-8 texts; text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of an Arrow string column."""
        column = column.fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    @classmethod
    def folded(cls, column: pa.Array, digits: bool) -> "Texts":
        """Lowercase texts and replace all but letters, marks and optionally digits with spaces."""
        pattern = r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
        data, bounds = cls.of(
            pc.replace_substring_regex(pc.utf8_lower(column), pattern, " ")
        )
        is_allowed = str.isalnum if digits else str.isalpha
        table = bytes(
            byte if byte > 127 or is_allowed(chr(byte)) else 32 for byte in range(256)
        )
        return cls(np.frombuffer(data.tobytes().translate(table), np.uint8), bounds)

    def each(self) -> Iterator[bytes]:
        """Yield each text as bytes."""
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        )

    def tally(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def column(self) -> pa.Array:
        """Return the texts as an Arrow string column."""
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        texts = pa.Array.from_buffers(pa.large_string(), len(self.bounds) - 1, buffers)
        return texts.cast(pa.string())


class Words(NamedTuple):
    """The byte ranges of all words; text ``i`` has words ``bounds[i]`` to ``bounds[i + 1]``."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Words":
        """Split the texts into words on ASCII whitespace."""
        data = texts.data
        in_word = (data != 32) & ((data < 9) | (data > 13))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(texts, starts, ends, np.searchsorted(starts, texts.bounds))

    def sizes(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of every ``width``-word window within a text."""
        counts = np.maximum(self.sizes() - width + 1, 0)
        return ranges(self.bounds[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, vectorised across words in 8-byte blocks."""
        padded = np.append(self.texts.data, np.zeros(8, np.uint8))
        blocks = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        sizes = self.ends - self.starts
        first_block = blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = combine(sizes.astype(np.uint64), first_block)
        active = np.flatnonzero(sizes > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = sizes[active] - offset
            block = (
                blocks[self.starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active] = combine(hashes[active], block)
            active = active[remaining > 8]
        for i in active:
            hashes[i] = xxhash.xxh3_64_intdigest(padded[self.starts[i] : self.ends[i]])
        return hashes


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Split a batch into row slices with about ``chunk_bytes`` bytes of text each."""
    split_points = find_run_starts(Texts.of(texts).bounds[:-1] // chunk_bytes)[1:]
    return [
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(texts)])
    ]
