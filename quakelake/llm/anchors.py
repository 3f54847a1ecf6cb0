"""Content-defined anchor positions, so that identical passages get the same anchors.

The anchor of a position is the minimizer of the `window_size` positions starting there: the one
whose next eight bytes have the smallest hash, taking the leftmost on a tie (Schleimer et al.,
2003). Consecutive positions usually share an anchor; that range of positions is the anchor's span.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quakelake.llm.workers import get_bytes_and_offsets

WORD_BYTES = 8

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Number of positions ranked per chunk. Each sort key packs a 16-bit hash and a 16-bit position.
_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class Anchors:
    """The ordered anchors of a batch of texts. Positions are offsets into the concatenated bytes.

    Each anchor has the `row` of its text, its position `at`, and its span from `first` to `last`.
    A position has an anchor only if all the bytes hashed in its window lie within its own text.
    """

    data: np.ndarray
    bounds: np.ndarray
    row: np.ndarray
    at: np.ndarray
    first: np.ndarray
    last: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, window_size: int) -> "Anchors":
        """Find the anchors in a string or binary array. `window_size` must be at most 32,768."""
        data, bounds = get_bytes_and_offsets(texts)
        data = np.pad(data, (0, window_size + 2 * WORD_BYTES))
        minimizers = _minimizers(_sliding_words(data), bounds[-1] + 1, window_size)
        is_span_start = np.append(True, minimizers[1:] != minimizers[:-1])
        is_span_start[bounds] = True
        span_starts = np.flatnonzero(is_span_start)
        first = span_starts[:-1]
        row = np.searchsorted(bounds, span_starts[:-1], side="right") - 1
        last = np.minimum(
            span_starts[1:] - 1, bounds[row + 1] - (window_size + WORD_BYTES - 1)
        )
        valid = first <= last
        positions = minimizers[first[valid]].astype(np.int64)
        return cls(data, bounds, row[valid], positions, first[valid], last[valid])

    @property
    def text_start(self) -> np.ndarray:
        """The start offset of each anchor's text."""
        return self.bounds[self.row]

    @property
    def text_end(self) -> np.ndarray:
        """The end offset of each anchor's text."""
        return self.bounds[self.row + 1]

    def digests(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Compute a non-negative 63-bit hash of each short byte range `[start, end)`."""
        words = _sliding_words(self.data)
        size = end - start
        state = size.astype(np.uint64) * _HASH_MULTIPLIER
        for offset in range(0, size.max(initial=0), WORD_BYTES):
            excess_bits = (8 * np.clip(offset + WORD_BYTES - size, 0, None)).astype(
                np.uint64
            )
            mixed = (
                state ^ words[np.minimum(start + offset, end)] << excess_bits
            ) * _HASH_MULTIPLIER
            mixed = (mixed ^ mixed >> 32) * _HASH_MULTIPLIER
            state = np.where(offset < size, mixed ^ mixed >> 29, state)
        return (state >> 1).view(np.int64)


def _sliding_words(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes at each position as a uint64."""
    return np.ndarray(len(data) - WORD_BYTES + 1, "<u8", data, strides=1)


def _minimizers(words: np.ndarray, count: int, window_size: int) -> np.ndarray:
    minimizers = np.empty(count, np.uint32)
    offsets = np.arange(_CHUNK_SIZE + window_size, dtype=np.uint32)
    for start in range(0, count, _CHUNK_SIZE):
        stop = min(start + _CHUNK_SIZE, count)
        hashes = (
            words[start : stop + window_size - 1] * _HASH_MULTIPLIER >> 48
        ).astype(np.uint32)
        min_keys = hashes << 16 | offsets[: len(hashes)]
        width = 1
        while width < window_size:
            step = min(width, window_size - width)
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        minimizers[start:stop] = (min_keys & 0xFFFF) + start
    return minimizers
