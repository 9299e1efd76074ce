"""NumPy utilities for vectorized processing of text batches within a single task."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash


class Ragged(NamedTuple):
    """Variable-length rows in a flat array. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a window of ``width`` stays within one row."""
        window_counts = np.maximum(self.lengths - width + 1, 0)
        run_lengths = np.column_stack(
            [window_counts, self.lengths - window_counts]
        ).ravel()
        return np.repeat(np.tile([True, False], len(window_counts)), run_lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        lengths = self.lengths[indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def reduce(self, ufunc: np.ufunc = np.add, dtype: type = np.int64) -> np.ndarray:
        """Reduce each row with ``ufunc`` (a sum by default). Empty rows yield 0."""
        nonempty_rows = np.flatnonzero(self.lengths)
        result = np.zeros((len(self.offsets) - 1, *self.values.shape[1:]), dtype)
        result[nonempty_rows] = ufunc.reduceat(
            self.values, self.offsets[nonempty_rows], dtype=dtype
        )
        return result

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )


class TokenizedWords(NamedTuple):
    """Texts split on ASCII whitespace, with one row of ``vocabulary`` indices per text."""

    ids: Ragged
    vocabulary: pa.Array
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> Ragged:
        return Ragged(hash_bytes(self.vocabulary)[self.ids.values], self.ids.offsets)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def slices(offsets: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Group whole rows into consecutive ranges of about ``target_size`` values each."""
    return pairwise(run_offsets(offsets[:-1] // target_size).tolist())


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first occurrence."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def first_occurrence_indices(codes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each code from :func:`factorize`."""
    return run_offsets(np.maximum.accumulate(codes))[:-1]


def find_roots(parents: np.ndarray) -> np.ndarray:
    """Find the root of each node by pointer jumping. A root is its own parent."""
    while not np.array_equal(grandparents := parents[parents], parents):
        parents = grandparents
    return parents


def to_byte_arrays(texts: pa.Array | pa.ChunkedArray) -> Ragged:
    """Convert texts to a ragged byte array. The input must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,)).copy()


def lower_ascii(text: Ragged) -> Ragged:
    is_upper = text.values - np.uint8(ord("A")) < 26
    return Ragged(text.values | (is_upper.view(np.uint8) << 5), text.offsets)


def split_words(text: Ragged) -> TokenizedWords:
    in_word = (text.values != ord(" ")) & (text.values - np.uint8(ord("\t")) > 4)
    mid_word = np.zeros(len(in_word) + 1, bool)
    mid_word[1:-1] = in_word[1:] & in_word[:-1]
    mid_word[text.offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    ends = np.flatnonzero(in_word & ~mid_word[1:]) + 1
    encoded = (
        Ragged(text.values[in_word], lengths_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    ids = Ragged(encoded.indices.to_numpy(), np.searchsorted(starts, text.offsets))
    return TokenizedWords(ids, encoded.dictionary, starts, ends)


def split_lines(text: Ragged) -> Ragged:
    """Split texts into one row per line, keeping trailing newlines."""
    return Ragged(
        text.values, np.union1d(text.offsets, np.flatnonzero(text.values == 10) + 1)
    )


def hash_bytes(values: pa.Array) -> np.ndarray:
    as_objects = values.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_objects), np.uint64, len(values)
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def window_hashes(word_hashes: Ragged, width: int) -> Ragged:
    """Combine word hashes into one hash per sliding window of ``width`` words in each row."""
    hashes, covered = word_hashes.values, 1
    while covered < width:
        step = min(covered, width - covered)
        hashes = splitmix64(hashes + 1) + np.roll(hashes, -step)
        covered = covered + step
    return Ragged(
        hashes[word_hashes.fits(width)],
        lengths_to_offsets(np.maximum(word_hashes.lengths - width + 1, 0)),
    )
