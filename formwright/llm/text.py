"""Vectorized text and word operations on batches stored as a single UTF-8 byte array."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formwright.llm import arrays

SPACE = ord(" ")
SPANS_TYPE = "array<struct<start: long, end: long>>"

# Used to estimate word counts before tokenizing. The actual count is at most 3x the estimate.
BYTES_PER_WORD = 6

_LOW_BYTES = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def in_ascii_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII letters or part of a non-ASCII character."""
    return in_ascii_range(data | 0x20, "a", "z") | (data >= 0x80)


@dataclass(frozen=True)
class Texts:
    """A batch of texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Texts:
        """Build a batch from an Arrow column, treating nulls as empty strings."""
        return cls(*arrays.from_binary_array(column, np.uint8))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def strings(self) -> list[str]:
        """Decode the texts, replacing invalid UTF-8 with U+FFFD."""
        data = self.data.tobytes()
        return [
            data[start:end].decode(errors="replace")
            for start, end in pairwise(self.offsets.tolist())
        ]

    def column(self) -> pa.Array:
        """Convert the texts to a binary Arrow column."""
        return arrays.to_binary_array(self.data, self.offsets)

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(
            self.data | in_ascii_range(self.data, "A", "Z") * np.uint8(0x20),
            self.offsets,
        )

    def words(self, word_mask: np.ndarray | None = None) -> Words:
        """Tokenize into runs of bytes set in ``word_mask``; by default, split on ASCII whitespace."""
        if word_mask is None:
            word_mask = (self.data != SPACE) & ~in_ascii_range(self.data, "\t", "\r")
        starts, ends = arrays.find_true_runs(word_mask, self.offsets)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def without(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Remove the given byte ranges, which must be sorted, disjoint and each within one text."""
        bytes_removed = arrays.sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(
            self.data[~arrays.coverage_mask(starts, ends, len(self.data))],
            self.offsets - bytes_removed,
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert sorted byte ranges to a ``SPANS_TYPE`` column, relative to each text's start."""
        offsets = np.searchsorted(starts, self.offsets)
        text_starts = self.offsets[arrays.segment_ids(offsets)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return arrays.to_list_array(spans, offsets)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word ``j`` is ``data[starts[j]:ends[j]]``; ``offsets`` groups words by text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        sizes = self.ends - self.starts
        hashes = arrays.mix64(
            uint64_view[self.starts] & _LOW_BYTES[np.minimum(sizes, 8)]
        )

        long_words = np.flatnonzero(sizes > 8)
        n_extra_chunks = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        shift = 8 * arrays.concat_ranges(1, n_extra_chunks)
        chunks = (
            uint64_view[self.starts[word_indices] + shift]
            & _LOW_BYTES[np.minimum(sizes[word_indices] - shift, 8)]
        )
        chunks = arrays.combine(arrays.mix64(chunks), shift.view(np.uint64))
        hashes[long_words] += np.add.reduceat(
            chunks, arrays.sizes_to_offsets(n_extra_chunks)[:-1]
        )
        return arrays.combine(hashes, sizes.view(np.uint64))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return arrays.concat_ranges(
            self.offsets[:-1], np.maximum(self.counts - length + 1, 0)
        )

    def only(self, mask: np.ndarray) -> Words:
        """Filter the words by a boolean mask."""
        offsets = arrays.sizes_to_offsets(mask)[self.offsets]
        return Words(self.data, self.starts[mask], self.ends[mask], offsets)

    def each(self, indices: np.ndarray) -> Texts:
        """Return the words at ``indices``, each as a separate text."""
        sizes = self.ends[indices] - self.starts[indices]
        return Texts(
            self.data[arrays.concat_ranges(self.starts[indices], sizes)],
            arrays.sizes_to_offsets(sizes),
        )

    def spaced(self) -> Texts:
        """Rebuild the texts from their words, with a single space after each word."""
        is_end = np.zeros(len(self.data), bool)
        is_end[self.ends - 1] = True
        repeat_counts = (
            arrays.coverage_mask(self.starts, self.ends, len(self.data)).view(np.uint8)
            + is_end
        )
        data = np.repeat(self.data, repeat_counts)
        word_offsets = arrays.sizes_to_offsets(self.ends - self.starts + 1)
        data[word_offsets[1:] - 1] = SPACE
        return Texts(data, word_offsets[self.offsets])


def tokenize_normalized(column: pa.Array) -> Words:
    """Lowercase the texts and tokenize them into runs of Unicode letters, marks and digits."""
    try:
        lowercased = pc.utf8_lower(column)
    except pa.ArrowInvalid:
        lowercased = pc.utf8_lower(pa.array(Texts.of(column).strings(), pa.string()))
    texts = Texts.of(
        pc.replace_substring_regex(lowercased, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return texts.words(is_letter(texts.data) | in_ascii_range(texts.data, "0", "9"))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Combine every sliding window of ``length`` hashes into a single hash."""
    return arrays.reduce_windows(arrays.combine, hashes, length)
