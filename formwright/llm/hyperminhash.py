"""Word shingles and their HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog
space", 2017).

The high bits of a shingle's hash select a bucket. For the minimum hash in each bucket, a 16-bit
register stores the number of leading zeros and the ten bits after the first set bit.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from formwright.llm import arrays
from formwright.llm.text import Texts

BUCKET_BITS = 8
MANTISSA_BITS = 10
N_REGISTERS = 2**BUCKET_BITS

# With 51 bands of 5 registers, the false negative rate at similarity 0.75 is about 1e-6.
BAND_ROWS = 5

_DOUBLE_BITS = 53


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, with offsets.

    ASCII letters are lowercased. A text with fewer than ``width`` words forms a single shingle.
    """
    words = texts.lowered().words()
    word_hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    ends = np.repeat(words.offsets[1:], counts)
    hashes = word_hashes[starts]
    for shift in range(1, width):
        hashes = arrays.combine(
            hashes, word_hashes[starts + shift] * (starts + shift < ends)
        )

    offsets = arrays.sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = arrays.change_mask(hashes) | arrays.change_mask(ends)
    return hashes[is_distinct], arrays.sizes_to_offsets(is_distinct)[offsets]


def sketch(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set of hashes, sorted ascending. Empty buckets are zero."""
    slots = arrays.segment_ids(offsets) * N_REGISTERS + (
        hashes >> 64 - BUCKET_BITS
    ).view(np.int64)
    is_min = arrays.change_mask(slots)
    fraction, exponent = np.frexp(
        (hashes[is_min] << BUCKET_BITS >> 64 - _DOUBLE_BITS) | 1
    )
    mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int64)
    registers = np.zeros((len(offsets) - 1, N_REGISTERS), np.uint16)
    registers.flat[slots[is_min]] = (
        _DOUBLE_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def band_keys(registers: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each LSH band of ``band_rows`` registers. The sketched sets must be non-empty.

    Small sets would match on their empty buckets, so the sketches are densified: each empty bucket
    copies the first non-empty register in its own probe order (Shrivastava, "Optimal densification
    for fast and accurate minwise hashing", 2017). The probability that two registers match then
    equals the Jaccard similarity of the sets.
    """
    buckets = np.arange(N_REGISTERS, dtype=np.uint64)
    probe_order = np.argsort(
        arrays.combine(arrays.mix64(buckets + 1)[:, None], buckets), axis=0
    )
    values = registers | buckets << 16
    sketch_ids, empty = np.nonzero(registers == 0)
    for probes in probe_order:
        sources = probes[empty]
        found = registers[sketch_ids, sources] > 0
        values[sketch_ids[found], empty[found]] = values[
            sketch_ids[found], sources[found]
        ]
        sketch_ids = sketch_ids[~found]
        empty = empty[~found]

    bands = values[:, : N_REGISTERS // band_rows * band_rows].reshape(
        len(values), N_REGISTERS // band_rows, band_rows
    )
    keys = arrays.mix64(buckets[: N_REGISTERS // band_rows] + 1)
    for row in range(band_rows):
        keys = arrays.combine(keys, bands[:, :, row])
    return keys.view(np.int64)


def estimate_jaccard(
    left: np.ndarray, right: np.ndarray, left_sizes: np.ndarray, right_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's collision-corrected Jaccard estimate and non-empty register count."""
    n_filled = ((left > 0) | (right > 0)).sum(axis=1)
    n_matches = ((left == right) & (left > 0)).sum(axis=1)
    p_same_zeros = (
        _leading_zero_probabilities(left_sizes)
        * _leading_zero_probabilities(right_sizes)
    ).sum(axis=1)
    expected_collisions = N_REGISTERS * p_same_zeros / 2**MANTISSA_BITS
    return (n_matches - expected_collisions) / n_filled, n_filled


def _leading_zero_probabilities(sizes: np.ndarray) -> np.ndarray:
    """Return the distribution of a register's leading-zero count for each set size."""
    cdf = np.exp(-sizes[:, None] / N_REGISTERS * 0.5 ** np.arange(_DOUBLE_BITS + 1))
    return np.diff(cdf, axis=1)
