"""Remove duplicate substrings from a corpus using a sampled suffix array.

1. Each window of the given length has an *anchor*: the start of its minimizer (or *core*), the
   lowest-hashed substring a third of its length. Identical windows have the same minimizer at the
   same offset, so only the suffixes at anchors need to be indexed (Grabowski and Raniszewski,
   "Sampling the suffix array with minimizers", 2015).
2. Minimizers are counted across the corpus, and anchors whose minimizer is unique are dropped.
3. The remaining anchors are shuffled by minimizer, along with the bytes of their windows. Each
   bucket applies deep-shallow sorting to the suffixes after its anchors and the reversed prefixes
   before them. A window is a duplicate if another anchor shares a long enough prefix in both arrays.

Very frequent minimizers, such as those in boilerplate, would skew a single task. Step 3 skips these
hot (*crowded*) anchors. Their windows are instead partitioned across all tasks by fingerprints of
over 96 bits and counted there, so every window is still checked.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from formwright.llm import arrays
from formwright.llm.blocks import BLOCK_BYTES, MESSAGE_SCHEMA, Block, Blocks
from formwright.llm.census import KeyCounter, Keys, choose_bucket_count, count_keys
from formwright.llm.frames import NewColumns, stage
from formwright.llm.suffix_sort import sort_suffixes
from formwright.llm.text import SPANS_TYPE, Texts, window_hashes

SUFFIXES_PER_BUCKET = 2**16
SUFFIXES_PER_BATCH = 2**15
BYTES_PER_BATCH = 2**15

HOT_WINDOW_COUNTER = KeyCounter("crowded windows", cap=2)
REPEATED_RANGES = "repeated ranges"

# Anchor positions sharing a context within a block, the anchor's offset in it, and its bytes.
CONTEXT_SCHEMA = "anchors array<int>, before int, text binary"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    crowd: int = 20_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    Returns each row with ``n_bytes``, ``n_removed``, ``removed_spans`` (maximal byte ranges) and
    ``kept``, the remaining bytes, which is binary because a removal may split a character. Matches
    never cross document boundaries. All occurrences are removed, including overlapping ones within
    a document. Minimizers with at least ``crowd`` occurrences are treated as hot keys and
    distributed across tasks, which does not affect the result.

    Null text is treated as empty, and texts are never truncated. Each row is a document, so
    duplicate rows count as duplicate content. Other columns, including nulls, pass through
    unchanged unless their name matches an output column.
    """
    if length < 1 or crowd < 2:
        raise ValueError("length must be at least 1, and crowd at least 2")
    sampler = _AnchorSampler(length, KeyCounter("cores", cap=crowd))
    blocks = Blocks.of(docs, block_bytes)
    n_anchors = 2 * blocks.n_bytes // (sampler.slack + 2)
    counted_blocks, n_hot = count_keys(
        blocks, sampler.census, sampler.core_keys, n_anchors
    )

    def sort_bucket(bucket: pa.Table) -> pa.Table:
        is_hot = bucket["crowded"]
        contexts = bucket.drop_columns("crowded")
        messages = _find_repeats_by_sorting(contexts.filter(pc.invert(is_hot)), sampler)
        return pa.concat_tables(
            [messages, contexts.filter(is_hot)], promote_options="default"
        )

    n_buckets = choose_bucket_count(blocks, n_anchors, SUFFIXES_PER_BUCKET)
    contexts_df = counted_blocks.map(
        partial(_extract_contexts, sampler=sampler, n_buckets=n_buckets),
        f"block long, bucket long, {CONTEXT_SCHEMA}, crowded boolean",
    )
    results_df = stage(
        contexts_df.groupBy("bucket").applyInArrow(
            sort_bucket, f"{MESSAGE_SCHEMA}, {CONTEXT_SCHEMA}"
        )
    )
    messages_df = results_df.where("text IS NULL").select("block", "bucket", "note")
    if n_hot:
        hot_contexts = Blocks.of(
            results_df.where("text IS NOT NULL").drop("note"), block_bytes // 4
        )
        messages_df = messages_df.union(
            stage(_find_repeats_by_counting(hot_contexts, length))
        )
    return blocks.with_notes(REPEATED_RANGES, messages_df).annotate(
        _remove_repeated_spans,
        f"n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept binary",
    )


@dataclass(frozen=True)
class _Anchors:
    """Anchor positions, their minimizer hashes, and the byte range each anchor's windows cover."""

    positions: np.ndarray
    cores: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@dataclass(frozen=True)
class _AnchorSampler:
    """Selects an anchor for each window of ``length`` bytes."""

    length: int
    census: KeyCounter

    @property
    def slack(self) -> int:
        """The maximum offset of an anchor from the start of its window."""
        return self.length - max(1, self.length // 3)

    def anchors(self, texts: Texts) -> _Anchors:
        start_limits = np.maximum(
            texts.offsets[:-1], texts.offsets[1:] - self.length + 1
        )
        is_window_start = arrays.coverage_mask(
            texts.offsets[:-1], start_limits, len(texts.data)
        )
        batches = [
            (np.zeros(0, np.int64), np.zeros(0, np.uint64), *np.zeros((2, 0), np.int64))
        ]
        for offset in range(0, len(texts.data) - self.length + 1, BYTES_PER_BATCH):
            data = texts.data[offset : offset + BYTES_PER_BATCH + self.length - 1]
            hashes = _string_hashes(data, self.length - self.slack)
            min_positions = _leftmost_minima(hashes, self.slack + 1)
            min_positions[~is_window_start[offset : offset + len(min_positions)]] = -1
            boundaries = np.append(
                np.flatnonzero(arrays.change_mask(min_positions)), len(min_positions)
            )
            is_valid = min_positions[boundaries[:-1]] >= 0
            run_starts = boundaries[:-1][is_valid]
            run_ends = boundaries[1:][is_valid]
            positions = min_positions[run_starts]
            ends = offset + run_ends - 1 + self.length
            # Minimizer hashes are biased low. Rehash them to distribute evenly across buckets.
            batches.append(
                (
                    offset + positions,
                    arrays.mix64(hashes[positions]),
                    offset + run_starts,
                    ends,
                )
            )
        return _Anchors(*map(np.concatenate, zip(*batches)))

    def core_keys(self, block: Block) -> Keys:
        return (self.anchors(block.texts).cores,)


def _string_hashes(data: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hash every sliding window of ``length`` bytes."""
    if len(data) < length:
        return np.zeros(0, np.uint64)
    salt = arrays.mix64(np.array([seed + 1], np.uint64))
    if length < 8:
        return window_hashes(arrays.mix64(data + salt), length)
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    return arrays.reduce_windows(
        arrays.combine, arrays.mix64(uint64_view + salt), length, reached=8
    )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the leftmost argmin of each window of ``width`` hashes, using the upper 32 bits."""
    packed = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    return (
        arrays.reduce_windows(np.minimum, packed, width)
        .astype(np.uint32)
        .astype(np.int64)
    )


def _extract_contexts(
    block: Block, sampler: _AnchorSampler, n_buckets: int
) -> pa.Table:
    """Extract the bytes around each candidate anchor. Identical contexts are shuffled as one row."""
    data = block.texts.data
    anchors = sampler.anchors(block.texts)
    counts = sampler.census.counts(block, (anchors.cores,))
    candidates = np.flatnonzero(counts > 1)
    is_hot = counts == sampler.census.cap
    salted_keys = anchors.cores.view(np.int64) + is_hot * (
        block.number + anchors.positions
    )
    tables = []
    for batch in np.array_split(candidates, len(candidates) // SUFFIXES_PER_BATCH + 1):
        starts = anchors.starts[batch]
        sizes = anchors.ends[batch] - anchors.starts[batch]
        rows, valid_mask = _rows(data, starts, sizes, sampler.length + sampler.slack)
        contexts = arrays.to_binary_array(
            rows[valid_mask], arrays.sizes_to_offsets(sizes)
        ).dictionary_encode()
        context_ids = contexts.indices.to_numpy()
        anchor_indices = batch[np.argsort(context_ids)]
        offsets = arrays.sizes_to_offsets(np.bincount(context_ids))
        first_indices = anchor_indices[offsets[:-1]]
        columns = {
            "block": np.full(len(first_indices), block.number),
            "bucket": salted_keys[first_indices] % n_buckets,
            "anchors": arrays.to_list_array(
                anchors.positions[anchor_indices].astype(np.int32), offsets
            ),
            "before": (
                anchors.positions[first_indices] - anchors.starts[first_indices]
            ).astype(np.int32),
            "text": contexts.dictionary,
            "crowded": is_hot[first_indices],
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _rows(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return slices of ``data`` as rows zero-padded to a multiple of 8 bytes, and a validity mask."""
    width = 8 * (max_size // 8 + 1)
    valid_mask = np.arange(width) < sizes[:, None]
    rows = sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)[
        starts
    ]
    rows *= valid_mask
    return rows, valid_mask


def _find_repeats_by_sorting(bucket: pa.Table, sampler: _AnchorSampler) -> pa.Table:
    """Return messages with the byte range of the duplicate windows around each anchor in a bucket."""
    data, offsets = arrays.from_binary_array(bucket["text"], np.uint8)
    prefix_lengths = bucket["before"].to_numpy().astype(np.int64)
    positions = offsets[:-1] + prefix_lengths
    suffix_lengths = np.diff(offsets) - prefix_lengths
    anchor_counts = pc.list_value_length(bucket["anchors"]).to_numpy()
    forward = sort_suffixes(_rows(data, positions, suffix_lengths, sampler.length)[0])
    backward = sort_suffixes(
        _rows(data[::-1], len(data) - positions, prefix_lengths, sampler.slack)[0]
    )

    first_starts, last_starts = np.full((2, len(positions)), -1)
    for shift in range(sampler.slack + 1):
        candidates = np.flatnonzero(
            (prefix_lengths >= shift) & (suffix_lengths >= sampler.length - shift)
        )
        prefix_ids = _lcp_interval_ids(*backward, shift)
        suffix_ids = _lcp_interval_ids(*forward, sampler.length - shift)
        has_match = pd.Index(
            prefix_ids[candidates] * (len(positions) + 1) + suffix_ids[candidates]
        ).duplicated(keep=False)
        duplicates = candidates[has_match | (anchor_counts[candidates] > 1)]
        first_starts[duplicates] = prefix_lengths[duplicates] - shift
        last_starts[duplicates] = np.maximum(
            last_starts[duplicates], first_starts[duplicates]
        )
    return _build_range_messages(bucket, first_starts, last_starts + sampler.length)


def _find_repeats_by_counting(contexts: Blocks, length: int) -> DataFrame:
    """Return duplicate-range messages for hot anchors by counting all their window fingerprints."""

    def count_windows(block: Block) -> np.ndarray:
        return np.diff(block.texts.offsets) - length + 1

    def hash_windows(block: Block) -> Keys:
        starts = arrays.concat_ranges(block.texts.offsets[:-1], count_windows(block))
        return tuple(
            _string_hashes(block.texts.data, length, seed)[starts] for seed in (1, 2)
        )

    def find_ranges(block: Block) -> pa.Table:
        anchor_counts = np.repeat(
            block.rows["anchors"].value_lengths().to_numpy(), count_windows(block)
        )
        is_duplicate = (HOT_WINDOW_COUNTER.counts(block, hash_windows(block)) > 1) | (
            anchor_counts > 1
        )
        starts = arrays.concat_ranges(0, count_windows(block))
        row_offsets = arrays.sizes_to_offsets(count_windows(block))[:-1]
        first_starts = np.minimum.reduceat(
            np.where(is_duplicate, starts, length), row_offsets
        )
        last_starts = np.maximum.reduceat(
            np.where(is_duplicate, starts, -1), row_offsets
        )
        return _build_range_messages(
            pa.table(block.rows),
            np.minimum(first_starts, last_starts),
            last_starts + length,
        )

    counted_blocks, _ = count_keys(
        contexts, HOT_WINDOW_COUNTER, hash_windows, contexts.n_bytes
    )
    return counted_blocks.map(find_ranges, MESSAGE_SCHEMA)


def _build_range_messages(
    contexts: pa.Table, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Build per-block messages with each context's duplicate range. A negative start means none.

    All windows of an anchor overlap, so its first and last duplicate windows bound a single range.
    """
    anchors = contexts["anchors"].combine_chunks()
    row_indices = pc.list_parent_indices(anchors).to_numpy()
    context_starts = (
        anchors.flatten().to_numpy() - contexts["before"].to_numpy()[row_indices]
    )
    ranges = np.column_stack(
        [context_starts + starts[row_indices], context_starts + ends[row_indices]]
    ).astype(np.uint32)
    block_ids = contexts["block"].to_numpy()[row_indices]
    duplicates = np.flatnonzero(starts[row_indices] >= 0)
    duplicates = duplicates[np.argsort(block_ids[duplicates])]
    unique_block_ids, range_counts = arrays.value_counts(block_ids[duplicates])
    payloads = arrays.to_binary_array(
        ranges[duplicates].ravel(), arrays.sizes_to_offsets(2 * range_counts)
    )
    return pa.table(
        {
            "block": unique_block_ids,
            "bucket": np.zeros_like(unique_block_ids),
            "note": payloads,
        }
    )


def _lcp_interval_ids(order: np.ndarray, lcp: np.ndarray, depth: int) -> np.ndarray:
    """Assign each suffix an ID shared by all suffixes with the same first ``depth`` bytes."""
    interval_ids = np.empty(len(order), np.int64)
    interval_ids[order] = np.cumsum(lcp < depth)
    return interval_ids


def _remove_repeated_spans(block: Block) -> NewColumns:
    texts = block.texts
    ranges = block.note(REPEATED_RANGES, np.uint32).astype(np.int64)
    is_duplicate = arrays.coverage_mask(ranges[0::2], ranges[1::2], len(texts.data))
    starts, ends = arrays.find_true_runs(is_duplicate, texts.offsets)
    deduplicated = texts.without(starts, ends)
    sizes = np.diff(texts.offsets)
    return [
        sizes,
        sizes - np.diff(deduplicated.offsets),
        texts.spans(starts, ends),
        deduplicated.column(),
    ]
