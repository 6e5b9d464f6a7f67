"""Remove duplicate word sequences from a corpus using prefix doubling.

A window can be a duplicate only if both of its halves are. Short windows are therefore counted
across the corpus first, and a window of twice the length is counted only where two duplicate
windows are adjacent (Karp, Miller and Rosenberg, "Rapid identification of repeated patterns in
strings, trees and arrays", 1972).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formwright.llm import arrays
from formwright.llm.blocks import BLOCK_BYTES, Block, Blocks
from formwright.llm.census import KeyCounter, Keys, count_keys
from formwright.llm.frames import NewColumns
from formwright.llm.text import BYTES_PER_WORD, SPANS_TYPE, Words, window_hashes


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    first_length: int = 9,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Returns each row with deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (byte ranges in the original). Words are split on ASCII whitespace and compared
    exactly. All occurrences are removed, including overlapping ones within a document. Each removed
    span includes its trailing whitespace; the rest of the text is unchanged.

    Window lengths double from ``first_length``; the last step overlaps its halves to reach ``window``.
    The result does not depend on ``first_length``, but nearly all short windows are duplicates, so a
    smaller value only adds shuffles. The last level compares fingerprints of more than 96 bits.

    Null text stays null and, like empty text, has no words. Texts are never truncated. Each row is a
    separate document, so duplicate rows produce duplicate windows. Other columns, including nulls,
    pass through unless a new one has the same name.
    """
    if min(window, first_length) < 1:
        raise ValueError("a window has at least one word")
    lengths = [min(first_length, window)]
    while lengths[-1] < window:
        lengths.append(min(2 * lengths[-1], window))

    blocks = Blocks.of(docs, block_bytes)
    n_candidates = blocks.n_bytes // BYTES_PER_WORD
    for level, length in enumerate(lengths, start=1):
        key_fn = partial(_candidate_keys, lengths=lengths[:level], window=window)
        blocks, n_candidates = count_keys(
            blocks, _window_counter(length), key_fn, n_candidates
        )
        if not n_candidates:
            break
    return blocks.annotate(
        partial(_remove_repeated_spans, lengths=lengths[:level], window=window),
        f"text string, n_words long, n_removed long, removed_spans {SPANS_TYPE}",
    )


def _window_counter(length: int) -> KeyCounter:
    return KeyCounter(f"windows of {length}", cap=2)


def _candidate_windows(
    block: Block, words: Words, lengths: Sequence[int], window: int
) -> tuple[np.ndarray, Keys]:
    """Return start indices and keys of the ``lengths[-1]``-word windows not pruned at earlier levels."""
    starts = words.window_starts(lengths[0])
    word_hashes = words.hashes()
    hashes = window_hashes(word_hashes, lengths[0])[starts]
    for length, next_length in pairwise(lengths):
        is_duplicate = _window_counter(length).counts(block, (hashes,)) > 1
        starts = starts[is_duplicate]
        hashes = hashes[is_duplicate]
        step = next_length - length
        # Windows between the two halves are inside the longer window, so they must be duplicates too.
        left = np.flatnonzero(starts[step:] - starts[:-step] == step)
        starts = starts[left]
        hashes = arrays.combine(hashes[left], hashes[left + step])
        if length == 1:
            within_document = np.isin(starts, words.window_starts(next_length))
            starts = starts[within_document]
            hashes = hashes[within_document]
    if lengths[-1] < window:
        return starts, (hashes,)
    return starts, (hashes, window_hashes(~word_hashes, window)[starts])


def _candidate_keys(block: Block, lengths: Sequence[int], window: int) -> Keys:
    return _candidate_windows(block, block.texts.words(), lengths, window)[1]


def _remove_repeated_spans(
    block: Block, lengths: Sequence[int], window: int
) -> NewColumns:
    texts = block.texts
    words = texts.words()
    starts, keys = _candidate_windows(block, words, lengths, window)
    starts = starts[_window_counter(lengths[-1]).counts(block, keys) > 1]
    is_removed = arrays.coverage_mask(starts, starts + window, len(words))

    run_starts, run_ends = arrays.find_true_runs(is_removed, words.offsets)
    text_ends = texts.offsets[np.searchsorted(words.offsets, run_starts, "right")]
    span_starts = words.starts[run_starts]
    span_ends = np.minimum(
        np.append(words.starts, len(texts.data))[run_ends], text_ends
    )
    deduplicated = texts.without(span_starts, span_ends).column().view(pa.string())
    is_null = block.rows["text"].is_null().to_numpy(zero_copy_only=False)
    return [
        deduplicated.take(pa.array(np.arange(len(deduplicated)), mask=is_null)),
        words.counts,
        arrays.segment_sums(is_removed, words.offsets),
        texts.spans(span_starts, span_ends),
    ]
