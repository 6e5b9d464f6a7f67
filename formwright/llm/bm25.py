"""A BM25 inverted index that is searched with block-max WAND (Ding and Suel, "Faster top-k document
retrieval using block-max indexes", 2011).

Scores are normalized by each entry's score against itself, so a single threshold applies to short
and long entries alike. A search returns all entries that meet the threshold.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from formwright.llm import arrays

# Standard BM25 parameters for term frequency saturation and length normalization.
K1 = 1.2
B = 0.75

POSTINGS_PER_BLOCK = 32


@dataclass(frozen=True)
class CorpusStats:
    """Entry count, mean entry length and document frequency by term hash (``spread``)."""

    n_entries: int
    mean_length: float
    spread: pd.Series


def compute_term_scores(
    terms: np.ndarray, offsets: np.ndarray, stats: CorpusStats | None = None
) -> np.ndarray:
    """Return, for each term occurrence, the normalized BM25 score of that term in its entry.

    ``stats`` describes the full corpus. By default it is computed from the given entries alone.
    """
    lengths = np.diff(offsets)
    entry_ids = arrays.segment_ids(offsets)
    term_ids, unique_terms = pd.factorize(terms)
    unique_idx, posting_ids = arrays.factorize_rows(term_ids * len(lengths) + entry_ids)
    posting_terms = term_ids[unique_idx]
    posting_entries = entry_ids[unique_idx]
    tf = np.bincount(posting_ids)

    if stats is None:
        stats = CorpusStats(
            len(lengths),
            lengths.mean(),
            pd.Series(np.bincount(posting_terms), unique_terms),
        )
    doc_freq = stats.spread.loc[unique_terms].to_numpy()
    idf = np.log1p((stats.n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = K1 * (1 - B + B * lengths / stats.mean_length)
    scores = idf[posting_terms] * tf * (K1 + 1) / (tf + length_norm[posting_entries])
    return (scores / np.bincount(posting_entries, scores)[posting_entries])[posting_ids]


@dataclass(frozen=True)
class Bm25Index:
    """An inverted index where term ``t`` has the posting list ``offsets[t]:offsets[t + 1]``.

    Lists are sorted by entry id. Each posting stores its score, plus the maximum score and last
    entry id of its block.
    """

    terms: pd.Index
    offsets: np.ndarray
    term_max: np.ndarray
    entries: np.ndarray
    scores: np.ndarray
    block_max: np.ndarray
    block_last: np.ndarray

    @classmethod
    def of(
        cls, terms: np.ndarray, offsets: np.ndarray, scores: np.ndarray | None = None
    ) -> Bm25Index:
        """Build an index from a non-empty array of term hashes with one segment per entry.

        ``scores`` overrides the default scores from ``compute_term_scores``.
        """
        term_ids, unique_terms = pd.factorize(terms)
        entry_ids = arrays.segment_ids(offsets)
        unique_idx, _ = arrays.factorize_rows(term_ids * len(offsets) + entry_ids)
        scores = (compute_term_scores(terms, offsets) if scores is None else scores)[
            unique_idx
        ]
        posting_entries = entry_ids[unique_idx]
        doc_freq = np.bincount(term_ids[unique_idx])

        posting_offsets = arrays.sizes_to_offsets(doc_freq)
        block_starts = np.flatnonzero(
            arrays.concat_ranges(0, doc_freq) % POSTINGS_PER_BLOCK == 0
        )
        block_sizes = np.diff(block_starts, append=len(posting_entries))
        return cls(
            terms=pd.Index(unique_terms),
            offsets=posting_offsets,
            term_max=np.maximum.reduceat(scores, posting_offsets[:-1]),
            entries=posting_entries,
            scores=scores,
            block_max=np.repeat(np.maximum.reduceat(scores, block_starts), block_sizes),
            block_last=np.repeat(
                posting_entries[block_starts + block_sizes - 1], block_sizes
            ),
        )

    def search_all(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, entry_id, score)`` for queries given as (query id, term id) pairs.

        WAND's first step is vectorized across queries and prunes most of them: their terms' maximum
        scores sum to less than the threshold, so they have no pivot.
        """
        query_ids, term_ids = np.divmod(
            arrays.value_counts(query_ids * len(self.terms) + term_ids)[0],
            len(self.terms),
        )
        offsets = np.append(
            np.flatnonzero(arrays.change_mask(query_ids)), len(query_ids)
        )
        for i in np.flatnonzero(
            arrays.segment_sums(self.term_max[term_ids], offsets) >= threshold
        ):
            for entry_id, score in self.search(
                term_ids[offsets[i] : offsets[i + 1]], threshold
            ):
                yield int(query_ids[offsets[i]]), entry_id, score

    def search(
        self, term_ids: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, float]]:
        """Yield ``(entry_id, score)`` for entries meeting ``threshold``. Term ids must be unique."""
        entries = memoryview(self.entries)
        scores = memoryview(self.scores)
        block_max = memoryview(self.block_max)
        block_last = memoryview(self.block_last)
        bounds = (
            self.offsets[term_ids],
            self.offsets[term_ids + 1],
            self.term_max[term_ids],
        )
        cursors = [
            _PostingCursor(*state)
            for state in zip(*(values.tolist() for values in bounds))
        ]
        while cursors := sorted(
            (c for c in cursors if c.at < c.end), key=lambda c: entries[c.at]
        ):
            upper_bound = 0.0
            for cursor in cursors:
                if (upper_bound := upper_bound + cursor.best) >= threshold:
                    pivot = entries[cursor.at]
                    break
            else:
                return

            leading = [cursor for cursor in cursors if entries[cursor.at] <= pivot]
            for cursor in leading:
                cursor.at = bisect_left(entries, pivot, cursor.at, cursor.end)
            positions = [cursor.at for cursor in leading if cursor.at < cursor.end]
            if sum(block_max[pos] for pos in positions) >= threshold:
                if (
                    score := sum(
                        scores[pos] for pos in positions if entries[pos] == pivot
                    )
                ) >= threshold:
                    yield pivot, score
                target = pivot + 1
            else:
                # The upper bound cannot rise until a block ends or the next cursor is reached.
                next_entries = [
                    entries[cursor.at]
                    for cursor in cursors[len(leading) : len(leading) + 1]
                ]
                target = min([block_last[pos] + 1 for pos in positions] + next_entries)
            for cursor in leading:
                cursor.at = bisect_left(entries, target, cursor.at, cursor.end)


@dataclass
class _PostingCursor:
    at: int
    end: int
    best: float
