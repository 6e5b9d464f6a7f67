"""Detect training documents contaminated with test items.

Items are indexed with BM25. Each document passage is run as a query, retrieving all items that
score above a threshold. Each candidate is then verified by the n-gram overlap of its question and
answer with the document. Case and punctuation are ignored throughout.

Index terms are word n-grams, since unigrams would make every passage scan the posting lists of
common words. Passages overlap by half, and long items are indexed in segments of half a passage, so
every leaked segment is fully contained in some passage. Segments also overlap, and each one's
threshold is capped at the score of its lowest-scoring ``long_run``-word n-gram, so an n-gram that
counts as a leak on its own is retrieved regardless of position.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from formwright.llm import arrays
from formwright.llm.bm25 import Bm25Index, CorpusStats, compute_term_scores
from formwright.llm.frames import (
    NewColumns,
    annotate,
    row_key,
    stage,
    stage_with_metrics,
)
from formwright.llm.text import Words, tokenize_normalized, window_hashes
from formwright.operators.relational import union_all

CHUNK_WORDS = 64
INDEX_BYTES = 4 * 2**20

# Floating-point scores can sum to slightly less when added in a different order.
_ROUNDING_MARGIN = 1 + 1e-9

_EVIDENCE_SCHEMA = (
    "score: double, question_overlap: double, answer_overlap: double, leaked: boolean"
)

# Returns a document's sorted n-gram hashes for a given n.
NgramHasher = Callable[[int], np.ndarray]


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for candidate retrieval and leak verification.

    A passage retrieves an item segment if its normalized score over ``term_words``-word n-grams
    reaches ``min_score``. An item word is *matched* if it is part of a ``run_words``-word n-gram
    found in the document; a shorter question or answer must match in full. An item has leaked if
    both question and answer reach ``min_overlap``, or if a ``long_run``-word n-gram matches. The
    overlap test also requires ``min_words`` matched words to rule out chance matches. A leak of
    ``long_run`` words is retrieved even if it scores below ``min_score``.
    """

    term_words: int = 3
    min_score: float = 0.12
    run_words: int = 4
    min_overlap: float = 0.5
    long_run: int = 13
    min_words: int = 8

    @property
    def run_terms(self) -> int:
        """Consecutive terms that guarantee retrieval. Every ``long_run`` match has this many."""
        return min(max(self.long_run - self.term_words + 1, 1), CHUNK_WORDS // 2)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return ``doc_id, item_id, score, question_overlap, answer_overlap, leaked`` per candidate.

    ``items`` must have ``item_id``, ``question`` and ``answer``. Items are indexed in shards of
    about ``index_bytes``, and the documents are scanned once per shard. Term statistics are global,
    so sharding does not affect the result. A question or answer that is null or has no words counts
    as fully matched; an item with no words in either is never retrieved.
    """
    return (
        _find_matches(docs, items, rule, index_bytes)
        .select("key.doc_id", "*")
        .drop("key")
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the highest-overlap leak's evidence per row.

    Ties go to the smaller ``item_id``. Null or empty text is not flagged, and long text is never
    truncated. Null ids are treated like any other id. Duplicate documents each get an output row,
    while duplicate items count once. Other columns of either table are ignored.
    """
    evidence_cols = ["question_overlap", "answer_overlap", "score"]
    sort_key = struct(
        -(col("question_overlap") + col("answer_overlap")), "item_id", *evidence_cols
    )
    leaks_df = _find_matches(docs, items, rule, INDEX_BYTES).where("leaked")
    summary_df = leaks_df.groupBy("key").agg(
        F.count("*").alias("n_items"), F.min(sort_key).alias("worst")
    )
    return (
        docs.select(row_key(docs).alias("key"))
        .join(summary_df, "key", "left")
        .select(
            "key.doc_id",
            col("worst").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "worst.item_id",
            *(
                coalesce(f"worst.{name}", lit(0.0)).alias(name)
                for name in evidence_cols
            ),
        )
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    leaks_df = (
        _find_matches(docs, items, rule, INDEX_BYTES).where("leaked").select("key")
    )
    keyed_df = docs.select(row_key(docs).alias("key"), struct("*").alias("row"))
    return keyed_df.join(leaks_df, "key", "anti").select("row.*")


def _find_matches(
    docs: DataFrame, items: DataFrame, rule: LeakRule, index_bytes: int
) -> DataFrame:
    texts_df = docs.select(row_key(docs).alias("key"), "text")
    items = items.select("item_id", "question", "answer").fillna(
        "", ["question", "answer"]
    )
    items, metrics = stage_with_metrics(
        items.distinct().withColumn("item", monotonically_increasing_id()),
        size="sum(octet_length(question) + octet_length(answer) + 8)",
    )
    n_shards = max(1, math.ceil(metrics["size"] / index_bytes))
    shard_id = pmod(xxhash64("item_id", "question", "answer"), lit(n_shards))
    shard_hits = []
    for searcher in _build_searchers(
        items.withColumn("shard", shard_id).drop("item_id"), n_shards, rule
    ):
        hits_df = annotate(
            texts_df,
            "text",
            searcher,
            f"hits array<struct<item: long, {_EVIDENCE_SCHEMA}>>",
        )
        shard_hits.append(stage(hits_df.select("key", inline("hits"))))
    matches_df = (
        union_all(shard_hits).distinct().join(items.select("item", "item_id"), "item")
    )
    return matches_df.select("key", "item_id", *shard_hits[0].columns[2:])


def _build_searchers(
    items: DataFrame, n_shards: int, rule: LeakRule
) -> Iterator[_ShardSearcher]:
    """Yield one searcher per item ``shard``, using term statistics computed over all items."""

    def segment_batch(column: pa.Array) -> NewColumns:
        terms, offsets, n_segments = _build_segments(tokenize_normalized(column), rule)
        segments = arrays.to_list_array(terms.view(np.int64), offsets)
        return [arrays.to_list_array(segments, arrays.sizes_to_offsets(n_segments))]

    texts_df = items.select("shard", concat_ws(" ", "question", "answer").alias("text"))
    texts_df = annotate(texts_df, "text", segment_batch, "pieces array<array<long>>")
    segments_df, metrics = stage_with_metrics(
        texts_df.select("shard", explode("pieces").alias("terms")),
        n_entries="count(*)",
        mean_length="avg(size(terms))",
    )
    postings_df = segments_df.select(
        "shard", explode(array_distinct("terms")).alias("term")
    )
    counts_df = stage(postings_df.groupBy("term").count())
    counts_df = stage(postings_df.distinct().join(counts_df, "term"))
    for shard in range(n_shards):
        in_shard = col("shard") == shard
        shard_counts = counts_df.where(in_shard).toArrow()
        doc_freq = pd.Series(
            shard_counts["count"].to_numpy(),
            shard_counts["term"].to_numpy().view(np.uint64),
        )
        yield _ShardSearcher(
            items.where(in_shard).toArrow(),
            rule,
            CorpusStats(**metrics, spread=doc_freq),
        )


class _ShardSearcher:
    """A callable that searches the index of one item shard and returns the hits for each text."""

    def __init__(self, items: pa.Table, rule: LeakRule, stats: CorpusStats):
        self.rule = rule
        self.numbers = items["item"].to_numpy()
        self.question_words = tokenize_normalized(items["question"]).counts
        words = tokenize_normalized(
            pc.binary_join_element_wise(items["question"], items["answer"], " ")
        )
        self.hashes = words.hashes()
        self.offsets = words.offsets

        terms, segment_offsets, n_segments = _build_segments(words, rule)
        self.item_of = np.repeat(np.arange(len(n_segments)), n_segments)
        self.index = None
        if len(terms):
            scores = compute_term_scores(terms, segment_offsets, stats)
            # Search uses a single threshold, so boost the scores of segments that need a lower one.
            min_scores = _min_ngram_scores(
                terms, segment_offsets, scores, rule.run_terms
            )
            self.boosts = np.maximum(rule.min_score * _ROUNDING_MARGIN / min_scores, 1)
            self.index = Bm25Index.of(
                terms,
                segment_offsets,
                scores * self.boosts[arrays.segment_ids(segment_offsets)],
            )

    def __call__(self, column: pa.Array) -> NewColumns:
        hits = [[] for _ in range(len(column))]
        if self.index is None:
            return [hits]
        words = tokenize_normalized(column)
        hashes = words.hashes()
        starts = words.window_starts(self.rule.term_words)
        term_ids = self.index.terms.get_indexer(
            window_hashes(hashes, self.rule.term_words)[starts]
        )
        starts = starts[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]

        # A passage id packs the row index and the chunk index. Each term belongs to two passages.
        rows = words.offsets.searchsorted(starts, "right") - 1
        passage_ids = rows << 26 | (starts - words.offsets[rows]) // CHUNK_WORDS
        passage_ids = np.append(passage_ids, passage_ids + 1)
        term_ids = np.append(term_ids, term_ids)
        max_scores: dict[tuple[int, int], float] = {}
        for passage_id, segment_id, score in self.index.search_all(
            passage_ids, term_ids, self.rule.min_score
        ):
            pair = passage_id >> 26, self.item_of[segment_id]
            max_scores[pair] = max(
                score / self.boosts[segment_id], max_scores.get(pair, 0)
            )

        @lru_cache(maxsize=8)
        def hash_ngrams(row: int, length: int) -> np.ndarray:
            row_hashes = hashes[words.offsets[row] : words.offsets[row + 1]]
            return np.sort(window_hashes(row_hashes, length))

        for (row, item), score in max_scores.items():
            *overlaps, leaked = self._verify(item, partial(hash_ngrams, row))
            if leaked or score >= self.rule.min_score:
                hits[row].append(
                    (self.numbers[item], round(float(score), 9), *overlaps, leaked)
                )
        return [hits]

    def _verify(self, item: int, doc_ngrams: NgramHasher) -> tuple[float, float, bool]:
        """Return the question and answer overlap ratios, and whether the item has leaked."""
        rule = self.rule
        word_hashes = self.hashes[self.offsets[item] : self.offsets[item + 1]]
        parts = np.split(word_hashes, [self.question_words[item]])
        match_counts = [
            _count_matched_words(part, doc_ngrams, min(rule.run_words, len(part)))
            for part in parts
        ]
        overlaps = [
            count / len(part) if len(part) else 1.0
            for count, part in zip(match_counts, parts)
        ]
        meets_overlap = (
            min(overlaps) >= rule.min_overlap and sum(match_counts) >= rule.min_words
        )
        return (
            *overlaps,
            meets_overlap
            or _count_matched_words(word_hashes, doc_ngrams, rule.long_run) > 0,
        )


def _build_segments(
    words: Words, rule: LeakRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split items into overlapping segments. Return their terms, offsets and count per item."""
    terms = window_hashes(words.hashes(), rule.term_words)
    n_terms = np.maximum(words.counts - rule.term_words + 1, 0)
    overlap = rule.run_terms - 1
    n_windows = np.maximum(n_terms - overlap, n_terms > 0)
    n_segments = -(-n_windows // (CHUNK_WORDS - overlap))
    item = np.repeat(np.arange(len(n_terms)), n_segments)
    segment_idx = arrays.concat_ranges(0, n_segments)
    starts = segment_idx * n_windows[item] // n_segments[item]
    ends = np.minimum(
        (segment_idx + 1) * n_windows[item] // n_segments[item] + overlap, n_terms[item]
    )
    positions = arrays.concat_ranges(words.offsets[item] + starts, ends - starts)
    return terms[positions], arrays.sizes_to_offsets(ends - starts), n_segments


def _min_ngram_scores(
    terms: np.ndarray, offsets: np.ndarray, scores: np.ndarray, length: int
) -> np.ndarray:
    """Return each segment's minimum score over ``length``-term windows, or inf if too short."""
    n_windows = np.maximum(np.diff(offsets) - length + 1, 0)
    starts = arrays.concat_ranges(offsets[:-1], n_windows)
    totals = np.zeros(len(starts))
    is_first_occurrence = np.ones(len(terms), bool)
    for step in range(1, length + 1):
        totals += (scores * is_first_occurrence)[starts + step - 1]
        # Score duplicate terms only once per window.
        is_first_occurrence[step:] &= terms[step:] != terms[:-step]
    min_scores = np.full(len(n_windows), np.inf)
    np.minimum.at(min_scores, np.repeat(np.arange(len(n_windows)), n_windows), totals)
    return min_scores


def _count_matched_words(
    word_hashes: np.ndarray, doc_ngrams: NgramHasher, length: int
) -> int:
    """Count the words covered by a ``length``-word n-gram that also occurs in the document."""
    item_hashes = window_hashes(word_hashes, length)
    doc_hashes = doc_ngrams(length)
    starts = np.flatnonzero(
        doc_hashes.searchsorted(item_hashes, "right")
        > doc_hashes.searchsorted(item_hashes)
    )
    return int(arrays.coverage_mask(starts, starts + length, len(word_hashes)).sum())
