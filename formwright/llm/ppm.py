"""Score documents with prediction by partial matching (Cleary and Witten, "Data compression using
adaptive coding and partial string matching", 1984), using a word unigram model as the baseline.

Each byte is predicted from the longest context seen in training. If it never followed that context,
the model adds an escape cost and backs off to the next shorter one, excluding bytes already ruled
out. Escape probabilities use method D (Howard, 1993): each new symbol adds half an escape count.

The context trie is stored as an edge table and a node table. Both models grow with the corpus and
are never pruned, collected or broadcast: each text block looks up only the keys it needs.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lag, lit

from formwright.llm import arrays
from formwright.llm.blocks import BLOCK_BYTES, Block, Blocks
from formwright.llm.census import Lookup, look_up
from formwright.llm.frames import NewColumns, stage, stage_with_metrics
from formwright.llm.text import BYTES_PER_WORD, Words
from formwright.sources.scratch import short_lived_tables

# This byte never occurs in UTF-8, so it serves as both context padding and the end-of-text symbol.
BOUNDARY = 0xFF
N_SYMBOLS = 256
MAX_ORDER = 6

WORD_COUNTS = Lookup("word counts", np.int64)
CODE_LENGTHS = Lookup("code lengths", np.float32)

# A flat array of units (word hashes or byte n-grams), and each text's offset into it.
Units = tuple[np.ndarray, np.ndarray]


def score_documents(
    docs: DataFrame, is_training: Column, order: int = 4, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score every row.

    Each text is tokenized into ASCII-lowercased words, followed by one end token. Returns
    ``doc_id``, ``is_training`` and

    - ``n_tokens``, ``n_known`` (in-vocabulary tokens) and ``train_tokens`` (total training tokens);
    - ``base_score``, the log10 probability under a word unigram model with add-0.5 smoothing;
    - ``score``, the log10 probability of its ``n_symbols`` bytes under PPM of the given ``order``.

    Null text is treated as empty and has only the end token. Texts are never truncated. A null
    condition is treated as false, null ids pass through, and duplicate rows are counted separately.
    With no training rows, the symbol distribution is uniform. Other columns are ignored.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    flagged_docs = docs.select(
        "doc_id", "text", coalesce(is_training, lit(False)).alias("is_training")
    )
    ngram_fn = partial(_ngram_units, order=order)
    with short_lived_tables(docs.sparkSession):
        blocks = Blocks.of(flagged_docs, block_bytes)
        word_counts, word_metrics = stage_with_metrics(
            _count_units(blocks, _word_units)
            .where("count > 0")
            .selectExpr("unit AS key", "count AS value"),
            size="count(*)",
            tokens="sum(value)",
        )
        ngram_counts, ngram_metrics = stage_with_metrics(
            _count_units(blocks, ngram_fn),
            size="count(*)",
            ends=f"sum(IF(unit & 255 = {BOUNDARY}, count, 0))",
        )
        n_texts = ngram_metrics["ends"]
        n_keys = blocks.n_bytes // BYTES_PER_WORD
        enriched_blocks = blocks
        for lookup, units_of, table, n_rows in (
            (WORD_COUNTS, _word_units, word_counts, word_metrics["size"]),
            (
                CODE_LENGTHS,
                ngram_fn,
                stage(code_lengths(ngram_counts, order)),
                ngram_metrics["size"],
            ),
        ):
            key_fn = partial(_unit_keys, units_of=units_of)
            lookup_results = look_up(blocks, lookup, key_fn, n_keys, table, n_rows)
            enriched_blocks = enriched_blocks.with_notes(lookup.topic, lookup_results)

        score_fn = partial(
            _score_block,
            order=order,
            n_texts=n_texts,
            n_tokens=word_metrics["tokens"] + n_texts,
            n_distinct=word_metrics["size"] + (n_texts > 0),
        )
        score_schema = "n_tokens long, n_known long, train_tokens long, base_score double, score double"
        scored = enriched_blocks.annotate(score_fn, f"{score_schema}, n_symbols long")
        return stage(scored.drop("text"), lasting=True)


def code_lengths(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Return each n-gram as ``key`` and the base-10 code length of its last byte as ``value``.

    ``ngram_counts`` has ``unit``, a context and its next byte packed into a big-endian integer, and
    ``count``, its training frequency. Dropping a context's oldest byte gives its parent in the trie.
    """
    contexts = ngram_counts.selectExpr(
        "unit", "count", f"explode(sequence(0, {order})) AS depth"
    ).selectExpr(
        "*",
        f"{_last_bytes('shiftright(unit, 8)', 'depth')} AS context",
        "unit & 255 AS symbol",
    )
    edges = contexts.where("count > 0").groupBy("depth", "context", "symbol")
    edges = stage(edges.agg(F.sum("count").alias("seen")))

    # Escaping from a node excludes all of its symbols, so their counts in the parent are excluded too.
    parent_expr = f"{_last_bytes('context', 'greatest(depth - 1, 0)')} AS parent"
    parent_edges = edges.selectExpr(
        "depth + 1 AS depth", "context AS parent", "symbol", "seen AS above"
    )
    nodes = stage(
        edges.selectExpr("*", parent_expr)
        .join(parent_edges, ["depth", "parent", "symbol"], "left")
        .groupBy("depth", "context")
        .agg(
            F.sum("seen").alias("total"),
            count("*").alias("kinds"),
            F.sum("above").alias("above"),
        )
    )

    backoff_window = Window.partitionBy("unit").orderBy(desc("depth"))
    backoff_steps = (
        contexts.where("count = 0")
        .join(nodes, ["depth", "context"], "left")
        .join(edges, ["depth", "context", "symbol"], "left")
        .fillna(0)
        .withColumns(
            {
                "reached": lag("seen", default=0).over(backoff_window) == 0,
                "open_total": col("total")
                - lag("above", default=0).over(backoff_window),
                "open_kinds": col("kinds")
                - lag("kinds", default=0).over(backoff_window),
            }
        )
    )
    cost_expr = f"""CASE WHEN seen > 0 THEN -log10((seen - 0.5D) / open_total)
                    WHEN open_kinds > 0 THEN -log10(0.5D * open_kinds / open_total) ELSE 0 END
               + IF(seen = 0 AND depth = 0, log10({N_SYMBOLS} - kinds), 0)"""
    unseen_ngrams = (
        backoff_steps.where("reached").groupBy("unit").agg(F.sum(expr(cost_expr)))
    )
    seen_ngrams = contexts.where(f"count > 0 AND depth = {order}").join(
        nodes, ["depth", "context"]
    )
    seen_ngrams = seen_ngrams.selectExpr("unit", "-log10((count - 0.5D) / total)")
    return seen_ngrams.union(unseen_ngrams).toDF("key", "value")


def _last_bytes(value_expr: str, n_bytes_expr: str) -> str:
    return f"({value_expr} & (shiftleft(1L, 8 * {n_bytes_expr}) - 1))"


def _word_units(words: Words) -> Units:
    return words.hashes(), words.offsets


def _ngram_units(words: Words, order: int) -> Units:
    """Pack each symbol with its ``order`` preceding symbols. Each word is followed by one space."""
    normalized = words.spaced()
    sizes = np.diff(normalized.offsets) + 1
    ends = np.cumsum(sizes + 7)
    symbols = np.full(ends[-1], BOUNDARY, np.uint8)
    is_text = arrays.coverage_mask(ends - sizes, ends - 1, len(symbols))
    symbols[is_text] = normalized.data.clip(max=BOUNDARY - 1)
    byte_windows = np.ndarray(len(symbols) - 7, ">u8", symbols, strides=(1,))
    ngrams = byte_windows[
        arrays.coverage_mask(ends - sizes, ends, len(symbols))[7:]
    ].astype(np.uint64)
    ngrams &= np.uint64(N_SYMBOLS ** (order + 1) - 1)
    return ngrams, arrays.sizes_to_offsets(sizes)


def _unit_keys(block: Block, units_of: Callable[[Words], Units]) -> np.ndarray:
    return units_of(block.texts.lowered().words())[0]


def _count_units(blocks: Blocks, units_of: Callable[[Words], Units]) -> DataFrame:
    """Return each distinct ``unit`` in the corpus with its training ``count``, which may be zero."""

    def count_block(block: Block) -> pa.Table:
        units, offsets = units_of(block.texts.lowered().words())
        is_training = block.rows["is_training"].to_numpy(zero_copy_only=False)
        codes, unique_units = pd.factorize(units.view(np.int64))
        counts = np.bincount(
            codes[np.repeat(is_training, np.diff(offsets))], minlength=len(unique_units)
        )
        return pa.table({"unit": unique_units, "count": counts})

    block_counts = blocks.map(count_block, "unit long, count long")
    return block_counts.groupBy("unit").agg(F.sum("count").alias("count"))


def _score_block(
    block: Block, order: int, n_texts: int, n_tokens: int, n_distinct: int
) -> NewColumns:
    words = block.texts.lowered().words()
    counts = WORD_COUNTS.values(block, words.hashes())
    log_count_sums = arrays.segment_sums(
        np.log10(counts + 0.5), words.offsets
    ) + math.log10(n_texts + 0.5)
    ngrams, offsets = _ngram_units(words, order)
    return [
        words.counts + 1,
        arrays.segment_sums(counts > 0, words.offsets) + (n_texts > 0),
        np.full(len(log_count_sums), n_tokens),
        log_count_sums
        - (words.counts + 1) * math.log10(n_tokens + 0.5 * (n_distinct + 1)),
        -arrays.segment_sums(CODE_LENGTHS.values(block, ngrams), offsets),
        np.diff(offsets),
    ]
