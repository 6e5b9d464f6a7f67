"""Test PPM language model scores against a dictionary-based, byte-level reference model."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from formwright.llm.ppm import code_lengths, score_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    make_documents,
    generate_prose,
)

END_SYMBOL = 0xFF


def tokens(text):
    return [*(text or "").encode().lower().split(), None]


def context_symbol_pairs(text, order):
    data = (
        bytes([END_SYMBOL] * order)
        + b"".join(word + b" " for word in tokens(text)[:-1])
        + bytes([END_SYMBOL])
    )
    return [(data[i - order : i], data[i]) for i in range(order, len(data))]


def probability(trie, context, symbol):
    escape_prob, excluded = 1.0, set()
    for start in range(len(context) + 1):
        counts = {s: n for s, n in trie[context[start:]].items() if s not in excluded}
        if symbol in counts:
            return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
        if counts:
            escape_prob *= 0.5 * len(counts) / sum(counts.values())
        excluded |= set(counts)
    return escape_prob / (256 - len(excluded))


@pytest.mark.parametrize(("order", "period"), [(4, 3), (6, 2), (0, 1)])
def test_scores_match_reference_model(table, order, period):
    texts = [
        *(generate_prose(n, 7 * n + 1, lang) for lang in SYLLABLES for n in range(9)),
        *EDGE_CASE_TEXTS,
    ]
    texts += [texts[5], generate_prose("long", 5_000)]
    train_texts = [text for doc_id, text in enumerate(texts) if doc_id % period]
    unigram_counts = Counter(token for text in train_texts for token in tokens(text))
    trie = defaultdict(Counter)
    for context, symbol in (
        pair for text in train_texts for pair in context_symbol_pairs(text, order)
    ):
        for start in range(order + 1):
            trie[context[start:]][symbol] += 1

    scored_df = score_documents(
        make_documents(table, texts), col("doc_id") % period > 0, order, 4_000
    )
    smoothed_total = unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
    for row, text in zip(collect_sorted(scored_df), texts, strict=True):
        token_counts = [unigram_counts[token] for token in tokens(text)]
        symbol_probs = [
            probability(trie, *pair) for pair in context_symbol_pairs(text, order)
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(count > 0 for count in token_counts),
        )
        assert (row.train_tokens, row.n_symbols) == (
            unigram_counts.total(),
            len(symbol_probs),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.5) / smoothed_total) for c in token_counts), 1e-12
        )
        assert row.score == pytest.approx(sum(map(math.log10, symbol_probs)))


def test_symbol_probabilities_sum_to_one_for_each_context(table):
    observed = Counter(
        context + bytes([symbol])
        for context, symbol in context_symbol_pairs(generate_prose(1, 300), 2)
    )
    contexts = [b"th", b"?h", b"??"]
    ngrams = {
        context + bytes([symbol]): 0 for context in contexts for symbol in range(256)
    } | observed
    counts_df = table(
        "unit long, count long", [(int.from_bytes(g), n) for g, n in ngrams.items()]
    )
    lengths = dict(code_lengths(counts_df, 2).collect())
    for context in contexts:
        symbol_lengths = [
            lengths[int.from_bytes(context) << 8 | symbol] for symbol in range(256)
        ]
        assert sum(10**-length for length in symbol_lengths) == pytest.approx(1)
