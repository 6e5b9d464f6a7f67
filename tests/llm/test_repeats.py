"""Repeated word windows and repeated byte strings, against counting every window in Python."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest

from formwright.llm.substring_dedup import remove_repeated_windows
from formwright.llm.suffix_dedup import remove_repeated_bytes
from formwright.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    collect_sorted,
    make_documents,
    generate_prose,
)


def expected_duplicate_masks(sequences, length):
    """Return a mask per sequence marking the elements of windows that occur more than once."""
    windows = [
        [seq[i : i + length] for i in range(len(seq) - length + 1)] for seq in sequences
    ]
    counts = Counter(window for seq_windows in windows for window in seq_windows)
    masks = [[False] * len(sequence) for sequence in sequences]
    for mask, seq_windows in zip(masks, windows):
        for i, window in enumerate(seq_windows):
            if counts[window] > 1:
                mask[i : i + length] = [True] * length
    return masks


def make_repetitive_texts():
    passage = generate_prose("passage", 60)
    original = generate_prose("original", 400)
    words = generate_prose("border", 70).split()
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_prose(n, n)}\n{passage}  {generate_prose(-n, 40 - n)}"
            for n in range(1, 40)
        ),
        original,
        original,
        *(replace_random_words(original, seed, 6) for seed in range(5)),
        " ".join(words[:20]),
        " ".join(words[20:40]),
        " ".join(words[:40]),
        "a" * 199,
        "b" * 200,
        "c" * 201,
        "\x00" * 450,
        "echo " * 35,
        "again " * 36,
        "é😀" * 300,
        f"{generate_prose('long', 12_000)} {passage[:230]} {generate_prose('longer', 3_000)}",
    ]


def make_two_symbol_texts(separator):
    rng = random.Random(5)
    return [separator.join(rng.choices("ab", k=rng.randrange(90))) for _ in range(40)]


@pytest.mark.parametrize(
    ("texts", "window", "first_length"),
    [
        (make_repetitive_texts(), 35, 9),
        (make_two_symbol_texts(" "), 11, 1),
        (["a b", "c", "a b c", "d"], 1, 9),
        (["a", "b", "a", "b"], 2, 1),
        ([generate_prose(1, 100), generate_prose(2, 100)], 35, 9),
    ],
    ids=["prose", "two words", "single words", "borders", "nothing survives"],
)
def test_remove_repeated_windows_matches_brute_force(
    table, texts, window, first_length
):
    rows = collect_sorted(
        remove_repeated_windows(
            make_documents(table, texts), window, first_length, 3_000
        )
    )
    tokenized = [tuple((text or "").encode().split()) for text in texts]
    masks = expected_duplicate_masks(tokenized, window)
    for row, text, words, mask in zip(rows, texts, tokenized, masks, strict=True):
        assert (row.n_words, row.n_removed) == (len(words), sum(mask))
        assert (row.text or "").encode().split() == [
            w for w, is_duplicate in zip(words, mask) if not is_duplicate
        ]
        removed = [
            w
            for start, end in row.removed_spans
            for w in text.encode()[start:end].split()
        ]
        assert removed == [
            word for word, is_duplicate in zip(words, mask) if is_duplicate
        ]
        if not any(mask):
            assert row.text == text


@pytest.mark.parametrize(
    ("texts", "length", "crowd"),
    [
        (make_repetitive_texts(), 200, 20_000),
        (make_repetitive_texts(), 200, 8),
        (make_two_symbol_texts(""), 12, 20_000),
        (make_two_symbol_texts("\x00\x00"), 33, 150),
        (["ab", "bc", "d"], 1, 20_000),
    ],
    ids=["prose", "crowded prose", "two letters", "zero bytes", "single bytes"],
)
def test_remove_repeated_bytes_matches_brute_force(table, texts, length, crowd):
    rows = collect_sorted(
        remove_repeated_bytes(make_documents(table, texts), length, crowd, 3_000)
    )
    encoded = [(text or "").encode() for text in texts]
    for row, data, mask in zip(
        rows, encoded, expected_duplicate_masks(encoded, length), strict=True
    ):
        assert (row.n_bytes, row.n_removed) == (len(data), sum(mask))
        assert row.kept == bytes(
            byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
        )
        assert row.removed_spans == [
            match.span() for match in re.finditer(b"\x01+", bytes(mask))
        ]


@pytest.mark.parametrize(("n_rows", "width"), [(0, 8), (1, 8), (500, 8), (700, 96)])
def test_deep_shallow_sorting_orders_rows_with_long_common_prefixes(n_rows, width):
    rng = np.random.default_rng(n_rows)
    nonzero_mask = rng.random((n_rows, width)) < 0.02
    rows = (nonzero_mask * rng.choice([1, 127, 255], (n_rows, width))).astype(np.uint8)
    order, lcp = sort_suffixes(rows)
    sorted_rows = [row.tobytes() for row in rows[order]]
    assert sorted(order) == list(range(n_rows))
    assert sorted_rows == sorted(sorted_rows)
    assert list(lcp[1:]) == [
        len(commonprefix(pair)) for pair in zip(sorted_rows, sorted_rows[1:])
    ]
