"""Test BPE encoding and decoding against the ``tokenizers`` reference implementation."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from formwright.llm import bpe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    make_documents,
    generate_prose,
)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )


def make_edge_case_texts():
    rng = random.Random(3)
    alphabet = [
        *"aab 's\t\n\r1²٣.!é\x1c\x85\xa0 　́😀",
        "'ll",
        "<|endoftext|>",
        "<|end",
    ]
    return [
        *EDGE_CASE_TEXTS,
        *(generate_prose(1, 3_000, language) for language in SYLLABLES),
        *("".join(rng.choices(alphabet, k=60)) for _ in range(200)),
        " ".join(char * length for char in "a-0" for length in range(1, 70)),
        "a" * 5_001,
        generate_prose("unbroken", 4_000).replace(" ", "").replace(".", ""),
        "<|endoftext|><|endoftext|> x <|endoftext|>",
    ]


def test_encode_matches_reference_and_round_trips(table, vocabulary, tokenizer):
    texts = make_edge_case_texts()
    docs = make_documents(table, texts)
    rows = collect_sorted(bpe.decode(bpe.encode(docs, vocabulary), vocabulary))
    assert rows == collect_sorted(bpe.encode_and_decode(docs, vocabulary))
    for row, text in zip(rows, texts, strict=True):
        assert row.ids == tokenizer.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == (text or "")


def test_tokenization_matches_reference_across_unicode(table, vocabulary, tokenizer):
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x2A600, 0x33500, 7)]
    texts = [
        "".join(f"{chr(cp)}'s " for cp in code_points[offset::16])
        for offset in range(16)
    ]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    for row, encoding in zip(
        collect_sorted(bpe.encode(make_documents(table, texts), vocabulary)), expected
    ):
        np.testing.assert_array_equal(row.ids, encoding.ids)


def test_decode_matches_reference_for_arbitrary_ids(table, vocabulary, tokenizer):
    rng = random.Random(4)
    id_lists = [
        [],
        [50256, 60_000, 64],
        *(rng.choices(range(300), k=12) for _ in range(100)),
    ]
    encoded_df = table(
        "doc_id long, ids array<int>", enumerate([*id_lists, None, [None, -1]])
    )
    assert [
        row.decoded for row in collect_sorted(bpe.decode(encoded_df, vocabulary))
    ] == [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        "",
        "",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
