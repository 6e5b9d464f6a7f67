"""Test key counting and lookups across many small blocks."""

from collections import Counter

import numpy as np
import pytest

from formwright.llm.blocks import Blocks
from formwright.llm.census import KeyCounter, Lookup, look_up, count_keys

KEYS = [0 if i % 3 == 0 else i % 70 for i in range(200)]


@pytest.fixture(scope="module")
def blocks(table):
    df = table("key long, text string", [(key, "") for key in KEYS])
    return Blocks.of(df.repartition(3), block_bytes=3_000)


def test_keys_differing_only_in_second_hash_are_counted_separately(blocks):
    def get_hashes(block):
        keys = block.rows["key"].to_numpy().view(np.uint64)
        return keys % 2 << 63, keys

    counter = KeyCounter("keys", cap=50)
    counted, _ = count_keys(blocks, counter, get_hashes, len(KEYS))
    df = counted.annotate(
        lambda block: [counter.counts(block, get_hashes(block))], "n long"
    )
    assert Counter((row.key, row.n) for row in df.collect()) == {
        (key, min(count, 50)): count for key, count in Counter(KEYS).items()
    }


def test_lookup_sized_for_billions_of_keys_covers_all_stripes(table, blocks):
    def get_keys(block):
        return block.rows["key"].to_numpy().view(np.uint64)

    lookup = Lookup("squares", np.int64)
    squares_df = table("key long, value long", [(key, key * key) for key in range(40)])
    enriched = blocks.with_notes(
        lookup.topic, look_up(blocks, lookup, get_keys, 2**32, squares_df, 40)
    )
    df = enriched.annotate(
        lambda block: [lookup.values(block, get_keys(block))], "value long"
    )
    assert sorted((row.key, row.value) for row in df.collect()) == [
        (key, key * key * (key < 40)) for key in sorted(KEYS)
    ]
