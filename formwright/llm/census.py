"""Corpus-wide counts and table lookups for the hash keys of each block.

Keys are deduplicated per block before the shuffle, so even a heavily skewed key costs one entry per
block. They are sent in ascending order to buckets partitioned by hash range. Replies preserve that
order, so positions never need to be shuffled in either direction.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from formwright.llm import arrays
from formwright.llm.blocks import MESSAGE_SCHEMA, Block, Blocks
from formwright.llm.frames import shuffle_partitions, stage, stage_with_metrics

KEYS_PER_BUCKET = 2**20

# Above this bucket count, messages become so small that per-message overhead dominates.
SHORT_MESSAGE_BUCKETS = 2**10

# One array of 64-bit hashes, or two independent ones when collisions are unacceptable.
Keys = tuple[np.ndarray, ...]


@dataclass(frozen=True)
class KeyCounter:
    """A key count across all blocks that saturates at ``cap``.

    Within a bucket, a key is identified by 32 bits of its first hash and all of its second. With
    one hash, collisions inflate about one count in 4,000. Keys are never undercounted, and counts
    are consistent across blocks. With two hashes, the probability of a wrong count is 2^-76.
    """

    topic: str
    cap: int

    @property
    def dtype(self) -> type:
        return np.min_scalar_type(self.cap).type

    def counts(self, block: Block, keys: Keys) -> np.ndarray:
        """Return the count for each key that ``block`` submitted to ``count_keys``."""
        return block.note(self.topic, self.dtype)[arrays.factorize_rows(*keys)[1]]


def count_keys(
    blocks: Blocks, counter: KeyCounter, key_fn: Callable[[Block], Keys], n_keys: int
) -> tuple[Blocks, int]:
    """Count an estimated ``n_keys`` keys across all blocks.

    Return the blocks with counts attached, and the number of (block, key) pairs at the cap.
    """
    n_buckets = choose_bucket_count(blocks, n_keys, KEYS_PER_BUCKET)

    def build_requests(block: Block) -> pa.Table:
        keys = key_fn(block)
        unique_idx, group_ids = arrays.factorize_rows(*keys)
        counts = np.minimum(np.bincount(group_ids), counter.cap).astype(counter.dtype)
        hashes = keys[0][unique_idx]
        headers, offsets = _route_messages(block, hashes, n_buckets)
        check_hashes = (
            arrays.to_binary_array(keys[1][unique_idx], offsets)
            if len(keys) > 1
            else None
        )
        return pa.table(
            headers
            | {
                "keys": arrays.to_binary_array(hashes.astype(np.uint32), offsets),
                "checks": (
                    pa.nulls(len(offsets) - 1, pa.binary())
                    if check_hashes is None
                    else check_hashes
                ),
                "counts": arrays.to_binary_array(counts, offsets),
            }
        )

    def count_bucket(requests: pa.Table) -> pa.Table:
        keys, offsets = arrays.from_binary_array(requests["keys"], np.uint32)
        check_hashes, _ = arrays.from_binary_array(requests["checks"], np.uint64)
        counts, _ = arrays.from_binary_array(requests["counts"], counter.dtype)
        group_ids = (
            arrays.factorize_rows(check_hashes, keys)[1]
            if len(check_hashes)
            else arrays.factorize_rows(keys)[1]
        )
        totals = (
            np.bincount(group_ids, counts)
            .clip(max=counter.cap)
            .astype(counter.dtype)[group_ids]
        )
        at_cap = pa.array(arrays.segment_sums(totals == counter.cap, offsets))
        return _build_replies(requests, totals, offsets).append_column("at_cap", at_cap)

    requests_df = blocks.map(
        build_requests,
        "block long, bucket long, keys binary, checks binary, counts binary",
    )
    replies_df = requests_df.groupBy("bucket").applyInArrow(
        count_bucket, f"{MESSAGE_SCHEMA}, at_cap long"
    )
    staged_df, metrics = stage_with_metrics(replies_df, at_cap="sum(at_cap)")
    return blocks.with_notes(counter.topic, staged_df.drop("at_cap")), metrics["at_cap"]


@dataclass(frozen=True)
class Lookup:
    """A lookup against a table of ``key`` and ``value``. Missing keys default to zero."""

    topic: str
    dtype: type

    def values(self, block: Block, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key that ``block`` submitted to ``look_up``."""
        codes, unique_keys = pd.factorize(keys)
        return block.note(self.topic, self.dtype)[
            arrays.factorize_rows(arrays.mix64(unique_keys))[1]
        ][codes]


def look_up(
    blocks: Blocks,
    lookup: Lookup,
    key_fn: Callable[[Block], np.ndarray],
    n_keys: int,
    lookup_df: DataFrame,
    n_rows: int,
) -> DataFrame:
    """Look up about ``n_keys`` keys in a table of about ``n_rows`` rows and return reply messages.

    The table and requests are partitioned into task-sized buckets. If the requests alone would need
    too many buckets, the join is salted instead: blocks are hashed into stripes and the table is
    replicated per stripe. The replicas total at most about ``n_keys / 16`` rows.
    """
    load = max(16 * n_rows, min(n_keys, SHORT_MESSAGE_BUCKETS * KEYS_PER_BUCKET))
    n_buckets = choose_bucket_count(blocks, load, KEYS_PER_BUCKET)
    n_stripes = max(1, math.ceil(n_keys / n_buckets / KEYS_PER_BUCKET))

    def build_requests(block: Block) -> pa.Table:
        hashes = np.sort(arrays.mix64(pd.unique(key_fn(block))))
        headers, offsets = _route_messages(block, hashes, n_buckets)
        return pa.table(headers | {"hashes": arrays.to_binary_array(hashes, offsets)})

    def bucket_lookup_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = arrays.mix64(batch["key"].to_numpy().view(np.uint64))
            columns = {
                "bucket": _assign_buckets(hashes, n_buckets),
                "hash": hashes.view(np.int64),
            }
            yield pa.record_batch(
                columns | {"value": batch["value"].cast(pa.float64())}
            )

    def join_bucket(requests: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        hashes, offsets = arrays.from_binary_array(requests["hashes"], np.int64)
        values = np.append(lookup_rows["value"].to_numpy(), 0).astype(lookup.dtype)
        indices = pd.Index(lookup_rows["hash"].to_numpy()).get_indexer(hashes)
        return _build_replies(requests, values[indices], offsets)

    requests_df = blocks.map(build_requests, "block long, bucket long, hashes binary")
    requests_df = requests_df.withColumn(
        "stripe", pmod(F.hash("block"), lit(n_stripes))
    )
    bucketed_df = lookup_df.select("key", "value").mapInArrow(
        bucket_lookup_rows, "bucket long, hash long, value double"
    )
    bucketed_df = bucketed_df.withColumn(
        "stripe", explode(sequence(lit(0), lit(n_stripes - 1)))
    )
    cogrouped = requests_df.groupBy("bucket", "stripe").cogroup(
        bucketed_df.groupBy("bucket", "stripe")
    )
    return stage(cogrouped.applyInArrow(join_bucket, MESSAGE_SCHEMA))


def choose_bucket_count(blocks: Blocks, n_items: int, bucket_size: int) -> int:
    """Choose a count that targets ``bucket_size``, with at least one bucket per shuffle partition."""
    return max(
        shuffle_partitions(blocks.table.sparkSession), math.ceil(n_items / bucket_size)
    )


def _assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def _route_messages(
    block: Block, sorted_hashes: np.ndarray, n_buckets: int
) -> tuple[dict, np.ndarray]:
    """Split hashes into one message per bucket. Return the (block, bucket) headers and offsets."""
    buckets = _assign_buckets(sorted_hashes, n_buckets)
    starts = np.flatnonzero(arrays.change_mask(buckets))
    headers = {"block": np.full(len(starts), block.number), "bucket": buckets[starts]}
    return headers, np.append(starts, len(buckets))


def _build_replies(
    requests: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    payloads = arrays.to_binary_array(values, offsets)
    return requests.select(["block", "bucket"]).append_column("note", payloads)
