"""Group near-duplicate documents with HyperMinHash.

Identical shingle sets collapse into one node. Nodes that match on a band of registers share an LSH
bucket, and each is paired only with the bucket's representative, so the pair count is linear in the
size of a duplicate group. Pairs are filtered by their estimated Jaccard similarity, then verified
on the full shingle sets.

A bucket is resolved if all nodes paired with its representative end up in one component. Unresolved
buckets, such as those caused by boilerplate in unrelated documents, may contain more links. Prefix
filtering finds all of them without an all-pairs comparison: similar sets must share one of their
rarest shingles (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008). When
even those shingles are hot keys, their nodes are compared in tiles, so the number of shuffled pairs
stays linear in the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    count,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from formwright.llm import arrays, hyperminhash
from formwright.llm.blocks import Block, Blocks
from formwright.llm.census import KeyCounter, Keys, count_keys
from formwright.llm.frames import (
    NewColumns,
    annotate,
    row_key,
    split_batches,
    stage,
    stage_with_metrics,
)
from formwright.llm.hyperminhash import BAND_ROWS, N_REGISTERS
from formwright.llm.set_tiles import link_candidate_groups
from formwright.llm.text import BYTES_PER_WORD, Texts
from formwright.operators.components import connected_components
from formwright.sources.scratch import short_lived_tables

# Reject a pair if its estimated similarity is this many standard deviations below the threshold.
ESTIMATE_SIGMAS = 5

# Nodes sharing a prefix shingle are paired if at most this many are outside its largest component.
# Above that, they are compared in tiles, which yields the same components.
MAX_PAIRWISE_OUTLIERS = 32

SHINGLE_COUNTER = KeyCounter("shingles", cap=2**32 - 1)


def near_duplicate_groups(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, band_rows: int = BAND_ROWS
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, n_shingles, component_id, kept`` per row.

    Documents are linked if their sets of ``width``-word shingles, with ASCII letters lowercased,
    have a Jaccard similarity of at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and the document with that id is marked ``kept``. Reduce ``band_rows`` for
    thresholds below 0.75.

    A text that is null or has no words has no shingles or links. Texts are never truncated.
    Duplicate rows get the same result. A row with a null id is linked as usual, but is kept only if
    all ids in its group are null. Other columns are ignored.
    """
    groups = _groups(docs, threshold, width, band_rows)
    return groups.select("key.doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, band_rows: int = BAND_ROWS
) -> DataFrame:
    """Return the full rows that ``near_duplicate_groups`` keeps, without exact duplicates."""
    retained_keys = (
        _groups(docs, threshold, width, band_rows).filter("kept").select("key")
    )
    keyed = docs.select(row_key(docs).alias("key"), struct("*").alias("row"))
    return (
        keyed.dropDuplicates(["key"]).join(retained_keys, "key", "semi").select("row.*")
    )


def _groups(docs: DataFrame, threshold: float, width: int, band_rows: int) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and be at most 1")
    similarity = Fraction(str(threshold))
    texts = docs.select(row_key(docs).alias("key"), "text")
    with short_lived_tables(docs.sparkSession):
        sketches = stage(
            _sketch_texts(texts, width).withColumn("row", monotonically_increasing_id())
        )
        distinct_sets = stage(
            sketches.filter("n_shingles > 0")
            .groupBy("set")
            .agg(F.min("row").alias("node"))
        )
        nodes = sketches.withColumnRenamed("row", "node").join(
            distinct_sets, "node", "semi"
        )
        components = _find_components(nodes, texts, similarity, width, band_rows)

        members = sketches.join(distinct_sets, "set", "left").withColumn(
            "node", coalesce("node", "row")
        )
        members = stage(
            _with_component(members.select("key", "n_shingles", "node"), components)
        )
        component_ids = members.groupBy("component").agg(
            F.min("key.doc_id").alias("component_id")
        )
        groups = members.join(stage(component_ids), "component").selectExpr(
            "key", "n_shingles", "component_id", "key.doc_id <=> component_id AS kept"
        )
        return stage(groups, lasting=True)


def _sketch_texts(texts: DataFrame, width: int) -> DataFrame:
    def compute_sketches(column: pa.Array) -> NewColumns:
        hashes, offsets = hyperminhash.shingle_sets(Texts.of(column), width)
        set_digests = [
            xxhash.xxh3_128_digest(shingles)
            for shingles in np.split(hashes, offsets[1:-1])
        ]
        registers = [row.tobytes() for row in hyperminhash.sketch(hashes, offsets)]
        return [np.diff(offsets), set_digests, registers]

    sketch_schema = "n_shingles long, set binary, registers binary"
    return annotate(texts, "text", compute_sketches, sketch_schema).drop("text")


def _find_components(
    nodes: DataFrame, texts: DataFrame, similarity: Fraction, width: int, band_rows: int
) -> DataFrame:
    """Return ``node, component`` for every node with at least one link."""
    memberships = stage(
        _with_bucket_representatives(stage(_shared_buckets(nodes, band_rows)))
    )
    candidates = nodes.join(memberships.select("node").distinct(), "node").join(
        texts, "key"
    )
    candidates = candidates.select("node", "n_shingles", "registers", "text")
    candidates = stage(candidates.dropDuplicates(["node"]))

    non_representatives = memberships.filter("node <> leader")
    pairs = non_representatives.selectExpr("node AS src", "leader AS dst").distinct()
    links = stage(_confirm(pairs, candidates, similarity, width))
    components = stage(connected_components(links))

    non_representatives = _with_component(non_representatives, components)
    bucket_status = non_representatives.groupBy("bucket").agg(
        expr("min(component) < max(component) AS is_open")
    )
    unresolved = non_representatives.join(
        stage(bucket_status.filter("is_open")), "bucket"
    ).select("node", "component")
    unresolved, metrics = stage_with_metrics(unresolved.distinct(), nodes="count(*)")
    if not metrics["nodes"]:
        return components
    prefixes = _prefix_shingles(unresolved.join(candidates, "node"), similarity, width)
    postings = stage(_cross_component_prefixes(stage(prefixes)))
    extra_links = _confirm(
        _generate_candidate_pairs(postings, candidates, similarity, width),
        candidates,
        similarity,
        width,
    )
    extra_links, metrics = stage_with_metrics(extra_links, links="count(*)")
    return (
        connected_components(links.union(extra_links))
        if metrics["links"]
        else components
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _shared_buckets(nodes: DataFrame, band_rows: int) -> DataFrame:
    """Return ``bucket, node, size`` for the LSH buckets with more than one node."""

    def explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "registers"):
            keys = hyperminhash.band_keys(_registers(batch["registers"]), band_rows)
            node_ids = np.repeat(batch["node"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"bucket": keys.ravel(), "node": node_ids})

    bands = nodes.select("node", "registers").mapInArrow(
        explode_bands, "bucket long, node long"
    )
    bands = stage(bands)
    sizes = bands.groupBy("bucket").agg(count("*").alias("size")).filter("size > 1")
    return bands.join(stage(sizes), "bucket")


def _with_bucket_representatives(memberships: DataFrame) -> DataFrame:
    """Add each bucket's most typical node, the one with the most LSH collisions, as ``leader``."""
    collision_counts = memberships.groupBy("node").agg(F.sum("size").alias("met"))
    by_bucket = memberships.join(collision_counts, "node").groupBy("bucket")
    representatives = by_bucket.agg(expr("max_by(node, struct(met, -node)) AS leader"))
    return memberships.join(stage(representatives), "bucket").drop("size")


def _prefix_shingles(nodes: DataFrame, similarity: Fraction, width: int) -> DataFrame:
    """Return each node's prefix: shingles that could be the rarest it shares with a similar node.

    The overlap is then limited to that shingle and the more frequent ones, which bounds the other
    node's size at ``reach`` shingles. At the default threshold, a node with over a quarter unique
    shingles yields no rows, however frequent its other shingles are.
    """
    numerator = similarity.numerator
    denominator = similarity.denominator

    def extract_keys(block: Block) -> Keys:
        return hyperminhash.shingle_sets(block.texts, width)[:1]

    def extract_prefixes(block: Block) -> pa.Table:
        hashes, offsets = hyperminhash.shingle_sets(block.texts, width)
        counts = SHINGLE_COUNTER.counts(block, (hashes,))
        row_ids = arrays.segment_ids(offsets)
        order = np.argsort(row_ids << 32 | counts, kind="stable")
        size = np.diff(offsets)[row_ids]
        max_overlap = offsets[row_ids + 1] - np.arange(len(row_ids))
        in_prefix = (counts[order] > 1) & (
            max_overlap * denominator >= size * numerator
        )
        columns = {
            "shingle": hashes[order][in_prefix].view(np.int64),
            "node": block.rows["node"].take(row_ids[in_prefix]),
            "component": block.rows["component"].take(row_ids[in_prefix]),
            "size": size[in_prefix],
            "reach": (max_overlap * (denominator + numerator) // numerator - size)[
                in_prefix
            ],
        }
        return pa.table(columns)

    blocks = Blocks.of(nodes.select("node", "component", "text"))
    blocks, _ = count_keys(
        blocks, SHINGLE_COUNTER, extract_keys, blocks.n_bytes // BYTES_PER_WORD
    )
    return blocks.map(
        extract_prefixes,
        "shingle long, node long, component long, size long, reach long",
    )


def _cross_component_prefixes(prefixes: DataFrame) -> DataFrame:
    """Keep prefix shingles that could link components, adding each one's largest as ``main``."""
    component_stats = prefixes.groupBy("shingle", "component").agg(
        count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("widest"),
        bit_xor(xxhash64("node")).alias("holders"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        expr("max_by(component, struct(members, component)) AS main"),
        F.min("smallest").alias("smallest"),
        F.max("widest").alias("widest"),
        bit_xor("holders").alias("holders"),
    )
    # Deduplicate shingles with the same node set: the rarest finds every pair the others would.
    selected = shingle_stats.filter("components > 1").groupBy(
        "holders", "main", "smallest"
    )
    selected = selected.agg(expr("max_by(shingle, struct(widest, shingle)) AS shingle"))
    return prefixes.join(stage(selected), "shingle").filter("reach >= smallest")


def _generate_candidate_pairs(
    postings: DataFrame, suspects: DataFrame, similarity: Fraction, width: int
) -> DataFrame:
    """Generate enough pairs of nodes sharing a prefix shingle to find all cross-component links."""
    outliers = postings.filter("component <> main")
    hot_shingles = outliers.groupBy("shingle").agg(
        count("*").alias("n"), F.min("node").alias("dst")
    )
    hot_shingles, metrics = stage_with_metrics(
        hot_shingles.filter(f"n > {MAX_PAIRWISE_OUTLIERS}"), shingles="count(*)"
    )
    if not metrics["shingles"]:
        return _size_compatible_pairs(outliers, postings).distinct()

    edges = postings.join(hot_shingles, "shingle").selectExpr(
        "node AS src", "component", "dst"
    )
    edges = stage(edges.distinct())
    candidate_groups = connected_components(edges).withColumnRenamed(
        "component", "crowd"
    )
    members = (
        edges.selectExpr("src AS node", "component")
        .distinct()
        .join(candidate_groups, "node")
    )
    spanning_edges = link_candidate_groups(
        members.join(suspects.drop("registers"), "node"), similarity, width
    )
    pairs = _size_compatible_pairs(
        stage(outliers.join(hot_shingles, "shingle", "anti")), postings
    )
    return stage(pairs.union(spanning_edges).distinct())


def _size_compatible_pairs(outliers: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each outlier with size-compatible nodes in other components that share its shingle."""
    condition = """a.shingle = b.shingle AND a.component <> b.component
        AND (b.component = b.main OR a.node < b.node) AND a.size <= b.reach AND b.size <= a.reach"""
    pairs = outliers.alias("a").join(postings.alias("b"), expr(condition))
    return pairs.selectExpr("a.node AS src", "b.node AS dst")


def _confirm(
    pairs: DataFrame, suspects: DataFrame, similarity: Fraction, width: int
) -> DataFrame:
    """Filter pairs by estimated Jaccard similarity, then join their texts for the exact check."""
    threshold = float(similarity)

    def filter_by_estimate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            estimate, n_filled = hyperminhash.estimate_jaccard(
                *(_registers(batch[f"{side}_registers"]) for side in ("src", "dst")),
                *(batch[f"{side}_n_shingles"].to_numpy() for side in ("src", "dst")),
            )
            margin = (
                ESTIMATE_SIGMAS * np.sqrt(threshold * (1 - threshold) / n_filled)
                + 1 / n_filled
            )
            yield batch.select(["src", "dst"]).filter(estimate >= threshold - margin)

    def filter_by_exact_jaccard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_pairs = zip(
                batch["src_text"].view(pa.binary()), batch["dst_text"].view(pa.binary())
            )
            is_similar = [
                _jaccard(a.as_py(), b.as_py(), width) >= similarity
                for a, b in text_pairs
            ]
            yield batch.select(["src", "dst"]).filter(pa.array(is_similar, pa.bool_()))

    def join_node_columns(pairs: DataFrame, *columns: str) -> DataFrame:
        for side in ("src", "dst"):
            lookup = suspects.select("node", *columns).toDF(
                side, *(f"{side}_{c}" for c in columns)
            )
            pairs = pairs.join(lookup, side)
        return pairs

    prefiltered = join_node_columns(pairs, "registers", "n_shingles").mapInArrow(
        filter_by_estimate, "src long, dst long"
    )
    return join_node_columns(prefiltered, "text").mapInArrow(
        filter_by_exact_jaccard, "src long, dst long"
    )


def _registers(column: pa.Array) -> np.ndarray:
    return arrays.from_binary_array(column, np.uint16)[0].reshape(-1, N_REGISTERS)


def _jaccard(left: bytes, right: bytes, width: int) -> Fraction:
    left_shingles, right_shingles = (
        set(zip(*(words[shift:] for shift in range(min(width, len(words))))))
        for words in (left.lower().split(), right.lower().split())
    )
    overlap = len(left_shingles & right_shingles)
    return Fraction(overlap, len(left_shingles) + len(right_shingles) - overlap)
