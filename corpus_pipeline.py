"""Preprocess raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's output. The directory
``sf_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. All stages except
the last preserve their input columns, including any extra ones. Null or empty text passes through
every stage and yields no tokens, nulls in other columns have no effect, long text is never
truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, size, struct

from formwright.llm import queries
from formwright.llm.bpe import encode_and_decode, load_vocabulary
from formwright.llm.decontamination import drop_contaminated
from formwright.llm.frames import stage
from formwright.llm.near_dedup import drop_near_duplicates
from formwright.llm.substring_dedup import remove_repeated_windows
from formwright.llm.toxicity import drop_toxic
from formwright.sources.scratch import short_lived_tables


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5. Duplicates get the same result."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate cluster. Duplicate rows are kept only once."""
    return drop_near_duplicates(docs, threshold=0.75, width=5)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated 35-word passages and drop documents whose words were all removed.

    Passages in duplicate rows count as repeats. ``n_chars``, if present, is updated after removal.
    """
    metadata = struct("*").withField("text", lit("")).alias("row")
    deduplicated_df = remove_repeated_windows(docs.select("text", metadata), window=35)
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = expr("IF(n_removed > 0, length(text), row.n_chars)")
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    filtered_df = deduplicated_df.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_df.select(row.alias("row")).select("row.*")


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by a benchmark item. Duplicates get the same result."""
    return drop_contaminated(docs, queries.read_test_items(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ``ids`` and a round-trip decoding check for every row, including duplicates."""
    return encode_and_decode(docs.select("doc_id", "text"), load_vocabulary()).select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, transform in STAGES:
        with short_lived_tables(spark):
            docs = stage(transform(spark, docs, sf_dir), lasting=True)
    return docs
