"""Jobs that apply the corpus operators to full tables. Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    crc32,
    lit,
    log10,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    trim,
)

from formwright.llm.bpe import encode_and_decode, load_vocabulary
from formwright.llm.decontamination import flag_contaminated
from formwright.llm.embedding_dedup import link_embeddings
from formwright.llm.language_id import identify_language, train_profiles
from formwright.llm.near_dedup import near_duplicate_groups
from formwright.llm.ppm import score_documents
from formwright.llm.quality import score_quality, train_quality
from formwright.llm.substring_dedup import remove_repeated_windows
from formwright.llm.suffix_dedup import remove_repeated_bytes
from formwright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from formwright.parallel import spread


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read ``doc_id``, ``text`` and extra columns. Repartition a single small file across all cores."""
    docs = read(spark, data_dir, "documents")
    docs = spread(docs) if len(docs.inputFiles()) == 1 else docs
    return docs.select("doc_id", "text", *extra_columns)


def read_test_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read benchmark passages as completion items, split in half into a question and an answer."""
    words = regexp_extract_all("text", lit(r"[^ \t-\r]+"), 0)
    half = ceil(size(words) / 2).cast("int")
    return read(spark, data_dir, "benchmark").select(
        "item_id",
        array_join(F.slice(words, 1, half), " ").alias("question"),
        array_join(F.slice(words, half + 1, half), " ").alias("answer"),
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a deterministic predicate for whether ``doc_id`` hashes to the given fold."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labeled documents, holding out 20%."""
    train_labels = read(spark, data_dir, "labels").filter(~in_fold(0, 5))
    return train_toxicity(read(spark, data_dir, "documents"), train_labels)


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination flag and the supporting evidence."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_test_items(spark, data_dir)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether its label was held out."""
    scored = score_toxicity(
        read_documents(spark, data_dir), toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its group of near duplicates, and whether it is the one that stays."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), threshold=0.75, width=5
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    return encode_and_decode(read_documents(spark, data_dir), load_vocabulary()).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under word and byte models trained on an 80% split."""
    return score_documents(read_documents(spark, data_dir), ~in_fold(1, 5)).select(
        "doc_id",
        (~col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        (-col("score") / log10(lit(2)) / col("n_symbols")).alias("bits_per_byte"),
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label links and group, at a cosine similarity threshold of 0.93."""
    return link_embeddings(read(spark, data_dir, "embeddings"), threshold=0.93)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, learned with weak supervision."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, train_quality(docs)).select(
        "doc_id",
        col("quality").alias("score"),
        (col("quality") >= 0.5).cast("int").alias("predicted"),
        "weak_label",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on two thirds of the corpus."""
    model = train_profiles(
        read_documents(spark, data_dir, "lang").filter(~in_fold(1, 3))
    )
    return identify_language(read_documents(spark, data_dir), model).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 200-byte substrings; return per-document counts and a digest of the result."""
    return remove_repeated_bytes(read_documents(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages; return per-document counts and a digest of the result."""
    # Skip single spaces: they are the most common separator and are already normalized.
    normalized_text = regexp_replace(
        coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return remove_repeated_windows(read_documents(spark, data_dir), window=35).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized_text), 256).alias("kept_sha256"),
    )
