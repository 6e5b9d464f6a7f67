"""Score toxicity by compression distance to toxic and non-toxic text.

One Zstandard dictionary is trained per class, and every window of a text is compressed with both.
Each word is compressed as a separate frame so that its *gain*, the bytes saved by the toxic
dictionary, is not diluted by the surrounding non-toxic words. Gains that meet each of several
thresholds are counted per window. Logistic regression on the highest rates across short and long
windows gives the probability, calibrated on documents held out from dictionary training.

Toxic documents consist mostly of non-toxic words, so dictionaries trained on whole texts would
differ more by noise than by class. The toxic dictionary is therefore trained on discriminative
words, and the non-toxic one on words from non-toxic texts that could be confused with them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, count_distinct, xxhash64

from formwright.llm import arrays
from formwright.llm.frames import (
    NewColumns,
    annotate,
    pack_row,
    sample_texts,
    stage,
    unpack_row,
)
from formwright.llm.linear import fit_logistic, sigmoid
from formwright.llm.text import SPACE, Texts, Words, tokenize_normalized
from formwright.sources.scratch import short_lived_tables

WINDOW_WORDS = (128, 512)
GAIN_THRESHOLDS = (1, 2, 3, 4, 6)
DICTIONARY_BYTES = 2**16

# Smoothing term added to each window's word count, so a single word cannot flag a short text.
PRIOR_WORDS = 64

# Each distinct word is compressed once per batch, so larger batches are more efficient.
BATCH_BYTES = 4 * 2**20

# A word is discriminative if it or its stem meets both the toxic to non-toxic frequency ratio and
# the log-likelihood ratio below. Occurrences are capped per text, so a single text is never enough
# for a word to qualify.
DISCRIMINATIVE_RATIO = 10
DISCRIMINATIVE_SIGNIFICANCE = 9
OCCURRENCES_PER_TEXT = 3
STEM_BYTES = 6

# A deep search finds the longest match, which distinguishes whole-word from partial matches.
_COMPRESSION = {
    "strategy": zstandard.STRATEGY_LAZY2,
    "min_match": 6,
    "search_log": 6,
    "hash_log": 15,
    "chain_log": 16,
    "window_log": 14,
}

# Zstandard only compresses a frame if that saves several bytes. This zero padding ensures it does.
_TAIL_BYTES = 24


@dataclass(frozen=True)
class ToxicityModel:
    """The toxic and non-toxic compression dictionaries, and the calibration weights."""

    dictionaries: tuple[bytes, bytes]
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        return sigmoid(
            (_extract_features(column, self.dictionaries) * self.weights).sum(axis=1)
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 4_000,
    max_bytes: int = 8 * 2**20,
) -> ToxicityModel:
    """Train on a sample of up to ``max_rows`` whole texts and ``max_bytes`` of text per class.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Labels other than 0 and 1, IDs with
    conflicting labels, and null IDs and texts are ignored; duplicate texts count once. If either
    class has no examples, all texts get the same score, which is below 0.5 unless every example is
    toxic.

    Scores reflect the class priors of all labelled texts rather than those of the sample.
    """
    label = col("toxic").cast("int")
    doc_labels_df = (
        labels.filter(label.isin(0, 1)).groupBy("doc_id").agg(avg(label).alias("toxic"))
    )
    hashes_df = docs.filter(col("text").isNotNull()).select(
        "doc_id", xxhash64("text").alias("key")
    )
    grouped_by_class = (
        doc_labels_df.filter(col("toxic").isin(0, 1))
        .join(hashes_df, "doc_id")
        .groupBy("toxic")
    )
    class_counts = dict(grouped_by_class.agg(count_distinct("key")).collect())
    doc_labels_df = doc_labels_df.join(docs.select("doc_id"), "doc_id", "semi")
    toxic_ids_df, nontoxic_ids_df = (
        doc_labels_df.filter(col("toxic") == value)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
        for value in (1, 0)
    )
    with short_lived_tables(docs.sparkSession):
        sampled_ids_df = broadcast(stage(toxic_ids_df.union(nontoxic_ids_df)))
        labelled_df = stage(
            docs.select("doc_id", "text").join(sampled_ids_df, "doc_id")
        )
        toxic, nontoxic = (
            sample_texts(labelled_df.filter(col("toxic") == value), max_rows, max_bytes)
            for value in (1, 0)
        )
    return _fit_model(toxic, nontoxic, class_counts.get(1, 0), class_counts.get(0, 0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` column with the probability that each row's full ``text`` is toxic.

    Null and empty texts score the same as a text with no compression gains. Identical texts get
    identical scores. Other columns, including nulls, pass through unless named ``toxicity``.
    """

    def score_batch(column: pa.Array) -> NewColumns:
        return [model.scores(column)]

    return annotate(docs, "text", score_batch, "toxicity double", BATCH_BYTES)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows with toxicity below ``threshold``, preserving all input columns."""
    return unpack_row(
        score_toxicity(pack_row(docs), model).filter(col("toxicity") < threshold)
    )


def _fit_model(
    toxic: pa.Array, nontoxic: pa.Array, n_toxic: int, n_nontoxic: int
) -> ToxicityModel:
    """Fit the model, calibrating on out-of-fold features from a two-fold split of the sample.

    ``n_toxic`` and ``n_nontoxic`` are the class sizes before sampling.
    """
    # Include an empty text as non-toxic, which also determines the score when there is no signal.
    features = [_extract_features(pa.array([""]), (b"", b""))]
    targets = [0]
    for fold in (0, 1):
        dictionaries = _train_dictionaries(toxic[fold::2], nontoxic[fold::2])
        for target, texts in ((1, toxic[1 - fold :: 2]), (0, nontoxic[1 - fold :: 2])):
            features.append(_extract_features(texts, dictionaries))
            targets += [target] * len(texts)
    weights = fit_logistic(np.concatenate(features), np.array(targets))
    if len(toxic) and len(nontoxic):
        # Correct the intercept: unequal class sampling rates scale the odds by their ratio.
        weights[0] -= np.log((len(toxic) / n_toxic) / (len(nontoxic) / n_nontoxic))
    return ToxicityModel(_train_dictionaries(toxic, nontoxic), weights)


def _extract_features(
    column: pa.Array, dictionaries: tuple[bytes, bytes]
) -> np.ndarray:
    """Build per-text features: an intercept and the log-scaled peak rate per window size and threshold."""
    words = tokenize_normalized(column)
    first_indices, word_ids = arrays.factorize_rows(words.hashes())
    gains = _compression_gains(words.each(first_indices), dictionaries)[word_ids]

    features = [np.ones(len(column))]
    for window_size in WINDOW_WORDS:
        n_windows = -(-words.counts // window_size)
        text_ids = np.repeat(np.arange(len(column)), n_windows)
        window_starts = (
            arrays.concat_ranges(0, n_windows)
            * words.counts[text_ids]
            // n_windows[text_ids]
        )
        boundaries = np.append(words.offsets[text_ids] + window_starts, len(words))
        for threshold in GAIN_THRESHOLDS:
            rates = arrays.segment_sums(gains >= threshold, boundaries) / (
                np.diff(boundaries) + PRIOR_WORDS
            )
            max_rates = np.zeros(len(column))
            np.maximum.at(max_rates, text_ids, rates)
            features.append(2 * np.log1p(100 * max_rates))
    return np.column_stack(features)


def _compression_gains(words: Texts, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Return the bytes saved per word by the toxic versus the non-toxic dictionary, clipped at zero."""
    offsets = arrays.sizes_to_offsets(np.diff(words.offsets) + 2 + _TAIL_BYTES)
    starts = offsets[:-1] + 1
    ends = offsets[1:] - _TAIL_BYTES - 1
    padded = np.zeros(offsets[-1], np.uint8)
    padded[starts - 1] = padded[ends] = SPACE
    padded[arrays.coverage_mask(starts, ends, len(padded))] = words.data
    frames = np.column_stack([offsets[:-1], np.diff(offsets)])

    gains = _compression_savings(padded, frames, dictionaries[0])
    candidates = np.flatnonzero(gains > 0)
    gains[candidates] -= _compression_savings(
        padded, frames[candidates], dictionaries[1]
    )
    return np.maximum(gains, 0)


def _compression_savings(
    data: np.ndarray, frames: np.ndarray, dictionary: bytes
) -> np.ndarray:
    """Return the bytes saved by compressing each frame of ``data``, excluding savings on padding."""
    if not len(frames):
        return np.zeros(0, np.int64)
    parameters = zstandard.ZstdCompressionParameters(**_COMPRESSION)
    # A raw-content dictionary has no entropy tables, so only matches affect the compressed size.
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary + b"\xff" * 8, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=parameters)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=parameters
    )
    inputs = zstandard.BufferWithSegments(data, frames.tobytes())
    compressed_sizes = np.fromiter(
        map(len, compressor.multi_compress_to_buffer(inputs)), np.int64
    )
    padding = b"  " + bytes(_TAIL_BYTES)
    return (
        frames[:, 1]
        - compressed_sizes
        - (len(padding) - len(compressor.compress(padding)))
    )


def _train_dictionaries(toxic: pa.Array, nontoxic: pa.Array) -> tuple[bytes, bytes]:
    toxic_words = tokenize_normalized(toxic)
    nontoxic_words = tokenize_normalized(nontoxic)
    stems = [
        replace(words, ends=np.minimum(words.ends, words.starts + STEM_BYTES))
        for words in (toxic_words, nontoxic_words)
    ]
    discriminative_words = toxic_words.only(
        _is_discriminative(toxic_words, nontoxic_words) | _is_discriminative(*stems)
    )
    toxic_dictionary = _train_dictionary(discriminative_words)

    hashes = nontoxic_words.hashes()
    first_indices, word_ids = arrays.factorize_rows(hashes)
    is_confusable = (
        _compression_gains(nontoxic_words.each(first_indices), (toxic_dictionary, b""))
        > 0
    )
    is_confusable &= ~np.isin(hashes[first_indices], discriminative_words.hashes())
    return toxic_dictionary, _train_dictionary(
        nontoxic_words.only(is_confusable[word_ids])
    )


def _is_discriminative(toxic_words: Words, nontoxic_words: Words) -> np.ndarray:
    """Return a mask of the ``toxic_words`` that are significantly overrepresented in toxic texts."""
    toxic_hashes = _distinct_occurrences(toxic_words)
    nontoxic_hashes = np.sort(_distinct_occurrences(nontoxic_words))
    if not len(toxic_hashes) or not len(nontoxic_hashes):
        return np.zeros(len(toxic_words), bool)
    vocabulary, toxic_counts = arrays.value_counts(toxic_hashes)
    nontoxic_counts = nontoxic_hashes.searchsorted(
        vocabulary, "right"
    ) - nontoxic_hashes.searchsorted(vocabulary)
    prior = len(toxic_hashes) / (len(toxic_hashes) + len(nontoxic_hashes))
    total_counts = toxic_counts + nontoxic_counts
    log_likelihood_ratio = toxic_counts * np.log(toxic_counts / total_counts / prior)
    log_likelihood_ratio += nontoxic_counts * np.log(
        np.maximum(nontoxic_counts, 1) / total_counts / (1 - prior)
    )
    is_frequent = (
        toxic_counts / prior >= DISCRIMINATIVE_RATIO * nontoxic_counts / (1 - prior)
    ) & (toxic_counts > OCCURRENCES_PER_TEXT)
    return np.isin(
        toxic_words.hashes(),
        vocabulary[is_frequent & (log_likelihood_ratio >= DISCRIMINATIVE_SIGNIFICANCE)],
    )


def _distinct_occurrences(words: Words) -> np.ndarray:
    """Return one word hash per distinct trigram context, capped per text, so duplicates add no weight."""
    hashes = words.hashes()
    contexts = arrays.combine(
        arrays.combine(np.roll(hashes, 1), hashes), np.roll(hashes, -1)
    )
    unique_indices = np.unique(contexts, return_index=True)[1]
    hashes = hashes[unique_indices]
    text_ids = arrays.segment_ids(words.offsets)[unique_indices]
    first_indices, group_ids = arrays.factorize_rows(
        arrays.combine(hashes, text_ids.view(np.uint64))
    )
    return np.repeat(
        hashes[first_indices], np.bincount(group_ids).clip(max=OCCURRENCES_PER_TEXT)
    )


def _train_dictionary(words: Words) -> bytes:
    """Train a dictionary on the most frequent distinct words that fit within the size limit."""
    first_indices, word_ids = arrays.factorize_rows(words.hashes())
    vocabulary = words.each(
        first_indices[np.argsort(-np.bincount(word_ids), kind="stable")]
    )
    top_words = vocabulary.column()[
        : vocabulary.offsets.searchsorted(DICTIONARY_BYTES)
    ].to_pylist()
    samples = [b" %b " % b" ".join(sample) for sample in batched(top_words, 4)]
    if len(samples) < 32:
        # The trainer rejects this few samples, and they all fit in the dictionary anyway.
        return b"".join(samples)
    zstd_dict = zstandard.train_dictionary(
        DICTIONARY_BYTES, samples, k=256, d=8, split_point=1.0
    )
    return zstd_dict.as_bytes()
