"""Identify languages by rank-order profiles (Cavnar and Trenkle, "N-gram-based text
categorization", 1994).

A profile lists the most frequent character n-grams of a text or a language, by rank. The
out-of-place distance from a text to a language sums the rank differences of the text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    row_number,
    sort_array,
    struct,
)

from formwright.llm import arrays
from formwright.llm.frames import NewColumns, annotate, split_batches
from formwright.llm.text import SPACE, Texts

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

# N-gram hashes are truncated so that the row, frequency rank and hash fit in one 64-bit sort key.
_GRAM_BITS = 36
_ROW_BITS = 13


@dataclass(frozen=True)
class LanguageProfiles:
    """Hashes of each language's most frequent n-grams of up to ``longest`` characters."""

    profiles: dict[str, np.ndarray]
    size: int
    longest: int


def train_profiles(
    docs: DataFrame, size: int = 1_000, longest: int = 3
) -> LanguageProfiles:
    """Count n-grams over the full texts of each ``lang`` and keep the ``size`` most frequent.

    Rows with a null ``lang`` or no letters are ignored, and duplicate rows are counted each time.
    Ties are broken by n-gram hash. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            languages = batch["lang"].dictionary_encode()
            lang_ids, ngrams, counts = _count_ngrams(
                batch["text"], languages.indices.to_numpy(), longest
            )
            lang = languages.dictionary.take(lang_ids)
            yield pa.record_batch({"lang": lang, "gram": ngrams, "count": counts})

    labelled = docs.select(col("lang").cast("string"), "text").where("lang IS NOT NULL")
    partial_counts = labelled.mapInArrow(
        count_batch_ngrams, "lang string, gram long, count long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    # Spark applies the rank limit within each partition before shuffling by language.
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "gram"))
    top_ngrams = totals.withColumn("rank", rank).where(col("rank") <= size)
    ranked = sort_array(collect_list(struct("rank", "gram")))["gram"]
    profiles = top_ngrams.groupBy("lang").agg(ranked).limit(MAX_LANGUAGES + 1).collect()
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    return LanguageProfiles(
        {lang: np.array(profile) for lang, profile in sorted(profiles)}, size, longest
    )


def identify_language(
    docs: DataFrame, model: LanguageProfiles, top: int = 300
) -> DataFrame:
    """Add the nearest language as ``lang_pred``, with a ``lang_score`` from 0 to 1.

    The ``top`` most frequent n-grams of the full text are compared. The score is
    ``1 - distance / max_distance``. Ties are broken alphabetically. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model has no languages. Duplicate
    rows and other columns, null or not, pass through; existing output columns are replaced.
    """
    labels = np.array([*model.profiles, UNDETERMINED], object)

    def predict(column: pa.Array) -> NewColumns:
        row_ids, ngrams, counts = _count_ngrams(
            column, np.arange(len(column)), model.longest
        )
        frequency_ranks = arrays.factorize_rows(-counts)[1]
        ngrams = (
            np.sort(row_ids << 63 - _ROW_BITS | frequency_ranks << _GRAM_BITS | ngrams)
            & 2**_GRAM_BITS - 1
        )
        ranks = arrays.concat_ranges(0, np.bincount(row_ids, minlength=len(column)))
        row_ids = row_ids[ranks < top]
        ngrams = ngrams[ranks < top]
        ranks = ranks[ranks < top]

        codes, unique_ngrams = pd.factorize(ngrams)
        max_distance = np.bincount(row_ids, minlength=len(column)) * float(
            max(model.size, top)
        )
        nearest = np.full(len(column), -1)
        min_distance = np.full(len(column), np.inf)
        for lang_id, profile in enumerate(model.profiles.values()):
            profile_ranks = pd.Index(profile).get_indexer(unique_ngrams)[codes]
            out_of_place = np.where(
                profile_ranks < 0, max(model.size, top), np.abs(profile_ranks - ranks)
            )
            distance = np.bincount(row_ids, out_of_place, len(column))
            nearest[(distance < min_distance) & (max_distance > 0)] = lang_id
            min_distance = np.minimum(min_distance, distance)
        return [
            labels[nearest],
            np.where(nearest < 0, 0.0, 1 - min_distance / np.maximum(max_distance, 1)),
        ]

    return annotate(docs, "text", predict, "lang_pred string, lang_score double")


def _count_ngrams(
    column: pa.Array, group_ids: np.ndarray, longest: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count character n-grams per group and return the group ids, n-gram hashes and counts.

    Texts are lowercased and non-letters are treated as spaces. An n-gram may include the space on
    either side of its word, but never spans two words.
    """
    texts = [f" {text.lower()} " for text in Texts.of(column).strings()]
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
    is_letter = np.char.isalpha(alphabet.view("U1"))[code_points]
    letters = np.where(is_letter, code_points, SPACE).astype(np.uint64)
    prefix = np.repeat(
        group_ids.astype(np.uint64) << _GRAM_BITS, [len(text) for text in texts]
    )

    hashes, keys = arrays.mix64(letters), []
    for n in range(1, longest + 1):
        if n == 1:
            in_word = is_letter
        else:
            hashes = arrays.combine(hashes[:-1], letters[n - 1 :])
            interior_is_alpha = arrays.reduce_windows(
                np.logical_and, is_letter[1:-1], n - 2
            )
            in_word = is_letter[:-1] | is_letter[1:] if n == 2 else interior_is_alpha
        keys.append((prefix[: len(hashes)] | hashes >> 64 - _GRAM_BITS)[in_word])
    unique_keys, counts = arrays.value_counts(np.concatenate(keys).view(np.int64))
    return unique_keys >> _GRAM_BITS, unique_keys & 2**_GRAM_BITS - 1, counts
