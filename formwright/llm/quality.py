"""Train a text quality classifier with weak supervision, without manually labeled data.

Heuristic labeling functions vote on every document, and may overlap or conflict. Expectation-
maximization estimates each function's accuracy from their agreement (Dawid and Skene, "Maximum
likelihood estimation of observer error-rates using the EM algorithm", 1979). The posterior labels
then train a linear classifier on hashed words and word shapes, which can also score texts on which
the labeling functions abstain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from formwright.llm import arrays
from formwright.llm.frames import NewColumns, annotate, sample_texts
from formwright.llm.linear import SparseRows, fit_sparse_logistic, sigmoid
from formwright.llm.text import Texts, Words, in_ascii_range, is_letter

FEATURE_BITS = 18
TEXTS_PER_STEP = 32
MAX_LABELING_FUNCTIONS = 12

BAD, SILENT, GOOD = range(3)


@dataclass(frozen=True)
class LabelingFunction:
    """A heuristic that votes good if a metric is within ``good``, and bad if outside ``tolerable``.

    It abstains (``SILENT``) in between, and on texts too short for the metric to be reliable.
    """

    measure: str
    good: tuple[float, float]
    tolerable: tuple[float, float]
    min_words: int = 10

    def votes(self, metrics: Mapping[str, np.ndarray]) -> np.ndarray:
        values = metrics[self.measure]
        is_good = (values >= self.good[0]) & (values <= self.good[1])
        is_bad = (values < self.tolerable[0]) | (values > self.tolerable[1])
        too_short = metrics["words"] < self.min_words
        return np.select([too_short, is_good, is_bad], [SILENT, GOOD, BAD], SILENT)


# These heuristics assume prose in a writing system that separates words with spaces.
LABELING_FUNCTIONS = (
    LabelingFunction("words", good=(50, np.inf), tolerable=(5, np.inf), min_words=0),
    LabelingFunction("letter_share", good=(0.9, 1), tolerable=(0.8, 1), min_words=1),
    LabelingFunction("symbols_per_word", good=(0, 0.03), tolerable=(0, 0.1)),
    LabelingFunction("capital_share", good=(0.003, 0.08), tolerable=(0, 0.3)),
    LabelingFunction("letterless_word_share", good=(0, 0.05), tolerable=(0, 0.2)),
    LabelingFunction("short_word_share", good=(0.15, 0.6), tolerable=(0.08, 0.8)),
    LabelingFunction("stutter_share", good=(0, 0.03), tolerable=(0, 0.15)),
    LabelingFunction(
        "top_word_share", good=(0, 0.12), tolerable=(0, 0.3), min_words=20
    ),
    LabelingFunction("distinct_pair_share", good=(0.7, 1), tolerable=(0.4, 1)),
    LabelingFunction(
        "sentence_ends_per_word",
        good=(0.02, 0.25),
        tolerable=(0.005, 0.5),
        min_words=20,
    ),
    LabelingFunction(
        "prose_word_share", good=(0.85, 1), tolerable=(0.65, 1), min_words=3
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior for good text, and each labeling function's vote probabilities per class (bad, good)."""

    labellers: Sequence[LabelingFunction]
    prior: float
    vote_odds: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the text is good for each row of votes."""
        log_ratios = np.log(self.vote_odds[1] / self.vote_odds[0])[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(np.log(self.prior / (1 - self.prior)) + log_ratios.sum(axis=1))

    def accuracies(self) -> dict[str, float]:
        """Return each labeling function's estimated accuracy, excluding abstentions."""
        joint_bad = self.vote_odds[0] * (1 - self.prior)
        joint_good = self.vote_odds[1] * self.prior
        correct = joint_bad[:, BAD] + joint_good[:, GOOD]
        incorrect = joint_bad[:, GOOD] + joint_good[:, BAD]
        names = [lf.measure for lf in self.labellers]
        return dict(zip(names, (correct / (correct + incorrect)).tolist()))


@dataclass(frozen=True)
class QualityModel:
    """The label model and the weights of the classifier trained on its labels."""

    labels: LabelModel
    weights: np.ndarray


def train_quality(
    docs: DataFrame,
    labeling_functions: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    max_rows: int = 10_000,
    max_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Fit the label model on all documents, then train the classifier on a sample.

    The sample holds distinct, untruncated texts, limited by ``max_rows`` and ``max_bytes``. For the
    full corpus, only document counts per vote pattern are collected to the driver. A model trained
    on no documents scores every text 0.5.
    """
    if not 0 < len(labeling_functions) <= MAX_LABELING_FUNCTIONS:
        raise ValueError(f"give 1 to {MAX_LABELING_FUNCTIONS} labellers")
    place_values = 3 ** np.arange(len(labeling_functions))

    def encode_votes(column: pa.Array) -> NewColumns:
        return [_TokenizedBatch(column).votes(labeling_functions) @ place_values]

    vote_patterns = annotate(docs.select("text"), "text", encode_votes, "pattern long")
    pattern_counts = (
        vote_patterns.groupBy("pattern").count().toArrow().sort_by("pattern")
    )
    votes = pattern_counts["pattern"].to_numpy()[:, None] // place_values % 3
    label_model = fit_label_model(
        labeling_functions, votes, pattern_counts["count"].to_numpy()
    )

    sample = sample_texts(docs, max_rows, max_bytes)
    batches = (
        sample[start : start + TEXTS_PER_STEP]
        for start in range(0, len(sample), TEXTS_PER_STEP)
    )
    training_batches = [
        (b.features(), label_model.posterior(b.votes(labeling_functions)))
        for b in map(_TokenizedBatch, batches)
    ]
    return QualityModel(
        label_model, fit_sparse_logistic(training_batches, 2**FEATURE_BITS)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add the classifier's ``quality`` and the label model's ``weak_label``, both in [0, 1].

    Texts are never truncated. Null texts and texts with no words get 0 for both. Identical texts get
    identical scores. Other columns, including nulls, pass through unless a new one has the same name.
    """

    def score_batch(column: pa.Array) -> NewColumns:
        batch = _TokenizedBatch(column)
        has_words = batch.words.counts > 0
        posterior = model.labels.posterior(batch.votes(model.labels.labellers))
        return [
            sigmoid(batch.features().dot(model.weights)) * has_words,
            posterior * has_words,
        ]

    return annotate(docs, "text", score_batch, "quality double, weak_label double")


def fit_label_model(
    labeling_functions: Sequence[LabelingFunction],
    votes: np.ndarray,
    counts: np.ndarray,
) -> LabelModel:
    """Run expectation-maximization on distinct vote patterns, weighted by document ``counts``.

    The initial probability that a text is good decreases with its number of ``BAD`` votes.
    """
    one_hot_votes = (votes[:, :, None] == np.arange(3)).astype(float)
    posterior = sigmoid(4 - 3.0 * (votes == BAD).sum(axis=1))
    for _ in range(500):
        weights = np.stack([counts * (1 - posterior), counts * posterior])
        # Apply add-one smoothing, plus extra pseudocounts for each function's correct votes.
        vote_counts = (
            np.tensordot(weights, one_hot_votes, 1)
            + 1
            + 3 * np.eye(3)[[BAD, GOOD], None]
        )
        prior = (weights[1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            labeling_functions,
            prior,
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        posterior, prev_posterior = model.posterior(votes), posterior
        if np.allclose(posterior, prev_posterior, rtol=0, atol=1e-9):
            break
    return model


class _TokenizedBatch:
    """A batch of texts tokenized into words, with character class counts for each word."""

    def __init__(self, column: pa.Array):
        texts = Texts.of(column)
        data = texts.data
        self.words = words = texts.words()
        self.text_of = arrays.segment_ids(words.offsets)
        self.sizes = words.ends - words.starts
        self.hashes = Words(
            texts.lowered().data, words.starts, words.ends, words.offsets
        ).hashes()
        self.first = data[words.starts]
        self.last = data[words.ends - 1]
        self.stutters = ~arrays.change_mask(self.hashes) & ~arrays.change_mask(
            self.text_of
        )

        boundaries = np.append(words.starts, len(data))
        self.letters = arrays.segment_sums(is_letter(data), boundaries)
        self.capitals = arrays.segment_sums(in_ascii_range(data, "A", "Z"), boundaries)
        self.symbols = arrays.segment_sums(
            _is_one_of(data, b"#$%&*+<=>@\\^_`{|}~"), boundaries
        )

    def votes(self, labeling_functions: Sequence[LabelingFunction]) -> np.ndarray:
        metrics = self._measures()
        return np.column_stack([lf.votes(metrics) for lf in labeling_functions])

    def features(self) -> SparseRows:
        """Return hashed words, word shapes and shape bigrams, weighted by square-root frequency."""
        shape_fields = [
            np.minimum(self.capitals, 2),
            np.minimum(self.symbols, 2),
            np.minimum((self.letters + 3) // 4, 3),
            self.stutters,
            np.where(is_letter(self.first), 0, self.first),
            np.where(is_letter(self.last), 0, self.last),
        ]
        shapes = sum(
            field.astype(np.uint64) << 8 * i for i, field in enumerate(shape_fields)
        )
        shapes = arrays.mix64(~shapes)
        bigrams = arrays.combine(
            np.roll(shapes, 1) * ~arrays.change_mask(self.text_of), shapes
        )
        rows, columns, counts = self._tally(
            [self.hashes, shapes, bigrams], FEATURE_BITS
        )
        values = np.sqrt(counts / self.words.counts[rows])
        offsets = rows.searchsorted(np.arange(len(self.words.offsets)))
        return SparseRows(offsets, columns.astype(np.int32), values.astype(np.float32))

    def _measures(self) -> dict[str, np.ndarray]:
        n_words = self.words.counts

        def ratio(
            numerator: np.ndarray, denominator: np.ndarray | None = None
        ) -> np.ndarray:
            totals = (
                n_words
                if denominator is None
                else arrays.segment_sums(denominator, self.words.offsets)
            )
            return arrays.segment_sums(numerator, self.words.offsets) / np.maximum(
                totals, 1
            )

        rows, _, counts = self._tally([self.hashes], 48)
        top_word_counts = np.zeros(len(n_words), np.int64)
        np.maximum.at(top_word_counts, rows, counts)
        bigrams = arrays.combine(
            np.roll(self.hashes, 1) * ~arrays.change_mask(self.text_of), self.hashes
        )
        n_distinct_bigrams = np.bincount(
            self._tally([bigrams], 48)[0], minlength=len(n_words)
        )
        is_prose_word = (
            (self.letters > 0) & (self.letters >= self.sizes - 1) & (self.capitals <= 1)
        )
        return {
            "words": n_words,
            "letter_share": ratio(self.letters, self.sizes),
            "symbols_per_word": ratio(self.symbols),
            "capital_share": ratio(self.capitals, self.letters),
            "letterless_word_share": ratio(self.letters == 0),
            "short_word_share": ratio(
                is_prose_word & (self.sizes <= 3) & ~self.stutters
            ),
            "stutter_share": ratio(self.stutters),
            "top_word_share": top_word_counts / np.maximum(n_words, 1),
            "distinct_pair_share": n_distinct_bigrams / np.maximum(n_words, 1),
            "sentence_ends_per_word": ratio(_is_one_of(self.last, b".!?")),
            "prose_word_share": ratio(is_prose_word & ~self.stutters),
        }

    def _tally(
        self, hash_arrays: list[np.ndarray], bits: int
    ) -> tuple[np.ndarray, ...]:
        """Return ``text, hash, count`` arrays for per-word hashes truncated to their top ``bits``."""
        keys = [
            self.text_of << bits | (hashes >> 64 - bits).view(np.int64)
            for hashes in hash_arrays
        ]
        unique_keys, counts = arrays.value_counts(np.concatenate(keys))
        return unique_keys >> bits, unique_keys & 2**bits - 1, counts


def _is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(characters))[data]
