"""Binary text classifier using subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

Each text is represented as a bag of words and character n-grams, hashed into buckets. The bucket
embeddings are averaged and passed to a linear softmax layer. A misspelt word shares most of its
n-grams, and therefore most of its embeddings, with the word seen in training.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from coinloom.llm.batches import (
    lengths_to_offsets,
    chunks,
    offsets_to_segment_ids,
    split_words,
)

SHORTEST_NGRAM, LONGEST_NGRAM = 3, 6
BUCKET_BITS = 22

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Additive smoothing: the pseudocount added to each subword's frequency in both classes.
_SMOOTHING_COUNT = 20
# Pad each bag with this many zero vectors so one chance n-gram cannot dominate a very short text.
_SMOOTHING_SUBWORDS = 1_000
# Averaging divides by the bag size, so embeddings need a higher learning rate than the softmax.
_EMBEDDING_LR_SCALE = 30.0
_EVIDENCE_POWER = 5


class TrainingConfig(NamedTuple):
    """Model and training hyperparameters. At most ``vocabulary`` buckets get an embedding."""

    vocabulary: int = 20_000
    dimensions: int = 8
    steps: int = 150
    learning_rate: float = 0.3
    seed: int = 0


class Bags(NamedTuple):
    """Bags of subwords for a batch, as two sparse matrices: texts by words and words by features."""

    sizes: np.ndarray
    text_rows: np.ndarray
    text_words: np.ndarray
    repeats: np.ndarray
    n_words: int
    word_rows: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Bags":
        """Build bags from non-null texts, using hash buckets as features."""
        words = split_words(texts)
        n_words = len(words.distinct)
        word_rows, buckets = _hash_subwords(words.distinct)
        flat_indices = (
            offsets_to_segment_ids(words.bounds).astype(np.int64) * n_words
            + words.codes
        )
        flat_indices, term_counts = np.unique(flat_indices, return_counts=True)
        text_rows, text_words = (
            indices.astype(np.int32) for indices in np.divmod(flat_indices, n_words)
        )
        subword_counts = (
            np.bincount(word_rows, minlength=n_words)[text_words] * term_counts
        )
        sizes = np.bincount(text_rows, subword_counts, len(texts)) + _SMOOTHING_SUBWORDS
        return cls(
            sizes, text_rows, text_words, term_counts, n_words, word_rows, buckets
        )

    def restricted(self, feature_index: np.ndarray) -> "Bags":
        """Reindex the features. Those mapped to -1 are dropped but still count towards bag size."""
        features = feature_index[self.features]
        word_rows = self.word_rows[features >= 0]
        has_features = (
            np.bincount(word_rows, minlength=self.n_words)[self.text_words] > 0
        )
        entries = (
            self.text_rows[has_features],
            self.text_words[has_features],
            self.repeats[has_features],
        )
        return Bags(
            self.sizes, *entries, self.n_words, word_rows, features[features >= 0]
        )

    def average(self, values: np.ndarray) -> np.ndarray:
        """Return the mean feature value for each text."""
        per_word = np.bincount(self.word_rows, values[self.features], self.n_words)
        per_entry = per_word[self.text_words] * self.repeats
        return np.bincount(self.text_rows, per_entry, len(self.sizes)) / self.sizes

    def spread(self, values: np.ndarray, n_features: int) -> np.ndarray:
        """Distribute each text's value across its features (the transpose of ``average``)."""
        per_entry = (values / self.sizes)[self.text_rows] * self.repeats
        per_word = np.bincount(self.text_words, per_entry, self.n_words)
        return np.bincount(self.features, per_word[self.word_rows], n_features)


class SubwordModel(NamedTuple):
    """Softmax parameters and ``embeddings`` for the selected ``buckets``; all others are zero."""

    buckets: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def numbering(self) -> np.ndarray:
        """Return a lookup array mapping each bucket to its embedding row, or -1 if it has none."""
        feature_index = np.full(2**BUCKET_BITS, -1, np.int32)
        feature_index[self.buckets] = np.arange(len(self.buckets))
        return feature_index

    def probabilities(self, bags: Bags) -> np.ndarray:
        """Return the softmax probability of class 1 for bags reindexed with ``numbering``.

        Averaging commutes with the linear layer, and only the difference of the two logits
        matters, so one scalar is averaged per subword instead of a full embedding.
        """
        feature_logits = self.embeddings @ (self.weights[1] - self.weights[0])
        # Integer multiples of a power of two sum exactly, so scores do not depend on batching.
        logits = (
            bags.average(np.round(feature_logits * 2**16) / 2**16)
            + self.bias[1]
            - self.bias[0]
        )
        return np.exp(-np.logaddexp(0, -logits))


def fit_model(
    texts: pa.ChunkedArray, labels: np.ndarray, config: TrainingConfig
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with Adam on class-balanced cross-entropy.

    A few words determine a label, and the model could overfit to the many that co-occur with them
    by chance. Each subword's learning rate therefore grows with how strongly its counts favour one
    class. If either class has no examples, the model predicts the smoothed prior of class 1.
    """
    class_counts = np.bincount(labels, minlength=2)
    rng = np.random.default_rng(config.seed)
    weights = rng.normal(size=(2, config.dimensions))
    if not class_counts.all():
        empty_embeddings = np.zeros((0, config.dimensions))
        return SubwordModel(
            np.zeros(0, np.intp), empty_embeddings, weights, np.log(class_counts + 1.0)
        )

    buckets, abs_log_ratios = _select_discriminative_buckets(
        texts, labels, config.vocabulary
    )
    embeddings = np.zeros((len(buckets), config.dimensions))
    model = SubwordModel(buckets, embeddings, weights, np.zeros(2))
    feature_index = model.numbering()
    batches = [
        Bags.of(chunk).restricted(feature_index) for chunk in chunks(texts.chunks)
    ]
    targets = np.split(labels, np.cumsum([len(bags.sizes) for bags in batches])[:-1])

    lr_scale = (
        _EMBEDDING_LR_SCALE
        * (abs_log_ratios / abs_log_ratios.max(initial=1e-9))[:, None]
        ** _EVIDENCE_POWER
    )
    optimisers = [
        _Adam(embeddings, lr_scale),
        _Adam(weights, 1.0),
        _Adam(model.bias, 1.0),
    ]
    for step in range(config.steps):
        feature_grad = np.zeros(len(buckets))
        bias_grad = 0.0
        for bags, target in zip(batches, targets, strict=True):
            errors = (model.probabilities(bags) - target) / (2 * class_counts[target])
            feature_grad += bags.spread(errors, len(buckets))
            bias_grad += errors.sum()
        signs = np.array([-1.0, 1.0])
        gradients = (
            np.outer(feature_grad, signs @ weights),
            np.outer(signs, feature_grad @ embeddings),
            signs * bias_grad,
        )
        for optimiser, gradient in zip(optimisers, gradients, strict=True):
            optimiser.step(gradient, config.learning_rate * (1 - step / config.steps))
    return model


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of every subword, ignoring case and punctuation."""
    normalised = pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")
    delimited = [f"<{word}>" for word in normalised.to_numpy(zero_copy_only=False)]
    lengths = pc.utf8_length(normalised).to_numpy()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, delimited)), np.uint64, len(delimited)
    )
    rows = [np.flatnonzero(lengths).astype(np.int32)]
    hashes = [word_hashes[lengths > 0]]

    code_points = np.frombuffer("".join(delimited).encode("utf-32-le"), "<u4").astype(
        np.uint64
    )
    word_indices = offsets_to_segment_ids(lengths_to_offsets(lengths + 2))
    rolling_hashes = code_points * _MULTIPLIER
    for size in range(2, LONGEST_NGRAM + 1):
        rolling_hashes = (rolling_hashes[:-1] ^ code_points[size - 1 :]) * _MULTIPLIER
        if size >= SHORTEST_NGRAM:
            inside_word = (
                word_indices[: len(rolling_hashes)] == word_indices[size - 1 :]
            )
            rows.append(word_indices[size - 1 :][inside_word])
            hashes.append(rolling_hashes[inside_word])
    buckets = np.concatenate(hashes) >> np.uint64(64 - BUCKET_BITS)
    return np.concatenate(rows), buckets.astype(np.int32)


def _select_discriminative_buckets(
    texts: pa.ChunkedArray, labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose smoothed class rates differ most, and their absolute log ratios."""
    bucket_counts = np.zeros((2, 2**BUCKET_BITS), np.float32)
    for chunk in chunks(texts.chunks):
        bags = Bags.of(chunk)
        chunk_labels = labels[: len(chunk)]
        labels = labels[len(chunk) :]
        for label, counts in enumerate(bucket_counts):
            words = bags.text_words[chunk_labels[bags.text_rows] == label]
            doc_frequencies = np.bincount(words, minlength=bags.n_words).astype(
                np.float32
            )
            np.add.at(counts, bags.features, doc_frequencies[bags.word_rows])
    seen_buckets = np.flatnonzero(bucket_counts.any(axis=0))
    totals = bucket_counts.sum(axis=1, keepdims=True) + 1
    log_rates = np.log(
        bucket_counts[:, seen_buckets] * (totals.sum() / totals) + _SMOOTHING_COUNT
    )
    abs_log_ratios = np.abs(log_rates[1] - log_rates[0])
    top_indices = np.argsort(-abs_log_ratios, kind="stable")[:max_buckets]
    return seen_buckets[top_indices], abs_log_ratios[top_indices]


class _Adam:
    """In-place Adam optimiser (Kingma and Ba, 2015), with steps scaled by ``lr_scale``."""

    def __init__(self, params: np.ndarray, lr_scale: np.ndarray | float):
        self._values, self._pace = params, lr_scale
        self._mean = np.zeros_like(params)
        self._square = np.zeros_like(params)
        self._steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self._steps += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        m_hat = self._mean / (1 - 0.9**self._steps)
        v_hat = self._square / (1 - 0.99**self._steps)
        self._values -= learning_rate * self._pace * m_hat / (np.sqrt(v_hat) + 1e-12)
