"""Toxicity scoring with a bidirectional gated recurrent network and attention pooling.

Each word is represented by its own embedding concatenated with the sum of its character n-gram
embeddings, so that inflected and misspelt forms are recognised. The network scores overlapping
windows of a text, and the text's score is the maximum over its windows. Labels are per document,
so each training pass first selects the windows most likely to explain them. Scoring needs no shuffle.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from xxhash import xxh3_64_intdigest

from shiftpay.llm.batches import decoded, map_texts, lengths_to_offsets, concat_ranges
from shiftpay.llm.examples import sample_examples
from shiftpay.llm.hashing import code_points, ngram_hashes
from shiftpay.llm.recurrent import (
    Adam,
    ForwardPass,
    Weights,
    initialize_weights,
    sigmoid,
)

THRESHOLD = 0.7
WINDOW = 128
STRIDE = 104

_WORD = re.compile(r"\w+")
_SHORTEST_NGRAM, _LONGEST_NGRAM = 3, 6
_EMBEDDING, _HIDDEN = 8, 16
_WINDOWS_AT_ONCE, _WORDS_AT_ONCE = 384, 10_000

# Feature selection: the number of candidate features, the non-toxic pseudocount used for smoothing,
# the rate below which a feature is pruned, and the background rate of label noise.
_SUSPECTS = 20_000
_DOUBT = 10
_FADED = 0.01
_LABEL_NOISE = 0.02
_CONTEXT_WORDS = 200
_LOOK_ALIKES = 4_000
_TALLY_BITS = 22

_PASSES = 3
_STEPS_PER_PASS = 80
_TOXIC_PER_STEP = 12
_HARMLESS_PER_STEP = 36
_LEARNING_RATE = 0.02
_EMBEDDING_RATE = 0.3
_LONGEST_MOVE = 0.003
_DROPOUT = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier. ``features`` holds one word or n-gram hash per row of ``embeddings``."""

    features: np.ndarray
    embeddings: np.ndarray
    weights: Weights

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of each text's most toxic window."""
        windows = _Windows(texts)
        subword_index = _SubwordIndex.of(windows.words, self.features)
        return windows.worst(sigmoid(self.read_all(windows, subword_index)))

    def read_all(self, windows: _Windows, subword_index: _SubwordIndex) -> np.ndarray:
        """Run the forward pass in batches and return one logit per window."""
        vectors = subword_index.embed(self.embeddings)
        batches = windows.grids()
        logits = (
            ForwardPass(self.weights, vectors.take(ids, axis=0), mask).logits
            for ids, mask in batches
        )
        return np.concatenate([np.empty(0), *logits])


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return a toxicity score from 0 to 1 for the whole text. Null texts and texts with no words score 0."""
    return map_texts(model.score, text, "double")


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 at or above the threshold; see ``toxicity``.

    Duplicate rows, extra columns and empty DataFrames follow the package conventions.
    """
    scored_df = docs.withColumn("score", toxicity("text", model))
    return scored_df.withColumn(
        "predicted", (scored_df["score"] >= threshold).cast("int")
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged."""
    return docs.where(toxicity("text", model) < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_bytes: int = 12 << 20,
) -> ToxicityModel:
    """Fit a model to ``labels`` (``doc_id``, ``toxic``) on a size-limited sample; see ``sample_examples``.

    Unless the sample contains both toxic and non-toxic examples, the model scores every text 0.
    """
    labels_df = labels.selectExpr("doc_id", "cast(toxic AS boolean) AS label")
    return train(*sample_examples(docs, labels_df, max_examples, max_bytes))


def train(texts: list[bytes], labels: list[bool]) -> ToxicityModel:
    """Train the embeddings and network jointly by backpropagation on mini-batches of windows."""
    rng = np.random.default_rng(0)
    is_toxic = np.array(labels, bool)
    windows = _Windows(texts)
    weights = initialize_weights(2 * _EMBEDDING, _HIDDEN, rng)
    if len(set(is_toxic[windows.text])) < 2:
        weights["output_bias"][:] = -np.inf
        return ToxicityModel(
            np.empty(0, np.uint64), np.empty((0, _EMBEDDING), np.float32), weights
        )

    features, feature_rates = _select_features(windows, is_toxic)
    embeddings = rng.normal(0, 0.02, (len(features), _EMBEDDING)).astype(np.float32)
    embeddings[:, 0] = feature_rates
    model = ToxicityModel(features, embeddings, weights)
    optimiser = Adam(weights)
    subword_index = _SubwordIndex.of(windows.words, features)
    word_rates = subword_index.embed(feature_rates[:, None]).sum(axis=1)
    window_rates = np.concatenate(
        [
            (word_rates[word_ids] * mask).sum(axis=0)
            for word_ids, mask in windows.grids()
        ]
    )
    window_probs = -np.expm1(-window_rates, dtype=float)
    confidence = is_toxic * (np.sqrt(windows.worst(window_probs)) + 1e-3)
    targets = np.repeat(np.float32([1, 0]), [_TOXIC_PER_STEP, _HARMLESS_PER_STEP])
    for epoch, lr_scales in enumerate(
        np.linspace(1, 0, _PASSES * _STEPS_PER_PASS).reshape(_PASSES, -1)
    ):
        if epoch:
            window_probs = sigmoid(model.read_all(windows, subword_index))
        for batch, lr_scale in zip(
            _sample_training_windows(windows, confidence, window_probs, rng),
            lr_scales,
            strict=True,
        ):
            word_ids, mask = windows.grid(batch)
            subwords = subword_index.take(word_ids.ravel()).thinned(_DROPOUT, rng)
            forward = ForwardPass(
                weights,
                subwords.embed(embeddings).reshape(*word_ids.shape, -1),
                mask,
                trace=True,
            )
            weight_grads, input_grads = forward.gradients(
                (sigmoid(forward.logits) - targets) / len(targets)
            )
            optimiser.step(weight_grads, lr_scale * _LEARNING_RATE)
            # Plain SGD keeps rare features' embeddings small; clipping stops frequent ones from overshooting.
            updates = np.zeros_like(embeddings)
            np.add.at(
                updates,
                subwords.rows,
                _EMBEDDING_RATE * input_grads.reshape(-1, _EMBEDDING)[subwords.slots],
            )
            embeddings -= lr_scale * updates.clip(-_LONGEST_MOVE, _LONGEST_MOVE)
    return model


def _sample_training_windows(
    windows: _Windows,
    confidence: np.ndarray,
    window_probs: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample one batch of window indices per training step: positives first, then negatives.

    Toxic texts are weighted by label ``confidence``, and a window is a positive candidate if its
    probability is at least half the maximum for its text. All windows of non-toxic texts are
    negatives, and higher-scoring ones are sampled more often (hard negative mining).
    """
    text_ids = windows.text
    is_candidate = window_probs >= windows.worst(window_probs)[text_ids] / 2
    positive_weights = (
        is_candidate
        * confidence[text_ids]
        / np.bincount(text_ids, is_candidate)[text_ids]
    )
    negative_weights = (confidence[text_ids] == 0) * (window_probs + 0.005)
    return np.hstack(
        [
            rng.choice(
                len(text_ids), (_STEPS_PER_PASS, per_step), p=weights / weights.sum()
            )
            for weights, per_step in (
                (positive_weights, _TOXIC_PER_STEP),
                (negative_weights, _HARMLESS_PER_STEP),
            )
        ]
    )


def _select_features(
    windows: _Windows, is_toxic: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vocabulary and the estimated toxicity rates used to initialise its embeddings.

    The vocabulary includes the words and n-grams that best explain the toxic labels, the words
    that contain them (to distinguish non-toxic words with similar spelling), and common context words.
    """
    word_counts, toxic_counts = np.zeros((2, len(windows.words)))
    np.add.at(word_counts, windows.sequence, 1)
    np.add.at(
        toxic_counts, windows.sequence[np.repeat(is_toxic, np.diff(windows.offsets))], 1
    )
    candidates, toxic_ratios = _find_candidate_features(
        windows.words, word_counts, toxic_counts
    )

    subword_index = _SubwordIndex.of(windows.words, candidates)
    texts = (windows.sequence[start:stop] for start, stop in pairwise(windows.offsets))
    rates = _fit_noisy_or(
        [np.unique(subword_index.take(text).rows) for text in texts],
        is_toxic,
        toxic_ratios,
    )
    is_flagged = subword_index.embed(rates[:, None]).sum(axis=1) > _FADED
    word_ids = np.union1d(
        _top_positive_indices(word_counts, _CONTEXT_WORDS),
        _top_positive_indices(word_counts * is_flagged, _LOOK_ALIKES),
    )
    toxic_features = candidates[rates > _FADED]
    context_features = np.setdiff1d(
        _word_hashes([windows.words[i] for i in word_ids]), toxic_features
    )
    return np.append(toxic_features, context_features), np.pad(
        rates[rates > _FADED], (0, len(context_features))
    )


def _find_candidate_features(
    words: list[str], word_counts: np.ndarray, toxic_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features by smoothed toxic ratio, and their ratios. Counts are per hash bucket."""
    bucket_counts = np.zeros((2, 1 << _TALLY_BITS), np.float32)
    for slots, hashes in _feature_hashes(words):
        for buckets, counts in zip(
            bucket_counts, (toxic_counts, word_counts), strict=True
        ):
            np.add.at(
                buckets,
                hashes >> (64 - _TALLY_BITS),
                counts[slots // 2].astype(np.float32),
            )

    def get_toxic_ratios(hashes: np.ndarray) -> np.ndarray:
        num_toxic, num_total = bucket_counts[:, hashes >> (64 - _TALLY_BITS)]
        return num_toxic / (num_total + _DOUBT)

    candidates = np.empty(0, np.uint64)
    for _, hashes in _feature_hashes(words):
        candidates = np.unique_counts(np.append(candidates, hashes)).values
        candidates = candidates[
            _top_positive_indices(get_toxic_ratios(candidates), _SUSPECTS)
        ]
    return candidates, get_toxic_ratios(candidates).astype(float)


def _top_positive_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` largest positive values."""
    return np.argsort(-values, kind="stable")[: min(k, np.count_nonzero(values))]


def _fit_noisy_or(
    text_features: list[np.ndarray], is_toxic: np.ndarray, toxic_ratios: np.ndarray
) -> np.ndarray:
    """Estimate each feature's toxicity rate by expectation maximisation under a noisy-OR model.

    Rates of features that merely co-occur with toxic ones, such as rare words, shrink towards
    zero. The lower a feature's toxic ratio, the faster its rate shrinks.
    """
    text_ids = np.repeat(np.arange(len(text_features)), list(map(len, text_features)))
    feature_ids = np.concatenate(text_features)
    exposure = np.bincount(feature_ids, minlength=len(toxic_ratios)) + toxic_ratios**-4
    rates = 0.1 * toxic_ratios**4
    for _ in range(8):
        text_weights = is_toxic / -np.expm1(
            -_LABEL_NOISE - np.bincount(text_ids, rates[feature_ids], len(is_toxic))
        )
        rates *= np.bincount(feature_ids, text_weights[text_ids], len(rates)) / exposure
    return rates


class _Windows:
    """Sliding windows over tokenised texts, stored as a flat ``sequence`` of indices into distinct ``words``."""

    def __init__(self, texts: list[bytes]) -> None:
        word_to_id = defaultdict(count().__next__)
        tokenised = (_WORD.findall(decoded(text).lower()) for text in texts)
        sequences = [
            np.fromiter(map(word_to_id.__getitem__, words), np.int32, len(words))
            for words in tokenised
        ]
        lengths = np.array([len(sequence) for sequence in sequences], np.int64)
        window_counts = np.where(
            lengths > 0, 1 + (np.maximum(lengths - WINDOW, 0) + STRIDE - 1) // STRIDE, 0
        )
        self.words = list(word_to_id)
        self.sequence = np.concatenate([np.empty(0, np.int32), *sequences])
        self.offsets = lengths_to_offsets(lengths)
        self.text = np.repeat(np.arange(len(texts)), window_counts)
        self._starts = self.offsets[self.text] + STRIDE * concat_ranges(
            np.zeros_like(window_counts), window_counts
        )

    def grid(self, window_ids: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows' word IDs, shaped (step, window), and a mask that is false for padding."""
        positions = self._starts[window_ids] + np.arange(WINDOW)[:, None]
        return (
            self.sequence.take(positions, mode="clip"),
            positions < self.offsets[self.text[window_ids] + 1],
        )

    def grids(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ``grid`` of all windows in batches of bounded size."""
        for start in range(0, len(self.text), _WINDOWS_AT_ONCE):
            yield self.grid(slice(start, start + _WINDOWS_AT_ONCE))

    def worst(self, probabilities: np.ndarray) -> np.ndarray:
        """Return the maximum window probability for each text, or 0 if it has no windows."""
        max_probs = np.zeros(len(self.offsets) - 1)
        np.maximum.at(max_probs, self.text, probabilities)
        return max_probs


@dataclass(frozen=True)
class _SubwordIndex:
    """An index from words to embedding ``rows``. Word ``n`` uses slot ``2n`` and its n-grams slot ``2n + 1``."""

    offsets: np.ndarray
    slots: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, words: list[str], features: np.ndarray) -> _SubwordIndex:
        index = pd.Index(features)
        matches = [np.empty((2, 0), np.int32)]
        for slots, hashes in _feature_hashes(words):
            rows = index.get_indexer(hashes)
            matches.append(np.int32([slots[rows >= 0], rows[rows >= 0]]))
        return cls.sorted(len(words), *np.hstack(matches))

    @classmethod
    def sorted(
        cls, num_words: int, slots: np.ndarray, rows: np.ndarray
    ) -> _SubwordIndex:
        order = np.argsort(slots, kind="stable")
        return cls(
            lengths_to_offsets(np.bincount(slots // 2, minlength=num_words)),
            slots[order],
            rows[order],
        )

    def take(self, word_ids: np.ndarray) -> _SubwordIndex:
        lengths = self.offsets[word_ids + 1] - self.offsets[word_ids]
        entries = concat_ranges(self.offsets[word_ids], lengths)
        slots = (
            2 * np.repeat(np.arange(len(word_ids)), lengths) + self.slots[entries] % 2
        )
        return _SubwordIndex(lengths_to_offsets(lengths), slots, self.rows[entries])

    def thinned(self, dropout_rate: float, rng: np.random.Generator) -> _SubwordIndex:
        keep_mask = rng.random(len(self.rows)) >= dropout_rate
        return self.sorted(
            len(self.offsets) - 1, self.slots[keep_mask], self.rows[keep_mask]
        )

    def embed(self, embeddings: np.ndarray) -> np.ndarray:
        """Return one row per word: its embedding concatenated with the sum of its n-gram embeddings."""
        num_words = len(self.offsets) - 1
        sums = np.zeros((2 * num_words, embeddings.shape[1]), np.float32)
        for total, column in zip(sums.T, embeddings.T, strict=True):
            total[:] = np.bincount(self.slots, column[self.rows], 2 * num_words)
        return sums.reshape(num_words, 2 * embeddings.shape[1])


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def _feature_hashes(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of slots and hashes for the words and their n-grams, including word boundary markers."""
    for start in range(0, len(words), _WORDS_AT_ONCE):
        batch = words[start : start + _WORDS_AT_ONCE]
        slots = 2 * np.arange(start, start + len(batch), dtype=np.int32)
        yield slots, _word_hashes(batch)
        char_slots = np.repeat(slots + 1, np.fromiter(map(len, batch), np.int64) + 2)
        ngrams = ngram_hashes(code_points(f"<{'><'.join(batch)}>"), _LONGEST_NGRAM)
        for end_offset, hashes in islice(enumerate(ngrams), _SHORTEST_NGRAM - 1, None):
            within_word = char_slots[end_offset:] == char_slots[: len(hashes)]
            yield char_slots[end_offset:][within_word], hashes[within_word]
