"""Language identification using error-correcting output codes.

Each language has a codeword, and each bit of the code has a logistic classifier over hashed
character n-grams. A text gets the language whose codeword is nearest to the classifiers' outputs
under loss-weighted decoding (Escalera, Pujol and Radeva, "On the decoding process in ternary
error-correcting output codes", 2010). Prediction needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from shiftpay.llm.batches import decoded, map_texts, run_bounds
from shiftpay.llm.documents import with_doc_key, with_results
from shiftpay.llm.examples import sample_examples
from shiftpay.llm.hashing import iter_overlapping_blocks, code_points, ngram_hashes

UNDETERMINED = "und"

_FEATURE_BITS = 17
_MAX_NGRAM_LENGTH = 4
_MAX_EXHAUSTIVE_CLASSES = 6
_EPOCHS = 2
_LEARNING_RATE = 0.5
_FRAGMENT_WORDS = 4

Features = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """``code`` and ``reliability`` have a row per language; ``weights`` has a column per bit."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert the classifier margins for a batch of texts into per-language probabilities.

        The distance to a codeword is the logistic loss of its bits, each weighted by its
        classifier's accuracy on that language.
        """
        losses = np.logaddexp(0, -margins) @ (self.reliability * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.reliability * (self.code < 0)).T
        # Two codewords differ in about half of their bits, so doubling restores the scale of a margin.
        odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: list[bytes]) -> list[tuple[str, float, float]]:
        """Return each text's predicted language, its probability and its lead over the runner-up."""
        results = [(UNDETERMINED, 0.0, 0.0)] * len(texts)
        valid_texts = {
            i: text for i, text in enumerate(map(decoded, texts)) if _has_letter(text)
        }
        if valid_texts and self.languages:
            margins = np.array(
                [
                    _compute_margins(self.weights, _extract_features(text))
                    for text in valid_texts.values()
                ]
            )
            for i, probs in zip(valid_texts, self.decode(margins), strict=True):
                *_, second, best = 0.0, *sorted(probs.tolist())
                results[i] = self.languages[probs.argmax()], best, best - second
        return results


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, predicted from the text alone.

    A text is ambiguous unless the top language leads the runner-up by ``min_lead``; ties are
    broken alphabetically. Null texts, texts without letters and, if the model has no languages,
    all texts are labelled ``und`` with score 0 and marked ambiguous. Duplicate rows, extra
    columns and empty tables follow the package conventions.
    """
    prediction = map_texts(
        model.predict, "text", "struct<language: string, score: double, lead: double>"
    )
    return with_results(
        docs,
        with_doc_key(docs).withColumn("guess", prediction),
        lang_pred="guess.language",
        score="guess.score",
        ambiguous=f"guess.lead < {min_lead} OR guess.score = 0",
    )


def fit_language_model(
    docs: DataFrame, max_examples: int = 6_000, max_bytes: int = 24 << 20
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` from a size-limited sample; see ``sample_examples``."""
    labels = docs.selectExpr("doc_id", "lang AS label")
    return train_classifiers(*sample_examples(docs, labels, max_examples, max_bytes))


def train_classifiers(texts: list[bytes], labels: list[str]) -> LanguageModel:
    """Fit the per-bit classifiers with AdaGrad, measuring accuracy on each example before training on it."""
    rng = np.random.default_rng(0)
    languages, class_ids = np.unique(np.array(labels, object), return_inverse=True)
    code = generate_codewords(len(languages))
    examples = [
        (_extract_features(part), label)
        for text, label in zip(map(decoded, texts), class_ids, strict=True)
        if _has_letter(text)
        for part in (text, _sample_fragment(text, rng))
    ]
    weights = np.zeros((1 << _FEATURE_BITS, code.shape[1]), np.float32)
    squared_gradients = np.full_like(weights, 1e-4)
    n_correct = np.ones(code.shape)
    n_seen = np.full((len(code), 1), 2.0)
    for epoch in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            (indices, values), label = examples[i]
            signed_margins = code[label] * _compute_margins(weights, (indices, values))
            if epoch == 0:
                n_correct[label] += signed_margins > 0
                n_seen[label] += 1
            gradient = np.outer(
                values, code[label] * (1 - np.tanh(signed_margins / 2)) / 2
            )
            squared_gradients[indices] = sum_squares = (
                squared_gradients[indices] + gradient**2
            )
            weights[indices] += _LEARNING_RATE * gradient / np.sqrt(sum_squares)
    accuracy = n_correct / n_seen
    return LanguageModel(
        tuple(languages), code, weights, accuracy / accuracy.sum(axis=1, keepdims=True)
    )


def generate_codewords(n_classes: int) -> np.ndarray:
    """Return a +1/-1 codeword per class: an exhaustive code for few classes, else the best of many random codes."""
    if n_classes <= _MAX_EXHAUSTIVE_CLASSES:
        splits = np.arange(1, 1 << max(n_classes - 1, 0))
        return (1 - 2 * (splits >> np.arange(n_classes)[:, None] & 1)).astype(
            np.float32
        )
    rng = np.random.default_rng(0)
    shape = (n_classes, math.ceil(10 * math.log2(n_classes)))
    codes = (rng.choice(np.float32([-1, 1]), shape) for _ in range(200))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(n_classes, 1)].max()
    )


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def _sample_fragment(text: str, rng: np.random.Generator) -> str:
    """Sample a few consecutive words of a training text so the classifiers learn to handle short texts."""
    words = text.split()
    start = rng.integers(len(words))
    return " ".join(words[start : start + _FRAGMENT_WORDS])


def _extract_features(text: str) -> Features:
    """Return the hashed feature indices of a text's n-grams and their log-scaled, L2-normalised counts."""
    indices = np.concatenate(
        [
            (hashes >> (64 - _FEATURE_BITS)).astype(np.int32)
            for _, block in iter_overlapping_blocks(code_points(f" {text.lower()} "), 1)
            for hashes in ngram_hashes(block, _MAX_NGRAM_LENGTH)
        ]
    )
    indices.sort()
    bounds = run_bounds(indices)
    values = np.log1p(np.diff(bounds), dtype=np.float32)
    return indices[bounds[:-1]], values / np.sqrt(values @ values)


def _compute_margins(weights: np.ndarray, features: Features) -> np.ndarray:
    indices, values = features
    return values @ weights.take(indices, axis=0)
