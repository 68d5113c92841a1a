"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression over word presence, word frequency and the probabilities of the preceding
categories. Training uses out-of-fold predictions for those probabilities, so a later model weights an earlier one
by how well it generalises to unseen text rather than by how well it fits its training data.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from foliomark.llm.batches import apply_in_slices
from foliomark.llm.expressions import empty_if_null
from foliomark.llm.training import MAX_FEATURES, sample_labelled_documents, sigmoid

# Common English seed words for each type of abuse. Only used to categorise documents already labelled toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("destroy", "hurt", "kill", "murder", "shoot", "stab"),
}

_WORD_PATTERN = re.compile(r"\w+")
# Word prefixes act as language-independent stems, so inflected forms share features.
_STEM_LENGTHS = (4, 5)
# A repeated word with a frequency of at least 1/N gets an extra feature, to separate heavy use from incidental mentions.
_FREQUENCY_THRESHOLDS = (512, 128)
# Texts that share this many of their smallest word hashes (bottom-k MinHash) are treated as near-duplicates.
_SIGNATURE_HASHES = 6
# Critical value of the likelihood-ratio test for independence of word and label, at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# Minimum ratio of a word's rate in positive rows to its rate in negative rows. Lower lift mostly reflects language or length.
_MIN_LIFT = 3
_NEWTON_STEPS, _CONJUGATE_STEPS = 25, 30


def _hash_words(
    texts: pa.Array, stem_lengths: Sequence[int] = _STEM_LENGTHS
) -> pa.ListArray:
    """Return sorted hashes of each text's distinct words and stems, plus the ``_FREQUENCY_THRESHOLDS`` each reaches."""

    def hash_features(text: pa.BinaryScalar) -> np.ndarray:
        words = _WORD_PATTERN.findall(text.as_py().decode(errors="replace").casefold())
        counts = dict(Counter(words))
        for length in stem_lengths[::-1]:
            counts.update(Counter(map(itemgetter(slice(length)), words)))
        features = list(counts)
        for threshold in _FREQUENCY_THRESHOLDS:
            min_count = max(2, math.ceil(len(words) / threshold))
            counts = {
                word: count for word, count in counts.items() if count >= min_count
            }
            features += (f"{word} {threshold}" for word in counts)
        return np.sort(
            np.fromiter(
                map(xxh3_64_intdigest, map(str.encode, features)), np.uint64
            ).view(np.int64)
        )

    return pa.array([hash_features(text) for text in texts], pa.list_(pa.int64()))


@dataclass(frozen=True)
class _Design:
    """A design matrix: sparse word indicators in COO form (``rows``, ``columns``), followed by ``dense`` features."""

    rows: np.ndarray
    columns: np.ndarray
    n_words: int
    dense: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.ListArray, words: np.ndarray, previous_probs: np.ndarray
    ) -> "_Design":
        word_indices = pc.index_in(texts.flatten(), pa.array(words))
        rows = np.searchsorted(
            np.cumsum(texts.value_lengths()),
            np.flatnonzero(word_indices.is_valid()),
            side="right",
        )
        return cls(
            rows,
            word_indices.drop_null().to_numpy(),
            len(words),
            np.c_[previous_probs, np.ones(len(texts))],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, weights[self.columns], len(self.dense))
            + self.dense @ weights[self.n_words :]
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.r_[
            np.bincount(self.columns, row_values[self.rows], self.n_words),
            row_values @ self.dense,
        ]


def _fit_logistic_regression(
    design: _Design, labels: np.ndarray, train_mask: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit ridge logistic regression on the ``train_mask`` rows, using Newton's method with conjugate gradients."""

    def compute_loss(weights: np.ndarray) -> float:
        margins = design.times(weights)
        return (
            train_mask @ (np.logaddexp(0, margins) - labels * margins)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(design.n_words + design.dense.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design.times(weights))
        residual = (
            design.transposed_times(train_mask * (labels - probs)) - penalty * weights
        )
        step = np.zeros_like(weights)
        direction = residual
        initial_error = residual @ residual
        if initial_error < 1e-6:
            break
        for _ in range(_CONJUGATE_STEPS):
            if (error := residual @ residual) < 1e-3 * initial_error:
                break
            hessian_product = (
                design.transposed_times(
                    train_mask * probs * (1 - probs) * design.times(direction)
                )
                + penalty * direction
            )
            step_size = error / (direction @ hessian_product)
            step = step + step_size * direction
            residual = residual - step_size * hessian_product
            direction = residual + residual @ residual / error * direction
        current_loss = compute_loss(weights)
        while compute_loss(weights + step) > current_loss + 1e-9:
            step /= 2
        weights += step
    return weights


def _select_predictive_words(
    texts: pa.ListArray, labels: np.ndarray, train_mask: np.ndarray, max_words: int
) -> np.ndarray:
    """Return the ids of words significantly more common in positive training rows, most significant first."""
    words, pos_counts = np.unique(
        texts.filter(train_mask & labels).flatten(), return_counts=True
    )
    totals = np.bincount(texts.filter(train_mask).flatten())[words]
    num_rows = train_mask.sum()
    num_pos = (train_mask & labels).sum()

    def entropy(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(total, 1) / np.maximum(n, 1))
            for n in (count, total - count)
        )

    g_statistic = 2 * (
        entropy(num_pos, num_rows)
        - entropy(pos_counts, totals)
        - entropy(num_pos - pos_counts, num_rows - totals)
    )
    exceeds_min_lift = (
        pos_counts * (num_rows - num_pos) > _MIN_LIFT * (totals - pos_counts) * num_pos
    )
    significant = np.flatnonzero(
        (g_statistic > _CHI_SQUARED_THRESHOLD) & exceeds_min_lift
    )
    return words[
        significant[np.argsort(-g_statistic[significant], kind="stable")[:max_words]]
    ]


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category. Weights are ordered as ``words``, preceding categories, then the intercept."""

    words: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.ListArray, previous_probs: np.ndarray) -> np.ndarray:
        """Predict this category's probability for each text, given one probability column per preceding category."""
        return sigmoid(
            _Design.of(texts, self.words, previous_probs).times(self.weights)
        )


def fit_classifier_chain(
    texts: pa.ListArray,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    max_words: int,
    penalty: float,
) -> tuple[list[CategoryModel], np.ndarray]:
    """Return one fitted model per boolean column of ``labels``, and the out-of-fold probabilities used as features."""
    encoded = texts.flatten().dictionary_encode()
    texts, hashes = (
        pa.ListArray.from_arrays(texts.offsets, encoded.indices),
        encoded.dictionary.to_numpy(),
    )
    models, out_of_fold = [], np.zeros(labels.shape)

    def fit_category(
        category: int, train_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, _Design]:
        words = _select_predictive_words(
            texts, labels[:, category], train_mask, max_words
        )
        design = _Design.of(texts, words, out_of_fold[:, :category])
        return (
            words,
            _fit_logistic_regression(design, labels[:, category], train_mask, penalty),
            design,
        )

    for category in range(labels.shape[1]):
        for held_out in (fold_ids == fold_id for fold_id in np.unique(fold_ids)):
            _, weights, design = fit_category(category, ~held_out)
            out_of_fold[held_out, category] = sigmoid(design.times(weights))[held_out]
        words, weights, _ = fit_category(category, np.ones(len(fold_ids), bool))
        models.append(CategoryModel(hashes[words], weights))
    return models, out_of_fold


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted classifier chain, holding one model per category in chain order."""

    links: Mapping[str, CategoryModel]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str] = ("toxic",),
        seeds: Mapping[str, Sequence[str]] | None = None,
        *,
        max_rows: int = 20_000,
        max_features: int = MAX_FEATURES,
        folds: int = 4,
        max_words: int = 4096,
        penalty: float = 0.1,
    ) -> "ToxicityChain":
        """Fit a chain that predicts the binary ``categories`` of ``labels``, in order, from the ``text`` of ``docs``.

        For coarse labels, ``seeds`` prepends finer categories: a document is positive for one if it has any
        positive label and contains a seed word. Training uses ``sample_labelled_documents`` to draw at most
        ``max_rows`` documents and ``max_features`` features, and each model selects at most ``max_words`` words.
        If there are no valid labels, every probability is 0.5.
        """
        features = apply_in_slices(
            _hash_words, empty_if_null(F.col("text")).cast("binary"), "array<bigint>"
        )
        labels = labels.select("doc_id", *categories)
        texts, sample_labels = _deduplicate_sample(
            sample_labelled_documents(docs, features, labels, max_rows, max_features)
        )
        label_targets = {
            name: np.array(pc.struct_field(sample_labels, name)).astype(bool)
            for name in categories
        }
        seed_targets = {
            name: _contains_any_word(texts, words)
            & np.any(list(label_targets.values()), axis=0)
            for name, words in (seeds or {}).items()
        }
        targets = seed_targets | label_targets
        fold_ids = np.arange(len(texts)) % folds
        models, _ = fit_classifier_chain(
            texts,
            np.stack(list(targets.values()), axis=1),
            fold_ids,
            max_words,
            penalty,
        )
        return cls(dict(zip(targets, models, strict=True)))

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities for the full text. Null text is scored as empty.

        Rows are scored independently, so duplicate rows, extra columns and empty input need no special handling.
        """
        models = dict(self.links)

        def predict_batch(texts: pa.Array) -> pa.Array:
            hashes = _hash_words(texts)
            probs = np.zeros((len(texts), len(models)))
            for index, model in enumerate(models.values()):
                probs[:, index] = model.predict(hashes, probs[:, :index])
            return pa.StructArray.from_arrays(
                list(map(pa.array, probs.T)), list(models)
            )

        return apply_in_slices(
            predict_batch,
            empty_if_null(text).cast("binary"),
            ", ".join(f"`{name}` double" for name in models),
        )


def _deduplicate_sample(sample: pa.Table) -> tuple[pa.ListArray, pa.ChunkedArray]:
    """Return the features and labels of one row per near-duplicate group.

    Duplicates would leak across folds and make every word of a heavily duplicated toxic text look predictive.
    """
    signatures = (
        text.values[:_SIGNATURE_HASHES].to_numpy().tobytes()
        for text in sample["example"]
    )
    deduplicated = sample.take(
        pa.array(
            {signature: row for row, signature in enumerate(signatures)}.values(),
            pa.int64(),
        )
    )
    return deduplicated["example"].combine_chunks(), deduplicated["label"]


def _contains_any_word(texts: pa.ListArray, words: Sequence[str]) -> np.ndarray:
    hashes = (
        _hash_words(pa.array([" ".join(words).encode()]), stem_lengths=())
        .flatten()
        .to_numpy()
    )
    return (
        np.bincount(
            _Design.of(texts, hashes, np.zeros((len(texts), 0))).rows,
            minlength=len(texts),
        )
        > 0
    )
