"""Document quality classifier: a factorisation machine over hashed words, structural statistics and metadata.

Each feature has a weight and a latent vector, and each feature pair contributes the inner product of its vectors
(Rendle, 2010). This lets the model learn interactions, e.g. that a high symbol ratio is bad in prose but fine
alongside certain words. The pairwise term is computed in linear time as (square of the sum - sum of the squares) / 2.
"""

import logging
import math
import string
import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from foliomark.llm.batches import apply_in_slices
from foliomark.llm.expressions import empty_if_null
from foliomark.llm.training import MAX_FEATURES, sample_labelled_documents, sigmoid

logger = logging.getLogger(__name__)

WORD_BUCKETS = 2**16
METADATA_BUCKETS = 2**12

_CHARACTER_CLASSES = (
    _SYMBOL,
    _LETTER,
    _CAPITAL,
    _DIGIT,
    _SPACE,
    _PAUSE,
    _EXCLAMATION,
) = range(7)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 11


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to character class."""
    by_category = {"Lu": _CAPITAL, "L": _LETTER, "M": _LETTER, "N": _DIGIT, "Z": _SPACE}
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    class_table = np.fromiter(
        (
            by_category.get(name) or by_category.get(name[0], _SYMBOL)
            for name in categories
        ),
        np.uint8,
    )
    for characters, char_class in (
        (string.whitespace, _SPACE),
        (".,;:'\"。，", _PAUSE),
        ("!?", _EXCLAMATION),
    ):
        class_table[list(map(ord, characters))] = char_class
    return class_table


def _hash_strings(values: Sequence[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, values)), np.uint64, len(values)
    )


def _duplicate_ratio(hashes: np.ndarray) -> float:
    return np.count_nonzero(hashes[1:] == hashes[:-1]) / max(1, len(hashes))


def _extract_features(
    document: pa.StructScalar, class_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a document's sparse feature indices and values: raw statistics first, then metadata, then words."""
    text = document["text"].as_py().decode(errors="replace")
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    word_hashes = _hash_strings(text.lower().split())
    word_buckets, counts = np.unique(word_hashes % WORD_BUCKETS, return_counts=True)
    class_counts = np.bincount(
        class_table[np.frombuffer(text.encode("utf-32-le"), "<u4")],
        minlength=len(_CHARACTER_CLASSES),
    )
    n_words = max(1, len(word_hashes))
    n_lines = max(1, len(lines))
    statistics = [
        *np.sqrt(class_counts / max(1, len(text))),
        math.log(n_words),
        math.log(n_words / n_lines),
        math.log1p((len(text) - class_counts[_SPACE]) / n_words),
        1 / n_words,
        (counts.max(initial=1) - 1) / n_words,
        _duplicate_ratio(word_hashes),
        _duplicate_ratio(np.sort(word_hashes)),
        _duplicate_ratio(
            np.sort(word_hashes[:-2] + 3 * word_hashes[1:-1] + 7 * word_hashes[2:])
        ),
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in '.?"。' for line in lines) / n_lines,
        sum(line[0].isupper() for line in lines) / n_lines,
    ]
    metadata_buckets = _hash_strings(document["metadata"].as_py()) % METADATA_BUCKETS
    indices = np.concatenate(
        [
            np.arange(_NUM_STATISTICS),
            _NUM_STATISTICS + metadata_buckets,
            _NUM_STATISTICS + METADATA_BUCKETS + word_buckets,
        ],
        dtype=np.int32,
    )
    return indices, np.concatenate(
        [statistics, np.ones(len(metadata_buckets)), np.sqrt(counts / n_words)],
        dtype=np.float32,
    )


def _build_document_struct(metadata: Sequence[Column]) -> Column:
    categories = (
        F.concat_ws("=", F.lit(str(index)), value.cast("string"))
        for index, value in enumerate(metadata)
    )
    text = empty_if_null(F.col("text")).cast("binary")
    return F.struct(
        text.alias("text"), F.array(*categories).cast("array<string>").alias("metadata")
    )


@dataclass
class FactorisationMachine:
    """``parameters[n]`` holds feature n's weight followed by its latent vector. Statistics are standardised first."""

    bias: float
    parameters: np.ndarray
    centre: np.ndarray
    spread: np.ndarray

    def standardised(self, values: np.ndarray) -> np.ndarray:
        """Return ``values`` with the statistics standardised and soft-clipped so unseen outliers cannot dominate."""
        return np.r_[
            2 * np.tanh((values[:_NUM_STATISTICS] - self.centre) / self.spread / 3),
            values[_NUM_STATISTICS:],
        ]

    def margin(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Compute the log odds of good quality, in time linear in the number of features."""
        terms = self.parameters[indices] * values[:, None]
        sums = terms.sum(axis=0)
        return (
            self.bias
            + sums[0]
            + 0.5 * (np.square(sums[1:]).sum() - np.square(terms[:, 1:]).sum())
        )

    def learn(
        self,
        indices: np.ndarray,
        values: np.ndarray,
        label: float,
        learning_rate: float,
        weight_decay: float,
    ) -> None:
        """Take one SGD step on the logistic loss of a single example."""
        error = sigmoid(self.margin(indices, values)) - label
        active_params = self.parameters[indices]
        gradient = values[:, None] * (
            values @ active_params - active_params * values[:, None]
        )
        gradient[:, 0] = values
        self.parameters[indices] = active_params - learning_rate * (
            error * gradient + weight_decay * active_params
        )
        self.bias -= learning_rate * error


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine, with its training example count and metadata expressions."""

    machine: FactorisationMachine
    examples: int
    metadata: Sequence[Column] = ()

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        metadata: Sequence[Column] = (),
        *,
        max_rows: int = 10_000,
        max_features: int = MAX_FEATURES,
        rank: int = 8,
        steps: int = 20_000,
        max_epochs: int = 100,
        learning_rate: float = 0.1,
        weight_decay: float = 1e-3,
    ) -> "QualityClassifier":
        """Train on the ``text`` of ``docs`` and ``labels`` (``doc_id``, ``quality`` 0 or 1).

        Each ``metadata`` expression over ``docs`` is a categorical feature, with null as its own category. Training
        runs ``steps`` SGD steps, capped at ``max_epochs`` epochs, on at most ``max_rows`` documents and
        ``max_features`` features from ``sample_labelled_documents``. With no usable labels, every score is 0.5.
        """
        class_table = _build_character_class_table()

        def featurise(documents: pa.Array) -> pa.Array:
            indices, values = zip(
                *(_extract_features(document, class_table) for document in documents),
                strict=True,
            )
            pairs = pa.StructArray.from_arrays(
                [np.concatenate(indices), np.concatenate(values)], ["number", "value"]
            )
            return pa.ListArray.from_arrays(np.cumsum([0, *map(len, indices)]), pairs)

        features = apply_in_slices(
            featurise,
            _build_document_struct(metadata),
            "array<struct<number: int, value: float>>",
        )
        sample = sample_labelled_documents(
            docs, features, labels.select("doc_id", "quality"), max_rows, max_features
        )
        examples = [
            [part.to_numpy() for part in example.values.flatten()]
            for example in sample["example"]
        ]
        parameters = np.zeros(
            (_NUM_STATISTICS + METADATA_BUCKETS + WORD_BUCKETS, 1 + rank)
        )
        if not examples:
            return cls(
                FactorisationMachine(
                    0.0, parameters, np.zeros(_NUM_STATISTICS), np.ones(_NUM_STATISTICS)
                ),
                0,
                metadata,
            )
        statistics = np.array([values[:_NUM_STATISTICS] for _, values in examples])
        parameters[:, 1:] = np.random.default_rng(0).normal(
            scale=0.02, size=(len(parameters), rank)
        )
        model = FactorisationMachine(
            0.0, parameters, statistics.mean(axis=0), statistics.std(axis=0) + 0.02
        )
        targets = [float(label["quality"]) for label in sample["label"].to_pylist()]
        steps = min(steps, max_epochs * len(examples))
        for step in range(steps):
            (indices, values), target = (
                examples[step % len(examples)],
                targets[step % len(examples)],
            )
            model.learn(
                indices,
                model.standardised(values),
                target,
                learning_rate * (1 - step / steps),
                weight_decay,
            )
        return cls(model, len(examples), metadata)

    def score(self) -> Column:
        """Return the probability that a row's full ``text`` is of good quality. Null text is scored as empty.

        Rows are scored independently, so duplicate rows get the same score and no shuffle is needed.
        """
        model = self.machine
        class_table = _build_character_class_table()

        def predict_batch(documents: pa.Array) -> pa.Array:
            features = (
                _extract_features(document, class_table) for document in documents
            )
            margins = [
                model.margin(indices, model.standardised(values))
                for indices, values in features
            ]
            return pa.array(sigmoid(np.array(margins)), pa.float64())

        return apply_in_slices(
            predict_batch, _build_document_struct(self.metadata), "double"
        )

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter ``docs`` to rows that score at least ``threshold``, preserving duplicates and all columns.

        If the model had no training examples, its scores are uninformative, so log a warning and keep every row.
        """
        if not self.examples:
            logger.warning("no document has a quality label, so none is filtered out")
            return docs
        return docs.filter(self.score() >= threshold)
