"""Shared classifier utilities: bounded sampling of labelled documents and the logistic function."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomark.operators.keyed import first_per_key
from foliomark.workspace import materialize_as_parquet

# At eight bytes per feature, this caps a sample at 128 MiB regardless of document length.
MAX_FEATURES = 2**24


def sigmoid(margin: np.ndarray | float) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margin)


def sample_labelled_documents(
    docs: DataFrame,
    features: Column,
    labels: DataFrame,
    max_rows: int,
    max_features: int = MAX_FEATURES,
) -> pa.Table:
    """Sample labelled documents, returning each one's ``features`` array as ``example`` and its ``label`` struct.

    Documents are sampled uniformly in a deterministic order, until ``max_rows`` is reached or the next document
    would push the total feature count above ``max_features``. Labels with no matching document, a null ``doc_id``
    or a null value are dropped. Duplicate ids count once, taking the maximum of each label.
    Only the sampled ids are broadcast, and ``features`` is computed only for them, so no text is shuffled.
    """
    max_labels = F.struct(
        *(F.max(name).alias(name) for name in labels.columns if name != "doc_id")
    )
    valid_labels = labels.dropna().join(docs.select("doc_id"), "doc_id", "left_semi")
    valid_labels = materialize_as_parquet(
        valid_labels.groupBy("doc_id").agg(max_labels.alias("label"))
    )
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    # Pre-filter to slightly more rows than needed, so the input to the sort is bounded too.
    fraction = (1.1 * max_rows + 100) / max(1, valid_labels.count())
    sampled_labels = F.broadcast(
        valid_labels.filter(sample_key < fraction)
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )
    examples = docs.join(sampled_labels, "doc_id", "left_semi").select(
        "doc_id", features.alias("example")
    )
    sample = materialize_as_parquet(
        first_per_key(examples, ["doc_id"], [F.xxhash64("example")]).join(
            sampled_labels, "doc_id"
        )
    )
    sizes = (
        sample.select(sample_key.alias("draw"), F.size("example").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    over_limit_keys = sizes["draw"].to_numpy()[np.cumsum(sizes["size"]) > max_features]
    return (
        sample.filter(sample_key < over_limit_keys.min(initial=1.0))
        .orderBy(sample_key, "doc_id")
        .toArrow()
    )
