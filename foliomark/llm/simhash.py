"""Near-duplicate document detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints are within a given Hamming distance if and only if their Hamming balls of half that radius
share a variant. Each distinct fingerprint therefore emits its whole ball, the variants are shuffled, and
fingerprints that collide on a variant are verified and connected by an edge.

A ball is large (2,081 variants for distance 4), so it is shuffled in packed form. A variant's shard is the
XOR fold of its bits, which is linear: the flip masks that map a fingerprint into a shard depend only on that
fingerprint and shard. One ``(shard, fingerprint)`` row thus represents all its variants in that shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from foliomark.llm.components import connected_components
from foliomark.llm.expressions import empty_if_null
from foliomark.llm.rows import document_key, join_document_rows
from foliomark.operators.keyed import skew_join
from foliomark.workspace import materialize_as_parquet, get_shuffle_partitions

BITS = 64
SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in over half of
    the XXH64 hashes of the word shingles, including duplicates. A text shorter than a shingle counts as one shingle.
    Null text and text with no words have fingerprint 0.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(empty_if_null(text).cast("binary"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[start:] for start in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


class _HammingBall:
    """All XOR masks that flip at most ``radius`` bits, grouped by their effect on a value's shard id."""

    def __init__(self, radius: int, shard_bits: int) -> None:
        self.shard_bits = shard_bits
        bit_combinations = (
            bits
            for count in range(radius + 1)
            for bits in combinations(range(BITS), count)
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
        )
        masks_by_delta = defaultdict(list)
        for delta, mask in zip(self.shard_of(masks).tolist(), masks, strict=True):
            masks_by_delta[delta].append(mask)
        self.flips_by_move = {
            delta: np.array(group) for delta, group in masks_by_delta.items()
        }

    def shard_of(self, values: np.ndarray) -> np.ndarray:
        folded = np.bitwise_xor.reduce(
            [values >> shift for shift in range(0, BITS, self.shard_bits)]
        )
        return (folded & ((1 << self.shard_bits) - 1)).astype(np.int64)

    def unpack(
        self, shard: int, fingerprints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield arrays of the variants in ``shard`` and the source fingerprint of each variant."""
        shard_deltas = self.shard_of(fingerprints) ^ shard
        for delta in np.unique(shard_deltas).tolist():
            sources = fingerprints[shard_deltas == delta]
            masks = self.flips_by_move[delta]
            yield (sources[:, None] ^ masks).ravel(), np.repeat(sources, len(masks))


def _build_verified_edges(
    variants: np.ndarray, sources: np.ndarray, max_distance: int
) -> np.ndarray:
    """Link each variant's source fingerprints to its nearest source, giving the same connectivity as all pairs."""
    order = np.argsort(variants)
    same_as_next = np.diff(variants[order]) == 0
    collision_indices = order[np.r_[same_as_next, False] | np.r_[False, same_as_next]]
    variants = variants[collision_indices]
    sources = sources[collision_indices]
    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    variants = variants[order]
    sources = sources[order]
    nearest = sources[np.searchsorted(variants, variants)]
    distance = np.bitwise_count(nearest ^ sources)
    pairs = np.stack([np.minimum(nearest, sources), np.maximum(nearest, sources)])
    return np.unique(pairs[:, (distance > 0) & (distance <= max_distance)], axis=1)


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Drop redundant edges with union-find, leaving each near-duplicate cluster with fewer edges than members."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parents[node]
        return node

    forest_indices = []
    for index, (a, b) in enumerate(edges.T.tolist()):
        low, high = sorted((find_root(a), find_root(b)))
        if low != high:
            parents[high] = low
            forest_indices.append(index)
    return edges[:, forest_indices]


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = 4, variants_per_shard: int = 2**20
) -> DataFrame:
    """Find edges ``(a, b)`` between ``fingerprint`` values that differ in at most ``max_distance`` bits.

    Not every matching pair is returned, but every matching pair is connected through the returned edges.
    ``variants_per_shard`` is an approximate limit on shard size. It controls task memory, not connectivity.
    """
    distinct = materialize_as_parquet(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    radius = math.ceil(max_distance / 2)
    num_variants = distinct.count() * sum(
        math.comb(BITS, num_flips) for num_flips in range(radius + 1)
    )
    num_partitions = get_shuffle_partitions(distinct.sparkSession)
    ball = _HammingBall(
        radius, shard_bits=max(1, (num_variants // variants_per_shard).bit_length())
    )

    @F.arrow_udf("bigint")
    def compute_base_shard(values: pa.Array) -> pa.Array:
        return pa.array(ball.shard_of(values.to_numpy().view(np.uint64)))

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        unpacked = ball.unpack(
            shard["shard"][0].as_py(), shard["fingerprint"].to_numpy().view(np.uint64)
        )
        variants, sources = map(np.concatenate, zip(*unpacked, strict=True))
        a, b = _build_spanning_forest(
            _build_verified_edges(variants, sources, max_distance)
        ).astype(np.int64)
        return pa.table({"a": a, "b": b})

    shard_deltas = F.lit(np.array(list(ball.flips_by_move), np.int64))
    # Set the partition count for both stages, since Spark would otherwise derive it from their small input size.
    packed = (
        distinct.repartition(num_partitions, "fingerprint")
        .withColumn("home", compute_base_shard("fingerprint"))
        .withColumn("move", F.explode(shard_deltas))
        .select(F.col("home").bitwiseXOR(F.col("move")).alias("shard"), "fingerprint")
    )
    return (
        packed.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(find_shard_edges, "a bigint, b bigint")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key (``identity``), ``fingerprint`` and the representative fingerprint of its ``component``."""
    simhash = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    hashed = materialize_as_parquet(
        docs.select(document_key("text").alias("identity"), simhash)
    )
    components = connected_components(
        find_fingerprint_edges(hashed, max_distance)
    ).toDF("fingerprint", "component")
    return skew_join(hashed, components, "fingerprint").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``, which needs ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the row's connected component, including its own. Fingerprints are
    deduplicated before edges are built. Null and empty texts have fingerprint 0 and are matched like any other.
    Duplicate rows are preserved. Rows with a null id are grouped too, but ``component_id`` is null only if the
    group has no other id. Other columns are ignored. Empty input gives empty output.
    """
    members = _assign_components(docs, shingle_words, max_distance).select(
        "identity.doc_id", "fingerprint", "component"
    )
    component_ids = members.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return skew_join(members, component_ids, "component").drop("component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one full row per group from ``find_near_duplicate_groups``: the smallest id, with nulls last."""
    sort_key = F.struct(F.col("identity.doc_id").isNull(), "identity")
    groups = _assign_components(docs, shingle_words, max_distance).groupBy("component")
    return join_document_rows(
        docs, groups.agg(F.min(sort_key)["identity"].alias("identity")), "text"
    ).select("row.*")
