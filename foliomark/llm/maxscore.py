"""Exact top-k search by integer inner product, using MaxScore (Turtle and Flood, 1995).

Documents are partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard
for one block. Query terms are sorted by their score upper bounds. The trailing terms, whose combined bounds cannot
put a document in the top k, are non-essential. Only essential posting lists are traversed; the others are probed
only for documents that can still reach the top k. The per-shard results are then merged.
"""

import math
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from foliomark.llm.expressions import let
from foliomark.operators.keyed import first_per_key, top_per_key
from foliomark.workspace import get_shuffle_partitions

# The initial threshold comes from fully scoring the top (this value * k) documents after a third of the terms.
_SEEDS_PER_RESULT = 8
# With fewer queries than this in a block, indexing a shard costs more than searching it.
_MIN_BLOCK_SIZE = 2**9
# (shard, block) cells are hash-partitioned across tasks, so having several per task reduces skew from collisions.
_CELLS_PER_TASK = 4


class _PostingList:
    """One term's weights in a shard. Frequent terms are stored as a dense array without document indices."""

    def __init__(
        self, doc_indices: np.ndarray, weights: np.ndarray, shard_size: int
    ) -> None:
        self.least = int(weights.min(initial=0))
        self.greatest = int(weights.max(initial=0))
        self.documents = doc_indices
        self.weights = weights
        if 4 * len(doc_indices) >= shard_size:
            self.documents = None
            self.weights = np.zeros(shard_size, weights.dtype)
            self.weights[doc_indices] = weights

    def bound(self, query_weight: int) -> int:
        """Return the term's score upper bound. It is never negative, since an absent term contributes 0."""
        return query_weight * (self.greatest if query_weight > 0 else self.least)

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        if self.documents is None:
            scores += query_weight * self.weights
        else:
            scores[self.documents] += query_weight * self.weights

    def probe(self, candidates: np.ndarray, query_weight: int) -> np.ndarray:
        if self.documents is None:
            return query_weight * self.weights.take(candidates)
        positions = np.searchsorted(self.documents[:-1], candidates)
        return (
            query_weight
            * self.weights[positions]
            * (self.documents[positions] == candidates)
        )


class IndexShard:
    """An inverted index over a table of ``id``, ``terms`` and ``weights``."""

    def __init__(self, documents: pa.Table, score_type: type = np.int64) -> None:
        documents = documents.sort_by("id")
        self.ids = documents["id"].to_numpy()
        self.score_type = score_type
        term_lists = documents["terms"].combine_chunks()
        terms = term_lists.flatten().to_numpy()
        doc_indices = np.repeat(np.arange(len(term_lists)), term_lists.value_lengths())
        weights = (
            documents["weights"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(score_type)
        )
        order = np.argsort(terms, kind="stable")
        term_groups = filter(
            len, np.split(order, np.flatnonzero(np.diff(terms[order])) + 1)
        )
        self.postings = {
            int(terms[group[0]]): _PostingList(
                doc_indices[group], weights[group], len(term_lists)
            )
            for group in term_groups
        }

    def search(
        self, terms: list[int], query_weights: list[int], k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents, ordered by descending score, then ascending id."""
        k = min(k, len(self.ids))
        query_postings = [
            (self.postings[t], weight)
            for t, weight in zip(terms, query_weights, strict=True)
            if t in self.postings
        ]
        query_postings.sort(key=lambda entry: -entry[0].bound(entry[1]))
        # suffix_bounds[n] is an upper bound on the total score contribution of query_postings[n:].
        suffix_bounds = [
            *accumulate(
                (postings.bound(weight) for postings, weight in query_postings[::-1]),
                initial=0,
            )
        ][::-1]
        scores, num_traversed = np.zeros(len(self.ids), self.score_type), math.ceil(
            len(query_postings) / 3
        )
        for postings, weight in query_postings[:num_traversed]:
            postings.traverse(scores, weight)
        num_seeds = min(_SEEDS_PER_RESULT * k, len(scores))
        seeds = np.argpartition(scores, -num_seeds)[-num_seeds:]
        seed_scores = scores[seeds] + sum(
            postings.probe(seeds, weight)
            for postings, weight in query_postings[num_traversed:]
        )
        threshold = int(np.sort(seed_scores)[-k])

        while (
            num_traversed < len(query_postings)
            and suffix_bounds[num_traversed] >= threshold
        ):
            query_postings[num_traversed][0].traverse(
                scores, query_postings[num_traversed][1]
            )
            num_traversed += 1
        candidates = np.flatnonzero(scores >= threshold - suffix_bounds[num_traversed])
        scores = scores[candidates]
        for (postings, weight), remaining_bound in zip(
            query_postings[num_traversed:],
            suffix_bounds[num_traversed + 1 :],
            strict=True,
        ):
            scores += postings.probe(candidates, weight)
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            candidates = candidates.take(competitive)
            scores = scores.take(competitive)
        top_k = np.argsort(-scores, kind="stable")[:k]
        return self.ids[candidates[top_k]], scores[top_k]


def quantise_vector(vector: Column, scale: int) -> Column:
    """Convert a float vector to a map from index to ``floor(scale * x)``; null if any ``x`` is null or non-finite."""

    def to_map(values: Column) -> Column:
        all_finite = F.forall(
            values, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
        )
        return F.when(
            all_finite,
            F.map_from_entries(
                F.transform(values, lambda x, i: F.struct(i, F.floor(scale * x)))
            ),
        )

    return let(vector.cast("array<double>"), to_map)


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vector = F.map_filter(
        F.col("vector").cast("map<bigint, bigint>"), lambda _, weight: weight != 0
    )
    sparse_vector = let(
        vector,
        lambda nonzero: F.struct(
            F.map_keys(nonzero).alias("terms"), F.map_values(nonzero).alias("weights")
        ),
    )
    df = df.select(F.col("id").cast("bigint"), F.inline(F.array(sparse_vector)))
    return first_per_key(df.dropna(), ["id"], ["terms", "weights"])


def _longest(vectors: pa.Table) -> float:
    weights = vectors["weights"].combine_chunks()
    squares = np.square(weights.flatten().to_numpy(), dtype=float)
    return math.sqrt(
        np.bincount(weights.value_parent_indices(), squares).max(initial=0)
    )


def _select_score_dtype(queries: pa.Table, documents: pa.Table) -> type:
    """Return the narrowest dtype in which no score can overflow."""
    score_bound = max(1, _longest(queries)) * max(1, _longest(documents))
    return (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )


def choose_query_block_count(
    num_queries: int, num_shards: int, tasks: int, block_queries: int
) -> int:
    """Return the smallest query block count that keeps each block within memory and all tasks busy.

    Each additional block shuffles another copy of all documents and rebuilds the index of every shard.
    """
    blocks_for_parallelism = min(
        math.ceil(_CELLS_PER_TASK * tasks / num_shards),
        math.ceil(num_queries / _MIN_BLOCK_SIZE),
    )
    return max(1, math.ceil(num_queries / block_queries), blocks_for_parallelism)


def retrieve_top_k(
    queries: DataFrame,
    documents: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    shard_documents: int = 2**15,
    block_queries: int = 2**15,
) -> DataFrame:
    """Return ``(query_id, rank, id, score)`` for each query's top ``k`` documents, or all if there are fewer.

    Both inputs have an ``id`` and a ``vector``, a map from integer terms to signed integer weights. Ties are broken
    by ascending id. Missing or null weights count as 0, so an empty vector always scores 0. Rows with a null id or
    vector are dropped. Rows are deduplicated by id, keeping the vector that sorts first. Scores are clamped to the
    range of a long. Other columns are ignored, and an empty input produces no rows.

    A task holds about ``shard_documents`` documents and at most about ``block_queries`` queries at a time. Lower
    them for very long vectors; neither changes the result.
    """
    num_shards = max(1, math.ceil(documents.count() / shard_documents))
    tasks = get_shuffle_partitions(documents.sparkSession)
    num_blocks = choose_query_block_count(
        queries.count(), num_shards, tasks, block_queries
    )
    schema = pa.schema(dict.fromkeys(("query_id", "id", "score"), pa.int64()))

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not block.num_rows or not shard.num_rows:
            return schema.empty_table()
        index = IndexShard(shard, _select_score_dtype(block, shard))
        hits = []
        for query in (
            row
            for batch in block.to_batches(_MIN_BLOCK_SIZE)
            for row in batch.to_pylist()
        ):
            ids, scores = index.search(
                query["terms"], query["weights"], k + exclude_own_id
            )
            hits.append((np.full(len(ids), query["id"]), ids, scores))
        query_ids, ids, scores = map(np.concatenate, zip(*hits, strict=True))
        return pa.table(
            [query_ids, ids, scores.clip(-(2**63), 2**63 - 1).astype(np.int64)], schema
        )

    def group_by_cell(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        partition_cols = {
            bucket_col: F.pmod(F.xxhash64("id"), num_buckets).cast("int"),
            replica_col: F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1))),
        }
        # Fix the partition count, since adaptive query execution sizes partitions by bytes rather than compute cost.
        return (
            _prepare_vectors(df)
            .withColumns(partition_cols)
            .repartition(tasks, "shard", "block")
            .groupBy("shard", "block")
        )

    query_groups = group_by_cell(queries, "block", num_blocks, "shard", num_shards)
    document_groups = group_by_cell(documents, "shard", num_shards, "block", num_blocks)
    hits = query_groups.cogroup(document_groups).applyInArrow(
        search_shard, "query_id bigint, id bigint, score bigint"
    )
    if exclude_own_id:
        hits = hits.filter(F.col("id") != F.col("query_id"))
    top_hits = top_per_key(hits, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return top_hits.select("query_id", "rank", "id", "score")
