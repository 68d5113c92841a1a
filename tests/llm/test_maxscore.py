"""Tests that MaxScore retrieval matches brute-force scoring while reading fewer postings."""

import math
import random

import pyarrow as pa
import pytest

from foliomark.llm import maxscore, queries
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.llm.corpus import evaluate, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "id bigint, vector map<bigint, bigint>")
    )


def brute_force_top_k(query_vectors: dict, doc_vectors: dict, k: int) -> list[tuple]:
    results = []
    for query_id, query in sorted(query_vectors.items()):
        candidate_ids = doc_vectors.keys() - {query_id}
        scores = {
            doc_id: sum(
                weight * doc_vectors[doc_id].get(term, 0)
                for term, weight in query.items()
            )
            for doc_id in candidate_ids
        }
        top_ids = sorted(scores, key=lambda doc_id: (-scores[doc_id], doc_id))[:k]
        results += [
            (query_id, rank, doc_id, scores[doc_id])
            for rank, doc_id in enumerate(top_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    ("terms", "filled", "least", "greatest"),
    [(12, 12, -30, 30), (200, 6, 1, 50), (3, 3, -1, 1), (8, 5, -(10**8), 10**8)],
    ids=["dense", "sparse", "full of ties", "large weights"],
)
def test_search_matches_brute_force_across_shards_and_blocks(
    spark, terms, filled, least, greatest
):
    rng = random.Random(terms)
    ids = range(-50, 650)
    doc_vectors = {
        doc_id: {
            term: rng.randint(least, greatest)
            for term in rng.sample(range(terms), filled)
        }
        for doc_id in ids
    }
    query_vectors = {
        doc_id: vector for doc_id, vector in doc_vectors.items() if doc_id % 20 == 0
    }
    options = {"exclude_own_id": True, "shard_documents": 250, "block_queries": 16}
    result_df = maxscore.retrieve_top_k(
        make_vectors_df(spark, query_vectors.items()),
        make_vectors_df(spark, doc_vectors.items()),
        5,
        **options,
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        query_vectors, doc_vectors, 5
    )


def test_non_essential_postings_are_probed_and_never_traversed(monkeypatch):
    rare_term, common_term = 1, 2
    rows = [
        {"id": n, "terms": [common_term, rare_term], "weights": [1, 10 + n]}
        for n in range(9)
    ]
    rows += [{"id": n, "terms": [common_term], "weights": [1]} for n in range(9, 999)]
    shard = maxscore.IndexShard(pa.Table.from_pylist(rows))
    monkeypatch.setattr(
        shard.postings[common_term], "traverse", lambda *_: pytest.fail("traversed")
    )
    ids, scores = shard.search([common_term, rare_term], [1, 5], 3)
    assert (ids.tolist(), scores.tolist()) == ([8, 7, 6], [91, 86, 81])


@pytest.mark.parametrize(
    ("asking", "shards", "blocks"),
    [(0, 1, 1), (300, 1, 1), (10_000, 1, 20), (100_000, 400, 10), (2**20, 30_000, 32)],
    ids=[
        "no queries",
        "a small batch",
        "idle tasks",
        "just enough cells",
        "bound by memory",
    ],
)
def test_query_block_count_is_minimum_needed_for_memory_and_parallelism(
    asking, shards, blocks
):
    assert (
        maxscore.choose_query_block_count(
            asking, shards, tasks=1000, block_queries=2**15
        )
        == blocks
    )


def test_retrieve_top_k_handles_edge_cases(spark):
    rows = [
        (1, {0: 2}),
        (1, {0: 2}),
        (2, {0: -3, 1: None}),
        (3, {}),
        (4, None),
        (None, {0: 9}),
        (5, {0: 2**40}),
    ]
    result_df = maxscore.retrieve_top_k(
        make_vectors_df(spark, rows[:2] + rows[3:]), make_vectors_df(spark, rows), 9
    )
    assert collect_sorted_rows(result_df) == [
        *[(1, 1, 5, 2**41), (1, 2, 1, 4), (1, 3, 3, 0), (1, 4, 2, -6)],
        *[(3, 1, 1, 0), (3, 2, 2, 0), (3, 3, 3, 0), (3, 4, 5, 0)],
        *[(5, 1, 5, 2**63 - 1), (5, 2, 1, 2**41), (5, 3, 3, 0), (5, 4, 2, -3 * 2**40)],
    ]
    assert maxscore.retrieve_top_k(
        make_vectors_df(spark, []), make_vectors_df(spark, rows), 9
    ).isEmpty()
    assert maxscore.retrieve_top_k(
        make_vectors_df(spark, rows), make_vectors_df(spark, []), 9
    ).isEmpty()


def test_quantise_vector_floors_values_and_returns_null_for_non_finite_input(spark):
    vectors = [[0.5, -0.001, 3e38], [], None, [1.0, None], [math.nan], [-math.inf]]
    actual = evaluate(
        spark,
        lambda vector: maxscore.quantise_vector(vector, 64),
        vectors,
        "array<float>",
    )
    assert actual == [[(0, 32), (1, -1), (2, 2**63 - 1)], [], None, None, None, None]


def test_nearest_embeddings_match_reference_sql(spark, sample_data):
    assert_matches_sql(
        queries.nearest_embeddings(spark, sample_data),
        queries.NEAREST_EMBEDDINGS_SQL,
        sample_data,
    )
