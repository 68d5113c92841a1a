"""Tests that SimHash fingerprints and near-duplicate groups match a brute-force reference implementation."""

import random
import re
import string
from itertools import combinations

import pytest
import xxhash

from foliomark.llm import queries, simhash
from foliomark.llm.components import connected_components
from tests.comparison import assert_rows_equal, collect_sorted_rows
from tests.llm.corpus import documents, evaluate, generate_text


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def plain_simhash(text: str | None) -> int:
    lowered = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 3, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[start : start + 4]).encode(), 42)
        for start in shingle_starts
    ]
    return signed(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "a B\x0bc",
        "É é\xa0x\x1cy z w v",
        "a b c d e",
        "la " * 70_000,
        generate_text(1, 40_000),
    ]
    assert evaluate(spark, simhash.fingerprint, texts) == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize(
    ("max_distance", "shard_variants"),
    [(0, 99), (1, 99), (3, 2**20), (4, 2**20), (4, 2**10)],
)
def test_edges_yield_same_components_as_pairwise_comparison(
    spark, max_distance, shard_variants
):
    rng, values = random.Random(max_distance), [0, 2**64 - 1, 2**63]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        )
    values = list(map(signed, values))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = collect_sorted_rows(
        simhash.find_fingerprint_edges(fingerprints_df, max_distance, shard_variants)
    )
    similar_pairs = [
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    ]
    assert all(0 < hamming_distance(*edge) <= max_distance for edge in edges)
    assert find_connected_components(values, edges) == find_connected_components(
        values, similar_pairs
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(2000, n) for n in range(1000, 1900)]
        + [(-1, -2), (-2, -1)]
    )
    edges_df = spark.createDataFrame(
        [*edges, (7000, 7000), (1, None)], "a long, b long"
    )
    actual = dict(collect_sorted_rows(connected_components(edges_df)))
    assert find_connected_components(
        actual, actual.items()
    ) == find_connected_components({n for edge in edges for n in edge}, edges)


def test_sample_documents_match_brute_force(spark, sample_data):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_data}/documents.parquet"), "doc_id", "text"
    )
    hashes = {doc_id: plain_simhash(text) for doc_id, text in docs}
    similar_pairs = [
        (a, b)
        for a, b in combinations(hashes, 2)
        if hamming_distance(hashes[a], hashes[b]) <= 4
    ]
    component_ids = find_connected_components(hashes, similar_pairs)
    expected = [
        (doc_id, f"{value % 2**64:016x}", component_ids[doc_id])
        for doc_id, value in hashes.items()
    ]
    assert (
        collect_sorted_rows(queries.simhash_components(spark, sample_data)) == expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    text = generate_text(1, 3000)
    other_text = generate_text(2)
    docs_df = documents(
        spark,
        [
            (5, text),
            (5, text),
            (9, f"{text} more"),
            (None, text),
            (5, other_text),
            (7, None),
            (6, " "),
        ],
    )
    groups = collect_sorted_rows(
        simhash.find_near_duplicate_groups(docs_df), "doc_id", "component_id"
    )
    assert_rows_equal(
        groups, [(5, 5), (5, 5), (9, 5), (None, 5), (5, 5), (7, 6), (6, 6)]
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        collect_sorted_rows(deduplicated_df, "doc_id", "text", "row"),
        [(5, text, "extra"), (5, other_text, "extra"), (6, " ", "extra")],
    )
    assert simhash.drop_near_duplicates(docs_df.limit(0)).isEmpty()
