"""Tests that mix targets, quotas and shards are exact and quota splits follow the hypergeometric distribution."""

import math
import re
import statistics
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from foliomark.llm import mixing, queries
from foliomark.llm.hypergeometric import sample_hypergeometric, split_quotas
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import with_conflicting_columns


def make_corpus_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id bigint, source string, text string"
        ).coalesce(2)
    )


def compute_expected_targets(
    sizes: dict, weights: dict, budget: Fraction, max_epochs: int
) -> dict:
    """Compute per-source targets by iteratively applying the epoch cap and redistributing the remaining budget."""
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                s: max_epochs * sizes[s]
                for s, target in targets.items()
                if target > max_epochs * sizes[s]
            }
        ):
            return capped | targets
        capped |= newly_capped


@pytest.mark.parametrize(
    ("total", "good", "draws"), [(20, 7, 9), (10, 9, 8), (5, 5, 5), (4000, 1500, 2000)]
)
def test_hypergeometric_samples_match_exact_cdf(spark, total, good, draws):
    params = (F.lit(value).cast("bigint") for value in (total, good, draws))
    observed_counts = Counter(
        sample
        for (sample,) in spark.range(6000)
        .select(sample_hypergeometric(*params, F.col("id")))
        .collect()
    )
    cdf_error = 0
    for outcome in range(min(good, draws) + 1):
        probability = (
            math.comb(good, outcome)
            * math.comb(total - good, draws - outcome)
            / math.comb(total, draws)
        )
        cdf_error += observed_counts[outcome] / 6000 - probability
        assert abs(cdf_error) < 0.025


def test_split_quotas_preserves_marginals_and_matches_global_shuffle_variance(spark):
    source_ranges = [
        ("a", 0, 30_000),
        ("none", 30_000, 30_000),
        ("one", 30_000, 30_001),
        ("b", 30_001, 90_007),
    ]
    quotas_df = spark.createDataFrame(
        source_ranges, "source string, start long, end long"
    )
    allocations = collect_sorted_rows(split_quotas(quotas_df, 90_007, 300, seed=1))
    source_totals, shard_sizes = Counter(), Counter()
    for source, shard, offset, count in allocations:
        assert offset == source_totals[source]
        source_totals[source] += count
        shard_sizes[shard] += count
    assert source_totals == {"a": 30_000, "one": 1, "b": 60_006}
    assert shard_sizes == {shard: 300 + (shard < 7) for shard in range(300)}
    variance = statistics.variance(
        count for source, _, _, count in allocations if source == "a"
    )
    assert variance == pytest.approx(300 * 1 / 3 * 2 / 3, rel=0.25)


def test_source_mix_meets_word_count_targets(spark, sample_data):
    docs = collect_sorted_rows(
        spark.read.parquet(f"{sample_data}/documents.parquet"),
        "doc_id",
        "source",
        "text",
    )
    word_counts = {
        doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", text)) for doc_id, _, text in docs
    }
    sizes, sampled_words = Counter(), Counter()
    for doc_id, source, _ in docs:
        sizes[source] += word_counts[doc_id]
    targets = compute_expected_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))},
        Fraction(3, 2),
        2,
    )
    usage = queries.source_mix(spark, sample_data).collect()
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        assert row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert sorted((row.doc_id, row.size) for row in usage) == sorted(
        word_counts.items()
    )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


def test_blocks_are_disjoint_and_mix_is_independent_of_partitioning(spark):
    docs_df = make_corpus_df(
        spark, [(n, "hot" if n % 3 else "cold", "w " * 4) for n in range(600)]
    )
    config = mixing.MixConfig(
        mixing.named_weights({"hot": 1, "cold": 1}),
        max_epochs=2,
        block_words=8,
        min_shards=5,
    )
    columns = [
        "shard",
        "position",
        "origin.source",
        "block",
        "identity.doc_id",
        "epoch",
    ]
    draws = collect_sorted_rows(mixing.plan_mix(docs_df, config).draws, *columns)
    assert [row[:2] for row in draws] == [
        (shard, position) for shard in range(5) for position in range(1, 121)
    ]
    assert Counter(row[2] for row in draws) == {"hot": 300, "cold": 300}
    assert (
        len({row[4:] for row in draws}) == 600
        and len({(row[0], *row[2:4]) for row in draws}) == 300
    )
    mixed_df = mixing.mix_documents(
        docs_df.repartition(7), replace(config, whole_documents=True)
    )
    assert [row.doc_id for row in mixed_df.collect()] == [row[4] for row in draws]
    assert mixed_df.dtypes == docs_df.dtypes


def test_plan_mix_handles_edge_cases(spark):
    long_text = "w " * 100_000
    rows = [(1, "a", long_text)] * 2 + [
        (2, "B", None),
        (None, None, "x y\tz " * 100_000),
        (3, "é", ""),
        (3, "é", "p q"),
    ]
    usage_df = mixing.plan_mix(make_corpus_df(spark, rows), queries.MIX_CONFIG).usage()
    assert collect_sorted_rows(
        usage_df, "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (None, 300_000, 300_000, pytest.approx(599_999 * 5 / 7), 428_571),
        (1, 100_000, 100_000, pytest.approx(599_999 * 2 / 7), 171_428),
        (2, 0, 0, 0, 0),
        (3, 0, 2, 4, 0),
        (3, 2, 2, 4, 4),
    ]
    assert (
        mixing.plan_mix(make_corpus_df(spark, []), queries.MIX_CONFIG).usage().isEmpty()
    )


def test_excess_budget_respects_epoch_caps_and_skips_unweighted_sources(spark):
    docs_df = make_corpus_df(spark, [(1, "a", "x y"), (2, "b", "x y z"), (3, "c", "x")])
    config = mixing.MixConfig(
        mixing.named_weights({"a": 9, "b": 1}), budget=5, max_epochs=1.5, min_shards=1
    )
    usage_df = mixing.plan_mix(docs_df, config).usage()
    assert collect_sorted_rows(usage_df, "doc_id", "target", "taken") == [
        (1, 3, 3),
        (2, 4.5, 4),
        (3, 0, 0),
    ]
