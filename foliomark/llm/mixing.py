"""Mix data sources according to target weights, using only built-in expressions.

Each source's documents are sorted in a seeded random order that repeats every epoch. This sequence is truncated at
the source's target and split into blocks of equal word count. A binary tree splits the exact block quotas across
shards. Each shard takes its share from a permutation of the source's blocks and is then shuffled independently, so
every shard is an unbiased sample of the mix. Planning uses only ids and sizes, and no task holds an entire source.

Null texts have zero words, and documents with zero words are never sampled. A null source is treated as a regular
source. Rows are deduplicated on ``doc_id``, ``source`` and ``text``; null and duplicate ids are otherwise allowed.
Other columns do not affect sampling, and empty input produces an empty mix. Results are deterministic regardless
of input partitioning or order.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foliomark.llm.expressions import integer_divide, word_count
from foliomark.llm.feistel import permute_number
from foliomark.llm.hypergeometric import split_quotas
from foliomark.llm.rows import document_key, join_document_rows
from foliomark.operators.keyed import skew_join
from foliomark.operators.ordered import (
    OrderedGroups,
    running_sum,
    with_global_row_number,
)
from foliomark.workspace import run_concurrently, materialize_as_parquet

WeightFunction = Callable[[DataFrame], DataFrame]
"""Adds a ``weight`` column to a DataFrame with ``source`` and ``source_size`` columns."""


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to ``default``."""
    weight_map = F.create_map(
        *(
            F.lit(part)
            for name, weight in weights.items()
            for part in (name, float(weight))
        )
    )
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(default))
    )


def cyclic_weights(pattern: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through ``pattern`` over the sources in code-point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_global_row_number(sources, "rank", [F.asc_nulls_last("source")])
        return ranked.withColumn(
            "weight", F.lit(list(pattern))[(F.col("rank") - 1) % len(pattern)]
        ).drop("rank")

    return add_weights


@dataclass(frozen=True)
class MixConfig:
    """Sampling and sharding settings for a data mix.

    ``budget`` times the total word count is allocated across sources in proportion to ``weights``. Each source is
    capped at ``max_epochs`` times its own word count, and any excess is redistributed to the others. A source's
    last document is truncated to meet the target exactly. With ``whole_documents``, it is instead included in full
    if at least half of it fits.
    """

    weights: WeightFunction
    budget: float = 1.0
    max_epochs: float = 1.0
    whole_documents: bool = False
    block_words: int = 2048
    shard_blocks: int = 4096
    min_shards: int = 64
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. In each table, ``origin`` wraps the source in a struct as a null-safe join key.

    ``documents`` has ``identity`` and ``size``. ``sources`` has ``source_size``, ``target`` and ``blocks``.
    ``draws`` has one row per sampled copy of a document: its ``identity`` and ``epoch``, the number of leading
    ``words`` used, its starting ``block``, and its ``shard`` and ``position`` within that shard.
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame
    shards: int

    def usage(self) -> DataFrame:
        """Return per-document usage: source size and target, words ``taken``, copies, and first shard and position."""
        first_occurrence = F.min(F.struct("shard", "position"))
        usage_stats = self.draws.groupBy("identity").agg(
            F.sum("words").alias("taken"),
            F.count("*").alias("copies"),
            first_occurrence["shard"].alias("first_shard"),
            first_occurrence["position"].alias("first_position"),
        )
        joined = skew_join(self.documents, self.sources, "origin").join(
            usage_stats, "identity", "left"
        )
        output_cols = [
            "identity.doc_id",
            "size",
            "source_size",
            "target",
            *usage_stats.columns[1:],
            "origin.source",
        ]
        return joined.select(output_cols).fillna(0, ["taken", "copies"])


def _compute_quotas(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target by water-filling, its word and block quotas, and its ``end`` block offset."""
    sizes = materialize_as_parquet(
        documents.groupBy("origin.source").agg(F.sum("size").alias("source_size"))
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(config.max_epochs)
    sources = config.weights(sizes).withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    # Sort by descending cap-to-weight ratio, so the sources that reach their caps first come last.
    ordered = OrderedGroups.of(
        sources, [], [F.try_divide(cap, weight).desc_nulls_first(), "source"]
    )
    usable_cap = F.when(weight > 0, cap)
    running_totals = ordered.with_running(
        weights=running_sum(weight), caps=running_sum(usable_cap)
    ).to_frame()
    total_words, total_cap = (
        sources.agg(F.sum("source_size"), F.sum(usable_cap)).fillna(0).first()
    )
    # Each candidate level assumes all later sources are capped. A wrong assumption only lowers it, so take the max.
    candidate_levels = F.try_divide(
        config.budget * total_words - total_cap + F.col("caps"), F.col("weights")
    )
    water_level = running_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least(cap, weight * water_level)
    quota = F.least(F.round(target).cast("bigint"), F.floor(cap))
    num_blocks = integer_divide(quota + config.block_words - 1, config.block_words)
    quotas = ordered.with_columns(
        target=target, quota=quota, blocks=num_blocks
    ).with_running(end=running_sum(num_blocks))
    output_cols = ["source_size", "weight", "target", "quota", "blocks", "end"]
    return materialize_as_parquet(
        quotas.to_frame().select(F.struct("source").alias("origin"), *output_cols)
    )


def _assign_blocks_to_shards(
    sources: DataFrame, num_blocks: int, num_shards: int, config: MixConfig
) -> DataFrame:
    """Return ``(origin, block, shard)``. Shards get consecutive, disjoint ranges of each source's permuted blocks."""
    start = (F.col("end") - F.col("blocks")).alias("start")
    block_ranges = sources.select(
        F.struct("origin", "blocks").alias("source"), start, "end"
    )
    slot_range = F.sequence("earlier", F.col("earlier") + F.col("count") - 1)
    shard_quotas = split_quotas(block_ranges, num_blocks, num_shards, config.seed)
    slots = shard_quotas.select(
        "source.*", "shard", F.explode(slot_range).alias("slot")
    )
    key = F.concat(F.lit(f"{config.seed}|"), F.to_json("origin"))
    block = permute_number(F.col("slot"), F.col("blocks"), key)
    return materialize_as_parquet(slots.select("origin", block.alias("block"), "shard"))


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan sampling and shard assignment for ``docs`` (``doc_id``, ``source``, ``text``). Texts are read once."""
    origin = F.struct("source").alias("origin")
    size = F.col("size")
    key = document_key("source", "text").alias("identity")
    doc_sizes = docs.select(key, origin, word_count(F.col("text")).alias("size"))
    documents = materialize_as_parquet(doc_sizes.distinct())

    def allocate_blocks() -> tuple[DataFrame, int, DataFrame]:
        sources = _compute_quotas(documents, config)
        num_blocks = sources.agg(F.sum("blocks")).first()[0] or 0
        num_shards = max(config.min_shards, math.ceil(num_blocks / config.shard_blocks))
        return (
            sources,
            num_shards,
            _assign_blocks_to_shards(sources, num_blocks, num_shards, config),
        )

    def compute_word_offsets() -> DataFrame:
        ordered = OrderedGroups.of(
            documents,
            ["origin"],
            [F.xxhash64(F.lit(config.seed), "identity"), "identity"],
        )
        return ordered.with_running(words_so_far=running_sum(size)).to_frame()

    (sources, num_shards, block_shards), word_offsets = run_concurrently(
        docs.sparkSession, allocate_blocks, compute_word_offsets
    )
    start = F.col("epoch") * F.col("source_size") + F.col("words_so_far") - size
    num_words = F.least(size, F.col("quota") - start)
    if config.whole_documents:
        num_words = F.when(2 * num_words >= size, size)
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), "identity", "epoch"), "identity"
    )
    draws = (
        skew_join(word_offsets, sources, "origin")
        .withColumn(
            "epoch",
            F.explode(
                F.sequence(F.lit(0), F.lit(max(0, math.ceil(config.max_epochs) - 1)))
            ),
        )
        .select(
            "identity",
            "origin",
            "epoch",
            num_words.alias("words"),
            integer_divide(start, config.block_words).alias("block"),
        )
        .filter(F.col("words") > 0)
        .join(block_shards, ["origin", "block"])
        .withColumn("position", F.row_number().over(shard_window))
    )
    return MixPlan(documents, sources, draws, num_shards)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return a full row of ``docs`` for each sampled copy, with one partition per shard, sorted by position."""
    if not config.whole_documents:
        raise ValueError(
            "rows are never cut, so the recipe must ask for whole documents"
        )
    plan = plan_mix(docs, config)
    sampled_docs = join_document_rows(
        docs, plan.draws.select("identity", "shard", "position"), "source", "text"
    )
    return (
        sampled_docs.repartitionById(plan.shards, F.col("shard").cast("int"))
        .sortWithinPartitions("position")
        .select("row.*")
    )
