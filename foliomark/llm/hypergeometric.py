"""Split exact quotas across shards, simulating a global random shuffle with built-in expressions.

Each source owns a contiguous range of item indices. Starting at the root, each node of a binary tree assigns a
uniformly random subset of its items to the left half of its shards. The per-source counts in that subset follow
the multivariate hypergeometric distribution. Only counts are sampled, never items, and each sample is seeded by
its position in the tree. Sources can therefore compute their allocations independently and still be consistent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomark.llm.expressions import let, integer_divide
from foliomark.workspace import get_shuffle_partitions

# The row count doubles at each tree level, so repartition after this many levels and after the last one.
_LEVELS_PER_STAGE = 5


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of the ``successes`` in ``total`` items are selected by ``draws`` draws without replacement.

    Uses weighted reservoir sampling over the possible outcomes. Outcomes more than nine standard deviations
    from the mean are skipped because their probability is below double precision.
    """
    p = successes / total
    mean = draws * p
    margin = 9 * F.sqrt(draws * p * (1 - p) * (1 - draws / total)) + 12
    lower = F.greatest(F.lit(0), draws + successes - total, F.floor(mean - margin))
    upper = F.least(successes, draws, F.ceil(mean + margin))

    def make_state(weight: Column, total_weight: Column, selected: Column) -> Column:
        return F.struct(
            weight.alias("chance"), total_weight.alias("so_far"), selected.alias("kept")
        )

    def update_reservoir(acc: Column, outcome: Column) -> Column:
        total_weight = acc["so_far"] + acc["chance"]
        uniform = F.shiftrightunsigned(F.xxhash64(seed, outcome), 11) / 2**53
        selected = F.when(uniform * total_weight < acc["chance"], outcome).otherwise(
            acc["kept"]
        )
        pmf_ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (total - successes - draws + outcome + 1)
        )
        return make_state(acc["chance"] * pmf_ratio, total_weight, selected)

    return F.aggregate(
        F.sequence(lower, upper),
        make_state(F.lit(1.0), F.lit(0.0), lower),
        update_reservoir,
    )["kept"]


def _count_sampled_before(
    index: Column, num_items: Column, sample_size: Column, seed: Column, max_depth: int
) -> Column:
    """Count the items before ``index`` in a random sample of ``sample_size`` out of ``num_items``."""

    def make_interval(*values: Column) -> Column:
        return F.struct(
            *map(Column.alias, values, ("start", "end", "inside", "before"))
        )

    def bisect(interval: Column, _: Column) -> Column:
        start, end, count_inside, count_before = (
            interval[name] for name in ("start", "end", "inside", "before")
        )
        mid = integer_divide(start + end, 2)

        def select_half(left_count: Column) -> Column:
            right_half = make_interval(
                mid, end, count_inside - left_count, count_before + left_count
            )
            return F.when(
                index <= mid, make_interval(start, mid, left_count, count_before)
            ).otherwise(right_half)

        sampled_count = sample_hypergeometric(
            end - start, mid - start, count_inside, F.xxhash64(seed, start, end)
        )
        return F.when(
            (start < index) & (index < end), let(sampled_count, select_half)
        ).otherwise(interval)

    def finalize_count(interval: Column) -> Column:
        return interval["before"] + F.when(
            index > interval["start"], interval["inside"]
        ).otherwise(0)

    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(max_depth)),
        make_interval(zero, num_items, sample_size, zero),
        bisect,
        finalize_count,
    )


def split_quotas(
    quotas: DataFrame, num_items: int, num_shards: int, seed: int
) -> DataFrame:
    """Distribute ``num_items`` items across ``num_shards`` shards whose sizes differ by at most one.

    Each ``(source, start, end)`` row of ``quotas`` is an index range; the ranges must cover every item exactly once.
    Each output row has the ``count`` of items from ``source`` assigned to ``shard``, and in ``earlier`` the number
    assigned to preceding shards.
    """

    def get_shard_offset(shard: Column) -> Column:
        return shard * (num_items // num_shards) + F.least(
            shard, F.lit(num_items % num_shards)
        )

    start_shard, end_shard, start, end, source_offset = map(
        F.col, names := ("shard", "end_shard", "start", "end", "earlier")
    )
    mid_shard = integer_divide(start_shard + end_shard + 1, 2)
    node_size, left_size = (
        get_shard_offset(shard) - get_shard_offset(start_shard)
        for shard in (end_shard, mid_shard)
    )

    def split_node(left_range: Column) -> Column:
        child_values = (
            (start_shard, mid_shard, left_range[0], left_range[1], source_offset),
            (
                mid_shard,
                end_shard,
                start - left_range[0],
                end - left_range[1],
                source_offset + left_range[1] - left_range[0],
            ),
        )
        children = F.array(
            *(F.struct(*map(Column.alias, child, names)) for child in child_values)
        )
        return F.filter(children, lambda child: child["end"] > child["start"])

    node_seed = F.xxhash64(F.lit(seed), start_shard, end_shard)
    left_child_range = F.transform(
        F.array(start, end),
        lambda index: _count_sampled_before(
            index, node_size, left_size, node_seed, num_items.bit_length()
        ),
    )
    children = F.inline(let(left_child_range, split_node))
    root = (F.lit(value).cast("bigint") for value in (0, num_shards, start, end, 0))
    nodes = quotas.filter(end > start).select("source", *map(Column.alias, root, names))
    for remaining_levels in reversed(range((num_shards - 1).bit_length())):
        nodes = nodes.select("source", children)
        if remaining_levels % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(
                get_shuffle_partitions(quotas.sparkSession), "source", "shard"
            )
    return nodes.select("source", "shard", "earlier", (end - start).alias("count"))
