"""Investing styles: accounts clustered by how their cost is spread over sectors.

This is k-means, started from the obvious grouping by each account's largest sector. MLlib only offers
random starts, which can end up worse than that grouping and give other segments on every cluster size.
Sector is free text, so mixes and centres are sparse rows: any number of sectors is fine, and a step
collects only a few totals per segment.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark.catalog import Table
from foliomark.functions.money import gross_amount, ratio
from foliomark.models.stored import StoredModel
from foliomark.operators.keyed import first_per_key, skew_join
from foliomark.operators.staging import filter_valid_holdings
from foliomark.workspace import materialize_as_parquet

# Squared distances below this are rounding error.
_SAME_MIX_TOLERANCE = 1e-24
# Squares are added as decimals, so that a centre's length less all its parts is exactly 0.
_SQUARED_VALUE_TYPE = "decimal(28,27)"


def compute_sector_weights(holdings: DataFrame) -> DataFrame:
    """The ``fraction`` of each account's cost in each of its sectors, which are trimmed and in lower case."""
    costs = (
        filter_valid_holdings(holdings)
        .groupBy("account_id", F.lower(F.trim("sector")).alias("sector"))
        .agg(F.sum(gross_amount(price="avg_cost")).alias("cost"))
        .filter(F.col("sector") != "")
    )
    totals = costs.groupBy("account_id").agg(F.sum("cost").alias("total"))
    return skew_join(costs, totals, "account_id").select(
        "account_id", "sector", ratio("cost", "total").alias("fraction")
    )


@dataclass(frozen=True)
class SegmentModel(StoredModel):
    """Each sector's mean fraction in every segment that holds it, and how the fit went."""

    TABLES = (
        Table("segment_centres", "sector string, fractions map<int, double>"),
        Table(
            "segment_summary",
            "segment int, segment_size bigint, steps int, converged boolean",
        ),
    )

    centres: DataFrame
    summary: DataFrame

    def assign(self, mixes: DataFrame) -> DataFrame:
        """The nearest ``segment`` of each account in ``sector_mixes``, and its ``distance``."""
        nearest = _compute_squared_distances(mixes, self.centres).withColumn(
            "nearest", F.array_min("distances")
        )
        return nearest.select(
            "account_id", "nearest.segment", F.sqrt("nearest.squared").alias("distance")
        )


def _compute_centroids(
    mixes: DataFrame, members: DataFrame, sizes: dict[int, int]
) -> DataFrame:
    size = F.create_map(*(F.lit(part) for pair in sizes.items() for part in pair)).cast(
        "map<int, bigint>"
    )
    mean = F.struct("segment", F.col("total") / size[F.col("segment")])
    return (
        mixes.join(members, "account_id")
        .groupBy("sector", "segment")
        .agg(F.sum("fraction").alias("total"))
        .groupBy("sector")
        .agg(F.map_from_entries(F.collect_list(mean)).alias("fractions"))
    )


def _compute_squared_distances(mixes: DataFrame, centres: DataFrame) -> DataFrame:
    """Each account's ``squared`` distance to every ``segment``: within its own sectors, plus the rest of the centre."""
    square = F.pow("value", 2).cast(_SQUARED_VALUE_TYPE)
    lengths = (
        centres.select(F.explode("fractions"))
        .groupBy("key")
        .agg(F.sum(square))
        .collect()
    )
    distances = []
    for segment, length in lengths:
        mean = F.coalesce(F.col("fractions")[segment], F.lit(0.0))
        elsewhere = F.lit(length).cast(_SQUARED_VALUE_TYPE) - F.sum(
            F.pow(mean, 2).cast(_SQUARED_VALUE_TYPE)
        ).cast(_SQUARED_VALUE_TYPE)
        squared = F.sum(F.pow(F.col("fraction") - mean, 2)) + elsewhere.cast("double")
        distances.append(
            F.struct(squared.alias("squared"), F.lit(segment).alias("segment"))
        )
    listed = F.array(*distances).cast("array<struct<squared: double, segment: int>>")
    return (
        mixes.join(centres, "sector", "left")
        .groupBy("account_id")
        .agg(listed.alias("distances"))
    )


def _initialise_segments(mixes: DataFrame, segments: int) -> DataFrame:
    """A segment for each of the sectors that lead the most accounts, and segment 0 for all the others."""
    largest = first_per_key(mixes, ["account_id"], [F.desc("fraction"), "sector"])
    leading = (
        largest.groupBy("sector")
        .count()
        .orderBy(F.desc("count"), "sector")
        .take(segments - 1)
    )
    place = F.array_position(
        F.lit([group.sector for group in leading]).cast("array<string>"),
        F.col("sector"),
    )
    return materialize_as_parquet(
        largest.select("account_id", place.cast("int").alias("segment"))
    )


def segment_accounts(
    holdings: DataFrame,
    segments: int = 5,
    max_steps: int = 30,
    tolerance: float = 0.002,
) -> tuple[DataFrame, SegmentModel]:
    """Each account's segment, the segment's size and the distance to its centre; and the model.

    The fit has converged once moving every account to its nearest centre would save no more than ``tolerance`` of
    the squared distances. It ends after ``max_steps`` such moves in any case, and the model says which it was.
    """
    mixes = materialize_as_parquet(compute_sector_weights(holdings))
    members = _initialise_segments(mixes, segments)
    steps = 0
    own = F.filter("distances", lambda other: other["segment"] == F.col("segment"))[0][
        "squared"
    ]
    nearest = F.array_min("distances")
    while True:
        sizes = dict(members.groupBy("segment").count().collect())
        centres = materialize_as_parquet(_compute_centroids(mixes, members, sizes))
        measured = materialize_as_parquet(
            members.join(_compute_squared_distances(mixes, centres), "account_id")
        )
        farthest = F.max(
            F.when(own > _SAME_MIX_TOLERANCE, F.struct(own, "account_id"))
        )["account_id"]
        settled = (
            F.sum(own - nearest["squared"])
            <= tolerance * F.sum(own) + _SAME_MIX_TOLERANCE
        )
        outlier, converged = measured.agg(
            farthest, F.coalesce(settled, F.lit(True))
        ).first()
        if len(sizes) < segments and outlier is not None:
            unused = min(set(range(segments)) - sizes.keys())
            moved = F.when(F.col("account_id") == outlier, unused).otherwise(
                F.col("segment")
            )
        elif converged or steps >= max_steps:
            break
        else:
            moved, steps = nearest["segment"], steps + 1
        members = measured.select("account_id", moved.alias("segment"))
    counts = measured.groupBy("segment").agg(F.count("*").alias("segment_size"))
    accounts = measured.join(F.broadcast(counts), "segment").withColumn(
        "distance", F.sqrt(own)
    )
    model = SegmentModel(
        centres,
        counts.withColumns({"steps": F.lit(steps), "converged": F.lit(converged)}),
    )
    return accounts.select("account_id", "segment", "segment_size", "distance"), model
