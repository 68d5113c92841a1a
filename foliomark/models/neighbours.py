"""Approximate nearest neighbour search for the most correlated symbols, avoiding an all-pairs comparison.

For centred, unit-length return series, correlation equals the dot product. Symbols are partitioned into
cells around sampled centres, as in an inverted file (IVF) index, and each symbol is compared only with the
members of its nearest cells. The number of cells to probe depends on the data, so it is calibrated first:
an exact search on a sample of symbols determines how many probes are needed to reach the target recall
and to come within a tolerance of the exact correlations.
The number of cells is the square root of the number of symbols, and large cells are split across tasks.

Functions that run on executors are closures, so executors need NumPy but not this package.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from foliomark.functions.evaluation import literal_array
from foliomark.functions.money import zero_if_null
from foliomark.operators.keyed import top_per_key
from foliomark.sources.tables import create_literal_df
from foliomark.workspace import materialize

# Four times the typical stddev of a symbol's correlation shortfall, so the sample's standard error is tolerance / 4.
_SHORTFALL_RANGE = 0.32
# Maximum number of correlations a task computes per batch.
_MAX_SCORES_PER_BATCH = 4_000_000
# Correlations this close differ only by rounding error, so either match counts as a true neighbour.
_TIE_TOLERANCE = 1e-12
_MATCH_SCHEMA = "symbol string, neighbour string, correlation double"


def build_normalised_series(
    returns: DataFrame, start_date: date, end_date: date, min_returns: int = 40
) -> DataFrame:
    """Build each symbol's vector of weekday returns for a period, zero-filled, centred and scaled to unit length.

    Symbols with fewer than ``min_returns`` returns or a constant series are excluded.
    """
    offsets = range((end_date - start_date).days + 1)
    weekdays = [
        offset
        for offset in offsets
        if (start_date + timedelta(days=offset)).weekday() < 5
    ]
    offset = F.datediff("price_date", F.lit(start_date))

    def sum_array(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)

    raw = F.col("raw")
    mean = F.col("mean")
    norm = F.col("length")
    by_day = F.map_from_entries(F.collect_list(F.struct(offset, "daily_return")))
    return (
        returns.where(offset.isin(weekdays))
        .groupBy("symbol")
        .agg(by_day.alias("by_day"), F.count("*").alias("returns"))
        .withColumn(
            "raw",
            F.transform(
                F.lit(weekdays),
                lambda day: zero_if_null(F.try_element_at("by_day", day)),
            ),
        )
        .withColumn("mean", sum_array(raw) / len(weekdays))
        .withColumn(
            "length",
            F.sqrt(sum_array(F.transform(raw, lambda value: (value - mean) ** 2))),
        )
        .where(
            (F.col("returns") >= min_returns) & (F.array_min(raw) < F.array_max(raw))
        )
        .select(
            "symbol",
            F.transform(raw, lambda value: (value - mean) / norm).alias("series"),
        )
    )


def _sample_series(
    series: DataFrame, size: int, total: int, salt: str
) -> tuple[np.ndarray, np.ndarray]:
    """Sample ``size`` of ``total`` series by hash. An oversampling pre-filter keeps the sort input small."""
    hash_bucket = F.pmod(F.xxhash64(F.lit(salt), "symbol"), total)
    rows = (
        series.where(hash_bucket < 2 * size + 50)
        .orderBy(hash_bucket, "symbol")
        .take(size)
    )
    return np.array([row.symbol for row in rows], dtype=object), np.array(
        [row.series for row in rows]
    )


@dataclass(frozen=True)
class _CellIndex:
    """Index of cells centred on sampled series. Duplicate centres each get their own cell."""

    centres: np.ndarray

    def ranker(self) -> Callable[[pd.Series, np.ndarray], np.ndarray]:
        """Return a function that ranks cells from nearest to farthest for each symbol in a batch.

        Ties are broken with deterministic per-symbol jitter, so a large group of identical
        series is distributed evenly across its cells.
        """
        centres = self.centres

        def rank_cells(symbols: pd.Series, series: np.ndarray) -> np.ndarray:
            seeds = (
                pd.util.hash_pandas_object(symbols, index=False).to_numpy() % 1_000_003
            )
            jitter = np.sin(np.outer(seeds, np.arange(1, len(centres) + 1))) * 1e-9
            return np.argsort(jitter - series @ centres.T, axis=1).astype("int32")

        return rank_cells

    def nearest(self, count: int) -> Column:
        """Return each row's ``count`` nearest cells, starting with its assigned cell."""
        rank_cells = self.ranker()
        batch_size = max(1, _MAX_SCORES_PER_BATCH // len(self.centres))

        @F.pandas_udf("array<int>")
        def nearest_cells(symbols: pd.Series, series: pd.Series) -> pd.Series:
            slices = (
                slice(start, start + batch_size)
                for start in range(0, len(symbols), batch_size)
            )
            ranked = (
                rank_cells(symbols.iloc[rows], np.stack(series.iloc[rows]))[
                    :, :count
                ].copy()
                for rows in slices
            )
            return pd.Series([cells for batch in ranked for cells in batch])

        return nearest_cells("symbol", "series")


def _best_matcher(count: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Return a function that finds each query symbol's top ``count`` matches among the given cell members."""

    def find_top_matches(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        results = {"symbol": [], "neighbour": [], "correlation": []}
        if len(members):
            member_symbols = members["symbol"].to_numpy()
            member_vectors = np.stack(members["series"])
            batch_size = max(1, _MAX_SCORES_PER_BATCH // len(members))
            for start in range(0, len(queries), batch_size):
                batch = queries.iloc[start : start + batch_size]
                scores = np.stack(batch["series"]) @ member_vectors.T
                # Take one extra candidate, since self-matches are filtered out below.
                top_k = min(count + 1, len(members))
                top_indices = np.argpartition(-scores, top_k - 1, axis=1)[:, :top_k]
                results["symbol"].extend(batch["symbol"].repeat(top_k))
                results["neighbour"].extend(member_symbols[top_indices].ravel())
                results["correlation"].extend(
                    np.take_along_axis(scores, top_indices, axis=1).clip(-1, 1).ravel()
                )
        matches = pd.DataFrame(results).astype({"symbol": object, "neighbour": object})
        return matches[matches["symbol"] != matches["neighbour"]]

    return find_top_matches


def _estimate_probe_count(
    members: DataFrame,
    size: int,
    index: _CellIndex,
    count: int,
    tolerance: float,
    recall: float,
) -> int:
    """Estimate how many cells to probe per symbol for a calibration sample to meet ``recall`` and ``tolerance``."""
    sample_symbols, sample_vectors = _sample_series(
        members, math.ceil((_SHORTFALL_RANGE / tolerance) ** 2), size, "trial"
    )
    cell_ranks = np.argsort(
        index.ranker()(pd.Series(sample_symbols), sample_vectors), axis=1
    )
    num_cells = len(index.centres)
    depths = sorted(
        {
            min(num_cells, math.ceil(1.5**power))
            for power in range(2 * num_cells.bit_length())
        }
    )

    def find_top_scores_by_depth(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        top_scores = np.full((len(depths), len(sample_symbols), count), -np.inf)
        for batch in batches:
            scores = sample_vectors @ np.stack(batch["series"]).T
            scores[sample_symbols[:, None] == batch["symbol"].to_numpy()] = -np.inf
            member_cell_ranks = cell_ranks[:, batch["cell"].to_numpy()]
            for depth_idx, depth in enumerate(depths):
                candidates = np.hstack(
                    [
                        top_scores[depth_idx],
                        np.where(member_cell_ranks < depth, scores, -np.inf),
                    ]
                )
                top_scores[depth_idx] = np.partition(candidates, -count, axis=1)[
                    :, -count:
                ]
        is_valid = np.isfinite(top_scores)
        depth_idx, trial, _ = np.nonzero(is_valid)
        yield pd.DataFrame(
            {
                "depth": np.array(depths)[depth_idx],
                "trial": trial,
                "correlation": top_scores[is_valid],
            }
        )

    trials = members.mapInPandas(
        find_top_scores_by_depth, "depth bigint, trial bigint, correlation double"
    )
    top_matches = top_per_key(
        trials, ["depth", "trial"], [F.desc("correlation")], count, "rank"
    )
    exact_score = F.when(F.col("depth") == num_cells, F.col("correlation"))
    trial_window = Window.partitionBy("trial")
    is_true_neighbour = (
        F.col("correlation") >= F.min(exact_score).over(trial_window) - _TIE_TOLERANCE
    )
    trial_metrics = (
        top_matches.withColumns(
            {
                "is_true": is_true_neighbour,
                "wanted": F.count(exact_score).over(trial_window),
            }
        )
        .groupBy("depth", "trial")
        .agg(
            F.avg("correlation").alias("mean"),
            (F.count_if("is_true") / F.max("wanted")).alias("share"),
        )
    )
    # A sampled symbol with no matches at a probe depth has no row for that depth and counts as zero recall.
    mean_recall, mean_sq_recall = (
        F.sum(F.col("share") ** power) / len(sample_symbols) for power in (1, 2)
    )
    # Subtract two standard errors so that sampling noise does not lead to too few probes.
    std_error = F.sqrt(
        F.greatest(mean_sq_recall - mean_recall**2, F.lit(0.0))
        * (1 / len(sample_symbols) - 1 / size)
    )
    metrics = (
        trial_metrics.groupBy("depth")
        .agg(F.avg("mean"), mean_recall - 2 * std_error)
        .collect()
    )
    _, exact_mean, _ = max(metrics)
    return min(
        (
            depth
            for depth, mean, recall_bound in metrics
            if mean >= exact_mean - tolerance and recall_bound >= recall
        ),
        default=num_cells,
    )


def _find_cell_matches(
    members: DataFrame,
    queries: DataFrame,
    member_counts: list[int],
    count: int,
    group_rows: int,
) -> DataFrame:
    """Match queries to the members of each probed cell, in groups of at most about ``group_rows`` rows per side."""
    row_counts = {
        "member_part": member_counts,
        "asking_part": _count_rows_per_cell(queries, len(member_counts)),
    }
    bucket_counts = {
        name: literal_array(
            [max(1, math.ceil(num_rows / group_rows)) for num_rows in cell_sizes], "int"
        )[F.col("cell")]
        for name, cell_sizes in row_counts.items()
    }

    def salt_and_group(
        rows: DataFrame, hashed_key: str, replicated_key: str
    ) -> GroupedData:
        salts = {
            hashed_key: F.pmod(F.hash("symbol"), bucket_counts[hashed_key]),
            replicated_key: F.explode(
                F.sequence(F.lit(0), bucket_counts[replicated_key] - 1)
            ),
        }
        return rows.withColumns(salts).groupBy("cell", *bucket_counts)

    cogrouped = salt_and_group(queries, "asking_part", "member_part").cogroup(
        salt_and_group(members, "member_part", "asking_part")
    )
    return cogrouped.applyInPandas(_best_matcher(count), _MATCH_SCHEMA)


def _count_rows_per_cell(rows: DataFrame, num_cells: int) -> list[int]:
    cell_sizes = dict(rows.groupBy("cell").count().collect())
    return [cell_sizes.get(cell, 0) for cell in range(num_cells)]


def find_correlated_symbols(
    series: DataFrame,
    count: int = 5,
    tolerance: float = 0.02,
    group_rows: int = 10_000,
    recall: float = 0.9,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each row of ``build_normalised_series``.

    Reported correlations are exact. On average, they are within about ``tolerance`` of those of the true nearest
    neighbours, and at least a fraction ``recall`` of those neighbours is found. Both are estimated on a sample.
    ``group_rows`` limits how many rows a task holds in memory and does not affect the result.
    """
    series = materialize(series)
    num_symbols = series.count()
    if num_symbols < 2:
        matches = create_literal_df(series.sparkSession, [], _MATCH_SCHEMA)
    else:
        index = _CellIndex(
            _sample_series(series, math.isqrt(num_symbols), num_symbols, "centres")[1]
        )
        members = materialize(series.withColumn("cell", index.nearest(1)[0]))
        cell_sizes = _count_rows_per_cell(members, len(index.centres))
        # Probing this many cells yields enough neighbours even if they are the smallest cells.
        min_probes = int(np.searchsorted(np.cumsum(sorted(cell_sizes)), count + 1)) + 1
        num_probes = max(
            _estimate_probe_count(
                members, num_symbols, index, count, tolerance, recall
            ),
            min_probes,
        )
        queries = materialize(
            series.withColumn("cell", index.nearest(num_probes))
        ).withColumn("cell", F.explode("cell"))
        matches = _find_cell_matches(members, queries, cell_sizes, count, group_rows)
    ranked = top_per_key(
        matches,
        ["symbol"],
        [F.desc("correlation"), "neighbour"],
        count,
        "neighbour_rank",
    )
    return ranked.select("symbol", "neighbour", "neighbour_rank", "correlation")
