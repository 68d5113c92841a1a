"""Daily closes, symbol and account returns, and derived performance metrics.

Ticks are partially aggregated to one close per symbol and day before any shuffle. Later windows cover
daily rows for one symbol or account, so their size is bounded by the date range regardless of tick volume.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomark.functions.dates import month_number, month_start, utc_date
from foliomark.functions.money import BULK_PRICE, BULK_SHARES, ratio
from foliomark.operators.keyed import skew_join, union_all
from foliomark.operators.staging import filter_active_holdings, filter_valid_ticks
from foliomark.settings import Settings
from foliomark.workspace import (
    materialize,
    materialize_as_parquet,
    get_shuffle_partitions,
)

# Memory limit for broadcasting the price history, and the estimated size per symbol and day.
_MAX_BROADCAST_BYTES = 64 * 2**20
_BYTES_PER_DAY = 40
# Per-task memory limit for prices in a shuffled hash join. A larger month falls back to a sort-merge join.
_MAX_HASH_JOIN_BYTES = 512 * 2**20
# Minimum number of account hash buckets when the price history is not broadcast.
_MIN_ACCOUNT_BUCKETS = 4
# In that case, a position is shuffled once per chunk of this many months, if its prices fit the hash join limit.
_MONTHS_PER_CHUNK = 3
# One chunk of a symbol's prices is roughly the size of this many positions.
_POSITIONS_PER_REPLICA = 16
_MAX_MONTH_DAYS = 31
_ACCOUNT_MONTH_KEY = ["block", "account_id", "month"]


def daily_closes(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Return the last valid price per symbol and UTC day. Missing days are not filled."""
    return (
        filter_valid_ticks(ticks, settings)
        .groupBy(utc_date("price_timestamp").alias("price_date"), "symbol")
        .agg(F.max_by("price", F.struct("price_timestamp", "id")).alias("close_price"))
        .select("symbol", "price_date", "close_price")
    )


def daily_returns(closes: DataFrame) -> DataFrame:
    """Add the previous observed date and close, and the daily return. All are null on a symbol's first day."""
    window = Window.partitionBy("symbol").orderBy("price_date")
    return closes.withColumns(
        {
            "prev_date": F.lag("price_date").over(window),
            "prev_close": F.lag("close_price").over(window),
        }
    ).withColumn("daily_return", ratio("close_price", "prev_close") - 1)


def symbol_returns(ticks: DataFrame, settings: Settings) -> DataFrame:
    """Compute ``daily_returns`` from ticks, dropping each symbol's first day, which has no return."""
    return daily_returns(daily_closes(ticks, settings)).filter(
        F.col("prev_close").isNotNull()
    )


def benchmark_returns(benchmark_ticks: DataFrame, settings: Settings) -> DataFrame:
    """Compute daily returns for the configured benchmark."""
    returns = symbol_returns(
        benchmark_ticks.filter(F.col("symbol") == settings.benchmark_symbol), settings
    )
    return returns.select("price_date", F.col("daily_return").alias("benchmark_return"))


def compound_returns(daily_return: str) -> Column:
    """Aggregate returns as the product of ``1 + return``, minus 1. A total loss on any day yields -1."""
    return F.when(F.min(daily_return) <= -1, -1.0).otherwise(
        F.expm1(F.sum(F.log1p(daily_return)))
    )


def time_weighted_return(closes: DataFrame) -> DataFrame:
    """Compound each symbol's daily returns, which simplifies to ``last close / first close - 1``."""
    growth = ratio(
        F.max_by("close_price", "price_date"), F.min_by("close_price", "price_date")
    )
    return closes.groupBy("symbol").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        (F.count("*") - 1).alias("return_days"),
        F.when(F.count("*") > 1, growth - 1).alias("time_weighted_return"),
    )


def holdings_to_spans(holdings: DataFrame, settings: Settings) -> DataFrame:
    """Convert current holdings to spans for ``account_returns``, assuming they were held for the whole lookback."""
    return filter_active_holdings(holdings).select(
        "account_id",
        "symbol",
        "shares",
        F.lit(settings.history_start.date()).alias("held_after"),
        F.lit(None).cast("date").alias("held_through"),
    )


def _choose_account_bucket_count(spans: DataFrame, target_buckets: int) -> int:
    """Choose the number of account buckets for a cluster that can process ``target_buckets`` in parallel.

    Prices are replicated to every bucket. Above the minimum, the count is capped so the replicas are no larger
    than the positions. This makes replication scale with the input size rather than the cluster size.
    """
    if target_buckets <= _MIN_ACCOUNT_BUCKETS:
        return _MIN_ACCOUNT_BUCKETS
    num_positions, num_symbols = spans.agg(
        F.count("*"), F.approx_count_distinct("symbol")
    ).first()
    max_replicas = num_positions // (_POSITIONS_PER_REPLICA * max(num_symbols, 1))
    return max(_MIN_ACCOUNT_BUCKETS, min(target_buckets, max_replicas))


def _join_monthly_prices(
    spans: DataFrame, months: DataFrame, settings: Settings
) -> DataFrame:
    """Join each span to its symbol's monthly prices, partitioned and sorted for aggregation by account.

    Prices are never shuffled with the positions, which would duplicate them for every holder. A small history is
    broadcast. Otherwise, both sides are co-partitioned by ``block``, a chunk of months for one account bucket. Each
    block receives one copy of that chunk's prices for every symbol the bucket holds. Chunking by time mitigates
    skew from both widely held symbols and very large accounts.
    """
    num_months = 12 * settings.lookback_years + 1
    num_partitions = get_shuffle_partitions(spans.sparkSession)
    month = F.col("month")
    open_month = month_number("held_after")
    close_month = month_number("held_through")

    def get_chunk_index(month_col: Column, chunk_months: int = 1) -> Column:
        """Return the chunk index, counting back from the current month. Future and null months map to chunk 0."""
        months_ago = F.greatest(
            month_number(F.lit(settings.today)) - month_col, F.lit(0)
        )
        return F.floor(F.least(months_ago, F.lit(num_months - 1)) / chunk_months).cast(
            "int"
        )

    def explode_span_chunks(chunk_months: int = 1) -> Column:
        return F.explode(
            F.sequence(
                get_chunk_index(close_month, chunk_months),
                get_chunk_index(open_month, chunk_months),
            )
        )

    spans = materialize_as_parquet(spans)
    num_buckets = _choose_account_bucket_count(
        spans, num_partitions // (2 * num_months)
    )
    spans = spans.withColumn(
        "group", F.pmod(F.xxhash64("account_id"), num_buckets).cast("int")
    )
    buckets_df = (
        spans.select("symbol", "group")
        .distinct()
        .groupBy("symbol")
        .agg(F.collect_list("group").alias("groups"))
    )
    # The monthly prices are already partitioned by symbol, so this join does not shuffle them.
    months = materialize_as_parquet(months.join(buckets_df.hint("merge"), "symbol"))
    estimated_bytes = F.sum(
        F.octet_length("symbol") + (F.array_size("change") + 1) * _BYTES_PER_DAY
    )
    month_sizes = [
        size
        for _, size in months.groupBy(get_chunk_index(month))
        .agg(estimated_bytes)
        .collect()
    ]

    if sum(month_sizes) <= _MAX_BROADCAST_BYTES:
        positions = spans.withColumn("block", explode_span_chunks()).repartition(
            num_partitions, "account_id", "block"
        )
        prices = months.withColumn("block", get_chunk_index(month))
        join_hint = "broadcast"
    else:
        chunk_months = (
            _MONTHS_PER_CHUNK
            if _MONTHS_PER_CHUNK * max(month_sizes) <= _MAX_HASH_JOIN_BYTES
            else 1
        )
        num_blocks = num_buckets * math.ceil(num_months / chunk_months)

        def partition_by_block(df: DataFrame, chunk: Column) -> DataFrame:
            block = F.col("stretch") * num_buckets + F.col("group")
            return (
                df.withColumn("stretch", chunk)
                .withColumn("block", block)
                .repartitionById(num_blocks, "block")
            )

        positions = partition_by_block(spans, explode_span_chunks(chunk_months))
        prices = partition_by_block(
            months.withColumn("group", F.explode("groups")),
            get_chunk_index(month, chunk_months),
        )
        join_hint = (
            "shuffle_hash" if max(month_sizes) <= _MAX_HASH_JOIN_BYTES else "merge"
        )

    # Sort the narrow rows before joining the price arrays; a hash join preserves their order. Adding a row ID
    # stops Spark from optimising away a sort that precedes a join.
    join_keys = ["block", "symbol", "month"]
    return (
        positions.join(prices.select(join_keys).hint(join_hint), ["block", "symbol"])
        .filter(month.between(open_month, F.coalesce(close_month, month)))
        .sortWithinPartitions(_ACCOUNT_MONTH_KEY)
        .withColumn("place", F.monotonically_increasing_id())
        .join(
            prices.select(*join_keys, "priced", "previous", "change").hint(join_hint),
            join_keys,
        )
    )


def _pack_monthly_prices(returns: DataFrame, price_type: str) -> DataFrame:
    """Pack each symbol-month into a ``priced`` day bitmask and date-ordered ``previous`` and ``change`` arrays."""
    price_date = F.col("price_date")
    prev_close = F.col("prev_close")
    change = (F.col("close_price") - prev_close).cast(price_type).alias("change")
    prices = F.sort_array(
        F.collect_list(
            F.struct(price_date, prev_close.cast(price_type).alias("previous"), change)
        )
    )
    return (
        returns.groupBy("symbol", month_number(price_date).alias("month"))
        .agg(
            F.bit_or(_bit_mask(F.dayofmonth(price_date) - 1)).alias("priced"),
            prices.alias("days"),
        )
        .select("symbol", "month", "priced", "days.previous", "days.change")
    )


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)


def _day_mask_through(day: str, start: Column) -> Column:
    """Return a bitmask of the days through ``day`` in the month beginning on ``start``. A null ``day`` sets all."""
    return (
        _bit_mask(
            F.greatest(
                F.least(F.datediff(day, start) + 1, F.lit(_MAX_MONTH_DAYS)), F.lit(0)
            )
        )
        - 1
    )


def _aggregate_per_day(agg_template: str) -> Column:
    """Build an array with one SQL aggregate per day of the month, over positions with that ``counted`` bit set.

    In ``agg_template``, ``{day}`` is a placeholder for that day's index among the symbol's priced days.
    """
    daily_exprs = (
        agg_template.format(day=f"bit_count(priced & {2**day - 1})")
        + f" FILTER (WHERE (counted & {2**day}) > 0)"
        for day in range(_MAX_MONTH_DAYS)
    )
    return F.expr(f"array({', '.join(daily_exprs)})")


def account_returns(
    spans: DataFrame,
    returns: DataFrame,
    settings: Settings,
    exact_amounts: bool = False,
) -> DataFrame:
    """Compute each account's daily opening value, P&L and return.

    Each task aggregates one account-month at a time, so aggregation state never spills regardless of account count.

    Args:
        spans: ``shares`` of a ``symbol`` held by an ``account_id`` from ``held_after`` (exclusive)
            to ``held_through`` (inclusive), which is null for open positions.
        returns: output of ``symbol_returns``, with one row per symbol and day.
        exact_amounts: sum decimals instead of doubles, which is slower and only matters for monetary amounts.
    """
    shares_type, price_type = (
        (BULK_SHARES, BULK_PRICE) if exact_amounts else ("double", "double")
    )
    positions = spans.select(
        "account_id",
        "symbol",
        F.col("shares").cast(shares_type),
        "held_after",
        "held_through",
    )
    start = month_start(F.col("month"))
    held_mask = _day_mask_through("held_through", start).bitwiseAND(
        F.bitwise_not(_day_mask_through("held_after", start))
    )
    account_months_df = (
        _join_monthly_prices(
            positions, _pack_monthly_prices(returns, price_type), settings
        )
        .withColumn("counted", held_mask.bitwiseAND(F.col("priced")))
        .groupBy(_ACCOUNT_MONTH_KEY)
        .agg(
            # A string aggregate makes Spark stream the sorted rows through SortAggregate instead of HashAggregate.
            F.min_by("account_id", "place").alias("account"),
            F.bit_or("counted").alias("days"),
            _aggregate_per_day("count(*)").alias("position_count"),
            # Coalesce because Spark evaluates a nullable decimal expression twice when summing it.
            _aggregate_per_day("sum(coalesce(shares * previous[{day}], 0))").alias(
                "start_value"
            ),
            _aggregate_per_day("sum(coalesce(shares * change[{day}], 0))").alias(
                "daily_pnl"
            ),
        )
    )
    return (
        account_months_df.withColumn(
            "day", F.explode(F.sequence(F.lit(0), F.lit(_MAX_MONTH_DAYS - 1)))
        )
        .filter(F.bit_get("days", "day") == 1)
        .select(
            F.col("account").alias("account_id"),
            F.date_add(start, "day").alias("price_date"),
            *(
                F.get(name, "day").alias(name)
                for name in ("position_count", "start_value", "daily_pnl")
            ),
        )
        .withColumn("daily_return", ratio("daily_pnl", "start_value"))
    )


def sharpe_ratio(account_returns_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute each account's annualised return, annualised volatility and Sharpe ratio."""
    trading_days = settings.trading_days_per_year
    excess_return = F.col("annual_return") - settings.risk_free_rate
    return (
        account_returns_df.groupBy("account_id")
        .agg(
            F.count("*").alias("return_days"),
            (F.avg("daily_return") * trading_days).alias("annual_return"),
            (F.stddev_samp("daily_return") * math.sqrt(trading_days)).alias(
                "annual_volatility"
            ),
        )
        .withColumn("sharpe_ratio", ratio(excess_return, "annual_volatility"))
    )


def benchmark_alpha(
    account_returns_df: DataFrame, benchmark_returns_df: DataFrame
) -> DataFrame:
    """Compute each account's compounded return minus the benchmark's over their common dates.

    The benchmark has one row per day, so it is broadcast to avoid shuffling the account returns for the join.
    """
    return (
        account_returns_df.join(F.broadcast(benchmark_returns_df), "price_date")
        .groupBy("account_id")
        .agg(
            F.count("*").alias("common_days"),
            compound_returns("daily_return").alias("portfolio_return"),
            compound_returns("benchmark_return").alias("benchmark_return"),
        )
        .withColumn("alpha", F.col("portfolio_return") - F.col("benchmark_return"))
    )


def account_time_weighted_return(account_returns_df: DataFrame) -> DataFrame:
    """Compound each account's daily returns, which removes the effect of cash flows."""
    return account_returns_df.groupBy("account_id").agg(
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
        F.count("*").alias("return_days"),
        compound_returns("daily_return").alias("time_weighted_return"),
    )


def join_indicators_as_of(
    returns: DataFrame, indicators: DataFrame, names: Sequence[str]
) -> DataFrame:
    """As-of join each daily return to the latest available value of each named indicator.

    A value is available from the later of its indicator date and publication date. Values are resolved
    once per date and then equi-joined on the date, avoiding a range join against the indicator history.
    """
    returns = materialize(returns.select("symbol", "price_date", "daily_return"))
    readings = indicators.filter(F.col("indicator_name").isin(list(names))).select(
        "indicator_name",
        F.greatest("indicator_date", utc_date("created_at")).alias("price_date"),
        F.struct("indicator_date", "indicator_value").alias("reading"),
    )
    date_spine = (
        returns.select("price_date")
        .distinct()
        .withColumn("indicator_name", F.explode(F.lit(list(names))))
    )
    latest_reading = F.max("reading").over(
        Window.partitionBy("indicator_name").orderBy("price_date")
    )
    pivot_cols = []
    for name in names:
        reading = F.max(F.when(F.col("indicator_name") == name, F.col("known")))
        pivot_cols += [
            reading["indicator_value"].alias(name),
            reading["indicator_date"].alias(f"{name}_date"),
        ]
    as_of_df = (
        union_all([readings, date_spine])
        .withColumn("known", latest_reading)
        .groupBy("price_date")
        .agg(*pivot_cols)
    )
    return skew_join(returns, as_of_df, "price_date").select(
        *returns.columns, *as_of_df.columns[1:]
    )
