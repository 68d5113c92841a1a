"""Predefined analytics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from foliomark.catalog import (
    API_RESPONSES,
    BENCHMARK_DATA,
    HOLDINGS,
    INDICATORS,
    MARKET_DATA,
    TRANSACTIONS,
)
from foliomark.operators import (
    allocation,
    ledger,
    lots,
    returns,
    risk,
    staging,
    valuation,
)
from foliomark.settings import DEFAULTS, Settings
from foliomark.sources.tables import read_table

# Economic indicators joined to daily returns.
KEY_INDICATORS = ("overnight_rate", "price_level")


def _read_positions(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    holdings = read_table(spark, data_dir, HOLDINGS)
    ticks = read_table(spark, data_dir, MARKET_DATA)
    return valuation.get_fresh_positions(holdings, ticks, settings)


def _read_trades(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return staging.filter_executed_trades(
        read_table(spark, data_dir, TRANSACTIONS), settings
    )


def _read_daily_closes(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return returns.daily_closes(read_table(spark, data_dir, MARKET_DATA), settings)


def _read_symbol_returns(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return returns.symbol_returns(read_table(spark, data_dir, MARKET_DATA), settings)


def _read_benchmark_returns(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return returns.benchmark_returns(
        read_table(spark, data_dir, BENCHMARK_DATA), settings
    )


def _read_account_returns(
    spark: SparkSession, data_dir: str, settings: Settings, exact_amounts: bool = False
) -> DataFrame:
    spans = returns.holdings_to_spans(read_table(spark, data_dir, HOLDINGS), settings)
    return returns.account_returns(
        spans, _read_symbol_returns(spark, data_dir, settings), settings, exact_amounts
    )


def stg_market_data(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return valid ticks with recency rank, change from the previous tick, and freshness and volume flags."""
    return staging.stage_market_data(read_table(spark, data_dir, MARKET_DATA), settings)


def stg_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active holdings with cost basis, validity flags and size category."""
    return staging.stage_holdings(read_table(spark, data_dir, HOLDINGS))


def stg_transactions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return transactions with total and net amounts, signed shares, calendar fields and validity flags."""
    return staging.stage_transactions(
        read_table(spark, data_dir, TRANSACTIONS), settings
    )


def latest_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price record for each symbol."""
    return valuation.get_latest_prices(read_table(spark, data_dir, MARKET_DATA))


def current_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value active holdings at their latest prices."""
    holdings = read_table(spark, data_dir, HOLDINGS)
    ticks = read_table(spark, data_dir, MARKET_DATA)
    return valuation.portfolio_summary(holdings, ticks)


def portfolio_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute total value, cost and P&L across all accounts, using fresh prices."""
    return valuation.portfolio_totals(_read_positions(spark, data_dir, settings))


def symbol_exposure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute allocation by symbol across all accounts, including the cost basis of stale or unpriced symbols."""
    holdings = read_table(spark, data_dir, HOLDINGS)
    ticks = read_table(spark, data_dir, MARKET_DATA)
    return allocation.symbol_exposure(holdings, ticks, settings)


def account_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute totals and concentration risk per account."""
    return allocation.account_concentration(_read_positions(spark, data_dir, settings))


def allocation_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up allocation by asset class, sector and industry, including a grand total."""
    return allocation.allocation_rollup(_read_positions(spark, data_dir, settings))


def capped_rebalance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's target weights with positions capped at 20%."""
    return allocation.capped_rebalance(_read_positions(spark, data_dir, settings))


def daily_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily closes and returns for each symbol."""
    return returns.daily_returns(_read_daily_closes(spark, data_dir, settings))


def time_weighted_return(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compound each symbol's daily returns over the lookback period."""
    return returns.time_weighted_return(_read_daily_closes(spark, data_dir, settings))


def portfolio_daily_returns(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's daily P&L and return over the lookback period, using current holdings."""
    return _read_account_returns(spark, data_dir, settings, exact_amounts=True)


def sharpe_ratio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's annualised return, volatility and Sharpe ratio, using current holdings."""
    return returns.sharpe_ratio(
        _read_account_returns(spark, data_dir, settings), settings
    )


def benchmark_alpha(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's compounded return minus the benchmark's over the same dates."""
    account_returns_df = _read_account_returns(spark, data_dir, settings)
    return returns.benchmark_alpha(
        account_returns_df, _read_benchmark_returns(spark, data_dir, settings)
    )


def returns_with_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join daily returns to the economic indicator values available as of each date."""
    indicators = read_table(spark, data_dir, INDICATORS)
    return returns.join_indicators_as_of(
        _read_symbol_returns(spark, data_dir, settings), indicators, KEY_INDICATORS
    )


def rolling_volatility(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's moving average, trailing return and annualised volatility over 20 observations."""
    return risk.rolling_volatility(
        _read_symbol_returns(spark, data_dir, settings), settings
    )


def max_drawdown(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's maximum drawdown and recovery date."""
    return risk.max_drawdown(_read_daily_closes(spark, data_dir, settings))


def value_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's one-day 95% historical value at risk and expected shortfall."""
    return risk.value_at_risk(_read_account_returns(spark, data_dir, settings))


def sector_correlations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise covariance and correlation of daily sector returns."""
    sectors = allocation.resolve_symbol_sectors(read_table(spark, data_dir, HOLDINGS))
    return risk.sector_correlations(
        _read_symbol_returns(spark, data_dir, settings), sectors
    )


def market_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each symbol's beta and R-squared against the benchmark."""
    symbol_returns_df = _read_symbol_returns(spark, data_dir, settings)
    return risk.market_model(
        symbol_returns_df, _read_benchmark_returns(spark, data_dir, settings)
    )


def monthly_cash_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate inflows, outflows, dividends and fees by account and month."""
    return ledger.monthly_cash_flows(
        read_table(spark, data_dir, TRANSACTIONS), settings
    )


def holdings_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find positions whose stored shares differ from the net shares of their trades."""
    holdings = read_table(spark, data_dir, HOLDINGS)
    return ledger.holdings_reconciliation(
        holdings, _read_trades(spark, data_dir, settings)
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions booked under different IDs."""
    return ledger.duplicate_transactions(read_table(spark, data_dir, TRANSACTIONS))


def account_value_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconstruct each account's positions from its trades and value them at each month end."""
    trades = _read_trades(spark, data_dir, settings)
    closes = _read_daily_closes(spark, data_dir, settings)
    return ledger.account_value_history(trades, closes, settings)


def account_time_weighted_return(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's time-weighted return from its actual daily holdings."""
    spans = ledger.holding_spans(_read_trades(spark, data_dir, settings), settings)
    account_returns_df = returns.account_returns(
        spans, _read_symbol_returns(spark, data_dir, settings), settings
    )
    return returns.account_time_weighted_return(account_returns_df)


def money_weighted_return(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each account's internal rate of return from its purchases, sales and current market value."""
    prices = valuation.get_latest_prices(
        staging.filter_in_range_ticks(
            read_table(spark, data_dir, MARKET_DATA), settings
        )
    )
    return ledger.money_weighted_return(
        _read_trades(spark, data_dir, settings), prices, settings
    )


def trade_slippage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each trade's execution price with the market close as of the trade date."""
    return ledger.trade_slippage(
        _read_trades(spark, data_dir, settings),
        _read_daily_closes(spark, data_dir, settings),
    )


def realized_pnl_fifo(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match sales to open lots in FIFO order and compute realised P&L per lot."""
    return lots.realized_pnl_fifo(_read_trades(spark, data_dir, settings))


def average_cost_ledger(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each position's share balance and moving average cost after every trade."""
    return lots.average_cost_ledger(_read_trades(spark, data_dir, settings))
