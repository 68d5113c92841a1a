"""SQL access to a store: register its tables and standard views, and run parameterised SELECTs over them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from foliomark.catalog import HOLDINGS, MARKET_DATA, STORED_TABLES, TRANSACTIONS
from foliomark.operators import staging, valuation
from foliomark.settings import Settings
from foliomark.sources.store import Store


def _register_views(views: Mapping[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def register_tables(store: Store) -> None:
    """Register the stored tables, ``latest_market_prices`` and ``current_portfolio_summary`` as temp views.

    The views are snapshots of the store; call this again to pick up later writes.
    """
    table_dfs = {table.name: store.read(table) for table in STORED_TABLES}
    ticks_df = table_dfs[MARKET_DATA.name]
    holdings_df = table_dfs[HOLDINGS.name]
    _register_views(
        {
            **table_dfs,
            "latest_market_prices": valuation.get_latest_prices(ticks_df),
            "current_portfolio_summary": valuation.portfolio_summary(
                holdings_df, ticks_df
            ),
        }
    )


def register_staging(store: Store, settings: Settings) -> None:
    """Register ``stg_market_data``, ``stg_portfolio_holdings`` and ``stg_transactions`` as temp views."""
    _register_views(
        {
            "stg_market_data": staging.stage_market_data(
                store.read(MARKET_DATA), settings
            ),
            "stg_portfolio_holdings": staging.stage_holdings(store.read(HOLDINGS)),
            "stg_transactions": staging.stage_transactions(
                store.read(TRANSACTIONS), settings
            ),
        }
    )


def select(
    spark: SparkSession, statement: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a SELECT with ``:name`` parameters, which are bound as values and never interpolated into the SQL.

    The statement is wrapped in parentheses, so anything other than a query fails to parse instead of running.
    """
    return spark.sql(
        f"(\n{statement.strip().rstrip(';')}\n)", args=dict(parameters or {})
    )
