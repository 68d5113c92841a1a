"""Live position valuation and loss alerts driven by the tick stream."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foliomark.catalog import HOLDINGS, Table
from foliomark.operators import staging
from foliomark.operators.keyed import skew_join, union_all
from foliomark.operators.ordered import OrderedGroups, running_min
from foliomark.operators.valuation import value_positions
from foliomark.plans.run import Run
from foliomark.settings import Settings
from foliomark.sources.store import Store
from foliomark.streaming.batches import build_foreach_batch_writer
from foliomark.workspace import run_concurrently, materialize

LIVE_PRICES = Table(
    "live_prices",
    "symbol string, price decimal(19,4), price_timestamp timestamp",
    key=("symbol",),
)
LIVE_SUMMARY = Table(
    "live_portfolio_summary",
    """account_id string, symbol string, shares decimal(18,8), cost_basis decimal(19,2),
    current_price decimal(19,4), price_timestamp timestamp, market_value decimal(38,12),
    unrealized_pnl decimal(38,12), return_percentage double""",
    key=HOLDINGS.key,
)
LOSS_ALERTS = Table(
    "loss_alerts",
    """account_id string, symbol string, avg_cost decimal(19,4), breach_time timestamp,
    breach_price decimal(19,4), lowest_price decimal(19,4), breach_tick_id string""",
    key=HOLDINGS.key,
)


def portfolio_summary(
    ticks: DataFrame, store: Store, settings: Settings
) -> DataStreamWriter:
    """Value every active holding in the store at its latest tick. A late tick never overwrites a newer one.

    The streaming state holds one tick per symbol. Each micro-batch upserts only the positions in its
    symbols, unless the holdings table has been written to since, in which case all positions are revalued.
    """

    def value_active_holdings(prices: DataFrame) -> DataFrame:
        return value_positions(
            staging.filter_active_holdings(store.read(HOLDINGS)), prices
        )

    def refresh_if_holdings_changed() -> None:
        if not store.has_write(
            LIVE_SUMMARY, label := "holdings." + "".join(store.labels(HOLDINGS)[-1:])
        ):
            store.write(
                LIVE_SUMMARY,
                value_active_holdings(store.read(LIVE_PRICES)),
                "replace",
                label,
            )

    def revalue_positions(run: Run, latest_ticks: DataFrame) -> None:
        refresh_if_holdings_changed()
        prices = latest_ticks.select("tick.*").drop("id")
        label = run.label("portfolio_summary")
        run_concurrently(
            run.spark,
            lambda: store.upsert(LIVE_PRICES, prices, label),
            lambda: store.upsert(
                LIVE_SUMMARY,
                value_active_holdings(prices).dropna(subset="price_timestamp"),
                label,
            ),
        )

    if not store.exists(LIVE_SUMMARY):
        refresh_if_holdings_changed()
    tick = F.struct("price_timestamp", "id", "price", "symbol")
    latest_ticks = ticks.groupBy("symbol").agg(F.max(tick).alias("tick")).select("tick")
    return build_foreach_batch_writer(
        latest_ticks, store, settings, "portfolio_summary", revalue_positions
    ).outputMode("update")


def find_loss_breaches(
    holdings: DataFrame, ticks: DataFrame, loss: Decimal
) -> DataFrame:
    """Return the first breaching tick and the lowest price for each holding priced ``loss`` or more below cost.

    Joining a hot symbol's ticks to its many holders would be quadratic. Instead, price levels and loss
    thresholds are sorted together, and a running minimum finds the earliest tick at or below each threshold.
    """
    tick = F.struct(
        F.col("price_timestamp").alias("breach_time"),
        F.col("id").alias("breach_tick_id"),
        F.col("price").alias("breach_price"),
    )
    price_levels = ticks.groupBy("symbol", F.col("price").alias("level")).agg(
        F.min(tick).alias("tick")
    )
    lowest_prices = ticks.groupBy("symbol").agg(F.min("price").alias("lowest_price"))
    thresholds = holdings.select(
        *HOLDINGS.key, "avg_cost", (F.col("avg_cost") * (1 - loss)).alias("level")
    )
    breached = skew_join(thresholds, lowest_prices, "symbol", "inner").filter(
        F.col("lowest_price") <= F.col("level")
    )
    return (
        OrderedGroups.of(
            union_all([breached, price_levels]),
            ["symbol"],
            ["level", F.asc_nulls_first("account_id")],
        )
        .with_running(first=running_min(F.col("tick")))
        .to_frame()
        .dropna(subset="account_id")
        .select(*HOLDINGS.key, "avg_cost", "first.*", "lowest_price")
    )


def loss_alerts(
    ticks: DataFrame, store: Store, settings: Settings, loss: Decimal = Decimal("0.2")
) -> DataStreamWriter:
    """Maintain one alert for each position that a fresh tick has priced ``loss`` or more below cost.

    Alerts persist after the price recovers and are corrected if a late tick shows an earlier breach.
    Each micro-batch upserts alerts only for the positions breached in that batch.
    """

    def update_alerts(run: Run, batch: DataFrame) -> None:
        holdings = staging.filter_valid_holdings(store.read(HOLDINGS))
        breaches = materialize(
            find_loss_breaches(
                holdings, batch.filter(staging.is_fresh(run.settings)), loss
            )
        )
        first_breach = F.min(
            F.struct("breach_time", "breach_tick_id", "breach_price", "avg_cost")
        )
        alerts = (
            union_all(
                [
                    store.read(LOSS_ALERTS).join(
                        breaches, list(LOSS_ALERTS.key), "left_semi"
                    ),
                    breaches,
                ]
            )
            .groupBy(*LOSS_ALERTS.key)
            .agg(
                first_breach.alias("first"), F.min("lowest_price").alias("lowest_price")
            )
        )
        store.upsert(
            LOSS_ALERTS, alerts.select("*", "first.*"), run.label("loss_alerts")
        )

    fresh_ticks = staging.filter_in_range_ticks(ticks, settings).filter(
        staging.is_fresh(settings)
    )
    projected_ticks = fresh_ticks.select("id", "symbol", "price", "price_timestamp")
    return build_foreach_batch_writer(
        projected_ticks, store, settings, "loss_alerts", update_alerts
    )
