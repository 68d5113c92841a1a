"""Daily loads of holdings, prices and trades. Each load quarantines its rejected rows."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark.catalog import HOLDINGS, MARKET_DATA, PRICE_SOURCE, TRANSACTIONS, Table
from foliomark.functions.ids import stable_id
from foliomark.operators import market
from foliomark.operators.keyed import first_per_key, skew_join, filter_new_keys
from foliomark.operators.staging import is_in_date_range
from foliomark.plans.run import Run
from foliomark.quality import constraints
from foliomark.quality.constraints import filter_accepted, filter_rejected
from foliomark.settings import Settings
from foliomark.sources import vendor
from foliomark.sources.tables import prepare_for_insert
from foliomark.workspace import cached, run_concurrently, materialize_as_parquet

logger = logging.getLogger(__name__)

REPLACED_HOLDINGS = HOLDINGS.extended("origin string")
MERGED_HOLDINGS = HOLDINGS.extended("change string")

# Position attributes of a holding, excluding its key and audit columns.
POSITION_FIELDS = (
    "shares",
    "avg_cost",
    "sector",
    "industry",
    "asset_class",
    "currency",
)
# At or below this rejection rate, writing each task's rejected rows separately would produce small files.
_SPARSE_THRESHOLD = 0.1


class LoadRefusedError(RuntimeError):
    """Raised when a load rejects its input and leaves the target table unchanged."""


class NoUsableDataError(LoadRefusedError):
    """Raised when a required source provides no usable data."""


@dataclass(frozen=True)
class LoadResult:
    """The rows loaded from a source, read back from the store, and their count."""

    rows: DataFrame
    count: int


def _report_load(run: Run, step: str, rows: DataFrame) -> LoadResult:
    result = LoadResult(rows, rows.count())
    logger.info("%s stored %d rows in run %s", step, result.count, run.run_id)
    return result


def replace_holdings(run: Run, feed: DataFrame) -> LoadResult:
    """Replace the stored holdings with the broker's new snapshot.

    An account whose snapshot has negative shares or a non-positive cost keeps its existing rows.
    If no rows are accepted, the table is left unchanged.

    Raises:
        LoadRefusedError: in strict mode, if any row is rejected.
    """
    step, store = "replace_holdings", run.store
    rules = constraints.table_rules(HOLDINGS, run.settings, feed.columns)
    invalidates_batch = constraints.spoils_holdings_batch()
    with cached(
        constraints.flag_invalid_batches(feed, rules, "account_id", invalidates_batch)
    ) as flagged:
        latest_records = first_per_key(
            filter_accepted(flagged), HOLDINGS.key, [F.desc("record_id")]
        )
        incoming = prepare_for_insert(
            latest_records, HOLDINGS, run.settings.as_of
        ).withColumn("origin", F.lit("feed"))
        rejected_accounts = (
            feed.filter(invalidates_batch).select("account_id").distinct()
        )
        retained_holdings = skew_join(
            store.read(HOLDINGS), rejected_accounts, "account_id", "left_semi"
        )
        snapshot = incoming.unionByName(
            retained_holdings.withColumn("origin", F.lit("stored"))
        )
        run.quarantine(step, "rows", filter_rejected(flagged))
        if run.settings.strict and not filter_rejected(flagged).isEmpty():
            raise LoadRefusedError("the holdings feed has invalid rows")
        if not filter_accepted(flagged).isEmpty():
            store.replace(REPLACED_HOLDINGS, snapshot, run.label(step))
    return _report_load(
        run,
        step,
        store.rows_written(REPLACED_HOLDINGS, run.label(step)).filter(
            F.col("origin") == "feed"
        ),
    )


def upsert_holdings(run: Run, feed: DataFrame) -> DataFrame:
    """Upsert the feed into the stored holdings without deletes, and return all holdings with a ``change`` column."""
    step = "upsert_holdings"
    store = run.store
    now = F.lit(run.settings.as_of)
    rules = [
        *constraints.required_rules(HOLDINGS),
        *constraints.value_rules(HOLDINGS, run.settings),
    ]
    flagged = constraints.flag_invalid_rows(
        feed, [*rules, *constraints.amount_rules(HOLDINGS)]
    )
    key = list(HOLDINGS.key)
    position = F.struct(*POSITION_FIELDS)
    latest_records = first_per_key(filter_accepted(flagged), key, [F.desc("record_id")])
    incoming = latest_records.select(*key, position.alias("new"), "received_at")
    existing = store.read(HOLDINGS).select(
        *key, position.alias("old"), "id", "created_at", "updated_at"
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
    )
    is_changed = old.isNull() | (old != new)
    merged = existing.join(incoming, key, "full").select(
        *key,
        *(F.coalesce(new, old)[name].alias(name) for name in POSITION_FIELDS),
        F.coalesce("id", stable_id(*key)).alias("id"),
        F.when(old.isNull(), now).otherwise(F.col("created_at")).alias("created_at"),
        F.when(is_changed, F.col("received_at"))
        .otherwise(F.col("updated_at"))
        .alias("updated_at"),
        change_type.otherwise("updated").alias("change"),
    )
    run_concurrently(
        run.spark,
        lambda: run.quarantine(step, "rows", filter_rejected(flagged)),
        lambda: store.replace(MERGED_HOLDINGS, merged, run.label(step)),
    )
    return store.rows_written(MERGED_HOLDINGS, run.label(step))


def _append_new_ticks(
    run: Run, step: str, flagged: DataFrame, blank_volume: bool
) -> None:
    store = run.store
    if store.has_write(MARKET_DATA, run.label(step)):
        return
    if flagged.isEmpty():
        raise NoUsableDataError("no usable price response for any held symbol")
    existing, _ = run_concurrently(
        run.spark,
        lambda: store.read_around(MARKET_DATA, filter_accepted(flagged)),
        lambda: run.quarantine(step, "ticks", filter_rejected(flagged)),
    )
    deduplicated = first_per_key(
        filter_accepted(flagged), MARKET_DATA.key, ["response_id"]
    )
    new_ticks = filter_new_keys(
        deduplicated.drop("volume") if blank_volume else deduplicated,
        existing,
        MARKET_DATA.key,
    )
    store.append(
        MARKET_DATA,
        prepare_for_insert(new_ticks, MARKET_DATA, run.settings.as_of),
        run.label(step),
    )


def load_prices(
    run: Run,
    responses: DataFrame,
    source: str = PRICE_SOURCE,
    blank_volume: bool = False,
) -> LoadResult:
    """Append new last-trade ticks for held symbols, including late-arriving ones.

    Args:
        source: the source label for the new ticks.
        blank_volume: whether to omit volume from the new ticks.

    Raises:
        NoUsableDataError: if no response for a held symbol is usable.
    """
    step = "load_prices"
    held_responses = materialize_as_parquet(
        market.polled_for(responses, market.symbols_to_price(run.store.read(HOLDINGS)))
    )
    ticks = market.price_snapshot(held_responses).withColumn("source", F.lit(source))
    flagged = constraints.flag_invalid_rows(
        ticks, constraints.table_rules(MARKET_DATA, run.settings, ticks.columns)
    )
    run_concurrently(
        run.spark,
        lambda: _append_new_ticks(run, step, flagged, blank_volume),
        lambda: run.quarantine(
            step, "responses", vendor.get_rejected_responses(held_responses)
        ),
    )
    return _report_load(run, step, run.store.rows_written(MARKET_DATA, run.label(step)))


def resolve_trade_date_range(
    settings: Settings, start: date | None, end: date | None
) -> tuple[date | None, date | None]:
    """Return the inclusive date range for a trade load, defaulting to the recent window if neither bound is given."""
    return (
        (start, end) if start or end else (settings.recent_trades_start, settings.today)
    )


def append_transactions(
    run: Run, feed: DataFrame, start: date | None = None, end: date | None = None
) -> LoadResult:
    """Append new trades within the range returned by ``resolve_trade_date_range``.

    A batch containing an unknown action is rejected entirely. Overlapping batches are deduplicated.
    """
    step = "append_transactions"
    store = run.store
    settings = run.settings
    trades_in_range = feed.filter(
        is_in_date_range(*resolve_trade_date_range(settings, start, end))
    )
    rules = constraints.table_rules(TRANSACTIONS, settings, feed.columns)
    invalidates_batch = constraints.spoils_trade_batch()
    with cached(
        constraints.flag_invalid_batches(
            trades_in_range, rules, "batch_id", invalidates_batch
        )
    ) as flagged:
        run.quarantine(step, "rows", filter_rejected(flagged))
        deduplicated = first_per_key(
            filter_accepted(flagged), TRANSACTIONS.key, ["record_id"]
        )
        new_trades = filter_new_keys(
            deduplicated, store.read(TRANSACTIONS), TRANSACTIONS.key
        )
        store.append(
            TRANSACTIONS,
            prepare_for_insert(new_trades, TRANSACTIONS, settings.as_of),
            run.label(step),
        )
    return _report_load(run, step, store.rows_written(TRANSACTIONS, run.label(step)))


def append_unique(
    run: Run, table: Table, rows: DataFrame, step: str = "append_unique"
) -> DataFrame:
    """Append rows that satisfy the table's unique constraints without modifying them, and quarantine the rest.

    Returns the quarantined rows, as flagged by ``constraints.flag_unique_violations``.
    """
    flagged = constraints.flag_unique_violations(
        rows, run.store.read(table), table.unique
    )
    total_count, rejected_count = flagged.agg(F.count("*"), F.count("reason")).first()
    # Write the quarantine first: a run resumed after the append would flag every row as already stored.
    quarantine_table = run.quarantine(
        step,
        f"{table.name}_keys",
        filter_rejected(flagged),
        rejected_count <= _SPARSE_THRESHOLD * total_count,
    )
    run.store.append(table, filter_accepted(flagged), run.label(step))
    return run.store.rows_written(quarantine_table, run.label(step))


def write_accepted_and_rejected(
    run: Run, feed: Table, flagged: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Write a feed's flagged rows to ``<feed>_accepted`` and ``<feed>_rejected``, and return both."""
    with cached(flagged):
        accepted, rejected = run_concurrently(
            run.spark,
            lambda: run.publish(f"{feed.name}_accepted", filter_accepted(flagged)),
            lambda: run.publish(f"{feed.name}_rejected", filter_rejected(flagged)),
        )
    return accepted, rejected
