"""Price table maintenance: backfill vendor history, deduplicate repeated loads and archive old ticks."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark.catalog import MARKET_DATA
from foliomark.functions.money import TOTAL_PRICES, zero_if_null
from foliomark.operators.keyed import first_per_key, skew_join, union_all
from foliomark.operators.market import one_tick_per_time
from foliomark.plans.run import Run
from foliomark.quality.constraints import (
    filter_accepted,
    filter_rejected,
    required_rules,
    flag_invalid_rows,
    value_rules,
)
from foliomark.sources import vendor
from foliomark.sources.store import get_partition_labels
from foliomark.sources.tables import prepare_for_insert
from foliomark.workspace import run_concurrently, materialize, materialize_as_parquet

COMPACTED_MARKET_DATA = MARKET_DATA.extended("copies bigint, conflicting boolean")
PRICE_ARCHIVE = replace(MARKET_DATA, name="market_data_archive")

_KEY = list(MARKET_DATA.key)
_STEP = "backfill"


def _get_latest_bars(run: Run, responses: DataFrame) -> DataFrame:
    """Return the latest vendor bar per symbol and day, quarantining unusable responses and invalid bars."""
    daily_responses = materialize(
        vendor.parse(responses, vendor.DAILY_OHLC, vendor.DAILY_BARS)
    )
    bars = union_all(
        [
            vendor.daily_ohlc(daily_responses),
            vendor.extract_historical_bars(daily_responses),
        ]
    )
    rules = [*required_rules(MARKET_DATA), *value_rules(MARKET_DATA, run.settings)]
    flagged = flag_invalid_rows(bars, rules)
    latest_bars = first_per_key(
        filter_accepted(flagged), _KEY, [F.desc("response_id"), F.desc("bar_no")]
    )
    materialized_bars, _, _ = run_concurrently(
        run.spark,
        lambda: materialize_as_parquet(latest_bars),
        lambda: run.quarantine(
            _STEP, "responses", vendor.get_rejected_responses(daily_responses)
        ),
        lambda: run.quarantine(_STEP, "bars", filter_rejected(flagged)),
    )
    return materialized_bars


def _lookup_stored_ticks(run: Run, bars: DataFrame) -> DataFrame:
    """Return the stored tick count and price for each matching bar key. The price is null if the ticks conflict."""
    unique_price = F.when(F.min("price") == F.max("price"), F.min("price"))
    return (
        run.store.read_around(MARKET_DATA, bars)
        .groupBy(_KEY)
        .agg(F.count("*").alias("tick_count"), unique_price.alias("stored_price"))
        .join(bars.select(_KEY), _KEY, "left_semi")
    )


def backfill(run: Run, responses: DataFrame) -> DataFrame:
    """Upsert daily bars into the price table and return the outcome for each bar.

    A bar for a missing day is ``inserted``. A bar whose price differs from a stored tick with the same timestamp
    is a restatement and replaces the matching ticks (``updated``). Only changed monthly partitions are rewritten.
    """
    store = run.store
    bars = _get_latest_bars(run, responses)
    outcome = (
        F.when(F.col("tick_count").isNull(), "inserted")
        .when(F.col("stored_price") == F.col("price"), "unchanged")
        .otherwise("updated")
    )
    comparison_columns = [
        zero_if_null("tick_count").alias("stored_rows"),
        outcome.alias("outcome"),
    ]
    compared = materialize_as_parquet(
        bars.join(_lookup_stored_ticks(run, bars), _KEY, "left").select(
            *bars.columns, *comparison_columns
        )
    )
    changes = compared.filter(F.col("outcome") != "unchanged")
    if months := get_partition_labels(changes, MARKET_DATA):
        stored_table = store.as_stored(MARKET_DATA, months)
        unchanged_ticks = skew_join(
            store.read_partitions(stored_table, months),
            changes.select(_KEY),
            _KEY,
            "left_anti",
        )
        merged = union_all(
            [
                unchanged_ticks,
                prepare_for_insert(changes, MARKET_DATA, run.settings.as_of),
            ]
        )
        store.replace_partitions(stored_table, months, merged, run.label(_STEP))
    return compared.join(_lookup_stored_ticks(run, bars), _KEY, "left").select(
        *_KEY,
        "price",
        "volume",
        "stored_rows",
        "outcome",
        zero_if_null("tick_count").alias("rows_after"),
        MARKET_DATA.partitioning.value().alias("partition_month"),
    )


def compact(run: Run) -> DataFrame:
    """Compact the price table into a single write, deduplicated by symbol and timestamp, and return it."""
    stored_table = run.store.as_stored(COMPACTED_MARKET_DATA)
    ticks = run.store.read(stored_table).drop("copies", "conflicting")
    run.store.replace(stored_table, one_tick_per_time(ticks), run.label("compact"))
    return run.store.read(COMPACTED_MARKET_DATA)


def _delete_archived_ticks(run: Run) -> None:
    """Delete the ticks in the latest archive write from the live table, unless already deleted."""
    store = run.store
    archive_labels = [
        label for label in store.labels(PRICE_ARCHIVE) if label.startswith("archive.")
    ]
    for label in set(archive_labels[-1:]) - set(store.labels(MARKET_DATA)):
        months = get_partition_labels(
            store.rows_written(PRICE_ARCHIVE, label), MARKET_DATA
        )
        live_table = store.as_stored(MARKET_DATA, months)
        archived_ticks = store.rows_written(
            replace(live_table, name=PRICE_ARCHIVE.name), label
        )
        store.replace_partitions(
            live_table,
            months,
            store.read_partitions(live_table, months).exceptAll(archived_ticks),
            label,
        )


def archive(run: Run) -> DataFrame:
    """Archive ticks older than the lookback window and return monthly statistics for the live and archive tables.

    Each symbol's latest tick is retained regardless of age, so valuations are unaffected. Partitions after the cutoff
    are not rewritten. The archive is written first; if a run stops after that write, the next run completes the
    deletion, even under a different run ID.
    """
    store = run.store
    cutoff = run.settings.history_start
    timestamp = F.col("price_timestamp")
    _delete_archived_ticks(run)
    months = get_partition_labels(
        store.read_range(MARKET_DATA, until=cutoff), MARKET_DATA
    )
    live_table = store.as_stored(MARKET_DATA, months)
    old_ticks = store.read_range(live_table, until=cutoff).filter(timestamp < cutoff)
    active_symbols = (
        store.read_range(MARKET_DATA, since=cutoff).select("symbol").distinct()
    )
    latest_tick_ids = old_ticks.groupBy("symbol").agg(
        F.max_by("id", F.struct(timestamp, "id")).alias("id")
    )
    expired_ticks = skew_join(
        old_ticks,
        materialize_as_parquet(
            latest_tick_ids.join(active_symbols, "symbol", "left_anti")
        ),
        ["symbol", "id"],
        "left_anti",
    )
    if not expired_ticks.isEmpty():
        store.append(
            replace(live_table, name=PRICE_ARCHIVE.name),
            expired_ticks,
            run.label("archive"),
        )
        _delete_archived_ticks(run)
    tables = {"live": MARKET_DATA, "archived": PRICE_ARCHIVE}
    ticks = union_all(
        store.read(table).withColumn("place", F.lit(tier))
        for tier, table in tables.items()
    )
    prices = {tier: F.when(F.col("place") == tier, F.col("price")) for tier in tables}
    return ticks.groupBy(MARKET_DATA.partitioning.value().alias("partition_month")).agg(
        *(F.count(price).alias(f"{tier}_rows") for tier, price in prices.items()),
        *(
            zero_if_null(F.sum(price)).cast(TOTAL_PRICES).alias(f"{tier}_price_sum")
            for tier, price in prices.items()
        ),
    )
