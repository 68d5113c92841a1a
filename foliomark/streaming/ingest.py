"""Streaming ingestion of prices and trades."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foliomark.catalog import (
    BY_TICK_MONTH,
    MARKET_DATA,
    TRANSACTIONS,
    PartitionSpec,
    Table,
)
from foliomark.functions.ids import stable_id
from foliomark.operators.keyed import first_per_key
from foliomark.operators.market import price_snapshot
from foliomark.plans.run import Run
from foliomark.quality.constraints import (
    filter_accepted,
    filter_rejected,
    required_rules,
    flag_invalid_rows,
    table_rules,
    value_rules,
)
from foliomark.settings import Settings
from foliomark.sources import vendor
from foliomark.sources.store import Store, get_partition_labels
from foliomark.sources.tables import prepare_for_insert
from foliomark.streaming.batches import (
    build_foreach_batch_writer,
    deduplicate_across_batches,
)
from foliomark.workspace import run_concurrently, materialize

# The price table, extended with the id of each streamed tick's source response.
STREAMED_TICKS = replace(
    MARKET_DATA.extended("response_id bigint"), key=("response_id",)
)
# The trade table, extended with the feed record that last updated each trade and whether the stream inserted it.
STREAMED_TRANSACTIONS = TRANSACTIONS.extended(
    "record_id bigint, created_by_stream boolean"
)
INGESTED_RESPONSES = Table(
    "ingested_responses",
    "response_id bigint, price_timestamp timestamp",
    key=("response_id",),
    partitioning=BY_TICK_MONTH,
    order=("price_timestamp",),
)


def _ingest_prices(run: Run, polls: DataFrame) -> None:
    parsed = materialize(vendor.parse(polls, vendor.LAST_TRADE))
    flagged = flag_invalid_rows(
        price_snapshot(parsed),
        [*required_rules(MARKET_DATA), *value_rules(MARKET_DATA, run.settings)],
    )

    def append_ticks() -> None:
        ticks = deduplicate_across_batches(
            run, INGESTED_RESPONSES, filter_accepted(flagged)
        )
        run.store.append(
            STREAMED_TICKS,
            prepare_for_insert(ticks, STREAMED_TICKS, run.settings.as_of),
            run.label("ingest"),
        )

    run_concurrently(
        run.spark,
        append_ticks,
        lambda: run.quarantine(
            "price_ingest", "responses", vendor.get_rejected_responses(parsed)
        ),
        lambda: run.quarantine("price_ingest", "ticks", filter_rejected(flagged)),
    )


def price_ingest(
    responses: DataFrame, store: Store, settings: Settings
) -> DataStreamWriter:
    """Ingest last-trade responses as ticks, deduplicating responses no matter how late they are redelivered."""
    polls = responses.filter(F.col("endpoint") == vendor.LAST_TRADE)
    return build_foreach_batch_writer(
        polls, store, settings, "price_ingest", _ingest_prices
    )


def _sync_trade_index(store: Store, buckets: int) -> Table:
    """Sync the trade index with the trade table and return its definition.

    The index holds the fields needed to apply amendments and is hash-partitioned by transaction id.
    """

    def hash_bucket(key: Column) -> Column:
        return F.pmod(F.xxhash64(key), buckets).cast("string")

    index = Table(
        f"transaction_index_{buckets}",
        """transaction_id string, id string, created_at timestamp, record_id bigint, created_by_stream boolean,
        indexed_through bigint""",
        partitioning=PartitionSpec("bucket", "transaction_id", hash_bucket),
        order=("transaction_id",),
    )
    trades, high_water_mark = store.unseen_rows(
        STREAMED_TRANSACTIONS, max(map(int, store.labels(index)), default=None)
    )
    store.append(
        index,
        trades.withColumn("indexed_through", F.lit(high_water_mark)),
        str(high_water_mark),
    )
    return index


def _merge_trades(run: Run, valid_trades: DataFrame, buckets: int) -> None:
    """Upsert trades that are new or newer than the stored version. Amended trades keep their id and creation time."""
    store, key = run.store, list(TRANSACTIONS.key)
    index = _sync_trade_index(store, buckets)
    entries = store.read_partitions(
        index, get_partition_labels(valid_trades, index)
    ).join(valid_trades, key, "left_semi")
    latest_entries = first_per_key(
        entries, key, [F.desc("indexed_through"), F.desc("record_id")]
    )
    is_new = F.col("old").isNull()
    preserved_columns = {
        "id": F.coalesce("old.id", stable_id(*key)),
        "created_at": F.when(is_new, F.lit(run.settings.as_of)).otherwise(
            F.col("old.created_at")
        ),
        "created_by_stream": is_new | F.col("old.created_by_stream"),
    }
    changes = (
        first_per_key(valid_trades, key, [F.desc("record_id")])
        .join(latest_entries.select(*key, F.struct("*").alias("old")), key, "left")
        .filter(
            F.col("old.record_id").isNull()
            | (F.col("record_id") > F.col("old.record_id"))
        )
        .withColumns(preserved_columns)
    )
    store.upsert(STREAMED_TRANSACTIONS, changes, run.label("transactions_upsert"))


def transactions_upsert(
    feed: DataFrame, store: Store, settings: Settings, buckets: int = 32
) -> DataStreamWriter:
    """Upsert the broker's trades and amendments into the trade table, keeping the highest ``record_id`` per trade.

    Each micro-batch writes only its own trades and reads only the index buckets that their ids hash to.
    Changing ``buckets`` builds a separate index.
    """

    def upsert_trades(run: Run, batch: DataFrame) -> None:
        flagged = flag_invalid_rows(
            batch, table_rules(TRANSACTIONS, run.settings, batch.columns)
        )
        run_concurrently(
            run.spark,
            lambda: _merge_trades(run, filter_accepted(flagged), buckets),
            lambda: run.quarantine(
                "transactions_upsert", "rows", filter_rejected(flagged)
            ),
        )

    return build_foreach_batch_writer(
        feed, store, settings, "transactions_upsert", upsert_trades
    )
