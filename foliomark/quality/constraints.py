"""Table constraints. Parquet does not enforce constraints, so the load jobs apply these rules.

Validation never drops a row. It adds a ``reason`` column that is null for valid rows, and
``filter_accepted`` and ``filter_rejected`` filter on it.
"""

from collections.abc import Callable, Collection, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomark import catalog
from foliomark.catalog import Table
from foliomark.functions import money
from foliomark.operators.keyed import (
    skew_join,
    find_candidate_matches,
    split_potential_duplicates,
    union_all,
)
from foliomark.quality.rules import RowRule, describe_violations, max_length, not_null
from foliomark.settings import Settings
from foliomark.workspace import COMPACT_CODEC, materialize_as_parquet

# Inclusive range of prices allowed in the price table.
STORABLE_PRICE_RANGE = (Decimal("0.01"), Decimal("100000"))

# Columns that must be non-null in the source data.
_REQUIRED_COLUMNS = {
    catalog.MARKET_DATA.name: ("symbol", "price", "price_timestamp", "source"),
    catalog.BENCHMARK_DATA.name: ("symbol", "price", "price_timestamp", "source"),
    catalog.HOLDINGS.name: ("account_id", "symbol", "shares", "avg_cost"),
    catalog.TRANSACTIONS.name: (
        "transaction_id",
        "account_id",
        "transaction_date",
        "symbol",
        "action",
        "shares",
        "price",
    ),
    catalog.INDICATORS.name: (
        "indicator_name",
        "indicator_value",
        "indicator_date",
        "source",
    ),
    catalog.RUN_LOG.name: ("dag_id", "run_id", "start_time", "status"),
}

# Maximum length of each string column, in characters.
_MAX_LENGTHS = {
    catalog.MARKET_DATA.name: {"symbol": 20, "source": 50},
    catalog.BENCHMARK_DATA.name: {"symbol": 20, "source": 50},
    catalog.HOLDINGS.name: {
        "account_id": 100,
        "symbol": 20,
        "sector": 100,
        "industry": 100,
        "asset_class": 50,
        "currency": 3,
    },
    catalog.TRANSACTIONS.name: {
        "transaction_id": 255,
        "account_id": 100,
        "symbol": 20,
        "action": 20,
        "currency": 3,
        "exchange": 20,
        "source": 50,
    },
    catalog.INDICATORS.name: {
        "indicator_name": 100,
        "frequency": 20,
        "units": 50,
        "source": 50,
    },
    catalog.RUN_LOG.name: {"dag_id": 100, "run_id": 250, "task_id": 100, "status": 20},
}


def required_rules(table: Table) -> list[RowRule]:
    """Return the table's not-null rules."""
    return [not_null(column) for column in _REQUIRED_COLUMNS[table.name]]


def length_rules(table: Table, columns: Collection[str]) -> list[RowRule]:
    """Return the table's max-length rules that apply to ``columns``."""
    return [
        max_length(column, limit)
        for column, limit in _MAX_LENGTHS[table.name].items()
        if column in columns
    ]


def amount_rules(table: Table) -> list[RowRule]:
    """Return rules that check the table's generated amount columns for overflow."""
    amounts = {
        "cost_basis": lambda: money.gross_amount(price="avg_cost"),
        "total_amount": money.amount_with_fees,
    }
    return [
        RowRule("amount_fits", "shares", money.fits_in_cents(amounts[name]()))
        for name in table.generated
    ]


def value_rules(table: Table, settings: Settings) -> list[RowRule]:
    """Return the table's ``CHECK`` constraints on column values."""
    price, shares = F.col("price"), F.col("shares")
    match table.name:
        case catalog.MARKET_DATA.name:
            checks = {
                "price": price.between(*STORABLE_PRICE_RANGE),
                "volume": F.col("volume") >= 0,
                "price_timestamp": F.col("price_timestamp") <= settings.as_of,
            }
        case catalog.BENCHMARK_DATA.name:
            checks = {"price": price > 0}
        case catalog.HOLDINGS.name:
            checks = {"shares": shares >= 0, "avg_cost": F.col("avg_cost") > 0}
        case catalog.TRANSACTIONS.name:
            checks = {
                "action": F.col("action").isin(*catalog.ALL_ACTIONS),
                "shares": shares > 0,
                "price": price > 0,
                "fees": F.col("fees") >= 0,
                "transaction_date": F.col("transaction_date") <= settings.today,
                "settlement_date": F.col("settlement_date")
                >= F.col("transaction_date"),
            }
        case catalog.RUN_LOG.name:
            checks = {"status": F.col("status").isin(*catalog.RUN_STATUSES)}
        case _:
            checks = {}
    return [RowRule("check", column, condition) for column, condition in checks.items()]


def declared_rules(
    table: Table, settings: Settings, columns: Collection[str]
) -> list[RowRule]:
    """Return the table's not-null, length and value rules for input with the given ``columns``."""
    return [
        *required_rules(table),
        *length_rules(table, columns),
        *value_rules(table, settings),
    ]


def table_rules(
    table: Table, settings: Settings, columns: Collection[str]
) -> list[RowRule]:
    """Return all rules that a row with ``columns`` must pass to be written to the table."""
    return [*declared_rules(table, settings, columns), *amount_rules(table)]


def spoils_holdings_batch(value: Callable[[str], Column] = F.col) -> Column:
    """Return whether a position invalidates its entire batch. Nulls and zero shares do not."""
    return ((value("shares") < 0) | (value("avg_cost") <= 0)).eqNullSafe(True)


def spoils_trade_batch(value: Callable[[str], Column] = F.col) -> Column:
    """Return whether a trade invalidates its entire batch because its action is null or unknown."""
    return ~value("action").isin(*catalog.CORE_ACTIONS).eqNullSafe(True)


def validate_batches(
    df: DataFrame, batch_col: str, is_fatal: Column, missing_cols: Collection[str] = ()
) -> DataFrame:
    """Return each batch's ``verdict``, record count and number of records that invalidate it.

    Null batch keys form one batch. Any ``missing_cols`` invalidate all batches. An empty feed gets one ``empty`` row.
    """
    counts = df.groupBy(batch_col).agg(
        F.count("*").alias("record_count"), F.count_if(is_fatal).alias("bad_records")
    )
    fallback = (
        df.agg(F.count("*").alias("record_count"))
        .filter("record_count = 0")
        .withColumn("bad_records", F.lit(0))
    )
    verdict = (
        F.when(F.lit(bool(missing_cols)), "missing_columns")
        .when(F.col("record_count") == 0, "empty")
        .when(F.col("bad_records") > 0, "bad_values")
        .otherwise("valid")
    )
    verdict_cols = {"is_valid": verdict == "valid", "verdict": verdict}
    return counts.unionByName(fallback, allowMissingColumns=True).withColumns(
        verdict_cols
    )


def flag_invalid_rows(df: DataFrame, rules: Sequence[RowRule]) -> DataFrame:
    """Add a ``reason`` column listing all the rules that each row violates."""
    return df.withColumn("reason", describe_violations(rules))


def flag_invalid_batches(
    df: DataFrame, rules: Sequence[RowRule], batch_col: str, is_fatal: Column
) -> DataFrame:
    """Apply ``flag_invalid_rows``, and also flag an entire batch if any of its rows matches ``is_fatal``."""
    invalid_batches = (
        df.filter(is_fatal)
        .select(batch_col, F.lit(f"batch_refused:{batch_col}").alias("refusal"))
        .distinct()
    )
    reason = F.nullif(F.concat_ws(",", "refusal", "reason"), F.lit(""))
    return skew_join(flag_invalid_rows(df, rules), invalid_batches, batch_col).select(
        *df.columns, reason.alias("reason")
    )


def flag_key_violations(
    feed: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Flag feed rows whose key is null, already stored, or shared with a row that has a lower ``record_id``.

    Adds ``first_record_id``, the lowest ``record_id`` in the feed for that key. Keys are deduplicated
    before the join with the existing table, so a hot key costs no more than any other.
    """
    key = list(key)
    first_record_id = F.col("first_record_id")
    key_lookup = (
        feed.dropna(subset=key)
        .groupBy(key)
        .agg(F.min("record_id").alias("first_record_id"))
        .join(
            existing_df.select(*key, F.lit(True).alias("is_stored")).distinct(),
            key,
            "left",
        )
    )
    reason = (
        F.when(first_record_id.isNull(), "null_key")
        .when(F.col("is_stored"), "already_stored")
        .when(first_record_id < F.col("record_id"), "repeated")
    )
    return skew_join(feed, key_lookup, key).select(
        *feed.columns, first_record_id, reason.alias("reason")
    )


def _flag_violation(
    df: DataFrame, is_violation: Column, reason: str, key: Sequence[str]
) -> DataFrame:
    flags = {"reason": reason, "broken_key": ",".join(key)}
    return df.withColumns(
        {
            name: F.coalesce(name, F.when(is_violation, flag))
            for name, flag in flags.items()
        }
    )


def _flag_existing_keys(
    df: DataFrame, existing_df: DataFrame, key: list[str], skewed: bool
) -> DataFrame:
    existing_keys = existing_df.select(key).distinct().withColumn("_known", F.lit(True))
    df = (
        skew_join(df, existing_keys, key)
        if skewed
        else df.join(existing_keys, key, "left")
    )
    return _flag_violation(
        df, F.col("_known"), "id_stored" if key == ["id"] else "key_stored", key
    ).drop("_known")


def _flag_duplicates(
    df: DataFrame, columns: list[str], keys: list[list[str]]
) -> DataFrame:
    reason, copies = F.col("reason"), F.col("copies")
    precedence = F.struct(
        "id", F.xxhash64(F.to_json(F.struct(columns))).alias("content")
    )
    for key in keys:
        valid_df = df.filter(reason.isNull())
        key_groups = valid_df.groupBy(key).agg(
            F.min(precedence).alias("_first"), F.count("*").alias("_n")
        )
        df = skew_join(df, key_groups.filter("_n > 1").drop("_n"), key)
        df = _flag_violation(df, precedence > F.col("_first"), "repeated", key).drop(
            "_first"
        )
    has_duplicates = reason.isNull() & (copies > 1)
    df = df.withColumn(
        "_spare",
        F.explode(
            F.when(has_duplicates, F.lit([False, True])).otherwise(F.lit([False]))
        ),
    )
    copy_count = (
        F.when(F.col("_spare"), copies - 1).when(reason.isNull(), 1).otherwise(copies)
    )
    return _flag_violation(
        df.withColumn("copies", copy_count), F.col("_spare"), "repeated", keys[0]
    ).drop("_spare")


def flag_unique_violations(
    df: DataFrame, existing_df: DataFrame, keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Flag rows that would violate a unique constraint on any of ``keys``. The first key must be the id.

    In order of precedence, the reasons are ``id_stored``, ``key_stored`` and, among the remaining rows, ``repeated``
    for all but the lowest id per key. ``broken_key`` names the violated key. Exact duplicates are collapsed into one
    row with a ``copies`` count, which keeps heavily duplicated input cheap. A key containing a null never matches.

    Only potential duplicates within the batch are compared with each other. The other rows are only checked against
    the existing keys, stopping at the first match, and are not shuffled at all if the table is empty.
    """
    columns, keys = df.columns, [list(key) for key in keys]
    null_flags = dict.fromkeys(("reason", "broken_key"), F.lit(None).cast("string"))
    unique_df, candidates = split_potential_duplicates(df, keys)
    unique_df = unique_df.withColumns({"copies": F.lit(1).cast("bigint"), **null_flags})
    candidates = (
        candidates.groupBy(columns)
        .agg(F.count("*").alias("copies"))
        .withColumns(null_flags)
    )
    candidates = materialize_as_parquet(candidates, COMPACT_CODEC)
    rejected_dfs = []
    has_candidates = not candidates.isEmpty()
    if not existing_df.isEmpty():
        for key in keys:
            unique_df = materialize_as_parquet(
                _flag_existing_keys(unique_df, existing_df, key, skewed=False),
                COMPACT_CODEC,
            )
            rejected_dfs.append(filter_rejected(unique_df))
            unique_df = unique_df.filter(F.col("reason").isNull())
            if has_candidates:
                matches = find_candidate_matches(existing_df, candidates, key)
                candidates = materialize_as_parquet(
                    _flag_existing_keys(candidates, matches, key, skewed=True),
                    COMPACT_CODEC,
                )
    if has_candidates:
        candidates = materialize_as_parquet(
            _flag_duplicates(candidates, columns, keys), COMPACT_CODEC
        )
    return union_all([unique_df, *rejected_dfs, candidates]).select(
        *columns, "copies", *null_flags
    )


def filter_accepted(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the ``reason`` column."""
    return flagged_df.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected(flagged_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reasons."""
    return flagged_df.filter(F.col("reason").isNotNull())
