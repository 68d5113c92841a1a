"""Import broker CSV files into typed tables, then load them into the holdings and transactions tables."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark.catalog import (
    HOLDINGS,
    HOLDINGS_FEED,
    TRANSACTIONS,
    TRANSACTIONS_FEED,
    Table,
)
from foliomark.functions.ids import stable_id
from foliomark.operators.keyed import first_per_key, skew_join, union_all
from foliomark.operators.ordered import (
    OrderedGroups,
    running_sum,
    with_global_row_number,
)
from foliomark.operators.staging import is_in_date_range
from foliomark.plans import loads
from foliomark.plans.run import Run
from foliomark.quality.constraints import (
    filter_accepted,
    amount_rules,
    filter_rejected,
    required_rules,
    flag_invalid_rows,
    table_rules,
)
from foliomark.quality.rules import RowRule, not_null
from foliomark.sources import broker_csv
from foliomark.sources.broker_csv import HOLDINGS_FILE, TRANSACTIONS_FILE, FileFormat
from foliomark.sources.tables import prepare_for_insert, conform_to_schema
from foliomark.workspace import run_concurrently, materialize


def _define_import_table(name: str, table: Table) -> Table:
    """Define a variant of ``table`` whose key and row IDs are based on file ID and record number."""
    with_lineage = table.extended("file_id bigint, record_no int")
    return replace(
        with_lineage,
        name=name,
        key=("file_id", "record_no"),
        partitioning=None,
        order=(),
    )


IMPORTED_HOLDINGS = _define_import_table("imported_holdings", HOLDINGS)
IMPORTED_TRANSACTIONS = _define_import_table("imported_transactions", TRANSACTIONS)
# Holdings with the ID of the snapshot file that each row came from.
HOLDINGS_WITH_FILE_ID = HOLDINGS.extended("file_id bigint")


def _import_files(
    run: Run,
    files: DataFrame,
    file_format: FileFormat,
    rules: Sequence[RowRule],
    target: Table,
) -> DataFrame:
    step = f"import_{file_format.kind}"
    records = materialize(broker_csv.read_records(files, file_format))
    file_statuses = materialize(
        broker_csv.get_file_statuses(files, records, file_format)
    )
    flagged = flag_invalid_rows(
        broker_csv.filter_valid_file_records(records, file_statuses),
        [*rules, *amount_rules(target)],
    )
    rows = prepare_for_insert(filter_accepted(flagged), target, run.settings.as_of)
    rejected_files = file_statuses.filter(F.col("verdict") != "valid").select(
        "file_id", F.col("verdict").alias("reason")
    )
    run_concurrently(
        run.spark,
        lambda: run.store.append(target, rows, run.label(step)),
        lambda: run.quarantine(step, "files", files.join(rejected_files, "file_id")),
        lambda: run.quarantine(step, "records", filter_rejected(flagged)),
    )
    return run.store.rows_written(target, run.label(step))


def import_holdings(run: Run, files: DataFrame) -> DataFrame:
    """Append the complete records of all valid holdings files to ``imported_holdings``, and return them."""
    return _import_files(
        run, files, HOLDINGS_FILE, required_rules(HOLDINGS), IMPORTED_HOLDINGS
    )


def import_transactions(
    run: Run, files: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Append the complete records of all valid trade files to ``imported_transactions``, and return them.

    Trades outside the inclusive ``start`` and ``end`` dates are quarantined along with incomplete records.
    """
    rules = [
        *map(not_null, ("account_id", "symbol", "transaction_date", "shares", "price")),
        RowRule("check", "shares", F.col("shares") > 0),
        RowRule("check", "price", F.col("price") > 0),
        RowRule("in_period", "transaction_date", is_in_date_range(start, end)),
    ]
    return _import_files(run, files, TRANSACTIONS_FILE, rules, IMPORTED_TRANSACTIONS)


def _as_feed(imported: DataFrame, files: DataFrame, feed_table: Table) -> DataFrame:
    """Convert imported records to the feed schema, numbered in arrival order with one batch per file."""
    with_received_at = imported.join(files.select("file_id", "received_at"), "file_id")
    numbered = with_global_row_number(
        with_received_at, "record_id", ["received_at", "file_id", "record_no"]
    )
    return conform_to_schema(
        numbered.withColumn("batch_id", F.col("file_id")), feed_table
    )


def _with_transaction_ids(trades: DataFrame) -> DataFrame:
    """Derive missing transaction IDs from the trade's fields and its occurrence number within the file.

    This keeps IDs stable across overlapping exports, while two identical fills remain separate trades.
    """
    trade_fields = F.struct(
        "account_id", "transaction_date", "symbol", "action", "shares", "price", "fees"
    )
    numbered = (
        OrderedGroups.of(
            trades.withColumn("terms", trade_fields),
            ["file_id", "terms"],
            ["record_no"],
        )
        .with_running(occurrence=running_sum(1))
        .to_frame()
    )
    return numbered.withColumn(
        "transaction_id", F.coalesce("transaction_id", stable_id("terms", "occurrence"))
    )


def merge_holdings(run: Run, files: DataFrame) -> DataFrame:
    """Import holdings files and merge their positions into the stored holdings using ``upsert_holdings``."""
    return loads.upsert_holdings(
        run, _as_feed(import_holdings(run, files), files, HOLDINGS_FEED)
    )


def _get_latest_snapshots(positions: DataFrame, files: DataFrame) -> DataFrame:
    """Return each account's positions from the latest file containing any, keeping the last record per symbol."""
    positions = positions.join(
        files.select("file_id", F.struct("received_at", "file_id").alias("arrival")),
        "file_id",
    )
    latest_arrivals = positions.groupBy("account_id").agg(
        F.max("arrival").alias("latest")
    )
    latest_positions = skew_join(positions, latest_arrivals, "account_id").filter(
        F.col("arrival") == F.col("latest")
    )
    return first_per_key(latest_positions, HOLDINGS.key, [F.desc("record_no")])


def _has_quarantined_rows(run: Run, *quarantines: tuple[str, str]) -> bool:
    return not union_all(
        run.quarantined(step, subject) for step, subject in quarantines
    ).isEmpty()


def load_holdings(
    run: Run, files: DataFrame, delete_absent_accounts: bool = False
) -> DataFrame:
    """Import holdings files as snapshots, and return the resulting holdings.

    Each account's latest valid file replaces all its stored positions, so sold positions are removed. An account
    without a file keeps its positions unless ``delete_absent_accounts`` is set. Reloading the same files is idempotent.

    Raises:
        LoadRefusedError: in strict mode, if any file or record is rejected.
    """
    step = "load_holdings"
    store = run.store
    key = list(HOLDINGS.key)
    imported = import_holdings(run, files)
    flagged = flag_invalid_rows(
        imported, table_rules(HOLDINGS, run.settings, imported.columns)
    )
    run.quarantine(step, "records", filter_rejected(flagged))
    quarantines = (
        ("import_holdings", "files"),
        ("import_holdings", "records"),
        (step, "records"),
    )
    if run.settings.strict and _has_quarantined_rows(run, *quarantines):
        raise loads.LoadRefusedError("some holdings files or records are invalid")
    snapshots = _get_latest_snapshots(filter_accepted(flagged), files)
    existing = store.read(HOLDINGS)
    position = F.struct(*loads.POSITION_FIELDS)
    old = F.col("old")
    previous_state = existing.select(
        *key,
        F.struct("id", "created_at", "updated_at", position.alias("position")).alias(
            "old"
        ),
    )
    audit_columns = {
        "id": F.coalesce(old["id"], "id"),
        "created_at": F.coalesce(old["created_at"], "created_at"),
        "updated_at": F.when(old["position"] == position, old["updated_at"]).otherwise(
            F.col("updated_at")
        ),
    }
    holdings_dfs = [
        conform_to_schema(
            snapshots.join(previous_state, key, "left").withColumns(audit_columns),
            HOLDINGS_WITH_FILE_ID,
        )
    ]
    if not delete_absent_accounts:
        holdings_dfs.append(
            skew_join(
                existing,
                filter_accepted(flagged).select("account_id").distinct(),
                "account_id",
                "left_anti",
            )
        )
    store.replace(HOLDINGS_WITH_FILE_ID, union_all(holdings_dfs), run.label(step))
    return store.read(HOLDINGS_WITH_FILE_ID)


def load_transactions(
    run: Run, files: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Import trade files, append new trades in the date range to the transactions table, and return them.

    The range comes from ``loads.resolve_trade_date_range``. Trades rejected for their date or any other reason
    are quarantined.
    """
    date_range = loads.resolve_trade_date_range(run.settings, start, end)
    trades = _with_transaction_ids(import_transactions(run, files, *date_range))
    return loads.append_transactions(
        run, _as_feed(trades, files, TRANSACTIONS_FEED), *date_range
    ).rows
