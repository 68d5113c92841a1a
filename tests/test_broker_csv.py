"""Tests for broker CSV imports, using Python's CSV reader as a reference. Edge-case and malformed files are synthetic."""

import csv
import io
from collections import Counter
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pytest

from foliomark.catalog import BROKER_FILES, CORE_ACTIONS, HOLDINGS, Table
from foliomark.plans import csv_import, queries
from foliomark.plans.run import Run
from foliomark.settings import Settings
from foliomark.sources import broker_csv
from foliomark.sources.queries import validate_broker_files
from foliomark.sources.tables import read_table
from tests.builders import parse_utc, make_df, make_holding, write_table
from tests.comparison import assert_rows_equal, collect_sorted_rows

HOLDINGS_HEADER = "symbol,shares,avg_cost"
TRADES_HEADER = "symbol,action,shares,price,transaction_date"
REQUIRED_COLUMNS = {
    "holdings": HOLDINGS_HEADER.split(","),
    "transactions": TRADES_HEADER.split(","),
}
DEFAULTS = {
    "account_id": "default",
    "asset_class": "equity",
    "currency": "USD",
    "fees": "0",
}
DECIMAL_SCALES = {"shares": 8, "avg_cost": 4, "price": 4, "fees": 2}

EDGE_CASE_HOLDINGS_CSVS = [
    None,
    "",
    "\N{BYTE ORDER MARK}",
    "\r\n\n",
    HOLDINGS_HEADER,
    '"symbol',
    f'{HOLDINGS_HEADER}\nA,1,2\n"B,1,2',
    f'{HOLDINGS_HEADER}\n"A"",1,2',
    f"{HOLDINGS_HEADER}\nA,1,2,",
    "shares\n1,2",
    "SYMBOL,shares,avg_cost\nA,1,2",
    f"{HOLDINGS_HEADER}\nA,-1,2\nB,1,0\nC,0,",
    f'\N{BYTE ORDER MARK}\n\n"avg_cost",symbol,shares\r\n\r\n1.00005, a ,1e2\r\n"2","B""\r\n\n,$1\\",.5\r\n',
    f'{HOLDINGS_HEADER},account_id,currency\nA,1,2,,\nB,1,2,x,""\nC,n/a,2,x\nD\n""\n,,\n \n5" disk,1,0.125,x',
    f'{HOLDINGS_HEADER},sector\nA,1,2,"' + 'long, ""quoted""\n' * 5_000 + '"',
    HOLDINGS_HEADER + "\nA,1,2" * 5_000,
]
EDGE_CASE_TRADES_CSVS = [
    f"{TRADES_HEADER}\nA,BUY,1,2,02/29/2024\nA,SELL,1,2,2025-06-30\nA,BUY,0,2,2025-06-30\nA,BUY,1,2,",
    f"{TRADES_HEADER},fees\nA,BUY,1,2,2025-01-01,\nA,SELL,1,2,2025-01-01,0.005\nA,SPLIT,1,2,2025-01-01,x",
    *(
        f"{TRADES_HEADER}\nA,BUY,1,2,{day}"
        for day in ("02/29/2025", "2025-13-01", "2025-1-1", "2025-01-01 x")
    ),
    *(
        f"{TRADES_HEADER}\nA,{action},1,2,2025-01-01"
        for action in ("", "buy", "TRANSFER_IN")
    ),
]


def _parse_decimal(value: object, scale: int) -> Decimal | None:
    try:
        return Decimal(value).quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
    except (InvalidOperation, TypeError):
        return None


def _parse_date(text: str) -> date | None:
    try:
        return (
            datetime.strptime(text, "%m/%d/%Y" if "/" in text else "%Y-%m-%d").date()
            if len(text) == 10
            else None
        )
    except ValueError:
        return None


def _parse_record(kind: str, header: list[str], fields: list[str]) -> dict:
    raw_values = dict.fromkeys(header) | {
        name: text or None for name, text in zip(header, fields, strict=False)
    }
    record = DEFAULTS | raw_values
    record |= {
        name: _parse_decimal(record.get(name), scale)
        for name, scale in DECIMAL_SCALES.items()
    }
    if kind == "holdings":
        shares = record["shares"]
        cost = record["avg_cost"]
        return record | {"bad": (shares or 0) < 0 or (cost is not None and cost <= 0)}
    text = record["transaction_date"]
    trade_date = text and _parse_date(text)
    return record | {
        "transaction_date": trade_date,
        "bad": record["action"] not in CORE_ACTIONS or bool(text and not trade_date),
    }


def _parse_csv(kind: str, text: str | None) -> tuple[str, list[dict]]:
    """Parse CSV text and return its validation verdict and records."""
    if kind not in REQUIRED_COLUMNS:
        return "unknown_kind", []
    try:
        source = io.StringIO(
            (text or "").removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        header, *lines = [line for line in csv.reader(source, strict=True) if line] or [
            []
        ]
    except csv.Error:
        return "unreadable", []
    if any(len(line) > len(header) for line in lines):
        return "unreadable", []
    if not lines:
        return "empty", []
    if set(REQUIRED_COLUMNS[kind]) - set(header):
        return "missing_columns", []
    records = [_parse_record(kind, header, line) for line in lines]
    return (
        "bad_values" if any(record["bad"] for record in records) else "valid"
    ), records


@pytest.fixture(scope="module")
def folder(spark, sample_data, tmp_path_factory) -> str:
    texts = collect_sorted_rows(
        read_table(spark, sample_data, BROKER_FILES), "kind", "csv_text"
    )
    texts += [
        *(("holdings", text) for text in EDGE_CASE_HOLDINGS_CSVS),
        *(("transactions", text) for text in EDGE_CASE_TRADES_CSVS),
    ]
    path = tmp_path_factory.mktemp("files")
    write_table(
        spark,
        path,
        BROKER_FILES,
        [{"kind": kind, "csv_text": text} for kind, text in [*texts, ("tax", "a")]],
    )
    return str(path)


@pytest.fixture(scope="module")
def files(spark, folder) -> list[tuple[int, str, str, list[dict]]]:
    rows = read_table(spark, folder, BROKER_FILES).collect()
    return [
        (row.file_id, row.kind, *_parse_csv(row.kind, row.csv_text)) for row in rows
    ]


def _get_valid_records(parsed_files: list, target_kind: str) -> list[dict]:
    return [
        record | {"file_id": file_id, "record_no": record_no}
        for file_id, kind, verdict, records in parsed_files
        for record_no, record in enumerate(records, 1)
        if (kind, verdict) == (target_kind, "valid")
        and all(
            record[name] is not None for name in ["account_id", *REQUIRED_COLUMNS[kind]]
        )
    ]


def test_file_validation_matches_reference(spark, folder, files):
    expected = [
        (
            *file_info,
            len(records) or None,
            sum(record["bad"] for record in records) if records else None,
        )
        for *file_info, records in files
    ]
    assert_rows_equal(
        collect_sorted_rows(validate_broker_files(spark, folder)), expected
    )


def test_holdings_import(spark, folder, files):
    actual_df = queries.holdings_csv_import(spark, folder)
    records = _get_valid_records(files, "holdings")
    for record in records:
        record["cost_basis"] = _parse_decimal(record["shares"] * record["avg_cost"], 2)
    assert_rows_equal(
        collect_sorted_rows(actual_df),
        [list(map(record.get, actual_df.columns)) for record in records],
    )


def test_transactions_import(spark, folder, files):
    actual_df = queries.transactions_csv_import(spark, folder)
    records = [
        record
        for record in _get_valid_records(files, "transactions")
        if min(record["shares"], record["price"]) > 0
    ]
    for record in records:
        fee_sign = {"BUY": 1, "SELL": -1}.get(record["action"], 0)
        if record["fees"] is not None or not fee_sign:
            record["total_amount"] = _parse_decimal(
                record["shares"] * record["price"] + fee_sign * (record["fees"] or 0), 2
            )
    assert_rows_equal(
        collect_sorted_rows(actual_df),
        [list(map(record.get, actual_df.columns)) for record in records],
    )


def test_transactions_load(spark, folder, files):
    key_columns = (
        "account_id",
        "transaction_date",
        "symbol",
        "action",
        "shares",
        "price",
        "fees",
    )
    occurrences, expected_by_key = Counter(), {}
    for record in _get_valid_records(files, "transactions"):
        values = tuple(map(record.get, key_columns))
        occurrences[record["file_id"], values] += 1
        is_recent = date(2025, 5, 31) <= record["transaction_date"] <= date(2025, 6, 30)
        if is_recent and min(record["shares"], record["price"]) > 0:
            dedup_key = record.get("transaction_id") or (
                values,
                occurrences[record["file_id"], values],
            )
            expected_by_key.setdefault(dedup_key, values)
    assert_rows_equal(
        collect_sorted_rows(queries.transactions_csv_load(spark, folder), *key_columns),
        expected_by_key.values(),
    )


def test_import_filters_by_date_range_and_quarantines_invalid_files_and_records(
    spark, run
):
    files_df = make_df(
        spark,
        BROKER_FILES,
        [
            {"kind": "transactions", "csv_text": text}
            for text in (EDGE_CASE_TRADES_CSVS[0], "")
        ],
    )
    trades_df = csv_import.import_transactions(
        run, files_df, start=date(2025, 6, 30), end=date(2025, 6, 30)
    )
    assert collect_sorted_rows(trades_df, "record_no") == [(2,)]
    rejected_files_df = run.store.read(
        Table("quarantine_import_transactions_files", "file_id bigint, reason string")
    )
    assert collect_sorted_rows(rejected_files_df) == [(2, "empty")]
    rejected_records_df = run.store.read(
        Table("quarantine_import_transactions_records", "record_no int, reason string")
    )
    assert collect_sorted_rows(rejected_records_df) == [
        (1, "in_period:transaction_date"),
        (3, "check:shares"),
        (4, "not_null:transaction_date"),
    ]


def test_files_on_disk_are_parsed_using_their_own_headers(spark, run, tmp_path):
    inbox = tmp_path / "inbox"
    assert broker_csv.read_files(spark, str(inbox), broker_csv.HOLDINGS_FILE).isEmpty()
    inbox.mkdir()
    (inbox / "one.csv").write_text("symbol,shares,avg_cost\nA,1,2\n")
    (inbox / "two.csv").write_text("avg_cost,shares,symbol\n4,3,B\n")
    imported_df = csv_import.import_holdings(
        run, broker_csv.read_files(spark, str(inbox), broker_csv.HOLDINGS_FILE)
    )
    assert collect_sorted_rows(imported_df, "symbol", "shares", "avg_cost") == [
        ("A", 1, 2),
        ("B", 3, 4),
    ]
    assert len(set(collect_sorted_rows(imported_df, "id"))) == 2


def test_overlapping_exports_without_ids_load_each_trade_once(spark, run):
    def load_exports(*exports: str) -> int:
        file_rows = [
            {"kind": "transactions", "csv_text": TRADES_HEADER + export}
            for export in exports
        ]
        return csv_import.load_transactions(
            Run(run.store, run.settings), make_df(spark, BROKER_FILES, file_rows)
        ).count()

    buy_line = "\nA,BUY,1,2,2025-06-20"
    sell_line = "\nA,SELL,1,3,06/21/2025"
    assert load_exports(buy_line * 2, buy_line) == 2
    assert load_exports(sell_line + buy_line * 3) == 2


def test_merge_holdings_uses_latest_received_file(spark, run):
    shares_by_received_at = {"2025-06-30 12:00": 5, "2025-06-30 11:00": 4}
    file_rows = [
        {
            "kind": "holdings",
            "received_at": received_at,
            "csv_text": f"{HOLDINGS_HEADER}\nA,{shares},2",
        }
        for received_at, shares in shares_by_received_at.items()
    ]
    merged_df = csv_import.merge_holdings(run, make_df(spark, BROKER_FILES, file_rows))
    assert collect_sorted_rows(merged_df, "account_id", "shares", "change") == [
        ("default", 5, "inserted")
    ]


def test_file_validation_uses_raw_numeric_values(spark):
    records = [
        "A,1,0.00004",
        "A,-0.0,1e-400",
        "A,-20000000000,1",
        "A,-0.000000004,1",
        "A,1,0e9",
    ]
    file_rows = [
        {"kind": "holdings", "csv_text": f"{HOLDINGS_HEADER}\n{record}"}
        for record in records
    ]
    verdicts = collect_sorted_rows(
        broker_csv.validate_files(make_df(spark, BROKER_FILES, file_rows)),
        "file_id",
        "verdict",
    )
    assert [verdict for _, verdict in verdicts] == ["valid"] * 2 + ["bad_values"] * 3


def test_date_range_overrides_default_lookback_and_quarantines_out_of_range_trades(
    spark, run
):
    text = TRADES_HEADER + "".join(
        f"\nA,BUY,1,2,2025-{month}-15" for month in ("01", "02", "06")
    )
    files_df = make_df(
        spark, BROKER_FILES, [{"kind": "transactions", "csv_text": text}]
    )
    january_df = csv_import.load_transactions(
        run, files_df, date(2025, 1, 1), date(2025, 1, 31)
    )
    assert collect_sorted_rows(january_df, "transaction_date") == [(date(2025, 1, 15),)]
    assert (
        collect_sorted_rows(run.quarantined("import_transactions", "records"))
        == [("in_period:transaction_date",)] * 2
    )


def test_latest_valid_file_replaces_account_positions(spark, run):
    existing_rows = [
        make_holding("SOLD", 1, 1),
        make_holding("A", 1, 1, id="kept"),
        make_holding("X", -1, 0, account_id="absent"),
    ]
    run.store.append(HOLDINGS, make_df(spark, HOLDINGS, existing_rows))
    texts = [
        "OLD,1,1,main",
        "A,1,2,main\nA,3,2,main\nB,0,2,main",
        "C,1,0.00004,main",
        "D,-1,2,main",
    ]
    files = [
        {"kind": "holdings", "csv_text": f"{HOLDINGS_HEADER},account_id\n{text}"}
        for text in texts
    ]
    files = make_df(spark, BROKER_FILES, files)
    loaded_df = csv_import.load_holdings(run, files)
    assert collect_sorted_rows(loaded_df, "symbol", "cost_basis", "file_id") == [
        ("A", 6, 2),
        ("B", 0, 2),
        ("X", 0, None),
    ]
    assert ("kept",) in collect_sorted_rows(loaded_df, "id")
    assert collect_sorted_rows(run.quarantined("load_holdings", "records")) == [
        ("check:avg_cost",)
    ]
    assert collect_sorted_rows(
        csv_import.load_holdings(
            Run(run.store, Settings(parse_utc("2026-01-01"))), files
        )
    ) == collect_sorted_rows(loaded_df)
    after_delete_df = csv_import.load_holdings(
        Run(run.store, run.settings), files, delete_absent_accounts=True
    )
    assert collect_sorted_rows(after_delete_df, "symbol") == [("A",), ("B",)]
