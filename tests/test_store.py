"""Store writes are atomic, safe to retry, and only affect the data they target."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from foliomark import Store
from foliomark.catalog import HOLDINGS, MARKET_DATA
from foliomark.sources import store as store_module
from foliomark.sources.store import ConcurrentWriteError, TableExistsError
from foliomark.sources.tables import (
    prepare_for_insert,
    conform_to_schema,
    create_literal_df,
)
from tests.builders import parse_utc, make_df, make_holding, make_tick, write_table
from tests.comparison import collect_sorted_rows

THREE_MONTH_TICKS = [
    make_tick("A", 1, "2025-04-30 23:59:59"),
    make_tick("A", 2, "2025-05-01"),
    make_tick("A", 3, "2025-06-15"),
]


def _collect_prices(df) -> list[int]:
    return [int(price) for (price,) in collect_sorted_rows(df, "price")]


@pytest.fixture(params=["written", "base"])
def filled(request, spark, tmp_path) -> Store:
    """Return a store with three months of ticks, either written directly or inherited from its base directory."""
    if request.param == "base":
        write_table(spark, tmp_path / "base", MARKET_DATA, THREE_MONTH_TICKS)
        return Store(spark, str(tmp_path / "store"), str(tmp_path / "base"))
    store = Store(spark, str(tmp_path / "store"))
    store.append(MARKET_DATA, make_df(spark, MARKET_DATA, THREE_MONTH_TICKS))
    return store


def test_write_modes(spark, filled):
    incoming_df = make_df(spark, MARKET_DATA, [make_tick("A", 4)])
    with pytest.raises(TableExistsError):
        filled.write(MARKET_DATA, incoming_df, "fail")
    filled.write(MARKET_DATA, incoming_df, "append")
    before_replace_df = filled.read(MARKET_DATA)
    filled.write(MARKET_DATA, incoming_df, "replace")
    assert (
        _collect_prices(before_replace_df),
        _collect_prices(filled.read(MARKET_DATA)),
    ) == ([1, 2, 3, 4], [4])


def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, filled):
    failing_df = filled.read(MARKET_DATA).withColumn(
        "source", F.when(F.col("price") == 3, F.raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        filled.append(MARKET_DATA, failing_df, "load")
    assert _collect_prices(filled.read(MARKET_DATA)) == [1, 2, 3]
    filled.append(MARKET_DATA, make_df(spark, MARKET_DATA, [make_tick("A", 4)]), "load")
    assert _collect_prices(filled.read(MARKET_DATA)) == [1, 2, 3, 4]


def test_files_without_commit_marker_are_ignored(spark, filled, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr("foliomark.sources.filesystem.FileSystem.touch", lambda *_: None)
        filled.replace(MARKET_DATA, make_df(spark, MARKET_DATA, [make_tick("A", 4)]))
    assert _collect_prices(filled.read(MARKET_DATA)) == [1, 2, 3]


def test_append_is_idempotent_per_label(spark, store):
    label = "scheduled/2025-06-30T20:00:00+00:00 [100%]"
    for price in (1, 2):
        store.append(
            MARKET_DATA, make_df(spark, MARKET_DATA, [make_tick("A", price)]), label
        )
    assert (
        _collect_prices(store.read(MARKET_DATA))
        == _collect_prices(store.rows_written(MARKET_DATA, label))
        == [1]
    )


def test_replace_partitions_can_empty_a_partition_and_preserves_others(spark, filled):
    filled.replace_partitions(
        MARKET_DATA,
        ["2025_05", "2025_06"],
        make_df(spark, MARKET_DATA, [make_tick("A", 9)]),
    )
    assert _collect_prices(filled.read(MARKET_DATA)) == [1, 9]
    filled.append(
        MARKET_DATA, make_df(spark, MARKET_DATA, [make_tick("A", 5, "2025-05-02")])
    )
    assert _collect_prices(filled.read(MARKET_DATA)) == [1, 5, 9]
    assert _collect_prices(
        filled.read_partitions(MARKET_DATA, ["2025_04", "2025_05"])
    ) == [1, 5]


def test_replace_partitions_rejects_rows_outside_target_partitions(spark, filled):
    with pytest.raises(ValueError, match="2025_06"):
        filled.replace_partitions(
            MARKET_DATA, ["2025_05"], make_df(spark, MARKET_DATA, [make_tick("A", 9)])
        )
    assert _collect_prices(filled.read(MARKET_DATA)) == [1, 2, 3]


def test_time_bounds_are_inclusive(spark, filled):
    assert _collect_prices(
        filled.read_range(MARKET_DATA, parse_utc("2025-05-01"), parse_utc("2025-06-15"))
    ) == [2, 3]
    lookup_df = make_df(
        spark,
        MARKET_DATA,
        [make_tick("B", 1, "2025-05-01"), make_tick("B", 1, "2025-06-16")],
    )
    assert _collect_prices(filled.read_around(MARKET_DATA, lookup_df)) == [2]


def test_read_around_handles_timestamps_spanning_many_partitions(spark, filled):
    timestamps = [
        f"{year}-{month:02d}-01" for year in range(1900, 2026) for month in range(1, 13)
    ]
    lookup_df = make_df(
        spark, MARKET_DATA, [make_tick("B", 1, ts) for ts in timestamps]
    )
    assert 2 in _collect_prices(filled.read_around(MARKET_DATA, lookup_df))


def test_read_range_prunes_partitions(spark, store):
    store.append(MARKET_DATA, make_df(spark, MARKET_DATA, THREE_MONTH_TICKS))
    # Corrupt the April partition so that any attempt to read it fails.
    (april_file,) = Path(store.root).glob("**/partition_month=2025_04/*.parquet")
    april_file.write_bytes(b"not parquet")
    assert _collect_prices(
        store.read_range(MARKET_DATA, since=parse_utc("2025-05-01"))
    ) == [2, 3]


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_files_are_sorted_by_symbol_and_descending_timestamp(spark, store, mode):
    rows = [
        make_tick("B", 3, "2025-06-03"),
        make_tick("A", 2, "2025-06-01"),
        make_tick("A", 1, "2025-06-02"),
    ]
    store.write(MARKET_DATA, make_df(spark, MARKET_DATA, rows), mode)
    (file,) = Path(store.root).glob("**/*.parquet")
    assert pq.ParquetFile(file).read(["price"])["price"].to_pylist() == [1, 2, 3]


def test_compaction_preserves_rows_and_marks_earlier_writes_obsolete(spark, store):
    for row in THREE_MONTH_TICKS:
        store.append(MARKET_DATA, make_df(spark, MARKET_DATA, [row]))
    assert store.obsolete_paths(MARKET_DATA) == []
    store.consolidate(MARKET_DATA)
    assert (
        _collect_prices(store.read(MARKET_DATA)),
        len(store.obsolete_paths(MARKET_DATA)),
    ) == ([1, 2, 3], 3)


def test_empty_table_has_declared_columns(store):
    assert not store.exists(MARKET_DATA)
    store.create_if_missing(MARKET_DATA)
    assert store.exists(MARKET_DATA)
    assert (store.read(MARKET_DATA).columns, store.read(MARKET_DATA).count()) == (
        MARKET_DATA.schema.names,
        0,
    )
    assert store.read_range(MARKET_DATA, since=parse_utc("2025-05-01")).isEmpty()


def test_missing_base_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path / "store"), base=str(tmp_path / "absent"))


def test_defaults_apply_only_to_missing_columns(spark):
    schema = "symbol string, shares string, avg_cost double, currency string"
    df = create_literal_df(
        spark, [{"symbol": "A", "shares": "0.5", "avg_cost": 0.25}], schema
    )
    row = conform_to_schema(df, HOLDINGS).first()
    assert (row.account_id, row.asset_class, row.currency, str(row.cost_basis)) == (
        "default",
        "equity",
        None,
        "0.13",
    )


def test_generated_ids_depend_only_on_key_columns(spark):
    keys = [("a", "bc"), ("ab", "c"), ("a", "bc")]
    rows = [
        make_holding(symbol, shares, 1, account_id=account)
        for shares, (account, symbol) in enumerate(keys)
    ]
    prepared_df = prepare_for_insert(
        make_df(spark, HOLDINGS, rows), HOLDINGS, parse_utc("2025-01-01")
    )
    (_, first_id), (_, different_key_id), (_, same_key_id) = collect_sorted_rows(
        prepared_df, "shares", "id"
    )
    assert first_id == same_key_id != different_key_id


@pytest.mark.parametrize("rewrite", ["replace", "upsert", "replace_partitions"])
def test_rewrite_fails_after_concurrent_append(spark, filled, rewrite):
    snapshot_df = filled.read(MARKET_DATA)
    partition_args = [["2025_04", "2025_05", "2025_06"]] * (
        rewrite == "replace_partitions"
    )
    Store(spark, filled.root, filled.base).append(
        MARKET_DATA, make_df(spark, MARKET_DATA, [make_tick("A", 4)])
    )
    with pytest.raises(ConcurrentWriteError):
        getattr(filled, rewrite)(MARKET_DATA, *partition_args, snapshot_df)
    assert _collect_prices(filled.read(MARKET_DATA)) == [1, 2, 3, 4]


def test_append_fails_on_concurrent_rewrite_and_can_be_retried(
    spark, filled, monkeypatch
):
    def write_then_compact(*args, **kwargs) -> None:
        monkeypatch.undo()
        store_module._write_files(*args, **kwargs)
        Store(spark, filled.root, filled.base).consolidate(MARKET_DATA)

    monkeypatch.setattr(store_module, "_write_files", write_then_compact)
    incoming_df = make_df(spark, MARKET_DATA, [make_tick("A", 4)])
    with pytest.raises(ConcurrentWriteError):
        filled.append(MARKET_DATA, incoming_df, "load")
    filled.append(MARKET_DATA, incoming_df, "load")
    assert _collect_prices(filled.read(MARKET_DATA)) == [1, 2, 3, 4]


def test_compaction_preserves_columns_missing_from_caller_schema(spark, filled):
    extended_table = MARKET_DATA.extended("note string")
    filled.append(
        extended_table, make_df(spark, extended_table, [make_tick("A", 4, note="kept")])
    )
    filled.consolidate(MARKET_DATA)
    assert collect_sorted_rows(
        filled.read(extended_table).filter("price > 2"), "price", "note"
    ) == [(3, None), (4, "kept")]


def test_upserts_are_merged_on_read_until_compacted(spark, filled, monkeypatch):
    monkeypatch.setattr(store_module, "_UPSERTS_PER_REVIEW", 4)
    for price in (4, 5, 6, 7):
        assert filled.obsolete_paths(MARKET_DATA) == []
        filled.upsert(
            MARKET_DATA,
            make_df(spark, MARKET_DATA, [make_tick("A", price, "2025-05-01")]),
        )
        assert _collect_prices(filled.read(MARKET_DATA)) == [1, 3, price]
    assert (
        sum("upsert" in Path(path).name for path in filled.obsolete_paths(MARKET_DATA))
        == 4
    )
