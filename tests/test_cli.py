"""End-to-end CLI tests, from argument parsing to stored results."""

from foliomark import Store
from foliomark.catalog import HOLDINGS, MART, Table
from foliomark.cli import main
from tests.comparison import collect_sorted_rows

AS_OF_ARGS = ["--as-of", "2025-06-30T20:00"]


def test_stopped_refresh_exits_nonzero_and_resumes_with_same_run_id(
    spark, small_data, tmp_path
):
    store_args = ["--store", str(tmp_path / "store"), "--base", small_data, *AS_OF_ARGS]
    refresh_args = [
        "daily-refresh",
        *store_args,
        "--input",
        small_data,
        "--run-id",
        "monday",
    ]
    assert (main([*refresh_args, "--stop-after", "holdings"]), main(refresh_args)) == (
        1,
        0,
    )
    statement = "SELECT status FROM job_runs WHERE run_id = :run"
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "select",
                statement,
                "--parameter",
                "run",
                "monday",
                *store_args,
                "--output",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(output_path)) == [("SUCCESS",)]


def test_query_respects_as_of_time(spark, small_data, tmp_path):
    counts = []
    for year in ("2025", "2030"):
        options = [
            "--input",
            small_data,
            "--as-of",
            f"{year}-06-30",
            "--output",
            str(tmp_path / year),
        ]
        main(["query", "market_data_freshness", *options])
        counts.append(spark.read.parquet(str(tmp_path / year)).first().total_records)
    assert counts[0] > counts[1] == 0


def test_thresholds_and_min_value_are_configurable(spark, small_data, tmp_path):
    options = ["--store", str(tmp_path), "--base", small_data, *AS_OF_ARGS]
    store = Store(spark, str(tmp_path))
    main(["build-mart", *options, "--max-price", "100", "--freshness-hours", "2000"])
    main(["dashboard", *options, "--hide-small-positions", "--min-value", "500"])
    assert 0 < max(collect_sorted_rows(store.read(MART), "current_price"))[0] < 100
    dashboard_count = store.read(Table("dashboard_holdings", "symbol string")).count()
    assert (
        0
        < dashboard_count
        == store.read(MART).filter("market_value >= 500").count()
        < store.read(MART).count()
    )


def test_snapshot_with_rejected_file_fails_only_in_strict_mode(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    for name, record in {"good": "A,1,2", "bad": "B,-1,2"}.items():
        (tmp_path / "inbox" / f"{name}.csv").write_text(
            f"symbol,shares,avg_cost\n{record}"
        )
    command = [
        "import-holdings",
        "--snapshot",
        "--input",
        str(tmp_path / "inbox"),
        "--store",
        store.root,
    ]
    assert (main([*command, "--strict"]), store.exists(HOLDINGS)) == (1, False)
    assert (main(command), collect_sorted_rows(store.read(HOLDINGS), "symbol")) == (
        0,
        [("A",)],
    )
