"""Run the jobs on a store, or a ready-made query on a folder of tables."""

import argparse
import inspect
import logging
import uuid
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from foliomark import catalog
from foliomark.plans import (
    bootstrap,
    csv_import,
    loads,
    price_history,
    refresh,
    validation,
)
from foliomark.plans.run import Run
from foliomark.registry import get_builtin_queries
from foliomark.session import build_session
from foliomark.settings import Settings
from foliomark.sources import broker_csv, views
from foliomark.sources.store import Store, WriteMode
from foliomark.sources.tables import read_table
from foliomark.streaming import bars, feed_health, ingest, positions
from foliomark.streaming.batches import read_file_stream

Command = Callable[[SparkSession, Namespace], DataFrame | None]

# Each streaming job, and the table whose rows arrive for it.
STREAMS = {
    "price-ingest": (ingest.price_ingest, catalog.API_RESPONSES),
    "transactions-upsert": (ingest.transactions_upsert, catalog.TRANSACTIONS_FEED),
    "portfolio-summary": (positions.portfolio_summary, catalog.MARKET_DATA),
    "loss-alerts": (positions.loss_alerts, catalog.MARKET_DATA),
    "daily-bars": (bars.daily_bars, catalog.MARKET_DATA),
    "price-quality": (feed_health.price_quality, catalog.MARKET_DATA),
    "feed-outages": (feed_health.feed_outages, catalog.API_RESPONSES),
}
# The settings that every command takes as options.
_CONFIGURABLE_SETTINGS = [
    setting
    for setting in fields(Settings)
    if setting.name not in ("as_of", "follows_clock")
]


class _JobStoppedError(RuntimeError):
    """A job ended early for a reason that the scheduler should see as a failure."""


def _build_settings(options: Namespace) -> Settings:
    return Settings(
        options.as_of,
        **{
            setting.name: getattr(options, setting.name)
            for setting in _CONFIGURABLE_SETTINGS
        },
    )


def _create_run(spark: SparkSession, options: Namespace) -> Run:
    return Run(
        Store(spark, options.store, options.base),
        _build_settings(options),
        options.run_id,
    )


def _bootstrap(spark: SparkSession, options: Namespace) -> DataFrame:
    """Create the store and move the tables in the input folder into it."""
    return bootstrap.bootstrap(_create_run(spark, options), options.input, options.mode)


def _append(spark: SparkSession, options: Namespace) -> DataFrame:
    """Append the tables in the input folder to the store, without storing any key twice."""
    return bootstrap.append_export(
        _create_run(spark, options), options.input, options.created_before
    )


def _daily_refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load the feeds in the input folder, gate on quality and rebuild the mart."""
    run = _create_run(spark, options)
    if reason := refresh.daily_refresh(
        run, options.input, options.stop_after
    ).stopped_because:
        raise _JobStoppedError(reason)
    return run.store.read(catalog.MART)


def _build_mart(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the mart from valid positions and fresh prices."""
    return refresh.build_mart(_create_run(spark, options))


def _simple_refresh(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the mart straight from the raw tables."""
    return refresh.simple_refresh(_create_run(spark, options))


def _lots(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rebuild the open lots from the stored trades and the split terms in the input folder."""
    return refresh.rebuild_lots(
        _create_run(spark, options),
        read_table(spark, options.input, catalog.SPLIT_TERMS),
    )


def _dashboard(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write the dashboard's datasets from the mart."""
    return refresh.refresh_dashboard(_create_run(spark, options))


def _audit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Evaluate the rule suites for recent data and record an audit row for each."""
    run = _create_run(spark, options)
    return validation.record_audit(run, validation.validate_recent_data(run))


def _upsert_holdings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the holdings feed in the input folder into the store, deleting nothing."""
    return loads.upsert_holdings(
        _create_run(spark, options),
        read_table(spark, options.input, catalog.HOLDINGS_FEED),
    )


def _import_holdings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import a holdings CSV file, or a folder of them."""
    files = broker_csv.read_files(spark, options.input, broker_csv.HOLDINGS_FILE)
    if options.snapshot:
        return csv_import.load_holdings(
            _create_run(spark, options), files, options.delete_absent_accounts
        )
    job = csv_import.merge_holdings if options.load else csv_import.import_holdings
    return job(_create_run(spark, options), files)


def _import_transactions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Import a trade CSV file, or a folder of them."""
    files = broker_csv.read_files(spark, options.input, broker_csv.TRANSACTIONS_FILE)
    job = (
        csv_import.load_transactions if options.load else csv_import.import_transactions
    )
    return job(_create_run(spark, options), files, options.start, options.end)


def _backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Merge the daily bars among the input folder's vendor responses into the price table."""
    return price_history.backfill(
        _create_run(spark, options),
        read_table(spark, options.input, catalog.API_RESPONSES),
    )


def _compact(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rewrite the price table with one tick per symbol and time."""
    return price_history.compact(_create_run(spark, options))


def _archive(spark: SparkSession, options: Namespace) -> DataFrame:
    """Move the ticks from before the lookback to the archive."""
    return price_history.archive(_create_run(spark, options))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in the input folder."""
    run, (job, table) = _create_run(spark, options), STREAMS[options.job]
    trigger = (
        {"processingTime": options.every} if options.every else {"availableNow": True}
    )
    settings = replace(run.settings, follows_clock=bool(options.every))
    writer = job(read_file_stream(spark, options.input, table), run.store, settings)
    writer.trigger(**trigger).start().awaitTermination()


def _select(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a SELECT over the store's tables and views."""
    run = _create_run(spark, options)
    views.register_tables(run.store)
    views.register_staging(run.store, run.settings)
    return views.select(spark, options.statement, dict(options.parameter))


def _query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a ready-made query on the tables in the input folder."""
    query = get_builtin_queries()[options.name]
    offered = {
        "settings": _build_settings(options),
        "store": options.models and Store(spark, options.models),
    }
    taken = offered.keys() & inspect.signature(query).parameters.keys()
    return query(spark, options.input, **{name: offered[name] for name in taken})


def _instant(text: str) -> datetime:
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="foliomark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Command, reads_input: bool = True, uses_store: bool = True
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        if reads_input:
            options.add_argument("--input", required=True, help="where the input lies")
        if uses_store:
            options.add_argument("--store", required=True, help="the store's folder")
            options.add_argument(
                "--base",
                help="a folder of tables that the store builds on; give it every time",
            )
            options.add_argument(
                "--run-id",
                default=uuid.uuid4().hex,
                help="repeat a run's id to resume it",
            )
        options.add_argument(
            "--as-of",
            type=_instant,
            default=datetime.now(UTC),
            help="ISO time; default now",
        )
        options.add_argument(
            "--output",
            help="write the result to this new Parquet folder, not the screen",
        )
        settings = options.add_argument_group("settings")
        for setting in _CONFIGURABLE_SETTINGS:
            value = {
                "type": date.fromisoformat if setting.type is date else setting.type,
                "metavar": "VALUE",
            }
            kind = {"action": "store_true"} if setting.type is bool else value
            flag = f"--{setting.name.replace('_', '-')}"
            settings.add_argument(
                flag, default=setting.default, help="default: %(default)s", **kind
            )
        return options

    add(_bootstrap).add_argument("--mode", choices=get_args(WriteMode), default="fail")
    add(_daily_refresh).add_argument("--stop-after", choices=get_args(refresh.Load))
    for command in (
        _build_mart,
        _simple_refresh,
        _dashboard,
        _audit,
        _compact,
        _archive,
    ):
        add(command, reads_input=False)
    for command in (_backfill, _upsert_holdings, _lots):
        add(command)
    add(_append).add_argument(
        "--created-before", type=_instant, help="leave out rows that are not older"
    )
    holdings = add(_import_holdings)
    how = holdings.add_mutually_exclusive_group()
    how.add_argument(
        "--load", action="store_true", help="also merge into the stored holdings"
    )
    how.add_argument(
        "--snapshot",
        action="store_true",
        help="also replace each account's stored positions",
    )
    holdings.add_argument(
        "--delete-absent-accounts",
        action="store_true",
        help="with --snapshot: keep no others",
    )
    trades = add(_import_transactions)
    trades.add_argument(
        "--load",
        action="store_true",
        help="also append the period's trades, by default the recent",
    )
    trades.add_argument(
        "--start", type=date.fromisoformat, help="the first trade date to import"
    )
    trades.add_argument(
        "--end", type=date.fromisoformat, help="the last trade date to import"
    )
    stream = add(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--every",
        help="keep running at an interval such as '1 minute'; else catch up and stop",
    )
    select = add(_select, reads_input=False)
    select.add_argument("statement")
    select.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    query = add(_query, uses_store=False)
    query.add_argument("name", choices=sorted(get_builtin_queries()), metavar="name")
    query.add_argument(
        "--models", help="the store in which a query keeps the model that it fits"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        result = options.command(
            SparkSession.getActiveSession() or build_session(), options
        )
    except (_JobStoppedError, loads.LoadRefusedError) as error:
        logging.getLogger(__name__).error("stopped: %s", error)
        return 1
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show()
    return 0
