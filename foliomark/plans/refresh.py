"""Jobs that refresh the position mart, open lots and dashboard datasets."""

import logging
from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial
from time import monotonic
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark import catalog
from foliomark.catalog import (
    CHECK_LOG,
    HOLDINGS,
    MARKET_DATA,
    MART,
    RUN_LOG,
    TRANSACTIONS,
)
from foliomark.operators import lots, reports, valuation
from foliomark.operators.keyed import global_aggregates
from foliomark.plans import loads, validation
from foliomark.plans.run import Run
from foliomark.quality import monitoring
from foliomark.sources.tables import create_literal_df, missing_columns, read_table
from foliomark.sources.views import register_staging
from foliomark.workspace import run_concurrently

logger = logging.getLogger(__name__)

JOB_NAME = "daily_refresh"
SUMMARY_TASK = "pipeline_summary"

Load = Literal["holdings", "prices", "trades"]


@dataclass
class RefreshOutcome:
    """The result of a daily refresh.

    Attributes:
        records: the number of rows written by each load, in this attempt or an earlier one.
        overall_score: the quality score, once the checks have run.
        stopped_because: why the run stopped before writing the mart; None if it completed.
    """

    records: dict[Load, int] = field(default_factory=dict)
    overall_score: float | None = None
    stopped_because: str | None = None


def build_mart(run: Run) -> DataFrame:
    """Register the staging views, overwrite the mart with valid positions valued at fresh prices, and return it."""
    store, settings = run.store, run.settings
    register_staging(store, settings)
    ticks = store.read_range(MARKET_DATA, since=settings.history_start)
    recent_ticks = store.read_range(
        MARKET_DATA, since=valuation.get_recent_window_start(settings)
    )
    mart = valuation.build_position_mart(
        store.read(HOLDINGS), ticks, settings, recent_ticks
    )
    store.write(MART, mart, "replace", run.label("build_mart"))
    return store.read(MART)


def simple_refresh(run: Run) -> DataFrame:
    """Ensure the check log exists, rebuild the mart directly from the raw tables, and return it."""
    store = run.store
    store.create_if_missing(CHECK_LOG)
    mart = valuation.build_simple_position_mart(
        store.read(HOLDINGS), store.read(MARKET_DATA), run.settings
    )
    store.write(MART, mart, "replace", run.label("simple_refresh"))
    return store.read(MART).drop(*valuation.STAGED_COLUMNS)


def rebuild_lots(run: Run, split_terms: DataFrame) -> DataFrame:
    """Overwrite the ``open_lots`` table and return it. Splits without a valid ratio are skipped and quarantined."""
    trades = run.store.read(TRANSACTIONS)
    splits = lots.get_split_ratios(trades, split_terms, run.settings)
    invalid_splits = splits.filter(F.isnull("ratio")).withColumn(
        "reason", F.lit("no_ratio")
    )
    open_lots, _ = run_concurrently(
        run.spark,
        lambda: run.publish(
            "open_lots", lots.compute_open_lots(trades, splits, run.settings)
        ),
        lambda: run.quarantine("rebuild_lots", "splits", invalid_splits),
    )
    return open_lots


def _read_feed(run: Run, landing: str, feed: catalog.Table) -> DataFrame:
    if missing := missing_columns(run.spark, landing, feed):
        raise loads.LoadRefusedError(f"{feed.name} lacks {', '.join(missing)}")
    return read_table(run.spark, landing, feed)


def _load_holdings_and_prices(
    run: Run, landing: str, stop_after: Load | None
) -> dict[Load, int]:
    """Load holdings before prices, so that new positions are priced in the same run."""
    feed = _read_feed(run, landing, catalog.HOLDINGS_FEED)
    if feed.isEmpty():
        raise loads.NoUsableDataError("the holdings feed is empty")
    counts = {"holdings": loads.replace_holdings(run, feed).count}
    if stop_after != "holdings":
        counts["prices"] = loads.load_prices(
            run, read_table(run.spark, landing, catalog.API_RESPONSES)
        ).count
    return counts


def _load_trades(run: Run, landing: str) -> dict[Load, int]:
    """Load the transactions feed. Failures are logged, not raised, because the mart does not depend on trades."""
    try:
        feed = _read_feed(run, landing, catalog.TRANSACTIONS_FEED)
        return {"trades": loads.append_transactions(run, feed).count}
    except Exception:
        logger.exception("the trade load failed; going on without new trades")
        return {"trades": 0}


def _load_feeds(run: Run, landing: str, stop_after: Load | None) -> dict[Load, int]:
    steps = [partial(_load_holdings_and_prices, run, landing, stop_after)]
    if stop_after not in ("holdings", "prices"):
        steps.append(partial(_load_trades, run, landing))
    return {
        load: count
        for counts in run_concurrently(run.spark, *steps)
        for load, count in counts.items()
    }


def _log_success(run: Run, records: int, elapsed: timedelta) -> None:
    start = run.settings.as_of
    summary = {
        "dag_id": JOB_NAME,
        "run_id": run.run_id,
        "task_id": SUMMARY_TASK,
        "start_time": start,
        "end_time": start + elapsed,
        "status": "SUCCESS",
        "records_processed": records,
        "created_at": start + elapsed,
    }
    entry = create_literal_df(run.spark, [summary], RUN_LOG.schema)
    run.store.append(
        RUN_LOG,
        entry.withColumn("id", validation.get_max_id(run, RUN_LOG) + 1),
        run.label(JOB_NAME),
    )


def daily_refresh(
    run: Run, landing: str, stop_after: Load | None = None
) -> RefreshOutcome:
    """Load feeds from ``landing``, apply the quality gate, rebuild the mart, run source tests and log the run.

    The gate protects only the mart: completed loads are not rolled back. To resume a run that failed
    or was stopped by ``stop_after``, rerun it with the same run ID.
    """
    start_time = monotonic()
    outcome = RefreshOutcome()

    def stop(reason: str) -> RefreshOutcome:
        logger.warning("run %s stopped: %s", run.run_id, reason)
        outcome.stopped_because = reason
        return outcome

    try:
        outcome.records = _load_feeds(run, landing, stop_after)
    except loads.LoadRefusedError as error:
        return stop(str(error))
    if stop_after:
        return stop(f"asked to stop after the {stop_after}")

    gate = validation.score_quality(run).first()
    outcome.overall_score = gate.overall_score
    if not gate.gate_passed:
        return stop(
            f"the quality score is {gate.overall_score:g}, below {run.settings.gate_score:g}"
        )

    run_concurrently(
        run.spark,
        lambda: build_mart(run),
        lambda: validation.log_failure_warnings(
            validation.store_source_test_failures(run)
        ),
    )
    _log_success(
        run, sum(outcome.records.values()), timedelta(seconds=monotonic() - start_time)
    )
    return outcome


def refresh_dashboard(run: Run) -> DataFrame:
    """Write the ``dashboard_*`` datasets from a single snapshot of the mart, and return the headline metrics.

    Metrics are computed with and without the ``min_value`` threshold. Holdings are filtered by that
    threshold only when ``hide_small_positions`` is set.
    """
    store, settings = run.store, run.settings
    min_display_value = settings.min_value if settings.hide_small_positions else None
    mart = store.read(MART)
    check_log = store.read(CHECK_LOG)
    trades = reports.transaction_summary(
        store.read_range(TRANSACTIONS, settings.recent_trades_start), settings
    )
    purchases, sales = reports.purchases_and_sales(trades)
    last_build = global_aggregates(
        mart, at=F.coalesce(F.max("analysis_timestamp"), F.lit(settings.as_of))
    )
    status = {
        "avg_quality": monitoring.average_quality(check_log, settings).scalar(),
        "last_update": last_build["at"],
    }
    datasets = {
        "headline": lambda: reports.headline_figures(
            mart, settings.min_value
        ).withColumns(status),
        "holdings": lambda: reports.holdings_report(mart, min_display_value).orderBy(
            "value_rank"
        ),
        "sectors": lambda: reports.sector_display(reports.sector_allocation(mart)),
        "recent_trades": lambda: trades.orderBy(F.desc("last_transaction")),
        "recent_purchases": lambda: purchases,
        "recent_sales": lambda: sales,
        "quality_history": lambda: monitoring.quality_history(check_log, settings),
        "quality_latest": lambda: monitoring.get_latest_results(check_log, settings),
    }

    def publish(name: str) -> DataFrame:
        return run.publish(f"dashboard_{name}", datasets[name]())

    headline, *_ = run_concurrently(
        run.spark, *(partial(publish, name) for name in datasets)
    )
    return headline
