"""Job parameters: the as-of time and business thresholds."""

from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

from dateutil.relativedelta import relativedelta


@dataclass(frozen=True)
class Settings:
    """Parameters for a single run.

    Every time window derives from ``as_of``, so runs are reproducible and window bounds are pushed
    down to the Parquet scan as literals. Only long-running streams need the wall clock: with
    ``follows_clock``, each micro-batch uses its own start time as ``as_of``.
    """

    as_of: datetime
    follows_clock: bool = False
    freshness_hours: int = 24
    min_price: Decimal = Decimal("0.01")
    max_price: Decimal = Decimal("50000")
    lookback_years: int = 2
    first_trade_date: date = date(2020, 1, 1)
    recent_trade_days: int = 30
    quality_history_days: int = 7
    gate_score: float = 60.0
    risk_free_rate: float = 0.05
    trading_days_per_year: int = 252
    benchmark_symbol: str = "SPY"
    min_value: Decimal = Decimal("10000")
    hide_small_positions: bool = False
    # If true, a holdings load fails without making changes when any row would be rejected.
    strict: bool = False
    # Width of the time bucket of a symbol's ticks that a single task sorts. Affects performance only.
    ranking_slot_seconds: int = 300

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")

    @property
    def today(self) -> date:
        """The UTC date of the as-of time."""
        return self.as_of.astimezone(UTC).date()

    @property
    def fresh_since(self) -> datetime:
        """The earliest price timestamp that still counts as fresh."""
        return self.as_of.astimezone(UTC) - timedelta(hours=self.freshness_hours)

    @property
    def history_start(self) -> datetime:
        """The start of the price lookback period used by staging and the return metrics."""
        return self.midnight(years_ago=self.lookback_years)

    @property
    def recent_trades_start(self) -> date:
        """The start date of the recent trades window."""
        return self.today - timedelta(days=self.recent_trade_days)

    def for_next_batch(self) -> "Settings":
        """Return the settings for a micro-batch that starts now."""
        return replace(self, as_of=datetime.now(UTC)) if self.follows_clock else self

    def midnight(self, days_ago: int = 0, years_ago: int = 0) -> datetime:
        """Return 00:00 UTC on the as-of date, or the given number of days and years before it."""
        day = self.today - relativedelta(days=days_ago, years=years_ago)
        return datetime.combine(day, time.min, UTC)


# By default, the built-in queries report as of the close of the first half of 2025.
DEFAULTS = Settings(as_of=datetime(2025, 6, 30, 20, tzinfo=UTC))
