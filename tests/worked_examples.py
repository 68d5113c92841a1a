"""Small inputs for the predefined queries, with hand-calculated expected results. All rows are synthetic."""

import json
import math
from dataclasses import dataclass
from datetime import date, timedelta

from foliomark import catalog
from foliomark.catalog import Table
from tests.builders import Row, parse_utc, make_holding, make_response, make_tick

SQRT_252 = math.sqrt(252)


@dataclass(frozen=True)
class Example:
    tables: list[tuple[Table, list[Row]]]
    expected: list[tuple]
    where: str = "true"


def june_date(day: int) -> date:
    return date(2025, 6, day)


def make_daily_ticks(symbol: str, *prices: object) -> list[Row]:
    """Build one tick per day starting on 1 June 2025. A price of None skips that day."""
    return [
        make_tick(symbol, price, parse_utc("2025-06-01 15:00") + timedelta(day_offset))
        for day_offset, price in enumerate(prices)
        if price
    ]


def ticks(*rows: Row) -> tuple[Table, list[Row]]:
    return catalog.MARKET_DATA, list(rows)


def benchmark(*rows: Row) -> tuple[Table, list[Row]]:
    return catalog.BENCHMARK_DATA, list(rows)


def holdings(*rows: Row) -> tuple[Table, list[Row]]:
    return catalog.HOLDINGS, list(rows)


def make_trades_input(*rows: Row) -> tuple[Table, list[Row]]:
    return catalog.TRANSACTIONS, list(rows)


def responses(*rows: Row) -> tuple[Table, list[Row]]:
    return catalog.API_RESPONSES, list(rows)


def make_table_input(
    table: Table, columns: str, *rows: tuple
) -> tuple[Table, list[Row]]:
    return table, [dict(zip(columns.split(), row, strict=True)) for row in rows]


def history(*bars: dict) -> Row:
    return make_response(json.dumps({"results": bars}), "daily_bars")


def make_company_response(day: int, **results: object) -> Row:
    return make_response(
        json.dumps({"results": results}), "company", fetched_at=str(june_date(day))
    )


# The account's daily return is 40/200 on 2 June and -14/140 on 3 June, when B has no closing price.
TWO_RETURNS_INPUTS = [
    ticks(*make_daily_ticks("A", 100, 140, 126), *make_daily_ticks("B", 50, 50)),
    holdings(
        make_holding("A", 1, 1),
        make_holding("B", 2, 1),
        make_holding("A", 0, 1, account_id="closed"),
    ),
]
# Twenty returns alternating between +100% and -50%, each deviating by 0.75 from the mean of 0.25.
ALTERNATING_PRICES = [10, 20] * 10 + [10]
ALTERNATING_RETURN_VARIANCE = 20 * 0.75**2 / 19
# Returns of +25% and -20%, in phase with ALTERNATING_PRICES, each deviating by 0.225 from the mean of 0.025.
LOW_VOLATILITY_ALTERNATING_PRICES = [8, 10] * 10 + [8]
# Market values in the default account: 80 for A, 20 for B, and 0 for STALE and NONE.
PORTFOLIO_INPUTS = [
    ticks(
        make_tick("A", 40),
        make_tick("B", 5),
        make_tick("B", 50000, "2025-06-30 19:30"),
        make_tick("STALE", 9, "2025-06-29 19:59"),
    ),
    holdings(
        make_holding("A", 2, 30, asset_class="equity", sector="Tech", industry="Chips"),
        make_holding("B", 4, 6, asset_class="equity", sector="Tech"),
        make_holding("STALE", 1, 7),
        make_holding("NONE", 1, "0.125"),
        make_holding("A", 5, 0, account_id="free"),
    ),
]
CHECK_LOG_INPUT = make_table_input(
    catalog.CHECK_LOG,
    "check_name check_result accuracy_percentage check_timestamp",
    ("PRICE_validity", False, "10", "2025-06-22 23:59"),
    ("PRICE_validity", False, "50.25", "2025-06-23"),
    ("PRICE_validity", True, "99.75", "2025-06-24"),
    ("PRICE_validity", False, None, "2025-06-24"),
    ("PRICE_validity", False, "1", None),
)
BAR = {"t": 1748736000000, "o": "1.00005", "h": 3, "l": 0.5, "c": 2, "v": 7.9}
