"""Synthetic edge-case dataset: ties, nulls, duplicates, boundary values and unusual strings.

Values are sampled from short lists to make collisions frequent. The malformed JSON is also synthetic.
"""

import json
import random
from datetime import timedelta

from pyspark.sql import SparkSession

from foliomark import catalog
from tests.builders import (
    Row,
    parse_utc,
    make_holding,
    make_response,
    make_tick,
    make_trade,
    write_table,
)

_SYMBOLS = [
    "HOT",
    "HOT",
    "HOT",
    "hot",
    "HOT ",
    "BBB",
    "C.B",
    "",
    "É",
    "\U0001f4c8",
    "Ａ",
    "L" * 21,
    "NL\n",
]
_ACCOUNTS = ["default", "default", "b", "B", "", "ünï", "x" * 101]
_SECTORS = [
    "Tech",
    "Tech",
    "tech",
    "Tech ",
    "Food",
    "Mines",
    "",
    "Unknown",
    "All",
    None,
]
_PRICES = [
    "-1",
    "0",
    "0.01",
    "0.0101",
    "8",
    "9.5",
    "10",
    "10.5",
    "12",
    "12.345",
    "49999.9999",
    "50000",
    "100000",
]
_SHARES = [
    "0",
    "0.00000001",
    "0.125",
    "0.5",
    "1",
    "2.5",
    "100",
    "100",
    "1000",
    "10000",
    "100000",
]
_ACTIONS = ["BUY"] * 8 + ["SELL"] * 6 + ["DIVIDEND", "SPLIT"]
_EDGE_CASE_ACTIONS = ["TRANSFER_IN", "TRANSFER_OUT", "buy", "BUY "]
_BOUNDARY_TIMESTAMPS = [
    parse_utc(boundary) + timedelta(microseconds=offset)
    for boundary in (
        "2023-06-30 00:00",
        "2024-01-01 00:00",
        "2024-11-03 06:00",
        "2025-06-01 00:00",
        "2025-06-23 00:00",
        "2025-06-28 00:00",
        "2025-06-29 00:00",
        "2025-06-29 20:00",
        "2025-06-30 00:00",
        "2025-06-30 19:00",
        "2025-06-30 19:30",
        "2025-06-30 20:00",
    )
    for offset in (-1, 0, 0, 1)
]
_BOUNDARY_DATES = [
    "2019-12-31",
    "2020-01-01",
    "2023-06-30",
    "2023-07-01",
    "2024-06-29",
    "2024-06-30",
    "2025-04-15",
]
_BOUNDARY_DATES += [
    "2025-05-02",
    "2025-05-30",
    "2025-05-31",
    "2025-06-08",
    "2025-06-09",
    "2025-06-30",
    "2025-07-01",
]


class _EdgeCaseDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def rarely(self, rare_values: list, common_values: list) -> object:
        return self.pick(rare_values if self.random.random() < 0.04 else common_values)

    def with_copies(self, rows: list[Row], key: str) -> list[Row]:
        keyed_rows = [
            {**row, key: row_id}
            for row_id, row in enumerate(self.random.sample(rows, len(rows)), 1)
        ]
        return (
            keyed_rows
            + self.random.choices(keyed_rows, k=len(rows) // 5)
            + keyed_rows[:1] * 30
        )

    def history(self, symbol: str, prices: list[str]) -> list[Row]:
        days = [
            parse_utc("2025-04-01 15:00") + timedelta(days=n)
            for n in range(55)
            if self.random.random() < 0.85
        ]
        return [make_tick(symbol, self.pick(prices), day) for day in days]

    def ticks(self) -> list[Row]:
        rows = [
            make_tick(
                self.pick(_SYMBOLS), self.pick(_PRICES), self.pick(_BOUNDARY_TIMESTAMPS)
            )
            for _ in range(300)
        ]
        rows += [
            row
            for symbol in ("HOT", "BBB", "C.B")
            for row in self.history(symbol, ["9", "10", "18", "20"])
        ]
        rows += [
            *self.history("FLAT", ["7"]),
            make_tick("BBB", "11", "2025-09-01"),
            make_tick("É", "999999999999"),
        ]
        choices = {
            "volume": [None, -1, 0, 5, 2**40],
            "created_at": [None, *_BOUNDARY_TIMESTAMPS],
            "source": ["a", "A", ""],
        }
        return self.with_copies(
            [{**row, **self.one_of_each(choices)} for row in rows], "id"
        )

    def benchmark(self) -> list[Row]:
        rows = [
            make_tick(
                self.pick(["SPY", "spy"]),
                self.pick(_PRICES),
                self.pick(_BOUNDARY_TIMESTAMPS),
            )
            for _ in range(40)
        ]
        return self.with_copies(
            rows + self.history("SPY", ["100", "101", "102.5"]), "id"
        )

    def one_of_each(self, choices: dict[str, list]) -> Row:
        return {name: self.pick(values) for name, values in choices.items()}

    def position(self, symbols: list, accounts: list) -> Row:
        shares = self.rarely(["-5", "9999999.5"], _SHARES)
        cost = self.rarely(
            ["0", "-2", "0.0001"], ["0.01", "1", "10", "10", "12.5", "100000"]
        )
        categories = {
            "sector": _SECTORS,
            "industry": ["I", None],
            "asset_class": ["equity", None],
        }
        overrides = self.one_of_each(
            {
                **categories,
                "account_id": accounts,
                "updated_at": [None, *_BOUNDARY_TIMESTAMPS],
            }
        )
        return make_holding(
            self.pick(symbols),
            shares,
            cost,
            currency=self.rarely(["EURO"], ["USD", None]),
            **overrides,
        )

    def holdings(self) -> list[Row]:
        rows = [self.position([*_SYMBOLS, "NONE"], _ACCOUNTS) for _ in range(70)]
        rows.append(make_holding("FLAT", 3, 7, account_id="still", sector="Still"))
        return list({(row["account_id"], row["symbol"]): row for row in rows}.values())

    def holdings_feed(self) -> list[Row]:
        rows = [
            self.position([*_SYMBOLS, None], [*_ACCOUNTS, "new", None])
            for _ in range(70)
        ]
        return [
            *rows,
            make_holding("HOT", None, 1, account_id="new"),
            make_holding("BBB", 1, None, account_id="new"),
        ]

    def transaction(self) -> Row:
        trade_args = (
            self.rarely(_EDGE_CASE_ACTIONS, _ACTIONS),
            self.rarely(["-1"], _SHARES),
            self.pick(_PRICES),
        )
        choices = {
            "account_id": _ACCOUNTS,
            "symbol": _SYMBOLS,
            "fees": [None, "0", "0.5", "0.5", "-1"],
        }
        overrides = self.one_of_each(
            {**choices, "created_at": [None, *_BOUNDARY_TIMESTAMPS[:3]]}
        )
        return make_trade(
            *trade_args,
            self.pick(_BOUNDARY_DATES),
            settlement_date=self.rarely(_BOUNDARY_DATES, [None]),
            **overrides,
        )

    def transactions(self) -> list[Row]:
        rows = [self.transaction() for _ in range(400)]
        return rows + [
            {**row, "created_at": self.pick([None, *_BOUNDARY_TIMESTAMPS[:3]])}
            for row in rows[:20] * 2
        ]

    def transactions_feed(self) -> list[Row]:
        null_overrides = [
            {name: None}
            for name in (
                "transaction_id",
                "account_id",
                "symbol",
                "action",
                "shares",
                "price",
            )
        ]
        ids = {"transaction_id": list(range(400, 480)), "batch_id": list(range(25))}
        return [
            {
                **self.transaction(),
                **self.one_of_each(ids),
                **self.rarely(null_overrides, [{}]),
            }
            for _ in range(250)
        ]

    def json_object(self, fields: dict[str, str]) -> str:
        fuzzed_fields = {
            name: self.rarely([None, "null", '"n/a"', "true", "[]"], [text])
            for name, text in fields.items()
        }
        return (
            "{"
            + ",".join(
                f'"{name}":{text}' for name, text in fuzzed_fields.items() if text
            )
            + "}"
        )

    def figures(self, names: list[str]) -> dict[str, str]:
        prices = [*_PRICES, '"10.00005"', "10.000049999", "1.25e1", "0.00995"]
        return {name: self.pick(prices) for name in names[:-1]} | {
            names[-1]: self.pick(["7.9", "2e3", '"5"', "-1"])
        }

    def body(self, endpoint: str) -> str | None:
        symbol = json.dumps(self.pick(_SYMBOLS))
        timestamp = self.pick(_BOUNDARY_TIMESTAMPS)
        nanoseconds = (
            int(timestamp.timestamp()) * 10**6 + timestamp.microsecond
        ) * 1000 + 999
        if endpoint == "daily_ohlc":
            payload = self.json_object(
                {
                    "symbol": symbol,
                    **self.figures(["open", "high", "low", "close", "volume"]),
                }
            )
        else:
            bars = [
                {"t": str(nanoseconds // 10**6), **self.figures(list("ohlcv"))}
                for _ in range(2)
            ]
            profile = self.one_of_each(
                {"ticker": ["HOT", "HOT", "BBB", None], "name": ['A "é"', "B", None]}
            )
            results = {
                "last_trade": self.json_object(
                    {"T": symbol, "t": str(nanoseconds), **self.figures(["p", "s"])}
                ),
                "daily_bars": "[" + ",".join(map(self.json_object, bars)) + "]",
            }.get(
                endpoint,
                json.dumps({**profile, "total_employees": self.pick([3, "4", "n/a"])}),
            )
            payload = f'{{"status":"OK","results":{self.rarely(["null", "{}", "[]"], [results])}}}'
        errors = [
            '{"status":"ERROR"}',
            '{"status":"ERROR","error":"slow down"}',
            payload.replace("OK", "ERROR"),
        ]
        malformed = [
            None,
            "",
            " ",
            "[]",
            "null",
            "<html>",
            payload[:-1],
            payload + "}",
            payload + payload,
            payload + " x",
        ]
        return self.pick([payload] * 40 + [f" {payload}\n", *errors, *malformed])

    def responses(self) -> list[Row]:
        endpoints = ["last_trade"] * 4 + [
            "daily_ohlc",
            "daily_bars",
            "company",
            "company",
            "other",
        ]
        choices = {
            "request_symbol": _SYMBOLS,
            "fetched_at": _BOUNDARY_TIMESTAMPS,
            "request_date": [None, *_BOUNDARY_DATES],
        }
        rows = [
            make_response(self.body(endpoint), endpoint, **self.one_of_each(choices))
            for endpoint in endpoints * 50
        ]
        return self.with_copies(rows, "response_id")

    def checks(self) -> list[Row]:
        choices = {
            "check_name": ["price_validity", "price_validity", "ODD__name x", ""],
            "table_name": ["t", None],
            "check_result": [True, False, False, None],
            "accuracy_percentage": ["99.25", "99.35", "0", None],
            "total_records": [1, None],
            "check_timestamp": [None, *_BOUNDARY_TIMESTAMPS],
        }
        return [self.one_of_each(choices) for _ in range(150)]

    def attempts(self) -> list[Row]:
        choices = {
            "dag_id": ["a", "b"],
            "run_id": [str(number) for number in range(30)],
            "task_id": ["load", "unknown", None],
            "start_time": _BOUNDARY_TIMESTAMPS[-20:],
            "end_time": [None, *_BOUNDARY_TIMESTAMPS],
            "status": ["SUCCESS", "SUCCESS", "FAILED", "RUNNING", "success"],
            "records_processed": [None, 2**31 - 1],
        }
        return [self.one_of_each(choices) for _ in range(150)]

    def indicators(self) -> list[Row]:
        return [
            {
                "indicator_name": name,
                "indicator_date": day,
                "indicator_value": value,
                "created_at": created_at,
            }
            for name in ("overnight_rate", "price_level", "n" * 101)
            for value, day in enumerate(_BOUNDARY_DATES[4:])
            for created_at in [self.pick([None, *_BOUNDARY_TIMESTAMPS[::4]])]
        ]


def write_edge_case_data(spark: SparkSession, data_dir: str, seed: int = 1) -> None:
    """Generate edge-case rows for every input table and write them to ``data_dir``."""
    generator = _EdgeCaseDataGenerator(seed)
    tables = [
        (catalog.MARKET_DATA, generator.ticks()),
        (catalog.BENCHMARK_DATA, generator.benchmark()),
        (catalog.HOLDINGS, generator.holdings()),
        (catalog.TRANSACTIONS, generator.transactions()),
        (catalog.INDICATORS, generator.indicators()),
        (catalog.CHECK_LOG, generator.checks()),
        (catalog.RUN_LOG, generator.attempts()),
        (catalog.API_RESPONSES, generator.responses()),
        (catalog.HOLDINGS_FEED, generator.holdings_feed()),
        (catalog.TRANSACTIONS_FEED, generator.transactions_feed()),
    ]
    for table, rows in tables:
        write_table(spark, data_dir, table, rows)
