"""Table definitions: schemas, defaults, generated columns and storage layout."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from foliomark.functions import money
from foliomark.functions.dates import month_label, utc_month_label, utc_year_label

# Actions accepted by staging, the load jobs and the scored quality checks.
CORE_ACTIONS = ("BUY", "SELL", "DIVIDEND", "SPLIT")
# Actions allowed in the transactions table.
ALL_ACTIONS = (*CORE_ACTIONS, "TRANSFER_IN", "TRANSFER_OUT")
# Task attempt statuses in the run log.
RUN_STATUSES = ("RUNNING", "SUCCESS", "FAILED", "SKIPPED")
# Values of the source column for the price vendor and the broker.
PRICE_SOURCE = "polygon"
TRADE_SOURCE = "alpaca"


@dataclass(frozen=True)
class PartitionSpec:
    """Partitioning into ``name=<label(source)>`` directories. Labels preserve the source column's sort order."""

    name: str
    source: str
    label: Callable[[Column], Column]

    def value(self) -> Column:
        """Return the partition value for each row."""
        return self.label(F.col(self.source))


@dataclass(frozen=True)
class Table:
    """A table definition.

    Attributes:
        columns: the stored schema as DDL, including generated columns.
        key: the columns that identify a row. New ids are derived from them.
        unique: the unique constraints checked by ``constraints.flag_unique_violations``.
        required: the columns that a feed's input files must contain. All others are optional.
        defaults: default values for columns missing from a load. Explicit nulls are preserved.
        generated: columns computed from other columns on every write.
        order: the sort order within each partition. A ``-`` prefix means descending.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = (("id",),)
    required: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)
    generated: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    partitioning: PartitionSpec | None = None
    order: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        """The full schema of the stored table."""
        return StructType.fromDDL(self.columns)

    @cached_property
    def supplied_schema(self) -> StructType:
        """The input schema, which excludes generated columns."""
        return StructType(
            [column for column in self.schema if column.name not in self.generated]
        )

    def extended(self, columns: str) -> "Table":
        """Return a copy of this definition with extra columns. They read as null for rows written without them."""
        return replace(self, columns=f"{self.columns}, {columns}")

    def generated_columns(self) -> dict[str, Column]:
        """Return the generated column expressions for use with ``withColumns``."""
        return {name: build_expr() for name, build_expr in self.generated.items()}


BY_TICK_MONTH = PartitionSpec("partition_month", "price_timestamp", utc_month_label)
BY_TICK_YEAR = PartitionSpec("partition_year", "price_timestamp", utc_year_label)

MARKET_DATA = Table(
    "raw_market_data",
    """id string, symbol string, price decimal(19,4), volume bigint, open_price decimal(19,4),
    high_price decimal(19,4), low_price decimal(19,4), close_price decimal(19,4),
    adjusted_close decimal(19,4), price_timestamp timestamp, source string, created_at timestamp,
    updated_at timestamp""",
    key=("symbol", "price_timestamp"),
    defaults={"source": PRICE_SOURCE},
    partitioning=BY_TICK_MONTH,
    order=("symbol", "-price_timestamp"),
)

BENCHMARK_DATA = Table(
    "raw_benchmark_data",
    """id string, symbol string, price decimal(19,4), price_timestamp timestamp, source string,
    created_at timestamp""",
    key=("symbol", "price_timestamp"),
    defaults={"source": PRICE_SOURCE},
    partitioning=BY_TICK_YEAR,
    order=("symbol", "-price_timestamp"),
)

HOLDINGS = Table(
    "raw_portfolio_holdings",
    """id string, account_id string, symbol string, shares decimal(18,8), avg_cost decimal(19,4),
    cost_basis decimal(19,2), sector string, industry string, asset_class string, currency string,
    updated_at timestamp, created_at timestamp""",
    key=("account_id", "symbol"),
    unique=(("id",), ("account_id", "symbol")),
    defaults={"account_id": "default", "asset_class": "equity", "currency": "USD"},
    generated={"cost_basis": money.cost_basis},
)

TRANSACTIONS = Table(
    "raw_transactions",
    """id string, transaction_id string, account_id string, transaction_date date, symbol string,
    action string, shares decimal(18,8), price decimal(19,4), fees decimal(10,2),
    total_amount decimal(19,2), currency string, exchange string, settlement_date date, notes string,
    source string, created_at timestamp""",
    key=("transaction_id",),
    unique=(("id",), ("transaction_id",)),
    defaults={
        "account_id": "default",
        "fees": 0,
        "currency": "USD",
        "source": TRADE_SOURCE,
    },
    generated={"total_amount": money.total_amount},
    partitioning=PartitionSpec("partition_month", "transaction_date", month_label),
    order=("symbol", "-transaction_date"),
)

INDICATORS = Table(
    "raw_economic_indicators",
    """id string, indicator_name string, indicator_value decimal(15,6), indicator_date date,
    frequency string, units string, source string, created_at timestamp""",
    key=("indicator_name", "indicator_date"),
    unique=(("id",), ("indicator_name", "indicator_date")),
    defaults={"frequency": "daily"},
)

# Both logs store record counts as bigint because daily ticks can exceed 2**31. Files with int counts still load.
CHECK_LOG = Table(
    "data_quality_checks",
    """id bigint, check_name string, table_name string, check_result boolean,
    accuracy_percentage decimal(5,2), total_records bigint, check_timestamp timestamp,
    error_details string, dag_run_id string, task_id string""",
    key=("id",),
)

RUN_LOG = Table(
    "job_runs",
    """id bigint, dag_id string, run_id string, task_id string, start_time timestamp, end_time timestamp,
    status string, records_processed bigint, error_message string, created_at timestamp""",
    key=("id",),
)

AUDIT_LOG = Table(
    "data_quality_audits",
    """id string, run_id string, expectation_suite_name string, data_asset_name string, success boolean,
    evaluated_expectations int, successful_expectations int, success_percent decimal(5,2),
    failed_rules string, expectation_results string, audit_timestamp timestamp, dag_run_id string,
    task_id string""",
    key=("dag_run_id", "run_id", "expectation_suite_name"),
)

MART = Table(
    "portfolio_performance",
    """account_id string, symbol string, shares decimal(18,8), avg_cost decimal(19,4),
    cost_basis decimal(19,2), sector string, industry string, position_size_category string,
    current_price decimal(19,4), daily_change_pct double, volume bigint, price_timestamp timestamp,
    market_value decimal(38,12), unrealized_pnl decimal(38,12), return_percentage double,
    profit_margin double, updated_at timestamp, total_portfolio_value decimal(38,12),
    total_cost_basis decimal(38,2), total_unrealized_pnl decimal(38,12), allocation_percentage double,
    concentration_risk string, performance_category string, analysis_timestamp timestamp""",
    key=("account_id", "symbol"),
)

API_RESPONSES = Table(
    "api_responses",
    """response_id bigint, endpoint string, request_symbol string, request_date date,
    fetched_at timestamp, body string""",
    key=("response_id",),
)

HOLDINGS_FEED = Table(
    "holdings_feed",
    """record_id bigint, account_id string, symbol string, shares decimal(18,8), avg_cost decimal(19,4),
    sector string, industry string, asset_class string, currency string, received_at timestamp""",
    key=("record_id",),
    required=("symbol", "shares", "avg_cost"),
    defaults=HOLDINGS.defaults,
)

TRANSACTIONS_FEED = Table(
    "transactions_feed",
    """record_id bigint, batch_id bigint, transaction_id string, account_id string, transaction_date date,
    symbol string, action string, shares decimal(18,8), price decimal(19,4), fees decimal(10,2),
    currency string, exchange string, settlement_date date, notes string, received_at timestamp""",
    key=("record_id",),
    required=("symbol", "action", "shares", "price", "transaction_date"),
    defaults=TRANSACTIONS.defaults,
)

SPLIT_TERMS = Table(
    "split_terms",
    "record_id bigint, transaction_id string, new_shares int, old_shares int, received_at timestamp",
    key=("record_id",),
)

TICK_FEED = Table(
    "tick_feed",
    """record_id bigint, symbol string, price decimal(19,4), volume bigint, price_timestamp timestamp,
    source string, received_at timestamp""",
    key=("record_id",),
)

BROKER_FILES = Table(
    "broker_files",
    "file_id bigint, kind string, file_name string, received_at timestamp, csv_text string",
    key=("file_id",),
)

STORED_TABLES = (
    MARKET_DATA,
    BENCHMARK_DATA,
    HOLDINGS,
    TRANSACTIONS,
    INDICATORS,
    CHECK_LOG,
    RUN_LOG,
    AUDIT_LOG,
    MART,
)
