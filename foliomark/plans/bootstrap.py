"""Bootstrap a store from existing tables and partition time series by year or month."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark import catalog
from foliomark.catalog import MARKET_DATA, Table
from foliomark.functions.ids import stable_id
from foliomark.functions.money import TOTAL_PRICES, zero_if_null
from foliomark.operators.keyed import count_rows_by_name, union_all
from foliomark.operators.staging import arrival_time
from foliomark.plans import loads
from foliomark.plans.run import Run
from foliomark.quality import constraints
from foliomark.sources.store import WriteMode
from foliomark.sources.tables import read_export
from foliomark.sources.views import register_tables
from foliomark.workspace import run_concurrently

MIGRATED_TABLES = (
    MARKET_DATA,
    catalog.BENCHMARK_DATA,
    catalog.HOLDINGS,
    catalog.TRANSACTIONS,
    catalog.INDICATORS,
    catalog.RUN_LOG,
)
# A table has a single partitioning scheme, so the year-partitioned copies need their own names.
YEAR_PARTITIONED_TABLES = {
    table.name: replace(
        table, name=f"{table.name}_by_year", partitioning=catalog.BY_TICK_YEAR
    )
    for table in (MARKET_DATA, catalog.BENCHMARK_DATA)
}

_COUNT_COLUMNS = (
    "rows_before",
    "rows_offered",
    "id_stored",
    "key_stored",
    "repeated",
    "appended",
    "rows_after",
)


def _read_export_with_ids(run: Run, source: str, table: Table) -> DataFrame:
    """Read a table export from the ``source`` directory, deriving missing IDs from all of the row's values."""
    rows = read_export(run.spark, source, table)
    columns = table.supplied_schema.names
    derived_id = (
        stable_id(*columns)
        if dict(rows.dtypes)["id"] == "string"
        else F.xxhash64(*columns)
    )
    return rows.withColumn("id", F.coalesce("id", derived_id))


def _migrate_table(run: Run, source: str, table: Table, mode: WriteMode) -> DataFrame:
    step = "bootstrap"
    rows = _read_export_with_ids(run, source, table)
    rules = [
        *constraints.length_rules(table, rows.columns),
        *constraints.value_rules(table, run.settings),
    ]
    flagged = constraints.flag_invalid_rows(
        rows.drop(*table.generated), [*rules, *constraints.amount_rules(table)]
    )
    if mode == "append":
        loads.append_unique(run, table, constraints.filter_accepted(flagged), step)
    else:
        run.store.write(
            table, constraints.filter_accepted(flagged), mode, run.label(step)
        )
    run.quarantine(step, table.name, constraints.filter_rejected(flagged))
    counts = count_rows_by_name(
        rows_read=rows, rows_written=run.store.rows_written(table, run.label(step))
    )
    rejected_count = (F.col("rows_read") - F.col("rows_written")).alias("rows_rejected")
    return counts.select(F.lit(table.name).alias("table_name"), "*", rejected_count)


def bootstrap(run: Run, source: str, mode: WriteMode = "fail") -> DataFrame:
    """Create all tables and views, load the exports in the ``source`` directory, and return row counts per table.

    ``mode`` controls how existing tables are handled. Append mode also enforces unique keys.
    """
    counts = run_concurrently(
        run.spark,
        *(
            partial(_migrate_table, run, source, table, mode)
            for table in MIGRATED_TABLES
        ),
    )
    run_concurrently(
        run.spark,
        *(
            partial(run.store.create_if_missing, table)
            for table in catalog.STORED_TABLES
        ),
    )
    register_tables(run.store)
    return union_all(counts)


def append_export(
    run: Run, source: str, created_before: datetime | None = None
) -> DataFrame:
    """Append the exports in the ``source`` directory, enforcing unique keys so overlap with stored rows is safe.

    Value rules are not applied. ``created_before`` limits the export to rows with an earlier, non-null ``created_at``.
    Returns row counts by outcome for each table.
    """

    def append_table(table: Table) -> DataFrame:
        rows = _read_export_with_ids(run, source, table)
        before = run.store.read(table)
        if created_before:
            rows = rows.filter(F.col("created_at") < created_before)
        rejected = loads.append_unique(run, table, rows).select("reason", "copies")
        dfs_to_count = {
            "rows_before": before,
            "rows_offered": rows,
            "appended": run.store.rows_written(table, run.label("append_unique")),
            "rows_after": run.store.read(table),
        }
        unit_counts = (
            df.select(F.lit(name), F.lit(1)).toDF(*rejected.columns)
            for name, df in dfs_to_count.items()
        )
        counts = union_all([rejected, *unit_counts])
        totals = (
            zero_if_null(F.sum(F.when(F.col("reason") == name, F.col("copies")))).alias(
                name
            )
            for name in _COUNT_COLUMNS
        )
        return counts.agg(F.lit(table.name).alias("table_name"), *totals)

    return union_all(
        run_concurrently(
            run.spark, *(partial(append_table, table) for table in MIGRATED_TABLES)
        )
    )


def write_yearly_partitions(run: Run, table: Table) -> DataFrame:
    """Write a year-partitioned copy of the price or benchmark table and return statistics per written partition."""
    yearly_table = YEAR_PARTITIONED_TABLES[table.name]
    run.store.write(
        yearly_table, run.store.read(table), "replace", run.label("lay_out_by_year")
    )
    year = yearly_table.partitioning.value().cast("int")
    return (
        run.store.read(yearly_table)
        .groupBy(F.lit(table.name).alias("table_name"), year.alias("partition_year"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.min("price_timestamp").alias("first_timestamp"),
            F.max("price_timestamp").alias("last_timestamp"),
            F.sum("price").cast(TOTAL_PRICES).alias("price_sum"),
        )
    )


def append_arrivals(
    run: Run,
    ticks: DataFrame,
    since: datetime | None = None,
    before: datetime | None = None,
) -> DataFrame:
    """Append ticks that arrived in ``[since, before)`` to their trade-month partitions and return them.

    The write label is derived from the period, so reloading the same period is idempotent across runs.
    """
    if since:
        ticks = ticks.filter(arrival_time() >= since)
    if before:
        ticks = ticks.filter(arrival_time() < before)
    label = "arrivals." + "_".join(
        str(bound.timestamp()) if bound else "open" for bound in (since, before)
    )
    run.store.append(MARKET_DATA, ticks, label)
    return run.store.rows_written(MARKET_DATA, label)


def summarize_partition_changes(
    first_load: DataFrame, second_load: DataFrame
) -> DataFrame:
    """Summarize two tick loads by month, marking each partition as created, extended or untouched by the second."""
    is_first = F.col("is_first")
    combined = union_all(
        [
            first_load.withColumn("is_first", F.lit(True)),
            second_load.withColumn("is_first", F.lit(False)),
        ]
    )
    change_type = (
        F.when(F.bool_and(is_first), "untouched")
        .when(F.bool_or(is_first), "extended")
        .otherwise("created")
    )
    return combined.groupBy(
        MARKET_DATA.partitioning.value().alias("partition_month")
    ).agg(
        F.count_if(is_first).alias("first_load_rows"),
        F.count_if(~is_first).alias("second_load_rows"),
        F.count("*").alias("row_count"),
        F.sum("price").cast(TOTAL_PRICES).alias("price_sum"),
        change_type.alias("change"),
    )
