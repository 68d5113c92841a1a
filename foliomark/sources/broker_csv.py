"""Parse broker CSV files, mapping columns by header name and validating each file separately.

Spark's CSV reader applies one column order to all files, but the order varies by broker. Files are
therefore loaded as raw text rows (``catalog.BROKER_FILES``) and split into records in Spark SQL, with
each record carrying the header of its source file.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType

from foliomark.catalog import (
    BROKER_FILES,
    HOLDINGS,
    HOLDINGS_FEED,
    TRANSACTIONS,
    TRANSACTIONS_FEED,
    Table,
)
from foliomark.functions import parsing
from foliomark.functions.evaluation import prevent_inlining
from foliomark.operators.keyed import skew_join, union_all
from foliomark.quality.constraints import spoils_holdings_batch, spoils_trade_batch
from foliomark.sources.filesystem import FileSystem
from foliomark.sources.tables import create_literal_df


@dataclass(frozen=True)
class FileFormat:
    """A broker file format: the table defining its column types and the record predicate that rejects a file."""

    kind: str
    table: Table
    required: tuple[str, ...]
    optional: tuple[str, ...]
    spoils: Callable[[Callable[[str], Column]], Column]

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns to read. Any other columns in a file are ignored."""
        return self.required + self.optional


HOLDINGS_FILE = FileFormat(
    "holdings",
    HOLDINGS,
    required=HOLDINGS_FEED.required,
    optional=("account_id", "sector", "industry", "asset_class", "currency"),
    spoils=spoils_holdings_batch,
)
TRANSACTIONS_FILE = FileFormat(
    "transactions",
    TRANSACTIONS,
    required=TRANSACTIONS_FEED.required,
    optional=("account_id", "transaction_id", "fees", "currency", "notes"),
    spoils=spoils_trade_batch,
)
FORMATS = (HOLDINGS_FILE, TRANSACTIONS_FILE)


def read_files(spark: SparkSession, path: str, file_format: FileFormat) -> DataFrame:
    """Read a CSV file or directory as ``catalog.BROKER_FILES`` rows. A missing path yields no rows."""
    if not FileSystem(spark, path).exists(path):
        return create_literal_df(spark, [], BROKER_FILES.schema)
    return spark.read.text(path, wholetext=True, recursiveFileLookup=True).select(
        F.xxhash64("_metadata.file_path").alias("file_id"),
        F.lit(file_format.kind).alias("kind"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("csv_text"),
    )


def _parse_files(files_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Split each file of the given format into ``header`` and ``records``, with any parse error in ``fault``."""
    text = F.coalesce("csv_text", F.lit(""))
    lines = F.col("lines")
    parse_error = F.when(parsing.csv_has_unclosed_quote(text), "unreadable").when(
        F.array_size(lines) < 2, "empty"
    )
    return (
        files_df.filter(F.col("kind") == file_format.kind)
        .withColumn("lines", prevent_inlining(parsing.split_csv_records(text)))
        .select(
            "file_id",
            F.transform(
                parsing.split_csv_fields(F.get(lines, 0)), parsing.csv_value
            ).alias("header"),
            F.slice(lines, 2, F.array_size(lines)).alias("records"),
            parse_error.alias("fault"),
        )
    )


def _get_raw_field(name: str) -> Column:
    index = F.array_position("header", name).cast("int") - 1
    return F.get("fields", index)


def _get_typed_field(table: Table, name: str) -> Column:
    """Return a field cast to its column type. The default applies only if the header lacks the column."""
    data_type = table.schema[name].dataType
    value = _get_raw_field(name)
    if isinstance(data_type, DecimalType):
        value = parsing.extract_numeric_string(value).try_cast(data_type)
    elif isinstance(data_type, DateType):
        value = parsing.parse_date(value)
    default = F.lit(table.defaults.get(name)).cast(data_type)
    return (
        F.when(F.array_contains("header", name), value).otherwise(default).alias(name)
    )


def read_records(files_df: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse files of one format into typed records, numbered from 1, with ``is_too_long`` and ``is_bad`` flags.

    Records are rebalanced across the cluster before their fields are parsed, so even for a very large
    file only the line splitting runs in a single task.
    """
    table = file_format.table

    def get_validation_value(name: str) -> Column:
        """Return the raw field, or its sign for decimals, so rounding and overflow cannot affect validation."""
        return (
            parsing.sign(_get_raw_field(name))
            if isinstance(table.schema[name].dataType, DecimalType)
            else _get_raw_field(name)
        )

    is_bad = file_format.spoils(get_validation_value)
    for name in file_format.columns:
        if isinstance(table.schema[name].dataType, DateType):
            is_bad |= (
                _get_raw_field(name).isNotNull()
                & parsing.parse_date(_get_raw_field(name)).isNull()
            )
    fields = F.transform(parsing.split_csv_fields(F.col("record")), parsing.csv_value)
    return (
        _parse_files(files_df, file_format)
        .select("file_id", "header", F.posexplode("records").alias("place", "record"))
        .hint("rebalance")
        .withColumn("fields", prevent_inlining(fields))
        .select(
            "file_id",
            (F.col("place") + 1).alias("record_no"),
            *(_get_typed_field(table, name) for name in file_format.columns),
            (F.array_size("fields") > F.array_size("header")).alias("is_too_long"),
            is_bad.alias("is_bad"),
        )
    )


def get_file_statuses(
    files_df: DataFrame, records_df: DataFrame, file_format: FileFormat
) -> DataFrame:
    """Return the status of each file of one format, given its ``read_records``. Only ``valid`` files are loaded."""
    counts_df = records_df.groupBy("file_id").agg(
        F.count("*").alias("record_count"),
        F.count_if("is_bad").alias("bad_records"),
        F.bool_or("is_too_long").alias("has_long_record"),
    )
    has_missing_columns = (
        F.array_size(F.array_except(F.lit(list(file_format.required)), "header")) > 0
    )
    file_error = F.coalesce(
        F.when(F.col("has_long_record"), "unreadable"),
        "fault",
        F.when(has_missing_columns, "missing_columns"),
    )
    status = F.coalesce(
        file_error, F.when(F.col("bad_records") > 0, "bad_values").otherwise("valid")
    )
    return (
        _parse_files(files_df, file_format)
        .join(counts_df, "file_id", "left")
        .select(
            "file_id",
            F.lit(file_format.kind).alias("kind"),
            status.alias("verdict"),
            *(
                F.when(file_error.isNull(), F.col(name)).alias(name)
                for name in ("record_count", "bad_records")
            ),
        )
    )


def validate_files(files_df: DataFrame) -> DataFrame:
    """Return the validation status of every file, including those of an unknown kind."""
    unknown_df = files_df.filter(
        ~F.col("kind").isin([file_format.kind for file_format in FORMATS])
    )
    status_dfs = [
        get_file_statuses(files_df, read_records(files_df, file_format), file_format)
        for file_format in FORMATS
    ]
    return union_all(
        [
            *status_dfs,
            unknown_df.select(
                "file_id", "kind", F.lit("unknown_kind").alias("verdict")
            ),
        ]
    )


def filter_valid_file_records(
    records_df: DataFrame, statuses_df: DataFrame
) -> DataFrame:
    """Keep only the records from files that passed validation."""
    valid_files_df = statuses_df.filter(F.col("verdict") == "valid").select("file_id")
    return skew_join(records_df, valid_files_df, "file_id", "left_semi").drop(
        "is_too_long", "is_bad"
    )
