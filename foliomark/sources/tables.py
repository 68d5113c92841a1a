"""Read declared tables from a data directory and conform DataFrames to their schemas."""

from collections.abc import Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from foliomark.catalog import Table
from foliomark.functions.ids import stable_id


def table_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table.name}.parquet"


def supplied_columns(spark: SparkSession, data_dir: str, table: Table) -> list[str]:
    """Return the declared columns that are present in an input table's files."""
    file_columns = {
        name.lower() for name in spark.read.parquet(table_path(data_dir, table)).columns
    }
    return [name for name in table.supplied_schema.names if name in file_columns]


def missing_columns(spark: SparkSession, data_dir: str, feed: Table) -> list[str]:
    """Return the required columns that are missing from a feed's files."""
    return sorted(set(feed.required) - set(supplied_columns(spark, data_dir, feed)))


def read_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read externally produced files, filling any missing columns with their defaults."""
    schema = StructType(
        [table.schema[name] for name in supplied_columns(spark, data_dir, table)]
    )
    return conform_to_schema(
        spark.read.schema(schema).parquet(table_path(data_dir, table)), table
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table with its declared schema and add its generated columns. Feeds use ``read_export``."""
    if table.required:
        return read_export(spark, data_dir, table)
    return conform_to_schema(
        spark.read.schema(table.supplied_schema).parquet(table_path(data_dir, table)),
        table,
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the columns of ``df`` to match the table's schema exactly.

    Missing columns take their default, or null. Generated columns are recomputed.
    """
    source_types = {field.name: field.dataType for field in df.schema}

    def conform_column(name: str, data_type: DataType) -> Column | str:
        if source_types.get(name) == data_type:
            return name
        return (
            (F.col(name) if name in source_types else F.lit(table.defaults.get(name)))
            .cast(data_type)
            .alias(name)
        )

    target_fields = [(field.name, field.dataType) for field in table.schema]
    if list(source_types.items()) != target_fields:
        df = df.select(
            *(conform_column(name, data_type) for name, data_type in target_fields)
        )
    return df.withColumns(table.generated_columns()) if table.generated else df


def prepare_for_insert(df: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Add an id derived from the table's key, set audit timestamps to ``now`` and conform to the schema."""
    metadata_cols = {
        "id": stable_id(*table.key),
        "created_at": F.lit(now),
        "updated_at": F.lit(now),
    }
    return conform_to_schema(df.withColumns(metadata_cols), table)


def table_like(name: str, df: DataFrame) -> Table:
    """Declare an unpartitioned table with the schema of ``df``."""
    return Table(name, ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes))
