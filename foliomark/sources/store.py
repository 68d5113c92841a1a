"""Parquet tables with atomic, idempotent writes that are safe against job failures and retries.

Overwriting a Parquet directory deletes the old files before the new ones exist, and a retried append
duplicates its rows. Every write here is therefore a regular Spark write to a new directory::

    <root>/<table>/write=00000007-append-<label>/[partition_month=2025_06/]part-*.parquet

A write is committed once its directory contains a marker file, which is created last. A write whose
label is already committed to the table is skipped, so jobs and streams can restart safely. Files are
never deleted, so active readers keep a consistent snapshot. Jobs may share a table, each through its
own ``Store``: if concurrent writes would cause a lost update, one of them fails instead.
"""

import math
import operator
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Literal, get_args
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from foliomark.catalog import Table
from foliomark.operators.ordered import range_partition_and_sort
from foliomark.sources.filesystem import FileSystem
from foliomark.sources.tables import (
    conform_to_schema,
    create_literal_df,
    read_table,
    table_path,
)
from foliomark.workspace import COMPACT_CODEC, scratch_path

WriteMode = Literal["append", "replace", "fail"]

_COMMIT_MARKER = "_COMMITTED"
_WRITE_COLUMN = "write"
_WRITE_DIR_PREFIX = f"{_WRITE_COLUMN}="
# Maximum number of time ranges in one filter. Adjacent ranges are merged to stay within the limit.
_MAX_SPANS = 60
# Number of upserts between compaction checks, which compare their size with the rest of the table.
_UPSERTS_PER_REVIEW = 16


class TableExistsError(RuntimeError):
    """Raised when a write in ``fail`` mode targets an existing table."""


class ConcurrentWriteError(RuntimeError):
    """Raised when a write conflicts with another on the same table. It commits nothing and is safe to retry."""


@dataclass(frozen=True)
class _Write:
    """A single write directory of a table.

    A ``replace`` supersedes all earlier rows, a ``patch`` those in its partitions and an ``upsert`` those
    with matching keys.
    """

    path: str
    number: int
    kind: str
    label: str

    @classmethod
    def parse(cls, table_dir: str, name: str) -> "_Write":
        number, kind, label = name.removeprefix(_WRITE_DIR_PREFIX).split("-", 2)
        return cls(f"{table_dir}/{name}", int(number), kind, unquote(label))


class Store:
    """Reads and writes the tables under ``root``.

    If ``base`` is given, its tables provide the initial data and are never copied or modified: appends add
    to their rows and replacements supersede them. Always reopen such a store with the same base.
    """

    def __init__(self, spark: SparkSession, root: str, base: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.base = base
        self._files = FileSystem(spark, root)
        self._base_files = FileSystem(spark, base or root)
        if base and not self._base_files.exists(base):
            raise FileNotFoundError(f"there is no folder {base}")
        # Committed writes are immutable, so their commit status and partition listings are cached.
        self._partitions: dict[_Write, dict[str, str]] = {}
        self._last_read: dict[str, list[_Write]] = {}

    @classmethod
    def scratch(cls, spark: SparkSession, base: str | None = None) -> "Store":
        """Create a store in the session's shared scratch directory."""
        return cls(spark, scratch_path(spark, "store"), base)

    def exists(self, table: Table) -> bool:
        """Return whether the table has a committed write or exists in the base."""
        return bool(self._writes(table)) or self._in_base(table)

    def has_write(self, table: Table, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return label in self.labels(table)

    def labels(self, table: Table) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return [write.label for write in self._writes(table)]

    def as_stored(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> Table:
        """Return ``table`` extended with any extra columns in its files, optionally limited to ``partitions``.

        Use this definition when rewriting the table so that those columns are preserved.
        """
        paths = [
            path
            for write in self._current(self._writes(table))
            for partition, path in (
                self._partitions[write] or {None: write.path}
            ).items()
            if partitions is None or partition in partitions
        ]
        if not paths:
            return table
        try:
            stored_dtypes = self.spark.read.parquet(
                *paths, mergeSchema=True, recursiveFileLookup=True
            ).dtypes
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return table
        extra_ddl = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in stored_dtypes
            if name not in table.schema.names
        )
        return table.extended(extra_ddl) if extra_ddl else table

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table, unaffected by later writes. A missing table yields no rows."""
        return self._scan(table)

    def read_range(
        self, table: Table, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read a time-partitioned table within inclusive bounds, pruning partitions outside them."""
        partitioning = table.partitioning
        in_range, in_partitions = F.lit(True), F.lit(True)
        for bound, compare in ((since, operator.ge), (until, operator.le)):
            if bound is not None:
                in_range &= compare(F.col(partitioning.source), bound)
                in_partitions &= compare(
                    F.col(partitioning.name), partitioning.label(F.lit(bound))
                )
        return self._scan(table, written=in_partitions & in_range, based=in_range)

    def read_partitions(self, table: Table, partitions: Collection[str]) -> DataFrame:
        """Read the rows in the given partitions."""
        partitioning = table.partitioning
        labels = list(partitions)
        return self._scan(
            table,
            written=F.col(partitioning.name).isin(labels),
            based=partitioning.value().isin(labels),
        )

    def read_around(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read the stored rows that may share a timestamp with ``rows``, using its time range in each partition."""
        partitioning = table.partitioning
        ts = F.col(partitioning.source)
        # Collect bounds as epoch microseconds: a local timestamp is ambiguous when daylight saving time ends.
        spans = (
            rows.groupBy(partitioning.value())
            .agg(F.min(F.unix_micros(ts)), F.max(F.unix_micros(ts)))
            .collect()
        )
        stored_df = self.read_partitions(
            table, [partition for partition, _, _ in spans]
        )
        bounds = sorted(bound for _, *span in spans for bound in span)
        step = 2 * math.ceil(len(spans) / _MAX_SPANS) or 1
        merged_spans = (
            bounds[start : start + step] for start in range(0, len(bounds), step)
        )
        predicates = (
            ts.between(*(F.timestamp_micros(F.lit(span[i])) for i in (0, -1)))
            for span in merged_spans
        )
        return stored_df.filter(reduce(operator.or_, predicates, F.lit(False)))

    def unseen_rows(self, table: Table, offset: int | None) -> tuple[DataFrame, int]:
        """Return the rows written after write number ``offset`` (all rows if None) and the offset to use next."""
        writes = self._writes(table)
        df = (
            self.read(table)
            if offset is None
            else self._load(table, [w.path for w in writes if w.number > offset])
        )
        return df.drop(_WRITE_COLUMN), max(
            (write.number for write in writes), default=0
        )

    def rows_written(self, table: Table, label: str) -> DataFrame:
        """Read the rows committed with this label. An unknown label yields no rows."""
        paths = [write.path for write in self._writes(table) if write.label == label]
        return self._load(table, paths).drop(_WRITE_COLUMN)

    def append(self, table: Table, rows: DataFrame, label: str = "") -> None:
        """Append rows atomically."""
        self._commit(table, rows, "append", label)

    def replace(self, table: Table, rows: DataFrame, label: str = "") -> None:
        """Overwrite the whole table with ``rows``, which may be derived from it.

        Raises:
            ConcurrentWriteError: if the table has changed since this store last read it. Also raised by
                ``replace_partitions`` and ``upsert``.
        """
        self._commit(
            table, rows, "replace", label, based_on=self._last_read.get(table.name)
        )

    def upsert(self, table: Table, rows: DataFrame, label: str = "") -> None:
        """Upsert ``rows``, which must be unique by key, without rewriting existing data.

        Upserts are merged on read with an anti-join, so the table is compacted once they exceed the rest of it
        in size. Amortised write amplification stays constant regardless of table size.
        """
        self._commit(
            table, rows, "upsert", label, based_on=self._last_read.get(table.name)
        )
        writes = self._current(self._writes(table))
        upsert_paths = [write.path for write in writes if write.kind == "upsert"]
        if upsert_paths and len(upsert_paths) % _UPSERTS_PER_REVIEW == 0:
            non_upsert_bytes = sum(
                self._files.size(write.path)
                for write in writes
                if write.kind != "upsert"
            )
            if writes[0].kind != "replace" and self._in_base(table):
                non_upsert_bytes += self._base_files.size(table_path(self.base, table))
            if sum(map(self._files.size, upsert_paths)) > non_upsert_bytes:
                self.consolidate(table)

    def replace_partitions(
        self,
        table: Table,
        partitions: Collection[str],
        rows: DataFrame,
        label: str = "",
    ) -> None:
        """Overwrite only the given partitions with ``rows``, which must all belong to them."""
        self._commit(
            table,
            rows,
            "patch",
            label,
            partitions,
            based_on=self._last_read.get(table.name),
        )

    def write(
        self, table: Table, rows: DataFrame, mode: WriteMode, label: str = ""
    ) -> None:
        """Write ``rows`` in append, replace or fail-if-exists mode. They must not be derived from the table."""
        if mode not in get_args(WriteMode):
            raise ValueError(f"unknown write mode {mode!r}")
        if (
            mode == "fail"
            and self.exists(table)
            and not (label and self.has_write(table, label))
        ):
            raise TableExistsError(f"{table.name} exists in {self.root}")
        self._commit(table, rows, "append" if mode == "append" else "replace", label)

    def create_if_missing(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(table):
            self.append(table, create_literal_df(self.spark, [], table.schema))

    def consolidate(self, table: Table) -> None:
        """Compact a table fragmented by many small writes, such as streaming micro-batches."""
        stored_table = self.as_stored(table)
        self.replace(stored_table, self.read(stored_table))

    def obsolete_paths(self, table: Table) -> list[str]:
        """Return the paths of fully superseded writes, for the platform's retention job to expire.

        Deleting a write also removes its idempotency label, so retain it for as long as its run may be retried.
        """
        writes = self._writes(table)
        live_paths = self._visible(writes)[0] + [
            write.path for write in self._current(writes) if write.kind == "upsert"
        ]
        return [
            write.path
            for write in writes
            if not any(f"{path}/".startswith(f"{write.path}/") for path in live_paths)
        ]

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def _in_base(self, table: Table) -> bool:
        return bool(self.base) and self._base_files.exists(table_path(self.base, table))

    def _attempts(self, table: Table) -> list[_Write]:
        table_dir = self._folder(table)
        return [
            _Write.parse(table_dir, name)
            for name in self._files.names(table_dir)
            if name.startswith(_WRITE_DIR_PREFIX)
        ]

    def _writes(self, table: Table) -> list[_Write]:
        attempts = self._attempts(table)
        for write in attempts:
            if write not in self._partitions and self._files.is_file(
                f"{write.path}/{_COMMIT_MARKER}"
            ):
                self._partitions[write] = _partition_paths(
                    write.path, self._files.names(write.path)
                )
        return [write for write in attempts if write in self._partitions]

    @staticmethod
    def _current(writes: list[_Write]) -> list[_Write]:
        """Return the writes from the latest ``replace`` onwards, or all writes if there is none."""
        return writes[
            max(
                (
                    index
                    for index, write in enumerate(writes)
                    if write.kind == "replace"
                ),
                default=0,
            ) :
        ]

    def _visible(self, writes: list[_Write]) -> tuple[list[str], set[str] | None]:
        """Return the paths with current rows and the overwritten base partitions (None if fully replaced)."""
        paths: list[str] = []
        overwritten: set[str] = set()
        for write in reversed(writes):
            if overwritten:
                paths += [
                    path
                    for partition, path in self._partitions[write].items()
                    if partition not in overwritten
                ]
            else:
                paths.append(write.path)
            if write.kind == "replace":
                return paths, None
            if write.kind == "patch":
                overwritten |= self._partitions[write].keys()
        return paths, overwritten

    def _load(
        self, table: Table, paths: list[str], condition: Column | None = None
    ) -> DataFrame:
        """Read ``paths``, tagging each row with its write's name. These names sort in write order."""
        if not paths:
            return create_literal_df(self.spark, [], table.schema).withColumn(
                _WRITE_COLUMN, F.lit("")
            )
        partition_cols = [table.partitioning.name] if table.partitioning else []
        schema = StructType(
            [
                *table.schema,
                *(
                    StructField(name, StringType())
                    for name in (_WRITE_COLUMN, *partition_cols)
                ),
            ]
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._folder(table))
            .parquet(*paths)
        )
        return _apply_filter(df, condition).drop(*partition_cols)

    def _scan(
        self, table: Table, written: Column | None = None, based: Column | None = None
    ) -> DataFrame:
        """Read the current rows, filtering this store's writes by ``written`` and the base table by ``based``."""
        writes = self._last_read[table.name] = self._writes(table)
        paths, overwritten = self._visible(writes)
        if overwritten is None or not self._in_base(table):
            df = self._load(table, paths, written)
        else:
            df = _apply_filter(read_table(self.spark, self.base, table), based)
            if not writes:
                return df
            if overwritten:
                df = df.filter(~table.partitioning.value().isin(sorted(overwritten)))
            df = df.withColumn(_WRITE_COLUMN, F.lit("")).unionByName(
                self._load(table, paths, written)
            )
        if upsert_paths := [
            write.path for write in self._current(writes) if write.kind == "upsert"
        ]:
            key = F.struct(*table.key)
            latest_df = (
                self._load(table, upsert_paths)
                .groupBy(key.alias("_key"))
                .agg(F.max(_WRITE_COLUMN).alias("_last"))
            )
            df = df.join(
                latest_df,
                (key == F.col("_key")) & (F.col(_WRITE_COLUMN) < F.col("_last")),
                "left_anti",
            )
        return df.drop(_WRITE_COLUMN)

    def _commit(
        self,
        table: Table,
        rows: DataFrame,
        kind: str,
        label: str,
        partitions: Collection[str] = (),
        based_on: list[_Write] | None = None,
    ) -> None:
        if label and self.has_write(table, label):
            return
        number = 1 + max((write.number for write in self._attempts(table)), default=0)
        path = f"{self._folder(table)}/{_WRITE_DIR_PREFIX}{number:08d}-{kind}-{quote(label or uuid.uuid4().hex, safe='')}"
        self._files.make_folder(path)
        _write_files(
            conform_to_schema(rows, table),
            table,
            path,
            sort_across_files=kind == "replace",
        )
        if kind == "patch" and (
            unexpected := _partition_paths(path, self._files.names(path)).keys()
            - set(partitions)
        ):
            raise ValueError(
                f"rows for {table.name} fall outside the replaced partitions: {sorted(unexpected)}"
            )
        # An empty partition still needs a directory so that it supersedes its previous rows.
        for partition in partitions:
            self._files.make_folder(f"{path}/{table.partitioning.name}={partition}")
        if kind != "append":
            self._refuse_lost_updates(table, path, based_on)
        if self._files.exists(f"{path}/{_COMMIT_MARKER}"):
            raise ConcurrentWriteError(
                f"{table.name} was rewritten while this write was under way"
            )
        self._files.touch(f"{path}/{_COMMIT_MARKER}")
        if kind != "append":
            self._last_read.pop(table.name, None)

    def _refuse_lost_updates(
        self, table: Table, path: str, based_on: list[_Write] | None
    ) -> None:
        """Prevent the write at ``path`` from superseding committed or in-flight writes that it has not read."""
        committed = self._writes(table)
        for attempt in self._attempts(table):
            if attempt.path < path and attempt not in committed:
                # Fence the earlier write: a directory at its marker path prevents it from ever committing.
                self._files.make_folder(f"{attempt.path}/{_COMMIT_MARKER}")
        # Writes that started after this one take precedence over it, so only earlier ones can be lost.
        if based_on is not None and any(
            write.path < path for write in set(self._writes(table)) - set(based_on)
        ):
            raise ConcurrentWriteError(f"{table.name} has changed since it was read")


def get_partition_labels(rows: DataFrame, table: Table) -> list[str]:
    """Return the sorted labels of the ``table`` partitions covering ``rows``: one per month, year or bucket."""
    return sorted(
        label
        for (label,) in rows.select(table.partitioning.value()).distinct().collect()
    )


def _partition_paths(write_dir: str, names: list[str]) -> dict[str, str]:
    """Map partition labels to their paths, given the entry names in a write directory."""
    return {
        unquote(name.partition("=")[2]): f"{write_dir}/{name}"
        for name in names
        if "=" in name
    }


def _apply_filter(rows: DataFrame, condition: Column | None) -> DataFrame:
    return rows if condition is None else rows.filter(condition)


def _write_files(
    rows: DataFrame, table: Table, path: str, sort_across_files: bool
) -> None:
    """Write Parquet files with the table's partitioning and sort order, splitting skewed partitions across tasks.

    Sorting across files requires a sampling pass, which is worthwhile for a full table but not for one load.
    """
    partitioning = table.partitioning
    partition_cols = [partitioning.name] if partitioning else []
    sort_cols = [
        F.desc(name[1:]) if name.startswith("-") else F.asc(name)
        for name in table.order
    ]
    if partitioning:
        rows = rows.withColumn(partitioning.name, partitioning.value())
    if sort_cols and sort_across_files:
        rows = range_partition_and_sort(rows, [*partition_cols, *sort_cols])
    elif partitioning:
        rows = rows.hint("rebalance", partitioning.name).sortWithinPartitions(
            *partition_cols, *sort_cols
        )
    rows.write.partitionBy(*partition_cols).parquet(
        path, mode="append", compression=COMPACT_CODEC
    )
