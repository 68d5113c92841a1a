"""Utilities for materializing intermediate results so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from foliomark.sources.filesystem import FileSystem

Result = TypeVar("Result")

# Parquet codec for full tables. Spark's default, Snappy, does not compress random ids.
COMPACT_CODEC = "zstd"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors share, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It gets a temporary folder of its
    own, which is removed when the process ends.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="foliomark-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` so that every downstream action sees the same data."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_parquet(
    rows: DataFrame, compression: str | None = None
) -> DataFrame:
    """Like ``materialize``, but write Parquet so Spark has accurate size statistics to plan a broadcast up front.

    The files are deleted when the application exits. ``compression`` defaults to the session's codec.
    """
    path = scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path, compression=compression)
    FileSystem(rows.sparkSession, path).remove_at_exit(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple outputs, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that a small step does not leave the cluster idle.

    All steps finish before the first failure, in argument order, is raised.
    """
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
