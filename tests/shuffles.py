"""Helpers for measuring shuffle size in a local Spark session."""

import random
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path

from pyspark.sql import SparkSession


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            # Spark cleans up shuffle files from earlier jobs in the background.
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total size in bytes of the new shuffle files left on disk."""
    sizes_before = _get_shuffle_file_sizes(spark)
    action()
    return sum(
        size
        for path, size in _get_shuffle_file_sizes(spark).items()
        if path not in sizes_before
    )


def generate_incompressible_text(seed: int, length: int) -> str:
    """Generate random text that resists shuffle compression, so every copy adds to the measured size."""
    return random.Random(seed).randbytes(length // 2).hex()
