"""Apply functions to Arrow arrays on the executors in size-bounded slices."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SLICE_BYTES = 2 * 2**20


def apply_in_slices(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to ``column`` in slices of at most ``MAX_SLICE_BYTES``. An oversized value gets its own slice."""

    @F.arrow_udf(return_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, _iter_slices(batch))

    return apply(column)


def _iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    if values.nbytes <= MAX_SLICE_BYTES or len(values) == 1:
        yield values
    else:
        yield from _iter_slices(values[: len(values) // 2])
        yield from _iter_slices(values[len(values) // 2 :])
