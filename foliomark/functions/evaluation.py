"""Expressions that reduce the cost of building and optimizing query plans."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_inlining(expr: Column) -> Column:
    """Wrap ``expr`` for ``withColumn`` so the optimizer cannot inline it into downstream filters and joins."""
    return F.explode(F.array(expr))


def literal_array(values: list, element_type: str) -> Column:
    """Build a numeric array from a single literal, avoiding the JVM call that ``lit`` makes for each element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
