"""Helpers for building small test corpora. All text is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    *(
        "identity",
        "row",
        "_copy",
        "fingerprint",
        "component",
        "size",
        "origin",
        "shard",
        "position",
        "block",
    ),
    *("label", "example", "score", "message", "depth", "original", "terms", "draw"),
)

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sha", "ol", "vé", "dor", "in", "pa", "qu")


def generate_text(seed: int, num_words: int = 80) -> str:
    """Generate deterministic sentences of synthetic words, with a few sentences per line."""
    rng, sentences = random.Random(seed), []
    while num_words > 0:
        length = min(num_words, rng.randint(4, 14))
        sentence = " ".join(
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        num_words -= length
    return "".join(sentences).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(2)
    )


def evaluate(
    spark: SparkSession, build_expr, values: list, data_type: str = "string"
) -> list:
    """Evaluate ``build_expr(column)`` for each value and return the results in input order."""
    df = spark.createDataFrame(
        list(enumerate(values)), f"place int, value {data_type}"
    ).coalesce(2)
    result_table = (
        df.select("place", build_expr(F.col("value")).alias("result"))
        .toArrow()
        .sort_by("place")
    )
    return result_table["result"].to_pylist()
