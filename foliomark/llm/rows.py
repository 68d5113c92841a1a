"""Helpers for processing documents by a compact key and joining the full rows back afterwards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def document_key(*content_cols: str) -> Column:
    """Build a compact key from the id and a content hash, to distinguish documents even with null or duplicate ids."""
    return F.struct(
        "doc_id",
        F.xxhash64(*content_cols, *map(F.isnull, content_cols)).alias("content"),
    )


def join_document_rows(
    docs: DataFrame, results: DataFrame, *content_cols: str
) -> DataFrame:
    """Join ``results`` to ``docs`` on ``document_key(*content_cols)``, adding each document as the struct ``row``.

    Documents that share a key are deduplicated deterministically. Texts are shuffled once.
    """
    # The join reuses the window's shuffle only if the key has exactly the same type on both sides.
    join_key = document_key(*content_cols).cast(results.schema["identity"].dataType)
    keyed_docs = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields(*content_cols))
    row_number = F.row_number().over(Window.partitionBy("identity").orderBy(tiebreaker))
    return (
        keyed_docs.withColumn("_copy", row_number)
        .filter("_copy = 1")
        .drop("_copy")
        .join(results, "identity")
    )
