"""Shared streaming utilities: file sources, exactly-once micro-batch processing, and historical replay."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from foliomark.catalog import Table
from foliomark.operators.keyed import (
    filter_new_keys,
    find_candidate_matches,
    split_potential_duplicates,
)
from foliomark.plans.run import Run
from foliomark.settings import Settings
from foliomark.sources.filesystem import FileSystem
from foliomark.sources.store import Store
from foliomark.workspace import (
    COMPACT_CODEC,
    cached,
    materialize_as_parquet,
    scratch_path,
)


def read_file_stream(
    spark: SparkSession, source_dir: str, table: Table, max_files_per_batch: int = 1_000
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` and its subdirectories using the table's declared schema."""
    reader = spark.readStream.schema(table.supplied_schema)
    return reader.option("maxFilesPerTrigger", max_files_per_batch).parquet(
        source_dir, recursiveFileLookup=True
    )


def build_foreach_batch_writer(
    stream: DataFrame,
    store: Store,
    settings: Settings,
    name: str,
    process_batch: Callable[[Run, DataFrame], None],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with a separate ``Run`` for each non-empty micro-batch.

    On restart, Spark retries the unfinished batch with the same query and batch ids. The run id is
    derived from them, so the store skips any of the batch's writes that were already committed.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with cached(batch):
            # count() consumes every partition, which a stateful query requires to commit its state.
            if batch.count():
                process_batch(
                    Run(store, settings.for_next_batch(), f"{query_id}.{batch_id}"),
                    batch,
                )

    checkpoint = f"{store.root}/_checkpoints/{name}"
    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        handle_batch
    )


def append_deduplicated(run: Run, table: Table, rows: DataFrame, key: str) -> DataFrame:
    """Append and return the distinct rows whose ``key`` is not already in the table.

    Rows with the same key are assumed to be exact duplicates, so only the time range of ``rows`` is scanned.
    """
    label = run.label("append_unseen")
    new_rows = filter_new_keys(
        rows.distinct(), run.store.read_around(table, rows), [key]
    )
    run.store.append(table, new_rows, label)
    return run.store.rows_written(table, label)


def deduplicate_across_batches(
    run: Run, state_table: Table, rows: DataFrame
) -> DataFrame:
    """Return the distinct rows whose key did not appear in an earlier micro-batch.

    ``state_table`` stores only keys and timestamps. The stream owns it, so maintenance of other tables cannot drop keys.
    Only potential duplicates, within the batch or against earlier batches, are shuffled.
    """
    (key,), store, label = state_table.key, run.store, run.label("append_unseen")
    rows = rows.dropna(subset=key)
    if store.has_write(state_table, label):
        return rows.distinct().join(
            store.rows_written(state_table, label), key, "left_semi"
        )
    seen_keys = materialize_as_parquet(
        find_candidate_matches(store.read_around(state_table, rows), rows, [key]),
        COMPACT_CODEC,
    )
    unique_rows, potential_duplicates = split_potential_duplicates(
        rows, [[key]], seen_keys
    )
    new_rows = unique_rows.unionByName(
        materialize_as_parquet(
            potential_duplicates.distinct().join(seen_keys, key, "left_anti"),
            COMPACT_CODEC,
        )
    )
    store.append(state_table, new_rows, label)
    return new_rows


def replay(
    history: DataFrame,
    table: Table,
    arrival_order: Column,
    job: Callable[[DataFrame], DataStreamWriter],
    num_chunks: int = 3,
) -> None:
    """Backfill a streaming job from ``history``, split into roughly equal chunks by the numeric ``arrival_order``.

    The job is started once per chunk and stops after processing the available data, like a scheduled run.
    """
    spark = history.sparkSession
    replay_dir = scratch_path(history.sparkSession, "replay")
    quantiles = [index / num_chunks for index in range(1, num_chunks)]
    boundaries = (
        history.agg(F.percentile_approx(arrival_order, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    chunk_id = sum(
        ((arrival_order > boundary).cast("int") for boundary in boundaries or []),
        F.lit(0),
    )
    writer = history.withColumn("delivery", chunk_id).write.partitionBy("delivery")
    writer.parquet(f"{replay_dir}/waiting", compression=COMPACT_CODEC)
    fs = FileSystem(spark, replay_dir)
    landing_dir = f"{replay_dir}/landing"
    fs.make_folder(landing_dir)
    fs.remove_at_exit(replay_dir)
    for index in range(num_chunks):
        if fs.exists(staged_dir := f"{replay_dir}/waiting/delivery={index}"):
            fs.rename(staged_dir, f"{landing_dir}/{index}")
        job(read_file_stream(spark, landing_dir, table)).trigger(
            availableNow=True
        ).start().awaitTermination()
