"""Prepare training tokens from raw documents: filter by quality, drop near duplicates, pseudonymise, mix and encode."""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from foliomark import build_session
from foliomark.llm import queries
from foliomark.sources.filesystem import FileSystem
from foliomark.workspace import scratch_path

STAGES = [
    ("quality", queries.keep_good_quality),
    ("near_dedup", queries.keep_one_per_group),
    ("pii", queries.replace_personal_data),
    ("mix", queries.mix_sources),
    ("bpe", queries.tokenise),
]

# Use a custom marker because Spark's _SUCCESS file may be disabled on the cluster.
_COMPLETION_MARKER = "_FINISHED"


def find_completed_output(spark: SparkSession, folder: str, stage: str) -> str | None:
    """Return the path of a stage's completed output under ``folder``, or None if there is none."""
    fs = FileSystem(spark, folder)
    attempt_paths = (
        f"{folder}/{stage}/{name}" for name in fs.names(f"{folder}/{stage}")
    )
    return next(
        (path for path in attempt_paths if fs.exists(f"{path}/{_COMPLETION_MARKER}")),
        None,
    )


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir``, checkpointing each stage to Parquet.

    Output is written to ``folder``, which defaults to a new shared scratch directory. Passing the folder of an
    interrupted run resumes after its last completed stage, so use a new folder when the input or pseudonymisation
    key changes. Existing output is never overwritten.
    """
    docs_df = queries.read_table(spark, sf_dir, "documents")
    folder = folder or scratch_path(spark, "corpus")
    for name, stage in STAGES:
        output_path = find_completed_output(spark, folder, name)
        if output_path is None:
            output_path = f"{folder}/{name}/{uuid.uuid4().hex}"
            stage(spark, docs_df, sf_dir).write.parquet(output_path)
            FileSystem(spark, folder).touch(f"{output_path}/{_COMPLETION_MARKER}")
        docs_df = spark.read.parquet(output_path)
    return docs_df


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the folder for the stages' results; repeat it to resume",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    if not spark.conf.get(queries.PSEUDONYM_KEY_SETTING, ""):
        parser.error(f"set {queries.PSEUDONYM_KEY_SETTING} in Spark's configuration")
    run(spark, args.input, args.output)
    for name, _ in STAGES:
        output_path = find_completed_output(spark, args.output, name)
        print(name, spark.read.parquet(output_path).count(), output_path, sep="\t")


if __name__ == "__main__":
    main()
