"""Pipeline health metrics computed from the check log and the run log."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomark.functions.dates import seconds_between, utc_date
from foliomark.functions.money import mean, zero_if_null
from foliomark.operators.ordered import (
    OrderedGroups,
    exact_median,
    running_sum,
    with_global_row_number,
)
from foliomark.settings import Settings


def filter_recent_checks(check_log: DataFrame, settings: Settings) -> DataFrame:
    """Return the check results from the last ``settings.quality_history_days`` days."""
    return check_log.filter(
        F.col("check_timestamp") >= settings.midnight(settings.quality_history_days)
    )


def average_quality(check_log: DataFrame, settings: Settings) -> DataFrame:
    """Compute the mean accuracy of all recent check results, or null if there are none."""
    return filter_recent_checks(check_log, settings).agg(
        mean("accuracy_percentage").alias("avg_quality")
    )


def quality_history(check_log: DataFrame, settings: Settings) -> DataFrame:
    """Return recent check results, labelled for display and ranked newest first."""
    passed = F.col("check_result")
    display_df = filter_recent_checks(check_log, settings).select(
        "id",
        "check_name",
        F.initcap(F.translate("check_name", "_", " ")).alias("check_title"),
        "table_name",
        F.when(passed, "Pass").when(~passed, "Fail").alias("result_label"),
        F.bround("accuracy_percentage", 1).cast("decimal(5,1)").alias("accuracy"),
        "total_records",
        "check_timestamp",
    )
    return with_global_row_number(
        display_df, "recency_rank", [F.desc("check_timestamp"), F.desc("id")]
    )


def get_latest_results(check_log: DataFrame, settings: Settings) -> DataFrame:
    """Return each check's latest result and mean accuracy within the recent history window."""
    result = F.struct(
        "check_timestamp", "check_result", "accuracy_percentage", "total_records"
    )
    return (
        filter_recent_checks(check_log, settings)
        .groupBy("check_name")
        .agg(
            F.max_by(result, F.struct("check_timestamp", "id")).alias("newest"),
            F.count("*").alias("result_count"),
            mean("accuracy_percentage").alias("avg_accuracy"),
        )
        .select("check_name", "newest.*", "result_count", "avg_accuracy")
    )


def quality_incidents(check_log: DataFrame) -> DataFrame:
    """Group consecutive failures of each check into incidents, with their recovery time.

    Uses gaps and islands: a failure streak and the pass that ends it share the same number of preceding passes.
    """
    passed = F.col("check_result")
    timestamp = F.col("check_timestamp")
    non_null_df = check_log.dropna(subset=["check_timestamp", "check_result"])
    results = non_null_df.select(
        "id", "check_name", passed, "accuracy_percentage", timestamp
    )
    return (
        OrderedGroups.of(results, ["check_name"], [timestamp, "id"])
        .with_running(passes=running_sum(passed.cast("int")))
        .to_frame()
        .groupBy(
            "check_name", (F.col("passes") - passed.cast("int")).alias("passes_before")
        )
        .agg(
            F.min_by("id", F.struct(timestamp, "id")).alias("first_id"),
            F.min(timestamp).alias("started_at"),
            F.max(F.when(~passed, timestamp)).alias("last_failed_at"),
            F.count_if(~passed).alias("failure_count"),
            F.min(F.when(~passed, F.col("accuracy_percentage"))).alias(
                "worst_accuracy"
            ),
            F.max(F.when(passed, timestamp)).alias("recovered_at"),
        )
        .filter(F.col("failure_count") > 0)
        .drop("passes_before")
    )


def run_health(
    attempts: DataFrame, settings: Settings, hung_after: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Aggregate final statuses, retries, hung attempts and median successful run duration by job, task and day."""
    attempt = F.struct("status", "start_time", "end_time", "records_processed")
    succeeded = F.col("status") == "SUCCESS"
    task_runs = (
        attempts.fillna({"task_id": "unknown"})
        .groupBy("dag_id", "run_id", "task_id")
        .agg(
            utc_date(F.min("start_time")).alias("run_date"),
            (F.count("*") - 1).alias("retries"),
            F.max_by(attempt, F.struct("start_time", "id")).alias("final"),
        )
        .select("*", "final.*")
        .withColumn(
            "seconds", F.when(succeeded, seconds_between("start_time", "end_time"))
        )
    )
    group_cols = ["dag_id", "task_id", "run_date"]
    is_hung = (F.col("status") == "RUNNING") & (
        F.col("start_time") < settings.as_of - hung_after
    )
    counts = task_runs.groupBy(group_cols).agg(
        F.count("*").alias("task_runs"),
        F.sum("retries").alias("retries"),
        F.count_if(succeeded).alias("succeeded"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(is_hung).alias("hung"),
        zero_if_null(F.sum(F.when(succeeded, F.col("records_processed")))).alias(
            "records_processed"
        ),
    )
    return counts.join(
        exact_median(task_runs, group_cols, "seconds", "median_seconds"),
        group_cols,
        "left",
    )
