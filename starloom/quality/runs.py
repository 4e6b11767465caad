"""Reports on past load runs, based on the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.sources.audit import FAILED, OK, read_run_log
from starloom.sources.warehouse import Warehouse


def summarize_runs(run_log_df: DataFrame) -> DataFrame:
    """Return each run's step counts, elapsed time and exit code, after deduplicating log entries."""
    steps_df = run_log_df.select(
        "run_id", "mart", "step_name", "status", "started_at", "elapsed_s"
    ).distinct()
    is_failed = F.col("status") == FAILED
    first_step = F.min(F.struct("started_at", "step_name"))["step_name"]
    failed_steps = F.array_join(
        F.sort_array(F.collect_list(F.when(is_failed, F.col("step_name")))), ", "
    )
    return steps_df.groupBy("run_id", "mart").agg(
        F.count("*").alias("steps"),
        F.count_if(~is_failed).alias("passed"),
        F.count_if(is_failed).alias("failed"),
        F.sum("elapsed_s").alias("elapsed_s"),
        first_step.alias("first_step"),
        (first_step != "extract").alias("resumed"),
        F.when(F.bool_or(is_failed), failed_steps).alias("failed_steps"),
        F.bool_or(is_failed).cast("int").alias("exit_code"),
    )


def run_log_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summarize every recorded load run."""
    return summarize_runs(read_run_log(Warehouse(spark, root)))


def run_resume_points(spark: SparkSession, root: str) -> DataFrame:
    """Return each mart's latest run, the step to resume from if it failed, and the consecutive failure count."""
    failure = F.when(
        F.col("status") == FAILED, F.struct("started_at", "step_name", "error_text")
    )
    runs_df = (
        read_run_log(Warehouse(spark, root))
        .groupBy("mart", "run_id")
        .agg(F.min("started_at").alias("started_at"), F.min(failure).alias("failure"))
        .select("mart", F.struct("started_at", "run_id", "failure").alias("run"))
    )
    successful_run = F.when(F.col("run.failure").isNull(), F.col("run"))
    last_success_df = runs_df.groupBy("mart").agg(
        F.max(successful_run).alias("last_good")
    )
    is_after_last_success = F.col("last_good").isNull() | (
        F.col("run") > F.col("last_good")
    )
    latest_run = F.max("run")
    return (
        lookup(runs_df, last_success_df, "mart")
        .groupBy("mart")
        .agg(
            latest_run["run_id"].alias("last_run_id"),
            latest_run["failure"]["step_name"].alias("resume_from"),
            latest_run["failure"]["error_text"].alias("error_text"),
            F.max("last_good.run_id").alias("last_good_run_id"),
            F.count_if(is_after_last_success).alias("failures_in_a_row"),
        )
    )


def slow_load_steps(spark: SparkSession, root: str, factor: float = 10.0) -> DataFrame:
    """Find successful steps that took more than `factor` times the baseline duration for that step and mart.

    The baseline is the geometric mean, which limits the influence of slow outliers.
    """
    step_keys = ["mart", "step_name"]
    successful_df = read_run_log(Warehouse(spark, root)).where(F.col("status") == OK)
    steps_df = successful_df.select("run_id", *step_keys, "elapsed_s").distinct()
    baseline_df = steps_df.groupBy(*step_keys).agg(
        F.exp(F.avg(F.ln("elapsed_s"))).alias("usual_s")
    )
    return lookup(
        steps_df,
        baseline_df,
        step_keys,
        "inner",
        F.col("elapsed_s") > factor * F.col("usual_s"),
    )
