"""Operators on validity periods, from `eff_start_date` (inclusive) to `eff_end_date` (exclusive).

Periods are pre-aggregated by date. A member's window partition therefore holds at most one row per change
date, regardless of how many versions it has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.schema import END, START


def is_nonempty_period() -> Column:
    """Check whether a version was ever valid. A second change on the same day leaves a zero-length period."""
    return F.col(END) > F.col(START)


def is_valid_on(as_of_date: Column) -> Column:
    return (F.col(START) <= as_of_date) & (as_of_date < F.col(END))


def group_by_start_date(
    versions_df: DataFrame, member_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return, per member and start date, the count of non-empty `periods`, their latest end date and `aggregates`.

    `covered_until` is the latest end date among the member's periods that started earlier.
    """
    preceding_window = (
        Window.partitionBy(*member_cols)
        .orderBy(START)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end_date = F.when(is_nonempty_period(), F.col(END))
    daily_df = versions_df.groupBy(*member_cols, START).agg(
        F.count(end_date).alias("periods"), F.max(end_date).alias(END), *aggregates
    )
    return daily_df.withColumn("covered_until", F.max(END).over(preceding_window))


def merge_periods(
    versions_df: DataFrame, value_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Return each non-empty version with a `run` struct that merges overlapping or adjacent equal versions.

    The struct holds the highest key, earliest start date, latest end date, `is_current` and version count.
    """
    versions_df = versions_df.where(is_nonempty_period())
    daily_df = group_by_start_date(
        versions_df,
        value_cols,
        F.max(key_col).alias(key_col),
        F.max("is_current").alias("is_current"),
    )
    run_number = F.count_if(F.col(START) > F.col("covered_until")).over(
        Window.partitionBy(*value_cols).orderBy(START)
    )
    run_window = Window.partitionBy(*value_cols, "run_no")
    run = F.struct(
        F.max(key_col).over(run_window).alias(key_col),
        F.min(START).over(run_window).alias(START),
        F.max(END).over(run_window).alias(END),
        F.max("is_current").over(run_window).alias("is_current"),
        F.sum("periods").over(run_window).alias("merged_versions"),
    )
    runs_df = daily_df.withColumn("run_no", run_number).select(
        *value_cols, START, run.alias("run")
    )
    return lookup(versions_df, runs_df, [*value_cols, START], "inner")


def build_timeline(versions_df: DataFrame, member_col: str, key_col: str) -> DataFrame:
    """Split each member's history into disjoint periods, each with the highest key valid during it.

    A period that ends no later than one with the same start and a higher key is never selected, so it is
    pruned first. The rest are exploded over the member's numbered change dates. A history without overlaps
    therefore keeps one row per version.
    """
    longest_first_window = Window.partitionBy(member_col, START).orderBy(F.desc(END))
    periods_df = (
        versions_df.where(is_nonempty_period())
        .groupBy(member_col, START, END)
        .agg(F.max(key_col).alias(key_col))
        .withColumn("best_key", F.max(key_col).over(longest_first_window))
        .where(F.col(key_col) == F.col("best_key"))
    )
    exploded_df = (
        periods_df.withColumn("day", F.explode(F.array(START, END)))
        .withColumn(
            "day_no", F.dense_rank().over(Window.partitionBy(member_col).orderBy("day"))
        )
        .groupBy(member_col, key_col, START, END)
        .agg(F.min("day_no").alias("first_no"), F.max("day_no").alias("last_no"))
        .withColumn("day_no", F.explode(F.sequence("first_no", "last_no")))
    )
    is_start = F.col("day_no") == F.col("first_no")
    is_end = F.col("day_no") == F.col("last_no")
    changes_df = exploded_df.groupBy(member_col, "day_no").agg(
        F.max(F.when(is_start, F.col(START)).when(is_end, F.col(END))).alias(START),
        F.max(F.when(~is_end, F.col(key_col))).alias(key_col),
    )
    next_start_date = F.lead(START).over(
        Window.partitionBy(member_col).orderBy("day_no")
    )
    return changes_df.select(
        member_col, key_col, START, next_start_date.alias(END)
    ).where(F.col(key_col).isNotNull())


def lookup_keys_as_of(
    dates_df: DataFrame, versions_df: DataFrame, member_col: str, key_col: str
) -> DataFrame:
    """Return the highest valid key for each distinct member and `day`, omitting those with no valid version.

    This is an as-of join: lookup dates and period start dates are sorted together per member, and the latest
    period is forward-filled. Each date is compared with only that period, regardless of history length.
    """
    periods_df = build_timeline(versions_df, member_col, key_col).select(
        member_col, F.col(START).alias("day"), key_col, END
    )
    grouped_events = periods_df.unionByName(
        dates_df.select(member_col, "day"), allowMissingColumns=True
    ).groupBy(member_col, "day")
    period = F.when(F.isnotnull(key_col), F.struct(key_col, END))
    latest_period = F.last(period, ignorenulls=True).over(
        Window.partitionBy(member_col).orderBy("day")
    )
    return (
        grouped_events.agg(F.max(key_col).alias(key_col), F.max(END).alias(END))
        .select(member_col, "day", latest_period.alias("period"))
        .where(F.col("day") < F.col(f"period.{END}"))
        .select(member_col, "day", f"period.{key_col}")
    )
