"""Running totals, row numbers, lags and ranks that avoid moving a table or a large group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize

BLOCK_ROWS = 100_000


def with_exclusive_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount: Column, output_col: str
) -> DataFrame:
    """Add the sum of `amount` over all preceding rows in `order_by` order, which must have no ties.

    Rows are range-partitioned and summed per partition, so only one total per partition is collected. Range
    boundaries are sampled, so the partitioned data is materialized before it is used twice.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range_no", F.spark_partition_id())
    )
    totals = dict(partitioned_df.groupBy("range_no").agg(F.sum(amount)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    running_window = (
        Window.partitionBy("range_no")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    exclusive_total = (
        F.get(F.lit(list(offsets)), "range_no")
        + F.sum(amount).over(running_window)
        - amount
    )
    return partitioned_df.withColumn(output_col, exclusive_total).drop("range_no")


def with_row_number(
    df: DataFrame, group_col: str, sequence_col: str, output_col: str
) -> DataFrame:
    """Add a 1-based row number per group, ordered by `sequence_col`.

    `sequence_col` must be an integer that is unique within the group, but may have gaps. Blocks of sequence
    values are numbered independently and then offset, so a group of any size is distributed across tasks.
    """
    blocked_df = df.withColumn("_block", F.floor(F.col(sequence_col) / BLOCK_ROWS))
    block_offset = F.sum("count").over(
        Window.partitionBy(group_col).orderBy("_block")
    ) - F.col("count")
    offsets_df = (
        blocked_df.groupBy(group_col, "_block")
        .count()
        .select(group_col, "_block", block_offset.alias("_offset"))
    )
    block_row_number = F.row_number().over(
        Window.partitionBy(group_col, "_block").orderBy(sequence_col)
    )
    numbered_df = blocked_df.join(offsets_df, [group_col, "_block"]).withColumn(
        output_col, F.col("_offset") + block_row_number
    )
    return numbered_df.drop("_block", "_offset")


def with_lag(
    df: DataFrame,
    group_col: str,
    date_col: str,
    sequence_col: str,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the previous row's `value` per group, ordered by `date_col` and the unique integer `sequence_col`.

    `lag` runs within blocks of sequence values. A block's first row takes the last value of the previous block.
    """
    block_cols = [group_col, date_col, "_block"]
    blocked_df = df.withColumn("_block", F.floor(F.col(sequence_col) / BLOCK_ROWS))
    previous_block_value = F.lag("_last").over(
        Window.partitionBy(group_col).orderBy(date_col, "_block")
    )
    carryover_df = (
        blocked_df.groupBy(*block_cols)
        .agg(F.max_by(value, sequence_col).alias("_last"))
        .select(*block_cols, previous_block_value.alias("_carried"))
    )
    lag_in_block = F.lag(value).over(
        Window.partitionBy(*block_cols).orderBy(sequence_col)
    )
    lagged_df = blocked_df.join(carryover_df, block_cols).withColumn(
        output_col, F.coalesce(lag_in_block, "_carried")
    )
    return lagged_df.drop("_block", "_carried")


def with_rank(df: DataFrame, score: Column, output_col: str) -> DataFrame:
    """Add a rank: 1 plus the number of rows with a higher score. Ties are pre-aggregated and share a rank."""
    scored_df = materialize(df.withColumn("rank_score", score))
    score_counts_df = scored_df.groupBy("rank_score").count()
    ranks_df = with_exclusive_running_total(
        score_counts_df, [F.desc("rank_score")], F.col("count"), "above"
    )
    ranks_df = ranks_df.select("rank_score", (F.col("above") + 1).alias(output_col))
    return lookup(scored_df, ranks_df, "rank_score").drop("rank_score")
