"""Repartitioning helpers that increase parallelism for steps far more expensive than their input size suggests."""

import math

from pyspark.sql import Column, DataFrame

# Aggregating this many narrow rows takes a few tens of MB.
ROWS_PER_TASK = 250_000


def spread(rows: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions before a step that multiplies the row count.

    Adaptive query execution sizes partitions by their input and would give such a step far too few tasks.
    """
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *partition_cols)


def repartition_by_row_count(
    rows: DataFrame, count: int, *partition_cols: Column | str
) -> DataFrame:
    """Hash-partition `count` rows at about `ROWS_PER_TASK` each, before a step that holds nearly all in memory.

    Larger inputs then produce more partitions rather than larger ones. Input that fits one task is not shuffled.
    """
    if count <= ROWS_PER_TASK:
        return rows
    num_partitions = max(
        math.ceil(count / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return rows.repartition(num_partitions, *partition_cols)
