"""Helpers for building rows and combining DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def named(columns: Mapping[str, Any]) -> list[Column]:
    """Alias each column or literal to its key in the mapping."""
    return [F.lit(value).alias(name) for name, value in columns.items()]


def record(**fields: Any) -> Column:
    """Build a struct from the given columns or literals."""
    return F.struct(*named(fields))


def fingerprint(column_names: Sequence[str]) -> list[Column]:
    """Compute a 128-bit row hash as two columns. Null flags are included because Spark's hashes skip nulls."""
    hash_inputs = [*column_names, *map(F.isnull, column_names)]
    return named(
        {
            "high": F.xxhash64(F.lit(1), *hash_inputs),
            "low": F.xxhash64(F.lit(2), *hash_inputs),
        }
    )


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated only once per row.

    Spark inlines a regular column's expression wherever a downstream filter references it, but does not inline
    generator output.
    """
    return df.select("*", explode_records([record(**columns)]))


def explode_records(records: Iterable[Column]) -> Column:
    """Explode each input row into one row per struct, so that multiple checks share a single scan."""
    return F.inline(F.array(*records))


def explode_matching_records(cases: Iterable[tuple[Column, Column]]) -> Column:
    """Explode each input row into one row per (condition, struct) pair whose condition is true."""
    return F.inline(
        F.array_compact(
            F.array(*(F.when(condition, struct) for condition, struct in cases))
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame as a query plan literal, so no Python worker is needed. Missing fields are null."""
    records = F.from_json(
        F.lit(json.dumps(list(rows), default=str)),
        ArrayType(schema),
        {"mode": "FAILFAST"},
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it can be eliminated."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .where(F.lit(False))
    )


def with_empty_groups(
    df: DataFrame, group_col: str, group_names: Iterable[str]
) -> DataFrame:
    """Add one otherwise-null row per group name, so that grouping by `group_col` includes empty groups."""
    groups_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(group_names))).alias(group_col)
    )
    return df.unionByName(groups_df, allowMissingColumns=True)


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_columns(*column_names: str) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(name).alias(name) for name in column_names]
