"""Extract dimension members from landing rows and validate them.

All dimensions share one member schema: `dim_name`, `natural_key`, `member_name` if the natural key is
an ID, and `parent_name` if the dimension has a parent.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.rows import named, union_all
from starloom.operators.joins import lookup
from starloom.schema import MAX_LENGTH
from starloom.sources.warehouse import Warehouse
from starloom.star import Dimension

SKIPPED_COLUMNS = (
    "load_date",
    "dim_name",
    "natural_key",
    "member_name",
    "parent_name",
    "source_rows",
    "reason",
)


def extract_member_records(landing_df: DataFrame, *dimensions: Dimension) -> DataFrame:
    """Return distinct, trimmed member records with their `source_rows` count, per `load_date` if present.

    `identified` is false when the dimension's required source column is null. Each dimension reads only
    its own columns and deduplicates them before a single shared shuffle.
    """
    group_columns = ["load_date"] if "load_date" in landing_df.columns else []
    members_df = union_all(
        landing_df.select(*group_columns, *_member_columns(dimension))
        for dimension in dimensions
    )
    return members_df.groupBy(*members_df.columns).agg(
        F.count("*").alias("source_rows")
    )


def extract_distinct_members(
    landing_df: DataFrame, *dimensions: Dimension
) -> DataFrame:
    """Return the distinct member records whose required source column is not null."""
    return (
        extract_member_records(landing_df, *dimensions)
        .where("identified")
        .drop("identified")
    )


def constraint_violation_reason(dimension: Dimension) -> Column:
    """Return the reason a member record violates the dimension's column constraints, or null if it is valid."""
    reason = F.when(~F.col("identified"), "unidentified")
    is_too_long = (
        F.length("natural_key")
        > MAX_LENGTH[dimension.id_column or dimension.name_source]
    )
    if dimension.id_column:
        reason = reason.when(F.col("member_name").isNull(), "missing_name")
        is_too_long |= F.length("member_name") > MAX_LENGTH[dimension.name_source]
    return reason.when(is_too_long, "too_long")


def staged_members(
    warehouse: Warehouse,
    landing_df: DataFrame,
    dimension: Dimension,
    as_of: Sequence[date] = (),
) -> DataFrame:
    """Join member records to all current parents matching `parent_name`, adding a `reason` to invalid rows.

    Orphans are retained with a null `parent_key`. `newest_parent` is true for exactly one row per member record.
    With `as_of`, each record is joined to the parents that were current after its own load date.
    """
    parent = dimension.parent
    members_df = extract_member_records(landing_df, dimension)
    join_keys = ["parent_name", "load_date"] if as_of else ["parent_name"]
    parents_df = (
        parent.current(warehouse, as_of)
        .withColumnsRenamed(
            {parent.name_column: "parent_name", parent.key: "parent_key"}
        )
        .select(
            *join_keys,
            "parent_key",
            F.max("parent_key")
            .over(Window.partitionBy(*join_keys))
            .alias("newest_key"),
        )
    )
    orphan_reason = F.when(F.col("parent_key").isNull(), "unknown_parent")
    return lookup(members_df, parents_df, join_keys).select(
        *members_df.columns,
        "parent_key",
        F.col("parent_key").eqNullSafe(F.col("newest_key")).alias("newest_parent"),
        F.coalesce(constraint_violation_reason(dimension), orphan_reason).alias(
            "reason"
        ),
    )


def to_dimension_candidates(members_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Rename the staged member columns to match the dimension's schema."""
    column_mapping = {
        "natural_key": dimension.natural_key,
        "parent_key": dimension.parent.key,
    }
    if dimension.id_column:
        column_mapping["member_name"] = dimension.name_column
    return members_df.withColumnsRenamed(column_mapping)


def _member_columns(dimension: Dimension) -> list[Column]:
    member_name = F.trim(dimension.name_source)
    null_string = F.lit(None).cast("string")
    return named(
        {
            "dim_name": dimension.name,
            "natural_key": (
                F.trim(dimension.id_column) if dimension.id_column else member_name
            ),
            "member_name": member_name if dimension.id_column else null_string,
            "parent_name": (
                F.trim(dimension.parent.name_source)
                if dimension.parent
                else null_string
            ),
            "identified": F.col(dimension.required_source).isNotNull(),
        }
    )
