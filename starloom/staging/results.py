"""Validate and deduplicate a batch, resolving each row ID to a single fact, a conflict, or a reject reason."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import with_columns_evaluated_once
from starloom.functions.text import concat_matching_names
from starloom.schema import LANDING_COLUMNS, MAX_LENGTH, MEASURES
from starloom.sources.warehouse import Warehouse
from starloom.staging.sales import (
    DimensionLookups,
    fact_columns,
    gaps,
    parse_error_flags,
    with_dimension_keys,
    with_parsed_columns,
)

READY = "ready"
CONFLICTING = "conflicting"
SET_ASIDE = "set_aside"

_ID_COLUMNS = ("row_id", "order_id")


def validate_sales(
    landing_df: DataFrame, warehouse: Warehouse, lookups: DimensionLookups | None = None
) -> DataFrame:
    """Add a `fact` struct to valid rows and a comma-separated `reason` listing all errors to invalid ones.

    Values are validated before the dimension lookups, so the joins shuffle the raw text only if the caller reads it.
    """
    error_conditions = {
        **{f"missing_{name}": F.col(name).isNull() for name in _ID_COLUMNS + MEASURES},
        **{
            f"too_long_{name}": F.length(F.trim(name)) > MAX_LENGTH[name]
            for name in _ID_COLUMNS
        },
        **{
            f"unreadable_{name}": condition
            for name, condition in parse_error_flags().items()
        },
    }
    validated_df = with_columns_evaluated_once(
        with_parsed_columns(landing_df),
        {"_faults": concat_matching_names(error_conditions)},
    )
    unmatched_reasons = (
        F.when(condition, f"unmatched_{name}") for name, condition in gaps().items()
    )
    return (
        with_dimension_keys(validated_df, warehouse, lookups)
        .withColumn(
            "reason",
            F.concat_ws(",", F.nullif("_faults", F.lit("")), *unmatched_reasons),
        )
        .drop("_faults")
        .withColumn("fact", F.when(F.col("reason") == "", F.struct(*fact_columns())))
    )


def has_reject_reason(reason: str) -> Column:
    """Return a predicate for rows whose reject reasons include `reason`, such as `unmatched_city`."""
    return F.find_in_set(F.lit(reason), F.col("reason")) > 0


def dedup_key_columns() -> list[Column]:
    """Return the key columns used to deduplicate landing rows."""
    return [F.trim("row_id").alias("row_id"), F.col("load_date")]


def settle(validated_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per `load_date` and row ID, plus one per distinct rejected row, each with an `outcome`.

    An ID conflicts if its minimum and maximum facts differ, or if a dimension member has multiple current versions.
    Both checks are simple aggregates, so a skewed ID is partially aggregated before the shuffle and the
    version combinations are never expanded into rows.
    """
    is_conflicting = (F.min("fact") != F.max("fact")) | (F.max("combinations") > 1)
    return validated_df.groupBy(
        *dedup_key_columns(), "reason", _rejected_row_struct()
    ).agg(*_result_columns(F.min("fact"), F.count("*"), is_conflicting))


def resolve_unique_rows(validated_df: DataFrame) -> DataFrame:
    """Resolve rows already unique on `dedup_key_columns` like `settle`, but with no `landed` column, sort or shuffle."""
    return validated_df.select(
        *dedup_key_columns(), "reason", *_unique_row_result_columns()
    )


def get_rejected_unique_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rejected rows of `resolve_unique_rows` with the `landed` column, without a sort or shuffle."""
    return validated_df.where(F.col("reason") != "").select(
        *dedup_key_columns(),
        "reason",
        _rejected_row_struct(),
        *_unique_row_result_columns(),
    )


def get_latest_facts(ready_df: DataFrame) -> DataFrame:
    """Return the fact with the latest load date for each row ID."""
    return (
        ready_df.groupBy("row_id")
        .agg(F.max_by("fact", "load_date").alias("fact"))
        .select("fact.*")
    )


def _rejected_row_struct() -> Column:
    return F.when(F.col("reason") != "", F.struct(*LANDING_COLUMNS)).alias("landed")


def _unique_row_result_columns() -> list[Column]:
    return _result_columns(
        F.col("fact"), F.lit(1).cast("bigint"), F.col("combinations") > 1
    )


def _result_columns(
    fact: Column, row_count: Column, is_conflicting: Column
) -> list[Column]:
    outcome = (
        F.when(F.col("reason") != "", SET_ASIDE)
        .when(is_conflicting, CONFLICTING)
        .otherwise(READY)
    )
    return [
        F.when(~is_conflicting, fact).alias("fact"),
        row_count.alias("source_rows"),
        outcome.alias("outcome"),
    ]
