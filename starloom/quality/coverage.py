"""Dry-run checks of the fact load against the landing table. No table is written."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import year_month_from_key
from starloom.functions.rows import (
    explode_records,
    record,
    sum_or_zero,
    union_all,
    with_empty_groups,
)
from starloom.functions.text import parse_date
from starloom.operators.joins import lookup
from starloom.operators.sieve import build_duplicate_bloom_filter, with_bloom_match
from starloom.schema import DATE_COLUMNS, FACT_COLUMNS
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.staging.results import (
    READY,
    dedup_key_columns,
    validate_sales,
    settle,
    resolve_unique_rows,
)
from starloom.staging.sales import DIMENSION_JOIN_KEYS, source_rows, with_dimension_keys
from starloom.star import get_calendar

# Non-derived fact columns used for change detection. The order date comes first so that the min and max
# structs also give the earliest and latest order month.
_COMPARED = (
    "order_date_key",
    *(
        name
        for name in FACT_COLUMNS
        if name not in ("row_id", "order_date_key", "discount_amount", "revenue")
    ),
)


def fact_dimension_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Count landing rows with no matching dimension row for each of the fact table's six foreign keys.

    The checks are independent and a row may fail several. Rows are aggregated by join key first, so only
    distinct values are looked up.
    """
    warehouse = Warehouse(spark, root)
    landing_df = source_rows(warehouse.read("raw_sales"))
    checks = {
        dimension.name: columns for dimension, columns in DIMENSION_JOIN_KEYS.items()
    } | {c: [c] for c in DATE_COLUMNS}

    def select_join_keys(
        df: DataFrame, check: str, key_columns: Iterable[Column | str]
    ) -> DataFrame:
        return df.select(
            F.lit(check).alias("check_name"), F.array(*key_columns).alias("value")
        )

    source_keys_df = union_all(
        select_join_keys(landing_df, check, map(F.trim, columns))
        for check, columns in checks.items()
    )
    dimension_keys_df = union_all(
        select_join_keys(
            dimension.current(warehouse).dropna(subset=list(join_keys.values())),
            dimension.name,
            join_keys.values(),
        )
        for dimension, join_keys in DIMENSION_JOIN_KEYS.items()
    )
    key_counts_df = (
        source_keys_df.withColumn("held", F.lit(False))
        .unionByName(dimension_keys_df.withColumn("held", F.lit(True)))
        .groupBy("check_name", "value")
        .agg(F.count_if(~F.col("held")).alias("rows"), F.bool_or("held").alias("held"))
    )
    in_calendar = (
        get_calendar(warehouse).covers(parse_date(F.col("value")[0])).eqNullSafe(True)
    )
    has_match = F.when(F.col("check_name").isin(*DATE_COLUMNS), in_calendar).otherwise(
        F.col("held")
    )
    return (
        with_empty_groups(key_counts_df, "check_name", checks)
        .groupBy("check_name")
        .agg(
            sum_or_zero("rows").alias("source_rows"),
            sum_or_zero(F.when(~has_match, F.col("rows"))).alias("gap_rows"),
        )
    )


def fact_staging_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reconcile source and staged row counts.

    Unmatched and multiplied rows are counted separately, as join fan-out can mask dropped rows in the totals.
    """
    warehouse = Warehouse(spark, root)
    combinations = F.col("combinations")
    return with_dimension_keys(source_rows(warehouse.read("raw_sales")), warehouse).agg(
        F.count("*").alias("source_rows"),
        sum_or_zero(combinations).alias("staged_rows"),
        (F.count("*") - sum_or_zero(combinations)).alias("dropped_rows"),
        F.count_if(combinations == 0).alias("unresolved_rows"),
        F.count_if(combinations > 1).alias("multiplied_rows"),
    )


def reconcile_landing(spark: SparkSession, root: str) -> DataFrame:
    """Count all landing rows by outcome: ready, duplicate of a ready row, conflicting, or rejected with a reason."""
    warehouse = Warehouse(spark, root)
    landing_df = warehouse.read("raw_sales").withColumn(
        "load_date", F.lit(None).cast("date")
    )
    bloom_filter = build_duplicate_bloom_filter(landing_df.select(*dedup_key_columns()))
    validated_df = validate_sales(
        with_bloom_match(landing_df, "_repeats", bloom_filter, dedup_key_columns()),
        warehouse,
    )
    unique_df = resolve_unique_rows(validated_df.where("NOT _repeats"))
    resolved_df = (
        settle(validated_df.where("_repeats")).drop("landed").unionByName(unique_df)
    )
    outcome = F.col("outcome")
    row_count = F.col("source_rows")
    duplicate_count = F.when(outcome == READY, row_count - 1).otherwise(0)
    outcome_counts = explode_records(
        [
            record(fate=outcome, rows=row_count - duplicate_count),
            record(fate="repeated", rows=duplicate_count),
        ]
    )
    return (
        resolved_df.select(
            outcome_counts, F.nullif("reason", F.lit("")).alias("reason")
        )
        .where("rows > 0")
        .groupBy("fate", "reason")
        .agg(F.sum("rows").alias("landed_rows"))
    )


def fact_merge_actions(spark: SparkSession, root: str) -> DataFrame:
    """Return the upsert action for each loadable row id: insert, update, unchanged or conflict.

    Both sides are aggregated to one row per id before the join, so duplicate ids cause no fan-out.
    """
    warehouse = Warehouse(spark, root)
    comparison_struct = F.struct(*_COMPARED)
    incoming_df = materialize(
        validate_sales(warehouse.read("raw_sales"), warehouse)
        .select(F.inline(F.array_compact(F.array("fact"))), "combinations")
        .select("row_id", *_COMPARED, "combinations")
        .distinct()
        .groupBy("row_id")
        .agg(
            F.sum("combinations").alias("results"),
            F.first(comparison_struct).alias("result"),
        )
    )
    existing_df = (
        lookup(
            warehouse.read("fact_sales"), incoming_df.select("row_id"), "row_id", "semi"
        )
        .groupBy("row_id")
        .agg(
            F.count("*").alias("copies"),
            F.min(comparison_struct).alias("least"),
            F.max(comparison_struct).alias("greatest"),
        )
    )
    action = (
        F.when(F.col("results") > 1, "conflict")
        .when(F.col("copies").isNull(), "insert")
        .when(
            (F.col("least") == F.col("result"))
            & (F.col("greatest") == F.col("result")),
            "unchanged",
        )
        .otherwise("update")
    )
    new_month, min_month, max_month = (
        year_month_from_key(f"{name}.order_date_key")
        for name in ("result", "least", "greatest")
    )
    return incoming_df.join(existing_df, "row_id", "left").select(
        "row_id",
        "results",
        F.coalesce("copies", F.lit(0)).alias("stored_rows"),
        action.alias("merge_action"),
        (
            (action == "update")
            & ~(new_month.eqNullSafe(min_month) & new_month.eqNullSafe(max_month))
        ).alias("moves_month"),
    )
