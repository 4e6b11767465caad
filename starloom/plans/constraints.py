"""Enforce the fact table's primary key and six foreign keys, since Parquet does not enforce constraints."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import sum_columns
from starloom.operators.joins import lookup
from starloom.operators.upsert import FILE, PLACE, replace_rows, with_row_metadata
from starloom.plans.facts import fact_partition
from starloom.quality.audits import summarize_facts
from starloom.schema import DATE_COLUMNS, FACT_COLUMNS
from starloom.sources.scratch import ScratchSpace, materialize
from starloom.sources.warehouse import Warehouse
from starloom.staging.sales import DIMENSION_JOIN_KEYS
from starloom.star import get_calendar

log = logging.getLogger(__name__)

REMOVED_FACTS = "removed_facts"

_VERSION_KEYS = [dimension.key for dimension in DIMENSION_JOIN_KEYS]


def enforce_fact_constraints(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Move facts with a broken foreign key or a duplicate row ID to `removed_facts`, and return the remaining facts.

    Rows that share an ID and differ only in their version keys are deduplicated, keeping the one with the highest
    keys. If other columns differ, the rows conflict and are all removed. `stored_rows` is the row count for each
    ID before the repair.
    """
    warehouse = Warehouse.branch(spark, root, target)
    before_df = warehouse.read("fact_sales")
    duplicate_ids_df = materialize(
        before_df.groupBy("row_id")
        .agg(F.count("*").alias("stored_rows"))
        .where("stored_rows > 1")
    )
    with warehouse.transaction(), ScratchSpace(spark) as scratch:
        facts_df = _flag_broken_references(with_row_metadata(before_df), warehouse)
        violations_df = scratch.keep(
            lookup(facts_df, duplicate_ids_df, "row_id").where(
                "is_broken OR stored_rows > 1"
            )
        )
        classified_df = scratch.keep(_with_removal_reasons(violations_df)).select(
            *FACT_COLUMNS, "reason"
        )
        retained_df = classified_df.where("reason IS NULL").drop("reason")
        replace_rows(
            warehouse,
            "fact_sales",
            violations_df,
            retained_df,
            fact_partition(warehouse),
        )
        removed_facts = warehouse.write(
            REMOVED_FACTS, classified_df.dropna(subset="reason")
        )
        warehouse.append(REMOVED_FACTS, removed_facts)

    after_df = warehouse.read("fact_sales")
    for label, df in (("before", before_df), ("after", after_df)):
        log.info(
            "sales, %s the repair: %s", label, summarize_facts(df).first().asDict()
        )
    removal_summary_df = (
        removed_facts.read(spark)
        .groupBy("reason")
        .agg(F.count("*").alias("rows"), *sum_columns("revenue", "profit"))
    )
    log.info(
        "sales, taken out: %s", [row.asDict() for row in removal_summary_df.collect()]
    )
    return lookup(after_df, duplicate_ids_df, "row_id").fillna({"stored_rows": 1})


def _flag_broken_references(facts_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    missing_key_checks = [
        get_calendar(warehouse).day_of(f"{name}_key").isNull() for name in DATE_COLUMNS
    ]
    for dimension in DIMENSION_JOIN_KEYS:
        versions_df = dimension.versions(warehouse).select(
            dimension.key, F.lit(True).alias(f"has_{dimension.name}")
        )
        facts_df = lookup(facts_df, versions_df, dimension.key)
        missing_key_checks.append(F.isnull(f"has_{dimension.name}"))
    return facts_df.withColumn("is_broken", F.greatest(*missing_key_checks))


def _with_removal_reasons(violations_df: DataFrame) -> DataFrame:
    """Add the removal `reason`, null for retained rows. File path and row index break ties among exact duplicates."""
    line_values = F.struct(
        *(name for name in FACT_COLUMNS if name not in _VERSION_KEYS)
    )
    sort_key = F.struct(*_VERSION_KEYS, FILE, PLACE)
    groups = violations_df.where("NOT is_broken").groupBy("row_id")
    groups = groups.agg(
        (F.min(line_values) != F.max(line_values)).alias("conflicts"),
        F.max(sort_key).alias("best"),
    )
    reason = F.when(F.col("is_broken"), "broken_reference").when(
        F.col("conflicts"), "conflict"
    )
    return lookup(violations_df, groups, "row_id").withColumn(
        "reason", reason.when(sort_key != F.col("best"), "surplus")
    )
