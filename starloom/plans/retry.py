"""Reprocess the order lines quarantined by earlier loads."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import year_month
from starloom.functions.rows import sum_or_zero
from starloom.operators.joins import lookup
from starloom.operators.upsert import replace_rows, with_row_metadata
from starloom.plans.facts import FACT_LOADS, SET_ASIDE_SALES, merge_facts
from starloom.schema import LEDGER_TABLES
from starloom.sources.parquet import MetricValues
from starloom.sources.scratch import ScratchSpace, materialize
from starloom.sources.warehouse import Warehouse
from starloom.staging.results import CONFLICTING, READY, validate_sales, settle

log = logging.getLogger(__name__)

LOADED = "loaded"
SUPERSEDED = "superseded"
WAITING = "waiting"


def retry_set_aside_sales(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Load quarantined rows whose dimension lookups now succeed, unless their fact has been written since.

    A fact with an unknown load date is never overwritten. Returns all facts with their `load_date` and a `retried`
    flag. A row leaves the quarantine once its row id has a fact with the same or a later load date.
    """
    warehouse = Warehouse.branch(spark, root, target)
    with warehouse.transaction(), ScratchSpace(spark) as scratch:
        for table, schema in LEDGER_TABLES.items():
            warehouse.create(table, schema)
        validated_df = scratch.keep(
            validate_sales(warehouse.read(SET_ASIDE_SALES), warehouse)
        )
        resolved_df = scratch.keep(settle(validated_df.where("reason = ''")))
        upserts_df = materialize(
            _get_rows_to_upsert(warehouse, resolved_df.where(F.col("outcome") == READY))
        )
        merge_facts(warehouse, upserts_df.select("fact.*"))

        # A row id whose fact was missing may still have later load dates recorded.
        load_dates_df = upserts_df.select("row_id", "load_date")
        stale_df = lookup(
            with_row_metadata(warehouse.read(FACT_LOADS)),
            load_dates_df.toDF("row_id", "retried_on"),
            "row_id",
            "inner",
        )
        stale_df = scratch.keep(stale_df.where("load_date > retried_on"))
        replace_rows(
            warehouse,
            FACT_LOADS,
            stale_df,
            load_dates_df,
            year_month(F.col("load_date")),
        )
        log.info(
            "retry: %s",
            _update_quarantine(warehouse, validated_df, resolved_df, upserts_df),
        )

    facts_df = lookup(
        warehouse.read("fact_sales"), _get_last_write_dates(warehouse), "row_id"
    )
    facts_df = lookup(
        facts_df, upserts_df.select("row_id", F.lit(True).alias("retried")), "row_id"
    )
    return facts_df.withColumnRenamed("written_on", "load_date").fillna(
        {"retried": False}
    )


def _get_last_write_dates(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read(FACT_LOADS)
        .groupBy("row_id")
        .agg(F.max("load_date").alias("written_on"))
    )


def _get_existing_fact_ids(warehouse: Warehouse) -> DataFrame:
    """Return each fact row id with a `has_fact` flag and its last load date (`written_on`), if known."""
    ids_df = warehouse.read("fact_sales").select("row_id").distinct()
    return ids_df.join(_get_last_write_dates(warehouse), "row_id", "left").withColumn(
        "has_fact", F.lit(True)
    )


def _get_rows_to_upsert(warehouse: Warehouse, ready_df: DataFrame) -> DataFrame:
    """Return the latest record for each row id whose fact is missing or older than that record."""
    latest_df = (
        ready_df.groupBy("row_id")
        .agg(F.max(F.struct("load_date", "fact")).alias("own"))
        .select("row_id", "own.*")
    )
    return latest_df.join(_get_existing_fact_ids(warehouse), "row_id", "left").where(
        "has_fact IS NULL OR load_date > written_on"
    )


def _update_quarantine(
    warehouse: Warehouse,
    validated_df: DataFrame,
    resolved_df: DataFrame,
    upserts_df: DataFrame,
) -> MetricValues:
    """Keep only pending rows in the quarantine, refresh their reject reasons, and return row counts by status."""
    join_keys = ["row_id", "load_date"]
    entry = F.struct(*warehouse.stored(SET_ASIDE_SALES).schema.names).alias("entry")
    entries_df = validated_df.select(
        F.trim("row_id").alias("row_id"), "load_date", entry
    )
    outcomes_df = resolved_df.join(
        upserts_df.select(*join_keys, F.lit(True).alias("is_due")), join_keys, "left"
    )
    entries_df = lookup(
        entries_df, outcomes_df.select(*join_keys, "outcome", "is_due"), join_keys
    )
    entries_df = lookup(entries_df, _get_existing_fact_ids(warehouse), "row_id")

    is_valid = F.col("entry.reason") == ""
    status = F.when(is_valid & F.col("is_due"), LOADED).when(
        F.col("written_on") >= F.col("load_date"), SUPERSEDED
    )
    reason = F.when(~is_valid, F.col("entry.reason")).when(
        F.col("outcome") == CONFLICTING, CONFLICTING
    )
    entry = F.col("entry").withField("reason", reason.otherwise("undated_fact"))
    entries_df = entries_df.withColumns(
        {"entry": entry, "_fate": status.otherwise(WAITING)}
    )
    metric_exprs = {
        f"{name}_rows": sum_or_zero(
            F.when(F.col("_fate") == name, F.coalesce("source_rows", F.lit(1)))
        )
        for name in (LOADED, SUPERSEDED, WAITING)
    }
    written = warehouse.write(
        SET_ASIDE_SALES,
        entries_df.select("entry.*", "_fate"),
        metric_exprs,
        F.col("_fate"),
    )
    warehouse.discard(written.parts(LOADED, SUPERSEDED).paths)
    warehouse.replace(SET_ASIDE_SALES, written.parts(WAITING))
    return written.figures
