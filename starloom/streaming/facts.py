"""Upsert a stream of order lines and corrections into the sales fact table.

For each row id, the latest load date without conflicting rows is used. Late-arriving rows can conflict with an
already merged result, so all source rows and results are retained, along with a snapshot of the fact table
from before the stream started. From its first run, the stream must be the only writer of its row ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.upsert import replace_rows, with_row_metadata
from starloom.plans.facts import (
    CONFLICTING_SALES,
    to_source_records,
    fact_partition,
    keep_ledgers,
    merge_facts,
    stage_facts,
    get_staged_ids,
)
from starloom.sources.parquet import part_name
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from starloom.staging.results import CONFLICTING, READY
from starloom.streaming.sink import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    run_foreach_batch,
)
from starloom.streaming.state import hash_bucket

DELIVERED_TABLE = "delivered_facts"
ORIGINAL_TABLE = "fact_sales_before_stream"

_DEDUP_KEY = ["load_date", "row_id"]


def stream_fact_upsert(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert incoming feed batches into the fact table, resolving keys against the stored dimensions."""
    warehouse = Warehouse.branch(spark, root, target)
    if ORIGINAL_TABLE not in warehouse.tables():
        warehouse.replace(ORIGINAL_TABLE, warehouse.stored("fact_sales"))
    return run_foreach_batch(
        warehouse,
        "fact_sales",
        read_table_stream(spark, root, "sales_feed", pace),
        _merge_batch,
        pace,
    )


def _merge_batch(warehouse: Warehouse, batch: DataFrame) -> None:
    state_df = _update_row_state(warehouse, batch)
    with ScratchSpace(warehouse.spark) as scratch:
        candidate_files = scratch.write(
            _detect_conflicts(state_df), {"conflicts": F.count_if("conflicts")}
        )
        candidates_df = candidate_files.read(warehouse.spark)
        latest_df = candidates_df.groupBy("row_id").agg(
            F.max_by("fact", F.when(~F.col("conflicts"), F.col("load_date"))).alias(
                "fact"
            ),
            F.bool_or(~F.col("conflicted")).alias("was_merged"),
        )
        is_retracted = F.isnull("fact") & F.col("was_merged")
        latest_files = scratch.write(latest_df, {"withdrawn": F.count_if(is_retracted)})
        latest_df = latest_files.read(warehouse.spark)
        merge_facts(warehouse, latest_df.dropna(subset="fact").select("fact.*"))
        if latest_files.figures["withdrawn"]:
            _restore_original_facts(
                warehouse, latest_df.where(is_retracted).select("row_id"), scratch
            )

        warehouse.create(CONFLICTING_SALES, to_source_records(batch).schema)
        if candidate_files.figures["conflicts"]:
            conflicts_df = lookup(
                state_df.dropna(subset="landed"),
                candidates_df.where("conflicts").drop("fact"),
                _DEDUP_KEY,
                "inner",
            )
            new_conflicts_df = conflicts_df.where("is_new OR conflicted IS NOT TRUE")
            warehouse.append(
                CONFLICTING_SALES, new_conflicts_df.select(*_DEDUP_KEY, "landed")
            )


def _update_row_state(warehouse: Warehouse, batch: DataFrame) -> DataFrame:
    """Store a micro-batch's source rows (`landed`) and results (`outcome`), and return all state for its row ids."""
    spark = warehouse.spark
    staged = stage_facts(warehouse, batch)
    with warehouse.staging(staged):
        keep_ledgers(warehouse, staged)
        results_df = get_staged_ids(warehouse, staged, READY, CONFLICTING).select(
            *_DEDUP_KEY, "outcome", "fact"
        )
        new_state_df = results_df.unionByName(
            to_source_records(batch).dropna(subset="row_id"), allowMissingColumns=True
        )
        new_files = warehouse.write_partitions(
            DELIVERED_TABLE, new_state_df, hash_bucket("row_id")
        )
    warehouse.append(DELIVERED_TABLE, new_files)
    prior_state_df = (
        (warehouse.stored(DELIVERED_TABLE) - new_files)
        .parts(*map(part_name, new_files.paths))
        .read(spark)
    )
    prior_state_df = lookup(
        prior_state_df,
        new_files.read(spark).select("row_id").distinct(),
        "row_id",
        "semi",
    )
    return prior_state_df.withColumn("is_new", F.lit(False)).unionByName(
        new_files.read(spark).withColumn("is_new", F.lit(True))
    )


def _detect_conflicts(state_df: DataFrame) -> DataFrame:
    """Flag conflicts per row id and load date, including this batch (`conflicts`) and before it (`conflicted`).

    `conflicted` is null if there was no prior result.
    """

    def has_conflict(row_filter: Column) -> Column:
        fact = F.when(row_filter, F.col("fact"))
        return F.bool_or(F.when(row_filter, F.col("outcome") == CONFLICTING)) | (
            F.min(fact) != F.max(fact)
        )

    conflict_flags = has_conflict(F.lit(True)).alias("conflicts"), has_conflict(
        ~F.col("is_new")
    ).alias("conflicted")
    return (
        state_df.dropna(subset="outcome")
        .groupBy(*_DEDUP_KEY)
        .agg(F.min("fact").alias("fact"), *conflict_flags)
    )


def _restore_original_facts(
    warehouse: Warehouse, row_ids_df: DataFrame, scratch: ScratchSpace
) -> None:
    """Restore the given row ids from the pre-stream snapshot, deleting any that the stream inserted."""
    original_df = lookup(warehouse.read(ORIGINAL_TABLE), row_ids_df, "row_id", "semi")
    merged_df = scratch.keep(
        lookup(
            with_row_metadata(warehouse.read("fact_sales")),
            row_ids_df,
            "row_id",
            "semi",
        )
    )
    replace_rows(
        warehouse, "fact_sales", merged_df, original_df, fact_partition(warehouse)
    )
