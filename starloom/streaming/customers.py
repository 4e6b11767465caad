"""Maintain an SCD Type 2 customer dimension from a stream of batches.

Rows for a load date may span micro-batches or arrive out of order. Every distinct customer record is
therefore retained, and history is rebuilt only for the customers in each micro-batch. Only the files
containing those customers are rewritten.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import create_empty_df
from starloom.operators.joins import lookup
from starloom.operators.scd2 import SCD2Config, replay_batches
from starloom.operators.upsert import replace_rows, with_row_metadata
from starloom.plans.versioning import USABLE, append_skipped_members, write_members
from starloom.schema import BIGINT, MAX_LENGTH, STRING, VALIDITY_COLUMNS, columns
from starloom.sources.parquet import part_name
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from starloom.staging.members import extract_member_records, constraint_violation_reason
from starloom.star import CUSTOMER
from starloom.streaming.sink import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    run_foreach_batch,
)
from starloom.streaming.state import hash_bucket

HISTORY_TABLE = "customer_history"
OFFERS_TABLE = "customer_descriptions"

_HISTORY_SCHEMA = columns(
    customer_key=BIGINT,
    customer_id=STRING,
    customer_name=STRING,
    segment=STRING,
    **VALIDITY_COLUMNS,
)
_VERSIONING = SCD2Config("customer_key", "customer_id", ("customer_name", "segment"))
_LAST_KEY = f"{HISTORY_TABLE}.last_key"


def stream_customer_history(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track customer name and segment changes in `customer_history`, starting from an empty table."""
    warehouse = Warehouse(spark, target)
    warehouse.create(HISTORY_TABLE, _HISTORY_SCHEMA)
    feed_df = read_table_stream(spark, root, "sales_feed", pace).select(
        "load_date", *_VERSIONING.values
    )
    return run_foreach_batch(warehouse, HISTORY_TABLE, feed_df, _update_history, pace)


def _update_history(warehouse: Warehouse, batch: DataFrame) -> None:
    """Rebuild history for the batch's customers. Existing versions keep their keys; deleted keys are never reused."""
    reject_reason = constraint_violation_reason(CUSTOMER).when(
        F.col("parent_name").isNull(), "unknown_parent"
    )
    reject_reason = reject_reason.when(
        F.length("parent_name") > MAX_LENGTH["segment"], "too_long"
    )
    spark = warehouse.spark
    bucket = hash_bucket("customer_id")
    last_key = warehouse.note(_LAST_KEY, 0)
    staged = write_members(
        warehouse,
        extract_member_records(batch, CUSTOMER).withColumn("reason", reject_reason),
    )
    append_skipped_members(warehouse, staged)
    with warehouse.staging(staged.parts(USABLE)) as valid_df:
        valid_df = valid_df.select(
            "natural_key", "member_name", "parent_name", "load_date"
        )
        new_files = warehouse.write_partitions(
            OFFERS_TABLE, valid_df.toDF(*_VERSIONING.values, "load_date"), bucket
        )
    warehouse.append(OFFERS_TABLE, new_files)

    affected_ids_df = new_files.read(spark).select("customer_id").distinct()
    buckets = list(map(part_name, new_files.paths))
    records_df, history_df = (
        warehouse.stored(table).parts(*buckets).read(spark)
        for table in (OFFERS_TABLE, HISTORY_TABLE)
    )
    with ScratchSpace(spark) as scratch:
        records_df = scratch.keep(
            lookup(records_df, affected_ids_df, "customer_id", "semi").distinct()
        )
        outdated_df = scratch.keep(
            lookup(
                with_row_metadata(history_df), affected_ids_df, "customer_id", "semi"
            )
        )
        rebuilt_df = replay_batches(
            create_empty_df(spark, _HISTORY_SCHEMA), records_df, _VERSIONING, last_key
        )
        join_keys = [*_VERSIONING.values, "eff_start_date"]
        rebuilt_df = rebuilt_df.join(
            outdated_df.select(*join_keys, F.col("customer_key").alias("_known")),
            join_keys,
            "left",
        )
        rebuilt_df = rebuilt_df.withColumn(
            "customer_key", F.coalesce("_known", "customer_key")
        ).select(*_HISTORY_SCHEMA.names)
        metrics = replace_rows(
            warehouse,
            HISTORY_TABLE,
            outdated_df,
            rebuilt_df,
            bucket,
            {"key": F.max("customer_key")},
        )
    warehouse.set_note(_LAST_KEY, max(last_key, metrics["key"] or 0))
