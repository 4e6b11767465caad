"""Roll back an entire load. Data files are immutable, so a pre-load snapshot is just a list of paths to restore."""

from collections.abc import Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import (
    sum_or_zero,
    sum_columns,
    union_all,
    with_empty_groups,
)
from starloom.schema import STAR_TABLES
from starloom.sources.folders import Folder
from starloom.sources.parquet import Stored, surplus_rows
from starloom.sources.warehouse import Warehouse
from starloom.star import DIMENSIONS, union_dimension_histories

UNDONE_LOADS = "undone_loads"
FACT = "sales"

# Per-batch tables written alongside the star schema. The landing table and the audit trail are not rolled back.
_BATCH_AUDIT_TABLES = (
    "fact_loads",
    "set_aside_sales",
    "conflicting_sales",
    "skipped_members",
    "orphan_parents",
)
_UNDOABLE_LOADS = "undoable_loads"


class NoRestorePointError(LookupError):
    """Raised when no load is recorded or its pre-load snapshot is no longer available. Nothing is written."""


def begin_load(warehouse: Warehouse, load_date: date) -> None:
    """Save a snapshot of the warehouse as the restore point for a load."""
    restore_point = {
        "load_date": load_date.isoformat(),
        "before": warehouse.save_state(),
    }
    warehouse.set_note(
        _UNDOABLE_LOADS, [restore_point, *warehouse.note(_UNDOABLE_LOADS, [])]
    )


def iter_previous_snapshots(warehouse: Warehouse) -> Iterator[Warehouse]:
    """Iterate over the retained pre-load snapshots, newest first."""
    return (
        warehouse.saved_state(restore_point["before"])
        for restore_point in warehouse.note(_UNDOABLE_LOADS, [])
    )


def expire_snapshots(warehouse: Warehouse, retain: int) -> None:
    """Expire all but the latest `retain` snapshots. This must be committed before their files are deleted."""
    if retain < 0:
        raise ValueError("The number of states to retain cannot be negative.")
    warehouse.set_note(_UNDOABLE_LOADS, warehouse.note(_UNDOABLE_LOADS, [])[:retain])


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return `total_rows` and `current_rows` for each dimension, and `total_rows` and `revenue` for the fact table."""
    versions_df = union_dimension_histories(warehouse, DIMENSIONS).select(
        F.col("dim_name").alias("table_name"), "is_current"
    )
    grouped = with_empty_groups(
        versions_df, "table_name", [dim.name for dim in DIMENSIONS]
    ).groupBy("table_name")
    dim_totals_df = grouped.agg(
        F.count("is_current").alias("total_rows"),
        F.count_if("is_current").alias("current_rows"),
    )
    fact_totals_df = warehouse.read("fact_sales").agg(
        F.count("*").alias("total_rows"), *sum_columns("revenue")
    )
    return dim_totals_df.unionByName(
        fact_totals_df.withColumn("table_name", F.lit(FACT)), allowMissingColumns=True
    )


def roll_back_load(spark: SparkSession, root: str) -> DataFrame:
    """Atomically roll back the entire last load in place, and return a report of row counts per table.

    Any later changes to the star schema are rolled back too. The report is also appended to `undone_loads`.
    Calling this again rolls back the preceding load.
    """
    warehouse = Warehouse(spark, root)
    snapshot = next(iter_previous_snapshots(warehouse), None)
    if snapshot is None:
        raise NoRestorePointError(
            f"No earlier state of {warehouse.root.location} is kept."
        )
    last_load, *earlier_loads = warehouse.note(_UNDOABLE_LOADS)
    restored_tables = {
        table: (
            snapshot.stored(table)
            if table in snapshot.tables()
            else Stored(warehouse.stored(table).schema)
        )
        for table in warehouse.tables()
        if table in (*STAR_TABLES, *_BATCH_AUDIT_TABLES)
    }
    if not all(
        Folder(spark, path).exists()
        for stored in restored_tables.values()
        for path in stored.paths
    ):
        raise NoRestorePointError(
            f"The state before the load of {last_load['load_date']} is no longer kept."
        )

    changes_df = union_all(
        _diff_table(spark, table, restored_tables[table], warehouse.stored(table))
        for table in STAR_TABLES
    )
    with warehouse.transaction():
        for table, stored in restored_tables.items():
            warehouse.replace(table, stored)
            # A table's note lists the load dates that have been applied to it.
            warehouse.set_note(table, snapshot.note(table, []))
        warehouse.set_note(_UNDOABLE_LOADS, earlier_loads)
        report_df = (
            changes_df.unionByName(table_totals(warehouse), allowMissingColumns=True)
            .groupBy("table_name")
            .agg(
                sum_or_zero("surplus").alias("removed_rows"),
                sum_or_zero(F.greatest(-F.col("surplus"), F.lit(0))).alias(
                    "restored_rows"
                ),
                *sum_columns("total_rows", "current_rows", "revenue"),
            )
        )
        audit_columns = {
            "load_date": F.lit(last_load["load_date"]).cast("date"),
            "undone_at": F.current_timestamp(),
        }
        stored_report = warehouse.write(
            UNDONE_LOADS, report_df.withColumns(audit_columns)
        )
        warehouse.append(UNDONE_LOADS, stored_report)
    return stored_report.select(report_df.columns).read(spark)


def _diff_table(
    spark: SparkSession, table: str, before: Stored, after: Stored
) -> DataFrame:
    """Diff two snapshots of a table. An insert has a `surplus` of +1; an update has -1 (old row) and +1 (new row)."""
    name = {"dim_lookup": F.col("dim_name"), "fact_sales": FACT}.get(
        table, table.removeprefix("dim_")
    )
    return surplus_rows(spark, before, after, table_name=name)
