"""Compaction and cleanup of warehouse files, which accumulate with every load and micro-batch."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import create_literal_df, sum_or_zero, sum_columns
from starloom.plans.extract import LANDING_TABLE
from starloom.plans.rollback import (
    FACT,
    iter_previous_snapshots,
    expire_snapshots,
    table_totals,
)
from starloom.schema import BIGINT, STRING, columns
from starloom.sources.folders import Folder, iter_path_and_ancestors, is_hidden
from starloom.sources.parquet import Stored, part_name
from starloom.sources.warehouse import Warehouse
from starloom.star import DIMENSIONS

_LANDING, _STAGING = "landing", "staging"

# Maps each table to its name in the storage report. The shared lookup table is attributed to its first dimension.
_TABLE_OWNERS = {
    LANDING_TABLE: _LANDING,
    "fact_sales": FACT,
    **{dim.table: dim.name for dim in reversed(DIMENSIONS)},
}


def compact_tables(warehouse: Warehouse, max_extra_paths: int) -> list[str]:
    """Compact tables with more than `max_extra_paths` paths beyond one per partition, and return their names."""
    compacted_tables = []
    for table in warehouse.tables():
        partitions = [part_name(path) for path in warehouse.stored(table).paths]
        if len(partitions) - len(set(partitions)) <= max_extra_paths:
            continue
        if all(partitions):
            source_partition = F.regexp_extract(
                "_metadata.file_path", "=([^/=]+)/[^/]+$", 1
            )
            warehouse.replace(
                table,
                warehouse.write_partitions(
                    table, warehouse.read(table), source_partition
                ),
            )
        else:
            warehouse.replace(table, warehouse.read(table).hint("rebalance"))
        compacted_tables.append(table)
    return compacted_tables


def find_unused_files(warehouse: Warehouse) -> dict[str, int]:
    """Return the path and size of each data file that no table or retained snapshot references.

    A running query, a branch or another application's load may still need these files.
    """
    published = Warehouse(warehouse.spark, warehouse.root.location)
    snapshots = [warehouse, published, *iter_previous_snapshots(published)]
    referenced_paths = {
        path
        for snapshot in snapshots
        for table in snapshot.tables()
        for path in snapshot.stored(table).paths
    }
    data_dir = Folder(warehouse.spark, warehouse.root / "data")
    return {
        file: size
        for file, size in data_dir.file_sizes().items()
        if not is_hidden(file.removeprefix(data_dir / ""))
        and referenced_paths.isdisjoint(iter_path_and_ancestors(file))
    }


def free_unused_storage(warehouse: Warehouse, retain: int | None = None) -> DataFrame:
    """Delete the files from `find_unused_files` that this `warehouse` instance wrote, and return a per-table report.

    Call this at the end of an application that has loaded one or more batches. If `retain` is set, only that many
    loads can still be rolled back. Files from other applications are never deleted, but count as `unused_bytes`.
    The `staging` row covers all unused data that belongs to no other table in the report.
    """
    spark = warehouse.spark
    data_prefix = warehouse.root / "data/"
    if retain is not None:
        expire_snapshots(warehouse, retain)
    unused_files = find_unused_files(warehouse)
    warehouse.discard(filter(warehouse.has_written, unused_files))
    remaining_files = find_unused_files(warehouse)

    def get_owner(file: str) -> str:
        return _TABLE_OWNERS.get(
            file.removeprefix(data_prefix).partition("/")[0], _STAGING
        )

    metrics = Counter()
    for file, size in unused_files.items():
        metrics[
            get_owner(file),
            "unused_bytes" if file in remaining_files else "freed_bytes",
        ] += size
    staging = Stored(
        columns(),
        tuple(file for file in remaining_files if get_owner(file) == _STAGING),
    )
    landing_count = (
        warehouse.read(LANDING_TABLE).count()
        if LANDING_TABLE in warehouse.tables()
        else 0
    )
    metrics.update(
        {
            (_LANDING, "total_rows"): landing_count,
            (_STAGING, "total_rows"): staging.read(spark).count(),
        }
    )
    metric_rows = (
        {"table_name": name, metric: value} for (name, metric), value in metrics.items()
    )
    schema = columns(
        table_name=STRING, total_rows=BIGINT, unused_bytes=BIGINT, freed_bytes=BIGINT
    )
    return (
        create_literal_df(spark, metric_rows, schema)
        .unionByName(table_totals(warehouse), allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *sum_columns("total_rows", "current_rows", "revenue"),
            *(sum_or_zero(name).alias(name) for name in schema.names[2:])
        )
    )
