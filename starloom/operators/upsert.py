"""Copy-on-write row-level changes to Parquet tables. Only files that contain a changed row are rewritten."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import fingerprint
from starloom.operators.joins import lookup
from starloom.operators.sieve import (
    bloom_semi_join,
    bloom_anti_join,
    apply_bloom_filter,
)
from starloom.sources.parquet import MetricValues, MetricExpressions, Stored, part_name
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse

FILE = "stored_in"
PLACE = "stored_at"
FINGERPRINT = "fingerprint"

# A fingerprint is 16 bytes, so this many can safely be broadcast.
BROADCAST_FINGERPRINTS = 1_000_000


def with_row_metadata(scan_df: DataFrame) -> DataFrame:
    """Add the file path (`FILE`), row index (`PLACE`) and row hash (`FINGERPRINT`) to rows directly from a scan."""
    null_metadata = F.lit(None).cast("struct<file_path: string, row_index: bigint>")
    metadata = F.col("_metadata") if scan_df.inputFiles() else null_metadata
    file_path = metadata["file_path"].alias(FILE)
    row_index = metadata["row_index"].alias(PLACE)
    return scan_df.select("*", file_path, row_index, _fingerprint(scan_df.columns))


def upsert(
    warehouse: Warehouse,
    table: str,
    incoming_df: DataFrame,
    key: str,
    partition_expr: Column,
) -> MetricValues:
    """Overwrite all existing rows that match an incoming row on `key`, and insert the unmatched incoming rows.

    The key must be unique and non-null in `incoming_df`; existing duplicates remain duplicates. The table is
    scanned once, and only its keys and fingerprints are shuffled. If nothing changes, no file is written.
    """
    existing_df = warehouse.read(table)
    incoming_df = incoming_df.to(existing_df.schema)
    incoming_fingerprints_df = incoming_df.select(
        key, _fingerprint(existing_df.columns).alias("offered")
    )
    matched_df = lookup(
        with_row_metadata(existing_df), incoming_fingerprints_df, key, "inner"
    )
    is_changed = F.col(FINGERPRINT) != F.col("offered")
    matched_df = matched_df.select(
        key,
        *(F.when(is_changed, F.col(name)).alias(name) for name in (FILE, FINGERPRINT)),
    )
    with ScratchSpace(warehouse.spark) as scratch:
        write_result = scratch.write(matched_df, {"rows": F.count("*")})
        matched_df = write_result.read(warehouse.spark)
        outdated_df = matched_df.dropna(subset=FILE)
        matched_keys_df = matched_df.select(key).distinct()
        updates_df = lookup(
            outdated_df.select(key),
            apply_bloom_filter(incoming_df, outdated_df.select(key)),
            key,
            "inner",
        )
        # Join full rows only against the smaller key set, which in a reload is the set of new keys.
        if 2 * write_result.figures["rows"] > incoming_df.count():
            inserts_df = bloom_semi_join(
                incoming_df,
                scratch.keep(
                    incoming_df.select(key).join(matched_keys_df, key, "anti")
                ),
            )
        else:
            inserts_df = bloom_anti_join(incoming_df, matched_keys_df)
        changes_df = inserts_df.withColumn("_is_new", F.lit(True)).unionByName(
            updates_df.withColumn("_is_new", F.lit(False))
        )
        metrics = {
            "inserted_rows": F.count_if("_is_new"),
            "updated_rows": F.count_if(~F.col("_is_new")),
        }
        return replace_rows(
            warehouse, table, outdated_df, changes_df, partition_expr, metrics
        )


def replace_rows(
    warehouse: Warehouse,
    table: str,
    deletes_df: DataFrame,
    inserts_df: DataFrame,
    partition_expr: Column,
    metrics: MetricExpressions | None = None,
) -> MetricValues:
    """Delete the rows in `deletes_df` and their exact duplicates in the same files, and insert `inserts_df`.

    `deletes_df` needs the columns from `with_row_metadata` and is read twice. `partition_expr` must be
    low-cardinality and non-null. `metrics` cover all written rows. The remaining rows of an affected file are
    copied without a shuffle, unless there are too many deleted fingerprints to broadcast or the file is not
    yet partitioned.
    """
    spark = warehouse.spark
    table_files = warehouse.stored(table)
    deletes_per_file = dict(deletes_df.groupBy(FILE).count().collect())
    affected_files = Stored.of_files(table_files.schema, deletes_per_file)
    column_names = table_files.schema.names
    deleted_fingerprints_df = deletes_df.select(FINGERPRINT)
    affected_df = affected_files.read(spark).select(
        "*", _fingerprint(column_names), partition_expr.alias("_partition")
    )
    inserts_df = inserts_df.withColumn("_partition", partition_expr)
    can_broadcast = sum(deletes_per_file.values()) <= BROADCAST_FINGERPRINTS
    retained_df = (
        affected_df.join(F.broadcast(deleted_fingerprints_df), FINGERPRINT, "anti")
        if can_broadcast
        else bloom_anti_join(affected_df, deleted_fingerprints_df.distinct())
    )
    retained_df = retained_df.drop(FINGERPRINT)
    if can_broadcast and all(map(part_name, affected_files.paths)):
        output_df = retained_df.unionByName(
            inserts_df.hint("rebalance", "_partition"), allowMissingColumns=True
        )
    else:
        output_df = retained_df.unionByName(inserts_df, allowMissingColumns=True).hint(
            "rebalance", "_partition"
        )
    write_result = warehouse.write(table, output_df, metrics, F.col("_partition"))
    warehouse.replace(
        table, table_files.without_files(spark, affected_files) + write_result
    )
    return write_result.figures


def _fingerprint(names: Sequence[str]) -> Column:
    return F.struct(*fingerprint(names)).alias(FINGERPRINT)
