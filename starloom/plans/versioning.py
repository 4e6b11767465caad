"""Dimension load step: stage and validate members, then commit the new SCD2 versions atomically."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import record, sum_or_zero
from starloom.operators.joins import lookup
from starloom.operators.keys import greatest_key
from starloom.operators.scd2 import (
    CHANGE_TYPE_COLUMN,
    EXPIRED,
    INSERTED,
    apply_batch,
    with_scd2_columns,
    replay_batches,
)
from starloom.plans.rules import (
    DEFAULT_RULES,
    BatchRejectedError,
    LoadRules,
    ConflictPolicy,
)
from starloom.quality.members import (
    MONITORED_DIMENSIONS,
    count_dimension_changes,
    get_top_conflicting_keys,
    orphan_parents,
)
from starloom.schema import END, START
from starloom.session import run_concurrently
from starloom.sources.parquet import MetricValues, MetricExpressions, Stored
from starloom.sources.warehouse import Warehouse
from starloom.staging.members import (
    SKIPPED_COLUMNS,
    to_dimension_candidates,
    extract_member_records,
    staged_members,
    constraint_violation_reason,
)
from starloom.star import CURRENT, HISTORY, PRODUCT, Dimension

log = logging.getLogger(__name__)

SKIPPED_MEMBERS = "skipped_members"
ORPHAN_PARENTS = "orphan_parents"
USABLE, SKIPPED = "usable", "skipped"


def load_dimension(
    warehouse: Warehouse,
    landing_rows: DataFrame,
    dimension: Dimension,
    load_date: date,
    rules: LoadRules = DEFAULT_RULES,
) -> MetricValues:
    """Apply one batch to a dimension, using its stored parent dimension, and return the step's metrics.

    Only current versions are rewritten. Newly expired versions are appended to the history without rewriting it.
    The batch is rejected if the load date precedes the start date of a version it would expire.
    """
    batch = landing_rows.withColumn("load_date", F.lit(load_date))
    if not dimension.parent:
        return load_lookup_dimensions(warehouse, batch, [dimension], rules)[
            dimension.name
        ]

    spark = warehouse.spark
    stored = warehouse.stored(dimension.table)
    history = stored.parts(HISTORY)
    staged, (rows_before, max_key) = run_concurrently(
        spark,
        partial(_stage_member_pairs, warehouse, batch, dimension, rules),
        stored.read(spark).agg(F.count("*"), F.max(dimension.key)).first,
    )

    def merge_and_write() -> Stored:
        versions = apply_batch(
            (stored - history).read(spark),
            to_dimension_candidates(staged.parts(USABLE).read(spark), dimension),
            dimension.versioning,
            load_date,
            max_key or 0,
            null_safe=rules.null_safe,
            single_current=rules.on_conflict == ConflictPolicy.PICK_ONE,
            new_keys=rules.new_keys,
        )
        return _write_changes(warehouse, dimension, versions)

    with warehouse.transaction(), warehouse.staging(staged.parts(USABLE)):
        audit_metrics, written = run_concurrently(
            spark,
            partial(_audit_staged_members, warehouse, staged, dimension, load_date),
            merge_and_write,
        )
        append_skipped_members(warehouse, staged)
        warehouse.replace(dimension.table, history + written)
    total_rows = rows_before + written.figures["inserted_rows"]
    metrics = {
        **staged.figures,
        **audit_metrics,
        **written.figures,
        "total_rows": total_rows,
    }
    log.info("%s: %s", dimension.name, metrics)
    return metrics


def replay_dimension(
    warehouse: Warehouse,
    batches: DataFrame,
    dimension: Dimension,
    as_of: Sequence[date] = (),
) -> None:
    """Apply all batches, one per `load_date`, to a dimension in a single pass.

    Parents resolve to their current stored versions or, with `as_of`, to the versions current after each batch.
    """
    spark = warehouse.spark
    staged, max_key = run_concurrently(
        spark,
        partial(
            write_members,
            warehouse,
            staged_members(warehouse, batches, dimension, as_of),
        ),
        partial(greatest_key, dimension.versions(warehouse), dimension.key),
    )
    stored = warehouse.stored(dimension.table)
    history = stored.parts(HISTORY)
    with warehouse.transaction(), warehouse.staging(
        staged.parts(USABLE)
    ) as valid_members:
        current = (stored - history).read(spark)
        versions = replay_batches(
            current,
            to_dimension_candidates(valid_members, dimension),
            dimension.versioning,
            max_key,
        )
        append_skipped_members(warehouse, staged)
        warehouse.replace(
            dimension.table, history + _write_changes(warehouse, dimension, versions)
        )


def get_load_dates(df: DataFrame) -> set[date]:
    return {load_date for (load_date,) in df.select("load_date").distinct().collect()}


def get_pending_load_dates(feed: DataFrame, applied_dates: set[date]) -> list[date]:
    """Return the feed's unapplied load dates in ascending order.

    Out-of-order batches are rejected because they cannot be inserted into existing history.
    """
    pending_dates = sorted(get_load_dates(feed) - applied_dates)
    if applied_dates and pending_dates and pending_dates[0] < max(applied_dates):
        raise BatchRejectedError(
            f"The batch of {pending_dates[0]} cannot follow that of {max(applied_dates)}."
        )
    return pending_dates


def load_lookup_dimensions(
    warehouse: Warehouse,
    batches: DataFrame,
    dimensions: Sequence[Dimension],
    rules: LoadRules = DEFAULT_RULES,
) -> dict[str, MetricValues]:
    """Append new members to name-only lookup dimensions, each effective from its earliest `load_date`."""
    spark = warehouse.spark
    existing = warehouse.read("dim_lookup")
    dim_filters = {
        dimension.name: F.col("dim_name") == dimension.name for dimension in dimensions
    }

    def count_by_dimension(condition: str = "true") -> MetricExpressions:
        return {
            name: F.count_if(dim_filter & F.expr(condition))
            for name, dim_filter in dim_filters.items()
        }

    skip_reason = F.coalesce(
        *(
            F.when(dim_filters[dim.name], constraint_violation_reason(dim))
            for dim in dimensions
        )
    )
    members = extract_member_records(batches, *dimensions).withColumn(
        "reason", skip_reason
    )
    staged, (max_key, total_before, current_before) = run_concurrently(
        spark,
        partial(write_members, warehouse, members, count_by_dimension("identified")),
        existing.agg(
            F.max("member_key"),
            record(**count_by_dimension()),
            record(**count_by_dimension("is_current")),
        ).first,
    )

    key_columns = ["dim_name", "member_name"]
    with warehouse.transaction(), warehouse.staging(
        staged.parts(USABLE)
    ) as valid_members:
        candidates = valid_members.groupBy(
            "dim_name", F.col("natural_key").alias("member_name")
        )
        inserts = candidates.agg(F.min("load_date").alias(START)).join(
            existing.where("is_current"), key_columns, "anti"
        )
        inserts = with_scd2_columns(
            rules.new_keys(inserts, key_columns, "member_key", max_key or 0),
            F.col(START),
        )
        written = write_versions(warehouse, "dim_lookup", inserts, count_by_dimension())
        append_skipped_members(warehouse, staged)
        warehouse.append("dim_lookup", written)

    metrics = {}
    for name, inserted in written.figures.items():
        metrics[name] = {
            "staged": staged.figures[name],
            "inserted_rows": inserted,
            "expired_rows": 0,
            "current_rows": current_before[name] + inserted,
            "total_rows": total_before[name] + inserted,
        }
        log.info("%s: %s", name, metrics[name])
    return metrics


def write_members(
    warehouse: Warehouse, members: DataFrame, metrics: MetricExpressions | None = None
) -> Stored:
    """Write staged members to two partitions: `SKIPPED` if they have a `reason`, otherwise `USABLE`."""
    partition = F.when(F.col("reason").isNull(), USABLE).otherwise(SKIPPED)
    return warehouse.write("staged_members", members, metrics, partition)


def append_skipped_members(warehouse: Warehouse, staged: Stored) -> None:
    """Append the staged `SKIPPED` partition to the `skipped_members` table shared by all dimensions."""
    warehouse.append(SKIPPED_MEMBERS, staged.parts(SKIPPED).select(SKIPPED_COLUMNS))


def write_versions(
    warehouse: Warehouse,
    table: str,
    versions: DataFrame,
    metrics: MetricExpressions | None = None,
) -> Stored:
    """Write current and expired versions to separate partitions without committing them."""
    return warehouse.write(
        table,
        versions,
        metrics,
        F.when(F.col("is_current"), CURRENT).otherwise(HISTORY),
    )


def _write_changes(
    warehouse: Warehouse, dimension: Dimension, versions: DataFrame
) -> Stored:
    """Write the output of an SCD2 operator and collect change counts.

    The batch is rejected if a newly expired version would end before its start date.
    """
    is_expired = F.col(CHANGE_TYPE_COLUMN) == EXPIRED
    metrics = {
        "inserted_rows": F.count_if(F.col(CHANGE_TYPE_COLUMN) == INSERTED),
        "expired_rows": F.count_if(is_expired),
        "current_rows": F.count_if("is_current"),
        "backdated": F.count_if(is_expired & (F.col(END) < F.col(START))),
    }
    written = write_versions(warehouse, dimension.table, versions, metrics)
    if backdated := written.figures.pop("backdated"):
        warehouse.discard(written.paths)
        raise BatchRejectedError(
            f"The load date lies before the start of {backdated} {dimension.name} versions to expire."
        )
    return written


def _stage_member_pairs(
    warehouse: Warehouse, batch: DataFrame, dimension: Dimension, rules: LoadRules
) -> Stored:
    members = staged_members(warehouse, batch, dimension)
    metrics = {
        "staged": F.count_if(F.expr("identified AND newest_parent")),
        "skipped": F.count("reason"),
    }
    if rules.on_conflict != ConflictPolicy.KEEP_ALL:
        members = _resolve_key_conflicts(members.where("newest_parent"))
        metrics["outvoted"] = F.count_if(F.col("reason") == "outvoted")
    staged = write_members(warehouse, members, metrics)
    if rules.on_conflict == ConflictPolicy.FAIL and staged.figures["outvoted"]:
        warehouse.discard(staged.paths)
        raise BatchRejectedError(
            f"{staged.figures['outvoted']} variants contradict others of the same {dimension.name}."
        )
    return staged


def _resolve_key_conflicts(members: DataFrame) -> DataFrame:
    """Mark all but the most frequent valid variant of each natural key as skipped.

    Ties are broken by the smallest `member_name`, then the smallest `parent_key`.
    """
    sort_key = F.struct(
        (-F.col("source_rows")).alias("votes"), "member_name", "parent_key"
    )
    top_variants = members.groupBy("natural_key").agg(
        F.min(F.when(F.col("reason").isNull(), sort_key)).alias("best")
    )
    skip_reason = F.coalesce("reason", F.when(sort_key != F.col("best"), "outvoted"))
    return (
        lookup(members, top_variants, "natural_key")
        .withColumn("reason", skip_reason)
        .drop("best")
    )


def _audit_staged_members(
    warehouse: Warehouse, staged: Stored, dimension: Dimension, load_date: date
) -> MetricValues:
    """Record unmatched parents, warn about them and about conflicting ids, and return pending change counts."""
    if dimension not in MONITORED_DIMENSIONS:
        return {}
    members = staged.read(warehouse.spark)
    report = orphan_parents(members).withColumns(
        {"dim_name": F.lit(dimension.name), "load_date": F.lit(load_date)}
    )
    metrics = {
        "names": F.count("*"),
        "members": sum_or_zero("tuples"),
        "example": F.min("parent_name"),
    }
    if (orphans := warehouse.append(ORPHAN_PARENTS, report, metrics))["names"]:
        message = "%s: %d members name %d parents without a current version, such as %r; all are in %s"
        log.warning(
            message,
            dimension.name,
            orphans["members"],
            orphans["names"],
            orphans["example"],
            ORPHAN_PARENTS,
        )
    if dimension == PRODUCT and (
        conflicts := get_top_conflicting_keys(
            members.where("identified AND newest_parent")
        ).collect()
    ):
        log.warning(
            "%s: ids with the most descriptions: %s", dimension.name, dict(conflicts)
        )
    counts = count_dimension_changes(members, warehouse, dimension).first().asDict()
    log.info("%s, before the write: %s", dimension.name, counts)
    return counts
