"""Load the sales fact table: cast the landing rows, resolve their dimension keys, and upsert them by row id."""

import logging
from collections.abc import Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import year_month_from_key
from starloom.functions.rows import sum_or_zero
from starloom.functions.text import concat_matching_names, trim_columns
from starloom.operators.joins import lookup, lookup_table
from starloom.operators.sieve import (
    bloom_semi_join,
    build_bloom_filter,
    build_duplicate_bloom_filter,
    with_bloom_match,
)
from starloom.operators.upsert import upsert
from starloom.plans.rules import DEFAULT_RULES, BatchRejectedError, LoadRules
from starloom.quality.audits import summarize_facts
from starloom.schema import LANDING_COLUMNS, MEASURES
from starloom.session import run_concurrently
from starloom.sources.parquet import MetricValues, MetricExpressions, Stored
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from starloom.staging import sales
from starloom.staging.results import (
    CONFLICTING,
    READY,
    SET_ASIDE,
    dedup_key_columns,
    has_reject_reason,
    validate_sales,
    get_rejected_unique_rows,
    settle,
    resolve_unique_rows,
)
from starloom.star import Dimension, get_calendar

log = logging.getLogger(__name__)

SET_ASIDE_SALES = "set_aside_sales"
CONFLICTING_SALES = "conflicting_sales"
FACT_LOADS = "fact_loads"

# Facts dated outside the calendar share this partition, so that invalid keys cannot inflate the partition count.
OUTSIDE_CALENDAR = 0

# No other tool reads staging files, so they can use a high-compression codec regardless of the tables' codec.
_STAGING_CODEC = "zstd"


def load_facts(
    warehouse: Warehouse,
    landed: DataFrame,
    load_date: date,
    rules: LoadRules = DEFAULT_RULES,
) -> MetricValues:
    """Atomically merge one batch into the fact table and return the step's metrics.

    Failed lookups and dropped rows are counted during staging, before the merge. Every landing row goes
    to the fact table, to `set_aside_sales` with its reject reasons, or to `conflicting_sales`. Rerunning
    a load date does not duplicate rows already recorded for that date.
    """
    loaded_dates = warehouse.note("fact_sales", [])
    reloaded = load_date if load_date.isoformat() in loaded_dates else None
    landed = landed.withColumn("load_date", F.lit(load_date))
    staged = stage_facts(warehouse, landed)
    violation_counts = {
        name: staged.figures[name] for name in ("unreadable_rows", "conflicting_ids")
    }
    with warehouse.transaction(), warehouse.staging(staged):
        if rules.strict and any(violation_counts.values()):
            raise BatchRejectedError(f"Strict loading found {violation_counts}.")
        merge_metrics, *_ = run_concurrently(
            warehouse.spark,
            partial(
                merge_facts,
                warehouse,
                get_staged_ids(warehouse, staged, READY).select("fact.*"),
            ),
            partial(keep_ledgers, warehouse, staged, reloaded),
            partial(keep_conflicts, warehouse, landed, staged, reloaded),
        )
        warehouse.set_note("fact_sales", sorted({*loaded_dates, load_date.isoformat()}))
    summary = summarize_facts(warehouse.read("fact_sales")).first().asDict()
    log.info("sales: %s", merge_metrics | summary)
    return staged.figures | merge_metrics | summary


def stage_facts(
    warehouse: Warehouse, landed: DataFrame, as_of: Sequence[date] = ()
) -> Stored:
    """Stage the outcome for each row id and `load_date`, and report dimension lookup coverage.

    Most ids are unique, so they are resolved row by row and their raw values are read only if they are invalid.
    Only duplicate ids are grouped. Quarantined rows are kept in full in the `landed` column; `get_staged_ids`
    reads the rest.
    """
    spark = warehouse.spark

    def materialize_lookup(dimension: Dimension) -> DataFrame:
        lookup_df = sales.build_dimension_lookup(warehouse, dimension, as_of)
        return lookup_table(spark, scratch.write(lookup_df, codec=_STAGING_CODEC))

    with ScratchSpace(spark) as scratch:
        duplicate_filter, *lookup_dfs = run_concurrently(
            spark,
            partial(
                scratch.keep,
                build_duplicate_bloom_filter(landed.select(*dedup_key_columns())),
            ),
            *(
                partial(materialize_lookup, dimension)
                for dimension in sales.DIMENSION_JOIN_KEYS
            ),
        )
        lookups = dict(zip(sales.DIMENSION_JOIN_KEYS, lookup_dfs, strict=True))
        staged = _write_resolved_rows(
            warehouse,
            with_bloom_match(landed, "_repeats", duplicate_filter, dedup_key_columns()),
            lookups,
        )
    for name in sales.LOOKUPS:
        if unmatched_count := staged.figures[f"{name}_gaps"]:
            log.warning(
                "sales: %d rows match no %s; see %s",
                unmatched_count,
                name,
                SET_ASIDE_SALES,
            )
    log.info("sales, before the merge: %s", staged.figures)
    return staged


def _write_resolved_rows(
    warehouse: Warehouse, landed: DataFrame, lookups: sales.DimensionLookups
) -> Stored:
    """Write rows with unique ids, then write the invalid ones together with all possible duplicates (`_repeats`)."""
    outcome = F.col("outcome")
    validated_df = validate_sales(landed, warehouse, lookups)
    unique_df = resolve_unique_rows(validated_df.where("NOT _repeats"))
    valid_count = F.count_if(outcome != SET_ASIDE)
    metric_exprs = {
        "source_rows": valid_count,
        "staged_rows": valid_count,
        "conflicting_ids": F.count_if(outcome == CONFLICTING),
    }
    first_pass = warehouse.write(
        "staged_sales", unique_df, metric_exprs, codec=_STAGING_CODEC
    )
    try:
        invalid_filter = build_bloom_filter(
            first_pass.read(warehouse.spark)
            .where(outcome == SET_ASIDE)
            .select(*dedup_key_columns())
        )
        candidates_df = with_bloom_match(
            landed, "_faulty", invalid_filter, dedup_key_columns()
        ).where("_faulty AND NOT _repeats")
        quarantined_df = get_rejected_unique_rows(
            validate_sales(candidates_df, warehouse, lookups)
        )
        remaining_df = settle(validated_df.where("_repeats")).unionByName(
            quarantined_df
        )
        # Don't partition this write by outcome, as that would force a sort.
        second_pass = warehouse.write(
            "staged_sales", remaining_df, _coverage_metrics(), codec=_STAGING_CODEC
        )
    except BaseException:
        warehouse.discard(first_pass.paths)
        raise
    metrics = {
        name: count + first_pass.figures.get(name, 0)
        for name, count in second_pass.figures.items()
    }
    return Stored(second_pass.schema, first_pass.paths + second_pass.paths, metrics)


def _coverage_metrics() -> MetricExpressions:
    def count_source_rows(condition: Column) -> Column:
        return sum_or_zero(
            F.when(F.col("row_id").isNotNull() & condition, F.col("source_rows"))
        )

    outcome = F.col("outcome")
    return {
        **{
            f"{name}_gaps": count_source_rows(has_reject_reason(f"unmatched_{name}"))
            for name in sales.LOOKUPS
        },
        "source_rows": count_source_rows(F.lit(True)),
        "staged_rows": count_source_rows(outcome != SET_ASIDE),
        "dropped_rows": count_source_rows(outcome == SET_ASIDE),
        "unreadable_rows": count_source_rows(F.col("reason").contains("unreadable_")),
        "conflicting_ids": F.count_if(outcome == CONFLICTING),
    }


def get_staged_ids(warehouse: Warehouse, staged: Stored, *outcomes: str) -> DataFrame:
    """Return the staged row ids with the given outcomes (`READY`, `CONFLICTING` or both)."""
    return staged.read(warehouse.spark).where(F.col("outcome").isin(*outcomes))


def keep_ledgers(
    warehouse: Warehouse, staged: Stored, reloaded: date | None = None
) -> None:
    """Record the raw rows quarantined during staging, and the load date of each `READY` row id."""
    if not (
        quarantined_df := staged.read(warehouse.spark).where("landed IS NOT NULL")
    ).isEmpty():
        entry_id = F.xxhash64(
            F.lit(uuid4().hex), F.monotonically_increasing_id()
        ).alias("entry_id")
        entries_df = quarantined_df.select(
            entry_id, "load_date", "landed.*", "reason", "source_rows"
        )
        _append_idempotently(warehouse, SET_ASIDE_SALES, entries_df, reloaded)
    if not (ready_df := get_staged_ids(warehouse, staged, READY)).isEmpty():
        _append_idempotently(
            warehouse, FACT_LOADS, ready_df.select("row_id", "load_date"), reloaded
        )


def to_source_records(landed: DataFrame) -> DataFrame:
    """Select `load_date`, the trimmed `row_id`, and the full raw row as a `landed` struct."""
    return landed.select(
        "load_date",
        F.trim("row_id").alias("row_id"),
        F.struct(*LANDING_COLUMNS).alias("landed"),
    )


def keep_conflicts(
    warehouse: Warehouse,
    landed: DataFrame,
    staged: Stored,
    reloaded: date | None = None,
) -> None:
    """Record all landing rows whose id has a conflict within its batch."""
    source_df = to_source_records(landed)
    warehouse.create(CONFLICTING_SALES, source_df.schema)
    if staged.figures["conflicting_ids"]:
        conflicts_df = get_staged_ids(warehouse, staged, CONFLICTING).select(
            "load_date", "row_id"
        )
        _append_idempotently(
            warehouse,
            CONFLICTING_SALES,
            bloom_semi_join(source_df, conflicts_df),
            reloaded,
        )


def _append_idempotently(
    warehouse: Warehouse, table: str, rows: DataFrame, reloaded: date | None
) -> None:
    """Append rows, skipping any already written by an earlier load of the `reloaded` date."""
    if reloaded and table in warehouse.tables():
        content = F.struct(*rows.drop("entry_id").columns).alias("_content")
        existing_df = (
            warehouse.read(table)
            .where(F.col("load_date") == reloaded)
            .select(content)
            .distinct()
        )
        rows = lookup(rows.select("*", content), existing_df, "_content", "anti")
    warehouse.append(table, rows)


def merge_facts(warehouse: Warehouse, incoming: DataFrame) -> MetricValues:
    """Upsert facts with unique row ids. Only files that contain a changed fact are rewritten."""
    return upsert(
        warehouse, "fact_sales", incoming, "row_id", fact_partition(warehouse)
    )


def fact_partition(warehouse: Warehouse) -> Column:
    """Return the expression that partitions facts by order month."""
    month = F.when(
        get_calendar(warehouse).spans_key("order_date_key"),
        year_month_from_key("order_date_key"),
    )
    return month.otherwise(OUTSIDE_CALENDAR)


def load_fact_sales(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Upsert the landing table into the fact table using the stored dimensions, and return the fact table."""
    warehouse = Warehouse.branch(spark, root, target)
    load_facts(warehouse, warehouse.read("raw_sales"), load_date or date.today())
    return warehouse.read("fact_sales")


def stage_sales_typed(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Return the landing order lines, cleaned and typed. Rows that fail to parse go to `unreadable_sales`."""
    warehouse = Warehouse.branch(spark, root, target)
    return _filter_parseable_rows(warehouse, tuple(sales.PARSERS)).select(
        *sales.order_line_columns()
    )


def resolve_fact_keys(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Overwrite `resolved_sales` with one row per landing row and combination of matching current versions."""
    warehouse = Warehouse.branch(spark, root, target)
    with warehouse.transaction():
        resolved_df = sales.with_all_dimension_matches(
            _filter_parseable_rows(warehouse, MEASURES), warehouse
        )
        warehouse.replace("resolved_sales", resolved_df.select(*sales.fact_columns()))
    return warehouse.read("resolved_sales")


def fact_dropped_rows(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Quarantine rows that fail a lookup in `dropped_sales`, keeping all columns so they can be loaded later."""
    warehouse = Warehouse.branch(spark, root, target)
    resolved_df = sales.with_dimension_keys(
        sales.source_rows(warehouse.read("raw_sales")), warehouse
    )
    checked_df = resolved_df.select(
        *LANDING_COLUMNS, concat_matching_names(sales.gaps()).alias("failed_checks")
    )
    warehouse.replace("dropped_sales", checked_df.where(F.col("failed_checks") != ""))
    return warehouse.read("dropped_sales").select(
        *trim_columns("row_id", *sales.LOOKUP_COLUMNS), "failed_checks"
    )


def _filter_parseable_rows(warehouse: Warehouse, columns: tuple[str, ...]) -> DataFrame:
    """Return typed source rows whose `columns` all parse. Quarantine the rest with the failed column names."""
    parsed_df = sales.with_parsed_columns(
        sales.source_rows(warehouse.read("raw_sales")), columns
    )
    parsed_df = parsed_df.withColumn(
        "failed_columns", concat_matching_names(sales.parse_error_flags(columns))
    )
    has_parse_error = F.col("failed_columns") != ""
    warehouse.replace(
        "unreadable_sales",
        parsed_df.where(has_parse_error).select(*LANDING_COLUMNS, "failed_columns"),
    )
    return parsed_df.where(~has_parse_error)
