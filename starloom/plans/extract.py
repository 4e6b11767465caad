"""Ingest staged CSV lines into the untyped landing table, and write malformed lines to a rejects table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import sum_or_zero
from starloom.plans.rules import DEFAULT_RULES, LoadRules
from starloom.schema import LANDING_COLUMNS
from starloom.sources.parquet import MetricValues, Stored
from starloom.sources.scratch import ScratchSpace
from starloom.sources.stage import Stage, number_lines, require_lines
from starloom.sources.warehouse import Warehouse
from starloom.staging.files import parse_files
from starloom.staging.lines import (
    ACCEPTED,
    FILE_COUNTS,
    REJECT_COLUMNS,
    REJECTED,
    SKIPPED,
    summarize_file_results,
    parse_lines,
)
from starloom.staging.multiline import find_multiline_records, merge_multiline_records

log = logging.getLogger(__name__)

LANDING_TABLE = "raw_sales"


def store_parsed(warehouse: Warehouse, lines_df: DataFrame, table: str) -> Stored:
    """Parse numbered lines and write them partitioned by outcome."""
    return warehouse.write(table, parse_lines(lines_df), split_by=F.col("outcome"))


def publish_landing_tables(
    warehouse: Warehouse,
    parsed: Stored,
    table: str,
    listing_df: DataFrame | None = None,
    *,
    append: bool = False,
) -> MetricValues:
    """Publish parsed lines as `table`, `<table>_rejects` and the per-file summary `<table>_files`.

    Landing rows keep their file name, so that errors can be traced to the source file.
    """
    publish = warehouse.append if append else warehouse.replace
    metric_exprs = {
        "files": F.count("*"),
        **{name: sum_or_zero(name) for name in ("size_bytes", *FILE_COUNTS)},
    }
    with warehouse.transaction(), warehouse.staging(parsed.parts(SKIPPED)):
        publish(table, parsed.parts(ACCEPTED).select((*LANDING_COLUMNS, "file_name")))
        publish(f"{table}_rejects", parsed.parts(REJECTED).select(REJECT_COLUMNS))
        metrics = publish(
            f"{table}_files",
            summarize_file_results(parsed.read(warehouse.spark), listing_df),
            metric_exprs,
        )
    if metrics["errors_seen"]:
        log.warning(
            "%d lines rejected; see %s_rejects and %s_files",
            metrics["errors_seen"],
            table,
            table,
        )
    return metrics


def extract(
    warehouse: Warehouse,
    stage: str | None,
    table: str,
    load_date: date | None = None,
    rules: LoadRules = DEFAULT_RULES,
) -> MetricValues:
    """Overwrite the landing table with the contents of all staged files. Fails if the stage is empty."""
    with warehouse.transaction(), ScratchSpace(warehouse.spark) as scratch:

        def store_records(lines_df: DataFrame) -> Stored:
            if rules.lines_per_record > 1:
                lines_df = merge_multiline_records(
                    lines_df,
                    scratch.keep(
                        find_multiline_records(lines_df, rules.lines_per_record)
                    ),
                )
            return store_parsed(warehouse, lines_df, table)

        if stage is None:
            parsed, listing_df = (
                store_records(require_lines(warehouse.read("csv_lines"))),
                None,
            )
        else:
            source = Stage(warehouse.spark, stage, rules.skip_hidden)
            files = source.files()
            blocks, listing_df = source.blocks(files, scratch), source.listing(files)
            if rules.lines_per_record > 1:
                parsed = store_records(number_lines(blocks, scratch))
            else:
                parsed = parse_files(warehouse, blocks, table)
        metrics = publish_landing_tables(warehouse, parsed, table, listing_df)
        warehouse.set_note(table, load_date and load_date.isoformat())
    metrics["total_rows"] = metrics["rows_loaded"]
    log.info("extract: %s", metrics)
    return metrics


def get_landing_date(warehouse: Warehouse, table: str) -> date | None:
    """Return the load date recorded for a landing table, if any. A resumed load should reuse it."""
    iso_date = warehouse.note(table)
    return date.fromisoformat(iso_date) if iso_date else None


def extract_to_landing(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    stage: str | None = None,
    table: str = LANDING_TABLE,
    skip_hidden: bool = False,
) -> DataFrame:
    """Ingest all staged files, skipping malformed lines, and return the landing table."""
    warehouse = Warehouse.branch(spark, root, target)
    extract(warehouse, stage, table, rules=LoadRules(skip_hidden=skip_hidden))
    return warehouse.read(table).select(*LANDING_COLUMNS)


def landing_rejected_lines(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    stage: str | None = None,
    table: str = LANDING_TABLE,
) -> DataFrame:
    """Quarantine malformed staged lines with their location and reject reason, without loading valid lines."""
    warehouse = Warehouse.branch(spark, root, target)
    rejects_table = f"{table}_rejects"
    if stage is None:
        rejected_df = parse_lines(warehouse.read("csv_lines")).where(
            F.col("outcome") == REJECTED
        )
        warehouse.replace(rejects_table, rejected_df.select(*REJECT_COLUMNS))
    else:
        with ScratchSpace(spark) as scratch:
            source = Stage(spark, stage)
            parsed = parse_files(
                warehouse, source.blocks(source.files(), scratch), rejects_table
            )
        warehouse.discard(parsed.parts(ACCEPTED, SKIPPED).paths)
        warehouse.replace(rejects_table, parsed.parts(REJECTED).select(REJECT_COLUMNS))
    return warehouse.read(rejects_table)
