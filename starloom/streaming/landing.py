"""Streaming ingestion that appends each staged file to the landing table exactly once."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.extract import publish_landing_tables, store_parsed
from starloom.schema import LANDING_COLUMNS, STRING, columns
from starloom.sources.folders import is_hidden
from starloom.sources.scratch import ScratchSpace
from starloom.sources.stage import Stage
from starloom.sources.warehouse import Warehouse
from starloom.staging.files import parse_files
from starloom.streaming.sink import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    run_foreach_batch,
)

STREAMED_TABLE = "streamed_sales"
_FILE_COUNTS_TABLE = f"{STREAMED_TABLE}_files"


def stream_land_files(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    stage: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    skip_hidden: bool = False,
) -> DataFrame:
    """Ingest files from the `stage` directory, or from `csv_lines` if it is not set, and return all landed rows.

    Rows are written to a separate table because a batch load overwrites its landing table.
    """
    warehouse = Warehouse(spark, target)
    warehouse.create(
        STREAMED_TABLE,
        columns(**dict.fromkeys((*LANDING_COLUMNS, "file_name"), STRING)),
    )
    if stage is None:
        stream_df = read_table_stream(spark, root, "csv_lines", pace)
        append_batch = _append_lines
    else:
        source = Stage(spark, stage, skip_hidden)
        _append_hidden_and_empty_files(source, warehouse)
        stream_df = source.stream(**pace.options)
        append_batch = partial(_append_files, source)
    return run_foreach_batch(
        warehouse, STREAMED_TABLE, stream_df, append_batch, pace
    ).select("file_name", *LANDING_COLUMNS)


def _append_lines(warehouse: Warehouse, lines: DataFrame) -> None:
    publish_landing_tables(
        warehouse,
        store_parsed(warehouse, lines, STREAMED_TABLE),
        STREAMED_TABLE,
        append=True,
    )


def _append_files(source: Stage, warehouse: Warehouse, blocks: DataFrame) -> None:
    parsed = parse_files(warehouse, blocks, STREAMED_TABLE)
    file_names_df = parsed.read(warehouse.spark).select("file_name").distinct()
    listing_df = source.listing(source.files(required=False)).join(
        file_names_df, "file_name", "right"
    )
    publish_landing_tables(warehouse, parsed, STREAMED_TABLE, listing_df, append=True)
    _append_hidden_and_empty_files(source, warehouse)


def _append_hidden_and_empty_files(source: Stage, warehouse: Warehouse) -> None:
    """Ingest hidden and empty files, which Spark's file source ignores, unless they were already ingested."""
    files = [
        file
        for file in source.files(required=False)
        if is_hidden(file.file_name) or not file.size_bytes
    ]
    if files and _FILE_COUNTS_TABLE in warehouse.tables():
        ingested_df = source.listing(files).join(
            warehouse.read(_FILE_COUNTS_TABLE), "file_name", "semi"
        )
        ingested_names = {row.file_name for row in ingested_df.collect()}
        files = [file for file in files if file.file_name not in ingested_names]
    if files := [file for file in files if not file.skipped]:
        with ScratchSpace(warehouse.spark) as scratch:
            parsed = parse_files(
                warehouse, source.blocks(files, scratch), STREAMED_TABLE
            )
        publish_landing_tables(
            warehouse, parsed, STREAMED_TABLE, source.listing(files), append=True
        )
