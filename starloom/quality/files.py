"""Quality checks for staged files, read from the `stage` directory if given, otherwise the `csv_lines` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import sum_or_zero
from starloom.operators.joins import lookup
from starloom.operators.ordering import with_row_number
from starloom.schema import LANDING_COLUMNS
from starloom.sources.scratch import ScratchSpace, materialize
from starloom.sources.stage import (
    Stage,
    require_lines,
    read_staged_lines,
    with_positions,
)
from starloom.sources.warehouse import Warehouse
from starloom.staging.files import parse_files
from starloom.staging.lines import (
    FILE_COUNTS,
    summarize_file_results,
    is_data_line,
    parse_lines,
)

EXPECTED_HEADER = ",".join(LANDING_COLUMNS).upper()


def stage_file_listing(
    spark: SparkSession, root: str, stage: str | None = None
) -> DataFrame:
    """List the staged files with their sizes and header validity. Raise an error if there are none."""
    if stage is not None:
        return _list_files(spark, Stage(spark, stage))
    lines_df = require_lines(Warehouse(spark, root).read("csv_lines"))
    return lines_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.sum(F.octet_length("line") + 1).alias("size_bytes"),
        F.count_if(is_data_line()).alias("data_lines"),
        F.bool_or((F.col("line_no") == 1) & (F.col("line") == EXPECTED_HEADER)).alias(
            "header_ok"
        ),
    )


def landing_file_results(
    spark: SparkSession, root: str, stage: str | None = None
) -> DataFrame:
    """Count parsed, loaded and rejected lines per file, and add a totals row with a null file name."""
    if stage is None:
        results_df = summarize_file_results(
            parse_lines(Warehouse(spark, root).read("csv_lines"))
        )
    else:
        source = Stage(spark, stage)
        files = source.files(required=False)
        parsed = parse_files(
            Warehouse(spark), source.blocks(files, ScratchSpace(spark)), "parsed_lines"
        )
        results_df = summarize_file_results(parsed.read(spark), source.listing(files))
    results_df = materialize(
        results_df.select("file_name", "status", *FILE_COUNTS, "first_error_line")
    )
    totals_df = results_df.agg(*(sum_or_zero(name).alias(name) for name in FILE_COUNTS))
    return results_df.unionByName(totals_df, allowMissingColumns=True)


def stage_duplicate_files(
    spark: SparkSession, root: str, stage: str | None = None
) -> DataFrame:
    """Find files that contain the same lines in the same order, ignoring the header.

    File contents are never collected. An order-independent checksum first rules out most files without
    shuffling their lines. The rest are compared using a 180-bit digest of each line and its position.
    """
    body_lines_df = read_staged_lines(Warehouse(spark, root), stage).where(
        F.col("line_no") != 1
    )
    candidates_df = materialize(
        _find_duplicate_files(body_lines_df, [F.xxhash64("line")]).select("file_name")
    )
    hashed_df = lookup(body_lines_df, candidates_df, "file_name", "semi").withColumn(
        "line", F.sha2("line", 256)
    )
    numbered_df = with_row_number(hashed_df, "file_name", "line_no", "position")
    numbered_df = numbered_df.withColumn(
        "digest", F.sha2(F.concat_ws(":", "position", "line"), 256)
    )
    digest_chunks = [
        F.conv(F.substring("digest", start, 15), 16, 10).cast("bigint")
        for start in (1, 16, 31)
    ]
    return _find_duplicate_files(numbered_df, digest_chunks).select(
        "file_name", "first_file", "copies", "fingerprint.body_lines"
    )


def _list_files(spark: SparkSession, stage: Stage) -> DataFrame:
    """Build the file listing in a single scan, without materializing the lines.

    A file's first line is the one with the minimum position in its first block.
    """

    def first_line_matches(condition: Column) -> Column:
        position = F.when(F.col("block") == 0, F.col("position"))
        return F.min(F.when(condition, position)).eqNullSafe(F.min(position))

    files = stage.files()
    is_nonblank = F.trim("line") != ""
    lines_df = with_positions(stage.blocks(files, ScratchSpace(spark)))
    file_stats_df = lines_df.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        (F.count_if(is_nonblank) - first_line_matches(is_nonblank).cast("int")).alias(
            "data_lines"
        ),
        first_line_matches(F.col("line") == EXPECTED_HEADER).alias("header_ok"),
    )
    listing_df = (
        stage.listing(files)
        .join(file_stats_df, "file_name", "left")
        .fillna(0)
        .fillna(False)
    )
    return listing_df.select(
        "file_name", "line_count", "size_bytes", "data_lines", "header_ok"
    )


def _find_duplicate_files(lines_df: DataFrame, line_hashes: list[Column]) -> DataFrame:
    """Return files whose fingerprint (line count and XOR of line hashes) matches another file's."""
    checksums = F.array(*map(F.bit_xor, line_hashes)).alias("hashes")
    fingerprint = F.struct(F.count("*").alias("body_lines"), checksums)
    files_df = lines_df.groupBy("file_name").agg(fingerprint.alias("fingerprint"))
    groups_df = files_df.groupBy("fingerprint").agg(
        F.min("file_name").alias("first_file"), F.count("*").alias("copies")
    )
    return lookup(files_df, groups_df.where("copies > 1"), "fingerprint", "inner")
