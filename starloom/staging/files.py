"""Parse and write staged files in a single pass.

A task cannot identify header lines, since line numbers depend on what other tasks read. Lines that look like order
lines are therefore written as accepted immediately, and only the few remaining ones are numbered and classified later.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.parquet import Stored
from starloom.sources.scratch import ScratchSpace
from starloom.sources.stage import (
    compute_line_offsets,
    with_line_numbers,
    with_positions,
)
from starloom.sources.warehouse import Warehouse
from starloom.staging.lines import ACCEPTED, SKIPPED, parse_lines

_SUSPECT = "doubtful"


def parse_files(warehouse: Warehouse, blocks_df: DataFrame, label: str) -> Stored:
    """Parse file blocks with `parse_lines` and write them partitioned by outcome. Rejects include their line number."""
    spark, outcome = warehouse.spark, F.col("outcome")
    initial_columns = {
        "line_no": F.lit(None).cast("bigint"),
        "_has_digit": F.col("line").rlike("[0-9]"),
    }
    parsed_df = parse_lines(with_positions(blocks_df).withColumns(initial_columns))
    partition_key = F.when(
        (outcome == ACCEPTED) & F.col("_has_digit"), ACCEPTED
    ).otherwise(_SUSPECT)
    dataset = warehouse.write(label, parsed_df, split_by=partition_key)

    with ScratchSpace(spark) as scratch:
        offsets_df = scratch.keep(compute_line_offsets(dataset.read(spark)))
        accepted_df = with_line_numbers(
            dataset.parts(ACCEPTED).read(spark).select("*", "_metadata.file_path"),
            offsets_df,
        )
        files_with_header = (
            accepted_df.where("line_no = 1").select("file_path").distinct().collect()
        )
        misclassified_files = Stored.of_files(
            dataset.schema, (file_path for (file_path,) in files_with_header)
        )
        with warehouse.staging(
            dataset.parts(_SUSPECT) + misclassified_files
        ) as suspect_df:
            reclassified_df = with_line_numbers(suspect_df, offsets_df)
            reclassified_df = reclassified_df.withColumn(
                "outcome", F.when(F.col("line_no") == 1, SKIPPED).otherwise(outcome)
            )
            accepted_files = dataset.parts(ACCEPTED).without_files(
                spark, misclassified_files
            )
            return accepted_files + warehouse.write(
                label, reclassified_df, split_by=outcome
            )
