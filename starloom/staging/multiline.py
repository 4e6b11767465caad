"""Reassemble CSV records with line breaks in quoted fields from numbered lines.

Reading these files in multiline mode would assign each file to a single task. This approach keeps them splittable
and only looks ahead from the few lines whose quoting is malformed when parsed alone.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.csv import count_fields, split_fields
from starloom.schema import LANDING_COLUMNS
from starloom.staging.lines import is_data_line

_LINE_KEY = ["file_name", "line_no"]


def find_multiline_records(lines_df: DataFrame, max_lines: int) -> DataFrame:
    """Find the shortest valid `record`, if any, starting at each line with malformed quoting.

    `first_no` and `last_no` give the record's line range.
    """
    line_no = F.col("line_no")
    lookahead_df = lines_df.where(
        is_data_line() & count_fields(split_fields(F.col("line"))).isNull()
    ).select(
        "file_name",
        line_no.alias("first_no"),
        F.explode(F.sequence(line_no, line_no + max_lines - 1)).alias("line_no"),
    )
    cumulative_lines = F.collect_list("line").over(
        Window.partitionBy("file_name", "first_no").orderBy(line_no)
    )
    return (
        lines_df.join(lookahead_df, _LINE_KEY)
        .withColumn("record", F.array_join(cumulative_lines, "\n"))
        .where(count_fields(split_fields(F.col("record"))) == len(LANDING_COLUMNS))
        .groupBy("file_name", "first_no")
        .agg(
            F.min(line_no).alias("last_no"), F.min_by("record", line_no).alias("record")
        )
    )


def merge_multiline_records(lines_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Replace the lines of each multiline record with a single row that keeps the first line number."""
    consumed_lines_df = records_df.select(
        "file_name", F.explode(F.sequence("first_no", "last_no")).alias("line_no")
    )
    merged_lines_df = records_df.select("file_name", "first_no", "record").toDF(
        *_LINE_KEY, "line"
    )
    return lines_df.join(consumed_lines_df, _LINE_KEY, "anti").unionByName(
        merged_lines_df
    )
