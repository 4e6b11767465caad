"""Parse staged lines into the landing columns and compute per-file load statistics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.csv import count_fields, parse_field_values, split_fields
from starloom.functions.rows import with_columns_evaluated_once
from starloom.schema import LANDING_COLUMNS

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
REJECT_COLUMNS = ("file_name", "line_no", "line", "reason", "field_count")
FILE_COUNTS = ("rows_parsed", "rows_loaded", "errors_seen")


def is_data_line() -> Column:
    """Return a predicate that excludes header and blank lines."""
    return ~F.col("line_no").eqNullSafe(1) & (F.trim("line") != "")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding its `outcome`, the landing columns if accepted, and a `reason` if rejected.

    Only rejected lines retain their raw text. Their `field_count` is null if the quoting is malformed.
    """
    expected_count = len(LANDING_COLUMNS)
    field_count = F.col("field_count")
    outcome = (
        F.when(~is_data_line(), SKIPPED)
        .when(field_count == expected_count, ACCEPTED)
        .otherwise(REJECTED)
    )
    reject_reason = F.when(field_count < expected_count, "too_few").when(
        field_count > expected_count, "too_many"
    )
    is_accepted = F.col("outcome") == ACCEPTED
    is_rejected = F.col("outcome") == REJECTED
    return (
        with_columns_evaluated_once(lines_df, {"fields": split_fields(F.col("line"))})
        .withColumn("field_count", count_fields(F.col("fields")))
        .withColumn("outcome", outcome)
        .withColumns(
            {
                "size_bytes": F.octet_length("line") + 1,
                "line": F.when(is_rejected, F.col("line")),
                "reason": F.when(is_rejected, reject_reason.otherwise("quoting")),
                "fields": F.when(is_accepted, parse_field_values(F.col("fields"))),
            }
        )
        .selectExpr(
            "* EXCEPT (fields)",
            *(f"get(fields, {i}) AS {name}" for i, name in enumerate(LANDING_COLUMNS)),
        )
    )


def summarize_file_results(
    parsed_df: DataFrame, listing_df: DataFrame | None = None
) -> DataFrame:
    """Return one row per file with its size, parsed, loaded and rejected line counts, first error and status.

    If a stage's `listing_df` is given, every listed file is included, with its size on disk.
    """
    is_rejected = F.col("outcome") == REJECTED
    stats_df = parsed_df.groupBy("file_name").agg(
        F.sum("size_bytes").alias("size_bytes"),
        F.count_if(F.col("outcome") != SKIPPED).alias("rows_parsed"),
        F.count_if(F.col("outcome") == ACCEPTED).alias("rows_loaded"),
        F.count_if(is_rejected).alias("errors_seen"),
        F.min(F.when(is_rejected, F.col("line_no"))).alias("first_error_line"),
        F.min_by("reason", F.when(is_rejected, F.col("line_no"))).alias("first_error"),
    )
    if listing_df is None:
        files_df = stats_df.withColumn("skipped", F.lit(False))
    else:
        files_df = listing_df.join(
            stats_df.drop("size_bytes"), "file_name", "left"
        ).fillna(0, FILE_COUNTS)
    status = F.when(F.col("skipped"), "SKIPPED_AS_HIDDEN").when(
        F.col("errors_seen") == 0, "LOADED"
    )
    status = status.when(F.col("rows_loaded") == 0, "LOAD_FAILED").otherwise(
        "PARTIALLY_LOADED"
    )
    return files_df.select(*stats_df.columns, status.alias("status"))
