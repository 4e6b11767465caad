"""Cleaning and parsing of raw string columns. Unparseable values become null, even in ANSI mode."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_DAY_YEAR_PATTERN = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]{1,15}(?:\.[0-9]*)?|\.[0-9]+)\z"


def trim_columns(*column_names: str) -> list[Column]:
    """Trim leading and trailing spaces from the given columns. Tabs are preserved."""
    return [F.trim(name).alias(name) for name in column_names]


def parse_date(text: Column) -> Column:
    """Parse a valid date in M/d/yyyy format. Leading zeros are optional."""
    year = F.substring(text, -4, 4)
    month = F.substring_index(text, "/", 1)
    day = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    return F.when(
        text.rlike(MONTH_DAY_YEAR_PATTERN),
        F.concat_ws("-", year, month, day).try_cast("date"),
    )


def parse_amount(text: Column) -> Column:
    """Parse a plain decimal string as a double. A cast alone would also accept exponents, `NaN` and `1d`."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_quantity(text: Column) -> Column:
    """Parse a plain decimal string as an integer, rounding half away from zero."""
    return F.when(
        text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(18,0)").cast("bigint")
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the conditions that are true, or an empty string if none are."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
