"""Date keys (yyyyMMdd integers) and the date dimension they reference."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def date_key(date_col: Column) -> Column:
    """Convert a date to its yyyyMMdd key."""
    return (
        F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("bigint")


def date_from_key(key_col: str) -> Column:
    """Convert a date key column to a date, or null if the key is not a valid date."""
    digits = F.col(key_col).cast("string")
    iso_date = F.concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return F.when(F.col(key_col).between(10000101, 99991231), iso_date.try_cast("date"))


def year_from_key(key_col: str) -> Column:
    """Extract the year (yyyy) from a date key column."""
    return F.floor(F.col(key_col) / 10000).try_cast("int")


def year_month_from_key(key_col: str) -> Column:
    """Extract the year and month (yyyyMM) from a date key column."""
    return F.floor(F.col(key_col) / 100).try_cast("int")


def year_month(date_col: Column) -> Column:
    """Convert a date to a yyyyMM integer."""
    return F.year(date_col) * 100 + F.month(date_col)


def month_index(month: Column) -> Column:
    """Convert a yyyyMM month to a consecutive index for computing month differences."""
    return (F.floor(month / 100) * 12 + month % 100).cast("int")


@dataclass(frozen=True)
class Calendar:
    """The range of valid order and ship dates for fact rows.

    The range is contiguous, so a date lookup is a range check and needs no join.
    """

    first: date = date(2020, 1, 1)
    last: date = date(2030, 12, 31)

    def covers(self, date_col: Column) -> Column:
        return date_col.between(self.first, self.last)

    def key_of(self, date_col: Column) -> Column:
        """Convert a date to its key, or null if it is outside the calendar."""
        return F.when(self.covers(date_col), date_key(date_col))

    def spans_key(self, key_col: str) -> Column:
        """Check whether a date key is within the calendar's key range, even if it is not a valid date."""
        return F.col(key_col).between(
            int(f"{self.first:%Y%m%d}"), int(f"{self.last:%Y%m%d}")
        )

    def day_of(self, key_col: str) -> Column:
        """Convert a date key column to a date, or null if it is outside the calendar."""
        return F.when(self.spans_key(key_col), date_from_key(key_col))

    def days(self, spark: SparkSession) -> DataFrame:
        """Build the date dimension. Weeks are ISO weeks, and `day_of_week` starts at Sunday = 0."""
        offsets_df = spark.range((self.last - self.first).days + 1, numPartitions=1)
        date_col = F.date_add(F.lit(self.first), F.col("id").cast("int"))
        return offsets_df.select(
            date_key(date_col).alias("date_key"),
            date_col.alias("full_date"),
            F.year(date_col).alias("year"),
            F.quarter(date_col).alias("quarter"),
            F.month(date_col).alias("month"),
            F.monthname(date_col).alias("month_name"),
            F.weekofyear(date_col).alias("week"),
            F.dayofmonth(date_col).alias("day"),
            (F.dayofweek(date_col) - 1).alias("day_of_week"),
            F.dayname(date_col).alias("day_name"),
            (F.weekday(date_col) >= 5).alias("is_weekend"),
        )
