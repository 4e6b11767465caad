"""Time-based train/test split that prevents data leakage."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_HOLDOUT_YEAR = 2024


def ordered_before(year: int) -> Column:
    """Return a predicate matching facts ordered before January 1 of `year`."""
    return F.col("order_date_key") < year * 10000 + 101
