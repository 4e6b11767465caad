"""Surrogate keys for new rows.

Both generators are deterministic: they depend only on the rows' values, not on their order or partitioning, so
task retries and reruns assign the same keys. The rows must be unique on the `values` columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.ordering import with_exclusive_running_total

KeyGenerator = Callable[[DataFrame, Sequence[str], str, int], DataFrame]

LANES = 4096


def greatest_key(stored: DataFrame, key: str) -> int:
    """Return the maximum stored key, or 0 for an empty table."""
    return stored.agg(F.max(key)).first()[0] or 0


def interleaved_keys(
    rows: DataFrame, values: Sequence[str], key: str, above: int
) -> DataFrame:
    """Add unique keys greater than `above`, with small gaps, in a single shuffle.

    Rows are hashed evenly into `LANES` buckets, and each bucket assigns keys independently with a stride of `LANES`.
    """
    bucket = F.pmod(F.xxhash64(*values), F.lit(LANES))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*values)).cast("bigint")
        - 1
    )
    return rows.withColumn(key, above + row_index * LANES + bucket + 1)


def consecutive_keys(
    rows: DataFrame, values: Sequence[str], key: str, above: int
) -> DataFrame:
    """Add consecutive keys starting at `above` + 1, ordered by `values`. This costs a sort and a write."""
    return with_exclusive_running_total(rows, values, F.lit(1), key).withColumn(
        key, above + F.col(key) + 1
    )
