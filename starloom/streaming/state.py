"""Keyed streaming state tables, hash-partitioned by key so a micro-batch reads only the partitions it affects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The partitioning of persisted state depends on this value, so it cannot change once a stream has started.
NUM_BUCKETS = 16


def hash_bucket(key_col: str) -> Column:
    return F.pmod(F.xxhash64(key_col), F.lit(NUM_BUCKETS))


def get_bucket_partitions(df: DataFrame, key_col: str) -> list[str]:
    """Return the names of the bucket partitions that the keys in `df` hash to."""
    return [
        str(bucket)
        for (bucket,) in df.select(hash_bucket(key_col)).distinct().collect()
    ]
