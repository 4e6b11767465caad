"""Lookup joins that tolerate skewed join keys."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.sources.folders import Folder
from starloom.sources.parquet import Stored

# A hash table cannot spill, and this much Parquet expands to a few hundred MB in memory.
HASHED_BYTES_PER_TASK = 16 << 20


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
) -> DataFrame:
    """Join `rows`, which may be arbitrarily skewed, to a `table` that has few rows per key.

    No broadcast is forced: Spark broadcasts the table if its size is under the threshold. Otherwise, adaptive
    query execution (AQE) splits skewed partitions across tasks. This requires a dedicated shuffle on both
    sides of the join, but Spark would silently share the shuffle of an aggregation on the same key just
    before or after it. Adding the key's hash to the join keys prevents that.

    `condition` is an additional join predicate. The key columns appear once, with the values from `rows`.
    Keys of different types are cast to their common type before hashing; incompatible types raise an error.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    right_aliases = {key: f"_their_{key}" for key in join_keys}
    left_keys, right_keys = (
        [f"`{name}`" for name in names] for names in (join_keys, right_aliases.values())
    )
    left_types = dict(rows.dtypes)
    right_types = dict(table.dtypes)
    for i, key in enumerate(join_keys):
        if left_types[key] != right_types[key]:
            [(_, common_type)] = (
                rows.select(left_keys[i]).union(table.select(left_keys[i])).dtypes
            )
            left_keys[i], right_keys[i] = (
                f"CAST({side[i]} AS {common_type})" for side in (left_keys, right_keys)
            )
    predicates = [
        *map("{} = {}".format, left_keys, right_keys),
        f"_hash = hash({', '.join(right_keys)})",
    ]
    keys_match = F.expr(" AND ".join(predicates))
    return (
        rows.selectExpr("*", f"hash({', '.join(left_keys)}) AS _hash")
        .join(
            table.withColumnsRenamed(right_aliases),
            keys_match if condition is None else keys_match & condition,
            how,
        )
        .drop("_hash", *right_aliases.values())
    )


def lookup_table(spark: SparkSession, stored: Stored) -> DataFrame:
    """Read a table with unique keys as the build side of a `lookup`, so that probe rows stream without buffering.

    If the table is too large to broadcast, a sort-merge join would sort all rows of a skewed key in one task.
    Hint a shuffled hash join instead, unless the table's partitions would be too large to hash in memory.
    """
    size_bytes = sum(
        sum(Folder(spark, path).file_sizes().values()) for path in stored.paths
    )
    max_hash_bytes = HASHED_BYTES_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    table = stored.read(spark)
    return (
        table.hint("shuffle_hash")
        if _get_broadcast_threshold(spark) < size_bytes <= max_hash_bytes
        else table
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
