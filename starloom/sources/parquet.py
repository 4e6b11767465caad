"""Immutable, write-once Parquet datasets."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.functions.rows import fingerprint, named, create_empty_df, sum_columns
from starloom.sources.folders import (
    Folder,
    iter_path_and_ancestors,
    escape_glob,
    is_hidden,
)

MetricExpressions = Mapping[str, Column]
MetricValues = dict[str, Any]

_PARTITION_COLUMN = "part"
_PARTITION_PATH_PATTERN = re.compile(rf"(?:^|/){_PARTITION_COLUMN}=([^/]*)(?:/[^/]+)?$")


def part_name(path: str) -> str | None:
    """Return the partition value of a partition directory or a file in it, or None for any other path."""
    return match[1] if (match := _PARTITION_PATH_PATTERN.search(path)) else None


@dataclass(frozen=True)
class Stored:
    """A Parquet dataset: its schema, its directory or file paths, and the metrics collected during the write."""

    schema: StructType
    paths: tuple[str, ...] = ()
    figures: MetricValues = field(default_factory=dict)

    @classmethod
    def of_files(cls, schema: StructType, uris: Iterable[str]) -> "Stored":
        """Build a dataset from file URIs in the format of the `_metadata.file_path` column."""
        return cls(
            schema, tuple(sorted(unquote(uri).replace(":///", ":/", 1) for uri in uris))
        )

    def __add__(self, other: "Stored") -> "Stored":
        return Stored(self.schema, self.paths + other.paths)

    def __sub__(self, other: "Stored") -> "Stored":
        excluded_paths = set(other.paths)
        return Stored(
            self.schema,
            tuple(path for path in self.paths if path not in excluded_paths),
        )

    def without_files(self, spark: SparkSession, excluded: "Stored") -> "Stored":
        """Exclude the given files, replacing each affected directory path with the paths of its remaining files."""
        affected_paths = {
            path
            for file_path in excluded.paths
            for path in iter_path_and_ancestors(file_path)
        }
        paths = []
        for path in self.paths:
            expanded_paths = (
                Folder(spark, path).file_sizes() if path in affected_paths else [path]
            )
            paths += sorted(
                entry
                for entry in expanded_paths
                if not is_hidden(entry.removeprefix(path))
            )
        if unknown_paths := set(excluded.paths) - set(paths):
            raise LookupError(f"{min(unknown_paths)} is none of the stored files.")
        return Stored(self.schema, tuple(paths)) - excluded

    def read(self, spark: SparkSession) -> DataFrame:
        if not self.paths:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(*map(escape_glob, self.paths))

    def parts(self, *partition_values: str) -> "Stored":
        """Return a dataset containing only the given partitions."""
        return Stored(
            self.schema,
            tuple(path for path in self.paths if part_name(path) in partition_values),
        )

    def select(self, columns: Iterable[str]) -> "Stored":
        return Stored(StructType([self.schema[name] for name in columns]), self.paths)


def surplus_rows(
    spark: SparkSession, before: Stored, after: Stored, **labels: Any
) -> DataFrame:
    """Return the `labels` of each row whose count changed, with the difference (after - before) as `surplus`.

    Rows are compared by fingerprint to avoid buffering or shuffling their values. Paths in both datasets are not read.
    """
    removed_df = (before - after).read(spark)
    added_df = (after - before).read(spark)
    changes_df = removed_df.withColumn("surplus", F.lit(-1)).unionByName(
        added_df.withColumn("surplus", F.lit(1))
    )
    changes_df = changes_df.select(
        "surplus", *named(labels), *fingerprint(added_df.columns)
    )
    return (
        changes_df.groupBy(*changes_df.columns[1:])
        .agg(*sum_columns("surplus"))
        .where("surplus != 0")
        .select(*labels, "surplus")
    )


def write_parquet(
    df: DataFrame,
    path: str,
    metrics: MetricExpressions | None = None,
    split_by: Column | None = None,
    codec: str | None = None,
) -> Stored:
    """Write a DataFrame to a new directory, optionally partitioned by `split_by`.

    `metrics` are aggregates observed during the write, so they need no second scan and retried tasks are
    counted once. Columns prefixed with an underscore are available to the metrics but are not written.
    `codec` defaults to the session's compression setting.
    """
    observation = Observation()
    if metrics:
        df = df.observe(observation, *named(metrics))
    helper_columns = [name for name in df.columns if name.startswith("_")]
    schema = StructType(
        [column for column in df.schema if column.name not in helper_columns]
    ).toNullable()
    if split_by is None:
        df.drop(*helper_columns).write.parquet(path, compression=codec)
        paths = (path,)
    else:
        df.withColumn(_PARTITION_COLUMN, split_by).drop(
            *helper_columns
        ).write.partitionBy(_PARTITION_COLUMN).parquet(path, compression=codec)
        paths = tuple(
            f"{path}/{name}"
            for name in Folder(df.sparkSession, path).names()
            if part_name(name)
        )
    return Stored(schema, paths, observation.get if metrics else {})
