"""Intermediate results materialized as Parquet in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage, and gives the planner accurate size
statistics for choosing a join strategy.
"""

import tempfile
from typing import Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from starloom.sources.folders import TemporaryFolder
from starloom.sources.parquet import MetricExpressions, Stored, write_parquet


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may fall back on a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starloom-"))
    return sc.getCheckpointDir()


class ScratchSpace:
    """Temporary storage for intermediate tables, deleted when its `with` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self.folder = TemporaryFolder(spark, get_checkpoint_dir(spark))

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard()

    def discard(self) -> None:
        self.folder.discard()

    def write(
        self,
        rows: DataFrame,
        metrics: MetricExpressions | None = None,
        split_by: Column | None = None,
        codec: str | None = None,
    ) -> Stored:
        return write_parquet(rows, self.folder / uuid4().hex, metrics, split_by, codec)

    def keep(self, rows: DataFrame) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back."""
        return self.write(rows).read(rows.sparkSession)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that must remain readable after the calling function returns."""
    return ScratchSpace(rows.sparkSession).keep(rows)
