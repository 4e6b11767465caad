"""A directory of Parquet tables with atomic commits.

Parquet has no UPDATE, and overwriting a table in place leaves it partially written if the job fails. Each write
therefore goes to a new directory, and a small versioned manifest in `_commits` lists the paths of each table.
Readers see the latest manifest. Only one writer at a time is supported.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from copy import copy
from threading import Lock
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.schema import TABLES
from starloom.sources.folders import (
    Folder,
    OwnedFolder,
    TemporaryFolder,
    iter_path_and_ancestors,
)
from starloom.sources.parquet import (
    MetricValues,
    MetricExpressions,
    Stored,
    write_parquet,
)
from starloom.sources.scratch import get_checkpoint_dir


class Warehouse:
    """The tables under a root directory. A standalone `<table>.parquet` there is used until a write replaces it."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open the warehouse at `root`, or create an empty temporary one that is deleted at application exit."""
        self.spark = spark
        self.root = (
            Folder(spark, root)
            if root
            else TemporaryFolder(spark, get_checkpoint_dir(spark))
        )
        self._commits = Folder(spark, self.root / "_commits")
        self._in_transaction = False
        self._append_lock = Lock()
        self._written: dict[str, OwnedFolder] = {}
        self._version = self._last_version()
        committed_tables, self._notes = (
            self._read_state(f"{self._version}.json") if self._version else ({}, {})
        )
        self._tables = self._plain_tables() | committed_tables

    @classmethod
    def branch(
        cls, spark: SparkSession, source: str, target: str | None = None
    ) -> Self:
        """Open a warehouse at `target` as a zero-copy clone of the declared tables in `source`.

        The source is modified only if it is also the target. A target that already has tables keeps its state.
        """
        warehouse = cls(spark, target)
        if not warehouse._tables:
            source_warehouse = cls(spark, source)
            warehouse._tables = {
                table: dataset
                for table, dataset in source_warehouse._tables.items()
                if table in TABLES
            }
            warehouse._notes = {
                name: note
                for name, note in source_warehouse._notes.items()
                if name in TABLES
            }
        return warehouse

    def tables(self) -> list[str]:
        return sorted(self._tables)

    def stored(self, table: str) -> Stored:
        """Return the schema and paths of a table."""
        if table not in self._tables:
            raise LookupError(f"There is no table {table} in {self.root.location}.")
        return self._tables[table]

    def read(self, table: str) -> DataFrame:
        """Read the current snapshot of a table. Later writes do not affect the returned DataFrame."""
        return self.stored(table).read(self.spark)

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically, or roll back if it raises.

        Nested blocks and threads started within the block join the outer transaction.
        """
        if self._in_transaction:
            yield
            return
        previous_state = dict(self._tables), dict(self._notes)
        self._in_transaction = True
        try:
            yield
            if (self._tables, self._notes) != previous_state:
                self._commit()
        except BaseException:
            self._tables, self._notes = previous_state
            raise
        finally:
            self._in_transaction = False

    def write(
        self,
        label: str,
        rows: DataFrame,
        metrics: MetricExpressions | None = None,
        split_by: Column | None = None,
        codec: str | None = None,
    ) -> Stored:
        """Write rows without committing them to a table, so one partitioned write can feed several tables."""
        output_dir = OwnedFolder(self.spark, self.root / f"data/{label}")
        self._written[output_dir.location] = output_dir
        dataset = write_parquet(rows, output_dir.location, metrics, split_by, codec)
        if not dataset.paths:
            output_dir.remove(output_dir.location)
        return dataset

    def write_partitions(
        self, label: str, rows: DataFrame, partition_key: Column
    ) -> Stored:
        """Write partitioned rows, rebalancing to avoid small files and spread large partitions across tasks.

        `partition_key` must be non-null and have low cardinality.
        """
        rows = rows.withColumn("_partition", partition_key).hint(
            "rebalance", "_partition"
        )
        return self.write(label, rows, split_by=F.col("_partition"))

    def has_written(self, path: str) -> bool:
        """Return whether this instance wrote the path. An instance only deletes paths it wrote."""
        return not self._written.keys().isdisjoint(iter_path_and_ancestors(path))

    def discard(self, paths: Iterable[str]) -> None:
        """Delete files or directories written by this instance. No table may still depend on them."""
        for path in paths:
            [output_dir] = self._written.keys() & set(iter_path_and_ancestors(path))
            self._written[output_dir].remove(path)

    @contextmanager
    def staging(self, dataset: Stored) -> Iterator[DataFrame]:
        """Read a dataset this instance wrote and will never commit, then delete it on exit, even on error."""
        try:
            yield dataset.read(self.spark)
        finally:
            self.discard(dataset.paths)

    def replace(
        self,
        table: str,
        rows: DataFrame | Stored,
        metrics: MetricExpressions | None = None,
    ) -> MetricValues:
        """Overwrite a table with `rows`."""
        dataset = rows if isinstance(rows, Stored) else self.write(table, rows, metrics)
        with self.transaction():
            self._tables[table] = dataset
        return dataset.figures

    def append(
        self,
        table: str,
        rows: DataFrame | Stored,
        metrics: MetricExpressions | None = None,
    ) -> MetricValues:
        """Append rows to a table, creating it if it does not exist."""
        dataset = rows if isinstance(rows, Stored) else self.write(table, rows, metrics)
        with self.transaction(), self._append_lock:
            self._tables[table] = (
                self._tables.get(table, Stored(dataset.schema)) + dataset
            )
        return dataset.figures

    def create(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if table not in self._tables:
            self.replace(table, Stored(schema.toNullable()))

    def save_state(self) -> str:
        """Snapshot the current tables and metadata and return the name to pass to `saved_state`. No data is copied."""
        snapshot_name = f"state-{uuid4().hex}.json"
        self._write_state(snapshot_name)
        return snapshot_name

    def saved_state(self, snapshot_name: str) -> Self:
        """Return the warehouse as of a saved snapshot, for read-only use."""
        snapshot = copy(self)
        snapshot._tables, snapshot._notes = self._read_state(snapshot_name)
        return snapshot

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value committed with the tables, such as a stream offset.

        A branch inherits only the entries named after a declared table.
        """
        return self._notes.get(name, default)

    def set_note(self, name: str, value: Any) -> None:
        with self.transaction():
            self._notes[name] = value

    def _plain_tables(self) -> dict[str, Stored]:
        existing_tables = (
            table for table in TABLES if self.root.holds(f"{table}.parquet")
        )
        return {
            table: Stored(TABLES[table], (self.root / f"{table}.parquet",))
            for table in existing_tables
        }

    def _last_version(self) -> int:
        """Find the latest version. Versions are consecutive from 1, so a binary search avoids listing all commits."""

        def is_missing(version: int) -> bool:
            return not self._commits.holds(f"{version}.json")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _read_state(
        self, manifest_name: str
    ) -> tuple[dict[str, Stored], dict[str, Any]]:
        manifest = json.loads(self._commits.read_text(manifest_name))
        tables = {
            table: Stored(
                StructType.fromJson(entry["schema"]),
                tuple(
                    path if ":/" in path else self.root / path
                    for path in entry["paths"]
                ),
            )
            for table, entry in manifest["tables"].items()
        }
        return tables, manifest["notes"]

    def _commit(self) -> None:
        self._write_state(f"{self._version + 1}.json")
        self._version += 1

    def _write_state(self, manifest_name: str) -> None:
        """Write a manifest. Paths under the root are stored relative to it so the warehouse can be moved or copied."""
        tables = {
            table: {
                "schema": dataset.schema.jsonValue(),
                "paths": [path.removeprefix(self.root / "") for path in dataset.paths],
            }
            for table, dataset in self._tables.items()
        }
        self._commits.create_text(
            manifest_name, json.dumps({"tables": tables, "notes": self._notes})
        )
