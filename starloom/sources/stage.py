"""List staged text files from file system metadata and read them as lines."""

from collections.abc import Sequence
from fnmatch import fnmatchcase
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.rows import create_literal_df, create_empty_df, union_all
from starloom.operators.joins import lookup
from starloom.schema import BIGINT, BOOLEAN, STRING, columns
from starloom.sources.folders import Folder, escape_glob, is_hidden
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse

_EMPTY_STAGE_MESSAGE = (
    "The stage holds no file. Deliver the CSV files before starting the load."
)
_BLOCKS_SCHEMA = columns(file_name=STRING, block=BIGINT, line=STRING)
_LISTING_SCHEMA = columns(file_name=STRING, size_bytes=BIGINT, skipped=BOOLEAN)


class EmptyStageError(RuntimeError):
    """Raised when the stage is missing or has nothing to load."""


class StagedFile(NamedTuple):
    """A file's path relative to the stage, its size on disk, and whether it is skipped as an incomplete upload."""

    file_name: str
    size_bytes: int
    skipped: bool


class Stage:
    """A read-only directory of plain or compressed source files, scanned recursively."""

    def __init__(self, spark: SparkSession, location: str, skip_hidden: bool = False):
        """Open the stage at `location`, which may end in a `*` glob such as `/stage/*.csv` to filter files.

        With `skip_hidden`, files and directories named like incomplete uploads are listed but not read.
        """
        parent_dir, _, name = str(location).rpartition("/")
        self._spark = spark
        self._skip_hidden = skip_hidden
        self._folder = Folder(spark, (parent_dir or ".") if "*" in name else location)
        self._pattern = name if "*" in name else "*"
        if not self._folder.exists():
            raise EmptyStageError(f"The stage {self._folder.location} does not exist.")
        self._base = (
            self._folder.location.rpartition("/")[0]
            if self._folder.is_file()
            else self._folder.location
        )

    def files(self, required: bool = True) -> list[StagedFile]:
        """List all matching files, including hidden and empty ones.

        With `required`, raise if there are no files to load, since the load would empty the landing table.
        """
        sizes = {
            path.removeprefix(f"{self._base}/"): size
            for path, size in self._folder.file_sizes().items()
        }
        names = sorted(
            name
            for name in sizes
            if fnmatchcase(PurePosixPath(name).name, self._pattern)
        )
        files = [
            StagedFile(name, sizes[name], self._skip_hidden and is_hidden(name))
            for name in names
        ]
        if required and all(file.skipped for file in files):
            raise EmptyStageError(_EMPTY_STAGE_MESSAGE)
        return files

    def listing(self, files: Sequence[StagedFile]) -> DataFrame:
        return create_literal_df(
            self._spark, (file._asdict() for file in files), _LISTING_SCHEMA
        )

    def blocks(self, files: Sequence[StagedFile], scratch: ScratchSpace) -> DataFrame:
        """Read each `line` with its `file_name` and `block`, the start offset of its input split.

        Spark readers ignore hidden files, so those are copied to `scratch` and read from there.
        """
        direct_paths, copied_paths = [], []
        for name in (
            PurePosixPath(file.file_name)
            for file in files
            if file.size_bytes and not file.skipped
        ):
            if is_hidden(name.name):
                copied_paths.append(
                    scratch.folder.copy_in(
                        f"{self._base}/{name}", f"{name}/copy-{name.name[-8:]}"
                    )
                )
            else:
                direct_paths.append(f"{self._base}/{name}")
        block_dfs = [create_empty_df(self._spark, _BLOCKS_SCHEMA)]
        for paths, name in (
            (direct_paths, _relative_file_path(self._base)),
            (copied_paths, _relative_file_path(scratch.folder.location, 1)),
        ):
            if paths:
                block_dfs.append(
                    _with_blocks(
                        self._spark.read.text(list(map(escape_glob, paths))), name
                    )
                )
        return union_all(block_dfs)

    def lines(self, scratch: ScratchSpace) -> DataFrame:
        """Read all files as lines with line numbers."""
        return number_lines(self.blocks(self.files(), scratch), scratch)

    def stream(self, **options: object) -> DataFrame:
        """Stream the blocks of new files, excluding hidden and empty ones. A file never spans micro-batches."""
        reader = self._spark.readStream.options(
            recursiveFileLookup=True, pathGlobFilter=self._pattern, **options
        )
        return _with_blocks(
            reader.text(escape_glob(self._folder.location)),
            _relative_file_path(self._base),
        )


def with_positions(blocks_df: DataFrame) -> DataFrame:
    """Add a `position` that is consecutive within each block. Values are not stable across evaluations."""
    return blocks_df.withColumn("position", F.monotonically_increasing_id())


def compute_line_offsets(positioned_df: DataFrame) -> DataFrame:
    """Compute the per-block offset that converts `position` to a file line number. The input must be materialized."""
    preceding_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    ) - F.col("lines")
    return (
        positioned_df.groupBy("file_name", "block")
        .agg(F.count("*").alias("lines"), F.min("position").alias("first_position"))
        .select(
            "file_name",
            "block",
            (preceding_line_count - F.col("first_position") + 1).alias("offset"),
        )
    )


def with_line_numbers(positioned_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    joined_df = lookup(positioned_df, offsets_df, ["file_name", "block"], "inner")
    return joined_df.withColumn("line_no", F.col("position") + F.col("offset")).drop(
        "offset"
    )


def number_lines(blocks_df: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return (file_name, line_no, line) for every line. This materializes all lines in `scratch`."""
    positioned_df = scratch.keep(with_positions(blocks_df))
    return with_line_numbers(
        positioned_df, scratch.keep(compute_line_offsets(positioned_df))
    ).select("file_name", "line_no", "line")


def read_staged_lines(warehouse: Warehouse, stage_path: str | None) -> DataFrame:
    """Read numbered lines from the files in `stage_path`, or from the `csv_lines` table if it is None."""
    if stage_path is None:
        return warehouse.read("csv_lines")
    return Stage(warehouse.spark, stage_path).lines(ScratchSpace(warehouse.spark))


def require_lines(lines_df: DataFrame) -> DataFrame:
    """Return the input, or raise `EmptyStageError` if it is empty, as `Stage.files` does for an empty directory."""
    if lines_df.isEmpty():
        raise EmptyStageError(_EMPTY_STAGE_MESSAGE)
    return lines_df


def _with_blocks(text_df: DataFrame, file_name: Column) -> DataFrame:
    return text_df.select(file_name, "_metadata.file_block_start", "value").toDF(
        *_BLOCKS_SCHEMA.names
    )


def _relative_file_path(base_dir: str, trailing_segments: int = 0) -> Column:
    """Return the input file path relative to `base_dir`, dropping the last `trailing_segments` segments."""
    depth = len([segment for segment in base_dir.split("/") if segment])
    encoded_path = F.regexp_extract(
        "_metadata.file_path",
        f"^(?:[^/]+/+){{{depth}}}(.*)(?:/[^/]+){{{trailing_segments}}}$",
        1,
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
