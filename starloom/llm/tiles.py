"""Exact pairwise comparison within hash buckets of any size, without materializing a row per pair.

Each bucket is split into blocks of bounded load, and a task compares a pair of blocks (a tile) as one matrix. Members
already known to be in the same cluster share a `label`. Blocks of a bucket's dominant label (the one with the highest
load) are never compared with each other, so a huge cluster of near-duplicates has linear cost. No pair with different
labels is skipped.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.tasks import spread

BLOCK_LOAD = 1024

_TILE_KEYS = ("bucket", "low_block", "high_block")
_ROWS_PER_OUTPUT_BATCH = 4096


@dataclass(frozen=True)
class Tile:
    """The rows of two blocks, or of one block compared with itself.

    `open_pairs[i, j]` is true if `left[i]` and `right[j]` are a candidate pair.
    """

    rows: pa.RecordBatch
    left: np.ndarray
    right: np.ndarray
    open_pairs: np.ndarray

    def pairs(self, match_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of the candidate pairs selected by a left-by-right boolean mask."""
        left_idx, right_idx = np.nonzero(match_mask & self.open_pairs)
        return self.left[left_idx], self.right[right_idx]

    def roots(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Return the lowest row index in each row's connected component, given the edges from `src` to `dst`.

        One link from each row to its root preserves the connectivity of the full edge list.
        """
        parent = np.arange(len(self.rows))
        while len(src):
            np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            unmerged = parent[src] != parent[dst]
            src = parent[src[unmerged]]
            dst = parent[dst[unmerged]]
        return parent


def compare_in_tiles(
    members: DataFrame,
    payloads: DataFrame,
    compare: Callable[[Tile], pa.RecordBatch | None],
    schema: str,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Show `compare` every two members of a bucket that have different labels, in exactly one tile of that bucket.

    `members` has the columns `bucket`, `node`, `label` and `load` (1 or more), and `payloads` has `node` and
    whatever `compare` needs.
    """
    tile_rows = lookup(_assign_tiles(members, block_load), payloads, "node", "inner")
    return (
        spread(tile_rows, *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS)
        .mapInArrow(partial(_compare_partition_tiles, compare), schema)
    )


def _assign_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Return one row per member and tile. Blocks of a bucket's dominant label (`core_label`) are numbered last."""
    total_load = F.sum("load")
    core = F.max(F.struct("load", "label"))
    needs_split = total_load > block_load
    buckets = (
        members.groupBy("bucket", "label")
        .agg(total_load.alias("load"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("labels"),
            F.when(needs_split, core["label"]).alias("core_label"),
            F.when(needs_split, F.ceil(core["load"] / block_load))
            .otherwise(0)
            .alias("core_blocks"),
            F.when(needs_split, F.ceil((total_load - core["load"]) / block_load))
            .otherwise(1)
            .alias("other_blocks"),
        )
        .where("labels > 1")
    )
    is_core = F.col("label") == F.col("core_label")
    salt = F.xxhash64("node")
    core_blocks = F.col("core_blocks")
    other_blocks = F.col("other_blocks")
    block = F.when(is_core, other_blocks + F.pmod(salt, core_blocks)).otherwise(
        F.pmod(salt, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_core, other_blocks).otherwise(other_blocks + core_blocks) - 1,
    )
    return (
        lookup(members, buckets, "bucket", "inner")
        .select(
            "bucket",
            "node",
            "label",
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("partner")
    )


def _compare_partition_tiles(
    compare: Callable[[Tile], pa.RecordBatch | None], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    results, num_rows = [], 0
    for _, tile_slices in groupby(_split_batches_by_tile(batches), itemgetter(0)):
        if result := compare(
            _build_tile(pa.concat_batches([batch for _, batch in tile_slices]))
        ):
            results.append(result)
            num_rows += len(result)
        if num_rows >= _ROWS_PER_OUTPUT_BATCH:
            yield pa.concat_batches(results)
            results, num_rows = [], 0
    if results:
        yield pa.concat_batches(results)


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    """Split batches at tile boundaries and yield (tile key, slice) pairs. A tile may span multiple batches."""
    for batch in filter(len, batches):
        keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEYS])
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield keys[start].tolist(), batch[start:stop]


def _build_tile(rows: pa.RecordBatch) -> Tile:
    blocks = rows["block"].to_numpy()
    labels = rows["label"].to_numpy()
    low_block = rows["low_block"][0].as_py()
    high_block = rows["high_block"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    is_candidate = labels[left, None] != labels[right]
    return Tile(
        rows,
        left,
        right,
        (
            is_candidate & (left[:, None] < right)
            if low_block == high_block
            else is_candidate
        ),
    )
