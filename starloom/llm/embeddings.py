"""Cluster near-duplicate vectors using Euclidean p-stable LSH (Datar et al. 2004) and exact cosine similarity.

For unit vectors, cosine similarity determines Euclidean distance, so similar vectors fall into the same cell of a
randomly projected and shifted grid with a known probability. Each hash table has its own grid, and a pair is counted
only in the first table in which it collides.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import RaggedArray, hash_rows, slice_by_size
from starloom.llm.tiles import BLOCK_LOAD, Tile, compare_in_tiles
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace

# Comparing a vector with this many unrelated vectors costs about as much as shuffling it one more time.
_VECTORS_PER_BUCKET = 256
_MIN_PROJECTIONS = 8

# Cell width as a multiple of the maximum link distance. This ratio best separates similar from dissimilar pairs.
_CELL_WIDTH_RATIO = 5

# The low bits of a bucket id hold its hash table index.
_TABLE_MASK = 2**16 - 1
_CELLS_PER_CHUNK = 2**20


@dataclass(frozen=True)
class PStableLSH:
    """LSH with `tables` hash tables, each quantizing `projections` random projections into cells of size `width`."""

    threshold: float
    width: float
    projections: int
    tables: int
    seed: int = 0

    @classmethod
    def tuned(
        cls, num_vectors: int, threshold: float, recall: float, seed: int = 0
    ) -> Self:
        """Choose enough projections to separate unrelated vectors and enough tables for `recall` at `threshold`."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold and the recall must lie strictly between 0 and 1."
            )
        width = _CELL_WIDTH_RATIO * math.sqrt(2 - 2 * threshold)
        p_near = _collision_probability(_CELL_WIDTH_RATIO)
        p_far = _collision_probability(width / math.sqrt(2))
        projections = max(
            _MIN_PROJECTIONS,
            math.ceil(math.log(_VECTORS_PER_BUCKET / max(num_vectors, 1), p_far)),
        )
        return cls(
            threshold,
            width,
            projections,
            math.ceil(math.log(1 - recall, 1 - p_near**projections)),
            seed,
        )

    def buckets(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's bucket id in every hash table."""
        dims = vectors.value_lengths().to_numpy()
        buckets = np.empty((len(vectors), self.tables), np.int64)
        for dim in np.unique(dims):
            buckets[dims == dim] = self._hash(
                _normalize_vectors(vectors.filter(dims == dim))
            )
        return RaggedArray(
            buckets.ravel(), np.arange(len(vectors) + 1) * self.tables
        ).to_arrow()

    def within_half_angle(self, left: pa.Array, right: pa.Array) -> pa.Array:
        """Check whether each pair of vectors is within half the threshold angle.

        By the triangle inequality, any two vectors this close to the same pivot are linked to each other.
        """
        dims = left.value_lengths().to_numpy()
        cosines = np.empty(len(left))
        for dim in np.unique(dims):
            mask = dims == dim
            cosines[mask] = np.vecdot(
                _normalize_vectors(left.filter(mask)),
                _normalize_vectors(right.filter(mask)),
            )
        return pa.array(cosines > math.sqrt((1 + self.threshold) / 2) + 1e-12)

    def verify_tile(self, tile: Tile) -> pa.RecordBatch | None:
        """Return each linked node's link count and local component root, skipping pairs found by earlier tables."""
        unit_vectors = _normalize_vectors(tile.rows["vector"])
        left, right = tile.pairs(
            unit_vectors[tile.left] @ unit_vectors[tile.right].T >= self.threshold
        )
        if not len(left):
            return None
        for earlier_buckets in self._hash(unit_vectors).T[
            : tile.rows["bucket"][0].as_py() & _TABLE_MASK
        ]:
            is_new_pair = earlier_buckets[left] != earlier_buckets[right]
            left = left[is_new_pair]
            right = right[is_new_pair]
        nodes = tile.rows["node"].to_numpy()
        copies = tile.rows["copies"].to_numpy()
        link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
            right, copies[left], len(nodes)
        )
        edges = {
            "node": nodes,
            "partner": nodes[tile.roots(left, right)],
            "links": link_counts.astype(np.int64),
        }
        return pa.record_batch(edges).filter(link_counts > 0)

    def _hash(self, unit_vectors: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(self.seed)
        num_hashes = self.tables * self.projections
        offsets = rng.random(num_hashes)
        directions = (
            rng.standard_normal((unit_vectors.shape[1], num_hashes)) / self.width
        )
        table_ids, buckets = np.arange(self.tables), []
        for chunk in slice_by_size(
            np.full(len(unit_vectors), num_hashes), _CELLS_PER_CHUNK
        ):
            cells = np.floor(unit_vectors[chunk] @ directions + offsets).astype(
                np.int64
            )
            hashes = hash_rows(
                cells.reshape(-1, self.tables, self.projections),
                table_ids + self.tables * unit_vectors.shape[1],
            )
            buckets.append(hashes & ~_TABLE_MASK | table_ids)
        return np.concatenate(buckets)


def link_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    seed: int = 0,
    block_load: int = BLOCK_LOAD,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links`, `component_id` (the smallest id in the component) and `kept` (true
    for that smallest id).

    A pair is linked only if its double-precision cosine similarity is at least `threshold`. Pairs exactly at the
    threshold are found with probability `recall`, and more similar pairs with higher probability. `block_load` only
    controls tile size.

    Only the integer `vec_id` and `embedding` columns are read. Null, empty and zero vectors, and those with a null or
    non-finite element, are never linked, nor are vectors of different dimensions. Rows with the same id are
    deduplicated to the greatest valid vector. A null id has no links and is kept. Empty input yields empty output.
    """
    spark = embeddings.sparkSession
    valid = (
        embeddings.select(F.col("vec_id").cast("long"), "embedding")
        .dropna()
        .where(_is_valid_vector(F.col("embedding")))
    )
    with ScratchSpace(spark) as scratch:
        vectors = scratch.keep(
            valid.groupBy("vec_id").agg(F.max("embedding").alias("vector"))
        )
        distinct = vectors.groupBy("vector").agg(
            F.min("vec_id").alias("node"), F.count("*").alias("copies")
        )
        stored = scratch.write(distinct, {"vectors": F.count("*")})
        nodes = stored.read(spark)
        lsh = PStableLSH.tuned(stored.figures["vectors"], threshold, recall, seed)

        edges = scratch.keep(_find_similarity_edges(nodes, lsh, block_load, scratch))
        node_stats = edges.groupBy("node").agg(F.sum("links").alias("n_links"))
        node_stats = nodes.join(node_stats, "node").join(
            connected_components(edges, "node", "partner"), "node", "left"
        )
        linked = lookup(vectors, node_stats, "vector", "inner")
        linked = ScratchSpace(spark).keep(
            linked.select(
                "vec_id", "n_links", F.coalesce("component", "node").alias("first")
            )
        )

    component_id = F.coalesce("first", "vec_id")
    return (
        embeddings.select("vec_id")
        .distinct()
        .join(linked, "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
        )
    )


def _find_similarity_edges(
    nodes: DataFrame, lsh: PStableLSH, block_load: int, scratch: ScratchSpace
) -> DataFrame:
    """Return edges from `node` to a `partner` in its component. Summing `links` per node gives its link count."""
    buckets = F.arrow_udf(lsh.buckets, "array<long>")("vector")
    members = scratch.keep(nodes.select("node", F.explode(buckets).alias("bucket")))
    cliques = scratch.keep(_assign_clique_labels(nodes, members, lsh, block_load))

    link_counts = (
        cliques.groupBy("label")
        .agg((F.sum("copies") - 1).alias("links"))
        .where("links > 0")
    )
    intra_clique = lookup(cliques, link_counts, "label", "inner").select(
        "node", "label", "links"
    )
    members = lookup(members, cliques.where("label != node"), "node")
    members = members.withColumns(
        {"label": F.coalesce("label", "node"), "load": F.lit(1)}
    )
    inter_clique = compare_in_tiles(
        members,
        nodes,
        lsh.verify_tile,
        "node long, partner long, links long",
        block_load,
    )
    return inter_clique.union(intra_clique)


def _assign_clique_labels(
    nodes: DataFrame, members: DataFrame, lsh: PStableLSH, block_load: int
) -> DataFrame:
    """Assign each node a `label` such that nodes with the same label form a clique.

    The label is a random pivot from one of the node's oversized buckets if that pivot is within half the threshold
    angle, and otherwise the node itself.
    """
    buckets = members.groupBy("bucket").agg(
        F.min_by("node", F.xxhash64("node")).alias("pivot"), F.count("*").alias("n")
    )
    pairs = (
        lookup(members, buckets.where(F.col("n") > block_load), "bucket", "inner")
        .select("node", "pivot")
        .distinct()
    )
    pivots = nodes.select(
        F.col("node").alias("pivot"), F.col("vector").alias("pivot_vector")
    )
    pairs = lookup(lookup(pairs, nodes, "node", "inner"), pivots, "pivot", "inner")
    is_close = F.arrow_udf(lsh.within_half_angle, "boolean")("vector", "pivot_vector")
    node_pivots = pairs.groupBy("node").agg(
        F.min(F.when(is_close, F.col("pivot"))).alias("pivot")
    )
    return nodes.join(node_pivots, "node", "left").select(
        "node", "copies", F.coalesce("pivot", "node").alias("label")
    )


def _is_valid_vector(vector: Column) -> Column:
    return F.forall(vector, lambda value: F.abs(value) < math.inf) & F.exists(
        vector, lambda value: value != 0
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension. Dividing by the maximum absolute value first avoids overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.vecdot(matrix, matrix))[:, None]


def _collision_probability(ratio: float) -> float:
    """Return the probability that two points collide in one projection, where `ratio` is cell width / distance."""
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (
        1 - math.exp(-(ratio**2) / 2)
    )
