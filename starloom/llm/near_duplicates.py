"""Cluster near-duplicate documents by the weighted Jaccard similarity of their bags of word shingles.

Exact duplicates are collapsed first. Texts whose BagMinHash signatures match in a band share an LSH bucket, and every
candidate pair is verified against the full bags. Each bucket member is compared with the bucket's first member, which
resolves a cluster of close duplicates in linear time. Members that remain unconnected are then compared in tiles.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    RaggedArray,
    hash_rows,
    lengths_to_offsets,
    slice_by_size,
)
from starloom.llm.bag_minhash import (
    ShingleBags,
    build_shingle_bags,
    compute_signatures,
    weighted_jaccard,
    pairwise_weighted_jaccard,
)
from starloom.llm.id_sets import IdSet
from starloom.llm.texts import (
    SLICE_BYTES,
    digest,
    hash_words,
    apply_text_udf,
    sanitize_text,
    iter_text_slices,
)
from starloom.llm.tiles import BLOCK_LOAD, Tile, compare_in_tiles
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace

# Number of bytes of text that count as one unit of load when sizing tiles.
_BYTES_PER_LOAD_UNIT = 4096


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s matches in no band with probability (1 - s ** rows) ** bands. With the defaults, this
    false negative rate is 0.0005 at the threshold and 0.000004 at 0.85. `block_load` only affects tile size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows: int = 7
    block_load: int = BLOCK_LOAD

    def bags(self, texts: pa.Array) -> ShingleBags:
        return build_shingle_bags(hash_words(texts), self.shingle_words)

    def buckets(self, texts: pa.Array) -> pa.Array:
        """Return one LSH bucket per band for each text. Texts with no words get no buckets."""
        bags = self.bags(texts)
        has_words = bags.shingles.lengths > 0
        bands = compute_signatures(bags, self.bands * self.rows)[has_words].reshape(
            -1, self.bands, self.rows
        )
        return RaggedArray(
            hash_rows(bands, np.arange(self.bands)).ravel(),
            lengths_to_offsets(has_words * self.bands),
        ).to_arrow()

    def verify_pairs(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        sizes = sum(
            pc.binary_length(texts).to_numpy().astype(np.int64)
            for texts in (left_texts, right_texts)
        )
        is_similar = []
        for batch in slice_by_size(sizes, SLICE_BYTES):
            left, right = self._units(left_texts[batch]), self._units(
                right_texts[batch]
            )
            is_similar += [
                weighted_jaccard(left[i], right[i]) >= self.threshold
                for i in range(len(left))
            ]
        return pa.array(is_similar, pa.bool_())

    def verify_tile(self, tile: Tile) -> pa.RecordBatch:
        units = self._units(tile.rows["text"])
        nodes = tile.rows["node"].to_numpy()
        is_similar = (
            pairwise_weighted_jaccard(units.take(tile.left), units.take(tile.right))
            >= self.threshold
        )
        roots = nodes[tile.roots(*tile.pairs(is_similar))]
        return pa.record_batch(
            {"node": nodes[roots != nodes], "partner": roots[roots != nodes]}
        )

    def _units(self, texts: pa.Array) -> RaggedArray:
        return RaggedArray.from_arrow(
            pa.concat_arrays(
                [
                    self.bags(batch).units().to_arrow()
                    for batch in iter_text_slices(texts)
                ]
            )
        )


def cluster_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Return one row per `doc_id` with `class_id`, the smallest id in its cluster, and `kept`, true for that id.

    Clusters are the connected components of the similarity graph. Only `doc_id` (an integer) and `text` are read. A
    text shorter than a shingle counts as one shingle. A text with no words matches only its exact duplicates, and a
    null text matches nothing. Rows that share an id are treated as one document with the edges of all its texts. A
    null id matches nothing, has a null `class_id` and is kept. Empty input produces empty output.
    """
    ids = documents.select("doc_id").distinct()
    clusters = ids.join(_assign_cluster_ids(documents, config), "doc_id", "left")
    cluster_id = F.coalesce("class_id", "doc_id")
    return clusters.select(
        "doc_id",
        cluster_id.alias("class_id"),
        cluster_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: NearDuplicateConfig = NearDuplicateConfig()
) -> DataFrame:
    """Keep one full row per cluster (see `cluster_near_duplicates`), plus all rows with a null id.

    If several rows share the retained id, keep one whose text sorts first.
    """
    scratch = ScratchSpace(documents.sparkSession)
    ids_to_drop = (
        _assign_cluster_ids(documents, config)
        .where("doc_id != class_id")
        .select("doc_id")
    )
    duplicate_ids = IdSet(
        documents.groupBy("doc_id").count().where("count > 1").select("doc_id"), scratch
    )
    rows = IdSet(ids_to_drop, scratch).reject(
        documents.select("doc_id", F.struct("*").alias("row")), "doc_id"
    )
    deduplicated = (
        duplicate_ids.select(rows, "doc_id")
        .groupBy("doc_id")
        .agg(F.min_by("row", F.struct("row.text")))
    )
    return duplicate_ids.reject(rows, "doc_id").union(deduplicated).select("row.*")


def _assign_cluster_ids(documents: DataFrame, config: NearDuplicateConfig) -> DataFrame:
    """Return the `class_id` of every `doc_id` that has at least one edge."""
    texts = documents.select(
        F.col("doc_id").cast("long").alias("node"), "text"
    ).dropna()
    with ScratchSpace(documents.sparkSession) as scratch:
        signatures = scratch.keep(
            texts.select(
                "node",
                digest(F.col("text")).alias("digest"),
                F.ceil(F.octet_length("text") / _BYTES_PER_LOAD_UNIT).alias("load"),
                apply_text_udf(config.buckets, "array<long>").alias("buckets"),
            )
        )
        digest_groups = signatures.groupBy("digest").agg(
            F.min("node").alias("partner"), F.max("node").alias("last")
        )
        exact_duplicates = lookup(
            signatures, digest_groups.where("partner < last"), "digest", "inner"
        ).where("node != partner")
        exact_duplicates = scratch.keep(
            exact_duplicates.select("node", "partner", "digest")
        )
        near_duplicate_edges = _find_near_duplicate_edges(
            signatures.join(exact_duplicates, ["node", "digest"], "anti"),
            texts,
            config,
            scratch,
        )
        edges = exact_duplicates.drop("digest").union(near_duplicate_edges)
        return connected_components(edges, "node", "partner").toDF("doc_id", "class_id")


def _find_near_duplicate_edges(
    signatures: DataFrame,
    texts: DataFrame,
    config: NearDuplicateConfig,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return verified edges that connect, directly or transitively, any two similar texts in the same bucket."""
    members = signatures.select("node", "load", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("partner"), F.count("*").alias("members")
    )
    members = scratch.keep(
        lookup(members, bucket_stats.where("members > 1"), "bucket", "inner")
    )
    texts = IdSet(members.select("node"), scratch).select(texts, "node")
    texts = scratch.keep(texts.select("node", sanitize_text().alias("text")).distinct())

    candidates = members.where("node != partner")
    pairs = lookup(
        candidates.select("node", "partner").distinct(), texts, "node", "inner"
    )
    pairs = lookup(pairs, texts.toDF("partner", "partner_text"), "partner", "inner")
    is_similar = F.arrow_udf(config.verify_pairs, "boolean")("text", "partner_text")
    star_edges = scratch.keep(
        pairs.select("node", F.when(is_similar, F.col("partner")).alias("partner"))
    ).dropna()

    labels = star_edges.groupBy("node").agg(F.min("partner").alias("label"))
    unresolved = lookup(candidates.where("members > 2").distinct(), labels, "node")
    unresolved = unresolved.withColumn("label", F.coalesce("label", "node"))
    return star_edges.union(
        compare_in_tiles(
            unresolved,
            texts,
            config.verify_tile,
            "node long, partner long",
            config.block_load,
        )
    )
