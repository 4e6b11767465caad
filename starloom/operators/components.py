"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

Each step is a per-node minimum and a join, so the neighbours of a high-degree node are never collected. The
number of edges does not grow, and the number of iterations is polylogarithmic in the size of a component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each `node` that has an edge to another node, with its `component` identified by its smallest node."""
    spark = edges.sparkSession
    edges = edges.where(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    scratch = ScratchSpace(spark)
    edges = scratch.keep(edges.distinct())
    changed = True
    while changed:
        previous_scratch = scratch
        scratch = ScratchSpace(spark)
        stored = scratch.write(
            _small_star(_large_star(edges)), {"moved": F.count_if("_moved")}
        )
        previous_scratch.discard()
        edges = stored.read(spark)
        changed = stored.figures["moved"]
    return (
        edges.select(F.explode(F.array("high", "low")), "low")
        .toDF("node", "component")
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", "low")
    )
    return lookup(edges, min_neighbours, "low").select(
        "high",
        F.coalesce("smallest", "low").alias("low"),
        F.col("smallest").isNotNull().alias("_moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    should_reconnect = F.col("low") != F.col("smallest")
    return (
        lookup(edges, min_neighbours, "high", "inner")
        .select(
            F.when(should_reconnect, F.col("low"))
            .otherwise(F.col("high"))
            .alias("high"),
            F.col("smallest").alias("low"),
            (F.col("_moved") | should_reconnect).alias("_moved"),
        )
        .groupBy("high", "low")
        .agg(F.bool_or("_moved").alias("_moved"))
    )
