"""Exact item co-occurrence counts for baskets of any size.

Both operators expect distinct (`basket`, `item`) rows that are cheap to scan several times.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.rows import union_all
from starloom.operators.joins import lookup
from starloom.operators.tasks import spread
from starloom.sources.scratch import ScratchSpace

BLOCK_ITEMS = 128
MAX_DEFERRED_BASKETS = 8


def find_frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs `item_a` < `item_b` that co-occur in at least `min_baskets`, with their `baskets` count.

    Pairs are enumerated directly for baskets of up to `block_size` items, at a bounded cost per item. For larger
    baskets, see `_count_large_baskets`.
    """
    spark = basket_items.sparkSession
    scratch = ScratchSpace(spark)
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = scratch.write(
        basket_sizes.where(F.col("size") > block_size), {"baskets": F.count("*")}
    )
    small_basket_pairs = (
        lookup(basket_items, large_baskets.read(spark), "basket", "anti")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
        .select("items", F.posexplode("items").alias("place", "item_a"))
        .select(
            "item_a",
            F.explode(F.slice("items", F.col("place") + 2, block_size)).alias("item_b"),
        )
    )
    if not large_baskets.figures["baskets"]:
        return _count_pairs(small_basket_pairs).where(F.col("baskets") >= min_baskets)
    large_basket_items = scratch.keep(
        lookup(basket_items, large_baskets.read(spark), "basket", "inner")
    )
    return _count_large_baskets(
        small_basket_pairs, large_basket_items, min_baskets, block_size, scratch
    )


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return the sorted `items` and `baskets` count of every itemset of size 2+ found in at least `min_baskets`.

    Itemsets grow by one item per pass, as in Apriori. Only occurrences of frequent itemsets are extended, and only
    with items that form a frequent pair with every existing item. Baskets are first pruned to the items of frequent
    pairs, which bounds their length by the result size, and identical baskets are merged.
    """
    spark = basket_items.sparkSession
    result_scratch = ScratchSpace(spark)
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .where(F.col("count") >= min_baskets)
        .select("item")
    )
    with ScratchSpace(spark) as scratch:
        basket_items = scratch.keep(
            lookup(basket_items, scratch.keep(frequent_items), "item", "semi")
        )
        pairs = result_scratch.keep(find_frequent_pairs(basket_items, min_baskets))
        adjacency = pairs.groupBy(F.col("item_a").alias("item")).agg(
            F.collect_list("item_b").alias("partners")
        )
        levels = [pairs.select(F.array("item_a", "item_b").alias("items"), "baskets")]
        baskets = (
            lookup(
                basket_items,
                levels[0].select(F.explode("items").alias("item")).distinct(),
                "item",
                "semi",
            )
            .groupBy("basket")
            .agg(F.sort_array(F.collect_list("item")).alias("rest"))
            .where(F.size("rest") > 2)
            .groupBy("rest")
            .agg(F.count("*").alias("baskets"), F.slice("rest", 1, 0).alias("items"))
        )
        occurrences = _extend_itemsets(_extend_itemsets(baskets, adjacency), adjacency)
        while True:
            candidates = _extend_itemsets(
                scratch.keep(occurrences.where(F.array_size("rest") > 0)), adjacency
            )
            counts = candidates.groupBy("items").agg(F.sum("baskets").alias("baskets"))
            level = result_scratch.write(
                counts.where(F.col("baskets") >= min_baskets), {"sets": F.count("*")}
            )
            levels.append(level.read(spark))
            # An itemset of size n can only be frequent if all n of its subsets of size n - 1 are.
            if level.figures["sets"] < len(levels) + 2:
                return union_all(levels)
            occurrences = lookup(
                candidates, levels[-1].select("items"), "items", "semi"
            )


def _extend_itemsets(occurrences: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Extend each occurrence with each item in `rest`, pruning `rest` to greater items frequently paired with it."""
    return lookup(
        occurrences.withColumn("item", F.explode("rest")), adjacency, "item"
    ).select(
        F.array_append("items", F.col("item")).alias("items"),
        F.array_intersect("rest", "partners").alias("rest"),
        "baskets",
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("baskets"))


def _count_large_baskets(
    small_basket_pairs: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
    block_size: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add large baskets to the pair counts using prefix filtering (Chaudhuri et al., ICDE 2006).

    A frequent pair must share a basket outside the `min_baskets` - 1 largest baskets of each item. Each item can
    therefore defer up to that many baskets, which are skipped during candidate generation and only checked
    during verification. The remaining large-basket items are paired in blocks distributed across tasks.
    """
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    deferred = scratch.keep(
        large_basket_items.withColumn("place", size_rank)
        .where(F.col("place") <= min(min_baskets - 1, MAX_DEFERRED_BASKETS))
        .groupBy("item")
        .agg(F.collect_list("basket").alias("held"))
    )
    prefix_items = lookup(large_basket_items, deferred, "item").where(
        "held IS NULL OR NOT array_contains(held, basket)"
    )

    pairs = _count_pairs(
        small_basket_pairs.unionByName(_blockwise_pairs(prefix_items, block_size))
    )
    for side in "ab":
        pairs = lookup(
            pairs, deferred.toDF(f"item_{side}", f"held_{side}"), f"item_{side}"
        )
    baskets_to_verify = F.array_distinct(
        F.flatten(F.array_compact(F.array("held_a", "held_b")))
    )
    candidates = pairs.where(
        F.col("baskets") + F.size(baskets_to_verify) >= min_baskets
    ).select(
        "item_a",
        "item_b",
        "baskets",
        F.explode_outer(baskets_to_verify).alias("basket"),
    )
    membership = large_basket_items.select("basket", "item", F.lit(True))
    for side in "ab":
        candidates = lookup(
            candidates,
            membership.toDF("basket", f"item_{side}", f"holds_{side}"),
            ["basket", f"item_{side}"],
        )
    basket_count = (
        F.max("baskets") + F.count_if(F.col("holds_a") & F.col("holds_b"))
    ).alias("baskets")
    return (
        candidates.groupBy("item_a", "item_b")
        .agg(basket_count)
        .where(F.col("baskets") >= min_baskets)
    )


def _blockwise_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    num_blocks = F.ceil(F.col("size") / block_size)
    all_blocks = F.explode(F.sequence(F.lit(0), num_blocks - 1))
    item_block = F.pmod(F.xxhash64("item"), num_blocks)
    left = basket_items.select(
        "basket", F.col("item").alias("item_a"), all_blocks.alias("block")
    )
    right = basket_items.select(
        "basket", F.col("item").alias("item_b"), item_block.alias("block")
    )
    pairs = spread(left, "basket", "block").join(right, ["basket", "block"])
    return pairs.where("item_a < item_b").select("item_a", "item_b")
