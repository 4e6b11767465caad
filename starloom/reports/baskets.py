"""Market basket analysis. A basket is the set of product ids in one order."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.baskets import find_frequent_pairs, find_frequent_itemsets
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.star import PRODUCT, read_facts_with_dimensions


def get_basket_items(warehouse: Warehouse) -> DataFrame:
    """Return the distinct pairs of order id (`basket`) and product id (`item`), materialized for reuse."""
    facts = read_facts_with_dimensions(warehouse, PRODUCT, how="inner")
    return materialize(
        facts.select("order_id", "product_id").distinct().toDF("basket", "item")
    )


def product_pair_lift(
    spark: SparkSession, root: str, min_baskets: int = 3
) -> DataFrame:
    """Compute the lift of each product pair that occurs in at least `min_baskets` orders."""
    basket_items = get_basket_items(Warehouse(spark, root))
    item_counts = basket_items.groupBy("item").count()
    basket_count = basket_items.agg(F.count_distinct("basket").cast("double")).scalar()
    pairs = find_frequent_pairs(basket_items, min_baskets).toDF(
        "product_id_a", "product_id_b", "baskets_both"
    )
    for side in "ab":
        pairs = lookup(
            pairs,
            item_counts.toDF(f"product_id_{side}", f"baskets_{side}"),
            f"product_id_{side}",
        )
    return pairs.withColumn(
        "lift",
        F.col("baskets_both") * basket_count / F.col("baskets_a") / F.col("baskets_b"),
    )


def frequent_product_sets(
    spark: SparkSession, root: str, min_baskets: int = 5, support_divisor: int = 1000
) -> DataFrame:
    """Find itemsets of any size with at least `min_baskets` orders and a support of at least 1 / `support_divisor`."""
    basket_items = get_basket_items(Warehouse(spark, root))
    basket_count = basket_items.select("basket").distinct().count()
    return find_frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(basket_count / support_divisor))
    ).select(
        F.array_join("items", ",").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
    )
