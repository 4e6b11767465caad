"""Top-N product recommendations per customer.

A customer is modelled as first choosing a subcategory, based on their purchases smoothed with a global prior,
and then a product by its popularity in that subcategory. The score is the product's resulting probability.

Customers are never scored against the whole catalogue. Products are ranked by popularity within groups (the
`shelf` column): one per subcategory, plus a global one. Scores decrease down each ranking, so the exact top N
are among the highest-ranked unpurchased products of the groups that a customer has bought from.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.ordering import with_exclusive_running_total
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from starloom.star import CUSTOMER, PRODUCT, read_facts_with_dimensions

# Weight of the global popularity prior, as a pseudo-count of purchases.
PRIOR_PURCHASES = 30

_ALL = "all"


def recommend_products(spark: SparkSession, root: str, top_n: int = 5) -> DataFrame:
    """Recommend the `top_n` current products that each customer has not bought. New customers get best sellers."""
    warehouse = Warehouse(spark, root)
    return suggest(
        read_facts_with_dimensions(warehouse, CUSTOMER, PRODUCT, how="inner"),
        CUSTOMER.versions(warehouse),
        PRODUCT.newest(warehouse, subcategory_key="subcategory_key"),
        top_n,
    )


def suggest(
    purchases: DataFrame, customers: DataFrame, products: DataFrame, top_n: int
) -> DataFrame:
    """Return (`customer_id`, `rank_no`, `product_id`, `score`) rows. `products` has one row per available product."""
    scratch = ScratchSpace(purchases.sparkSession)
    purchases = scratch.keep(purchases.select("customer_id", "product_id").distinct())
    rankings, total_weight = _rank_products_by_group(products, purchases, scratch)
    ranked_purchases = lookup(purchases, rankings, "product_id", "inner").select(
        "customer_id", "shelf", "place"
    )
    affinities = scratch.keep(
        _compute_customer_affinities(ranked_purchases, customers, rankings)
    )
    candidates = lookup(
        _find_unpurchased_candidates(ranked_purchases, affinities, top_n),
        rankings,
        ["shelf", "place"],
        "inner",
    )

    # The global group underestimates products in subcategories the customer has bought from. Any such product in
    # the top N is also a candidate from its subcategory, so take the higher score.
    is_global_group = F.col("shelf") == _ALL
    affinity = F.when(is_global_group, 0).otherwise(
        F.col("bought") / F.col("shelf_weight")
    )
    scored = candidates.groupBy("customer_id", "product_id").agg(
        F.max(F.col("weight") * (affinity + PRIOR_PURCHASES / total_weight)).alias(
            "appeal"
        ),
        F.max(F.when(is_global_group, F.col("bought"))).alias("bought"),
    )
    customer_window = Window.partitionBy("customer_id")
    ranked = scored.select(
        "customer_id",
        F.row_number()
        .over(customer_window.orderBy(F.desc("appeal"), "product_id"))
        .alias("rank_no"),
        "product_id",
        (
            F.col("appeal") / (F.max("bought").over(customer_window) + PRIOR_PURCHASES)
        ).alias("score"),
    )
    return ranked.where(F.col("rank_no") <= top_n)


def _compute_customer_affinities(
    ranked_purchases: DataFrame, customers: DataFrame, rankings: DataFrame
) -> DataFrame:
    """Count the products each customer `bought` per group, with the group's first position (`front`) and weight."""
    totals = rankings.groupBy("shelf").agg(
        F.min("place").alias("front"), F.sum("weight").alias("shelf_weight")
    )
    all_customers = customers.select("customer_id", F.lit(_ALL).alias("shelf"))
    grouped = ranked_purchases.unionByName(
        all_customers, allowMissingColumns=True
    ).groupBy("customer_id", "shelf")
    return lookup(
        grouped.agg(F.count("place").alias("bought")), totals, "shelf", "inner"
    )


def _find_unpurchased_candidates(
    ranked_purchases: DataFrame, affinities: DataFrame, top_n: int
) -> DataFrame:
    """Return positions of unpurchased products, including the first `top_n` in each of a customer's groups.

    Each is within `top_n` positions of the group's start or a preceding purchase, and among the group's first
    `bought` + `top_n` positions.
    """
    join_keys = ["customer_id", "shelf"]
    position = F.col("place")
    in_range = position < F.col("front") + F.col("bought") + top_n
    purchased = lookup(ranked_purchases, affinities, join_keys, "inner", in_range)
    anchors = purchased.unionByName(affinities.withColumn("place", F.col("front") - 1))
    candidates = anchors.withColumn(
        "place", F.explode(F.sequence(position + 1, position + top_n))
    ).where(in_range)
    return lookup(
        candidates,
        purchased.select("customer_id", "place"),
        ["customer_id", "place"],
        "anti",
    )


def _rank_products_by_group(
    products: DataFrame, purchases: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, int]:
    """Rank products by `weight` (buyers + 1), per subcategory and globally. Return the rankings and total weight."""
    weighted = products.join(
        purchases.groupBy("product_id").count(), "product_id", "left"
    ).select(
        "product_id",
        (F.coalesce("count", F.lit(0)) + 1).alias("weight"),
        F.explode(F.array(F.col("subcategory_key").cast("string"), F.lit(_ALL))).alias(
            "shelf"
        ),
    )
    rankings = with_exclusive_running_total(
        weighted, ["shelf", F.desc("weight"), "product_id"], F.lit(1), "place"
    )
    stored = scratch.write(
        rankings, {"total": F.sum(F.when(F.col("shelf") == _ALL, F.col("weight")))}
    )
    return stored.read(products.sparkSession), stored.figures["total"] or 1
