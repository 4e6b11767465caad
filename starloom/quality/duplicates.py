"""Detection of likely duplicate products and customers with different ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import trim_columns
from starloom.operators.components import connected_components
from starloom.operators.joins import lookup
from starloom.operators.similarity import find_similar_texts
from starloom.operators.tasks import spread
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.star import PRODUCT

IDS_PER_BLOCK = 1000


def similar_product_names(spark: SparkSession, root: str) -> DataFrame:
    """Return all pairs of product ids whose current names are within an edit distance of two, ignoring case.

    Distinct names are matched first, and only the matches are joined back to ids. Names shared by many ids
    are salted into blocks to distribute the skewed join across tasks.
    """
    current_df = PRODUCT.current(Warehouse(spark, root))
    products_df = materialize(
        current_df.select(
            "product_id", F.upper("product_name").alias("name")
        ).distinct()
    )
    name_counts_df = products_df.groupBy("name").agg(F.count("*").alias("ids"))
    exact_matches_df = name_counts_df.where("ids > 1").select(
        F.col("name").alias("text_a"), F.col("name").alias("text_b")
    )
    matches_df = find_similar_texts(products_df, "name").unionByName(
        exact_matches_df.withColumn("distance", F.lit(0))
    )

    block_count = F.ceil(F.col("ids") / IDS_PER_BLOCK)
    salted_products_df = lookup(products_df, name_counts_df, "name").select(
        F.col("name").alias("text_b"),
        F.pmod(F.xxhash64("product_id"), block_count).alias("block"),
        F.col("product_id").alias("partner_id"),
    )
    matches_df = lookup(
        matches_df, name_counts_df.withColumnRenamed("name", "text_b"), "text_b"
    )
    return (
        spread(
            matches_df.withColumn(
                "block", F.explode(F.sequence(F.lit(0), block_count - 1))
            ),
            "text_b",
            "block",
        )
        .join(products_df.withColumnRenamed("name", "text_a"), "text_a")
        .join(salted_products_df, ["text_b", "block"])
        .where("product_id != partner_id")
        .groupBy(
            F.least("product_id", "partner_id").alias("product_id_a"),
            F.greatest("product_id", "partner_id").alias("product_id_b"),
        )
        .agg(F.min("distance").alias("distance"))
    )


def duplicate_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group customer ids in the landing table that are transitively linked by a shared name and postal code.

    Each id is linked to the minimum id with the same name and postal code, which avoids pairwise edges.
    """
    match_keys = ["name", "postal_code"]
    customers_df = materialize(
        Warehouse(spark, root)
        .read("raw_sales")
        .select(
            *trim_columns("customer_id", "postal_code"),
            F.upper(F.trim("customer_name")).alias("name")
        )
        .where("customer_id != '' AND postal_code != '' AND name != ''")
        .distinct()
    )
    min_ids_df = customers_df.groupBy(*match_keys).agg(
        F.min("customer_id").alias("first_id")
    )
    components_df = connected_components(
        lookup(customers_df, min_ids_df, match_keys, "inner"), "customer_id", "first_id"
    )
    return lookup(
        components_df, components_df.groupBy("component").count(), "component"
    ).toDF("customer_id", "group_id", "group_size")
