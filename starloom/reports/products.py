"""Product revenue and profit reports. Products are identified by `product_id` across all their versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import year_from_key
from starloom.functions.rows import sum_columns
from starloom.operators.ordering import with_exclusive_running_total
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from starloom.star import PRODUCT, SUBCATEGORY, join_dimensions

# A product gets the first class whose threshold exceeds the cumulative revenue share of higher-ranked products.
ABC_THRESHOLD_PERCENTS = {"A": 80, "B": 95}


def top_products_per_subcategory(
    spark: SparkSession, root: str, top: int = 5
) -> DataFrame:
    """Return the `top` products by revenue per year and subcategory, using the subcategory at load time.

    Spark applies the rank limit within each task before the shuffle, so large subcategories do not cause skew.
    """
    warehouse = Warehouse(spark, root)
    agg_exprs = sum_columns("revenue", "quantity")
    by_version = warehouse.read("fact_sales").groupBy(
        year_from_key("order_date_key").alias("order_year"), PRODUCT.key
    )
    group_cols = ("order_year", "subcategory_name")
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.round("revenue", 4).desc(), "product_id"
    )
    return (
        join_dimensions(
            by_version.agg(*agg_exprs), warehouse, PRODUCT, SUBCATEGORY, how="inner"
        )
        .groupBy(*group_cols, "product_id")
        .agg(*agg_exprs)
        .select(
            *group_cols,
            F.row_number().over(rank_window).alias("rank_no"),
            "product_id",
            "revenue",
            "quantity"
        )
        .where(F.col("rank_no") <= top)
    )


def profit_by_discount(spark: SparkSession, root: str) -> DataFrame:
    """Compute margin and loss-making line count per subcategory and rounded discount percent, excluding returns."""
    warehouse = Warehouse(spark, root)
    amount_cols = ("sales", "discount_amount", "profit")
    version_totals = (
        warehouse.read("fact_sales")
        .where("sales > 0")
        .groupBy(PRODUCT.key, "discount")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(F.col("profit") < 0).alias("loss_rows"),
            *sum_columns(*amount_cols)
        )
    )
    discount_percent = F.round(F.col("discount") * 100).try_cast("bigint")
    return (
        join_dimensions(version_totals, warehouse, PRODUCT, SUBCATEGORY)
        .groupBy("subcategory_name", discount_percent.alias("discount_percent"))
        .agg(*sum_columns("fact_rows", "loss_rows", *amount_cols))
        .withColumn("margin", F.col("profit") / F.col("sales"))
    )


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share.

    The running total uses decimal arithmetic so that classification is deterministic at class boundaries.
    """
    warehouse = Warehouse(spark, root)
    version_totals = (
        warehouse.read("fact_sales").groupBy(PRODUCT.key).agg(*sum_columns("revenue"))
    )
    by_product = join_dimensions(
        version_totals, warehouse, PRODUCT, how="inner"
    ).groupBy("product_id")
    clamped_revenue = F.greatest("revenue", F.lit(0.0)).cast("decimal(38,4)")
    materialized = ScratchSpace(spark).write(
        by_product.agg(F.round(F.sum("revenue"), 4).alias("revenue")),
        {"total": F.sum(clamped_revenue)},
    )
    total = materialized.figures["total"] or 1
    running_total = F.col("before")
    has_revenue = F.col("revenue") > 0
    class_exprs = (
        F.when(has_revenue & (running_total < total * percent / 100), name)
        for name, percent in ABC_THRESHOLD_PERCENTS.items()
    )
    return with_exclusive_running_total(
        materialized.read(spark),
        [F.desc("revenue"), "product_id"],
        clamped_revenue,
        "before",
    ).select(
        "product_id",
        "revenue",
        F.when(has_revenue, running_total.cast("double") / float(total)).alias(
            "share_before"
        ),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )
