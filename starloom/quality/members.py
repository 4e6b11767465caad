"""Quality checks for the dimension members in a landing batch, run before any dimension is written."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.rows import sum_or_zero, union_all
from starloom.operators.joins import lookup
from starloom.sources.warehouse import Warehouse
from starloom.staging.members import extract_distinct_members, staged_members
from starloom.star import CHILD_DIMENSIONS, CUSTOMER, DIMENSIONS, PRODUCT, Dimension

# These dimensions grow with the business, so their changes are monitored on every load.
MONITORED_DIMENSIONS = (CUSTOMER, PRODUCT)


def orphan_parents(staged_df: DataFrame) -> DataFrame:
    """Count the staged members that reference each parent name with no current version, including null."""
    orphans_df = staged_df.where("identified AND parent_key IS NULL")
    return orphans_df.groupBy("parent_name").agg(F.count("*").alias("tuples"))


def get_top_conflicting_keys(members_df: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` natural keys by number of distinct attribute tuples, among those with more than one."""
    sort_order = (F.desc("tuple_count"), "natural_key")
    counts_df = members_df.groupBy("natural_key").agg(F.count("*").alias("tuple_count"))
    return counts_df.where("tuple_count > 1").orderBy(*sort_order).limit(top)


def count_dimension_changes(
    staged_df: DataFrame, warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Return one row counting staged members, changed member-parent pairs and members with a new natural key.

    A value differs from some current version if and only if it differs from their minimum or maximum, so
    one aggregated row per natural key is enough, however many versions it has.
    """
    tracked_columns = {
        "member_name": dimension.name_column,
        "parent_key": dimension.parent.key,
    }
    bounds, has_changed = [], F.lit(False)
    for source_column, target_column in tracked_columns.items():
        for bound, aggregate in (("least", F.min), ("greatest", F.max)):
            bounds.append(
                aggregate(F.when(F.col("is_current"), F.col(target_column))).alias(
                    f"{bound}_{target_column}"
                )
            )
            has_changed |= F.col(source_column) != F.col(f"{bound}_{target_column}")
    versions_by_key = dimension.versions(warehouse).groupBy(
        F.col(dimension.natural_key).alias("natural_key")
    )
    existing_df = versions_by_key.agg(F.count("*").alias("versions"), *bounds)
    return lookup(staged_df.where("identified"), existing_df, "natural_key").agg(
        F.count_if("newest_parent").alias("staged"),
        F.count_if(F.col("parent_key").isNotNull() & has_changed).alias("changed"),
        F.count_if(F.col("newest_parent") & F.col("versions").isNull()).alias(
            "brand_new"
        ),
    )


def stage_dimension_members(spark: SparkSession, root: str) -> DataFrame:
    """Return the distinct cleaned members of all ten dimensions in the landing table, with their row counts."""
    return extract_distinct_members(
        Warehouse(spark, root).read("raw_sales"), *DIMENSIONS
    )


def landing_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Find natural keys with multiple complete attribute tuples in the batch, which would load as multiple versions."""
    dimensions_with_ids = [
        dimension.name for dimension in CHILD_DIMENSIONS if dimension.id_column
    ]
    return (
        extract_distinct_members(
            Warehouse(spark, root).read("raw_sales"), *CHILD_DIMENSIONS
        )
        .dropna(subset=["natural_key", "parent_name"])
        .where(
            F.col("member_name").isNotNull()
            | ~F.col("dim_name").isin(dimensions_with_ids)
        )
        .groupBy("dim_name", "natural_key")
        .agg(
            F.count("*").alias("variants"),
            F.sum("source_rows").alias("source_rows"),
            F.max("source_rows").alias("top_rows"),
        )
        .where("variants > 1")
    )


def orphan_parent_report(spark: SparkSession, root: str) -> DataFrame:
    """Report segments and subcategories with no current version, whose child members the load would skip."""
    warehouse = Warehouse(spark, root)
    landing_df = warehouse.read("raw_sales")
    return union_all(
        orphan_parents(staged_members(warehouse, landing_df, dimension)).agg(
            F.lit(dimension.name).alias("dim_name"),
            sum_or_zero("tuples").alias("orphan_tuples"),
            F.count("*").alias("orphan_names"),
            F.expr(
                "listagg(parent_name, ', ') WITHIN GROUP (ORDER BY parent_name)"
            ).alias("name_list"),
        )
        for dimension in MONITORED_DIMENSIONS
    )


def dimension_change_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Count the changed and new customers and products in the batch."""
    warehouse = Warehouse(spark, root)
    landing_df = warehouse.read("raw_sales")
    return union_all(
        count_dimension_changes(
            staged_members(warehouse, landing_df, dimension), warehouse, dimension
        ).select(F.lit(dimension.name).alias("dim_name"), "*")
        for dimension in MONITORED_DIMENSIONS
    )


def top_duplicate_product_ids(
    spark: SparkSession, root: str, top: int = 10
) -> DataFrame:
    """Rank the product ids with the most distinct attribute tuples in the batch."""
    conflicts_df = get_top_conflicting_keys(
        extract_distinct_members(Warehouse(spark, root).read("raw_sales"), PRODUCT), top
    )
    rank_no = F.row_number().over(Window.orderBy(F.desc("tuple_count"), "natural_key"))
    return conflicts_df.select(
        F.col("natural_key").alias("product_id"),
        "tuple_count",
        rank_no.alias("rank_no"),
    )


def members_absent_from_batch(spark: SparkSession, root: str) -> DataFrame:
    """Find current customers and products that are missing from the batch. Loads never expire them.

    Facts are pre-aggregated by surrogate key before the dimension join.
    """
    warehouse = Warehouse(spark, root)
    landing_df = warehouse.read("raw_sales")
    facts_df = warehouse.read("fact_sales")

    def find_absent_members(dimension: Dimension) -> DataFrame:
        fact_stats_df = facts_df.groupBy(dimension.key).agg(
            F.count("*").alias("facts"), F.max("order_date_key").alias("last_order")
        )
        batch_keys_df = landing_df.select(
            F.trim(dimension.id_column).alias("natural_key")
        ).distinct()
        return (
            dimension.versions(warehouse)
            .join(fact_stats_df, dimension.key, "left")
            .groupBy(F.col(dimension.natural_key).alias("natural_key"))
            .agg(
                F.bool_or("is_current").alias("is_current"),
                sum_or_zero("facts").alias("fact_rows"),
                F.max("last_order").alias("last_order_date_key"),
            )
            .where("is_current")
            .join(batch_keys_df, "natural_key", "left_anti")
            .withColumn("dim_name", F.lit(dimension.name))
        )

    return union_all(map(find_absent_members, MONITORED_DIMENSIONS)).select(
        "dim_name", "natural_key", "fact_rows", "last_order_date_key"
    )
