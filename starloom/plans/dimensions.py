"""Standalone dimension loads that use the stored landing table and parent dimensions.

Each job reads the warehouse at `root`, writes to `target` and returns the resulting dimension versions. Without a
target it does a dry run on a temporary branch; with `target=root` it updates the warehouse in place.
The load date defaults to today.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import union_all
from starloom.functions.text import trim_columns
from starloom.operators.joins import lookup
from starloom.operators.keys import consecutive_keys, greatest_key
from starloom.plans.rules import DEFAULT_RULES, LoadRules, ConflictPolicy
from starloom.plans.versioning import (
    load_dimension,
    load_lookup_dimensions,
    replay_dimension,
    get_pending_load_dates,
)
from starloom.schema import VALIDITY_COLUMNS
from starloom.sources.warehouse import Warehouse
from starloom.star import (
    CITY,
    CUSTOMER,
    LOOKUP_DIMENSIONS,
    PRODUCT,
    REGION,
    STATE,
    SUBCATEGORY,
    Dimension,
)


def load_name_dimensions(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Insert the batch's new countries, categories, segments and ship modes. Existing rows never expire."""
    warehouse = Warehouse.branch(spark, root, target)
    batch_df = warehouse.read("raw_sales").withColumn(
        "load_date", F.lit(load_date or date.today())
    )
    load_lookup_dimensions(warehouse, batch_df, LOOKUP_DIMENSIONS)
    return warehouse.read("dim_lookup")


def load_dim_region(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Insert new regions, and add an SCD2 version when the country changes."""
    return _load_and_read_dimension(
        Warehouse.branch(spark, root, target), REGION, load_date
    )


def load_dim_state(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Insert new states, and add an SCD2 version when the region changes or has a new version."""
    return _load_and_read_dimension(
        Warehouse.branch(spark, root, target), STATE, load_date
    )


def load_dim_city(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Insert new postal codes, and add an SCD2 version when the city name or state changes."""
    return _load_and_read_dimension(
        Warehouse.branch(spark, root, target), CITY, load_date
    )


def load_dim_subcategory(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Insert new subcategories, and add an SCD2 version when the category changes."""
    return _load_and_read_dimension(
        Warehouse.branch(spark, root, target), SUBCATEGORY, load_date
    )


def load_dim_product(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Insert new products, and add an SCD2 version when a product is renamed or reclassified."""
    return _load_and_read_dimension(
        Warehouse.branch(spark, root, target), PRODUCT, load_date
    )


def load_dim_customer(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Insert new customers, and add an SCD2 version when the name or segment changes."""
    return _load_and_read_dimension(
        Warehouse.branch(spark, root, target), CUSTOMER, load_date
    )


def load_single_version_products(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load products, making the most frequent variant of each id in the batch its only current version."""
    rules = LoadRules(on_conflict=ConflictPolicy.PICK_ONE)
    return _load_and_read_dimension(
        Warehouse.branch(spark, root, target), PRODUCT, load_date, rules
    )


def load_null_safe_cities(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load cities with null-safe matching, so those without a postal code are not reinserted on every load."""
    return _load_and_read_dimension(
        Warehouse.branch(spark, root, target),
        CITY,
        load_date,
        LoadRules(null_safe=True),
    )


def load_geography_chain(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load country, region, state and city in order, so that new versions cascade down the hierarchy."""
    return _load_and_describe_hierarchy(
        Warehouse.branch(spark, root, target), CITY, load_date
    )


def load_product_chain(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    load_date: date | None = None,
) -> DataFrame:
    """Load category, subcategory and product in order, so that new subcategory versions cascade to products."""
    return _load_and_describe_hierarchy(
        Warehouse.branch(spark, root, target), PRODUCT, load_date
    )


def replay_product_history(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Apply all pending feed batches to the product dimension in one pass, keeping intermediate versions.

    The applied load dates are committed with the versions, so a later call applies only new batches.
    """
    warehouse = Warehouse.branch(spark, root, target)
    feed_df = warehouse.read("sales_feed")
    applied_dates = warehouse.note(PRODUCT.table, [])
    if pending_dates := get_pending_load_dates(
        feed_df, set(map(date.fromisoformat, applied_dates))
    ):
        with warehouse.transaction():
            replay_dimension(
                warehouse,
                feed_df.where(F.col("load_date").isin(pending_dates)),
                PRODUCT,
            )
            warehouse.set_note(
                PRODUCT.table, [*applied_dates, *map(date.isoformat, pending_dates)]
            )
    return PRODUCT.versions(warehouse)


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys to the batch's new customers, ordered by id."""
    warehouse = Warehouse(spark, root)
    existing_df = CUSTOMER.versions(warehouse)
    batch_ids_df = (
        warehouse.read("raw_sales")
        .select(*trim_columns("customer_id"))
        .dropna()
        .distinct()
    )
    new_ids_df = batch_ids_df.join(
        existing_df.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    return consecutive_keys(
        new_ids_df,
        ["customer_id"],
        CUSTOMER.key,
        greatest_key(existing_df, CUSTOMER.key),
    )


def _load_and_read_dimension(
    warehouse: Warehouse,
    dimension: Dimension,
    load_date: date | None,
    rules: LoadRules = DEFAULT_RULES,
) -> DataFrame:
    load_dimension(
        warehouse,
        warehouse.read("raw_sales"),
        dimension,
        load_date or date.today(),
        rules,
    )
    return dimension.versions(warehouse)


def _load_and_describe_hierarchy(
    warehouse: Warehouse, leaf: Dimension, load_date: date | None
) -> DataFrame:
    landing_df = warehouse.read("raw_sales")
    load_date = load_date or date.today()
    with warehouse.transaction():
        for dimension in leaf.chain:
            load_dimension(warehouse, landing_df, dimension, load_date)
    return union_all(
        _describe_versions(warehouse, dimension, leaf.id_column)
        for dimension in leaf.chain
    )


def _describe_versions(
    warehouse: Warehouse, dimension: Dimension, id_column: str
) -> DataFrame:
    """Return a dimension's versions without surrogate keys, identifying each parent by name and start date."""
    versions_df = dimension.versions(warehouse)
    parent = dimension.parent
    null_string = F.lit(None).cast("string")
    if parent:
        parent_df = parent.versions(warehouse).select(
            parent.key,
            F.col(parent.name_column).alias("parent_name"),
            F.col("eff_start_date").alias("parent_since"),
        )
        versions_df = lookup(versions_df, parent_df, parent.key)
    else:
        versions_df = versions_df.withColumns(
            {"parent_name": null_string, "parent_since": F.lit(None).cast("date")}
        )
    return versions_df.select(
        F.lit(dimension.name).alias("dim_name"),
        F.col(dimension.name_column).alias("member_name"),
        (F.col(id_column) if dimension.id_column else null_string).alias(id_column),
        "parent_name",
        "parent_since",
        *VALIDITY_COLUMNS,
    )
