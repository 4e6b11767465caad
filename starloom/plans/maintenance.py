"""Jobs that repair, compact, rekey and export warehouse tables between loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import union_all
from starloom.operators.joins import lookup
from starloom.operators.periods import merge_periods
from starloom.operators.upsert import replace_rows, with_row_metadata
from starloom.plans.facts import fact_partition
from starloom.plans.versioning import write_versions
from starloom.schema import (
    DATE_COLUMNS,
    END,
    FACT_COLUMNS,
    OPEN_END_DATE,
    START,
    VALIDITY_COLUMNS,
)
from starloom.session import run_concurrently
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from starloom.star import (
    DIMENSIONS,
    LEAF_DIMENSIONS,
    PRODUCT,
    Dimension,
    get_calendar,
    join_dimensions,
)

FLAT_COLUMNS = (
    *("row_id", "order_id", "order_date", "ship_date", "ship_mode"),
    *("customer_id", "customer_name", "segment"),
    *("country", "region", "state", "city", "postal_code"),
    *("product_id", "product_name", "sub_category", "category"),
    *("quantity", "sales", "discount", "revenue", "profit"),
)


def repair_interrupted_load(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Reopen and return the latest version of every customer, product and city that has no current version.

    Starloom loads expire and insert versions atomically. This repairs tables inherited from a loader that did not.
    """
    warehouse = Warehouse.branch(spark, root, target)
    expired_df = union_all(
        _get_latest_expired_versions(warehouse, dimension)
        for dimension in LEAF_DIMENSIONS
    )
    with warehouse.transaction():
        warehouse.replace("reopened_versions", expired_df)
        reopened = warehouse.read("reopened_versions")
        run_concurrently(
            spark,
            *(
                partial(_reopen_versions, warehouse, dimension, reopened)
                for dimension in LEAF_DIMENSIONS
            ),
        )
    return reopened


def compact_product_history(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Write `dim_product_compacted`, merging adjacent identical versions and dropping those never in effect.

    `product_key_map` maps each merged key to its surviving key. The source dimension is unchanged.
    """
    warehouse = Warehouse.branch(spark, root, target)
    value_columns = PRODUCT.versioning.values
    merged_df = merge_periods(
        PRODUCT.versions(warehouse), value_columns, PRODUCT.key
    ).select(
        PRODUCT.key,
        *value_columns,
        *(f"run.{name}" for name in (*VALIDITY_COLUMNS, "merged_versions")),
        F.col(f"run.{PRODUCT.key}").alias("surviving_key"),
    )
    partition = F.when(F.col(PRODUCT.key) == F.col("surviving_key"), "stays").otherwise(
        "merged"
    )
    written = warehouse.write("dim_product_compacted", merged_df, split_by=partition)
    with warehouse.transaction():
        warehouse.replace(
            "dim_product_compacted",
            written.parts("stays").select(merged_df.columns[:-1]),
        )
        warehouse.replace(
            "product_key_map", written.select([PRODUCT.key, "surviving_key"])
        )
    return warehouse.read("dim_product_compacted")


def repoint_facts_to_current(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Update each fact's customer, product and city keys to the current versions, and flag the changed facts.

    If a member has several current versions, the latest is used. If it has none, the key is unchanged.
    """
    warehouse = Warehouse.branch(spark, root, target)
    facts_df = with_row_metadata(warehouse.read("fact_sales")).withColumn(
        "repointed", F.lit(False)
    )
    for dimension in LEAF_DIMENSIONS:
        updates = {
            dimension.key: F.coalesce("successor", dimension.key),
            "repointed": F.col("repointed") | F.col("successor").isNotNull(),
        }
        facts_df = (
            lookup(
                facts_df,
                _map_expired_to_current_keys(warehouse, dimension),
                dimension.key,
            )
            .withColumns(updates)
            .drop("successor")
        )
    with ScratchSpace(spark) as scratch:
        repointed_df = scratch.keep(facts_df.where("repointed"))
        replace_rows(
            warehouse,
            "fact_sales",
            repointed_df,
            repointed_df.select(*FACT_COLUMNS),
            fact_partition(warehouse),
        )
    return facts_df.select(
        "row_id", *(dimension.key for dimension in LEAF_DIMENSIONS), "repointed"
    )


def export_flat_sales(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Overwrite `flat_sales` with a denormalized copy of the fact table, for tools that cannot join."""
    warehouse = Warehouse.branch(spark, root, target)
    calendar = get_calendar(warehouse)
    flat_df = (
        join_dimensions(warehouse.read("fact_sales"), warehouse, *reversed(DIMENSIONS))
        .withColumns({name: calendar.day_of(f"{name}_key") for name in DATE_COLUMNS})
        .withColumnsRenamed(
            {dimension.name_column: dimension.name_source for dimension in DIMENSIONS}
        )
    )
    warehouse.replace("flat_sales", flat_df.select(*FLAT_COLUMNS))
    return warehouse.read("flat_sales")


def _get_latest_expired_versions(
    warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    latest_version = F.max(F.struct(END, dimension.key, START))
    return (
        dimension.versions(warehouse)
        .groupBy(
            F.lit(dimension.name).alias("dim_name"),
            F.col(dimension.natural_key).alias("natural_key"),
        )
        .agg(
            latest_version[dimension.key].alias("version_key"),
            latest_version[START].alias(START),
            latest_version[END].alias("closed_on"),
            F.bool_or("is_current").alias("has_current"),
        )
        .where("natural_key IS NOT NULL AND NOT has_current")
        .drop("has_current")
    )


def _reopen_versions(
    warehouse: Warehouse, dimension: Dimension, reopened: DataFrame
) -> None:
    to_reopen_df = reopened.where(F.col("dim_name") == dimension.name)
    keys_df = to_reopen_df.select(
        F.col("version_key").alias(dimension.key),
        F.lit(OPEN_END_DATE).alias("_new_end"),
    )
    validity_updates = {
        END: F.coalesce("_new_end", END),
        "is_current": F.col("is_current") | F.isnotnull("_new_end"),
    }
    versions_df = (
        dimension.versions(warehouse)
        .join(keys_df, dimension.key, "left")
        .withColumns(validity_updates)
    )
    warehouse.replace(
        dimension.table, write_versions(warehouse, dimension.table, versions_df)
    )


def _map_expired_to_current_keys(
    warehouse: Warehouse, dimension: Dimension
) -> DataFrame:
    """Map each expired key to the key of its member's latest current version, omitting members without one."""
    current_df = dimension.newest(warehouse, successor=dimension.key)
    expired_df = dimension.versions(warehouse).where(~F.col("is_current"))
    return lookup(expired_df, current_df, dimension.natural_key, "inner").select(
        dimension.key, "successor"
    )
