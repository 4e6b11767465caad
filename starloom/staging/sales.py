"""Parse dates and measures in landed order lines and resolve their current dimension keys.

Landing columns are never overwritten here, so rejected rows can be stored with their original values.
"""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.rows import named, with_columns_evaluated_once
from starloom.functions.text import (
    parse_amount,
    parse_date,
    parse_quantity,
    trim_columns,
)
from starloom.operators.joins import lookup
from starloom.schema import DATE_COLUMNS
from starloom.sources.warehouse import Warehouse
from starloom.star import CITY, CUSTOMER, PRODUCT, SHIP_MODE, Dimension, get_calendar

PARSERS = {
    "order_date": parse_date,
    "ship_date": parse_date,
    "quantity": parse_quantity,
    "sales": parse_amount,
    "discount": parse_amount,
    "profit": parse_amount,
}

# Join keys for each dimension, mapping landing columns to dimension columns.
DIMENSION_JOIN_KEYS = {
    CUSTOMER: {"customer_id": "customer_id"},
    PRODUCT: {"product_id": "product_id"},
    CITY: {"postal_code": "postal_code", "city": "city_name"},
    SHIP_MODE: {"ship_mode": "ship_mode_name"},
}
LOOKUPS = (*(dimension.name for dimension in DIMENSION_JOIN_KEYS), *DATE_COLUMNS)
LOOKUP_COLUMNS = (
    *(name for columns in DIMENSION_JOIN_KEYS.values() for name in columns),
    *DATE_COLUMNS,
)

DimensionLookups = Mapping[Dimension, DataFrame]


def source_rows(landing_df: DataFrame) -> DataFrame:
    """Return the landing rows that have a row id and are therefore eligible for the fact table."""
    return landing_df.where(F.col("row_id").isNotNull())


def with_parsed_columns(
    landing_df: DataFrame, names: Iterable[str] = PARSERS
) -> DataFrame:
    """Add parsed date and measure columns, skipping any already present. Access them with `parsed_column`."""
    parsed = {
        f"typed_{name}": PARSERS[name](F.trim(name))
        for name in names
        if f"typed_{name}" not in landing_df.columns
    }
    return with_columns_evaluated_once(landing_df, parsed) if parsed else landing_df


def parsed_column(name: str) -> Column:
    """Return a parsed date or measure column, which is null if the raw value is null or unparseable."""
    return F.col(f"typed_{name}")


def parse_error_flags(names: Iterable[str] = PARSERS) -> dict[str, Column]:
    """Return a flag per date and measure that is true when a non-null value failed to parse."""
    return {
        name: F.col(name).isNotNull() & parsed_column(name).isNull() for name in names
    }


def measure_columns() -> list[Column]:
    """Return the source measures, plus the discount amount and revenue derived from pre-discount sales."""
    sales = parsed_column("sales")
    discount = parsed_column("discount")
    return named(
        {
            "quantity": parsed_column("quantity"),
            "sales": sales,
            "discount": discount,
            "discount_amount": sales * discount,
            "revenue": sales * (1 - discount),
            "profit": parsed_column("profit"),
        }
    )


def order_line_columns() -> list[Column]:
    """Return the columns of a cleaned order line, retaining its natural keys."""
    return [
        *trim_columns("row_id", "order_id"),
        *(parsed_column(name).alias(name) for name in DATE_COLUMNS),
        *trim_columns(
            "customer_id",
            "product_id",
            "country",
            "region",
            "state",
            "city",
            "postal_code",
            "ship_mode",
        ),
        *measure_columns(),
    ]


def fact_columns() -> list[Column]:
    """Return the fact table columns to select from rows with resolved dimension keys."""
    keys = [f"{name}_key" for name in DATE_COLUMNS] + [
        dimension.key for dimension in DIMENSION_JOIN_KEYS
    ]
    return [*trim_columns("row_id", "order_id"), *map(F.col, keys), *measure_columns()]


def build_dimension_lookup(
    warehouse: Warehouse, dimension: Dimension, as_of: Sequence[date] = ()
) -> DataFrame:
    """Return the latest surrogate key and count of current versions per join key (and load date, with `as_of`)."""
    versions_df = _get_lookup_versions(warehouse, dimension, as_of)
    return versions_df.groupBy(*versions_df.columns[1:]).agg(
        F.max(dimension.key).alias(dimension.key),
        F.count("*").alias(f"{dimension.name}_matches"),
    )


def with_dimension_keys(
    landing_df: DataFrame, warehouse: Warehouse, lookups: DimensionLookups | None = None
) -> DataFrame:
    """Add the six dimension keys, with nulls for failed lookups. No rows are dropped or duplicated.

    If several current versions match, the latest is used. `combinations` counts the rows that plain inner joins
    would produce. `lookups` holds each dimension's `build_dimension_lookup` result and defaults to current versions.
    """
    df = _with_date_keys(landing_df, warehouse)
    # Join small dimensions first so their strings are reduced to keys before a large one requires a shuffle.
    for dimension in reversed(DIMENSION_JOIN_KEYS):
        df = _join_dimension(
            df,
            (
                lookups[dimension]
                if lookups
                else build_dimension_lookup(warehouse, dimension)
            ),
            dimension,
            "left",
        )
    combinations = math.prod(
        F.col(f"{dimension.name}_matches") for dimension in DIMENSION_JOIN_KEYS
    )
    has_date_keys = (
        F.col("order_date_key").isNotNull() & F.col("ship_date_key").isNotNull()
    )
    return df.withColumn(
        "combinations", F.coalesce(F.when(has_date_keys, combinations), F.lit(0))
    )


def with_all_dimension_matches(
    landing_df: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Add keys like `with_dimension_keys`, but return one row per combination of matching versions."""
    df = _with_date_keys(landing_df, warehouse).dropna(
        subset=[f"{name}_key" for name in DATE_COLUMNS]
    )
    for dimension in DIMENSION_JOIN_KEYS:
        df = _join_dimension(
            df, _get_lookup_versions(warehouse, dimension), dimension, "inner"
        )
    return df


def gaps() -> dict[str, Column]:
    """Return a missing-key flag for each of the six lookups in `with_dimension_keys`."""
    return {name: F.col(f"{name}_key").isNull() for name in LOOKUPS}


def _with_date_keys(df: DataFrame, warehouse: Warehouse) -> DataFrame:
    date_keys = {
        f"{name}_key": get_calendar(warehouse).key_of(parsed_column(name))
        for name in DATE_COLUMNS
    }
    return with_parsed_columns(df, DATE_COLUMNS).withColumns(date_keys)


def _get_lookup_versions(
    warehouse: Warehouse, dimension: Dimension, as_of: Sequence[date] = ()
) -> DataFrame:
    """Return the current versions with the surrogate key first, followed by the join keys."""
    join_columns = [
        F.col(dim_column).alias(f"wanted_{landing_column}")
        for landing_column, dim_column in DIMENSION_JOIN_KEYS[dimension].items()
    ]
    return dimension.current(warehouse, as_of).select(
        dimension.key, *join_columns, *(["load_date"] if as_of else [])
    )


def _join_dimension(
    df: DataFrame, versions_df: DataFrame, dimension: Dimension, how: str
) -> DataFrame:
    join_columns = {
        f"wanted_{column}": F.trim(column) for column in DIMENSION_JOIN_KEYS[dimension]
    }
    join_keys = [
        name for name in versions_df.columns if name in (*join_columns, "load_date")
    ]
    return lookup(df.withColumns(join_columns), versions_df, join_keys, how).drop(
        *join_columns
    )
