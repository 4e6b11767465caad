"""Definitions of the ten SCD Type 2 dimensions, with helpers to look up their attributes by surrogate key."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import Calendar
from starloom.functions.rows import union_all
from starloom.operators.joins import lookup
from starloom.operators.periods import is_valid_on
from starloom.operators.scd2 import SCD2Config
from starloom.schema import LEDGER_TABLES, STAR_TABLES, VALIDITY_COLUMNS
from starloom.sources.warehouse import Warehouse

# Expired versions are written to separate partitions so later loads and lookups can skip them.
CURRENT, HISTORY = "current", "history"


@dataclass(frozen=True)
class Dimension:
    """A dimension with `<name>_key` and `<name>_name` columns, plus an optional id and parent key.

    `name_source` is the landing column that supplies the name. `id_column` has the same name in the
    landing table and the dimension; if it is not set, the name is the natural key.
    """

    name: str
    name_source: str
    parent: "Dimension | None" = None
    id_column: str | None = None
    id_optional: bool = False

    @property
    def table(self) -> str:
        """The table name. Dimensions without a parent have only a name attribute and share `dim_lookup`."""
        return f"dim_{self.name}" if self.parent else "dim_lookup"

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def name_column(self) -> str:
        return f"{self.name}_name"

    @property
    def natural_key(self) -> str:
        return self.id_column or self.name_column

    @property
    def required_source(self) -> str:
        """The landing column that must be populated for a row to contribute a member to this dimension."""
        return (
            self.id_column
            if self.id_column and not self.id_optional
            else self.name_source
        )

    @property
    def versioning(self) -> SCD2Config:
        name_columns = (self.name_column,) if self.id_column else ()
        parent_key_columns = (self.parent.key,) if self.parent else ()
        return SCD2Config(self.key, self.natural_key, name_columns + parent_key_columns)

    @property
    def chain(self) -> tuple["Dimension", ...]:
        """The hierarchy from its root down to this dimension."""
        return (*self.parent.chain, self) if self.parent else (self,)

    def versions(self, warehouse: Warehouse) -> DataFrame:
        """Return all stored versions, using this dimension's column names."""
        return self._own(warehouse.read(self.table))

    def current(self, warehouse: Warehouse, as_of: Sequence[date] = ()) -> DataFrame:
        """Return the current versions. A member may have several, or none.

        With `as_of`, return the versions that were current after each given load, tagged with its `load_date`.
        """
        if as_of:
            exploded_df = self.versions(warehouse).withColumn(
                "load_date", F.explode(F.lit(list(as_of)))
            )
            return exploded_df.where(is_valid_on(F.col("load_date")))
        table_files = warehouse.stored(self.table)
        return self._own(
            (table_files - table_files.parts(HISTORY)).read(warehouse.spark)
        ).where("is_current")

    def newest(self, warehouse: Warehouse, **columns: str) -> DataFrame:
        """Select each `alias=column` from the current version with the highest surrogate key per natural key."""
        aggregations = (
            F.max_by(column, self.key).alias(alias) for alias, column in columns.items()
        )
        return self.current(warehouse).groupBy(self.natural_key).agg(*aggregations)

    def _own(self, df: DataFrame) -> DataFrame:
        if self.parent:
            return df
        return df.where(F.col("dim_name") == self.name).select(
            F.col("member_key").alias(self.key),
            F.col("member_name").alias(self.name_column),
            *VALIDITY_COLUMNS,
        )


COUNTRY = Dimension("country", "country")
REGION = Dimension("region", "region", COUNTRY)
STATE = Dimension("state", "state", REGION)
CITY = Dimension("city", "city", STATE, id_column="postal_code", id_optional=True)
CATEGORY = Dimension("category", "category")
SUBCATEGORY = Dimension("subcategory", "sub_category", CATEGORY)
SEGMENT = Dimension("segment", "segment")
SHIP_MODE = Dimension("ship_mode", "ship_mode")
PRODUCT = Dimension("product", "product_name", SUBCATEGORY, id_column="product_id")
CUSTOMER = Dimension("customer", "customer_name", SEGMENT, id_column="customer_id")

# In load order: every parent comes before its children.
DIMENSIONS = (
    COUNTRY,
    REGION,
    STATE,
    CITY,
    CATEGORY,
    SUBCATEGORY,
    SEGMENT,
    SHIP_MODE,
    PRODUCT,
    CUSTOMER,
)
LOOKUP_DIMENSIONS = tuple(dimension for dimension in DIMENSIONS if not dimension.parent)
CHILD_DIMENSIONS = tuple(dimension for dimension in DIMENSIONS if dimension.parent)
# The lowest level of each of the three hierarchies, referenced by the fact table.
LEAF_DIMENSIONS = (CUSTOMER, PRODUCT, CITY)


def create_star_schema(warehouse: Warehouse, calendar: Calendar | None = None) -> None:
    """Create any missing dimension, fact and date dimension tables, preserving existing history.

    Pass a `calendar` to replace the date dimension, for example to extend its range.
    """
    with warehouse.transaction():
        for table, schema in (STAR_TABLES | LEDGER_TABLES).items():
            warehouse.create(table, schema)
        if calendar:
            warehouse.set_note(
                "dim_date", [calendar.first.isoformat(), calendar.last.isoformat()]
            )
        if calendar or "dim_date" not in warehouse.tables():
            warehouse.replace("dim_date", get_calendar(warehouse).days(warehouse.spark))


def get_calendar(warehouse: Warehouse) -> Calendar:
    """Return the warehouse's configured calendar, or the default if none is set."""
    return Calendar(*map(date.fromisoformat, warehouse.note("dim_date", ())))


def union_dimension_histories(
    warehouse: Warehouse, dimensions: Iterable[Dimension]
) -> DataFrame:
    """Union the dimensions' versions into a common schema: `dim_name`, `natural_key` and the validity columns."""
    return union_all(
        dimension.versions(warehouse)
        .select(F.col(dimension.natural_key).alias("natural_key"), *VALIDITY_COLUMNS)
        .withColumn("dim_name", F.lit(dimension.name))
        for dimension in dimensions
    )


def join_dimensions(
    df: DataFrame, warehouse: Warehouse, *dimensions: Dimension, how: str = "left"
) -> DataFrame:
    """Join on each surrogate key to add the id, name and parent key of that version, whether current or expired.

    List children before their parents. Surrogate keys are unique, so the joins never duplicate rows.
    An unmatched key yields nulls, or drops the row with `how="inner"`.
    """
    for dimension in dimensions:
        df = lookup(
            df,
            dimension.versions(warehouse).drop(*VALIDITY_COLUMNS),
            dimension.key,
            how,
        )
    return df


def read_facts_with_dimensions(
    warehouse: Warehouse, *dimensions: Dimension, how: str = "left"
) -> DataFrame:
    """Read the sales fact table and join it to the given dimensions."""
    return join_dimensions(
        warehouse.read("fact_sales"), warehouse, *dimensions, how=how
    )
