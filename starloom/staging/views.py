"""Spark SQL views over the warehouse for ad hoc queries."""

from starloom.sources.warehouse import Warehouse
from starloom.staging.members import extract_distinct_members
from starloom.staging.sales import source_rows, order_line_columns, with_parsed_columns
from starloom.star import DIMENSIONS, LOOKUP_DIMENSIONS, SHIP_MODE, get_calendar


def register_views(warehouse: Warehouse, landing_table: str = "raw_sales") -> None:
    """Register the current snapshot of each table as a temporary view with the same name.

    The calendar and each dimension in `dim_lookup` also get a view, such as `dim_date` and `dim_segment`.
    For the landing table, `stage_<dimension>` lists each dimension's distinct members, and `stage_sales`
    lists the parsed order lines, with nulls for unparseable values.
    """
    for table in warehouse.tables():
        warehouse.read(table).createOrReplaceTempView(table)
    if "dim_date" not in warehouse.tables():
        get_calendar(warehouse).days(warehouse.spark).createOrReplaceTempView(
            "dim_date"
        )
    if "dim_lookup" in warehouse.tables():
        for dimension in LOOKUP_DIMENSIONS:
            versions_df = dimension.versions(warehouse).withColumnRenamed(
                SHIP_MODE.name_column, SHIP_MODE.name
            )
            versions_df.createOrReplaceTempView(f"dim_{dimension.name}")
    if landing_table not in warehouse.tables():
        return
    landing_df = warehouse.read(landing_table)
    with_parsed_columns(source_rows(landing_df)).select(
        *order_line_columns()
    ).createOrReplaceTempView("stage_sales")
    for dimension in DIMENSIONS:
        column_mapping = {"natural_key": dimension.natural_key}
        if dimension.id_column:
            column_mapping["member_name"] = dimension.name_column
        if dimension.parent:
            column_mapping["parent_name"] = dimension.parent.name_column
        members_df = (
            extract_distinct_members(landing_df, dimension)
            .select(*column_mapping)
            .withColumnsRenamed(column_mapping)
        )
        members_df.createOrReplaceTempView(f"stage_{dimension.name}")
