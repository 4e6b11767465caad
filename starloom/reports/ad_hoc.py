"""Ad hoc Spark SQL queries over the star schema."""

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.warehouse import Warehouse
from starloom.staging.views import register_views

QUARTERLY_SALES = """
SELECT d.year AS order_year, d.quarter AS order_quarter, country_name, category_name, segment_name, ship_mode,
       count(*) AS fact_rows, sum(revenue) AS revenue, sum(profit) AS profit
FROM fact_sales
LEFT JOIN dim_date d ON d.date_key = order_date_key
LEFT JOIN dim_ship_mode USING (ship_mode_key)
LEFT JOIN (dim_customer LEFT JOIN dim_segment USING (segment_key)) USING (customer_key)
LEFT JOIN (dim_product LEFT JOIN dim_subcategory USING (subcategory_key)
                       LEFT JOIN dim_category USING (category_key)) USING (product_key)
LEFT JOIN (dim_city LEFT JOIN dim_state USING (state_key)
                    LEFT JOIN dim_region USING (region_key)
                    LEFT JOIN dim_country USING (country_key)) USING (city_key)
GROUP BY ALL"""


def query_star_in_sql(
    spark: SparkSession, root: str, statement: str = QUARTERLY_SALES
) -> DataFrame:
    """Run a read-only SQL query against the fact table, the dimensions and the other warehouse tables and views.

    The statement is wrapped in parentheses, where only a query is valid, so DDL and DML fail to parse.
    """
    register_views(Warehouse(spark, root))
    return spark.sql(f"({statement.rstrip().removesuffix(';')}\n)")
