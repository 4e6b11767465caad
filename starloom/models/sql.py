"""DuckDB reference queries for the expected values and simple baselines used in the model tests."""

HELD_OUT_LINES = (
    "SELECT row_id, sales, profit FROM fact_sales WHERE order_date_key >= 20240101"
)

FLAT_MARGIN = (
    "SELECT sum(profit) / sum(sales) FROM fact_sales WHERE order_date_key < 20240101"
)

DELIVERED_SUBCATEGORIES_OF_NEW_PRODUCTS = """
SELECT trim(product_id, ' ') AS id, trim(product_name, ' ') AS name,
       list(trim(sub_category, ' ')) FILTER (trim(sub_category, ' ') IN (SELECT subcategory_name FROM dim_subcategory))
FROM raw_sales WHERE id NOT IN (SELECT product_id FROM dim_product) AND name IS NOT NULL GROUP BY 1, 2"""

CUSTOMER_BEHAVIOUR = """
SELECT customer_id, count(DISTINCT order_id), greatest(DATE '2025-01-01' - max(ordered), 0), sum(revenue)
FROM (SELECT *, try_strptime(order_date_key::TEXT, '%Y%m%d')::DATE AS ordered FROM fact_sales)
JOIN dim_customer USING (customer_key) WHERE ordered IS NOT NULL GROUP BY 1"""

DEMAND_AND_LAST_YEARS_AVERAGE = """
SELECT member_name AS category_name, order_month,
       sum(if(order_date_key // 100 = order_month, quantity, 0))::BIGINT AS actual_quantity,
       sum(if(order_date_key // 10000 = 2023, quantity, 0)) / 12 AS forecast_quantity
FROM (SELECT *, unnest(range(202401, 202413)) AS order_month FROM fact_sales)
JOIN dim_product USING (product_key)
JOIN dim_subcategory USING (subcategory_key)
JOIN dim_lookup ON dim_name = 'category' AND member_key = category_key
GROUP BY 1, 2 HAVING min(order_date_key) < 20240101"""

LAPSED_CUSTOMERS = """
SELECT customer_id, NOT bool_or(order_date_key // 10000 = 2024)
FROM fact_sales JOIN dim_customer USING (customer_key) GROUP BY 1 HAVING min(order_date_key) < 20240101"""

PURCHASES = """
SELECT DISTINCT customer_id, product_id, order_date_key >= 20240101 AS held_out
FROM fact_sales JOIN dim_customer USING (customer_key) JOIN dim_product USING (product_key)"""

PRODUCTS_ON_OFFER = """
SELECT product_id, arg_max(subcategory_key, product_key) FROM dim_product WHERE is_current GROUP BY 1"""
