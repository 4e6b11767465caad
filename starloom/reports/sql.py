"""What the reports return, in plain DuckDB SQL. The tests compare the two.

For the two estimates, the statements give the exact figures, against which the tests measure the error.
"""

from starloom.staging.sql import CALENDAR_CTE, stored

_PRODUCT_FACTS_CTE = """
facts AS (
    SELECT f.*, (order_date_key // 10000)::INT AS order_year, (order_date_key // 100)::INT AS order_month,
           product_id, subcategory_name, member_name AS category_name
    FROM fact_sales f
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN dim_subcategory USING (subcategory_key)
    LEFT JOIN dim_lookup ON dim_name = 'category' AND member_key = category_key)"""

_CUSTOMERS_CTE = """
customers AS (
    SELECT c.*, member_name AS segment_name
    FROM dim_customer c LEFT JOIN dim_lookup ON dim_name = 'segment' AND member_key = segment_key)"""

_DATED_FACTS_CTE = f"""{CALENDAR_CTE},
dated AS (
    SELECT f.*, o.full_date AS ordered, s.full_date AS shipped
    FROM fact_sales f
    JOIN calendar o ON o.date_key = order_date_key JOIN calendar s ON s.date_key = ship_date_key)"""

_BASKETS_CTE = """
contents AS MATERIALIZED (
    SELECT DISTINCT order_id, product_id FROM fact_sales JOIN dim_product USING (product_key))"""

CUSTOMER_SNAPSHOT_AS_OF = f"""
WITH {_CUSTOMERS_CTE}
SELECT customer_key, customer_id, customer_name, segment_name, eff_start_date,
       count(*) OVER (PARTITION BY customer_id) AS valid_versions
FROM customers WHERE eff_start_date <= DATE '2023-06-30' AND DATE '2023-06-30' < eff_end_date"""

CUSTOMER_CHANGE_LOG = f"""
WITH {_CUSTOMERS_CTE},
linked AS (
    SELECT *, lag(customer_key) OVER (PARTITION BY customer_id ORDER BY eff_start_date, customer_key) AS prior
    FROM customers)
SELECT n.customer_key, n.customer_id, n.eff_start_date AS changed_on, o.customer_name AS old_name,
       n.customer_name AS new_name, o.segment_name AS old_segment, n.segment_name AS new_segment,
       if(o.segment_key = n.segment_key, if(old_name = new_name, 'none', 'name'),
          if(old_name = new_name, 'segment', 'both')) AS change_kind,
       (n.eff_start_date - o.eff_start_date)::INT AS days_since_previous
FROM linked n JOIN customers o ON o.customer_key = n.prior"""

_POINT_IN_TIME_KEYS = ", ".join(
    f"""(SELECT max(t.{name}_key) FROM dim_{name} s JOIN dim_{name} t USING ({name}_id)
         WHERE s.{name}_key = f.{name}_key
           AND t.eff_start_date <= f.ordered AND f.ordered < t.eff_end_date) AS {name}_key_then"""
    for name in ("customer", "product")
)
FACT_POINT_IN_TIME_KEYS = f"""
SELECT row_id, order_date_key, customer_key, product_key, {_POINT_IN_TIME_KEYS}
FROM (SELECT *, try(make_date(order_date_key // 10000, order_date_key // 100 % 100, order_date_key % 100))
          AS ordered
      FROM fact_sales) f"""

SEGMENT_REVENUE_AS_WAS_AS_IS = f"""
WITH {_CUSTOMERS_CTE},
today AS (SELECT DISTINCT ON (customer_id) * FROM customers WHERE is_current ORDER BY customer_key DESC)
SELECT (order_date_key // 10000)::INT AS order_year, c.segment_name AS segment_as_was,
       today.segment_name AS segment_as_is, count(*) AS fact_rows, count(DISTINCT customer_id) AS customers,
       sum(revenue) AS revenue
FROM fact_sales LEFT JOIN customers c USING (customer_key) LEFT JOIN today USING (customer_id) GROUP BY ALL"""

REVENUE_BY_CATEGORY_YEAR = f"""
WITH {_PRODUCT_FACTS_CTE}
SELECT order_year, category_name, count(*) AS fact_rows, count(DISTINCT order_id) AS orders,
       sum(quantity)::BIGINT AS quantity, sum(sales) AS sales, sum(discount_amount) AS discount_amount,
       sum(revenue) AS revenue, sum(profit) AS profit
FROM facts GROUP BY ALL"""

GEOGRAPHY_REVENUE_ROLLUP = """
SELECT CASE grouping(member_name, region_name, state_name, city_name)
           WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' WHEN 7 THEN 'country' ELSE 'total'
       END AS geo_level,
       member_name AS country_name, region_name, state_name, city_name, count(*) AS fact_rows,
       count(DISTINCT order_id) AS orders, sum(revenue) AS revenue, sum(profit) AS profit
FROM fact_sales
LEFT JOIN dim_city USING (city_key)
LEFT JOIN dim_state USING (state_key)
LEFT JOIN dim_region USING (region_key)
LEFT JOIN dim_lookup ON dim_name = 'country' AND member_key = country_key
GROUP BY ROLLUP (member_name, region_name, state_name, city_name)"""

MONTHLY_REVENUE_GROWTH = f"""
WITH {_PRODUCT_FACTS_CTE},
months AS (SELECT category_name, order_year, order_month, sum(revenue) AS revenue FROM facts GROUP BY ALL)
SELECT m.category_name, m.order_month, m.revenue,
       sum(o.revenue) FILTER (o.order_year = m.order_year AND o.order_month <= m.order_month) AS year_to_date,
       sum(o.revenue) FILTER (o.order_month = m.order_month - 100) AS revenue_year_before,
       if(revenue_year_before >= 0.005, m.revenue / revenue_year_before, NULL) AS year_ratio
FROM months m JOIN months o ON o.category_name IS NOT DISTINCT FROM m.category_name GROUP BY 1, 2, 3"""

SALES_CALENDAR = f"""
WITH {CALENDAR_CTE}
SELECT date_key, full_date, year(full_date)::INT AS year, quarter(full_date)::INT AS quarter,
       month(full_date)::INT AS month, strftime(full_date, '%b') AS month_name, week(full_date)::INT AS week,
       day(full_date)::INT AS day, dayofweek(full_date)::INT AS day_of_week,
       strftime(full_date, '%a') AS day_name, isodow(full_date) > 5 AS is_weekend, count(row_id) AS fact_rows,
       coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit
FROM calendar LEFT JOIN fact_sales ON order_date_key = date_key GROUP BY date_key, full_date"""

TOP_PRODUCTS_PER_SUBCATEGORY = f"""
WITH {_PRODUCT_FACTS_CTE}
SELECT order_year, subcategory_name,
       row_number() OVER (
           PARTITION BY order_year, subcategory_name ORDER BY round(sum(revenue), 4) DESC, product_id
       )::INT AS rank_no,
       product_id, sum(revenue) AS revenue, sum(quantity)::BIGINT AS quantity
FROM facts WHERE subcategory_name IS NOT NULL
GROUP BY order_year, subcategory_name, product_id QUALIFY rank_no <= 5"""

PROFIT_BY_DISCOUNT = f"""
WITH {_PRODUCT_FACTS_CTE}
SELECT subcategory_name, round(discount * 100)::BIGINT AS discount_percent, count(*) AS fact_rows,
       count(*) FILTER (profit < 0) AS loss_rows, sum(sales) AS sales, sum(discount_amount) AS discount_amount,
       sum(profit) AS profit, sum(profit) / sum(sales) AS margin
FROM facts WHERE sales > 0 GROUP BY 1, 2"""

PRODUCT_ABC_CLASSES = """
WITH products AS (
    SELECT product_id, round(sum(revenue), 4) AS revenue
    FROM fact_sales JOIN dim_product USING (product_key) GROUP BY product_id)
SELECT product_id, revenue,
       if(revenue > 0, (sum(units) OVER (ORDER BY revenue DESC, product_id) - units) / sum(units) OVER (), NULL)
           AS share_before,
       CASE WHEN share_before < 0.8 THEN 'A' WHEN share_before < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (SELECT *, (greatest(revenue, 0) * 10000)::HUGEINT AS units FROM products)"""

DAILY_ORDER_BACKLOG = f"""
WITH {_DATED_FACTS_CTE}
SELECT full_date, isodow(full_date) > 5 AS is_weekend,
       (SELECT count(*) FROM dated WHERE ordered = c.full_date) AS ordered_lines,
       (SELECT coalesce(sum(revenue), 0) FROM dated WHERE ordered = c.full_date) AS ordered_revenue,
       (SELECT count(*) FROM dated WHERE shipped = c.full_date) AS shipped_lines,
       (SELECT count(*) FROM dated WHERE ordered <= c.full_date AND shipped > c.full_date) AS open_lines,
       (SELECT coalesce(sum(revenue), 0) FROM dated
        WHERE ordered BETWEEN c.full_date - 6 AND c.full_date) AS revenue_7d
FROM calendar c
WHERE full_date BETWEEN (SELECT min(least(ordered, shipped)) FROM dated)
                    AND (SELECT max(greatest(ordered, shipped)) FROM dated)"""

SHIPPING_DELAY_BY_MODE = f"""
WITH {_DATED_FACTS_CTE}
SELECT year(ordered)::INT AS order_year, member_name AS ship_mode, count(*) AS fact_rows,
       count(*) - count(delay) AS early_rows, avg(delay) AS mean_days, quantile_disc(delay, 0.5) AS median_days,
       quantile_disc(delay, 0.95) AS p95_days, max(delay) AS max_days
FROM (SELECT *, if(shipped >= ordered, shipped - ordered, NULL)::INT AS delay FROM dated)
LEFT JOIN dim_lookup ON dim_name = 'ship_mode' AND member_key = ship_mode_key GROUP BY 1, 2"""

CUSTOMER_LIFETIME_VALUE = """
SELECT customer_id,
       (SELECT arg_max(customer_name, customer_key) FROM dim_customer
        WHERE is_current AND customer_id = c.customer_id) AS customer_name,
       count(DISTINCT order_id) AS orders, min(order_date_key) AS first_order_key,
       max(order_date_key) AS last_order_key, sum(revenue) AS revenue, sum(profit) AS profit,
       rank() OVER (ORDER BY round(sum(revenue), 4) DESC) AS revenue_rank
FROM fact_sales JOIN dim_customer c USING (customer_key) GROUP BY customer_id"""

CUSTOMER_COHORT_RETENTION = """
WITH visits AS (
    SELECT customer_id, (order_date_key // 100)::INT AS visit,
           min(visit) OVER (PARTITION BY customer_id) AS cohort_month
    FROM fact_sales JOIN dim_customer USING (customer_key)),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM visits GROUP BY 1)
SELECT cohort_month,
       (visit // 100 - cohort_month // 100) * 12 + visit % 100 - cohort_month % 100 AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM visits JOIN cohorts USING (cohort_month) GROUP BY 1, 2, cohort_size"""

PRODUCT_PAIR_LIFT = f"""
WITH {_BASKETS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM contents)
SELECT a.product_id AS product_id_a, b.product_id AS product_id_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM contents) / (a.baskets * b.baskets) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2, 4, 5 HAVING baskets_both >= 3"""

FREQUENT_PRODUCT_SETS = f"""
WITH RECURSIVE {_BASKETS_CTE},
occurrences AS (
    SELECT order_id, [product_id] AS items FROM contents
    UNION ALL
    SELECT order_id, list_append(items, product_id)
    FROM occurrences JOIN contents USING (order_id) WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id)
        >= (SELECT greatest(5, count(DISTINCT order_id) / 1000) FROM contents))
SELECT array_to_string(items, ',') AS products, len(items)::INT AS set_size, count(*) AS baskets
FROM occurrences WHERE len(items) > 1 GROUP BY items"""

EXACT_ACTIVE_CUSTOMERS = """
SELECT member_name, period_key, count(*), count(DISTINCT customer_id)
FROM (SELECT *, unnest([order_date_key // 100, order_date_key // 10000 * 100]) AS period_key FROM fact_sales)
JOIN dim_customer USING (customer_key)
LEFT JOIN dim_product USING (product_key)
LEFT JOIN dim_subcategory USING (subcategory_key)
LEFT JOIN dim_lookup ON dim_name = 'category' AND member_key = category_key
GROUP BY ALL"""

SORTED_ORDER_VALUES = """
SELECT first_key // 10000, list(value ORDER BY value)
FROM (SELECT min(order_date_key) AS first_key, sum(revenue) AS value FROM fact_sales GROUP BY order_id)
GROUP BY ALL"""

QUERY_STAR_IN_SQL = f"""
WITH {stored()}, {CALENDAR_CTE}
SELECT year(full_date)::INT AS order_year, quarter(full_date)::INT AS order_quarter, country_0.name AS country_name,
       category_0.name AS category_name, segment_0.name AS segment_name, ship_mode_0.name AS ship_mode,
       count(*) AS fact_rows, sum(revenue) AS revenue, sum(profit) AS profit
FROM fact_sales
LEFT JOIN calendar ON date_key = order_date_key LEFT JOIN ship_mode_0 ON ship_mode_0.key = ship_mode_key
LEFT JOIN customer_0 ON customer_0.key = customer_key LEFT JOIN segment_0 ON segment_0.key = customer_0.parent_key
LEFT JOIN product_0 ON product_0.key = product_key LEFT JOIN subcategory_0 ON subcategory_0.key = product_0.parent_key
LEFT JOIN category_0 ON category_0.key = subcategory_0.parent_key
LEFT JOIN city_0 ON city_0.key = city_key LEFT JOIN state_0 ON state_0.key = city_0.parent_key
LEFT JOIN region_0 ON region_0.key = state_0.parent_key LEFT JOIN country_0 ON country_0.key = region_0.parent_key
GROUP BY ALL"""
