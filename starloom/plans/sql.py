"""DuckDB reference queries for the load and maintenance jobs. Tests compare job output against these.

Jobs that return new surrogate keys have no reference query, because the key values are arbitrary.
"""

from starloom.staging.sql import (
    CALENDAR_CTE,
    LOOKUP_CHECKS,
    COMPLETE_ROW_CONDITION,
    FACT_LOOKUPS_CTE,
    MATCH_COUNTS_CTE,
    MEASURE_EXPRESSIONS,
    PARSED_LINES_CTE,
    cleaned_rows_cte,
    parseable_condition,
    resolve_facts_sql,
    stored,
)

# Dimension name -> (landing id column, landing name column, max id length, max name length, parent dimension).
_DIMENSIONS = {
    "country": ("country", "country", 100, 100, None),
    "region": ("region", "region", 100, 100, "country"),
    "state": ("state", "state", 100, 100, "region"),
    "city": ("postal_code", "city", 20, 100, "state"),
    "category": ("category", "category", 100, 100, None),
    "subcategory": ("sub_category", "sub_category", 100, 100, "category"),
    "segment": ("segment", "segment", 100, 100, None),
    "ship_mode": ("ship_mode", "ship_mode", 50, 50, None),
    "product": ("product_id", "product_name", 50, 300, "subcategory"),
    "customer": ("customer_id", "customer_name", 50, 200, "segment"),
}


def _dimension_load_sql(name: str, load: int, batch_filter: str = "true") -> str:
    """Build the CTEs for `<name>_<load>`, the dimension after loading the `clean` rows matching `batch_filter`.

    The load date is day `load` of July 2025.
    """
    id_column, name_column, max_id_length, max_name_length, parent = _DIMENSIONS[name]
    load_date = f"DATE '2025-07-{load:02}'"
    parent_join = (
        f"JOIN {parent}_{load} p ON p.is_current AND p.name = b.{_DIMENSIONS[parent][1]}"
        if parent
        else ""
    )
    return f"""
{name}_offered_{load} AS MATERIALIZED (
    SELECT DISTINCT b.{id_column} AS id, b.{name_column} AS name, {"p.key" if parent else 0} AS parent_key
    FROM clean b {parent_join}
    WHERE {batch_filter} AND length(b.{name_column}) <= {max_name_length}
      AND coalesce(length(b.{id_column}) <= {max_id_length}, {name == "city"})),
{name}_kept_{load} AS MATERIALIZED (
    SELECT key, id, name, parent_key, eff_start_date, if(expires, {load_date}, eff_end_date) AS eff_end_date,
           is_current AND NOT expires AS is_current
    FROM (SELECT *, is_current AND EXISTS (
              SELECT 1 FROM {name}_offered_{load} o
              WHERE o.id = d.id AND (o.name <> d.name OR o.parent_key <> d.parent_key)) AS expires
          FROM {name}_{load - 1} d)),
{name}_{load} AS MATERIALIZED (
    SELECT * FROM {name}_kept_{load}
    UNION ALL
    SELECT (SELECT greatest(max(key), (SELECT max(member_key) FROM dim_lookup), 0) FROM {name}_kept_{load})
               + row_number() OVER (),
           id, name, parent_key, {load_date}, DATE '9999-12-31', true
    FROM {name}_offered_{load} o
    WHERE NOT EXISTS (SELECT 1 FROM {name}_kept_{load} d
                      WHERE d.is_current AND d.id = o.id AND d.name = o.name AND d.parent_key = o.parent_key))"""


def merged(facts: str, updates: str) -> str:
    """Build a query that returns `facts` after upserting `updates`, whose row ids must be unique."""
    return f"""
    SELECT * FROM {facts} WHERE row_id NOT IN (SELECT row_id FROM {updates})
    UNION ALL SELECT r.* FROM {updates} r LEFT JOIN {facts} f ON f.row_id = r.row_id"""


def _fact_load_sql(load: int, dimension_load: int, batch_filter: str = "true") -> str:
    return f"""
results_{load} AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT * FROM ({resolve_facts_sql(f"{batch_filter} AND {COMPLETE_ROW_CONDITION}", dimension_load)}))
    QUALIFY count(*) OVER (PARTITION BY row_id) = 1),
sales_{load} AS MATERIALIZED ({merged(f"sales_{load - 1}", f"results_{load}")})"""


def _warehouse_load_sql(load: int, batch_filter: str = "true") -> str:
    dimension_ctes = (
        _dimension_load_sql(name, load, batch_filter) for name in _DIMENSIONS
    )
    return ",".join([*dimension_ctes, _fact_load_sql(load, load, batch_filter)])


def _load_date_sql(load: int) -> str:
    return f"(SELECT DISTINCT load_date FROM sales_feed ORDER BY 1 LIMIT 1 OFFSET {load - 1})"


def _table_counts_sql(name: str, load: int) -> str:
    previous_count = f"SELECT count(*) FROM {name}_{load - 1}"
    current_count = "NULL"
    expired_count = "NULL"
    revenue = "sum(revenue)"
    if name != "sales":
        current_count = "count(*) FILTER (is_current)"
        revenue = "NULL"
        expired_count = f"count(*) FILTER (NOT is_current) - ({previous_count} WHERE NOT is_current)"
    return f"""
    SELECT {_load_date_sql(load)} AS load_date, '{name}' AS table_name, count(*) AS total_rows,
           count(*) - ({previous_count}) AS inserted_rows, {current_count} AS current_rows, {expired_count} AS expired_rows,
           {revenue} AS revenue
    FROM {name}_{load}"""


def _backfill_sql(num_batches: int) -> str:
    loads = range(1, num_batches + 1)
    return f"""
    WITH {stored(empty=True)}, {CALENDAR_CTE}, sales_0 AS (FROM fact_sales LIMIT 0), {cleaned_rows_cte("sales_feed")},
    {",".join(_warehouse_load_sql(load, f"load_date = {_load_date_sql(load)}") for load in loads)}
    {" UNION ALL ".join(_table_counts_sql(name, load) for name in (*_DIMENSIONS, "sales") for load in loads)}"""


def _hierarchy_load_sql(id_column: str, *names: str) -> str:
    selects = (
        f"""SELECT '{name}' AS dim_name, d.name AS member_name, if({name == names[-1]}, d.id, NULL) AS {id_column},
               p.name AS parent_name, p.eff_start_date AS parent_since,
               d.eff_start_date, d.eff_end_date, d.is_current
            FROM {name}_1 d LEFT JOIN {parent or name}_1 p ON {bool(parent)} AND p.key = d.parent_key"""
        for name, parent in zip(names, (None, *names), strict=False)
    )
    dimension_ctes = ",".join(_dimension_load_sql(name, 1) for name in names)
    return f"WITH {stored(*names)}, {cleaned_rows_cte('raw_sales')}, {dimension_ctes} {' UNION ALL '.join(selects)}"


EXTRACT_TO_LANDING = (
    f"WITH {PARSED_LINES_CTE} SELECT * EXCLUDE (file_name) FROM accepted"
)

LANDING_REJECTED_LINES = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, line,
       CASE WHEN fields IS NULL THEN 'quoting' WHEN len(fields) < 21 THEN 'too_few' ELSE 'too_many' END AS reason,
       len(fields)::INT AS field_count
FROM parsed WHERE len(fields) IS DISTINCT FROM 21"""

LOAD_GEOGRAPHY_CHAIN = _hierarchy_load_sql(
    "postal_code", "country", "region", "state", "city"
)

LOAD_PRODUCT_CHAIN = _hierarchy_load_sql(
    "product_id", "category", "subcategory", "product"
)

ASSIGN_SURROGATE_KEYS = """
SELECT customer_id,
       (SELECT coalesce(max(customer_key), 0) FROM dim_customer)
           + row_number() OVER (ORDER BY customer_id) AS customer_key
FROM (SELECT trim(customer_id, ' ') AS customer_id FROM raw_sales WHERE customer_id IS NOT NULL
      EXCEPT SELECT customer_id FROM dim_customer)"""

STAGE_SALES_TYPED = f"""
WITH {cleaned_rows_cte("raw_sales")}
SELECT row_id, order_id, read_order_date AS order_date, read_ship_date AS ship_date, customer_id, product_id,
       country, region, state, city, postal_code, ship_mode, {MEASURE_EXPRESSIONS}
FROM typed WHERE {parseable_condition("order_date", "ship_date", "quantity", "sales", "discount", "profit")}"""

RESOLVE_FACT_KEYS = f"""
WITH {FACT_LOOKUPS_CTE}, {cleaned_rows_cte("raw_sales")}
{resolve_facts_sql(parseable_condition("quantity", "sales", "discount", "profit"))}"""

FACT_DROPPED_ROWS = f"""
WITH {FACT_LOOKUPS_CTE}, {cleaned_rows_cte("raw_sales")}, {MATCH_COUNTS_CTE}
SELECT row_id, customer_id, product_id, postal_code, city, ship_mode, order_date, ship_date,
       concat_ws(',', {", ".join(f"if(n_{name} = 0, '{name}', NULL)" for name in LOOKUP_CHECKS)}) AS failed_checks
FROM matched WHERE yielded = 0"""

LOAD_FACT_SALES = f"""
WITH {FACT_LOOKUPS_CTE}, {cleaned_rows_cte("raw_sales")}, sales_0 AS (FROM fact_sales), {_fact_load_sql(1, 0)}
SELECT * FROM sales_1"""

RUN_WAREHOUSE_LOAD = f"""
WITH {stored()}, {CALENDAR_CTE}, sales_0 AS (FROM fact_sales), {PARSED_LINES_CTE}, {cleaned_rows_cte("accepted")},
{_warehouse_load_sql(1)}
SELECT row_id, order_id, order_date_key, ship_date_key, quantity, revenue, profit,
       c.id AS customer_id, c.name AS customer_name, c.eff_start_date AS customer_since,
       p.id AS product_id, p.name AS product_name, p.eff_start_date AS product_since,
       a.id AS postal_code, a.name AS city_name, a.eff_start_date AS city_since, m.name AS ship_mode
FROM sales_1
LEFT JOIN customer_1 c ON c.key = customer_key
LEFT JOIN product_1 p ON p.key = product_key
LEFT JOIN city_1 a ON a.key = city_key
LEFT JOIN ship_mode_1 m ON m.key = ship_mode_key"""

INITIAL_WAREHOUSE_LOAD = f"""
WITH {stored(empty=True)}, {CALENDAR_CTE}, sales_0 AS (FROM fact_sales LIMIT 0), {cleaned_rows_cte("raw_sales")},
{_warehouse_load_sql(1)}
SELECT (order_date_key // 10000)::INT AS order_year, category_1.name AS category_name,
       segment_1.name AS segment_name, country_1.name AS country_name, count(*) AS fact_rows,
       sum(quantity)::BIGINT AS quantity, sum(revenue) AS revenue, sum(profit) AS profit
FROM sales_1
LEFT JOIN product_1 ON product_1.key = product_key
LEFT JOIN subcategory_1 ON subcategory_1.key = product_1.parent_key
LEFT JOIN category_1 ON category_1.key = subcategory_1.parent_key
LEFT JOIN customer_1 ON customer_1.key = customer_key
LEFT JOIN segment_1 ON segment_1.key = customer_1.parent_key
LEFT JOIN city_1 ON city_1.key = city_key
LEFT JOIN state_1 ON state_1.key = city_1.parent_key
LEFT JOIN region_1 ON region_1.key = state_1.parent_key
LEFT JOIN country_1 ON country_1.key = region_1.parent_key
GROUP BY ALL"""

# Each batch is unrolled into its own CTEs, so each query is only valid for a feed with that many batches.
BACKFILL_OF_THREE_BATCHES = _backfill_sql(3)
BACKFILL_OF_FIVE_BATCHES = _backfill_sql(5)

_SECOND_LOAD_CHANGES = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}_1) AS rows_after_first,
        (SELECT count(*) FROM (FROM {name}_1 EXCEPT ALL FROM {name}_2)) AS changed_rows,
        (SELECT count(*) FROM {name}_2) - (SELECT count(*) FROM {name}_1) AS inserted_rows"""
    for name in (*_DIMENSIONS, "sales")
)
RERUN_SAME_BATCH = f"""
WITH {stored()}, {CALENDAR_CTE}, sales_0 AS (FROM fact_sales), {cleaned_rows_cte("raw_sales")},
{_warehouse_load_sql(1)}, {_warehouse_load_sql(2)}
{_SECOND_LOAD_CHANGES}"""

REPAIR_INTERRUPTED_LOAD = f"""
WITH {stored("customer", "product", "city")}
SELECT dim_name, id AS natural_key, key AS version_key, eff_start_date, eff_end_date AS closed_on
FROM (SELECT 'customer' AS dim_name, * FROM customer_0
      UNION ALL SELECT 'product', * FROM product_0
      UNION ALL SELECT 'city', * FROM city_0 WHERE id IS NOT NULL)
QUALIFY NOT bool_or(is_current) OVER (PARTITION BY dim_name, id)
    AND row_number() OVER (PARTITION BY dim_name, id ORDER BY eff_end_date DESC, key DESC) = 1"""

COMPACT_PRODUCT_HISTORY = """
WITH runs AS (
    SELECT *, (
        SELECT max(s.eff_start_date) FROM dim_product s
        WHERE (s.product_id, s.product_name, s.subcategory_key) = v.alike
          AND s.eff_start_date <= v.eff_start_date AND s.eff_end_date > s.eff_start_date
          AND NOT EXISTS (
              SELECT 1 FROM dim_product e
              WHERE e.product_id = s.product_id AND e.product_name = s.product_name
                AND e.subcategory_key = s.subcategory_key
                AND e.eff_start_date < s.eff_start_date AND e.eff_end_date >= s.eff_start_date)) AS run_start
    FROM (SELECT *, (product_id, product_name, subcategory_key) AS alike FROM dim_product) v
    WHERE eff_end_date > eff_start_date)
SELECT max(product_key) AS product_key, product_id, product_name, subcategory_key, run_start AS eff_start_date,
       max(eff_end_date) AS eff_end_date, bool_or(is_current) AS is_current, count(*) AS merged_versions
FROM runs GROUP BY product_id, product_name, subcategory_key, run_start"""

_REPOINTED_KEYS = ", ".join(
    f"""coalesce((SELECT max(c.key) FROM {name}_0 v JOIN {name}_0 c ON c.id = v.id AND c.is_current
                  WHERE v.key = f.{name}_key AND NOT v.is_current), f.{name}_key) AS new_{name}"""
    for name in ("customer", "product", "city")
)
REPOINT_FACTS_TO_CURRENT = f"""
WITH {stored("customer", "product", "city")}
SELECT row_id, new_customer AS customer_key, new_product AS product_key, new_city AS city_key,
       (new_customer, new_product, new_city) <> (m.customer_key, m.product_key, m.city_key) AS repointed
FROM (SELECT *, {_REPOINTED_KEYS} FROM fact_sales f) m"""

EXPORT_FLAT_SALES = f"""
WITH {stored()}, {CALENDAR_CTE}
SELECT row_id, order_id, ordered.full_date AS order_date, shipped.full_date AS ship_date,
       ship_mode_0.name AS ship_mode, customer_0.id AS customer_id, customer_0.name AS customer_name,
       segment_0.name AS segment, country_0.name AS country, region_0.name AS region, state_0.name AS state,
       city_0.name AS city, city_0.id AS postal_code, product_0.id AS product_id,
       product_0.name AS product_name, subcategory_0.name AS sub_category, category_0.name AS category,
       quantity, sales, discount, revenue, profit
FROM fact_sales
LEFT JOIN calendar ordered ON ordered.date_key = order_date_key
LEFT JOIN calendar shipped ON shipped.date_key = ship_date_key
LEFT JOIN ship_mode_0 ON ship_mode_0.key = ship_mode_key
LEFT JOIN customer_0 ON customer_0.key = customer_key
LEFT JOIN segment_0 ON segment_0.key = customer_0.parent_key
LEFT JOIN city_0 ON city_0.key = city_key
LEFT JOIN state_0 ON state_0.key = city_0.parent_key
LEFT JOIN region_0 ON region_0.key = state_0.parent_key
LEFT JOIN country_0 ON country_0.key = region_0.parent_key
LEFT JOIN product_0 ON product_0.key = product_key
LEFT JOIN subcategory_0 ON subcategory_0.key = product_0.parent_key
LEFT JOIN category_0 ON category_0.key = subcategory_0.parent_key"""

RETRY_SET_ASIDE_SALES = f"""
WITH {FACT_LOOKUPS_CTE}, {cleaned_rows_cte("set_aside_sales")},
agreed AS (
    SELECT * FROM (SELECT DISTINCT * FROM ({resolve_facts_sql(COMPLETE_ROW_CONDITION, also="load_date,")}))
    QUALIFY count(*) OVER (PARTITION BY row_id, load_date) = 1),
dated AS (SELECT f.*, (SELECT max(load_date) FROM fact_loads WHERE row_id = f.row_id) AS load_date, false AS retried
          FROM fact_sales f),
due AS (
    SELECT * EXCLUDE (load_date), load_date, true FROM agreed r
    WHERE load_date = (SELECT max(load_date) FROM agreed WHERE row_id = r.row_id)
      AND NOT EXISTS (SELECT 1 FROM dated f WHERE f.row_id = r.row_id AND (r.load_date > f.load_date) IS NOT TRUE))
{merged("dated", "due")}"""

ENFORCE_FACT_CONSTRAINTS = f"""
WITH {FACT_LOOKUPS_CTE}
SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY row_id) AS stored_rows FROM fact_sales)
WHERE customer_key IN (SELECT key FROM customer_0) AND product_key IN (SELECT key FROM product_0)
  AND city_key IN (SELECT key FROM city_0) AND ship_mode_key IN (SELECT key FROM ship_mode_0)
  AND order_date_key IN (SELECT date_key FROM calendar) AND ship_date_key IN (SELECT date_key FROM calendar)
QUALIFY count(DISTINCT (order_id, order_date_key, ship_date_key, quantity, sales, discount, discount_amount, revenue,
                        profit)) OVER (PARTITION BY row_id) = 1
    AND row_number() OVER (PARTITION BY row_id
                           ORDER BY (customer_key, product_key, city_key, ship_mode_key) DESC) = 1"""

REFRESH_SALES_SUMMARY = f"""
SELECT (order_date_key // 100)::INT AS order_month, product_id, count(*) FILTER (is_after) AS fact_rows,
       count(DISTINCT order_id) FILTER (is_after) AS orders, sum(if(is_after, quantity, 0))::BIGINT AS quantity,
       sum(if(is_after, revenue, 0)) AS revenue, sum(if(is_after, profit, 0)) AS profit,
       count(*) FILTER (NOT is_after) AS fact_rows_before, sum(if(is_after, 0, revenue)) AS revenue_before
FROM (SELECT *, true AS is_after FROM ({LOAD_FACT_SALES}) UNION ALL SELECT *, false FROM fact_sales)
LEFT JOIN dim_product USING (product_key)
GROUP BY ALL"""
