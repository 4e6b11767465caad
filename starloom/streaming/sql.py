"""Reference DuckDB SQL for the final state of each stream's output table. Tests compare stream output against it."""

from starloom.plans.sql import merged
from starloom.staging.sql import (
    LOOKUP_CHECKS,
    COMPLETE_ROW_CONDITION,
    FACT_LOOKUPS_CTE,
    MATCH_COUNTS_CTE,
    PARSED_LINES_CTE,
    cleaned_rows_cte,
    resolve_facts_sql,
)

STREAM_LAND_FILES = f"WITH {PARSED_LINES_CTE} SELECT * FROM accepted"

STREAM_FACT_UPSERT = f"""
WITH {FACT_LOOKUPS_CTE}, {cleaned_rows_cte("sales_feed")},
agreed AS (
    SELECT * FROM (SELECT DISTINCT * FROM ({resolve_facts_sql(COMPLETE_ROW_CONDITION, also="load_date,")}))
    QUALIFY count(*) OVER (PARTITION BY row_id, load_date) = 1),
latest AS (
    SELECT * EXCLUDE (load_date) FROM agreed QUALIFY load_date = max(load_date) OVER (PARTITION BY row_id))
{merged("fact_sales", "latest")}"""

STREAM_WEEKLY_REVENUE = f"""
WITH {cleaned_rows_cte("sales_feed")},
counted AS (
    SELECT DISTINCT ON (row_id) * FROM typed
    WHERE year(read_order_date) BETWEEN 2020 AND 2030 AND read_sales + read_discount IS NOT NULL
    ORDER BY load_date DESC, read_order_date DESC, read_sales DESC, read_discount DESC, category DESC NULLS LAST)
SELECT date_trunc('week', read_order_date)::DATE AS week_start, category, count(*) AS order_lines,
       sum(read_sales * (1 - read_discount)) AS revenue
FROM counted GROUP BY ALL"""

STREAM_COVERAGE_MONITOR = f"""
WITH {FACT_LOOKUPS_CTE}, {cleaned_rows_cte("sales_feed")}, {MATCH_COUNTS_CTE}
SELECT load_date, count(*) AS source_rows,
       {", ".join(f"count(*) FILTER (n_{name} = 0) AS {name}_gaps" for name in LOOKUP_CHECKS)},
       count(*) FILTER (yielded = 0) AS unresolved_rows
FROM matched GROUP BY load_date"""

STREAM_NEW_MEMBERS = " UNION ALL ".join(
    f"""SELECT '{name}' AS dim_name, trim({key}, ' ') AS natural_key, min(load_date) AS first_load_date,
               max(load_date) AS last_load_date, count(*) AS source_rows
        FROM sales_feed f
        WHERE {key} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_{name} d WHERE d.{key} = trim(f.{key}, ' '))
        GROUP BY 2"""
    for name, key in (
        ("customer", "customer_id"),
        ("product", "product_id"),
        ("city", "postal_code"),
    )
)

STREAM_STEP_FAILURES = """
SELECT make_timestamp(epoch_us(started_at))::DATE AS run_day, step_name, count(*) AS attempts,
       count(*) FILTER (status = 'FAILED') AS failures, avg(elapsed_s) AS mean_elapsed_s,
       max(elapsed_s) AS max_elapsed_s
FROM (SELECT DISTINCT * FROM run_log) GROUP BY ALL"""
