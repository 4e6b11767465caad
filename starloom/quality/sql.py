"""What the checks return, in plain DuckDB SQL. The tests compare the two.

The searches for duplicates have no statement: DuckDB measures edits in bytes and has its own upper case.
"""

from collections.abc import Iterable

from starloom.staging.sql import (
    CALENDAR_CTE,
    LOOKUP_CHECKS,
    COMPLETE_ROW_CONDITION,
    FACT_LOOKUPS_CTE,
    FIELDS,
    MATCH_COUNTS_CTE,
    PARSED_LINES_CTE,
    cleaned_rows_cte,
    parseable_condition,
    resolve_facts_sql,
    stored,
)


def _union_all(statements: Iterable[str]) -> str:
    return "\nUNION ALL ".join(statements)


_LOOKUP_DIMENSIONS = ("country", "category", "segment", "ship_mode")
# Per dimension: its parent, and the landing columns of its natural key, its name and its parent's name.
_CHILD_DIMENSIONS = {
    "region": ("country", "region", "NULL", "country"),
    "state": ("region", "state", "NULL", "region"),
    "city": ("state", "postal_code", "city", "state"),
    "subcategory": ("category", "sub_category", "NULL", "category"),
    "product": ("subcategory", "product_id", "product_name", "sub_category"),
    "customer": ("segment", "customer_id", "customer_name", "segment"),
}
_MEMBER_RECORDS_SQL = _union_all(
    [
        f"""SELECT '{name}' AS dim_name, {key} AS natural_key, {label}::VARCHAR AS member_name,
            {parent} AS parent_name FROM clean WHERE {"city" if name == "city" else key} IS NOT NULL"""
        for name, (_, key, label, parent) in _CHILD_DIMENSIONS.items()
    ]
    + [
        f"SELECT '{name}', {name}, NULL, NULL FROM clean WHERE {name} IS NOT NULL"
        for name in _LOOKUP_DIMENSIONS
    ]
)
_MEMBERS_CTE = f"{cleaned_rows_cte('raw_sales')}, members AS (SELECT *, count(*) AS source_rows FROM ({_MEMBER_RECORDS_SQL}) GROUP BY ALL)"
_MONITORED_DIMENSIONS = {"customer": "segment", "product": "subcategory"}

STAGE_FILE_LISTING = f"""
SELECT file_name, count(*) AS line_count, sum(strlen(line) + 1)::BIGINT AS size_bytes,
       count(*) FILTER (line_no <> 1 AND trim(line, ' ') <> '') AS data_lines,
       bool_or(line_no = 1 AND line = '{",".join(FIELDS).upper()}') AS header_ok
FROM csv_lines GROUP BY file_name"""

LANDING_FILE_RESULTS = f"""
WITH {PARSED_LINES_CTE},
files AS (
    SELECT file_name, count(line_no) AS rows_parsed, count(*) FILTER (len(fields) = 21) AS rows_loaded,
           rows_parsed - rows_loaded AS errors_seen,
           min(line_no) FILTER (len(fields) IS DISTINCT FROM 21) AS first_error_line
    FROM (SELECT DISTINCT file_name FROM csv_lines) LEFT JOIN parsed USING (file_name) GROUP BY file_name)
SELECT file_name,
       if(errors_seen = 0, 'LOADED', if(rows_loaded = 0, 'LOAD_FAILED', 'PARTIALLY_LOADED')) AS status,
       rows_parsed, rows_loaded, errors_seen, first_error_line
FROM files
UNION ALL
SELECT NULL, NULL, count(*), count(*) FILTER (len(fields) = 21),
       count(*) FILTER (len(fields) IS DISTINCT FROM 21), NULL
FROM parsed"""

STAGE_DUPLICATE_FILES = """
SELECT file_name, min(file_name) OVER alike AS first_file, count(*) OVER alike AS copies,
       len(body) AS body_lines
FROM (SELECT file_name, list(line ORDER BY line_no) AS body FROM csv_lines WHERE line_no <> 1 GROUP BY 1)
WINDOW alike AS (PARTITION BY body) QUALIFY copies > 1"""

STAGE_DIMENSION_MEMBERS = f"WITH {_MEMBERS_CTE} SELECT * FROM members"

STAGE_TYPE_ERRORS = f"WITH {cleaned_rows_cte('raw_sales')}" + _union_all(
    f"""SELECT '{name}' AS column_name, {name} AS bad_value, count(*) AS source_rows,
        min(row_id) AS first_row_id FROM typed WHERE NOT {parseable_condition(name)} GROUP BY {name}"""
    for name in ("order_date", "ship_date", "quantity", "sales", "discount", "profit")
)

LANDING_COLUMN_PROFILE = _union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows, count(*) - count({name}) AS null_values,
        count(*) FILTER (trim({name}, ' ') = '') AS blank_values,
        count(*) FILTER (trim({name}, ' ') <> {name}) AS padded_values,
        count(DISTINCT trim({name}, ' ')) AS distinct_values, max(length(trim({name}, ' ')))::INT AS max_length
        FROM raw_sales"""
    for name in FIELDS
)

_COLUMNS_BY_MAX_LENGTH = {
    20: "postal_code",
    50: "row_id order_id ship_mode customer_id product_id",
    100: "segment country region state city category sub_category",
    200: "customer_name",
    300: "product_name",
}
_REQUIRED_COLUMNS_BY_KEY = {
    "row_id": "order_id quantity sales discount profit",
    "customer_id": "customer_name",
    "product_id": "product_name",
}
LANDING_CONSTRAINT_VIOLATIONS = f"WITH {cleaned_rows_cte('raw_sales')}" + _union_all(
    [
        f"""SELECT row_id, '{name}' AS column_name, 'too_long' AS violation, length({name})::INT AS value_length
            FROM clean WHERE length({name}) > {limit}"""
        for limit, names in _COLUMNS_BY_MAX_LENGTH.items()
        for name in names.split()
    ]
    + [
        f"SELECT row_id, '{name}', 'missing', NULL FROM clean WHERE {name} IS NULL AND {owner} IS NOT NULL"
        for owner, names in _REQUIRED_COLUMNS_BY_KEY.items()
        for name in names.split()
    ]
)

LANDING_KEY_CONFLICTS = f"""
WITH {_MEMBERS_CTE}
SELECT dim_name, natural_key, count(*) AS variants, sum(source_rows)::BIGINT AS source_rows,
       max(members.source_rows) AS top_rows
FROM members
WHERE natural_key || parent_name IS NOT NULL
  AND (member_name IS NOT NULL OR dim_name IN ('region', 'state', 'subcategory'))
GROUP BY dim_name, natural_key HAVING variants > 1"""

ORPHAN_PARENT_REPORT = f"WITH {stored(*_MONITORED_DIMENSIONS.values())}, {_MEMBERS_CTE}" + _union_all(
    f"""SELECT '{name}' AS dim_name, count(*) AS orphan_tuples, count(DISTINCT [parent_name]) AS orphan_names,
               string_agg(DISTINCT parent_name, ', ' ORDER BY parent_name) AS name_list
        FROM members m
        WHERE m.dim_name = '{name}'
          AND NOT EXISTS (SELECT 1 FROM {parent}_0 WHERE is_current AND name = parent_name)"""
    for name, parent in _MONITORED_DIMENSIONS.items()
)

DIMENSION_CHANGE_METRICS = (
    f"WITH {stored(*_MONITORED_DIMENSIONS, *_MONITORED_DIMENSIONS.values())}, {_MEMBERS_CTE}"
    + _union_all(
        f"""SELECT '{name}' AS dim_name, count(*) AS staged,
            (SELECT count(*) FROM members m JOIN {parent}_0 p ON p.is_current AND p.name = m.parent_name
             WHERE m.dim_name = '{name}' AND EXISTS (
                 SELECT 1 FROM {name}_0 d WHERE d.is_current AND d.id = m.natural_key
                    AND (d.name <> m.member_name OR d.parent_key <> p.key))) AS changed,
            count(*) FILTER (natural_key NOT IN (SELECT id FROM {name}_0)) AS brand_new
        FROM members WHERE members.dim_name = '{name}'"""
        for name, parent in _MONITORED_DIMENSIONS.items()
    )
)

TOP_DUPLICATE_PRODUCT_IDS = f"""
WITH {_MEMBERS_CTE}
SELECT natural_key AS product_id, count(*) AS tuple_count,
       row_number() OVER (ORDER BY count(*) DESC, natural_key)::INT AS rank_no
FROM members WHERE dim_name = 'product' GROUP BY natural_key HAVING tuple_count > 1 QUALIFY rank_no <= 10"""

MEMBERS_ABSENT_FROM_BATCH = _union_all(
    f"""SELECT '{name}' AS dim_name, {name}_id AS natural_key, count(row_id) AS fact_rows,
               max(order_date_key) AS last_order_date_key
        FROM dim_{name} d LEFT JOIN fact_sales USING ({name}_key)
        WHERE NOT EXISTS (SELECT 1 FROM raw_sales r WHERE trim(r.{name}_id, ' ') = d.{name}_id)
        GROUP BY {name}_id HAVING bool_or(is_current)"""
    for name in _MONITORED_DIMENSIONS
)

_MATCH_COUNTS_WITH_CLAUSE = (
    f"WITH {FACT_LOOKUPS_CTE}, {cleaned_rows_cte('raw_sales')}, {MATCH_COUNTS_CTE}"
)

FACT_DIMENSION_COVERAGE = _MATCH_COUNTS_WITH_CLAUSE + _union_all(
    f"""SELECT '{name}' AS check_name, count(*) AS source_rows, count(*) FILTER (n_{name} = 0) AS gap_rows
        FROM matched"""
    for name in LOOKUP_CHECKS
)

FACT_STAGING_COUNTS = f"""{_MATCH_COUNTS_WITH_CLAUSE}
SELECT count(*) AS source_rows, coalesce(sum(yielded), 0)::BIGINT AS staged_rows,
       source_rows - staged_rows AS dropped_rows, count(*) FILTER (yielded = 0) AS unresolved_rows,
       count(*) FILTER (yielded > 1) AS multiplied_rows
FROM matched"""

_NUMERIC_COLUMNS = ("quantity", "sales", "discount", "profit")
_REJECT_CONDITIONS = {
    **{
        f"missing_{name}": f"{name} IS NULL"
        for name in ("row_id", "order_id", *_NUMERIC_COLUMNS)
    },
    **{f"too_long_{name}": f"length({name}) > 50" for name in ("row_id", "order_id")},
    **{
        f"unreadable_{name}": f"NOT {parseable_condition(name)}"
        for name in ("order_date", "ship_date", *_NUMERIC_COLUMNS)
    },
    **{f"unmatched_{name}": f"n_{name} = 0" for name in LOOKUP_CHECKS},
}
RECONCILE_LANDING = f"""
WITH {FACT_LOOKUPS_CTE}, {cleaned_rows_cte("raw_sales", "true")}, {MATCH_COUNTS_CTE},
results AS (SELECT row_id, count(*) AS n FROM (SELECT DISTINCT * FROM ({resolve_facts_sql(COMPLETE_ROW_CONDITION)})) GROUP BY row_id),
faults AS (
    SELECT row_id, concat_ws(',', {", ".join(f"if({test}, '{name}', NULL)" for name, test in _REJECT_CONDITIONS.items())}) AS fault
    FROM matched)
SELECT CASE WHEN fault <> '' THEN 'set_aside' WHEN n > 1 THEN 'conflicting' WHEN copy > 1 THEN 'repeated'
            ELSE 'ready' END AS fate,
       nullif(fault, '') AS reason, count(*) AS landed_rows
FROM (SELECT *, row_number() OVER (PARTITION BY row_id, fault) AS copy FROM faults)
LEFT JOIN results USING (row_id) GROUP BY ALL"""

FACT_MERGE_ACTIONS = f"""
WITH {FACT_LOOKUPS_CTE}, {cleaned_rows_cte("raw_sales")},
result AS (SELECT DISTINCT * EXCLUDE (discount_amount, revenue) FROM ({resolve_facts_sql(COMPLETE_ROW_CONDITION)})),
compared AS (
    SELECT r.row_id, count(DISTINCT r) AS results, count(f.row_id) // results AS stored_rows,
           bool_and(f = r) AS alike, bool_or(f.order_date_key // 100 <> r.order_date_key // 100) AS moves
    FROM result r
    LEFT JOIN (SELECT * EXCLUDE (discount_amount, revenue) FROM fact_sales) f ON f.row_id = r.row_id
    GROUP BY r.row_id)
SELECT row_id, results, stored_rows,
       CASE WHEN results > 1 THEN 'conflict' WHEN stored_rows = 0 THEN 'insert'
            WHEN alike THEN 'unchanged' ELSE 'update' END AS merge_action,
       merge_action = 'update' AND moves AS moves_month
FROM compared"""

FACT_SUMMARY = """
SELECT count(*) AS total_rows, sum(revenue) AS total_revenue, sum(profit) AS total_profit,
       min(order_date_key) AS earliest_order, max(order_date_key) AS latest_order
FROM fact_sales"""

DIMENSION_ROW_COUNTS = f"WITH {stored()}" + _union_all(
    f"""SELECT '{name}' AS dim_name, count(*) AS total_rows, count(*) FILTER (is_current) AS current_rows,
        count(DISTINCT id) AS members FROM {name}_0"""
    for name in (*_LOOKUP_DIMENSIONS, *_CHILD_DIMENSIONS)
)

SCD2_HISTORY_AUDIT = f"""
WITH {stored(*_CHILD_DIMENSIONS)},
history AS (
    SELECT *, eff_end_date > eff_start_date AS lasted, max(eff_end_date) OVER (
        PARTITION BY dim_name, id, lasted ORDER BY eff_start_date, eff_end_date, key
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_end
    FROM ({_union_all(f"SELECT '{name}' AS dim_name, * FROM {name}_0" for name in _CHILD_DIMENSIONS)})
    WHERE id IS NOT NULL)
SELECT dim_name, id AS natural_key, count(*) AS versions, count(*) FILTER (is_current) AS current_versions,
       count(*) FILTER (NOT lasted) AS empty_versions,
       count(*) FILTER (lasted AND eff_start_date < latest_end) AS overlap_count,
       count(*) FILTER (lasted AND eff_start_date > latest_end) AS gap_count
FROM history GROUP BY dim_name, id
HAVING current_versions <> 1 OR empty_versions > 0 OR overlap_count > 0 OR gap_count > 0"""

_FOREIGN_KEYS = [
    (f"dim_{name}", parent, "c.is_current")
    for name, (parent, *_) in _CHILD_DIMENSIONS.items()
]
_FOREIGN_KEYS += [("fact_sales", name, "true") for name in LOOKUP_CHECKS]
FOREIGN_KEY_AUDIT = f"""
WITH {stored()}, {CALENDAR_CTE},
order_date_0 AS (SELECT date_key AS key, true AS is_current FROM calendar),
ship_date_0 AS (FROM order_date_0)""" + _union_all(
    f"""SELECT '{table}' AS table_name, '{parent}_key' AS key_column, count(*) AS child_rows,
               count(*) - count(p.key) AS missing_rows,
               count(*) FILTER ({live} AND NOT p.is_current) AS stale_rows
        FROM {table} c LEFT JOIN {parent}_0 p ON p.key = c.{parent}_key"""
    for table, parent, live in _FOREIGN_KEYS
)

FACT_DUPLICATE_ROW_IDS = """
SELECT row_id, count(*) AS copies, count(DISTINCT f) AS variants, count(DISTINCT customer_key) AS customer_keys,
       count(DISTINCT product_key) AS product_keys, avg(revenue) * (copies - 1) AS surplus_revenue
FROM fact_sales f GROUP BY row_id HAVING copies > 1"""

LATE_ROWS_BY_MONTH = f"""
WITH {cleaned_rows_cte("sales_feed")}
SELECT load_date, strftime(read_order_date, '%Y%m')::INT AS order_month, count(DISTINCT row_id) AS row_ids,
       count(DISTINCT row_id) FILTER (resent) AS resent_ids,
       date_diff('month', read_order_date, load_date)::INT AS months_behind
FROM (SELECT *, row_id IN (SELECT row_id FROM fact_sales)
          OR EXISTS (SELECT 1 FROM clean e WHERE e.row_id = t.row_id AND e.load_date < t.load_date) AS resent
      FROM typed t)
WHERE year(read_order_date) BETWEEN 2020 AND 2030 GROUP BY ALL"""

FEED_CORRECTIONS = f"""
WITH {cleaned_rows_cte("sales_feed")},
deliveries AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT * FROM clean WHERE row_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY row_id, load_date) = 1)""" + _union_all(
    f"""SELECT n.row_id, n.load_date, '{name}' AS column_name, o.load_date AS previous_load_date,
               o.{name} AS old_value, n.{name} AS new_value
        FROM deliveries n ASOF JOIN deliveries o ON o.row_id = n.row_id AND n.load_date > o.load_date
        WHERE o.{name} IS DISTINCT FROM n.{name}"""
    for name in FIELDS[1:]
)

RUN_LOG_SUMMARY = """
SELECT run_id, mart, count(*) AS steps, count(*) FILTER (status <> 'FAILED') AS passed,
       steps - passed AS failed, sum(elapsed_s) AS elapsed_s,
       first(step_name ORDER BY started_at, step_name) AS first_step, first_step <> 'extract' AS resumed,
       string_agg(step_name, ', ' ORDER BY step_name) FILTER (status = 'FAILED') AS failed_steps,
       (failed > 0)::INT AS exit_code
FROM (SELECT DISTINCT * FROM run_log) GROUP BY run_id, mart"""

RUN_RESUME_POINTS = """
WITH runs AS (
    SELECT mart, run_id, bool_or(status = 'FAILED') AS failed,
           first(step_name ORDER BY started_at, step_name) FILTER (status = 'FAILED') AS failed_step,
           first(error_text ORDER BY started_at, step_name) FILTER (status = 'FAILED') AS error,
           row_number() OVER (PARTITION BY mart ORDER BY min(started_at) DESC, run_id DESC) AS age
    FROM run_log GROUP BY mart, run_id)
SELECT mart, first(run_id ORDER BY age) AS last_run_id, first(failed_step ORDER BY age) AS resume_from,
       first(error ORDER BY age) AS error_text,
       first(run_id ORDER BY age) FILTER (NOT failed) AS last_good_run_id,
       coalesce(min(age - 1) FILTER (NOT failed), count(*)) AS failures_in_a_row
FROM runs GROUP BY mart"""

SLOW_LOAD_STEPS = """
SELECT run_id, mart, step_name, elapsed_s,
       exp(avg(if(elapsed_s > 0, ln(elapsed_s), NULL)) OVER (PARTITION BY mart, step_name)) AS usual_s
FROM (SELECT DISTINCT * FROM run_log WHERE status = 'OK') QUALIFY elapsed_s > 10 * usual_s"""

APPROX_HOT_KEYS = _union_all(
    f"""SELECT '{name}' AS column_name, trim({name}, ' ') AS key_value, count(*) AS estimated_rows,
               (SELECT count(*) FROM raw_sales) AS total_rows
        FROM raw_sales WHERE {name} IS NOT NULL GROUP BY 2 HAVING estimated_rows * 100 >= total_rows"""
    for name in ("customer_id", "product_id", "postal_code", "order_id")
)
