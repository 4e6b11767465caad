"""DuckDB SQL fragments for the staging rules, shared by the `sql` modules of the other packages.

Those modules are simple reference implementations of the jobs. They are not designed to scale and share no
code with the jobs. The tests compare each job's output against them.
"""

FIELDS = """row_id order_id order_date ship_date ship_mode customer_id customer_name segment country city
state postal_code region product_id category sub_category product_name sales quantity discount profit""".split()

CALENDAR_CTE = """
calendar AS (
    SELECT day::DATE AS full_date, strftime(day, '%Y%m%d')::BIGINT AS date_key
    FROM generate_series(DATE '2020-01-01', DATE '2030-12-31', INTERVAL 1 DAY) days(day))"""

_FIELD_PATTERN = '( *"(?:[^"]|"")*" *| *[^ ",][^,]*| *),'
_FIELD_EXPRESSIONS = ", ".join(
    f"""nullif(nullif(nullif(CASE WHEN trim(fields[{i}], ' ') LIKE '"%'
        THEN replace(trim(fields[{i}], ' ')[2:-2], '""', '"')
        ELSE trim(fields[{i}], ' ') END, ''), 'NULL'), 'null') AS {name}"""
    for i, name in enumerate(FIELDS, 1)
)
PARSED_LINES_CTE = f"""
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line || ',', '(?:{_FIELD_PATTERN})+')
                   THEN regexp_extract_all(line || ',', '{_FIELD_PATTERN}', 1) END AS fields
    FROM csv_lines WHERE line_no <> 1 AND trim(line, ' ') <> ''),
accepted AS (SELECT file_name, {_FIELD_EXPRESSIONS} FROM parsed WHERE len(fields) = 21)"""

_VALIDITY_COLUMNS = "eff_start_date, eff_end_date, is_current"
_DIMENSION_PROJECTIONS = {
    **{
        name: f"member_key, member_name, member_name, 0, {_VALIDITY_COLUMNS} FROM dim_lookup WHERE dim_name = '{name}'"
        for name in ("country", "category", "segment", "ship_mode")
    },
    "region": f"region_key, region_name, region_name, country_key, {_VALIDITY_COLUMNS} FROM dim_region",
    "state": f"state_key, state_name, state_name, region_key, {_VALIDITY_COLUMNS} FROM dim_state",
    "city": f"city_key, postal_code, city_name, state_key, {_VALIDITY_COLUMNS} FROM dim_city",
    "subcategory": "subcategory_key, subcategory_name, * EXCLUDE (subcategory_key) FROM dim_subcategory",
    "product": "* FROM dim_product",
    "customer": "* FROM dim_customer",
}


def stored(*names: str, empty: bool = False) -> str:
    """Build `<name>_0` CTEs holding each dimension's state before any load, with uniform column names."""
    column_list = f"(key, id, name, parent_key, {_VALIDITY_COLUMNS})"
    limit = " LIMIT 0" if empty else ""
    return ",\n".join(
        f"{name}_0 {column_list} AS (SELECT {_DIMENSION_PROJECTIONS[name]}{limit})"
        for name in names or _DIMENSION_PROJECTIONS
    )


def cleaned_rows_cte(table: str, condition: str = "row_id IS NOT NULL") -> str:
    """Build the CTEs `clean` (trimmed landing rows) and `typed` (rows matching `condition`, with parsed values)."""

    def parse_date_sql(name: str) -> str:
        format_check = f"regexp_full_match({name}, '\\d\\d?/\\d\\d?/\\d{{4}}') AND {name} NOT LIKE '%0000'"
        return (
            f"CASE WHEN {format_check} THEN try_strptime({name}, '%m/%d/%Y')::DATE END"
        )

    def parse_number_sql(name: str, sql_type: str = "DOUBLE") -> str:
        format_check = f"regexp_full_match({name}, '[+-]?\\d{{0,15}}(\\.\\d*)?') AND regexp_matches({name}, '\\d')"
        return f"CASE WHEN {format_check} THEN try_cast({name} AS {sql_type}) END"

    return f"""
clean AS (SELECT * REPLACE ({", ".join(f"trim({name}, ' ') AS {name}" for name in FIELDS)}) FROM {table}),
typed AS (
    SELECT *, {parse_date_sql("order_date")} AS read_order_date, {parse_date_sql("ship_date")} AS read_ship_date,
           round({parse_number_sql("quantity", "DECIMAL(38, 22)")})::BIGINT AS read_quantity,
           {parse_number_sql("sales")} AS read_sales, {parse_number_sql("discount")} AS read_discount,
           {parse_number_sql("profit")} AS read_profit
    FROM clean WHERE {condition})"""


def parseable_condition(*names: str) -> str:
    """Build a predicate on the `typed` CTE requiring each column to be null or successfully parsed."""
    return " AND ".join(
        f"({name} IS NULL OR read_{name} IS NOT NULL)" for name in names
    )


MEASURE_EXPRESSIONS = """read_quantity AS quantity, read_sales AS sales, read_discount AS discount,
    read_sales * read_discount AS discount_amount, read_sales * (1 - read_discount) AS revenue,
    read_profit AS profit"""

COMPLETE_ROW_CONDITION = """length(row_id) <= 50 AND length(order_id) <= 50
    AND read_quantity + read_sales + read_discount + read_profit IS NOT NULL"""


def resolve_facts_sql(condition: str, load_number: int = 0, also: str = "") -> str:
    """Build a query returning one fact per `typed` row and combination of versions current after the given load."""
    return f"""
    SELECT {also} row_id, order_id, ordered.date_key AS order_date_key, shipped.date_key AS ship_date_key,
           c.key AS customer_key, p.key AS product_key, a.key AS city_key, m.key AS ship_mode_key, {MEASURE_EXPRESSIONS}
    FROM (SELECT * FROM typed WHERE {condition}) t
    JOIN customer_{load_number} c ON c.is_current AND c.id = t.customer_id
    JOIN product_{load_number} p ON p.is_current AND p.id = t.product_id
    JOIN city_{load_number} a ON a.is_current AND a.id = t.postal_code AND a.name = t.city
    JOIN ship_mode_{load_number} m ON m.is_current AND m.name = t.ship_mode
    JOIN calendar ordered ON ordered.full_date = t.read_order_date
    JOIN calendar shipped ON shipped.full_date = t.read_ship_date"""


FACT_LOOKUPS_CTE = (
    f"{stored('customer', 'product', 'city', 'ship_mode')}, {CALENDAR_CTE}"
)
LOOKUP_CHECKS = ("customer", "product", "city", "ship_mode", "order_date", "ship_date")
MATCH_COUNTS_CTE = f"""
counted AS (
    SELECT *,
        (SELECT count(*) FROM customer_0 WHERE is_current AND id = t.customer_id) AS n_customer,
        (SELECT count(*) FROM product_0 WHERE is_current AND id = t.product_id) AS n_product,
        (SELECT count(*) FROM city_0 WHERE is_current AND id = t.postal_code AND name = t.city) AS n_city,
        (SELECT count(*) FROM ship_mode_0 WHERE is_current AND name = t.ship_mode) AS n_ship_mode,
        (SELECT count(*) FROM calendar WHERE full_date = t.read_order_date) AS n_order_date,
        (SELECT count(*) FROM calendar WHERE full_date = t.read_ship_date) AS n_ship_date
    FROM typed t),
matched AS (SELECT *, {" * ".join(f"n_{name}" for name in LOOKUP_CHECKS)} AS yielded FROM counted)"""
