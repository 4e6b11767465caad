"""Helpers to build small test warehouses and compare results regardless of row order."""

import inspect
from datetime import date
from functools import partial
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from starloom.schema import LANDING_COLUMNS, OPEN_END_DATE, TABLES

SINCE = date(2020, 1, 1)
LOAD_DATE = date(2025, 7, 1)
OPEN_VALIDITY = (SINCE, OPEN_END_DATE, True)
HEADER = ",".join(LANDING_COLUMNS).upper()

# Disable automatic broadcast joins and partition coalescing to get the query plans used for large tables.
FORCE_SHUFFLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

# All people, places and products in the tests are fictional.
_SAMPLE_CSV_LINE = (
    "1,O-1,3/4/2025,3/6/2025,Road,C-1,Ann Oak,Home,Northland,Elmby,Elmshire,100,Coast,"
    "P-1,Garden,Pots,Clay Pot,100,2,0.25,10"
)
SAMPLE_STAR_TABLES = {
    "dim_lookup": [
        (1, "country", "Northland", *OPEN_VALIDITY),
        (2, "category", "Garden", *OPEN_VALIDITY),
        (3, "segment", "Home", *OPEN_VALIDITY),
        (4, "ship_mode", "Road", *OPEN_VALIDITY),
    ],
    "dim_region": [(1, "Coast", 1, *OPEN_VALIDITY)],
    "dim_state": [(1, "Elmshire", 1, *OPEN_VALIDITY)],
    "dim_city": [(1, "Elmby", "100", 1, *OPEN_VALIDITY)],
    "dim_subcategory": [(1, "Pots", 2, *OPEN_VALIDITY)],
    "dim_product": [(1, "P-1", "Clay Pot", 1, *OPEN_VALIDITY)],
    "dim_customer": [(1, "C-1", "Ann Oak", 3, *OPEN_VALIDITY)],
}


def make_sale(**overrides):
    """Build a landing order line that matches `SAMPLE_STAR_TABLES`, with optional column overrides."""
    return (
        dict(zip(LANDING_COLUMNS, _SAMPLE_CSV_LINE.split(","), strict=True)) | overrides
    )


def fact(**overrides):
    """Build the fact row that corresponds to `make_sale()`, with optional column overrides."""
    values = (
        "1",
        "O-1",
        20250304,
        20250306,
        1,
        1,
        1,
        4,
        2,
        100.0,
        0.25,
        25.0,
        75.0,
        10.0,
    )
    return dict(zip(TABLES["fact_sales"].names, values, strict=True)) | overrides


def dated(job):
    """Bind `LOAD_DATE` to the job's `load_date` parameter, if it has one."""
    return (
        partial(job, load_date=LOAD_DATE)
        if "load_date" in inspect.signature(job).parameters
        else job
    )


def to_csv_text(*sales):
    return "\n".join([HEADER, *(",".join(row.values()) for row in sales)]) + "\n"


def write_table(path, table, rows):
    schema = to_arrow_schema(TABLES[table])
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(folder, **tables):
    """Write the input tables and return the folder. Omitted tables are written empty; tables set to None are skipped."""
    for table in TABLES.keys() - {"dim_date"}:
        if (rows := tables.get(table, [])) is not None:
            write_table(Path(folder, f"{table}.parquet"), table, rows)
    return str(folder)


def read_table(root, table):
    return pq.read_table(Path(root, f"{table}.parquet")).to_pylist()


def run_sql(root, statement):
    """Run a DuckDB statement against the Parquet tables in `root` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(root).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(statement).to_arrow_table()


def tuples(rows):
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that rows match in any order. Only floats use a tolerance, to allow for rounding error in sums."""

    def sort_key(row):
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            (value is None, value or 0)
            for value in row
            if value is None or isinstance(value, float)
        ]

    actual = sorted(tuples(actual), key=sort_key)
    expected = sorted(tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_values = (
                pytest.approx(v, rel=1e-9, abs=1e-7) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_values), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df, root, statement):
    actual = df.toArrow()
    expected = run_sql(root, statement)
    assert actual.schema.names == expected.schema.names
    assert (
        actual.schema.types == expected.schema.types
    ), f"{actual.schema} != {expected.schema}"
    assert_same_rows(actual, expected)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
