"""Explicit schemas for the warehouse tables. Schemas are never inferred from the data."""

from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
BOOLEAN = BooleanType()

# Columns of a raw order line, in source file order.
LANDING_COLUMNS = (
    "row_id",
    "order_id",
    "order_date",
    "ship_date",
    "ship_mode",
    "customer_id",
    "customer_name",
    "segment",
    "country",
    "city",
    "state",
    "postal_code",
    "region",
    "product_id",
    "category",
    "sub_category",
    "product_name",
    "sales",
    "quantity",
    "discount",
    "profit",
)
DATE_COLUMNS = ("order_date", "ship_date")
MEASURES = ("quantity", "sales", "discount", "profit")

# Maximum stored length of each landing text column, in Unicode code points.
MAX_LENGTH = {
    "row_id": 50,
    "order_id": 50,
    "ship_mode": 50,
    "customer_id": 50,
    "customer_name": 200,
    "segment": 100,
    "country": 100,
    "city": 100,
    "state": 100,
    "postal_code": 20,
    "region": 100,
    "product_id": 50,
    "category": 100,
    "sub_category": 100,
    "product_name": 300,
}

# SCD Type 2 versions are valid over the half-open interval [START, END); open versions end on OPEN_END_DATE.
START, END = "eff_start_date", "eff_end_date"
VALIDITY_COLUMNS = {START: DATE, END: DATE, "is_current": BOOLEAN}
OPEN_END_DATE = date(9999, 12, 31)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


SOURCE_TABLES = {
    "csv_lines": columns(file_name=STRING, line_no=BIGINT, line=STRING),
    "raw_sales": columns(**dict.fromkeys(LANDING_COLUMNS, STRING)),
    "sales_feed": columns(load_date=DATE, **dict.fromkeys(LANDING_COLUMNS, STRING)),
}

STAR_TABLES = {
    "dim_lookup": columns(
        member_key=BIGINT, dim_name=STRING, member_name=STRING, **VALIDITY_COLUMNS
    ),
    "dim_region": columns(
        region_key=BIGINT, region_name=STRING, country_key=BIGINT, **VALIDITY_COLUMNS
    ),
    "dim_state": columns(
        state_key=BIGINT, state_name=STRING, region_key=BIGINT, **VALIDITY_COLUMNS
    ),
    "dim_city": columns(
        city_key=BIGINT,
        city_name=STRING,
        postal_code=STRING,
        state_key=BIGINT,
        **VALIDITY_COLUMNS
    ),
    "dim_subcategory": columns(
        subcategory_key=BIGINT,
        subcategory_name=STRING,
        category_key=BIGINT,
        **VALIDITY_COLUMNS
    ),
    "dim_product": columns(
        product_key=BIGINT,
        product_id=STRING,
        product_name=STRING,
        subcategory_key=BIGINT,
        **VALIDITY_COLUMNS
    ),
    "dim_customer": columns(
        customer_key=BIGINT,
        customer_id=STRING,
        customer_name=STRING,
        segment_key=BIGINT,
        **VALIDITY_COLUMNS
    ),
    "fact_sales": columns(
        row_id=STRING,
        order_id=STRING,
        order_date_key=BIGINT,
        ship_date_key=BIGINT,
        customer_key=BIGINT,
        product_key=BIGINT,
        city_key=BIGINT,
        ship_mode_key=BIGINT,
        quantity=BIGINT,
        sales=DOUBLE,
        discount=DOUBLE,
        discount_amount=DOUBLE,
        revenue=DOUBLE,
        profit=DOUBLE,
    ),
}
FACT_COLUMNS = tuple(STAR_TABLES["fact_sales"].names)

DIM_DATE = columns(
    date_key=BIGINT,
    full_date=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=STRING,
    week=INT,
    day=INT,
    day_of_week=INT,
    day_name=STRING,
    is_weekend=BOOLEAN,
)

RUN_LOG = columns(
    run_id=BIGINT,
    mart=STRING,
    step_name=STRING,
    status=STRING,
    started_at=TIMESTAMP,
    elapsed_s=DOUBLE,
    error_text=STRING,
)

# Fact load tracking tables: the load date of each row id, and the rejected rows.
LEDGER_TABLES = {
    "fact_loads": columns(row_id=STRING, load_date=DATE),
    "set_aside_sales": columns(
        entry_id=BIGINT,
        load_date=DATE,
        **dict.fromkeys(LANDING_COLUMNS, STRING),
        reason=STRING,
        source_rows=BIGINT
    ),
}

TABLES = {
    **SOURCE_TABLES,
    **STAR_TABLES,
    **LEDGER_TABLES,
    "dim_date": DIM_DATE,
    "run_log": RUN_LOG,
}
