"""Check job output against manually calculated results on a small synthetic warehouse."""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from starloom import plans, quality, reports
from starloom.schema import OPEN_END_DATE
from tests.tables import (
    HEADER,
    OPEN_VALIDITY,
    SINCE,
    SAMPLE_STAR_TABLES,
    assert_same_rows,
    dated,
    fact,
    make_sale,
    write_tables,
)

MOVED = date(2023, 1, 1)
AUGUST = date(2025, 8, 1)
SEPTEMBER = date(2025, 9, 1)
FRIDAY, SATURDAY, SUNDAY = (date(2021, 1, day) for day in (1, 2, 3))
GEOGRAPHY_NAMES = ("Northland", "Coast", "Elmshire", "Elmby")

UPDATED_CUSTOMER = {"customer_name": "Ann Elm", "segment": "Trade"}
NEW_YEAR_DATE_KEYS = {"order_date_key": 20210101, "ship_date_key": 20210103}
TIN_POT_FACT_VALUES = {
    "product_key": 2,
    "quantity": 1,
    "sales": 20.0,
    "discount": 0.0,
    "discount_amount": 0.0,
    "revenue": 20.0,
}
CSV_LINE = ",".join(make_sale().values())
TABLES = SAMPLE_STAR_TABLES | {
    "dim_lookup": [
        *SAMPLE_STAR_TABLES["dim_lookup"],
        (5, "segment", "Trade", *OPEN_VALIDITY),
    ],
    "dim_customer": [
        (1, "C-1", "Ann Oak", 3, SINCE, MOVED, False),
        (2, "C-1", "Ann Elm", 5, MOVED, OPEN_END_DATE, True),
        (3, "C-2", "Bo Ash", 3, *OPEN_VALIDITY),
    ],
    "dim_product": [
        *SAMPLE_STAR_TABLES["dim_product"],
        (2, "P-2", "Tin Pot", 1, *OPEN_VALIDITY),
        (3, "P-3", "Old Pot", 9, SINCE, FRIDAY, False),
        (4, "P-3", "Old Pot", 9, FRIDAY, MOVED, False),
    ],
    "fact_sales": [
        fact(**NEW_YEAR_DATE_KEYS),
        fact(**NEW_YEAR_DATE_KEYS, **TIN_POT_FACT_VALUES, row_id="2", profit=-5.0),
        *[
            fact(
                row_id="3",
                order_id="O-2",
                customer_key=3,
                order_date_key=20210103,
                ship_date_key=20210102,
            )
        ]
        * 2,
    ],
    "raw_sales": [
        *[make_sale(**UPDATED_CUSTOMER)] * 2,
        make_sale(row_id="4", customer_id="C-9", segment="Club", product_name="Pot"),
        make_sale(**UPDATED_CUSTOMER, row_id="5", order_id=None, quantity=" two"),
    ],
    "sales_feed": [
        make_sale(load_date=AUGUST),
        make_sale(load_date=SEPTEMBER, profit="12"),
        make_sale(load_date=SEPTEMBER, row_id="9", order_date="8/1/2025"),
    ],
    "csv_lines": [
        (name, n, line)
        for name in ("a", "b")
        for n, line in enumerate([HEADER, CSV_LINE, "x,y"], 1)
    ],
    "run_log": [
        *(
            (n, "main", "extract", "OK", datetime(2025, 1, n, tzinfo=UTC), 1.0, None)
            for n in (1, 1, 2)
        ),
        (3, "main", "extract", "OK", datetime(2025, 1, 3, tzinfo=UTC), 1000.0, None),
        (
            3,
            "main",
            "country",
            "FAILED",
            datetime(2025, 1, 4, tzinfo=UTC),
            2.0,
            "disk full",
        ),
    ],
}

# Maps each job to its expected rows, or to a (filter condition, expected rows) tuple.
EXPECTED = {
    quality.fact_summary: [(4, 245.0, 25.0, 20210101, 20210103)],
    quality.fact_duplicate_row_ids: [("3", 2, 1, 1, 1, 75.0)],
    quality.dimension_row_counts: (
        "total_rows != 1",
        [("customer", 3, 2, 2), ("product", 4, 2, 3), ("segment", 2, 2, 2)],
    ),
    quality.foreign_key_audit: (
        "missing_rows + stale_rows > 0",
        [
            ("dim_product", "subcategory_key", 4, 2, 0),
            ("fact_sales", "customer_key", 4, 0, 2),
        ],
    ),
    quality.scd2_history_audit: [("product", "P-3", 2, 0, 0, 0, 0)],
    quality.feed_corrections: [("1", SEPTEMBER, "profit", AUGUST, "10", "12")],
    quality.late_rows_by_month: [
        (AUGUST, 202503, 1, 1, 5),
        (SEPTEMBER, 202503, 1, 1, 6),
        (SEPTEMBER, 202508, 1, 0, 1),
    ],
    quality.fact_merge_actions: [("1", 1, 1, "update", True)],
    quality.fact_staging_counts: [(4, 3, 1, 1, 0)],
    quality.fact_dimension_coverage: ("gap_rows > 0", [("customer", 4, 1)]),
    quality.reconcile_landing: [
        ("ready", None, 1),
        ("repeated", None, 1),
        ("set_aside", "unmatched_customer", 1),
        ("set_aside", "missing_order_id,unreadable_quantity", 1),
    ],
    quality.dimension_change_metrics: [("customer", 2, 0, 1), ("product", 2, 1, 0)],
    quality.orphan_parent_report: [("customer", 1, 1, "Club"), ("product", 0, 0, None)],
    quality.landing_key_conflicts: [("product", "P-1", 2, 4, 3)],
    quality.top_duplicate_product_ids: [("P-1", 2, 1)],
    quality.members_absent_from_batch: [
        ("customer", "C-2", 2, 20210103),
        ("product", "P-2", 1, 20210101),
    ],
    quality.stage_type_errors: [("quantity", "two", 1, "5")],
    quality.landing_constraint_violations: [("5", "order_id", "missing", None)],
    quality.landing_column_profile: (
        "null_values + padded_values > 0",
        [("order_id", 4, 1, 0, 0, 1, 3), ("quantity", 4, 0, 0, 1, 2, 3)],
    ),
    quality.stage_dimension_members: (
        "dim_name = 'customer'",
        [
            ("customer", "C-1", "Ann Elm", "Trade", 3),
            ("customer", "C-9", "Ann Oak", "Club", 1),
        ],
    ),
    quality.approx_hot_keys: ("column_name = 'order_id'", [("order_id", "O-1", 3, 4)]),
    quality.stage_duplicate_files: [("a", "a", 2, 2), ("b", "a", 2, 2)],
    quality.landing_file_results: [
        *((n, "PARTIALLY_LOADED", 2, 1, 1, 3) for n in "ab"),
        (None, None, 4, 2, 2, None),
    ],
    quality.run_log_summary: [
        *((n, "main", 1, 1, 0, 1.0, "extract", False, None, 0) for n in (1, 2)),
        (3, "main", 2, 1, 1, 1002.0, "extract", False, "country", 1),
    ],
    quality.run_resume_points: [("main", 3, "country", "disk full", 2, 1)],
    quality.slow_load_steps: [(3, "main", "extract", 1000.0, 10.0)],
    reports.sales_calendar: (
        "fact_rows > 0",
        [
            (20210101, FRIDAY, 2021, 1, 1, "Jan", 53, 1, 5, "Fri", False, 2, 95.0, 5.0),
            (
                20210103,
                SUNDAY,
                2021,
                1,
                1,
                "Jan",
                53,
                3,
                0,
                "Sun",
                True,
                2,
                150.0,
                20.0,
            ),
        ],
    ),
    reports.revenue_by_category_year: [
        (2021, "Garden", 4, 2, 7, 320.0, 75.0, 245.0, 25.0)
    ],
    reports.geography_revenue_rollup: [
        (level, *GEOGRAPHY_NAMES[:depth], *[None] * (4 - depth), 4, 2, 245.0, 25.0)
        for depth, level in enumerate(["total", "country", "region", "state", "city"])
    ],
    reports.query_star_in_sql: [
        (2021, 1, "Northland", "Garden", "Home", "Road", 4, 245.0, 25.0)
    ],
    reports.segment_revenue_as_was_as_is: [
        (2021, "Home", "Trade", 2, 1, 95.0),
        (2021, "Home", "Home", 2, 1, 150.0),
    ],
    reports.top_products_per_subcategory: [
        (2021, "Pots", 1, "P-1", 225.0, 6),
        (2021, "Pots", 2, "P-2", 20.0, 1),
    ],
    reports.monthly_revenue_growth: [("Garden", 202101, 245.0, 245.0, None, None)],
    reports.daily_order_backlog: [
        (FRIDAY, False, 2, 95.0, 0, 2, 95.0),
        (SATURDAY, True, 0, 0.0, 2, 2, 95.0),
        (SUNDAY, True, 2, 150.0, 2, 0, 245.0),
    ],
    reports.shipping_delay_by_mode: [(2021, "Road", 4, 2, 2.0, 2, 2, 2)],
    reports.profit_by_discount: [
        ("Pots", 25, 3, 0, 300.0, 75.0, 30.0, 0.1),
        ("Pots", 0, 1, 1, 20.0, 0.0, -5.0, -0.25),
    ],
    reports.customer_lifetime_value: [
        ("C-1", "Ann Elm", 1, 20210101, 20210101, 95.0, 5.0, 2),
        ("C-2", "Bo Ash", 1, 20210103, 20210103, 150.0, 20.0, 1),
    ],
    reports.customer_cohort_retention: [(202101, 0, 2, 2, 1.0)],
    reports.product_abc_classes: [
        ("P-1", 225.0, 0.0, "A"),
        ("P-2", 20.0, 225 / 245, "B"),
    ],
    reports.customer_snapshot_as_of: [
        (2, "C-1", "Ann Elm", "Trade", MOVED, 1),
        (3, "C-2", "Bo Ash", "Home", SINCE, 1),
    ],
    reports.customer_change_log: [
        (2, "C-1", MOVED, "Ann Oak", "Ann Elm", "Home", "Trade", "both", 1096)
    ],
    reports.fact_point_in_time_keys: (
        "row_id < '3'",
        [("1", 20210101, 1, 1, 1, 1), ("2", 20210101, 1, 2, 1, 2)],
    ),
    plans.repoint_facts_to_current: [
        ("1", 2, 1, 1, True),
        ("2", 2, 2, 1, True),
        *[("3", 3, 1, 1, False)] * 2,
    ],
    plans.repair_interrupted_load: [("product", "P-3", 4, FRIDAY, MOVED)],
    plans.compact_product_history: (
        "product_id = 'P-3'",
        [(4, "P-3", "Old Pot", 9, SINCE, MOVED, False, 2)],
    ),
    plans.resolve_fact_keys: [fact(customer_key=2)] * 2,
    plans.rerun_same_batch: (
        "changed_rows + inserted_rows > 0",
        [("product", 6, 2, 2)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    root = write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)

    def run_job(job):
        condition, expected = (
            EXPECTED[job]
            if isinstance(EXPECTED[job], tuple)
            else ("true", EXPECTED[job])
        )
        return dated(job)(spark, root).where(condition).toArrow(), expected

    with ThreadPoolExecutor(4) as pool:
        yield {job: pool.submit(run_job, job) for job in EXPECTED}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(results, job):
    assert_same_rows(*results[job].result())


def test_market_basket_reports_compute_lift_and_frequent_itemsets(spark, tmp_path):
    orders = [(1, 2)] * 5 + [(1,), (3,), (4,)]
    facts = [
        fact(order_id=str(n), product_key=key)
        for n, keys in enumerate(orders)
        for key in keys
    ]
    root = write_tables(tmp_path, **TABLES | {"fact_sales": facts})
    assert_same_rows(
        reports.product_pair_lift(spark, root), [("P-1", "P-2", 5, 6, 5, 8 / 6)]
    )
    assert_same_rows(reports.frequent_product_sets(spark, root), [("P-1,P-2", 2, 5)])
