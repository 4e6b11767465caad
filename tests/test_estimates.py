import math

from starloom import reports
from starloom.reports.sql import EXACT_ACTIVE_CUSTOMERS, SORTED_ORDER_VALUES
from tests.tables import run_sql, tuples


def test_approx_active_customers_are_within_five_percent(spark, root):
    exact = {row[:2]: row[2:] for row in tuples(run_sql(root, EXACT_ACTIVE_CUSTOMERS))}
    estimates = tuples(reports.approx_active_customers(spark, root))
    assert len(estimates) == len(exact)
    for category, period, fact_rows, approx_customers in estimates:
        exact_rows, exact_customers = exact[category, period]
        assert fact_rows == exact_rows
        assert abs(approx_customers - exact_customers) <= 0.05 * exact_customers


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, root):
    exact = dict(tuples(run_sql(root, SORTED_ORDER_VALUES)))
    estimates = tuples(reports.approx_order_value_quantiles(spark, root))
    assert len(estimates) == len(exact)
    for year, order_count, *quantiles in estimates:
        values = exact[year]
        assert order_count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            lower_bound = values[
                max(math.floor((probability - 0.005) * order_count) - 1, 0)
            ]
            upper_bound = values[
                min(math.ceil((probability + 0.005) * order_count), order_count - 1)
            ]
            assert lower_bound - 1e-4 <= estimate <= upper_bound + 1e-4
