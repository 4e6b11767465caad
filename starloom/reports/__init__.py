"""Business reports over the star schema."""

from starloom.reports.ad_hoc import query_star_in_sql
from starloom.reports.baskets import frequent_product_sets, product_pair_lift
from starloom.reports.customers import (
    approx_active_customers,
    customer_cohort_retention,
    customer_lifetime_value,
)
from starloom.reports.fulfilment import daily_order_backlog, shipping_delay_by_mode
from starloom.reports.history import (
    customer_change_log,
    customer_snapshot_as_of,
    fact_point_in_time_keys,
    segment_revenue_as_was_as_is,
)
from starloom.reports.products import (
    product_abc_classes,
    profit_by_discount,
    top_products_per_subcategory,
)
from starloom.reports.revenue import (
    approx_order_value_quantiles,
    geography_revenue_rollup,
    monthly_revenue_growth,
    revenue_by_category_year,
    sales_calendar,
)

__all__ = [
    "approx_active_customers",
    "approx_order_value_quantiles",
    "customer_change_log",
    "customer_cohort_retention",
    "customer_lifetime_value",
    "customer_snapshot_as_of",
    "daily_order_backlog",
    "fact_point_in_time_keys",
    "frequent_product_sets",
    "geography_revenue_rollup",
    "monthly_revenue_growth",
    "product_abc_classes",
    "product_pair_lift",
    "profit_by_discount",
    "query_star_in_sql",
    "revenue_by_category_year",
    "sales_calendar",
    "segment_revenue_as_was_as_is",
    "shipping_delay_by_mode",
    "top_products_per_subcategory",
]
