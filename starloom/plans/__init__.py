"""Jobs that write to the warehouse: landing, dimension and fact loads, end-to-end runs and maintenance."""

from starloom.plans.backfill import backfill_warehouse
from starloom.plans.batches import initial_warehouse_load, rerun_same_batch
from starloom.plans.constraints import enforce_fact_constraints
from starloom.plans.dimensions import (
    assign_surrogate_keys,
    load_dim_city,
    load_dim_customer,
    load_dim_product,
    load_dim_region,
    load_dim_state,
    load_dim_subcategory,
    load_geography_chain,
    load_name_dimensions,
    load_null_safe_cities,
    load_product_chain,
    load_single_version_products,
    replay_product_history,
)
from starloom.plans.extract import extract_to_landing, landing_rejected_lines
from starloom.plans.facts import (
    fact_dropped_rows,
    load_fact_sales,
    resolve_fact_keys,
    stage_sales_typed,
)
from starloom.plans.maintenance import (
    compact_product_history,
    export_flat_sales,
    repair_interrupted_load,
    repoint_facts_to_current,
)
from starloom.plans.retry import retry_set_aside_sales
from starloom.plans.run import run_warehouse_load
from starloom.plans.summary import refresh_sales_summary

__all__ = [
    "assign_surrogate_keys",
    "backfill_warehouse",
    "compact_product_history",
    "enforce_fact_constraints",
    "export_flat_sales",
    "extract_to_landing",
    "fact_dropped_rows",
    "initial_warehouse_load",
    "landing_rejected_lines",
    "load_dim_city",
    "load_dim_customer",
    "load_dim_product",
    "load_dim_region",
    "load_dim_state",
    "load_dim_subcategory",
    "load_fact_sales",
    "load_geography_chain",
    "load_name_dimensions",
    "load_null_safe_cities",
    "load_product_chain",
    "load_single_version_products",
    "refresh_sales_summary",
    "repair_interrupted_load",
    "replay_product_history",
    "repoint_facts_to_current",
    "rerun_same_batch",
    "resolve_fact_keys",
    "retry_set_aside_sales",
    "run_warehouse_load",
    "stage_sales_typed",
]
