"""Data quality checks for staged files, landing batches, warehouse tables and load runs."""

from starloom.quality.audits import (
    dimension_row_counts,
    fact_duplicate_row_ids,
    fact_summary,
    foreign_key_audit,
    scd2_history_audit,
)
from starloom.quality.coverage import (
    fact_dimension_coverage,
    fact_merge_actions,
    fact_staging_counts,
    reconcile_landing,
)
from starloom.quality.duplicates import duplicate_customer_groups, similar_product_names
from starloom.quality.feed import feed_corrections, late_rows_by_month
from starloom.quality.files import (
    landing_file_results,
    stage_duplicate_files,
    stage_file_listing,
)
from starloom.quality.landing import (
    approx_hot_keys,
    landing_column_profile,
    landing_constraint_violations,
    stage_type_errors,
)
from starloom.quality.members import (
    dimension_change_metrics,
    landing_key_conflicts,
    members_absent_from_batch,
    orphan_parent_report,
    stage_dimension_members,
    top_duplicate_product_ids,
)
from starloom.quality.runs import run_log_summary, run_resume_points, slow_load_steps

__all__ = [
    "approx_hot_keys",
    "dimension_change_metrics",
    "dimension_row_counts",
    "duplicate_customer_groups",
    "fact_dimension_coverage",
    "fact_duplicate_row_ids",
    "fact_merge_actions",
    "fact_staging_counts",
    "fact_summary",
    "feed_corrections",
    "foreign_key_audit",
    "landing_column_profile",
    "landing_constraint_violations",
    "landing_file_results",
    "landing_key_conflicts",
    "late_rows_by_month",
    "members_absent_from_batch",
    "orphan_parent_report",
    "reconcile_landing",
    "run_log_summary",
    "run_resume_points",
    "scd2_history_audit",
    "similar_product_names",
    "slow_load_steps",
    "stage_dimension_members",
    "stage_duplicate_files",
    "stage_file_listing",
    "stage_type_errors",
    "top_duplicate_product_ids",
]
