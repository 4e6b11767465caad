"""Check physical plans for performance problems that run times on small tables would not reveal."""

import re

import pytest

from starloom import plans, quality, reports
from tests.tables import get_executed_plan


def test_scans_prune_unused_columns(spark, sample):
    plan = get_executed_plan(quality.fact_summary(spark, sample))
    assert (
        "ReadSchema: struct<order_date_key:bigint,revenue:double,profit:double>" in plan
    )


def test_filters_are_pushed_down_to_scan(spark, sample):
    assert "GreaterThan(sales,0.0)" in get_executed_plan(
        reports.profit_by_discount(spark, sample)
    )
    assert "[IsNotNull(product_id)]" in get_executed_plan(
        quality.top_duplicate_product_ids(spark, sample)
    )


def test_ten_dimensions_are_staged_in_one_shuffle(spark, sample):
    assert (
        get_executed_plan(quality.stage_dimension_members(spark, sample)).count(
            "Exchange"
        )
        == 1
    )


def test_each_value_is_parsed_once(spark, sample):
    assert get_executed_plan(plans.stage_sales_typed(spark, sample)).count("RLIKE") == 6


def test_raw_rows_are_not_repartitioned_before_counting(spark, large_sample):
    assert "RoundRobin" not in get_executed_plan(
        quality.fact_staging_counts(spark, large_sample)
    )


def test_window_group_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(reports.top_products_per_subcategory(spark, sample)),
    )


@pytest.mark.usefixtures("spread_out")
@pytest.mark.parametrize(
    "job",
    [
        plans.assign_surrogate_keys,
        quality.fact_merge_actions,
        reports.customer_lifetime_value,
        reports.fact_point_in_time_keys,
        reports.product_abc_classes,
    ],
)
def test_no_forced_broadcast_and_no_single_partition(spark, messy, job):
    assert not re.search(
        "BroadcastExchange|SinglePartition", get_executed_plan(job(spark, messy))
    )
