import json
from datetime import date

import pytest

from starloom import plans, quality
from starloom.plans import backfill
from starloom.plans.rules import BatchRejectedError, LoadRules, ConflictPolicy
from starloom.plans.run import STEP_NAMES, LoadFailed, build_load_steps, run_steps
from starloom.plans.sql import BACKFILL_OF_FIVE_BATCHES, BACKFILL_OF_THREE_BATCHES
from starloom.sources.warehouse import Warehouse
from tests.messy import LOAD_DATES
from tests.tables import (
    LOAD_DATE,
    assert_matches_sql,
    assert_same_rows,
    to_csv_text,
    make_sale,
    write_tables,
)


def test_run_stops_on_failure_and_resumes_from_failed_step(spark, tmp_path):
    stage_dir = tmp_path / "stage"
    root = tmp_path / "warehouse"
    stage_dir.mkdir()
    (stage_dir / "sales.csv").write_text(
        to_csv_text(
            make_sale(),
            make_sale(row_id="2"),
            make_sale(row_id="3", product_name="Pot"),
        )
    )

    def run_load(on_conflict, start_from=None):
        warehouse = Warehouse(spark, root)
        steps = build_load_steps(
            warehouse, LOAD_DATE, str(stage_dir), LoadRules(on_conflict)
        )
        return run_steps(warehouse, steps, start_from)

    with pytest.raises(LoadFailed, match="resume from product") as exc_info:
        run_load(ConflictPolicy.FAIL)
    partial_warehouse = Warehouse(spark, root)
    assert [result.step_name for result in exc_info.value.results] == list(
        STEP_NAMES[:10]
    )
    assert [
        partial_warehouse.read(table).count()
        for table in ("raw_sales", "dim_city", "dim_product")
    ] == [3, 1, 0]
    assert quality.run_resume_points(spark, root).first().resume_from == "product"

    resumed_results = run_load(ConflictPolicy.PICK_ONE, exc_info.value.resume_from)
    final_warehouse = Warehouse(spark, root)
    assert [result.step_name for result in resumed_results] == [
        "product",
        "customer",
        "sales",
    ]
    assert [
        final_warehouse.read(table).count()
        for table in ("fact_sales", "dim_date", "run_log")
    ] == [3, 4018, 13]
    totals = final_warehouse.read("run_totals").select(
        "steps", "failed", "resumed", "exit_code"
    )
    assert_same_rows(totals, [(10, 1, False, 1), (3, 0, True, 0)])
    metrics_json = (
        final_warehouse.read("step_figures")
        .where("step_name = 'sales'")
        .first()
        .figures
    )
    assert json.loads(metrics_json)["total_revenue"] == 225


def test_unknown_step_fails_before_any_write(spark, messy, tmp_path):
    with pytest.raises(ValueError, match="Unknown step 'prodcut'"):
        plans.run_warehouse_load(spark, messy, tmp_path, start_from="prodcut")
    assert not any(tmp_path.iterdir())


def test_interrupted_run_is_recorded_in_run_log(spark, tmp_path):
    def raise_interrupt():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        run_steps(
            Warehouse(spark, tmp_path), {"extract": dict, "country": raise_interrupt}
        )
    assert quality.run_resume_points(spark, tmp_path).first().resume_from == "country"
    run_steps(Warehouse(spark, tmp_path), {"extract": dict, "country": dict}, "country")
    run_log = Warehouse(spark, tmp_path).read("run_log").select("step_name", "status")
    assert_same_rows(
        run_log, [("extract", "OK"), ("country", "FAILED"), ("country", "OK")]
    )


def test_single_pass_backfill_matches_sequential_batch_loads(spark, messy):
    assert_matches_sql(
        plans.backfill_warehouse(spark, messy), messy, BACKFILL_OF_THREE_BATCHES
    )


def test_backfill_with_sample_data(spark, sample):
    assert_matches_sql(
        plans.backfill_warehouse(spark, sample), sample, BACKFILL_OF_FIVE_BATCHES
    )


def test_interrupted_backfill_resumes_without_reapplying_batches(
    spark, messy, tmp_path, monkeypatch
):
    original_stage_facts = backfill.stage_facts
    load_dates_by_pass = []

    def fail_on_second_pass(warehouse, batches, load_dates):
        load_dates_by_pass.append(load_dates)
        if len(load_dates_by_pass) == 2:
            raise ConnectionError("stopped for the test")
        return original_stage_facts(warehouse, batches, load_dates)

    monkeypatch.setattr(backfill, "stage_facts", fail_on_second_pass)
    with pytest.raises(ConnectionError):
        plans.backfill_warehouse(spark, messy, tmp_path / "rebuilt", batches_per_pass=2)
    result = plans.backfill_warehouse(spark, messy, tmp_path / "rebuilt")
    assert load_dates_by_pass == [LOAD_DATES[:2], LOAD_DATES[2:], LOAD_DATES[2:]]
    assert_matches_sql(result, messy, BACKFILL_OF_THREE_BATCHES)

    late_batch_root = write_tables(
        tmp_path / "late", sales_feed=[make_sale(load_date=date(2025, 1, 1))]
    )
    with pytest.raises(BatchRejectedError):
        plans.backfill_warehouse(spark, late_batch_root, tmp_path / "rebuilt")


def test_backfill_with_empty_feed(spark, empty):
    assert plans.backfill_warehouse(spark, empty).isEmpty()
