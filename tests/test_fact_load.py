from datetime import date

import pytest
from pyspark import TaskContext

from starloom import plans
from starloom.functions.dates import Calendar
from starloom.operators import upsert
from starloom.plans.facts import load_facts
from starloom.plans.rules import BatchRejectedError, LoadRules
from starloom.schema import LANDING_COLUMNS, TABLES
from starloom.sources.warehouse import Warehouse
from starloom.star import create_star_schema
from tests.tables import (
    LOAD_DATE,
    OPEN_VALIDITY,
    SAMPLE_STAR_TABLES,
    assert_same_rows,
    fact,
    make_sale,
    write_table,
    write_tables,
)


def make_warehouse_with_facts(spark, folder, *facts, **tables):
    return Warehouse(
        spark, write_tables(folder, **SAMPLE_STAR_TABLES | tables, fact_sales=facts)
    )


def load(warehouse, *sales, **rules):
    landing_df = warehouse.spark.createDataFrame(list(sales), TABLES["raw_sales"])
    return load_facts(warehouse, landing_df, LOAD_DATE, LoadRules(**rules))


def test_upsert_updates_all_matching_rows_and_deduplicates_source(spark, tmp_path):
    warehouse = make_warehouse_with_facts(
        spark, tmp_path, fact(profit=1.0), fact(profit=2.0), fact(row_id="other")
    )
    metrics = load(
        warehouse,
        make_sale(),
        make_sale(sales="100.00", row_id=" 1"),
        make_sale(row_id="new"),
    )
    assert_same_rows(
        warehouse.read("fact_sales"),
        [fact(), fact(), fact(row_id="other"), fact(row_id="new")],
    )
    assert (
        metrics["inserted_rows"],
        metrics["updated_rows"],
        metrics["total_rows"],
    ) == (1, 2, 4)
    assert (metrics["total_revenue"], metrics["earliest_order"]) == (300.0, 20250304)


def test_invalid_rows_are_quarantined_intact_with_all_reject_reasons(spark, tmp_path):
    invalid_by_reason = {
        "missing_row_id": make_sale(row_id=None),
        "missing_order_id,unmatched_city": make_sale(order_id=None, postal_code=None),
        "too_long_row_id": make_sale(row_id="9" * 51),
        "unreadable_sales": make_sale(sales=" $5"),
        "unmatched_customer,unmatched_ship_date": make_sale(
            customer_id="c-1", ship_date="1/1/2031"
        ),
    }
    warehouse = make_warehouse_with_facts(spark, tmp_path)
    metrics = load(warehouse, *invalid_by_reason.values())
    quarantined_df = warehouse.read("set_aside_sales").select(
        "reason", *LANDING_COLUMNS
    )
    assert_same_rows(
        quarantined_df,
        [(reason, *row.values()) for reason, row in invalid_by_reason.items()],
    )
    assert (
        metrics["source_rows"],
        metrics["staged_rows"],
        metrics["dropped_rows"],
    ) == (4, 0, 4)
    assert (
        metrics["city_gaps"],
        metrics["customer_gaps"],
        metrics["product_gaps"],
    ) == (1, 1, 0)
    assert (metrics["total_rows"], metrics["total_revenue"]) == (0, None)


def test_conflicting_ids_leave_fact_table_unchanged(spark, tmp_path):
    duplicate_products = [
        (2, "P-2", "a", 1, *OPEN_VALIDITY),
        (3, "P-2", "b", 1, *OPEN_VALIDITY),
    ]
    warehouse = make_warehouse_with_facts(
        spark,
        tmp_path,
        fact(),
        dim_product=SAMPLE_STAR_TABLES["dim_product"] + duplicate_products,
    )
    sales = (
        make_sale(profit="1"),
        make_sale(profit="2"),
        make_sale(row_id="2", product_id="P-2"),
    )
    assert load(warehouse, *sales)["conflicting_ids"] == 2
    assert_same_rows(warehouse.read("fact_sales"), [fact()])
    assert_same_rows(warehouse.read("conflicting_sales").select("landed.*"), sales)


@pytest.mark.parametrize(
    "bad", [make_sale(row_id="2", quantity="two"), make_sale(profit="1")]
)
def test_rejected_strict_load_commits_no_facts(spark, tmp_path, bad):
    with pytest.raises(BatchRejectedError):
        load(make_warehouse_with_facts(spark, tmp_path), make_sale(), bad, strict=True)
    assert Warehouse(spark, tmp_path).read("fact_sales").isEmpty()


def test_update_moves_row_between_month_partitions_without_rewriting_unaffected_files(
    spark, tmp_path
):
    april_fact = fact(row_id="april", order_date_key=20250401)
    warehouse = make_warehouse_with_facts(spark, tmp_path)
    load(warehouse, make_sale(), make_sale(row_id="april", order_date="4/1/2025"))
    april_paths = warehouse.stored("fact_sales").parts("202504").paths
    load(warehouse, make_sale(order_date="4/2/2025"))
    assert_same_rows(
        warehouse.read("fact_sales"), [april_fact, fact(order_date_key=20250402)]
    )
    assert april_paths and set(april_paths) < set(warehouse.stored("fact_sales").paths)


@pytest.mark.parametrize("broadcast", [0, upsert.BROADCAST_FINGERPRINTS])
def test_upsert_rewrites_only_changed_files(spark, tmp_path, monkeypatch, broadcast):
    monkeypatch.setattr(upsert, "BROADCAST_FINGERPRINTS", broadcast)
    warehouse = make_warehouse_with_facts(
        spark, tmp_path / "odd [name] 100%+é", fact(row_id="adopted")
    )

    def load_and_list_files(*sales):
        load(warehouse, *sales)
        return set(warehouse.read("fact_sales").inputFiles())

    batch = (
        make_sale(),
        make_sale(row_id="neighbour"),
        make_sale(row_id="april", order_date="4/1/2025"),
    )
    initial_files = load_and_list_files(*batch)
    assert load_and_list_files(*batch) == initial_files
    files_after_insert = load_and_list_files(make_sale(row_id="new"))
    assert files_after_insert > initial_files
    assert len(files_after_insert - load_and_list_files(make_sale(profit="1"))) == 1
    unchanged_facts = [
        fact(row_id=row_id) for row_id in ("adopted", "neighbour", "new")
    ]
    expected = [
        fact(profit=1.0),
        fact(row_id="april", order_date_key=20250401),
        *unchanged_facts,
    ]
    assert_same_rows(warehouse.read("fact_sales"), expected)


def test_update_preserves_unaffected_files_in_preexisting_table_directory(
    spark, tmp_path
):
    root = write_tables(tmp_path, **SAMPLE_STAR_TABLES, fact_sales=None)
    for row_id in "12":
        write_table(
            tmp_path / "fact_sales.parquet" / f"{row_id}.parquet",
            "fact_sales",
            [fact(row_id=row_id)],
        )
    load(Warehouse(spark, root), make_sale(profit="1"))
    facts_df = Warehouse(spark, root).read("fact_sales")
    assert_same_rows(facts_df, [fact(profit=1.0), fact(row_id="2")])
    assert any(file.endswith("/2.parquet") for file in facts_df.inputFiles())


def test_task_retries_do_not_affect_facts_or_metrics(spark, tmp_path):
    def fail_first_attempt_after_output(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    warehouse = make_warehouse_with_facts(spark, tmp_path)
    ids = [str(n) for n in range(50)]
    landing_df = spark.createDataFrame(
        [make_sale(row_id=row_id) for row_id in ids], TABLES["raw_sales"]
    ).coalesce(2)
    flaky_df = landing_df.mapInArrow(fail_first_attempt_after_output, landing_df.schema)
    metrics = load_facts(warehouse, flaky_df, LOAD_DATE)
    assert (metrics["source_rows"], metrics["inserted_rows"]) == (50, 50)
    assert_same_rows(
        warehouse.read("fact_sales"), [fact(row_id=row_id) for row_id in ids]
    )


def test_fact_load_is_idempotent(spark, messy, tmp_path):
    first_run_df = plans.load_fact_sales(spark, messy, tmp_path)
    assert_same_rows(plans.load_fact_sales(spark, messy, tmp_path), first_run_df)


def test_calendar_can_be_extended(spark, tmp_path):
    create_star_schema(
        make_warehouse_with_facts(spark, tmp_path),
        Calendar(date(1999, 1, 1), date(2030, 12, 31)),
    )
    reopened = Warehouse.branch(spark, tmp_path)
    load(reopened, make_sale(order_date="12/31/1999"))
    assert_same_rows(reopened.read("fact_sales"), [fact(order_date_key=19991231)])


def test_staging_jobs_quarantine_rejected_rows(spark, tmp_path):
    unparseable = make_sale(quantity="1e3", ship_date="soon")
    unmatched = make_sale(product_id="P-9")
    root = write_tables(
        tmp_path, **SAMPLE_STAR_TABLES, raw_sales=[make_sale(), unparseable, unmatched]
    )
    plans.stage_sales_typed(spark, root, root)
    quarantined_df = Warehouse(spark, root).read("unreadable_sales")
    assert_same_rows(quarantined_df, [(*unparseable.values(), "ship_date,quantity")])

    plans.fact_dropped_rows(spark, root, root)
    quarantined_df = Warehouse(spark, root).read("dropped_sales")
    assert_same_rows(
        quarantined_df,
        [(*unparseable.values(), "ship_date"), (*unmatched.values(), "product")],
    )
