"""Tests for fact table retries, constraints, summary refresh, load rollback and storage cleanup."""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from starloom import plans, reports
from starloom.plans.batches import load_batch
from starloom.plans.housekeeping import free_unused_storage, find_unused_files
from starloom.plans.rollback import NoRestorePointError, roll_back_load
from starloom.schema import LEDGER_TABLES, STAR_TABLES, TABLES
from starloom.sources.warehouse import Warehouse
from tests.tables import (
    LOAD_DATE,
    SAMPLE_STAR_TABLES,
    assert_same_rows,
    fact,
    make_sale,
    write_tables,
)

APRIL, MAY, JUNE, AUGUST = (date(2025, month, 1) for month in (4, 5, 6, 8))


def load(warehouse, load_date, *sales):
    load_batch(
        warehouse,
        warehouse.spark.createDataFrame(list(sales), TABLES["raw_sales"]),
        load_date,
    )


def contents(spark, root, tables):
    return {table: Warehouse(spark, root).read(table).toArrow() for table in tables}


def assert_contents(spark, root, expected):
    for table, rows in contents(spark, root, expected).items():
        assert_same_rows(rows, expected[table])


def test_retry_never_overwrites_a_newer_or_undated_fact(spark, tmp_path, caplog):
    entries = [
        make_sale(row_id=row_id)
        for row_id in ("old", "old", "same day", "undated", " lost", "twins")
    ]
    entries += [
        make_sale(row_id="twins", profit="1"),
        make_sale(row_id="stranger", customer_id="C-9"),
    ]
    entries += [make_sale(row_id="old", load_date=APRIL, sales="?")]
    root = write_tables(
        tmp_path,
        **SAMPLE_STAR_TABLES,
        fact_sales=[
            fact(row_id=row_id, profit=0.0) for row_id in ("old", "same day", "undated")
        ],
        fact_loads=[("old", APRIL), ("same day", MAY), ("lost", JUNE)],
        set_aside_sales=[
            {"entry_id": n, "load_date": MAY, **entry}
            for n, entry in enumerate(entries)
        ],
    )
    with caplog.at_level(logging.INFO, "starloom"):
        facts_df = plans.retry_set_aside_sales(spark, root, root).select(
            "row_id", "profit", "load_date", "retried"
        )
    retried = [("old", 10.0, MAY, True), ("lost", 10.0, MAY, True)]
    assert_same_rows(
        facts_df,
        [*retried, ("same day", 0.0, MAY, False), ("undated", 0.0, None, False)],
    )
    quarantined_df = (
        Warehouse(spark, root).read("set_aside_sales").select("entry_id", "reason")
    )
    assert_same_rows(
        quarantined_df,
        [
            (3, "undated_fact"),
            (5, "conflicting"),
            (6, "conflicting"),
            (7, "unmatched_customer"),
        ],
    )
    assert "{'loaded_rows': 3, 'superseded_rows': 2, 'waiting_rows': 4}" in caplog.text

    snapshot = contents(spark, root, ["fact_sales", *LEDGER_TABLES])
    assert plans.retry_set_aside_sales(spark, root, root).where("retried").isEmpty()
    assert_contents(spark, root, snapshot)


def test_retry_loads_quarantined_row_with_late_arriving_customer(spark, tmp_path):
    root = write_tables(
        tmp_path,
        **SAMPLE_STAR_TABLES,
        raw_sales=[make_sale(), make_sale(row_id="2", customer_id="C-2")],
    )
    plans.load_fact_sales(spark, root, root, MAY)
    plans.load_dim_customer(spark, root, root, JUNE)
    facts_df = plans.retry_set_aside_sales(spark, root, root).select(
        "row_id", "load_date", "retried"
    )
    assert_same_rows(facts_df, [("1", MAY, False), ("2", MAY, True)])


def test_constraints_remove_duplicate_orphaned_and_conflicting_facts(spark, tmp_path):
    retained = [fact(), fact(row_id="keys", customer_key=2), fact(row_id="fine")]
    removed = [
        (fact(), "surplus"),
        (fact(city_key=9, profit=1.0), "broken_reference"),
        (fact(row_id="keys"), "surplus"),
        (fact(row_id="day", ship_date_key=20250230), "broken_reference"),
        *((fact(row_id="two", profit=profit), "conflict") for profit in (1.0, 2.0)),
    ]
    customers = [
        *SAMPLE_STAR_TABLES["dim_customer"],
        (2, *SAMPLE_STAR_TABLES["dim_customer"][0][1:]),
    ]
    root = write_tables(
        tmp_path,
        **SAMPLE_STAR_TABLES | {"dim_customer": customers},
        fact_sales=retained + [r for r, _ in removed],
    )
    for counts in ((3, 2, 1), (1, 1, 1)):
        expected = [
            (*row.values(), count) for row, count in zip(retained, counts, strict=True)
        ]
        assert_same_rows(plans.enforce_fact_constraints(spark, root, root), expected)
        assert_contents(
            spark,
            root,
            {"removed_facts": [(*row.values(), reason) for row, reason in removed]},
        )


def test_summary_refresh_rewrites_only_changed_month_partitions(spark, tmp_path):
    facts = [fact(order_date_key=20250101), fact(row_id="2", order_date_key=20250201)]
    root = write_tables(tmp_path, **SAMPLE_STAR_TABLES, fact_sales=facts)
    plans.refresh_sales_summary(spark, root, root)
    warehouse = Warehouse(spark, root)
    february_paths = warehouse.stored("sales_summary").parts("202502").paths
    warehouse.replace(
        "raw_sales", spark.createDataFrame([make_sale()], TABLES["raw_sales"])
    )

    result_df = plans.refresh_sales_summary(spark, root, root).select(
        "order_month", "revenue", "revenue_before"
    )
    assert_same_rows(
        result_df, [(202501, 0.0, 75.0), (202502, 75.0, 75.0), (202503, 75.0, 0.0)]
    )
    summary = Warehouse(spark, root).stored("sales_summary")
    assert (
        len(summary.paths) == 2
        and february_paths
        and summary.parts("202502").paths == february_paths
    )
    plans.refresh_sales_summary(spark, root, root)
    assert Warehouse(spark, root).stored("sales_summary").paths == summary.paths


def test_sql_query_preserves_ordering_and_is_read_only(spark, tmp_path):
    root = write_tables(tmp_path, **SAMPLE_STAR_TABLES)
    statement = "WITH d AS (FROM dim_date) SELECT DISTINCT year FROM d ORDER BY year DESC -- latest first\n;"
    assert [
        year for (year,) in reports.query_star_in_sql(spark, root, statement).collect()
    ][:2] == [2030, 2029]
    with pytest.raises(ParseException):
        reports.query_star_in_sql(
            spark, root, "INSERT INTO dim_city SELECT * FROM dim_city"
        )


def test_rollback_restores_pre_load_state(spark, tmp_path):
    root = write_tables(
        tmp_path, **SAMPLE_STAR_TABLES, fact_sales=[fact(profit=1.0), fact(profit=2.0)]
    )
    warehouse = Warehouse(spark, root)
    load(warehouse, LOAD_DATE, make_sale(row_id="2"), make_sale(row_id="3", sales="?"))
    snapshot = contents(spark, root, STAR_TABLES | LEDGER_TABLES)
    bad_sales = make_sale(row_id="4", customer_id="C-2", segment="Trade"), make_sale(
        row_id=None, country="Southland"
    )
    load(warehouse, AUGUST, make_sale(profit="2"), *bad_sales)

    free_unused_storage(warehouse, retain=1)
    report_df = roll_back_load(spark, root).where(
        "table_name IN ('segment', 'region', 'customer')"
    )
    expected = [
        ("segment", 1, 0, 1, 1, None),
        ("region", 2, 1, 1, 1, None),
        ("customer", 1, 0, 1, 1, None),
    ]
    assert_same_rows(report_df, expected)
    assert_contents(spark, root, snapshot)
    assert Warehouse(spark, root).read("undone_loads").first().load_date == AUGUST
    with pytest.raises(NoRestorePointError):
        roll_back_load(spark, root)


def test_loads_leave_no_staging_data_and_cleanup_preserves_other_writers_files(
    spark, tmp_path
):
    root = write_tables(tmp_path, **SAMPLE_STAR_TABLES)
    Warehouse(spark, root).write("of_another_application", spark.range(3).coalesce(1))
    warehouse = Warehouse(spark, root)
    other_writer_files = find_unused_files(warehouse)
    load(warehouse, LOAD_DATE, make_sale(), make_sale(row_id="2", sales="?"))
    load(warehouse, AUGUST, make_sale(profit="1"))
    assert find_unused_files(warehouse) == other_writer_files and not list(
        Path(root).glob("data/staged_*/*")
    )

    snapshot = contents(spark, root, warehouse.tables())
    first_report, second_report = (
        {row[0]: row for row in free_unused_storage(warehouse, retain=0).collect()}
        for _ in range(2)
    )
    assert (
        len(first_report) == 13
        and first_report["sales"][1:5] == (1, None, 75.0, 0)
        and first_report["sales"].freed_bytes > 0
    )
    assert first_report["staging"][1:] == (
        3,
        None,
        None,
        sum(other_writer_files.values()),
        0,
    )
    assert not any(row.freed_bytes for row in second_report.values())
    assert find_unused_files(warehouse) == other_writer_files
    assert_contents(spark, root, snapshot)
