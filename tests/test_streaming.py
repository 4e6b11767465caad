"""Test that streaming output is independent of arrival order, micro-batch boundaries and restarts."""

import os
from datetime import date
from itertools import pairwise
from pathlib import Path

import pytest

from starloom import plans, streaming
from starloom.plans.run import LoadFailed
from starloom.sources.warehouse import Warehouse
from starloom.star import CUSTOMER
from starloom.streaming import sql
from starloom.streaming.sink import Pace
from tests import naive
from tests.messy import generate_messy_tables
from tests.tables import (
    SAMPLE_STAR_TABLES,
    assert_matches_sql,
    assert_same_rows,
    to_csv_text,
    fact,
    read_table,
    make_sale,
    tuples,
    write_table,
    write_tables,
)

AUGUST = date(2025, 8, 1)
SEPTEMBER = date(2025, 9, 1)


class IncrementalSource:
    """A source directory where one table is written incrementally, one Parquet file at a time."""

    def __init__(self, spark, base_dir, job, table, **tables):
        self.root = write_tables(base_dir / "source", **tables | {table: None})
        self.target = base_dir / "target"
        self._spark = spark
        self._job = job
        self._table = table
        self._pieces = 0

    def add(self, *rows):
        self._pieces += 1
        write_table(
            Path(self.root, f"{self._table}.parquet", f"{self._pieces}.parquet"),
            self._table,
            rows,
        )
        return self

    def run(self):
        return self._job(
            self._spark, self.root, self.target, pace=Pace(files_per_batch=1)
        )


def run_with_interruptions(spark, base_dir, monkeypatch, job, table):
    """Stream shuffled rows in three micro-batches, failing once just before a commit and once just after."""
    tables = generate_messy_tables(seed=2)
    source = IncrementalSource(spark, base_dir, job, table, **tables)
    source.add(*tables[table][0::3]).run()
    source.add(*tables[table][1::3]).add(*tables[table][2::3])
    original_commit = Warehouse._commit
    should_commit = iter([False, True])

    def inject_commit_failure(warehouse):
        if next(should_commit):
            original_commit(warehouse)
        raise ConnectionError("stopped for the test")

    for _ in range(2):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(Warehouse, "_commit", inject_commit_failure)
            source.run()
    return source.run(), source.root


def assert_customer_history(result, root):
    feed = read_table(root, "sales_feed")
    segment_names = (naive.trim(row["segment"]) for row in feed)
    segments = {
        name: [name] if name is not None and len(name) <= 100 else []
        for name in segment_names
    }
    assert_same_rows(
        naive.mask_new_keys(tuples(result), []),
        naive.replay([], feed, CUSTOMER, segments),
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streaming.stream_land_files, "csv_lines"),
        (streaming.stream_fact_upsert, "sales_feed"),
        (streaming.stream_weekly_revenue, "sales_feed"),
        (streaming.stream_coverage_monitor, "sales_feed"),
        (streaming.stream_new_members, "sales_feed"),
        (streaming.stream_step_failures, "run_log"),
    ],
)
def test_output_is_unaffected_by_micro_batches_and_restarts(
    spark, tmp_path, monkeypatch, job, table
):
    result, root = run_with_interruptions(spark, tmp_path, monkeypatch, job, table)
    assert_matches_sql(result, root, getattr(sql, job.__name__.upper()))


def test_customer_history(spark, root):
    assert_customer_history(streaming.stream_customer_history(spark, root), root)


def test_customer_history_with_micro_batches_and_restarts(spark, tmp_path, monkeypatch):
    job = streaming.stream_customer_history
    assert_customer_history(
        *run_with_interruptions(spark, tmp_path, monkeypatch, job, "sales_feed")
    )


def test_customer_versions_have_stable_surrogate_keys(spark, tmp_path):
    source = IncrementalSource(
        spark, tmp_path, streaming.stream_customer_history, "sales_feed"
    )
    key = source.add(make_sale(load_date=AUGUST)).run().first().customer_key
    history = source.add(make_sale(load_date=SEPTEMBER, segment="Trade")).run()
    assert_same_rows(
        history.where("NOT is_current").select("customer_key", "eff_end_date"),
        [(key, SEPTEMBER)],
    )


def test_upserts_are_retracted_when_conflicting_rows_arrive(spark, tmp_path):
    existing_facts = [fact(profit=1.0, order_date_key=20240101), fact(profit=2.0)]
    job = streaming.stream_fact_upsert
    source = IncrementalSource(
        spark,
        tmp_path,
        job,
        "sales_feed",
        **SAMPLE_STAR_TABLES,
        fact_sales=existing_facts,
    )
    september_sales = [
        make_sale(load_date=SEPTEMBER, row_id=row_id) for row_id in "123"
    ]
    merged_df = source.add(
        make_sale(load_date=AUGUST, row_id="3", profit="8"), *september_sales
    ).run()
    assert_same_rows(merged_df, [fact(row_id=row_id) for row_id in "1123"])

    reverted_df = source.add(*(row | {"profit": "99"} for row in september_sales)).run()
    assert_same_rows(reverted_df, [*existing_facts, fact(row_id="3", profit=8.0)])


@pytest.mark.parametrize("cuts", [(0, 4), (0, 2, 3, 4)])
def test_conflicting_rows_are_quarantined_regardless_of_batching(spark, tmp_path, cuts):
    rows = [
        make_sale(load_date=AUGUST, profit=profit) for profit in ("1", "?", "2", "1")
    ]
    source = IncrementalSource(
        spark,
        tmp_path,
        streaming.stream_fact_upsert,
        "sales_feed",
        **SAMPLE_STAR_TABLES,
    )
    for start, stop in pairwise(cuts):
        source.add(*rows[start:stop])
    assert source.run().isEmpty()
    quarantined_df = Warehouse(spark, source.target).read("conflicting_sales")
    assert_same_rows(quarantined_df.select("landed.*", "load_date"), rows)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (streaming.stream_customer_history, "customer_history"),
        (streaming.stream_weekly_revenue, "weekly_revenue_lines"),
    ],
)
def test_single_row_batch_rewrites_one_file(spark, tmp_path, job, table):
    source = IncrementalSource(spark, tmp_path, job, "sales_feed")

    def ingest_and_list_files(*rows):
        source.add(*rows).run()
        return set(Warehouse(spark, source.target).read(table).inputFiles())

    initial_files = ingest_and_list_files(
        *(
            make_sale(load_date=AUGUST, row_id=str(n), customer_id=f"C-{n}")
            for n in range(100)
        )
    )
    assert (
        len(initial_files) > 10
        and len(
            initial_files
            - ingest_and_list_files(make_sale(load_date=SEPTEMBER, segment="Trade"))
        )
        == 1
    )


def test_step_monitor_reports_failed_load(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    for attempts in (1, 2):
        with pytest.raises(LoadFailed):
            plans.run_warehouse_load(spark, root, root, str(tmp_path / "absent"))
        daily_stats = streaming.stream_step_failures(spark, root, tmp_path / "monitor")
        assert_same_rows(
            daily_stats.groupBy("step_name").sum("attempts", "failures"),
            [("extract", attempts, attempts)],
        )


def test_loaded_member_is_removed_from_new_members(spark, tmp_path):
    new_customer_sale = make_sale(customer_id="C-2")
    source = IncrementalSource(
        spark,
        tmp_path,
        streaming.stream_new_members,
        "sales_feed",
        **SAMPLE_STAR_TABLES,
        raw_sales=[new_customer_sale],
    )
    assert_same_rows(
        source.add(new_customer_sale | {"load_date": AUGUST}).run(),
        [("customer", "C-2", AUGUST, AUGUST, 1)],
    )
    plans.load_dim_customer(spark, source.root, source.root)
    assert source.add(make_sale(load_date=SEPTEMBER)).run().isEmpty()


def test_staged_files_are_ingested_exactly_once(spark, tmp_path):
    stage_dir = tmp_path / "stage"
    root = str(tmp_path / "warehouse")
    (stage_dir / "shop").mkdir(parents=True)
    for name, mtime in (("a.csv", 1.7e9), ("shop/b c.csv", 1e9)):
        (stage_dir / name).write_text(to_csv_text(make_sale()) + "cut off\n")
        os.utime(stage_dir / name, (mtime, mtime))
        ingested_df = streaming.stream_land_files(spark, root, root, str(stage_dir))
    assert_same_rows(
        ingested_df,
        [(name, *make_sale().values()) for name in ("a.csv", "shop/b c.csv")],
    )
    rejected_df = (
        Warehouse(spark, root)
        .read("streamed_sales_rejects")
        .select("file_name", "line_no")
    )
    assert_same_rows(rejected_df, [("a.csv", 3), ("shop/b c.csv", 3)])
