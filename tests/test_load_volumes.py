"""Tests for the volume of data that loads shuffle and sort."""

import re
from contextlib import contextmanager, suppress
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from starloom import plans
from starloom.operators import joins, sieve, tasks
from starloom.plans import facts, summary
from starloom.plans import sql as plans_sql
from starloom.plans.facts import load_facts
from starloom.plans.rollback import begin_load, roll_back_load
from starloom.quality import coverage
from starloom.quality import sql as quality_sql
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from tests.tables import (
    LOAD_DATE,
    SAMPLE_STAR_TABLES,
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan,
    fact,
    make_sale,
    write_tables,
)

NUM_ROWS = 20_000


@contextmanager
def shuffling_under(spark, limit):
    """Assert that the block writes shuffle data and that it totals fewer than `limit` bytes."""
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirs()
    )

    def get_shuffle_file_sizes():
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    existing_files = get_shuffle_file_sizes()
    yield
    assert (
        0
        < sum(
            size
            for file, size in get_shuffle_file_sizes().items()
            if file not in existing_files
        )
        < limit
    )


@pytest.mark.parametrize("words", [1, sieve.WORDS])
def test_bloom_joins_are_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = spark.range(1000).select(F.nullif("id", F.lit(0)).alias("id"))
    keys_df = df.where("id IS NULL OR id % 3 = 0")
    assert_same_rows(
        sieve.bloom_semi_join(df, keys_df), [(n,) for n in range(3, 1000, 3)]
    )
    assert_same_rows(
        sieve.bloom_anti_join(df, keys_df),
        [(None,), *((n,) for n in range(1000) if n % 3)],
    )
    assert sieve.apply_bloom_filter(df, keys_df).count() == (
        1000 if words == 1 else 334
    )


@pytest.mark.usefixtures("spread_out")
def test_fact_load_does_not_shuffle_raw_text_of_valid_rows(spark, tmp_path):
    # Product names are random data, so they cannot be compressed below 500 bytes each.
    sales = [
        make_sale(row_id=str(n), product_name=Random(n).randbytes(500).hex())
        for n in range(NUM_ROWS)
    ]
    edge_cases = [
        make_sale(row_id="0", profit="1"),
        make_sale(row_id="1", sales="?"),
        make_sale(row_id="x", customer_id="C-9"),
        sales[2],
    ]
    warehouse = Warehouse(
        spark,
        write_tables(tmp_path, **SAMPLE_STAR_TABLES, raw_sales=sales + edge_cases),
    )
    with shuffling_under(spark, 400 * NUM_ROWS):
        metrics = load_facts(warehouse, warehouse.read("raw_sales"), LOAD_DATE)
    assert (metrics["source_rows"], metrics["dropped_rows"], metrics["total_rows"]) == (
        NUM_ROWS + 4,
        2,
        NUM_ROWS - 1,
    )
    assert_same_rows(
        warehouse.read("conflicting_sales").select("landed.*"),
        [sales[0], edge_cases[0]],
    )


def test_rollback_shuffles_row_hashes_instead_of_full_rows(spark, tmp_path):
    # Order IDs are random data, so each takes about 50 bytes in a shuffle.
    existing_facts = [
        fact(row_id=str(n), order_id=Random(n).randbytes(25).hex())
        for n in range(NUM_ROWS)
    ]
    root = write_tables(
        tmp_path, **SAMPLE_STAR_TABLES, fact_sales=[*existing_facts, existing_facts[7]]
    )
    warehouse = Warehouse(spark, root)
    begin_load(warehouse, LOAD_DATE)
    updated_df = warehouse.read("fact_sales").withColumn(
        "profit", F.expr("IF(row_id = '7', 0, profit)")
    )
    warehouse.replace(
        "fact_sales",
        updated_df.union(
            updated_df.where("row_id = '8'").withColumn("row_id", F.lit("x"))
        ),
    )
    with shuffling_under(spark, 2 * 35 * NUM_ROWS):
        report_df = roll_back_load(spark, root).where("table_name = 'sales'")
    assert_same_rows(
        report_df.select("removed_rows", "restored_rows", "total_rows"),
        [(1, 2, NUM_ROWS + 1)],
    )


@pytest.fixture
def mostly_sound(tmp_path):
    """Write a mostly valid batch in which six rows have duplicate IDs and one additional row is invalid."""
    sales = [make_sale(row_id=str(n)) for n in range(500)]
    edge_cases = [
        make_sale(row_id="0", profit="1"),
        make_sale(row_id=" 1"),
        make_sale(row_id="2", sales="?"),
        make_sale(row_id="x", city="?"),
    ]
    existing_facts = [
        fact(row_id="3", order_date_key=20240101),
        fact(row_id="old", order_date_key=20240201),
    ]
    return write_tables(
        tmp_path,
        **SAMPLE_STAR_TABLES,
        raw_sales=sales + edge_cases,
        fact_sales=existing_facts,
    )


def capture_sorted_row_counts(monkeypatch, module):
    """Record the input row count of each subsequent call to `module.settle`, which sorts rows in memory."""
    original_settle, counts = module.settle, []

    def settle_spy(validated_df):
        counts.append(validated_df.count())
        return original_settle(validated_df)

    monkeypatch.setattr(module, "settle", settle_spy)
    return counts


def test_fact_load_sorts_only_rows_with_duplicate_ids(spark, mostly_sound, monkeypatch):
    counts = capture_sorted_row_counts(monkeypatch, facts)
    assert_matches_sql(
        plans.load_fact_sales(spark, mostly_sound),
        mostly_sound,
        plans_sql.LOAD_FACT_SALES,
    )
    assert counts == [6]


def capture_write_plans(monkeypatch, label):
    """Record the physical plan of each DataFrame subsequently passed to `Warehouse.write` under `label`."""
    original_write, write_plans = Warehouse.write, []

    def write_spy(warehouse, name, df, *args, **kwargs):
        if name == label:
            write_plans.append(get_executed_plan(df))
        return original_write(warehouse, name, df, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "write", write_spy)
    return write_plans


def test_invalid_rows_with_unique_ids_are_quarantined_without_sorting(
    spark, tmp_path, monkeypatch
):
    invalid_rows = [make_sale(row_id=f"x{n}", city="?") for n in range(200)]
    null_row = dict.fromkeys(make_sale())
    duplicate_row = make_sale(row_id="2", sales="?")
    warehouse = Warehouse(
        spark,
        write_tables(
            tmp_path,
            **SAMPLE_STAR_TABLES,
            raw_sales=[
                make_sale(),
                null_row,
                duplicate_row,
                duplicate_row,
                *invalid_rows,
            ],
        ),
    )
    counts = capture_sorted_row_counts(monkeypatch, facts)
    metrics = load_facts(warehouse, warehouse.read("raw_sales"), LOAD_DATE)
    assert counts == [2]
    assert (metrics["city_gaps"], metrics["dropped_rows"], metrics["total_rows"]) == (
        200,
        202,
        1,
    )
    expected = [
        *(row | {"source_rows": 1} for row in (null_row, *invalid_rows)),
        duplicate_row | {"source_rows": 2},
    ]
    assert_same_rows(
        warehouse.read("set_aside_sales").select(*make_sale(), "source_rows"), expected
    )


@pytest.mark.usefixtures("spread_out")
def test_fact_load_avoids_sort_merge_join_for_large_dimensions(
    spark, mostly_sound, monkeypatch
):
    write_plans = capture_write_plans(monkeypatch, "staged_sales")
    assert_matches_sql(
        plans.load_fact_sales(spark, mostly_sound),
        mostly_sound,
        plans_sql.LOAD_FACT_SALES,
    )
    assert write_plans and not any("SortMergeJoin" in plan for plan in write_plans)


@pytest.mark.parametrize(
    ("threshold", "hashable", "join"),
    [
        ("10MB", 1 << 20, "BroadcastHashJoin"),
        ("256k", 1 << 20, "BroadcastHashJoin"),
        ("256b", 1 << 20, "ShuffledHashJoin"),
        ("-1", 1 << 20, "ShuffledHashJoin"),
        ("256", 1, "SortMergeJoin"),
    ],
)
def test_lookup_table_size_determines_join_strategy(
    spark, settings, monkeypatch, threshold, hashable, join
):
    settings({"spark.sql.autoBroadcastJoinThreshold": threshold})
    monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", hashable)
    with ScratchSpace(spark) as scratch:
        table = joins.lookup_table(
            spark,
            scratch.write(spark.range(1, 100).withColumn("twice", F.col("id") * 2)),
        )
        joined_df = joins.lookup(spark.range(3), table, "id")
        assert join in get_executed_plan(joined_df)
        assert_same_rows(joined_df, [(0, None), (1, 2), (2, 4)])


def test_reconciliation_sorts_only_rows_with_duplicate_ids(
    spark, mostly_sound, monkeypatch
):
    counts = capture_sorted_row_counts(monkeypatch, coverage)
    assert_matches_sql(
        coverage.reconcile_landing(spark, mostly_sound),
        mostly_sound,
        quality_sql.RECONCILE_LANDING,
    )
    assert counts == [6]


def test_summary_refresh_avoids_grouping_entire_batch_or_full_fact_rows(
    spark, mostly_sound, monkeypatch
):
    original_surplus_rows = summary.surplus_rows
    grouping_keys = []

    def surplus_rows_spy(*args, **kwargs):
        changed_df = original_surplus_rows(*args, **kwargs)
        grouping_keys.extend(
            re.findall(r"Aggregate\(keys?=\[(.*?)\]", get_executed_plan(changed_df))
        )
        return changed_df

    monkeypatch.setattr(summary, "surplus_rows", surplus_rows_spy)
    counts = capture_sorted_row_counts(monkeypatch, facts)
    assert_matches_sql(
        plans.refresh_sales_summary(spark, mostly_sound),
        mostly_sound,
        plans_sql.REFRESH_SALES_SUMMARY,
    )
    assert counts == [6]
    assert grouping_keys and not any("order_id" in keys for keys in grouping_keys)


def test_summary_partition_count_scales_with_fact_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", 5)
    cores = spark.sparkContext.defaultParallelism
    existing_facts = [
        fact(row_id=f"old-{n}", order_id=f"O-{n // 2}", product_key=1 + n % 3)
        for n in range(10 * cores)
    ]
    sales = [make_sale(row_id=str(n), order_id=f"O-{n}") for n in range(10 * cores)]
    root = write_tables(
        tmp_path, **SAMPLE_STAR_TABLES, raw_sales=sales, fact_sales=existing_facts
    )
    write_plans = capture_write_plans(monkeypatch, summary.SUMMARY_TABLE)
    assert_matches_sql(
        plans.refresh_sales_summary(spark, root), root, plans_sql.REFRESH_SALES_SUMMARY
    )
    pre_aggregation_plans = "".join(
        plan.rpartition("Aggregate")[2] for plan in write_plans
    )
    partition_counts = re.findall(
        r"hashpartitioning\(.*order_id#\d+, (\d+)\)", pre_aggregation_plans
    )
    assert list(map(int, partition_counts)) == [2 * cores, 4 * cores]
