import logging
from datetime import date

import pytest

from starloom import plans
from starloom.operators.keys import consecutive_keys
from starloom.plans.rules import BatchRejectedError, LoadRules, ConflictPolicy
from starloom.plans.versioning import load_dimension
from starloom.schema import MAX_LENGTH, OPEN_END_DATE
from starloom.sources.warehouse import Warehouse
from starloom.star import (
    CITY,
    CUSTOMER,
    HISTORY,
    LOOKUP_DIMENSIONS,
    PRODUCT,
    REGION,
    STATE,
    SUBCATEGORY,
)
from tests import naive
from tests.tables import (
    LOAD_DATE,
    SINCE,
    SAMPLE_STAR_TABLES,
    assert_same_rows,
    read_table,
    make_sale,
    tuples,
    write_table,
    write_tables,
)


def read_stored_versions(root, dimension):
    return naive.to_version_records(read_table(root, dimension.table), dimension)


def assert_versions(result, root, dimension, expected):
    versions = naive.to_version_records(result.toArrow().to_pylist(), dimension)
    assert_same_rows(
        naive.mask_new_keys(versions, read_stored_versions(root, dimension)), expected
    )


def make_warehouse_with_sales(spark, folder, *sales, **tables):
    return Warehouse(
        spark, write_tables(folder, **SAMPLE_STAR_TABLES | tables, raw_sales=sales)
    )


def load(warehouse, dimension, **rules):
    return load_dimension(
        warehouse, warehouse.read("raw_sales"), dimension, LOAD_DATE, LoadRules(**rules)
    )


@pytest.mark.parametrize(
    ("job", "dimension"),
    [
        (plans.load_dim_region, REGION),
        (plans.load_dim_state, STATE),
        (plans.load_dim_city, CITY),
        (plans.load_null_safe_cities, CITY),
        (plans.load_dim_subcategory, SUBCATEGORY),
        (plans.load_dim_product, PRODUCT),
        (plans.load_dim_customer, CUSTOMER),
    ],
)
def test_scd2_load_matches_reference_implementation(spark, root, job, dimension):
    candidate_counts = naive.count_candidates(
        read_table(root, "raw_sales"),
        dimension,
        naive.get_current_keys(root, dimension.parent),
    )
    null_safe = job is plans.load_null_safe_cities
    expected = naive.apply_batch(
        read_stored_versions(root, dimension), candidate_counts, LOAD_DATE, null_safe
    )
    assert_versions(job(spark, root, load_date=LOAD_DATE), root, dimension, expected)


def test_replay_matches_loading_batch_by_batch(spark, root):
    parent_keys = naive.get_current_keys(root, SUBCATEGORY)
    expected = naive.replay(
        read_stored_versions(root, PRODUCT),
        read_table(root, "sales_feed"),
        PRODUCT,
        parent_keys,
    )
    assert_versions(plans.replay_product_history(spark, root), root, PRODUCT, expected)


def test_single_version_load_keeps_the_most_frequent_variant(spark, root, tmp_path):
    parent_keys = naive.get_current_keys(root, SUBCATEGORY)
    parent_keys.update({name: [max(keys)] for name, keys in parent_keys.items()})
    candidate_counts = naive.count_candidates(
        read_table(root, "raw_sales"), PRODUCT, parent_keys
    )
    expected = read_stored_versions(root, PRODUCT)
    for product_id in {candidate[0] for candidate in candidate_counts}:
        most_frequent = min(
            (c for c in candidate_counts if c[0] == product_id),
            key=lambda candidate: (-candidate_counts[candidate], candidate),
        )
        current = [
            version for version in expected if version[1] == product_id and version[6]
        ]
        retained_key = max(
            (version[0] for version in current if tuple(version[1:4]) == most_frequent),
            default=None,
        )
        for version in current:
            if version[0] != retained_key:
                version[5:] = LOAD_DATE, False
        if retained_key is None:
            expected.append([None, *most_frequent, LOAD_DATE, OPEN_END_DATE, True])

    first_run_df = plans.load_single_version_products(spark, root, tmp_path, LOAD_DATE)
    assert_versions(first_run_df, root, PRODUCT, expected)
    assert_same_rows(
        plans.load_single_version_products(spark, root, tmp_path), first_run_df
    )


def test_lookup_load_inserts_new_names_idempotently(spark, root, tmp_path):
    existing_rows = tuples(read_table(root, "dim_lookup"))
    incoming_names = {
        (dimension.name, naive.trim(row[dimension.name]))
        for row in read_table(root, "raw_sales")
        for dimension in LOOKUP_DIMENSIONS
        if row[dimension.name] is not None
        and len(naive.trim(row[dimension.name])) <= MAX_LENGTH[dimension.name]
    }
    new_names = incoming_names - {row[1:3] for row in existing_rows if row[5]}

    first_run_rows = tuples(
        plans.load_name_dimensions(spark, root, tmp_path, LOAD_DATE)
    )
    expected_inserts = [
        (None, *name, LOAD_DATE, OPEN_END_DATE, True) for name in new_names
    ]
    assert_same_rows(
        naive.mask_new_keys(first_run_rows, existing_rows),
        existing_rows + expected_inserts,
    )
    assert_same_rows(plans.load_name_dimensions(spark, root, tmp_path), first_run_rows)


def test_conflicting_variants_create_new_versions_on_every_load(spark, tmp_path):
    sales = (
        make_sale(product_name="a"),
        make_sale(product_name="b"),
        make_sale(product_id="P-2"),
    )
    warehouse = make_warehouse_with_sales(spark, tmp_path, *sales, dim_product=[])
    metrics = [load(warehouse, PRODUCT) for _ in range(3)]
    assert [(m["total_rows"], m["current_rows"]) for m in metrics] == [
        (3, 3),
        (5, 3),
        (7, 3),
    ]
    assert (
        warehouse.read("dim_product").where("eff_start_date = eff_end_date").count()
        == 4
    )


def test_history_is_not_rewritten(spark, tmp_path):
    warehouse = make_warehouse_with_sales(
        spark, tmp_path, make_sale(product_name="a"), make_sale(product_name="b")
    )
    load(warehouse, PRODUCT)
    history_paths = warehouse.stored("dim_product").parts(HISTORY).paths
    load(warehouse, PRODUCT)
    assert history_paths and set(history_paths) < set(
        warehouse.stored("dim_product").parts(HISTORY).paths
    )


def test_fail_policy_rejects_batch_with_conflicts(spark, tmp_path):
    warehouse = make_warehouse_with_sales(
        spark, tmp_path, make_sale(customer_name="a"), make_sale(customer_name="b")
    )
    with pytest.raises(BatchRejectedError):
        load(warehouse, CUSTOMER, on_conflict=ConflictPolicy.FAIL)
    assert_same_rows(
        Warehouse(spark, tmp_path).read("dim_customer"),
        SAMPLE_STAR_TABLES["dim_customer"],
    )
    assert (
        load(warehouse, PRODUCT, on_conflict=ConflictPolicy.FAIL)["inserted_rows"] == 0
    )


@pytest.mark.parametrize(("null_safe", "inserted"), [(False, [1, 1]), (True, [1, 0])])
def test_city_with_null_postal_code_is_reinserted_unless_null_safe(
    spark, tmp_path, null_safe, inserted
):
    warehouse = make_warehouse_with_sales(spark, tmp_path, make_sale(postal_code=None))
    assert [
        load(warehouse, CITY, null_safe=null_safe)["inserted_rows"] for _ in range(2)
    ] == inserted


def test_invalid_members_are_quarantined_without_expiring_versions(
    spark, tmp_path, caplog
):
    sales = (
        make_sale(segment="Unheard of"),
        make_sale(customer_name=None),
        make_sale(customer_name="x" * 201),
        make_sale(segment=None),
    )
    warehouse = make_warehouse_with_sales(spark, tmp_path, *sales)
    with caplog.at_level(logging.WARNING):
        metrics = load(warehouse, CUSTOMER)
    assert (metrics["staged"], metrics["skipped"]) == (4, 4)
    assert "Unheard of" in caplog.text
    assert_same_rows(warehouse.read("dim_customer"), SAMPLE_STAR_TABLES["dim_customer"])
    reason_counts_df = warehouse.read("skipped_members").groupBy("reason").count()
    assert_same_rows(
        reason_counts_df, [("unknown_parent", 2), ("missing_name", 1), ("too_long", 1)]
    )


def test_member_with_only_expired_versions_is_inserted_but_not_counted_as_new(
    spark, tmp_path
):
    expired = [(7, "C-1", "Ann Oak", 3, SINCE, date(2021, 1, 1), False)]
    metrics = load(
        make_warehouse_with_sales(spark, tmp_path, make_sale(), dim_customer=expired),
        CUSTOMER,
    )
    assert (metrics["changed"], metrics["brand_new"], metrics["inserted_rows"]) == (
        0,
        0,
        1,
    )


def test_region_parent_change_cascades_to_states_and_cities(spark, tmp_path):
    root = write_tables(
        tmp_path, **SAMPLE_STAR_TABLES, raw_sales=[make_sale(country="Southland")]
    )
    versions_df = plans.load_geography_chain(spark, root, load_date=LOAD_DATE)
    new_versions_df = versions_df.where(
        f"eff_start_date = '{LOAD_DATE}' AND is_current"
    )
    expected = [
        ("country", None),
        ("region", LOAD_DATE),
        ("state", LOAD_DATE),
        ("city", LOAD_DATE),
    ]
    assert_same_rows(new_versions_df.select("dim_name", "parent_since"), expected)


def test_load_supports_consecutive_surrogate_keys(spark, tmp_path):
    warehouse = make_warehouse_with_sales(
        spark, tmp_path, *(make_sale(customer_id=f"C-{n}") for n in (4, 2, 3))
    )
    load(warehouse, CUSTOMER, new_keys=consecutive_keys)
    keys_df = warehouse.read("dim_customer").select("customer_key", "customer_id")
    assert_same_rows(keys_df, [(n, f"C-{n}") for n in range(1, 5)])


def test_all_unknown_parents_are_reported_with_member_counts(spark, tmp_path, caplog):
    segments = [f"Club {n}" for n in range(30)]
    warehouse = make_warehouse_with_sales(
        spark,
        tmp_path,
        *(make_sale(customer_id=c, segment=s) for s in segments for c in "ab"),
    )
    with caplog.at_level(logging.WARNING):
        load(warehouse, CUSTOMER)
    assert "60 members name 30 parents" in caplog.text
    assert_same_rows(
        warehouse.read("orphan_parents"),
        [(name, 2, "customer", LOAD_DATE) for name in segments],
    )


def test_load_date_defaults_to_today_and_backdated_changes_are_rejected(
    spark, tmp_path
):
    root = write_tables(
        tmp_path, **SAMPLE_STAR_TABLES, raw_sales=[make_sale(customer_name="Ann Elm")]
    )
    today = date.today()
    versions_df = plans.load_dim_customer(spark, root, root)
    assert (
        today <= versions_df.where("is_current").first().eff_start_date <= date.today()
    )
    write_table(tmp_path / "raw_sales.parquet", "raw_sales", [make_sale()])
    with pytest.raises(BatchRejectedError, match="before the start"):
        plans.load_dim_customer(spark, root, root, SINCE)
    assert_same_rows(Warehouse(spark, root).read("dim_customer"), versions_df)


def test_replay_applies_each_batch_once(spark, tmp_path):
    def replay(*months):
        feed = [
            make_sale(load_date=date(2025, month, 1), product_name=f"Pot {month}")
            for month in months
        ]
        root = write_tables(tmp_path, **SAMPLE_STAR_TABLES, sales_feed=feed)
        return plans.replay_product_history(spark, root, root).toArrow()

    first_run = replay(8, 9)
    assert_same_rows(replay(8, 9), first_run)
    end_dates = {
        "Clay Pot": date(2025, 8, 1),
        "Pot 8": date(2025, 9, 1),
        "Pot 9": date(2025, 10, 1),
        "Pot 10": OPEN_END_DATE,
    }
    assert_same_rows(
        replay(8, 9, 10).select(["product_name", "eff_end_date"]), end_dates.items()
    )
    with pytest.raises(BatchRejectedError, match="cannot follow"):
        replay(7, 8, 9, 10)
