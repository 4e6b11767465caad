from starloom import plans, quality
from starloom.sources.warehouse import Warehouse
from tests.tables import assert_same_rows, read_table


def test_repair_ensures_every_member_has_a_current_version(spark, messy, tmp_path):
    reopened_count = (
        plans.repair_interrupted_load(spark, messy, tmp_path)
        .where("dim_name = 'customer'")
        .count()
    )
    before_df, after_df = (
        Warehouse(spark, root).read("dim_customer") for root in (messy, tmp_path)
    )
    assert (
        reopened_count
        == before_df.exceptAll(after_df).count()
        == after_df.exceptAll(before_df).count()
        > 0
    )
    audit_df = quality.scd2_history_audit(spark, tmp_path)
    assert audit_df.where(
        "current_versions = 0 AND dim_name IN ('customer', 'product', 'city')"
    ).isEmpty()
    assert plans.repair_interrupted_load(spark, tmp_path).isEmpty()


def test_repointing_updates_only_foreign_keys_and_is_idempotent(spark, messy, tmp_path):
    assert (
        not plans.repoint_facts_to_current(spark, messy, tmp_path)
        .where("repointed")
        .isEmpty()
    )
    before_df, after_df = (
        Warehouse(spark, root).read("fact_sales") for root in (messy, tmp_path)
    )
    foreign_keys = ("customer_key", "product_key", "city_key")
    assert_same_rows(after_df.drop(*foreign_keys), before_df.drop(*foreign_keys))
    assert spark.read.parquet(*after_df.inputFiles()).columns == before_df.columns
    assert plans.repoint_facts_to_current(spark, tmp_path).where("repointed").isEmpty()


def test_key_map_links_every_valid_version_to_a_covering_compacted_version(
    spark, messy, tmp_path
):
    compacted_by_key = {
        row.product_key: row
        for row in plans.compact_product_history(spark, messy, tmp_path).collect()
    }
    key_map = dict(Warehouse(spark, tmp_path).read("product_key_map").collect())
    valid_versions = [
        row
        for row in read_table(messy, "dim_product")
        if row["eff_start_date"] < row["eff_end_date"]
    ]
    assert len(key_map) == len(valid_versions) > len(compacted_by_key)
    for version in valid_versions:
        compacted = compacted_by_key[key_map[version["product_key"]]]
        assert (compacted.product_id, compacted.subcategory_key) == (
            version["product_id"],
            version["subcategory_key"],
        )
        assert (
            compacted.eff_start_date <= version["eff_start_date"]
            and version["eff_end_date"] <= compacted.eff_end_date
        )


def test_export_overwrites_previous_output(spark, messy, tmp_path):
    for _ in range(2):
        plans.export_flat_sales(spark, messy, tmp_path)
    assert Warehouse(spark, tmp_path).read("flat_sales").count() == len(
        read_table(messy, "fact_sales")
    )
