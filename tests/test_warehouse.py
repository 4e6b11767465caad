import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starloom.sources.scratch import ScratchSpace, get_checkpoint_dir
from starloom.sources.warehouse import Warehouse
from starloom.star import create_star_schema
from tests.tables import SAMPLE_STAR_TABLES, assert_same_rows, write_tables


def test_transaction_is_atomic(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("a", spark.range(1))
    with pytest.raises(ZeroDivisionError), warehouse.transaction():
        warehouse.replace("a", spark.range(2))
        warehouse.append("b", spark.range(3))
        assert Warehouse(spark, tmp_path).tables() == ["a"]
        raise ZeroDivisionError
    for reader in (warehouse, Warehouse(spark, tmp_path)):
        assert (reader.tables(), reader.read("a").count()) == (["a"], 1)


def test_snapshot_is_isolated_and_new_reader_sees_latest_commit(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace("a", spark.range(1))
    snapshot = warehouse.read("a")
    warehouse.replace("a", snapshot.union(snapshot))
    assert snapshot.count() == 1
    for n in range(10):
        warehouse.set_note("n", n)
        assert Warehouse(spark, tmp_path).note("n") == n


def test_stale_writer_is_rejected(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    stale_writer = Warehouse(spark, tmp_path)
    writer.set_note("writer", 1)
    with pytest.raises(FileExistsError):
        stale_writer.set_note("writer", 2)


def test_branch_does_not_modify_source(spark, tmp_path):
    source = Path(write_tables(tmp_path / "source", **SAMPLE_STAR_TABLES))
    initial_files = sorted(source.rglob("*"))
    branch = Warehouse.branch(spark, source, tmp_path / "target")
    branch.append("dim_city", branch.read("dim_city"))
    assert Warehouse(spark, tmp_path / "target").read("dim_city").count() == 2
    assert sorted(source.rglob("*")) == initial_files


def test_copied_warehouse_reads_its_own_files(spark, tmp_path):
    Warehouse(spark, tmp_path / "a").replace("numbers", spark.range(3))
    copy = Warehouse(spark, shutil.copytree(tmp_path / "a", tmp_path / "b [copy]"))
    assert copy.read("numbers").count() == 3
    assert all(
        path.startswith(copy.root.location) for path in copy.stored("numbers").paths
    )


def test_create_star_schema_preserves_existing_data(spark, tmp_path):
    create_star_schema(Warehouse(spark, write_tables(tmp_path, **SAMPLE_STAR_TABLES)))
    warehouse = Warehouse(spark, tmp_path)
    assert_same_rows(warehouse.read("dim_lookup"), SAMPLE_STAR_TABLES["dim_lookup"])
    assert warehouse.read("dim_date").where("is_weekend").count() == 1148


def test_scratch_space_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with ScratchSpace(spark) as scratch:
        path = Path(urlparse(scratch.write(spark.range(3)).paths[0]).path)
        assert path.exists() and path.is_relative_to(
            urlparse(get_checkpoint_dir(spark)).path
        )
    assert not path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
