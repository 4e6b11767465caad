from datetime import date

import pytest

from starloom import cli
from starloom.sources.warehouse import Warehouse
from tests.tables import (
    SAMPLE_STAR_TABLES,
    assert_same_rows,
    to_csv_text,
    make_sale,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_steps_are_listed_in_order(run, capsys):
    assert run("steps") == 0
    step_names = "extract country region state city category subcategory segment ship_mode product customer sales"
    assert capsys.readouterr().out.split()[1::2] == step_names.split()


def test_failed_load_exits_with_code_one_and_logs_resume_step(run, tmp_path, caplog):
    assert run("load", tmp_path / "warehouse", "--stage", tmp_path / "absent") == 1
    assert "resume from extract" in caplog.text


def test_unknown_step_is_a_usage_error(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("load", tmp_path, "--from", "nowhere")
    assert not any(tmp_path.iterdir())


def test_steps_run_individually_and_views_can_be_queried(run, spark, tmp_path):
    stage = tmp_path / "stage"
    root = tmp_path / "warehouse"
    output = tmp_path / "answer"
    stage.mkdir()
    (stage / "sales.csv").write_text(to_csv_text(make_sale(), make_sale(row_id="2")))
    assert run("init", root, "--calendar", "2025-01-01", "2025-12-31") == 0
    assert (
        run(
            "load",
            root,
            "--only",
            "extract",
            "--stage",
            stage,
            "--load-date",
            "2025-04-01",
        )
        == 0
    )
    assert run("load", root, "--only", "segment", "--consecutive-keys") == 0
    statement = """SELECT member_key, eff_start_date, customer_name, day_name, sum(revenue) AS revenue
        FROM stage_sales JOIN stage_customer USING (customer_id)
        JOIN dim_lookup ON member_name = segment_name JOIN dim_date ON full_date = order_date GROUP BY ALL"""
    assert run("sql", root, statement, "--output", output) == 0
    assert_same_rows(
        spark.read.parquet(str(output)),
        [(1, date(2025, 4, 1), "Ann Oak", "Tue", 150.0)],
    )
    assert Warehouse(spark, root).read("dim_date").count() == 365


def test_job_parameters_are_exposed_as_cli_options(run, tmp_path, capsys):
    root = write_tables(tmp_path, **SAMPLE_STAR_TABLES)
    for day, is_listed in (("2019-12-31", False), ("2020-01-01", True)):
        assert run("run", "customer_snapshot_as_of", root, "--day", day) == 0
        assert ("Ann Oak" in capsys.readouterr().out) == is_listed
    assert run("run", "stream_new_members", root, "--files-per-batch", 1) == 0


def test_tidy_compacts_within_partitions_without_deleting_files(
    run, spark, tmp_path, capsys
):
    warehouse = Warehouse(spark, tmp_path)
    numbers_df = spark.range(4)
    for _ in range(3):
        warehouse.append("plain", numbers_df)
        warehouse.append(
            "split", warehouse.write("split", numbers_df, split_by=numbers_df.id % 2)
        )
    partitioned = warehouse.write("even", numbers_df, split_by=numbers_df.id % 2)
    warehouse.replace("even", partitioned.parts("0"))
    assert run("tidy", tmp_path, "--max-folders", 1) == 0

    compacted = Warehouse(spark, tmp_path)
    assert [len(compacted.stored(table).paths) for table in ("plain", "split")] == [
        1,
        2,
    ]
    assert_same_rows(compacted.read("plain"), warehouse.read("plain"))
    assert_same_rows(compacted.stored("split").parts("1").read(spark), [(1,), (3,)] * 3)
    unreferenced_files = capsys.readouterr().out.splitlines()
    folders = {file.rpartition("/")[0] for file in unreferenced_files}
    assert folders == {
        *warehouse.stored("plain").paths,
        *warehouse.stored("split").paths,
        *partitioned.parts("1").paths,
    }


def test_undo_without_prior_load_exits_with_code_one(run, tmp_path):
    assert run("undo", tmp_path) == 1
