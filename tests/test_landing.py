import gzip

import pytest
from pyspark.sql import functions as F

from starloom import plans, quality, streaming
from starloom.functions.csv import count_fields, parse_field_values, split_fields
from starloom.plans.extract import extract
from starloom.plans.housekeeping import find_unused_files
from starloom.plans.rules import LoadRules
from starloom.sources.scratch import ScratchSpace
from starloom.sources.stage import EmptyStageError, Stage
from starloom.sources.warehouse import Warehouse
from tests.tables import assert_same_rows, to_csv_text, make_sale, write_tables

# Synthetic test data. Lines mapped to None are intentionally malformed.
LINE_PARSING_CASES = {
    "1, x ,2": ["1", "x", "2"],
    'NULL,null,,"",Null," NULL"': [None, None, None, None, "Null", " NULL"],
    '"a,b" , " c ",': ["a,b", " c ", None],
    '"say ""hi""",5" nail,a""b': ['say "hi"', '5" nail', 'a""b'],
    '\t"a",\t': ['\t"a"', "\t"],
    '"' + 'long"",' * 20_000 + '"': ['long",' * 20_000],
    '"never closed,1': None,
    '"closed" late,1': None,
    '"ends in a doubled quote""': None,
}


def test_parses_csv_fields(spark):
    lines_df = spark.createDataFrame(
        [(line,) for line in LINE_PARSING_CASES], "line string"
    )
    raw_fields = split_fields(F.col("line"))
    fields = F.when(
        count_fields(raw_fields).isNotNull(), parse_field_values(raw_fields)
    )
    assert dict(lines_df.select("line", fields).collect()) == LINE_PARSING_CASES


def test_line_numbers_are_correct_across_file_splits(spark, tmp_path, settings):
    stage = tmp_path / "stage [1]"
    files = {
        "big 100%+é.csv": [f"line {n}" for n in range(3000)],
        "deep/er/small.txt": ["a", "", "b"],
    }
    for name, lines in files.items():
        (stage / name).parent.mkdir(parents=True, exist_ok=True)
        (stage / name).write_bytes("\r\n".join(lines).encode())
    files["packed.csv.gz"] = ["x", "y"]
    (stage / "packed.csv.gz").write_bytes(gzip.compress(b"x\ny\n"))

    settings({"spark.sql.files.maxPartitionBytes": 2000})
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    assert_same_rows(Stage(spark, stage).lines(ScratchSpace(spark)), expected)
    expected_txt = [row for row in expected if row[0].endswith(".txt")]
    assert_same_rows(
        Stage(spark, stage / "*.txt").lines(ScratchSpace(spark)), expected_txt
    )


def test_extract_overwrites_landing_table_records_rejects_and_preserves_source_files(
    spark, tmp_path
):
    stage = tmp_path / "stage"
    root = str(tmp_path / "warehouse")
    stage.mkdir()
    text = to_csv_text(make_sale()) + "\ntoo,short\n"
    (stage / "sales.csv").write_text(text)
    for _ in range(2):
        landing_df = plans.extract_to_landing(
            spark, root, root, str(stage), table="july"
        )
    warehouse = Warehouse(spark, root)
    assert_same_rows(landing_df, [make_sale()])
    assert_same_rows(
        warehouse.read("july_rejects"), [("sales.csv", 4, "too,short", "too_few", 2)]
    )
    expected_file_stats = (
        "sales.csv",
        len(text),
        2,
        1,
        1,
        4,
        "too_few",
        "PARTIALLY_LOADED",
    )
    assert_same_rows(warehouse.read("july_files"), [expected_file_stats])
    assert_same_rows(
        quality.stage_file_listing(spark, root, str(stage)),
        [("sales.csv", 4, len(text), 2, True)],
    )
    assert (stage / "sales.csv").read_text() == text


@pytest.mark.parametrize(
    ("lines_per_record", "landed", "rejected"), [(1, 1, 11), (3, 3, 6), (9, 4, 1)]
)
def test_line_breaks_in_quoted_fields(
    spark, tmp_path, lines_per_record, landed, rejected
):
    names = ["plain", 'two, "fine"\nlines', "ends\nin a break\n", "a\nb\nc\nd\ne"]
    quoted = ('"{}"'.format(name.replace('"', '""')) for name in names)
    (tmp_path / "sales.csv").write_text(
        to_csv_text(*(make_sale(product_name=name) for name in ('"cut off', *quoted)))
    )
    warehouse = Warehouse(spark)
    rules = LoadRules(lines_per_record=lines_per_record)
    assert (
        extract(warehouse, str(tmp_path), "landed", rules=rules)["errors_seen"]
        == rejected
    )
    assert_same_rows(
        warehouse.read("landed").select("product_name"),
        [(name,) for name in names[:landed]],
    )


@pytest.mark.parametrize("stage", ["stage", "absent"])
def test_empty_stage_fails_before_any_write(spark, tmp_path, stage):
    (tmp_path / "stage").mkdir()
    root = write_tables(tmp_path / "warehouse", raw_sales=[make_sale()])
    with pytest.raises(EmptyStageError):
        plans.extract_to_landing(
            spark, root, tmp_path / "target", str(tmp_path / stage)
        )
    assert not (tmp_path / "target").exists()


def create_edge_case_stage(folder):
    """Write files with varied names and encodings. Each is empty or has one sale whose row ID is the file name."""
    names = ["a.csv", "_b.csv", "_shop/c.csv", "shop/.d.csv.gz", "crlf.csv", "e.csv.gz"]
    files = {name: to_csv_text(make_sale(row_id=name)).encode() for name in names}
    files["crlf.csv"] = files["crlf.csv"].replace(b"\n", b"\r\n")
    files = {
        name: gzip.compress(text) if name.endswith(".gz") else text
        for name, text in files.items()
    }
    for name, content in (files := files | {"empty.csv": b""}).items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder), files


@pytest.mark.parametrize(
    ("job", "tally"),
    [
        (plans.extract_to_landing, "raw_sales_files"),
        (streaming.stream_land_files, "streamed_sales_files"),
    ],
)
def test_every_file_is_ingested_and_reported_with_its_size_on_disk(
    spark, tmp_path, job, tally
):
    (stage, files), root = create_edge_case_stage(tmp_path / "stage"), str(
        tmp_path / "warehouse"
    )
    for _ in range(2):
        assert_same_rows(
            job(spark, root, root, stage).select("row_id"),
            [(name,) for name in files if files[name]],
        )
    expected = [
        (name, len(content), int(bool(content)), "LOADED")
        for name, content in files.items()
    ]
    file_stats_df = Warehouse(spark, root).read(tally)
    assert_same_rows(
        file_stats_df.select("file_name", "size_bytes", "rows_loaded", "status"),
        expected,
    )


def test_every_file_is_listed_and_skipping_hidden_files_is_optional(spark, tmp_path):
    (stage, files), root = create_edge_case_stage(tmp_path / "stage"), str(
        tmp_path / "warehouse"
    )
    expected_listing = [
        (name, 2 * bool(text), len(text), int(bool(text)), bool(text))
        for name, text in files.items()
    ]
    assert_same_rows(quality.stage_file_listing(spark, root, stage), expected_listing)
    assert quality.landing_file_results(spark, root, stage).count() == len(files) + 1
    assert (
        plans.extract_to_landing(spark, root, root, stage, skip_hidden=True).count()
        == 3
    )
    skipped_df = (
        Warehouse(spark, root)
        .read("raw_sales_files")
        .where("status = 'SKIPPED_AS_HIDDEN'")
        .select("file_name")
    )
    assert_same_rows(skipped_df, [("_b.csv",), ("_shop/c.csv",), ("shop/.d.csv.gz",)])


def test_first_line_is_always_skipped_and_rejects_are_numbered_across_file_splits(
    spark, tmp_path, settings
):
    lines = to_csv_text(*(make_sale(row_id=str(n)) for n in range(1, 201))).splitlines()
    (tmp_path / "headless.csv").write_text(
        "\n".join([*lines[1:], lines[0], "", "cut off"])
    )
    settings({"spark.sql.files.maxPartitionBytes": 5000})
    stage = str(tmp_path / "headless.csv")
    root = str(tmp_path / "warehouse")
    landing_df = plans.extract_to_landing(spark, root, root, stage).select("row_id")
    assert_same_rows(
        landing_df, [(row_id,) for row_id in (*map(str, range(2, 201)), "ROW_ID")]
    )
    assert not find_unused_files(Warehouse(spark, root))
    rejects_df = plans.landing_rejected_lines(spark, root, stage=stage)
    assert_same_rows(rejects_df, [("headless.csv", 203, "cut off", "too_few", 1)])
