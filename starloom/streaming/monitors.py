"""Running metrics for incoming batches and load runs, unaffected by arrival order or restarts.

Feed metrics are merged into their stored tables because Spark disables adaptive query execution in stateful
streaming queries. With adaptive joins, a skewed customer key is split across tasks as in a batch load.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import explode_records, record, sum_columns
from starloom.schema import BIGINT, DATE, DOUBLE, STRING, columns
from starloom.sources.audit import FAILED
from starloom.sources.warehouse import Warehouse
from starloom.staging.sales import (
    LOOKUP_COLUMNS,
    LOOKUPS,
    gaps,
    source_rows,
    with_dimension_keys,
)
from starloom.star import LEAF_DIMENSIONS, union_dimension_histories
from starloom.streaming.sink import (
    AVAILABLE_NOW,
    Pace,
    read_table_stream,
    run_foreach_batch,
)

SECONDS_PER_DAY = 86_400

_COVERAGE_COUNTS = (
    "source_rows",
    *(f"{name}_gaps" for name in LOOKUPS),
    "unresolved_rows",
)
_NEW_MEMBERS_SCHEMA = columns(
    dim_name=STRING,
    natural_key=STRING,
    first_load_date=DATE,
    last_load_date=DATE,
    source_rows=BIGINT,
)
_DAILY_STEPS_SCHEMA = columns(
    run_day=DATE,
    step_name=STRING,
    attempts=BIGINT,
    failures=BIGINT,
    mean_elapsed_s=DOUBLE,
    max_elapsed_s=DOUBLE,
)


def stream_coverage_monitor(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track per-batch counts of rows that fail dimension or calendar lookups in `feed_coverage`."""
    warehouse = Warehouse(spark, target)
    warehouse.create(
        "feed_coverage",
        columns(load_date=DATE, **dict.fromkeys(_COVERAGE_COUNTS, BIGINT)),
    )
    feed_df = read_table_stream(spark, root, "sales_feed", pace).select(
        "load_date", "row_id", *LOOKUP_COLUMNS
    )
    return run_foreach_batch(
        warehouse, "feed_coverage", feed_df, partial(_update_feed_coverage, root), pace
    )


def stream_new_members(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track incoming customers, products and postal codes with no stored dimension version in `new_members`."""
    warehouse = Warehouse(spark, target)
    warehouse.create("new_members", _NEW_MEMBERS_SCHEMA)
    member_records = explode_records(
        record(
            dim_name=dimension.name,
            natural_key=F.trim(dimension.id_column),
            first_load_date=F.col("load_date"),
            last_load_date=F.col("load_date"),
            source_rows=1,
        )
        for dimension in LEAF_DIMENSIONS
    )
    feed_df = (
        read_table_stream(spark, root, "sales_feed", pace)
        .select(member_records)
        .dropna(subset="natural_key")
    )
    return run_foreach_batch(
        warehouse, "new_members", feed_df, partial(_update_new_members, root), pace
    )


def stream_step_failures(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Track attempts, failures and durations per load step and UTC day in `daily_steps`.

    Duplicate log rows can arrive arbitrarily late, so there is no watermark: the state keeps one small entry
    for each step of each run.
    """
    warehouse = Warehouse(spark, target)
    warehouse.create("daily_steps", _DAILY_STEPS_SCHEMA)
    run_log_df = read_table_stream(
        spark, root, "run_log", pace, with_appends=True
    ).drop("mart", "error_text")
    return run_foreach_batch(
        warehouse,
        "daily_steps",
        deduplicate_stream(run_log_df),
        _update_daily_steps,
        pace,
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update output mode.

    `dropDuplicates` would shuffle all copies of a row to one task, whereas an aggregation combines them map-side.
    In a stream, `current_timestamp` is the micro-batch timestamp and stays the same when the batch is replayed.
    """
    grouped = stream_df.withColumn("seen_at", F.current_timestamp()).groupBy(
        *stream_df.columns
    )
    return (
        grouped.agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .where("is_new")
        .drop("is_new")
    )


def _update_feed_coverage(root: str, warehouse: Warehouse, batch: DataFrame) -> None:
    batch_counts_df = (
        with_dimension_keys(source_rows(batch), Warehouse(warehouse.spark, root))
        .groupBy("load_date")
        .agg(
            F.count("*").alias("source_rows"),
            *(
                F.count_if(is_missing).alias(f"{name}_gaps")
                for name, is_missing in gaps().items()
            ),
            F.count_if(F.col("combinations") == 0).alias("unresolved_rows"),
        )
    )
    counts_df = warehouse.read("feed_coverage").unionByName(batch_counts_df)
    warehouse.replace(
        "feed_coverage",
        counts_df.groupBy("load_date").agg(*sum_columns(*_COVERAGE_COUNTS)),
    )


def _update_new_members(root: str, warehouse: Warehouse, mentions: DataFrame) -> None:
    """Merge a micro-batch into `new_members` and remove members that have since been loaded into a dimension."""
    member_keys = ["dim_name", "natural_key"]
    existing_df = (
        union_dimension_histories(Warehouse(warehouse.spark, root), LEAF_DIMENSIONS)
        .select(*member_keys)
        .distinct()
    )
    candidates_df = (
        warehouse.read("new_members")
        .unionByName(mentions)
        .groupBy(*member_keys)
        .agg(
            F.min("first_load_date").alias("first_load_date"),
            F.max("last_load_date").alias("last_load_date"),
            *sum_columns("source_rows"),
        )
    )
    warehouse.replace(
        "new_members", candidates_df.join(existing_df, member_keys, "anti")
    )


def _update_daily_steps(warehouse: Warehouse, logged: DataFrame) -> None:
    run_day = F.date_from_unix_date(
        F.floor(F.unix_seconds("started_at") / SECONDS_PER_DAY).cast("int")
    )
    failures = (F.col("status") == FAILED).cast("int")
    attempts_df = logged.select(
        run_day, "step_name", F.lit(1), failures, "elapsed_s", "elapsed_s"
    )
    grouped = (
        warehouse.read("daily_steps").union(attempts_df).groupBy("run_day", "step_name")
    )
    metrics_df = grouped.agg(
        *sum_columns("attempts", "failures"),
        (F.sum(F.col("mean_elapsed_s") * F.col("attempts")) / F.sum("attempts")).alias(
            "mean_elapsed_s"
        ),
        F.max("max_elapsed_s").alias("max_elapsed_s"),
    )
    warehouse.replace("daily_steps", metrics_df)
