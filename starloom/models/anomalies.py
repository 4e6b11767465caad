"""Detect anomalies in pending batches by comparing them with the stored facts before the merge.

Every check produces a `score` in standard deviations, positive when the value is above the baseline:

- batch_figure: a batch-level metric, such as margin, compared with the monthly history. Volume is compared
  with the feed's batches instead, once there are enough of them.
- missing_values, unreadable_values: a column's null or parse error rate, if it exceeds the feed's baseline rate.
- product_mix, postal_code_mix: a member's order count compared with its historical share. Includes new and
  absent members.
- unit_price: a line's unit price compared with the product's baseline price. The subject is the row id.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.dates import year_month_from_key
from starloom.functions.rows import (
    named,
    explode_records,
    record,
    sum_or_zero,
    sum_columns,
    union_all,
)
from starloom.functions.text import trim_columns
from starloom.operators.joins import lookup
from starloom.schema import LANDING_COLUMNS, MEASURES
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.staging.sales import parsed_column, parse_error_flags, with_parsed_columns
from starloom.star import CITY, PRODUCT, read_facts_with_dimensions

# Minimum number of stored months, batches or priced lines per product needed for a baseline.
MIN_HISTORY = 3
# Standard deviation floors, relative to the baseline, so that a constant history still allows some variation.
MIN_FIGURE_SPREAD = 0.02
MIN_VOLUME_SPREAD = 0.05
MIN_PRICE_SPREAD = 0.08
# Cap on the baseline rate of invalid values, and floor on its standard deviation.
MAX_USUAL_FAULTS, MIN_FAULT_SPREAD = 0.05, 0.01


def detect_batch_anomalies(
    spark: SparkSession, root: str, threshold: float = 5.0
) -> DataFrame:
    """Return the anomalies in each feed batch whose absolute score is at least `threshold`."""
    warehouse = Warehouse(spark, root)
    id_columns = trim_columns("row_id", "order_id", "product_id", "postal_code")
    feed = with_parsed_columns(warehouse.read("sales_feed"))
    incoming = materialize(
        feed.select(
            "load_date",
            *id_columns,
            *(parsed_column(name).alias(name) for name in MEASURES)
        )
    )
    check_results = [
        _check_invalid_values(feed),
        _check_batch_metrics(warehouse.read("fact_sales"), incoming),
        _mix(
            materialize(
                _count_orders_per_member(
                    read_facts_with_dimensions(warehouse, PRODUCT, CITY), incoming
                )
            )
        ),
        _check_unit_prices(read_facts_with_dimensions(warehouse, PRODUCT), incoming),
    ]
    return union_all(check_results).where(F.abs("score") >= threshold).distinct()


def _build_anomaly_columns(
    check: Column | str,
    subject: Column,
    observed: Column,
    expected: Column,
    score: Column,
) -> list[Column]:
    values = {"observed": observed.cast("double"), "expected": expected, "score": score}
    return named(
        {
            "load_date": F.col("load_date"),
            "check_name": check,
            "subject": subject,
            **values,
        }
    )


def _check_invalid_values(feed: DataFrame) -> DataFrame:
    conditions = {("missing_values", name): F.isnull(name) for name in LANDING_COLUMNS}
    conditions |= {
        ("unreadable_values", name): condition
        for name, condition in parse_error_flags().items()
    }
    invalid_rates = explode_records(
        record(
            check=check,
            column=name,
            share=F.avg(condition.cast("int")),
            lines=F.count("*"),
        )
        for (check, name), condition in conditions.items()
    )
    rate = F.col("share")
    baseline = F.least(
        F.median(rate).over(Window.partitionBy("check", "column")),
        F.lit(MAX_USUAL_FAULTS),
    )
    stddev = F.greatest(
        F.sqrt(MAX_USUAL_FAULTS / F.col("lines")), F.lit(MIN_FAULT_SPREAD)
    )
    anomaly_columns = _build_anomaly_columns(
        F.col("check"), F.col("column"), rate, baseline, (rate - baseline) / stddev
    )
    return (
        feed.groupBy("load_date")
        .agg(invalid_rates)
        .select(*anomaly_columns)
        .where("score > 0")
    )


def _check_batch_metrics(facts: DataFrame, incoming: DataFrame) -> DataFrame:
    has_profit_and_sales = F.isnotnull("profit") & F.isnotnull("sales")
    metrics = {
        "order_lines": F.count("*").cast("double"),
        "units_per_line": F.avg(F.abs("quantity")),
        "sales_per_line": F.avg(F.abs("sales")),
        "mean_discount": F.avg("discount"),
        "return_share": F.avg((F.col("quantity") < 0).cast("int")),
        "margin": F.try_divide(
            *(
                F.sum(F.when(has_profit_and_sales, F.col(name)))
                for name in ("profit", "sales")
            )
        ),
    }

    def aggregate_metrics(df: DataFrame, period_col: str) -> DataFrame:
        aggregated = df.groupBy(period_col).agg(
            F.count("*").alias("lines"), *named(metrics)
        )
        return aggregated.unpivot(
            [period_col, "lines"], list(metrics), "figure", "value"
        )

    monthly_metrics = aggregate_metrics(
        facts.withColumn("month", year_month_from_key("order_date_key")), "month"
    )
    baseline = monthly_metrics.groupBy("figure").agg(
        F.avg("value").alias("mean"),
        F.stddev("value").alias("spread"),
        F.avg("lines").alias("usual_lines"),
        F.count("value").alias("months"),
    )
    value = F.col("value")
    mean = F.col("mean")
    is_volume = F.col("figure") == "order_lines"
    metric_window = Window.partitionBy("figure")
    use_feed_baseline = is_volume & (F.count("*").over(metric_window) >= MIN_HISTORY)
    # The median absolute deviation (MAD) is about two thirds of a standard deviation.
    feed_stddev = F.greatest(
        1.5 * F.median(F.abs(value - mean)).over(metric_window),
        mean * MIN_VOLUME_SPREAD,
        F.sqrt(mean),
    )
    joined = (
        aggregate_metrics(incoming, "load_date")
        .join(baseline.where(F.col("months") >= MIN_HISTORY), "figure", "left")
        .withColumn(
            "mean",
            F.when(use_feed_baseline, F.median(value).over(metric_window)).otherwise(
                mean
            ),
        )
        .withColumn(
            "spread", F.when(use_feed_baseline, feed_stddev).otherwise(F.col("spread"))
        )
    )
    # Averages have higher sampling variance when a batch is smaller than a typical month.
    variance_scale = F.when(~is_volume, F.col("usual_lines") / F.col("lines"))
    stddev = F.greatest("spread", F.abs(mean) * MIN_FIGURE_SPREAD, F.lit(0.001))
    score = (value - mean) / stddev / F.sqrt(F.greatest(variance_scale, F.lit(1)))
    return joined.select(
        *_build_anomaly_columns("batch_figure", F.col("figure"), value, mean, score)
    )


def _count_orders_per_member(facts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Count distinct `orders` for each product and each postal code per `load_date` (null for stored facts)."""
    columns = ("order_id", F.col("product_id").alias("product"), "postal_code")
    return (
        facts.select(*columns)
        .unionByName(incoming.select(*columns, "load_date"), allowMissingColumns=True)
        .unpivot(["load_date", "order_id"], None, "kind", "member")
        .dropna(subset="member")
        .groupBy("kind", "member", "load_date")
        .agg(F.count_distinct("order_id").alias("orders"))
    )


def _mix(order_counts: DataFrame) -> DataFrame:
    """Score each batch's product and postal code distribution against the stored facts.

    A square-root transform stabilises the variance of the counts across rare and common members.
    Batch counts are collected into maps keyed by load date, so that absent members count as 0.
    """
    is_stored = F.col("load_date").isNull()
    stored_orders = sum_or_zero(F.when(is_stored, F.col("orders")))
    orders_by_batch = F.map_from_entries(
        F.collect_list(F.when(~is_stored, F.struct("load_date", "orders")))
    )
    members = order_counts.groupBy("kind", "member").agg(
        stored_orders.alias("before"), orders_by_batch.alias("by_batch")
    )
    totals = (
        order_counts.groupBy("kind", "load_date")
        .agg(*sum_columns("orders"))
        .groupBy("kind")
        .agg(
            stored_orders.alias("all_before"),
            F.explode(orders_by_batch).alias("load_date", "all_now"),
        )
    )
    observed = F.coalesce(F.col("by_batch")[F.col("load_date")], F.lit(0))
    scale = F.col("all_now") / F.col("all_before")
    expected = F.col("before") * scale
    score = 2 * (F.sqrt(observed) - F.sqrt(expected)) / F.sqrt(1 + scale)
    joined = lookup(members, totals.where("all_before > 0"), "kind", "inner")
    return joined.select(
        *_build_anomaly_columns(
            F.concat("kind", F.lit("_mix")), F.col("member"), observed, expected, score
        )
    )


def _check_unit_prices(facts: DataFrame, incoming: DataFrame) -> DataFrame:
    """Score unit prices on a log scale, flooring them at 1% of the baseline to handle non-positive prices."""
    unit_price = F.try_divide("sales", "quantity")
    price_stats = facts.groupBy("product_id").agg(
        F.exp(F.avg(F.ln(unit_price))).alias("usual_price"),
        F.stddev(F.ln(unit_price)).alias("spread"),
        F.count(F.ln(unit_price)).alias("priced_lines"),
    )
    ratio = F.greatest(unit_price / F.col("usual_price"), F.lit(0.01))
    score = F.ln(ratio) / F.greatest("spread", F.lit(MIN_PRICE_SPREAD))
    baseline = price_stats.where(F.col("priced_lines") >= MIN_HISTORY)
    joined = lookup(
        incoming.where(unit_price.isNotNull()), baseline, "product_id", "inner"
    )
    return joined.select(
        *_build_anomaly_columns(
            "unit_price", F.col("row_id"), unit_price, F.col("usual_price"), score
        )
    )
