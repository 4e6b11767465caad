"""Order fulfilment reports. Only facts whose order and ship dates are both in the calendar are included.

Facts are pre-aggregated by order and ship date, so the calendar size bounds every downstream window.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.rows import explode_records, record, sum_or_zero, sum_columns
from starloom.sources.warehouse import Warehouse
from starloom.star import SHIP_MODE, get_calendar, join_dimensions


def daily_order_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Return daily ordered, shipped and open line counts and rolling 7-day revenue over the facts' date range."""
    warehouse = Warehouse(spark, root)
    line_count = F.col("lines")
    order_date = F.col("ordered")
    ship_date = F.col("shipped")
    backlog_delta = F.when(ship_date > order_date, line_count).otherwise(0)
    events = explode_records(
        [
            record(
                day=order_date,
                ordered_lines=line_count,
                revenue=F.col("revenue"),
                shipped_lines=0,
                opened=backlog_delta,
            ),
            record(
                day=ship_date,
                ordered_lines=0,
                revenue=0.0,
                shipped_lines=line_count,
                opened=-backlog_delta,
            ),
        ]
    )
    daily_totals = (
        _aggregate_by_order_and_ship_date(warehouse)
        .select(events)
        .groupBy(F.col("day").alias("busy_day"))
    )
    daily_totals = daily_totals.agg(
        *sum_columns("ordered_lines", "revenue", "shipped_lines", "opened")
    )
    days = (
        get_calendar(warehouse)
        .days(spark)
        .join(daily_totals, F.expr("full_date = busy_day"), "left")
        .fillna(0)
    )
    date_window = Window.orderBy("full_date")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    report = days.select(
        "full_date",
        "is_weekend",
        "ordered_lines",
        F.col("revenue").alias("ordered_revenue"),
        "shipped_lines",
        F.sum("opened").over(date_window).alias("open_lines"),
        F.sum("revenue").over(date_window.rowsBetween(-6, 0)).alias("revenue_7d"),
        F.col("full_date")
        .between(
            F.min("busy_day").over(full_window), F.max("busy_day").over(full_window)
        )
        .alias("shown"),
    )
    return report.where("shown").drop("shown")


def shipping_delay_by_mode(spark: SparkSession, root: str) -> DataFrame:
    """Compute the mean, exact median, 95th percentile and maximum days to ship per order year and ship mode.

    Lines shipped before their order date are counted separately and excluded from the delay statistics.
    """
    warehouse = Warehouse(spark, root)
    line_count, delay = F.col("lines"), F.col("delay")
    days_to_ship = F.datediff("shipped", "ordered")
    valid_count = F.when(delay.isNotNull(), line_count)
    window = Window.partitionBy("order_year", "ship_mode")
    histogram = (
        join_dimensions(
            _aggregate_by_order_and_ship_date(warehouse, SHIP_MODE.key),
            warehouse,
            SHIP_MODE,
        )
        .groupBy(
            F.year("ordered").alias("order_year"),
            F.col("ship_mode_name").alias("ship_mode"),
            F.when(days_to_ship >= 0, days_to_ship).alias("delay"),
        )
        .agg(*sum_columns("lines"))
        .withColumns(
            {
                "reached": F.sum(valid_count).over(window.orderBy(delay)),
                "all": F.sum(valid_count).over(window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(F.col("reached") * 100 >= F.col("all") * percent, delay))

    return histogram.groupBy("order_year", "ship_mode").agg(
        F.sum(line_count).alias("fact_rows"),
        sum_or_zero(F.when(delay.isNull(), line_count)).alias("early_rows"),
        (F.sum(delay * line_count) / F.sum(valid_count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max(delay).alias("max_days"),
    )


def _aggregate_by_order_and_ship_date(
    warehouse: Warehouse, *group_cols: str
) -> DataFrame:
    """Aggregate line count and revenue by order date (`ordered`), ship date (`shipped`) and `group_cols`."""
    calendar = get_calendar(warehouse)
    return (
        warehouse.read("fact_sales")
        .groupBy("order_date_key", "ship_date_key", *group_cols)
        .agg(F.count("*").alias("lines"), *sum_columns("revenue"))
        .withColumns(
            {
                "ordered": calendar.day_of("order_date_key"),
                "shipped": calendar.day_of("ship_date_key"),
            }
        )
        .dropna(subset=["ordered", "shipped"])
    )
