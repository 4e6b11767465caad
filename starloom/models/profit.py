"""Predict order line profit as sales * (product margin + slope * discount).

The slope is a weighted least-squares fit within products. Margins of products with few sales are shrunk towards
the subcategory margin, which is in turn shrunk towards the overall margin. The sufficient statistics are all
sums, so training takes one pass over the facts.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.rows import sum_or_zero, sum_columns
from starloom.models.holdout import DEFAULT_HOLDOUT_YEAR, ordered_before
from starloom.operators.joins import lookup
from starloom.sources.scratch import ScratchSpace
from starloom.sources.warehouse import Warehouse
from starloom.star import PRODUCT, SUBCATEGORY, join_dimensions

# Weight of the parent level's margin, as a pseudo-count of order lines.
PRIOR_LINES = 2
# L2 penalty that keeps the slope near 0 when discounts hardly vary.
RIDGE = 1e-6

_SUM_COLUMNS = ("lines", "weight", "weighted_x", "weighted_y")


def predict_line_profit(
    spark: SparkSession, root: str, year: int = DEFAULT_HOLDOUT_YEAR
) -> DataFrame:
    """Return actual and predicted profit for every fact from `year` onwards, trained on earlier facts."""
    warehouse = Warehouse(spark, root)
    facts = warehouse.read("fact_sales")
    margins, overall_margin, slope = _fit_margin_model(
        facts.where(ordered_before(year)), warehouse
    )
    margin = F.coalesce("margin", F.lit(overall_margin)) + slope * F.col("discount")
    return lookup(facts.where(~ordered_before(year)), margins, PRODUCT.key).select(
        "row_id", "sales", "profit", (F.col("sales") * margin).alias("predicted_profit")
    )


def _fit_margin_model(
    facts: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, float, float]:
    """Return the pre-discount margin per product version, the overall pre-discount margin and the discount slope."""
    weight = F.abs("sales")
    x = F.col("discount")
    y = F.col("profit") / F.col("sales")
    terms = {
        "lines": F.lit(1),
        "weight": weight,
        "weighted_x": weight * x,
        "weighted_y": weight * y,
        "weighted_xx": weight * x * x,
        "weighted_xy": weight * x * y,
    }
    is_valid = (weight > 0) & x.between(0, 1) & (weight + F.abs("profit") < math.inf)
    version_sums = (
        facts.where(is_valid)
        .withColumns(terms)
        .groupBy(PRODUCT.key)
        .agg(*sum_columns(*terms))
    )
    stored = ScratchSpace(warehouse.spark).write(
        join_dimensions(version_sums, warehouse, PRODUCT, SUBCATEGORY).drop(
            "product_name"
        ),
        {
            "variance": sum_or_zero(
                F.expr("weighted_xx - weighted_x * weighted_x / weight")
            ),
            "covariance": sum_or_zero(
                F.expr("weighted_xy - weighted_x * weighted_y / weight")
            ),
            **{name: sum_or_zero(name) for name in _SUM_COLUMNS},
        },
    )
    totals = stored.figures
    total_weight = totals["weight"] or 1.0
    slope = totals["covariance"] / (totals["variance"] + RIDGE * total_weight)
    overall_margin = (
        totals["weighted_y"] - slope * totals["weighted_x"]
    ) / total_weight

    margins = join_dimensions(PRODUCT.versions(warehouse), warehouse, SUBCATEGORY)
    margins = margins.withColumn("margin", F.lit(overall_margin))
    for level in ("subcategory_name", "product_id"):
        level_sums = (
            stored.read(warehouse.spark).groupBy(level).agg(*sum_columns(*_SUM_COLUMNS))
        )
        margins = (
            lookup(margins, level_sums, level)
            .withColumn("margin", _smoothed_margin(slope))
            .drop(*_SUM_COLUMNS)
        )
    return margins.select(PRODUCT.key, "margin"), overall_margin, slope


def _smoothed_margin(slope: float) -> Column:
    raw_margin = (F.col("weighted_y") - slope * F.col("weighted_x")) / F.col("weight")
    blend_weight = F.col("lines") / (F.col("lines") + PRIOR_LINES)
    return F.col("margin") + F.coalesce(
        blend_weight * (raw_margin - F.col("margin")), F.lit(0.0)
    )
