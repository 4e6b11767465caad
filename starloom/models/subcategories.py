"""Predict a product's subcategory from the words in its name using naive Bayes.

The model is a table with one row per word. Scoring is a join against it, so it scales to any vocabulary size.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.rows import record
from starloom.functions.text import trim_columns
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize
from starloom.sources.warehouse import Warehouse
from starloom.star import PRODUCT, SUBCATEGORY, join_dimensions

SMOOTHING = 0.1

# Token added to every name. It carries the class priors and makes every subcategory a candidate.
_WILDCARD = ""


def classify_product_subcategory(spark: SparkSession, root: str) -> DataFrame:
    """Predict a subcategory for each landed product with no stored version, trained on current products."""
    warehouse = Warehouse(spark, root)
    landed_products = (
        warehouse.read("raw_sales")
        .select(*trim_columns("product_id", "product_name"))
        .dropna()
        .distinct()
    )
    new_products = lookup(
        landed_products,
        PRODUCT.versions(warehouse).select("product_id").distinct(),
        "product_id",
        "anti",
    )
    return predict_subcategories(
        join_dimensions(
            PRODUCT.current(warehouse), warehouse, SUBCATEGORY, how="inner"
        ),
        materialize(new_products),
    )


def predict_subcategories(training_data: DataFrame, products: DataFrame) -> DataFrame:
    """Add `predicted_subcategory`: the most likely `subcategory_name`, or null if `training_data` is empty."""
    words = (
        products.select("product_name")
        .distinct()
        .withColumn("word", _explode_distinct_words())
    )
    matched_words = lookup(
        words, _compute_word_log_likelihoods(training_data), "word", "inner"
    )
    matched_words = matched_words.withColumn(
        "known_words", F.count("*").over(Window.partitionBy("product_name"))
    )
    score = F.round(F.sum("gain") + F.max("known_words") * F.max("unseen"), 9)
    predictions = (
        matched_words.select("product_name", "known_words", F.inline("evidence"))
        .groupBy("product_name", "label")
        .agg(score.alias("score"))
        .groupBy("product_name")
        .agg(F.max(F.struct("score", "label"))["label"].alias("predicted_subcategory"))
    )
    return lookup(products, predictions, "product_name")


def _compute_word_log_likelihoods(training_data: DataFrame) -> DataFrame:
    """For each word's labels, compute the log-probability of an `unseen` word and this word's `gain` over it."""
    counts = training_data.select(
        F.col("subcategory_name").alias("label"),
        _explode_distinct_words().alias("word"),
    )
    counts = materialize(
        counts.groupBy("label", "word").agg(F.count("*").alias("names"))
    )
    vocab_size = counts.select("word").distinct().count()
    labels = counts.groupBy("label").agg(
        F.log(SMOOTHING / (F.sum("names") + SMOOTHING * vocab_size)).alias("unseen")
    )
    gain = F.log1p(F.col("names") / SMOOTHING) + F.when(
        F.col("word") == _WILDCARD, F.log("names")
    ).otherwise(0)
    label_stats = record(label=F.col("label"), unseen=F.col("unseen"), gain=gain)
    return (
        lookup(counts, labels, "label", "inner")
        .groupBy("word")
        .agg(F.collect_list(label_stats).alias("evidence"))
    )


def _explode_distinct_words() -> Column:
    """Explode a name into `_WILDCARD` and its distinct words of 2+ letters, which excludes sizes and model codes."""
    words = F.regexp_extract_all(F.lower("product_name"), F.lit(r"\p{L}{2,}"), 0)
    return F.explode(F.array_union(words, F.lit([_WILDCARD])))
