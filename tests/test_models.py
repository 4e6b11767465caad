"""Test model accuracy on holdout data and robustness to malformed or empty input."""

from collections import Counter, defaultdict
from datetime import date
from random import Random

import numpy as np
import pytest

from starloom import models
from starloom.models import sql
from starloom.models.demand import forecast_year
from starloom.models.holdout import ordered_before
from starloom.models.subcategories import predict_subcategories
from starloom.models.suggestions import PRIOR_PURCHASES, suggest
from starloom.sources.warehouse import Warehouse
from starloom.star import CUSTOMER, PRODUCT, read_facts_with_dimensions
from tests.messy import generate_messy_tables
from tests.tables import (
    OPEN_VALIDITY,
    SAMPLE_STAR_TABLES,
    assert_same_rows,
    fact,
    read_table,
    run_sql,
    make_sale,
    tuples,
    write_tables,
)


def read_purchases(root, holdout_flags=(False, True)):
    purchases = defaultdict(set)
    for customer_id, product_id, is_holdout in tuples(run_sql(root, sql.PURCHASES)):
        if is_holdout in holdout_flags:
            purchases[customer_id].add(product_id)
    return purchases


@pytest.mark.parametrize("name", models.__all__)
def test_results_are_finite(spark, root, empty, name):
    result = getattr(models, name)(spark, root).toArrow().to_pandas()
    assert result.empty == (root == empty)
    assert not result.isna().any(axis=None)
    assert np.isfinite(result.select_dtypes("number")).all(axis=None)


@pytest.mark.parametrize(
    ("job", "outcome"),
    [
        (models.predict_line_profit, "profit"),
        (models.forecast_category_demand, "actual_quantity"),
        (models.predict_customer_lapse, "lapsed"),
    ],
)
def test_holdout_facts_do_not_leak_into_training(spark, messy, tmp_path, job, outcome):
    tables = generate_messy_tables(seed=1)
    facts = [dict(zip(fact(), row, strict=True)) for row in tables["fact_sales"]]
    overrides = {"profit": 1e6, "quantity": 1000, "order_date_key": 20260101}
    tables["fact_sales"] = [
        row | overrides if row["order_date_key"] >= 20240101 else row for row in facts
    ]
    assert_same_rows(
        job(spark, write_tables(tmp_path, **tables)).drop(outcome),
        job(spark, messy).drop(outcome),
    )


def test_profit_mae_is_at_most_half_of_flat_margin_baseline(spark, sample):
    [(margin,)] = tuples(run_sql(sample, sql.FLAT_MARGIN))
    result = models.predict_line_profit(spark, sample)
    assert_same_rows(
        result.drop("predicted_profit"), run_sql(sample, sql.HELD_OUT_LINES)
    )
    predictions = result.toPandas()
    baseline_mae = (predictions.profit - predictions.sales * margin).abs().mean()
    assert (
        predictions.profit - predictions.predicted_profit
    ).abs().mean() <= 0.5 * baseline_mae


def test_subcategory_accuracy_on_new_products(spark, large_sample):
    labels = {
        row[:2]: row[2]
        for row in tuples(
            run_sql(large_sample, sql.DELIVERED_SUBCATEGORIES_OF_NEW_PRODUCTS)
        )
    }
    predictions = tuples(models.classify_product_subcategory(spark, large_sample))
    assert_same_rows([row[:2] for row in predictions], labels)
    is_correct = [row[2] in labels[row[:2]] for row in predictions if labels[row[:2]]]
    assert np.mean(is_correct) >= 0.7


def test_customer_clusters_have_low_inertia(spark, sample):
    customers = models.cluster_customers(spark, sample)
    assert_same_rows(
        customers.drop("cluster_id"), run_sql(sample, sql.CUSTOMER_BEHAVIOUR)
    )
    pdf = customers.toPandas()
    features = np.log1p(
        pdf[["orders", "idle_days", "revenue"]].clip(lower=0).to_numpy()
    )
    features = (features - features.mean(0)) / features.std(0)
    centroids = np.array([features[pdf.cluster_id == n].mean(0) for n in range(5)])
    squared_distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster_id].sum()
        <= 0.4 * (features**2).sum()
    )
    assert (squared_distances.argmin(1) == pdf.cluster_id).mean() >= 0.95


def test_forecast_outperforms_prior_year_average(spark, large_sample):
    result = models.forecast_category_demand(spark, large_sample).toArrow()
    baseline = run_sql(large_sample, sql.DEMAND_AND_LAST_YEARS_AVERAGE)
    assert_same_rows(
        result.drop_columns("forecast_quantity"),
        baseline.drop_columns("forecast_quantity"),
    )
    error, baseline_error = (
        sum(abs(row[2] - row[3]) for row in tuples(table))
        for table in (result, baseline)
    )
    assert error <= 0.8 * baseline_error


def test_lapse_scores_meet_auc_threshold(spark, sample):
    result = models.predict_customer_lapse(spark, sample)
    assert_same_rows(result.drop("lapse_score"), run_sql(sample, sql.LAPSED_CUSTOMERS))
    pdf = result.toPandas()
    score_diffs = np.subtract.outer(
        *(pdf.lapse_score[mask].to_numpy() for mask in (pdf.lapsed, ~pdf.lapsed))
    )
    assert pdf.lapse_score.between(0, 1).all()
    assert (np.sign(score_diffs).mean() + 1) / 2 >= 0.7


def test_recommendations_match_brute_force_scoring(spark, root):
    purchases = read_purchases(root)
    subcategories = dict(tuples(run_sql(root, sql.PRODUCTS_ON_OFFER)))
    weights = Counter(
        product
        for ids in (*purchases.values(), subcategories)
        for product in ids
        if product in subcategories
    )
    subcategory_weights = Counter(
        subcategories[product] for product in weights.elements()
    )
    total_weight = weights.total()
    recommendations = defaultdict(list)
    for customer_id, _, product_id, score in sorted(
        tuples(models.recommend_products(spark, root))
    ):
        recommendations[customer_id].append((product_id, score))

    for customer_id in {row["customer_id"] for row in read_table(root, "dim_customer")}:
        purchase_counts = Counter(
            subcategories[product]
            for product in purchases[customer_id]
            if product in subcategories
        )
        probabilities = {
            product: weights[product]
            * (
                purchase_counts[subcategory] / subcategory_weights[subcategory]
                + PRIOR_PURCHASES / total_weight
            )
            / (purchase_counts.total() + PRIOR_PURCHASES)
            for product, subcategory in subcategories.items()
            if product not in purchases[customer_id]
        }
        expected_scores = pytest.approx(
            sorted(probabilities.values(), reverse=True)[:5]
        )
        assert [score for _, score in recommendations[customer_id]] == expected_scores
        assert [
            probabilities[product] for product, _ in recommendations[customer_id]
        ] == expected_scores


def test_recommendations_outperform_best_sellers_on_holdout_year(spark, large_sample):
    warehouse = Warehouse(spark, large_sample)
    train_df = read_facts_with_dimensions(
        warehouse, CUSTOMER, PRODUCT, how="inner"
    ).where(ordered_before(2024))
    products = PRODUCT.newest(warehouse, subcategory_key="subcategory_key")
    history = read_purchases(large_sample, [False])
    holdout = read_purchases(large_sample, [True])
    hits = {
        row[0]
        for row in tuples(suggest(train_df, train_df, products, 5))
        if row[2] in holdout[row[0]]
    }

    ranking = [
        product
        for product, _ in Counter(
            p for purchased in history.values() for p in purchased
        ).most_common()
    ]
    best_sellers = {
        customer: [p for p in ranking if p not in purchased][:5]
        for customer, purchased in history.items()
    }
    assert len(hits) > sum(
        not holdout[customer].isdisjoint(top_five)
        for customer, top_five in best_sellers.items()
    )


def test_detects_injected_anomalies_without_flagging_normal_batch(spark, tmp_path):
    rng = Random(5)
    normal_date = date(2025, 8, 1)
    anomalous_date = date(2025, 9, 1)

    def generate_order_lines(prefix, count, products):
        return [(f"{prefix}-{n}", rng.choice(products)) for n in range(count)]

    facts = [
        fact(
            row_id=line_id,
            order_id=line_id,
            product_key=product,
            order_date_key=20240001 + month * 100,
        )
        for month in range(1, 13)
        for line_id, product in generate_order_lines(month, 200 + month, [1, 2, 3, 4])
    ]
    feed = [
        make_sale(
            load_date=load_date,
            row_id=line_id,
            order_id=line_id,
            product_id=f"P-{product}",
        )
        for load_date, count, products in (
            (normal_date, 205, [1, 2, 3, 4]),
            (anomalous_date, 400, [1, 2, 3, 9]),
        )
        for line_id, product in generate_order_lines(load_date, count, products)
    ]
    feed.append(make_sale(load_date=anomalous_date, row_id="typo", sales="10"))
    products = [(n, f"P-{n}", "Pot", 1, *OPEN_VALIDITY) for n in range(1, 5)]
    root = write_tables(
        tmp_path,
        **SAMPLE_STAR_TABLES | {"dim_product": products},
        fact_sales=facts,
        sales_feed=feed,
    )

    anomalies = models.detect_batch_anomalies(spark, root).selectExpr(
        "load_date", "check_name", "subject", "score > 0"
    )
    expected = [
        ("batch_figure", "order_lines", True),
        ("product_mix", "P-4", False),
        ("product_mix", "P-9", True),
        ("unit_price", "typo", False),
    ]
    assert_same_rows(anomalies, [(anomalous_date, *anomaly) for anomaly in expected])


def test_flags_only_corrupted_batches_with_matching_check(spark, tmp_path):
    faults = {
        ("unreadable_values", "sales"): {"sales": "$100"},
        ("missing_values", "segment"): {"segment": None},
        ("batch_figure", "mean_discount"): {"discount": "0.5"},
        ("batch_figure", "margin"): {"profit": "-10"},
        ("postal_code_mix", "999"): {"postal_code": "999"},
        ("batch_figure", "order_lines"): None,
    }
    batches = {
        date(2025, month, 1): overrides
        for month, overrides in enumerate([*faults.values(), {}, {}], 1)
    }
    feed = [
        make_sale(
            load_date=load_date,
            order_id=str(n),
            **(overrides or {}) if n % 4 == 0 else {},
        )
        for load_date, overrides in batches.items()
        for n in range(200 if overrides is None else 400 + load_date.month)
    ]
    facts = [
        fact(order_id=f"{m}-{n}", order_date_key=20240001 + m * 100)
        for m in range(1, 13)
        for n in range(50)
    ]
    anomalies = models.detect_batch_anomalies(
        spark,
        write_tables(tmp_path, **SAMPLE_STAR_TABLES, fact_sales=facts, sales_feed=feed),
    )
    expected = [
        (load_date, *anomaly)
        for load_date, anomaly in zip(batches, faults, strict=False)
    ]
    assert_same_rows(anomalies.select("load_date", "check_name", "subject"), expected)


def test_forecast_uses_full_history_and_is_robust_to_date_outlier(spark):
    def forecast_total(**overrides):
        quantities = {
            year * 100 + month: 100
            for year in range(2014, 2024)
            for month in range(1, 13)
        }
        rows = [
            ("Garden", *row) for row in (quantities | dict(overrides.values())).items()
        ]
        monthly_df = spark.createDataFrame(
            rows, "category_name string, order_month int, quantity long"
        )
        return forecast_year(monthly_df, 2024).toPandas().forecast_quantity.sum()

    assert forecast_total() == pytest.approx(1200)
    assert abs(forecast_total(boom=(201401, 1000)) - 1200) > 10
    assert forecast_total(misdated=(190001, 1)) == pytest.approx(1200, abs=0.01)


def test_rarest_token_in_large_vocabulary_determines_label(spark):
    token_expr = "translate(CAST(id DIV 2 AS STRING), '0123456789', 'abcdefghij')"
    common_df = spark.range(120_000).selectExpr(
        f"concat('x', {token_expr}) AS product_name", "'Pots' AS subcategory_name"
    )
    train_df = common_df.union(common_df.selectExpr("product_name", "'Pans'")).union(
        spark.sql("VALUES ('Wok', 'Pans')")
    )
    train_df = train_df.union(spark.sql("VALUES ('Urn', 'Pots')"))
    products = spark.createDataFrame(
        [("xb wok 2",), ("xb urn 2",)], "product_name string"
    )
    assert_same_rows(
        predict_subcategories(train_df, products),
        [("xb wok 2", "Pans"), ("xb urn 2", "Pots")],
    )
