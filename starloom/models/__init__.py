"""Models trained on warehouse data for prediction, clustering, recommendation and anomaly detection."""

from starloom.models.anomalies import detect_batch_anomalies
from starloom.models.demand import forecast_category_demand
from starloom.models.lapse import predict_customer_lapse
from starloom.models.profit import predict_line_profit
from starloom.models.segments import cluster_customers
from starloom.models.subcategories import classify_product_subcategory
from starloom.models.suggestions import recommend_products

__all__ = [
    "classify_product_subcategory",
    "cluster_customers",
    "detect_batch_anomalies",
    "forecast_category_demand",
    "predict_customer_lapse",
    "predict_line_profit",
    "recommend_products",
]
