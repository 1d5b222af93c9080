"""Predict delivery delays from features available at order time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.classifier import Classifier
from aislewise.plans.supply.curation import is_delayed
from aislewise.plans.supply.demand import lookback_start_date


def fit_delay_model(orders: DataFrame) -> Classifier:
    """Fit a delay classifier on cleaned orders with known delivery times.

    Warehouse, region and route are separate features, so rare routes fall back on the warehouse
    and region effects. Order quantity is bucketed by log2. Product and weekday are excluded: they
    multiply the feature combinations and did not improve predictions on later orders.
    """
    features = {
        "warehouse": F.col("warehouse"),
        "region": F.col("region"),
        "route": F.concat_ws(" > ", "warehouse", "region"),
        "size": F.floor(F.log2(F.greatest("order_qty", F.lit(1)))),
    }
    return Classifier.fit(
        orders, features, is_delayed(), classes=2, penalty=2.0, slots=1 << 14
    )


def with_delay_probability(orders: DataFrame, model: Classifier) -> DataFrame:
    """Add each cleaned order's ``probability`` of being delayed."""
    return model.with_probabilities(orders).select(
        *orders.columns, F.col("probabilities")[1].alias("probability")
    )


def backtest_delay_model(orders: DataFrame, holdout_days: int = 56) -> DataFrame:
    """Train on orders before the holdout period, and return holdout predictions with actuals."""
    labelled = orders.filter(
        F.col("order_date").isNotNull() & (F.col("delivery_time_days") > 0)
    )
    is_holdout = F.col("order_date") >= lookback_start_date(labelled, holdout_days)
    holdout = labelled.filter(is_holdout).select(
        "order_id",
        "warehouse",
        "region",
        "product",
        "order_qty",
        "order_date",
        is_delayed().alias("delayed"),
    )
    return with_delay_probability(
        holdout, fit_delay_model(labelled.filter(~is_holdout))
    )
