"""Column definitions for the three CSV feeds."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Feed:
    """A feed's name and its columns in the expected file order. All values are strings."""

    name: str
    columns: tuple[str, ...]


ORDERS = Feed(
    "orders",
    (
        "order_id",
        "warehouse",
        "region",
        "product",
        "order_qty",
        "order_date",
        "delivery_date",
        "delivery_time_days",
        "status",
    ),
)

INVENTORY = Feed(
    "inventory",
    (
        "inventory_id",
        "warehouse",
        "product",
        "stock_level",
        "reorder_level",
        "supplier",
        "last_updated",
        "transport_cost",
    ),
)

SURVEY = Feed(
    "survey",
    (
        "purchase_frequency",
        "browsing_frequency",
        "cart_completion_frequency",
        "cart_abandonment_factors",
        "customer_reviews_importance",
        "personalized_recommendation_frequency",
        "recommendation_helpfulness",
        "shopping_satisfaction",
        "rating_accuracy",
    ),
)

RATINGS = ("customer_reviews_importance", "rating_accuracy", "shopping_satisfaction")

FEEDS = (ORDERS, INVENTORY, SURVEY)
