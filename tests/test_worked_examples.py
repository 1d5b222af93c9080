"""Test report queries on small synthetic inputs against hand-computed results."""

import json
from dataclasses import dataclass
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from aislewise.catalog import discover_queries
from aislewise.sources.tables import TABLE_SCHEMAS, table_path
from tests.support.parallel import run_selected_in_parallel
from tests.support.records import message, order, stock_count, update
from tests.support.tables import assert_same_rows, utc

CART = "cart_events"
ORDERS = "supply_orders_raw"
UPDATES = "supply_order_updates"
STOCK = "inventory_raw"
SURVEY = "survey_responses"
NEXT_WAVE = "survey_next_wave"


@dataclass(frozen=True)
class Example:
    tables: dict[str, list[dict]]
    expected: list[tuple]
    columns: str = "*"
    where: str = "true"


def make_cart_messages(count, reason, day_offset=0, publisher=None, **fields):
    """Build `count` identical messages dated `day_offset` days after Monday, 7 October 2024."""
    body = json.dumps({"abandonment_reason": reason, **fields}).encode()
    return [message(0, None, 24 * day_offset, body=body, publisher=publisher)] * count


def ordered(units, order_date=None, days=None, **fields):
    return order(
        "A",
        order_qty=str(units),
        order_date=order_date,
        delivery_time_days=days,
        **fields,
    )


def response(frequency, helpfulness="Yes", satisfaction=None, **fields):
    return {
        "response_id": 0,
        "personalized_recommendation_frequency": frequency,
        "recommendation_helpfulness": helpfulness,
        "shopping_satisfaction": satisfaction,
        **fields,
    }


def make_stratum_responses(purchase_frequency, *answers):
    stratum = {"purchase_frequency": purchase_frequency, "browsing_frequency": "Daily"}
    return [
        response(frequency, "Yes", rating, **stratum) for frequency, rating in answers
    ]


def make_january_timestamp(day):
    return utc(2025, 1, day).replace(tzinfo=None)


STATUS_UPDATES = [
    *[update(1, 1, "A", status="Pending")] * 2,
    update(2, 2, "A", status=" pending"),
    update(4, 3, "A", status="Pending"),
    update(3, 3, "A"),
    update(5, 1, "B", status="Pending"),
    update(6, 2, "B"),
]

EXAMPLES = {
    "top_abandonment_reasons": Example(
        {
            CART: make_cart_messages(2, "z", satisfaction=1)
            + make_cart_messages(1, "z", satisfaction="4")
            + make_cart_messages(1, "z", satisfaction=float("nan"))
            + make_cart_messages(9, None)
            + [make_cart_messages(1, reason)[0] for reason in "kjihgfedcbaZ"]
        },
        [(1, "z", 4, 0.25, 2.0)]
        + [
            (rank, reason, 1, 0.0625, None)
            for rank, reason in enumerate("Zabcdefgh", 2)
        ],
    ),
    "abandonment_daily_trend": Example(
        {
            CART: make_cart_messages(1, "a")
            + make_cart_messages(3, None)
            + make_cart_messages(2, "a", 6)
            + make_cart_messages(4, "a", 7)
        },
        [
            (date(2024, 10, 7), "a", 1, 0.25, 1),
            (date(2024, 10, 7), None, 3, 0.75, 3),
            (date(2024, 10, 13), "a", 2, 1.0, 3),
            (date(2024, 10, 14), "a", 4, 1.0, 6),
        ],
    ),
    "top_reasons_per_publisher": Example(
        {
            CART: [
                make_cart_messages(1, reason, 0, "shop")[0]
                for reason in [*"dcba", None]
            ]
            + make_cart_messages(4, "a")
        },
        [
            ("shop", 1, "a", 1, 0.25, 0.4),
            ("shop", 2, "b", 1, 0.25, 2.0),
            ("shop", 3, "c", 1, 0.25, 2.0),
            (None, 1, "a", 4, 1.0, 1.6),
        ],
    ),
    "abandonment_reason_variants": Example(
        {
            CART: make_cart_messages(2, "café shut")
            + make_cart_messages(2, "Café\t shut ")
            + make_cart_messages(1, "NaN")
            + make_cart_messages(1, " ")
        },
        [("café shut", 4, 2, "Café\t shut ")],
    ),
    "stream_vs_survey_reasons": Example(
        {
            CART: make_cart_messages(1, "both")
            + make_cart_messages(3, "live")
            + make_cart_messages(1, None),
            SURVEY: [
                {"cart_abandonment_factors": reason}
                for reason in ("both", "asked", None)
            ],
        },
        [
            ("both", 1, 1, 0.5, 0.25, 0.5),
            ("asked", 1, 0, 0.5, 0.0, 0.0),
            ("live", 0, 3, 0.0, 0.75, None),
        ],
    ),
    "abandonment_shopper_cube": Example(
        {
            CART: make_cart_messages(
                1, "b", purchase_frequency="Weekly", satisfaction=2
            )
            + make_cart_messages(1, "a", purchase_frequency="Weekly", satisfaction=5)
            + make_cart_messages(3, None)
        },
        [
            (3, "Weekly", None, None, 2, 3.5, "a", 1),
            (3, None, None, None, 3, None, None, 0),
            (7, None, None, None, 5, 3.5, "a", 1),
        ],
        where="rolled_up IN (3, 7)",
    ),
    # Half of the 200 messages have reason "a". Rating 2 has a lift of exactly 1; rating 3 has 0.5% support.
    "abandonment_driver_rules": Example(
        {
            CART: make_cart_messages(2, "a", satisfaction=1)
            + make_cart_messages(10, "a", satisfaction=2)
            + make_cart_messages(10, "b", satisfaction=2)
            + make_cart_messages(1, "b", satisfaction=3)
            + make_cart_messages(88, "a")
            + make_cart_messages(89, "b")
        },
        [(None, None, None, "1", "a", 2, 1.0, 2.0)],
    ),
    # All messages were sent at 00:30, so the first row's 00:29 arrival time is invalid.
    "cart_arrival_lateness": Example(
        {
            "cart_deliveries": [
                message(
                    message_number,
                    "",
                    delivery_id=n,
                    arrived_at=utc(2024, 10, 7, *arrival_time),
                )
                for n, (message_number, *arrival_time) in enumerate(
                    [(2, 0, 29), (1, 0, 59), (2, 1, 0), (1, 5, 0)]
                )
            ]
        },
        [(0, 1, 1, 2, 1, 0.5), (1, 1, 1, 1, 0, 0.0), (5, 1, 0, 0, 0, 0.0)],
    ),
    "product_abc_classes": Example(
        {
            ORDERS: [
                ordered(units, product=product)
                for product, units in zip("bacdef", (40, 40, 15, 4, 1, -9))
            ]
        },
        [
            ("a", 40, 1, 0.4, "A"),
            ("b", 40, 2, 0.8, "A"),
            ("c", 15, 3, 0.95, "B"),
            ("d", 4, 4, 0.99, "C"),
            ("e", 1, 5, 1.0, "C"),
        ],
    ),
    "product_weekly_demand": Example(
        {
            ORDERS: [
                ordered(units, f"2024-1-{day}")
                for units, day in (
                    (5, 1),
                    (-1, 7),
                    (10, 8),
                    (100, 22),
                    (1000, 29),
                    (7, 99),
                )
            ]
        },
        [
            ("P", date(2024, 1, 1), 2, 4, 0, 4),
            ("P", date(2024, 1, 8), 1, 10, 4, 14),
            ("P", date(2024, 1, 22), 1, 100, 0, 114),
            ("P", date(2024, 1, 29), 1, 1000, 100, 1110),
        ],
    ),
    "top_products_per_region": Example(
        {
            ORDERS: [ordered(5, days="6"), ordered(5, days="5"), ordered(0, days="9")]
            + [ordered(1, product=product) for product in "jihgfedcba"]
        },
        [("R", 1, "P", 10, 0.5, 0.5)]
        + [
            ("R", rank, product, 1, 0.05, 0.0)
            for rank, product in enumerate("abcdefghi", 2)
        ],
    ),
    "delivery_performance_rollup": Example(
        {
            ORDERS: [
                ordered(3, "2024-1-31", "8"),
                ordered(-1),
                ordered(4, None, "2", warehouse="X"),
            ]
        },
        [
            (0, "R", "W", date(2024, 1, 1), 1, 3, 1, 1.0, 8.0),
            (0, "R", "W", None, 1, -1, 0, 0.0, None),
            (0, "R", "X", None, 1, 4, 0, 0.0, 2.0),
            (1, "R", "W", None, 2, 2, 1, 0.5, 8.0),
            (1, "R", "X", None, 1, 4, 0, 0.0, 2.0),
            (2, "R", None, None, 3, 6, 1, 1 / 3, 5.0),
            (3, None, None, None, 3, 6, 1, 1 / 3, 5.0),
        ],
    ),
    "delivery_time_percentiles": Example(
        {ORDERS: [ordered(1, days=str(days)) for days in range(-1, 11)]},
        [("W", "R", 10, 5, 9, 10, 10)],
    ),
    "warehouse_orders_in_transit": Example(
        {
            ORDERS: [
                ordered(
                    units, f"2024-1-{order_day}", delivery_date=f"2024-1-{delivery_day}"
                )
                for units, order_day, delivery_day in ((2, 1, 3), (5, 3, 9), (7, 4, 4))
            ]
        },
        [
            ("W", date(2024, 1, 1), 1, 0, 1, 2),
            ("W", date(2024, 1, 3), 1, 1, 1, 5),
            ("W", date(2024, 1, 9), 0, 1, 0, 0),
        ],
    ),
    "supplier_scorecard": Example(
        {
            STOCK: [
                stock_count("1", "99", "2023", supplier="gone"),
                stock_count("1", "10", supplier="acme ", transport_cost="3.5"),
                stock_count("2", "-4", supplier="ACME", product="Q"),
                stock_count("3", "0", transport_cost="-1"),
            ]
        },
        [("ACME", 2, 2, 1, 6, 0.5, 3.5, 3.5), (None, 1, 1, 1, 0, 1.0, 0.0, None)],
    ),
    # The eight positive costs have Q1 = 2 and Q3 = 4, so the upper outlier threshold is 10.
    "transport_cost_outliers": Example(
        {
            STOCK: [
                stock_count(str(lot), "1", supplier="S", transport_cost=str(cost))
                for lot, cost in enumerate([0, 1, 2, 3, 3, 3, 4, 10, 10.5])
            ]
        },
        [("8", "S", date(2024, 1, 1), 10.5, 10.0)],
    ),
    "stock_cover": Example(
        {
            ORDERS: [
                ordered(99, "2024-1-1"),
                ordered(14, "2024-1-2"),
                ordered(1, "2024-1-29", product="unstocked"),
            ],
            STOCK: [stock_count("1", "7"), stock_count("2", "-3", product="idle")],
        },
        [
            ("W", "P", 1, 7, 14, 14.0),
            ("W", "unstocked", 0, 0, 1, 0.0),
            ("W", "idle", 1, -3, 0, None),
        ],
    ),
    "reorder_list": Example(
        {
            STOCK: [
                *(
                    stock_count(stock, stock, supplier="S")
                    for stock in ("0", "8", "10", "99")
                ),
                stock_count("unknown supplier", "-2"),
            ]
        },
        [("W", "P", None, 1, 1, 12, 1), ("W", "P", "S", 2, 1, 12, 2)],
    ),
    # Ordering 91 units on one day out of 91 gives daily demand a mean of 1 and a variance of 90.
    "reorder_level_review": Example(
        {
            ORDERS: [
                ordered(91, "2024-6-1", "10"),
                ordered(91, "2024-6-1", warehouse="X"),
            ],
            STOCK: [
                stock_count("1", "5"),
                stock_count("2", "5", product="idle"),
                stock_count("3", "5", warehouse="X"),
                stock_count("4", "5", warehouse="Y"),
            ],
        },
        [
            ("W", "P", 10, 1.0, 10.0, 49.35, 59.35),
            ("W", "idle", 10, 0.0, 10.0, 0.0, 0.0),
            ("X", "P", 10, 1.0, None, None, None),
            ("Y", "P", 10, 0.0, None, 0.0, 0.0),
        ],
    ),
    "stock_transfer_plan": Example(
        {
            STOCK: [
                stock_count("1", "30", warehouse="North\t"),
                stock_count("2", "0", warehouse="North"),
                stock_count("3", "-5", warehouse="South"),
                stock_count("4", "17", warehouse="  "),
                stock_count("5", "8", product=" "),
            ]
        },
        [
            ("P", "North", "South", 10, "transfer"),
            ("P", "", None, 7, "unassignable"),
            (" ", None, "W", 2, "unassignable"),
        ],
    ),
    "supply_feed_quality": Example(
        {
            ORDERS: [
                ordered("1e2", "2024-1-2", "1", delivery_date="2024-1-1"),
                *[order(None)] * 3,
            ],
            STOCK: [
                stock_count("1", "-0.9", transport_cost="NaN"),
                stock_count("2", "-1", "tbd"),
            ],
        },
        [
            ("orders", "bad_qty", 4, 4),
            ("orders", "bad_days", 3, 4),
            ("orders", "bad_date", 3, 4),
            ("orders", "delivered_before_ordered", 1, 4),
            ("orders", "missing_key", 3, 4),
            ("orders", "repeated_row", 2, 4),
            ("inventory", "bad_stock", 0, 2),
            ("inventory", "bad_cost", 2, 2),
            ("inventory", "bad_date", 1, 2),
            ("inventory", "negative_stock", 1, 2),
            ("inventory", "missing_key", 0, 2),
            ("inventory", "repeated_row", 0, 2),
        ],
    ),
    "supply_orders_dedup": Example(
        {
            ORDERS: [
                ordered(1, "2024"),
                ordered(1.9, "2024-1-1 9:00"),
                ordered(2),
                order("A "),
            ]
        },
        [("A", 1, 2, 2), ("A", 2, 1, 2), ("A ", 0, 1, 1)],
        columns="order_id order_qty copies versions",
    ),
    "order_status_vs_flag": Example(
        {
            ORDERS: [
                ordered(1, "2024-1-2", "6", delivery_date=f"2024-1-{day}")
                for day in (1, 7, 8, 99)
            ]
        },
        [
            (None, "Delayed", status_from_dates, 1, 0.25)
            for status_from_dates in ("Impossible", "On-Time", "Delayed", "Unknown")
        ],
    ),
    "order_status_history": Example(
        {UPDATES: STATUS_UPDATES},
        [
            (
                "A",
                1,
                "PENDING",
                make_january_timestamp(1),
                make_january_timestamp(3),
                2,
            ),
            ("A", 2, None, make_january_timestamp(3), make_january_timestamp(3), 1),
            ("A", 3, "PENDING", make_january_timestamp(3), None, 1),
        ],
        where="order_id = 'A'",
    ),
    "order_status_transitions": Example(
        {UPDATES: STATUS_UPDATES},
        [("PENDING", None, 2, 36.0), (None, "PENDING", 1, 0.0)],
    ),
    "recommendation_crosstab": Example(
        {
            SURVEY: [
                *(response("No", "Yes", rating) for rating in ("2", "5", "n/a")),
                response("No", "yes", "1"),
                response("No", None, "1"),
                response("Maybe"),
            ]
        },
        [(0, 0, 0, 3, 1, None, None, 3.5)],
    ),
    # Strata "a" and "b" have weights 4 and 3; "c" is excluded because it lacks two frequency scores.
    "recommendation_adjusted_satisfaction": Example(
        {
            SURVEY: make_stratum_responses(
                "a", ("No", "1"), ("No", "1"), ("Sometimes", "0"), ("Yes", "7")
            )
            + make_stratum_responses("b", ("No", "8"), ("Sometimes", "7"), ("Yes", "0"))
            + make_stratum_responses("c", ("No", "9"))
        },
        [(0, 2, 3, 10 / 3, 4.0), (1, 2, 2, 3.5, 3.0), (2, 2, 2, 3.5, 4.0)],
    ),
    "recommendation_monthly_trend": Example(
        {
            SURVEY: [
                response("No", "No", "1", submitted_at=utc(2024, 12, 31, 23, 59)),
                response("Yes", "?", submitted_at=utc(2024, 12, 1)),
                response("Yes"),
            ],
            NEXT_WAVE: [
                response("No", "Yes", "4", submitted_at=utc(2025, month, 1))
                for month in (1, 3)
            ],
        },
        [
            (date(2024, 12, 1), 0, 1, 0.5, 0.0, 1.0, None),
            (date(2024, 12, 1), 2, 1, 0.5, None, None, None),
            (date(2025, 1, 1), 0, 1, 1.0, 2.0, 4.0, 3.0),
            (date(2025, 3, 1), 0, 1, 1.0, 2.0, 4.0, None),
        ],
    ),
    "recommendation_wave_comparison": Example(
        {
            SURVEY: [response("No", "No", "2"), response("No", "?", "4")]
            + [response("?"), response("Yes")],
            NEXT_WAVE: [
                response("No", "Yes", "2.5"),
                response("?"),
                response("Sometimes"),
            ],
        },
        [(0, 0.0, 3.0, 2.0, 2.5, 2.0, -0.5)],
    ),
    "survey_wave_drift": Example(
        {
            SURVEY: [
                {"purchase_frequency": label, "rating_accuracy": "1"} for label in "ab"
            ],
            NEXT_WAVE: [{"purchase_frequency": label} for label in [*"aAAA", None]],
        },
        [
            ("purchase_frequency", 2, 4, 1, 3, 0.75),
            ("rating_accuracy", 2, 0, 0, 0, None),
        ],
        where="old_answers > 0",
    ),
    "survey_column_profile": Example(
        {
            SURVEY: [
                {"purchase_frequency": text}
                for text in ["a", "a", "A ", "A ", "", " ", None]
            ]
        },
        [
            ("purchase_frequency", 1, 2, 4, 2, "A ", 2),
            ("rating_accuracy", 7, 0, 0, 0, None, 0),
        ],
        where="question IN ('purchase_frequency', 'rating_accuracy')",
    ),
    "survey_repeated_forms": Example(
        {
            SURVEY: [
                *(
                    response("No", response_id=n, submitted_at=utc(2025, 1, 1))
                    for n in (3, 1, 2)
                ),
                response("Yes", response_id=4, submitted_at=utc(2025, 1, 1)),
                *(response("No", response_id=n) for n in (5, 6)),
            ]
        },
        [(2, 1, make_january_timestamp(1)), (3, 1, make_january_timestamp(1))],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dirs = {name: tmp_path_factory.mktemp(name) for name in EXAMPLES}

    def run_example(name):
        example = EXAMPLES[name]
        data_dir = str(data_dirs[name])
        for table, records in example.tables.items():
            schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
            pq.write_table(
                pa.Table.from_pylist(records, schema), table_path(data_dir, table)
            )
        result_df = discover_queries()[name](spark, data_dir)
        return result_df.where(example.where).select(example.columns.split()).toArrow()

    return run_selected_in_parallel(request, run_example)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name].expected)
