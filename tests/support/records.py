"""Factories for raw test records with valid defaults."""

import json

from tests.support.tables import utc


def order(order_id, **values):
    return {
        "order_id": order_id,
        "warehouse": "W",
        "region": "R",
        "product": "P",
        **values,
    }


def update(update_id, day, order_id, **values):
    return {
        "update_id": update_id,
        "received_at": utc(2025, 1, day),
        **order(order_id, **values),
    }


def stock_count(lot_id, quantity, counted_at="2024-01-01", **values):
    defaults = {
        "inventory_id": lot_id,
        "warehouse": "W",
        "product": "P",
        "reorder_level": "10",
    }
    return {**defaults, "stock_level": quantity, "last_updated": counted_at, **values}


def message(seq_number, reason, hour=0, **values):
    return {
        "sequence_number": seq_number,
        "partition_id": 0,
        "enqueued_time": utc(2024, 10, 7 + hour // 24, hour % 24, 30),
        "body": json.dumps({"abandonment_reason": reason}).encode(),
        **values,
    }
