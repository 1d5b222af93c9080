from unittest.mock import Mock

import pytest

from aislewise.operators.frames import literal_frame
from aislewise.plans.supply import catch_up, star_schema
from aislewise.plans.supply.curation import clean_inventory, clean_orders
from aislewise.sinks.change_log import ChangeLog
from tests.support.records import order, stock_count, update
from tests.support.tables import assert_same_rows, make_raw_table, collect_rows, utc


def make_order_file(file_id, file_name, arrival_day, *records):
    lines = [
        "order_id,order_qty,warehouse,region",
        *(f"{record},W,R" for record in records),
    ]
    metadata = {
        "file_id": file_id,
        "file_name": file_name,
        "arrived_at": utc(2025, 1, arrival_day),
    }
    return {**metadata, "feed": "orders", "content": "\n".join(lines)}


def test_catch_up_handles_write_failure_rerun_and_resent_file(spark, lake, monkeypatch):
    extract = make_raw_table(
        spark, "supply_orders_raw", [order(key, order_qty="1") for key in "ABC"]
    )
    counts = make_raw_table(spark, "inventory_raw", [stock_count("L", "3")])
    catch_up.store_extracts(extract, counts, lake)
    order_updates = [
        update(1, 6, "A", order_qty="10"),
        update(2, 5, "B", order_qty="20"),
    ]
    files = [make_order_file(1, "a.csv", 5, "A,100", "B,200", "B,200", "C,3000")]

    def run_catch_up(updates=order_updates):
        tables = (
            make_raw_table(spark, "supply_order_updates", updates),
            make_raw_table(spark, "landing_files", files),
        )
        return collect_rows(catch_up.catch_up(*tables, lake))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ChangeLog, "write", Mock(side_effect=OSError))
        run_catch_up(updates=[])
    assert run_catch_up() == [("W", 4, 10 + 200 + 200 + 3000, 0, 1, 3, 1)]

    files.append(make_order_file(2, "a.csv", 7, "D,40000"))
    assert (
        run_catch_up() == run_catch_up() == [("W", 4, 10 + 20 + 1 + 40_000, 0, 1, 3, 1)]
    )
    assert (
        spark.read.parquet(lake.curated("landed_orders")).filter("file_id = 2").count()
        == 1
    )


def test_surrogate_keys_are_stable_and_never_reused(spark, lake):
    lots = clean_inventory(
        make_raw_table(spark, "inventory_raw", [stock_count("L", "-3", product="m")])
    )

    for products in (["m", "z", None], ["", "m", None]):
        records = [order("A", product=product, order_qty="2") for product in products]
        orders = clean_orders(make_raw_table(spark, "supply_orders_raw", records))
        star_schema.load_star_schema(orders, lots, lake)

    totals = (
        star_schema.compute_member_totals(spark, lake)
        .filter("dimension = 'product'")
        .drop("dimension")
    )
    assert_same_rows(
        totals, [(None, 1, 1, 2, 0, 0), ("m", 2, 1, 2, 1, -3), ("", 4, 1, 2, 0, 0)]
    )
    assert_same_rows(
        lake.serving.read("dim_product"), [(None, 1), ("m", 2), ("z", 3), ("", 4)]
    )
    assert "product" not in lake.serving.read(star_schema.ORDER_FACTS).columns


@pytest.mark.parametrize("members", [[], [("a", 1), ("b", 1)]])
def test_missing_or_duplicate_dimension_key_violates_referential_integrity(
    spark, members
):
    schema = (
        "stock_level int, warehouse_key bigint, product_key bigint, supplier_key bigint"
    )
    facts = {star_schema.LOT_FACTS: literal_frame(spark, [(0, 1, 1, 1)], schema)}
    dimensions = {
        name: literal_frame(spark, rows, "member string, member_key bigint")
        for name, rows in dict(
            warehouse=[("w", 1)], supplier=[("s", 1)], product=members
        ).items()
    }

    with pytest.raises(star_schema.ReferentialIntegrityError, match="product"):
        star_schema.check_referential_integrity(facts, dimensions)
