from datetime import date

import pytest

from aislewise.plans.supply import coverage, inventory, refresh, replenishment
from aislewise.plans.supply.curation import clean_inventory, clean_orders
from aislewise.plans.supply.quality import count_feed_defects, quarantine_rejects
from aislewise.plans.supply.sql import SUPPLY_CHAIN_REFRESH_SQL
from aislewise.plans.supply.updates import OrderTable
from aislewise.sinks.lake import Lake
from aislewise.sources.csv_files import export_csv
from aislewise.sources.feeds import ORDERS
from aislewise.sources.tables import load_table
from tests.support.plans import get_executed_plan
from tests.support.records import order, stock_count, update
from tests.support.tables import assert_same_rows, make_raw_table, collect_rows, run_sql


def make_orders_df(spark, *records):
    return clean_orders(make_raw_table(spark, "supply_orders_raw", records))


def make_order_updates_df(spark, *records):
    return clean_orders(make_raw_table(spark, "supply_order_updates", records))


def make_stock_counts_df(spark, *records):
    return inventory.stock_counts(make_raw_table(spark, "inventory_raw", records))


@pytest.mark.usefixtures("either_ansi_mode")
def test_orders_are_delayed_only_above_five_whole_days(spark):
    delivery_days = ["5.0", "5.9", None, "soon", "6.0"]

    orders = make_orders_df(
        spark, *(order("A", delivery_time_days=days) for days in delivery_days)
    )

    statuses = [status for (status,) in collect_rows(orders.select("delivery_status"))]
    assert statuses == ["On-Time"] * 4 + ["Delayed"]


def test_clean_orders_drops_null_keys_but_keeps_blank_keys_and_duplicates(spark):
    blank_key = order(
        " A ", warehouse="  ", region=" côte ", product=None, order_date="2024-3-6 x"
    )

    orders = make_orders_df(
        spark, blank_key, blank_key, order(None), order("B", region=None)
    )

    expected = (" A ", "", "CÔTE", None, 0, date(2024, 3, 6), None, 0, None, "On-Time")
    assert collect_rows(orders) == [expected, expected]


def test_null_levels_are_filled_before_computing_reorder_flag(spark):
    levels = [("10", "10"), ("9", "10"), (None, "10"), (None, None), ("-1", None)]
    records = [stock_count("L", stock, reorder_level=level) for stock, level in levels]

    flags = clean_inventory(make_raw_table(spark, "inventory_raw", records)).select(
        "reorder_flag"
    )

    assert [flag for (flag,) in collect_rows(flags)] == [
        "No",
        "Yes",
        "Yes",
        "No",
        "Yes",
    ]


def test_refresh_populates_database_and_is_idempotent(
    spark, small_tables, tmp_path, database
):
    lake = Lake(str(tmp_path / "lake"), database)
    feeds = [
        export_csv(load_table(spark, small_tables, name), str(tmp_path / name))
        for name in ("supply_orders_raw", "inventory_raw")
    ]

    refresh.refresh_supply_chain(spark, *feeds, lake)
    curated_orders = refresh.load_orders(spark, feeds[0], lake)

    expected = run_sql(SUPPLY_CHAIN_REFRESH_SQL, small_tables)
    assert_same_rows(refresh.compute_stored_totals(spark, lake), expected)
    assert_same_rows(database.read("supply_chain"), curated_orders)


class TestStoredTotals:
    @pytest.fixture(autouse=True)
    def publish_repeated_orders_and_no_stock(self, spark, lake):
        delayed = order("A", order_qty="3", delivery_time_days="6")
        lake.publish(
            refresh.ORDERS_TABLE,
            make_orders_df(spark, delayed, delayed, order(""), order(None)),
        )
        lake.publish(refresh.INVENTORY_TABLE, make_stock_counts_df(spark))

    def test_scans_files_shared_by_both_stores_once(self, spark, lake):
        plan = get_executed_plan(refresh.compute_stored_totals(spark, lake))

        assert plan.count("FileScan") == 1

    def test_counts_duplicates_and_blank_ids_and_omits_empty_datasets(
        self, spark, lake
    ):
        expected = [
            ("supply_chain", store, *totals)
            for store in ("curated", "serving")
            for totals in (("Delayed", 2, 6), ("On-Time", 1, 0))
        ]
        assert_same_rows(refresh.compute_stored_totals(spark, lake), expected)

    def test_reports_separate_totals_when_serving_table_differs(self, spark, lake):
        serving_orders = make_orders_df(spark, order("B", order_qty="7")).replace(
            "On-Time", None
        )
        lake.serving.replace(refresh.ORDERS_TABLE, serving_orders)

        assert_same_rows(
            refresh.compute_stored_totals(spark, lake).drop("dataset"),
            [
                ("curated", "Delayed", 2, 6),
                ("curated", "On-Time", 1, 0),
                ("serving", None, 1, 7),
            ],
        )


def test_quarantined_rows_keep_all_raw_columns(spark, lake):
    invalid_order = order(None, region=None, order_qty=" 3.0 ")
    raw_orders = make_raw_table(spark, "supply_orders_raw", [invalid_order, order("A")])

    quarantine_rejects(raw_orders, make_raw_table(spark, "inventory_raw", []), lake)

    quarantined = spark.read.parquet(lake.quarantine("orders"))
    assert collect_rows(quarantined) == [
        (*map(invalid_order.get, ORDERS.columns), "order_id,region")
    ]


def test_duplicates_require_exact_match_and_defect_counts_include_every_copy(spark):
    near_duplicates = [
        order("A", product=None),
        order("A", product=""),
        order("A", product=None, status=""),
        order("A", product="x,y", status="z"),
        order("A", product="x", status="y,z"),
    ]
    records = [*near_duplicates, *[order("A", order_qty="1")] * 2, *[{}] * 3]
    raw_orders = make_raw_table(spark, "supply_orders_raw", records).repartition(4)

    defects = count_feed_defects(raw_orders, make_raw_table(spark, "inventory_raw", []))

    assert_same_rows(
        defects.filter("feed = 'orders'").drop("feed"),
        [
            ("repeated_row", 3, 10),
            ("missing_key", 3, 10),
            ("bad_qty", 8, 10),
            ("bad_days", 10, 10),
            ("bad_date", 10, 10),
            ("delivered_before_ordered", 0, 10),
        ],
    )
    assert (
        collect_rows(defects.filter("feed = 'inventory'").drop("feed", "check_name"))
        == [(0, 0)] * 6
    )


class TestOrderTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        january = {"order_date": "2024-01-05"}
        may = {"order_date": "2024-05-05"}
        extract = make_orders_df(
            spark, order("A", **may), order("A"), order("B", **january)
        )
        return OrderTable(extract, str(tmp_path))

    @staticmethod
    def state(table):
        return table.read().select("order_id", "update_id", "change_kind")

    def test_merge_replaces_all_matching_rows_and_writes_only_updated_orders(
        self, spark, table, tmp_path
    ):
        table.merge(
            make_order_updates_df(spark, update(1, 1, "A", order_date="2024-06-01"))
        )

        assert_same_rows(self.state(table), [("A", 1, "updated"), ("B", None, "kept")])
        assert spark.read.parquet(f"{tmp_path}/*").count() == 1

    def test_duplicate_and_stale_updates_write_no_files(self, spark, table, tmp_path):
        applied_updates = [update(5, 2, "A"), update(6, 2, "C")]
        table.merge(make_order_updates_df(spark, *applied_updates))
        files_before = set(tmp_path.rglob("*"))

        table.merge(make_order_updates_df(spark, *applied_updates))
        table.merge(make_order_updates_df(spark, update(9, 1, "A"), update(4, 2, "C")))

        assert set(tmp_path.rglob("*")) == files_before

    def test_retry_completes_interrupted_merge(self, spark, table, tmp_path):
        updates = make_order_updates_df(spark, update(1, 1, "A"))
        table.merge(updates)
        for file in [*tmp_path.rglob("_SUCCESS"), *tmp_path.rglob("*.parquet")]:
            file.unlink()
        assert_same_rows(self.state(table), [(key, None, "kept") for key in "AAB"])

        table.merge(updates)

        assert_same_rows(self.state(table), [("A", 1, "updated"), ("B", None, "kept")])

    def test_order_missing_from_extract_stays_marked_inserted_after_update(
        self, spark, table
    ):
        table.merge(make_order_updates_df(spark, update(1, 1, "C")))
        table.merge(make_order_updates_df(spark, update(2, 2, "C")))

        assert collect_rows(self.state(table).filter("order_id = 'C'")) == [
            ("C", 2, "inserted")
        ]


def test_current_orders_reflect_latest_extract(spark, lake):
    for order_ids, order_update in [
        ("A", update(1, 1, "A")),
        ("AB", update(2, 2, "C")),
    ]:
        lake.publish(
            refresh.ORDERS_TABLE, make_orders_df(spark, *map(order, order_ids))
        )
        refresh.apply_updates(
            make_raw_table(spark, "supply_order_updates", [order_update]), lake
        )

    current = (
        refresh.current_orders(spark, lake).read().select("order_id", "change_kind")
    )

    assert_same_rows(current, [("A", "updated"), ("B", "kept"), ("C", "inserted")])


def test_selects_latest_count_per_lot_and_breaks_ties_by_lowest_stock(spark):
    counts = make_stock_counts_df(
        spark,
        stock_count("by time", "1", "2024-01-02"),
        stock_count("by time", "2", "2024-01-02T00:00:00.000001"),
        stock_count("undated", "3", "tbd"),
        stock_count("undated", "4", "1960"),
        stock_count("tied", "10"),
        stock_count("tied", "9"),
    )

    lots = inventory.get_latest_counts(counts).select("inventory_id", "stock_level")

    assert_same_rows(lots, [("by time", 2), ("undated", 4), ("tied", 9)])


def test_month_end_stock_excludes_relocated_lot_from_previous_warehouse(spark):
    counts = make_stock_counts_df(
        spark,
        stock_count("moves", "5", "2024-01-31", warehouse="Old"),
        stock_count("moves", "20", "2024-04-01", warehouse="New"),
        stock_count("stays", "1", "2024-02-10", warehouse="New"),
    )

    assert_same_rows(
        inventory.compute_month_end_stock(counts),
        [
            ("Old", date(2024, 1, 31), 1, 5, 1),
            ("Old", date(2024, 2, 29), 1, 5, 1),
            ("New", date(2024, 2, 29), 1, 1, 1),
            ("New", date(2024, 4, 30), 2, 21, 1),
        ],
    )


def test_stock_at_order_time_excludes_same_day_counts(spark):
    counts = make_stock_counts_df(
        spark,
        stock_count("one", "5", "2024-01-01"),
        stock_count("one", "-2", "2024-01-02"),
        stock_count("two", "30", "2024-01-02"),
    )
    orders = make_orders_df(
        spark, *(order(str(day), order_date=f"2024-01-0{day}") for day in (1, 2, 3))
    )

    orders_with_stock = coverage.with_stock_at_order_time(orders, counts)

    expected = [("1", 0, None), ("2", 1, 5), ("3", 2, 28)]
    assert_same_rows(
        orders_with_stock.select("order_id", "known_lots", "stock_units"), expected
    )


def test_allocation_is_fifo_regardless_of_order_size(spark):
    def make_pending_order(order_id, units, order_date):
        return order(order_id, order_qty=units, order_date=order_date, status="Pending")

    oldest = make_pending_order("C", "6", "2024-01-01")
    duplicate = make_pending_order("B", "3", "2024-01-02")
    orders = make_orders_df(
        spark, oldest, duplicate, duplicate, make_pending_order("A", "1", None)
    )
    lots = make_stock_counts_df(
        spark, stock_count("one", "10"), stock_count("two", "-50")
    )

    allocations = coverage.allocate_stock_fifo(orders, lots).select(
        "order_id", "queued_units", "covered"
    )

    assert_same_rows(
        allocations,
        [("C", 6, True), ("B", 12, False), ("B", 12, False), ("A", 13, False)],
    )


def test_transfers_use_only_surplus_stock(spark):
    stock = {"A": "17", "B": "13", "C": "10", "D": "2", "E": "5"}
    lots = make_stock_counts_df(
        spark,
        *(
            stock_count(warehouse, units, warehouse=warehouse)
            for warehouse, units in stock.items()
        ),
    )

    transfers = replenishment.plan_transfers(lots).drop("product", "outcome")

    assert_same_rows(transfers, [("A", "D", 7), ("B", "D", 1), ("B", "E", 2)])
