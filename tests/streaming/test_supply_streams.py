from pathlib import Path

from aislewise.streaming import order_files, supply_boards
from tests.support.records import stock_count, update
from tests.support.tables import assert_same_rows, collect_rows, utc


def test_status_board_applies_only_newer_order_updates(lake, stopping_job):
    job = stopping_job("supply_order_updates", supply_boards.start_status_board)

    job.receive(update(1, 2, "A", status="Pending"), update(2, 2, "B", order_qty="4"))
    job.receive(
        update(3, 3, "A", status=" delayed", order_qty="7.9", delivery_time_days="6"),
        update(4, 1, "B", status="Pending"),
        update(5, 9, "B", region=None),
    )
    job.redo_last_batch()

    board_df = lake.serving.read(supply_boards.STATUS_BOARD_TABLE)
    assert_same_rows(board_df, [("W", "DELAYED", 1, 7, 1), ("W", None, 1, 4, 0)])


def test_only_newer_stock_counts_open_update_or_close_alerts(spark, lake, stopping_job):
    job = stopping_job("inventory_raw", supply_boards.start_reorder_alerts)

    def read_alerts():
        return supply_boards.read_open_reorder_alerts(spark, lake).select(
            "inventory_id", "shortfall"
        )

    job.receive(stock_count("A", "4"), stock_count("B", "9"), stock_count("C", "10"))
    assert_same_rows(read_alerts(), [("A", 6), ("B", 1)])

    stale_counts = [stock_count("B", "50", "2023"), stock_count("C", "0", None)]
    job.receive(stock_count("A", "1", "2024-02"), *stale_counts)
    assert_same_rows(read_alerts(), [("A", 9), ("B", 1)])

    job.receive(stock_count("A", "10", "2024-03"), stock_count("B", "99", "2024-03"))
    job.redo_last_batch()
    assert collect_rows(read_alerts()) == []


def test_alerts_are_written_incrementally_and_recovered_after_crash(
    spark, lake, stopping_job
):
    job = stopping_job("inventory_raw", supply_boards.start_reorder_alerts)
    alerts_dir = Path(lake.curated(supply_boards.REORDER_ALERTS))

    job.receive(stock_count("A", "4"))
    first_batch_files = set(alerts_dir.rglob("*"))
    job.receive(stock_count("B", "9"))
    job.redo_last_batch(max(alerts_dir.iterdir()))

    assert first_batch_files < set(alerts_dir.rglob("*"))
    assert spark.read.parquet(f"{alerts_dir}/*").count() == 2
    alerts_df = supply_boards.read_open_reorder_alerts(spark, lake).select(
        "inventory_id"
    )
    assert_same_rows(alerts_df, [("A",), ("B",)])


def delivery(file_id, file_name, day, *order_ids, feed="orders"):
    content = "\n".join(
        ["order_id,warehouse,region", *(f"{order_id},W,R" for order_id in order_ids)]
    )
    metadata = {
        "file_id": file_id,
        "file_name": file_name,
        "arrived_at": utc(2025, 1, day),
    }
    return {**metadata, "feed": feed, "content": content}


def test_curation_keeps_only_latest_delivery_per_file(spark, lake, stopping_job):
    job = stopping_job("landing_files", order_files.start_order_file_curation)

    def read_curated_orders():
        return order_files.read_delivered_orders(spark, lake).select(
            "file_id", "order_id"
        )

    latest_b_file = delivery(2, "b.csv", 5, "B", "B")
    job.receive(
        delivery(1, "a.csv", 5, "A"),
        latest_b_file,
        delivery(3, "b.csv", 9, "X", feed="survey"),
    )
    job.receive(
        delivery(4, "a.csv", 6, "A2"), delivery(5, "b.csv", 4, "stale"), latest_b_file
    )
    job.redo_last_batch(f"{lake.curated(order_files.DELIVERED_ORDERS)}/batch_id=0")
    assert_same_rows(read_curated_orders(), [(4, "A2"), (2, "B"), (2, "B")])

    job.receive(delivery(6, "a.csv", 7))
    assert_same_rows(read_curated_orders(), [(2, "B"), (2, "B")])
