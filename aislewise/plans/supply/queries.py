"""The supply-chain jobs and reports, run on the raw tables of a data folder."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans.supply import (
    catch_up,
    coverage,
    delay_risk,
    delivery,
    demand,
    forecast,
    inventory,
    quality,
    refresh,
    replenishment,
    star_schema,
    suppliers,
    updates,
)
from aislewise.plans.supply.curation import clean_inventory, clean_orders
from aislewise.sinks.datasets import replace_dataset
from aislewise.sinks.lake import Lake
from aislewise.sources.csv_files import as_csv_feed
from aislewise.sources.tables import load_table


def curate_supply_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order extract from CSV into the curated zone and the serving table."""
    with as_csv_feed(_load_raw_orders(spark, data_dir)) as feed:
        return refresh.load_orders(spark, feed, Lake.fresh(spark))


def curate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the inventory extract from CSV into the curated zone and the serving table."""
    with as_csv_feed(_load_raw_inventory(spark, data_dir)) as feed:
        return refresh.load_inventory(spark, feed, Lake.fresh(spark))


def supply_chain_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both feeds, reload orders to simulate a retry, and return totals per data store."""
    lake = Lake.fresh(spark)
    with (
        as_csv_feed(_load_raw_orders(spark, data_dir)) as order_feed,
        as_csv_feed(_load_raw_inventory(spark, data_dir)) as inventory_feed,
    ):
        refresh.refresh_supply_chain(spark, order_feed, inventory_feed, lake)
        refresh.load_orders(spark, order_feed, lake)
    return refresh.compute_stored_totals(spark, lake)


def serving_table_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a week-old order snapshot, swap in the current orders, and return the serving table."""
    lake = Lake.fresh(spark)
    orders = _load_clean_orders(spark, data_dir)
    previous_snapshot = orders.filter(
        orders["order_date"] < demand.lookback_start_date(orders, 7)
    )
    lake.serving.replace(refresh.ORDERS_TABLE, previous_snapshot)
    return lake.serve(refresh.ORDERS_TABLE, orders)


def supply_rejects_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the order and inventory rows that are missing a required value."""
    return quality.quarantine_rejects(
        _load_raw_orders(spark, data_dir),
        _load_raw_inventory(spark, data_dir),
        Lake.fresh(spark),
    )


def supply_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unparseable, invalid, incomplete and duplicate rows in both feeds."""
    return quality.count_feed_defects(
        _load_raw_orders(spark, data_dir), _load_raw_inventory(spark, data_dir)
    )


def supply_orders_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders and flag IDs that still have conflicting versions."""
    return quality.deduplicate_orders(_load_clean_orders(spark, data_dir))


def order_status_vs_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check order statuses, delay flags and dates for inconsistencies."""
    return quality.check_status_consistency(_load_clean_orders(spark, data_dir))


def supply_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the curated orders, upsert the updates, and return the resulting table."""
    lake = Lake.fresh(spark)
    lake.publish(refresh.ORDERS_TABLE, _load_clean_orders(spark, data_dir))
    table = refresh.current_orders(spark, lake)
    table.merge(_load_clean_updates(spark, data_dir))
    return table.read()


def supply_chain_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store both extracts, ingest updates and landing files, and serve a warehouse summary."""
    lake = Lake.fresh(spark)
    catch_up.store_extracts(
        _load_raw_orders(spark, data_dir), _load_raw_inventory(spark, data_dir), lake
    )
    raw_updates = load_table(spark, data_dir, "supply_order_updates")
    return catch_up.catch_up(
        raw_updates, load_table(spark, data_dir, "landing_files"), lake
    )


def supply_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load order and lot facts with conformed dimensions; return totals per dimension member."""
    lake = Lake.fresh(spark)
    star_schema.load_star_schema(
        _load_clean_orders(spark, data_dir), inventory_current(spark, data_dir), lake
    )
    return star_schema.compute_member_totals(spark, lake)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each updated order's status history, with a validity interval per status."""
    return updates.build_status_history(_load_clean_updates(spark, data_dir))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and duration of each order status transition."""
    return updates.count_status_transitions(_load_clean_updates(spark, data_dir))


def delivery_performance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up volume, delay rate and delivery time by region, warehouse and month."""
    return delivery.compute_performance_rollup(_load_clean_orders(spark, data_dir))


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery time percentiles per route, for setting delivery SLAs."""
    return delivery.compute_route_percentiles(_load_clean_orders(spark, data_dir))


def warehouse_orders_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders and units in transit per warehouse and day."""
    return delivery.orders_in_transit(_load_clean_orders(spark, data_dir))


def product_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly units per product, with week-over-week and rolling four-week metrics."""
    return demand.compute_weekly_demand(_load_clean_orders(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered products in each region."""
    return demand.get_top_products(_load_clean_orders(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by unit volume, to prioritize stock control."""
    return demand.assign_abc_classes(_load_clean_orders(spark, data_dir))


def distinct_products_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches per region and month, and estimate distinct products from those alone."""
    sketches = demand.build_monthly_product_sketches(
        _load_clean_orders(spark, data_dir)
    )
    stored_sketches = replace_dataset(
        sketches, Lake.fresh(spark).curated("product_sketches")
    )
    return demand.estimate_distinct_products(stored_sketches)


def inventory_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock count for each lot."""
    return inventory.get_latest_counts(_load_stock_counts(spark, data_dir))


def reorder_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ranked reorder list for each warehouse."""
    return inventory.build_reorder_list(inventory_current(spark, data_dir))


def inventory_month_end_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end stock levels for each warehouse."""
    return inventory.compute_month_end_stock(_load_stock_counts(spark, data_dir))


def supplier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize stock, shortages and transport costs per supplier."""
    return suppliers.build_scorecard(inventory_current(spark, data_dir))


def transport_cost_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of each supplier's transport costs."""
    return suppliers.estimate_cost_percentiles(
        clean_inventory(_load_raw_inventory(spark, data_dir))
    )


def transport_cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find high transport cost outliers per supplier, which are likely typos or overcharges."""
    return suppliers.find_cost_outliers(
        clean_inventory(_load_raw_inventory(spark, data_dir))
    )


def stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's days of cover from current stock and recent demand."""
    return coverage.days_of_cover(
        _load_clean_orders(spark, data_dir), inventory_current(spark, data_dir)
    )


def stock_at_order_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each order to the stock level known before it, to relate delays to shortages."""
    return coverage.with_stock_at_order_time(
        _load_clean_orders(spark, data_dir), _load_stock_counts(spark, data_dir)
    )


def open_order_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which open orders current stock can fill, using FIFO allocation."""
    return coverage.allocate_stock_fifo(
        _load_clean_orders(spark, data_dir), inventory_current(spark, data_dir)
    )


def stock_transfer_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers that cover shortfalls from other warehouses' surplus before reordering."""
    return replenishment.plan_transfers(inventory_current(spark, data_dir))


def reorder_level_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each item's reorder level with the level suggested by its last 13 weeks of demand."""
    lots = inventory_current(spark, data_dir)
    return replenishment.review_reorder_levels(
        _load_clean_orders(spark, data_dir), lots
    )


def delay_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict delay risk for the last eight weeks of orders, training on all earlier orders."""
    return delay_risk.backtest_delay_model(_load_clean_orders(spark, data_dir))


def warehouse_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each warehouse's demand forecast against the last four weeks of actuals."""
    return forecast.backtest_forecast(_load_clean_orders(spark, data_dir))


def _load_raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "supply_orders_raw")


def _load_raw_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "inventory_raw")


def _load_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(_load_raw_orders(spark, data_dir))


def _load_clean_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(load_table(spark, data_dir, "supply_order_updates"))


def _load_stock_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.stock_counts(_load_raw_inventory(spark, data_dir))
