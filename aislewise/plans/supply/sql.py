"""What the supply-chain queries return, as DuckDB SQL over the raw tables."""

from aislewise.functions.sql import (
    date_sql,
    int_sql,
    number_sql,
    normalize_text_sql,
    utc_sql,
)
from aislewise.plans.landing.sql import FILE_CTES, feed_records_sql
from aislewise.sources.feeds import INVENTORY, ORDERS


def clean_orders_sql(source: str) -> str:
    """Build SQL that cleans and flags the orders in a table with the order feed's schema."""
    return f"""
    SELECT *, CASE WHEN delivery_time_days > 5 THEN 'Delayed' ELSE 'On-Time' END AS delivery_status
    FROM (
        SELECT * REPLACE (
            trim(warehouse, ' ') AS warehouse,
            upper(trim(region, ' ')) AS region,
            trim(product, ' ') AS product,
            coalesce({int_sql("order_qty")}, 0) AS order_qty,
            {date_sql("order_date")} AS order_date,
            {date_sql("delivery_date")} AS delivery_date,
            coalesce({int_sql("delivery_time_days")}, 0) AS delivery_time_days,
            upper(trim(status, ' ')) AS status)
        FROM {source}
        WHERE order_id IS NOT NULL AND warehouse IS NOT NULL AND region IS NOT NULL)"""


_ORDERS_CTE = f"clean_orders AS ({clean_orders_sql('supply_orders_raw')})"

UPDATE_CTES = f"""
updates AS ({clean_orders_sql("supply_order_updates")}),
latest_updates AS (
    SELECT * FROM updates
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY received_at DESC, update_id DESC) = 1)"""

_LATEST_FIRST = """counted_at DESC NULLS LAST, stock_level, reorder_level, warehouse, product,
    supplier NULLS FIRST, transport_cost"""


def inventory_ctes(source: str) -> str:
    """Build CTEs for cleaned stock counts and current lots from an inventory feed table."""
    return f"""
counts AS (
    SELECT * REPLACE (
        CASE WHEN last_updated IS NOT NULL THEN coalesce(counted_at, last_updated) END
            AS counted_at),
        CASE WHEN stock_level < reorder_level THEN 'Yes' ELSE 'No' END AS reorder_flag
    FROM (
        SELECT inventory_id, trim(warehouse, ' ') AS warehouse, trim(product, ' ') AS product,
            coalesce({int_sql("stock_level")}, 0) AS stock_level,
            coalesce({int_sql("reorder_level")}, 0) AS reorder_level,
            upper(trim(supplier, ' ')) AS supplier,
            {date_sql("last_updated")} AS last_updated,
            coalesce({number_sql("transport_cost")}, 0) AS transport_cost,
            TRY_CAST({source}.last_updated AS TIMESTAMP) AS counted_at
        FROM {source}
        WHERE inventory_id IS NOT NULL AND warehouse IS NOT NULL AND product IS NOT NULL)),
current_lots AS (
    SELECT * EXCLUDE (counted_at) FROM counts
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY {_LATEST_FIRST}) = 1)"""


INVENTORY_CTES = inventory_ctes("inventory_raw")

CURATE_SUPPLY_ORDERS_SQL = f"WITH {_ORDERS_CTE} SELECT * FROM clean_orders"

SERVING_TABLE_SWAP_SQL = CURATE_SUPPLY_ORDERS_SQL

CURATE_INVENTORY_SQL = (
    f"WITH {INVENTORY_CTES} SELECT * EXCLUDE (counted_at) FROM counts"
)

SUPPLY_CHAIN_REFRESH_SQL = f"""
WITH {_ORDERS_CTE}, {INVENTORY_CTES},
totals AS (
    SELECT 'supply_chain' AS dataset, delivery_status AS flag, count(*) AS row_count,
        sum(order_qty)::BIGINT AS units
    FROM clean_orders GROUP BY ALL
    UNION ALL
    SELECT 'inventory', reorder_flag, count(*), sum(stock_level)::BIGINT FROM counts GROUP BY ALL)
SELECT dataset, unnest(['curated', 'serving']) AS store, flag, row_count, units FROM totals
"""

SUPPLY_REJECTS_QUARANTINE_SQL = """
SELECT 'orders' AS feed, order_id AS record_id, warehouse, product,
    concat_ws(',', if(order_id IS NULL, 'order_id', NULL), if(warehouse IS NULL, 'warehouse', NULL),
        if(region IS NULL, 'region', NULL)) AS missing_columns
FROM supply_orders_raw WHERE missing_columns <> ''
UNION ALL
SELECT 'inventory', inventory_id, warehouse, product,
    concat_ws(',', if(inventory_id IS NULL, 'inventory_id', NULL),
        if(warehouse IS NULL, 'warehouse', NULL), if(product IS NULL, 'product', NULL)) AS missing
FROM inventory_raw WHERE missing <> ''
"""

SUPPLY_FEED_QUALITY_SQL = f"""
WITH order_checks AS (
    SELECT 'orders' AS feed, count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM supply_orders_raw))
            AS repeated_row,
        count(*) FILTER (order_id IS NULL OR warehouse IS NULL OR region IS NULL) AS missing_key,
        count(*) FILTER ({int_sql("order_qty")} IS NULL) AS bad_qty,
        count(*) FILTER ({int_sql("delivery_time_days")} IS NULL) AS bad_days,
        count(*) FILTER ({date_sql("order_date")} IS NULL OR {date_sql("delivery_date")} IS NULL)
            AS bad_date,
        count(*) FILTER ({date_sql("delivery_date")} < {date_sql("order_date")})
            AS delivered_before_ordered
    FROM supply_orders_raw),
inventory_checks AS (
    SELECT 'inventory' AS feed, count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory_raw)) AS repeated_row,
        count(*) FILTER (inventory_id IS NULL OR warehouse IS NULL OR product IS NULL)
            AS missing_key,
        count(*) FILTER ({int_sql("stock_level")} IS NULL) AS bad_stock,
        count(*) FILTER ({number_sql("transport_cost")} IS NULL) AS bad_cost,
        count(*) FILTER ({date_sql("last_updated")} IS NULL) AS bad_date,
        count(*) FILTER ({int_sql("stock_level")} < 0) AS negative_stock
    FROM inventory_raw)
SELECT feed, check_name, failing_rows, total_rows
FROM (SELECT * FROM order_checks UNION ALL BY NAME SELECT * FROM inventory_checks)
UNPIVOT (failing_rows FOR check_name IN (COLUMNS(* EXCLUDE (feed, total_rows))))
"""

SUPPLY_ORDERS_DEDUP_SQL = f"""
WITH {_ORDERS_CTE}
SELECT *, count(*) OVER (PARTITION BY order_id) AS versions
FROM (SELECT *, count(*) AS copies FROM clean_orders GROUP BY ALL)
"""

ORDER_STATUS_VS_FLAG_SQL = f"""
WITH {_ORDERS_CTE}
SELECT *, orders / sum(orders) OVER (PARTITION BY status) AS share
FROM (
    SELECT status, delivery_status,
        CASE WHEN delivery_date - order_date IS NULL THEN 'Unknown'
             WHEN delivery_date < order_date THEN 'Impossible'
             WHEN delivery_date - order_date > 5 THEN 'Delayed' ELSE 'On-Time' END AS date_status,
        count(*) AS orders
    FROM clean_orders GROUP BY ALL)
"""

SUPPLY_ORDERS_UPSERT_SQL = f"""
WITH {_ORDERS_CTE}, {UPDATE_CTES}
SELECT *, NULL::BIGINT AS update_id, 'kept' AS change_kind
FROM clean_orders ANTI JOIN latest_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (received_at),
    if(order_id IN (SELECT order_id FROM clean_orders), 'updated', 'inserted') AS change_kind
FROM latest_updates
"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH {UPDATE_CTES},
steps AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY received_at, update_id) AS step
    FROM (SELECT DISTINCT order_id, status, received_at, update_id FROM updates)),
runs AS (
    SELECT order_id, status, min(step) AS step, {utc_sql("min(received_at)")} AS valid_from,
        count(*) AS updates
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY order_id, status ORDER BY step) AS island
        FROM steps)
    GROUP BY order_id, status, island)
SELECT order_id, (row_number() OVER in_order)::INTEGER AS version_no, status, valid_from,
    lead(valid_from) OVER in_order AS valid_to, updates
FROM runs WINDOW in_order AS (PARTITION BY order_id ORDER BY step)
"""

DELIVERY_PERFORMANCE_ROLLUP_SQL = f"""
WITH {_ORDERS_CTE}
SELECT bit_count(grouping(region, warehouse, order_month))::INTEGER AS rollup_level,
    region, warehouse, order_month, count(*) AS orders, sum(order_qty)::BIGINT AS units,
    count(*) FILTER (delivery_time_days > 5) AS delayed_orders,
    delayed_orders / count(*) AS delay_rate,
    avg(delivery_time_days) FILTER (delivery_time_days > 0) AS avg_delivery_days
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM clean_orders)
GROUP BY ROLLUP (region, warehouse, order_month) HAVING count(*) > 0
"""

DELIVERY_TIME_PERCENTILES_SQL = f"""
WITH {_ORDERS_CTE}
SELECT warehouse, region, n AS orders, days[(50 * n + 99) // 100] AS p50_days,
    days[(90 * n + 99) // 100] AS p90_days, days[(99 * n + 99) // 100] AS p99_days,
    days[n] AS max_days
FROM (
    SELECT warehouse, region, count(*) AS n, list_sort(list(delivery_time_days)) AS days
    FROM clean_orders WHERE delivery_time_days > 0 GROUP BY ALL)
"""

WAREHOUSE_ORDERS_IN_TRANSIT_SQL = f"""
WITH {_ORDERS_CTE},
trips AS (SELECT * FROM clean_orders WHERE delivery_date > order_date),
days AS (
    SELECT warehouse, order_date AS activity_date FROM trips
    UNION SELECT warehouse, delivery_date FROM trips)
SELECT warehouse, activity_date,
    count(*) FILTER (order_date = activity_date) AS placed,
    count(*) FILTER (delivery_date = activity_date) AS delivered,
    count(*) FILTER (delivery_date > activity_date) AS orders_in_transit,
    coalesce(sum(order_qty) FILTER (delivery_date > activity_date), 0)::BIGINT AS units_in_transit
FROM days JOIN trips USING (warehouse)
WHERE activity_date BETWEEN order_date AND delivery_date GROUP BY ALL
"""

PRODUCT_WEEKLY_DEMAND_SQL = f"""
WITH {_ORDERS_CTE},
weekly AS (
    SELECT product, date_trunc('week', order_date)::DATE AS week_start, count(*) AS orders,
        sum(order_qty)::BIGINT AS units
    FROM clean_orders WHERE product IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT this.*,
    coalesce(max(past.units) FILTER (past.week_start = this.week_start - 7), 0) AS previous_units,
    sum(past.units)::BIGINT AS units_4w
FROM weekly AS this JOIN weekly AS past USING (product)
WHERE this.week_start - past.week_start BETWEEN 0 AND 21 GROUP BY ALL
"""

TOP_PRODUCTS_PER_REGION_SQL = f"""
WITH {_ORDERS_CTE}
SELECT region,
    (row_number() OVER (PARTITION BY region ORDER BY units DESC, product))::INTEGER AS product_rank,
    product, units, units / sum(units) OVER (PARTITION BY region) AS unit_share, delay_rate
FROM (
    SELECT region, product, sum(order_qty)::BIGINT AS units,
        avg((delivery_time_days > 5)::INTEGER) AS delay_rate
    FROM clean_orders WHERE product IS NOT NULL AND order_qty > 0 GROUP BY ALL)
QUALIFY product_rank <= 10
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH {_ORDERS_CTE},
ranked AS (
    SELECT *, row_number() OVER best AS product_rank, sum(units) OVER best AS reached,
        sum(units) OVER () AS total
    FROM (
        SELECT product, sum(order_qty)::BIGINT AS units
        FROM clean_orders WHERE product IS NOT NULL AND order_qty > 0 GROUP BY ALL)
    WINDOW best AS (ORDER BY units DESC, product))
SELECT product, units, product_rank, reached / total AS cumulative_share,
    CASE WHEN 100 * (reached - units) < 80 * total THEN 'A'
         WHEN 100 * (reached - units) < 95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

INVENTORY_CURRENT_SQL = f"WITH {INVENTORY_CTES} SELECT * FROM current_lots"

REORDER_LIST_SQL = f"""
WITH {INVENTORY_CTES}
SELECT *, (row_number() OVER (
    PARTITION BY warehouse ORDER BY shortfall DESC, product, supplier NULLS FIRST))::INTEGER
    AS priority
FROM (
    SELECT warehouse, product, supplier, count(*) AS lots,
        count(*) FILTER (stock_level <= 0) AS empty_lots,
        sum(reorder_level::BIGINT - stock_level)::BIGINT AS shortfall
    FROM current_lots WHERE stock_level < reorder_level GROUP BY ALL)
"""

INVENTORY_MONTH_END_STOCK_SQL = f"""
WITH {INVENTORY_CTES},
standing AS (
    SELECT * FROM counts
    JOIN (SELECT DISTINCT last_day(last_updated) AS month_end FROM counts)
        ON last_updated <= month_end
    QUALIFY row_number() OVER (PARTITION BY inventory_id, month_end ORDER BY {_LATEST_FIRST}) = 1)
SELECT warehouse, month_end, count(*) AS lots, sum(stock_level)::BIGINT AS stock_units,
    count(*) FILTER (stock_level < reorder_level) AS short_lots
FROM standing GROUP BY ALL
"""

SUPPLIER_SCORECARD_SQL = f"""
WITH {INVENTORY_CTES}
SELECT supplier, count(*) AS lots, count(DISTINCT product) AS products,
    count(DISTINCT warehouse) AS warehouses, sum(stock_level)::BIGINT AS stock_units,
    avg((stock_level < reorder_level)::INTEGER) AS reorder_rate,
    coalesce(sum(transport_cost) FILTER (transport_cost > 0), 0) AS total_transport_cost,
    avg(transport_cost) FILTER (transport_cost > 0) AS avg_transport_cost
FROM current_lots GROUP BY ALL
"""

TRANSPORT_COST_OUTLIERS_SQL = f"""
WITH {INVENTORY_CTES},
fences AS (
    SELECT supplier, costs[(len(costs) + 3) // 4] AS q1, costs[(3 * len(costs) + 3) // 4] AS q3,
        q3 + 3 * (q3 - q1) AS upper_fence
    FROM (
        SELECT supplier, list_sort(list(transport_cost)) AS costs
        FROM counts WHERE transport_cost > 0 GROUP BY ALL))
SELECT inventory_id, supplier, last_updated, transport_cost, upper_fence
FROM counts JOIN fences USING (supplier) WHERE transport_cost > upper_fence
"""

STOCK_COVER_SQL = f"""
WITH {_ORDERS_CTE}, {INVENTORY_CTES},
stock AS (
    SELECT warehouse, product, count(*) AS held, sum(stock_level) AS on_hand
    FROM current_lots GROUP BY ALL),
demand AS (
    SELECT warehouse, product, sum(order_qty) AS wanted FROM clean_orders
    WHERE product IS NOT NULL AND order_qty > 0
        AND order_date > (SELECT max(order_date) - 28 FROM clean_orders)
    GROUP BY ALL)
SELECT warehouse, product, coalesce(held, 0) AS lots, coalesce(on_hand, 0)::BIGINT AS stock_units,
    coalesce(wanted, 0)::BIGINT AS demand_units,
    28 * greatest(stock_units, 0) / wanted AS days_of_cover
FROM stock FULL JOIN demand USING (warehouse, product)
"""

STOCK_AT_ORDER_TIME_SQL = f"""
WITH {_ORDERS_CTE}, {INVENTORY_CTES},
taken AS (
    SELECT * FROM (SELECT DISTINCT warehouse, product, order_date FROM clean_orders)
    JOIN counts USING (warehouse, product) WHERE last_updated < order_date
    QUALIFY row_number() OVER (
        PARTITION BY warehouse, product, order_date, inventory_id
        ORDER BY counted_at DESC, stock_level) = 1),
known AS (
    SELECT warehouse, product, order_date, count(*) AS lots,
        sum(stock_level)::BIGINT AS stock_units, max(last_updated) AS last_counted
    FROM taken GROUP BY ALL)
SELECT order_id, warehouse, product, order_date, order_qty, delivery_status,
    coalesce(lots, 0) AS known_lots, stock_units, last_counted
FROM clean_orders LEFT JOIN known USING (warehouse, product, order_date)
"""

OPEN_ORDER_COVERAGE_SQL = f"""
WITH {_ORDERS_CTE}, {INVENTORY_CTES},
stock AS (
    SELECT warehouse, product, sum(stock_level) AS on_hand
    FROM current_lots WHERE stock_level > 0 GROUP BY ALL)
SELECT order_id, warehouse, product, order_date, order_qty,
    (sum(order_qty) OVER (
        PARTITION BY warehouse, product ORDER BY order_date NULLS LAST, order_id))::BIGINT
        AS queued_units,
    coalesce(on_hand, 0)::BIGINT AS stock_units, queued_units <= stock_units AS covered
FROM clean_orders LEFT JOIN stock USING (warehouse, product)
WHERE status IN ('PENDING', 'DELAYED') AND product IS NOT NULL AND order_qty > 0
"""

ORDER_STATUS_TRANSITIONS_SQL = f"""
SELECT status, next_status, count(*) AS transitions,
    avg(epoch(valid_to - valid_from)) / 3600 AS avg_hours
FROM (
    SELECT *, lead(status) OVER (PARTITION BY order_id ORDER BY version_no) AS next_status
    FROM ({ORDER_STATUS_HISTORY_SQL}))
WHERE valid_to IS NOT NULL GROUP BY ALL
"""

STOCK_TRANSFER_PLAN_SQL = f"""
WITH {INVENTORY_CTES},
balances AS (
    SELECT {normalize_text_sql("warehouse")} AS site, product,
        first(warehouse ORDER BY length(warehouse), warehouse) AS name,
        sum(stock_level::BIGINT - reorder_level) AS spare
    FROM current_lots GROUP BY ALL),
spans AS (
    SELECT *, sum(abs(spare)) OVER (
        PARTITION BY product, sign(spare) ORDER BY abs(spare) DESC, name) AS high,
        high - abs(spare) AS low
    FROM balances WHERE '' NOT IN (site, {normalize_text_sql("product")}))
SELECT product, giver.name AS from_warehouse, taker.name AS to_warehouse,
    (least(giver.high, taker.high) - greatest(giver.low, taker.low))::BIGINT AS units,
    'transfer' AS outcome
FROM spans AS giver JOIN spans AS taker USING (product)
WHERE giver.spare > 0 AND taker.spare < 0 AND units > 0
UNION ALL
SELECT product, if(spare > 0, name, NULL), if(spare < 0, name, NULL), abs(spare)::BIGINT,
    'unassignable'
FROM balances ANTI JOIN spans USING (site, product) WHERE spare <> 0
"""

REORDER_LEVEL_REVIEW_SQL = f"""
WITH {_ORDERS_CTE}, {INVENTORY_CTES},
recent AS (
    SELECT *, (SELECT max(order_date) FROM clean_orders) - order_date AS age FROM clean_orders
    WHERE product IS NOT NULL AND order_qty > 0
        AND order_date > (SELECT max(order_date) - 91 FROM clean_orders)),
every_day AS (
    SELECT warehouse, product, age, coalesce(sum(order_qty), 0) AS units
    FROM (SELECT DISTINCT warehouse, product, unnest(range(91)) AS age FROM current_lots)
    LEFT JOIN recent USING (warehouse, product, age) GROUP BY ALL),
lead_times AS (
    SELECT warehouse, avg(delivery_time_days) AS lead_days
    FROM recent WHERE delivery_time_days > 0 GROUP BY ALL),
levels AS (
    SELECT warehouse, product, sum(reorder_level)::BIGINT AS reorder_level
    FROM current_lots GROUP BY ALL)
SELECT warehouse, product, reorder_level, avg(units) AS daily_units, lead_days,
    if(daily_units = 0, 0, 1.645 * stddev_pop(units) * sqrt(lead_days)) AS safety_stock,
    if(daily_units = 0, 0, daily_units * lead_days + safety_stock) AS suggested_level
FROM every_day JOIN levels USING (warehouse, product) LEFT JOIN lead_times USING (warehouse)
GROUP BY warehouse, product, reorder_level, lead_days
"""

SUPPLY_CHAIN_CATCH_UP_SQL = f"""
WITH {_ORDERS_CTE}, {UPDATE_CTES}, {FILE_CTES},
delivered AS (
    SELECT records.*, arrived_at FROM ({feed_records_sql(ORDERS)}) AS records
    JOIN landing_files USING (file_id) SEMI JOIN latest_files USING (file_id)),
all_counts AS (
    SELECT * FROM inventory_raw UNION ALL BY NAME
    SELECT * FROM ({feed_records_sql(INVENTORY)}) SEMI JOIN latest_files USING (file_id)),
{inventory_ctes("all_counts")},
statements AS (
    SELECT *, NULL AS stated_at FROM clean_orders
    UNION ALL BY NAME SELECT *, epoch_us(received_at) AS stated_at FROM latest_updates
    UNION ALL BY NAME
    SELECT *, epoch_us(arrived_at) AS stated_at FROM ({clean_orders_sql("delivered")})),
current_orders AS (
    SELECT * FROM statements QUALIFY rank() OVER (
        PARTITION BY order_id ORDER BY stated_at DESC NULLS LAST, file_id DESC NULLS LAST) = 1)
SELECT warehouse, count(order_id) AS orders, coalesce(sum(order_qty), 0)::BIGINT AS units,
    count(*) FILTER (delivery_status = 'Delayed') AS delayed_orders, count(inventory_id) AS lots,
    coalesce(sum(stock_level), 0)::BIGINT AS stock_units,
    count(*) FILTER (reorder_flag = 'Yes') AS short_lots
FROM (SELECT * FROM current_orders UNION ALL BY NAME SELECT * FROM current_lots) GROUP BY warehouse
"""

SUPPLY_STAR_SCHEMA_SQL = f"""
WITH {_ORDERS_CTE}, {INVENTORY_CTES},
mentions AS (
    SELECT unnest(['warehouse', 'product', 'region']) AS dimension,
        unnest([warehouse, product, region]) AS member, order_qty
    FROM clean_orders
    UNION ALL BY NAME
    SELECT unnest(['warehouse', 'product', 'supplier']) AS dimension,
        unnest([warehouse, product, supplier]) AS member, stock_level
    FROM current_lots)
SELECT dimension, member,
    row_number() OVER (PARTITION BY dimension ORDER BY member NULLS FIRST) AS member_key,
    count(order_qty) AS orders, coalesce(sum(order_qty), 0)::BIGINT AS units,
    count(stock_level) AS lots, coalesce(sum(stock_level), 0)::BIGINT AS stock_units
FROM mentions GROUP BY dimension, member
"""
