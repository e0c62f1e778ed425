"""Planning jobs: stockouts and what they cost, transfers, replenishment and the policy's promise.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import replenishment, stockouts
from stockpulse.plans.dashboard import CURRENT_STOCK_BY_PRODUCT_LOCATION_SQL
from stockpulse.plans.order_jobs import FLATTENED_ORDERS_SQL
from stockpulse.plans.policy_jobs import DAILY_DEMAND_SQL, INVENTORY_POLICY_SQL
from stockpulse.sources.tables import read_named

# Runs of readings without stock, each compared with every sale of its product.
STOCKOUT_LOST_DEMAND_SQL = """
WITH readings AS (
  SELECT *, quantity <= 0 AS empty FROM inventory_data
  WHERE timestamp IS NOT NULL AND product_id IS NOT NULL AND location IS NOT NULL AND quantity IS NOT NULL
), placed AS (
  SELECT *, LEAD(timestamp) OVER by_time AS next_at,
         ROW_NUMBER() OVER by_time
           - ROW_NUMBER() OVER (PARTITION BY product_id, location, empty ORDER BY timestamp, id) AS run
  FROM readings WINDOW by_time AS (PARTITION BY product_id, location ORDER BY timestamp, id)
), spells AS (
  SELECT product_id, location, MIN(timestamp) AS started_at, ARG_MIN(id, (timestamp, id)) AS first_reading_id,
         CASE WHEN COUNT(*) > COUNT(next_at) THEN (SELECT MAX(timestamp) FROM readings) ELSE MAX(next_at) END AS ended_at
  FROM placed WHERE empty GROUP BY product_id, location, run
), sales AS (
  SELECT product_id, timestamp, demand_quantity FROM demand_data
  WHERE timestamp IS NOT NULL AND product_id IS NOT NULL AND demand_quantity IS NOT NULL
), usual AS (
  SELECT product_id, CAST(SUM(demand_quantity) AS DOUBLE)
           / (date_diff('day', CAST(MIN(timestamp) AS DATE), CAST(MAX(timestamp) AS DATE)) + 1) AS rate
  FROM sales GROUP BY product_id
), compared AS (
  SELECT s.first_reading_id, s.product_id, s.location, s.started_at, s.ended_at,
         CAST(COALESCE(SUM(d.demand_quantity), 0) AS BIGINT) AS sold
  FROM spells s LEFT JOIN sales d
    ON d.product_id = s.product_id AND d.timestamp >= s.started_at AND d.timestamp < s.ended_at
  GROUP BY ALL
), expected AS (
  SELECT c.*, COALESCE(u.rate, 0) * date_diff('microsecond', started_at, ended_at) / 86400000000.0 AS expected
  FROM compared c LEFT JOIN usual u USING (product_id)
)
SELECT *, GREATEST(expected - sold, 0) AS lost FROM expected
"""

# Stretches of the surplus line and the shortage line that overlap.
WAREHOUSE_TRANSFERS_SQL = f"""
WITH lines AS (
  SELECT product_id, location, quantity > reorder_point AS gives, ABS(quantity - reorder_point) AS units,
         SUM(ABS(quantity - reorder_point)) OVER (
           PARTITION BY product_id, quantity > reorder_point
           ORDER BY ABS(quantity - reorder_point) DESC, location ROWS UNBOUNDED PRECEDING) AS upto
  FROM ({CURRENT_STOCK_BY_PRODUCT_LOCATION_SQL}) stock
  WHERE quantity <> reorder_point
), moved AS (
  SELECT g.product_id, g.location AS from_location, t.location AS to_location,
         CAST(LEAST(g.upto, t.upto) - GREATEST(g.upto - g.units, t.upto - t.units) AS BIGINT) AS quantity
  FROM lines g JOIN lines t ON g.product_id = t.product_id AND g.gives AND NOT t.gives
)
SELECT * FROM moved WHERE quantity > 0
"""

# Every date of every product written out, with the sum of the seven dates from there on.
REORDER_POINT_SERVICE_LEVEL_SQL = f"""
WITH daily AS ({DAILY_DEMAND_SQL}),
dates AS (
  SELECT product_id, CAST(UNNEST(generate_series(
           CAST(MIN(demand_date) AS TIMESTAMP), CAST(MAX(demand_date) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS demand_date
  FROM daily GROUP BY product_id
), sums AS (
  SELECT product_id, SUM(COALESCE(total_quantity, 0)) OVER ahead AS demand, COUNT(*) OVER ahead AS days
  FROM dates LEFT JOIN daily USING (product_id, demand_date)
  WINDOW ahead AS (PARTITION BY product_id ORDER BY demand_date ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING)
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY demand) AS place,
         COUNT(*) OVER (PARTITION BY product_id) AS lead_times
  FROM sums WHERE days = 7
)
SELECT product_id, reorder_point, lead_times,
       CAST(COUNT(*) FILTER (demand <= reorder_point) AS DOUBLE) / lead_times AS covered,
       CAST(MIN(demand) FILTER (100 * place >= 95 * lead_times) AS BIGINT) AS needed_reorder_point
FROM ranked JOIN ({INVENTORY_POLICY_SQL}) policy USING (product_id)
GROUP BY product_id, reorder_point, lead_times
"""

REPLENISHMENT_PLAN_SQL = f"""
WITH stock AS (
  SELECT product_id, SUM(quantity) AS on_hand FROM ({CURRENT_STOCK_BY_PRODUCT_LOCATION_SQL}) s GROUP BY product_id
), latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY extracted_at DESC, extract_id DESC, position DESC) AS rn
  FROM ({FLATTENED_ORDERS_SQL}) flat WHERE id IS NOT NULL
), ordered AS (
  SELECT product_id, SUM(quantity) AS on_order FROM latest
  WHERE rn = 1 AND timestamp > (SELECT MAX(timestamp) FROM inventory_data) - INTERVAL 7 DAY
  GROUP BY product_id
)
SELECT product_id, CAST(COALESCE(on_hand, 0) AS BIGINT) AS on_hand, CAST(COALESCE(on_order, 0) AS BIGINT) AS on_order,
       reorder_point,
       CAST(CASE WHEN COALESCE(on_hand, 0) + COALESCE(on_order, 0) < reorder_point THEN CEIL(eoq) ELSE 0 END AS BIGINT)
         AS order_quantity
FROM ({INVENTORY_POLICY_SQL}) policy LEFT JOIN stock USING (product_id) LEFT JOIN ordered USING (product_id)
"""


def stockout_lost_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Every stockout with the sales it probably cost."""
    return stockouts.lost_demand(read_named(spark, folder, "inventory_data"), read_named(spark, folder, "demand_data"))


def warehouse_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Stock to move between warehouses before anything new is ordered."""
    return replenishment.warehouse_transfers(read_named(spark, folder, "inventory_data"))


def reorder_point_service_level(spark: SparkSession, folder: str) -> DataFrame:
    """How often the policy's reorder point would have covered a lead time's demand."""
    return replenishment.reorder_point_service_level(
        read_named(spark, folder, "demand_data"), read_named(spark, folder, "inventory_data")
    )


def replenishment_plan(spark: SparkSession, folder: str) -> DataFrame:
    """What to order now, counting stock at hand and orders on the way."""
    return replenishment.replenishment_plan(
        *(read_named(spark, folder, name) for name in ("demand_data", "inventory_data", "erp_extracts"))
    )
