"""Stock and demand reports of the overview dashboard, over whole tables or the newest rows.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import kpis
from stockpulse.operators.selection import below_reorder_point, latest_per_key, most_recent
from stockpulse.sources.tables import read_named

DASHBOARD_ROWS = 1000

# Newest-row windows and per-product newest readings in plain SQL, used as cross-checks.
NEWEST_DEMAND_SQL = """
SELECT * FROM demand_data ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 1000
"""

NEWEST_INVENTORY_SQL = """
SELECT * FROM inventory_data ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 1000
"""

LATEST_INVENTORY_PER_PRODUCT_SQL = """
SELECT id, timestamp, product_id, location, quantity, reorder_point, unit_cost FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
  FROM inventory_data WHERE product_id IS NOT NULL) ranked
WHERE rn = 1
"""

CURRENT_STOCK_BY_PRODUCT_LOCATION_SQL = """
SELECT product_id, location, quantity, reorder_point, unit_cost, timestamp AS as_of_time,
       id AS reading_id, quantity < reorder_point AS below_reorder
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id, location
                               ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
  FROM inventory_data WHERE product_id IS NOT NULL AND location IS NOT NULL) ranked
WHERE rn = 1
"""

STOCKOUT_READINGS_SQL = """
SELECT * FROM inventory_data WHERE quantity < reorder_point
"""

DEMAND_BY_REGION_FULL_SQL = """
SELECT region, CAST(COALESCE(SUM(demand_quantity), 0) AS BIGINT) AS total_demand
FROM demand_data WHERE region IS NOT NULL GROUP BY region
"""

DEMAND_BY_REGION_SQL = """
SELECT region, CAST(COALESCE(SUM(demand_quantity), 0) AS BIGINT) AS total_demand
FROM (SELECT * FROM demand_data ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 1000) newest
WHERE region IS NOT NULL GROUP BY region
"""

DAILY_DEMAND_BY_REGION_SQL = """
SELECT CAST(timestamp AS DATE) AS demand_date, region,
       CAST(COALESCE(SUM(demand_quantity), 0) AS BIGINT) AS total_demand,
       CAST(COUNT(*) AS BIGINT) AS transactions
FROM demand_data WHERE timestamp IS NOT NULL AND region IS NOT NULL
GROUP BY CAST(timestamp AS DATE), region
"""

_INVENTORY_BY_LOCATION_TEMPLATE = """
SELECT location, CAST(COALESCE(SUM(quantity), 0) AS BIGINT) AS total_quantity FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
  FROM {source} WHERE product_id IS NOT NULL) ranked
WHERE rn = 1 AND location IS NOT NULL GROUP BY location
"""

INVENTORY_BY_LOCATION_FULL_SQL = _INVENTORY_BY_LOCATION_TEMPLATE.format(source="inventory_data")

INVENTORY_BY_LOCATION_SQL = _INVENTORY_BY_LOCATION_TEMPLATE.format(
    source="(SELECT * FROM inventory_data ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 1000) newest"
)

_OVERVIEW_TEMPLATE = """
WITH inv AS ({inventory}), dem AS ({demand}),
newest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
    FROM inv WHERE product_id IS NOT NULL) ranked
  WHERE rn = 1)
SELECT CAST((SELECT COUNT(DISTINCT product_id) FROM inv) AS BIGINT) AS products_tracked,
       (SELECT AVG(CAST(demand_quantity AS DOUBLE)) FROM dem) AS avg_transaction_demand,
       CAST((SELECT COALESCE(SUM(quantity), 0) FROM newest) AS BIGINT) AS total_current_inventory,
       CAST((SELECT COUNT(*) FROM inv WHERE quantity < reorder_point) AS BIGINT) AS stockout_risk
WHERE (SELECT COUNT(*) FROM inv) > 0 AND (SELECT COUNT(*) FROM dem) > 0
"""

OVERVIEW_KPIS_FULL_SQL = _OVERVIEW_TEMPLATE.format(
    inventory="SELECT * FROM inventory_data", demand="SELECT * FROM demand_data"
)

OVERVIEW_KPIS_SQL = _OVERVIEW_TEMPLATE.format(
    inventory="SELECT * FROM inventory_data ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 1000",
    demand="SELECT * FROM demand_data ORDER BY timestamp DESC NULLS LAST, id DESC LIMIT 1000",
)

STOCKOUT_RISK_BY_LOCATION_SQL = f"""
SELECT location, CAST(COUNT(*) AS BIGINT) AS products_tracked,
       CAST(COUNT(*) FILTER (WHERE quantity < reorder_point) AS BIGINT) AS products_at_risk
FROM ({CURRENT_STOCK_BY_PRODUCT_LOCATION_SQL}) newest
GROUP BY location
"""

STOCKOUT_RISK_LATEST_SQL = """
WITH newest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
    FROM inventory_data WHERE product_id IS NOT NULL) ranked
  WHERE rn = 1)
SELECT CAST(COUNT(*) AS BIGINT) AS products_tracked,
       CAST(COUNT(*) FILTER (WHERE quantity < reorder_point) AS BIGINT) AS products_at_risk
FROM newest
HAVING (SELECT COUNT(*) FROM inventory_data) > 0
"""


def _demand(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "demand_data")


def _inventory(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "inventory_data")


def overview_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """The four headline figures over the newest 1,000 rows of each table."""
    return kpis.overview_kpis(_demand(spark, folder), _inventory(spark, folder), DASHBOARD_ROWS)


def overview_kpis_full(spark: SparkSession, folder: str) -> DataFrame:
    """The four headline figures over every row of both tables."""
    return kpis.overview_kpis(_demand(spark, folder), _inventory(spark, folder), None)


def demand_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per region over the newest 1,000 demand rows."""
    return kpis.demand_by_region(_demand(spark, folder), DASHBOARD_ROWS)


def demand_by_region_full(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per region over the whole demand table."""
    return kpis.demand_by_region(_demand(spark, folder), None)


def daily_demand_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Demand per calendar date and region."""
    return kpis.daily_demand_by_region(_demand(spark, folder))


def inventory_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Current stock per warehouse over the newest 1,000 readings."""
    return kpis.inventory_by_location(_inventory(spark, folder), DASHBOARD_ROWS)


def inventory_by_location_full(spark: SparkSession, folder: str) -> DataFrame:
    """Current stock per warehouse over the whole inventory table."""
    return kpis.inventory_by_location(_inventory(spark, folder), None)


def latest_inventory_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's newest stock reading, whole row."""
    return latest_per_key(_inventory(spark, folder), ("product_id",))


def current_stock_by_product_location(spark: SparkSession, folder: str) -> DataFrame:
    """Newest reading of every product and warehouse pair."""
    return kpis.current_stock_by_product_location(_inventory(spark, folder))


def stockout_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading below the reorder point sent with it, outdated ones included."""
    return below_reorder_point(_inventory(spark, folder))


def stockout_risk_by_location(spark: SparkSession, folder: str) -> DataFrame:
    """Products tracked and products below their reorder point, per warehouse."""
    return kpis.stockout_risk_by_location(_inventory(spark, folder))


def stockout_risk_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Products below their reorder point on their newest reading."""
    return kpis.stockout_risk_latest(_inventory(spark, folder))


def most_recent_demand(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 1,000 demand rows."""
    return most_recent(_demand(spark, folder), DASHBOARD_ROWS)


def most_recent_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The newest 1,000 stock readings."""
    return most_recent(_inventory(spark, folder), DASHBOARD_ROWS)


def approx_products_tracked(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct products with stock readings."""
    return kpis.approx_products_tracked(_inventory(spark, folder))
