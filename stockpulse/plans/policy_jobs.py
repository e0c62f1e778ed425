"""The inventory policy as a job, and the reports built on its per-product figures.

Every function named after a report takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame over whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse import schemas
from stockpulse.operators import policy
from stockpulse.operators.policy import DEFAULT_POLICY, PolicyParameters
from stockpulse.operators.selection import has_rows
from stockpulse.sources.tables import ensure_table, read_named, read_table, replace_table
from stockpulse.workspace import new_run_folder, shared_root

# The policy over the stored tables in plain SQL, used to cross-check the DataFrame plan.
INVENTORY_POLICY_SQL = """
WITH complete AS (
  SELECT * FROM demand_data
  WHERE id IS NOT NULL AND timestamp IS NOT NULL AND product_id IS NOT NULL AND region IS NOT NULL
    AND demand_quantity IS NOT NULL AND price IS NOT NULL AND promotion_active IS NOT NULL
), daily AS (
  SELECT product_id, CAST(timestamp AS DATE) AS demand_date, SUM(demand_quantity) AS total
  FROM complete GROUP BY product_id, CAST(timestamp AS DATE)
), stats AS (
  SELECT product_id, CAST(SUM(total) AS DOUBLE) / COUNT(*) AS d,
         COALESCE(STDDEV_SAMP(CAST(total AS DOUBLE)), 0) AS s
  FROM daily GROUP BY product_id
), latest AS (
  SELECT product_id, unit_cost FROM (
    SELECT product_id, unit_cost,
           ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
    FROM inventory_data WHERE product_id IS NOT NULL) ranked
  WHERE rn = 1 AND unit_cost IS NOT NULL
), calc AS (
  SELECT stats.product_id, d, 365 * d AS annual, latest.unit_cost,
         365 * d > 0 AND CAST(latest.unit_cost AS DOUBLE) > 0 AS valid,
         SQRT(2 * 50.0 * 365 * d / (0.20 * CAST(latest.unit_cost AS DOUBLE))) AS eoq,
         1.6448536269514722 * (s * SQRT(7.0)) AS safety
  FROM stats JOIN latest ON stats.product_id = latest.product_id
)
SELECT product_id,
       CAST(CAST(annual AS VARCHAR) AS DECIMAL(18,2)) AS annual_demand,
       CAST(CAST(d AS VARCHAR) AS DECIMAL(18,2)) AS avg_daily_demand,
       unit_cost,
       CAST(CAST(CASE WHEN valid THEN eoq ELSE 0.0 END AS VARCHAR) AS DECIMAL(18,2)) AS eoq,
       CAST(CAST(CASE WHEN valid THEN 7 * d + safety ELSE 0.0 END AS VARCHAR) AS DECIMAL(18,2)) AS reorder_point,
       CAST(CAST(CASE WHEN valid THEN safety ELSE 0.0 END AS VARCHAR) AS DECIMAL(18,2)) AS safety_stock
FROM calc
"""


_COMPLETE_DEMAND = """
  SELECT * FROM demand_data
  WHERE id IS NOT NULL AND timestamp IS NOT NULL AND product_id IS NOT NULL AND region IS NOT NULL
    AND demand_quantity IS NOT NULL AND price IS NOT NULL AND promotion_active IS NOT NULL
"""

_NEWEST_READING = """
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY product_id ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
    FROM inventory_data WHERE product_id IS NOT NULL) ranked
  WHERE rn = 1
"""

DAILY_DEMAND_SQL = f"""
SELECT product_id, CAST(timestamp AS DATE) AS demand_date,
       CAST(SUM(demand_quantity) AS BIGINT) AS total_quantity, CAST(COUNT(*) AS BIGINT) AS row_count
FROM ({_COMPLETE_DEMAND}) complete GROUP BY product_id, CAST(timestamp AS DATE)
"""

DEMAND_RATE_SQL = f"""
SELECT product_id, CAST(SUM(total_quantity) AS BIGINT) AS total_quantity,
       CAST(COUNT(*) AS BIGINT) AS active_days,
       CAST(SUM(total_quantity) AS DOUBLE) / COUNT(*) AS avg_daily_demand,
       365 * (CAST(SUM(total_quantity) AS DOUBLE) / COUNT(*)) AS annual_demand
FROM ({DAILY_DEMAND_SQL}) daily GROUP BY product_id
"""

DEMAND_VARIABILITY_SQL = f"""
SELECT product_id, CAST(COUNT(*) AS BIGINT) AS active_days,
       AVG(CAST(total_quantity AS DOUBLE)) AS mean_daily_demand,
       COALESCE(STDDEV_SAMP(CAST(total_quantity AS DOUBLE)), 0) AS daily_std
FROM ({DAILY_DEMAND_SQL}) daily GROUP BY product_id
"""

DEMAND_WITH_LATEST_COST_SQL = f"""
SELECT d.*, n.unit_cost
FROM ({_COMPLETE_DEMAND}) d JOIN ({_NEWEST_READING}) n ON d.product_id = n.product_id
WHERE n.unit_cost IS NOT NULL
"""

REORDER_POINT_GAP_SQL = f"""
SELECT p.product_id, n.reorder_point AS feed_reorder_point, p.reorder_point AS policy_reorder_point,
       CAST(p.reorder_point - n.reorder_point AS DECIMAL(18,2)) AS gap
FROM ({INVENTORY_POLICY_SQL}) p JOIN ({_NEWEST_READING}) n ON p.product_id = n.product_id
"""

POLICY_REORDER_ALERTS_SQL = f"""
SELECT p.product_id, n.quantity AS on_hand, p.reorder_point, p.eoq,
       n.quantity < p.reorder_point AS reorder_now
FROM ({INVENTORY_POLICY_SQL}) p JOIN ({_NEWEST_READING}) n ON p.product_id = n.product_id
"""

STOCK_COVER_DAYS_SQL = f"""
SELECT n.product_id, n.quantity AS on_hand, r.avg_daily_demand,
       CASE WHEN r.avg_daily_demand > 0 THEN n.quantity / r.avg_daily_demand END AS cover_days
FROM ({_NEWEST_READING}) n LEFT JOIN ({DEMAND_RATE_SQL}) r ON n.product_id = r.product_id
"""


INVENTORY_POLICY_CALENDAR_DAYS_SQL = f"""
WITH daily AS ({DAILY_DEMAND_SQL}),
stats AS (
  SELECT product_id, CAST(SUM(total_quantity) AS DOUBLE) AS t,
         SUM(CAST(total_quantity AS DOUBLE) * CAST(total_quantity AS DOUBLE)) AS t2,
         CAST(date_diff('day', MIN(demand_date), MAX(demand_date)) + 1 AS DOUBLE) AS n
  FROM daily GROUP BY product_id
), calc AS (
  SELECT s.product_id, t / n AS d, 365 * (t / n) AS annual, l.unit_cost,
         CASE WHEN n > 1 THEN SQRT(GREATEST((t2 - n * (t / n) * (t / n)) / (n - 1), 0.0)) ELSE 0.0 END AS s
  FROM stats s JOIN ({_NEWEST_READING}) l ON s.product_id = l.product_id
  WHERE l.unit_cost IS NOT NULL
), figures AS (
  SELECT *, annual > 0 AND CAST(unit_cost AS DOUBLE) > 0 AS valid,
         SQRT(2 * 50.0 * annual / (0.20 * CAST(unit_cost AS DOUBLE))) AS eoq,
         1.6448536269514722 * (s * SQRT(7.0)) AS safety
  FROM calc
)
SELECT product_id,
       CAST(CAST(annual AS VARCHAR) AS DECIMAL(18,2)) AS annual_demand,
       CAST(CAST(d AS VARCHAR) AS DECIMAL(18,2)) AS avg_daily_demand,
       unit_cost,
       CAST(CAST(CASE WHEN valid THEN eoq ELSE 0.0 END AS VARCHAR) AS DECIMAL(18,2)) AS eoq,
       CAST(CAST(CASE WHEN valid THEN 7 * d + safety ELSE 0.0 END AS VARCHAR) AS DECIMAL(18,2)) AS reorder_point,
       CAST(CAST(CASE WHEN valid THEN safety ELSE 0.0 END AS VARCHAR) AS DECIMAL(18,2)) AS safety_stock
FROM figures
"""


def run_inventory_policy(
    spark: SparkSession,
    demand: DataFrame,
    inventory: DataFrame,
    target: str,
    params: PolicyParameters = DEFAULT_POLICY,
) -> DataFrame:
    """Compute the policy and replace the stored table at ``target`` with it.

    Both inputs are checked before anything is written. If either is empty, or no product
    is common to both, a typed empty result is returned and the stored table is left as it
    is. The per-product result is checkpointed (one row per product, far smaller than the
    inputs), so the emptiness check and the write read the same rows and the inputs are
    scanned once.
    """
    empty = spark.createDataFrame([], schemas.INVENTORY_POLICY)
    if not has_rows(demand, inventory):
        return empty
    result = policy.inventory_policy(demand, inventory, params).checkpoint(eager=True)
    if result.isEmpty():
        return empty
    replace_table(result, target)
    return read_table(spark, target, schemas.INVENTORY_POLICY)


def _order_figures(stored_policy: DataFrame, prefix: str) -> DataFrame:
    return stored_policy.select("product_id", *[F.col(c).alias(f"{prefix}_{c}") for c in ("eoq", "reorder_point")])


def update_inventory_policy(
    spark: SparkSession,
    demand: DataFrame,
    inventory: DataFrame,
    target: str,
    params: PolicyParameters = DEFAULT_POLICY,
) -> DataFrame:
    """Replace the policy stored at ``target`` and return how each product's order quantity and
    reorder point moved; NULL on the side that lacks the product.

    The old figures are set aside before the table is replaced. If the new policy is empty, the
    stored one stays.
    """
    shared_root(spark)
    stored = ensure_table(spark, target, schemas.INVENTORY_POLICY)
    before = _order_figures(stored, "old").checkpoint(eager=True)
    after = _order_figures(run_inventory_policy(spark, demand, inventory, target, params), "new")
    return before.join(after, "product_id", "full_outer").select(
        "product_id", "old_eoq", "new_eoq", "old_reorder_point", "new_reorder_point"
    )


def inventory_policy_changes(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Changes of the stored policy since the run ``days`` days before the newest sale."""
    target = f"{new_run_folder(spark, 'policy-changes')}/inventory_optimization"
    demand, inventory = read_named(spark, folder, "demand_data"), read_named(spark, folder, "inventory_data")
    earlier = F.col("timestamp") < demand.select(F.max("timestamp")).scalar() - F.make_dt_interval(F.lit(days))
    update_inventory_policy(spark, demand.where(earlier), inventory.where(earlier), target)
    return update_inventory_policy(spark, demand, inventory, target)


def inventory_policy(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship job: store and return the policy of every product with default constants."""
    target = f"{new_run_folder(spark, 'policy')}/inventory_optimization"
    return run_inventory_policy(
        spark, read_named(spark, folder, "demand_data"), read_named(spark, folder, "inventory_data"), target
    )


def inventory_policy_calendar_days(spark: SparkSession, folder: str) -> DataFrame:
    """The policy with idle days between a product's first and last sale counted as zero."""
    return policy.inventory_policy(
        read_named(spark, folder, "demand_data"), read_named(spark, folder, "inventory_data"), count_idle_days=True
    )


def daily_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Daily total demand per product and calendar date."""
    return policy.daily_demand(read_named(spark, folder, "demand_data"))


def demand_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Total, active days, average daily and annual demand per product."""
    return policy.demand_rate(read_named(spark, folder, "demand_data"))


def demand_variability(spark: SparkSession, folder: str) -> DataFrame:
    """Sample deviation of each product's daily totals."""
    return policy.demand_variability(read_named(spark, folder, "demand_data"))


def demand_with_latest_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Complete demand rows with their product's latest unit cost."""
    return policy.with_latest_cost(
        read_named(spark, folder, "demand_data"), read_named(spark, folder, "inventory_data")
    )


def reorder_point_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Feed reorder point against the computed one, per product of the policy."""
    return policy.reorder_point_gap(
        read_named(spark, folder, "demand_data"), read_named(spark, folder, "inventory_data")
    )


def policy_reorder_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Products whose newest stock is below the computed reorder point."""
    return policy.policy_reorder_alerts(
        read_named(spark, folder, "demand_data"), read_named(spark, folder, "inventory_data")
    )


def stock_cover_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days of cover of each product's newest reading."""
    return policy.stock_cover_days(
        read_named(spark, folder, "inventory_data"), read_named(spark, folder, "demand_data")
    )
