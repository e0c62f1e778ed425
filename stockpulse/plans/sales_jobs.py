"""Sales reports: revenue classes and monthly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.operators import sales
from stockpulse.sources.tables import read_named

REVENUE_CLASSES_SQL = """
WITH products AS (
  SELECT product_id, CAST(SUM(demand_quantity * price) AS DECIMAL(38,2)) AS revenue FROM demand_data
  WHERE product_id IS NOT NULL AND demand_quantity IS NOT NULL AND price IS NOT NULL
  GROUP BY product_id
), ranked AS (
  SELECT *, CAST(COALESCE(SUM(revenue) OVER (
             ORDER BY revenue DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS DECIMAL(38,2)) AS revenue_before
  FROM products
)
SELECT *, CASE WHEN revenue_before * 100 < (SELECT SUM(revenue) FROM products) * 80 THEN 'A'
               WHEN revenue_before * 100 < (SELECT SUM(revenue) FROM products) * 95 THEN 'B' ELSE 'C' END AS class
FROM ranked
"""

MONTHLY_SALES_REPORT_SQL = """
SELECT * FROM (
  SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, region, product_id,
         CAST(SUM(demand_quantity) AS BIGINT) AS units, CAST(SUM(demand_quantity * price) AS DECIMAL(38,2)) AS revenue
  FROM demand_data
  WHERE id IS NOT NULL AND timestamp IS NOT NULL AND product_id IS NOT NULL AND region IS NOT NULL
    AND demand_quantity IS NOT NULL AND price IS NOT NULL AND promotion_active IS NOT NULL
  GROUP BY ROLLUP (CAST(date_trunc('month', timestamp) AS DATE), region, product_id)) report
WHERE units IS NOT NULL
"""


def revenue_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Products in classes A, B and C by their share of revenue."""
    return sales.revenue_classes(read_named(spark, folder, "demand_data"))


def monthly_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Units and revenue per month, region and product, with subtotals."""
    return sales.monthly_sales(read_named(spark, folder, "demand_data"))
