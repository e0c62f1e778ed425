"""Demand series reports and the model's feature table.

Every function takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame over the whole demand table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.operators import features
from stockpulse.operators.selection import recent_history
from stockpulse.schemas import FEATURE_COLUMNS
from stockpulse.sources.tables import read_named, replace_table, read_table
from stockpulse.workspace import new_run_folder

_GLOBAL_ORDER = "ORDER BY timestamp ASC NULLS FIRST, id"
_PRODUCT_ORDER = "PARTITION BY product_id ORDER BY timestamp ASC NULLS FIRST, id"


def _lags_sql(partition: str, keyed: bool) -> str:
    source = "demand_data WHERE product_id IS NOT NULL" if keyed else "demand_data"
    key = "product_id, " if keyed else ""
    return f"""
SELECT id, {key}
       LAG(demand_quantity, 1) OVER w AS demand_lag_1,
       LAG(demand_quantity, 7) OVER w AS demand_lag_7,
       LAG(demand_quantity, 30) OVER w AS demand_lag_30
FROM {source}
WINDOW w AS ({partition})
"""


def _rolling_sql(partition: str, keyed: bool, start: int, end: int, prefix: str) -> str:
    source = "demand_data WHERE product_id IS NOT NULL" if keyed else "demand_data"
    key = "product_id, " if keyed else ""
    bounds = f"ROWS BETWEEN {-start} PRECEDING AND " + ("CURRENT ROW" if end == 0 else f"{-end} PRECEDING")
    return f"""
SELECT id, {key}
       CASE WHEN COUNT(demand_quantity) OVER f = {end - start + 1}
            THEN AVG(CAST(demand_quantity AS DOUBLE)) OVER f END AS {prefix}_mean_7,
       CASE WHEN COUNT(demand_quantity) OVER f = {end - start + 1}
            THEN STDDEV_SAMP(CAST(demand_quantity AS DOUBLE)) OVER f END AS {prefix}_std_7
FROM {source}
WINDOW f AS ({partition} {bounds})
"""


def _features_sql(partition: str, keyed: bool) -> str:
    source = "demand_data WHERE product_id IS NOT NULL" if keyed else "demand_data"
    return f"""
SELECT * FROM (
  SELECT id, timestamp, product_id, region, demand_quantity, promotion_active,
         CAST(hour(timestamp) AS INTEGER) AS hour,
         CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
         CAST(month(timestamp) AS INTEGER) AS month,
         CAST(quarter(timestamp) AS INTEGER) AS quarter,
         CAST(LAG(demand_quantity, 1) OVER w AS DOUBLE) AS demand_lag_1,
         CAST(LAG(demand_quantity, 7) OVER w AS DOUBLE) AS demand_lag_7,
         CAST(LAG(demand_quantity, 30) OVER w AS DOUBLE) AS demand_lag_30,
         CASE WHEN COUNT(demand_quantity) OVER f = 7
              THEN AVG(CAST(demand_quantity AS DOUBLE)) OVER f END AS demand_rolling_mean_7,
         CASE WHEN COUNT(demand_quantity) OVER f = 7
              THEN STDDEV_SAMP(CAST(demand_quantity AS DOUBLE)) OVER f END AS demand_rolling_std_7,
         CAST(price AS DOUBLE) AS price,
         CAST(promotion_active AS INTEGER) * CAST(price AS DOUBLE) AS promotion_impact
  FROM {source}
  WINDOW w AS ({partition}), f AS ({partition} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
) rows_with_features
WHERE {' AND '.join(c + ' IS NOT NULL' for c in (
        'id', 'timestamp', 'product_id', 'region', 'demand_quantity', 'promotion_active', *FEATURE_COLUMNS))}
"""


# The global and per-product series in plain SQL, used to cross-check the block plan.
DEMAND_LAGS_SQL = _lags_sql(_GLOBAL_ORDER, False)
DEMAND_LAGS_PER_PRODUCT_SQL = _lags_sql(_PRODUCT_ORDER, True)
ROLLING_DEMAND_STATS_SQL = _rolling_sql(_GLOBAL_ORDER, False, -6, 0, "rolling")
ROLLING_DEMAND_STATS_PER_PRODUCT_SQL = _rolling_sql(_PRODUCT_ORDER, True, -6, 0, "rolling")
ROLLING_DEMAND_STATS_PRIOR_SQL = _rolling_sql(_PRODUCT_ORDER, True, -7, -1, "prior")
DEMAND_FEATURES_SQL = _features_sql(_GLOBAL_ORDER, False)
DEMAND_FEATURES_PER_PRODUCT_SQL = _features_sql(_PRODUCT_ORDER, True)

FEATURE_SCALING_STATS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, {i + 1} AS position, AVG(CAST({c} AS DOUBLE)) AS mean, "
    f"STDDEV_POP(CAST({c} AS DOUBLE)) AS std FROM ({DEMAND_FEATURES_SQL}) feats HAVING COUNT(*) > 0"
    for i, c in enumerate(FEATURE_COLUMNS)
)

STANDARDIZE_FEATURES_SQL = f"""
WITH feats AS ({DEMAND_FEATURES_SQL}),
stats AS (SELECT {', '.join(f'AVG(CAST({c} AS DOUBLE)) AS {c}_mean, STDDEV_POP(CAST({c} AS DOUBLE)) AS {c}_std' for c in FEATURE_COLUMNS)} FROM feats)
SELECT id, demand_quantity,
       {', '.join(f'CASE WHEN {c}_std = 0 THEN 0.0 ELSE ({c} - {c}_mean) / {c}_std END AS {c}' for c in FEATURE_COLUMNS)}
FROM feats, stats
"""

NAIVE_FORECAST_ERRORS_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       AVG(ABS(demand_quantity - demand_lag_1)) AS mae,
       SQRT(AVG((demand_quantity - demand_lag_1) * (demand_quantity - demand_lag_1))) AS rmse
FROM ({DEMAND_FEATURES_SQL}) feats
HAVING COUNT(*) > 0
"""


RECENT_DEMAND_HISTORY_SQL = """
SELECT * FROM demand_data
WHERE timestamp > (SELECT MAX(timestamp) FROM demand_data) - INTERVAL 90 DAY
"""


def _demand(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "demand_data")


def recent_demand_history(spark: SparkSession, folder: str) -> DataFrame:
    """Demand rows of the 90 days before the newest demand event, the training window."""
    demand = _demand(spark, folder)
    return recent_history(demand, demand.select(F.max("timestamp")).scalar(), 90)


def demand_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity 1, 7 and 30 transactions earlier over the single global series."""
    return features.demand_lags(_demand(spark, folder))


def demand_lags_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity 1, 7 and 30 transactions earlier within each product's series."""
    return features.demand_lags(_demand(spark, folder), ("product_id",))


def rolling_demand_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-transaction rolling mean and deviation over the global series."""
    return features.rolling_demand_stats(_demand(spark, folder))


def rolling_demand_stats_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-transaction rolling mean and deviation within each product."""
    return features.rolling_demand_stats(_demand(spark, folder), ("product_id",))


def rolling_demand_stats_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and deviation of each product's seven previous transactions, row excluded."""
    return features.rolling_demand_stats(_demand(spark, folder), ("product_id",), include_current=False)


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the global feature table, write it for training, and return the stored table."""
    table = features.demand_features(_demand(spark, folder))
    target = f"{new_run_folder(spark, 'features')}/demand_features"
    replace_table(table, target)
    return read_table(spark, target)


def demand_features_per_product(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with each product as its own series."""
    return features.demand_features(_demand(spark, folder), ("product_id",))


def feature_scaling_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population deviation of each feature over the global feature table."""
    return features.feature_scaling_stats(features.demand_features(_demand(spark, folder)))


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """The global feature table scaled as the model sees it."""
    table = features.demand_features(_demand(spark, folder)).checkpoint(eager=True)
    return features.standardize_features(table)


def naive_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """MAE and RMSE of predicting each transaction as the previous one."""
    return features.naive_forecast_errors(features.demand_features(_demand(spark, folder)))
