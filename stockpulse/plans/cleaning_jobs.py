"""Cleaning of the stored event tables, and storing them by date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.functions.columns import event_date
from stockpulse.operators.replays import without_replays
from stockpulse.operators.spellings import clean_spellings, count_spellings, with_clean_keys
from stockpulse.sources.tables import read_named, table_path
from stockpulse.workspace import new_run_folder

EVENT_TABLES = ("demand_data", "inventory_data")
KEY_COLUMNS = ("product_id", "location", "region")

# Copies of each event in plain SQL: all columns but the id make the event.
REMOVE_REPLAYED_EVENTS_SQL = """
SELECT 'demand_data' AS target, MIN(id) AS id, COUNT(*) AS copies FROM demand_data
GROUP BY timestamp, product_id, region, demand_quantity, price, promotion_active
UNION ALL
SELECT 'inventory_data', MIN(id), COUNT(*) FROM inventory_data
GROUP BY timestamp, product_id, location, quantity, reorder_point, unit_cost
"""

_TRIMMED_SQL = "trim(spelling, chr(32) || chr(9) || chr(10) || chr(13))"

# All spellings of a key with its most frequent one.
UNIFY_KEY_SPELLINGS_SQL = f"""
WITH stored AS (
  SELECT 'product_id' AS key_column, product_id AS spelling FROM demand_data
  UNION ALL SELECT 'product_id', product_id FROM inventory_data
  UNION ALL SELECT 'location', location FROM inventory_data
  UNION ALL SELECT 'region', region FROM demand_data
), texts AS (
  SELECT key_column, spelling, {_TRIMMED_SQL} AS text, COUNT(*) AS row_count,
         translate({_TRIMMED_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM stored WHERE spelling IS NOT NULL GROUP BY key_column, spelling
), ranked AS (
  SELECT key_column, key, text, ROW_NUMBER() OVER (PARTITION BY key_column, key ORDER BY SUM(row_count) DESC, text) AS rn
  FROM texts GROUP BY key_column, key, text
)
SELECT key_column, spelling, r.text AS clean_spelling, row_count
FROM texts JOIN ranked r USING (key_column, key) WHERE rn = 1
"""

PARTITION_EVENT_TABLES_SQL = """
SELECT 'demand_data' AS target, CAST(timestamp AS DATE) AS event_date, COUNT(*) AS row_count
FROM demand_data GROUP BY CAST(timestamp AS DATE)
UNION ALL
SELECT 'inventory_data', CAST(timestamp AS DATE), COUNT(*) FROM inventory_data GROUP BY CAST(timestamp AS DATE)
"""


def clean_event_tables(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write both event tables of ``folder`` to ``target`` with every event once.

    The cleaned tables keep all columns and gain ``copies``. Returns the id and the former number
    of copies of every row that stays.
    """
    reports = []
    for name in EVENT_TABLES:
        cleaned = table_path(target, name)
        without_replays(read_named(spark, folder, name)).write.parquet(cleaned)
        reports.append(spark.read.parquet(cleaned).select(F.lit(name).alias("target"), "id", "copies"))
    return reduce(DataFrame.unionByName, reports)


def remove_replayed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the folder's event tables of rows stored again after restarts."""
    return clean_event_tables(spark, folder, new_run_folder(spark, "cleaned-events"))


def unify_event_keys(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write both event tables of ``folder`` to ``target`` with one spelling per key, and return all
    spellings with the clean one and the rows that held them."""
    tables = {name: read_named(spark, folder, name) for name in EVENT_TABLES}
    # Written first: adaptive execution then knows how small the table of spellings is.
    path = f"{target}/key_spellings"
    clean_spellings(count_spellings(list(tables.values()), KEY_COLUMNS)).write.parquet(path)
    spellings = spark.read.parquet(path)
    for name, table in tables.items():
        with_clean_keys(table, spellings, KEY_COLUMNS).write.parquet(table_path(target, name))
    return spellings


def unify_key_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the folder's event tables of spelling variants."""
    return unify_event_keys(spark, folder, new_run_folder(spark, "unified-keys"))


def store_by_date(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write both event tables of ``folder`` to ``target`` in one folder per calendar date, and return
    how many rows each holds.

    Rows without a time have a folder of their own. A second run replaces the tables. Rows are
    gathered by date before writing, and a date with very many rows is split over several files.
    """
    reports = []
    for name in EVENT_TABLES:
        path = table_path(target, name)
        dated = read_named(spark, folder, name).withColumn("event_date", event_date("timestamp"))
        dated.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(path)
        stored = spark.read.schema(dated.schema).parquet(path)
        counts = stored.groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count"))
        reports.append(counts.select(F.lit(name).alias("target"), "event_date", "row_count"))
    return reduce(DataFrame.unionByName, reports)


def partition_event_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the folder's event tables by date, so that jobs over a time window read only its days."""
    return store_by_date(spark, folder, new_run_folder(spark, "events-by-date"))
