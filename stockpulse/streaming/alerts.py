"""Alerts for stock that stays low, kept current while stock messages stream in.

The streaming state holds one row per product, warehouse and day: the day's readings. What is
written for a day after every micro-batch is short: its newest time and its turning points, the
readings at which stock turned low or recovered. A late message changes its own day only,
and the alerts follow from the turning points of all days, so they can still be added, moved
or withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stockpulse.functions.columns import event_date
from stockpulse.operators.selection import complete_rows
from stockpulse.operators.stockouts import STOCK_KEYS, spells
from stockpulse.streaming.maintained import read_maintained

LOW_STOCK_DAY_KEYS = (*STOCK_KEYS, "day")
ALERT_HOURS = 24

_TURN = StructType(
    [StructField("timestamp", TimestampNTZType()), StructField("id", LongType()), StructField("low", BooleanType())]
)
LOW_STOCK_DAYS_SCHEMA = StructType(
    [
        StructField("product_id", StringType()),
        StructField("location", StringType()),
        StructField("day", DateType()),
        StructField("newest", TimestampNTZType()),
        StructField("turns", ArrayType(_TURN)),
    ]
)


def low_stock_days(inventory: DataFrame) -> DataFrame:
    """Per product, warehouse and day: the newest time, and the day's first reading and those that
    differ from the one before in being below their reorder point.

    Readings with a NULL in a column that matters don't count.
    """
    readings = complete_rows(inventory.select("id", "timestamp", *STOCK_KEYS, "quantity", "reorder_point"))
    reading = F.struct("timestamp", "id", (F.col("quantity") < F.col("reorder_point")).alias("low"))
    days = readings.groupBy(*STOCK_KEYS, event_date("timestamp").alias("day")).agg(
        F.max("timestamp").alias("newest"), F.array_sort(F.collect_list(reading)).alias("_all")
    )
    turns = F.filter("_all", lambda r, i: (i == 0) | (r["low"] != F.get(F.col("_all"), i - 1)["low"]))
    return days.select(*LOW_STOCK_DAY_KEYS, "newest", turns.alias("turns"))


def alerts_from_days(days: DataFrame, hours: int = ALERT_HOURS) -> DataFrame:
    """One alert for every spell below the reorder point that has lasted ``hours`` or longer.

    A spell lasts until the next reading that is not low or, without one, until the newest reading
    of any product, so an alert does not wait for the product's next message.
    """
    turns = days.select(*STOCK_KEYS, F.explode("turns").alias("t")).select(*STOCK_KEYS, "t.*")
    low = spells(turns, F.col("low"), newest=days.select(F.max("newest")).scalar())
    alert_at = F.col("started_at") + F.make_dt_interval(F.lit(0), F.lit(hours))
    return low.select(
        F.col("first_reading_id").alias("reading_id"),
        *STOCK_KEYS,
        F.col("started_at").alias("low_since"),
        alert_at.alias("alert_at"),
        "ended_at",
    ).where("ended_at >= alert_at").drop("ended_at")


def read_alerts(spark: SparkSession, table: str, hours: int = ALERT_HOURS) -> DataFrame:
    """The alerts as of the last finished micro-batch of the query that maintains ``table``."""
    return alerts_from_days(read_maintained(spark, table, LOW_STOCK_DAYS_SCHEMA, LOW_STOCK_DAY_KEYS), hours)
