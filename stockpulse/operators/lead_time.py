"""How long orders took to arrive, read off the stock levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import days_between
from stockpulse.operators.selection import complete_rows
from stockpulse.operators.sequence import over_sequence


def rising_readings(inventory: DataFrame) -> DataFrame:
    """Product and time of the readings above the reading before at the same warehouse.

    Readings without time, product, warehouse or quantity don't count.
    """
    readings = complete_rows(inventory.select("id", "timestamp", "product_id", "location", "quantity"))
    series = over_sequence(readings, "quantity", ("product_id", "location"), (1,), ())
    return series.where(F.col("quantity") > F.col("lag_1")).select("product_id", "timestamp")


def order_fill_lead_time(orders: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every order with the time its product's stock next rose at any warehouse, and the days
    until then; both NULL if it never did, or if the order lacks a product or a time.

    Orders meet the rises of their own day first, so even a product with very many orders is
    spread over its days. An order after its day's last rise takes the first rise of the next
    day that has one, looked up in a table of one row per product and day.
    """
    stamped = orders.select("id", "product_id", F.col("timestamp").alias("order_time"))
    known = F.col("product_id").isNotNull() & F.col("order_time").isNotNull()
    rises = rising_readings(inventory)
    marks = (
        stamped.where(known)
        .select("*", F.col("order_time").alias("_at"), F.lit(None).cast("timestamp_ntz").alias("_rise"))
        .unionByName(
            rises.select("product_id", F.col("timestamp").alias("_at"), F.col("timestamp").alias("_rise")),
            allowMissingColumns=True,
        )
        .withColumn("_day", F.to_date("_at"))
    )
    # Latest first. Of equal times orders come first, as a rise fills only orders before it.
    later = (
        Window.partitionBy("product_id", "_day")
        .orderBy(F.col("_at").desc(), F.col("_rise").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_day = marks.withColumn("_filled", F.min("_rise").over(later)).where(F.col("_rise").isNull())
    later_days = (
        Window.partitionBy("product_id").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    next_days = (
        marks.groupBy("product_id", "_day")
        .agg(F.min("_rise").alias("_first"))
        .select("product_id", "_day", F.min("_first").over(later_days).alias("_next"))
    )
    filled = same_day.join(next_days, ["product_id", "_day"], "left").select(
        "id", "product_id", "order_time", F.coalesce("_filled", "_next").alias("filled_at")
    )
    unknown = stamped.where(~known).withColumn("filled_at", F.lit(None).cast("timestamp_ntz"))
    return filled.unionByName(unknown).withColumn("lead_days", days_between("order_time", "filled_at"))
