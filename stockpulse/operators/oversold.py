"""Sales beside the stock last reported before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import event_date
from stockpulse.operators.selection import complete_rows


def sales_with_stock(demand: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every sale with the newest reading of its product, at any warehouse, that is not later and at
    most 24 hours older, and whether more was sold than that reading held; NULL without one.

    Sales and readings without time, product or quantity don't count. A reading that old is from
    the sale's own day or the day before, so a product's rows are spread over its days.
    """
    sales = complete_rows(demand.select("id", "timestamp", "product_id", "demand_quantity"))
    readings = complete_rows(inventory.select("id", "timestamp", "product_id", "quantity"))
    reading = F.struct("timestamp", "id", "quantity")
    marks = sales.select("*", F.lit(None).alias("reading")).unionByName(
        readings.select(
            "id", "timestamp", "product_id", F.lit(None).cast("int").alias("demand_quantity"), reading.alias("reading")
        )
    ).withColumn("day", event_date("timestamp"))
    # At equal times readings come first.
    so_far = (
        Window.partitionBy("product_id", "day")
        .orderBy("timestamp", F.col("demand_quantity").asc_nulls_first(), "id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    same_day = marks.withColumn("_same_day", F.last("reading", ignorenulls=True).over(so_far)).where("demand_quantity IS NOT NULL")
    day_before = readings.groupBy("product_id", F.date_add(event_date("timestamp"), 1).alias("day")).agg(F.max(reading).alias("_before"))
    newest = F.coalesce("_same_day", "_before")
    recent = F.when(newest["timestamp"] >= F.col("timestamp") - F.make_dt_interval(F.lit(1)), newest)
    return same_day.join(day_before, ["product_id", "day"], "left").select(
        F.col("id").alias("sale_id"),
        "product_id",
        "demand_quantity",
        recent["id"].alias("reading_id"),
        recent["quantity"].alias("stock"),
        (F.col("demand_quantity") > recent["quantity"]).alias("oversold"),
    )
