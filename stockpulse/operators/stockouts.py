"""Spells without stock, and the demand lost in them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import days_between, event_date
from stockpulse.operators.selection import complete_rows, latest_per_key
from stockpulse.operators.sequence import over_sequence

STOCK_KEYS = ("product_id", "location")


def spells(
    readings: DataFrame,
    condition: Column,
    keys: Sequence[str] = STOCK_KEYS,
    partitions: int | None = None,
    newest: Column | None = None,
) -> DataFrame:
    """Longest runs of readings for which ``condition`` holds, one row each.

    ``readings`` needs ``id``, ``timestamp`` and ``keys``, none of them NULL; each key is a
    series of its own, ordered by time, then id. A spell has the id and time of its first
    reading as ``first_reading_id`` and ``started_at``, and lasts until the next reading after the
    run, or, if there is none, until ``newest``, by default the time of the newest reading of all.

    Only readings that differ from the one before matter, and the ordered series are cut into
    blocks, so a product with very many readings does not end up in one task.
    """
    marked = readings.select(*keys, "timestamp", "id", condition.alias("_inside"))
    changes = (
        over_sequence(marked, "_inside", keys, (1,), (), partitions=partitions)
        .where(F.col("_inside") != F.coalesce("lag_1", F.lit(False)))
        .select(*marked.columns, F.struct("id", "timestamp").alias("_first"))
        .checkpoint()
    )
    # Changes alternate, so the one before an end is the start it belongs to.
    closed = (
        over_sequence(changes, "_first", keys, (1,), (), partitions=partitions)
        .where(~F.col("_inside"))
        .select(F.col("lag_1").alias("_first"), *keys, F.col("timestamp").alias("ended_at"))
    )
    if newest is None:
        newest = readings.select(F.max("timestamp")).scalar()
    still_open = latest_per_key(changes, keys).where("_inside").select("_first", *keys, newest.alias("ended_at"))
    return closed.unionByName(still_open).select(
        F.col("_first.id").alias("first_reading_id"), *keys, F.col("_first.timestamp").alias("started_at"), "ended_at"
    )


def stockouts(inventory: DataFrame) -> DataFrame:
    """Spells in which a product had no stock at a warehouse.

    Readings without time, product, warehouse or quantity don't count.
    """
    readings = complete_rows(inventory.select("id", "timestamp", *STOCK_KEYS, "quantity"))
    return spells(readings, F.col("quantity") <= 0)


def quantity_between(periods: DataFrame, sales: DataFrame) -> DataFrame:
    """``period`` and ``sold``, the units sold from ``started_at`` until before ``ended_at``.

    ``periods`` holds ``period`` (a unique id), ``product_id`` and the two times, ``sales`` holds
    ``product_id``, ``timestamp`` and ``demand_quantity``. Periods may be long and overlap, so they
    are not joined with their sales: what a product sold before a moment is looked up for
    both ends, from the total of earlier days and the running total of the day itself.
    """
    ends = F.explode(
        F.array(
            F.struct(F.col("started_at").alias("at"), F.lit(-1).alias("sign")),
            F.struct(F.col("ended_at").alias("at"), F.lit(1).alias("sign")),
        )
    )
    none = F.lit(None).cast("long")
    moments = periods.select("period", "product_id", ends.alias("end")).select(
        "product_id", F.col("end.at").alias("at"), "period", F.col("end.sign").alias("sign"), none.alias("quantity")
    )
    sold = sales.select(
        "product_id", F.col("timestamp").alias("at"), none.alias("period"), F.lit(None).cast("int").alias("sign"),
        F.col("demand_quantity").cast("long").alias("quantity"),
    )
    marks = moments.unionByName(sold).withColumn("day", event_date("at"))
    # A sale at the very moment is not before it.
    earlier_that_day = (
        Window.partitionBy("product_id", "day")
        .orderBy("at", F.col("quantity").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    earlier_days = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (
        marks.groupBy("product_id", "day")
        .agg(F.sum("quantity").alias("_total"))
        .select("product_id", "day", F.coalesce(F.sum("_total").over(earlier_days), F.lit(0)).alias("_before"))
    )
    looked_up = marks.withColumn("_that_day", F.sum("quantity").over(earlier_that_day)).where("period IS NOT NULL")
    total = F.col("_before") + F.coalesce("_that_day", F.lit(0))
    return (
        looked_up.join(days, ["product_id", "day"])
        .groupBy("period")
        .agg(F.sum(F.col("sign") * total).alias("sold"))
    )


def lost_demand(inventory: DataFrame, demand: DataFrame) -> DataFrame:
    """Every stockout with the units sold meanwhile, those expected at the product's usual rate,
    and how many fewer were sold than expected.

    Sales name no warehouse, so all sales of the product count. The usual rate is its whole
    demand over the calendar days from its first to its last sale.
    """
    sales = complete_rows(demand.select("timestamp", "product_id", "demand_quantity"))
    spans = stockouts(inventory)
    sold = quantity_between(spans.withColumnRenamed("first_reading_id", "period"), sales)
    days = F.date_diff(event_date(F.max("timestamp")), event_date(F.min("timestamp"))) + 1
    usual = sales.groupBy("product_id").agg((F.sum("demand_quantity") / days).alias("_rate"))
    expected = F.coalesce(F.col("_rate") * days_between("started_at", "ended_at"), F.lit(0.0))
    return (
        spans.join(sold, F.col("first_reading_id") == F.col("period"))
        .join(usual, "product_id", "left")
        .select(*spans.columns, "sold", expected.alias("expected"))
        .withColumn("lost", F.greatest(F.col("expected") - F.col("sold"), F.lit(0.0)))
    )
