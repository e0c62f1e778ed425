"""What to order and what to move: stock held against reorder points and the policy's promise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import parse_timestamp
from stockpulse.operators.policy import DEFAULT_POLICY, PolicyParameters, daily_demand, inventory_policy
from stockpulse.operators.selection import latest_per_key


def warehouse_transfers(inventory: DataFrame) -> DataFrame:
    """Units to move from warehouses above their reorder point to those below it, per product.

    Each pair's newest reading counts, unless its quantity or reorder point is NULL. Surplus
    units stand in line by warehouse, largest surplus first, and so do missing units; the
    n-th surplus unit fills the n-th missing one. Two stretches of the lines that overlap are
    one transfer.
    """
    stock = latest_per_key(inventory, ("product_id", "location"))
    excess = F.col("quantity").cast("long") - F.col("reorder_point")
    known = stock.select("product_id", "location", excess.alias("excess")).where("excess != 0")
    units = F.abs("excess")
    line = (
        Window.partitionBy("product_id", F.col("excess") > 0)
        .orderBy(units.desc(), "location")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    placed = known.withColumn("upto", F.sum(units).over(line)).withColumn("after", F.col("upto") - units)

    def side(condition: str, location: str, prefix: str) -> DataFrame:
        return placed.where(condition).select(
            "product_id",
            F.col("location").alias(location),
            F.col("after").alias(f"{prefix}_after"),
            F.col("upto").alias(f"{prefix}_upto"),
        )

    moved = F.least("give_upto", "take_upto") - F.greatest("give_after", "take_after")
    return (
        side("excess > 0", "from_location", "give")
        .join(side("excess < 0", "to_location", "take"), "product_id")
        .select("product_id", "from_location", "to_location", moved.alias("quantity"))
        .where("quantity > 0")
    )


def lead_time_demand(daily: DataFrame, days: int = DEFAULT_POLICY.lead_time_days) -> DataFrame:
    """How often each demand occurred over ``days`` consecutive dates: ``product_id``, ``demand``, ``times``.

    ``daily`` comes from ``daily_demand``; a lead time starts on every date for which it ends by the
    product's last one. Dates without sales are never made up as rows: each daily total raises the
    demand from the first lead time that holds it and lowers it after the last one, and between
    two such changes all lead times have the same demand.
    """
    spans = daily.groupBy("product_id").agg(
        F.min("demand_date").alias("_first"), F.date_sub(F.max("demand_date"), days - 1).alias("_last")
    )
    enters = F.struct(F.greatest("_first", F.date_sub("demand_date", days - 1)).alias("start"), F.col("total_quantity").alias("change"))
    leaves = F.struct(F.date_add(F.least("_last", "demand_date"), 1).alias("start"), (-F.col("total_quantity")).alias("change"))
    changes = (
        daily.join(spans.where("_first <= _last"), "product_id")
        .select("product_id", F.explode(F.array(enters, leaves)).alias("c"))
        .select("product_id", "c.*")
    )
    by_start = Window.partitionBy("product_id").orderBy("start")
    upto = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Of changes on one date only the last is followed by a later date.
    return (
        changes.select(
            "product_id",
            F.sum("change").over(upto).alias("demand"),
            F.date_diff(F.lead("start").over(by_start), "start").alias("times"),
        )
        .where("times > 0")
        .groupBy("product_id", "demand")
        .agg(F.sum("times").alias("times"))
    )


def reorder_point_service_level(
    demand: DataFrame, inventory: DataFrame, params: PolicyParameters = DEFAULT_POLICY, percent: int = 95
) -> DataFrame:
    """The share of past lead times whose demand the policy's reorder point would have covered,
    and the smallest one that covers ``percent`` of them, for each product of the policy."""
    observed = lead_time_demand(daily_demand(demand), params.lead_time_days)
    reorder = inventory_policy(demand, inventory, params).select("product_id", "reorder_point")
    upto = Window.partitionBy("product_id").orderBy("demand")
    whole = Window.partitionBy("product_id")
    counted = observed.select(
        "product_id", "demand", "times", F.sum("times").over(upto).alias("_upto"), F.sum("times").over(whole).alias("_all")
    )
    covered = F.coalesce(F.sum(F.when(F.col("demand") <= F.col("reorder_point"), F.col("times"))), F.lit(0))
    return (
        counted.join(reorder, "product_id")
        .groupBy("product_id", "reorder_point")
        .agg(
            F.sum("times").alias("lead_times"),
            (covered / F.sum("times")).alias("covered"),
            F.min(F.when(F.col("_upto") * 100 >= F.col("_all") * percent, F.col("demand"))).alias("needed_reorder_point"),
        )
    )


def units_on_order(extracts: DataFrame, since: Column) -> DataFrame:
    """``product_id`` and ``on_order``, the units ordered after ``since``.

    Every order id counts once, in its latest version: newest extraction, then greatest file
    id, then last position. A NULL quantity adds nothing.
    """
    elements = extracts.select("extracted_at", "extract_id", F.posexplode("orders").alias("position", "o"))
    latest = elements.where(F.col("o.id").isNotNull()).groupBy("o.id").agg(
        F.max(F.struct("extracted_at", "extract_id", "position", "o.product_id", "o.quantity", "o.timestamp")).alias("v")
    )
    sent = latest.where(parse_timestamp("v.timestamp", allow_date_only=True) > since)
    return sent.groupBy("v.product_id").agg(F.coalesce(F.sum("v.quantity"), F.lit(0)).alias("on_order"))


def replenishment_plan(
    demand: DataFrame, inventory: DataFrame, extracts: DataFrame, params: PolicyParameters = DEFAULT_POLICY
) -> DataFrame:
    """What to order of each product of the policy: its order quantity, rounded up, if stock in
    all warehouses and orders within the lead time together are below the reorder point, else 0."""
    policy = inventory_policy(demand, inventory, params).select("product_id", "eoq", "reorder_point")
    stock = latest_per_key(inventory, ("product_id", "location")).groupBy("product_id").agg(F.sum("quantity").alias("on_hand"))
    since = inventory.select(F.max("timestamp")).scalar() - F.make_dt_interval(F.lit(params.lead_time_days))
    on_hand, on_order = F.coalesce("on_hand", F.lit(0)), F.coalesce("on_order", F.lit(0))
    needed = on_hand + on_order < F.col("reorder_point")
    return (
        policy.join(stock, "product_id", "left")
        .join(units_on_order(extracts, since), "product_id", "left")
        .select(
            "product_id",
            on_hand.alias("on_hand"),
            on_order.alias("on_order"),
            "reorder_point",
            F.when(needed, F.ceil("eoq")).otherwise(F.lit(0)).cast("long").alias("order_quantity"),
        )
    )
