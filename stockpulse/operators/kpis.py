"""Headline stock and demand figures and their breakdowns.

Each figure is a global or small-keyed aggregate with partial aggregation before the
shuffle. The dashboard variants read only the newest ``recent`` rows of each table (a
distributed top-k); pass ``recent=None`` to cover whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.columns import event_date
from stockpulse.operators.selection import latest_per_key, most_recent


def _window(df: DataFrame, recent: int | None) -> DataFrame:
    return df if recent is None else most_recent(df, recent)


def current_stock_rows(inventory: DataFrame, keys: tuple[str, ...] = ("product_id",)) -> DataFrame:
    """Newest reading per key. With the default key a product counts at one warehouse only;
    ``keys=("product_id", "location")`` counts every warehouse it is stocked in."""
    return latest_per_key(inventory, keys)


def product_stock_summary(inventory: DataFrame) -> DataFrame:
    """One row per product (a NULL key is its own row): the newest reading's quantity,
    reorder point and cost, the readings below their reorder point, and the readings seen.

    The newest reading is the struct maximum of (timestamp, id, ...), a NULL timestamp being
    the smallest; partial aggregation before the shuffle keeps a hot product to one row per
    task. Batch figures and the streaming tables both build on this.
    """
    newest = F.max(F.struct("timestamp", "id", "quantity", "reorder_point", "unit_cost")).alias("newest")
    return inventory.groupBy("product_id").agg(
        newest,
        F.count_if(F.col("quantity") < F.col("reorder_point")).cast("long").alias("stockout_readings"),
        F.count(F.lit(1)).alias("readings"),
    ).select(
        "product_id",
        F.col("newest.quantity").alias("quantity"),
        F.col("newest.reorder_point").alias("reorder_point"),
        F.col("newest.unit_cost").alias("unit_cost"),
        "stockout_readings",
        "readings",
    )


def demand_totals(demand: DataFrame) -> DataFrame:
    """Sum and count of demand quantities, and the number of demand rows."""
    return demand.agg(
        F.sum("demand_quantity").cast("long").alias("quantity_sum"),
        F.count("demand_quantity").alias("quantity_count"),
        F.count(F.lit(1)).alias("transactions"),
    )


def overview_from_summaries(
    product_stock: DataFrame, totals: DataFrame, latest_only_risk: bool = False
) -> DataFrame:
    """The four headline figures from ``product_stock_summary`` and ``demand_totals``; no
    row while either side has no rows."""
    newest_below = F.col("product_id").isNotNull() & (F.col("quantity") < F.col("reorder_point"))
    risk = F.count_if(newest_below) if latest_only_risk else F.sum("stockout_readings")
    stock = product_stock.agg(
        F.count("product_id").alias("products_tracked"),
        F.coalesce(F.sum(F.when(F.col("product_id").isNotNull(), F.col("quantity"))), F.lit(0))
        .cast("long")
        .alias("total_current_inventory"),
        F.coalesce(risk, F.lit(0)).cast("long").alias("stockout_risk"),
        F.coalesce(F.sum("readings"), F.lit(0)).alias("readings"),
    )
    demand = totals.select(
        (F.col("quantity_sum").cast("double") / F.col("quantity_count")).alias("avg_transaction_demand"),
        "transactions",
    )
    return (
        stock.select(
            "products_tracked",
            demand.select(F.max("avg_transaction_demand")).scalar().alias("avg_transaction_demand"),
            "total_current_inventory",
            "stockout_risk",
            "readings",
            F.coalesce(demand.select(F.max("transactions")).scalar(), F.lit(0)).alias("transactions"),
        )
        .where((F.col("readings") > 0) & (F.col("transactions") > 0))
        .drop("readings", "transactions")
    )


def overview_kpis(
    demand: DataFrame,
    inventory: DataFrame,
    recent: int | None = 1000,
    latest_only_risk: bool = False,
) -> DataFrame:
    """One row: products tracked, mean demand per transaction, total current inventory and
    stock-out risk; no row if either input (after the ``recent`` cut) is empty.

    Stock-out risk counts readings below their reorder point, outdated ones included, unless
    ``latest_only_risk`` judges each product on its newest reading only. Inventory is read
    once: every figure comes from one per-product aggregate.
    """
    return overview_from_summaries(
        product_stock_summary(_window(inventory, recent)),
        demand_totals(_window(demand, recent)),
        latest_only_risk,
    )


def demand_by_region(demand: DataFrame, recent: int | None = 1000) -> DataFrame:
    """Total demand per region (exact text); NULL regions are left out, an all-NULL sum is 0."""
    return (
        _window(demand, recent)
        .where(F.col("region").isNotNull())
        .groupBy("region")
        .agg(F.coalesce(F.sum("demand_quantity"), F.lit(0)).cast("long").alias("total_demand"))
    )


def daily_demand_by_region(demand: DataFrame) -> DataFrame:
    """Demand and transaction count per calendar date and region."""
    return (
        demand.where(F.col("timestamp").isNotNull() & F.col("region").isNotNull())
        .groupBy(event_date("timestamp").alias("demand_date"), "region")
        .agg(
            F.coalesce(F.sum("demand_quantity"), F.lit(0)).cast("long").alias("total_demand"),
            F.count(F.lit(1)).alias("transactions"),
        )
    )


def inventory_by_location(inventory: DataFrame, recent: int | None = 1000) -> DataFrame:
    """Current stock per warehouse, each product counted at the location of its newest
    reading; NULL locations are left out."""
    return (
        current_stock_rows(_window(inventory, recent))
        .where(F.col("location").isNotNull())
        .groupBy("location")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_quantity"))
    )


def current_stock_by_product_location(inventory: DataFrame) -> DataFrame:
    """The newest reading of every product and warehouse pair, with a below-reorder flag."""
    return current_stock_rows(inventory, ("product_id", "location")).select(
        "product_id",
        "location",
        "quantity",
        "reorder_point",
        "unit_cost",
        F.col("timestamp").alias("as_of_time"),
        F.col("id").alias("reading_id"),
        (F.col("quantity") < F.col("reorder_point")).alias("below_reorder"),
    )


def stockout_risk_by_location(inventory: DataFrame) -> DataFrame:
    """Per warehouse: products stocked there (by the newest reading of each product and
    warehouse pair) and how many of those are below their reorder point."""
    newest = current_stock_rows(inventory, ("product_id", "location"))
    return newest.groupBy("location").agg(
        F.count(F.lit(1)).alias("products_tracked"),
        F.count_if(F.col("quantity") < F.col("reorder_point")).cast("long").alias("products_at_risk"),
    )


def stockout_risk_latest(inventory: DataFrame) -> DataFrame:
    """Products tracked and products below their reorder point on their newest reading."""
    newest = current_stock_rows(inventory)
    return (
        newest.agg(
            F.count(F.lit(1)).alias("products_tracked"),
            F.count_if(F.col("quantity") < F.col("reorder_point")).cast("long").alias(
                "products_at_risk"
            ),
        )
        .withColumn("inventory_rows", inventory.select(F.count(F.lit(1))).scalar())
        .where(F.col("inventory_rows") > 0)
        .drop("inventory_rows")
    )


def approx_products_tracked(inventory: DataFrame) -> DataFrame:
    """Distinct non-NULL products by a theta sketch, in one pass.

    The sketch holds 16,384 keys: counts up to that are exact, larger ones are off by about one
    percent, and the same rows give the same answer however they are partitioned.
    """
    sketch = F.theta_sketch_agg("product_id", 14)
    return inventory.agg(F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias("products_tracked"))
