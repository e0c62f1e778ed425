"""Inventory policy: economic order quantity, safety stock and reorder point per product.

The plan aggregates before it joins: demand is reduced to daily totals per product and date
(partial aggregation on both sides of the shuffle), then to one row of statistics per
product; inventory is reduced to each product's newest reading. Only those two per-product
results are joined, so no event row is ever joined or collected.
"""

from __future__ import annotations

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.functions.columns import event_date, to_stored_decimal
from stockpulse.operators.selection import complete_rows, latest_per_key
from stockpulse.workspace import shared_root


@dataclass(frozen=True)
class PolicyParameters:
    """Constants of the policy: ordering cost per order, yearly holding cost as a share of
    unit cost, service level, supplier lead time in days and days per year."""

    ordering_cost: float = 50.0
    holding_rate: float = 0.20
    service_level: float = 0.95
    lead_time_days: int = 7
    days_per_year: int = 365

    @property
    def z(self) -> float:
        """One-sided standard normal quantile of the service level (1.644853627 at 95%)."""
        return NormalDist().inv_cdf(self.service_level)


DEFAULT_POLICY = PolicyParameters()


def daily_demand(demand: DataFrame) -> DataFrame:
    """Total quantity and row count per product and calendar date, over complete rows only.

    Days without sales do not appear. Zeros and negative quantities (returns) add in, and a
    row repeated under another id counts again.
    """
    return (
        complete_rows(demand)
        .groupBy("product_id", event_date("timestamp").alias("demand_date"))
        .agg(
            F.sum("demand_quantity").cast("long").alias("total_quantity"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


def daily_statistics(daily: DataFrame) -> DataFrame:
    """Per product: total, number of active days, mean and sample deviation of daily totals.

    Only days with sales count, so slow movers look busier than they are; that is intended.
    A single active day has deviation 0.
    """
    return (
        daily.groupBy("product_id")
        .agg(
            F.sum("total_quantity").cast("long").alias("total_quantity"),
            F.count(F.lit(1)).alias("active_days"),
            F.avg(F.col("total_quantity").cast("double")).alias("mean_daily_demand"),
            F.coalesce(
                F.stddev_samp(F.col("total_quantity").cast("double")), F.lit(0.0)
            ).alias("daily_std"),
        )
    )


def calendar_day_statistics(daily: DataFrame) -> DataFrame:
    """Per product, the daily statistics over every calendar day from its first to its last
    sale, days without sales counting as zero demand.

    ``active_days`` is that span of days. The deviation joins the spread within the days with
    sales to their distance from the days without, so no missing day is ever made up as a
    row, and large steady totals lose no precision.
    """
    x = F.col("total_quantity").cast("double")
    stats = daily.groupBy("product_id").agg(
        F.sum("total_quantity").cast("long").alias("total_quantity"),
        (F.date_diff(F.max("demand_date"), F.min("demand_date")) + 1).cast("long").alias("active_days"),
        F.count(F.lit(1)).cast("double").alias("_sold"),
        F.avg(x).alias("_sold_mean"),
        F.var_pop(x).alias("_sold_variance"),
    )
    n = F.col("active_days").cast("double")
    mean = F.col("total_quantity").cast("double") / n
    sold = F.col("_sold")
    distance = F.col("_sold_mean") * F.col("_sold_mean") * (n - sold) / n
    variance = sold * (F.col("_sold_variance") + distance) / (n - 1)
    return stats.select(
        "product_id",
        "total_quantity",
        "active_days",
        mean.alias("mean_daily_demand"),
        F.when(n > 1, F.sqrt(variance)).otherwise(F.lit(0.0)).alias("daily_std"),
    )


def demand_rate(demand: DataFrame, days_per_year: int = 365) -> DataFrame:
    """Total demand, active days, average daily demand and annualised demand per product."""
    stats = daily_statistics(daily_demand(demand))
    avg = F.col("total_quantity").cast("double") / F.col("active_days")
    return stats.select(
        "product_id",
        "total_quantity",
        "active_days",
        avg.alias("avg_daily_demand"),
        (F.lit(float(days_per_year)) * avg).alias("annual_demand"),
    )


def demand_variability(demand: DataFrame) -> DataFrame:
    """Active days, mean and sample deviation of each product's daily totals."""
    return daily_statistics(daily_demand(demand)).select(
        "product_id", "active_days", "mean_daily_demand", "daily_std"
    )


def latest_costs(inventory: DataFrame) -> DataFrame:
    """Each product's newest reading, cut to the columns the policy and its reports use.

    A product whose newest reading has no cost keeps that NULL here; callers decide whether
    to drop it. There is deliberately no fallback to an older cost.
    """
    return latest_per_key(inventory, ("product_id",)).select(
        "product_id",
        "unit_cost",
        F.col("quantity").alias("on_hand"),
        F.col("reorder_point").alias("feed_reorder_point"),
    )


def with_latest_cost(demand: DataFrame, inventory: DataFrame) -> DataFrame:
    """Complete demand rows valued at their product's latest known unit cost.

    Products without inventory, or whose newest reading has a NULL cost, drop out. The costs
    are checkpointed first: adaptive execution then sees their size, and may split the rows of
    a hot product, which it can't while the costs still come out of a window.
    """
    shared_root(demand.sparkSession)
    costs = latest_costs(inventory).where(F.col("unit_cost").isNotNull()).select(
        "product_id", "unit_cost"
    ).checkpoint()
    return complete_rows(demand).join(costs, "product_id", "inner").select(
        *[F.col(c) for c in demand.columns], "unit_cost"
    )


def policy_from_statistics(
    stats: DataFrame,
    costs: DataFrame,
    params: PolicyParameters = DEFAULT_POLICY,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The policy from per-product daily statistics and per-product latest costs.

    ``stats`` needs ``product_id, total_quantity, active_days, daily_std``; ``costs`` needs
    ``product_id, unit_cost`` with the NULL costs already removed, plus any ``carry``
    columns, which are passed through. Everything is computed in double and rounded once at
    the end, half away from zero.
    """
    d = F.col("total_quantity").cast("double") / F.col("active_days")
    annual = F.lit(float(params.days_per_year)) * d
    cost = F.col("unit_cost").cast("double")
    valid = (annual > 0) & (cost > 0) & F.lit(params.holding_rate > 0)
    eoq = F.sqrt(
        F.lit(2.0 * params.ordering_cost) * annual / (F.lit(params.holding_rate) * cost)
    )
    safety = F.lit(params.z) * (F.col("daily_std") * F.sqrt(F.lit(float(params.lead_time_days))))
    reorder = F.lit(float(params.lead_time_days)) * d + safety
    zero = F.lit(0.0)
    joined = stats.join(costs, "product_id", "inner")
    return joined.select(
        "product_id",
        to_stored_decimal(annual).alias("annual_demand"),
        to_stored_decimal(d).alias("avg_daily_demand"),
        F.col("unit_cost").cast("decimal(10,2)").alias("unit_cost"),
        to_stored_decimal(F.when(valid, eoq).otherwise(zero)).alias("eoq"),
        to_stored_decimal(F.when(valid, reorder).otherwise(zero)).alias("reorder_point"),
        to_stored_decimal(F.when(valid, safety).otherwise(zero)).alias("safety_stock"),
        *carry,
    )


def inventory_policy(
    demand: DataFrame,
    inventory: DataFrame,
    params: PolicyParameters = DEFAULT_POLICY,
    count_idle_days: bool = False,
) -> DataFrame:
    """Economic order quantity, safety stock and reorder point for every product that has
    complete demand rows and a non-NULL latest unit cost.

    If annual demand or cost is not positive, all three figures are 0 and the row stays.
    By default only days with sales count, which overstates slow movers; with
    ``count_idle_days`` every day between a product's first and last sale counts, idle
    days as zero demand.
    """
    daily = daily_demand(demand)
    stats = calendar_day_statistics(daily) if count_idle_days else daily_statistics(daily)
    costs = latest_costs(inventory).where(F.col("unit_cost").isNotNull()).select(
        "product_id", "unit_cost"
    )
    return policy_from_statistics(stats, costs, params)


def _policy_with_newest_reading(demand: DataFrame, inventory: DataFrame, params: PolicyParameters) -> DataFrame:
    """The policy plus the stock and feed reorder point of the reading that gave the cost,
    from one pass that picks each product's newest reading."""
    stats = daily_statistics(daily_demand(demand))
    newest = latest_costs(inventory).where(F.col("unit_cost").isNotNull())
    return policy_from_statistics(stats, newest, params, carry=("on_hand", "feed_reorder_point"))


def reorder_point_gap(
    demand: DataFrame, inventory: DataFrame, params: PolicyParameters = DEFAULT_POLICY
) -> DataFrame:
    """The feed's reorder point on each product's newest reading next to the computed one."""
    return _policy_with_newest_reading(demand, inventory, params).select(
        "product_id",
        "feed_reorder_point",
        F.col("reorder_point").alias("policy_reorder_point"),
        (F.col("reorder_point") - F.col("feed_reorder_point").cast("decimal(18,2)"))
        .cast("decimal(18,2)")
        .alias("gap"),
    )


def policy_reorder_alerts(
    demand: DataFrame, inventory: DataFrame, params: PolicyParameters = DEFAULT_POLICY
) -> DataFrame:
    """Products whose newest stock reading is below the computed reorder point."""
    return _policy_with_newest_reading(demand, inventory, params).select(
        "product_id",
        "on_hand",
        "reorder_point",
        "eoq",
        (F.col("on_hand").cast("decimal(18,2)") < F.col("reorder_point")).alias("reorder_now"),
    )


def stock_cover_days(inventory: DataFrame, demand: DataFrame) -> DataFrame:
    """Days each product's newest reading lasts at its average daily demand."""
    stock = latest_costs(inventory).select("product_id", "on_hand")
    rate = demand_rate(demand).select("product_id", "avg_daily_demand")
    avg = F.col("avg_daily_demand")
    return stock.join(rate, "product_id", "left").select(
        "product_id",
        "on_hand",
        avg,
        F.when(avg > 0, F.col("on_hand").cast("double") / avg).alias("cover_days"),
    )
