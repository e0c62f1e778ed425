"""Sales figures: revenue classes and the monthly report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.selection import complete_rows
from stockpulse.operators.sequence import running_total
from stockpulse.workspace import shared_root


def revenue() -> Column:
    """Units times price summed up, exact to the cent."""
    return F.sum(F.col("demand_quantity") * F.col("price")).cast("decimal(38,2)").alias("revenue")


def revenue_classes(demand: DataFrame, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Products by revenue, with the revenue of all that sell better and a class.

    A product is in class A if those before it bring in less than ``a_percent`` of all revenue,
    in B below ``b_percent``, else in C. Equal revenues go by ``product_id``. Rows without a
    product, quantity or price don't count.
    """
    shared_root(demand.sparkSession)
    sales = complete_rows(demand.select("product_id", "demand_quantity", "price"))
    products = sales.groupBy("product_id").agg(revenue()).checkpoint()
    everything = products.select(F.sum("revenue").cast("decimal(38,2)")).scalar()
    before = F.col("revenue_before").cast("decimal(30,2)") * 100

    def below(percent: int) -> Column:
        return before < everything.cast("decimal(30,2)") * percent

    ranked = running_total(products, "revenue", [F.desc("revenue"), F.asc("product_id")])
    return ranked.select(
        "product_id",
        "revenue",
        F.col("revenue_before").cast("decimal(38,2)").alias("revenue_before"),
        F.when(below(a_percent), "A").when(below(b_percent), "B").otherwise("C").alias("class"),
    )


def monthly_sales(demand: DataFrame) -> DataFrame:
    """Units and revenue per month, region and product, with subtotals per region and month, per
    month and over everything; NULL keys stand for all. Rows with a NULL in any column don't count."""
    month = F.trunc(F.to_date("timestamp"), "month").alias("month")
    sales = complete_rows(demand).select(month, "region", "product_id", "demand_quantity", "price")
    return sales.rollup("month", "region", "product_id").agg(F.sum("demand_quantity").alias("units"), revenue())
