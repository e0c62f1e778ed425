"""The inventory policy and headline figures on a small worked example, and against SQL."""

from __future__ import annotations

import math
import os
from datetime import datetime
from decimal import Decimal
from statistics import NormalDist, stdev

import pytest
from pyspark.sql import functions as F

from stockpulse import schemas
from stockpulse.operators import kpis, policy
from stockpulse.plans import dashboard, policy_jobs
from stockpulse.sources.tables import replace_table
from support import assert_same, scale_folder


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text)


INVENTORY_ROWS = [
    (1, ts("2024-01-01 08:00:00"), "A", "WH001", 40, 50, Decimal("10.00")),
    (2, ts("2024-01-02 08:00:00"), "A", "WH002", 30, 50, Decimal("12.00")),
    (3, ts("2024-01-03 08:00:00"), "A", "WH001", 500, 50, Decimal("20.00")),
    (4, ts("2024-01-01 09:00:00"), "B", "WH002", 60, 60, Decimal("25.00")),
    (5, ts("2024-01-01 10:00:00"), "C", "WH003", 5, 80, Decimal("0.00")),
    (6, ts("2024-01-01 11:00:00"), "E", "WH003", 100, 50, Decimal("15.00")),
    (7, ts("2024-01-02 11:00:00"), "E", "WH003", 90, 50, None),
]

DEMAND_ROWS = [
    (1, ts("2024-01-01 09:00:00"), "A", "North", 4, Decimal("30.00"), False),
    (2, ts("2024-01-01 15:00:00"), "A", "South", 6, Decimal("30.00"), True),
    (3, ts("2024-01-02 09:00:00"), "A", "North", 20, Decimal("30.00"), False),
    (4, ts("2024-01-05 09:00:00"), "A", "East", 30, Decimal("30.00"), False),
    (5, ts("2024-01-06 09:00:00"), "A", None, 99, Decimal("30.00"), False),
    (6, ts("2024-01-01 10:00:00"), "B", "West", 10, Decimal("40.00"), False),
    (7, ts("2024-01-01 11:00:00"), "C", "West", 8, Decimal("20.00"), False),
    (8, ts("2024-01-01 12:00:00"), "D", "East", 7, Decimal("20.00"), True),
    (9, ts("2024-01-01 13:00:00"), "E", "South", 5, Decimal("20.00"), False),
]


@pytest.fixture
def inventory(spark):
    return spark.createDataFrame(INVENTORY_ROWS, schemas.INVENTORY)


@pytest.fixture
def demand(spark):
    return spark.createDataFrame(DEMAND_ROWS, schemas.DEMAND)


def test_policy_worked_example(demand, inventory):
    rows = {r["product_id"]: r for r in policy.inventory_policy(demand, inventory).collect()}
    assert set(rows) == {"A", "B", "C"}
    a = rows["A"]
    assert (a.annual_demand, a.avg_daily_demand, a.unit_cost) == (Decimal("7300.00"), Decimal("20.00"), Decimal("20.00"))
    assert (a.eoq, a.reorder_point, a.safety_stock) == (Decimal("427.20"), Decimal("183.52"), Decimal("43.52"))
    b = rows["B"]
    assert (b.annual_demand, b.eoq, b.reorder_point, b.safety_stock) == (
        Decimal("3650.00"),
        Decimal("270.19"),
        Decimal("70.00"),
        Decimal("0.00"),
    )
    c = rows["C"]
    assert (c.annual_demand, c.unit_cost, c.eoq, c.reorder_point, c.safety_stock) == (
        Decimal("2920.00"),
        Decimal("0.00"),
        Decimal("0.00"),
        Decimal("0.00"),
        Decimal("0.00"),
    )


def test_policy_laws(demand, inventory):
    for r in policy.inventory_policy(demand, inventory).collect():
        if r.unit_cost > 0:
            assert abs(float(r.reorder_point - r.safety_stock) - 7 * float(r.avg_daily_demand)) < 0.02
    cheaper = inventory.withColumn("unit_cost", inventory.unit_cost * 4)
    base = {r.product_id: float(r.eoq) for r in policy.inventory_policy(demand, inventory).collect()}
    quartered = {r.product_id: float(r.eoq) for r in policy.inventory_policy(demand, cheaper).collect()}
    assert abs(quartered["A"] - base["A"] / 2) < 0.01


def test_overview_worked_example(demand, inventory):
    row = kpis.overview_kpis(demand, inventory, recent=None).collect()[0]
    assert row.products_tracked == 4
    assert row.avg_transaction_demand == pytest.approx(21.0)
    assert row.total_current_inventory == 655
    assert row.stockout_risk == 3


def test_overview_risk_on_newest_readings(demand, inventory):
    row = kpis.overview_kpis(demand, inventory, recent=None, latest_only_risk=True).collect()[0]
    assert (row.products_tracked, row.total_current_inventory, row.stockout_risk) == (4, 655, 1)


def test_breakdowns_worked_example(demand, inventory):
    regions = {r.region: r.total_demand for r in kpis.demand_by_region(demand, None).collect()}
    assert regions == {"East": 37, "North": 24, "South": 11, "West": 18}
    locations = {r.location: r.total_quantity for r in kpis.inventory_by_location(inventory, None).collect()}
    assert locations == {"WH001": 500, "WH002": 60, "WH003": 95}


def test_stockout_on_newest_reading_only(inventory):
    row = kpis.stockout_risk_latest(inventory).collect()[0]
    assert (row.products_tracked, row.products_at_risk) == (4, 1)


def test_overview_without_rows_returns_nothing(spark, demand):
    empty = spark.createDataFrame([], schemas.INVENTORY)
    assert kpis.overview_kpis(demand, empty, None).isEmpty()


def test_newest_reading_tie_goes_to_higher_id(spark):
    rows = [
        (1, ts("2024-01-01 08:00:00"), "A", "WH001", 1, 1, Decimal("1.00")),
        (2, ts("2024-01-01 08:00:00"), "A", "WH002", 2, 1, Decimal("2.00")),
        (3, None, "A", "WH003", 3, 1, Decimal("3.00")),
    ]
    inv = spark.createDataFrame(rows, schemas.INVENTORY)
    assert [r.id for r in kpis.current_stock_rows(inv).collect()] == [2]


def test_job_leaves_table_alone_without_common_products(spark, demand, inventory, scratch):
    target = os.path.join(scratch, "inventory_optimization")
    first = policy_jobs.run_inventory_policy(spark, demand, inventory, target)
    assert first.count() == 3
    unrelated = demand.where("product_id = 'D'")
    again = policy_jobs.run_inventory_policy(spark, unrelated, inventory, target)
    assert again.isEmpty() and again.schema == schemas.INVENTORY_POLICY
    assert spark.read.parquet(target).count() == 3
    empty = spark.createDataFrame([], schemas.DEMAND)
    assert policy_jobs.run_inventory_policy(spark, empty, inventory, target).isEmpty()
    assert spark.read.parquet(target).count() == 3


def test_failed_replacement_leaves_the_stored_policy(spark, scratch):
    target = os.path.join(scratch, "policy")
    replace_table(spark.range(3), target)
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("no such cost"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="no such cost"):
        replace_table(broken, target)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [0, 1, 2]
    replace_table(spark.read.parquet(target).where("id > 0"), target)
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [1, 2]


@pytest.mark.parametrize(
    "query, sql",
    [
        (policy_jobs.inventory_policy, policy_jobs.INVENTORY_POLICY_SQL),
        (policy_jobs.demand_rate, policy_jobs.DEMAND_RATE_SQL),
        (policy_jobs.demand_variability, policy_jobs.DEMAND_VARIABILITY_SQL),
        (policy_jobs.demand_with_latest_cost, policy_jobs.DEMAND_WITH_LATEST_COST_SQL),
        (policy_jobs.reorder_point_gap, policy_jobs.REORDER_POINT_GAP_SQL),
        (policy_jobs.policy_reorder_alerts, policy_jobs.POLICY_REORDER_ALERTS_SQL),
        (policy_jobs.stock_cover_days, policy_jobs.STOCK_COVER_DAYS_SQL),
        (dashboard.overview_kpis, dashboard.OVERVIEW_KPIS_SQL),
        (dashboard.overview_kpis_full, dashboard.OVERVIEW_KPIS_FULL_SQL),
        (dashboard.inventory_by_location, dashboard.INVENTORY_BY_LOCATION_SQL),
        (dashboard.current_stock_by_product_location, dashboard.CURRENT_STOCK_BY_PRODUCT_LOCATION_SQL),
        (dashboard.stockout_risk_latest, dashboard.STOCKOUT_RISK_LATEST_SQL),
        (dashboard.daily_demand_by_region, dashboard.DAILY_DEMAND_BY_REGION_SQL),
    ],
)
def test_reports_match_sql(spark, query, sql):
    folder = scale_folder("sf0.001")
    assert_same(query(spark, folder), sql, folder)


def test_approximate_count_is_exact_when_small(spark):
    folder = scale_folder("odd")
    inv = spark.read.parquet(os.path.join(folder, "inventory_data.parquet"))
    exact = inv.where("product_id IS NOT NULL").select("product_id").distinct().count()
    assert dashboard.approx_products_tracked(spark, folder).collect()[0][0] == exact


def test_approximate_count_within_bound(spark):
    # made-up keys, enough of them that the sketch is used
    keys = spark.range(0, 200_000).selectExpr(
        "id", "CAST(NULL AS TIMESTAMP_NTZ) AS timestamp", "concat('P', CAST(id % 50000 AS STRING)) AS product_id",
        "'WH001' AS location", "1 AS quantity", "1 AS reorder_point", "CAST(1 AS DECIMAL(10,2)) AS unit_cost",
    )
    got = kpis.approx_products_tracked(keys).collect()[0][0]
    assert abs(got - 50000) / 50000 < 0.05
    assert got == kpis.approx_products_tracked(keys).collect()[0][0]


def test_calendar_day_policy_counts_idle_days(demand, inventory):
    rows = {r.product_id: r for r in policy.inventory_policy(demand, inventory, count_idle_days=True).collect()}
    a = rows["A"]
    days = [10, 20, 0, 0, 30]
    safety = NormalDist().inv_cdf(0.95) * stdev(days) * math.sqrt(7)
    assert (a.avg_daily_demand, a.annual_demand) == (Decimal("12.00"), Decimal("4380.00"))
    assert a.safety_stock == Decimal(str(round(safety, 2)))
    assert rows["B"].safety_stock == Decimal("0.00")


def test_stockout_risk_by_location(inventory):
    got = {r.location: (r.products_tracked, r.products_at_risk) for r in kpis.stockout_risk_by_location(inventory).collect()}
    assert got == {"WH001": (1, 0), "WH002": (2, 1), "WH003": (2, 1)}
