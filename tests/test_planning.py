"""Stockouts, transfers, replenishment, sales reports and slow movers."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from stockpulse.operators import replenishment, stockouts
from stockpulse.operators.sequence import running_total
from stockpulse.plans import planning_jobs, sales_jobs
from support import assert_same, scale_folder

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (planning_jobs.stockout_lost_demand, planning_jobs.STOCKOUT_LOST_DEMAND_SQL),
        (planning_jobs.warehouse_transfers, planning_jobs.WAREHOUSE_TRANSFERS_SQL),
        (planning_jobs.reorder_point_service_level, planning_jobs.REORDER_POINT_SERVICE_LEVEL_SQL),
        (planning_jobs.replenishment_plan, planning_jobs.REPLENISHMENT_PLAN_SQL),
        (sales_jobs.revenue_classes, sales_jobs.REVENUE_CLASSES_SQL),
        (sales_jobs.monthly_sales_report, sales_jobs.MONTHLY_SALES_REPORT_SQL),
    ],
)
def test_job_matches_sql(spark, scale, job, sql):
    folder = scale_folder(scale)
    assert_same(job(spark, folder), sql, folder)


def test_spells_equal_a_plain_loop_across_blocks(spark):
    rnd, rows = random.Random(1), []
    for n in range(900):
        key = rnd.choice([("P1", "W1")] * 8 + [("P1", "W2"), ("P2", "W1")])
        rows.append((n, START + dt.timedelta(minutes=rnd.randrange(500)), *key, rnd.choice([0, 0, 0, 5])))
    readings = spark.createDataFrame(rows, "id long, timestamp timestamp_ntz, product_id string, location string, quantity int")
    want, newest = set(), max(r[1] for r in rows)
    for key in {r[2:4] for r in rows}:
        first = None
        for reading, at, *_, quantity in sorted((r for r in rows if r[2:4] == key), key=lambda r: (r[1], r[0])):
            if quantity <= 0 and first is None:
                first = reading, at
            elif quantity > 0 and first:
                want.add((first[0], *key, first[1], at))
                first = None
        if first:
            want.add((first[0], *key, first[1], newest))
    got = stockouts.spells(readings, F.col("quantity") <= 0, partitions=7)
    assert {tuple(r) for r in got.collect()} == want
    assert stockouts.spells(readings.limit(0), F.col("quantity") <= 0).isEmpty()


def test_transfers_move_no_more_than_there_is(spark):
    folder = scale_folder("sf0.01")
    moved = planning_jobs.warehouse_transfers(spark, folder)
    stock = replenishment.latest_per_key(planning_jobs.read_named(spark, folder, "inventory_data"), ("product_id", "location"))
    excess = {(r[0], r[1]): r[2] for r in stock.select("product_id", "location", F.expr("quantity - reorder_point")).collect()}
    given, taken = {}, {}
    for r in moved.collect():
        given[r.product_id, r.from_location] = given.get((r.product_id, r.from_location), 0) + r.quantity
        taken[r.product_id, r.to_location] = taken.get((r.product_id, r.to_location), 0) + r.quantity
    assert given
    assert all(units <= excess[place] for place, units in given.items())
    assert all(units <= -excess[place] for place, units in taken.items())


def test_running_total_spans_partitions(spark):
    rnd = random.Random(2)
    rows = [(n, rnd.randrange(-5, 50)) for n in range(500)]
    got = running_total(spark.createDataFrame(rows, "id long, v long"), "v", [F.desc("v"), F.asc("id")], partitions=6)
    before = 0
    for r in sorted(got.collect(), key=lambda r: (-r.v, r.id)):
        assert r.v_before == before
        before += r.v


def test_lead_times_are_counted_without_being_written_out(spark):
    sold = {("a", 0): 5, ("a", 2): -5, ("a", 3): 4, ("a", 30): 7, ("b", 1): 1, ("b", 6): 1, ("c", 0): 2, ("c", 6): 3}
    first = dt.date(2024, 2, 20)
    rows = [(p, first + dt.timedelta(d), q) for (p, d), q in sold.items()]
    got = replenishment.lead_time_demand(spark.createDataFrame(rows, "product_id string, demand_date date, total_quantity long"), 7)
    want = Counter()
    for product, start, end in (("a", 0, 30), ("b", 1, 6), ("c", 0, 6)):
        for day in range(start, end - 5):
            want[product, sum(sold.get((product, d), 0) for d in range(day, day + 7))] += 1
    assert {(r.product_id, r.demand): r.times for r in got.collect()} == want
    assert "sequence(" not in got._jdf.queryExecution().optimizedPlan().toString()
