"""Time windows, newest-row windows and the training gate."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal

from stockpulse import schemas
from stockpulse.operators.selection import enough_history, most_recent, recent_history
from stockpulse.plans import feature_jobs
from support import assert_same, scale_folder

AS_OF = datetime(2024, 4, 10)


def demand_row(i, stamp):
    return (i, stamp, "P1", "North", 1, Decimal("1.00"), False)


def test_recent_history_bounds(spark):
    rows = [
        demand_row(1, AS_OF - timedelta(days=90)),
        demand_row(2, AS_OF - timedelta(days=90) + timedelta(microseconds=1)),
        demand_row(3, AS_OF + timedelta(days=3)),
        demand_row(4, None),
        demand_row(5, AS_OF - timedelta(days=200)),
    ]
    df = spark.createDataFrame(rows, schemas.DEMAND)
    assert sorted(r.id for r in recent_history(df, AS_OF).collect()) == [2, 3]
    dated = df.withColumn("event_date", df.timestamp.cast("date"))
    assert sorted(r.id for r in recent_history(dated, AS_OF, partition_date="event_date").collect()) == [2, 3]


def test_training_gate_counts_thirty_one(spark):
    rows = [demand_row(i, AS_OF + timedelta(minutes=i)) for i in range(31)]
    df = spark.createDataFrame(rows, schemas.DEMAND)
    assert enough_history(df)
    assert not enough_history(df.where("id < 30"))


def test_newest_thousand_leave_the_oldest_out(spark):
    rows = [demand_row(i, AS_OF + timedelta(seconds=i)) for i in range(1001)]
    rows.append(demand_row(5000, None))
    df = spark.createDataFrame(rows, schemas.DEMAND)
    ids = {r.id for r in most_recent(df, 1000).collect()}
    assert len(ids) == 1000 and 0 not in ids and 5000 not in ids


def test_recent_history_matches_sql(spark):
    folder = scale_folder("sf0.001")
    assert_same(feature_jobs.recent_demand_history(spark, folder), feature_jobs.RECENT_DEMAND_HISTORY_SQL, folder)
