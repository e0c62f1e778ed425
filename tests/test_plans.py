"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io
import os
from datetime import datetime

from stockpulse.operators import features, kpis, policy
from stockpulse.operators.selection import latest_per_key, recent_history
from support import scale_folder


def plan_of(df, mode: str = "simple") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def tables(spark):
    folder = scale_folder("sf0.001")
    return tuple(
        spark.read.parquet(os.path.join(folder, f"{name}.parquet"))
        for name in ("demand_data", "inventory_data", "feed_messages")
    )


def no_python(plan: str) -> bool:
    return not any(op in plan for op in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"))


def test_newest_row_is_limited_before_the_shuffle(spark):
    _, inventory, _ = tables(spark)
    plan = plan_of(latest_per_key(inventory))
    assert "WindowGroupLimit" in plan
    limit, exchange = plan.rfind("WindowGroupLimit"), plan.rfind("Exchange hashpartitioning")
    assert limit > exchange  # the partial limit sits below (after, in text) the exchange
    assert no_python(plan)


def test_time_window_reaches_the_scan(spark):
    demand, _, _ = tables(spark)
    plan = plan_of(recent_history(demand, datetime(2024, 12, 31)))
    assert "GreaterThan(timestamp," in plan


def test_policy_pushes_completeness_into_the_scan(spark):
    demand, inventory, _ = tables(spark)
    plan = plan_of(policy.inventory_policy(demand, inventory), "formatted")
    for column in ("id", "timestamp", "product_id", "region", "demand_quantity", "price", "promotion_active"):
        assert f"IsNotNull({column})" in plan
    assert "CartesianProduct" not in plan and no_python(plan)


def test_headline_figures_scan_inventory_once(spark):
    demand, inventory, _ = tables(spark)
    plan = plan_of(kpis.overview_kpis(demand, inventory, None))
    assert plan.count("inventory_data.parquet") == 1


def test_series_windows_are_blocked(spark):
    demand, _, _ = tables(spark)
    plan = plan_of(features.demand_features(demand, ("product_id",)))
    assert "hashpartitioning(_block" in plan
    assert "hashpartitioning(product_id" not in plan
