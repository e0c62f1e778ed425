"""Audits of stored orders and events, the forecast's backtest and changes of the policy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stockpulse.operators import policy
from stockpulse.plans import cleaning_jobs, policy_jobs
from stockpulse.sources.tables import read_named
from support import assert_same, scale_folder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [
        (cleaning_jobs.remove_replayed_events, cleaning_jobs.REMOVE_REPLAYED_EVENTS_SQL),
        (cleaning_jobs.unify_key_spellings, cleaning_jobs.UNIFY_KEY_SPELLINGS_SQL),
        (cleaning_jobs.partition_event_tables, cleaning_jobs.PARTITION_EVENT_TABLES_SQL),
    ],
)
def test_job_matches_sql(spark, scale, job, sql):
    folder = scale_folder(scale)
    assert_same(job(spark, folder), sql, folder)


def test_cleaned_events_hold_no_more_copies(spark, scratch):
    folder = scale_folder("odd")
    cleaning_jobs.clean_event_tables(spark, folder, scratch)
    again = cleaning_jobs.clean_event_tables(spark, scratch, f"{scratch}/again")
    assert again.where("copies > 1").isEmpty()
    assert again.count() == sum(read_named(spark, scratch, t).count() for t in cleaning_jobs.EVENT_TABLES)


def test_unified_keys_need_no_more_cleaning(spark, scratch):
    folder = scale_folder("odd")
    cleaning_jobs.unify_event_keys(spark, folder, scratch)
    again = cleaning_jobs.unify_event_keys(spark, scratch, f"{scratch}/again")
    assert again.where("spelling != clean_spelling").isEmpty()
    for name in cleaning_jobs.EVENT_TABLES:
        before, after = read_named(spark, folder, name), read_named(spark, scratch, name)
        kept = [c for c in before.columns if c not in cleaning_jobs.KEY_COLUMNS]
        assert before.select(kept).exceptAll(after.select(kept)).isEmpty() and before.count() == after.count()


def test_tables_by_date_hold_the_same_rows_and_prune(spark, scratch):
    folder = scale_folder("odd")
    first = cleaning_jobs.store_by_date(spark, folder, scratch).collect()
    assert sorted(map(str, cleaning_jobs.store_by_date(spark, folder, scratch).collect())) == sorted(map(str, first))
    for name in cleaning_jobs.EVENT_TABLES:
        before = read_named(spark, folder, name)
        after = read_named(spark, scratch, name).select(before.columns)
        assert before.exceptAll(after).isEmpty() and before.count() == after.count()
    dated = spark.read.parquet(f"{scratch}/demand_data.parquet").where("event_date >= '2024-12-01'")
    assert "PartitionFilters: [isnotnull(event_date" in dated._jdf.queryExecution().toString()


def test_policy_changes_compare_two_runs(spark, scratch):
    folder, target = scale_folder("sf0.001"), f"{scratch}/policy"
    demand, inventory = read_named(spark, folder, "demand_data"), read_named(spark, folder, "inventory_data")
    early = F.col("timestamp") < "2024-06-01"
    first = policy_jobs.update_inventory_policy(spark, demand.where(early), inventory.where(early), target)
    assert first.where("old_eoq IS NOT NULL").isEmpty()
    changes = policy_jobs.update_inventory_policy(spark, demand, inventory, target)
    for prefix, want in (
        ("old", policy.inventory_policy(demand.where(early), inventory.where(early))),
        ("new", policy.inventory_policy(demand, inventory)),
    ):
        got = changes.where(f"{prefix}_eoq IS NOT NULL").select("product_id", f"{prefix}_eoq", f"{prefix}_reorder_point")
        want = want.select("product_id", "eoq", "reorder_point")
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()
    kept = policy_jobs.update_inventory_policy(spark, demand.limit(0), inventory, target)
    assert kept.where("new_eoq IS NOT NULL").isEmpty() and not kept.isEmpty()
    assert spark.read.parquet(target).count() == changes.where("new_eoq IS NOT NULL").count()
