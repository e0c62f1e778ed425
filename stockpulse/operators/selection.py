"""Row selection over the event tables: newest rows, time windows and completeness."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import newest_first


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column, used or not.

    Written as one ``IS NOT NULL`` test per column so every test reaches the Parquet scan
    as a pushed filter.
    """
    condition = None
    for c in df.columns:
        test = F.col(c).isNotNull()
        condition = test if condition is None else condition & test
    return df if condition is None else df.where(condition)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = ("product_id",),
    ts: str = "timestamp",
    tiebreak: str = "id",
) -> DataFrame:
    """The newest whole row per key: greatest timestamp, then greatest ``tiebreak``.

    Rows with a NULL key are left out and a NULL timestamp counts as the oldest. NULLs in the
    chosen row are kept, never replaced by an older reading. ``row_number() = 1`` lets Spark
    apply a partial group limit before the shuffle, so each task sends at most one row per
    key however skewed the keys are.
    """
    keyed = df
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    order = Window.partitionBy(*keys).orderBy(*newest_first(ts, tiebreak))
    return (
        keyed.withColumn("_newest", F.row_number().over(order))
        .where(F.col("_newest") == 1)
        .drop("_newest")
    )


def most_recent(df: DataFrame, n: int = 1000, ts: str = "timestamp", tiebreak: str = "id") -> DataFrame:
    """The ``n`` newest rows, or all rows if fewer; Spark plans this as a distributed top-k."""
    return df.orderBy(*newest_first(ts, tiebreak)).limit(n)


def as_timestamp(as_of: Column | datetime | str) -> Column:
    """A zone-less timestamp from a column, a ``datetime`` or ISO text."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, datetime):
        return F.lit(as_of.replace(tzinfo=None)).cast("timestamp_ntz")
    return F.lit(as_of).cast("timestamp_ntz")


def recent_history(
    df: DataFrame,
    as_of: Column | datetime | str,
    days: int = 90,
    ts: str = "timestamp",
    partition_date: str | None = None,
) -> DataFrame:
    """Rows strictly newer than ``as_of`` minus ``days`` days, with no upper bound.

    A row exactly ``days`` days old is dropped, rows after ``as_of`` are kept and a NULL
    timestamp never qualifies. The cutoff is a literal or a scalar subquery, so the filter
    is pushed into the scan. On a table partitioned by event date, name that column as
    ``partition_date`` and the same cutoff also prunes whole partitions.
    """
    cutoff = as_timestamp(as_of) - F.make_dt_interval(F.lit(days))
    recent = df.where(F.col(ts) > cutoff)
    if partition_date is not None:
        recent = recent.where(F.col(partition_date) >= F.to_date(cutoff))
    return recent


def below_reorder_point(inventory: DataFrame) -> DataFrame:
    """Readings strictly below the reorder point sent with them; a NULL on either side fails."""
    return inventory.where(F.col("quantity") < F.col("reorder_point"))


def has_rows(*frames: DataFrame) -> bool:
    """True when every frame has at least one row (one cheap probe per frame)."""
    return all(not df.isEmpty() for df in frames)


def enough_history(df: DataFrame, more_than: int = 30) -> bool:
    """True when ``df`` holds more than ``more_than`` rows, counting no further than that."""
    return df.limit(more_than + 1).count() > more_than
