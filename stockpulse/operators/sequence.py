"""Lags and rolling statistics over long ordered series, without a single-task window.

A window with no partition key, or one keyed by a product that holds a large share of all
rows, runs in one task. Instead the rows are range-partitioned on ``(keys, timestamp, id)``,
which samples the data and splits even a single hot key over many tasks. Each row then gets
its 0-based position in that total order: its index inside its range partition plus the
number of rows in all earlier partitions (one count per partition, so the offsets table is
bounded by the partition count). Positions are cut into blocks of equal size, and the last
``halo`` rows of each block are copied into the next one, so every row's look-back lies
inside its own block. The windows are then partitioned by block, and the copies dropped.

For keyed series the sort puts each key's rows together, so a row ``k`` positions back
belongs to the same series exactly when its key is equal; that test replaces partitioning
by key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.functions.columns import oldest_first
from stockpulse.workspace import shared_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1


@dataclass(frozen=True)
class Frame:
    """A rolling frame of rows ``start..end`` relative to the current row (0 is the row)."""

    name: str
    start: int
    end: int

    @property
    def length(self) -> int:
        return self.end - self.start + 1


# Rows per range partition and per window block when the caller does not fix a count:
# large enough to amortise task overhead and keep the offsets table small, small enough
# for one task to sort with modest spill.
ROWS_PER_PARTITION = 8_000_000


def partition_count(df: DataFrame, partitions: int | None = None) -> int:
    """Range partitions for ``df``: the given count, else enough for about
    ``ROWS_PER_PARTITION`` rows each and never fewer than the shuffle partitions.

    The row count is one pass over the columns the count needs; over a Parquet scan
    without filters it comes from file metadata.
    """
    if partitions:
        return partitions
    configured = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, -(-df.count() // ROWS_PER_PARTITION))


def _positions(
    df: DataFrame, keys: Sequence[str], ts: str, tiebreak: str, n: int
) -> tuple[DataFrame, int]:
    """``df`` with ``_pos``, its 0-based position in the order ``(keys, ts, tiebreak)``."""
    order = [F.col(k).asc_nulls_first() for k in keys] + oldest_first(ts, tiebreak)
    shared_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", _ROW_BITS))
        # Materialise once in the shared checkpoint folder: positions must come from one
        # fixed partitioning, and the lineage is cut so a lost executor never re-samples
        # the range boundaries. The row number is stored with each row.
        .checkpoint(eager=True)
    )
    # One row per range partition: its row count and the rows in all earlier partitions.
    # The running total runs over this small table alone, and the table is broadcast; both
    # are bounded by the partition count ``n``, not by the data.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .select("_part", "_rows", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
        .checkpoint(eager=True)
    )
    total = offsets.agg(F.max(F.col("_start") + F.col("_rows"))).first()[0] or 0
    positioned = ranged.join(F.broadcast(offsets.select("_part", "_start")), "_part").select(
        *[F.col(c) for c in df.columns],
        (F.col("_start") + F.col("_row").bitwiseAND(F.lit(_ROW_MASK))).alias("_pos"),
    )
    return positioned, total


def _blocks(positioned: DataFrame, block_rows: int, halo: int) -> DataFrame:
    """Assign each row to its block, plus a copy in the next block if it is in the tail."""
    own = F.expr(f"_pos div {int(block_rows)}")
    tail = (F.col("_pos") % F.lit(block_rows)) >= F.lit(block_rows - halo)
    members = F.when(tail, F.array(own, own + 1)).otherwise(F.array(own))
    return positioned.select("*", F.explode(members).alias("_block")).withColumn(
        "_copy", F.col("_block") != own
    )


def over_sequence(
    df: DataFrame,
    value: str,
    keys: Sequence[str] = (),
    lags: Sequence[int] = (1, 7, 30),
    frames: Sequence[Frame] = (Frame("rolling_7", -6, 0),),
    ts: str = "timestamp",
    tiebreak: str = "id",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus, per row, ``value`` ``k`` rows earlier (``lag_<k>``) and the mean and
    sample deviation over each frame (``<frame>_mean``, ``<frame>_std``).

    Rows are ordered by ``keys``, then ``ts`` (NULL first), then ``tiebreak``, which must be
    unique. With ``keys`` each key is its own series; rows with a NULL key are dropped. A
    lag is NULL when no such row exists in the series or its value is NULL. A frame's
    statistics are NULL unless all its rows exist in the series and are non-NULL.
    """
    if keys:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    halo = max([*lags, *[-f.start for f in frames], 1])
    n = partition_count(df, partitions)
    positioned, total = _positions(df, keys, ts, tiebreak, n)
    block_rows = max(halo * 8, -(-total // n))
    blocked = _blocks(positioned, block_rows, halo)
    w = Window.partitionBy("_block").orderBy("_pos")

    def same_series(back: int) -> Column:
        if not keys:
            return F.lit(True)
        checks = [F.lag(F.col(k), back).over(w) == F.col(k) for k in keys]
        result = checks[0]
        for c in checks[1:]:
            result = result & c
        return result

    v = F.col(value)
    out = []
    for k in lags:
        out.append(F.when(same_series(k), F.lag(v, k).over(w)).alias(f"lag_{k}"))
    for f in frames:
        fw = w.rowsBetween(f.start, f.end)
        full = (F.count(v).over(fw) == F.lit(f.length)) & same_series(-f.start)
        out.append(F.when(full, F.avg(v.cast("double")).over(fw)).alias(f"{f.name}_mean"))
        out.append(F.when(full, F.stddev_samp(v.cast("double")).over(fw)).alias(f"{f.name}_std"))
    return (
        blocked.select(*[F.col(c) for c in df.columns], "_copy", *out)
        .where(~F.col("_copy"))
        .drop("_copy")
    )


def running_total(df: DataFrame, value: str, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """``df`` plus ``<value>_before``, the sum of ``value`` over all rows earlier in ``order``.

    ``order`` must leave no ties. Rows are range-partitioned; each partition adds up its own
    rows and starts from the sum of the partitions before it, a table of one row per partition.
    """
    shared_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(partition_count(df, partitions), *order)
        .sortWithinPartitions(*order)
        .withColumn("_row", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_row", _ROW_BITS))
        .checkpoint(eager=True)
    )
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_part").agg(F.sum(value).alias("_sum"))
    starts = sums.select("_part", F.sum("_sum").over(earlier).alias("_start"))
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast(df.schema[value].dataType)
    before = F.coalesce(F.col("_start"), zero) + F.coalesce(F.sum(value).over(within), zero)
    return ranged.join(F.broadcast(starts), "_part").select(*df.columns, before.alias(f"{value}_before"))
