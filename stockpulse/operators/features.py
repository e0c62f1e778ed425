"""The demand model's feature table, its scaling and the naive baseline's errors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from stockpulse.functions.columns import (
    day_of_week,
    hour_of_day,
    month_of_year,
    promotion_impact,
    quarter_of_year,
)
from stockpulse.operators.selection import complete_rows
from stockpulse.operators.sequence import Frame, over_sequence
from stockpulse.schemas import FEATURE_COLUMNS, LABEL_COLUMN

DEMAND_LAGS = (1, 7, 30)
ROLLING = Frame("rolling_7", -6, 0)
PRIOR = Frame("prior_7", -7, -1)


def _series(demand: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The columns a series of quantities needs; ordering writes rows out, so others stay behind."""
    return demand.select("id", "timestamp", *keys, "demand_quantity")


def demand_lags(demand: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Quantity 1, 7 and 30 transactions earlier, over one global series or per key."""
    seq = over_sequence(_series(demand, keys), "demand_quantity", keys, DEMAND_LAGS, ())
    return seq.select(
        "id",
        *keys,
        *[F.col(f"lag_{k}").alias(f"demand_lag_{k}") for k in DEMAND_LAGS],
    )


def rolling_demand_stats(
    demand: DataFrame, keys: Sequence[str] = (), include_current: bool = True
) -> DataFrame:
    """Seven-transaction rolling mean and sample deviation of quantity.

    With ``include_current`` the frame is the row and the six before it, so the row's own
    quantity (the model's label) is part of it; otherwise it is the seven rows before.
    """
    frame = ROLLING if include_current else PRIOR
    prefix = "rolling" if include_current else "prior"
    seq = over_sequence(_series(demand, keys), "demand_quantity", keys, (), (frame,))
    return seq.select(
        "id",
        *keys,
        F.col(f"{frame.name}_mean").alias(f"{prefix}_mean_7"),
        F.col(f"{frame.name}_std").alias(f"{prefix}_std_7"),
    )


def demand_features(demand: DataFrame, keys: Sequence[str] = (), include_current: bool = True) -> DataFrame:
    """Calendar fields, lags, rolling statistics, price and promotion impact per row.

    The windows run first, over every row (so rows dropped later still hold their
    positions); only then is every row with a NULL in any output column dropped. On input
    without NULLs a series of n rows keeps max(n - 30, 0). The rolling statistics contain the
    row's own quantity, the label, unless ``include_current`` is false.
    """
    frame = ROLLING if include_current else PRIOR
    seq = over_sequence(demand, "demand_quantity", keys, DEMAND_LAGS, (frame,))
    features = seq.select(
        "id",
        "timestamp",
        "product_id",
        "region",
        "demand_quantity",
        "promotion_active",
        hour_of_day("timestamp").alias("hour"),
        day_of_week("timestamp").alias("day_of_week"),
        month_of_year("timestamp").alias("month"),
        quarter_of_year("timestamp").alias("quarter"),
        *[F.col(f"lag_{k}").cast("double").alias(f"demand_lag_{k}") for k in DEMAND_LAGS],
        F.col(f"{frame.name}_mean").alias("demand_rolling_mean_7"),
        F.col(f"{frame.name}_std").alias("demand_rolling_std_7"),
        F.col("price").cast("double").alias("price"),
        promotion_impact("promotion_active", "price").alias("promotion_impact"),
    )
    return complete_rows(features)


def scaling_statistics(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> Row | None:
    """Mean and population deviation of every feature in one pass; None without rows.

    The result is one row of 2 numbers per feature, so it is safe to bring to the driver.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    row = features.agg(*aggs).first()
    return row if row["_rows"] > 0 else None


def feature_scaling_stats(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """One row per feature: name, 1-based position, mean and population deviation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"{c}__mean"), F.stddev_pop(x).alias(f"{c}__std")]
    wide = features.agg(*aggs).where(F.col("_rows") > 0)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.lit(i + 1).alias("position"),
                F.col(f"{c}__mean").alias("mean"),
                F.col(f"{c}__std").alias("std"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return wide.select(F.inline(entries))


def scaled_columns(stats: Row, columns: Sequence[str] = FEATURE_COLUMNS) -> list:
    """(value - mean) / std per feature, 0 for a feature whose deviation is 0."""
    out = []
    for c in columns:
        mean, std = stats[f"{c}__mean"], stats[f"{c}__std"]
        x = F.col(c).cast("double")
        scaled = F.lit(0.0) if not std else (x - F.lit(mean)) / F.lit(std)
        out.append(scaled.alias(c))
    return out


def standardize_features(features: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Features centred and scaled to unit population deviation, with id and label."""
    stats = scaling_statistics(features, columns)
    if stats is None:
        return features.select("id", LABEL_COLUMN, *[F.col(c).cast("double") for c in columns])
    return features.select("id", LABEL_COLUMN, *scaled_columns(stats, columns))


def naive_forecast_errors(features: DataFrame) -> DataFrame:
    """Errors of predicting each transaction as the previous one: rows, MAE and RMSE."""
    residual = F.col(LABEL_COLUMN).cast("double") - F.col("demand_lag_1")
    return (
        features.agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(F.abs(residual)).alias("mae"),
            F.sqrt(F.avg(residual * residual)).alias("rmse"),
        )
        .where(F.col("rows") > 0)
    )
