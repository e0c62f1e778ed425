"""Declared schemas of every table, message and result the library reads or writes.

Schemas are always declared, never inferred, so a malformed file fails loudly instead of
silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(10, 2)
STORED_FIGURE = DecimalType(18, 2)

INVENTORY = StructType(
    [
        StructField("id", LongType(), False),
        StructField("timestamp", TimestampNTZType()),
        StructField("product_id", StringType()),
        StructField("location", StringType()),
        StructField("quantity", IntegerType()),
        StructField("reorder_point", IntegerType()),
        StructField("unit_cost", MONEY),
    ]
)

DEMAND = StructType(
    [
        StructField("id", LongType(), False),
        StructField("timestamp", TimestampNTZType()),
        StructField("product_id", StringType()),
        StructField("region", StringType()),
        StructField("demand_quantity", IntegerType()),
        StructField("price", MONEY),
        StructField("promotion_active", BooleanType()),
    ]
)

# The message log of the two event topics, in the shape a Kafka source delivers.
FEED = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestamp_type", IntegerType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)

QUARANTINE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("value", BinaryType()),
        StructField("reason", StringType()),
    ]
)

ORDER_LINE = StructType(
    [
        StructField("id", LongType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("timestamp", StringType()),
    ]
)

# One ERP file as the hourly extract delivers it.
ERP_DOCUMENT = StructType([StructField("orders", ArrayType(ORDER_LINE))])

ERP_EXTRACTS = StructType(
    [
        StructField("extract_id", LongType()),
        StructField("source_file", StringType()),
        StructField("extracted_at", TimestampNTZType()),
        StructField("orders", ArrayType(ORDER_LINE)),
    ]
)

# The CSV a transform stages for the load step.
STAGED_ORDERS = StructType(
    [
        StructField("extract_id", LongType()),
        StructField("extracted_at", TimestampNTZType()),
        StructField("position", IntegerType()),
        StructField("id", LongType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("processed_at", TimestampNTZType()),
    ]
)

ORDERS = StructType(
    [
        StructField("id", LongType()),
        StructField("product_id", StringType()),
        StructField("quantity", IntegerType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("processed_at", TimestampNTZType()),
    ]
)

FORECAST_REQUESTS = StructType(
    [
        StructField("request_id", LongType(), False),
        StructField("product_id", StringType()),
        StructField("days_ahead", IntegerType()),
        StructField("requested_at", TimestampNTZType()),
    ]
)

INVENTORY_POLICY = StructType(
    [
        StructField("product_id", StringType()),
        StructField("annual_demand", STORED_FIGURE),
        StructField("avg_daily_demand", STORED_FIGURE),
        StructField("unit_cost", MONEY),
        StructField("eoq", STORED_FIGURE),
        StructField("reorder_point", STORED_FIGURE),
        StructField("safety_stock", STORED_FIGURE),
    ]
)

TRAINING_RUN = StructType(
    [
        StructField("n_estimators", IntegerType()),
        StructField("random_state", IntegerType()),
        StructField("training_rows", LongType()),
        StructField("mae", DoubleType()),
        StructField("rmse", DoubleType()),
    ]
)

# One row per training run, kept for good: the moment it ran for, its errors and its model.
TRAINING_HISTORY = StructType(
    [StructField("as_of", TimestampNTZType()), *TRAINING_RUN.fields, StructField("model_path", StringType())]
)

# The model's inputs, in the order the feature vector uses them.
FEATURE_COLUMNS = (
    "hour",
    "day_of_week",
    "month",
    "quarter",
    "demand_lag_1",
    "demand_lag_7",
    "demand_lag_30",
    "demand_rolling_mean_7",
    "demand_rolling_std_7",
    "price",
    "promotion_impact",
)

LABEL_COLUMN = "demand_quantity"
