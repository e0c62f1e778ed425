"""Order ETL and batch forecasts."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from stockpulse import schemas
from stockpulse.functions.columns import parse_timestamp

AS_OF = "2024-06-01 12:00:00"


def test_order_time_parsing(spark):
    texts = [
        ("2024-01-03 19:35:47", datetime(2024, 1, 3, 19, 35, 47)),
        ("2024-01-03T19:35:47.123456", datetime(2024, 1, 3, 19, 35, 47, 123456)),
        ("2024-01-03T19:35:47.5", datetime(2024, 1, 3, 19, 35, 47, 500000)),
        ("2024-01-03", datetime(2024, 1, 3)),
        ("2024-02-30 00:00:00", None),
        ("2024-01-03 19:35:47.1234567", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in texts], "t string")
    got = [r[0] for r in df.select(parse_timestamp("t", allow_date_only=True)).collect()]
    assert got == [want for _, want in texts]


def extracts(spark, rows):
    return spark.createDataFrame(rows, schemas.ERP_EXTRACTS)


def order(i, product="P1", quantity=5, stamp="2024-05-01 10:00:00.000001"):
    return (i, product, quantity, stamp)
