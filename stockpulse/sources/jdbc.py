"""Event tables kept in a relational database, read and appended over JDBC.

These need the database's JDBC driver on Spark's classpath. Reads are split into parallel
range queries on the serial id; appends from a stream are made idempotent by skipping ids
the table already holds, so a micro-batch retried after a failure adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    id_column: str = "id",
    partitions: int = 64,
) -> DataFrame:
    """Every row of ``table``, read by ``partitions`` parallel range queries on ``id_column``.

    Timestamps without a zone are read as TIMESTAMP_NTZ.
    """
    options = {**properties, "preferTimestampNTZ": "true"}
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({id_column}) AS lo, MAX({id_column}) AS hi FROM {table}) id_bounds", properties=options
    ).first()
    if bounds is None or bounds["lo"] is None:
        return spark.read.jdbc(url, table, properties=options)
    return spark.read.jdbc(
        url,
        table,
        column=id_column,
        lowerBound=int(bounds["lo"]),
        upperBound=int(bounds["hi"]) + 1,
        numPartitions=partitions,
        properties=options,
    )


def jdbc_append_new(
    url: str, table: str, properties: dict[str, str], id_column: str = "id"
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending a micro-batch's rows whose id is new.

    Only the ids inside the batch's own id range are read back from the table (a pushed-down
    range predicate), so the check stays proportional to the batch, not the table.
    """

    def append(batch: DataFrame, batch_id: int) -> None:
        span = batch.agg(F.min(id_column).alias("lo"), F.max(id_column).alias("hi")).first()
        if span is None or span["lo"] is None:
            return
        spark = batch.sparkSession
        known = (
            spark.read.jdbc(url, table, properties=properties)
            .select(id_column)
            .where(F.col(id_column).between(span["lo"], span["hi"]))
        )
        fresh = batch.join(known, id_column, "left_anti")
        fresh.write.jdbc(url, table, mode="append", properties=properties)

    return append
