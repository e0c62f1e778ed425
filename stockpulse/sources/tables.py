"""Batch tables on Parquet: read with a declared schema, append, replace and create."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockpulse import schemas

# Declared schemas of the tables a folder of extracts holds, by table name.
KNOWN_TABLES: dict[str, StructType] = {
    "demand_data": schemas.DEMAND,
    "inventory_data": schemas.INVENTORY,
    "feed_messages": schemas.FEED,
    "erp_extracts": schemas.ERP_EXTRACTS,
    "loaded_orders": schemas.ORDERS,
    "forecast_requests": schemas.FORECAST_REQUESTS,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Every row of a Parquet table; with a schema, only its columns are read."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, with its declared schema when the name is known."""
    return read_table(spark, table_path(folder, name), KNOWN_TABLES.get(name))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table can be read at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Create an empty table at ``path`` if none exists; existing rows are kept."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return read_table(spark, path, schema)


def append_table(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path`` in one write job."""
    df.write.mode("append").parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``, which may read ``path`` itself.

    The rows are written beside a stored table and only then do the folders change names, so a
    write that fails leaves the table as it was. Readers that open the table between the two
    renames find none. The former table stays as ``<path>.replaced-<id>`` until its owner removes it.
    """
    spark, path, run = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    table, fresh, former = (
        spark._jvm.org.apache.hadoop.fs.Path(p) for p in (path, f"{path}.new-{run}", f"{path}.replaced-{run}")
    )
    files = table.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(table):
        df.write.parquet(path)
        return
    df.write.parquet(fresh.toString())
    if not files.rename(table, former):
        raise OSError(f"{path} can't be renamed; the new rows are in {fresh}")
    if not files.rename(fresh, table):
        files.rename(former, table)
        raise OSError(f"{fresh} can't be renamed to {path}, which keeps its old rows")
