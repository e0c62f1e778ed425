"""Events that were stored more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_replays(events: DataFrame, id_column: str = "id") -> DataFrame:
    """Each event once, with its smallest id and ``copies``, the number of rows it had.

    Rows that agree in every column but the id are one event; NULL agrees with NULL and text is
    compared exactly. Tasks count their own copies before the shuffle, so an event stored very
    often does not weigh on one task.
    """
    others = [c for c in events.columns if c != id_column]
    return (
        events.groupBy(*others)
        .agg(F.min(id_column).alias(id_column), F.count(F.lit(1)).alias("copies"))
        .select(*events.columns, "copies")
    )
