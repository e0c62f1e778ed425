"""One spelling for keys that were typed in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def trimmed(text: Column) -> Column:
    """``text`` without spaces, tabs, line feeds and carriage returns at either end."""
    return F.trim(text, F.lit(" \t\n\r"))


def clean_spellings(counts: DataFrame) -> DataFrame:
    """``spelling``, ``clean_spelling`` and ``row_count`` of every text in ``counts``.

    ``counts`` holds ``key_column``, ``spelling`` and ``row_count``. Texts of one column are the same key
    if they are equal once trimmed, whatever the case of the letters A to Z; accents count. The
    clean spelling is the key's most frequent trimmed text, ties going to the first in order.
    """
    text = trimmed(F.col("spelling"))
    texts = counts.withColumn("_text", text).withColumn("_key", F.translate("_text", _UPPER, _LOWER))
    frequency = texts.groupBy("key_column", "_key", "_text").agg(F.sum("row_count").alias("_rows"))
    best = Window.partitionBy("key_column", "_key").orderBy(F.desc("_rows"), "_text")
    chosen = frequency.withColumn("_n", F.row_number().over(best)).where("_n = 1")
    return texts.join(
        chosen.select("key_column", "_key", F.col("_text").alias("clean_spelling")), ["key_column", "_key"]
    ).select("key_column", "spelling", "clean_spelling", "row_count")


def count_spellings(tables: list[DataFrame], columns: tuple[str, ...]) -> DataFrame:
    """``key_column``, ``spelling`` and ``row_count`` of the non-NULL texts in ``columns``, over all ``tables``."""
    counts = None
    for table in tables:
        held = [c for c in columns if c in table.columns]
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("key_column"), F.col(c).alias("spelling")) for c in held]))
        part = table.select(pairs.alias("p")).select("p.*").where("spelling IS NOT NULL").groupBy("key_column", "spelling").count()
        counts = part if counts is None else counts.unionByName(part)
    return counts.groupBy("key_column", "spelling").agg(F.sum("count").alias("row_count"))


def with_clean_keys(table: DataFrame, spellings: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``table`` with the texts of ``columns`` in their clean spelling; NULL keys and all else stay.

    Only spellings that change are joined, so most tables are joined with very few rows.
    """
    changed = spellings.where("spelling != clean_spelling")
    names = table.columns
    for column in (c for c in columns if c in names):
        found = changed.where(F.col("key_column") == column).select(F.col("spelling").alias("_from"), F.col("clean_spelling").alias("_to"))
        table = table.join(found, F.col(column) == F.col("_from"), "left").withColumn(column, F.coalesce("_to", column)).select(*names)
    return table
