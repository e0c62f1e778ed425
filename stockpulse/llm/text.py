"""Column expressions on whole texts, shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.sources.tables import table_path
from stockpulse.workspace import new_run_folder

# Space, tab, line feed, vertical tab, form feed and carriage return part words.
BLANKS = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of ``text``, in order; none for a NULL or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANKS}+"), "")


def word_hashes(words_column: Column) -> Column:
    """One 64-bit hash per word."""
    return F.transform(words_column, lambda w: F.xxhash64(w))


def windows(hashes: str, length: int) -> Column:
    """One hash per run of ``length`` neighbouring entries of the array column ``hashes``."""
    n = F.greatest(F.size(hashes) - F.lit(length - 1), F.lit(0))
    joined = F.slice(F.col(hashes), F.lit(1), n)
    for k in range(2, length + 1):
        joined = F.zip_with(joined, F.slice(F.col(hashes), F.lit(k), n), lambda a, b: F.xxhash64(a, b))
    return joined


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back from there.

    Later steps then read a few narrow columns instead of the texts, and a lost executor
    costs a re-read, not a recomputation.
    """
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))
