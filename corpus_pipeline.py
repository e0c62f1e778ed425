"""The training-data pipeline: from raw documents to packed token sequences.

Toxic documents go, then lines that stand earlier, then all but one of each group of near
duplicates. What is left is mixed to the sources' target weights and packed. Every stage reads
what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.llm import near_duplicates, packing, repeated_lines, source_mix, toxicity
from stockpulse.llm.text import read, stored


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the severity model, trained on the labelled ones, does not call toxic."""
    return toxicity.drop_toxic(docs, toxicity.fitted(docs, read(spark, sf_dir, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that stand earlier."""
    return repeated_lines.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the sources' target weights ask for."""
    return source_mix.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, each piece with its place in a sequence."""
    return packing.packed_ids(docs, packing.tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
