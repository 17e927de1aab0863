"""The text corpus pipeline: from collected documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a stored table,
and all but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidyline.llm import exact_duplicates, mixing, packing, simhash, toxicity
from tidyline.llm.storage import read_table, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model, learnt from the labels, rejects."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of every set of equal texts."""
    return exact_duplicates.drop_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group linked by SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents from every source by its weight, some of them repeatedly."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all documents and return the token ids in sequences of one length."""
    return packing.pack_table(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, storing what each stage returns."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
