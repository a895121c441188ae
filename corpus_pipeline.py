"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; it is written as
Parquet and read again as the next stage's ``docs``.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcel_energy.llm.bpe_automaton import encode_texts
from parcel_energy.llm.common import saved
from parcel_energy.llm.decontamination import remove_contaminated
from parcel_energy.llm.exact_copies import keep_one_copy
from parcel_energy.llm.simhash import keep_one_of_near
from parcel_energy.llm.toxicity import remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, learnt from ``labels``, does not reject."""
    return remove_toxic(spark, docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return keep_one_copy(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_near(spark, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of ``benchmark``."""
    return remove_contaminated(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with the token ``ids`` of their whole texts."""
    return encode_texts(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
