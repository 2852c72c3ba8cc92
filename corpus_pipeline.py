"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept and returns those that go on; the
last one returns where every piece of a document stands in the training sequences.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.decontamination import find_leaks
from feedlake.llm.near_duplicates import keep_one_of_each_group
from feedlake.llm.packing import pack_documents
from feedlake.llm.private_data import replace_private_data, surrogate_key
from feedlake.llm.quality import judge_quality
from feedlake.llm.rows import column
from feedlake.llm.steps import shared_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_quality(docs).where("kept").select(*map(column, docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return find_leaks(docs, benchmark).where(F.size("leaks") == 0).select(*map(column, docs.columns))


def hide_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates for private data."""
    hidden = replace_private_data(docs, surrogate_key(spark))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.when(F.col("n_replaced") > 0, F.length("text").cast("long"))
                                   .otherwise(F.col("n_chars")))
    return hidden.select(*map(column, docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every piece of a document in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_leaks),
    ("private_data", hide_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``.

    The result of each stage is written to a new folder beside the checkpoints, so a later
    stage never repeats an earlier one; the folders stay there.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
