"""Clean a document corpus and pack it into training sequences.

Each stage reads what the one before it kept and is written as Parquet in the
session's shared folder: poor documents go, one document of each group of near
duplicates stays, documents with benchmark passages go, personal data is
masked, and the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slackline.llm.decontamination import benchmark, drop_contaminated
from slackline.llm.near_duplicates import drop_near_duplicates
from slackline.llm.packing import pack_documents, tokenizer_file
from slackline.llm.pii import mask_personal_data
from slackline.llm.quality_model import drop_poor_documents
from slackline.session import scratch_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_poor_documents(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_clear_of_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a benchmark passage."""
    return drop_contaminated(docs, benchmark(spark, data_dir))


def mask_private_spans(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced and lengths counted anew."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of all documents with their ids and their places in sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_clear_of_benchmark),
    ("personal data", mask_private_spans),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
