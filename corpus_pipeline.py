"""From raw documents to packed training sequences.

Each stage works on all that the one before kept.  A stage takes the session, its
documents and the folder of source tables, and all but the last return documents
with the columns they had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.mixing import mix_sources, take_documents
from starhouse.llm.near_duplicates import drop_near_duplicates
from starhouse.llm.packing import pack_documents
from starhouse.llm.quality import judge_quality
from starhouse.llm.scratch import Scratch
from starhouse.llm.sentence_spans import remove_repeated_passages
from starhouse.llm.tokenizers import tokenizer_file


def keep_good_texts(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive or unlike their language."""
    return judge_quality(documents).where("kept").select(*documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(documents)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages an earlier document has, and drop documents that had nothing else."""
    cut = remove_repeated_passages(documents).where(F.col("text").rlike(r"\S") | (F.col("n_removed") == 0))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*documents.columns)


def mix_to_weights(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Take documents as often as their sources' target weights ask for."""
    return take_documents(documents, mix_sources(documents))


def pack_into_sequences(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Pack the mix into training sequences of 2048 tokens."""
    return pack_documents(documents, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is a Parquet table that the next stage reads."""
    scratch = Scratch(spark)
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    for at, (_, stage) in enumerate(STAGES):
        documents = scratch.save(stage(spark, documents, source_dir), f"stage-{at}")
    return documents
