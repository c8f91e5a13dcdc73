"""From landed documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of landed tables.  All but the last return documents with their
columns unchanged; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blightcast.llm.exactdedup import drop_duplicates, even_ids
from blightcast.llm.files import new_shared_folder
from blightcast.llm.packing import packed_summary
from blightcast.llm.quality import keep_good
from blightcast.llm.simhash import drop_near_duplicates
from blightcast.llm.tokens import default_tokenizer
from blightcast.llm.toxicity import drop_toxic


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably of low quality."""
    return keep_good(docs)


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with sentences like those of documents labelled toxic."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_duplicates(docs, even_ids())


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of nearly equal texts."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences."""
    return packed_summary(docs, default_tokenizer())


STAGES = [("quality_rules", quality_rules), ("toxicity", toxicity), ("exact_duplicates", exact_duplicates),
          ("near_duplicates", near_duplicates), ("packing", packing)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the landed documents, keeping each stage's result in the shared folder."""
    target = new_shared_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
