"""From raw documents to tokenised training text, stage by stage.

Each stage takes (spark, docs, folder of the other tables).  Its result is
written as Parquet before the next one reads it, so a stage that fails or loses
executors starts again from files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.bytepairs import encode_texts
from keyflow.llm.decontamination import without_contaminated
from keyflow.llm.languages import in_known_language
from keyflow.llm.nearduplicates import without_near_duplicates
from keyflow.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language of the labelled ones."""
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat the benchmark."""
    return without_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's token ids."""
    return encode_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, last = spark.read.parquet(f"{sf_dir}/documents.parquet"), len(STAGES) - 1
    for k, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if k < last:
            path = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
