"""The training-data operators over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm import (bytepairs, decontamination, languages, licences, nearduplicates, neighbours, pagetext, ranking, sharding, tokenalignment,
                         trainingorder, urlrules, webarchive)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them."""
    return decontamination.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from part of the labelled ones."""
    return languages.language_report(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as byte-pair token ids and back."""
    return bytepairs.encoding_report(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every web page."""
    return pagetext.page_texts(_table(spark, folder, "pages"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases, notices and texts in every document."""
    return licences.licence_report(_table(spark, folder, "documents"))


def documents_in_training_order(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token id sequences in training order, written as fixed-stride shards."""
    return trainingorder.training_order(_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which page addresses to crawl and which to block."""
    return urlrules.url_report(_table(spark, folder, "pages"), _table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest vectors to every fiftieth one."""
    return neighbours.neighbour_report(_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that say nearly the same."""
    return nearduplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document."""
    return sharding.placement(_table(spark, folder, "documents"))


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in every document."""
    return tokenalignment.alignment_report(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return ranking.best_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages, written to web archives and read back through their index."""
    return webarchive.archive_report(_table(spark, folder, "pages"))
