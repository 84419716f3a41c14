"""One function for each training-data job, taking ``(spark, folder)``; the folder holds the tables as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphlens.llm import bpe, infill, mixing, nearest, quality_classifier, quality_rules, repeats, secrets, simhash, url_filter
from graphlens.llm import personal_data as personal_data_finder
from graphlens.sources.tables import read_table

# Host and path prefixes with what becomes of their pages.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page may be used, by its URL."""
    rules = spark.createDataFrame(list(URL_RULES), "rule string, action string")
    return url_filter.judge_urls(read_table(spark, folder, "pages"), rules)


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return quality_rules.quality_report(read_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the training mix takes, and when, in training order."""
    return mixing.training_plan(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones."""
    return quality_classifier.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data."""
    return personal_data_finder.personal_data_report(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, searched among all."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest.search(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys or other secrets."""
    return secrets.secret_report(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"))


def byte_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of each document, with the tokenizer in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return bpe.token_digests(read_table(spark, folder, "documents"), path)


def infill_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged so that a model learns to fill in its middle."""
    return infill.infill_digests(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses when passages that an earlier one holds are removed."""
    return repeats.repeat_digests(read_table(spark, folder, "documents"))
