"""From raw documents to token ids: filter, deduplicate, remove secrets, mix sources, encode.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before it kept. Its result is
written as Parquet and read again, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from graphlens.llm.bpe import encode_documents
from graphlens.llm.mixing import training_order
from graphlens.llm.quality_rules import keep_good
from graphlens.llm.secrets import without_secrets
from graphlens.llm.simhash import keep_one
from graphlens.session import work_folder
from graphlens.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one(docs)


def safe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blank out secrets inside the texts."""
    return without_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and order documents as the sources' weights ask; ``position`` keeps the order across files."""
    return training_order(docs, "position")


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every text; the tokenizer file lies in the folder that TOKENIZER_DIR names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(docs, path, carried=("position",))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", safe_documents),
    ("source mix", mixed_documents),
    ("byte-pair encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    path = work_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
