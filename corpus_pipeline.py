"""From raw documents to token ids: drop toxic texts and near-duplicates, remove
secrets, mix the sources, and encode.

Every stage takes the session, the documents that the stage before it kept, and
the folder of the tables; its result is written and read again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.llm.encoding import encoded_documents
from fleetlake.llm.mixing import mixed_documents
from fleetlake.llm.secrets import without_secrets
from fleetlake.llm.simhash import keep_one_of_each
from fleetlake.llm.tables import stored, text_table
from fleetlake.llm.toxicity import without_toxic


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_toxic(spark, docs, tables_dir)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return keep_one_of_each(docs)


def secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return without_secrets(docs)


def mixing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixed_documents(docs)


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return encoded_documents(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("secrets", secrets),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns doc_id, source, ids and n_tokens."""
    docs = text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
