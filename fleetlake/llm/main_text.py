"""Main text of web pages."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.block_labels import ChainField, trained_field
from fleetlake.llm.html_blocks import leaf_blocks
from fleetlake.llm.tables import text_table


def main_text_of(html: str | None, field: ChainField) -> str:
    """The page's article: the blocks labelled main text, in page order, joined by one space."""
    blocks = leaf_blocks(html)
    return " ".join(b.text for b, label in zip(blocks, field.labels(blocks)) if label)


def main_text(spark: SparkSession, html: Column) -> Column:
    """Main text of a column of pages; empty for null pages and for those without any."""
    shared = spark.sparkContext.broadcast(trained_field())

    def series(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text_of(p, shared.value) for p in pages], dtype=object)

    return F.pandas_udf(series, "string")(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, and its length in characters."""
    pages = text_table(spark, tables_dir, "pages")
    return pages.select("page_id", "url", main_text(spark, F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
