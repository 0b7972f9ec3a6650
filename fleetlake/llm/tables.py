"""Helpers the text operations share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import fresh_path, table

# A word is a run of characters other than the space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of texts, with Python batches small enough for very long ones."""
    small_batches(spark)
    return table(spark, tables_dir, name)


def small_batches(spark: SparkSession) -> None:
    """Bound what one Arrow batch brings to a Python worker, by rows and by bytes."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(16 * 1024 * 1024))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage where every executor can reach it, and gives the planner
    the table's real size, so that it broadcasts only what is small.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, size: int, least: int = 1) -> DataFrame:
    """The rows of ``counts`` with the largest ``count``, about ``size`` and never more.

    Counts are first put into classes an eighth of a power of two wide. Their
    histogram, a few hundred rows, tells which classes fit in whole, so that no
    task sends the driver its own candidates.
    """
    frequent = counts.where(F.col("count") >= least).withColumn("_class", F.floor(F.log2("count") * 8))
    bound, held = None, 0
    for row in sorted(frequent.groupBy("_class").agg(F.count("*").alias("rows")).collect(), reverse=True):
        held += row["rows"]
        if held > size:
            break
        bound = row["_class"]
    return frequent.where(F.col("_class") >= F.lit(bound)).drop("_class")


def text_or_empty(column: str | Column = "text") -> Column:
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def in_fold(doc_id: str | Column, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the id's decimal text leaves ``fold`` modulo ``folds``.

    A null id has no text and lies in no fold.
    """
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == fold, F.lit(False))
