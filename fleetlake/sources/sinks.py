"""Table sinks: partitioned Parquet writes, CSV reports and fixed-width text.

A partitioned write uses the ``rebalance`` hint on the partition columns, so AQE
splits a large partition value over several tasks. Small ones are not merged into
fewer tasks: creating a folder takes far longer than writing a few rows to it, so
one task should not create them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import folders


def write_layout(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rows of a partition value together, with large partitions split over several tasks."""
    return df.hint("rebalance", *partition_by)


@contextmanager
def many_writers(spark: SparkSession) -> Iterator[None]:
    """Keep small shuffle partitions apart while a partitioned table is written."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partition_by: Sequence[str] = (),
    dynamic: bool = False,
) -> None:
    """Append to or overwrite a Parquet table, optionally partitioned.

    With ``dynamic`` an overwrite replaces only the partitions present in ``df``.
    """
    w = (write_layout(df, partition_by) if partition_by else df).write.mode(mode)
    if dynamic:
        w = w.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with many_writers(df.sparkSession):
        w.parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written table with the schema and column order of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_and_read(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite", read_written: bool = True
) -> DataFrame:
    """Write a table and return its rows.

    By default the rows are read back from the written table, which also cuts
    the lineage. With ``read_written=False`` the computed rows are returned
    instead: for tables with thousands of small partitions (hourly folders)
    listing them again costs more than recomputing the rows.
    """
    write_table(df, path, mode=mode, partition_by=partition_by)
    if not read_written:
        return df
    return read_back(df.sparkSession, path, df)


def export_csv(df: DataFrame, path: str, drop: Sequence[str] = ()) -> None:
    """Report file with a header line, without lineage columns."""
    df.drop(*drop).write.mode("overwrite").option("header", True).csv(path)


def export_text(df: DataFrame, col: str, path: str, order_by: Sequence[str] = ()) -> None:
    """One line per row from a text column (e.g. fixed-width records), in one file.

    The rows are computed in parallel and only moved to one task for the final
    write (``repartition(1)``, not ``coalesce(1)``, which would pull the whole
    computation into that task).
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.select(F.col(col).alias("value")).write.mode("overwrite").text(path)


class SchemaChangeError(ValueError):
    """A write would add columns to a table that does not accept new ones."""


def append_with_schema(df: DataFrame, path: str, evolve: bool) -> None:
    """Append to a Parquet table, accepting new columns (``evolve``, as the stage
    layer does) or rejecting them (the raw layer). Readers of an evolving table
    use ``mergeSchema``."""
    spark = df.sparkSession
    if folders(spark, path) is not None:
        existing = spark.read.option("mergeSchema", True).parquet(path).schema
        known = {f.name.lower() for f in existing.fields}
        added = [c for c in df.columns if c.lower() not in known]
        if added and not evolve:
            raise SchemaChangeError(f"new columns {added} are not accepted by {path}")
        missing = [f for f in existing.fields if f.name not in df.columns]
        for f in missing:
            df = df.withColumn(f.name, F.lit(None).cast(f.dataType))
    df.write.mode("append").parquet(path)
