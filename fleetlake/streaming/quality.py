"""Quality monitoring on a growing table.

Each new micro-batch of the table's files is checked and the exception rows
are appended to an exception table under the batch id, so a retried batch
replaces its own findings. The checkpoint makes a restart check only rows that
arrived since the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetlake.streaming.ingest import read_batches, run_to_completion

Check = Callable[[DataFrame], DataFrame]


def monitor_table(
    spark: SparkSession, table_path: str, check: Check, exceptions_path: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Run ``check`` on every new micro-batch of the Parquet table at
    ``table_path`` and return the exception table."""
    schema = spark.read.parquet(table_path).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(table_path)
    run_to_completion(stream, exceptions_path, checkpoint, check)
    return read_batches(spark, exceptions_path)
