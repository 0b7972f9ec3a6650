"""One landing stream feeding several jobs.

Each micro-batch of whole files is routed to every job whose pattern the path
matches and staged in one write. The batches staged since the last load are
then loaded together: each job parses its files into a stage table (as parsed),
splits off rows with blank required fields into an error table, appends the
rest to its raw table, and every batch gets a log row (files read and
processed, rows loaded, status). Files matching no job go to a quarantine
table. The number of writes does not grow with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators.quality import batch_log, quarantine_blank
from fleetlake.plans.landing import matching_jobs
from fleetlake.sources.sinks import write_and_read
from fleetlake.streaming.ingest import mark_loaded, stamp_lineage, unloaded_batches

WHOLE_FILE_DDL = "value STRING"


@dataclass(frozen=True)
class RoutedJob:
    name: str
    pattern: str
    parse: Callable[[DataFrame], DataFrame]
    required: list[str] = field(default_factory=list)
    source: str = "LANDING"


def ingest_routed(spark: SparkSession, landing_root: str, jobs: list[RoutedJob], target: str, checkpoint: str, max_files: int = 50) -> None:
    """Ingest everything available below the landing folder into the routed jobs' tables."""
    stream = (
        spark.readStream.format("text").schema(WHOLE_FILE_DDL).option("wholetext", True)
        .option("recursiveFileLookup", True).option("maxFilesPerTrigger", max_files).load(landing_root)
        .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("length"), F.col("value").alias("content"))
    )
    prefix = landing_root.rstrip("/").removeprefix("file:") + "/"
    files = stream.select(F.expr(f"substring_index(path, '{prefix}', -1)").alias("file_path"), "length", "content")
    ingest_file_rows(files, jobs, target, checkpoint)


def ingest_file_rows(stream: DataFrame, jobs: list[RoutedJob], target: str, checkpoint: str) -> None:
    """Ingest a stream of whole files (file_path, length, content) into the routed jobs' tables.

    Batches that were staged and not loaded, as a run failed in between, are
    loaded by the next run.
    """
    jobs_of_file = matching_jobs({j.name: j.pattern for j in jobs})
    landed = f"{target}/landed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        routed = batch.select("file_path", "length", "content", F.explode_outer(jobs_of_file).alias("job"))
        # Sorted by job, so that a job reads little more than its own files.
        routed.sortWithinPartitions("job").write.mode("overwrite").parquet(f"{landed}/batch_id={batch_id}")

    q = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    load_landed(stream.sparkSession, jobs, landed, target)


def load_landed(spark: SparkSession, jobs: list[RoutedJob], landed: str, target: str) -> None:
    """Load the staged batches that are not loaded yet into the jobs' tables.

    All tables are partitioned by load, so a load that failed is overwritten by the next one.
    Each job parses its files once, into its stage table; the raw and error
    tables and the log are made from that table.
    """
    new = unloaded_batches(spark, landed, f"{target}/loaded")
    if not new:
        return

    def store(df: DataFrame, table: str) -> DataFrame:
        return write_and_read(df, f"{target}/{table}/load={new[0]}")

    files = spark.read.schema("file_path STRING, length BIGINT, content STRING, job STRING, batch_id INT").parquet(landed)
    files = files.where(F.col("batch_id") >= new[0])
    store(files.where(F.col("job").isNull()).drop("content"), "quarantine")
    errors, rows = [], []
    for job in jobs:
        # Files compress well, so that few bytes on disk may be much to parse: all tasks take a share.
        own = files.where(F.col("job") == job.name).repartition("file_path")
        # Jobs keep the path of a row's file, so the batch goes along as its first folder.
        own = own.select(F.concat_ws("/", "batch_id", "file_path").alias("file_path"), "length", "content")
        parsed = job.parse(own).withColumns({
            "file_path": F.expr("substr(file_path, instr(file_path, '/') + 1)"),
            "batch_id": F.substring_index("file_path", "/", 1).cast("int"),
        })
        staged = store(parsed, f"{job.name}/stage")
        accepted, refused, _ = quarantine_blank(staged, job.required)
        batch = F.struct(F.lit(job.name).alias("job"), "batch_id").alias("batch")
        errors.append(store(refused, f"{job.name}/errors").select(batch, "file_path"))
        rows.append(store(stamp_lineage(accepted, job.source), f"{job.name}/raw").select(batch))
    read = files.where(F.col("job").isNotNull()).select(F.struct("job", "batch_id").alias("batch"), "file_path")
    log = batch_log(read, reduce(DataFrame.unionByName, errors), reduce(DataFrame.unionByName, rows))
    store(log.withColumns({"batch_id": F.col("batch.batch_id"), "batch": F.col("batch.job")}), "batch_log")
    mark_loaded(spark, new, f"{target}/loaded")
