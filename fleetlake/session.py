"""Session helpers shared by every job.

Jobs read the session's settings instead of hard-coding locations:

* times are UTC: every job pins ``spark.sql.session.timeZone`` to UTC, because
  the feeds carry UTC instants and all dates are UTC dates;
* tables a job writes go below the shared folder the cluster names in
  ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Reporting instant the jobs run as of unless told otherwise; the conf key
# ``fleetlake.as_of`` overrides it for a whole session.
DEFAULT_AS_OF = "2024-04-01 00:00:00"

_OWN_SCRATCH: dict[int, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session to UTC so dates derived from instants are UTC dates."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def as_of(spark: SparkSession, value: str | None = None) -> str:
    """The run's as-of instant: an explicit value, the session conf, or the default."""
    if value:
        return value
    return spark.conf.get("fleetlake.as_of", DEFAULT_AS_OF) or DEFAULT_AS_OF


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one feed table stored as ``<tables_dir>/<name>.parquet``."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Uses the session's checkpoint directory. Only a local-mode session without
    one gets a private temporary folder; a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not found:
        found = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
            "spark.checkpoint.dir", None
        )
    if found:
        return found.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = id(sc)
    if key not in _OWN_SCRATCH:
        path = tempfile.mkdtemp(prefix="fleetlake-")
        sc.setCheckpointDir(path)
        _OWN_SCRATCH[key] = sc.getCheckpointDir() or path
    return _OWN_SCRATCH[key].rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused location below the shared folder for one run of one job."""
    base = shared_dir(spark)
    return f"{base}/fleetlake/{name}/{uuid.uuid4().hex}"


def folders(spark: SparkSession, path: str) -> list[str] | None:
    """Names of what lies in a folder of any file system, or None if it doesn't exist."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else None


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so the path can be used with ``os`` calls."""
    return path[5:] if path.startswith("file:") else path


def is_local_path(path: str) -> bool:
    """True for paths on the local file system."""
    return path.startswith("/") or path.startswith("file:")


def list_files(path: str, suffix: str = ".parquet") -> list[str]:
    """Data files below a local table folder (used by layout checks and tests)."""
    out = []
    for root, _dirs, files in os.walk(local_path(path)):
        for f in files:
            if f.endswith(suffix) and not f.startswith((".", "_")):
                out.append(os.path.join(root, f))
    return sorted(out)


def scale_settings(
    input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * 1024 * 1024
) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of feed data on
    ``total_cores`` executor cores.

    Shuffle partitions are sized so each holds about ``target_partition_bytes``
    (at least two waves of tasks), scans split at 256 MB, and adaptive
    execution coalesces small partitions, splits skewed joins and rebalanced
    writes, and may turn a join into a broadcast only from measured sizes.
    """
    partitions = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.execution.arrow.maxBytesPerBatch": str(64 * 1024 * 1024),
    }
