"""A stored table that is updated by key and rewrites only small buckets, however long it grows.

Rows lie in buckets by a hash of their key, and a directory says which low bits
of the hash each bucket holds. A bucket that gets too large is split by further
bits, so buckets stay small while their number follows the table (extendible
hashing). The directory has one entry for each bucket and is all the driver keeps.

A batch writes its buckets as new files, then a new directory that names them.
Files are never changed: readers see the table before or after a batch, and a
batch that is repeated after a failure starts from the same state and replaces
only what it wrote itself. Old files stay until the table's owner removes them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlake.session import folders

# A full bucket is split by up to so many bits at once.
SPLIT_BITS = 12


@dataclass(frozen=True)
class Bucket:
    """Rows whose key hash ends in the ``depth`` low bits ``bits``; ``batch`` wrote them, None if there are none."""

    depth: int
    bits: int
    batch: int | None = None

    @property
    def name(self) -> str:
        return f"{self.depth}-{self.bits}"


def children(bucket: Bucket, cells: dict[int, int], rows: int, used: int = 0) -> list[Bucket]:
    """The buckets that take a full bucket's place.

    ``cells`` counts rows by the next hash bits. A part is split as long as it
    has more than ``rows`` rows in more than one cell; a single busy key can't be split.
    """
    if sum(cells.values()) <= rows or len(cells) < 2 or used == SPLIT_BITS:
        return [bucket]
    out = []
    for bit in (0, 1):
        part = {c: n for c, n in cells.items() if c >> used & 1 == bit}
        out += children(Bucket(bucket.depth + 1, bucket.bits | bit << bucket.depth, bucket.batch), part, rows, used + 1)
    return out


class BucketTable:
    """Rows of ``schema`` by ``key``, with about ``rows`` rows in a bucket at most."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: Sequence[str], rows: int = 1_000_000):
        self.spark, self.path, self.schema, self.key, self.rows = spark, path.rstrip("/"), schema, list(key), rows

    # -- directory ---------------------------------------------------------

    def batches(self) -> list[int]:
        """Batches with a directory, in order."""
        names = folders(self.spark, f"{self.path}/directory") or []
        return sorted(int(n.split("=")[1]) for n in names if n.startswith("batch="))

    def directory(self, before: int | None = None) -> list[Bucket]:
        """The buckets as of the last batch, or of the last one before a given batch."""
        for batch in reversed([b for b in self.batches() if before is None or b < before]):
            rows = self.spark.read.schema("depth int, bits long, batch long").parquet(f"{self.path}/directory/batch={batch}").collect()
            if rows:  # an unfinished directory has none
                return [Bucket(*r) for r in rows]
        return [Bucket(0, 0)]

    # -- rows --------------------------------------------------------------

    def _hash(self) -> Column:
        return F.xxhash64(*self.key)

    def routed(self, rows: DataFrame, buckets: Sequence[Bucket]) -> DataFrame:
        """``rows`` with the name of their bucket; rows of other buckets are left out."""
        depths = F.array(*[F.lit(d) for d in sorted({b.depth for b in buckets})])
        known = self.spark.createDataFrame([(b.depth, b.bits, b.name) for b in buckets], "_depth int, _bits long, bucket string")
        placed = rows.withColumn("_hash", self._hash()).withColumn("_depth", F.explode(depths))
        placed = placed.withColumn("_bits", F.expr("_hash & (shiftleft(1L, _depth) - 1)"))
        return placed.join(known, ["_depth", "_bits"]).drop("_hash", "_depth", "_bits")

    def _rows(self, buckets: Sequence[Bucket]) -> DataFrame:
        paths = [f"{self.path}/rows/batch={b.batch}/bucket={b.name}" for b in buckets if b.batch is not None]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def holding(self, keys: DataFrame, before: int | None = None) -> list[Bucket]:
        """The buckets in which the given keys lie or would lie."""
        buckets = self.directory(before)
        names = {r[0] for r in self.routed(keys.select(*self.key), buckets).select("bucket").distinct().collect()}
        return [b for b in buckets if b.name in names]

    def read(self, keys: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """All rows, or the rows of the given keys, read from their buckets only."""
        if keys is None:
            return self._rows(self.directory(before))
        rows, keys = self._rows(self.holding(keys, before)), keys.select(*self.key).distinct()
        return rows.join(keys, [rows[k].eqNullSafe(keys[k]) for k in self.key], "left_semi")

    def merge(self, batch: int, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> list[Bucket]:
        """Replace the content of the buckets that hold ``keys``; returns these buckets.

        ``change`` gets all rows of these buckets and returns their new rows, new
        keys among ``keys`` included.
        """
        before = self.directory(batch)
        touched = self.holding(keys, batch)
        if not touched:
            return []
        folder = f"{self.path}/rows/batch={batch}"
        self._write(self.routed(change(self._rows(touched)), touched), folder, "overwrite")
        written = self._sizes(folder)
        after = [Bucket(b.depth, b.bits, batch if b.name in written else None) for b in touched]
        while full := [b for b in after if written.get(b.name, 0) > self.rows]:
            parts = self._split(folder, full)
            divided = [b for b in full if len(parts[b.name]) > 1]
            if not divided:
                break
            new = [c for b in divided for c in parts[b.name]]
            self._write(self.routed(self._rows(divided), new), folder, "append")
            sizes = self._sizes(folder)
            written = {n: s for n, s in sizes.items() if n not in {b.name for b in full if b not in divided}}
            after = [b for b in after if b not in divided] + [Bucket(b.depth, b.bits, batch if b.name in sizes else None) for b in new]
        rest = [b for b in before if b not in touched]
        rows = [(b.depth, b.bits, b.batch) for b in rest + after]
        entries = self.spark.createDataFrame(rows, "depth int, bits long, batch long").coalesce(1)
        entries.write.mode("overwrite").parquet(f"{self.path}/directory/batch={batch}")
        return touched

    def _write(self, rows: DataFrame, folder: str, mode: str) -> None:
        columns = [*self.schema.fieldNames(), "bucket"]
        rows.select(*columns).hint("rebalance", "bucket").write.mode(mode).partitionBy("bucket").parquet(folder)

    def _sizes(self, folder: str) -> dict[str, int]:
        rows = self.spark.read.schema(StructType([*self.schema.fields]).add("bucket", "string")).parquet(folder)
        return {r["bucket"]: r["count"] for r in rows.groupBy("bucket").count().collect()}

    def _split(self, folder: str, full: Sequence[Bucket]) -> dict[str, list[Bucket]]:
        """For each full bucket those that take its place, by a count of its rows' next hash bits."""
        cell = F.expr(f"shiftrightunsigned(_hash, cast(split_part(bucket, '-', 1) as int)) & {(1 << SPLIT_BITS) - 1}")
        rows = self.routed(self._rows(full), full).withColumn("_hash", self._hash())
        cells: dict[str, dict[int, int]] = {}
        for r in rows.groupBy("bucket", cell.alias("cell")).count().collect():
            cells.setdefault(r["bucket"], {})[r["cell"]] = r["count"]
        return {b.name: children(b, cells[b.name], self.rows) for b in full}
