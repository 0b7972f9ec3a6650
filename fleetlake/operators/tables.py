"""Table updates and layout on Parquet tables, without a transaction log.

Each update computes the new content of only the partitions it touches and
replaces them with a dynamic partition overwrite; untouched partitions and
their files are left alone. Dropping a whole partition removes its folder,
which this module only does for tables it created itself in the same run.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def update_where(df: DataFrame, predicate: Column, sets: dict[str, Column]) -> DataFrame:
    """Conditional update: where the predicate holds, columns take new values."""
    cond = F.coalesce(predicate, F.lit(False))
    return df.select(*[F.when(cond, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Conditional delete; a row whose predicate is null is kept."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def delete_matching(target: DataFrame, source: DataFrame, keys: Sequence[str], keep_matching: bool = False) -> DataFrame:
    """Delete target rows with (or, with ``keep_matching``, without) a source row
    of the same key; null keys never match."""
    k = source.select(*keys).where(_not_null(keys)).distinct()
    return target.join(k, list(keys), "left_semi" if keep_matching else "left_anti")


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in keys:
        cond = cond & F.col(c).isNotNull()
    return cond


def update_from(
    target: DataFrame, source: DataFrame, keys: Sequence[str], sets: dict[str, Column], where: Column | None = None
) -> DataFrame:
    """Backfill target columns from matching source rows (``sets`` may use the
    source's columns, prefixed ``src_``); ``where`` limits which rows change."""
    src = source.select(*keys, *[F.col(c).alias(f"src_{c}") for c in source.columns if c not in keys])
    j = target.join(src, list(keys), "left")
    cond = F.coalesce(where, F.lit(True)) if where is not None else F.lit(True)
    return j.select(*[F.when(cond, sets[c]).otherwise(F.col(c)).alias(c) if c in sets else F.col(c) for c in target.columns])


def purge_duplicates(df: DataFrame, keys: Sequence[str], order: Sequence[Column], scope: Column) -> DataFrame:
    """Within the scope keep the first row per key in ``order``; rows outside it stay."""
    in_scope = F.coalesce(scope, F.lit(False))
    w = Window.partitionBy(*keys).orderBy(*order)
    inside = df.where(in_scope).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
    return inside.unionByName(df.where(~in_scope))


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], kept: Sequence[str], taken: Sequence[str]
) -> DataFrame:
    """Type-1 upsert: a key in both keeps ``kept`` columns from the target and
    takes ``taken`` columns from the batch; new keys take the batch row; keys
    only in the target are unchanged. Keys are matched null-safely."""
    t = target.select(*keys, *[F.col(c).alias(f"t_{c}") for c in [*kept, *taken]], F.lit(True).alias("_t"))
    b = batch.select(*keys, *[F.col(c).alias(f"b_{c}") for c in [*kept, *taken]], F.lit(True).alias("_b"))
    cond = [t[k].eqNullSafe(b[k]) for k in keys]
    j = t.join(b, cond, "full")
    out = [F.coalesce(t[k], b[k]).alias(k) for k in keys]
    out += [F.when(F.col("_t").isNotNull(), F.col(f"t_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in kept]
    out += [F.when(F.col("_b").isNotNull(), F.col(f"b_{c}")).otherwise(F.col(f"t_{c}")).alias(c) for c in taken]
    return j.select(*out)


def z_value(cols: Sequence[Column], bits: int = 16) -> Column:
    """Interleave the low ``bits`` bits of non-negative integer columns (Morton order)."""
    z = F.lit(0).cast("long")
    n = len(cols)
    for b in range(bits):
        for i, c in enumerate(cols):
            bit = F.shiftright(c.cast("long"), b).bitwiseAND(F.lit(1))
            z = z.bitwiseOR(F.shiftleft(bit, b * n + i))
    return z


def equal_depth(df: DataFrame, column: str, bits: int = 16, quantiles: int = 64) -> Column:
    """Map a numeric column onto [0, 2^bits - 1] so that equal ranges hold about equally many rows of ``df``.

    The share of rows below a value is read from a quantile sketch, with straight
    lines between its points. Nulls become 0.
    """
    shares = [i / quantiles for i in range(quantiles + 1)]
    points = df.agg(F.percentile_approx(column, shares, 100 * quantiles)).first()[0] or [0]
    steps: dict = {}  # a frequent value fills several quantiles and starts at the first of them
    for value, share in zip(points, shares):
        steps.setdefault(value, share)
    values, top = list(steps), (1 << bits) - 1

    def between(low: int, high: int) -> Column:
        """Binary search for the two quantiles around the value."""
        if high - low <= 1:
            a, b = values[low], values[min(high, len(values) - 1)]
            slope = (steps[b] - steps[a]) / (b - a) if b > a else 0.0
            return F.lit(steps[a]) + (F.col(column) - F.lit(a)) * F.lit(slope)
        middle = (low + high) // 2
        return F.when(F.col(column) < F.lit(values[middle]), between(low, middle)).otherwise(between(middle, high))

    share = F.least(F.greatest(between(0, len(values) - 1), F.lit(0.0)), F.lit(1.0))
    return F.coalesce(F.floor(share * top), F.lit(0)).cast("long")


@dataclass
class PartitionedTable:
    """A Parquet table folder partitioned by ``partition_by``.

    ``owned`` marks a table this run created itself; only such a table may
    have whole partitions dropped.
    """

    spark: SparkSession
    path: str
    partition_by: list[str]
    owned: bool = False
    schema: object = field(default=None)

    @classmethod
    def create(cls, df: DataFrame, path: str, partition_by: Sequence[str], files_per_partition: int | None = None) -> "PartitionedTable":
        from fleetlake.sources.sinks import many_writers, write_layout

        if files_per_partition:
            salt = F.floor(F.rand(17) * files_per_partition)
            out = df.repartition(*[F.col(c) for c in partition_by], salt)
        else:
            out = write_layout(df, partition_by)
        with many_writers(df.sparkSession):
            out.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
        return cls(df.sparkSession, path, list(partition_by), owned=True, schema=df.schema)

    def read(self) -> DataFrame:
        r = self.spark.read
        if self.schema is not None:
            return r.schema(self.schema).parquet(self.path).select(*self.schema.fieldNames())
        return r.parquet(self.path)

    def touched(self, rows: DataFrame) -> DataFrame:
        """Distinct partition values of ``rows``."""
        return rows.select(*self.partition_by).distinct()

    def replace_partitions(self, new_content: DataFrame) -> DataFrame:
        """Overwrite exactly the partitions present in ``new_content``.

        The new content is first written to a staging folder beside the table
        and read back from there, so the table is never read and overwritten
        by the same job. Returns the partition values it holds.
        """
        import uuid

        from fleetlake.sources.sinks import many_writers, write_layout

        staging = f"{self.path.rstrip('/')}_staging_{uuid.uuid4().hex}"
        new_content.write.mode("overwrite").parquet(staging)
        staged = self.spark.read.schema(new_content.schema).parquet(staging).select(*new_content.columns)
        with many_writers(self.spark):
            (
                write_layout(staged, self.partition_by).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy(*self.partition_by).parquet(self.path)
            )
        filled = self.touched(staged).checkpoint()
        self._remove(staging)
        return filled

    def _in_partitions(self, rows: DataFrame, values: DataFrame, how: str) -> DataFrame:
        """Semi or anti join of ``rows`` on partition values, null equal to null.

        Rows without a null value are joined by plain equality, which lets Spark
        read only the partitions that match.
        """
        null = F.lit(False)
        for c in self.partition_by:
            null = null | F.col(c).isNull()
        some = values.where(null)
        safe = [rows[c].eqNullSafe(some[c]) for c in self.partition_by]
        return rows.where(~null).join(values, self.partition_by, how).unionByName(rows.where(null).join(some, safe, how))

    def rewrite(self, changed: DataFrame, transform) -> None:
        """Apply ``transform`` to the partitions holding ``changed`` rows and replace them.

        A touched partition left with no rows is dropped (owned tables only).
        """
        touched = self.touched(changed).checkpoint()
        part = self._in_partitions(self.read(), touched, "left_semi")
        self.replace_touched(touched, transform(part))

    def replace_touched(self, touched: DataFrame, content: DataFrame) -> None:
        """Make ``content`` the whole content of the ``touched`` partitions.

        ``content`` is materialized first, since it is usually computed from
        the table itself; touched partitions it leaves empty are dropped.
        """
        touched = touched.select(*self.partition_by).distinct().checkpoint()
        filled = self.replace_partitions(content)
        emptied = self._in_partitions(touched, filled, "left_anti")
        if emptied.limit(1).count():
            self.drop_partitions(emptied)

    def _remove(self, path: str) -> None:
        """Delete a folder this object created in this run (staging output)."""
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)

    def drop_partitions(self, values: DataFrame) -> None:
        """Empty whole partitions (``values`` holds their partition values).

        A table created by this run has the partition folders removed; any
        other table gets each partition overwritten with an empty file, so no
        folder of a caller's table is deleted.
        """
        rows = values.select(*self.partition_by).distinct().collect()
        if not self.owned:
            data_schema = [f for f in self.read().schema.fields if f.name not in self.partition_by]
            from pyspark.sql.types import StructType

            empty = self.spark.createDataFrame([], StructType(data_schema))
            for row in rows:
                sub = "/".join(f"{c}={_partition_text(row[c])}" for c in self.partition_by)
                empty.coalesce(1).write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/{sub}")
            return
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        base = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = base.getFileSystem(conf)
        for row in rows:
            sub = "/".join(f"{c}={_partition_text(row[c])}" for c in self.partition_by)
            fs.delete(jvm.org.apache.hadoop.fs.Path(base, sub), True)


def _partition_text(v) -> str:
    if v is None:
        return "__HIVE_DEFAULT_PARTITION__"
    return str(v)


def compact(table: PartitionedTable, selected: Column, files_per_partition: int = 1) -> None:
    """Rewrite the selected partitions into ``files_per_partition`` files each; rows unchanged."""
    part = table.read().where(F.coalesce(selected, F.lit(False)))
    out = part.repartition(*[F.col(c) for c in table.partition_by]) if files_per_partition == 1 else part.repartition(
        files_per_partition, *[F.col(c) for c in table.partition_by], F.floor(F.rand(7) * files_per_partition)
    )
    table.replace_partitions(out)


def cluster(df: DataFrame, path: str, order_cols: Sequence[Column], files: int) -> None:
    """Write ``df`` range-partitioned and sorted on a Z-order value of ``order_cols``
    (non-negative integers), so each file covers a narrow range of every column."""
    z = df.withColumn("_z", z_value(order_cols))
    keep = [c for c in df.columns if not c.startswith("_")]
    z.repartitionByRange(files, "_z").sortWithinPartitions("_z").select(*keep).write.mode("overwrite").parquet(path)
