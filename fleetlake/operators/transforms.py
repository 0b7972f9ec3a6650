"""Row-wise transforms: configured columns, partition slices, hashing keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def derive_columns(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Add or replace columns from a name-to-SQL-expression map.

    A name equal to an existing column, ignoring case, replaces that column in
    place under its existing name; other names are appended in map order.
    """
    existing = {c.lower(): c for c in df.columns}
    replace: dict[str, Column] = {}
    append: list[Column] = []
    for name, text in exprs.items():
        target = existing.get(name.lower())
        if target is not None:
            replace[target] = F.expr(text).alias(target)
        else:
            append.append(F.expr(text).alias(name))
    return df.select(*[replace.get(c, F.col(c)) for c in df.columns], *append)


@dataclass(frozen=True)
class PartitionSpec:
    """A table slice: static ``=`` and ``IN`` terms plus ``column = as_of date + offset``
    terms, all ANDed; a non-empty ``expression`` takes precedence over all terms."""

    equals: dict[str, object] = field(default_factory=dict)
    within: dict[str, Sequence[object]] = field(default_factory=dict)
    date_offsets: dict[str, int] = field(default_factory=dict)
    expression: str | None = None

    def predicate(self, as_of: str) -> Column:
        if self.expression:
            return F.expr(self.expression)
        cond = F.lit(True)
        for c, v in self.equals.items():
            cond = cond & (F.col(c) == F.lit(v))
        for c, vs in self.within.items():
            cond = cond & F.col(c).isin(list(vs))
        for c, days in self.date_offsets.items():
            cond = cond & (F.col(c) == F.date_add(F.to_date(F.lit(as_of)), days))
        return cond


def scan_partitioned(spark: SparkSession, path: str, spec: PartitionSpec, as_of: str) -> DataFrame:
    """Read a slice of a (partitioned) Parquet table.

    The predicate is a plain filter on the scan, so Spark prunes partitions
    when the terms name partition columns and pushes the rest to the Parquet
    reader. A null in a tested column excludes the row.
    """
    return spark.read.parquet(path).where(spec.predicate(as_of))


def key_fields(
    df: DataFrame, key_cols: Sequence[str], row_cols: Sequence[str], sep: str = "|"
) -> DataFrame:
    """Add ``_key`` (key values joined by ``sep``, null as empty), ``_key_id``
    (64-bit hash of ``_key``), ``row_hash`` (hash of the row columns) and
    ``_id`` (hash of all columns and the three above), all as decimal text."""
    key = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in key_cols])
    out = df.withColumn("_key", key)
    out = out.withColumn("_key_id", F.xxhash64("_key").cast("string"))
    out = out.withColumn("row_hash", _hash_with_nulls(row_cols))
    return out.withColumn("_id", _hash_with_nulls([*df.columns, "_key", "_key_id", "row_hash"]))


def _hash_with_nulls(cols: Sequence[str]) -> Column:
    """Hash of columns that tells apart which of them are null (the hash itself skips nulls)."""
    return F.xxhash64(*[x for c in cols for x in (F.isnull(c), F.col(c))]).cast("string")


@dataclass(frozen=True)
class Conform:
    """How one target column is made: from a source expression (or absent), cast
    to a type, with a default for nulls."""

    name: str
    type: str
    source: str | None = None
    default: object | None = None


def conform(df: DataFrame, mapping: Sequence[Conform]) -> DataFrame:
    """Rename, cast (a failed cast is null), default, and fill absent columns
    with typed nulls - one feed's rows in the common shape."""
    cols = []
    for m in mapping:
        value = F.expr(m.source).try_cast(m.type) if m.source else F.lit(None).cast(m.type)
        if m.default is not None:
            value = F.coalesce(value, F.lit(m.default).cast(m.type))
        cols.append(value.alias(m.name))
    return df.select(*cols)
