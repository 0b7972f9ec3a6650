"""Window-style operators written so that no single key lands whole in one task.

A window partitioned by vehicle puts every row of a vehicle in one task; one
fleet account can hold a large share of all rows. The operators here keep such
windows to fine-grained keys, or replace them with partial aggregation, or
split the key by a time bucket and stitch the buckets together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _cols(cols: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Exactly one row per key: the first in ``order`` (give a total order).

    Use for fine-grained keys (trip, event, message); Spark plans it as a
    sort-based window with a per-group limit.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_by_aggregate(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike], payload: Sequence[str]
) -> DataFrame:
    """One row per key holding the payload of the row with the largest ``order`` tuple.

    Implemented as ``max(struct(order..., payload...))`` so the work is a
    partial (map-side) aggregate: a hot key is pre-reduced in every task before
    the shuffle. Nulls in an order column rank lowest (i.e. 'descending, nulls
    last'); payload columns break remaining ties, larger first.
    """
    order_cols = _cols(order)
    names = [f"_o{i}" for i in range(len(order_cols))]
    packed = F.struct(*[c.alias(n) for c, n in zip(order_cols, names)], *[F.col(p) for p in payload])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return out.select(*keys, *[F.col("_best")[p].alias(p) for p in payload])


def latest_with_ties(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """All rows whose ``order_col`` equals the maximum of their key.

    The maximum is a partial aggregate and the rows are matched back with an
    equi-join on (keys, maximum), which spreads a hot key over its values.
    """
    tops = df.groupBy(*keys).agg(F.max(order_col).alias(order_col))
    return df.join(tops, on=[*keys, order_col], how="left_semi").select(*df.columns)


def next_row_values(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    bucket: Column,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``<prefix><v>``: each value of the next row of the same key in ``order``.

    ``order`` must be a total order of ascending, non-null columns within a key.
    Equivalent to ``lead(v) over (partition by key order by order)``, but the
    window runs per (key, bucket) - ``bucket`` must be non-decreasing in
    ``order``, e.g. the day of the start time - so one busy key is spread over
    many tasks. The last row of a bucket takes the first row of the key's next
    non-empty bucket, found from a small per-bucket partial aggregate.
    """
    key = list(key)
    b = "_bucket"
    base = df.withColumn(b, bucket)
    w = Window.partitionBy(*key, b).orderBy(*order)
    inner = base.select(
        "*",
        *[F.lead(v).over(w).alias(f"{prefix}{v}") for v in values],
        F.lead(F.lit(True)).over(w).isNull().alias("_last_in_bucket"),
    )
    head_fields = list(dict.fromkeys([*order, *values]))
    heads = base.groupBy(*key, b).agg(
        F.min(F.struct(*[F.col(c) for c in head_fields])).alias("_head")
    )
    wb = Window.partitionBy(*key).orderBy(b)
    links = heads.select(*key, b, F.lead("_head").over(wb).alias("_next_head"))
    joined = inner.join(links, on=[*key, b], how="left")
    out = joined.select(
        *[c for c in inner.columns if c not in (b, "_last_in_bucket") and not c.startswith(prefix)],
        *[
            F.when(F.col("_last_in_bucket"), F.col("_next_head")[v])
            .otherwise(F.col(f"{prefix}{v}"))
            .alias(f"{prefix}{v}")
            for v in values
        ],
    )
    return out


def ranked_ids(spark_df: DataFrame, key: str, start: int, partitions: int | None = None) -> DataFrame:
    """Number the distinct non-null values of ``key`` start, start+1, ... in ascending order.

    Distributed: values are range-partitioned and sorted, each task numbers its
    own rows, and each partition's offset is the prefix sum of the partition
    sizes (one small number per partition). The ranged data is checkpointed so
    counting and numbering see the same partitions.
    """
    spark = spark_df.sparkSession
    keys = spark_df.select(key).where(F.col(key).isNotNull()).distinct()
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = keys.repartitionByRange(max(n, 1), key).sortWithinPartitions(key)
    from fleetlake.session import shared_dir

    shared_dir(spark)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    ).checkpoint(eager=True)
    # One row for each partition: how many values come before it.
    ahead = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_pid").count().select("_pid", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("_ahead"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = ranged.join(offsets, "_pid")
    return numbered.select(key, (F.lit(start).cast("long") + F.col("_ahead") + local_index).alias("seq"))


def drop_unchanged(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Drop each row whose tracked values equal those of the previous row of its key.

    Null-safe: null equals null. A, B, A keeps all three rows.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    prev = F.lag(F.struct(*[F.col(c) for c in tracked])).over(w)
    cur = F.struct(*[F.col(c) for c in tracked])
    return df.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | ~F.col("_prev").eqNullSafe(cur)
    ).drop("_prev")


def validity_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    open_end: Column,
    flag_col: str | None = None,
) -> DataFrame:
    """Expiry = the next row's start within the key, or ``open_end`` with a current flag 'Y'."""
    w = Window.partitionBy(*keys).orderBy(start_col)
    nxt = F.lead(start_col).over(w)
    out = df.withColumn(end_col, F.coalesce(nxt, open_end))
    if flag_col:
        out = out.withColumn(flag_col, F.when(nxt.isNull(), F.lit("Y")).otherwise(F.lit("N")))
    return out
