"""Set operations and row collapsing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_feeds(dfs: Sequence[DataFrame]) -> DataFrame:
    """Concatenate by column name, keeping duplicates; absent columns become null."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def union_distinct(dfs: Sequence[DataFrame], ignore: Sequence[str] = (), load_col: str | None = None) -> DataFrame:
    """Whole-row distinct over the union, ignoring the given (load) columns.

    Null equals null. With ``load_col`` each row also gets its earliest load
    (``first_<load_col>``) and its number of copies.
    """
    u = union_feeds(dfs)
    business = [c for c in u.columns if c not in ignore]
    aggs = [F.count(F.lit(1)).alias("copies")]
    if load_col:
        aggs.insert(0, F.min(load_col).alias(f"first_{load_col}"))
    return u.groupBy(*business).agg(*aggs)


def set_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (MINUS); null equals null."""
    return a.subtract(b)


def top_k(df: DataFrame, order: Sequence, k: int) -> DataFrame:
    """The first ``k`` rows in a multi-key order (Spark plans a TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def new_distinct_rows(batch: DataFrame, stored: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """Distinct business rows of a daily batch that the stored table does not
    hold yet (null equals null); ``ignore`` names load columns left out of the
    comparison. The result keeps the batch's business columns."""
    business = [c for c in batch.columns if c not in ignore]
    return batch.select(*business).distinct().subtract(stored.select(*business))
