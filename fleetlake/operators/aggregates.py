"""Aggregations: load profiles, freshness, duplicate keys, milestones.

All are single ``groupBy`` passes with conditional aggregates, so Spark runs a
partial aggregate in every task before shuffling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def load_profile(df: DataFrame, by: Sequence[str], distinct: dict[str, Sequence[str]], measure: str) -> DataFrame:
    """Rows, distinct counts (one or more columns each, nulls excluded) and
    sum/min/max/mean of a measure per group."""
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_distinct(*[F.col(c) for c in cols]).alias(name) for name, cols in distinct.items()],
        F.sum(measure).cast("double").alias(f"total_{measure}"),
        F.min(measure).cast("double").alias(f"min_{measure}"),
        F.max(measure).cast("double").alias(f"max_{measure}"),
        F.avg(measure).cast("double").alias(f"mean_{measure}"),
    )


def source_freshness(df: DataFrame, by: Sequence[str], load_col: str, sentinel: Column) -> DataFrame:
    """Newest load time per group ignoring sentinel times, and the group's row count;
    groups with no real load time are left out."""
    return (
        df.groupBy(*by)
        .agg(
            F.max(F.when(F.col(load_col) < sentinel, F.col(load_col))).alias("newest"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("newest").isNotNull())
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], load_col: str) -> DataFrame:
    """Keys seen more than once with count, first and last load and days between."""
    return (
        df.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min(load_col).alias(f"first_{load_col}"),
            F.max(load_col).alias(f"last_{load_col}"),
        )
        .where(F.col("row_count") > 1)
        .withColumn(
            "days_between",
            F.datediff(F.to_date(F.col(f"last_{load_col}")), F.to_date(F.col(f"first_{load_col}"))),
        )
    )


def first_milestones(date_col: str, status_col: str, statuses: dict[str, str]) -> list[Column]:
    """Aggregate expressions: earliest date of each status, in one pass."""
    return [F.min(F.when(F.col(status_col) == s, F.col(date_col))).alias(name) for s, name in statuses.items()]


def activity_span(df: DataFrame, key: str, ts: str) -> DataFrame:
    """First and last time per key."""
    return df.groupBy(key).agg(F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"))
