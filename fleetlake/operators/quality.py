"""Generic data-quality checks. Each returns a DataFrame of findings; a pass
returns no rows. Counts are conditional aggregates in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def blank(col: Column) -> Column:
    """True when the value is null or blank after trimming."""
    return col.isNull() | (F.trim(col.cast("string")) == "")


def exception_summary(
    df: DataFrame, table: str, required: Sequence[str], date_col: str, as_of: str, reason: str = "null check failed"
) -> DataFrame:
    """One row per failed required column: table, predicate with the affected
    dates, failing row count, reason and time. One aggregation pass."""
    aggs = []
    for c in required:
        bad = F.col(c).isNull()
        aggs += [F.count_if(bad).alias(f"n_{c}"), F.array_sort(F.collect_set(F.when(bad, F.col(date_col).cast("string")))).alias(f"d_{c}")]
    g = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(table).alias("table"),
            F.concat(F.lit(f"{c} IS NULL AND {date_col} IN ('"), F.array_join(F.col(f"d_{c}"), "', '"), F.lit("')")).alias("where_clause"),
            F.col(f"n_{c}").cast("int").alias("record_count"),
            F.lit(f"{c}: {reason}").alias("exception_reason"),
            F.to_timestamp(F.lit(as_of)).alias("exception_timestamp"),
        )
        for c in required
    ]
    return g.select(F.inline(F.array(*rows))).where(F.col("record_count") > 0)


def check_iff(df: DataFrame, p: Column, q: Column, keep: Sequence[str]) -> DataFrame:
    """Rows violating 'p exactly when q' (nulls count as false)."""
    pv, qv = F.coalesce(p, F.lit(False)), F.coalesce(q, F.lit(False))
    return df.where(pv != qv).select(*keep)


def quarantine_blank(df: DataFrame, required: Sequence[str], file_col: str = "file_path") -> tuple[DataFrame, DataFrame, DataFrame]:
    """(accepted rows, quarantined rows, quarantined count per file): a row is
    quarantined when any required column is null or blank."""
    bad = F.lit(False)
    for c in required:
        bad = bad | blank(F.col(c))
    flagged = df.withColumn("_bad", bad)
    accepted = flagged.where(~F.col("_bad")).drop("_bad")
    quarantined = flagged.where(F.col("_bad")).drop("_bad")
    counts = quarantined.groupBy(file_col).agg(F.count(F.lit(1)).alias("quarantined_rows"))
    return accepted, quarantined, counts


def check_arrivals(observed: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Expected (table, date) pairs with no observed rows."""
    return expected.join(observed.select(*keys).distinct(), list(keys), "left_anti")


def check_references(child: DataFrame, parent: DataFrame, key: str, scope: Sequence[str] = ()) -> DataFrame:
    """Distinct orphan keys in either direction within each scope (e.g. a load),
    found with one grouping of both sides tagged by origin."""
    c = child.select(*scope, key, F.lit(1).alias("_c"), F.lit(0).alias("_p"))
    p = parent.select(*scope, key, F.lit(0).alias("_c"), F.lit(1).alias("_p"))
    g = c.unionByName(p).where(F.col(key).isNotNull()).groupBy(*scope, key).agg(F.max("_c").alias("_c"), F.max("_p").alias("_p"))
    direction = F.when(F.col("_p") == 0, F.lit("child_without_parent")).when(F.col("_c") == 0, F.lit("parent_without_child"))
    return g.select(*scope, key, direction.alias("direction")).where(F.col("direction").isNotNull())


def check_redelivery(df: DataFrame, load_col: str, ignore: Sequence[str] = ()) -> DataFrame:
    """Distinct business rows of the newest load that an earlier load also held."""
    business = [c for c in df.columns if c != load_col and c not in ignore]
    g = df.groupBy(*business).agg(F.min(load_col).alias("first_load"), F.max(load_col).alias("_last"))
    newest = df.agg(F.max(load_col).alias("_cur"))
    return g.join(F.broadcast(newest), F.col("_last") == F.col("_cur")).where(F.col("first_load") < F.col("_cur")).drop("_last", "_cur")


def batch_log(files: DataFrame, errors: DataFrame, rows: DataFrame, batch: str = "batch") -> DataFrame:
    """Per batch: files read and processed and rows loaded; 'failed' when no
    file was read, 'success' when none failed, else 'partial'."""
    f = files.groupBy(batch).agg(F.count_distinct("file_path").alias("files_read"))
    e = errors.groupBy(batch).agg(F.count_distinct("file_path").alias("files_failed"))
    r = rows.groupBy(batch).agg(F.count(F.lit(1)).alias("rows_loaded"))
    j = f.join(e, batch, "full").join(r, batch, "full").fillna(0, ["files_read", "files_failed", "rows_loaded"])
    status = F.when(F.col("files_read") == 0, "failed").when(F.col("files_failed") == 0, "success").otherwise("partial")
    return j.select(batch, "files_read", (F.col("files_read") - F.col("files_failed")).alias("files_processed"), "rows_loaded", status.alias("status"))
