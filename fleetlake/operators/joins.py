"""Join operators, listed by meaning; Spark picks the algorithm.

Broadcasts are used only behind an explicit row-count check, and the range
joins split each key by a time bucket so that one busy vehicle does not end up
in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.columns import NOKEY


def enrich_from_parent(child: DataFrame, parent: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner equi-join giving child rows their parent's attributes."""
    return child.join(parent, on=list(keys), how="inner")


def decode_lookup(
    df: DataFrame,
    codes: DataFrame,
    left_keys: Sequence[str],
    code_keys: Sequence[str],
    take: dict[str, str],
    miss: str = NOKEY,
) -> DataFrame:
    """Left join on the code keys; a row with no matching code gets ``miss`` in every taken column.

    ``take`` maps a lookup column to its output name. A matched code whose
    value is null stays null.
    """
    lk = codes.select(
        *[F.col(c).alias(f"_lk{i}") for i, c in enumerate(code_keys)],
        F.lit(True).alias("_hit"),
        *[F.col(src).alias(f"_lv_{dst}") for src, dst in take.items()],
    )
    cond = [F.col(lc) == F.col(f"_lk{i}") for i, lc in enumerate(left_keys)]
    joined = df.join(lk, on=cond, how="left")
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_hit").isNull(), F.lit(miss)).otherwise(F.col(f"_lv_{dst}")).alias(dst)
            for dst in take.values()
        ],
    )
    return out


def coalescing_outer_join(a: DataFrame, b: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Full outer join keeping both sides; each column prefers the first side's value."""
    j = a.alias("a").join(b.alias("b"), on=list(keys), how="full")
    return j.select(*keys, *[F.coalesce(F.col(f"a.{c}"), F.col(f"b.{c}")).alias(c) for c in cols])


def null_safe_join(a: DataFrame, b: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match each other."""
    cond = [a[k].eqNullSafe(b[k]) for k in keys]
    return a.join(b, on=cond, how=how)


def affected_rows(table: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose key occurs in ``batch`` (EXISTS); null keys never match."""
    return table.join(batch.select(*keys).where(_all_not_null(keys)).distinct(), on=list(keys), how="left_semi")


def missing_rows(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``a`` with no counterpart in ``b`` (anti-join; nulls in ``b`` hide nothing)."""
    return a.join(b.select(*keys).where(_all_not_null(keys)), on=list(keys), how="left_anti")


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def latest_snapshot(df: DataFrame, load_col: str) -> DataFrame:
    """All rows of the newest load (a scalar-subquery filter Spark folds into a join)."""
    newest = df.agg(F.max(load_col).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(load_col) == F.col("_newest"), "inner").drop("_newest")


def busy_keys(df: DataFrame, key: str, shares: int) -> dict:
    """Keys with more than one in ``shares`` of all rows, and how many shares each fills.

    Counts come from a frequent-items sketch of fixed size. At most ``shares``
    keys can qualify, however large the table is.
    """
    sketch = F.expr(f"approx_top_k(`{key}`, {shares}, {64 * shares})").alias("top")
    top, rows = df.agg(sketch, F.count("*")).first()
    return {item: -(-count * shares // rows) for item, count in top or [] if item is not None and count * shares > rows}


def salted_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    small_key: str | None = None,
    salts: int = 16,
    salt_seed: Sequence[str] | None = None,
) -> DataFrame:
    """Inner equi-join in which no task gets much more than one in ``salts`` of the rows of ``big``.

    A busy key of ``big`` gets as many salts as the shares it fills, and its rows
    are dealt over them by a hash of the ``salt_seed`` columns. Only its rows of
    ``small`` are repeated, once for each salt; rare keys have a single one. The
    result equals the plain join.
    """
    small_key = small_key or key
    busy = busy_keys(big, key, salts)
    table = F.create_map(*[F.lit(v) for pair in busy.items() for v in pair]) if busy else None

    def parts(column: str) -> Column:
        return F.coalesce(F.element_at(table, F.col(column)), F.lit(1)) if busy else F.lit(1)

    seed = [F.col(c) for c in (salt_seed or big.columns)]
    b = big.withColumn("_salt", F.pmod(F.xxhash64(*seed), parts(key)).cast("int"))
    s = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), (parts(small_key) - 1).cast("int"))))
    cond = (F.col(key) == s[small_key]) & (b["_salt"] == s["_salt"])
    return b.join(s, cond, "inner").drop(b["_salt"]).drop(s["_salt"])


def month_buckets(begin: Column, end: Column, lo: Column, hi: Column) -> Column:
    """Array of first-of-month dates a [begin, end] range covers, clipped to [lo, hi]."""
    b = F.greatest(begin, lo)
    e = F.least(end, hi)
    return F.when(
        b <= e,
        F.sequence(F.trunc(b, "month"), F.trunc(e, "month"), F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


def interval_join(
    facts: DataFrame,
    terms: DataFrame,
    key: str,
    fact_date: str,
    term_key: str,
    begin: str,
    end: str,
    how: str = "inner",
) -> DataFrame:
    """Join facts to the terms of the same key with ``begin <= fact_date <= end`` (bounds included).

    Terms are exploded into the months they cover - clipped to the facts' date
    range, so open-ended sentinel terms stay small - and joined on (key, month),
    so one busy key is spread over its months.
    """
    lo, hi = facts.agg(F.min(fact_date), F.max(fact_date)).first()
    if lo is None:  # nothing to match: no term needs its months
        terms = terms.where(F.lit(False))
    lo_c, hi_c = F.lit(lo).cast("date"), F.lit(hi).cast("date")
    t = terms.withColumn("_m", F.explode(month_buckets(F.col(begin), F.col(end), lo_c, hi_c)))
    f = facts.withColumn("_fm", F.trunc(F.col(fact_date), "month"))
    cond = (
        (f[key] == t[term_key])
        & (f["_fm"] == t["_m"])
        & (t[begin] <= f[fact_date])
        & (f[fact_date] <= t[end])
    )
    return f.join(t, cond, how).drop("_fm", "_m")


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    fact_date: str,
    hist_key: str,
    hist_date: str,
    hist_order: Sequence[Column],
    payload: Sequence[str],
) -> DataFrame:
    """Each fact row with the latest history row of its key dated on or before the fact date.

    Without emitting pairs: history is first reduced to one best row per
    (key, date) (ties by ``hist_order``); the distinct fact dates and history
    dates of a key are merged on a small per-key date list to find each fact
    date's as-of date; then two equi-joins on (key, date) attach the row.
    Facts with no qualifying row keep nulls.
    """
    w = Window.partitionBy(hist_key, hist_date).orderBy(*hist_order)
    best = (
        history.where(F.col(hist_key).isNotNull() & F.col(hist_date).isNotNull())
        .withColumn("_rn", F.row_number().over(w))
        .where("_rn = 1")
        .select(F.col(hist_key).alias("_k"), F.col(hist_date).alias("_asof"), *payload)
    )
    fact_dates = facts.select(F.col(key).alias("_k"), F.col(fact_date).alias("_d"), F.lit(1).alias("_kind")).distinct()
    hist_dates = best.select("_k", F.col("_asof").alias("_d"), F.lit(0).alias("_kind"))
    dates = fact_dates.unionByName(hist_dates)
    wd = Window.partitionBy("_k").orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    resolved = (
        dates.withColumn("_asof", F.max(F.when(F.col("_kind") == 0, F.col("_d"))).over(wd))
        .where("_kind = 1")
        .select("_k", "_d", "_asof")
    )
    f = facts.join(
        resolved,
        (facts[key] == resolved["_k"]) & (facts[fact_date] == resolved["_d"]),
        "left",
    ).drop("_d")
    out = f.join(best, on=["_k", "_asof"], how="left")
    return out.drop("_k", "_asof")
