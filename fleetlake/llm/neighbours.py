"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (sign flips and Hadamard transforms) sends each unit
vector to the nearest of the signed axes, once for every table. A query probes
the axes nearest to it in each table; all vectors found there are ranked by
their exact distance. A query that finds too few of them looks everywhere.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.tables import stored, text_table

TABLES = 4
PROBES = 32
NEAREST = 10
SEED = 11
# A bucket with more vectors is searched in several parts.
PART_ROWS = 20_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of rows whose length is a power of two."""
    n, half = rows.shape[1], 1
    while half < n:
        pairs = rows.reshape(len(rows), -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), n)
        half *= 2
    return rows


def nearest_axes(vectors: np.ndarray, tables: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector in each table, nearest first, as one row."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    unit = np.pad(unit / np.linalg.norm(unit, axis=1, keepdims=True), ((0, 0), (0, size - vectors.shape[1])))
    rng = np.random.default_rng([SEED, size])
    found = []
    for _ in range(tables):
        turned = unit
        for signs in rng.choice([-1.0, 1.0], (3, size)):
            turned = hadamard(turned * signs) / np.sqrt(size)
        both = np.concatenate([turned, -turned], axis=1)
        found.append(np.argsort(-both, axis=1, kind="stable")[:, :probes])
    return np.concatenate(found, axis=1)


def axes(vector: Column, tables: int, probes: int) -> Column:
    def series(vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(vectors), index=vectors.index, dtype=object)
        for _, same in vectors.groupby(vectors.map(len)):
            out[same.index] = list(nearest_axes(np.stack(same.to_list()).astype(np.float64), tables, probes).astype(np.int32))
        return out

    return F.pandas_udf(series, "array<int>")(vector)


def usable(vector: Column) -> Column:
    """True for a vector with finite components only, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def in_buckets(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row for each probed bucket; ``bucket`` tells the table, axis and vector length apart."""
    size = F.size("vector").cast("long")
    probed = rows.select("id", "vector", F.posexplode(axes(F.col("vector"), tables, probes)).alias("place", "axis"))
    return probed.select("id", "vector", ((size * tables + F.floor(F.col("place") / probes)) * 2 * size * 2 + F.col("axis")).alias("bucket"))


def every_bucket(rows: DataFrame, tables: int) -> DataFrame:
    """A row for each bucket of the first table, which together hold all vectors of a length."""
    size = F.size("vector").cast("long")
    first = size * tables * 2 * size * 2
    return rows.select("id", "vector", F.explode(F.sequence(first, first + 4 * size - 1)).alias("bucket"))


def search(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``nearest`` rows found for each query by Euclidean distance.

    Both inputs have ``id`` and ``vector``. Ties go to the smaller id, and a row
    with the query's own id is no candidate. Null ids, and vectors that are
    null, zero or hold null or non-finite components, take no part; vectors
    meet only those of their own length. Repeated ids count once, with their
    nearest vector. Fewer than ``nearest`` rows come only where there are no
    more candidates, and none from empty inputs.
    """
    good = F.col("id").isNotNull() & usable(F.col("vector"))
    rows = stored(in_buckets(vectors.where(good), tables, 1), "vector_buckets")
    # One count for each table and axis, so few enough to send along.
    parts = (
        rows.groupBy("bucket").count().select("bucket", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    )
    parts = stored(parts, "bucket_parts")
    split = rows.join(parts, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))

    def closest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            points, ids = np.stack(right["vector"].to_list()).astype(np.float64), right["id"].to_numpy()
            for query, vector in zip(left["id"], left["vector"]):
                distance = np.sqrt(((points - np.asarray(vector, np.float64)) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                limit = np.partition(distance, min(nearest, len(ids)) - 1)[min(nearest, len(ids)) - 1]
                near = np.flatnonzero((distance <= limit) & (distance < np.inf))
                near = near[np.lexsort([ids[near], distance[near]])][:nearest]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": distance[near]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["bucket", "part"]
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")

    def ranked(probed: DataFrame) -> DataFrame:
        asked = probed.join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        candidates = (
            asked.select("id", "vector", *keys)
            .groupBy(*keys)
            .cogroup(split.select("id", "vector", *keys).groupBy(*keys))
            .applyInPandas(closest, "query_id long, vec_id long, score double")
        )
        found = candidates.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")

    queries = queries.where(good).select("id", "vector")
    near = stored(ranked(in_buckets(queries, tables, probes)), "near_vectors")
    full = near.where(F.col("rank") == nearest).select(F.col("query_id").alias("id"))
    short = stored(queries.join(full, "id", "left_anti"), "short_queries")
    rest = ranked(every_bucket(short, tables))
    return near.join(full.withColumnRenamed("id", "query_id"), "query_id", "left_semi").select(*rest.columns).unionByName(rest)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = text_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return search(vectors, vectors.where("id % 100 = 0"))
