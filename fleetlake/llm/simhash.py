"""Near-duplicate removal by SimHash fingerprints.

Two fingerprints link when they differ in at most ``max_bits`` bits. Links are
found without comparing all pairs: a fingerprint's 32 two-bit segments are
mapped to their bit counts, and the Manhattan distance of two count vectors
never exceeds the fingerprints' bit distance. Cut into ``max_bits + 3`` groups
of segments, two linked vectors must agree wholly on three groups at least, so
each vector goes to one grid cell for every three groups. Only vectors that
share a cell are compared: first by Manhattan distance, then bit by bit. Cells
that hold many vectors are split by which bits make up the counts, as linked
fingerprints agree wholly on three groups of those too.

Families of near copies can fill a cell with so many fingerprints that their
pairs would outgrow the input. Those are linked through midpoints instead: two
fingerprints are near exactly when some value lies halfway between them, so all
that surround a value are linked to one of them.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.simhash_bits import simhash_series
from fleetlake.llm.tables import small_batches, stored, text_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEGMENTS = 32
SHARED_GROUPS = 3
FULL_CELL = 64
EVEN_BITS = 0x5555555555555555


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """64-bit SimHash of a text's word shingles, as a long; 0 for null and wordless texts."""

    def series(texts: pd.Series) -> pd.Series:
        return simhash_series(texts, shingle_words)

    return F.pandas_udf(series, "long")(text)


def segment_counts(value: Column) -> Column:
    """Bit count of each two-bit segment, in unary (00, 01, 11), so that the
    Manhattan distance of two vectors is the bit count of their XOR."""
    high = F.shiftrightunsigned(value, 1)
    some = value.bitwiseOR(high).bitwiseAND(F.lit(EVEN_BITS))
    both = value.bitwiseAND(high).bitwiseAND(F.lit(EVEN_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def cell_masks(max_bits: int) -> list[int]:
    """One mask for every three of ``max_bits + 3`` groups of segments."""
    n = max_bits + SHARED_GROUPS
    if not SHARED_GROUPS <= n <= SEGMENTS:
        raise ValueError(f"max_bits must lie between 0 and {SEGMENTS - SHARED_GROUPS}")
    groups = [sum(3 << (2 * s) for s in range(SEGMENTS) if s * n // SEGMENTS == g) for g in range(n)]
    return [_signed(sum(chosen)) for chosen in combinations(groups, SHARED_GROUPS)]


def distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def midpoint_links(points: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) that connect all of ``points`` (fingerprint) at most ``max_bits`` apart.

    Each fingerprint lists the values up to half of ``max_bits`` away. Around one
    value, the smallest fingerprint within the half rounded down is linked to all
    within the half rounded up: never further apart than ``max_bits``.
    """
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << bit)) for bit in range(64)])
    around = points.select("fingerprint", F.col("fingerprint").alias("middle"))
    for _ in range((max_bits + 1) // 2):
        around = around.withColumn("flip", F.explode(flips)).select(
            "fingerprint", F.col("middle").bitwiseXOR(F.col("flip")).alias("middle")
        )
    centres = around.where(distance("fingerprint", "middle") <= max_bits // 2).groupBy("middle").agg(F.min("fingerprint").alias("a"))
    linked = around.join(centres, "middle").where("a <> fingerprint")
    return linked.select("a", F.col("fingerprint").alias("b")).distinct()


def cells_over(cells: DataFrame, size: int) -> DataFrame:
    """(groups, cell, count) of the cells that hold more than ``size`` fingerprints."""
    return stored(cells.groupBy("groups", "cell").count().where(F.col("count") > size), "full_cells")


def grid_cells(points: DataFrame, max_bits: int, full: int, crowd: int) -> tuple[DataFrame, DataFrame | None]:
    """Every cell that a fingerprint lies in, and those over ``crowd`` fingerprints, None if there are none.

    Cells are keyed on segment counts. Those of more than ``full`` fingerprints
    are replaced by cells of plain bits, whose ``groups`` are numbered on from
    those of the counts.
    """
    masks = [F.lit(m) for m in cell_masks(max_bits)]
    counts = segment_counts(F.col("fingerprint"))
    places = F.posexplode(F.array(*[counts.bitwiseAND(m) for m in masks])).alias("groups", "cell")
    cells = points.select("fingerprint", places)
    to_split = cells_over(cells, min(full, crowd))
    largest = to_split.agg(F.max("count")).first()[0]
    if largest is None:
        return cells, None
    is_full = F.col("count").isNotNull()
    bits = F.col("fingerprint").bitwiseAND(F.element_at(F.array(*masks), F.col("groups") + 1))
    cells = cells.join(to_split, ["groups", "cell"], "left").select(
        "fingerprint",
        F.when(is_full, F.col("groups") + len(masks)).otherwise(F.col("groups")).alias("groups"),
        F.when(is_full, bits).otherwise(F.col("cell")).alias("cell"),
    )
    crowded = cells_over(cells, crowd).drop("count") if largest > crowd else None
    return cells, None if crowded is None or crowded.isEmpty() else crowded


def fingerprint_links(
    fingerprints: DataFrame, max_bits: int = MAX_BITS, crowd: int | None = None, full: int = FULL_CELL
) -> DataFrame:
    """Pairs (a, b) of distinct values of ``fingerprint`` at most ``max_bits`` bits apart.

    They connect all values that near pairs connect. Every near pair is among
    them, except within cells that hold over ``crowd`` values even when split, by
    default the number of midpoints that a value has to list.
    """
    crowd = 65 ** ((max_bits + 1) // 2) if crowd is None else crowd
    points = fingerprints.select("fingerprint").distinct()
    cells, crowded = grid_cells(points, max_bits, full, crowd)
    sparse = cells if crowded is None else cells.join(crowded, ["groups", "cell"], "left_anti")
    left, right = (sparse.withColumnRenamed("fingerprint", side) for side in "ab")
    manhattan = F.bit_count(segment_counts(F.col("a")).bitwiseXOR(segment_counts(F.col("b"))))
    near = (F.col("a") < F.col("b")) & (manhattan <= max_bits) & (distance("a", "b") <= max_bits)
    pairs = left.join(right, ["groups", "cell"]).where(near).select("a", "b")
    if crowded is None:
        return pairs
    members = cells.join(crowded, ["groups", "cell"], "left_semi").select("fingerprint").distinct()
    return pairs.unionByName(midpoint_links(members, max_bits))


def fingerprint_groups(rows: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(fingerprint, root, component_id) for each distinct fingerprint of ``rows`` (doc_id, fingerprint).

    ``component_id`` is the smallest doc_id that links reach, null if all are null.
    """
    distinct = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "fingerprints")
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return rooted.join(smallest, "root").select("fingerprint", "root", "component_id")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Null and wordless texts have fingerprint 0 and link like any other; repeated
    rows each give a row; columns other than doc_id and text are ignored.
    """
    small_batches(docs.sparkSession)
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    groups = fingerprint_groups(rows, max_bits).drop("root")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest doc_id.

    A null doc_id counts as larger than any other. All columns of ``docs`` stay
    as they are.
    """
    small_batches(docs.sparkSession)
    rows = stored(
        docs.select(
            F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
            docs["doc_id"],
            fingerprint(docs["text"], shingle_words).alias("fingerprint"),
        ),
        "simhash",
    )
    first = F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "fingerprint")).alias("first")
    kept = (
        rows.select("doc_id", "fingerprint")
        .join(fingerprint_groups(rows.select("doc_id", "fingerprint"), max_bits), "fingerprint")
        .groupBy("root")
        .agg(first)
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.fingerprint").alias("kept_fingerprint"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("fingerprint") == F.col("kept_fingerprint"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "fingerprint"]).select("doc.*")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(text_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
