"""Mixing sources to target weights.

Every source should supply its weight's share of all words, but no document is
repeated more than ``max_epochs`` times. Targets fill up like water: sources
whose share exceeds their limit are clamped to it, and what they cannot take is
shared among the others by weight, until no source is above its limit. A
document then gets the whole number of repetitions its source needs, and one
more with the chance of the fractional rest, decided by a seeded hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.tables import WORD, stored, text_or_empty, text_table
from fleetlake.operators.windows import ranked_ids

MAX_EPOCHS = 3
SEED = 17
# Seeds tried for each source; the one whose draw comes nearest the target is used.
SEEDS_TRIED = 32


def word_count(text: Column) -> Column:
    """Words in a text; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def cyclic_weights(sized: DataFrame, cycle: int = 3) -> DataFrame:
    """(source, weight): sources by code point weigh 1 to ``cycle`` in turn, a null source last."""
    ranks = stored(ranked_ids(sized, "source", 0), "source_ranks")
    named = ranks.select("source", (F.col("seq") % cycle + 1).cast("double").alias("weight"))
    last = float(ranks.count() % cycle + 1)
    nulls = sized.where("source is null").select("source").distinct()
    return named.unionByName(nulls.withColumn("weight", F.lit(last)))


def water_level(sources: DataFrame, max_epochs: float = MAX_EPOCHS) -> float:
    """Words for each unit of weight, once sources above ``max_epochs`` are clamped.

    Each pass clamps further sources and reshares their excess; it ends when a
    pass clamps none.
    """
    size, weight = F.col("source_size"), F.col("weight")
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    level, clamped = 0.0, -1
    while True:
        above = size * max_epochs <= weight * level
        full, count, free = sources.agg(
            F.sum(F.when(above, size * max_epochs).otherwise(0.0)),
            F.count(F.when(above, 1)),
            F.sum(F.when(above, 0.0).otherwise(weight)),
        ).first()
        if count == clamped or not free:
            return level
        level, clamped = (total - full) / free, count


def extra_repetition(doc_id: Column, seed: Column, epochs: Column) -> Column:
    """True for the share of documents that the fractional part of ``epochs`` asks for."""
    drawn = F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return drawn < epochs - F.floor(epochs)


def mixing_plan(sized: DataFrame, weights: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """(source, source_size, target, epochs, seed) for each source of ``sized`` (doc_id, source, size).

    ``weights`` (source, weight) names each source once; one without a weight,
    or without words, has target 0.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = totals.join(
        weights.select(F.col("source").alias("named"), "weight"), F.col("source").eqNullSafe(F.col("named")), "left"
    ).select("source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    sources = stored(weighted, "sources")
    level = water_level(sources, max_epochs)
    target = F.least(F.col("source_size") * float(max_epochs), F.col("weight") * level)
    rates = sources.select(
        "source",
        "source_size",
        target.alias("target"),
        F.when(F.col("source_size") > 0, target / F.col("source_size")).otherwise(0.0).alias("epochs"),
    )
    rates = stored(rates, "source_rates")
    drawn = with_source(sized, rates).groupBy("source").agg(
        *[
            F.sum(F.when(extra_repetition(F.col("doc_id"), F.lit(seed + i), F.col("epochs")), F.col("size")).otherwise(0)).alias(f"drawn_{i}")
            for i in range(SEEDS_TRIED)
        ]
    )
    missed = F.col("target") - F.floor("epochs") * F.col("source_size")
    best = F.array_min(
        F.array(*[F.struct(F.abs(missed - F.col(f"drawn_{i}")).alias("miss"), F.lit(seed + i).alias("seed")) for i in range(SEEDS_TRIED)])
    )
    return stored(
        with_source(drawn, rates).select("source", "source_size", "target", "epochs", best["seed"].alias("seed")),
        "mixing_plan",
    )


def with_source(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` with the columns that ``plan`` has on their source; null is a source too."""
    return rows.join(plan.withColumnRenamed("source", "planned"), F.col("source").eqNullSafe(F.col("planned"))).drop("planned")


def repetitions() -> Column:
    """How often the mix takes a document, from its source's epochs and seed."""
    extra = extra_repetition(F.col("doc_id"), F.col("seed"), F.col("epochs"))
    return (F.floor("epochs") + F.when(extra, 1).otherwise(0)).cast("int")


def sized_documents(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")


def mixed_documents(docs: DataFrame, max_epochs: float = MAX_EPOCHS, seed: int = SEED) -> DataFrame:
    """``docs`` with each row as often as the mix takes it; its columns stay as they are.

    Rows that share a doc_id (or have none) are taken equally often.
    """
    sized = sized_documents(docs)
    plan = mixing_plan(sized, cyclic_weights(sized), max_epochs, seed)
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs["doc_id"], docs["source"])
    copies = with_source(rows, plan).select(F.explode(F.array_repeat("doc", repetitions())).alias("doc"))
    return copies.select("doc.*")


def mixed_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document, its source's size and target, and the words the mix takes."""
    sized = sized_documents(text_table(spark, tables_dir, "documents"))
    plan = mixing_plan(sized, cyclic_weights(sized))
    return with_source(sized, plan).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * repetitions()).alias("taken")
    )
