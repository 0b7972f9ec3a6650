"""Spelling variants: words within one edit of each other, and the form each is a variant of.

Pairs are found inside groups of words that agree in all but one stretch of
letters. An edit damages one place only, so two words of lengths m and m or
m + 1 agree in the first half of m letters or in the last. Groups that are too
large are halved again in the same way. Each group's sorted list is scanned
once (``sorted_scan``); every pair is counted in one group only.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.sorted_scan import near_words
from fleetlake.llm.tables import stored, text_table

RUN = r"[A-Za-zÀ-ÿ]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORTEST, LEAST = 5, 3
# One letter is deleted from a run where this divides its hash.
DAMAGED = 97
# A group of more words is halved again.
CROWD = 20_000
# Words a task scans together; whole groups are gathered up to this number.
TOGETHER = 50_000


def damaged_words(docs: DataFrame) -> DataFrame:
    """``word`` for each run of letters, in lower case; a fixed share of them has lost a letter."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(RUN), F.lit(0))
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), F.explode(runs).alias("run"))
    words = words.select("run", F.crc32(F.concat("id", F.lit(":"), "run").cast("binary")).alias("code"))
    place = "cast(code % length(run) as int)"
    shorter = F.expr(f"concat(substring(run, 1, {place}), substring(run, {place} + 2))")
    return words.select(F.when(F.col("code") % DAMAGED == 0, shorter).otherwise(F.col("run")).alias("word"))


def vocabulary(words: DataFrame, shortest: int = SHORTEST, least: int = LEAST) -> DataFrame:
    """(word, n) of the words that are long and frequent enough."""
    return words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least)


def candidate_groups(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """Words with the groups they belong to: ``base`` (the shorter length of a pair), ``fixed``, and ``below``.

    A pair counts in a group only if fewer than ``below`` of its first letters
    agree; else it meets again in the group that shares those letters.
    """
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("base"))
    rows = rows.select("*", F.lit(0).alias("head"), F.lit(0).alias("tail"), F.lit(2**31 - 1).alias("below"))
    # What a group's words share: their first and last letters.
    shared = F.expr("concat(substring(word, 1, head), ' ', right(word, tail))")
    done = None
    while True:
        free = F.col("base") - F.col("head") - F.col("tail")
        half = F.floor(free / 2).cast("int")
        first = F.struct((F.col("head") + half).alias("head"), F.col("tail"), F.col("below"))
        last = F.struct(F.col("head"), (F.col("tail") + free - half).alias("tail"), (F.col("head") + half).alias("below"))
        halves = rows.withColumn("_side", F.explode(F.array(first, last))).select("word", "n", "base", "_side.*")
        halves = stored(halves.withColumn("fixed", shared), "word_groups")
        key = ["base", "head", "tail", "fixed"]
        sizes = halves.groupBy(*key).agg(F.count("*").alias("size"))
        # With at most one free letter a group is bounded by the alphabet.
        crowded = (F.col("size") > crowd) & (F.col("base") - F.col("head") - F.col("tail") > 1)
        large = stored(sizes.where(crowded).select(*key), "crowded_groups")
        if large.isEmpty():
            return halves if done is None else done.unionByName(halves)
        kept = halves.join(large, key, "left_anti")
        done = kept if done is None else done.unionByName(kept)
        rows = halves.join(large, key, "left_semi").drop("fixed")


def near_counts(groups: DataFrame) -> DataFrame:
    """For each word with near words: how many, and the one with the largest ``n`` (ties: the smallest)."""
    key = ["base", "head", "tail", "fixed"]

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            held.append(frame)
            if sum(map(len, held)) >= TOGETHER:
                rows = pd.concat(held, ignore_index=True)
                last = (rows[key] == rows[key].iloc[-1]).all(axis=1).to_numpy()
                if not last.all():  # the last group may go on in the next batch
                    yield near_words(rows[~last])
                    rows = rows[last]
                held = [rows]
        if held:
            yield near_words(pd.concat(held, ignore_index=True))

    # Words without company in a group have no neighbour there.
    dealt = groups.repartition(*key).sortWithinPartitions(*key, "word")
    found = dealt.mapInPandas(scan, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), F.col("form"))).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain that starts at each word of (word, form)."""
    linked = stored(forms.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root")), "forms")
    while True:  # every pass doubles the steps taken; each step at least doubles n, so there are few
        further = linked.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = stored(linked.join(further, "root", "left").select("word", "root", "_next"), "forms")
        linked = joined.select("word", F.coalesce("_next", "root").alias("root"))
        if joined.where(F.col("_next").isNotNull()).isEmpty():
            return linked


def variants(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every row of (word, n).

    The form is the near word with the largest count if that is at least twice
    the word's own. Words without one are their own root. An empty table gives
    an empty result.
    """
    near = near_counts(candidate_groups(words, crowd))
    form_n = -F.col("best.order")
    taken = form_n >= 2 * F.col("n")
    rows = words.join(near, "word", "left").select(
        "word",
        F.when(taken, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(taken, form_n).alias("form_n"),
    )
    rows = stored(rows, "near_words")
    ended = rows.join(roots(rows), "word", "left")
    return ended.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents, some of which have lost a letter."""
    docs = text_table(spark, tables_dir, "documents")
    return variants(stored(vocabulary(damaged_words(docs)), "vocabulary"))
