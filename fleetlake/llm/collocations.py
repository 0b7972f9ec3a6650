"""The strongest collocations of each language, by best-first growth of frequent word pairs.

A phrase scores 2,000,000 a / (l + r), where a, l and r count the phrase and the
two parts of its weakest cut. Its first pair occurs no less often than the
phrase, and its first word stays the same, so a pair's own counts bound the
score of all that grows from it; the same holds for the last pair. Only phrases
around pairs whose bound reaches a language's threshold are counted. The
threshold falls until enough phrases that survive lie above it; those below
cannot matter then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.phrase_counts import hash_filter, phrase_counts, word_and_pair_counts
from fleetlake.llm.tables import stored, text_table

LONGEST, LEAST, TOP = 4, 30, 2000
# The first threshold is the score of the pair of this rank for each phrase wanted;
# where too few phrases survive above it, the rank grows by this factor.
FIRST_RANK, STEP = 2, 8

# Exact for counts of any size, as the product may pass 64 bits.
SCORE = "(cast(f as decimal(20, 0)) * 2000000) div ({})"
KEY = ["lang", "words"]


def weakest_cuts(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``phrases`` with ``score`` and the counts ``l`` and ``r`` of their lowest-scoring cut (ties: the first)."""
    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(words, 1, k)").alias("_left"), F.expr("slice(words, k + 1, size(words))").alias("_right"))
    left, right = (parts.select("lang", F.col("words").alias(p), F.col("f").alias(c)) for p, c in (("_left", "l"), ("_right", "r")))
    cuts = cuts.join(left, ["lang", "_left"]).join(right, ["lang", "_right"])
    lowest = F.min(F.struct(F.expr(SCORE.format("l + r")).alias("score"), "k", "l", "r")).alias("cut")
    return cuts.groupBy(*KEY, "f").agg(lowest).select(*KEY, "f", "cut.score", "cut.l", "cut.r")


def swallowed(longer: DataFrame, phrases: DataFrame) -> DataFrame:
    """Keys of phrases that stand inside a longer one at least four times out of five.

    It is enough to look at phrases one word longer: a phrase occurs no less often than any around it.
    """
    inner = F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))"))
    inside = longer.select("lang", inner.alias("words"), F.col("f").alias("_longer"))
    return phrases.join(inside, KEY).where("5 * _longer >= 4 * f").select(*KEY).distinct()


def thresholds(scores: DataFrame, rank: int) -> DataFrame:
    """Per language the score at a rank, or 0 where there are fewer."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"))
    first = scores.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rank)
    return first.groupBy("lang").agg(F.when(F.count("*") == rank, F.min("score")).otherwise(0).alias("threshold"))


def with_text(phrases: DataFrame, names: DataFrame) -> DataFrame:
    """``phrases`` with their words as one text, ``phrase``."""
    words = phrases.select("*", F.posexplode("words").alias("_at", "hash")).join(names.select("lang", "hash", "word"), ["lang", "hash"])
    inner = F.array_sort(F.collect_list(F.struct("_at", "word")))["word"]
    return words.groupBy(*KEY, "f", "score", "l", "r").agg(F.array_join(inner, " ").alias("phrase"))


def collocations(docs: DataFrame, top: int = TOP, least: int = LEAST) -> DataFrame:
    """The first ``top`` collocations of every language of ``docs``, with their counts.

    Null texts are empty and a null language is ``und``; repeated rows count as
    often as they come; a language without a phrase that occurs ``least`` times
    has no row. Ties in score and count go to the smaller phrase.
    """
    counts = stored(word_and_pair_counts(docs, least), "word_counts")
    words = counts.where("word <> ''").select("lang", F.array("hash").alias("words"), "hash", "f", "word")
    frequent = hash_filter(counts.where("word is null").select("hash"))
    pairs = stored(phrase_counts(docs, range(2, 3), frequent).where(F.col("f") >= least), "pairs")
    first, last = (words.select("lang", F.col("hash").alias(h), F.col("f").alias(c)) for h, c in (("_a", "_first"), ("_b", "_last")))
    bounds = pairs.withColumn("_a", F.col("words")[0]).withColumn("_b", F.col("words")[1]).join(first, ["lang", "_a"]).join(last, ["lang", "_b"])
    bounds = stored(bounds.select("lang", "hash", F.expr(SCORE.format("least(_first, _last) + f")).alias("bound")), "bounds")
    pair_scores = stored(weakest_cuts(pairs, words), "pair_scores")

    rank, found = FIRST_RANK * top, []
    left = stored(pairs.select("lang").distinct(), "languages")
    while not left.isEmpty():
        levels = stored(thresholds(pair_scores.join(left, "lang"), rank), "thresholds")
        opened = bounds.join(levels, "lang").where("bound >= threshold").select("hash")
        own = docs.withColumn("lang", F.coalesce("lang", F.lit("und"))).join(left, "lang", "left_semi")
        longer = phrase_counts(own, range(3, LONGEST + 1), frequent, hash_filter(opened)).where(F.col("f") >= least)
        longer = stored(longer.select(*KEY, "f"), "phrases")
        parts = words.select(*KEY, "f").unionByName(pairs.select(*KEY, "f")).unionByName(longer)
        scores = pair_scores.join(left, "lang", "left_semi").unionByName(weakest_cuts(longer, parts))
        above = scores.join(levels, "lang").where("score >= threshold")
        above = stored(above.join(swallowed(longer, above), KEY, "left_anti"), "surviving_phrases")
        # A language is settled once enough phrases survive, or all its phrases were counted.
        settled = above.groupBy("lang").agg(F.count("*").alias("rows")).where(F.col("rows") >= top).select("lang")
        settled = stored(settled.unionByName(levels.where("threshold = 0").select("lang")).distinct(), "settled")
        found.append(above.join(settled, "lang", "left_semi"))
        left = stored(left.join(settled, "lang", "left_anti"), "languages")
        rank *= STEP

    schema = "lang string, rank int, phrase string, a long, l long, r long, n long, score long"
    if not found:
        return docs.sparkSession.createDataFrame([], schema)
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    place = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"))
    rows = rows.withColumn("_rank", F.rank().over(place)).where(F.col("_rank") <= top).drop("_rank")  # with ties
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("f"), "phrase")
    rows = with_text(rows, words).withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= top)
    totals = counts.where("word = ''").select("lang", F.col("f").alias("n"))
    return rows.join(totals, "lang").select("lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(text_table(spark, tables_dir, "documents"))
