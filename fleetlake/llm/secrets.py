"""Secrets in texts: credentials by pattern, and random-looking tokens by test.

Patterns find assigned passwords and keys, access key ids and long hex digests.
Other tokens of 20 and more characters go through a battery of randomness tests
over the alphabet of the encoding they seem to use: chi-squared uniformity,
runs about the alphabet's middle, and correlation of neighbours. Tokens that
pass all three jointly are secrets if ordinary text would hardly mix digits,
capitals and small letters that way. How unlikely that must be is set for each
class of lengths by false-discovery control (Benjamini-Hochberg) over all
tokens of that class in the corpus.

Everything is built from column expressions. Positions count code points.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import text_or_empty, text_table

ASSIGN = (
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ASSIGNED_CHARS = 8
# A maximal run is found whole either way, so the shortest length can be part of the pattern.
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}={0,2}"

KINDS = ["assign", "access", "hex", "random"]
HEX_DIGITS = "0123456789abcdef"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

# Share of digits, capitals and symbols inside the long tokens of ordinary text.
PLAIN_MIX = 0.1
# Joint p-value below which a token is not random.
RANDOM_LEVEL = 0.001
FALSE_DISCOVERIES = 0.01
# Evidence is counted in half powers of ten up to this many steps.
STEPS = 80
LENGTH_CLASSES = [24, 32, 40, 48, 64, 96, 128]
MARKER = "[secret]"
BLOCK = 256


def running_total(steps: Column) -> Column:
    """Running sums of an array of longs.

    Sums blocks first, so that copying the growing array stays cheap for
    arrays of many thousands.
    """
    blocks = F.when(F.size(steps) > 0, F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / BLOCK).cast("int"))).otherwise(
        F.array().cast("array<int>")
    )
    zero = F.lit(0).cast("long")

    def grown(start: Column, values: Column) -> Column:
        # The first element is the start and is cut off again.
        sums = F.aggregate(values, F.array(start), lambda acc, x: F.concat(acc, F.array(F.element_at(acc, -1) + x)))
        return F.slice(sums, F.lit(2), F.size(values))

    def part(b: Column) -> Column:
        return F.slice(steps, b * BLOCK + 1, F.lit(BLOCK))

    block_sums = F.transform(blocks, lambda b: F.aggregate(part(b), zero, lambda acc, x: acc + x))
    block_ends = grown(zero, block_sums)
    ahead = F.zip_with(block_ends, block_sums, lambda end, own: end - own)
    return F.flatten(F.zip_with(blocks, ahead, lambda b, start: grown(start, part(b))))


def _long_length(text: Column) -> Column:
    return F.length(text).cast("long")


def _with_matches(rows: DataFrame, kind: str, pattern: str, group: int = 0) -> DataFrame:
    """Add ``kind``: an array of (start, end, value) for the pattern's matches in ``text``."""
    found, gaps, steps = f"{kind}_found", f"{kind}_gaps", f"{kind}_steps"
    rows = rows.withColumns(
        {
            found: F.regexp_extract_all("text", F.lit(pattern), F.lit(0)),
            f"{kind}_value": F.regexp_extract_all("text", F.lit(pattern), F.lit(group)),
        }
    )
    # Texts without a match are not split.
    rows = rows.withColumn(gaps, F.when(F.size(found) > 0, F.split("text", pattern, -1)).otherwise(F.array().cast("array<string>")))
    rows = rows.withColumn(
        steps,
        F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda gap, x: _long_length(gap) + _long_length(x)),
    )
    rows = rows.withColumn(f"{kind}_ends", running_total(F.col(steps)))
    spans = F.zip_with(
        F.arrays_zip(F.col(f"{kind}_ends").alias("end"), F.col(found).alias("found")),
        F.col(f"{kind}_value"),
        lambda at, value: F.struct(
            (at["end"] - _long_length(at["found"])).alias("start"), at["end"].alias("end"), value.alias("value")
        ),
    )
    return rows.withColumn(kind, spans).drop(found, gaps, steps, f"{kind}_ends", f"{kind}_value")


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the normal distribution, by its logistic approximation."""
    bounded = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.070566 * bounded * bounded * bounded))


def _tests(token: Column, alphabet: str) -> Column:
    """Joint p-value of the three tests for ``token`` as random letters of ``alphabet``."""
    k = len(alphabet)
    n = F.length(token).cast("double")
    letters = F.split(token, "")
    squares = F.aggregate(
        F.array_distinct(letters),
        F.lit(0.0),
        lambda acc, c: acc + F.pow(n - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
    )
    chi = k * squares / n - n
    uniform = _upper_tail((chi - (k - 1)) / F.sqrt(2.0 * (k - 1) * (n - 1) / n))
    values = F.transform(letters, lambda c: F.position(c, F.lit(alphabet)) - (k + 1) / 2)
    pairs = F.zip_with(
        F.slice(values, F.lit(1), F.size(letters) - 1),
        F.slice(values, F.lit(2), F.size(letters) - 1),
        lambda a, b: F.struct(F.when((a > 0) != (b > 0), 1.0).otherwise(0.0).alias("turn"), (a * b).alias("product")),
    )
    sums = F.aggregate(
        pairs,
        F.struct(F.lit(0.0).alias("turns"), F.lit(0.0).alias("products")),
        lambda acc, p: F.struct((acc["turns"] + p["turn"]).alias("turns"), (acc["products"] + p["product"]).alias("products")),
    )
    runs = 2 * _upper_tail(F.abs(sums["turns"] - (n - 1) / 2) / F.sqrt((n - 1) / 4))
    serial = 2 * _upper_tail(F.abs(sums["products"]) / (F.sqrt(n - 1) * (k * k - 1) / 12))
    half = -reduce(lambda a, b: a + b, [F.ln(F.least(F.lit(1.0), p)) for p in (uniform, runs, serial)])
    return F.exp(-half) * (1 + half + half * half / 2)  # Fisher's method: chi-squared with 6 degrees


def randomness(token: Column) -> Column:
    """Joint p-value of the battery, over the alphabet of the encoding the token seems to use."""
    bare = F.rtrim(token, F.lit("="))
    return (
        F.when(bare.rlike("^([0-9a-f]+|[0-9A-F]+)$"), _tests(F.lower(bare), HEX_DIGITS))
        .when(bare.rlike("^[A-Z2-7]+$"), _tests(bare, BASE32))
        .otherwise(_tests(F.translate(bare, "-_", "+/"), BASE64))
    )


def evidence(token: Column) -> Column:
    """Half powers of ten by which ordinary text is unlikely to hold so many
    digits, capitals and symbols in a token of this length; 0 to ``STEPS``."""
    n = F.length(token).cast("double")
    share = 1 - F.length(F.regexp_replace(token, "[^a-z]+", "")) / n
    inner = F.least(F.greatest(share, F.lit(1e-9)), F.lit(1 - 1e-9))
    divergence = inner * F.ln(inner / PLAIN_MIX) + (1 - inner) * F.ln((1 - inner) / (1 - PLAIN_MIX))
    steps = F.floor(2 * n * divergence / F.ln(F.lit(10.0)))
    return F.when(share <= PLAIN_MIX, 0).otherwise(F.least(steps, F.lit(STEPS))).cast("int")


def length_class(token: Column) -> Column:
    return reduce(lambda acc, limit: acc + (F.length(token) >= limit).cast("int"), LENGTH_CLASSES, F.lit(0))


def evidence_needed(docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES) -> list[int]:
    """For each length class, the evidence from which tokens count as discoveries.

    Benjamini-Hochberg over every long token of the corpus: the smallest step
    whose expected share of ordinary tokens among those at or above it stays
    within ``false_discoveries``. Only counts by class and step are collected.
    """
    tokens = docs.select(F.explode(F.regexp_extract_all(text_or_empty(), F.lit(TOKEN), F.lit(0))).alias("token"))
    counts = tokens.groupBy(length_class(F.col("token")).alias("length"), evidence(F.col("token")).alias("step")).count()
    downward = Window.partitionBy("length").orderBy(F.desc("step"))
    above = counts.withColumns(
        {"above": F.sum("count").over(downward), "all": F.sum("count").over(Window.partitionBy("length"))}
    )
    expected = F.col("all") * F.pow(F.lit(10.0), -F.col("step") / 2)
    found = dict(
        above.where(expected <= false_discoveries * F.col("above")).groupBy("length").agg(F.min("step")).collect()
    )
    return [found.get(i, STEPS + 1) for i in range(len(LENGTH_CLASSES) + 1)]


def _named(spans: Column, kind: int) -> Column:
    return F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"))
    )


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` as one column ``doc``, with ``base`` and ``spans``: arrays of (start, kind, end) in text order.

    ``kind`` is an index into ``KINDS``. ``base`` holds what the patterns find;
    ``spans`` adds random-looking tokens outside them. Null and empty texts have
    none.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), text_or_empty(docs["text"]).alias("text"))
    rows = _with_matches(rows, "assign", ASSIGN, 2)
    rows = rows.withColumn("assign", F.filter("assign", lambda s: F.length(s["value"]) >= ASSIGNED_CHARS))
    for kind, pattern in (("access", ACCESS), ("hex", HEX), ("random", TOKEN)):
        rows = _with_matches(rows, kind, pattern)
    rows = rows.withColumn(
        "base", F.array_sort(F.concat(*[_named(F.col(kind), i) for i, kind in enumerate(KINDS[:3])]))
    )
    needed = F.array(*[F.lit(x) for x in evidence_needed(docs)])
    unlikely = F.filter("random", lambda s: evidence(s["value"]) >= F.element_at(needed, length_class(s["value"]) + 1))
    apart = F.filter(
        unlikely, lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    )
    rows = rows.withColumn("random", apart)
    rows = rows.withColumn("random", F.filter("random", lambda s: randomness(s["value"]) >= RANDOM_LEVEL))
    return rows.select("doc", "base", F.array_sort(F.concat("base", _named(F.col("random"), 3))).alias("spans"))


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a marker, and ``n_chars`` counted anew.

    Every row stays, and rows without secrets stay as they are.
    """
    rows = find_secrets(docs)
    text = F.col("doc.text")

    def cut(acc: Column, s: Column) -> Column:
        piece = F.concat(acc["out"], F.substring(text, acc["at"] + 1, s["start"].cast("int") - acc["at"]), F.lit(MARKER))
        # A span that overlaps the one before only moves the end.
        return F.struct(
            F.greatest(acc["at"], s["end"].cast("int")).alias("at"),
            F.when(s["start"] >= acc["at"], piece).otherwise(acc["out"]).alias("out"),
        )

    done = F.aggregate("spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut)
    rows = rows.withColumn("cut", F.when(F.size("spans") > 0, done))
    cleaned = F.when(F.col("cut").isNull(), text).otherwise(
        F.concat("cut.out", F.substring(text, F.col("cut.at") + 1, F.length(text)))
    )
    rows = rows.select("doc", "cut", cleaned.alias("cleaned"))
    changed = {"text": F.col("cleaned")}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(F.col("cut").isNull(), F.col("doc.n_chars")).otherwise(F.length("cleaned").cast(kind))
    return rows.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def _listed(spans: str) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(
        F.transform(
            spans,
            lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )


def _count_of(spans: str, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by pattern, a digest of the pattern spans, and all spans of every document."""
    rows = find_secrets(text_table(spark, tables_dir, "documents"))
    counts = [_count_of("base", i).alias(f"n_{kind}") for i, kind in enumerate(KINDS[:3])]
    return rows.select(
        "doc.doc_id", *counts, F.sha2(_listed("base"), 256).alias("base_sha256"), _listed("spans").alias("spans")
    )
