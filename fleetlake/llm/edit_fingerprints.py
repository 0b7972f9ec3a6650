"""Document fingerprints that compare by edit distance, and near copies found by them."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlake.llm.components import connected_components
from fleetlake.llm.edit_walk import (
    band_keys,
    bands_for,
    fingerprints,
    likeness,
    links_among,
    samples_at,
    steps_apart,
    width_for,
)
from fleetlake.llm.tables import small_batches, stored, text_or_empty, text_table

LIKE = 0.8
# Up to so many members of a band are all compared with each other in one task.
CROWD = 2000
WIDER, WIDEST = 4, 16

RESULT = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n_chars", pa.int64()),
        *[(c, pa.string()) for c in RESULT[2:5]],
        *[(c, pa.float64()) for c in RESULT[5:]],
        ("part", pa.int32()),
        ("place", pa.int32()),
        ("text", pa.string()),
    ]
)


def fingerprinted(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint) for every row of ``docs``, in hexadecimal; null texts count as empty."""
    small_batches(docs.sparkSession)

    def series(texts: pd.Series) -> pd.Series:
        return pd.Series([f.hex() for f in fingerprints(texts.tolist())])

    return docs.select("doc_id", F.pandas_udf(series, "string")(text_or_empty(docs["text"])).alias("fingerprint"))


def links_in_bands(members: DataFrame, prints: DataFrame, least: float) -> DataFrame:
    """Links among all ``members`` (band, doc_id) of each band; a band lies in one task."""

    def among(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = (column.to_pylist() for column in batch["members"].flatten().flatten())
            ends = np.cumsum(batch["members"].value_lengths().to_numpy()).tolist()
            links = {link for a, b in zip([0, *ends], ends) for link in links_among(ids[a:b], found[a:b], least)}
            doc_id, copy_of, like = zip(*links) if links else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_id, pa.int64()), pa.array(copy_of, pa.int64()), pa.array(like, pa.float64())], ["doc_id", "copy_of", "likeness"]
            )

    groups = members.join(prints, "doc_id").groupBy("band").agg(F.collect_list(F.struct("doc_id", "fingerprint")).alias("members"))
    return groups.select("members").mapInArrow(among, "doc_id long, copy_of long, likeness double")


def crowd_links(members: DataFrame, prints: DataFrame, least: float, last: bool) -> tuple[DataFrame, DataFrame]:
    """Links in bands of many ``members`` (band, level, doc_id), and the ``prints`` left to wider bands.

    Each member of a band is compared with its smallest doc_id. Those under
    ``least`` are compared among themselves and with the similar members that
    can be like them: steps apart obey the triangle inequality, so members much
    closer to the first than an unlike one can't be. Where that leaves a crowd,
    its members go on to wider bands, unless these are the ``last``.
    """

    def compared(level: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
        rows = [(likeness(x, y), steps_apart(x, y, n), (1 - least) * len(samples_at(x, n))) for n, x, y in zip(level, a, b)]
        return pd.DataFrame(rows, columns=["likeness", "apart", "allowed"])

    first = F.min("doc_id").over(Window.partitionBy("band"))
    members = stored(members.withColumn("copy_of", first).where("copy_of < doc_id"), "band_members")
    pair = ["level", "doc_id", "copy_of"]
    both = members.select(pair).distinct().join(prints, "doc_id").join(
        prints.select(F.col("doc_id").alias("copy_of"), F.col("fingerprint").alias("other")), "copy_of"
    )
    measures = F.pandas_udf(compared, "likeness double, apart long, allowed double")("level", "fingerprint", "other")
    scored = stored(both.select(*pair, measures.alias("m")).select(*pair, "m.*"), "near_links")
    found = scored.where(F.col("likeness") >= least)
    failed = stored(members.join(scored.where(F.col("likeness") < least), pair).select("band", "doc_id", "apart", "allowed"), "unlike_members")
    closest = failed.groupBy("band").agg(F.min("apart").alias("closest"), F.max("allowed").alias("most"))
    kin = members.join(closest, "band").join(found, pair).where(F.col("apart") + F.greatest("allowed", "most") >= F.col("closest"))
    open_members = stored(failed.select("band", "doc_id").unionByName(kin.select("band", "doc_id")), "open_members")
    several = open_members.join(open_members.groupBy("band").count().where("count > 1"), "band")
    few = F.lit(True) if last else F.col("count") <= CROWD
    crowded = prints.join(several.where(~few).select("doc_id").distinct(), "doc_id", "left_semi")
    links = found.select("doc_id", "copy_of", "likeness").unionByName(links_in_bands(several.where(few).select("band", "doc_id"), prints, least))
    return links, stored(crowded, "crowded_fingerprints")


def band_links(prints: DataFrame, least: float, width: int) -> tuple[DataFrame, DataFrame | None]:
    """Links between fingerprints that agree on ``width`` sampled steps, and the ``prints`` left to wider bands, if any.

    All members of a band are compared in one task, except in bands of more than ``CROWD``.
    """

    def keys(column: pd.Series) -> pd.Series:
        return column.map(lambda f: band_keys(f, bands_for(least, width), width))

    exploded = prints.select("doc_id", F.explode(F.pandas_udf(keys, "array<binary>")("fingerprint")).alias("key"))
    level = F.conv(F.hex(F.substring("key", 1, 1)), 16, 10).cast("int")
    bands = exploded.select("doc_id", F.xxhash64("key").alias("band"), level.alias("level"))
    # Few bands have several members; the others are dropped before anything is compared.
    shared = stored(bands.groupBy("band").count().where("count > 1"), "shared_bands")
    small, large = (bands.join(shared.where(rows).select("band"), "band", "left_semi") for rows in (F.col("count") <= CROWD, F.col("count") > CROWD))
    links = links_in_bands(small.select("band", "doc_id"), prints, least)
    if shared.where(F.col("count") > CROWD).isEmpty():
        return links, None
    found, crowded = crowd_links(large, prints, least, last=width == WIDEST)
    return links.unionByName(found), None if crowded.isEmpty() else crowded


def near_links(prints: DataFrame, least: float = LIKE) -> DataFrame:
    """(doc_id, copy_of, likeness) for similar fingerprints; ``copy_of`` is a smaller doc_id.

    Equal fingerprints are linked to the smallest doc_id that has them, which
    alone is compared with others. The more fingerprints there are, the more
    sampled steps must agree before two are compared. Rows without a doc_id take
    no part.
    """
    prints = prints.where("doc_id is not null").select("doc_id", F.unhex("fingerprint").alias("fingerprint"))
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct_fingerprints")
    same = prints.join(distinct.withColumnRenamed("doc_id", "copy_of"), "fingerprint").where("copy_of < doc_id")
    links = same.select("doc_id", "copy_of", F.lit(1.0).alias("likeness"))
    width, left = width_for(least, distinct.count()), distinct
    while left is not None:
        found, left = band_links(left, least, width)
        links = links.unionByName(found)
        width = min(width + WIDER, WIDEST)
    return links.distinct()


def near_copies(prints: DataFrame, least: float = LIKE) -> DataFrame:
    """(doc_id, copy_of, likeness): for each document the smallest similar doc_id found below its own."""
    best = F.min(F.struct("copy_of", "likeness")).alias("best")
    return near_links(prints, least).groupBy("doc_id").agg(best).select("doc_id", "best.*")


def edited(text: str, following: str) -> str:
    """``text`` with its last third replaced by as many characters from the start of another."""
    third = len(text) // 3
    return text[: len(text) - third] + following[:third]


def _compared(ids: list, texts: list[str], following: list[str]) -> dict[str, list]:
    """Result columns for texts, given the text that follows each."""
    changed = [edited(a, b) for a, b in zip(texts, following)]
    own, new = fingerprints(texts), fingerprints(changed)
    # Mostly, what follows a text is the next of ``texts``.
    after = own[1:] + fingerprints(following[-1:]) if texts[1:] == following[:-1] else fingerprints(following)
    return {
        "doc_id": ids,
        "n_chars": list(map(len, texts)),
        "edited_sha256": [hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in changed],
        "fingerprint": [f.hex() for f in own],
        "edited_fingerprint": [f.hex() for f in new],
        "near_edited": list(map(likeness, own, new)),
        "near_next": list(map(likeness, own, after)),
    }


def _batch(columns: dict[str, list]) -> pa.RecordBatch:
    """A batch of ``SCHEMA``, with nulls in the columns that are not given."""
    rows = len(next(iter(columns.values())))
    return pa.RecordBatch.from_pydict({f.name: columns.get(f.name, [None] * rows) for f in SCHEMA}, SCHEMA)


def compared_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of its edited form, which ends in the next document's start.

    The next document has the next smaller doc_id; the first follows the last.
    Rows without a doc_id come last, and those that share one are ordered by
    text. Texts are dealt out in ranges of doc_id, so that nearly all meet their
    neighbour inside one task; only the ends of the ranges are matched afterwards.
    """
    small_batches(docs.sparkSession)
    order = [F.desc_nulls_last("doc_id"), F.col("text")]
    ranged = (
        docs.select("doc_id", text_or_empty(docs["text"]).alias("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = part = None
        for batch in batches:
            if not len(batch):
                continue
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            if held is None:
                part = batch["part"][0].as_py()
                yield _batch({"part": [part], "place": [0], "text": texts[:1]})
            else:
                ids, texts = [held[0], *ids], [held[1], *texts]
            if len(texts) > 1:
                yield _batch(_compared(ids[:-1], texts[:-1], texts[1:]))
            held = ids[-1], texts[-1]
        if held:
            yield _batch({"doc_id": [held[0]], "part": [part], "place": [1], "text": [held[1]]})

    kinds = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, part int, place int, text string"
    rows = stored(ranged.mapInArrow(run, kinds), "edit_fingerprints")
    # Two rows for each range of documents: the text it starts with, and its last row.
    ends = rows.where("place is not null").select("doc_id", "part", "place", "text")
    along = Window.orderBy("part", "place")
    whole = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    matched = ends.withColumn("following", F.coalesce(F.lead("text").over(along), F.first("text").over(whole)))

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield _batch(_compared(*(batch[c].to_pylist() for c in ("doc_id", "text", "following"))))

    closing = matched.where("place = 1").select("doc_id", "text", "following").mapInArrow(last, kinds)
    return rows.where("place is null").select(*RESULT).unionByName(closing.select(*RESULT))


def with_groups(compared: DataFrame) -> DataFrame:
    """``compared`` with ``group_id``, the smallest doc_id among a document's near copies and theirs."""
    links = near_links(compared.select("doc_id", "fingerprint")).select("doc_id", "copy_of")
    groups = connected_components(links).select(F.col("node").alias("doc_id"), F.col("root").alias("group_id"))
    return compared.join(groups, "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint, its likeness to an edited form and to the next document, and its group of near copies."""
    return with_groups(compared_with_next(text_table(spark, tables_dir, "documents")))
