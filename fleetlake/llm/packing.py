"""Packing of encoded documents into training sequences of one length, with little padding.

Documents are cut into full sequences and a rest. The rests are dealt into
groups of a few hundred sequences each, and every group is partitioned by
Karmarkar-Karp differencing into windows of nearly equal sums, with one window
more whenever the fullest exceeds a sequence. Token ids never leave the task
that encodes them: what is shuffled is one short row for each piece.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.encoding import Encoder, vocabulary_path
from fleetlake.llm.lexicon import Lexicon, compile_lexicon
from fleetlake.llm.merges import Vocabulary, read_vocabulary
from fleetlake.llm.tables import small_batches, stored, text_table

SEQUENCE = 2048
END = 1
# The tokens of rests, and the pieces, that one group holds on average.
GROUP_TOKENS, GROUP_PIECES = 256 * SEQUENCE, 50_000
# The rest of one document in so many is cut into halves down to single tokens.
# These small pieces even the windows out; without them 3 % of the tokens would be padding.
HALVED = 8

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def piece_lengths(tokens: int, halved: bool, sequence: int = SEQUENCE) -> list[int]:
    """Lengths of the pieces of a document in order: full sequences, then the rest."""
    full, rest = divmod(tokens, sequence)
    lengths = [sequence] * full
    while halved and rest:
        lengths.append((rest + 1) // 2)
        rest //= 2
    return lengths + [rest] * (rest > 0)


def cut_documents(docs: DataFrame, vocabulary: Vocabulary, sequence: int = SEQUENCE) -> DataFrame:
    """One row for each piece of every document, which ends with the end token."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value, Lexicon(compile_lexicon({})))
        for batch in batches:
            values, ends = encoder.encode(batch.column(1).to_pylist())
            rows = []
            for doc_id, a, b in zip(batch.column(0).to_pylist(), ends.tolist(), ends[1:].tolist()):
                ids = np.append(values[a:b], END).astype("<u4")
                start = 0
                for length in piece_lengths(len(ids), zlib.crc32(ids) % HALVED == 0, sequence):
                    rows.append((doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids)))
                    start += length
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def differencing(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, so that the sums of the windows are nearly equal.

    Starts with one partition for each item. The two partitions with the widest
    gap between their sums are merged, the fullest window of one with the
    emptiest of the other, until a single one is left.
    """
    heap = []
    for item, size in enumerate(sizes.tolist()):
        sums = np.zeros(windows, np.int64)
        sums[-1] = size
        heap.append((-size, item, sums))
    heapq.heapify(heap)
    merged: list[tuple[int, int, np.ndarray]] = []
    while len(heap) > 1:
        (_, a, left), (_, b, right) = heapq.heappop(heap), heapq.heappop(heap)
        sums = left + right[::-1]
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        heapq.heappush(heap, (-int(sums[-1]), len(sizes) + len(merged), sums))
        merged.append((a, b, order))
    # Walk the merges backwards to see in which window each item's own sum ended.
    places = {len(sizes) + len(merged) - 1: np.arange(windows)}
    for node in reversed(range(len(merged))):
        a, b, order = merged[node]
        place = np.empty(windows, np.int64)
        place[order] = places.pop(len(sizes) + node)
        places[a], places[b] = place, place[::-1]
    return np.array([places[i][-1] for i in range(len(sizes))], np.int64)


def windows_of(sizes: np.ndarray, sequence: int = SEQUENCE) -> np.ndarray:
    """The window of each item; no window's sum exceeds ``sequence``."""
    if not len(sizes):
        return np.zeros(0, np.int64)
    windows = -(-int(sizes.sum()) // sequence)
    while True:
        window = differencing(sizes, windows)
        if np.bincount(window, sizes).max() <= sequence:
            return window
        windows += 1


def packed(docs: DataFrame, vocabulary: Vocabulary, sequence: int = SEQUENCE) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and its ``offset`` there.

    Null and empty texts are the end token alone; repeated rows are packed as
    often as they come; an empty table gives an empty result.
    """
    small_batches(docs.sparkSession)
    # The random deal is stored with the pieces, so a repeated task groups them alike.
    pieces = stored(cut_documents(docs, vocabulary, sequence).withColumn("deal", F.rand(1)), "pieces")
    rest = F.when(F.col("length") < sequence, F.col("length"))
    tokens, rows = pieces.agg(F.coalesce(F.sum(rest), F.lit(0)), F.count("*")).first()
    groups = max(1, tokens // (GROUP_TOKENS // SEQUENCE * sequence), rows // GROUP_PIECES)

    def pack(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "doc_id", "start"], ascending=[False, True, True])
        length = frame["length"].to_numpy()
        full = int((length == sequence).sum())
        number = np.concatenate([np.arange(full), full + windows_of(length[full:], sequence)])
        frame = frame.assign(sequence_id=(key[0] << 32) + number)
        frame["offset"] = frame.groupby("sequence_id")["length"].cumsum() - frame["length"]
        return frame.drop(columns=["deal", "group"])

    grouped = pieces.withColumn("group", F.floor(F.col("deal") * groups))
    return grouped.groupBy("group").applyInPandas(pack, PIECES + ", sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return packed(text_table(spark, tables_dir, "documents"), read_vocabulary(vocabulary_path()))
