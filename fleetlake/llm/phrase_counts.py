"""Counts of words and of short phrases over a corpus.

Inside tasks words are 64-bit hashes, seeded by language, and phrases are rows
of such hashes; equal phrases of a batch are counted before anything is
shuffled. A phrase never crosses a piece, which punctuation and line ends close.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BREAK = b"."
# A-Z become small letters, tabs blanks, and all that ends a piece the same mark.
LETTERS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + BREAK * 9
)
WORDS_HELD = 500_000
# Bits of a filter: 16 MB, whatever the size of the corpus. A crowded filter lets more
# phrases be counted than needed and never fewer.
FILTER_BITS = 27
ONE = np.uint64(1)


class Hashes(dict):
    """Hashes of the words of one language; 0 for the end of a piece."""

    def __init__(self, lang: str):
        self.seed = zlib.crc32(lang.encode("utf-8"))
        self[BREAK] = 0

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh64_intdigest(word, self.seed) or 1
        return value


def words_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes], np.ndarray]]:
    """The words of all texts of a batch in one language, and their hashes."""
    held: dict[str, Hashes] = {}
    for batch in batches:
        texts: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            texts.setdefault(lang, []).append((text or "").encode("utf-8").translate(LETTERS))
        for lang, parts in texts.items():
            words = BREAK.join(parts).replace(BREAK, b" . ").split()
            hashes = held.setdefault(lang, Hashes(lang))
            yield lang, words, np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
            if len(hashes) > WORDS_HELD:
                del held[lang]


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One hash for each pair of hashes."""
    x = left * np.uint64(0x9E3779B97F4A7C15) + right
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return x ^ (x >> np.uint64(29))


def languages_and_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")


def word_and_pair_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, word, hash, f) of words and, with a null word, of hashed word pairs, ``least`` times or more.

    The empty word counts all words of its language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, hashes in words_by_language(batches):
            inside = hashes != 0
            found, first, times = np.unique(hashes, return_index=True, return_counts=True)
            names = [words[i].decode("utf-8", "replace") for i in first]
            if len(found) and found[0] == 0:
                names[0] = ""
                times[0] = inside.sum()
            elif len(found):
                names, found, times = ["", *names], np.append(np.uint64(0), found), np.append(len(hashes), times)
            both = inside[1:] & inside[:-1]
            pairs, pair_times = np.unique(mixed(hashes[:-1][both], hashes[1:][both]), return_counts=True)
            for text, keys, counts in ((names, found, times), ([None] * len(pairs), pairs, pair_times)):
                arrays = [pa.array([lang] * len(keys), pa.string()), pa.array(text, pa.string()), keys.view(np.int64), counts]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["lang", "word", "hash", "f"])

    counts = languages_and_texts(docs).mapInArrow(count, "lang string, word string, hash long, f long")
    counts = counts.groupBy("lang", "word", "hash").agg(F.sum("f").alias("f"))
    return counts.where((F.col("f") >= least) | (F.col("word") == ""))


def hash_filter(hashes: DataFrame) -> Broadcast:
    """A bit for every value of the one column of ``hashes``, sent to all executors."""
    at = F.expr(f"shiftrightunsigned(shiftleft(h, {64 - FILTER_BITS}), {70 - FILTER_BITS})")
    bit = F.expr("shiftleft(1L, cast(h & 63 as int))")
    rows = hashes.toDF("h").groupBy(at.alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return hashes.sparkSession.sparkContext.broadcast(table)


def in_filter(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = (hashes & np.uint64((1 << FILTER_BITS) - 1)) >> np.uint64(6)
    return (table[at.astype(np.int64)] >> (hashes & np.uint64(63)) & ONE).astype(bool)


def phrase_counts(docs: DataFrame, lengths: range, frequent: Broadcast, opened: Broadcast | None = None) -> DataFrame:
    """(lang, words, hash, f) of phrases of the given ``lengths``, ``words`` being their words' hashes.

    Counted are phrases whose word pairs are all in ``frequent`` and, where
    ``opened`` is given, of which it holds one at least.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, hashes in words_by_language(batches):
            keys = mixed(hashes[:-1], hashes[1:])
            linked = (hashes[1:] != 0) & (hashes[:-1] != 0) & in_filter(frequent.value, keys)
            wanted = linked & in_filter(opened.value, keys) if opened else linked
            for n in lengths:
                places = len(hashes) - n + 1
                if places < 1:
                    continue
                whole = np.logical_and.reduce([linked[k : k + places] for k in range(n - 1)])
                whole &= np.logical_or.reduce([wanted[k : k + places] for k in range(n - 1)])
                start = np.flatnonzero(whole)
                key = hashes[start]
                for k in range(1, n):
                    key = mixed(key, hashes[start + k])
                key, first, times = np.unique(key, return_index=True, return_counts=True)
                parts = hashes[start[first][:, None] + np.arange(n)].view(np.int64)
                phrases = pa.ListArray.from_arrays(np.arange(len(parts) + 1, dtype=np.int32) * np.int32(n), parts.ravel())
                arrays = [pa.array([lang] * len(parts), pa.string()), phrases, pa.array(key.view(np.int64)), pa.array(times)]
                yield pa.RecordBatch.from_arrays(arrays, names=["lang", "words", "hash", "f"])

    counts = languages_and_texts(docs).mapInArrow(count, "lang string, words array<long>, hash long, f long")
    return counts.groupBy("lang", "words", "hash").agg(F.sum("f").alias("f"))
