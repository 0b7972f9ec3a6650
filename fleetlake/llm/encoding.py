"""Byte-pair encoding and decoding of a corpus.

Words are counted over all texts; the most frequent ones, with their ids, are
compiled into a shared automaton that every executor receives as a file and
maps into memory. Words outside it are merged exactly on the spot, so the
automaton changes the speed of the work and never its result.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.lexicon import Lexicon, compile_lexicon
from fleetlake.llm.merges import Merger, Splitter, Vocabulary, read_vocabulary
from fleetlake.llm.tables import most_frequent, small_batches, stored, text_table

# So many of the most frequent words are compiled.
LEXICON_WORDS = 100_000
VOCABULARY_FILE = "word_bpe_49k.json"
WORDS_HELD = 300_000


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) of the runs of letters in all texts of ``docs``, in lower case."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").count()


def lexicon_file(docs: DataFrame, vocabulary: Vocabulary, size: int = LEXICON_WORDS) -> str:
    """Compile the most frequent words, ``size`` at most, and send the file to all executors; returns its name."""
    common = most_frequent(stored(word_counts(docs), "word_counts"), size)
    words = [w for (w,) in common.select("word").collect()]
    ids, starts, counts = Merger(vocabulary).many(words)
    data = compile_lexicon({w.encode("utf-8"): ids[a : a + n] for w, a, n in zip(words, starts, counts)})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = os.path.join(tempfile.mkdtemp(prefix="lexicon-"), name)
    data.tofile(path)
    docs.sparkSession.sparkContext.addFile(path)
    return name


class Numbered(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts inside a worker, keeping the ids of words seen before in bounded memory."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon):
        self.split, self.merge, self.lexicon = Splitter(vocabulary), Merger(vocabulary), lexicon
        self.clear()

    def clear(self) -> None:
        self.rows = Numbered()
        self.starts, self.counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def learn(self, new: list[str]) -> None:
        numbers = self.lexicon.numbers([w.encode("utf-8") for w in new])
        known = numbers >= 0
        ids, starts, counts = self.merge.many([w for w, k in zip(new, known) if not k])
        begin, size = np.zeros(len(new), np.int64), np.zeros(len(new), np.int64)
        begin[~known], size[~known] = starts + len(self.ids), counts
        found, starts, counts = self.lexicon.outputs(numbers[known])
        begin[known], size[known] = starts + len(self.ids) + len(ids), counts
        self.starts, self.counts = np.concatenate([self.starts, begin]), np.concatenate([self.counts, size])
        self.ids = np.concatenate([self.ids, ids, found])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, and where each text's ids start and end."""
        if len(self.rows) > WORDS_HELD:
            self.clear()
        before = len(self.rows)
        words = [self.split(t) for t in texts]
        row = np.fromiter(map(self.rows.__getitem__, chain.from_iterable(words)), np.int64)
        if len(self.rows) > before:
            self.learn(list(islice(self.rows, before, None)))
        lengths = self.counts[row]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        places = np.repeat(self.starts[row] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[places], ends[np.cumsum([0, *map(len, words)])]


def encoder(docs: DataFrame, vocabulary: Vocabulary, lexicon_words: int = LEXICON_WORDS) -> Callable[[], Encoder]:
    """A function that gives each Python worker its encoder, with the frequent words of ``docs`` compiled."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name = lexicon_file(docs, vocabulary, lexicon_words)
    held: list[Encoder] = []

    def get() -> Encoder:
        if not held:
            held.append(Encoder(shared.value, Lexicon(np.memmap(SparkFiles.get(name), np.int32, "r"))))
        return held[0]

    return get


def encode(docs: DataFrame, vocabulary: Vocabulary, text: Column, lexicon_words: int = LEXICON_WORDS) -> Column:
    """Token ids of ``text``, a column of ``docs``; none for null and empty texts."""
    get = encoder(docs, vocabulary, lexicon_words)

    def ids(texts: pa.Array) -> pa.Array:
        values, ends = get().encode(texts.to_pylist())
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))

    return F.arrow_udf(ids, "array<int>")(text)


def decoded(tokens: list[str], ids: np.ndarray, ends: np.ndarray) -> pa.Array:
    """For each text the tokens of its ids, joined by spaces, special ones included."""
    values = [tokens[i] for i in ids.tolist()]
    return pa.array([" ".join(values[a:b]) for a, b in zip(ends, ends[1:])], pa.string())


def decode(spark: SparkSession, vocabulary: Vocabulary, ids: Column) -> Column:
    """The text of an id array; empty for null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    def text(arrays: pa.Array) -> pa.Array:
        ends = np.cumsum([0, *arrays.value_lengths().fill_null(0).to_pylist()])
        return decoded(shared.value.tokens, arrays.flatten().to_numpy(zero_copy_only=False), ends)

    return F.arrow_udf(text, "string")(ids)


def round_trip(docs: DataFrame, vocabulary: Vocabulary, text: Column) -> Column:
    """Struct of the ``ids`` of a text and of the text they are ``decoded`` to, from one pass over it."""
    get, shared = encoder(docs, vocabulary), docs.sparkSession.sparkContext.broadcast(vocabulary)

    def both(texts: pa.Array) -> pa.Array:
        values, ends = get().encode(texts.to_pylist())
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
        return pa.StructArray.from_arrays([ids, decoded(shared.value.tokens, values, ends)], ["ids", "decoded"])

    # Python functions marked as varying run once, however many columns read their result.
    return F.arrow_udf(both, "ids array<int>, decoded string").asNondeterministic()(text)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encoded_documents(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id``, ``source``, ``ids`` and ``n_tokens`` for every row of ``docs``.

    Null and empty texts have no ids, repeated rows stay, texts are encoded
    whole however long they are, and an empty table gives an empty one.
    """
    small_batches(docs.sparkSession)
    rows = docs.select("doc_id", "source", encode(docs, read_vocabulary(path or vocabulary_path()), F.col("text")).alias("ids"))
    return rows.withColumn("n_tokens", F.size("ids").cast("long"))


def encoding_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    docs = text_table(spark, tables_dir, "documents")
    rows = docs.select("doc_id", round_trip(docs, read_vocabulary(vocabulary_path()), F.col("text")).alias("t"))
    return rows.select(
        "doc_id",
        F.size("t.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("t.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("t.decoded", 256).alias("decoded_sha256"),
    )
