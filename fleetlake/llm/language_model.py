"""A word-pair language model of the corpus, and the score of every text under it.

The chance of a word v after u mixes the pair's count with the word's own
share: (c(u, v) + m(u) p(v)) / (c(u) + m(u)), where p(v) = (c(v) + 1) / (N + V + 1).
m(u) grows with the count of u.

The model is never in one place. Texts are cut into words where they lie, and
every pair goes to the task that the hash of one of its words names. That task
counts the training pairs, builds its part of the model as a compact trie, and
scores all pairs it was sent; sums for each text flow back. Every task knows the
counts of the most frequent words. A pair with one rarer word goes to that word's
task, which counts it; a pair of two goes to the second word's, and only for these
are counts of first words sent along. Pairs of very frequent words are dealt out
by both words, so that no task gets a large share.
"""

from __future__ import annotations

import pickle
from array import array
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.elias_fano import PairTrie
from fleetlake.llm.tables import in_fold, small_batches, stored, text_or_empty, text_table

FOLDS, HELD_OUT_FOLD = 7, 2
# So many of the most frequent words have known counts in every task.
FREQUENT_WORDS = 20_000
# A word with a larger share of the corpus has its pairs dealt out by both words.
LARGE_SHARE = 0.001
# Pairs that one task gets on average.
TASK_PAIRS = 1_000_000
# Counts that are packed together on their way to the tasks.
TOLD_ROWS = 500_000
END = b"\n"
RARE_CONTEXT, CONTEXT_SHARE = 5.0, 0.5
CACHED_WORDS = 200_000


def word_hash(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


class WordHashes(dict[bytes, int]):
    """The words met so far, each with its place in ``hashes``."""

    def __init__(self):
        self.hashes = array("Q")

    def __missing__(self, word: bytes) -> int:
        self.hashes.append(word_hash(word))
        place = self[word] = len(self)
        return place

    def shrink(self) -> None:
        """Forget all words if there are too many."""
        if len(self) > CACHED_WORDS:
            self.clear()
            self.hashes = array("Q")


def training_counts(docs: DataFrame) -> DataFrame:
    """(word, count) in the training texts of ``docs``, A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(text.as_py().lower().split())
            if len(counts) > CACHED_WORDS:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    def rows(counts: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "count": pa.array(counts.values(), pa.int64())})

    texts = docs.where(~in_fold("doc_id", FOLDS, HELD_OUT_FOLD)).select(text_or_empty(docs["text"]).cast("binary").alias("text"))
    words = texts.mapInArrow(count, "word binary, count long").select(F.col("word").cast("string").alias("word"), "count")
    return words.groupBy("word").agg(F.sum("count").alias("count"))


class Frequent:
    """Counts of the most frequent words, by hash."""

    def __init__(self, words: dict[bytes, int], total: int):
        hashes = np.array([word_hash(w) for w in words], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], np.fromiter(words.values(), np.float64, len(words))[order]
        self.large = LARGE_SHARE * total
        # Contexts are known by half their hash.
        self.contexts = (self.hashes >> np.uint64(32)).astype(np.uint32)

    @staticmethod
    def _of(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros(len(wanted))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, values[at], 0.0)

    def count(self, hashes: np.ndarray) -> np.ndarray:
        return self._of(self.hashes, self.counts, hashes)

    def context_count(self, contexts: np.ndarray) -> np.ndarray:
        return self._of(self.contexts, self.counts, contexts)


def weight(counts: np.ndarray) -> np.ndarray:
    """m(u) of contexts with these counts."""
    return RARE_CONTEXT + CONTEXT_SHARE * counts


def context_counts(counts: DataFrame) -> DataFrame:
    """(context, count) of all words, by half their hash."""

    def half(words: pd.Series) -> pd.Series:
        return pd.Series([word_hash(w.encode("utf-8", "replace")) >> 32 for w in words], dtype="int64")

    return counts.select(F.pandas_udf(half, "long")("word").alias("context"), "count").groupBy("context").agg(F.sum("count").alias("count"))


def asked_counts(asked: DataFrame, counts: DataFrame) -> DataFrame:
    """Rows (task, told) with the counts of the contexts that each task asks for, many in one row."""
    told = asked.distinct().join(context_counts(counts), "context").select("task", "context", "count")

    def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        task, context, count = (np.concatenate([b[i].to_numpy() for b in batches]) for i in range(3))
        order = np.argsort(task, kind="stable")
        tasks, starts = np.unique(task[order], return_index=True)
        rows = [_packed(contexts=context[mine].astype(np.uint32), counts=_small(count[mine])) for mine in np.split(order, starts[1:])]
        return pa.RecordBatch.from_pydict({"task": tasks, "told": pa.array(rows, pa.binary())})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if len(batch):
                held.append(batch)
                rows += len(batch)
            if rows >= TOLD_ROWS:
                yield joined(held)
                held, rows = [], 0
        if held:
            yield joined(held)

    return told.mapInArrow(pack, "task long, told binary")


def _packed(**arrays: np.ndarray) -> bytes:
    return zstandard.compress(pickle.dumps(arrays, protocol=5), 1)


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    return pickle.loads(zstandard.decompress(data))


def _small(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))


class TextPairs:
    """The word pairs of a batch of texts, and the task that each pair goes to.

    ``common`` marks known second words, ``rare`` pairs of two words that are not known.
    """

    def __init__(self, texts: pd.Series, known: WordHashes, frequent: Frequent, tasks: int):
        known.shrink()
        # One text at a time, so that only one is held as separate words.
        placed = [np.fromiter(map(known.__getitem__, [*t.encode("utf-8", "replace").lower().split(), END]), np.int32) for t in texts]
        self.lengths = np.fromiter(map(len, placed), np.int64, len(placed))
        self.starts = np.cumsum(self.lengths) - self.lengths
        # Words and those before them are places in ``hashes`` and ``counts``.
        self.word = np.concatenate(placed)
        self.before = np.roll(self.word, 1)
        self.before[self.starts] = known[END]
        self.hashes = np.array(known.hashes, np.uint64)
        self.counts = frequent.count(self.hashes)
        is_common = self.counts > 0
        common, common_before = is_common[self.word], is_common[self.before]
        key = self.hashes[np.where(common & ~common_before, self.before, self.word)]
        large = np.flatnonzero(common_before & (self.counts > frequent.large)[self.word])
        key[large] ^= self.hashes[self.before[large]] * np.uint64(0x9E3779B97F4A7C15)
        self.task = (key % np.uint64(tasks)).astype(np.min_scalar_type(tasks))
        self.contexts = (self.hashes >> np.uint64(32)).astype(np.uint32)
        self.common, self.rare = common, ~(common | common_before)


def asked_contexts(docs: DataFrame, frequent: Broadcast, tasks: int) -> DataFrame:
    """(task, context) of the first words whose counts a task can't know by itself."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for frame in frames:
            if len(frame):
                pairs = TextPairs(frame["text"], known, frequent.value, tasks)
                keys = np.unique(pairs.task[pairs.rare].astype(np.int64) << 32 | pairs.contexts[pairs.before[pairs.rare]])
                del pairs
                yield pd.DataFrame({"task": keys >> 32, "context": keys & 0xFFFFFFFF})

    return docs.select(text_or_empty(docs["text"]).alias("text")).mapInPandas(run, "task long, context long")


def pairs_by_task(docs: DataFrame, frequent: Broadcast, tasks: int) -> DataFrame:
    """Rows (task, batch, pairs), and one row (null, batch, documents) for every batch of documents."""

    def cut(frame: pd.DataFrame, known: WordHashes, batch: int) -> pd.DataFrame:
        pairs = TextPairs(frame["text"], known, frequent.value, tasks)
        lengths, word, before, hashes, half = pairs.lengths, pairs.word, pairs.before, pairs.hashes, pairs.contexts
        # Words whose counts are known here need no answer from a task.
        base = np.add.reduceat(np.log10(pairs.counts + 1)[word], pairs.starts)
        seen = np.add.reduceat(pairs.common.astype(np.int64), pairs.starts)
        owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        training = ~frame["held_out"].to_numpy(bool)
        order = np.argsort(pairs.task, kind="stable").astype(np.int32)
        cuts = np.r_[0, np.cumsum(np.bincount(pairs.task, minlength=tasks))]
        del pairs
        rows = []
        for i in np.flatnonzero(np.diff(cuts)).tolist():
            mine = order[cuts[i] : cuts[i + 1]]
            words, place = np.unique(word[mine], return_inverse=True)
            contexts, ahead = np.unique(before[mine], return_inverse=True)
            texts_held, counts = np.unique(owner[mine], return_counts=True)
            rows.append((i, _packed(words=hashes[words], word=_small(place), contexts=half[contexts], context=_small(ahead),
                                    texts=_small(texts_held), counts=_small(counts), training=training[texts_held])))
        ids = frame["doc_id"].astype("Int64")
        head = _packed(ids=ids.fillna(0).to_numpy(np.int64), missing=ids.isna().to_numpy(bool), training=training,
                       lengths=lengths, base=base, known=seen)
        return pd.DataFrame({"task": [None, *(r[0] for r in rows)], "batch": batch, "data": [head, *(r[1] for r in rows)]}).astype({"task": "Int64"})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        part = TaskContext.get().partitionId() << 32
        for number, frame in enumerate(frames):
            if len(frame):
                yield cut(frame, known, part + number)

    rows = docs.select("doc_id", text_or_empty(docs["text"]).alias("text"), in_fold(docs["doc_id"], FOLDS, HELD_OUT_FOLD).alias("held_out"))
    return rows.mapInPandas(run, "task long, batch long, data binary")


class TaskPairs:
    """The pairs of several batches, each different one once.

    ``pairs`` are sorted and join a word's place in ``words`` with the context.
    """

    def __init__(self, batches: list[dict[str, np.ndarray]]):
        self.texts = [b["texts"] for b in batches]
        self.words, place = np.unique(np.concatenate([b["words"] for b in batches]), return_inverse=True)
        places = np.split(place.astype(np.uint64) << np.uint64(32), np.cumsum([len(b["words"]) for b in batches])[:-1])
        keys = np.concatenate([p[b["word"]] | b["contexts"][b["context"]] for p, b in zip(places, batches)])
        self.pairs, back = np.unique(keys, return_inverse=True)
        self.back = back.astype(np.int32)
        lengths = np.concatenate([b["counts"] for b in batches]).astype(np.int64)
        self.starts = np.cumsum(lengths) - lengths
        training = np.repeat(np.concatenate([b["training"] for b in batches]), lengths)
        self.counts = np.bincount(self.back[training], minlength=len(self.pairs))

    def word_and_context(self) -> tuple[np.ndarray, np.ndarray]:
        return (self.pairs >> np.uint64(32)).astype(np.int64), self.pairs.astype(np.uint32)


def task_pairs(batches: list[bytes]) -> Iterator[TaskPairs]:
    """The packed batches of a task, joined up to about ``TASK_PAIRS`` pairs."""
    held, size = [], 0
    for data in batches:
        held.append(_unpacked(data))
        size += len(held[-1]["word"])
        if size >= TASK_PAIRS:
            yield TaskPairs(held)
            held, size = [], 0
    if held:
        yield TaskPairs(held)


class ModelPart:
    """The counts and the trie of the pairs that one task holds.

    ``contexts`` and ``context_counts`` have the counts that the task asked for;
    those of its own words it finds itself.
    """

    def __init__(
        self, held: list[TaskPairs], frequent: Frequent, contexts: np.ndarray, context_counts: np.ndarray, total: int, distinct: int
    ):
        self.frequent = frequent
        order = np.argsort(contexts)
        self.contexts, self.context_counts = contexts[order].astype(np.uint32), context_counts[order].astype(np.float64)
        found = []
        for part in held:
            seen = part.counts > 0
            place, context = part.word_and_context()
            found.append((part.words[place[seen]], context[seen], part.counts[seen]))
        word, context, counts = found[0] if len(found) == 1 else self._added(found)
        self.words, place = np.unique(word, return_inverse=True)
        known = frequent.count(self.words)
        self.counts = np.where(known > 0, known, np.bincount(place, weights=counts, minlength=len(self.words)))
        self.norm = total + distinct + 1.0
        share = (self.counts + 1) / self.norm
        self.trie = PairTrie(self.words, place, context, np.log10(counts + self.weight(context) * share[place]))

    def weight(self, contexts: np.ndarray) -> np.ndarray:
        """m(u) of contexts."""
        found = self.frequent.context_count(contexts)
        own = (self.words >> np.uint64(32)).astype(np.uint32)
        for keys, counts in ((self.contexts, self.context_counts), (own, self.counts)):
            left = np.flatnonzero(found == 0)
            found[left] = Frequent._of(keys, counts, contexts[left])
        return weight(found)

    @staticmethod
    def _added(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        word, context, counts = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort([context, word])
        word, context = word[order], context[order]
        first = np.flatnonzero(np.r_[len(word) > 0, (word[1:] != word[:-1]) | (context[1:] != context[:-1])][: len(word)])
        return word[first], context[first], np.add.reduceat(counts[order], first) if len(first) else np.zeros(0)

    def sums(self, held: TaskPairs) -> list[bytes]:
        """For each text of each batch: the model score of the pairs held here, base score and known words of the rarer words."""
        place = self.trie.words.find(held.words)
        frequent = self.frequent.count(held.words)
        count = np.maximum(frequent, np.where(place >= 0, self.counts[place] if len(self.counts) else 0, 0))
        word, context = held.word_and_context()
        value = self.trie.lookup(place[word], context)
        unseen = np.flatnonzero(np.isnan(value))
        value[unseen] = np.log10(self.weight(context[unseen]) * (count[word[unseen]] + 1) / self.norm)
        # Every word is a context once, so its own divisor is paid here.
        value -= np.log10(count + weight(count))[word]
        rarer = np.where(frequent > 0, 0, count)
        of_pairs = {"score": value, "base": np.log10(rarer + 1)[word], "known": (rarer > 0).astype(np.int64)[word]}
        cuts = np.cumsum(list(map(len, held.texts)))[:-1]
        sums = {k: np.split(np.add.reduceat(values[held.back], held.starts), cuts) for k, values in of_pairs.items()}
        return [
            _packed(texts=texts, score=score, base=base, known=_small(known))
            for texts, score, base, known in zip(held.texts, sums["score"], sums["base"], sums["known"])
        ]


def scored(docs: DataFrame) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text) under the model learned from its training fold.

    A text is its words and one end. Null texts are empty, rows without a
    doc_id belong to the training fold, and each repeated row counts and is
    scored. Without any training text, N and V are 0.
    """
    spark = docs.sparkSession
    small_batches(spark)
    counts = stored(training_counts(docs), "word_counts")
    ends = docs.where(~in_fold("doc_id", FOLDS, HELD_OUT_FOLD)).count()
    words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, distinct = words + ends, distinct + (ends > 0)
    top = counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS).collect()
    known = {r["word"].encode("utf-8"): r["count"] for r in top} | ({END: ends} if ends else {})
    frequent = spark.sparkContext.broadcast(Frequent(known, total))
    tasks = max(12, -(-total // TASK_PAIRS))

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # All pairs of a task arrive together: they are counted first and scored then.
        by_task: dict[int, list[tuple[int, bytes]]] = {}
        told: dict[int, list[dict[str, np.ndarray]]] = {}
        for frame in frames:
            for task, batch, data, counted in zip(frame["task"], frame["batch"], frame["data"], frame["told"]):
                if counted is not None:
                    told.setdefault(int(task), []).append(_unpacked(counted))
                elif pd.isna(task):
                    yield pd.DataFrame({"batch": [batch], "head": [True], "data": [data]})
                else:
                    by_task.setdefault(int(task), []).append((batch, data))
        for task, held in by_task.items():
            known = told.pop(task, [])
            context = np.concatenate([np.zeros(0, np.uint32), *(k["contexts"] for k in known)])
            count = np.concatenate([np.zeros(0, np.int64), *(k["counts"] for k in known)])
            pairs = list(task_pairs([data for _, data in held]))
            part = ModelPart(pairs, frequent.value, context, count, total, distinct)
            batches = iter([batch for batch, _ in held])
            for some in pairs:
                sums = part.sums(some)
                yield pd.DataFrame({"batch": list(islice(batches, len(sums))), "head": False, "data": sums})

    def collected(batch: pd.DataFrame) -> pd.DataFrame:
        head = _unpacked(batch["data"][batch["head"]].iloc[0])
        sums = {"score": np.zeros(len(head["ids"])), "base": head["base"].copy(), "known": head["known"].astype(np.float64)}
        for data in batch["data"][~batch["head"]]:
            part = _unpacked(data)
            for k, values in sums.items():
                values[part["texts"]] += part[k]
        return pd.DataFrame(
            {
                "doc_id": pd.Series(head["ids"]).astype("Int64").mask(head["missing"]),
                "held_out": ~head["training"],
                "n_tokens": head["lengths"],
                "n_known": sums["known"].astype(np.int64),
                "train_tokens": total,
                "base_score": sums["base"] - head["lengths"] * np.log10(total + distinct + 1),
                "score": sums["score"],
            }
        )

    # Documents' own rows go anywhere; those of a task go to one partition.
    key = F.coalesce("task", F.col("batch"))
    # Cutting the texts twice costs less than keeping all pairs until the counts are there.
    told = asked_counts(asked_contexts(docs, frequent, tasks), counts)
    sent = pairs_by_task(docs, frequent, tasks).unionByName(told, allowMissingColumns=True)
    return (
        sent.repartition(tasks, key)
        .mapInPandas(score, "batch long, head boolean, data binary")
        .groupBy("batch")
        .applyInPandas(collected, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under the corpus's language model, beside that of its words alone."""
    return scored(text_table(spark, tables_dir, "documents"))
