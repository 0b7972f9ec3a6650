"""Toxicity of documents, learned from labelled ones.

The classifier is trained on the driver from a bounded sample of labelled rows
and scores every whole text on the executors: a text's score is the highest of
its overlapping windows, so one hostile passage in a long text counts fully.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.recurrent import (
    WINDOW,
    WindowScorer,
    gradients,
    hashed_rows,
    new_network,
    project,
    window_logits,
    window_rows,
    word_groups,
    words_of,
)
from fleetlake.llm.tables import in_fold, text_table

# At most so many labelled documents of each class are used for training.
SAMPLE_PER_CLASS = 1000
FOLDS, HELD_OUT_FOLD = 5, 0
# A word's log-odds count from so many texts on.
COMMON_WORD = 4
ROUNDS = 2
STEPS_PER_ROUND = 150
BATCH = 128
RATE = 0.01
# Vectors of words and character runs learn slowly, so that rare words are not memorised.
TABLE_RATE = 0.001


def _windows_of(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, all windows as rows of them, and the text each window is from."""
    rows: dict[str, int] = {}
    windows, owner = [], []
    for i, text in enumerate(texts):
        words = words_of(text)
        windows.append(window_rows(np.array([rows.setdefault(w, len(rows)) for w in words], np.int32)))
        owner.append(np.full(len(windows[-1]), i, np.int32))
    return list(rows), np.concatenate(windows), np.concatenate(owner)


def _log_odds(features: np.ndarray, owner: np.ndarray, labels: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Smoothed log-odds of the label for texts that hold each of ``n`` features, and which are rare.

    ``features`` and ``owner`` name a feature and the text that holds it. Rare
    ones have log-odds 0: those would give away the texts they are from.
    """
    held = np.unique(features.astype(np.int64) * len(labels) + owner)
    feature, text = np.divmod(held, len(labels))
    texts = np.bincount(feature, minlength=n)
    toxic = np.bincount(feature, weights=labels[text], minlength=n)
    share = labels.mean()
    rate = (toxic + 4 * share) / (texts + 4)
    odds = np.log(rate / (1 - rate)) - np.log(share / (1 - share))
    rare = texts < COMMON_WORD
    return np.where(rare, 0.0, np.clip(odds, -4, 4)), rare


def _informed(net: dict[str, np.ndarray], words: list[str], held: np.ndarray, owner: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start the tables of words and character runs from their log-odds.

    Returns the log-odds of each word and of its spelling, and which words are rare.
    """
    odds, rare = _log_odds(held, owner, labels, len(words))
    spelled = [hashed_rows([words[i] for i in group]) for group in word_groups(words)]
    groups = list(word_groups(words))
    pairs = np.unique(held.astype(np.int64) * len(labels) + owner)
    word, text = np.divmod(pairs, len(labels))
    where = np.searchsorted(word, np.arange(len(words) + 1))
    counts = np.diff(where)
    features, owners = [], []
    for group, (_, grams, valid) in zip(groups, spelled):
        # Every text of a word holds all of the word's runs.
        texts = np.concatenate([text[where[i] : where[i + 1]] for i in group])
        rows = np.repeat(np.arange(len(group)), counts[group])
        inside = valid[rows]
        features.append(grams[rows][inside].astype(np.int32))
        owners.append(np.repeat(texts.astype(np.int32), inside.sum(axis=1)))
    gram_odds, _ = _log_odds(np.concatenate(features), np.concatenate(owners), labels, len(net["gram"]))
    del features, owners
    net["gram"][:, 1] += gram_odds
    for group, (row, grams, valid) in zip(groups, spelled):
        net["word"][row, 0] = odds[group]
        odds[group] += np.where(valid, gram_odds[grams], 0).sum(axis=1) / valid.sum(axis=1)
    return odds, rare


def train(texts: list[str], labels: np.ndarray, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the network to labels of whole texts.

    Only the text's label is known, not the passage that earned it, so each
    round trains on every text's highest-scoring window as the network (at
    first: the words' log-odds) sees it, beside random ones of clean texts.
    Without texts of both classes the network scores every text alike: 0 for
    no toxic ones, 1 for no clean ones.
    """
    net = new_network(seed)
    if len(set(labels.tolist())) < 2:
        net["output"][:] = 0
        net["offset"][:] = 30 if len(labels) and labels[0] else -30
        return net
    rng = np.random.default_rng(seed)
    words, windows, owner = _windows_of(texts)
    inside = windows >= 0
    odds, rare = _informed(net, words, windows[inside], np.repeat(owner, inside.sum(axis=1)), labels)
    rare_words = np.flatnonzero(rare)
    starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
    scores = np.where(windows >= 0, odds[windows], -np.inf).max(axis=1)
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.items()}
    step = 0
    for i in range(ROUNDS):
        if i:
            scores = window_logits(net, project(net, words), windows)
        order = np.lexsort([-scores, owner])
        hardest = order[starts]
        toxic, clean = hardest[labels[owner[hardest]] == 1], hardest[labels[owner[hardest]] == 0]
        others = np.flatnonzero(labels[owner] == 0)
        for _ in range(STEPS_PER_ROUND):
            chosen = np.concatenate(
                [rng.choice(toxic, BATCH // 2), rng.choice(clean, BATCH // 4), rng.choice(others, BATCH // 4)]
            )
            # A window without words is clean.
            batch = np.concatenate([windows[chosen], np.full((1, WINDOW), -1)])
            # Rare words trade places, so that no text is recognised by its own.
            swapped = (batch >= 0) & rare[batch]
            batch[swapped] = rng.choice(rare_words, swapped.sum()) if len(rare_words) else batch[swapped]
            target = np.append(labels[owner[chosen]], 0).astype(np.float32)
            used, local = np.unique(batch, return_inverse=True)
            local = local.reshape(batch.shape) - 1  # row 0 is the -1 of no word
            _, grads = gradients(net, [words[w] for w in used[1:]], local, target)
            step += 1
            for k, g in grads.items():
                first, second = moment[k]
                first += 0.1 * (g - first)
                second += 0.01 * (g * g - second)
                scale = (TABLE_RATE if k in ("word", "gram") else RATE) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                net[k] -= scale * first / (np.sqrt(second) + 1e-6)
    return net


def training_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> pd.DataFrame:
    """Texts and labels of up to ``per_class`` documents of each class outside the held-out fold.

    Documents are chosen by a hash of their id. Several labels of one document
    count as toxic if any is; null labels and ids are left out.
    """
    known = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold("doc_id", FOLDS, HELD_OUT_FOLD))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = known.where("toxic = 1").orderBy(*order).limit(per_class).unionByName(
        known.where("toxic = 0").orderBy(*order).limit(per_class)
    )
    texts = docs.where("text is not null").select("doc_id", "text").join(chosen, "doc_id")
    return texts.groupBy("doc_id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).toPandas().sort_values("doc_id")


def fit(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> dict[str, np.ndarray]:
    sample = training_sample(docs, labels, per_class)
    return train(sample["text"].tolist(), sample["toxic"].to_numpy(np.int64))


def toxicity(spark: SparkSession, net: dict[str, np.ndarray], text: Column) -> Column:
    """Score from 0 to 1 of a text column; null and empty texts score as a window without words."""
    shared = spark.sparkContext.broadcast(net)
    scorer: list[WindowScorer] = []

    def series(texts: pd.Series) -> pd.Series:
        if not scorer:
            scorer.append(WindowScorer(shared.value))
        return pd.Series(scorer[0].scores(texts.tolist()))

    return F.pandas_udf(series, "double")(text)


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The rows of ``docs`` that score under one half, with their columns as they are."""
    net = fit(text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "labels"))
    return docs.where(toxicity(spark, net, F.col("text")) < 0.5)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, and whether its id lies in the held-out fold."""
    docs = text_table(spark, tables_dir, "documents")
    net = fit(docs, text_table(spark, tables_dir, "labels"))
    scored = docs.select(
        "doc_id",
        in_fold("doc_id", FOLDS, HELD_OUT_FOLD).alias("held_out"),
        toxicity(spark, net, F.col("text")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
