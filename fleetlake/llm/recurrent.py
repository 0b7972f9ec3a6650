"""A small bidirectional gated recurrent network for windows of words, in numpy.

Each word enters as the sum of two inputs: a vector of its own, by hash, and the
mean vector of its runs of four characters, so that unseen spellings resemble known
ones. Two gated recurrent layers read a window forward and backward, attention
pools their states, and a logistic unit gives the probability.
"""

from __future__ import annotations

import re

import numpy as np

WORD = re.compile(r"[^\W_]+")
WINDOW = 32
STRIDE = 24
HIDDEN = 12
WIDTH = 8
WORD_ROWS = 1 << 15
GRAM_ROWS = 1 << 14
# Words up to this length are hashed together; longer ones singly.
SHORT_WORD = 24


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def hashed_rows(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word rows, and gram rows with their validity, of words of similar length."""
    marked = np.array([f"<{w}>" for w in words])
    codes = marked.view(np.uint32).reshape(len(words), -1)
    row = np.zeros(len(words), np.uint32)
    for column in codes.T:
        row = np.where(column != 0, row * np.uint32(0x01000193) ^ column, row)
    row ^= row >> np.uint32(15)
    if codes.shape[1] < 4:  # all of one letter
        codes = np.pad(codes, ((0, 0), (0, 4 - codes.shape[1])))
    mixed = np.zeros((len(words), codes.shape[1] - 3), np.uint32)
    for i in range(4):
        mixed = (mixed ^ codes[:, i : i + mixed.shape[1]]) * np.uint32(0x9E3779B1)
        mixed ^= mixed >> np.uint32(15)
    valid = codes[:, 3:] != 0
    valid[:, 0] = True  # a word of one letter has one run
    return row % WORD_ROWS, mixed % GRAM_ROWS, valid


def word_groups(words: list[str]):
    """Positions of words in groups that can be hashed together in bounded memory."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    short = np.flatnonzero(lengths <= SHORT_WORD)
    for at in range(0, len(short), 8192):
        yield short[at : at + 8192]
    for i in np.flatnonzero(lengths > SHORT_WORD):
        yield np.array([i])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def new_network(seed: int) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)

    def drawn(*shape: int, scale: float) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    return {
        "word": drawn(WORD_ROWS, WIDTH, scale=0.02),
        "gram": drawn(GRAM_ROWS, WIDTH, scale=0.02),
        "input": drawn(WIDTH, 6 * HIDDEN, scale=0.3),
        "bias": np.zeros(6 * HIDDEN, np.float32),
        "forward": drawn(HIDDEN, 3 * HIDDEN, scale=0.2),
        "backward": drawn(HIDDEN, 3 * HIDDEN, scale=0.2),
        "attention": drawn(2 * HIDDEN, scale=0.2),
        "output": drawn(2 * HIDDEN, scale=0.3),
        "offset": np.full(1, -2.0, np.float32),
    }


def embed(net: dict[str, np.ndarray], words: list[str]) -> np.ndarray:
    """Input vectors of words."""
    out = np.zeros((len(words), WIDTH), np.float32)
    for group in word_groups(words):
        row, grams, valid = hashed_rows([words[i] for i in group])
        summed = np.einsum("ntw,nt->nw", net["gram"][grams], valid.astype(np.float32))
        out[group] = net["word"][row] + summed / valid.sum(axis=1, keepdims=True)
    return out


def _run(inputs: np.ndarray, mask: np.ndarray, recur: np.ndarray, order: range, keep: list | None) -> np.ndarray:
    """States (time, batch, hidden) of one gated layer; ``keep`` receives what training needs."""
    steps, batch = mask.shape
    h = np.zeros((batch, HIDDEN), np.float32)
    states = np.empty((steps, batch, HIDDEN), np.float32)
    for t in order:
        x = inputs[t]
        gates = sigmoid(x[:, : 2 * HIDDEN] + h @ recur[:, : 2 * HIDDEN])
        update, reset = gates[:, :HIDDEN] * mask[t][:, None], gates[:, HIDDEN:]
        pulled = h @ recur[:, 2 * HIDDEN :]
        candidate = np.tanh(x[:, 2 * HIDDEN :] + reset * pulled)
        if keep is not None:
            keep.append((t, h, gates, update, reset, pulled, candidate))
        h = h + update * (candidate - h)
        states[t] = h
    return states


def _pool(net: dict[str, np.ndarray], states: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
    scores = np.where(mask > 0, states @ net["attention"], -1e9)
    weights = np.exp(scores - scores.max(axis=0)) * mask
    weights /= np.maximum(weights.sum(axis=0), 1e-9)
    pooled = np.einsum("tb,tbh->bh", weights, states)
    return weights, pooled, pooled @ net["output"] + net["offset"][0]


def window_logits(net: dict[str, np.ndarray], projected: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Log-odds of windows, given as rows of ``projected`` (the words' gate inputs); -1 is no word."""
    out = np.empty(len(windows), np.float32)
    for at in range(0, len(windows), 2048):
        rows = windows[at : at + 2048].T
        mask = (rows >= 0).astype(np.float32)
        inputs = projected[np.maximum(rows, 0)]
        ahead = _run(inputs[:, :, : 3 * HIDDEN], mask, net["forward"], range(len(rows)), None)
        back = _run(inputs[:, :, 3 * HIDDEN :], mask, net["backward"], range(len(rows) - 1, -1, -1), None)
        out[at : at + 2048] = _pool(net, np.concatenate([ahead, back], axis=2), mask)[2]
    return out


def project(net: dict[str, np.ndarray], words: list[str]) -> np.ndarray:
    return embed(net, words) @ net["input"] + net["bias"]


def _layer_gradient(net_recur: np.ndarray, kept: list, outer: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Gradients for one layer's inputs and recurrent weights, back through time."""
    grad_in = np.zeros((steps, outer.shape[1], 3 * HIDDEN), np.float32)
    grad_recur = np.zeros_like(net_recur)
    dh = np.zeros(outer.shape[1:], np.float32)
    for t, h, gates, update, reset, pulled, candidate in reversed(kept):
        dh = dh + outer[t]
        d_candidate = dh * update * (1 - candidate**2)
        # A masked step has update 0, and so no gradient.
        d_update = dh * (candidate - h) * update * (1 - gates[:, :HIDDEN])
        d_reset = d_candidate * pulled * reset * (1 - reset)
        d_gates = np.concatenate([d_update, d_reset], axis=1)
        d_pulled = d_candidate * reset
        grad_in[t] = np.concatenate([d_gates, d_candidate], axis=1)
        grad_recur += h.T @ np.concatenate([d_gates, d_pulled], axis=1)
        dh = dh * (1 - update) + d_gates @ net_recur[:, : 2 * HIDDEN].T + d_pulled @ net_recur[:, 2 * HIDDEN :].T
    return grad_in, grad_recur


def gradients(
    net: dict[str, np.ndarray], words: list[str], windows: np.ndarray, labels: np.ndarray
) -> tuple[float, dict[str, np.ndarray]]:
    """Mean log loss of windows (rows of ``words``, -1 for none) and its gradients."""
    vectors = embed(net, words)
    rows = windows.T
    mask = (rows >= 0).astype(np.float32)
    inputs = (vectors @ net["input"] + net["bias"])[np.maximum(rows, 0)]
    kept_ahead: list = []
    kept_back: list = []
    ahead = _run(inputs[:, :, : 3 * HIDDEN], mask, net["forward"], range(len(rows)), kept_ahead)
    back = _run(inputs[:, :, 3 * HIDDEN :], mask, net["backward"], range(len(rows) - 1, -1, -1), kept_back)
    states = np.concatenate([ahead, back], axis=2)
    weights, pooled, logits = _pool(net, states, mask)
    loss = float(np.mean(np.logaddexp(0, logits) - labels * logits))
    d_logit = ((sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    d_pooled = d_logit[:, None] * net["output"]
    d_weight = np.einsum("bh,tbh->tb", d_pooled, states)
    d_score = weights * (d_weight - (weights * d_weight).sum(axis=0))
    d_states = weights[:, :, None] * d_pooled + d_score[:, :, None] * net["attention"]
    in_ahead, g_forward = _layer_gradient(net["forward"], kept_ahead, d_states[:, :, :HIDDEN], len(rows))
    in_back, g_backward = _layer_gradient(net["backward"], kept_back, d_states[:, :, HIDDEN:], len(rows))
    d_inputs = np.concatenate([in_ahead, in_back], axis=2)
    used = rows >= 0
    d_projected = np.zeros((len(words), 6 * HIDDEN), np.float32)
    np.add.at(d_projected, rows[used], d_inputs[used])
    d_vectors = d_projected @ net["input"].T
    g_word, g_gram = np.zeros_like(net["word"]), np.zeros_like(net["gram"])
    for group in word_groups(words):
        row, grams, valid = hashed_rows([words[i] for i in group])
        np.add.at(g_word, row, d_vectors[group])
        share = d_vectors[group] / valid.sum(axis=1, keepdims=True)
        np.add.at(g_gram, grams[valid], np.repeat(share, valid.sum(axis=1), axis=0))
    return loss, {
        "word": g_word,
        "gram": g_gram,
        "input": vectors.T @ d_projected,
        "bias": d_projected.sum(axis=0),
        "forward": g_forward,
        "backward": g_backward,
        "attention": np.einsum("tb,tbh->h", d_score, states),
        "output": pooled.T @ d_logit,
        "offset": d_logit.sum(keepdims=True),
    }


def window_starts(n_words: int) -> range:
    """Starts of overlapping windows that cover ``n_words`` words; one even for none."""
    return range(0, max(1, n_words - (WINDOW - STRIDE)), STRIDE)


def window_rows(rows: np.ndarray) -> np.ndarray:
    """A text's word rows cut into windows, the last one filled up with -1."""
    starts = window_starts(len(rows))
    padded = np.full(starts[-1] + WINDOW, -1, np.int32)
    padded[: len(rows)] = rows
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[:: STRIDE]


class WindowScorer:
    """Scores texts, keeping the gate inputs of words seen before in bounded memory."""

    WORDS_KEPT = 150_000

    def __init__(self, net: dict[str, np.ndarray]):
        self.net = net
        self.clear()

    def clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.projected = np.zeros((1, 6 * HIDDEN), np.float32)  # row 0 is no word

    def learn(self, new: list[str]) -> None:
        self.rows.update(zip(new, range(len(self.projected), len(self.projected) + len(new))))
        self.projected = np.concatenate([self.projected, project(self.net, new)])

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The highest window probability of each text."""
        out = np.empty(len(texts))
        held: list[np.ndarray] = []
        owners: list[int] = []

        def flush() -> None:
            if held:
                logits = window_logits(self.net, self.projected, np.concatenate(held))
                starts = np.cumsum([0, *[len(h) for h in held[:-1]]])
                out[owners] = sigmoid(np.maximum.reduceat(logits, starts).astype(np.float64))
                held.clear()
                owners.clear()

        texts_words = []
        count = 0
        first = 0
        # Texts are taken in groups, so that new words are projected together.
        for i, text in enumerate(texts):
            texts_words.append(words_of(text))
            count += len(texts_words[-1])
            if count < 200_000 and i + 1 < len(texts):
                continue
            new = set().union(*texts_words).difference(self.rows)
            if len(self.rows) + len(new) > self.WORDS_KEPT:
                self.clear()
                new = set().union(*texts_words)
            # A sorted order makes reruns agree to the last bit.
            self.learn(sorted(new))
            for j, words in enumerate(texts_words):
                rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
                held.append(window_rows(rows))
                owners.append(first + j)
            flush()
            texts_words, count, first = [], 0, i + 1
        return out
