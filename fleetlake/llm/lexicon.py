"""A minimal acyclic automaton that maps words to their token ids.

Words share prefixes and suffixes. Each arc carries the number of words that
sort before those behind it, so the sum along a path is the word's number, and
with it the place of its ids. All arrays lie one after another in one file that
is memory-mapped: workers on a machine share its pages.
"""

from __future__ import annotations

import numpy as np

# Longer words are not worth a path of their own.
LONGEST = 32


def compile_lexicon(words: dict[bytes, list[int]]) -> np.ndarray:
    """The automaton and outputs of ``words`` as one array of 32-bit numbers.

    Built from the sorted words, keeping one state for every distinct set of
    endings.
    """
    registry: dict[tuple, int] = {}
    states: list[tuple] = []  # (final, ((label, target), ...))

    def register(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in registry:
            registry[key] = len(states)
            states.append(key)
        return registry[key]

    path: list[list] = [[False, []]]  # the open states along the latest word
    latest = b""
    ordered = sorted(w for w in words if 0 < len(w) <= LONGEST and 0 not in w)
    for word in ordered:
        shared = next((i for i, (a, b) in enumerate(zip(latest, word)) if a != b), min(len(latest), len(word)))
        while len(path) > shared + 1:
            done = path.pop()
            path[-1][1].append((latest[len(path) - 1], register(done)))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] = True
        latest = word
    while len(path) > 1:
        done = path.pop()
        path[-1][1].append((latest[len(path) - 1], register(done)))
    root = register(path[0])
    behind = [0] * len(states)  # words that end at or behind a state
    keys, targets, before = [], [], []
    for s, (final, arcs) in enumerate(states):  # targets come before the states that lead to them
        count = int(final)
        for label, target in arcs:
            keys.append(s << 8 | label)
            targets.append(target)
            before.append(count)
            count += behind[target]
        behind[s] = count
    outputs = [words[w] for w in ordered]
    parts = [
        keys,
        targets,
        before,
        [int(final) for final, _ in states],
        np.cumsum([0, *map(len, outputs)]),
        [i for ids in outputs for i in ids],
    ]
    arrays = [np.asarray(p, np.int32) for p in parts]
    return np.concatenate([np.array([root, *map(len, arrays)], np.int32), *arrays])


class Lexicon:
    """Looks words up in a compiled array, usually a memory-mapped one."""

    def __init__(self, data: np.ndarray):
        self.root = int(data[0])
        ends = 7 + np.cumsum(data[1:7].astype(np.int64))
        parts = np.split(data[: ends[-1]], np.concatenate([[7], ends[:-1]]))[1:]
        self.keys, self.targets, self.before, self.final, self.starts, self.ids = parts

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """Each word's number, or -1 for one that is not in the lexicon."""
        out = np.full(len(words), -1, np.int64)
        fit = np.array([i for i, w in enumerate(words) if 0 < len(w) <= LONGEST and 0 not in w], np.int64)
        if not len(fit) or not len(self.keys):
            return out
        letters = np.array([words[i] for i in fit]).view(np.uint8).reshape(len(fit), -1)
        state = np.full(len(fit), self.root, np.int64)
        number = np.zeros(len(fit), np.int64)
        for column in letters.T:
            going = np.flatnonzero((column != 0) & (state >= 0))
            key = (state[going] << 8 | column[going]).astype(np.int32)
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[arc] == key
            number[going] += self.before[arc]
            state[going] = np.where(known, self.targets[arc], -1)
        found = (state >= 0) & (self.final[np.maximum(state, 0)] == 1)
        out[fit[found]] = number[found]
        return out

    def outputs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the numbered words one after another, with each word's start and number of ids."""
        counts = (self.starts[numbers + 1] - self.starts[numbers]).astype(np.int64)
        starts = np.cumsum(counts) - counts
        places = np.repeat(self.starts[numbers] - starts, counts) + np.arange(counts.sum())
        return self.ids[places], starts, counts
