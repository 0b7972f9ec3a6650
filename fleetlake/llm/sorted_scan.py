"""One scan of a sorted word list that finds all pairs within one edit.

Words with a common prefix lie side by side, so a row of the edit matrix is
computed once for all of them: the common prefixes of adjacent words say how
far each row is shared. Only three cells of a row can stay within one edit.
Where all three exceed it, every word with that prefix is skipped. The scan
goes letter by letter over all words and queries at once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Queries are taken in blocks, which bounds the rows held at a time.
QUERIES = 20_000
FAR = 2


class SortedList:
    """Words sorted within their groups, with the ranges that share each prefix length."""

    def __init__(self, groups: np.ndarray, words: list[str]):
        self.groups = groups
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths) - self.lengths
        # One letter past the end, for reading behind the last word.
        self.letters = np.append(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), 0)
        change = np.append(True, groups[1:] != groups[:-1])
        self.levels = [np.flatnonzero(change)]  # first words of the ranges that share 0, 1, ... letters
        self.ends = [np.append(self.levels[0][1:], len(words))]
        longer, shared = np.arange(len(words)), ~change  # whether a word agrees with the one before it so far
        for depth in range(int(self.lengths.max(initial=0))):
            going = self.lengths[longer] > depth
            longer, shared = longer[going], shared[going]
            letter = self.letters[self.starts[longer] + depth]
            shared[1:] &= (letter[1:] == letter[:-1]) & (longer[1:] == longer[:-1] + 1)
            shared[0] = False
            first = np.flatnonzero(~shared)
            self.levels.append(longer[first])
            self.ends.append(longer[np.append(first[1:], len(longer)) - 1] + 1)

    def letter(self, words: np.ndarray, place: int) -> np.ndarray:
        """The letters at one place; 0 before or behind a word."""
        inside = (place >= 0) & (place < self.lengths[words])
        return np.where(inside, self.letters[np.where(inside, self.starts[words] + place, -1)], 0)

    def pairs(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, word, letters they begin with in common) for all pairs of one edit within a group."""
        found = []
        node = np.searchsorted(self.levels[0], queries, side="right") - 1
        # Cells of the row at depth d: the query's first d - 1, d and d + 1 letters.
        cells = np.tile(np.array([[FAR], [0], [1]], np.int8), len(queries))
        common = np.zeros(len(queries), np.int32)
        for depth in range(len(self.levels) - 1):
            low = np.searchsorted(self.levels[depth + 1], self.levels[depth][node])
            high = np.searchsorted(self.levels[depth + 1], self.ends[depth][node])
            times = high - low
            row = np.repeat(np.arange(len(queries)), times)
            if not len(row):
                break
            node = np.repeat(low - (np.cumsum(times) - times), times) + np.arange(len(row))
            queries, common = queries[row], common[row]
            before, same, behind = cells[:, row]
            word = self.levels[depth + 1][node]
            letter = self.letters[self.starts[word] + depth]
            a = np.minimum(before + (self.letter(queries, depth - 1) != letter), same + 1)
            hit = self.letter(queries, depth) == letter
            b = np.minimum(np.minimum(same + ~hit, behind + 1), a + 1)
            c = np.minimum(behind + (self.letter(queries, depth + 1) != letter), b + 1)
            common = np.where(hit & (common == depth), depth + 1, common)
            cells = np.stack([a, b, c]).astype(np.int8)
            # The range's first word may end here; its length says which cell holds the distance.
            past = self.lengths[queries] - depth - 1
            ended = (self.lengths[word] == depth + 1) & (abs(past) <= 1)
            distance = cells[np.clip(past + 1, 0, 2), np.arange(len(past))]
            hits = ended & (distance == 1)
            found.append((queries[hits], word[hits], common[hits]))
            near = (cells < FAR).any(0)
            queries, node, common, cells = queries[near], node[near], common[near], cells[:, near]
        if not found:
            return queries[:0], queries[:0], common[:0]
        return tuple(np.concatenate(parts) for parts in zip(*found))


def near_words(rows: pd.DataFrame) -> pd.DataFrame:
    """Near words within each group of ``rows``, as (word, n_near, form, form_n).

    ``form`` is the near word of largest count, the smallest of them on a tie.
    """
    key = ["base", "head", "tail", "fixed"]
    rows = rows.reset_index(drop=True)
    group = rows.groupby(key, sort=False).ngroup().to_numpy()
    company = np.bincount(group)[group] > 1
    rows, group = rows[company], group[company]
    words = rows["word"].to_numpy(object)
    if not len(words):
        return pd.DataFrame({"word": [], "n_near": [], "form": [], "form_n": []}).astype({"n_near": "int64", "form_n": "int64"})
    listed = SortedList(group, words.tolist())
    n, base, below = (rows[c].to_numpy() for c in ("n", "base", "below"))
    parts = []
    for at in range(0, len(words), QUERIES):
        query, word, common = listed.pairs(np.arange(at, min(at + QUERIES, len(words))))
        counted = (np.minimum(listed.lengths[query], listed.lengths[word]) == base[query]) & (common < below[query])
        query, word = query[counted], word[counted]
        parts.append(pd.DataFrame({"word": words[query], "form": words[word], "form_n": n[word]}))
    pairs = pd.concat(parts, ignore_index=True)
    pairs = pairs.sort_values(["word", "form_n", "form"], ascending=[True, False, True])
    pairs["n_near"] = pairs.groupby("word")["form"].transform("size")
    return pairs.drop_duplicates("word")[["word", "n_near", "form", "form_n"]]
