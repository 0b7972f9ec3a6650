"""Byte-pair encoding of words by a vocabulary's merges, and the splitting of texts into words."""

from __future__ import annotations

import json
import re
import unicodedata
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush

import numpy as np
import regex
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the letters
    from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


@dataclass
class Vocabulary:
    """What a tokenizer file says of a lower-casing vocabulary with word ends."""

    ids: dict[str, int]
    merges: list[tuple[str, str]]
    special: dict[str, int]
    suffix: str
    pattern: str
    normalizer: Normalizer
    splitter: PreTokenizer
    tokens: list[str] = field(init=False)

    def __post_init__(self) -> None:
        known = {**self.ids, **self.special}
        self.tokens = [""] * (max(known.values(), default=-1) + 1)
        for token, i in known.items():
            self.tokens[i] = token


def read_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model = spec["model"]
    split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    library = Tokenizer.from_file(path)
    return Vocabulary(
        ids=model["vocab"],
        merges=[tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]],
        special={t["content"]: t["id"] for t in spec["added_tokens"]},
        suffix=model["end_of_word_suffix"] or "",
        pattern=split["pattern"]["Regex"],
        normalizer=library.normalizer,
        splitter=library.pre_tokenizer,
    )


# Where a text has only these characters (ASCII, Latin letters, common punctuation),
# the standard module cuts it at the same places as the file's pattern, and faster.
UNCOMMON = re.compile(r"[^\t-\r\x20-\x7E\u00C0-\u024F\u2010-\u2027]")
PROPERTIES = {r"[\p{L}]+": r"[^\W\d_]+", r"[\p{N}]": r"\d", r"[^\s\p{L}\p{N}]+": r"(?:[^\s\w]|_)+"}


def common_pattern(pattern: str) -> str | None:
    """The pattern without character properties, or None if it has others than expected."""
    parts = [PROPERTIES.get(p, p) for p in pattern.split("|")]
    return None if any("\\p" in p for p in parts) else "|".join(parts)


class Splitter:
    """Cuts a text into normalised words and special tokens.

    Texts with uncommon characters go through the tokenizers library's own
    normalizer and splitter, since letters and cases depend on its Unicode version.
    """

    def __init__(self, vocabulary: Vocabulary):
        common = common_pattern(vocabulary.pattern)
        self.common_words = re.compile(common).findall if common else None
        self.normalizer, self.splitter = vocabulary.normalizer, vocabulary.splitter
        self.bytes = {ord(letter): b for b, letter in enumerate(byte_letters())}
        names = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def __call__(self, text: str | None) -> list[str]:
        """Words in order. A special token is one item, marked by a leading line feed, which no word holds."""
        parts = self.special.split(text or "") if self.special else [text or ""]
        if len(parts) == 1:
            return self.plain(parts[0])
        return [w for i, part in enumerate(parts) for w in (["\n" + part] if i % 2 else self.plain(part))]

    def plain(self, text: str) -> list[str]:
        if self.common_words and not UNCOMMON.search(text):
            return self.common_words(unicodedata.normalize("NFC", text).lower())
        pieces = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
        return [bytes(map(self.bytes.get, map(ord, piece))).decode("utf-8") for piece, _ in pieces]


# Words of up to so many bytes are merged by scanning.
SCANNED = 128
# Shorter ones are merged side by side, so many at a time.
TOGETHER, CHUNK = 32, 4096


class Merger:
    """Encodes single words exactly, by applying merges in order of rank."""

    def __init__(self, vocabulary: Vocabulary):
        ids = vocabulary.ids
        self.special = {"\n" + k: v for k, v in vocabulary.special.items()}
        letters = byte_letters()
        self.inner = [ids[c] for c in letters]
        self.last = [ids[c + vocabulary.suffix] for c in letters]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(vocabulary.merges)}
        self.merged = [ids[a + b] for a, b in vocabulary.merges]
        # The same as arrays: pairs in order, with a last one that no word has, and their ranks.
        pairs = np.array([a << 32 | b for a, b in self.ranks] + [1 << 62], np.int64)
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        self.results = np.array([*self.merged, -1], np.int32)
        self.first, self.final = np.array(self.inner, np.int32), np.array(self.last, np.int32)

    def __call__(self, word: str) -> list[int]:
        if word in self.special:
            return [self.special[word]]
        data = word.encode("utf-8")
        tokens = [self.inner[b] for b in data[:-1]] + [self.last[data[-1]]]
        return self.by_scan(tokens) if len(tokens) <= SCANNED else self.by_queue(tokens)

    def many(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all words one after another, with each word's start and number of ids."""
        data = [w.encode("utf-8") for w in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        together = np.array([n <= TOGETHER and w not in self.special for w, n in zip(words, sizes)], bool)
        counts, parts, order = np.zeros(len(words), np.int64), [], []
        rows = np.flatnonzero(together)
        rows = rows[np.argsort(sizes[rows], kind="stable")]
        for chunk in np.split(rows, range(CHUNK, len(rows), CHUNK)):
            if len(chunk):
                tokens = self.merge_chunk([data[i] for i in chunk], sizes[chunk])
                counts[chunk] = (tokens >= 0).sum(1)
                parts.append(tokens[tokens >= 0])
                order.append(chunk)
        for i in np.flatnonzero(~together):
            ids = self(words[i])
            counts[i] = len(ids)
            parts.append(np.asarray(ids, np.int32))
            order.append([i])
        starts = np.zeros(len(words), np.int64)
        if order:
            placed = np.concatenate(order).astype(np.int64)
            starts[placed] = np.cumsum(counts[placed]) - counts[placed]
        return np.concatenate([np.zeros(0, np.int32), *parts]), starts, counts

    def merge_chunk(self, data: list[bytes], sizes: np.ndarray) -> np.ndarray:
        """Merge words of similar length side by side; one row of ids each, filled up with -1."""
        width, none = int(sizes[-1]), len(self.merged)
        letters = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in data), np.uint8).reshape(len(data), width)
        place = np.arange(width)
        tokens = np.where(place < sizes[:, None], self.first[letters], -1)
        tokens[np.arange(len(data)), sizes - 1] = self.final[letters[np.arange(len(data)), sizes - 1]]
        ranks = np.full((len(data), width), none, np.int32)
        ranks[:, :-1] = self.rank(tokens[:, :-1], tokens[:, 1:])
        going = np.arange(len(data))
        while len(going):
            now = ranks[going]
            at = now.argmin(1)
            best = now[np.arange(len(going)), at]
            going, at, best = going[best < none], at[best < none], best[best < none]
            if not len(going):
                break
            after = np.minimum(place + (place > at[:, None]), width - 1)  # closes the gap the merge leaves
            moved = np.take_along_axis(tokens[going], after, 1)
            moved[:, -1] = -1
            row = np.arange(len(going))
            moved[row, at] = self.results[best]
            tokens[going] = moved
            kept = np.take_along_axis(ranks[going], after, 1)
            kept[:, -1] = none
            kept[row, at] = self.rank(moved[row, at], moved[row, np.minimum(at + 1, width - 1)])
            left = np.flatnonzero(at > 0)
            kept[left, at[left] - 1] = self.rank(moved[left, at[left] - 1], moved[left, at[left]])
            ranks[going] = kept
        return tokens

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; the number of merges where there is none."""
        key = a.astype(np.int64) << 32 | b
        at = np.searchsorted(self.pairs, key)
        at = np.minimum(at, len(self.pairs) - 1)
        return np.where((self.pairs[at] == key) & (b >= 0), self.by_pair[at], len(self.merged))

    def by_scan(self, tokens: list[int]) -> list[int]:
        """Merge the first pair of lowest rank until none is left."""
        rank_of, none = self.ranks.get, len(self.merged)
        ranks = [rank_of(p, none) for p in zip(tokens, tokens[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            tokens[i : i + 2] = [self.merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank_of((tokens[i - 1], tokens[i]), none)
            if i < len(ranks):
                ranks[i] = rank_of((tokens[i], tokens[i + 1]), none)
        return tokens

    def by_queue(self, tokens: list[int]) -> list[int]:
        """The same for long runs of characters, in time that hardly outgrows their length."""
        ranks = self.ranks
        n = len(tokens)
        after, ahead = list(range(1, n + 1)), list(range(-1, n - 1))
        # Entries: rank, place, and the pair as it was when queued.
        queue = [(ranks[p], i, *p) for i, p in enumerate(zip(tokens, tokens[1:])) if p in ranks]
        heapify(queue)
        while queue:
            rank, i, a, b = heappop(queue)
            j = after[i]
            if tokens[i] != a or j >= n or tokens[j] != b:
                continue
            tokens[i], tokens[j] = self.merged[rank], -1
            after[i] = after[j]
            if after[i] < n:
                ahead[after[i]] = i
            for left, right in ((ahead[i], i), (i, after[i])):
                if left >= 0 and right < n and (pair := (tokens[left], tokens[right])) in ranks:
                    heappush(queue, (ranks[pair], left, *pair))
        return [t for t in tokens if t >= 0]
