"""Fingerprints of texts whose likeness follows edit distance.

A text is read by a random walk: at every step the current character is
written down, and a random bit for the step and character says whether to move
on. All texts share the bits, so after an edit two walks soon fall into step
again, and the edit distance of the texts shows in how many steps differ. The
fingerprint keeps every 2**level-th step, with the level set by the length.
"""

from __future__ import annotations

from functools import cache
from math import ceil, log

import numpy as np

# A text has at least so many samples where it is long enough, and about twice as many at most.
SAMPLES = 64
SEED = 7
BLOCK = 4096
# Share of pairs just alike enough that no band brings together.
MISSED = 0.01
# Unlike texts agree on about one sampled step in so many.
LETTERS = 10


def step_salts(block: int) -> tuple[np.ndarray, np.ndarray]:
    """Two random numbers for each step of a block of steps."""
    rng = np.random.default_rng([SEED, block])
    salts = rng.integers(0, 1 << 32, (2, BLOCK), dtype=np.uint32)
    return salts[0] | np.uint32(1), salts[1]


def level_of(n_chars: int) -> int:
    return max(0, (2 * n_chars // SAMPLES).bit_length() - 1)


def fingerprints(texts: list[str]) -> list[bytes]:
    """A level byte and one byte for each sampled step; the walks of all texts advance together."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum(lengths)
    levels = np.fromiter(map(level_of, lengths.tolist()), np.int64, len(texts))
    # By level, so that the texts sampled at a step are the first ones.
    lanes = np.lexsort([lengths, levels])
    lanes = lanes[lengths[lanes] > 0]
    at, end, level = (ends - lengths)[lanes], ends[lanes], levels[lanes]
    step = 0
    owners, symbols = [], []
    while len(lanes):
        multiplier, salt = step_salts(step // BLOCK)
        tiers = np.searchsorted(level, np.arange(int(level[-1]) + 2)).tolist()
        for _ in range(64):
            here = codes[np.minimum(at, end - 1)]
            divisible = (step & -step).bit_length() - 1 if step else len(tiers)
            due = tiers[min(divisible + 1, len(tiers) - 1)]
            if due:
                open_lanes = at[:due] < end[:due]
                owners.append(lanes[:due][open_lanes])
                symbols.append(here[:due][open_lanes])
            mixed = (here ^ salt[step % BLOCK]) * multiplier[step % BLOCK]
            at = at + (mixed >> np.uint32(31))
            step += 1
        going = at < end
        lanes, at, end, level = lanes[going], at[going], end[going], level[going]
    out = [bytes([x]) for x in levels.tolist()]
    if owners:
        owner, symbol = np.concatenate(owners), np.concatenate(symbols)
        order = np.argsort(owner, kind="stable")
        letters = ((symbol[order] * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8).tobytes()
        cuts = np.searchsorted(owner[order], np.arange(len(texts) + 1)).tolist()
        out = [head + letters[a:b] for head, a, b in zip(out, cuts, cuts[1:])]
    return out


def likeness(a: bytes, b: bytes) -> float:
    """Share of sampled steps that agree, from 0 to 1, at the coarser of both levels."""
    level = max(a[0], b[0])
    x, y = (np.frombuffer(f, np.uint8)[1 :: 1 << (level - f[0])] for f in (a, b))
    most, shared = max(len(x), len(y)), min(len(x), len(y))
    return float((x[:shared] == y[:shared]).sum() / most) if most else 1.0


def samples_at(fingerprint: bytes, level: int) -> np.ndarray:
    """The sampled steps that remain at ``level``, which is the fingerprint's own or a coarser one."""
    return np.frombuffer(fingerprint, np.uint8)[1 :: 1 << (level - fingerprint[0])]


def steps_apart(a: bytes, b: bytes, level: int) -> int:
    """How many steps sampled at ``level`` differ; those that only one text has count too."""
    x, y = samples_at(a, level), samples_at(b, level)
    shared = min(len(x), len(y))
    return max(len(x), len(y)) - int((x[:shared] == y[:shared]).sum())


class Lined:
    """Fingerprints side by side, to compare one of them with many at once."""

    def __init__(self, prints: list[bytes]):
        self.prints = prints
        self.levels = np.array([f[0] for f in prints])
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def table(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """One row of samples for each fingerprint, filled up with -1, and the samples' number."""
        if level not in self.tables:
            rows = [samples_at(f, level) if f[0] <= level else np.zeros(0, np.uint8) for f in self.prints]
            lengths = np.array(list(map(len, rows)))
            table = np.full((len(rows), lengths.max()), -1, np.int16)
            for line, row in zip(table, rows):
                line[: len(row)] = row
            self.tables[level] = table, lengths
        return self.tables[level]

    def likeness(self, one: int, others: np.ndarray) -> np.ndarray:
        """``likeness`` of a fingerprint and each of ``others``, all given by their places."""
        out = np.ones(len(others))
        levels = np.maximum(self.levels[others], self.levels[one])
        for level in np.unique(levels).tolist():
            table, lengths = self.table(level)
            own, mine = table[one, : lengths[one]], levels == level
            most = np.maximum(lengths[others[mine]], len(own))
            agree = (table[others[mine], : len(own)] == own).sum(axis=1)
            out[mine] = np.where(most > 0, agree / np.maximum(most, 1), 1.0)
        return out


def links_among(ids: list[int], prints: list[bytes], least: float) -> list[tuple[int, int, float]]:
    """(id, smaller id, likeness) of similar fingerprints, out of all pairs.

    Where many are alike, not every pair is returned, but enough to join all
    that are linked, and for each id the pair with its smallest similar one.
    """
    order = sorted(range(len(ids)), key=ids.__getitem__)
    ids, lined = np.array(ids)[order], Lined([prints[i] for i in order])
    links = []
    left = np.arange(len(ids))
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        like = lined.likeness(first, left)
        near = like >= least
        links += [(ids[i], ids[first], x) for i, x in zip(left[near], like[near])]
        kin, left = left[near], left[~near]
        tied = np.zeros(len(left), bool)
        for one in kin.tolist() if len(left) else ():
            # Those unlike the first may still be like one that is.
            like = lined.likeness(one, left)
            met = like >= least
            wanted = met & ~tied
            if met.any():
                wanted[np.argmax(met)] = True
            links += [(max(ids[i], ids[one]), min(ids[i], ids[one]), x) for i, x in zip(left[wanted], like[wanted])]
            tied |= met
    return [(int(a), int(b), float(x)) for a, b, x in links]


def bands_for(least: float, width: int) -> int:
    """Bands of ``width`` steps needed for two fingerprints of likeness ``least`` to share one."""
    return ceil(log(MISSED) / log(1 - least**width))


def width_for(least: float, count: int) -> int:
    """Width from 6 to 12 at which one of ``count`` fingerprints meets less than one unlike one by chance."""
    return next((w for w in range(6, 12) if count * bands_for(least, w) < 2 * LETTERS**w), 12)


@cache
def band_places(samples: int, bands: int, width: int) -> np.ndarray:
    """For each band the first ``width`` of its random places that lie within the samples.

    Texts of nearly the same length so have nearly the same places, spread over all of the text.
    """
    drawn = np.random.default_rng([SEED, bands, width]).integers(0, 2 * SAMPLES + 1, (bands, 8 * SAMPLES))
    inside = np.argsort(drawn >= samples, axis=1, kind="stable")[:, :width]
    return np.take_along_axis(drawn, inside, axis=1) % samples


def band_keys(fingerprint: bytes, bands: int, width: int) -> list[bytes]:
    """Keys under which similar fingerprints meet: the symbols at random samples.

    Keys are made for the fingerprint's own level and, for the longer texts of a
    level, the next coarser one, so that texts on both sides of a level's length
    limit meet too.
    """
    keys = []
    for level in range(fingerprint[0], fingerprint[0] + (2 if len(fingerprint) > 1.4 * SAMPLES else 1)):
        samples = np.frombuffer(fingerprint, np.uint8)[1 :: 1 << (level - fingerprint[0])]
        if len(samples):
            keys += [bytes([level, i]) + row.tobytes() for i, row in enumerate(samples[band_places(len(samples), bands, width)])]
    return keys or [b""]
