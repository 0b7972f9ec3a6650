"""SimHash fingerprints of word shingles, computed inside Python workers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash

SHINGLE_SEED = 42
BLOCK = 1 << 16


def simhash(text: str | None, words_per_shingle: int) -> int:
    """64-bit fingerprint: a bit is 1 when it is set in over half the shingles' hashes.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time. A text with fewer words is one shingle; without words the
    fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = ends - np.fromiter(map(len, words), np.int64, len(words)) - 1
    k = min(words_per_shingle, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), (ends[k - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SHINGLE_SEED) for a, b in spans), np.uint64, len(words) - k + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), BLOCK):
        bits = np.unpackbits(hashes[at : at + BLOCK].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    majority = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(majority.view(np.int64)[0])


def simhash_series(texts: pd.Series, words_per_shingle: int) -> pd.Series:
    return pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")
