"""Spelling variants, collocations and packing against plain versions, on small made-up rows."""

import os
import random
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import collocations, packing, variants
from fleetlake.llm.merges import read_vocabulary

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, word string, f long"
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def rows():
    """Texts of few letters, with copies, a long one, null and odd ones; two columns have clashing names."""
    rng = random.Random(8)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(1, 8))) for _ in range(150)]
    rows = []
    for i in range(160):
        text = "".join(rng.choice(words) + rng.choice([" "] * 8 + [", ", "\t", ".\n", " - "]) for _ in range(rng.randint(0, 60)))
        rows.append((i, text.upper() if i % 9 == 0 else text, ["en", "de", None][i % 3], "s", 1, "x", 7))
    rows += [(200 + i, rows[2][1], "de", "s", 1, "x", 7) for i in range(20)]
    long = " ".join(rng.choice(words) for _ in range(9000))
    odd = [None, "", " \t\n", "Éß ﬁ 한국 <|endoftext|> 𝔘", "b" * 5000 + " " + "b" * 4999, long]
    rows += [(300 + i, t, "en", None, None, None, None) for i, t in enumerate(odd)]
    return [*rows, rows[5], rows[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def damaged(rows):
    counts = Counter()
    for r in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", (r[1] or "").translate(SMALL)):
            h = crc32(f"{r[0]}:{run}".encode())
            at = h % len(run)
            counts[run[:at] + run[at + 1 :] if h % 97 == 0 else run] += 1
    return {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_variants(spark, docs, rows, crowd):
    n = damaged(rows)
    want = {}
    for w in n:
        near = [v for v in n if abs(len(v) - len(w)) <= 1 and one_edit(w, v)]
        form = min(near, key=lambda v: (-n[v], v), default=None)
        want[w] = (form if form and n[form] >= 2 * n[w] else None, n[w], len(near))
    got = variants.variants(variants.vocabulary(variants.damaged_words(docs)), crowd).collect()
    assert {r["word"]: (r["form"], r["n"], r["n_near"]) for r in got} == want and len(got) == len(want)
    assert sum(r["n_near"] for r in got) > 50
    for r in got:
        root = r["word"]
        while want[root][0]:
            root = want[root][0]
        assert r["root"] == root and r["form_n"] == (n[r["form"]] if r["form"] else None)


def test_variants_of_nothing(spark):
    assert variants.variants(spark.createDataFrame([], "word string, n long")).count() == 0


def plain_collocations(rows, top, least):
    counts, totals = defaultdict(Counter), Counter()
    for r in rows:
        lang = r[2] or "und"
        for piece in re.split("[.,;:!?\n-\r]", (r[1] or "").translate(SMALL)):
            words = tuple(re.findall("[^ \t]+", piece))
            totals[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(words[i : i + n] for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {
            p[i:j]
            for p, a in candidates.items()
            for i in range(len(p))
            for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 80 * f[p[i:j]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in dropped:
                s, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-s, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top])]
    return sorted(out)


@pytest.mark.parametrize("top, least", [(3, 4), (40, 6), (5000, 3)])
def test_collocations(docs, rows, top, least):
    got = sorted(tuple(r) for r in collocations.collocations(docs, top, least).collect())
    assert got == plain_collocations(rows, top, least) and len(got) > 5


def test_collocations_of_nothing(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("sequence", [2048, 64])
def test_packing(docs, rows, sequence):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = defaultdict(list)
    for r in rows:
        ids[r[0]].append([*library.encode(r[1] or "", add_special_tokens=False).ids, 1])
    got = packing.packed(docs, read_vocabulary(path), sequence).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        whole = ids[r["doc_id"]][0]
        part = np.array(whole[r["start"] : r["start"] + r["length"]], "<u4")
        assert r["doc_tokens"] == len(whole) and r["length"] == len(part) and r["ids_crc32"] == crc32(part)
        pieces[r["doc_id"]] += range(r["start"], r["start"] + r["length"])
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, copies in ids.items():
        assert sorted(pieces[doc_id]) == sorted(list(range(len(copies[0]))) * len(copies))
    for parts in sequences.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= sequence
    tokens = sum(len(c) for copies in ids.values() for c in copies)
    assert len(sequences) <= 1.02 * tokens / sequence + 1


def test_windows_are_nearly_equal():
    sizes = np.random.default_rng(3).integers(1, 2048, 700)
    window = packing.windows_of(sizes)
    sums = np.bincount(window, sizes)
    assert sums.max() <= 2048 and sums.min() > 0.85 * sums.max() and len(packing.windows_of(sizes[:0])) == 0


def test_packing_of_nothing(spark):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert packing.packed(spark.createDataFrame([], SCHEMA), vocabulary).count() == 0
