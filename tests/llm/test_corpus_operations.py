"""The text operations against brute-force versions, on small made-up rows with odd ones among them."""

import hashlib
import os
import random
import re
from collections import Counter
from math import log10
from zlib import crc32

import numpy as np
import pytest
import xxhash

from fleetlake.llm import (
    edit_fingerprints,
    encoding,
    language_model,
    main_text,
    mixing,
    neighbours,
    secrets,
    simhash,
    toxicity,
)
from fleetlake.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(rng, words):
    return " ".join("".join(rng.choice("abcdeghilmnorstu") for _ in range(rng.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Random texts, copies with changed words, a long one, and null, empty and blank ones."""
    rng = random.Random(4)
    out = [made_up_text(rng, rng.randint(1, 120)) for _ in range(60)]
    for i in range(12):
        words = out[i].split()
        words[rng.randrange(len(words))] = "Changed"
        out.append(" ".join(words))
    return [*out, out[0], out[0].upper(), made_up_text(rng, 6000), "", None, " \t\n ", "Éß ﬁ 한국 <|endoftext|> 𝔘", "a"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    sources = ["b", "a", None, "é", "B"]
    rows = [(i, t, "en", sources[i % 5], len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None)], SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    lower = (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return re.findall(r"[^\x20\x09-\x0D]+", lower)


def test_connected_components(spark):
    rng = random.Random(1)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, None)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        if b is not None:
            ra, rb = sorted((root(a), root(b)))
            parent[rb] = ra
    got = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {x: root(x) for x in parent if root(x) != x}


def plain_simhash(text):
    w = words(text)
    shingles = [" ".join(w[i : i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark, docs):
    rows = docs.select("doc_id", "text").collect()
    prints = [plain_simhash(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None) for g in group}
    want = Counter((r["doc_id"], p, smallest[g]) for r, p, g in zip(rows, prints, group))
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r[0], r[1] % (1 << 64), r[2]) for r in got) == want
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] is None or r["doc_id"] for r in kept.collect()) == sorted(x is None or x for x in smallest.values())
    assert simhash.near_duplicate_groups(empty(spark)).count() == 0


@pytest.mark.parametrize("full", [0, 2, 64])
def test_links_equal_all_pairs(spark, full):
    rng = random.Random(2)
    values = [rng.getrandbits(64) for _ in range(40)]
    values += [v ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for v in values for _ in range(3)]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    got = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), full=full).distinct().collect()
    want = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    assert {tuple(r) for r in got} == want


@pytest.mark.parametrize("max_bits", [3, 4])
def test_crowded_cells_connect_the_same_fingerprints(spark, max_bits):
    rng = random.Random(3)
    base = rng.getrandbits(63)
    values = [base] + [base ^ sum(1 << b for b in rng.sample(range(63), rng.randint(1, 7))) for _ in range(80)]
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(rows, max_bits, crowd=0)
    assert all((a ^ b).bit_count() <= max_bits for a, b in links.collect())
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= max_bits]
    want = connected_components(spark.createDataFrame(near, "a long, b long")).collect()
    assert len(want) > 10 and set(connected_components(links).collect()) == set(want)


def test_mixing(spark, docs):
    sized = mixing.sized_documents(docs)
    plan = {r["source"]: r for r in mixing.mixing_plan(sized, mixing.cyclic_weights(sized)).collect()}
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len(words(r["text"]))
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in sizes if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        above = {s for s in sizes if target[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    assert {s: plan[s]["target"] for s in sizes} == pytest.approx(target)
    assert sum(target.values()) == pytest.approx(total)
    mixed = mixing.mixed_documents(docs)
    copies = Counter(r["doc_id"] for r in mixed.where("doc_id <> 3").collect())
    assert mixed.columns == docs.columns and max(copies.values()) <= 3
    assert copies == Counter(r["doc_id"] for r in mixing.mixed_documents(docs).where("doc_id <> 3").collect())
    assert mixing.mixed_documents(empty(spark)).count() == 0


def test_secrets(spark):
    rng = random.Random(3)
    # Credentials made up for this test.
    pieces = ["password: ", "API_Key = '", "token=", "secret : ", "AKIA", "AKIAABCDEFGHIJKL", "0123456789abcdef" * 2, "é𝔘 ", "x", " ", "abcd1234", "ABCDEFGH12", "\n", "ſecret=12345678"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 14)))) for i in range(300)]
    rows += [(300, None), (301, "token=abcdefgh " * 3000)]
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long")

    def either(name):
        return "".join(f"[{c}{c.upper()}]" for c in name)

    names = "|".join(map(either, ["password", "passwd", "secret", "token"])) + "|[aA][pP][iI]_?[kK][eE][yY]"
    patterns = [(rf"""({names})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32)]
    got = {r["id"]: r["base"] for r in secrets.find_secrets(docs).selectExpr("doc.doc_id id", "base").collect()}
    for i, text in rows:
        found = [(m.start(), k, m.end()) for k, (p, g, least) in enumerate(patterns) for m in re.finditer(p, text or "") if len(m[g]) >= least]
        assert [tuple(s) for s in got[i]] == sorted(found)
    cleaned = {r["doc_id"]: r for r in secrets.without_secrets(docs).collect()}
    assert cleaned[300]["text"] is None and cleaned[301]["text"] == f"{secrets.MARKER} " * 3000
    assert cleaned[301]["n_chars"] == len(cleaned[301]["text"])


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # Credentials made up for this test.
    texts = ["0123456789abcdef" * 2, "AKIAABCDEFGHIJKL", "AKIAABCDEFGHIJKL token=abcdefgh secret=ABCDEFGH", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    counts = secrets.secret_scan(spark, str(tmp_path)).select("doc_id", "n_assign", "n_access", "n_hex")
    assert sorted(map(tuple, counts.collect())) == [(0, 0, 0, 1), (1, 0, 1, 0), (2, 2, 1, 0), (3, 0, 0, 0)]


def test_random_tokens_are_told_from_words(spark):
    rng = random.Random(5)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    rows = [(i, "".join(rng.choice(letters) for _ in range(40)) if i % 2 else "/the-long-road/to-somewhere-2024/index" + "e" * (i % 5)) for i in range(200)]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).selectExpr("doc.doc_id id", "size(spans) n").collect()
    right = sum((r["n"] > 0) == (r["id"] % 2 == 1) for r in found)
    assert right >= 195


def test_encoding_equals_the_tokenizers_library(spark, docs):
    from tokenizers import Tokenizer

    path = encoding.vocabulary_path()
    library = Tokenizer.from_file(path)
    vocabulary = encoding.read_vocabulary(path)
    rows = docs.select("doc_id", "text", encoding.encode(docs, vocabulary, docs["text"], lexicon_words=50).alias("ids"))
    for r in rows.withColumn("decoded", encoding.decode(spark, vocabulary, rows["ids"])).collect():
        ids = library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["ids"] == ids
        assert r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert encoding.encoded_documents(empty(spark)).count() == 0


def test_edit_fingerprints(spark, docs, texts):
    rows = edit_fingerprints.compared_with_next(docs.where("doc_id is not null").dropDuplicates(["doc_id"])).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in rows}
    assert len(rows) == len(texts) and prints[0] == prints[72]
    for r in rows:
        text, following = texts[r["doc_id"]] or "", texts[r["doc_id"] - 1] or ""
        third = len(text) // 3
        changed = text[: len(text) - third] + following[:third]
        assert r["edited_sha256"] == hashlib.sha256(changed.encode()).hexdigest()
        assert 0 <= r["near_next"] <= 1 and (len(text) < 300 or r["near_edited"] > 0.5)
    copies = {r["doc_id"]: r["copy_of"] for r in edit_fingerprints.near_copies(edit_fingerprints.fingerprinted(docs)).collect()}
    assert copies[72] == 0
    assert edit_fingerprints.compared_with_next(empty(spark)).count() == 0


def test_near_copies_behind_a_shared_opening(spark):
    rng = random.Random(11)
    opening = made_up_text(rng, 300)
    bodies = [made_up_text(rng, 300) for _ in range(12)]
    texts = [f"{opening} {bodies[i % 12]}{' end' * (i // 12)}" for i in range(24)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    copies = {r["doc_id"]: r["copy_of"] for r in edit_fingerprints.near_copies(edit_fingerprints.fingerprinted(docs)).collect()}
    assert copies == {i: i - 12 for i in range(12, 24)}
    groups = {r["doc_id"]: r["group_id"] for r in edit_fingerprints.with_groups(edit_fingerprints.compared_with_next(docs)).collect()}
    assert groups == {i: i % 12 for i in range(24)}


@pytest.mark.parametrize("crowd", [200, 1])
def test_near_copies_of_near_copies_are_linked(spark, monkeypatch, crowd):
    monkeypatch.setattr(edit_fingerprints, "CROWD", crowd)
    monkeypatch.setattr(edit_fingerprints, "band_keys", lambda fingerprint, bands, width: [fingerprint[:1]])  # one band for all
    rng = np.random.default_rng(2)
    # Made-up fingerprints in chains: each differs from the one before in 15 of 100 steps, so only neighbours are similar.
    rows = []
    for chain in range(20):
        steps = rng.integers(0, 250, 100)
        for link, doc_id in enumerate((0, 2, 1, 3)):
            steps[15 * link : 15 * link + 15] += 1
            rows.append((4 * chain + doc_id, (bytes([3]) + bytes(steps.tolist())).hex()))
    prints = dict(rows)
    links = edit_fingerprints.near_links(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()
    assert {(r["doc_id"], r["copy_of"]) for r in links} == {(4 * c + a, 4 * c + b) for c in range(20) for a, b in ((2, 0), (2, 1), (3, 1))}
    assert all(r["likeness"] == edit_fingerprints.likeness(*(bytes.fromhex(prints[r[c]]) for c in ("doc_id", "copy_of"))) for r in links)


def test_a_band_of_hundreds_is_searched_once(spark, monkeypatch):
    widths, search = [], edit_fingerprints.band_links
    monkeypatch.setattr(edit_fingerprints, "band_keys", lambda fingerprint, bands, width: [fingerprint[:1]])  # one band for all
    monkeypatch.setattr(edit_fingerprints, "band_links", lambda prints, least, width: widths.append(width) or search(prints, least, width))
    # Made-up fingerprints: 150 unlike ones, and a near copy of each.
    steps = np.random.default_rng(4).integers(0, 250, (150, 100))
    copies = steps + (np.arange(100) < 10)
    rows = [(i, (bytes([3]) + bytes(row.tolist())).hex()) for i, row in enumerate([*steps, *copies])]
    links = edit_fingerprints.near_links(spark.createDataFrame(rows, "doc_id long, fingerprint string")).collect()
    assert {tuple(r) for r in links} == {(150 + i, i, 0.9) for i in range(150)}
    assert len(widths) == 1


def test_links_in_one_band_equal_all_pairs():
    rng = np.random.default_rng(3)
    seeds = [rng.integers(0, 256, 130) for _ in range(3)]
    prints = []
    for i in range(150):
        steps = np.where(rng.random(130) < rng.choice([0.02, 0.1, 0.2]), rng.integers(0, 256, 130), seeds[i % 3])
        prints.append(bytes([4]) + bytes(steps[: rng.integers(60, 130)].tolist()) if i % 4 else bytes([5]) + bytes(steps[::2].tolist()))
    ids = rng.permutation(150).tolist()
    pairs = [(max(ids[i], ids[j]), min(ids[i], ids[j]), edit_fingerprints.likeness(prints[i], prints[j])) for i in range(150) for j in range(i)]
    similar = {p for p in pairs if p[2] >= 0.8}
    links = edit_fingerprints.links_among(ids, prints, 0.8)
    assert set(links) <= similar

    def groups(found):
        root = list(range(150))
        for _ in root:
            for a, b, _like in found:
                root[a] = root[b] = min(root[a], root[b])
        return root

    def smallest(found):
        return {a: min(b for x, b, _like in found if x == a) for a, *_ in found}

    assert groups(links) == groups(similar) and smallest(links) == smallest(similar)


@pytest.mark.parametrize("crowd", [200, 2])
def test_crowded_bands_find_the_same_groups(spark, monkeypatch, crowd):
    monkeypatch.setattr(edit_fingerprints, "CROWD", crowd)
    rng = random.Random(5)
    opening = made_up_text(rng, 300)
    bodies = [made_up_text(rng, 300) for _ in range(30)]
    texts = [f"{opening} {bodies[i % 30]}{' end' * (i // 30)}" for i in range(60)] + ["", None, "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = {r["doc_id"]: r["group_id"] for r in edit_fingerprints.with_groups(edit_fingerprints.compared_with_next(docs)).collect()}
    assert groups == {i: i % 30 for i in range(60)} | {60: 60, 61: 60, 62: 62}


@pytest.mark.parametrize("frequent_words", [20_000, 20])
def test_language_model(spark, docs, monkeypatch, frequent_words):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", frequent_words)
    rows = docs.collect()
    train = [words(r["text"]) + ["\n"] for r in rows if r["doc_id"] is None or crc32(str(r["doc_id"]).encode()) % 7 != 2]
    single = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["\n", *t], t))
    n, v = sum(single.values()), len(single)
    m = {w: language_model.RARE_CONTEXT + language_model.CONTEXT_SHARE * c for w, c in single.items()}
    want = []
    for r in rows:
        t = words(r["text"]) + ["\n"]
        base = sum(log10((single[w] + 1) / (n + v + 1)) for w in t)
        score = sum(
            log10((pairs[u, w] + m.get(u, language_model.RARE_CONTEXT) * (single[w] + 1) / (n + v + 1)) / (single[u] + m.get(u, language_model.RARE_CONTEXT)))
            for u, w in zip(["\n", *t], t)
        )
        want.append((r["doc_id"] or -1, len(t), sum(single[w] > 0 for w in t), base, score))
    got = sorted((r["doc_id"] or -1, r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in language_model.scored(docs).collect())
    for a, b in zip(got, sorted(want), strict=True):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3]) and a[4] == pytest.approx(b[4], abs=0.001 * a[1])
    assert language_model.scored(empty(spark)).count() == 0


def test_only_pairs_of_two_rarer_words_ask_for_counts(spark):
    frequent = language_model.Frequent({b"the": 9, b"\n": 3}, 1_000_000)
    docs = spark.createDataFrame([(1, "the owl the elk saw"), (3, "fox the")], "doc_id long, text string")
    asked = language_model.asked_contexts(docs, spark.sparkContext.broadcast(frequent), 12).collect()
    assert [r["context"] for r in asked] == [language_model.word_hash(b"elk") >> 32]


@pytest.mark.parametrize("task_pairs, parts", [(1_000_000, 1), (1, 4)])
def test_pairs_that_batches_repeat_are_held_once(monkeypatch, task_pairs, parts):
    monkeypatch.setattr(language_model, "TASK_PAIRS", task_pairs)
    # One made-up text with the pairs (5, 7), (9, 8) and (5, 7), in four batches.
    words, contexts, places = np.array([9, 5], np.uint64), np.array([8, 7], np.uint32), np.array([1, 0, 1])
    batch = language_model._packed(
        words=words, word=places, contexts=contexts, context=places, texts=np.array([0]), counts=np.array([3]), training=np.array([True])
    )
    held = list(language_model.task_pairs([batch] * 4))
    assert [len(h.pairs) for h in held] == [2] * parts and sum(h.counts for h in held).tolist() == [8, 4]
    model = language_model.ModelPart(held, language_model.Frequent({}, 12), np.zeros(0), np.zeros(0), total=12, distinct=2)
    sums = [language_model._unpacked(data) for h in held for data in model.sums(h)]
    m, n = language_model.RARE_CONTEXT, 15
    want = 2 * log10((8 + m * 9 / n) / (8 + language_model.weight(8))) + log10((4 + m * 5 / n) / (4 + language_model.weight(4)))
    assert len(sums) == 4 and all(s["score"] == pytest.approx([want], abs=0.002) and s["known"] == [3] for s in sums)


def test_toxicity(spark):
    rng = random.Random(7)
    # Made-up insults, so that nothing but the labels tells them from other words.
    rude = ["zugnak", "zugrot", "zugfel", "zugmip"]
    rows, labels = [], []
    for i in range(400):
        text = made_up_text(rng, rng.randint(30, 150)).split()
        if i % 4 == 0:
            for _ in range(6):
                text.insert(rng.randrange(len(text)), rng.choice(rude))
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 4 == 0)))
    docs, known = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*labels, (1, None), (None, 1)], "doc_id long, toxic int")
    net = toxicity.fit(docs, known)
    scores = {r["doc_id"]: r["score"] for r in docs.select("doc_id", toxicity.toxicity(spark, net, docs["text"]).alias("score")).collect()}
    held_out = [i for i in range(400) if crc32(str(i).encode()) % 5 == 0]
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in held_out]) >= 0.9
    odd = spark.createDataFrame([(None,), ("",), ("x" * 50_000,)], "text string")
    assert all(0 <= r[0] <= 1 for r in odd.select(toxicity.toxicity(spark, net, odd["text"])).collect())
    assert np.all(toxicity.train(["a b"], np.array([0]))["output"] == 0)


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(800, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [1.0]), (100, vectors[100].tolist())]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    found = neighbours.search(table, table.where("id % 100 = 0")).collect()
    exact = vectors.astype(np.float32).astype(np.float64)
    hits = 0
    for q in range(0, 800, 100):
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        distance[q] = np.inf
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in mine] == list(range(1, 11))
        assert all(s == pytest.approx(distance[i]) for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 72 and {r["query_id"] for r in found} == set(range(0, 800, 100))


@pytest.mark.parametrize("count", [0, 1, 2, 11, 40])
def test_nearest_of_few_vectors(spark, count):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, 64))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    want = []
    for q in range(count):
        others = sorted((np.sqrt(((vectors[i] - vectors[q]) ** 2).sum()), i) for i in range(count) if i != q)
        want += [(q, rank, i) for rank, (_, i) in enumerate(others[:10], 1)]
    got = sorted((r["query_id"], r["rank"], r["vec_id"]) for r in neighbours.search(table, table, probes=1, tables=1).collect())
    assert len(got) == len(want) and (count > 11 or got == want)


def test_main_text(spark):
    page = """<html><head><title>Site</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="cookie-notice">We use cookies on this site.</div><article><h1>A  day &amp; night</h1><p>First <b>bold</b>
    part.<p>Short.</p><div class="ad">Buy this now.</div><script>var a = "<p>no</p>";</script>
    <section class="comments"><p>Great article, thank you.</p></section></article><footer>&copy; Site</footer></body></html>"""
    rows = spark.createDataFrame([(page,), (None,), ("",), ("<" * 1000,)], "html string")
    got = [r[0] for r in rows.select(main_text.main_text(spark, rows["html"])).collect()]
    assert got[:3] == ["A day & night First bold part. Short.", "", ""]


def test_pipeline(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "source", "ids", "n_tokens"] and 0 < result.count()
