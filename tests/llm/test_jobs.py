"""Every training-data job on a folder of small tables, against a plain reading of what it should return."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict
from struct import pack
from zlib import crc32

import pytest

from lakecheck.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs():
    """Invented documents: two made-up languages, copies, shared passages and odd texts."""
    rng = random.Random(5)
    vocabulary = {"aa": ["kato", "mira", "solu", "ben", "tira", "oka", "nulo"], "bb": ["schwer", "pfund", "streng", "kraft", "dorf", "zwist"]}
    texts = []
    for n in range(90):
        lang = ("aa", "bb")[n % 2]
        texts.append((" ".join(rng.choice(vocabulary[lang]) + rng.choice(["", "", str(rng.randrange(60))]) for _ in range(40)), lang))
    passage = " ".join(f"shared{n}" for n in range(17))
    texts[10:13] = [(f"{texts[i][0]} {passage}\t{texts[i + 20][0]}", texts[i][1]) for i in (10, 11, 12)]
    texts += [texts[3], (texts[4][0].upper(), "aa"), (texts[10][0] + " tail", "aa"), ("", None), (None, "aa"), (" \n ", "bb"), ("12 34", None), ("kato", "aa")]
    sources = ["web", "books", None, "\u00e9cole", "code"]
    return [(n * 3 + 1, text, lang, sources[int(rng.random() ** 2 * 5)]) for n, (text, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def vectors():
    rng = random.Random(6)
    rows = []
    for n in range(300):
        near = rows[rng.randrange(n)][1] if n % 3 == 2 else None
        vector = [x + rng.gauss(0, 0.02) for x in near] if near else [rng.gauss(0, 1) for _ in range(8)]
        rows.append((n, vector, rng.choice(["a", "b", None])))
    nan, huge = float("nan"), float("inf")
    return rows + [(400, None, "a"), (401, [0.0] * 8, "a"), (420, [nan] * 8, "a"), (440, [huge] + [1.0] * 7, "b"), (441, [None] + [1.0] * 7, "b")]


@pytest.fixture(scope="module")
def pages():
    urls = ["http://Shop.example.NET/en/x?q", "http://example.net/de/", "ftp://a.example.com/de", "x://a.example.com/de/#f", "http://org/fr/", "http://wiki.org/en/",
            "http://notexample.com/de/", None, "example.net/en/", "http://example.net", "://net/"]
    html = ["x" * 1000, "x" * 999, "\u00e9" * 500, None, "", "x" * 1000, "x" * 999, "\u00e9" * 500, "x" * 1000, "y" * 3000, None]
    return [(n + 7, url, body) for n, (url, body) in enumerate(zip(urls, html))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, docs, vectors, pages):
    root = str(tmp_path_factory.mktemp("tables"))
    tables = {"documents": (docs, "doc_id long, text string, lang string, source string"),
              "embeddings": (vectors, "vec_id long, embedding array<float>, label string"),
              "pages": (pages, "page_id long, url string, html string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def rows_of(frame, *columns):
    return sorted(map(tuple, frame.select(*columns).collect()), key=repr)


def stored(spark, folder):
    """Usable vectors as stored, in single precision."""
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    return [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]


def groups(ids, links):
    """The smallest id reachable from each id."""
    root = {i: i for i in ids}
    for _ in ids:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
        if root == before:
            return root
    return root


def test_page_verdicts(spark, folder, pages):
    expected = []
    for page_id, url, _ in pages:
        host = path = ""
        if url and "://" in url:
            host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", url.split("://", 1)[1]).groups()
            host = host.lower()
        fits = [(h + p, verdict) for h, p, verdict in jobs.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda f: len(f[0]), default=(None, "allow"))
        expected.append((page_id, host, path, rule, verdict))
    assert rows_of(jobs.page_verdicts(spark, folder), "page_id", "host", "path", "rule", "verdict") == sorted(expected, key=repr)


def test_document_languages(spark, folder, docs):
    found = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert len(found) == len(docs)
    for doc_id, text, lang, _ in docs:
        r = found[doc_id]
        assert r.held_out == (crc32(str(doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1
        if not re.search("[a-zA-Z]", text or ""):
            assert r.lang_pred == "und"
        elif r.held_out:
            assert r.lang_pred == lang


def test_archived_pages(spark, folder, pages):
    bodies = {page_id: (html or "").encode() for page_id, _, html in pages}
    latest = {body: page_id for page_id, body in sorted(bodies.items()) if len(body) >= 1000}
    expected = []
    for page_id, body in bodies.items():
        other = latest.get(body, page_id)
        expected.append((page_id, len(body), hashlib.sha1(body).hexdigest(), "response" if other == page_id else "revisit", None if other == page_id else other))
    found = rows_of(jobs.archived_pages(spark, folder), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert found == sorted(expected, key=repr)


def test_documents_without_repeats(spark, folder, docs):
    seen, expected = set(), []
    for doc_id, text, *_ in sorted(docs):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 13]) for i in range(len(words) - 12)]
        gone = {i + j for i, w in enumerate(windows) if w in seen for j in range(13)}
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
        seen.update(windows)
    assert sum(e[2] for e in expected) > 100
    assert rows_of(jobs.documents_without_repeats(spark, folder), "doc_id", "n_words", "n_removed", "kept_sha256") == sorted(expected, key=repr)


def test_nearest_vectors(spark, folder):
    scaled = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in stored(spark, folder)}
    expected = []
    for q in (v for v in scaled if v % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], scaled[v])), v) for v in scaled if v != q)
        expected += [(q, rank, v, -score) for rank, (score, v) in enumerate(scores[:20], 1)]
    assert rows_of(jobs.nearest_vectors(spark, folder), "query_id", "rank", "vec_id", "score") == sorted(expected, key=repr)


def test_similar_documents(spark, folder, docs):
    shingles = {}
    for doc_id, text, *_ in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        shingles[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    links = [(a, b) for a in shingles for b in shingles
             if a < b and shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b])]
    root = groups(shingles, links)
    assert len(links) >= 3
    assert rows_of(jobs.similar_documents(spark, folder), "doc_id", "n_shingles", "component_id") == sorted(
        ((d, len(s), root[d]) for d, s in shingles.items()), key=repr)


def test_similar_vectors(spark, folder, vectors):
    usable = [r for r in stored(spark, folder) if r.label and any(r.embedding)]
    links = [(a.vec_id, b.vec_id) for a in usable for b in usable if a.vec_id < b.vec_id and a.label == b.label
             and sum(x * y for x, y in zip(a.embedding, b.embedding)) / math.hypot(*a.embedding) / math.hypot(*b.embedding) >= 0.98]
    ids = [v[0] for v in vectors]
    root, degree = groups(ids, links), Counter(v for link in links for v in link)
    assert len(links) > 10
    assert rows_of(jobs.similar_vectors(spark, folder), "vec_id", "n_links", "component_id", "kept") == sorted(
        ((v, degree[v], root[v], root[v] == v) for v in ids), key=repr)


def test_source_mixture(spark, folder, docs):
    sizes = {d: len(WORD.findall(text or "")) for d, text, *_ in docs}
    source_size = defaultdict(int)
    for d, _, _, source in docs:
        source_size[source] += sizes[d]
    ordered = sorted(source_size, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[n % 3] for n, s in enumerate(ordered)}
    target, free, left = {}, set(ordered), 1.5 * sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        full = {s for s in free if share[s] > 2 * source_size[s]}
        target |= {s: 2.0 * source_size[s] for s in full} if full else share
        left -= sum(target[s] for s in full)
        free = free - full if full else set()
    found = jobs.source_mixture(spark, folder).collect()
    assert {r.doc_id: (r.size, r.source_size) for r in found} == {d: (sizes[d], source_size[s]) for d, _, _, s in docs}
    taken = Counter()
    for r in found:
        assert r.target == pytest.approx(target[r.source]) and 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in ordered)


@pytest.fixture(scope="module")
def token_ids(docs):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {d: library.encode(text or "", add_special_tokens=False).ids for d, text, *_ in docs}


def test_document_token_counts(spark, folder, docs, token_ids):
    expected = [(d, len((text or "").encode()), len(token_ids[d]), len(token_ids[d]) > 512) for d, text, *_ in docs]
    assert rows_of(jobs.document_token_counts(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit") == sorted(expected, key=repr)


def test_packed_documents(spark, folder, token_ids):
    places, sequences = defaultdict(int), defaultdict(list)
    for r in sorted(jobs.packed_documents(spark, folder).collect(), key=lambda r: (r.doc_id, r.start)):
        ids = [*token_ids[r.doc_id], 0]
        assert r.start == places[r.doc_id] and r.doc_tokens == len(ids)
        piece = ids[r.start:r.start + r.length]
        assert r.ids_crc32 == crc32(pack(f"<{len(piece)}I", *piece))
        places[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert places == {d: len(ids) + 1 for d, ids in token_ids.items()}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 1024
