"""Clustering, spelling variants and license notices on small tables built here, against brute force."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from lakecheck.functions.literal import literal_rows
from lakecheck.llm.centroid_clusters import cluster_vectors
from lakecheck.llm.jobs import LICENSE_NOTICES, LICENSE_PHRASES, document_licenses
from lakecheck.llm.license_scan import find_notices
from lakecheck.llm.spelling_variants import group_spelling_variants, near_words, one_edit_apart


def clustered_by_hand(rows, clusters, rounds, size):
    """Every distance of every round, in Python integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, distance, cluster in found:
        inertia[cluster] += distance
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, inertia[c], sum(inertia.values()), digests[c]) for i, d, c in found)


@pytest.mark.parametrize("count", [0, 3, 400])
def test_clusters(spark, count):
    rng = random.Random(5)
    # Coarse components make equal distances and equal vectors common.
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(4)]) for i in range(count)]
    rows += [(1000, None), (1001, []), (1002, [0.1, 0.2]), (1003, [0.1, None, 0.2, 0.3]), (1004, [float("nan")] * 4), (1005, [math.inf] * 4)]
    frame = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], "vec_id long, embedding array<float>, cluster int, id string")
    exact = [(i, None if v is None else [None if x is None else float(x) for x in v]) for i, v, *_ in frame.collect()]
    got = cluster_vectors(frame.repartition(5), clusters=7, size=4).collect()
    assert sorted(map(tuple, got)) == clustered_by_hand(exact, 7, 3, 4)


def test_clusters_of_huge_components_stay_exact(spark):
    frame = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 0.0])], "vec_id long, embedding array<double>")
    assert {r.distance for r in cluster_vectors(frame, clusters=3, size=2).collect()} == {0}


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + c + word[i + 1 :] for c in letters)


def grouped_by_hand(texts):
    counts = Counter(w for t in texts for w in re.findall(r"[a-zÀ-ÿ]{7,}", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if n >= 2}
    letters = set("".join(counts))
    near = {w: {e for e in edits(w, letters) if e != w and e in counts} for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        form[w] = best if best and counts[best] >= 10 * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n, len(near[w]), counts[form[w]] if form[w] else 0) for w, n in counts.items())


def test_spelling_variants(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcdeé×", k=rng.randint(7, 10))) for _ in range(60)] + ["f" * 31_000]
    bag = []
    for stem in stems:
        worn = stem[:3] + stem[4:]
        bag += [stem] * 400 + [worn] * 30 + [worn[:-1] + "z"] * 3 + [stem[::-1]] * 2 + [stem + "q", stem.upper()]
    rng.shuffle(bag)
    texts = [" ".join(bag[i::40]) for i in range(40)] + [None, "", "short 12345678", "KELVINKelvin"]
    frame = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    got = group_spelling_variants(frame).collect()
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got) == grouped_by_hand(texts)
    assert any(r.form and r.root != r.form for r in got)
    assert group_spelling_variants(frame.limit(0)).count() == 0


def test_near_words_meet_across_cells(spark):
    rng = random.Random(4)
    words = sorted({"".join(rng.choices("abcdef", k=rng.choice([7, 8]))) for _ in range(3000)})
    frame = spark.createDataFrame([(w, 5) for w in words], "word string, n long")
    known = set(words)
    wanted = {(w, e) for w in words for e in edits(w, "abcdef") if e != w and e in known}
    for cell_words in (64, 1 << 14):
        got = near_words(frame, cell_words=cell_words).collect()
        assert len(got) == len(wanted) and {(r.word, r.near) for r in got} == wanted


def test_one_edit():
    assert one_edit_apart("abcd", "abd") and one_edit_apart("abcd", "abcx") and one_edit_apart("aab", "ab")
    assert not one_edit_apart("abcd", "abcd") and not one_edit_apart("abcd", "badc") and not one_edit_apart("abcd", "acb")


def places(text, phrase):
    words, wanted = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), phrase.split()
    return len(words), [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]


# Made up for the test, like all texts here.
TEXTS = [
    "CC BY cc by, cc by", "General Public License; general public", "all rights\nreserved ALL RIGHTS RESERVED all all rights reserved",
    None, "", "...", "by cc", "Released under the MIT License.", "We released it under the mit license", "cc-byé Écc by",
    "Licensed, with thanks, under the Apache License, Version 2.0", "filler " * 60_000 + "cc by", "cc by", "cc by",
]


def test_phrases_are_found_where_they_stand(spark, tmp_path):
    rows = [(None if i == 6 else min(i, 12), t, 1, "x") for i, t in enumerate(TEXTS)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, length int, found string")
    frame.write.parquet(str(tmp_path / "documents.parquet"))
    got = sorted((r.doc_id or -1, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in document_licenses(spark, str(tmp_path)).collect())
    wanted = []
    for i, text, *_ in rows:
        hits = [(at, label) for label, phrase in LICENSE_PHRASES for at in places(text, phrase)[1]]
        starts = [at for at, _ in hits]
        wanted.append((i or -1, places(text, "x")[0], len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({s for _, s in hits}))))
    assert got == sorted(wanted)


def test_changed_notices_are_found(spark):
    notices = literal_rows(spark, LICENSE_PHRASES + LICENSE_NOTICES + [(None, "x y"), ("none", " ")], "label string, phrase string")
    frame = spark.createDataFrame(enumerate(TEXTS), "doc_id long, text string")
    found = {r.doc_id: [(f.label, f.first_word, f.last_word) for f in r.found] for r in find_notices(frame, notices).collect()}
    assert found[7] == [("mit", 0, 4)] and found[8] == [("mit", 3, 6)] and found[3] == []
    assert found[10] == [("apache", 3, 9)]
    assert find_notices(frame.limit(0), notices).count() == 0
    assert {len(r.found) for r in find_notices(frame, notices.limit(0)).collect()} == {0}
