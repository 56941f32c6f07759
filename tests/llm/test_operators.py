"""Operators on small tables built here, against brute force or an exact round trip."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakecheck.llm import arrow_text, jaccard_join, packing, warc
from lakecheck.llm.components import connected_components
from lakecheck.llm.jaccard_join import link_similar_documents
from lakecheck.llm.language_id import detect_language, learn_languages
from lakecheck.llm.mixing import mix_sources, word_count
from lakecheck.llm.packing import best_cuts, pack_documents
from lakecheck.llm.range_join import link_similar_vectors
from lakecheck.llm.substring_dedup import COVERS, remove_repeated_passages
from lakecheck.llm.token_counts import count_tokens, safe_pieces
from lakecheck.llm.topk_search import exact_top_k
from lakecheck.llm.url_rules import judge_urls, rules_frame
from lakecheck.llm.warc import read_archives, write_archives
from lakecheck.session import new_run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n long, chunk string"


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def made_up_texts(count: int, seed: int = 1) -> list[str]:
    """Invented texts: some near copies, some shared passages."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(4000)]
    passage = " ".join(rng.choices(words, k=40))
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 150))) for _ in range(count)]
    for i in range(0, count - 3, 4):
        changed = texts[i].split()
        changed[rng.randrange(len(changed))] = "other"
        texts[i + 1] = " ".join(changed)
        texts[i + 2] += "\n" + passage + "\tend"
    return texts


def documents(spark, texts):
    """Documents with odd rows, and columns named like those the operators use inside."""
    rows = [(i, t, "s", 1, "x") for i, t in enumerate(texts)]
    rows += [(9000, None, None, 1, "x"), (9001, "", "s", 1, "x"), (9002, " \n ", "s", 1, "x"), (None, texts[0], "s", 1, "x")]
    return spark.createDataFrame(rows, DOCS)


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.org", "/x/pre", "block"), ("a.org", "/x/pre", "allow")]
    urls = {
        1: ("http://B.Example.NET/en/1?q#f", "b.example.net", "/en/1", "example.net/en/", "allow"),
        2: ("http://example.net/english", "example.net", "/english", "net/", "block"),
        3: ("https://notexample.org/x", "notexample.org", "/x", None, "allow"),
        4: ("https://w.a.org/x/prefix?z", "w.a.org", "/x/prefix", "a.org/x/pre", "block"),
        5: (None, "", "", None, "allow"), 6: ("no scheme/net/", "", "", None, "allow"), 7: ("http://net", "net", "", None, "allow"),
        8: ("x://y.net/a://b.org/", "y.net", "/a://b.org/", "net/", "block"),
    }
    pages = spark.createDataFrame([(i, u[0], "r") for i, u in urls.items()] + [(1, urls[1][0], "r")], "page_id long, url string, rule string")
    judged = judge_urls(pages, rules_frame(spark, rules))
    found = judged.collect()
    assert len(found) == 9 and {tuple(r) for r in found} == {(i, *u[1:]) for i, u in urls.items()}
    assert "Python" not in judged._jdf.queryExecution().executedPlan().toString()
    assert judge_urls(pages.limit(0), rules_frame(spark, rules)).count() == 0
    assert judge_urls(pages, rules_frame(spark, rules).limit(0)).where("rule is null").count() == 9


def test_language_of_held_out_and_mixed_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": ["ba", "lo", "mi"], "bb": ["stra", "keft", "ong"], "cc": ["éu", "ça", "où"]}
    text = lambda lang, n: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(text(lang, 60), lang) for lang in syllables for _ in range(20)] + [(None, "aa"), ("ba", None)]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ("aa", "bb", "cc")
    asked = [(lang, text(lang, 50)) for lang in syllables] + [("mix", text("aa", 300) + " " + text("bb", 100)), ("und", None), ("und", "12 -"), ("und", "")]
    frame = spark.createDataFrame(asked, "expected string, text string").select("expected", detect_language(F.col("text"), model).alias("f"))
    for row in frame.collect():
        if row.expected == "mix":
            assert row.f.languages == ["aa", "bb"] and abs(row.f.score - 0.67) < 0.1
        else:
            assert row.f.lang == row.expected and row.f.score == (row.expected != "und")
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert frame.select(detect_language(F.lit("abc"), nothing)["lang"]).first()[0] == "und"


def test_archives_round_trip(spark):
    long = "é<p>" * 400
    pages = spark.createDataFrame(
        [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "u", long + "x"), (4, "u", None), (5, "u", "short"), (6, "u", "short"), (None, "u", long)],
        "page_id long, url string, html string")
    folder = new_run_folder(spark, "test-archive")
    write_archives(pages, folder, frame_bytes=2000)
    rows = {r.id: r for r in read_archives(spark, folder).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        "1": ("revisit", "2"), "2": ("response", None), "3": ("response", None), "4": ("response", None),
        "5": ("response", None), "6": ("response", None), None: ("revisit", "2")}
    for page in pages.where("page_id is not null").collect():
        data, row = (page.html or "").encode(), rows[str(page.page_id)]
        assert (row.payload_bytes, row.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert row.payload is None if row.record_type == "revisit" else bytes(row.payload) == data
    assert rows["1"].target_uri == "http://a/%20b%0D%0AX:%20y"
    assert [r.id for r in read_archives(spark, folder, [3]).collect()] == ["3"]


def test_bundle_is_plain_zstandard():
    import zstandard

    writer = warc.BundleWriter(frame_bytes=10)
    for i in range(5):
        writer.add(f"r{i}", b"record %d;" % i)
    with zstandard.ZstdDecompressor().stream_reader(writer.finish(), read_across_frames=True) as stream:
        assert stream.read() == b"".join(b"record %d;" % i for i in range(5))


def test_difference_covers():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window, chunk_bytes", [(13, 1 << 23), (5, 3000), (2, 3000)])
def test_repeated_passages_match_brute_force(spark, window, chunk_bytes, monkeypatch):
    texts = made_up_texts(60)
    frame = documents(spark, texts)
    first, expected = {}, {}
    for i, text in enumerate(texts):
        words = WORD.findall(text)
        gone = [False] * len(words)
        for a in range(len(words) - window + 1):
            if first.setdefault(tuple(words[a : a + window]), i) < i:
                gone[a : a + window] = [True] * window
        expected[i] = (len(words), sum(gone), [w for w, g in zip(words, gone) if not g])
    found = remove_repeated_passages(frame, window, keep=("chunk", "n"), chunk_bytes=chunk_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORD.findall(r.kept_text)) for r in found if r.doc_id in expected} == expected
    odd = {r.doc_id: r.kept_text for r in found if r.doc_id not in expected}
    assert odd == {9000: None, 9001: "", 9002: " \n ", None: texts[0]} and all(r.kept.n == 1 for r in found)
    assert remove_repeated_passages(frame.limit(0)).count() == 0


@pytest.mark.parametrize("words, percent", [(4, 85), (2, 50)])
def test_similar_documents_match_brute_force(spark, words, percent):
    texts = [*made_up_texts(80, seed=5), "One two", "one TWO", "one two three"]
    frame = documents(spark, texts)
    sets = [{tuple(w[a : a + words]) for a in range(max(1, len(w) - words + 1))} for w in (WORD.findall(t.lower()) for t in texts)]
    component = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar_documents(frame, words, percent).collect()}
    assert {i: found[i] for i in range(len(texts))} == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, component))}
    assert found[9000] == (0, 9000) and found[9001] == (0, 9001) and found[None][1] is None
    assert link_similar_documents(frame.limit(0)).count() == 0


def test_bitmaps_never_exceed_the_difference():
    rng = np.random.default_rng(1)
    for size in (3, 200, 3000):
        a = rng.integers(0, 2**63, size).astype(np.uint64)
        b = np.append(a[: size // 2], rng.integers(0, 2**63, size).astype(np.uint64))
        packed = [np.packbits(jaccard_join.parity_bitmap(x)).tobytes() for x in (a, b)]
        assert jaccard_join.differing_bits(*packed) <= len(np.setxor1d(a, b))


def test_span_hashes_depend_on_content_only():
    values = np.array([1, 2, 3, 1, 2, 3, 4], np.uint64)
    hashes = arrow_text.span_hashes(values, np.array([0, 3, 4]), np.array([3, 6, 7]))
    assert hashes[0] == hashes[1] != hashes[2]


def test_connected_components(spark):
    links = [(i + 1, i) for i in range(20)] + [(101, 100), (101, 102), (None, 5), (7, 7)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 21)} | {101: 100, 102: 100}


def vectors(spark, seed=2):
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(150, 6))
    values[50:90] = values[:40] + rng.normal(size=(40, 6)) * 0.05
    values[90:100] = values[0]
    rows = [(i, v.tolist(), i % 2, "x") for i, v in enumerate(values)]
    rows += [(900, None, 1, "x"), (901, [float("nan")] * 6, 1, "x"), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1, "x"), (903, [], 1, "x")]
    return values, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, cell string")


def test_top_k_matches_brute_force(spark):
    values, frame = vectors(spark)
    found = exact_top_k(frame, frame.where("vec_id % 5 = 0"), k=7, pivots=4, rings=3, block_rows=20)
    expected = set()
    for q in range(0, 150, 5):
        scores = [(-float(np.float64(values[q] @ values[i]).round(9)), i) for i in range(150) if i != q]
        expected |= {(q, rank, i) for rank, (_, i) in enumerate(sorted(scores)[:7], 1)}
    assert {(r.query_id, r["rank"], r.vec_id) for r in found.withColumn("score", F.round("score", 9)).collect()} == expected
    assert exact_top_k(frame.limit(0), frame, k=3).count() == 0
    assert exact_top_k(frame.where("vec_id < 3"), frame.where("vec_id = 1"), k=7).count() == 2


@pytest.mark.parametrize("cell_rows", [2048, 10])
def test_similar_vectors_match_brute_force(spark, cell_rows):
    values, frame = vectors(spark)
    scaled = values / np.linalg.norm(values, axis=1)[:, None]
    linked = (scaled @ scaled.T >= 0.98) & (np.arange(150)[:, None] % 2 == np.arange(150) % 2) & ~np.eye(150, dtype=bool)
    component = np.arange(150)
    for a, b in np.argwhere(linked):
        component[component == max(component[a], component[b])] = min(component[a], component[b])
    frame = frame.unionByName(spark.createDataFrame([(904, [0.0] * 6, 1, "x"), (905, values[0].tolist(), None, "x")], frame.schema))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_similar_vectors(frame, cell_rows=cell_rows).collect()}
    expected = {i: (int(linked[i].sum()), int(component[i]), int(component[i]) == i) for i in range(150)}
    assert found == expected | {i: (0, i, True) for i in range(900, 906)}
    assert link_similar_vectors(frame.limit(0)).count() == 0


def test_best_cuts_match_all_plans():
    rng = random.Random(4)
    for _ in range(200):
        points = [0]
        while len(points) < 9:
            points.append(points[-1] + rng.randint(1, 6))
        penalties = [rng.choice([0, 1, 3]) for _ in points]

        def cost(cuts):
            sizes = [points[b] - points[a] for a, b in zip(cuts, cuts[1:])]
            return 1e9 if max(sizes) > 8 else sum(0 if s in (4, 8) else 8 - s for s in sizes) + sum(penalties[c] for c in cuts[1:])

        plans = [[0, *(i for i in range(1, 8) if bits >> i & 1), 8] for bits in range(0, 256, 2)]
        assert cost(best_cuts(points, penalties, 8, (4, 8))) == min(map(cost, plans))


def test_packing_keeps_every_token_once(spark, tokenizer):
    texts = [*made_up_texts(30), "word " * 5000, "x" * 3000, None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(2)
    pieces = pack_documents(frame, tokenizer, window=256, flush_tokens=2000).toPandas()
    encode = packing.load_encoder(tokenizer)
    for name, group in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(group.token_ids), "<u4")
        assert ids.tolist() == [*encode(texts[name] or "").tolist(), 0] and set(group.doc_tokens) == {len(ids)}
        assert (group.start == group.length.cumsum() - group.length).all()
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert (group.offset == group.length.cumsum() - group.length).all() and group.length.sum() <= 256
    sizes = pieces.groupby("sequence_id").length.sum()
    assert sum(256 - s for s in sizes if s & (s - 1)) < 0.05 * sizes.sum()


def test_token_counts_match_the_library(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    texts = ["a  b\n\n c's <|endoftext|> É𝄞\u2028x", "one two " * 40000, "", None, "y" * 5000, "\u00a0 \t z  ", *made_up_texts(20)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").select(count_tokens(F.col("text"), tokenizer, piece_chars=1000).alias("n"))
    assert [r.n for r in frame.collect()] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert "".join(safe_pieces("ab cd  ef gh", 2)) == "ab cd  ef gh"


def test_long_runs_of_white_space_are_encoded(spark, tokenizer):
    from tokenizers import Tokenizer

    library, run = Tokenizer.from_file(tokenizer), " " * 1_100_000
    texts = ["x" + run + "y", "one two, " * 20_000 + run + "\n<|endoftext|> three" + " four" * 20_000]
    expected = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [packing.load_encoder(tokenizer)(t).tolist() for t in texts] == expected
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.n for r in frame.select(count_tokens(F.col("text"), tokenizer).alias("n")).collect()] == [len(e) for e in expected]
    assert {r.doc_id: r.doc_tokens for r in pack_documents(frame, tokenizer).select("doc_id", "doc_tokens").distinct().collect()} == {
        i: len(e) + 1 for i, e in enumerate(expected)}


def test_sources_meet_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 50), rng.choice(["a", "a", "a", "b", "c", None]), 1) for i in range(600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, target int")
    mixed = mix_sources(frame, word_count(F.col("text")), rows_per_range=50).toPandas()
    assert len(mixed) == 600 and (mixed.taken <= 2 * mixed["size"]).all()
    totals = mixed.groupby("source", dropna=False).agg({"target": "first", "taken": "sum", "size": "sum", "source_size": "first"})
    assert (abs(totals.target - totals.taken) <= 0.5).all() and (totals["size"] == totals.source_size).all()
    assert abs(totals.target.sum() - 1.5 * mixed["size"].sum()) < 1e-6
    again = mix_sources(frame.repartition(7), word_count(F.col("text")), rows_per_range=50).toPandas()
    assert mixed.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert mix_sources(frame.limit(0), word_count(F.col("text"))).count() == 0
