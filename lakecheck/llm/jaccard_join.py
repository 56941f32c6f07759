"""Exact similarity join of documents on the Jaccard similarity of their word shingles.

Grouped prefix join: shingles have a global order, rare ones first, and two similar sets
must share one of their first few shingles.  Documents with equal sets are one set, and
sets with the same size and the same prefix are one group.  Groups that share a prefix
shingle are paired, pairs whose sizes or positions rule a link out are dropped, and the
members of the others are compared on their full sets.

Every set also has a bitmap in which each of its shingles flips one bit.  Shared shingles
cancel out between two bitmaps, so the bits that differ are a lower bound of the
shingles that do; a group keeps the bits that all its members have or lack.  The bound
is part of the join condition, and drops most pairs just below the threshold.  Pairs that
pass it are held against longer bitmaps, in proportion to the sets, before any text is read.

What is asked for are the classes of linked documents, so pairs inside a class found
already need no comparison.  A first pass compares each set only with the smallest id
among those of similar size that share a shingle; a second pass compares whatever still
shares a shingle across different classes.  No list of near copies is expanded into all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.llm.arrow_text import byte_slices, mixed, span_hashes, string_bytes, word_hashes, word_spans
from lakecheck.llm.components import connected_components
from lakecheck.llm.tables import bound_batches, remove, stored

SLOTS = 1 << 16
FILTER_SLOTS = 1 << 18
RECALLED = 8
BITMAP = ("bits0", "bits1", "bits2", "bits3")
SETS = "id long, n int, prefix array<long>, prefix_key long, set_key1 long, set_key2 long, " + ", ".join(f"{b} long" for b in BITMAP) + ", bitmap binary"


def _shingles(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingle hashes in slices of rows: first row, hashes, and each row's offset in them."""
    data, offsets = string_bytes(texts)
    for first, last in byte_slices(np.diff(offsets)):
        part = data[offsets[first] : offsets[last]]
        part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint8)
        starts, ends, rows = word_spans(part, offsets[first : last + 1] - offsets[first])
        hashes, counts = word_hashes(part, starts, ends), np.diff(rows)
        left = np.repeat(rows[1:], counts) - np.arange(len(starts))
        opening = np.zeros(len(starts), bool)
        opening[rows[:-1][counts > 0]] = True
        at = np.flatnonzero((left >= words) | opening)
        yield first, span_hashes(hashes, at, at + np.minimum(left[at], words)), np.searchsorted(at, rows)


def slot_ranks(texts: DataFrame, words: int) -> np.ndarray:
    """Rank of every hash slot by how many shingles fall into it, rare first.

    The table has a fixed size.  Any order gives right results; this one keeps frequent
    shingles out of the prefixes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for _, hashes, _ in _shingles(batch.column(0), words):
                counts += np.bincount((hashes & np.uint64(SLOTS - 1)).astype(np.int64), minlength=SLOTS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"slot": used.astype(np.int32), "n": counts[used]})

    totals = texts.select("text").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SLOTS, np.int64)
    counts[totals["slot"].to_numpy()] = totals["n"].to_numpy()
    ranks = np.empty(SLOTS, np.uint64)
    ranks[np.argsort(counts, kind="stable")] = np.arange(SLOTS, dtype=np.uint64)
    return ranks


def _sets(texts: pa.Array, words: int, ranks: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as numbers that sort in the global order."""
    for _, hashes, ends in _shingles(texts, words):
        tokens = ranks[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)] << np.uint64(48) | hashes >> np.uint64(16)
        for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield np.unique(tokens[a:b])


def parity_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Bits flipped once per shingle, at least twice as many as shingles and a power of two."""
    size = max(256, 1 << (2 * len(tokens) - 1).bit_length())
    return (np.bincount((mixed(tokens, 5) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(np.uint8)


def differing_bits(a: bytes, b: bytes) -> int:
    """Bits in which two bitmaps differ; the longer one is folded to the length of the other."""
    left, right = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    right = np.bitwise_xor.reduce(right.reshape(-1, len(left)), axis=0)
    return int(np.bitwise_count(left ^ right).sum())


def link_similar_documents(
    documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return the id, ``n_shingles`` and ``component_id`` for every document.

    A document's set holds its distinct shingles of ``words`` consecutive words (A-Z
    lower-cased); a shorter text is one shingle.  Two documents link when the shared
    shingles are at least ``percent`` percent of all their shingles, and
    ``component_id`` is the smallest id reachable by links.  Ids are integers.

    A null text or one without words has no shingles and links with nothing.  A null id
    stays null in ``component_id`` and its row links with nothing.  Repeated rows have
    the same component, an empty table gives no rows, and other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ranks = slot_ranks(rows, words)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prefixes, keys, flips, bitmaps = [], [], [], [], []
            for tokens in _sets(batch.column(1), words, ranks):
                n = len(tokens)
                prefix = tokens[: n + (-n * percent // 100) + 1] if n else tokens
                sizes.append(n)
                prefixes.append(prefix.view(np.int64))
                bitmap = parity_bitmap(tokens)
                bitmaps.append(np.packbits(bitmap).tobytes())
                flips.append(bitmap.reshape(-1, 256).sum(0) & 1)
                keys.append([mixed(prefix, 2).sum(), mixed(tokens, 3).sum(), mixed(tokens, 4).sum()])
            keys = np.array(keys, np.uint64).reshape(-1, 3).view(np.int64)
            bits = np.packbits(np.array(flips, np.uint8).reshape(-1, 256), axis=1).view(np.int64)
            ends = np.append(0, np.cumsum([len(p) for p in prefixes])).astype(np.int32)
            values = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "n": np.array(sizes, np.int32), "prefix": pa.ListArray.from_arrays(pa.array(ends), pa.array(values)),
                "prefix_key": keys[:, 0], "set_key1": keys[:, 1], "set_key2": keys[:, 2],
                **dict(zip(BITMAP, bits.T)), "bitmap": pa.array(bitmaps, pa.binary())})

    described = stored(rows.mapInArrow(describe, SETS), "sets")
    same_set = ["n", "set_key1", "set_key2"]
    sets = described.where("n > 0 and id is not null").groupBy(same_set).agg(
        F.min("id").alias("rep"), *(F.first(c).alias(c) for c in ("prefix_key", *BITMAP)))
    sets = stored(sets, "distinct-sets")

    same_group = ["n", "prefix_key"]
    groups = sets.groupBy(same_group).agg(
        F.min("rep").alias("group"),
        F.struct(*(F.bit_and(b).alias(b) for b in BITMAP)).alias("have"),
        F.struct(*(F.bit_and(F.bitwise_not(b)).alias(b) for b in BITMAP)).alias("lack"))
    groups = stored(groups, "groups")
    facts = ["n", "have", "lack"]
    entries = described.select("id", "prefix").join(groups.select(F.col("group").alias("id")), "id").select(
        F.col("id").alias("group"), F.posexplode("prefix").alias("at", "token"))
    shared = entries.groupBy("token").agg(F.count("*").alias("groups")).where("groups > 1").select("token")
    entries = stored(entries.join(shared, "token").join(groups, "group").select("token", "group", "prefix_key", "at", *facts), "prefixes")
    members = sets.select("n", "prefix_key", "rep")

    # First pass: the smallest id in each band of sizes is compared with the others of the band.
    band = F.floor(F.log("n") / (math.log(100 / percent) or 1e-9))
    banded = entries.withColumn("band", band)
    centers = banded.groupBy("token", "band").agg(F.min(F.struct("group", "at", *facts)).alias("center"))
    meets = banded.join(centers, ["token", "band"]).where(
        (F.col("group") > F.col("center.group")) & _may_link(lambda c: F.col(c), lambda c: F.col(f"center.{c}"), percent))
    outside = meets.select(F.col("center.group").alias("a"), *same_group).distinct().join(members, same_group).select("a", F.col("rep").alias("b"))
    inside = members.join(groups.select(*same_group, "group"), same_group).where("rep > `group`").select(F.col("group").alias("a"), F.col("rep").alias("b"))
    links = _verified(rows, described, outside.unionByName(inside), words, percent, ranks)
    classes = stored(connected_components(links), "first-classes")

    # Second pass: sets that share a prefix shingle but are in different classes so far.
    labelled = stored(members.join(classes, F.col("rep") == F.col("node"), "left").select(
        *same_group, "rep", F.coalesce("component", "rep").alias("class")), "classes")
    parts = labelled.select(*same_group, "class").distinct()
    listed = entries.join(parts, same_group)
    open_tokens = listed.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("token")
    listed = listed.join(open_tokens, "token").select("token", "prefix_key", "at", "class", *facts)
    across = pairs_across_classes(listed, percent)
    x, y = (parts.select(*same_group, F.col("class").alias(f"class_{side}")) for side in "ab")
    within = x.join(y, same_group).where("class_a < class_b").select(
        *(F.col(c).alias(f"{c}_{side}") for side in "ab" for c in same_group), "class_a", "class_b")
    pairs = across.select(within.columns).unionByName(within).distinct()
    for side in "ab":
        place = [f"{c}_{side}" for c in (*same_group, "class")]
        pairs = pairs.join(labelled.select(*(F.col(c.removesuffix(f"_{side}")).alias(c) for c in place), F.col("rep").alias(side)), place)
    more = _verified(rows, described, pairs.select("a", "b"), words, percent, ranks)
    remove(entries, labelled, classes)
    classes = connected_components(links.unionByName(more))

    named = sets.select(*same_set, "rep").join(classes, F.col("rep") == F.col("node"), "left").select(
        *same_set, F.coalesce("component", "rep").alias("component"))
    result = described.select("id", *same_set).join(named, same_set, "left")
    result = stored(result.select(
        F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")), "similar")
    remove(described, sets, groups, links, more)
    return result


def pairs_across_classes(listed: DataFrame, percent: int) -> DataFrame:
    """Groups of different classes that share a prefix shingle and may link.

    Near copies just below the threshold share most of their prefix, and a pair would come
    once per shared shingle.  It is left out where the ``RECALLED`` listed shingles before it
    in both groups also have one in common.  The first shared shingle always brings the pair.
    """
    earlier = Window.partitionBy("n", "prefix_key", "class").orderBy("at").rowsBetween(-RECALLED, -1)
    listed = listed.withColumn("before", F.collect_list("token").over(earlier))
    left, right = (listed.select("token", *(F.col(c).alias(f"{c}_{side}") for c in listed.columns if c != "token")) for side in "ab")
    return left.join(right, (left["token"] == right["token"]) & (F.col("class_a") < F.col("class_b")) & _may_link(
        lambda c: F.col(f"{c}_a"), lambda c: F.col(f"{c}_b"), percent) & ~F.arrays_overlap("before_a", "before_b")).drop("token")


def _may_link(a: Callable[[str], Column], b: Callable[[str], Column], percent: int) -> Column:
    """Whether sizes, places in the order and bitmaps leave room for enough shared shingles."""
    met = F.least(a("at"), b("at")) + F.least(a("n") - a("at"), b("n") - b("at"))
    differ = sum(
        (F.bit_count(a("have")[bits].bitwiseAND(b("lack")[bits]).bitwiseOR(a("lack")[bits].bitwiseAND(b("have")[bits]))) for bits in BITMAP),
        F.lit(0))
    # With s shared shingles of n1 + n2, the link needs 100 s >= percent (n1 + n2 - s).
    total = a("n") + b("n")
    return (
        (100 * F.least(a("n"), b("n")) >= percent * F.greatest(a("n"), b("n")))
        & ((100 + percent) * met >= percent * total)
        & ((100 + percent) * (total - differ) >= 2 * percent * total)
    )


def _verified(
    rows: DataFrame, described: DataFrame, pairs: DataFrame, words: int, percent: int, ranks: np.ndarray
) -> DataFrame:
    """A table of those pairs (``a``, ``b``) whose full shingle sets link."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last_a, own, linked = None, None, []
            lengths = np.diff(string_bytes(batch.column(2))[1]) + np.diff(string_bytes(batch.column(3))[1])
            for first, last in byte_slices(lengths):
                part = batch.slice(first, last - first)
                for a, text, other in zip(part.column(0).to_pylist(), part.column(2), _sets(part.column(3), words, ranks)):
                    if last_a != a:
                        last_a, own = a, next(_sets(pa.array([text.as_py()]), words, ranks))
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    linked.append(100 * shared >= percent * (len(own) + len(other) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = batch.column(2).to_numpy()
            differ = np.array([differing_bits(a, b) for a, b in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())], np.int64)
            fits = (100 + percent) * (total - differ) >= 2 * percent * total
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(fits))

    bitmaps = described.select("id", "n", "bitmap").dropDuplicates(["id"])
    pairs = pairs.distinct()
    for side in "ab":
        pairs = pairs.join(bitmaps.select(*(F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in bitmaps.columns)), side)
    pairs = pairs.select("a", "b", (F.col("n_a") + F.col("n_b")).cast("long").alias("total"), "bitmap_a", "bitmap_b")
    pairs = stored(pairs.mapInArrow(sift, "a long, b long"), "pairs")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    # A table of at most FILTER_SLOTS hash slots keeps most other texts out of the shuffle.
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_SLOTS)).alias("slot")
    near = rows.withColumn("slot", slot).join(F.broadcast(ids.select(slot).distinct()), "slot", "left_semi")
    texts = stored(near.join(ids, "id").select("id", "text").dropDuplicates(["id"]), "texts")
    both = pairs.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").join(
        texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    links = stored(both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long"), "links")
    remove(pairs, texts)
    return links
