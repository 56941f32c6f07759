"""Removal of word passages that an earlier document already has.

A passage counts as repeated from ``window`` words on.  Instead of all windows, the
search hashes shorter anchors at the positions of a difference cover: for any two places
in two documents, some shift within one period brings both onto positions of the cover.
So every repeated window holds an anchor that both documents hash.  Only windows around
anchors found in several documents are then hashed whole and compared.

Documents are dealt into chunks of bounded size, and each step sends one entry per chunk
and distinct key, so a passage that a third of all documents share costs one entry per
chunk, not one per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.llm.arrow_text import byte_slices, span_hashes, string_bytes, word_hashes, word_spans
from lakecheck.llm.tables import bound_batches

#: Perfect difference sets by period: every residue is a difference of two members.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

_ANCHOR = np.uint64(0xFFFFFFFFFF000000)


def cover_for(window: int) -> tuple[int, np.ndarray, int]:
    """Period, cover (a mask over the period) and anchor length for a window of words."""
    period = max(p for p in COVERS if p <= (window + 1) // 2 or p == 1)
    mask = np.zeros(period, bool)
    mask[list(COVERS[period])] = True
    return period, mask, window - period + 1


class _Words:
    """Word hashes of some documents, with each word's place in its document."""

    def __init__(self, texts: pa.Array):
        self.data, self.offsets = string_bytes(texts)
        self.starts, self.ends, self.rows = word_spans(self.data, self.offsets)
        self.counts = np.diff(self.rows)
        self.document = np.repeat(np.arange(len(self.counts)), self.counts)
        self.place = np.arange(len(self.starts)) - self.rows[self.document]
        self.left = self.counts[self.document] - self.place

    def hashes(self, seed: int = 0) -> np.ndarray:
        return word_hashes(self.data, self.starts, self.ends, seed)


def _slices(table: pa.Table) -> Iterator[tuple[np.ndarray, _Words]]:
    """Rows of a chunk in slices of a few megabytes: their numbers and words."""
    texts = table["text"].combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks)
    for first, last in byte_slices(np.diff(string_bytes(texts)[1])):
        yield np.arange(first, last), _Words(texts.slice(first, last - first))


def _anchors(words: _Words, hashes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    period, mask, length = cover_for(window)
    at = np.flatnonzero(mask[words.place % period] & (words.left >= length))
    return at, span_hashes(hashes, at, at + length)


def _joined(parts: list[np.ndarray], kind) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _group_starts(*keys: np.ndarray) -> np.ndarray:
    """First position of every run of equal keys in sorted arrays."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.any([k[1:] != k[:-1] for k in keys], axis=0)
    return np.flatnonzero(new)


# What a row costs beside its text.  It also keeps chunks of short texts far below the 2^24 rows that an
# anchor can tell apart.
ROW_BYTES = 64


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: tuple[str, ...] = (),
    chunk_bytes: int = 8 << 20,
) -> DataFrame:
    """Remove each word that lies in a window of ``window`` words which also starts in a document with a smaller id.

    Returns the id column, ``kept_text`` (the text without the removed words and the
    white space after them), ``n_words``, ``n_removed`` and ``kept``, a struct of the
    columns named in ``keep``.  Windows are judged on the input, not on what is left.
    Ids are integers; words are runs of characters other than ASCII white space.

    A null text has no words and stays null.  Rows with a null id are left as they are
    and are nobody's earlier document; rows with equal ids don't affect each other.  Texts
    shorter than the window are left alone, an empty table gives no rows, and columns not
    in ``keep`` are ignored.
    """
    bound_batches(documents.sparkSession)
    size = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + ROW_BYTES
    total = documents.agg(F.sum(size)).first()[0] or 0
    # Each chunk sends something to each bucket, so chunks grow with the root of the input, up to 256 MB.
    chunk_bytes = max(chunk_bytes, min(256 << 20, 256 * math.isqrt(total)))
    chunks = max(1, math.ceil(total / chunk_bytes))
    kept_fields = F.struct(*(F.col(c) for c in keep)) if keep else F.struct(F.lit(None).cast("string").alias("none"))
    rows = documents.select(
        F.pmod(F.xxhash64(id_column, text_column), F.lit(chunks)).cast("int").alias("chunk"),
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), kept_fields.alias("kept"))

    def deal(chunk: int, order: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """One row per bucket with the entries whose ``order`` falls into it; it is sorted."""
        edges = [(b << 64) // chunks for b in range(1, chunks)]
        cuts = [0, *np.searchsorted(order, np.array(edges, np.uint64)).tolist(), len(order)]
        used = [b for b in range(chunks) if cuts[b + 1] > cuts[b]]
        return pa.table({
            "bucket": pa.array(used, pa.int32()), "chunk": pa.array([chunk] * len(used), pa.int32()),
            **{n: pa.array([c[cuts[b] : cuts[b + 1]].tobytes() for b in used], pa.binary()) for n, c in columns.items()}})

    def find_anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        """Distinct anchors of a chunk; those that several of its documents have are listed twice."""
        found = [np.zeros(0, np.uint64)]
        for numbers, words in _slices(table):
            at, anchors = _anchors(words, words.hashes(), window)
            found.append(anchors & _ANCHOR | numbers[words.document[at]].astype(np.uint64))
        code = np.sort(np.concatenate(found))
        first = _group_starts(code & _ANCHOR)
        last = np.append(first[1:], len(code)) - 1
        anchors = np.repeat(code[first] & _ANCHOR, 1 + (code[first] != code[last]))
        return deal(key[0].as_py(), anchors, keys=_packed(anchors))

    def shared_anchors(table: pa.Table) -> pa.Table:
        """For each chunk, the anchors that other documents have too."""
        parts = [_unpacked(k) for k in table["keys"].to_pylist()]
        keys = np.sort(np.concatenate(parts))
        twice = np.unique(keys[1:][keys[1:] == keys[:-1]])
        hits = [np.unique(p[_contains(twice, p)]) for p in parts]
        return pa.table({"chunk": table["chunk"], "keys": pa.array([_packed(h).tobytes() for h in hits], pa.binary())})

    def find_windows(key: tuple[pa.Scalar, ...], table: pa.Table, anchors: pa.Table) -> pa.Table:
        """Distinct windows around shared anchors, with the smallest id that has each in this chunk."""
        shared = np.sort(_unpacked(b"".join(anchors["keys"].to_pylist())))
        ids = table["id"].fill_null(0).to_numpy()
        known = table["id"].is_valid().to_numpy()
        period = cover_for(window)[0]
        found: list[list[np.ndarray]] = [[], [], []]
        for numbers, words in _slices(table) if len(shared) else ():
            hashes = words.hashes()
            at, keys = _anchors(words, hashes, window)
            marks = np.zeros(len(hashes) + period + 1, np.int64)
            marks[at + 1] = _contains(shared, keys & _ANCHOR)
            marks = np.cumsum(marks)
            start = np.arange(len(hashes))
            near = (marks[start + period] > marks[start]) & (words.left >= window) & known[numbers][words.document]
            start = start[near]
            found[0].append(span_hashes(hashes, start, start + window))
            found[1].append((span_hashes(words.hashes(1), start, start + window, 1) >> np.uint64(32)).astype(np.uint32))
            found[2].append(ids[numbers[words.document[start]]])
        keys, checks, owners = (_joined(f, t) for f, t in zip(found, (np.uint64, np.uint32, np.int64)))
        order = np.lexsort((owners, checks, keys))
        keys, checks, owners = keys[order], checks[order], owners[order]
        first = _group_starts(keys, checks)
        last = np.append(first[1:], len(keys)) - 1
        several = owners[first] != owners[last] if len(first) else np.zeros(0, bool)
        return deal(key[0].as_py(), keys[first], keys=keys[first], checks=checks[first], owners=owners[first], several=several)

    def earliest_windows(table: pa.Table) -> pa.Table:
        """For each chunk, the windows that some of its documents repeat, with the smallest id of all."""
        parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        keys = np.concatenate(parts)
        checks, owners, several = (
            np.frombuffer(b"".join(table[c].to_pylist()), t) for c, t in (("checks", np.uint32), ("owners", np.int64), ("several", bool)))
        order = np.lexsort((owners, checks, keys))
        first = _group_starts(keys[order], checks[order])
        earliest = np.empty_like(owners)
        earliest[order] = np.repeat(owners[order][first], np.diff(np.append(first, len(keys))))
        hit = several | (earliest < owners)
        cuts = np.cumsum([len(p) for p in parts])[:-1]
        split = [(k[h].tobytes(), e[h].tobytes()) for k, e, h in zip(parts, np.split(earliest, cuts), np.split(hit, cuts))]
        return pa.table({"chunk": table["chunk"], "keys": [s[0] for s in split], "owners": [s[1] for s in split]})

    def cut(key: tuple[pa.Scalar, ...], table: pa.Table, windows: pa.Table) -> pa.Table:
        """Rebuild every text without the words that repeated windows cover."""
        keys = np.frombuffer(b"".join(windows["keys"].to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(windows["owners"].to_pylist()), np.int64)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        ids, known = table["id"].fill_null(0).to_numpy(), table["id"].is_valid().to_numpy()
        texts, counts, removed = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for numbers, words in _slices(table):
            gone = np.zeros(len(words.starts) + 1, np.int64)
            start = np.flatnonzero(words.left >= window)
            if len(keys) and len(start):
                hashes = span_hashes(words.hashes(), start, start + window)
                place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                row = numbers[words.document[start]]
                start = start[(keys[place] == hashes) & (owners[place] < ids[row]) & known[row]]
                gone[start] += 1
                gone[start + window] -= 1
            covered = np.cumsum(gone[:-1]) > 0
            counts.append(words.counts)
            removed.append(np.bincount(words.document[covered], minlength=len(numbers)))
            texts.append(_without(words, covered))
        known_text = pa.array(table["text"].is_valid().to_numpy())
        text = pc.if_else(known_text, pa.concat_arrays(texts).cast(pa.string()), pa.scalar(None, pa.string()))
        return pa.table({
            "id": table["id"], "kept_text": text, "n_words": np.concatenate(counts), "n_removed": np.concatenate(removed), "kept": table["kept"]})

    anchors = rows.groupBy("chunk").applyInArrow(find_anchors, "bucket int, chunk int, keys binary")
    shared = anchors.groupBy("bucket").applyInArrow(shared_anchors, "chunk int, keys binary")
    windows = rows.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInArrow(
        find_windows, "bucket int, chunk int, keys binary, checks binary, owners binary, several binary")
    repeated = windows.groupBy("bucket").applyInArrow(earliest_windows, "chunk int, keys binary, owners binary")
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()), T.StructField("kept", rows.schema["kept"].dataType)])
    result = rows.groupBy("chunk").cogroup(repeated.groupBy("chunk")).applyInArrow(cut, schema)
    return result.withColumn("id", F.col("id").cast(documents.schema[id_column].dataType)).withColumnRenamed("id", id_column)


def _packed(anchors: np.ndarray) -> np.ndarray:
    """The five high bytes of each anchor; the low three are free for a document's number."""
    return anchors.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 3:]


def _unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 5, 8), np.uint8)
    out[:, 3:] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return out.view("<u8").ravel()


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _without(words: _Words, covered: np.ndarray) -> pa.Array:
    """The documents' texts without the covered words and the white space after each."""
    data, offsets = words.data, words.offsets
    if covered.any():
        following = np.append(words.starts[1:], len(data))
        stops = np.minimum(following, offsets[1:][words.document])
        edges = np.zeros(len(data) + 1, np.int32)
        edges[words.starts[covered]] += 1
        edges[stops[covered]] -= 1
        stays = np.cumsum(edges[:-1]) == 0
        data, offsets = data[stays], np.append(0, np.cumsum(stays))[offsets]
    buffers = [None, pa.py_buffer(offsets.astype(np.int64).tobytes()), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
