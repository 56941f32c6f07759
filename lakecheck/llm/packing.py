"""Packing of documents into fixed-length training sequences, in order.

The token stream of a partition is cut into windows of at most ``window`` tokens.
Dynamic programming picks the cuts among document ends, sentence ends and, inside
sentences longer than ``stride`` tokens, every ``stride`` tokens.  A plan costs one
per padding token plus a penalty for each cut that splits a document or a sentence.
The best predecessor of a cut is a sliding-window minimum, kept in a monotone queue,
so the work is linear in the number of possible cuts.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakecheck.llm.arrow_text import byte_slices, string_bytes
from lakecheck.llm.tables import bound_batches
from lakecheck.llm.tokenizer import load_encoder, sentence_marks

SPLIT_DOCUMENT, SPLIT_SENTENCE = 1.0, 4.0


def best_cuts(points: list[int], penalties: list[float], window: int, unpadded: tuple[int, ...] = ()) -> list[int]:
    """Choose cuts from ``points`` (ascending, first 0) that end at the last point at least cost.

    A sequence costs ``window`` minus its length, or nothing if its length is in
    ``unpadded``, plus the penalty of the point it ends at.  Neighbouring points are at
    most ``window`` apart.  Returns the indices of the chosen points, first and last
    included; of equal plans the one with the earlier predecessor wins.
    """
    cost, previous = [0.0] * len(points), [0] * len(points)
    at = np.asarray(points)
    exact: dict[int, list[int]] = {}
    for length in unpadded:
        found = np.minimum(np.searchsorted(at, at - length), len(at) - 1)
        for j in np.flatnonzero(at[found] == at - length).tolist():
            exact.setdefault(j, []).append(int(found[j]))
    queue: deque[tuple[float, int, int]] = deque([(0.0, 0, 0)])
    for j in range(1, len(points)):
        end = points[j]
        while queue[0][1] < end - window:
            queue.popleft()
        value, _, i = queue[0]
        value += window - end
        if j in exact:
            for other in exact[j]:
                if cost[other] < value:
                    value, i = cost[other], other
        value += penalties[j]
        cost[j], previous[j] = value, i
        key = value + end
        while queue and queue[-1][0] > key:
            queue.pop()
        queue.append((key, end, j))
    chosen = [len(points) - 1]
    while chosen[-1]:
        chosen.append(previous[chosen[-1]])
    return chosen[::-1]


def cut_points(ids: np.ndarray, ends: np.ndarray, opens: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Possible cuts inside and at the end of one document, with their penalties."""
    marks = ends[np.minimum(ids, len(ends) - 1)]
    follow = opens[np.minimum(ids, len(opens) - 1)]
    sentence = np.flatnonzero(marks[:-1] & follow[1:]) + 1
    points = np.append(sentence[sentence < len(ids)], len(ids))
    penalties = np.full(len(points), SPLIT_DOCUMENT)
    penalties[-1] = 0.0
    gaps = np.diff(points, prepend=0)
    if gaps.max() > stride:
        extra = np.concatenate([np.arange(p - g + stride, p, stride) for p, g in zip(points, gaps) if g > stride])
        points, penalties = np.append(points, extra), np.append(penalties, np.full(len(extra), SPLIT_SENTENCE))
        order = np.argsort(points, kind="stable")
        points, penalties = points[order], penalties[order]
    return points, penalties


class _Stream:
    """Tokens of one partition that are not yet in a finished sequence."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.unpadded = tuple(1 << k for k in range(window.bit_length()) if window >> 2 <= 1 << k <= window)
        self.ids: list[np.ndarray] = []
        self.documents: list[tuple] = []  # id, tokens of the document before the stream's first, length, all tokens
        self.points: list[np.ndarray] = [np.zeros(1, np.int64)]
        self.penalties: list[np.ndarray] = [np.zeros(1)]
        self.size = 0

    def add(self, document, ids: np.ndarray, points: np.ndarray, penalties: np.ndarray) -> None:
        self.ids.append(ids)
        self.documents.append((document, 0, len(ids), len(ids)))
        self.points.append(points + self.size)
        self.penalties.append(penalties)
        self.size += len(ids)

    def finish(self, last: bool) -> dict[str, list]:
        """Pack the stream; unless it is the last, its final sequence stays open for what follows."""
        points, ids = np.concatenate(self.points), np.concatenate(self.ids)
        penalties = np.concatenate(self.penalties)
        chosen = best_cuts(points.tolist(), penalties.tolist(), self.window, self.unpadded)
        if not last:
            chosen = chosen[:-1]
        cuts = points[chosen]
        lengths = np.array([d[2] for d in self.documents])
        begins = np.cumsum(lengths) - lengths
        starts = np.union1d(cuts[:-1], begins[begins < cuts[-1]])
        stops = np.append(starts[1:], cuts[-1])
        owner = np.searchsorted(begins, starts, side="right") - 1
        place = np.searchsorted(cuts, starts, side="right") - 1
        docs = [self.documents[i] for i in owner.tolist()]
        out = {
            "document": [d[0] for d in docs],
            "start": starts - begins[owner] + np.array([d[1] for d in docs], np.int64),
            "length": stops - starts,
            "doc_tokens": [d[3] for d in docs],
            "sequence_id": self.sequence + place,
            "offset": starts - cuts[place],
            "token_ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts.tolist(), stops.tolist())],
        }
        self.sequence += len(cuts) - 1
        done = int(cuts[-1])
        kept = range(int(np.searchsorted(begins + lengths, done, side="right")), len(lengths))
        rest = []
        for i in kept:
            name, before, length, total = self.documents[i]
            used = max(0, done - int(begins[i]))
            rest.append((name, before + used, length - used, total))
        self.documents, self.ids, self.size = rest, [ids[done:]], len(ids) - done
        self.points, self.penalties = [points[chosen[-1]:] - done], [penalties[chosen[-1]:]]
        return out


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 1024,
    separator: int = 0,
    stride: int = 32,
    flush_tokens: int = 1 << 18,
) -> DataFrame:
    """Pack every document, in the order of the input's partitions, into sequences of ``window`` tokens.

    A document is its text's ids followed by ``separator``.  Returns one row per piece:
    the id column, ``start`` (ids of the document before the piece), ``length``,
    ``doc_tokens`` (separator included), ``sequence_id``, ``offset`` (place in the
    sequence) and ``token_ids`` (little-endian unsigned 32-bit).  Every id is in exactly
    one piece.  Sequences are meant to be padded to ``window`` unless their length is a
    power of two, and the plan counts padding that way.

    Partitions are packed on their own, without a shuffle; only their last sequences
    can be short.  A null or empty text is its separator alone, repeated rows are packed
    each, a null id is kept, an empty table gives no rows and other columns are ignored.
    """
    bound_batches(documents.sparkSession)
    kind = documents.schema[id_column].dataType
    fields = [("document", kind), ("start", T.LongType()), ("length", T.LongType()), ("doc_tokens", T.LongType()),
              ("sequence_id", T.LongType()), ("offset", T.LongType()), ("token_ids", T.BinaryType())]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer_file)
        ends, opens = sentence_marks(tokenizer_file)
        stream = _Stream(window, TaskContext.get().partitionId() << 36)
        schema = None
        for batch in batches:
            schema = schema or pa.schema([
                ("document", batch.schema.field(0).type), *((n, pa.int64()) for n, _ in fields[1:6]), ("token_ids", pa.binary())])
            lengths = np.diff(string_bytes(batch.column(1))[1])
            for first, last in byte_slices(lengths):
                part = batch.slice(first, last - first)
                for name, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(encode(text) if text else np.zeros(0, np.uint32), np.uint32(separator))
                    stream.add(name, ids, *cut_points(ids, ends, opens, stride))
                    if stream.size >= flush_tokens:
                        yield pa.RecordBatch.from_pydict(stream.finish(last=False), schema)
        if stream.size:
            yield pa.RecordBatch.from_pydict(stream.finish(last=True), schema)

    chosen = documents.select(F.col(id_column).alias("document"), F.col(text_column).alias("text"))
    packed = chosen.mapInArrow(pack, T.StructType([T.StructField(n, t) for n, t in fields]))
    return packed.withColumnRenamed("document", id_column)
