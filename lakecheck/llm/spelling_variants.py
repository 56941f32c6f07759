"""Groups of words that are spelled almost alike.

Two words are near if one inserted, deleted or replaced letter makes them equal.  One such
edit changes the counts of a word's letters by two at most, so near words are close in the
space of letter counts.  That space is cut into cells by a k-d tree over a sample.  Every
word goes to its own cell and, as a question, to all cells that one edit can reach; inside
a cell a second k-d tree finds the words with close counts, of the same length or one letter
shorter, and the order of the letters is then compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"A-Za-zÀ-ÿ"

#: Letters are counted in this many columns, by code point; the word's length is one more.
COLUMNS = 64
MOST = 30_000
LEAF_WORDS = 128


def letter_counts(words: list[str]) -> np.ndarray:
    """Counts of each word's letters and its length; beyond ``MOST`` they stay there, which brings no two words further apart."""
    lengths = np.array([len(w) for w in words], np.int64)
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % COLUMNS
    place = np.repeat(np.arange(len(words)), lengths) * COLUMNS + points
    counts = np.bincount(place, minlength=len(words) * COLUMNS).reshape(-1, COLUMNS)
    return np.minimum(np.column_stack([counts, lengths]), MOST).astype(np.int16)


def odd_counts(counts: np.ndarray) -> np.ndarray:
    """One bit for each letter, set where its count is odd; one edit changes two bits at most."""
    return np.packbits((counts[:, :-1] & 1).astype(np.uint8), axis=1).view(np.uint64).ravel()


class Box:
    """A node of a k-d tree: the bounds of its points, and either two halves or the points' rows."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, most: int, bounds: tuple[np.ndarray, np.ndarray] | None = None):
        """Without ``bounds`` every box is as small as its points; with them, the boxes fill the bounds."""
        here = points[rows]
        self.low, self.high = bounds or (here.min(0), here.max(0))
        self.rows, self.halves = rows, ()
        if len(rows) <= most:
            return
        cut = np.floor(here.mean(0)).astype(np.int16)
        below = here <= cut
        column = np.abs(below.mean(0) - 0.5).argmin()
        below = below[:, column]
        if below.all():
            return
        left = right = None
        if bounds:
            left, right = (self.low, self.high.copy()), (self.low.copy(), self.high)
            left[1][column], right[0][column] = cut[column], cut[column] + 1
        self.halves = (Box(points, rows[below], most, left), Box(points, rows[~below], most, right))

    def reached(self, asked: np.ndarray) -> np.ndarray:
        """Which words can become one in this box by replacing or deleting one letter."""
        more = np.maximum(asked[:, :-1] - self.high[:-1], 0).sum(1)
        fewer = np.maximum(self.low[:-1] - asked[:, :-1], 0).sum(1)
        length = asked[:, -1]
        replaced = (fewer <= 1) & (length >= self.low[-1]) & (length <= self.high[-1])
        deleted = (fewer == 0) & (length > self.low[-1]) & (length - 1 <= self.high[-1])
        return (more <= 1) & (replaced | deleted | (length == MOST))

    def search(self, words: np.ndarray, asking: np.ndarray) -> Iterator[tuple[Box, np.ndarray]]:
        """Each leaf with the rows of the words that reach it."""
        asking = asking[self.reached(words[asking])]
        if len(asking) and self.halves:
            for half in self.halves:
                yield from half.search(words, asking)
        elif len(asking):
            yield self, asking


def half_hashes(words: list[str]) -> np.ndarray:
    """Hashes of each word's two halves, for pairs in which it is as long as the other and in which it is one letter shorter.

    One edit leaves one half of the longer word as it is, at the same end of the other word.
    """
    halves = [(hash(w[: n // 2]), hash(w[len(w) - n + n // 2 :])) for w in words for n in (len(w), len(w) + 1)]
    return np.array(halves, np.int64).reshape(-1, 2, 2)


def one_edit_apart(word: str, other: str) -> bool:
    """Whether replacing or deleting one letter of ``word`` gives ``other``, which is no longer than it."""
    at = next((i for i, (a, b) in enumerate(zip(word, other)) if a != b), len(other))
    return word != other and word[at + 1 :] == (other[at + 1 :] if len(word) == len(other) else other[at:])


def _near_words(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
    """Both directions of every near pair of which the cell holds the shorter word, or the other of equal length."""
    words = cell["word"].to_pylist()
    counts, lengths = letter_counts(words), np.array([len(w) for w in words])
    odd, halves, own = odd_counts(counts), half_hashes(words), np.flatnonzero(cell["own"].to_numpy())
    pairs = []
    for box, asking in Box(counts, own, LEAF_WORDS).search(counts, np.arange(len(words))) if len(own) else ():
        step = max(1, (1 << 22) // len(box.rows))
        for first in range(0, len(asking), step):
            some = asking[first : first + step]
            a, b = np.nonzero(np.bitwise_count(odd[some][:, None] ^ odd[box.rows]) <= 2)
            a, b = some[a], box.rows[b]
            longer = lengths[a] - lengths[b]
            fits = (longer >= 0) & (longer <= 1)
            a, b, longer = a[fits], b[fits], longer[fits]
            close = (halves[a, 0] == halves[b, longer]).any(1)
            for x, y in zip(a[close].tolist(), b[close].tolist()):
                if one_edit_apart(words[x], words[y]):
                    pairs.append((x, y))
                    if len(words[x]) > len(words[y]):
                        pairs.append((y, x))
    left, right = np.array(pairs, np.int64).reshape(-1, 2).T
    return pa.table({"word": cell["word"].take(pa.array(left)), "near": cell["word"].take(pa.array(right)), "near_n": cell["n"].take(pa.array(right))})


def near_words(words: DataFrame, cell_words: int = 1 << 14) -> DataFrame:
    """Return ``word``, ``near`` and ``near_n`` for every near pair, in both directions.

    ``words`` has distinct strings in ``word`` and a count in ``n``.  Cells hold about
    ``cell_words`` words, whatever their number: the tree that cuts them is grown from one
    word in ``cell_words`` / 32.  The sample decides on the sizes of the cells alone.
    """
    sample = words.where(F.pmod(F.xxhash64("word"), F.lit(max(1, cell_words // 32))) == 0).select("word").toArrow()
    points = letter_counts(sample["word"].to_pylist())
    everywhere = np.zeros(COLUMNS + 1, np.int16), np.full(COLUMNS + 1, np.iinfo(np.int16).max)
    tree = Box(points, np.arange(len(points)), 32, everywhere)
    leaves, open_boxes = {}, [tree]
    while open_boxes:
        box = open_boxes.pop()
        box.rows = np.zeros(0, np.int64)
        open_boxes.extend(box.halves)
        if not box.halves:
            leaves[tuple(box.low) + tuple(box.high)] = len(leaves)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column(0).to_pylist())
            for box, asking in tree.search(counts, np.arange(len(counts))):
                inside = ((counts[asking] >= box.low) & (counts[asking] <= box.high)).all(1)
                part = batch.take(pa.array(asking))
                number = np.full(len(asking), leaves[tuple(box.low) + tuple(box.high)], np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(inside), *part.columns], ["cell", "own", "word", "n"])

    routed = words.select("word", "n").mapInArrow(route, "cell int, own boolean, word string, n long")
    return routed.groupBy("cell").applyInArrow(_near_words, "word string, near string, near_n long")


def group_spelling_variants(
    texts: DataFrame, text_column: str = "text", least_letters: int = 7, least_count: int = 2, dominance: int = 10
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every word of the texts.

    Words are unbroken runs of at least ``least_letters`` Latin letters, A-Z lower-cased,
    that occur ``least_count`` times or more; ``n`` is how often and ``n_near`` the number of
    near words.  The ``form`` of a word is its most frequent near word (ties: the first in
    code-point order) if that is at least ``dominance`` times as frequent, else null, and
    ``form_n`` its count.  ``root`` is where following the forms ends, the word itself without one.

    Words are counted in every task before they are shuffled, so a very common word is no hot
    key, and after that the work depends on the number of different words.  Words with exactly
    the same letters share a cell, and letters whose code points agree modulo 64 count as one.

    Null and empty texts have no words, repeated rows count each time, an empty table gives no
    rows, and other columns are ignored.  ``dominance`` must be above 1.
    """
    pattern = F.lit(f"[{LETTERS}]{{{least_letters},}}")
    found = texts.select(F.explode(F.regexp_extract_all(F.translate(text_column, UPPER, LOWER), pattern, 0)).alias("word"))
    words = stored(found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count), "words")

    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    nearest = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    strong = -F.col("best.rank") >= dominance * F.col("n")
    formed = words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(strong, F.col("best.near")).alias("form"), F.when(strong, -F.col("best.rank")).alias("form_n"))
    formed = stored(formed, "forms")

    # Each form is at least ``dominance`` times as frequent, which bounds the length of a chain; each round doubles the reach.
    steps = math.log(max(1, words.agg(F.max("n")).first()[0] or 1), dominance)
    roots = formed.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(steps + 1)) if steps > 0 else 0):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
