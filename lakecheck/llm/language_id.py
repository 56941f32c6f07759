"""Language identification by multilingual mixture inference.

A text is seen as a mixture of languages.  Passages of consecutive byte trigrams get a
likelihood under each learned language; expectation-maximisation estimates which share
of the passages each language wrote, and the set of languages is the one with the best
penalised likelihood.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.arrow_text import byte_slices, string_bytes
from lakecheck.llm.tables import bound_batches

BUCKET_BITS = 15
PASSAGE = 24
_FOLDED = np.arange(256, dtype=np.uint32)
_FOLDED[65:91] += 32
_FOLDED[:128][~np.isin(np.arange(128), [*range(65, 91), *range(97, 123)])] = 32


def trigram_buckets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every trigram with a letter, and each row's offset in the list.

    A-Z is folded to lower case and every other ASCII character counts as a gap; a row
    begins and ends with a gap.
    """
    rows = len(offsets) - 1
    letters = np.full(len(data) + 2 * rows, 32, np.uint32)
    row = np.repeat(np.arange(rows), np.diff(offsets))
    letters[np.arange(len(data)) + 2 * row + 1] = _FOLDED[data]
    edges = offsets + 2 * np.arange(rows + 1)
    code = letters[:-2] | letters[1:-1] << np.uint32(8) | letters[2:] << np.uint32(16)
    keep = code != 0x202020
    keep[edges[1:-1] - 1] = keep[edges[1:-1] - 2] = False
    positions = np.flatnonzero(keep)
    buckets = code[positions] * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)
    return buckets, np.searchsorted(positions, edges)


@dataclass(frozen=True)
class LanguageModel:
    """Languages in code-point order and the log probability of each bucket in them.

    Its size is fixed by the number of languages (128 KB each), not by the corpus.
    """

    languages: tuple[str, ...]
    log_probability: np.ndarray


def learn_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Count the trigrams of every labelled text; rows with a null text or language are skipped."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            data, offsets = string_bytes(batch.column(1))
            for first, last in byte_slices(np.diff(offsets)):
                part = offsets[first : last + 1]
                buckets, ends = trigram_buckets(data[part[0] : part[-1]], part - part[0])
                owner = np.repeat(np.arange(first, last), np.diff(ends))
                for name in set(names[first:last]):
                    found = np.bincount(buckets[(names == name)[owner]], minlength=1 << BUCKET_BITS)
                    counts[name] = counts.get(name, 0) + found
        for name, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_pydict({"lang": [name] * len(used), "bucket": used.astype(np.int32), "n": found[used]})

    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text")).dropna()
    totals = rows.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = totals.toArrow()
    names = table["lang"].to_pylist()
    languages = tuple(sorted(set(names)))
    counts = np.zeros((1 << BUCKET_BITS, len(languages)))
    place = {name: i for i, name in enumerate(languages)}
    counts[table["bucket"].to_numpy(), [place[n] for n in names]] = table["n"].to_numpy()
    smoothed = counts + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(0)).astype(np.float32))


def _mixture(like: np.ndarray, owner: np.ndarray, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """EM over passages: each document's shares of the allowed languages and its log likelihood.

    ``like`` is the likelihood of every passage relative to its best language.
    """
    starts = np.searchsorted(owner, np.arange(len(allowed)))
    sizes = np.diff(np.append(starts, len(owner)))[:, None]
    shares = allowed / allowed.sum(1, keepdims=True)
    for _ in range(rounds):
        joint = like * shares[owner]
        joint /= joint.sum(1, keepdims=True) + 1e-300
        shares = np.add.reduceat(joint, starts) / sizes
    total = np.log((like * shares[owner]).sum(1) + 1e-300)
    return shares, np.add.reduceat(total, starts)


def language_shares(
    log_likelihood: np.ndarray, owner: np.ndarray, documents: int, penalty: float = 3.0, rounds: int = 8
) -> np.ndarray:
    """Shares of the languages in each document, from the passages' log likelihoods.

    Languages are ranked by their share in the mixture of all; the set grows along that
    ranking while a further language lifts the log likelihood by more than
    ``penalty`` times the logarithm of the number of passages plus one.
    """
    result = np.zeros((documents, log_likelihood.shape[1]))
    like = np.exp(log_likelihood - log_likelihood.max(1, keepdims=True)).astype(np.float64)
    present, owner = np.unique(owner, return_inverse=True)
    if not len(present):
        return result
    everything = np.ones((len(present), like.shape[1]))
    shares, _ = _mixture(like, owner, everything, rounds)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1, kind="stable")
    best, reached = _mixture(like, owner, (rank < 1).astype(float), 1)
    cost = penalty * np.log(np.bincount(owner) + 1)
    active = np.arange(len(present))
    for size in range(2, like.shape[1] + 1):
        inside = np.isin(owner, active)
        _, local = np.unique(owner[inside], return_inverse=True)
        wider, gained = _mixture(like[inside], local, (rank[active] < size).astype(float), rounds)
        better = gained - reached[active] > cost[active]
        active, wider, gained = active[better], wider[better], gained[better]
        if not len(active):
            break
        best[active], reached[active] = wider, gained
    result[present] = best
    return result


def detect_language(text: Column, model: LanguageModel, penalty: float = 3.0) -> Column:
    """Column expression: a struct of ``lang``, ``score``, ``languages`` and ``shares``.

    ``lang`` is the language with the largest share of the text and ``score`` that share
    (0 to 1); ``languages`` lists the chosen set, largest share first, with its
    ``shares``.  Ties go to the language first in code-point order.  A null text or one
    without any letter is ``und`` with score 0 and no languages, and so is every text if
    no language was learned.
    """

    @F.arrow_udf("struct<lang: string, score: double, languages: array<string>, shares: array<double>>")
    def detect(texts: pa.Array) -> pa.Array:
        data, offsets = string_bytes(texts)
        shares = np.zeros((len(texts), len(model.languages)))
        for first, last in byte_slices(np.diff(offsets)):
            part = offsets[first : last + 1]
            buckets, ends = trigram_buckets(data[part[0] : part[-1]], part - part[0])
            passages = -(-np.diff(ends) // PASSAGE)
            owner = np.repeat(np.arange(last - first), passages)
            if len(owner):
                within = np.arange(len(owner)) - np.repeat(np.cumsum(passages) - passages, passages)
                starts = ends[owner] + within * PASSAGE
                # Every letter is in three overlapping trigrams, so their sum counts it three times.
                sums = np.add.reduceat(model.log_probability[buckets], starts) / 3
                shares[first:last] = language_shares(sums, owner, last - first, penalty)
        order = np.argsort(-shares, axis=1, kind="stable")
        ranked = np.take_along_axis(shares, order, 1)
        names = np.array(model.languages, object)[order]
        used = (ranked > 0).sum(1)
        offsets = pa.array(np.append(0, np.cumsum(used)).astype(np.int32))
        mask = ranked > 0
        return pa.StructArray.from_arrays(
            [
                pa.array(names[:, 0], pa.string()),
                pa.array(np.minimum(ranked[:, 0], 1.0)),
                pa.ListArray.from_arrays(offsets, pa.array(names[mask], pa.string())),
                pa.ListArray.from_arrays(offsets, pa.array(ranked[mask])),
            ],
            ["lang", "score", "languages", "shares"],
        )

    unknown = F.struct(
        F.lit("und").alias("lang"), F.lit(0.0).alias("score"),
        F.array().cast("array<string>").alias("languages"), F.array().cast("array<double>").alias("shares"),
    )
    if not model.languages:
        return unknown
    return F.when(text.rlike(r"\p{L}"), detect(text)).otherwise(unknown)
