"""Search for license notices in texts by diagonal voting.

Every run of a few consecutive words (a gram) of every text is joined by hash with the
grams of the notices looked for.  A match votes for its diagonal, the difference of its
places in text and notice: a notice that was copied whole puts all its votes on one
diagonal, one with words added or left out on neighbouring ones.  Neighbouring diagonals
are merged, and a span counts if its matches cover enough of the notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecheck.llm.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Letters, digits and everything outside ASCII, in lower-cased text.
NOTICE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def notice_words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; null has none."""
    return F.regexp_extract_all(F.coalesce(F.translate(text, UPPER, LOWER), F.lit("")), F.lit(NOTICE_WORD), 0)


def _grams(words: Column, length: int) -> Column:
    """A hash for each run of ``length`` words, by the place of its first word."""
    hashed = F.transform(words, lambda word, at: F.xxhash64(word, *(F.get(words, at + i) for i in range(1, length))))
    return F.slice(hashed, F.lit(1), F.greatest(F.size(words) - (length - 1), F.lit(0)))


def _gram_rows(frame: DataFrame, lengths: list[int], *keys: str) -> DataFrame:
    """One row per gram of the column ``words``: the keys, the gram's ``length``, its place ``at`` and ``gram``."""
    kinds = F.array(*(F.struct(F.lit(n).alias("length"), _grams(F.col("words"), n).alias("grams")) for n in lengths))
    return frame.select(*keys, F.inline(kinds)).select(*keys, "length", F.posexplode("grams").alias("at", "gram"))


def find_notices(
    documents: DataFrame,
    notices: DataFrame,
    gram_words: int = 3,
    slack: int = 4,
    least_share: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_words`` and ``found`` for every document.

    ``notices`` has the columns ``label`` and ``phrase``.  ``found`` lists the places of
    notices in order, each with ``first_word`` and ``last_word`` (counted from 0), ``label``,
    ``phrase`` and ``share``, the part of the phrase's words that the matches cover.

    A phrase of up to ``gram_words`` words is found exactly where its words stand in a row.
    Of a longer one, matches whose diagonals lie within ``slack`` words of each other are one
    place, which counts from a share of ``least_share`` on.  Grams are compared by 64-bit
    hashes: over 10**13 words and 100 notice grams, less than one false match in 10,000 runs
    is to be expected.

    The grams of the texts are not shuffled while the notices are small enough for Spark to
    broadcast them; only matches are grouped, by document, so a notice that a third of all
    documents carry is no hot key.

    A null text has no words, and a document without notices an empty list.  Null and
    repeated ids are kept: a row's places depend on its own text alone.  Notices with a null
    field or without words are ignored, an empty table gives no rows, and so are other columns.
    """
    wanted = notices.where("label is not null").select("label", "phrase", notice_words(F.col("phrase")).alias("words"))
    wanted = stored(wanted.where(F.size("words") > 0).distinct(), "notices")
    sized = wanted.withColumn("n_phrase", F.size("words")).withColumn("gram_length", F.least("n_phrase", F.lit(gram_words)))
    lengths = sorted(r[0] for r in sized.select("gram_length").distinct().collect()) or [gram_words]
    keys = ["label", "phrase", "n_phrase", "gram_length"]
    targets = _gram_rows(sized, lengths, *keys).where("length = gram_length").withColumnRenamed("at", "place")
    targets = stored(targets.drop("gram_length"), "notice-grams")

    texts = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    row = ["id", "text_hash"]
    grams = _gram_rows(texts.where("text is not null").select(*row, notice_words(F.col("text")).alias("words")), lengths, *row)
    matches = grams.join(targets, ["length", "gram"]).select(
        *row, "label", "phrase", "n_phrase", "length", "place", (F.col("at") - F.col("place")).alias("diagonal"))

    of_phrase = [*row, "label", "phrase", "n_phrase", "length"]
    votes = matches.groupBy(*of_phrase, "diagonal").agg(F.collect_set("place").alias("places"))
    order = Window.partitionBy(*of_phrase).orderBy("diagonal")
    gap = F.when(F.col("n_phrase") > gram_words, slack).otherwise(0)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > gap, F.lit(True))
    merged = votes.withColumn("apart", apart).withColumn("span", F.sum(F.col("apart").cast("int")).over(order))
    spans = merged.groupBy(*of_phrase, "span").agg(
        F.min(F.col("diagonal") + F.array_min("places")).alias("first_word"),
        (F.max(F.col("diagonal") + F.array_max("places")) + F.first("length") - 1).alias("last_word"),
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
    covered = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("length") - 1))))
    spans = spans.withColumn("share", F.size(covered) / F.col("n_phrase")).where(F.col("share") >= least_share)
    found = spans.groupBy(*row).agg(F.array_sort(F.collect_list(F.struct("first_word", "last_word", "label", "phrase", "share"))).alias("found"))
    found = stored(found, "found-notices").select(F.col("id").alias("found_id"), F.col("text_hash").alias("found_hash"), "found")

    n_words = F.coalesce(F.regexp_count(F.translate("text", UPPER, LOWER), F.lit(NOTICE_WORD)), F.lit(0)).cast("long")
    counted = texts.select(*row, n_words.alias("n_words"))
    joined = counted.join(found, F.col("id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash")), "left")
    empty = F.array().cast(found.schema["found"].dataType)
    return joined.select(F.col("id").alias(id_column), "n_words", F.coalesce("found", empty).alias("found"))
