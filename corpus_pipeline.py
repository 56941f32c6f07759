"""Corpus pipeline: from raw documents to packed training sequences.

Each stage takes (session, documents, folder of tables) and returns a DataFrame; all but
the last return the columns of the documents they got.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.jaccard_join import link_similar_documents
from lakecheck.llm.language_id import detect_language, learn_languages
from lakecheck.llm.mixing import mix_sources, word_count
from lakecheck.llm.packing import pack_documents
from lakecheck.llm.substring_dedup import remove_repeated_passages
from lakecheck.llm.tables import remove, stored
from lakecheck.llm.tokenizer import tokenizer_path

#: Passes over a source that a mix may take at most.
EPOCHS = 2

#: Stands for a missing id where documents need an order.
NO_ID = (1 << 63) - 1


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with letters of which one learned language makes up half or more.

    Languages are learned from the documents' own labels.  If there are no labels,
    every document with a letter stays.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(detect_language(F.col("text"), model)["score"] >= 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group that shares 80% of its five-word shingles.

    Rows are linked by their id.  Those that share an id or have none are numbered beyond the
    largest one, so that copies among them go too; a null id comes after all others.  A null
    text or one without words has no copies, and its rows go only if they repeat another whole.
    """
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id")
    unclear = stored(unclear, "unclear-ids")
    same_id = docs["doc_id"].eqNullSafe(unclear["doc_id"])
    clear = docs.join(unclear, same_id, "left_anti")
    last = docs.agg(F.max("doc_id")).first()[0] or 0
    number = F.lit(last + 1) + F.monotonically_increasing_id()
    odd = docs.join(unclear, same_id, "left_semi").distinct()
    odd = stored(odd.select(number.alias("row"), F.struct(*docs.columns).alias("doc")), "numbered-documents")

    rows = clear.select(F.col("doc_id").cast("long").alias("row"), "text").unionByName(odd.select("row", "doc.text"))
    groups = link_similar_documents(rows, words=5, percent=80, id_column="row")
    named = groups.join(odd.select("row", F.col("doc.doc_id").alias("odd_id")), "row", "left")
    doc_id = F.when(F.col("row") > last, F.col("odd_id")).otherwise(F.col("row"))
    first = named.groupBy("component_id").agg(F.min(F.struct(doc_id.isNull(), doc_id, "row"))["row"].alias("first"), F.count("*").alias("rows"))
    copies = groups.join(first.where("rows > 1"), "component_id").where("row != first").select("row")
    copies = stored(copies, "copies")
    kept = clear.join(copies, clear["doc_id"] == copies["row"], "left_anti")
    return kept.unionByName(odd.join(copies, "row", "left_anti").select("doc.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; documents left empty by that go.

    Documents without an id come after all others and don't affect each other.
    """
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text"))
    placed = docs.withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    cut = remove_repeated_passages(placed, window=50, keep=others).where("n_removed = 0 or n_removed < n_words")
    doc_id = F.nullif("doc_id", F.lit(NO_ID)).cast(docs.schema["doc_id"].dataType)
    values = {"doc_id": doc_id, "text": F.col("kept_text"), **{c: F.col("kept")[c] for c in others}}
    return _with_length(cut.select(F.col("n_removed") > 0, *(values[c].alias(c) for c in docs.columns)), docs)


def _with_length(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` counted anew where the first column says that the text is another."""
    if "n_chars" not in docs.columns:
        return changed.select(*docs.columns)
    counted = F.when(F.col(changed.columns[0]), F.length("text")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", counted.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep or drop documents so that each source has its target share of the words.

    The document at which a source's budget ends is kept up to that word.  Every epoch is a
    part of the result of its own, so that a document and its repeat are far apart.  Documents
    without words take no part in a mix and go.  A null id or source is kept; repeated rows are
    taken alike.
    """
    row = F.struct("doc_id", F.xxhash64("text")).alias("row")
    sized = docs.select(row, "source", "text")
    mixed = mix_sources(sized, word_count(F.col("text")), id_column="row", most_epochs=EPOCHS).where("taken > 0")
    mixed = stored(mixed.select("row", "size", "taken").dropDuplicates(["row"]), "taken-words")
    joined = docs.select(row, F.struct(*docs.columns).alias("doc")).join(mixed, "row")
    words = F.split(F.regexp_replace(F.col("doc.text"), r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    parts = []
    for epoch in range(EPOCHS):
        left = F.col("taken") - epoch * F.col("size")
        text = F.when(left < F.col("size"), F.array_join(F.slice(words, F.lit(1), left.cast("int")), " ")).otherwise(F.col("doc.text"))
        values = ((text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns)
        parts.append(_with_length(joined.where(left > 0).select(left < F.col("size"), *values), docs))
    return reduce(DataFrame.unionByName, parts)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("language ID", keep_identified),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mixing", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables, writing each stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        last, docs = docs, stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
        remove(last)
    return docs
