"""Jobs that apply the training-data operators to a folder of tables.

Each job takes a session and the folder holding ``<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.functions.literal import literal_rows
from lakecheck.llm.centroid_clusters import cluster_vectors
from lakecheck.llm.jaccard_join import link_similar_documents
from lakecheck.llm.language_id import detect_language, learn_languages
from lakecheck.llm.license_scan import find_notices
from lakecheck.llm.mixing import mix_sources, word_count
from lakecheck.llm.packing import pack_documents
from lakecheck.llm.range_join import link_similar_vectors
from lakecheck.llm.substring_dedup import remove_repeated_passages
from lakecheck.llm.token_counts import count_tokens
from lakecheck.llm.tokenizer import tokenizer_path
from lakecheck.llm.topk_search import exact_top_k
from lakecheck.llm.url_rules import judge_urls, rules_frame
from lakecheck.llm.warc import read_archives, write_archives
from lakecheck.session import new_run_folder

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

#: Phrases that name a license by themselves.
LICENSE_PHRASES = [("cc-by", "cc by"), ("gpl", "general public license"), ("reserved", "all rights reserved")]

#: Notices as licenses recommend them or authors commonly write them.
LICENSE_NOTICES = [
    ("apache", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "released under the mit license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge the URL of every page by the crawl's allow and block rules."""
    return judge_urls(_table(spark, folder, "pages"), rules_frame(spark, URL_RULES))


def is_held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents is never learned from, so that accuracy can be measured on it."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document, learning from the labelled ones that are not held out."""
    documents = _table(spark, folder, "documents")
    held_out = is_held_out(F.col("doc_id"))
    model = learn_languages(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), detect_language(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"),
        F.col("found.languages").alias("languages"), F.col("found.shares").alias("shares"),
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; each piece with a checksum of its ids."""
    packed = pack_documents(_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the bytes and tokens of every document and mark those over 512 tokens."""
    documents = _table(spark, folder, "documents")
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count_tokens(F.col("text"), tokenizer_path("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources by weight to one and a half times all words, no document more than twice."""
    mixed = mix_sources(_table(spark, folder, "documents"), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record in seekable bundles, then list what the bundles hold."""
    archive = new_run_folder(spark, "warc")
    write_archives(_table(spark, folder, "pages"), archive)
    records = read_archives(spark, archive, with_payload=False)
    return records.select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), "target_uri")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier document has; with a digest of what is left."""
    cut = remove_repeated_passages(_table(spark, folder, "documents"), window=13)
    words = F.trim(F.regexp_replace(F.coalesce("kept_text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches, by integer inner product, of every twentieth embedding among all others."""
    scaled = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").where(finite).select("vec_id", scaled.alias("embedding"))
    best = exact_top_k(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)
    return best.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 85% of their four-word shingles."""
    return link_similar_documents(_table(spark, folder, "documents"), words=4, percent=85)


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings of the same label with a cosine of at least 0.98."""
    return link_similar_vectors(_table(spark, folder, "embeddings"), least_cosine=0.98)


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all embeddings of 64 components into 16 clusters."""
    return cluster_vectors(_table(spark, folder, "embeddings"), clusters=16, rounds=3, size=64)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Label every document by the license phrases and notices in its text; with the places of the phrases."""
    phrases = [phrase for _, phrase in LICENSE_PHRASES]
    notices = literal_rows(spark, LICENSE_PHRASES + LICENSE_NOTICES, "label string, phrase string")
    found = find_notices(_table(spark, folder, "documents"), notices)
    base = F.filter("found", lambda f: f["phrase"].isin(phrases))
    starts = F.transform("base", lambda f: f["first_word"].cast("long"))

    def labels(places: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda f: f["label"]))), ",")

    return found.withColumn("base", base).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels("base").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0)).alias("score"), "found")
