"""Repeated passages in a table that consists mostly of empty texts."""

from pyspark.sql import functions as F

from lakecheck.llm.substring_dedup import remove_repeated_passages


def test_passages_are_found_across_many_empty_rows(spark):
    passage = " ".join(f"w{i}" for i in range(15))  # made-up words
    number = F.col("id") % 5000
    text = F.when(number == 7, F.concat(F.lit(passage + " end"), F.col("id").cast("string"))).when(F.col("id") % 2 == 0, F.lit(""))
    documents = spark.range(20000).select(F.col("id").alias("doc_id"), text.alias("text"))
    result = remove_repeated_passages(documents)
    assert result.count() == 20000
    cut = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in result.where("n_words > 0").collect()}
    assert cut == {7: (f"{passage} end7", 16, 0)} | {i: (f"end{i}", 16, 15) for i in (5007, 10007, 15007)}
    assert result.where("kept_text is null").count() == documents.where("text is null").count()
