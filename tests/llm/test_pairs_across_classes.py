"""Near copies just below the threshold are paired once, not once per shared shingle."""

from pyspark.sql import functions as F

from lakecheck.llm.jaccard_join import BITMAP, pairs_across_classes


def test_pairs_that_share_many_shingles_come_once_and_none_is_lost(spark):
    blank = F.struct(*(F.lit(0).cast("long").alias(b) for b in BITMAP))
    groups = spark.range(12).select(F.col("id").alias("class"), F.explode(F.sequence(F.lit(0), F.lit(39))).alias("at"))
    # Groups 0 to 9 share all shingles but a few of their own; 10 and 11 share the last one only.
    own = (F.col("at") < 39) & ((F.col("class") >= 10) | (F.col("at") % 10 == F.col("class")))
    token = F.when(own, 1000 * (F.col("class") + 1) + F.col("at")).otherwise(F.col("at").cast("long"))
    listed = groups.select(token.alias("token"), F.col("class").alias("prefix_key"), "at", "class", F.lit(200).alias("n"),
                           blank.alias("have"), blank.alias("lack"))
    pairs = [(r.class_a, r.class_b) for r in pairs_across_classes(listed, 80).collect()]
    assert sorted(pairs) == [(a, b) for a in range(12) for b in range(a + 1, 12)]
