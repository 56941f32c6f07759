"""Top-k search with queries whose ids repeat, against brute force."""

import random

from lakecheck.llm.topk_search import exact_top_k


def test_a_repeated_query_is_answered_once(spark):
    rng = random.Random(8)
    rows = [(i % 90, [float(rng.randint(-4, 4)) for _ in range(3)]) for i in range(120)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = exact_top_k(frame, frame.where("vec_id % 10 = 0"), k=6, pivots=4).collect()
    wanted = []
    for query in range(0, 90, 10):
        vector = min(v for i, v in rows if i == query)
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in rows if i != query)[:6]
        wanted += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores, start=1)]
    assert sorted(map(tuple, got)) == wanted
