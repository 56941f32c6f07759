"""The corpus pipeline, stage by stage and whole, on documents made up for the test."""

import random

import pytest

import corpus_pipeline as pipeline

FIELDS = "doc_id long, text string, lang string, source string, n_chars int, size string, taken string, kept string, component_id string, row string"


def words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(count))


def table(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    filled = [(i, t, "en", s, len(t or ""), "s", "t", "k", "c", "r") for i, t, s in rows]
    return spark.createDataFrame(filled, FIELDS)


@pytest.fixture(scope="module")
def odd_rows(spark):
    text = words(1, 80)
    return table(spark, [
        (1, text, "a"), (2, text + " tail", "a"), (3, words(3, 90), None), (3, words(3, 90), None), (None, words(4, 60), "b"),
        (5, None, "b"), (6, "", "a"), (7, " \t\n", "a"), (8, "12 34", "b"), (9, words(9, 30_000), "c"),
        (10, words(10, 60) + " " + words(99, 55), "b"), (11, words(11, 60) + " " + words(99, 55), "b")]).cache()


def ids(frame):
    return sorted((r.doc_id for r in frame.select("doc_id").collect()), key=lambda i: (i is None, i))


def test_documents_without_letters_go(spark, odd_rows):
    assert ids(pipeline.keep_identified(spark, odd_rows, "")) == [1, 2, 3, 3, 9, 10, 11, None]


def test_one_of_similar_documents_stays(spark, odd_rows):
    assert ids(pipeline.keep_one_of_similar(spark, odd_rows, "")) == [1, 3, 5, 6, 7, 8, 9, 10, 11, None]


def test_copies_go_whatever_their_ids(spark):
    first, second = words(20, 60), words(21, 60)
    rows = table(spark, [(7, first, "a"), (None, first, "a"), (4, first, "a"), (4, first, "a"), (None, second, "b"), (None, second, "b")])
    kept = pipeline.keep_one_of_similar(spark, rows, "").select("doc_id", "text").collect()
    assert {tuple(r) for r in kept} == {(4, first), (None, second)} and len(kept) == 2


def test_later_passage_is_cut(spark, odd_rows):
    cut = pipeline.cut_repeated_passages(spark, odd_rows.where("doc_id > 2 or doc_id is null"), "")
    found = {r.doc_id: r for r in cut.collect()}
    assert found[10].text == words(10, 60) + " " + words(99, 55)
    assert found[11].text.split() == words(11, 60).split() and found[11].n_chars == len(found[11].text)
    assert found[5].text is None and found[6].text == "" and found[None].text == words(4, 60)


def test_mix_takes_each_source_to_its_target(spark, odd_rows):
    mixed = pipeline.mix_to_weights(spark, odd_rows, "")
    taken, size = {}, {}
    for frame, sums in ((odd_rows, size), (mixed, taken)):
        for r in frame.collect():
            sums[r.source] = sums.get(r.source, 0) + len((r.text or "").split())
    total = sum(size.values())
    # The large source weighs least: the small ones reach twice their size and it takes the rest.
    assert {s: taken[s] for s in ("a", "b")} == {s: 2 * size[s] for s in ("a", "b")}
    assert abs(sum(taken.values()) - 1.5 * total) <= 4
    assert None in {r.doc_id for r in mixed.collect()}


def test_every_stage_but_the_last_keeps_the_columns(spark, odd_rows):
    for rows in (odd_rows, odd_rows.limit(0)):
        for _, stage in pipeline.STAGES[:-1]:
            result = stage(spark, rows, "")
            assert result.columns == rows.columns
            assert [f.dataType for f in result.schema] == [f.dataType for f in rows.schema]
            result.count()


def test_whole_pipeline_packs_what_is_left(spark, odd_rows, tmp_path):
    odd_rows.write.parquet(str(tmp_path / "documents.parquet"))
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {1, 3, 9, 10, 11, None}
    assert all(0 < r.length <= 1024 for r in packed)
