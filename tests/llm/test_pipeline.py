import random

import corpus_pipeline
from tests.llm.conftest import prose


def test_stages_keep_their_promises(spark, docs, no_docs, tmp_path):
    rows = docs
    for name, stage in corpus_pipeline.STAGES:
        path = str(tmp_path / name)
        out = stage(spark, rows, "")
        if name != corpus_pipeline.STAGES[-1][0]:
            assert out.columns == docs.columns
        assert stage(spark, no_docs, "").count() == 0
        out.write.parquet(path)
        rows = spark.read.parquet(path)
        if name == "language":
            assert {60, 61, 62, 66}.isdisjoint(r.doc_id for r in rows.select("doc_id").collect())
        if name == "near_duplicates":
            ids = [r.doc_id for r in rows.select("doc_id").collect()]
            assert len(ids) == len(set(ids)) and set(range(5)) <= set(ids) and 40 not in ids
    assert rows.count() > 30 and rows.where("piece_ids is null").count() == 0


def test_language_stage_decides_by_the_prediction(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 40, lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    rows += [(40, "все люди рождаются свободными", None), (41, prose(rng, 9) + " люди " + prose(rng, 9, "bb"), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {*range(40), 41}
    unnamed = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert corpus_pipeline.known_language(spark, unnamed, "").count() == 42


def test_different_texts_of_one_id_stay(spark):
    rng = random.Random(5)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(1, a), (1, a), (1, b), (1, c), (2, b + " more"), (2, d), (3, a), (None, d + " x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [r.text for r in corpus_pipeline.one_of_each_group(spark, docs, "").where("doc_id is not null").collect()]
    assert sorted(t.removesuffix(" more") for t in left) == sorted([a, b, c, d])


def test_pieces_keep_the_training_order_of_many_files(spark, tmp_path):
    rows = spark.range(0, 300, 1, 6).selectExpr("id doc_id", "repeat(concat('word ', id, ' '), cast(1 + id * id % 97 as int)) text")
    rows.write.parquet(str(tmp_path / "mix"))
    out = corpus_pipeline.as_pieces(spark, spark.read.parquet(str(tmp_path / "mix")), "")
    assert [r.doc_id for r in out.orderBy("training_position").collect()] == list(range(300))
