import os
import zlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankwise.llm import mixing, pieces, token_files
from rankwise.session import run_path


@pytest.fixture(scope="module")
def model(tokenizers):
    return pieces.piece_model(os.path.join(tokenizers, "piece_bpe_32k.model"))


def segmentations(word, model):
    if not word:
        return [(0.0, [])]
    out = []
    for n in range(1, len(word) + 1):
        if word[:n] in model.pieces:
            piece, score = model.pieces[word[:n]]
            out += [(score + s, [piece, *ids]) for s, ids in segmentations(word[n:], model)]
    return out


@pytest.mark.parametrize("word", ["▁the", "▁thereof", "▁hello,", "▁▁▁a", "ing"])
def test_n_best_equals_all_segmentations(word, model):
    every = sorted(segmentations(word, model), key=lambda x: -x[0])
    found = model.n_best(word, 5)
    assert [s for s, _ in found] == pytest.approx([s for s, _ in every[:5]])
    assert all(f in every for f in found)
    ids, lengths, behind = model.best([word])
    assert (sum(s for _, s in (model.pieces[model.processor.id_to_piece(int(i))] for i in ids))
            == pytest.approx(every[0][0]))
    if len(every) > 1:
        assert behind[0] == pytest.approx(every[0][0] - every[1][0])


@pytest.mark.parametrize("text", ["a\n-----", "-----\n-----\nb", "x\n-------"])
def test_tied_words_give_distinct_segmentations(text, model):
    (ids, others), = pieces.encode_texts([text], model, 4)
    every = [ids.tolist()]
    for other in others:
        changed = ids.tolist()
        for e in sorted(other["edits"], key=lambda e: -e["place"]):
            changed[e["place"]:e["place"] + e["replaced"]] = e["ids"]
        every.append(changed)
    assert len({tuple(x) for x in every}) == len(every) == 4
    assert {model.decode(np.array(x)) for x in every} == {text}
    word = model.processor.normalize(text)
    best = model.n_best(word, 4)
    assert [o["behind"] for o in others] == pytest.approx([best[0][0] - s for s, _ in best[1:]])


def test_pieces_spell_every_text(docs, texts, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    rows = pieces.decode_pieces(pieces.encode_pieces(docs, path), path).collect()
    assert len(rows) == len(texts) + 2
    assert all(r.decoded == (r.text or "") for r in rows)
    long = next(r for r in rows if r.doc_id == 1)
    assert [o.behind for o in long.piece_others] == sorted(o.behind for o in long.piece_others) and len(long.piece_others) == 3


def test_token_files_hold_the_tokenizers_ids(docs, texts, no_docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "word_bpe_49k.json")
    folder = run_path(docs.sparkSession, "test-tokens")
    index = token_files.write_token_files(docs, folder, partial(token_files.word_tokenizer, path), end_id=1, length=64)
    rows = token_files.read_token_files(token_files.with_starts(index), folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("crc")).orderBy("start").collect()
    plain, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in rows] == sorted([*texts, 3, 60])
    for r in rows:
        ids = [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        assert (r.start, r.n_tokens, r.crc) == (start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)))
        start += len(ids)
    assert token_files.write_token_files(no_docs, folder, partial(token_files.word_tokenizer, path), end_id=1).count() == 0


def test_mix_meets_targets(docs, texts, no_docs):
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    rows = mixing.mix(sized).collect()
    assert len(rows) == len(texts) + 2
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    assert all(r.taken <= 2 * r.size and all(0 <= p <= 1 for p in r.positions) for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(1.5 * sum(r.size for r in rows))
    run = mixing.training_documents(docs)
    assert run.columns == docs.columns
    assert run.select(F.sum(mixing.word_count("text"))).first()[0] == sum(r.taken for r in rows)
    assert mixing.training_documents(no_docs).count() == 0


def test_excess_goes_to_the_others_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 465 words by weights 5, 2, 1, 5: "a" stops at 20, then the last one at 200.
    assert got == pytest.approx({"a": 20, None: 200, "b": 490 / 3, "c": 245 / 3})


def test_demand_follows_the_weights(spark):
    levels = (1.0, 3.0, 0.0)
    rows = spark.range(1).select(*(mixing.time_of_demand(F.lit(s), levels).alias(f"t{i}")
                                   for i, s in enumerate((0.0, 2 / 3.5, 1.0)))).first()
    assert tuple(rows) == pytest.approx((0.0, 0.5, 1.0))


def test_piece_scores_follow_use_and_save_ids(spark, docs, tokenizers, data_root):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    rows = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).select("text")
    scores = np.exp(np.frombuffer(pieces.piece_scores(rows, path)))
    assert scores.sum() == pytest.approx(1) and scores.max() > 100 * np.median(scores)
    model = pieces.piece_model(path)
    found = [r for r in pieces.encode_pieces(rows, path).collect() if r.text]
    assert sum(len(r.piece_ids) for r in found) <= sum(len(model.processor.encode(r.text)) for r in found)


def test_piece_scores_count_every_text_once(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    texts = [f"row {i}  of\n\n {i * i} ▁ é{chr(0x4E00 + i % 500)}" for i in range(11_000)]
    rows = spark.createDataFrame([(t,) for t in [*texts, *texts[:100], None, ""]], "text string")
    processor = pieces.piece_model(path).processor
    counts = np.full(processor.vocab_size(), 0.1)
    for ids in processor.encode(texts):
        np.add.at(counts, ids, 1)
    assert np.frombuffer(pieces.piece_scores(rows, path)) == pytest.approx(np.log(counts / counts.sum()))


def test_only_repeated_texts_are_shuffled(spark, tmp_path):
    rows = [(f"text {i % 90}",) for i in range(100)] + [(None,), ("",)]
    spark.createDataFrame(rows, "text string").write.parquet(f"{tmp_path}/rows")
    texts = pieces.distinct_texts(spark.read.parquet(f"{tmp_path}/rows"))
    assert sorted(r.text for r in texts.collect()) == sorted({text for text, in rows if text is not None})
    whole = texts._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in whole and "Aggregate" not in whole.split("Join LeftAnti")[0]
