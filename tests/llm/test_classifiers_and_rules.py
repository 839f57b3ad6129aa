import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rankwise.llm import byte_network, credentials, jobs, language, quality_rules, toxicity
from tests.llm.conftest import prose


def test_languages(docs, no_docs, texts):
    model = language.learn_languages(docs)
    rows = language.identify_languages(docs, model).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        if r.doc_id < 40:
            assert r.lang_pred == ("aa" if r.doc_id % 3 else "bb")
        if r.doc_id in (60, 61, 62, 66):
            assert (r.lang_pred, r.score) == ("und", 0.0)
        assert 0 <= r.score <= 1
    rng = random.Random(9)
    mixed = docs.sparkSession.createDataFrame([(1, prose(rng, 60, "aa") + " " + prose(rng, 40, "bb"))], "doc_id long, text string")
    spans = language.identify_languages(mixed, model).first().spans
    assert [s.lang for s in spans] == ["aa", "bb"] and abs(spans[1].word - 60) <= 1
    nothing = language.learn_languages(no_docs)
    assert {r.lang_pred for r in language.identify_languages(docs, nothing).collect()} == {"und"}


def test_best_paths_equal_all_paths():
    rng = np.random.default_rng(4)
    scores, first = rng.normal(0, 2, (21, 3)), np.array([0, 7, 7, 14, 21])
    path = language.best_paths(scores, first, 1.5)
    for a, b in zip(first, first[1:]):
        def value(labels):
            return sum(scores[a + i, x] for i, x in enumerate(labels)) - 1.5 * np.count_nonzero(np.diff(labels))
        if b > a:
            assert np.isclose(value(path[a:b]), max(map(value, product(range(3), repeat=int(b - a)))))


def test_quality_counts(texts):
    rng = random.Random(5)
    line = prose(rng, 12)
    own = [*texts.values(), f"{line}\n{line}\n\n{line} #A\n x ", "so " * 30, "é|<É> \xa0 é"]
    found = np.stack(quality_rules.count_features(pa.array(own, pa.string())), axis=1)
    for text, got in zip(own, found):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(runs)
        covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        assert got.tolist() == [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""),
                                len(lines) - len(set(lines)), len(covered), sum("A" <= c <= "Z" for c in text or ""),
                                len(lines)]


def test_rules_follow_their_group(spark, docs, no_docs):
    rng = random.Random(6)
    rows = [(i, prose(rng, 50), "aa", None) for i in range(50)]
    rows += [(50, " ".join(w + "##" for w in prose(rng, 50).split()), "aa", None), (51, "few words", "aa", None)]
    kept = {r.doc_id: r.kept for r in quality_rules.apply_quality_rules(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert sorted(i for i, k in kept.items() if not k) == [50, 51]
    assert quality_rules.apply_quality_rules(docs).count() == docs.count()
    assert quality_rules.apply_quality_rules(no_docs).count() == 0


def test_rules_reject_what_repeats_more_than_its_group(spark):
    rng = random.Random(16)
    rows = [(i, "\n".join(prose(rng, 6) for _ in range(10)), "aa", "s") for i in range(50)]
    lines, run = [prose(rng, 6) for _ in range(6)], prose(rng, 8)
    rows += [(50, "\n".join(lines + [lines[0], lines[2], lines[4], lines[0]]), "aa", "s"),
             (51, f"{run} {prose(rng, 40)} {run} {prose(rng, 8)}", "aa", "s")]
    found = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in found.where("not kept and not base_failed").collect()} == {50, 51}


def test_limits_change_gradually_with_the_size_of_a_group(spark):
    def limit(n):
        rows = spark.range(20_000 + n).selectExpr(
            "'aa' lang", "if(id < 20000, 'hot', 'small') source", "100L n_words", "if(id < 20000, 500L, 1200L) word_chars",
            "0L n_symbols", "0L n_dup_lines", "0L n_repeat_words", "0L n_capitals", "10L n_lines")
        return quality_rules.adaptive_limits(rows).where("source = 'small'").first().limits.word_length

    few, below, above, many = map(limit, (10, 199, 200, 1800))
    assert 7 < few < below < above < many < 14 and above - below < 0.1


def test_byte_network_learns_and_covers_whole_texts(docs, spark):
    rng = random.Random(7)
    rows = [(i, prose(rng, 150) if i % 2 else prose(rng, 150).upper(), i % 2) for i in range(120)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label int")
    net = byte_network.learn_quality(labelled.where("doc_id < 80"))
    found = {r.doc_id: r.score for r in byte_network.score_quality(labelled, net).collect()}
    assert np.mean([(found[i] > 0.5) == (i % 2) for i in range(80, 120)]) > 0.9
    rows = byte_network.score_quality(docs, net).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    chunks, first = byte_network.cut_chunks(np.arange(1, 201, dtype=np.uint8).repeat(10), np.array([0, 0, 5, 2000]))
    assert first.tolist() == [0, 1, 2, 6] and set(chunks[2:].ravel()) == {0, *range(1, 201)}
    empty = byte_network.learn_quality(labelled.limit(0))
    assert byte_network.score_quality(docs, empty).count() == docs.count()


def test_swapped_terms_lower_the_score_of_neutral_mentions(docs):
    rng = random.Random(8)
    # Made up for the test: attacks mostly name one group, and neutral texts rarely do.
    rows = [(prose(rng, 20) + (" awful muslims" if i % 4 else " awful"), 1) for i in range(60)]
    rows += [(prose(rng, 20) + (" muslims" if i % 30 == 0 else ""), 0) for i in range(60)]
    sets = [np.unique(toxicity.text_features(pa.array([t]))[0]) for t, _ in rows]
    labels = np.array([x for _, x in rows])
    neutral, attack = pa.array([prose(rng, 9) + " muslims"]), pa.array([prose(rng, 9) + " awful"])
    plain, fair = (toxicity.fit(sets, labels, fairness=f) for f in (0.0, 5.0))
    assert toxicity.scores(neutral, fair)[0] < min(0.5, toxicity.scores(neutral, plain)[0])
    assert toxicity.scores(attack, fair)[0] > 0.5
    rows = toxicity.score_toxicity(docs, fair).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    assert toxicity.fit([], np.zeros(0)).level < 0


def test_secrets(spark, docs, no_docs):
    # Credentials made up for the test.
    live, sample = "ghp_" + "a1B2" * 6, "ghp_" + "EXAM" * 6
    rows = [(1, f"é Password: 'abcdefgh1234' then {live}", "a"), (2, f"see {sample}", "a"), (3, f"see {sample}", "b"),
            (4, f"see {sample}", "c"), (5, "AKIA" + "Q7" * 8 + " token=short", None), (6, "0123456789abcdef" * 2, "a"), (7, None, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.doc_id: r.s for r in credentials.find_secrets(table).select(
        "doc_id", credentials.span_list(F.col("spans")).alias("s")).collect()}
    assert found == {1: "assign:2:25,issued:32:60", 2: "", 3: "", 4: "", 5: "access:0:20", 6: "hex:0:32", 7: ""}
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(table).collect()}
    assert masked[1] == "é [secret]' then [secret]"
    assert masked[2] == f"see {sample}" and masked[7] is None
    assert credentials.mask_secrets(docs).columns == docs.columns and credentials.mask_secrets(docs).count() == docs.count()
    assert credentials.find_secrets(no_docs).count() == 0


def test_secrets_are_counted_by_kind(spark, tmp_path):
    # Credentials made up for the test.
    key, word, code = "AKIA" + "Q7" * 8, "token=abcdefgh1234", "0123456789abcdef"
    rows = [(1, f"{code} {word} {key} {code}"), (2, key), (3, f"{word} {word}"), (4, None), (5, "")]
    spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'a' AS source").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.secret_spans(spark, str(tmp_path)).collect()}
    assert {i: (r.n_assign, r.n_access, r.n_hex) for i, r in found.items()} == {
        1: (1, 1, 2), 2: (0, 1, 0), 3: (2, 0, 0), 4: (0, 0, 0), 5: (0, 0, 0)}
    listed = "hex:0:16,assign:17:35,access:36:56,hex:57:73"
    assert found[1].spans == listed and found[1].base_sha256 == hashlib.sha256(listed.encode()).hexdigest()


def test_private_keys_and_logins_are_covered_whole():
    # Keys and passwords made up for the test.
    body = "\n".join(["MIIEabc+/123" * 5] * 400)
    keys = [f"-----BEGIN {kind}PRIVATE KEY-----\n{head}{body}==\n-----END {kind}PRIVATE KEY-----" for kind, head in (
        ("", ""), ("RSA ", "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"), ("EC ", ""))]
    keys += [k.replace("\n", end) for k in keys for end in ("\\n", "\\r\\n", "\\\\n", '\\n" +\n  "')]
    for key in keys:
        for text, end in ((f"a {key}, b", len(key)), (f"a {key[:20_000]}", 20_000), (f"a {key}{key}", len(key))):
            assert [(s, e) for k, s, e, _ in credentials.find_candidates(text) if k == 5][0] == (2, 2 + end)
    login = "u" * 100 + ":" + "p" * 500
    assert [c[:3] for c in credentials.find_candidates(f"ftp://{login}@host")] == [(4, 6, 6 + len(login))]


def test_examples_copied_within_one_source_are_no_secrets(spark):
    # Tokens made up for the test.
    example, live, fixed = "ghp_" + "EXAM" * 6, "ghp_" + "a1B2" * 6, "0123456789abcdef"
    rows = [(i, f"{example} {fixed}" + (f" {live}" if i < 3 else ""), "a") for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(table).collect()}
    assert masked == {i: f"{example} [secret]" + (" [secret]" if i < 3 else "") for i in range(40)}


def test_limits_do_not_depend_on_the_order_of_rows(spark, docs):
    measured = spark.range(40_000).selectExpr(
        "id doc_id", "'aa' lang", "concat('s', id % 3) source", "100L n_words", "300 + id * 7919 % 1000 word_chars",
        "id * 31 % 17 n_symbols", "id % 5 n_dup_lines", "id % 29 n_repeat_words", "id % 50 n_capitals", "10L n_lines")
    found = [sorted(quality_rules.adaptive_limits(measured.repartition(n, "n_symbols")).collect()) for n in (2, 7)]
    assert found[0] == found[1] and len(found[0]) == 3
    high, low = 3 + 7.5, 3 + 2.5  # word lengths are spread evenly from 3 to 13
    assert found[0][0].limits.word_length == pytest.approx(high + 3 * (high - low), rel=0.06)


def test_only_letters_make_a_language():
    texts = ["\U000E0067", "\U000F0001 \U0010FFFD", "\U0001F3F4\U000E0067\U000E007F", "12 %", "\U000323AF", "a"]
    assert np.diff(language.split_words(texts).first).tolist() == [0, 0, 0, 0, int("\U000323AF".isalpha()), 1]
