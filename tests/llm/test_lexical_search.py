import math
import re
from collections import Counter

import pytest

from rankwise.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs, items, k):
    """The same ranking, scored document by document: (item, rank, doc_id, score)."""
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    n_docs = sum(bool(bag) for _, bag in bags)
    n_words = sum(sum(bag.values()) for _, bag in bags)
    held = Counter(t for _, bag in bags for t in bag)
    out = []
    for item, wanted in items.items():
        found = []
        for doc_id, bag in bags:
            m = 50 + 50 * sum(bag.values()) * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * m)) for t in wanted if t in bag)
            if score > 0:
                found.append((-score, doc_id is not None, doc_id))
        out += [(item, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(found)[:k])]
    return sorted(out)


@pytest.fixture(scope="module")
def items(spark, texts):
    rows = [(i, texts[i][:80 + 20 * i]) for i in range(12)] + [
        (3, texts[3][:140]), (3, "changed"), (20, None), (21, "  "), (22, "Ba ba\tBA é 中文"), (23, "absent"), (24, "changed")]
    return spark.createDataFrame(rows, "item_id long, text string"), rows


@pytest.mark.parametrize("segment_docs, at_once, k", [(1 << 14, 256, 5), (7, 2, 5), (7, 1, 50)])
def test_ranking_equals_scoring_every_document(docs, items, monkeypatch, segment_docs, at_once, k):
    monkeypatch.setattr(lexical_search, "AT_ONCE", at_once)
    monkeypatch.setattr(lexical_search, "SEGMENT_DOCS", segment_docs)
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 6)
    wanted = {}
    for item, text in items[1]:
        wanted.setdefault(item, set()).update(terms(text))
    more = docs.select("doc_id", "text").unionByName(docs.select("doc_id", "text").where("doc_id = 1").selectExpr(
        "cast(null as long) doc_id", "text"))
    got = lexical_search.search_documents(more, items[0], k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == ranked([tuple(r) for r in more.collect()], wanted, k)


def test_empty_tables_give_no_rows(docs, no_docs, items):
    assert lexical_search.search_documents(no_docs, items[0]).count() == 0
    assert lexical_search.search_documents(docs, items[0].limit(0)).count() == 0
    assert lexical_search.search_documents(docs, items[0].where("text is null")).count() == 0
