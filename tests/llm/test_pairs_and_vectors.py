import random
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from rankwise.llm import near_duplicates as near
from rankwise.llm import shingles
from rankwise.llm.cover_tree import search
from rankwise.llm.near_duplicates import near_duplicates
from rankwise.llm.vector_search import top_products, whole_steps


def shingle_set(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_equal_all_pairs(docs, texts):
    sets, group = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(texts, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    for r in rows:
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_a_node_of_many_pairs_is_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near, "NODE_PAIRS", 5)
    words = [f"w{i}" for i in range(120)]
    texts = [" ".join([*words[:i], "changed", *words[i:]]) for i in range(0, 120, 3)] + ["quite another text of some words"]
    rows = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: 0 if i < 40 else 40 for i in range(41)}


def test_no_documents_and_no_ids(spark, no_docs):
    assert near_duplicates(no_docs).count() == 0
    rows = near_duplicates(spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string"))
    assert [(r.component_id, r.kept) for r in rows.collect()] == [(None, True)] * 2


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 62, 1200, np.uint64)
    a, b = np.sort(pool[:1000]), np.sort(pool[200:])
    sketch = shingles.similarity_sketches(np.concatenate([a, b, a[:1]]), np.array([0, 1000, 2000, 2001, 2001]), 384)
    assert abs((sketch[0] == sketch[1]).mean() - 800 / 1200) < 0.1
    free = np.uint64(0xFFFFFFFFFFFFFFFF)
    assert (sketch[:3] != free).all() and (sketch[3] == free).all()


def test_search_equals_all_products():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-40, 40, (3000, 6)).astype(float)
    vectors[500:1500] = vectors[0]
    ids = rng.permutation(3000)
    best = search(vectors[:90], ids[:90], vectors, ids, 5)
    for i in range(90):
        products = vectors @ vectors[i]
        order = [j for j in np.lexsort((ids, -products)) if j != i][:5]
        assert best.found[i].tolist() == ids[order].tolist() and best.scores[i].tolist() == products[order].tolist()


def test_vectors_that_take_no_part(spark):
    rng = random.Random(1)
    rows = [(i, [rng.random(), rng.random()]) for i in range(20)]
    rows += [rows[3], (20, None), (21, [1.0, None]), (22, [float("nan"), 1.0]), (23, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").select(
        "vec_id", whole_steps("embedding").alias("vector"))
    found = top_products(table, F.col("vec_id") % 10 == 0, k=3).collect()
    values = {i: [int(np.floor(256 * np.float32(x))) for x in v] for i, v in rows[:20]}
    for q in (0, 10):
        ranked = sorted((-sum(a * b for a, b in zip(values[q], v)), i) for i, v in values.items() if i != q)[:3]
        assert sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q) == [
            (k + 1, i, -s) for k, (s, i) in enumerate(ranked)]
    assert top_products(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
