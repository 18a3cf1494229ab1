"""Both searches and the trie of conversations against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabscore.llm import lexical_search, prefix_trie, queries, vector_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def rank(docs, items, k):
    """``docs`` and ``items``: pairs of id and text."""
    counted = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding, rows = Counter(w for _, c in counted for w in c), []
    for item, text in items:
        scores = []
        for i, c in counted:
            damping = 75 + 25 * sum(c.values()) * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10 ** 9 * c[w] // (1000 * c[w] + 12 * damping))
                        for w, times in Counter(terms(text)).items() if w in c)
            scores += [(-score, i)] if score else []
        rows += [(item, place, i, -score) for place, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def documents():
    """Made up for the test: words of very different frequency, copies, and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(words, weights, k=rng.choice([3, 30, 200]))) for _ in range(2500)]
    texts += [texts[0]] * 40 + [None, "", " .,; ", "W1 w1-W2_w3", "É é 中文", "w7 " * 70_000, "unique"]
    return list(enumerate(texts)) + [(None, "w1 unique"), (3, texts[3])]


def test_ranked_texts(spark, documents):
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in documents], "doc_id long, text string, id string, part int").repartition(3)
    rng = random.Random(6)
    items = [(f"item {n}", " ".join(f"W{rng.randrange(300)}" for _ in range(rng.choice([1, 5, 40])))) for n in range(25)]
    items += [("none", None), ("blank", " "), ("unknown", "zzz"), ("one", "unique"), ("é", "É 中文"), ("twice", "w1 w1 w9"), ("twice", "w2")]
    table = spark.createDataFrame(items, "item_id string, text string")
    found = lexical_search.rank_texts(lexical_search.index_texts(docs), table, k=7)
    assert sorted(map(tuple, found.collect()), key=str) == rank(documents, items, 7)
    assert lexical_search.rank_texts(lexical_search.index_texts(docs), table.limit(0)).count() == 0
    assert lexical_search.rank_texts(lexical_search.index_texts(docs.limit(0)), table).count() == 0


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    vectors = [(i, (centres[i % 12] + 0.1 * rng.normal(size=16)).tolist()) for i in range(1500)]
    vectors += [(2000 + i, vectors[0][1]) for i in range(30)] + [(3000, [1.0, 2.0]), (3001, [3.0, -2.0]), (3002, [])]
    odd = [(4000, None), (4001, [None] * 16), (4002, [float("nan")] * 16), (4003, [float("inf")] + [0.0] * 15), (None, vectors[1][1])]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "id long, vector array<double>, part string").repartition(3)
    asked = [v for v in vectors if v[0] is not None and v[0] % 50 == 0]
    index = vector_search.index_vectors(table, "id", "vector")
    found = vector_search.nearest_vectors(index, table.where("id % 50 = 0"), "id", "vector", k=9)
    whole = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in vectors if v]
    expected = []
    for i, _ in asked:
        own = dict(whole)[i]
        scores = sorted((-int(own @ v), j) for j, v in whole if j != i and len(v) == len(own))[:9]
        expected += [(i, place, j, -score) for place, (score, j) in enumerate(scores, 1)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert vector_search.nearest_vectors(index, table.limit(0), "id", "vector").count() == 0
    assert vector_search.nearest_vectors(vector_search.index_vectors(table.limit(0), "id", "vector"), table, "id", "vector").count() == 0


def trie(conversations):
    """``conversations``: pairs of id and list of (role, text)."""
    members, ends = defaultdict(list), defaultdict(list)
    for i, turns in sorted(conversations, key=lambda c: c[0]):
        turns = tuple((r or "", t or "") for r, t in turns)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
        ends[turns].append(i)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, convs in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(convs) - 1) * len(node[-1][1]) if node else 0
    return sorted(((c[0], len(n), members[n[:-1]][0] if n else None, len(c), children[n], leaves[n], saved[n],
                    hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n, c in members.items()), key=str)


def test_conversation_trie(spark):
    # made-up turns of very few kinds, so that many openings are shared
    rng = random.Random(3)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["a", "é", "hello", None, ""]))
    rows = [(i, [turn() for _ in range(rng.choice([0, 1, 2, 3, 9]))]) for i in range(-5, 400)]
    rows += [(1000 + i, rows[20][1]) for i in range(60)] + [(5000, [("user", f"long {i}") for i in range(700)]), (7, [("user", "a")])]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, (None, [("user", "no id")])]], "conv_id long, turns array<struct<role:string,text:string>>, depth string")
    found = prefix_trie.conversation_trie(table.repartition(3))
    assert sorted(map(tuple, found.collect()), key=str) == trie(rows)
    assert prefix_trie.conversation_trie(table.limit(0)).count() == 0


def test_registered_searches(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()
    assert sorted(map(tuple, queries.ranked_documents(spark, sf0001).collect()), key=str) == rank(docs, items, 20)
    vectors = {r.vec_id: np.floor(64 * np.array(r.embedding, float)).astype(int) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()}
    expected = [(i, place, j, -score) for i in vectors if i % 20 == 0
                for place, (score, j) in enumerate(sorted((-int(vectors[i] @ v), j) for j, v in vectors.items() if j != i)[:20], 1)]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, sf0001).collect())) == sorted(expected)
