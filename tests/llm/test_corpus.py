"""Every corpus operator against a plain Python version, on small rows with nulls, copies and odd texts."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabscore.llm import (archives, decontamination, graphs, language_id, near_duplicates, packing, personal_data,
                          quality, repeated_passages, sharding, tables, url_filter, words as word_hashes)

BLANKS = "[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, shard string, _row int"


def words(text, pattern=BLANKS):
    return re.findall(pattern, re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made up for the tests: random words, copies with small changes, shared passages and odd rows."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 4)))
    passage = " ".join(word() for _ in range(45))
    base = [" ".join(word() for _ in range(rng.randint(40, 160))) for _ in range(25)]
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in text.split()) for text in base[:8] for _ in range(3)]
    shared = [f"{text}\t{passage}\n{text[:30]}" for text in base[10:14]]
    return [*base, *near, *shared, base[0], base[0], None, None, "", " \n ", "one", "One", "two words", "same " * 90, "a\u2003b 中文 x" * 30]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(None if i == 3 else i, t, "mine", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA).repartition(3)


def test_shards_are_even_and_gapless(spark, docs):
    rows = sharding.shuffle_into_shards(docs, 7, seed=1).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert sorted(str(r["text"]) for r in rows) == sorted(str(r["text"]) for r in docs.collect())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(docs.limit(0), 3).count() == 0


def test_hypergeometric_draws_have_the_right_mean_and_variance():
    rng = random.Random(2)
    drawn = [sharding.hypergeometric(rng, 300, 700, 100) for _ in range(5000)]
    mean = sum(drawn) / len(drawn)
    assert abs(mean - 30) < 0.3
    assert abs(sum((x - mean) ** 2 for x in drawn) / len(drawn) - 100 * 0.3 * 0.7 * 900 / 999) < 1.5


def test_text_statistics(docs):
    for r in quality.judge_quality(docs, []).collect():
        own, starts = re.findall(BLANKS, r["text"] or ""), defaultdict(list)
        for i in range(len(own) - 2):
            starts[tuple(own[i:i + 3])].append(i)
        repeated = {i + j for at in starts.values() if len(at) > 1 for i in at for j in range(3)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(own), sum(map(len, own)), len(repeated))
        assert r["kept"] == (len(own) >= 50 and 2 * len(repeated) <= len(own))


def test_rules_find_the_bad_rows():
    import numpy as np
    rows = np.random.default_rng(1).random((900, len(quality.FEATURES)))
    bad = (rows[:, 2] > 0.8) | (rows[:, 1] <= 0.1)
    rules = quality.learn_rules(rows, bad)
    found = np.logical_or.reduce([quality._holds(rule, rows) for rule in rules])
    assert (found == bad).mean() > 0.98


def test_language_of_unseen_texts(spark):
    rng = random.Random(5)
    kinds = {"aa": ["the", "ing", "and", "er"], "bb": ["que", "ción", "los", "de"]}
    text = lambda kind: " ".join("".join(rng.choice(kinds[kind]) for _ in range(3)) for _ in range(40))
    model = language_id.fit_languages(spark.createDataFrame([(text(k), k) for k in kinds for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string"))
    rows = [(k, text(k)) for k in kinds for _ in range(10)] + [("und", None), ("und", ""), ("und", "12 !"), ("aa", "the" * 5000)]
    for r in language_id.predict_languages(spark.createDataFrame(rows, "want string, text string"), model).collect():
        assert r["lang_pred"] == r["want"] and 0 <= r["score"] <= 1


def test_repeated_passages(docs):
    counts = defaultdict(int)
    for r in docs.collect():
        own = re.findall(BLANKS, r["text"] or "")
        for i in range(len(own) - 34):
            counts[tuple(own[i:i + 35])] += 1
    want = []
    for r in docs.collect():
        own = re.findall(BLANKS, r["text"] or "")
        gone = {i + j for i in range(len(own) - 34) if counts[tuple(own[i:i + 35])] > 1 for j in range(35)}
        want.append((str(r["doc_id"]), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone)))
    got = repeated_passages.remove_repeated_passages(docs, 35).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"], r["text"]) for r in got) == sorted(want)


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_passages(spark, docs, texts, block_bytes):
    pattern = "[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [(1, texts[2][:90]), (2, "ONE"), (3, None), (4, "?"), (5, texts[-7]), (6, texts[30][20:140]), (6, texts[2][:90]), (1, texts[2][30:120])]
    passages = defaultdict(set)
    for item, text in items:
        own = words(text, pattern)
        size = min(10, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            passages[tuple(own[i:i + size])].add(str(item))
    found = decontamination.find_benchmark_passages(docs, spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    for r in found.withColumn("n_hit", decontamination.hit_words()).collect():
        own, hit, seen = words(r["text"], pattern), set(), set()
        for passage, ids in passages.items():
            for i in range(len(own) - len(passage) + 1):
                if tuple(own[i:i + len(passage)]) == passage:
                    hit |= set(range(i, i + len(passage)))
                    seen |= ids
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(own), len(hit), sorted(seen))


def test_url_rules_and_trees(spark):
    rules = {"com/": "allow", "example.com/en/": "block"}
    urls = [("https://A.Example.com/en/1", "block"), ("http://example.com/de/", "allow"), ("http://notcom", None), (None, None), ("junk", None), ("x://com?y=/", None)]
    got = {r["url"]: r for r in url_filter.judge_urls(spark.createDataFrame(urls, "url string, want string"), rules).collect()}
    assert all(got[u]["rule"] is None if want is None else got[u]["verdict"] == want for u, want in urls)
    assert (got["https://A.Example.com/en/1"]["host"], got["junk"]["host"], got[None]["path"]) == ("a.example.com", "", "")


def test_archives_give_every_page_back(spark, texts):
    pages = [(i, f"http://x/{i} é\n" if i % 5 else None, t) for i, t in enumerate(texts)] + [(None, "u", texts[0])]
    index = archives.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = archives.read_bundles(index).collect()
    first = {}
    for i, _, text in pages:
        first.setdefault(text or "", i)
    assert len(rows) == len(pages)
    for r in rows:
        number = r["record_id"].rpartition(":")[2]
        payload = ((texts[int(number)] if number else texts[0]) or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        again = bool(number) and len(payload) >= 100 and first[payload.decode()] != int(number)
        assert r["refers_to"] == (f"urn:page:{first[payload.decode()]}" if again else None)
    place = index.first()
    assert archives.BundleReader(place["bundle"]).record(place["frame"], place["offset"])["record_id"] == place["record_id"]


@pytest.mark.parametrize("shingle, percent, block", [(3, 90, 2000), (5, 80, 3)])
def test_near_duplicates(docs, monkeypatch, shingle, percent, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    rows = [r for r in docs.collect() if r["doc_id"] is not None]
    sets = []
    for r in rows:
        own = words(r["text"])
        size = min(shingle, len(own))
        sets.append({tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set())
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(rows[i]["doc_id"] for i in range(len(rows)) if group[i] == g) for g in group}
    want = sorted((r["doc_id"], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    got = near_duplicates.join_near_duplicates(docs.where("doc_id is not null"), shingle, percent).collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == want
    assert sum(r["is_first"] for r in got) == len(set(group))


def test_hashing_many_texts_takes_little_memory():
    draw = random.Random(5)
    texts = [" ".join(str(draw.randrange(10**5)) for _ in range(1_000)) for _ in range(1_000)]
    batch = pa.RecordBatch.from_pydict({"text": texts})
    rows = pa.RecordBatch.from_pydict({"text": texts} | {name: [None] * len(texts) for name in ("n_shingles", "_set", "_prefix")})
    counts = np.ones(near_duplicates.COUNTERS, np.uint32)
    for run in (lambda: near_duplicates._count(iter([batch]), 5), lambda: near_duplicates._mark(iter([rows]), 5, 80, counts, 2)):
        word_hashes._powers.clear()
        tracemalloc.start()
        assert sum(len(found) for found in run()) > 0
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 80e6


def test_totals_reach_every_row_of_a_hot_key(spark):
    rows = spark.range(36_000).selectExpr("if(id < 25000, -1, id % 50) AS key", "id")
    found = tables.with_totals(rows, "key", "id", 36_000, F.count("*").alias("n"), F.max("id").alias("last"))
    assert found.count() == 36_000
    assert {tuple(r) for r in found.where("key < 1").select("key", "n", "last").distinct().collect()} == {(-1, 25_000, 24_999), (0, 220, 35_950)}


def test_star_with_a_hot_centre(spark):
    edges = spark.range(1, 25_000).selectExpr("id AS a", "25000L AS b")
    found = graphs.connected(edges)
    assert found.count() == 25_000 and found.where("component <> 1").count() == 0


def test_components_of_a_chain(spark):
    edges = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(spark.createDataFrame([(90, 80)], "a long, b long"))
    assert {r["node"]: r["component"] for r in graphs.connected(edges).collect()} == {**{i: 0 for i in range(60)}, 80: 80, 90: 80}


def test_personal_data_is_found_and_masked(spark):
    # made-up contact data; the card and account numbers are public examples with valid checksums
    text = "é mail a.b@x.example.com_c@d.org, card 4111 1111 1111 1111 or 4111111111111112; ip 10.0.0.256 10.0.0.25 +1 (988) 555-2485 call 030 1234567 GB82 WEST 1234 5698 7654 32"
    row = personal_data.find_personal_data(spark.createDataFrame([(text,), (None,), ("",), ("1" * 50_000,)], "text string"))
    first, *others = row.withColumn("masked", personal_data.mask(F.col("text"), F.col("personal"))).collect()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in first["personal"]] == [
        ("email", "a.b@x.example.com"), ("email", "_c@d.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (988) 555-2485"), ("phone", "030 1234567"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert first["masked"].startswith("é mail <email><email>, card <card> or 4111111111111112; ip 10.0.0.256 <ip> <phone> call <phone>")
    assert [len(r["personal"]) for r in others] == [0, 0, 0]


def test_pieces_and_sequences(docs):
    import os
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    # made up for the test: texts that spell out the vocabulary's added token
    named = [(1000, "a <|endoftext|> b"), (1001, "<|endoftext|><|endoftext|>"), (1002, "a <|endoftext| > b")]
    docs = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(named, "doc_id long, text string"))
    pieces = packing.token_pieces(docs, length=64)
    own = defaultdict(list)
    for r in pieces.orderBy("piece").collect():
        own[r["doc_id"]].append(r["ids"])
    for r in docs.dropDuplicates(["doc_id"]).where("doc_id <> 5").collect():
        ids = tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [0]
        assert b"".join(own[r["doc_id"]]) == b"".join(i.to_bytes(4, "little") for i in ids)
    places = defaultdict(list)
    for r in packing.pack(pieces, 64).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for rows in places.values():
        upto = 0
        for offset, length in sorted(rows):
            assert offset == upto
            upto += length
        assert upto <= 64
