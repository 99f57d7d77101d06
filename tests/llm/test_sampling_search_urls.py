"""Importance resampling, lexical search and URL filtering against brute force, on made-up texts and addresses with odd rows."""

import math
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.llm import lexical_search
from crashlens.llm.importance_resampling import importance_scores, joined_crc, resample
from crashlens.llm.lexical_search import exact_product, search
from crashlens.llm.url_filter import entropy, judge_urls, keep_allowed

# Column names that the operators use themselves, so that clashes would show.
SCHEMA = "doc_id long, text string, row string, rank int, at long, score double"
CAPITALS = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(CAPITALS))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    vocabulary = ["the", "of", "straße", "ÉTÉ", "été", "B2B", "x" * 300, "数据", *(f"w{i}" for i in range(300))]
    out = [None, "", " \n-", "the", "The THE the", "word's  end_of.line"]
    out += [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, k=rng.choice([5, 19, 20, 60]))) for _ in range(150)]
    return [*out, out[20], out[20], " ".join(rng.choices(vocabulary, k=90_000))]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "r", None, None, 0.5) for i, t in enumerate(texts)], SCHEMA).repartition(5)


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


def test_crcs_join():
    parts = [b"", b"a", "é".encode(), b"q" * 255, b"q" * 256, b"z" * 70_000]
    pairs = [(a, b) for a in parts for b in parts]
    got = joined_crc(np.array([crc32(a) for a, _ in pairs], np.uint32), np.array([crc32(b) for _, b in pairs], np.uint32), np.array([len(b) for _, b in pairs]))
    assert got.tolist() == [crc32(a + b) for a, b in pairs]


def test_importance_scores_equal_brute_force(spark, texts):
    def buckets(text):
        w = terms(text)
        return [crc32(" ".join(w[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]

    target = ["the of w1 w2 w3", "W1 w2, w9", None]
    have, want = Counter(b for t in texts for b in buckets(t)), Counter(b for t in target for b in buckets(t))
    S, T = have.total(), want.total()
    expected, eligible = {}, []
    for i, text in enumerate(texts):
        weight = sum(math.floor(1000 * math.log((want[b] + 1) * (S + 10000) / ((have[b] + 1) * (T + 10000)))) for b in buckets(text))
        h = int(sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected[i] = [len(buckets(text)), weight, score, None]
        if len(terms(text)) >= 20:
            eligible.append((-score, i))
    for rank, (_, i) in enumerate(sorted(eligible)[: 5 * len(eligible) // 100], 1):
        expected[i][3] = rank
    docs = table(spark, texts)
    got = importance_scores(docs, items(spark, target))
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in got.collect()} == expected
    drawn = resample(docs, items(spark, target))
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {i for i, x in expected.items() if x[3]}


def test_importance_scores_of_odd_tables(spark, texts):
    docs = table(spark, texts)
    assert importance_scores(docs.where("false"), docs).count() == 0
    assert importance_scores(docs, docs.where("false")).count() == len(texts)
    unnamed = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert importance_scores(unnamed, docs).where("score IS NOT NULL").count() == len(texts)


@pytest.mark.parametrize("tile", [1, 7, 512])
def test_search_equals_brute_force(spark, texts, tile, monkeypatch):
    monkeypatch.setattr(lexical_search, "MAX_PASS_TERMS", 40 if tile == 7 else 10_000)
    queries = ["The of été", "w1 w2 w3 w4 w1", None, "absent", texts[20], texts[20], texts[-1][:3000]]
    docs = [terms(t) for t in texts]
    N, L = sum(map(bool, docs)), sum(map(len, docs))
    df = Counter(w for d in docs for w in set(d))
    expected = []
    for item, text in enumerate(queries):
        scores = []
        for i, d in enumerate(docs):
            tf, m = Counter(d), 25 + 75 * len(d) * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[w] + 1))) * (10**9 * tf[w] // (1000 * tf[w] + 8 * m)) for w in terms(text) if w in tf)
            scores += [(-score, i)] if score else []
        expected += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:10], 1)]
    assert sorted(map(tuple, search(table(spark, texts), items(spark, queries)).collect())) == expected


def test_search_of_odd_tables(spark, texts):
    docs, queries = table(spark, texts), items(spark, ["the of"])
    assert search(docs.where("false"), queries).count() == 0
    assert search(docs, queries.where("false")).count() == 0
    assert search(docs.withColumn("doc_id", F.lit(None).cast("long")), queries).count() == 0


def test_products_stay_exact_beyond_doubles():
    counts, impacts = np.array([[3.0, 5.0, 2.0**20]]), np.array([[2.0**40 + 1, 1.0], [7.0, 0.0], [2.0**34 + 1, 2.0]])
    expected = [[3 * (2**40 + 1) + 35 + 2**20 * (2**34 + 1), 3 + 2**21]]
    assert exact_product(counts, impacts).tolist() == expected


RULES = {"com/": "allow", "shop.com/en/": "block", "www.shop.com/en/": "allow"}
ODD_URLS = [None, "", "no address", "http://", "https://WWW.Shop.com/en/1?x=a/b", "http://a.shop.com/en/", "http://shop.com/en", "http://notshop.com/en/", "x://shop.com", "a://b.com/c://d.com/en/", "http://x.org?u=http://y.com/"]


def pages(spark, urls):
    return spark.createDataFrame([(i, u, "r") for i, u in enumerate(urls)], "page_id long, url string, row string")


def test_rules_decide_by_longest_fit(spark):
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages(spark, ODD_URLS), RULES).selectExpr("row.page_id", "host", "path", "rule", "verdict").collect()}
    assert len(got) == len(ODD_URLS)
    assert got[4] == ("www.shop.com", "/en/1", "www.shop.com/en/", "allow")
    assert got[5] == ("a.shop.com", "/en/", "shop.com/en/", "block")
    assert got[6][2] == got[7][2] == got[9][2] == "com/"
    assert got[8][:3] == ("shop.com", "", None) and got[10][:3] == ("x.org", "", None)
    assert all(got[i][:3] == ("", "", None) for i in range(4))
    assert judge_urls(pages(spark, []), RULES).count() == 0
    assert {r.verdict for r in judge_urls(pages(spark, ODD_URLS), {}).collect()} == {"allow"}


def test_trees_tell_held_out_addresses(spark):
    rng = random.Random(5)

    def address(bad):
        if bad:  # made-up addresses of the kind that link farms use
            return f"http://{rng.randrange(10**9)}.cheap{rng.randrange(99)}.biz/p?id={rng.randrange(10**9)}&s={rng.randrange(10**6)}&ref=1"
        return f"https://news{rng.randrange(99)}.org/articles/{rng.choice(['city', 'traffic', 'roads'])}/spring-report"

    labelled = spark.createDataFrame([(address(i % 4 == 0), i % 4 == 0) for i in range(600)], "url string, blocked boolean")
    unseen = pages(spark, [address(i % 2 == 0) for i in range(200)])
    kept = keep_allowed(unseen, RULES, labelled, rounds=5)
    assert kept.columns == unseen.columns
    right = {r.page_id for r in kept.collect()} ^ {i for i in range(200) if i % 2 == 0}
    assert len(right) >= 196


def test_entropy(spark):
    got = [r.e for r in spark.createDataFrame([(s,) for s in ("", "aaaa", "abab", "abcd", "aabé")], "s string").select(entropy(F.col("s")).alias("e")).collect()]
    assert got == pytest.approx([0, 0, 1, 2, 1.5])
