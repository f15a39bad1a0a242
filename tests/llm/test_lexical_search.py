"""Ranked search by scanning, on small rows that the tests build."""

from __future__ import annotations

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import lexical_search

TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def terms(text):
    return re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def rank_by_hand(docs, items, most):
    own = [(i, collections.Counter(terms(t))) for i, t in docs]
    total, length = sum(1 for _, c in own if c), sum(c.total() for _, c in own)
    df = collections.Counter(t for _, c in own for t in c)
    wanted = collections.defaultdict(set)
    for i, t in items:
        wanted[i] |= set(terms(t))
    out = set()
    for item, words in wanted.items():
        scores = []
        for i, c in own:
            if c:
                m = 100 - 90 + (90 * c.total() * total) // length
                score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * df[t] + 1))) * ((1000000000 * c[t]) // (1000 * c[t] + 8 * m)) for t in words if c[t])
                if score > 0:
                    scores.append((-score, i is None, i))
        out |= {(item, r + 1, i, -s) for r, (s, _, i) in enumerate(sorted(scores)[:most])}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_ranks_equal_a_plain_search(spark, monkeypatch, small):
    if small:
        # Many scans, and few documents at once.
        monkeypatch.setattr(lexical_search, "_TERMS", 100)
        monkeypatch.setattr(lexical_search, "_CELLS", 64)
        monkeypatch.setattr(lexical_search, "_SLICE_BYTES", 500)
    draw = random.Random(4)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ä", "ß", "the", "THE", "a", "b", "日本"]
    make = lambda k: "".join(w + draw.choice([" ", "-", "\n", ". ", "_", "\0"]) for w in draw.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=draw.randint(0, k)))
    texts = [make(40) for _ in range(150)] + [None, "", " - ", "w1", "w1", "W1", "the " * 3000]
    docs = [(i * 3 % 211, t) for i, t in enumerate(texts)] + [(None, "w1 w2 w59")]
    items = [(i, make(12)) for i in range(20)] + [(100, None), (101, ""), (102, "unseen"), (None, "w3 Ä"), (5, "w7 w7"), (5, "w8")]
    found = lexical_search.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("score", F.lit("x")), spark.createDataFrame(items, "item_id long, text string"), most=7).collect()
    assert len(found) == len(set(found))
    assert {(r.item_id, r["rank"], r.doc_id, r.score) for r in found} == rank_by_hand(docs, items, 7)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.rank_documents(docs, items).collect()] == [(1, 1, 1)]
