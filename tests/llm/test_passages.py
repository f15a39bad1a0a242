"""Repeated passages, on small rows that the tests build (made-up words)."""

from __future__ import annotations

import collections
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import passages

WORD = r"[^\x20\x09-\x0D]+"


def cut_by_hand(texts, size):
    words = [re.findall(WORD, t or "") for t in texts]
    seen = collections.Counter(tuple(w[i : i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        gone = {i + j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(size)}
        longest = run = 0
        for i in range(len(w)):
            run = run + 1 if i in gone else 0
            longest = max(longest, run)
        out.append((" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone), longest))
    return out


@pytest.mark.parametrize("size", [1, 2, 5, 8, 35])
def test_kept_words_equal_a_plain_search(spark, size):
    draw = random.Random(size)
    vocabulary = [f"w{i}" for i in range(4 if size < 10 else 400)] + ["Ä", "the", "The"]
    shared = [" ".join(draw.choices(vocabulary, k=draw.choice([size - 1, size, size + 1, 3 * size]))) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [" ".join(draw.choices(vocabulary, k=draw.randint(0, size))) for _ in range(3)]
        parts.insert(draw.randint(0, 3), draw.choice(shared))
        texts.append(draw.choice([" ", "\n", "\t "]).join(parts))
    texts += [None, "", " \n ", "one", "a\0b c", "x " * 300, "x " * 300, shared[0], shared[0]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"n_words": F.lit("old"), "kept": F.lit(1)})
    found = {r.doc_id: r for r in passages.drop_repeated_passages(docs.repartition(3), size).collect()}
    assert passages.drop_repeated_passages(docs, size).columns == ["doc_id", "text", "kept", "n_words", "n_removed", "longest"]
    for i, want in enumerate(cut_by_hand(texts, size)):
        assert (found[i].text or "", found[i].n_words, found[i].n_removed, found[i].longest) == want
        assert (found[i].text is None) == (texts[i] is None)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, None), (None, "a b d")], "doc_id long, text string")
    assert passages.drop_repeated_passages(docs.limit(0), 3).count() == 0
    assert sorted((r.text or "", r.n_removed) for r in passages.drop_repeated_passages(docs, 3).collect()) == [("", 0), ("", 3), ("", 3), ("a b d", 0)]
