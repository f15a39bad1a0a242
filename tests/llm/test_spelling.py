"""Spelling variants, on small rows that the tests build (made-up words)."""

from __future__ import annotations

import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm import spelling


def near(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def variants_by_hand(texts, min_letters, min_count):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    n = collections.Counter(w for t in lower for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    n = {w: c for w, c in n.items() if len(w) >= min_letters and c >= min_count}
    neighbours = collections.defaultdict(list)
    for a, b in itertools.combinations(n, 2):
        if near(a, b):
            neighbours[a].append(b)
            neighbours[b].append(a)
    form = {}
    for w, c in n.items():
        best = min(neighbours[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= 2 * c else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (n[w], form[w], form[w] and n[form[w]], root, len(neighbours[w]))
    return out


@pytest.mark.parametrize("min_letters", [4, 5])
def test_forms_equal_a_comparison_of_all_words(spark, min_letters):
    draw = random.Random(min_letters)
    base = ["colour", "centre", "organise", "Straße", "naïveté", "aaaaa", "abababab", "étéeé", "ÀÖØöøÿ×÷"] + ["".join(draw.choices("abé", k=draw.randint(3, 7))) for _ in range(120)]
    texts = []
    for _ in range(1500):
        w = draw.choice(base[: draw.randint(1, len(base))])
        i = draw.randrange(len(w))
        w = draw.choice([w, w, w.upper(), w[:i] + w[i + 1 :], w[:i] + "x" + w[i:], w[:i] + "b" + w[i + 1 :]])
        texts.append(draw.choice([f"{w}, {w}", f"{w}1{w}ж{w}", f"<{w}>"]))
    texts += [None, "", " ", "日本語", "a\0bcdef"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumns({"word": F.lit("x"), "n": F.lit(1)})
    found = spelling.spelling_variants(docs, min_letters).collect()
    want = variants_by_hand(texts, min_letters, 3)
    assert {r.word: (r.n, r.form, r.form_n, r.root, r.n_near) for r in found} == want
    assert len(found) == len(want) > 50


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "colour color")] * 3 + [(None, "color")] * 3, "doc_id long, text string")
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
    assert {(r.word, r.n, r.form) for r in spelling.spelling_variants(docs).collect()} == {("colour", 3, "color"), ("color", 6, None)}
    with pytest.raises(ValueError):
        spelling.spelling_variants(docs, min_letters=3)


def test_parts_of_words_are_not_copied_to_every_task(spark, capsys):
    spelling.near_words(spark.createDataFrame([("colour", 3), ("color", 6)], "word string, n long")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
