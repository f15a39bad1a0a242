"""Corpus operators on small rows that the tests build.

All texts are made up for the tests, among them null, empty, odd and repeated ones.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from quarry.llm import boilerplate, class_model, components, inner_products, license_scan, packing, quality_forest, set_join, toxicity, transducer, warc
from quarry.llm.subwords import tokenizer_json
from quarry.llm.words import split

SPACE = r"[^\x20\x09-\x0D]+"
ODD = [None, "", " \n\t ", "one", "Ä ö ü 　 ß", "a\0b c", "x " * 3000, "<|endoftext|> a<|endoftext|>b", "The THE the"]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def some_texts(n, seed=1, words=60):
    draw = random.Random(seed)
    common = [f"w{i}" for i in range(300)]
    return [" ".join(draw.choices(common, k=draw.randint(1, words))) for _ in range(n)]


def documents(spark, texts, **more):
    rows = [(i, t, "en", f"s{i % 2}", len(t) if t is not None else None, "kept") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, score string")
    return docs.withColumns({k: F.lit(v) for k, v in more.items()})


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def groups_by_hand(texts, size, percent):
    sets = []
    for t in texts:
        w = re.findall(SPACE, lower(t))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} - {()})
    name = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= percent * len(sets[i] | sets[j]):
            a, b = sorted((name[i], name[j]))
            name = [a if x == b else x for x in name]
    return {i: (len(s), name[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 60)])
def test_groups_equal_those_of_all_pairs(spark, size, percent):
    draw = random.Random(size)
    texts = ODD + ["one", "The the THE"]
    for base in some_texts(12, seed=2, words=200):
        words = base.split()
        for changes in (0, 0, 1, 1, 2, 2, 3, 4, 6, 9):
            own = list(words)
            for _ in range(changes):
                own[draw.randrange(len(own))] = f"x{draw.random()}"
            texts.append(" ".join(own))
    found = {i: (r.n_shingles, r.component_id) for i, r in by_id(set_join.similar_groups(documents(spark, texts), size, percent)).items()}
    assert found == groups_by_hand(texts, size, percent)


@pytest.mark.parametrize("sets", [10, 10**5, 10**10])
@pytest.mark.parametrize(("n", "percent"), [(12, 80), (40, 80), (300, 80), (300, 90)])
def test_similar_sets_share_a_segment(n, percent, sets):
    apart = set_join.most_apart(2 * n, percent)
    plan = set_join.allocate(apart, n, sets)
    draw = np.random.default_rng(n)
    for _ in range(60):
        a = draw.integers(0, 2**63, n, dtype=np.uint64)
        b = np.concatenate([a[apart // 2 :], draw.integers(0, 2**63, apart // 2, dtype=np.uint64)])
        keys = [set(set_join.segment_hashes(np.sort(x), np.array([0, len(x)]), 7, plan)[0].tolist()) for x in (a, b)]
        assert keys[0] & keys[1]


def test_sketches_differ_in_no_more_bits_than_sets_in_ngrams():
    draw = np.random.default_rng(5)
    for n in (1, 31, 33, 500, 3000):
        a = draw.integers(0, 2**63, n, dtype=np.uint64)
        for changes in {0, 1, n // 10, n // 2, n}:
            b = np.concatenate([a[changes:], draw.integers(0, 2**63, changes, dtype=np.uint64)])
            both = set_join.sketches(np.concatenate([a, b]), np.array([0, n, 2 * n])).to_pylist()
            bits = sum(((x ^ y) & (2**64 - 1)).bit_count() for x, y in zip(*both, strict=True))
            assert bits <= 2 * changes
            assert changes < n or n < 31 or bits > n / 2


def test_one_ngram_is_left_out_where_that_is_cheaper():
    # Leaving out any n-gram of a segment costs a hash for each, which only pays
    # where very large sets would meet by chance.
    assert set_join.allocate(22_222, 100_000, 10**6).loose > 0
    assert set_join.allocate(222, 1000, 10**6).loose == set_join.allocate(50, 500, 1000).loose == 0


@pytest.mark.parametrize("n", [30, 200, 1000])
def test_sets_meet_in_segments_with_one_ngram_left_out(n):
    apart = set_join.most_apart(2 * n, 80)
    plan = set_join.Segments(exact=1, loose=(apart + 1) // 2, empty=0, drop=0)
    draw = np.random.default_rng(n)
    for _ in range(60):
        a = draw.integers(0, 2**63, n, dtype=np.uint64)
        b = np.concatenate([a[apart // 2 :], draw.integers(0, 2**63, apart // 2, dtype=np.uint64)])
        keys = [set(set_join.segment_hashes(np.sort(x), np.array([0, n]), 7, plan)[0].tolist()) for x in (a, b)]
        assert keys[0] & keys[1]


def test_words_that_a_polynomial_hash_confuses_are_different(spark):
    turn = lambda a, b: "".join(b if i.bit_count() % 2 else a for i in range(1024))
    one, other = turn("a", "b"), turn("b", "a")
    assert len(set(split(pa.array([one, other])).hashes.tolist())) == 2
    groups = by_id(set_join.similar_groups(documents(spark, [one, other, one]), 3, 90))
    assert [groups[i].component_id for i in range(3)] == [0, 1, 0]
    assert quality_forest.rule_counts(None, pa.array([f"{one}\n{other}"]))["n_dup_lines"].tolist() == [0]
    words = [turn(one, other), turn(other, one)]
    assert len(set(split(pa.array(words)).hashes.tolist())) == 2


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (3, 2)]
    found = by_id(components.components(spark.createDataFrame(links, "a long, b long")), "node")
    assert {n: r.component for n, r in found.items()} == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 120)}}


def test_class_model_counts_and_beats_single_words(spark):
    draw = random.Random(3)
    nouns, verbs = [f"n{i}" for i in range(40)], [f"v{i}" for i in range(40)]
    texts = ODD + [" ".join(draw.choice(kind) for _ in range(30) for kind in (nouns, verbs)) for _ in range(200)]
    docs = documents(spark, texts).drop("score").withColumn("aside", F.col("doc_id") % 5 == 0)
    found = by_id(class_model.score_texts(docs, ~F.col("aside"), ["doc_id", "aside"]))
    tokens = [[*re.findall(SPACE, lower(t)), None] for t in texts]
    count = collections.Counter(w for i, own in enumerate(tokens) if i % 5 for w in own)
    total = sum(count.values())
    for i, own in enumerate(tokens):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in own))
    held = [r for i, r in found.items() if r.aside and i >= len(ODD)]
    assert sum(r.score for r in held) > sum(r.base_score for r in held) + 0.2 * sum(r.n_tokens for r in held)


def fitted_classes(spark, texts):
    docs = documents(spark, texts)
    counts = class_model.word_counts(docs)
    vocabulary = class_model.learn_vocabulary(counts, len(texts))
    classes = class_model.class_number(vocabulary.classed)
    encoded = class_model.encode_texts(docs, vocabulary, []).withColumn("__row", F.monotonically_increasing_id()).checkpoint()
    class_of, words = class_model.cluster_words(encoded, counts, vocabulary, classes)
    encoded = encoded.join(class_model.join_words(encoded, words, classes), "__row", "left")
    return vocabulary, words, class_model.fit_classes(encoded, words, class_of, vocabulary, classes)


def test_class_probabilities_sum_to_one(spark):
    vocabulary, words, model = fitted_classes(spark, some_texts(80))
    assert np.allclose((10.0**model.next).sum(axis=2), 1)
    n, other = vocabulary.end, len(model.size) - 1
    share = np.bincount(model.class_of[:n], 10.0 ** model.word[:n])[:other]
    assert np.allclose(share[share > 0], 1)
    table = {r.word: r["class"] for r in words.collect()}
    assert table == dict(zip(vocabulary.hashes.view(np.int64).tolist(), model.class_of[:n].tolist(), strict=True))


def test_words_outside_memory_are_scored_alike(spark, monkeypatch):
    docs = documents(spark, ODD + some_texts(150, seed=4)).drop("score").withColumn("aside", F.col("doc_id") % 5 == 0)
    score = lambda: by_id(class_model.score_texts(docs, ~F.col("aside"), ["doc_id", "aside"]))
    whole = score()
    monkeypatch.setattr(class_model, "_COUNTED", 200)
    part = score()
    assert all((part[i].n_known, part[i].n_tokens) == (r.n_known, r.n_tokens) for i, r in whole.items())
    assert all(part[i].base_score == pytest.approx(r.base_score) for i, r in whole.items())
    # Classes differ a little, as words outside aren't neighbours of others.
    total = lambda found: sum(r.score for r in found.values())
    assert total(part) == pytest.approx(total(whole), rel=0.02)


def test_classes_grow_with_the_words():
    numbers = [class_model.class_number(10**i) for i in range(9)]
    assert numbers == sorted(set(numbers)) and numbers[-1] ** 3 * 8 < 2 * 10**8


def test_exchange_parts_words_that_take_turns():
    bigrams = np.zeros((8, 8))
    for a in range(8):
        bigrams[a, [b for b in range(8) if b % 2 != a % 2]] = 10
    own = class_model.exchange(bigrams, classes=2)
    own_shuffled = class_model.exchange(bigrams[np.ix_([0, 2, 1, 3, 4, 6, 5, 7], [0, 2, 1, 3, 4, 6, 5, 7])], classes=2)
    assert len(set(own[::2])) == len(set(own[1::2])) == 1 != len(set(own))
    assert own_shuffled[0] == own_shuffled[1] != own_shuffled[2]


def test_encoding_equals_the_library(spark):
    texts, source = ODD + some_texts(50) + ["Naïve café!!! 123 \U0001f600", "y" * 70_000], tokenizer_json()
    plain = Tokenizer.from_str(source)
    plain.no_truncation()
    plain.no_padding()
    docs = documents(spark, texts)
    found = by_id(transducer.encode_documents(docs, source, transducer.build_lexicon(docs, source)))
    for i, t in enumerate(texts):
        ids = plain.encode(t or "", add_special_tokens=False).ids
        assert found[i].ids == ids
        assert found[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(plain.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_words_that_differ_in_case_keep_their_own_ids(spark):
    source = tokenizer_json()
    plain = Tokenizer.from_str(source)
    plain.no_truncation()
    texts = ["<|ENDOFTEXT|> J\u030c The " * 9, "<|endoftext|> j\u030c the " * 9, "<|ENDOFTEXT|> <|endoftext|> j\u030c J\u030c THE"]
    for order in (texts, texts[::-1]):
        docs = documents(spark, order).coalesce(1)
        found = by_id(transducer.encode_documents(docs, source, transducer.build_lexicon(docs, source)))
        assert [found[i].ids for i in range(3)] == [plain.encode(t, add_special_tokens=False).ids for t in order]


def test_packing_places_every_token_once(spark):
    texts, source = ODD + some_texts(150), tokenizer_json()
    rows = packing.pack_documents(documents(spark, texts), source, size=64).collect()
    plain = Tokenizer.from_str(source)
    plain.no_truncation()
    for i, t in enumerate(texts):
        ids = np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [(r.start, r.length, r.ids_crc32) for r in own] == [(a, len(ids[a : a + 64]), zlib.crc32(ids[a : a + 64].tobytes())) for a in range(0, len(ids), 64)]
    sequences = collections.defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = list(itertools.accumulate(n for _, n in sorted(own)))
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    # No more than putting the longest piece first where it fits.
    rooms = []
    for n in sorted((r.length for r in rows), reverse=True):
        at = next((i for i, room in enumerate(rooms) if room >= n), None)
        if at is None:
            rooms.append(64)
            at = -1
        rooms[at] -= n
    assert len(sequences) <= len(rooms)


def test_the_fullest_choice_equals_trying_all():
    draw = random.Random(4)
    for _ in range(50):
        counts = {draw.randint(2, 20): draw.randint(1, 3) for _ in range(4)}
        pieces = [k for k, v in counts.items() for _ in range(v)]
        best = max(s for n in range(len(pieces) + 1) for c in itertools.combinations(pieces, n) if (s := sum(c)) <= 40)
        chosen = packing.fullest(sorted(counts, reverse=True), counts, 40)
        assert sum(k * n for k, n in chosen.items()) == best
        assert all(n <= counts[k] for k, n in chosen.items())


def test_inner_products_equal_all_pairs(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-300, 300, (400, 12)) * draw.integers(1, 6, (400, 1))
    vectors[50:90] = vectors[50]
    rows = [(i, None, [float(x) / 256 for x in v]) for i, v in enumerate(vectors)] + [(900, None, None), (950, None, [1.0, None]), (1000, None, [float("nan")])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    scaled = inner_products.scaled_vectors(table)
    found = collections.defaultdict(list)
    for r in inner_products.top_inner_products(scaled, scaled.where("id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.id, r.score))
    score = vectors @ vectors.T
    want = {q: sorted(((i, int(score[q, i])) for i in range(400) if i != q), key=lambda x: (-x[1], x[0]))[:5] for q in range(0, 400, 50)}
    assert dict(found) == want


def test_query_blocks_are_not_copied_to_every_task(spark, capsys):
    vectors = spark.range(50).selectExpr("id", "array(double(id), 1D) v")
    inner_products.top_inner_products(vectors, vectors.where("id % 10 = 0")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


@pytest.mark.parametrize("scale", [1, 1 << 12, 1 << 20])
def test_products_of_any_size_are_exact(spark, scale):
    vectors = spark.createDataFrame([(i, [float(i * scale), float(-scale)]) for i in range(12)], "id long, v array<double>")
    found = inner_products.top_inner_products(vectors, vectors.where("id = 3"), k=2).collect()
    assert [(r.id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(11, 34 * scale**2), (10, 31 * scale**2)]


def test_only_lines_that_a_site_repeats_are_cut(spark):
    pages = [f"menu of the site\n{t}" if i % 2 else t for i, t in enumerate(some_texts(60))]
    pages += [pages[0]] * 30 + [None, "", "menu of the site"]
    found = by_id(boilerplate.drop_frequent_lines(documents(spark, pages, dropped_lines=9), max_ratio=0.5))
    for i, t in enumerate(pages):
        has_menu = i < 60 and i % 2
        assert found[i].text == (t[17:] if has_menu else t)
        assert found[i].dropped_lines == int(bool(has_menu))


@pytest.mark.parametrize("broadcast", [10_000, 0])
def test_pages_that_are_mostly_menu_lose_it_and_stay_different(spark, monkeypatch, broadcast):
    monkeypatch.setattr(boilerplate, "_BROADCAST_LINES", broadcast)
    menu = "\n".join(" ".join(f"entry{i}word{j}" for j in range(10)) for i in range(8))
    story = some_texts(60, seed=3, words=20)
    found = by_id(boilerplate.drop_frequent_lines(documents(spark, [f"{menu}\n{t}" for t in story] + [menu], source="one")))
    assert [found[i].text for i in range(61)] == [*story, ""]
    assert all(r.dropped_lines == 8 for r in found.values())


def test_lines_equal_a_plain_count(spark):
    draw = random.Random(12)
    lines = [f"line {i}" for i in range(12)] + ["", " "]
    pages = ["\n".join(draw.choices(lines, weights=range(1, 15), k=draw.randint(1, 6))) for _ in range(120)] + ODD
    site = {i: f"s{i % 2}" for i in range(len(pages))}
    different = {s: {t for i, t in enumerate(pages) if site[i] == s and t is not None} for s in ("s0", "s1")}
    often = collections.Counter((s, x.strip(" ")) for s, own in different.items() for t in own for x in {y.strip(" ") for y in t.split("\n")} if x)
    bad = {k for k, n in often.items() if (n >= 5 and n > 0.2 * len(different[k[0]])) or (n >= 3 and 2 * n > len(different[k[0]]))}
    found = by_id(boilerplate.drop_frequent_lines(documents(spark, pages), max_ratio=0.2))
    for i, t in enumerate(pages):
        kept = None if t is None else "\n".join(x for x in t.split("\n") if (site[i], x.strip(" ")) not in bad)
        assert found[i].text == kept


def test_small_sites_lose_lines_of_all_their_pages(spark):
    story = some_texts(4, seed=8, words=60)
    pages = [f"a menu\n{t}" for t in story]
    found = by_id(boilerplate.drop_frequent_lines(documents(spark, pages, source="one")))
    assert [found[i].text for i in range(4)] == story


def test_rule_counts_equal_plain_counts():
    texts = ODD + ["a b c d e f g h " * 3 + "end", "# x\n# x\n\n\n y\ny", *some_texts(20)]
    found = quality_forest.rule_counts(None, pa.array(texts))
    for i, t in enumerate(x or "" for x in texts):
        words = re.findall(SPACE, t)
        runs = collections.defaultdict(list)
        for a in range(len(words) - 7):
            runs[tuple(words[a : a + 8])].append(a)
        again = {a + j for own in runs.values() if len(own) > 1 for a in own for j in range(8)}
        lines = [x for x in t.split("\n") if re.search(SPACE, x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again))
        assert tuple(int(found[k][i]) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want


def labelled(spark, good, bad, **labels):
    texts = [t for pair in zip(good, bad, strict=True) for t in pair]
    rows = [(i, *((i % 2 == v) * 1 for v in labels.values())) for i in range(len(texts))]
    return documents(spark, texts), spark.createDataFrame(rows, "doc_id long, " + ", ".join(f"{k} int" for k in labels))


def test_the_forest_keeps_usual_documents(spark):
    good = [t + " and." for t in some_texts(200, words=90) if len(t.split()) > 30]
    bad = [f"$$$ {i} ||| ### %%% " * 12 for i in range(len(good))]
    docs, labels = labelled(spark, good, bad, quality=0)
    forest = quality_forest.fit_quality(docs, labels)
    rated = by_id(quality_forest.rate_quality(docs, forest, ["doc_id"]))
    assert sum(rated[i].kept for i in rated if i % 2 == 0) >= 0.97 * len(good)
    assert not any(rated[i].kept for i in rated if i % 2)
    assert quality_forest.fit_quality(docs, labels.limit(0)) is None


def test_the_forest_learns_from_every_labelled_document(spark):
    docs = spark.range(14_000).selectExpr("id doc_id", "concat_ws(' ', 'word', id, repeat('# ', int(id % 2) * 9)) text")
    labels = docs.selectExpr("doc_id", "int(1 - doc_id % 2) quality")
    forest = quality_forest.fit_quality(docs, labels)
    assert forest.rows == 7_000
    x = quality_forest.features(quality_forest.rule_counts(None, pa.array([r.text for r in docs.orderBy("doc_id").collect()])))
    rejected = forest.score(x) >= forest.threshold
    assert rejected[1::2].all() and rejected[::2].mean() <= 0.01


def test_the_quality_threshold_loses_few_good_documents():
    good, bad = np.array([50, 49, 1, 0, 0]), np.array([0, 5, 5, 0, 10])
    assert quality_forest.calibrate(good, bad, 0.01) == 2 / 4
    assert quality_forest.calibrate(good, bad, 0.0) == 4 / 4
    assert quality_forest.calibrate(good, bad * 0, 0.01) > 1


def test_toxic_texts_are_told_apart_on_held_out_rows(spark):
    draw = random.Random(6)
    good = some_texts(300, words=80)
    bad = [f"{t} you {draw.choice(['insultword', 'slurword', 'threatword'])} {t[:20]}" for t in some_texts(300, seed=9, words=80)]
    docs, labels = labelled(spark, good, bad, toxic=1)
    model = toxicity.fit_toxicity(docs, labels.where("doc_id % 10 > 3"))
    rated = by_id(toxicity.rate_toxicity(docs, model, ["doc_id"]).where("doc_id % 10 <= 3"))
    right = sum((r.score >= 0.5) == (i % 2 == 1) for i, r in rated.items())
    assert right >= 0.95 * len(rated)
    odd = toxicity.rate_toxicity(documents(spark, ODD), model, ["doc_id"]).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_learns_from_all_labelled_texts_but_those_set_aside(spark):
    # Made-up texts: many of one label, and each toxic one is long.
    texts = [*some_texts(4000, words=8), *["insultword " + "w1 " * 20_000] * 20]
    docs = documents(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") >= 4000).cast("int").alias("toxic"))
    model = toxicity.fit_toxicity(docs, labels)
    learnt = {r.doc_id for r in model.trained_on.collect()}
    assert 0.75 * 4000 < sum(i < 4000 for i in learnt) < 0.85 * 4000 and 3000 < len(learnt)
    assert 10 <= sum(i >= 4000 for i in learnt) < 20


def test_thresholds_come_from_all_labels_outside_the_training_sample(spark):
    good, bad = some_texts(200, words=40), [f"{t} insultword" for t in some_texts(200, seed=9, words=40)]
    docs, labels = labelled(spark, good, bad, toxic=1)
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 10 < 2, "fr").otherwise("en"))
    model = toxicity.fit_toxicity(docs, labels, per_class=50)
    rated = toxicity.rate_toxicity(docs, model, ["doc_id", "lang"])
    assert set(toxicity.language_thresholds(rated, labels, model.trained_on)) == {"en", "fr"}
    judged = by_id(toxicity.judge_toxicity(docs, labels, ["doc_id", "lang"], per_class=50))
    assert sum(r.toxic == (i % 2 == 1) for i, r in judged.items()) >= 0.95 * len(judged)


def test_thresholds_keep_the_share_of_each_label():
    # 1000 clean and 1000 toxic texts, but only 100 toxic ones are left to judge:
    # 60 of them score like 300 clean ones.
    counts = [("en", 0, False, 100, 700), ("en", 0, False, 500, 300), ("en", 1, True, 900, 900), ("en", 1, False, 500, 60), ("en", 1, False, 900, 40)]
    assert 100 < toxicity.calibrate_thresholds(counts)["en"] * 1024 <= 500
    assert toxicity.calibrate_thresholds([("en", 0, False, 100, 700), ("en", 1, False, 900, 19)]) == {}


def test_licenses_are_found_with_a_few_changes(spark):
    mit = dict(license_scan.TEMPLATES[1:2])["mit"]
    changed = mit.replace("deal in the Software", "deal freely in the Software")
    texts = [*ODD, "x under the MIT-License y under the mit license", f"a b {changed} c", "permission is granted to no one", "gnu"]
    found = by_id(license_scan.scan_licenses(documents(spark, texts)))
    n = len(ODD)
    assert (found[n].n_base, found[n].first_word, found[n].last_word, found[n].base_labels) == (2, 1, 6, "mit")
    assert (found[n + 1].base_labels, found[n + 1].labels) == ("", "mit")
    assert all(found[i].labels == "" and found[i].score < 1 for i in found if i not in (n, n + 1))


def test_sibling_licenses_get_their_own_labels(spark):
    program = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    work = "This work is licensed under a Creative Commons {} International License."
    want = {
        work.format("Attribution 4.0"): "cc-by",
        work.format("Attribution-ShareAlike 4.0"): "cc-by-sa",
        work.format("Attribution-NonCommercial 4.0"): "cc-by-nc",
        work.format("Attribution-NonCommercial-NoDerivs 3.0"): "cc-by-nc-nd",
        "Licensed under CC BY 4.0.": "cc-by",
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY-NC-SA 4.0.": "cc-by-nc,cc-by-nc-sa",
        program.format("General", "2"): "gpl-2",
        program.format("General", "3"): "gpl-3",
        program.format("Lesser General", "2.1"): "lgpl-2.1",
        program.format("Lesser General", "3"): "lgpl-3",
        program.format("Affero General", "3"): "agpl-3",
        "This work is licensed under the GNU General Public License, version 2.": "gpl-2",
        "This work is licensed under the European Union Public License, version 3.": "",
        "Licensed under the Apache License, Version 1.1.": "",
        "Licensed under the Apache License 2.0": "apache-2",
        dict(license_scan.TEMPLATES)["mit-0"] + " The software is provided as is": "mit-0",
        dict(license_scan.TEMPLATES)["ncsa"]: "ncsa",
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007\n\nCopyright (C) 2007 Free Software Foundation, Inc.": "gpl-3",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation, Inc.": "lgpl-2.1",
        "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc.": "agpl-3",
        "Mozilla Public License Version 2.0 1. Definitions": "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.": "isc",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "To the extent possible under law, Ann Example has waived all copyright and related or neighboring rights to this work.": "cc0",
    }
    found = by_id(license_scan.scan_licenses(documents(spark, [f"some words {t} and more" for t in want])))
    assert {t: found[i].labels for i, t in enumerate(want)} == want


def test_archives_return_all_pages(spark, tmp_path):
    html = [None, "", "short", "short", "é" * 60, "é" * 60, "é" * 60, "z" * 99, "z" * 99, "WARC/1.1\r\n\r\n" * 20]
    pages = spark.createDataFrame([(i, f"http://h/{i}\r\nX: y" if i % 3 else None, h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.archive_pages(pages.repartition(3), str(tmp_path / "warc"))
    found = by_id(warc.archived_pages(spark, str(tmp_path / "warc")), "page_id")
    for i, h in enumerate(html):
        body, first = (h or "").encode(), html.index(h)
        again = len(body) >= 100 and first < i
        assert tuple(found[i]) == (i, len(body), hashlib.sha256(body).hexdigest(), "revisit" if again else "response", first if again else None)


def test_unwanted_payloads_are_not_decoded(spark, tmp_path, monkeypatch):
    record = {"warc_type": "response", "record_id": "a", "date": "d", "target_uri": "u", "refers_to": None, "payload_digest": None, "payload_bytes": 3, "payload": b"abc"}
    (tmp_path / "a.warc").write_bytes(warc._record(record) + warc._record(record | {"record_id": "b"}))
    reader = warc.WarcReader(str(tmp_path), ["record_id", "payload"])
    reader.tests.append(("record_id", "in", ("b",)))
    seen, unzip = [], warc.gzip.decompress
    monkeypatch.setattr(warc.gzip, "decompress", lambda x: seen.append(1) or unzip(x))
    rows = [r for batch in reader.read(reader.partitions()[0]) for r in batch.to_pylist()]
    assert rows == [{"record_id": "b", "payload": b"abc"}] and len(seen) == 1


def test_the_pipeline_takes_odd_and_empty_tables(spark, tmp_path):
    texts = ODD + [t + "." for t in some_texts(60, words=120)]
    texts += texts[-20:]
    docs = documents(spark, texts, kept="mine", dropped_lines="mine")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 60, 3)], "doc_id long, quality int, toxic int")
    for name, rows in (("some", docs), ("none", docs.limit(0))):
        rows.write.parquet(str(tmp_path / name / "documents.parquet"))
        labels.write.parquet(str(tmp_path / name / "labels.parquet"))
        now = spark.read.parquet(str(tmp_path / name / "documents.parquet"))
        for _, stage in corpus_pipeline.STAGES[:-1]:
            now = stage(spark, now, str(tmp_path / name))
            assert now.columns == docs.columns
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        left = {r.doc_id for r in packed.collect()}
        assert left == {r.doc_id for r in now.collect()}
    assert not left


def test_near_copies_go_by_row_and_not_by_id(spark):
    one, two, other = some_texts(3, seed=12, words=90)
    rows = [(1, one), (1, one), (2, two), (5, two), (5, other), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.drop_near_copies(spark, docs, "").collect()
    assert collections.Counter(map(tuple, left)) == collections.Counter([(1, one), (2, two), (5, other), (None, one)])


OPERATORS = {
    "groups": lambda d: set_join.similar_groups(d),
    "scores": lambda d: class_model.score_texts(d, F.lit(True), ["doc_id"]),
    "packing": lambda d: packing.pack_documents(d, tokenizer_json()),
    "lines": lambda d: boilerplate.drop_frequent_lines(d),
    "licenses": lambda d: license_scan.scan_licenses(d),
    "tokens": lambda d: transducer.encode_documents(d, tokenizer_json(), transducer.build_lexicon(d, tokenizer_json())),
    "quality": lambda d: quality_forest.rate_quality(d, None, ["doc_id"]),
    "toxicity": lambda d: toxicity.rate_toxicity(d, None, ["doc_id"]),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_and_repeated_rows_with_null_ids(spark, name):
    docs = documents(spark, ["a b c d e f", None, "a b c d e f"]).withColumn("doc_id", F.lit(None).cast("long"))
    assert OPERATORS[name](docs.limit(0)).count() == 0
    assert OPERATORS[name](docs.unionByName(docs)).count() == 6


def test_words_are_rarely_merged_again():
    from quarry.llm.subwords import Encoder

    merged = []

    def merge(words):
        merged.append(len(words))
        return [np.array([len(w)], np.uint32) for w in words]

    text, encoder = pa.array([" ".join(f"w{i}" for i in range(200_000))]), Encoder(merge)
    before, after = encoder.encode(text)[0], encoder.encode(text)[0]
    assert merged[0] == 200_000 and sum(merged[1:]) < 20_000
    assert (before == after).all()
