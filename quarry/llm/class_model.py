"""LM scoring: Brown class-based n-grams.

Words are put into classes by exchange clustering: a word moves to the class that
makes the text likeliest. The most frequent words are exchanged one by one. Then
every word with enough occurrences moves at once, in rounds, each by how often it
stands next to words of each class. A text's probability is the product of each
word's class given the two classes before it, and of the word given its class.
Rare words share one class, whose counts are smoothed by absolute discounting, so
that a word never seen has a probability too.

All counts cover the whole corpus and are summed by Spark. The number of classed
words has no limit, and the number of classes grows with it. Words and their
classes are a Spark table; tasks hold its most frequent rows, and words outside
them are joined.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.mapping import map_texts
from quarry.llm.staging import staged
from quarry.llm.words import row_sums, slices, split

#: Words that tasks hold in memory, the most frequent ones. Others are joined.
_COUNTED = 1 << 20
#: A word with fewer occurrences has no class of its own choice.
_LEAST = 8
#: Words that are exchanged one by one, at least.
_CENTRAL = 1024
_WEIGHT = 8.0


def class_number(words: int) -> int:
    """Classes for a number of words. Runs of three classes are counted in one
    table, which stays below 0.2 GB for a hundred million words."""
    return math.ceil(2.5 * max(words, 1) ** 0.25)


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(word, n)``: how often each word occurs, by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            word, n = np.unique(split(rows.column(0), fold=True).hashes, return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word.view(np.int64), "n": n})

    return docs.select(text).mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words: hashes in order with their ranks, and by rank
    their hashes and counts. Totals are over all words: tokens, different words
    (the end of a text is one), words with enough occurrences for a class, and
    the discount of rare ones. An end and a word outside have ids of their own."""

    words: np.ndarray
    ranks: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    classed: int
    discount: float

    @property
    def end(self) -> int:
        return len(self.words)

    @property
    def away(self) -> int:
        return len(self.words) + 1

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The rank of each word, or the id of words outside."""
        if not len(self.words):
            return np.full(len(hashes), self.away, np.uint32)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.ranks[at], self.away).astype(np.uint32)


def learn_vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(_COUNTED).toArrow()
    words, n = (np.asarray(top.column(c)) for c in ("word", "n"))
    order = np.lexsort((words, -n))
    hashes, n = words[order].view(np.uint64), n[order]
    is_ = lambda k: F.count_if(F.col("n") == k)
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("types"), is_(1).alias("once"), is_(2).alias("twice"), F.count_if(F.col("n") >= _LEAST).alias("classed")).first()
    discount = total["once"] / (total["once"] + 2 * total["twice"]) if total["once"] and total["twice"] else 0.5
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order.astype(np.uint32), hashes, n, total["tokens"] + texts, total["types"] + (texts > 0), total["classed"], discount)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, keep: list[str], text: str = "text") -> DataFrame:
    """A row for each text: word ids, sums over its words as far as the
    vocabulary has them, and the hashes of all other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, object]:
        v, words = shared.value, split(texts, fold=True)
        ids = v.find(words.hashes)
        known = ids < v.end
        count = np.append(v.counts, [0, 0])[ids]
        away = np.append(0, np.cumsum(~known))[words.first].astype(np.int32)
        return {
            "n_tokens": words.counts + 1,
            "n_known": row_sums(known, words.first),
            "base": row_sums(np.log10(count + 1.0), words.first),
            "ids": pa.array([ids[a:b].tobytes() for a, b in zip(words.first[:-1], words.first[1:], strict=True)], pa.binary()),
            "away": pa.ListArray.from_arrays(pa.array(away), pa.array(words.hashes[~known].view(np.int64))),
        }

    return map_texts(docs, run, "n_tokens long, n_known long, base double, ids binary, away array<long>", keep, text)


def _streams(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """The ids of many texts in a row, with an end before each text and after
    the last; where each text's end is; and the rows of these texts."""
    mark = np.array([end], np.uint32)
    for batch in batches:
        parts, size, first = [], 0, 0
        for i, value in enumerate(batch.column(batch.schema.get_field_index("ids"))):
            parts.append(np.frombuffer(value.as_py(), np.uint32))
            size += len(parts[-1])
            if size > 1 << 21 or i == len(batch) - 1:
                ends = np.cumsum([len(p) + 1 for p in parts])
                yield np.concatenate([mark, *(x for p in parts for x in (p, mark))]), ends, batch.slice(first, i + 1 - first)
                parts, size, first = [], 0, i + 1


def _values(rows: pa.RecordBatch, column: str) -> pa.Array:
    return rows.column(rows.schema.get_field_index(column)).flatten()


def _summed(encoded: DataFrame, end: int, size: int, cells: Callable[[np.ndarray, pa.RecordBatch], np.ndarray]) -> DataFrame:
    """``(cell, n)``: how often ``cells`` gives each number below ``size``, by
    task; every task holds one table of that size."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for ids, _, rows in _streams(batches, end):
            total += np.bincount(cells(ids, rows), minlength=size)
        cell = np.flatnonzero(total)
        for a in range(0, len(cell), 1 << 20):
            part = cell[a : a + (1 << 20)]
            yield pa.RecordBatch.from_pydict({"cell": pa.array(part, pa.int32()), "n": total[part]})

    return encoded.mapInArrow(run, "cell int, n long")


def _table(counts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    out = np.zeros(np.prod(shape), np.int64)
    rows = counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    out[np.asarray(rows.column("cell"))] = np.asarray(rows.column("n"))
    return out.reshape(shape)


def exchange(bigrams: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """Class of each word. ``bigrams[v, w]`` counts v before w, frequent words
    first. In every sweep each word moves to the class that raises the bigram
    likelihood of the text most."""
    n = len(bigrams)
    if not n:
        return np.zeros(0, np.int64)
    own = np.arange(n) % classes
    member = np.eye(classes)[own]
    before, after = member.T @ bigrams, bigrams @ member
    pairs = before @ member
    h = lambda x: x * np.log(np.maximum(x, 1))
    each = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for w in range(n):
            a, left, right, self_ = own[w], before[:, w].copy(), after[w].copy(), bigrams[w, w]
            left[a] -= self_
            right[a] -= self_
            pairs[:, a] -= left
            pairs[a] -= right
            pairs[a, a] -= self_
            # The word's own pairs added to each class in turn.
            rows, columns = pairs.sum(axis=1) + left, pairs.sum(axis=0) + right
            gain = (h(pairs + left[:, None]) - h(pairs)).sum(axis=0) + (h(pairs + right) - h(pairs)).sum(axis=1)
            both = pairs[each, each]
            gain += h(both + left + right + self_) - h(both + left) - h(both + right) + h(both)
            gain -= h(rows + right.sum() + self_) - h(rows) + h(columns + left.sum() + self_) - h(columns)
            b = int(np.argmax(gain)) if gain.max() > gain[a] + 1e-6 else a
            pairs[:, b] += left
            pairs[b] += right
            pairs[b, b] += self_
            if a != b:
                own[w] = b
                before[a] -= bigrams[w]
                before[b] += bigrams[w]
                after[:, a] -= bigrams[:, w]
                after[:, b] += bigrams[:, w]
                moved += 1
        if moved * 200 < n:
            break
    return own


def place_words(encoded: DataFrame, counts: DataFrame, vocabulary: Vocabulary, class_of: np.ndarray, classes: int, first: int = 0) -> DataFrame:
    """``(word, n, class)``: the class that each word's neighbours make likeliest,
    for words with enough occurrences from rank ``first`` on. ``class_of`` gives
    the classes so far; neighbours without one don't count."""
    other, all_ = classes, classes + 2
    shared = encoded.sparkSession.sparkContext.broadcast((vocabulary, class_of))

    def pairs(ids: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
        c = shared.value[1][ids].astype(np.int64)
        return c[:-1] * all_ + c[1:]

    moves = _table(_summed(encoded.select("ids"), vocabulary.end, all_**2, pairs), (all_, all_)) + 0.1
    moves[other], moves[:, other] = 0, 0
    left, right = moves[:, :classes], moves[:classes].T
    likely = np.concatenate([left / left.sum(axis=0), right / right.sum(axis=0)])
    likely = np.log(np.where(likely > 0, likely, 1))

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, known = shared.value
        for ids, _, rows in _streams(batches, v.end):
            c, word = known[ids].astype(np.int64), ids.astype(np.int64)
            outside, place = np.unique(np.asarray(_values(rows, "away")), return_inverse=True)
            word[ids == v.away] = v.away + place
            count = np.append(v.counts, np.zeros(2, np.int64))[ids]
            moving = ((count >= _LEAST) & (ids >= first)) | (ids == v.away)
            after = np.flatnonzero(moving[1:] & (c[:-1] != other)) + 1
            ahead = np.flatnonzero(moving[:-1] & (c[1:] != other))
            cells = np.concatenate([word[after] * 2 * all_ + c[after - 1], word[ahead] * 2 * all_ + all_ + c[ahead + 1]])
            cell, n = np.unique(cells, return_counts=True)
            hashes = np.concatenate([v.hashes.view(np.int64), [0], outside.astype(np.int64)])
            yield from pa.Table.from_pydict({"word": hashes[cell // (2 * all_)], "context": pa.array(cell % (2 * all_), pa.int32()), "k": n}).to_batches(max_chunksize=1 << 16)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), 4096):
                part = batch.slice(a, 4096)
                seen, sizes = _values(part, "seen"), part.column(2).value_lengths()
                total = np.zeros((len(part), 2 * all_))
                total[np.repeat(np.arange(len(part)), np.asarray(sizes)), np.asarray(seen.field("context"))] = np.asarray(seen.field("k"))
                yield pa.RecordBatch.from_pydict({"word": part.column(0), "n": part.column(1), "class": pa.array(np.argmax(total @ likely, axis=1), pa.int32())})

    contexts = encoded.select("ids", "away").mapInArrow(around, "word long, context int, k long")
    # Dealt by word once, for both groupings and the join.
    contexts = contexts.repartition("word").groupBy("word", "context").agg(F.sum("k").alias("k"))
    seen = contexts.groupBy("word").agg(F.collect_list(F.struct("context", "k")).alias("seen"))
    return seen.join(counts.where(F.col("n") >= _LEAST), "word").select("word", "n", "seen").mapInArrow(choose, "word long, n long, class int")


def cluster_words(encoded: DataFrame, counts: DataFrame, vocabulary: Vocabulary, classes: int) -> tuple[np.ndarray, DataFrame]:
    """The class of every id, and of every word as a table ``(word, n, class)``."""
    class_of = np.full(vocabulary.end + 2, classes, np.uint16)
    class_of[vocabulary.end] = classes + 1
    m = int(min(max(_CENTRAL, 16 * classes), np.count_nonzero(vocabulary.counts >= _LEAST)))

    def pairs(ids: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
        a, b = ids[:-1].astype(np.int64), ids[1:].astype(np.int64)
        return (a * m + b)[(a < m) & (b < m)]

    if m:
        class_of[:m] = exchange(_table(_summed(encoded.select("ids"), vocabulary.end, m * m, pairs), (m, m)), classes)
    # First the other words by the exchanged ones, then all words by all.
    for first in (m, 0):
        placed = staged(place_words(encoded, counts, vocabulary, class_of, classes, first), "word-classes")
        top = placed.orderBy(F.desc("n"), "word").limit(_COUNTED).toArrow()
        ids = vocabulary.find(np.asarray(top.column("word")).view(np.uint64))
        class_of[first : vocabulary.end] = classes
        class_of[ids] = np.asarray(top.column("class"))
        class_of[vocabulary.away] = classes
    words = counts.join(placed.select("word", "class"), "word", "left").withColumn("class", F.coalesce("class", F.lit(classes)))
    return class_of, staged(words, "words")


@dataclass
class ClassModel:
    """``class_of[id]`` and ``word[id]`` are a word's class and its log10
    probability in it; ``next[c1, c2, c3]`` is that of a class after two others.
    ``size`` and ``types`` count the words of each class."""

    class_of: np.ndarray
    word: np.ndarray
    next: np.ndarray
    size: np.ndarray
    types: np.ndarray
    discount: float

    def emission(self, class_: np.ndarray, count: np.ndarray) -> np.ndarray:
        """log10 probability of words with these counts, given their class."""
        other, tokens = len(self.size) - 1, self.size[-1] + 1
        unseen = (self.discount * self.types[-1] + 1) / tokens
        rare = np.where(count > 0, (np.maximum(count, 1) - self.discount) / tokens, unseen)
        return np.log10(np.where(class_ == other, rare, np.maximum(count, 1) / np.maximum(self.size[class_], 1)))

    def score(self, ids: np.ndarray, ends: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
        """log10 probability of each text in a stream."""
        c, found = _classes(self.class_of, ids, rows), _values(rows, "found")
        word = self.word[ids]
        word[ids == len(self.word) - 1] = self.emission(np.asarray(found.field("class")), np.asarray(found.field("n")))
        # The text before isn't part of the context of a first word.
        two = np.append(c[0], c[:-2])
        two[np.append(0, ends[:-1])] = c[0]
        value = self.next[two, c[:-1], c[1:]] + word[1:]
        return np.diff(np.append(0.0, np.cumsum(value))[np.append(0, ends)])


def _classes(class_of: np.ndarray, ids: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
    """The class of each word in a stream, also of those outside the vocabulary."""
    c = class_of[ids].astype(np.int64)
    c[ids == len(class_of) - 1] = np.asarray(_values(rows, "found").field("class"))
    return c


def join_words(encoded: DataFrame, words: DataFrame, classes: int) -> DataFrame:
    """``__row`` and ``found``: count and class of a text's words outside the
    vocabulary, in the order of the text."""
    away = encoded.select("__row", F.posexplode("away").alias("at", "word")).join(words, "word", "left")
    found = F.struct("at", F.coalesce("class", F.lit(classes)).alias("class"), F.coalesce("n", F.lit(0)).alias("n"))
    return away.groupBy("__row").agg(F.sort_array(F.collect_list(found)).alias("found"))


def fit_classes(encoded: DataFrame, words: DataFrame, class_of: np.ndarray, vocabulary: Vocabulary, classes: int) -> ClassModel:
    """Count all runs of three classes in texts with their ``found`` words."""
    all_, shared = classes + 2, encoded.sparkSession.sparkContext.broadcast(class_of)

    def runs(ids: np.ndarray, rows: pa.RecordBatch) -> np.ndarray:
        c = _classes(shared.value, ids, rows)
        two = np.append(c[0], c[:-2])
        two[c[:-1] == c[0]] = c[0]
        return (two * all_ + c[:-1]) * all_ + c[1:]

    three = _table(_summed(encoded.select("ids", "found"), vocabulary.end, all_**3, runs), (all_,) * 3)
    two = three.sum(axis=0)
    one = (two.sum(axis=0) + 1) / (two.sum() + all_)
    two_next = (two + _WEIGHT * one) / (two.sum(axis=1, keepdims=True) + _WEIGHT)
    next_ = (three + _WEIGHT * two_next) / (three.sum(axis=2, keepdims=True) + _WEIGHT)
    size, types = np.zeros((2, classes + 1), np.int64)
    for r in words.groupBy("class").agg(F.sum("n").alias("size"), F.count(F.lit(1)).alias("types")).collect():
        size[r["class"]], types[r["class"]] = r["size"], r["types"]
    model = ClassModel(class_of, np.zeros(len(class_of)), np.log10(next_), size, types, vocabulary.discount)
    model.word[: vocabulary.end] = model.emission(class_of[: vocabulary.end], vocabulary.counts)
    return model


def score_texts(docs: DataFrame, learn_from: Column, keep: list[str]) -> DataFrame:
    """Learn a class model from the rows where ``learn_from`` holds and score all.

    Adds ``n_tokens`` (words and one end), ``n_known`` (those that the training
    texts have), ``train_tokens``, ``base_score`` (log10 probability by single
    word counts, one added to each) and ``score`` (by the class model). Words lie between
    ASCII white space, A-Z folded. A null or empty text is one end. Equal texts
    get equal scores. Without training texts all classes are equally likely.
    """
    spark = docs.sparkSession
    docs = docs.select(*keep, "text", F.coalesce(learn_from, F.lit(False)).alias("__learn"))
    learn = docs.where("__learn")
    counts, texts = staged(word_counts(learn), "word-counts"), learn.count()
    vocabulary = learn_vocabulary(counts, texts)
    encoded = encode_texts(docs, vocabulary, [*keep, "__learn"]).withColumn("__row", F.monotonically_increasing_id())
    encoded, classes = staged(encoded, "encoded"), class_number(vocabulary.classed)
    class_of, words = cluster_words(encoded.where("__learn"), counts, vocabulary, classes)
    found = staged(join_words(encoded, words, classes), "found")
    encoded = encoded.drop("away").join(found, "__row", "left")
    shared = spark.sparkContext.broadcast(fit_classes(encoded.where("__learn"), words, class_of, vocabulary, classes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                score = np.concatenate([shared.value.score(*s) for s in _streams([batch], len(shared.value.word) - 2)])
                kept = [f.name for f in batch.schema if f.name not in ("ids", "found")]
                yield pa.RecordBatch.from_arrays([*batch.select(kept).columns, pa.array(score)], names=[*kept, "__score"])

    of_found = lambda f: F.coalesce(F.aggregate("found", F.lit(0.0), lambda total, w: total + f(w["n"])), F.lit(0.0))
    plain = encoded.withColumns({"__k": of_found(lambda n: (n > 0).cast("double")), "__b": of_found(lambda n: F.log10(n + 1.0))}).drop("__learn", "__row")
    scored = plain.mapInArrow(run, plain.drop("ids", "found").withColumn("__score", F.lit(0.0)).schema)
    end, total = float(np.log10(texts + 1.0)), float(np.log10(vocabulary.tokens + vocabulary.types + 1.0))
    return scored.select(
        *keep,
        "n_tokens",
        (F.col("n_known") + F.col("__k").cast("long") + int(texts > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("__b") + end - F.col("n_tokens") * total).alias("base_score"),
        F.col("__score").alias("score"),
    )


def document_scores(spark, sf_dir: str) -> DataFrame:
    """Score every document with a model of six sevenths of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    aside = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    return score_texts(docs.select("doc_id", "text", aside.alias("held_out")), ~F.col("held_out"), ["doc_id", "held_out"])
