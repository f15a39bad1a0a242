"""Toxicity: a convolutional text classifier trained and applied in parallel.

Each word has an embedding, the sum of one row for its hash and one for the
hash of its first bytes, so inflected and compound forms share what is learned.
Filters over one, two and three words slide over the text; each filter's
largest activations (k-max pooling, so that repeated insults count for more
than one) feed a logistic output. The score depends on the text alone. What
counts as toxic in a language is a threshold on it, calibrated by language.

Training deals all labelled texts into parts of bounded size. In each epoch every
part moves its own copy of the model, and the mean of the copies is the next model.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.mapping import LETTERS, filled, known_labels, labelled_sample, likely_in, map_texts, summed
from quarry.llm.staging import staged
from quarry.llm.words import mix, split

_BUCKETS = 1 << 16
_STEM = 5
_WIDTHS = (1, 2, 3)
_FILTERS = 8
_DIM = 8
_POOL = 4
_BLOCK = 1 << 16
_BINS = 1 << 10
_TABLE = _BUCKETS + 1
_SHAPES = [*((w, _DIM, _FILTERS) for w in _WIDTHS), (len(_WIDTHS) * _FILTERS,), (_POOL, len(_WIDTHS) * _FILTERS), (1,)]
_DENSE_ROWS = math.ceil(sum(math.prod(s) for s in _SHAPES) / _DIM)
_BATCH = 32

#: Texts and words in one part of the training texts, on average.
_PART_TEXTS = 2_000
_PART_WORDS = 4_000_000


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Embedding rows of each word and of its stem (its first five bytes), and
    the first word of each text."""
    words = split(texts, ~LETTERS, fold=True)
    stem = np.zeros(len(words.starts), np.uint64)
    for i in range(_STEM):
        at = words.starts + i
        byte = np.where(at < words.ends, words.data[np.minimum(at, len(words.data) - 1)], 0) if len(at) else at
        byte = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        stem = stem * np.uint64(257) + byte.astype(np.uint64)
    low = np.uint64(_BUCKETS - 1)
    return (words.hashes & low).astype(np.int32), (mix(stem) & low).astype(np.int32), words.first


@dataclass
class Pooled:
    """The largest positive activations: that of filter ``filter[i]`` over text
    ``text[i]``, its rank among them, and the (padded) position of its window."""

    text: np.ndarray
    filter: np.ndarray
    rank: np.ndarray
    value: np.ndarray
    at: np.ndarray

    def best(self) -> Pooled:
        """Keep the first ``_POOL`` of each text and filter."""
        key = self.text * (len(_WIDTHS) * _FILTERS) + self.filter
        order = np.lexsort((-self.value, key))
        key = key[order]
        start = np.flatnonzero(np.diff(key, prepend=-1))
        rank = np.arange(len(key)) - np.repeat(start, np.diff(start, append=len(key)))
        keep = rank < _POOL
        order = order[keep]
        return Pooled(self.text[order], self.filter[order], rank[keep], self.value[order], self.at[order])


@dataclass
class ConvClassifier:
    """``words`` and ``stems`` are embedding tables whose last row is zero and
    pads texts; ``filters[w][j]`` maps the embedding of a window's word j to the
    activations of the filters over w words; ``output`` and ``bias`` weigh the
    pooled activations."""

    words: np.ndarray
    stems: np.ndarray
    filters: dict[int, np.ndarray]
    shift: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)
    trained_on: DataFrame | None = None

    def pool(self, word: np.ndarray, stem: np.ndarray, text: np.ndarray) -> Pooled:
        """Slide all filters over padded texts; ``text`` is -1 at padding. Windows
        are worked on in blocks, so memory doesn't grow with the length of a text."""
        reach, parts = max(_WIDTHS) - 1, []
        for a in range(0, len(word) - reach, _BLOCK):
            b = a + _BLOCK + reach
            parts.append(self._pool_block(word[a:b], stem[a:b], text[a:b], a))
        return Pooled(*(np.concatenate([getattr(p, f) for p in parts]) for f in ("text", "filter", "rank", "value", "at"))).best()

    def _pool_block(self, word: np.ndarray, stem: np.ndarray, text: np.ndarray, start: int) -> Pooled:
        n = len(word) - max(_WIDTHS) + 1
        x = self.words[word] + self.stems[stem]
        active = np.concatenate([sum(x[j : j + n] @ self.filters[w][j] for j in range(w)) for w in _WIDTHS], axis=1)
        active += self.shift
        active[text[:n] < 0] = 0
        at, which = np.nonzero(active > 0)
        return Pooled(text[at], which, at, active[at, which], at + start).best()

    def logit(self, pooled: Pooled, n: int) -> np.ndarray:
        return self.bias[0] + np.bincount(pooled.text, pooled.value * self.output[pooled.rank, pooled.filter], minlength=n)

    def score(self, word: np.ndarray, stem: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each text is toxic."""
        n = len(first) - 1
        return 1 / (1 + np.exp(-np.clip(self.logit(self.pool(*padded(word, stem, first)), n), -30, 30)))


def padded(word: np.ndarray, stem: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put padding after every text, so that no window reaches into the next."""
    gap, n = max(_WIDTHS), len(first) - 1
    rows = np.repeat(np.arange(n), np.diff(first))
    to = np.arange(len(word)) + rows * gap
    size = len(word) + n * gap
    out = [np.full(size, _BUCKETS, np.int32), np.full(size, _BUCKETS, np.int32), np.full(size, -1)]
    for target, values in zip(out, (word, stem, rows), strict=True):
        target[to] = values
    return out[0], out[1], out[2]


def _log_odds(seen: np.ndarray, total: np.ndarray, prior: float = 4.0) -> np.ndarray:
    """How much more often a bucket is in toxic texts than in others, as a log
    ratio; ``prior`` texts of the usual mix pull rare buckets to 0. ``seen`` has
    the texts with each bucket by label, ``total`` all texts by label."""
    share = (seen + prior * total[:, None] / total.sum()) / total[:, None]
    return np.clip(np.log(share[1] / share[0]), -3, 3)


def _dense(state: np.ndarray) -> list[np.ndarray]:
    """Views of rows of the training state, in the shapes of ``_SHAPES``."""
    ends = np.cumsum([math.prod(s) for s in _SHAPES])
    return [x.reshape(s) for x, s in zip(np.split(state.reshape(-1), ends), _SHAPES)]


def _model(state: np.ndarray) -> ConvClassifier:
    """The model as views of the training state: a matrix with the rows of both
    embedding tables, then the other weights and Adam's two moments of these."""
    *filters, shift, output, bias = _dense(state[2 * _TABLE :][:_DENSE_ROWS])
    return ConvClassifier(state[:_TABLE], state[_TABLE : 2 * _TABLE], dict(zip(_WIDTHS, filters, strict=True)), shift, output, bias)


def first_state(seen: np.ndarray, total: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """The state before training. Embeddings start from how much more often a
    bucket occurs in toxic texts: ``seen`` counts texts by table, label and bucket."""
    state = np.zeros((2 * _TABLE + 3 * _DENSE_ROWS, _DIM), np.float32)
    model = _model(state)
    for column, table in enumerate((model.words, model.stems)):
        table[:] = draw.normal(0, 0.05, table.shape)
        table[:-1, column] = _log_odds(seen[column], total)
        table[-1] = 0
    for w, weights in model.filters.items():
        weights[:] = draw.normal(0, 0.1, weights.shape)
        weights[:, :2] += 0.5 / w
    model.shift[:], model.output[:], model.bias[:] = -0.5, 0.05, -1.0
    return state


def train_epoch(state: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]], label: np.ndarray, epoch: int, draw: np.random.Generator) -> None:
    """Move the state by one pass over (word, stem) bucket pairs: Adam for the
    filters and the output, plain steps for the embeddings."""
    model, rest = _model(state), state[2 * _TABLE :]
    dense, first, second = (_dense(rest[i * _DENSE_ROWS :][:_DENSE_ROWS]) for i in range(3))
    order, step = draw.permutation(len(texts)), epoch * math.ceil(len(texts) / _BATCH)
    for start in range(0, len(order), _BATCH):
        chosen, step = order[start : start + _BATCH], step + 1
        ends = np.cumsum([0, *(len(texts[i][0]) for i in chosen)])
        word, stem, text = padded(np.concatenate([texts[i][0] for i in chosen]), np.concatenate([texts[i][1] for i in chosen]), ends)
        top = model.pool(word, stem, text)
        error = (1 / (1 + np.exp(-np.clip(model.logit(top, len(chosen)), -30, 30))) - label[chosen]) / len(chosen)
        back = (error[top.text] * model.output[top.rank, top.filter]).astype(np.float32)
        grads = [np.zeros_like(p) for p in dense]
        grads[-1] += error.sum()
        np.add.at(grads[-2], (top.rank, top.filter), error[top.text] * top.value)
        np.add.at(grads[-3], top.filter, back)
        moves = []
        for g, w in enumerate(_WIDTHS):
            own = top.filter // _FILTERS == g
            f, weight = top.filter[own] % _FILTERS, back[own][:, None]
            for j in range(w):
                at = top.at[own] + j
                np.add.at(grads[g][j].T, f, weight * (model.words[word[at]] + model.stems[stem[at]]))
                moves.append((word[at], stem[at], weight * model.filters[w][j].T[f]))
        for p, g, m, v in zip(dense, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= 0.005 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        for words, stems, move in moves:
            np.add.at(model.words, words, -0.3 * move)
            np.add.at(model.stems, stems, -0.3 * move)
        model.words[-1] = model.stems[-1] = 0


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]], np.ndarray]]:
    """Number, (word, stem) bucket pairs and labels of each part."""
    for batch in batches:
        for part, rows in zip(*batch.columns, strict=True):
            rows = rows.as_py()
            texts = [tuple(np.frombuffer(r[c], np.uint16).astype(np.int32) for c in ("word", "stem")) for r in rows]
            yield part.as_py(), texts, np.array([r["__label"] for r in rows])


def fit_classifier(parts: DataFrame, total: np.ndarray, toxic_share: float, epochs: int = 8, seed: int = 5) -> ConvClassifier:
    """Train on all parts. After each epoch a row of the state becomes its mean
    over the parts that moved it, so a word that few parts hold moves as far as
    a common one. The output's bias is moved from the share of toxic texts in
    ``total`` (texts by label) to ``toxic_share``."""
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, 2, _BUCKETS), np.int64)
        for _, texts, label in _unpacked(batches):
            for text, y in zip(texts, label, strict=True):
                for table, buckets in enumerate(text):
                    seen[table, y, np.unique(buckets)] += 1
        yield filled(seen.ravel())

    seen = summed(parts.mapInArrow(count_buckets, "at long, n long"), 4 * _BUCKETS).reshape(2, 2, _BUCKETS)
    state = first_state(seen, total, np.random.default_rng(seed))
    columns = [f"x{i}" for i in range(_DIM)]
    for epoch in range(epochs):
        shared = parts.sparkSession.sparkContext.broadcast(state)

        def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part, texts, label in _unpacked(batches):
                own = shared.value.copy()
                train_epoch(own, texts, label, epoch, np.random.default_rng([seed, epoch, part]))
                at = np.flatnonzero((own != shared.value).any(axis=1))
                yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, own[at].T)], ["at", *columns])

        moved = parts.mapInArrow(move, "at long, " + ", ".join(f"{c} float" for c in columns))
        mean = moved.groupBy("at").agg(*[F.avg(c).cast("float").alias(c) for c in columns]).toArrow()
        state = state.copy()
        state[mean["at"].to_numpy()] = np.column_stack([mean[c].to_numpy() for c in columns])
        shared.unpersist()
    model = _model(state)
    share, toxic_share = np.clip(total[1] / total.sum(), 0.01, 0.99), np.clip(toxic_share, 0.001, 0.999)
    model.bias += np.log(toxic_share / (1 - toxic_share)) - np.log(share / (1 - share))
    return model


def calibrate_thresholds(counts: list[tuple[str | None, int, bool, int, int]], least: int = 20) -> dict[str, float]:
    """Per language, the threshold that misjudges the fewest labelled texts; the
    middle of the best range, so that scores near either side are safe.

    ``counts`` has rows of language, label, whether the model was trained on the
    texts, score bin and number of texts. Only texts it wasn't trained on are
    judged; they are weighted so that each label keeps its share among all
    labelled texts of the language. Languages with under ``least`` texts of
    either label to judge use 0.5."""
    every: dict[str, np.ndarray] = {}
    for lang, label, trained, place, n in counts:
        if lang is not None:
            every.setdefault(lang, np.zeros((2, 2, _BINS)))[int(trained), label, place] += n
    out = {}
    for lang, seen in every.items():
        judged = seen[0].sum(axis=1)
        if judged.min() < least:
            continue
        clean, toxic = seen[0] * (seen.sum(axis=(0, 2)) / judged)[:, None]
        wrong = np.append(clean[::-1].cumsum()[::-1], 0) + np.append(0, toxic.cumsum())
        best = np.flatnonzero(wrong <= wrong.min() + 1e-6)
        runs = np.split(best, np.flatnonzero(np.diff(best) > 1) + 1)
        out[lang] = min(((r[0] + r[-1]) / 2 / _BINS for r in runs), key=lambda x: abs(x - 0.5))
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int | None = None) -> ConvClassifier | None:
    """Train on all labelled documents (``toxic`` 0 or 1), but for a fifth of the
    labels, which is left to judge the model by. For a quick trial, ``per_class``
    bounds the documents of each value. Returns None without documents of both
    labels."""
    counts = {r[0]: r[1] for r in labels.groupBy("toxic").count().collect()}
    aside = F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("aside")), F.lit(5)) == 0, F.lit(False))
    if per_class is None:
        known = staged(known_labels(labels.where(~aside), "toxic"), "toxicity-labels")
        chosen = likely_in(docs, known).join(known, "doc_id")
    else:
        chosen = labelled_sample(docs, labels.where(~aside), "toxic", per_class)

    def buckets(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, object]:
        word, stem, first = word_buckets(texts)
        pack = lambda x: pa.array([x[a:b].astype(np.uint16).tobytes() for a, b in zip(first[:-1], first[1:], strict=True)], pa.binary())
        return {"word": pack(word), "stem": pack(stem), "n": np.diff(first).astype(np.int64)}

    rows = staged(map_texts(chosen, buckets, "word binary, stem binary, n long", keep=["doc_id", "__label"]), "toxicity-words")
    clean, toxic, words = rows.agg(F.count_if(F.col("__label") == 0), F.count_if(F.col("__label") == 1), F.sum("n")).first()
    if not clean or not toxic:
        return None
    n = math.ceil(max((clean + toxic) / _PART_TEXTS, words / _PART_WORDS))
    part = F.pmod(F.xxhash64("doc_id", "word"), F.lit(n)).alias("part")
    parts = rows.groupBy(part).agg(F.sort_array(F.collect_list(F.struct("doc_id", "__label", "word", "stem"))).alias("rows"))
    share = counts.get(1, 0) / max(1, counts.get(0, 0) + counts.get(1, 0))
    model = fit_classifier(staged(parts, "toxicity-parts"), np.array([clean, toxic]), share)
    model.trained_on = rows.select("doc_id").distinct()
    return model


def language_thresholds(rated: DataFrame, labels: DataFrame, trained_on: DataFrame) -> dict[str, float]:
    """Thresholds by ``lang`` from the scores of all labelled documents that the
    model wasn't trained on. ``rated`` has doc_id, lang and score, ``trained_on``
    each document's doc_id once."""
    used = trained_on.withColumn("trained", F.lit(True))
    place = F.least(F.floor(F.col("score") * _BINS), F.lit(_BINS - 1)).alias("place")
    known = rated.select("doc_id", "lang", "score").join(known_labels(labels, "toxic"), "doc_id").join(used, "doc_id", "left")
    counts = known.groupBy("lang", "__label", F.col("trained").isNotNull().alias("trained"), place).count()
    return calibrate_thresholds([tuple(x) for x in counts.collect()])


def rate_toxicity(docs: DataFrame, model: ConvClassifier | None, keep: list[str]) -> DataFrame:
    """Add ``score``, from 0 to 1, to the ``keep`` columns of every document.

    Null and empty texts get the score of a text without words; equal texts get
    equal scores. Without a model every score is 0. A kept column named
    ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model and replace(model, trained_on=None))

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": shared.value.score(*word_buckets(texts)) if shared.value else np.zeros(len(texts))}

    return map_texts(docs, run, "score double", keep)


def toxic_verdict(score: Column, lang: Column, model: ConvClassifier | None) -> Column:
    """True where the score reaches the threshold of the language, or 0.5."""
    limit = F.lit(0.5)
    for name, value in sorted((model.thresholds if model else {}).items()):
        limit = F.when(lang == name, value).otherwise(limit)
    return score >= limit


def judge_toxicity(docs: DataFrame, labels: DataFrame, keep: list[str], per_class: int | None = None) -> DataFrame:
    """Add ``score`` and ``toxic``, true from the threshold of the document's
    language, to the ``keep`` columns, which must hold ``doc_id`` and ``lang``.

    Every text is scored once; the scores are written and set the thresholds.
    """
    model = fit_toxicity(docs, labels, per_class)
    rated = staged(rate_toxicity(docs, model, keep), "toxicity-scores")
    if model:
        model.thresholds = language_thresholds(rated, labels, model.trained_on)
    return rated.withColumn("toxic", toxic_verdict(F.col("score"), F.col("lang"), model))


def held_out(doc_id: Column, folds: int = 5, fold: int = 0) -> Column:
    """True for the ids of one fold; a null id is in the training part."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark, sf_dir: str) -> DataFrame:
    """Score every document with a model that saw none of the held-out labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    return judge_toxicity(docs, labels, ["doc_id", "lang"]).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic",
    )
