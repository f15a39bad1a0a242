"""Quality rules: an isolation forest over statistics of each document.

Each document gets counts that common quality rules use. An isolation forest,
fitted on documents labelled good, isolates a document by random splits; the
fewer splits that takes, the more unusual its statistics are. The splits are
drawn first; then every good document is counted in every tree, and every
labelled document's score counts for the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.mapping import filled, known_labels, map_texts, summed
from quarry.llm.staging import staged
from quarry.llm.words import NEWLINE, byte_table, mix, row_sums, split, windows

_SYMBOL = byte_table(b"#*$%&|<>")
_UPPER = byte_table(bytes(range(65, 91)))
_POINT = byte_table(b".!?")
_REPEATED = 8
_INPUTS = [f"x{i}" for i in range(8)]
_STEPS = 1 << 14

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_upper long, n_points long, n_distinct_words long"

def rule_counts(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of ``COUNTS`` for each text. Words lie between ASCII white
    space; ``n_repeat_words`` counts the words inside runs of eight that occur
    more than once in the text, ``n_dup_lines`` the lines with a word that equal
    an earlier one."""
    words, n = split(texts), len(texts)
    byte_sums = lambda hit: _between(hit, words.offsets[:-1], words.offsets[1:])
    points = _between((words.data & 0xC0) != 0x80, words.starts, words.ends)

    lines = split(texts, NEWLINE)
    full = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_rows = lines.rows[full]
    n_lines = np.bincount(line_rows, minlength=n)

    runs, at = windows(words, _REPEATED)
    rows_of = words.rows
    runs = mix(runs ^ mix(rows_of[at].astype(np.uint64)))
    order = np.sort(runs)
    again = np.unique(order[1:][order[1:] == order[:-1]])
    covered = np.zeros(len(words.hashes) + _REPEATED, np.int64)
    if len(again):
        first = at[again[np.minimum(np.searchsorted(again, runs), len(again) - 1)] == runs]
        np.add.at(covered, first, 1)
        np.add.at(covered, first + _REPEATED, -1)
    covered = np.cumsum(covered)[: len(words.hashes)] > 0
    return {
        "n_words": words.counts.astype(np.int64),
        "word_chars": row_sums(points, words.first),
        "n_symbols": byte_sums(_SYMBOL[words.data]),
        "n_dup_lines": n_lines - _distinct(lines.hashes[full], line_rows, n),
        "n_repeat_words": row_sums(covered, words.first),
        "n_upper": byte_sums(_UPPER[words.data]),
        "n_points": byte_sums(_POINT[words.data]),
        "n_distinct_words": _distinct(words.hashes, rows_of, n),
    }


def _between(hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(hit) + 1, np.int64)
    np.cumsum(hit, out=total[1:])
    return total[ends] - total[starts]


def _distinct(hashes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Number of different hashes in each row: a row's number takes the top
    bits of the sorted key, so one sort serves all rows."""
    shift = np.uint64(64 - max(1, int(n).bit_length()))
    keys = np.sort((rows.astype(np.uint64) << shift) | (hashes >> (np.uint64(64) - shift)))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> shift).astype(np.int64), minlength=n)


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Shares and means of the counts, one row per document."""
    c = {k: np.asarray(v, float) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]),
        c["word_chars"] / words,
        np.log1p(c["n_symbols"] * 100 / chars),
        np.log1p(c["n_dup_lines"]),
        c["n_repeat_words"] / words,
        np.log1p(c["n_upper"] * 100 / chars),
        np.log1p(c["n_points"] * 100 / words),
        c["n_distinct_words"] / np.maximum(c["n_words"], 1) ** 0.85,
    ])


@dataclass
class Forest:
    """Isolation trees as arrays: node i of a tree sends a row to node 2i + 1
    if its feature is below the split, else to 2i + 2. ``rows`` is the number of
    documents that the path lengths come from."""

    feature: np.ndarray
    split: np.ndarray
    length: np.ndarray
    unit: float
    rows: int
    threshold: float = 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """2 ** -(mean path length / expected length): near 1 is unusual."""
        total = np.zeros(len(x))
        for length, node in zip(self.length, _ends(self.feature, self.split, x), strict=True):
            total += length[node]
        return 2.0 ** (-total / max(1, len(self.feature)) / self.unit)


def _ends(features: np.ndarray, splits: np.ndarray, x: np.ndarray) -> Iterator[np.ndarray]:
    """For each tree, the node where each row's path ends."""
    every = np.arange(len(x))
    for feature, cut in zip(features, splits, strict=True):
        node = np.zeros(len(x), np.int64)
        for _ in range(int(np.log2(len(feature) + 1)) - 1):
            inner = feature[node] >= 0
            right = x[every, np.maximum(feature[node], 0)] >= cut[node]
            node = np.where(inner, 2 * node + 1 + right, node)
        yield node


def _expected(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among n rows."""
    m = np.maximum(n, 2.0)
    return np.where(n < 2, 0.0, 2 * (np.log(m - 1) + 0.5772156649) - 2 * (m - 1) / m)


def draw_trees(low: np.ndarray, high: np.ndarray, depth: int, trees: int = 128, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Feature and split of every node of complete trees, drawn from the box
    between ``low`` and ``high``. The box may be wider than the rows counted
    later: a region without rows ends its path at once, so what falls there is
    isolated early."""
    draw = np.random.default_rng(seed)
    inner, every = 2**depth - 1, np.arange(trees)
    feature, cut = np.full((trees, 2 * inner + 1), -1), np.zeros((trees, 2 * inner + 1))
    boxes = {0: (np.tile(low, (trees, 1)), np.tile(high, (trees, 1)))}
    for node in range(inner):
        a, b = boxes.pop(node)
        f = np.where(b > a, draw.random(a.shape), -1.0).argmax(axis=1)
        c = draw.uniform(a[every, f], b[every, f])
        feature[:, node], cut[:, node] = np.where((b > a).any(axis=1), f, -1), c
        below, above = b.copy(), a.copy()
        below[every, f] = above[every, f] = c
        boxes[2 * node + 1], boxes[2 * node + 2] = (a, below), (above, b)
    return feature, cut


def grow_forest(feature: np.ndarray, cut: np.ndarray, ended: np.ndarray, sample: int = 256) -> Forest:
    """Path lengths from the number of rows that ``ended`` in each node.

    An isolation tree is defined for ``sample`` rows: a node counts as the rows
    that it would hold on average among so many, and a path ends where fewer than
    two are left."""
    rows = ended.astype(float)
    for node in range(rows.shape[1] // 2 - 1, -1, -1):
        rows[:, node] += rows[:, 2 * node + 1] + rows[:, 2 * node + 2]
    n = int(rows[0, 0])
    rows *= min(sample, n) / n
    level = np.floor(np.log2(np.arange(rows.shape[1]) + 1))
    return Forest(np.where(rows < 2, -1, feature), cut, level + _expected(rows), max(float(_expected(np.array(min(sample, n)))), 1.0), n)


def calibrate(good: np.ndarray, bad: np.ndarray, max_loss: float) -> float:
    """The threshold that parts labelled rows best (rejected bad less rejected
    good, as shares) among those that reject at most ``max_loss`` of the good.
    Rows are counted by score, in equal steps from 0 to 1."""
    if not good.sum() or not bad.sum():
        return float(np.nextafter(1.0, 2))
    lost, caught = (np.cumsum(n[::-1])[::-1] / n.sum() for n in (good, bad))
    gain = np.where((lost <= max_loss) & (good + bad > 0), caught - lost, -1)
    best = int(np.argmax(gain))
    return best / (len(good) - 1) if gain[best] > 0 else float(np.nextafter(1.0, 2))


def fit_quality(docs: DataFrame, labels: DataFrame, max_loss: float = 0.01, sample: int = 256) -> Forest | None:
    """Fit the forest on all documents labelled good (``quality`` 1) and calibrate
    its threshold on all documents with a label. Only counts by node and by score
    leave the tasks. Without labelled good documents there is no model."""
    def measure(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, np.ndarray]:
        return dict(zip(_INPUTS, features(rule_counts(rows, texts)).T, strict=True))

    measured = map_texts(docs, measure, ", ".join(f"{c} double" for c in _INPUTS), keep=["doc_id"])
    known = staged(measured.join(known_labels(labels, "quality"), "doc_id").select("__label", *_INPUTS), "labelled-counts")
    box = known.agg(*[F.min(c) for c in _INPUTS], *[F.max(c) for c in _INPUTS], F.count_if(F.col("__label") == 1)).first()
    if not box[-1]:
        return None
    depth = max(1, int(np.ceil(np.log2(max(2, min(sample, box[-1]))))))
    feature, cut = draw_trees(np.array(box[: len(_INPUTS)]), np.array(box[len(_INPUTS) : -1]), depth)

    def count_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(feature.shape, np.int64)
        for batch in batches:
            for tree, node in enumerate(_ends(feature, cut, np.column_stack(batch.columns))):
                total[tree] += np.bincount(node, minlength=total.shape[1])
        yield filled(total.ravel())

    ended = summed(known.where("__label = 1").select(*_INPUTS).mapInArrow(count_ends, "at long, n long"), feature.size)
    forest = grow_forest(feature, cut, ended.reshape(feature.shape), sample)

    def count_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 * (_STEPS + 1), np.int64)
        for batch in batches:
            step = np.floor(forest.score(np.column_stack(batch.columns[1:])) * _STEPS).astype(np.int64)
            total += np.bincount(2 * step + np.asarray(batch.column(0)), minlength=len(total))
        yield filled(total)

    scores = summed(known.mapInArrow(count_scores, "at long, n long"), 2 * (_STEPS + 1))
    forest.threshold = calibrate(scores[1::2], scores[::2], max_loss)
    return forest


def rate_quality(docs: DataFrame, forest: Forest | None, keep: list[str]) -> DataFrame:
    """Add the rule counts, ``anomaly`` (the forest's score), ``base_failed``
    (under 20 words, or over 30% of the words in repeated runs) and ``kept``.

    A null or empty text has no words and fails the base rules. Equal texts get
    equal results. Without a model only the base rules decide. Other columns
    named in ``keep`` pass through; one with a result's name is replaced.
    """
    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, np.ndarray]:
        out = rule_counts(rows, texts)
        failed = (out["n_words"] < 20) | (100 * out["n_repeat_words"] > 30 * out["n_words"])
        score = forest.score(features(out)) if forest else np.zeros(len(texts))
        return out | {"anomaly": score, "base_failed": failed, "kept": ~failed & (score < (forest.threshold if forest else 1))}

    return map_texts(docs, run, f"{COUNTS}, anomaly double, base_failed boolean, kept boolean", keep)


def document_quality(spark, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    forest = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    rated = rate_quality(docs, forest, ["doc_id"])
    return rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.round("anomaly", 6).alias("anomaly"))
