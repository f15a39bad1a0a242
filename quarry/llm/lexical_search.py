"""Ranked lexical search by scanning documents, without an index of them.

All terms of the searched items make one Aho-Corasick automaton. Each term has
a blank on either side, and so has every word of a text, so only whole words
match. One pass over the texts counts documents and terms for the weights, a
second one scores each document for all items and keeps an item's best ones.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.mapping import LETTERS
from quarry.llm.words import lower, slices, text_bytes

_BLANK = 32
#: Terms of the items that are searched for at once. An automaton of so many
#: takes under 100 MB; more items are searched in several scans.
_TERMS = 200_000
#: Scores that are held at once (documents times items).
_CELLS = 1 << 21
_SLICE_BYTES = 2 << 20


@dataclass
class Query:
    """Items that are searched at once. ``items[first[t]:first[t + 1]]`` are the
    places of the items that hold term t."""

    ids: list
    terms: list[str]
    first: np.ndarray
    items: np.ndarray


def make_query(ids: list, texts: list[str]) -> Query:
    """One item for each different id, with the terms of all its texts."""
    place = {x: i for i, x in enumerate(dict.fromkeys(ids))}
    found: dict[str, set[int]] = {}
    for x, text in zip(ids, texts, strict=True):
        for term in set(spaced(pa.array([text]))[0].split()):
            found.setdefault(term, set()).add(place[x])
    lists = [sorted(x) for x in found.values()]
    return Query(list(place), list(found), np.cumsum([0, *map(len, lists)]), np.array(list(itertools.chain(*lists)), np.int64))


def spaced(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """All texts as one string with a character for each UTF-8 byte: A-Z folded
    and a blank for everything that parts terms, also between two texts. Where
    each text begins, and its number of terms."""
    data, offsets = text_bytes(texts)
    data = np.insert(np.where(LETTERS[data], lower(data), _BLANK).astype(np.uint8), offsets, _BLANK)
    first = offsets + np.arange(len(offsets))
    opens = np.append(0, np.cumsum((data[1:] != _BLANK) & (data[:-1] == _BLANK)))
    return data.tobytes().decode("latin-1"), first, np.diff(opens[first])


class Scanner:
    """Counts a query's terms in texts."""

    def __init__(self, terms: list[str]) -> None:
        self.size, self.automaton = max(1, len(terms)), ahocorasick.Automaton()
        for i, term in enumerate(terms):
            self.automaton.add_word(f" {term} ", i)
        if terms:
            self.automaton.make_automaton()

    def count(self, text: str, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The row, the term and the occurrences for each term of each text."""
        hits = self.automaton.iter(text) if len(self.automaton) else ()
        hits = np.fromiter(itertools.chain.from_iterable(hits), np.int64).reshape(-1, 2)
        row = np.searchsorted(first, hits[:, 0]) - 1
        key, tf = np.unique(row * self.size + hits[:, 1], return_counts=True)
        return key // self.size, key % self.size, tf


def _corpus_counts(docs: DataFrame, query: Query) -> tuple[np.ndarray, int, int]:
    """In how many documents each term is, the number of documents with a term
    at all and that of all their terms."""
    shared, size = docs.sparkSession.sparkContext.broadcast(query.terms), len(query.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner, total = Scanner(shared.value), np.zeros(size + 2, np.int64)
        for rows in slices(batches, "text", _SLICE_BYTES):
            text, first, n = spaced(rows.column(0))
            total[:size] += np.bincount(scanner.count(text, first)[1], minlength=size)[:size]
            total[size:] += (n > 0).sum(), n.sum()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"what": used, "n": total[used]})

    # One row for each term at most, and two more.
    counts = docs.select("text").mapInArrow(run, "what long, n long").groupBy("what").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(size + 2, np.int64)
    for what, n in counts:
        out[what] = n
    return out[:size], int(out[size]), int(out[size + 1])


def weights(df: np.ndarray, n_docs: int) -> np.ndarray:
    """A term's weight: how rare it is among documents, in thousandths."""
    return np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)


def _best(found: list[np.ndarray], most: int) -> np.ndarray:
    """The first ``most`` columns of each item: by score, then id. Columns hold
    item, score, whether the id is null, and id."""
    every = np.concatenate(found, axis=1)
    every = every[:, np.lexsort((every[3], every[2], -every[1], every[0]))]
    start = np.searchsorted(every[0], every[0])
    return every[:, np.arange(len(start)) - start < most]


def _search(docs: DataFrame, query: Query, most: int) -> DataFrame:
    df, n_docs, n_terms = _corpus_counts(docs, query)
    shared = docs.sparkSession.sparkContext.broadcast((query, weights(df, n_docs)))
    n_items = len(query.ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weight = shared.value
        scanner, best = Scanner(own.terms), np.zeros((4, 0), np.int64)
        least = np.zeros(n_items, np.int64)
        for rows in slices(batches, "text", _SLICE_BYTES):
            text, first, n = spaced(rows.column(1))
            row, term, tf = scanner.count(text, first)
            length = 10 + 90 * n * n_docs // max(1, n_terms)
            part = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[row]))
            ids = rows.column(0)
            ids = np.stack([ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()]).astype(np.int64)
            step = max(1, _CELLS // n_items)
            for low in range(0, len(n), step):
                a, b = np.searchsorted(row, [low, low + step])
                times = np.diff(own.first)[term[a:b]]
                ends = np.cumsum(times)
                at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(own.first[term[a:b]] - ends + times, times)
                cell = np.repeat((row[a:b] - low) * n_items, times) + own.items[at]
                # Sums stay far below 2**53, so they are exact.
                score = np.bincount(cell, np.repeat(part[a:b], times), n_items * min(step, len(n) - low)).astype(np.int64).reshape(-1, n_items)
                doc, item = np.nonzero((score > 0) & (score >= least))
                best = _best([best, np.stack([item, score[doc, item], *ids[:, low + doc]])], most)
                full = np.flatnonzero(np.bincount(best[0], minlength=n_items) == most)
                least[full] = best[1, np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_pydict({"item": best[0], "doc_id": pa.array(best[3], mask=best[2] > 0), "score": best[1]})

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "item long, doc_id long, score long")
    names = docs.sparkSession.createDataFrame(list(enumerate(query.ids)), "item long, item_id long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 10) -> DataFrame:
    """The ``most`` documents that fit each item best: item_id, rank, doc_id, score.

    Terms are runs of ASCII letters and digits and of all other non-ASCII
    characters, A-Z folded. A document's score adds up, over the item's different
    terms, the term's rarity times its saturated frequency, which counts less in
    long documents; all in whole numbers. Only scores above 0 are ranked, equal
    ones by doc_id, null ids last.

    Items with the same ``item_id`` are one item with the terms of all; a null id
    is an id too. Items without terms, also null texts, find nothing. Repeated
    documents are ranked each. Ids are long integers.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    # A term has one byte at least, and one between it and the next.
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // (2 * _TERMS)
    found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        query = make_query([r.item_id for r in rows], [r.text for r in rows])
        if query.terms:
            found = found.unionByName(_search(docs, query, most))
    return found


def benchmark_documents(spark, sf_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return rank_documents(docs, items)
