"""Substring dedup: remove passages that stand anywhere else in the corpus.

Repeated runs of words are found level by level. A long run can only repeat
where a run of half its length does, so short runs are counted first, and only
those that repeat are extended to twice their length and counted again. Of the
short runs, one in every long run is enough: the one with the smallest hash,
which is the same wherever the long run stands.

What is counted once is unique, and its only place comes with the count. These
places are sent back to their texts, so a passage that millions of documents
share is never gathered.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.mapping import flat_map_texts, map_texts
from quarry.llm.staging import staged
from quarry.llm.subwords import ragged
from quarry.llm.words import Words, inside_rows, join_runs, lengths_up_to, mix, split, windows


def _sliding(values: np.ndarray, width: int, pick: Callable) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbouring values."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[: len(values) - step], values[step:])
        size += step
    return values


def chosen_runs(words: Words, short: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each run of ``size`` words, the hash of its chosen run of ``short``
    words; and all chosen runs, by hash and first word."""
    at, hashes = inside_rows(words, size), words.hashes
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), at
    for a, b in zip(lengths_up_to(short), lengths_up_to(short)[1:], strict=False):
        hashes = join_runs(hashes, a, b)
    hashes, width = mix(hashes), size - short + 1
    least = _sliding(hashes, width, np.minimum)[at]
    # A run is chosen if it is the least of a long run that holds it; the least
    # values around it can't be larger than itself.
    around = np.zeros(len(hashes) + width - 1, np.uint64)
    around[at + width - 1] = least
    chosen = np.flatnonzero(_sliding(around, width, np.maximum) == hashes)
    return least, hashes[chosen], chosen


def _places(rows: pa.RecordBatch, name: str, words: Words) -> np.ndarray:
    """Word indices from a column that lists places in each row's text."""
    lists = rows.column(rows.schema.get_field_index(name))
    length = np.nan_to_num(pc.list_value_length(lists).to_numpy(zero_copy_only=False)).astype(np.int64)
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.first[:-1], length)


def _repeated(rows: pa.RecordBatch, words: Words, short: int, size: int) -> np.ndarray:
    """Which runs of ``size`` words hold a short run that isn't unique."""
    least, hashes, chosen = chosen_runs(words, short, size)
    unique = np.sort(hashes[np.isin(chosen, _places(rows, "__unique_short", words))])
    return ~np.isin(least, unique)


def _unique_places(found: DataFrame, name: str) -> DataFrame:
    """The places of all runs that were found once, as one list for each text."""
    once = found.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("row"), F.min("place").alias("place")).where("n = 1")
    return staged(once.groupBy(F.col("row").alias("__row")).agg(F.collect_list("place").alias(name)), name.strip("_").replace("_", "-"))


def drop_repeated_passages(docs: DataFrame, size: int = 35) -> DataFrame:
    """Remove every word that lies in a run of ``size`` words which also starts
    anywhere else, in the same text or in another.

    Words lie between ASCII white space and are compared as they are. All runs
    are judged on the input, so no copy of a passage stays. The words left are
    joined by single spaces. Adds ``n_words``, ``n_removed`` and ``longest``, the
    words of the longest removed passage; columns with these names are replaced,
    all others stay. A null text stays null and has no words. Repeated rows are
    copies of each other, whether they have a ``doc_id`` or not.
    """
    short = lengths_up_to(size)[-2] if size > 1 else 1
    docs = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    texts = docs.select("__row", "text")
    fields = "hash long, row long, place int"

    def result(rows: pa.RecordBatch, words: Words, hashes: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
        row, own = words.rows[at], rows.column(0).to_numpy()
        return {"hash": hashes.view(np.int64), "row": own[row], "place": (at - words.first[row]).astype(np.int32)}

    def short_runs(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, np.ndarray]:
        words = split(texts)
        return result(rows, words, *chosen_runs(words, short, size)[1:])

    def long_runs(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, np.ndarray]:
        words = split(texts)
        hashes, at = windows(words, size)
        again = _repeated(rows, words, short, size)
        return result(rows, words, hashes[again], at[again])

    unique = _unique_places(flat_map_texts(texts, short_runs, fields, ["__row"]), "__unique_short")
    candidates = texts.join(unique, "__row", "left")
    longer = _unique_places(flat_map_texts(candidates, long_runs, fields, ["__row", "__unique_short"]), "__unique_long")

    def cut(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, object]:
        words = split(texts)
        at = inside_rows(words, size)[_repeated(rows, words, short, size)]
        at = at[~np.isin(at, _places(rows, "__unique_long", words))]
        covered = np.zeros(len(words.hashes) + size, np.int32)
        np.add.at(covered, at, 1)
        np.add.at(covered, at + size, -1)
        gone = np.cumsum(covered)[: len(words.hashes)] > 0
        return _kept(texts, words, gone)

    keep = [*docs.columns, "__unique_short", "__unique_long"]
    made = map_texts(docs.join(unique, "__row", "left").join(longer, "__row", "left"), cut, "text string, n_words long, n_removed long, longest long", keep)
    own = [c for c in docs.columns if c not in ("__row", "n_words", "n_removed", "longest")]
    return made.select(*own, "n_words", "n_removed", "longest")


def _kept(texts: pa.Array, words: Words, gone: np.ndarray) -> dict[str, object]:
    """The texts without the words that are gone, and what was removed."""
    rows, n = words.rows, len(texts)
    left = np.flatnonzero(~gone)
    length = words.ends[left] - words.starts[left] + 1
    data, ends = ragged(np.append(words.data, np.uint8(32)), words.starts[left], length)
    data[ends - 1] = 32
    ends = np.append(0, ends)[np.searchsorted(left, words.first)]
    # The last space of a row isn't part of its text.
    data = np.delete(data, ends[1:][np.diff(ends) > 0] - 1)
    ends = ends - np.append(0, np.cumsum(np.diff(ends) > 0))
    kept = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())
    # Passages: runs of words that are gone, in one row.
    opens = gone.copy()
    opens[1:] &= ~gone[:-1] | (rows[1:] != rows[:-1])
    start, longest = np.flatnonzero(opens), np.zeros(n, np.int64)
    if len(start):
        np.maximum.at(longest, rows[start], np.add.reduceat(gone, start, dtype=np.int64))
    return {
        "text": pc.if_else(texts.is_null(), pa.scalar(None, pa.string()), kept),
        "n_words": words.counts.astype(np.int64),
        "n_removed": np.bincount(rows[gone], minlength=n),
        "longest": longest,
    }


def document_passages(spark, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words that repeat."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    cut = drop_repeated_passages(docs)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"), "longest")
