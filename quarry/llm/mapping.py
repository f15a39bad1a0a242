"""Apply a NumPy function to whole text columns, partition by partition."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.words import SLICE_BYTES, slices

#: Letters and digits of any script; every other ASCII byte separates words.
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

#: Rows in one batch of ``flat_map_texts``.
_ROWS = 1 << 16

#: Bits in the bitmap of ``likely_in``.
_PLACES = 1 << 24


def map_texts(
    docs: DataFrame,
    function: Callable[[pa.RecordBatch, pa.Array], dict[str, object]],
    fields: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed from the text to the ``keep`` columns of each row.

    ``function`` gets a slice of rows and their texts and returns one array per
    field of the DDL string ``fields``. A kept column that has the name of a new
    field is replaced. Every row gives one row, whatever its text.
    """
    new = StructType.fromDDL(fields)
    keep = [c for c in keep if c not in new.names]
    name = text if text in keep else "__text"
    inputs = docs.select(*keep) if text in keep else docs.select(*keep, F.col(text).alias(name))
    schema = StructType([docs.schema[c] for c in keep] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, name, size):
            made = function(rows, rows.column(rows.schema.get_field_index(name)))
            columns = {c: rows.column(rows.schema.get_field_index(c)) for c in keep}
            columns |= {f: made[f] if isinstance(made[f], pa.Array) else pa.array(made[f]) for f in new.names}
            yield pa.RecordBatch.from_pydict(columns)

    return inputs.mapInArrow(run, schema)


def flat_map_texts(docs: DataFrame, function: Callable[[pa.RecordBatch, pa.Array], dict[str, object]], fields: str, keep: Sequence[str] = (), text: str = "text") -> DataFrame:
    """Rows made from texts, any number from each: ``function`` gets a slice of
    rows with the ``keep`` columns and their texts, and returns one array per
    field of the DDL string ``fields``, all of one length."""
    schema = StructType.fromDDL(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, "__text"):
            made = function(rows, rows.column(rows.schema.get_field_index("__text")))
            columns = {f: made[f] if isinstance(made[f], pa.Array) else pa.array(made[f]) for f in schema.names}
            yield from pa.Table.from_pydict(columns).to_batches(max_chunksize=_ROWS)

    return docs.select(*keep, F.col(text).alias("__text")).mapInArrow(run, schema)


def filled(total: np.ndarray) -> pa.RecordBatch:
    """A task's counts that aren't 0, as rows of place and number."""
    at = np.flatnonzero(total)
    return pa.RecordBatch.from_pydict({"at": at, "n": total[at]})


def summed(counts: DataFrame, size: int) -> np.ndarray:
    """The sums of all tasks' counts, one of ``size`` places each."""
    out = np.zeros(size, np.int64)
    for at, n in counts.groupBy("at").agg(F.sum("n")).collect():
        out[at] = n
    return out


def known_labels(labels: DataFrame, label: str) -> DataFrame:
    """``doc_id`` and ``__label``, the largest 0/1 label of each document."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).cast("int").alias("__label"))
    return known.where("doc_id is not null")


def likely_in(docs: DataFrame, known: DataFrame) -> DataFrame:
    """The documents whose id is in ``known``, and a few others: ids are looked up
    by their hash in a small bitmap. A join with ``known`` then shuffles few texts."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES))
    word, bit = F.floor(place / 64).alias("__word"), (place % 64).cast("int").alias("__bit")
    bits = known.select(word, bit).groupBy("__word").agg(F.bit_or(F.expr("shiftleft(1L, __bit)")).alias("__bits"))
    found = docs.select("*", word, bit).join(F.broadcast(bits), "__word").where(F.getbit("__bits", F.col("__bit")) == 1)
    return found.select(*docs.columns)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Documents with their 0/1 label: up to ``per_class`` of each value, chosen
    by a hash of the id. The chosen ids are few by that bound, so they are
    broadcast and the documents aren't shuffled. A document with several
    labels takes the largest; rows without an id or a label are left out."""
    known = known_labels(labels, label).join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    some = [known.where(F.col("__label") == v).orderBy(*order).limit(per_class) for v in (0, 1)]
    return docs.join(F.broadcast(some[0].unionByName(some[1])), "doc_id")
