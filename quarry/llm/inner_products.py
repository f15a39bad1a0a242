"""Exact top-k search by inner product over norm-sorted vectors.

Candidates are sorted by length and looked at in strips, longest first. Vectors
are rotated so that the first few coordinates hold most of their length. For a
query, the product over those coordinates plus the product of both residual
lengths (Cauchy-Schwarz) bounds a candidate's score from above; only candidates
whose bound reaches the query's k-th best score so far are multiplied in full.
Once a strip is too short for every query, the rest of its block is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.staging import staged

_QUERY_ROWS = 1024
_BLOCK_ROWS = 4096
_STRIP = 512
_HEAD = 8
_OPEN_BLOCKS = 64


def _matrix(lists: pa.ListArray, size: int) -> np.ndarray:
    """Rows of equal length; shorter vectors are filled up with zeros, which
    changes no inner product."""
    offsets = np.asarray(lists.offsets)
    values, length = np.asarray(lists.values, float), np.diff(offsets)
    out = np.zeros((len(length), size))
    row = np.repeat(np.arange(len(length)), length)
    out[row, np.arange(length.sum()) - np.repeat(offsets[:-1] - offsets[0], length)] = values[offsets[0] : offsets[-1]]
    return out


def _pack(vectors: DataFrame, size: int, rows: int, kind: type) -> DataFrame:
    """Blocks of up to ``rows`` vectors as one binary matrix of ``kind`` each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, len(batch), rows):
                part = batch.slice(a, rows)
                ids, matrix = np.asarray(part.column(0), np.int64), _matrix(part.column(1), size)
                yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "matrix": [matrix.astype(kind).tobytes()]})

    return vectors.select("id", "v").mapInArrow(run, "ids binary, matrix binary").withColumn("block", F.monotonically_increasing_id())


def _kind(top: float) -> type:
    """The smallest type that holds whole numbers from -top to top."""
    return next((t for t in (np.int16, np.int32) if top <= np.iinfo(t).max), float)


def _merge(ids: np.ndarray, scores: np.ndarray, more_ids: np.ndarray, more: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best of both per row, ties to the smaller id."""
    ids, scores = np.concatenate([ids, more_ids], axis=1), np.concatenate([scores, more], axis=1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


class Search:
    """The k best candidates so far for a block of queries."""

    def __init__(self, ids: np.ndarray, matrix: np.ndarray, rotation: np.ndarray, k: int) -> None:
        self.ids, self.matrix, self.k = ids, matrix, k
        self.short = matrix @ rotation[:, :_HEAD]
        self.length = np.sqrt((matrix**2).sum(axis=1))
        self.rest = np.sqrt(np.maximum(self.length**2 - (self.short**2).sum(axis=1), 0))
        self.best_ids = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.best = np.full((len(ids), k), -np.inf)
        self.floor = np.full(len(ids), -np.inf)

    def look(self, ids: np.ndarray, matrix: np.ndarray, rotation: np.ndarray) -> None:
        length = np.sqrt((matrix**2).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        for a in range(0, len(order), _STRIP):
            strip = order[a : a + _STRIP]
            floor = np.maximum(self.floor, self.best[:, -1])
            slack = 1e-9 * self.length * length[strip[0]] + 1e-6
            near = np.flatnonzero(self.length * length[strip[0]] >= floor - slack)
            if not len(near):
                return
            p = matrix[strip]
            short = p @ rotation[:, :_HEAD]
            rest = np.sqrt(np.maximum(length[strip] ** 2 - (short**2).sum(axis=1), 0))
            bound = self.short[near] @ short.T + self.rest[near, None] * rest
            open_ = (bound >= (floor - slack)[near, None]) & (self.ids[near, None] != ids[strip])
            rows, columns = open_.any(axis=1), open_.any(axis=0)
            near, open_ = near[rows], open_[rows][:, columns]
            if len(near):
                score = np.where(open_, self.matrix[near] @ p[columns].T, -np.inf)
                there = np.where(open_, ids[strip][columns], np.iinfo(np.int64).max)
                self.best_ids[near], self.best[near] = _merge(self.best_ids[near], self.best[near], there, score, self.k)

    def result(self) -> pa.RecordBatch:
        row, rank = np.nonzero((self.best > -np.inf) & (self.best >= self.floor[:, None]))
        return pa.RecordBatch.from_pydict({"query_id": self.ids[row], "id": self.best_ids[row, rank], "score": self.best[row, rank].astype(np.int64)})


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 5, sample: int = 4096) -> DataFrame:
    """The k candidates with the largest inner product for every query.

    Both tables have ``id long`` and ``v array<double>`` of integers whose inner
    products stay below 2**53, so scores are exact. A query doesn't find its own
    id. Ties go to the smaller id; queries with under k candidates return all.
    The rotation and first bounds come from at most ``sample`` vectors each and
    change no result. Queries and candidates meet in blocks, each query block
    once in each group of candidate blocks. They are joined by a shuffle: copied
    to every group, query blocks are far larger than their files.
    """
    spark = candidates.sparkSession
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    sizes = candidates.agg(F.max(F.size("v")).alias("size"), F.max(F.array_max(F.transform("v", F.abs))).alias("top"), F.count(F.lit(1)).alias("n")).first()
    if not sizes["n"] or queries.isEmpty():
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    size = max(1, sizes["size"])
    kind = _kind(max(sizes["top"] or 0, queries.agg(F.max(F.array_max(F.transform("v", F.abs)))).first()[0] or 0))
    some = candidates.orderBy(F.xxhash64("id"), "id").limit(sample).select("id", "v").toArrow().combine_chunks()
    rotation = np.linalg.svd(_matrix(some.column("v").chunk(0), size), full_matrices=True)[2].T
    longest = candidates.orderBy(norm.desc(), "id").limit(sample).select("id", "v").toArrow().combine_chunks()
    head = spark.sparkContext.broadcast((rotation, np.asarray(longest.column("id")), _matrix(longest.column("v").chunk(0), size)))

    groups = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-sizes["n"] // _BLOCK_ROWS)))
    # Equal lengths are dealt out by id, so that copies of a vector are spread.
    ordered = candidates.repartitionByRange(groups, norm.desc(), "id").sortWithinPartitions(norm.desc(), "id")
    blocks = _pack(ordered, size, _BLOCK_ROWS, kind).withColumn("group", F.pmod(F.xxhash64("block"), F.lit(groups)))
    asked = staged(_pack(queries, size, _QUERY_ROWS, kind), "query-blocks")
    asked = asked.select(F.col("block").alias("asked"), F.col("ids").alias("q_ids"), F.col("matrix").alias("q_matrix"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation, head_ids, head_matrix = head.value
        running: dict[int, Search] = {}
        id_array = lambda value: np.frombuffer(value.as_py(), np.int64)
        vectors = lambda value: np.frombuffer(value.as_py(), kind).astype(float).reshape(-1, size)
        for batch in batches:
            for i in range(len(batch)):
                asked, q_ids, q_matrix, ids, matrix = (batch.column(c)[i] for c in range(5))
                if asked.as_py() not in running:
                    if len(running) == _OPEN_BLOCKS:
                        yield running.pop(next(iter(running))).result()
                    search = Search(id_array(q_ids), vectors(q_matrix), rotation, k)
                    search.look(head_ids, head_matrix, rotation)
                    search.floor = search.best[:, -1].copy()
                    search.best_ids[:], search.best[:] = np.iinfo(np.int64).max, -np.inf
                    running[asked.as_py()] = search
                running[asked.as_py()].look(id_array(ids), vectors(matrix), rotation)
        for search in running.values():
            yield search.result()

    # Blocks are few bytes and much work: a partition for each group keeps them apart.
    asked, blocks = asked.repartition(groups, "group"), blocks.repartition(groups, "group")
    met = asked.join(blocks.hint("merge"), "group").select("asked", "q_ids", "q_matrix", "ids", "matrix")
    found = met.mapInArrow(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def scaled_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``floor(scale * x)`` of every component. Vectors that are null, or hold a
    null or non-finite component, are left out."""
    x = lambda c: c.cast("double")
    bad = F.exists("embedding", lambda c: F.coalesce(F.isnan(c) | (F.abs(x(c)) == float("inf")), F.lit(True)))
    usable = embeddings.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~bad)
    return usable.select(F.col("vec_id").alias("id"), F.transform("embedding", lambda c: F.floor(x(c) * scale).cast("double")).alias("v"))


def nearest_embeddings(spark, sf_dir: str) -> DataFrame:
    """The five best matches of every 50th embedding among all others."""
    vectors = staged(scaled_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet")), "vectors")
    found = top_inner_products(vectors, vectors.where("id % 50 = 0"))
    return found.withColumnRenamed("id", "vec_id")
