"""Best-fit packing: fill training sequences by minimum bin slack.

Every document becomes token ids and an end id; longer ones than a sequence are
cut into full pieces and a rest. Only the number of pieces of each length
matters for packing, and there are at most as many lengths as a sequence has
tokens, so that table is packed in one place, however many documents there are.
The pieces then find their places by their rank among pieces of equal length.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.mapping import map_texts
from quarry.llm.staging import staged
from quarry.llm.subwords import Encoder, merger, tokenizer_json

_BUCKETS = 256


def fullest(lengths: list[int], counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length fill ``room`` best. ``lengths`` are tried in
    order; bit s of a set tells that a choice so far sums to s."""
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in lengths:
        left, take = min(counts[length], room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & mask
            left -= take
            take *= 2
        if sums >> room:
            break
    total, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> list[tuple[int, dict[int, int]]]:
    """Pack ``counts[length]`` pieces of each length: a list of how often a
    sequence is used and how many pieces of each length it holds. A sequence
    starts with the longest piece left and takes the set of others that leaves
    the least slack; it is repeated as long as its pieces last."""
    left, plan = {k: v for k, v in counts.items() if v > 0}, []
    while left:
        longest = max(left)
        left[longest] -= 1
        order = sorted((k for k, v in left.items() if v and k <= size - longest), reverse=True)
        chosen = fullest(order, left, size - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        for k, n in chosen.items():
            left[k] -= n * times
            if not left[k]:
                del left[k]
        plan.append((times, chosen))
    return plan


def token_pieces(docs: DataFrame, tokenizer: str, size: int, end_id: int) -> DataFrame:
    """Cut every document's ids into pieces of ``size`` tokens: doc_id, piece,
    start, length and the CRC-32 of the ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    encoder = None

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, object]:
        nonlocal encoder
        encoder = encoder or Encoder(merger(shared.value))
        ids, first = encoder.encode(texts)
        end, crcs, n = np.array([end_id], np.uint32), [], np.diff(first) + 1
        for a, b in zip(first[:-1], first[1:], strict=True):
            own = np.concatenate([ids[a:b], end]).astype("<u4")
            crcs.append([zlib.crc32(own[i : i + size].tobytes()) for i in range(0, len(own), size)])
        return {"n": n.astype(np.int64), "crcs": pa.array(crcs, pa.list_(pa.int64()))}

    made = map_texts(docs, run, "n long, crcs array<long>")
    start = F.col("piece").cast("long") * size
    return made.select("doc_id", "n", F.posexplode("crcs").alias("piece", "ids_crc32")).select(
        "doc_id", "piece", start.alias("start"), F.least(F.lit(size), F.col("n") - start).cast("long").alias("length"), "ids_crc32")


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 4096, end_id: int = 1) -> DataFrame:
    """Place every document in training sequences of at most ``size`` tokens.

    One row for each piece: ``sequence_id`` and ``offset`` say where it lies;
    the pieces of a sequence follow each other from 0 without gaps. A null or
    empty text is one end id. Repeated rows are placed each. Only ``doc_id``
    and ``text`` are read.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer, size, end_id).withColumn("row", F.monotonically_increasing_id())
    pieces = staged(pieces.withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(_BUCKETS)).cast("int")), "pieces")
    # At most ``size`` rows, whatever the number of documents.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}

    places, used, sequence = [], {}, 0
    for times, chosen in plan_sequences(counts, size):
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            for _ in range(n):
                first = used.get(length, 0)
                places.append((length, first, first + times, sequence, offset))
                used[length] = first + times
                offset += length
        sequence += times
    places = spark.createDataFrame(places, "length long, low long, high long, sequence long, offset long")

    # Rank among pieces of equal length: a common length is spread over buckets.
    each = pieces.groupBy("length", "bucket").count()
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    each = each.select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    ranked = pieces.withColumn("rank", F.row_number().over(Window.partitionBy("length", "bucket").orderBy("row")) - 1)
    ranked = ranked.join(each, ["length", "bucket"]).withColumn("rank", F.col("rank") + F.col("before"))
    here = (ranked["length"] == places["length"]) & (ranked["rank"] >= places["low"]) & (ranked["rank"] < places["high"])
    return ranked.join(F.broadcast(places), here).select(
        "doc_id", "piece", "start", ranked["length"], "ids_crc32", (F.col("sequence") + F.col("rank") - F.col("low")).alias("sequence_id"), "offset")


def document_sequences(spark, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_json())
