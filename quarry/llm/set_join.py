"""N-gram Jaccard join: link texts whose sets of word n-grams overlap enough.

Two sets that are similar enough differ in at most H n-grams. If all possible
n-grams are dealt into H + 1 segments, the two sets are equal in one segment at
least. A segment may also be matched with one n-gram left out on either side; it
then stands for two segments. So texts meet under the hashes of their segments,
and every pair that meets is verified exactly. How many segments are of which
kind is chosen for each band of set sizes by what it costs.

A large group of near copies would meet in all pairs. Instead, its members are
compared with one central member, and two members only with each other if what
they don't share with the centre shows that they can be similar. Short sketches
of the sets tell first which members are too far from the centre for that; these
meet each other by their rarest n-grams.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from math import exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.components import components
from quarry.llm.mapping import map_texts
from quarry.llm.staging import staged
from quarry.llm.words import mix, split, windows

_SEGMENT, _CONTENT, _SET, _SKETCH = (np.uint64(x) for x in (0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB))
#: How many shared segments a set may ignore, by level.
_DROPS = (0, 16, 64, 256)
#: Expected share of segments that hold nothing but a passage of other texts,
#: once there are many sets.
_COMMON, _MANY = 0.06, 5000
#: The low bits of a hash tell its band's parity and that level.
_FLAGS = 7


def ngram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the different n-grams of every text, and where each text's
    begin. A text with fewer words than ``size`` has one n-gram, all its words."""
    words = split(texts, fold=True)
    hashes, at = windows(words, size)
    rows = words.rows[at]
    for r in np.flatnonzero((words.counts > 0) & (words.counts < size)):
        own = words.hashes[words.first[r] : words.first[r + 1]]
        value = mix(np.array([len(own)], np.uint64))
        for h in own:
            value = mix(value ^ h)
        hashes, rows = np.append(hashes, value), np.append(rows, r)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[new], rows[new]
    return hashes, np.searchsorted(rows, np.arange(len(texts) + 1))


def set_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One hash for each whole set."""
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes ^ _SET), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]])


def most_apart(total: int | Column, percent: int) -> int | Column:
    """In how many n-grams two sets of ``total`` n-grams together may differ."""
    return total * (100 - percent) // (100 + percent) if isinstance(total, int) else F.floor(total * (100 - percent) / (100 + percent)).cast("int")


def size_bands(percent: int, largest: int = 1 << 31) -> np.ndarray:
    """Lower bounds of bands of set sizes; a set's partners are in its own band
    or in a neighbouring one."""
    bounds = [1]
    while bounds[-1] < largest:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return np.array(bounds)


@dataclass(frozen=True)
class Segments:
    """``exact`` segments that must be equal and ``loose`` ones, in which one
    n-gram may be left out. There are more exact segments than needed, so that
    two similar sets have several in common. Thus a set that has at most ``empty``
    empty ones, which equal those of many other sets, isn't looked up by them, and
    each set ignores the ``drop`` segments that it shares with the most others."""

    exact: int
    loose: int
    empty: int
    drop: int


def allocate(apart: int, size: float, sets: int) -> Segments:
    """The cheapest segments that find all pairs at most ``apart`` n-grams
    apart, among ``sets`` sets of about ``size`` n-grams. The cost is the number
    of hashes of a set, and its size for each segment that it is expected to
    share by chance, since it is then compared with another set."""
    best = None
    for loose in sorted({(apart + 1) * i // 16 for i in range(9)}):
        for empty in sorted({0, 1, 2, 3, 4, 6, 8, *((apart + 1) * i // 16 for i in range(1, 9))}):
            for drop in _DROPS if not loose else (0,):
                exact = apart + 1 + empty + drop - 2 * loose
                if exact < 0:
                    continue
                mean = size / max(1, exact + loose)
                share = exp(-mean)
                nearly = share * (1 + mean)
                few = term = exp(-exact * share)
                for k in range(1, empty + 1):
                    term *= exact * share / k
                    few += term
                few = min(1.0, few)
                chance = exact * (1 - few) * share * min(1.0, sets * share) + loose * nearly * min(1.0, sets * nearly) + _COMMON * min(1.0, sets / _MANY) * exact
                cost = exact * (1 - share * few) + loose * (1 + mean) + size * max(0.0, chance - drop)
                if best is None or cost < best[0]:
                    best = cost, Segments(exact, loose, empty, drop)
    return best[1]


def segment_hashes(hashes: np.ndarray, first: np.ndarray, band: int, plan: Segments) -> tuple[np.ndarray, np.ndarray]:
    """The hashes under which sets are looked up in one band, and the set of each."""
    m, n = plan.exact + plan.loose, len(first) - 1
    rows = np.repeat(np.arange(n), np.diff(first))
    segment = ((mix(hashes ^ _SEGMENT) >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)).astype(np.int64)
    value, place = mix(hashes ^ _CONTENT), rows * m + segment
    content = np.zeros(n * m, np.uint64)
    np.add.at(content, place, value)
    tag = mix(np.arange(m, dtype=np.uint64) | np.uint64(band + 1) << np.uint64(32))
    empty = np.bincount(place, minlength=n * m).reshape(n, m) == 0
    empty[:, plan.exact :] = False
    empty[empty.sum(axis=1) > plan.empty] = False
    used = np.flatnonzero(~empty.ravel())
    loose = segment >= plan.exact
    out = mix(content[used] ^ tag[used % m]), mix(content[place[loose]] - value[loose] ^ tag[segment[loose]])
    flags = np.uint64(band % 2 + 2 * _DROPS.index(plan.drop))
    return np.concatenate(out) & ~np.uint64(_FLAGS) | flags, np.concatenate([used // m, rows[loose]])


def _lists(values: np.ndarray, rows: np.ndarray, n: int) -> pa.ListArray:
    order = np.argsort(rows, kind="stable")
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[order], np.arange(n + 1)).astype(np.int32)), pa.array(values[order].view(np.int64)))


def _meetings(docs: DataFrame, size: int, percent: int, plans: Mapping[int, Segments]) -> DataFrame:
    """``(key, set)``: the segment hashes of all sets."""
    bounds = size_bands(percent)

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, object]:
        hashes, first = ngram_sets(texts, size)
        own, sizes = set_hashes(hashes, first), np.diff(first)
        band = np.searchsorted(bounds, sizes, "right") - 1
        new = np.zeros(len(own), bool)
        new[np.unique(own, return_index=True)[1]] = True
        keys, of = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for b in np.unique(np.concatenate([band, band + 1])):
            chosen = np.flatnonzero(new & (sizes > 0) & ((band == b) | (band == b - 1)))
            if int(b) in plans and len(chosen):
                at = np.concatenate([np.arange(first[i], first[i + 1]) for i in chosen])
                key, row = segment_hashes(hashes[at], np.cumsum([0, *sizes[chosen]]), int(b), plans[int(b)])
                keys.append(key)
                of.append(chosen[row])
        return {"set": own.view(np.int64), "keys": _lists(np.concatenate(keys), np.concatenate(of), len(texts))}

    return map_texts(docs, run, "set long, keys array<long>", keep=[]).select("set", F.explode("keys").alias("key"))


def _links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between sets that connect all that are similar."""
    bounds = size_bands(percent)
    counts = {r["band"]: r["count"] for r in sets.where("n > 0").groupBy("band").count().collect()}
    plans = {}
    for band, count in counts.items():
        largest = int(bounds[band + 1]) - 1
        if apart := most_apart(2 * largest, percent):
            plans[band] = allocate(apart, (bounds[band] + largest) / 2, count + counts.get(band - 1, 0))

    met = _meetings(docs, size, percent, plans)
    shared = staged(met.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared-keys")
    met = staged(met.join(shared, "key"), "shared-segments").distinct()
    # Similar sets share more segments than a set ignores. All sets order them
    # alike, so the rarest that two sets share is kept by both.
    part = F.col("key").bitwiseAND(_FLAGS)
    order = Window.partitionBy("set", part).orderBy(F.desc("n"), "key")
    ignored = F.get(F.lit(list(_DROPS)), F.shiftright(part, 1).cast("int"))
    met = staged(met.withColumn("at", F.row_number().over(order)).where(F.col("at") > ignored).select("key", "set"), "rare-segments")
    # The member that meets others most often has the fewest changes of its own.
    weight = met.groupBy("set").agg(F.count(F.lit(1)).alias("weight"))
    centre = met.join(weight, "set").groupBy("key").agg(F.max(F.struct("weight", "set"))["set"].alias("centre"))
    groups = staged(met.join(centre, "key").where("set <> centre"), "groups-by-segment")
    family = staged(groups.select("set", "centre").distinct(), "families")

    wanted = family.select("set").union(family.select("centre")).distinct()
    wanted = sets.join(wanted, "set").groupBy("set").agg(F.min("row").alias("row")).select("row")

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, object]:
        hashes, first = ngram_sets(texts, size)
        grams = pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(hashes.view(np.int64)))
        return {"set": set_hashes(hashes, first).view(np.int64), "n": np.diff(first).astype(np.int32), "sketch": sketches(hashes, first), "grams": grams}

    texts = docs.join(wanted, "row", "left_semi")
    grams = staged(map_texts(texts, run, "set long, n int, sketch array<long>, grams array<long>", keep=[]).dropDuplicates(["set"]), "grams")
    apart = _near_centres(family, grams, percent)
    near = apart.where("near").select(F.col("set").alias("a"), F.col("centre").alias("b"))
    known = staged(components(near), "near-centres")
    group = apart.drop("near").unionByName(_far_from_centres(groups, apart, known, grams))
    pairs = _pairs_around_centres(group, known, percent)
    x, y = (grams.select(F.col("set").alias(s), F.col("grams").alias(f"g{s}")) for s in "ab")
    both = F.size(F.array_intersect("ga", "gb"))
    total = F.size("ga") + F.size("gb")
    more = pairs.join(x, "a").join(y, "b").where(100 * both >= percent * (total - both)).select("a", "b")
    return near.unionByName(more)


def sketches(hashes: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """For each set, whether an odd number of its n-grams falls on each of at
    least two bits per n-gram, as 64-bit words. Two sets differ in no fewer
    n-grams than bits."""
    n = np.diff(first)
    words = 1 << np.ceil(np.log2(np.maximum(2 * n, 64) / 64)).astype(np.int64)
    start = np.concatenate([[0], np.cumsum(words)])
    bit = mix(hashes ^ _SKETCH) & np.repeat(words * 64 - 1, n).astype(np.uint64)
    out = np.zeros(start[-1], np.uint64)
    np.bitwise_xor.at(out, np.repeat(start[:-1], n) + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(start.astype(np.int32)), pa.array(out.view(np.int64)))


def _least_apart(a: str, b: str, na: str, nb: str) -> Column:
    """In how many n-grams two sets differ at least, by their sizes and sketches.
    If one sketch is twice as long, its halves are laid on each other."""
    bits = lambda x, y: F.aggregate(F.zip_with(x, y, lambda i, j: F.bit_count(i.bitwiseXOR(j))), F.lit(0), lambda t, i: t + i)
    half = lambda x: F.zip_with(F.slice(x, F.lit(1), F.size(x) / 2), F.slice(x, (F.size(x) / 2 + 1).cast("int"), F.size(x) / 2), lambda i, j: i.bitwiseXOR(j))
    by_bits = F.when(F.size(a) == F.size(b), bits(F.col(a), F.col(b))).when(F.size(a) == 2 * F.size(b), bits(half(a), F.col(b))).when(2 * F.size(a) == F.size(b), bits(F.col(a), half(b)))
    return F.greatest(F.abs(F.col(na) - F.col(nb)), by_bits)


def _near_centres(family: DataFrame, grams: DataFrame, percent: int) -> DataFrame:
    """The sets that are similar to their centre (``near``) or to a possible set
    that is, with the ``d`` n-grams (``delta``) in which they differ from it."""
    s = grams.select("set", "n", "sketch")
    c = grams.select(F.col("set").alias("centre"), F.col("n").alias("nc"), F.col("sketch").alias("sc"))
    between = F.floor(F.least("n", "nc") * 100 / percent)
    limit = most_apart(between + F.col("n"), percent) + most_apart(between + F.col("nc"), percent)
    close = family.join(s, "set").join(c, "centre").where(_least_apart("sketch", "sc", "n", "nc") <= limit)
    close = staged(close.select("set", "centre", "n", "nc"), "close")
    other = grams.select(F.col("set").alias("centre"), F.col("grams").alias("c"))
    delta = F.concat(F.array_except("grams", "c"), F.array_except("c", "grams"))
    apart = close.join(grams.select("set", "grams"), "set").join(other, "centre").select("set", "centre", "n", "nc", delta.alias("delta"))
    apart = apart.withColumn("d", F.size("delta")).where(F.col("d") <= limit)
    return staged(apart.withColumn("near", F.col("d") <= most_apart(F.col("n") + F.col("nc"), percent)), "apart")


def _far_from_centres(groups: DataFrame, apart: DataFrame, known: DataFrame, grams: DataFrame) -> DataFrame:
    """Sets that may be similar to one that is too far from their common centre,
    as a group around the empty set (0), from which they differ in all n-grams."""
    far = groups.join(apart.select("set", "centre", "near"), ["set", "centre"], "left").where("near is null or not near")
    far = far.join(known.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    some = far.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.col("near").isNull()).alias("any"))
    left = far.join(some.where("any and low < high").select("key"), "key").select("set").distinct()
    return grams.join(left, "set").select("set", F.lit(0).cast("long").alias("centre"), "n", F.lit(0).alias("nc"), F.col("grams").alias("delta"), F.col("n").alias("d"))


def _pairs_around_centres(apart: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` that share a centre, aren't connected yet and may be similar.

    Let d be the number of n-grams in which a set differs from the centre. Two
    sets differ in d1 + d2 less twice what these differences share. So similar
    ones share much of them, and must share one of the first few if all are
    sorted by how rare they are in the group."""
    group = apart.join(known.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    split_up = group.groupBy("centre").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("centre")
    n, nc, d = F.col("n"), F.col("nc"), F.col("d")
    # The most that a similar set can differ, and the least d of the farther one
    # of a pair: both can't be near the centre, as they'd be connected.
    most = most_apart(n + F.floor(n * 100 / percent), percent)
    least = most_apart(F.ceil(n * percent / 100) + nc, percent) + 1
    nearer = d - F.greatest(F.lit(1), F.ceil((F.greatest(d, least) + d - most) / 2)) + 1
    group = staged(group.join(split_up, "centre").withColumns({"far": F.least(d, most + 1), "near": nearer}), "split-groups")
    each = group.select("centre", "set", "component", F.explode("delta").alias("gram"))
    count = each.groupBy("centre", "gram").agg(F.count(F.lit(1)).alias("count"), (F.min("component") < F.max("component")).alias("open")).where("count > 1")
    # The n-grams of one set alone come first in its order; only their number counts.
    each = each.drop("component").join(count, ["centre", "gram"]).groupBy("centre", "set").agg(F.sort_array(F.collect_list(F.struct("count", "gram", "open"))).alias("grams"))
    each = group.drop("delta").join(each, ["centre", "set"]).withColumn("alone", F.col("d") - F.size("grams"))
    each = each.select("centre", "set", "component", "n", "d", "far", "near", "alone", F.posexplode("grams").alias("at", "g")).where("g.open")
    each = each.withColumns({"gram": F.col("g.gram"), "at": F.col("at") + F.col("alone")}).drop("g", "alone")
    each = staged(each.where("at < far or at < near"), "differences")
    x, y = each.where("at < far").alias("x"), each.where("at < near").alias("y")
    c = lambda name: F.col(name)
    shared = (c("x.d") + c("y.d") - most_apart(c("x.n") + c("y.n"), percent)) / 2
    fits = F.least(c("x.d") - c("x.at"), c("y.d") - c("y.at")) >= shared
    order = (c("x.d") > c("y.d")) | (c("x.d") == c("y.d")) & (c("x.set") > c("y.set"))
    on = (c("x.centre") == c("y.centre")) & (c("x.gram") == c("y.gram")) & (c("x.component") != c("y.component")) & order & fits
    return x.join(y, on).select(c("x.set").alias("a"), c("y.set").alias("b")).distinct()


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by similar texts.

    Words lie between ASCII white space, A-Z folded. Two documents are linked if
    their sets of ``size``-word n-grams have a Jaccard similarity of ``percent``
    or more; a shorter text is one n-gram. Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest doc_id that links lead to, for every row.
    Null and empty texts have no n-grams and are linked with nothing. Repeated
    rows are returned each. Only ``doc_id`` and ``text`` are read.
    """
    bounds = size_bands(percent)

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, object]:
        hashes, first = ngram_sets(texts, size)
        n = np.diff(first)
        return {"n": n.astype(np.int32), "band": (np.searchsorted(bounds, n, "right") - 1).astype(np.int32), "set": set_hashes(hashes, first).view(np.int64)}

    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    sets = map_texts(docs, run, "n int, band int, set long", keep=["doc_id", "row"])
    # A set without n-grams gets a hash of its own, so that it meets no other.
    sets = staged(sets.withColumn("set", F.when(F.col("n") > 0, F.col("set")).otherwise(F.col("row"))), "sets")
    found = components(_links(docs, sets, size, percent)).withColumnRenamed("node", "set")
    ids = sets.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("id")).join(found, "set", "left").withColumn("component", F.coalesce("component", "set"))
    first = ids.groupBy("component").agg(F.min("id").alias("component_id"))
    group = staged(ids.join(first, "component").select("set", "component_id"), "groups")
    return sets.join(group, "set", "left").select("doc_id", F.col("n").cast("long").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word n-grams are 90% alike."""
    return similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"), size=3, percent=90)
