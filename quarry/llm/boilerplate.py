"""Line dedup: drop the lines that a site repeats over many of its pages.

A line's frequency is relative to its site: the share of the site's different
pages that contain it. Menus, notices and footers stand out on a small site as
on a large one, while a line that only many sites share once stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged

#: Frequent lines that are broadcast at most (well under 1 MB); more are joined.
_BROADCAST_LINES = 10_000
_SMALL_SITE_PAGES = 3


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _often(pages: Column, total: Column, max_ratio: float, min_pages: int) -> Column:
    return (pages >= min_pages) & (pages > F.lit(max_ratio) * total) | (pages >= _SMALL_SITE_PAGES) & (2 * pages > total)


def frequent_lines(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """``(site, line)`` for lines on more than ``max_ratio`` of a site's
    different pages and on ``min_pages`` at least; on a small site, for lines on
    three pages or more that are over half of its pages.

    Pages with equal texts count once, so exact copies don't make their own lines
    frequent. Pages that differ in anything count each: if near copies of a page
    are more than ``max_ratio`` of a site, the lines they share are frequent.
    Blank lines are left out."""
    pages = docs.where(F.col(text).isNotNull()).select(F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"), F.xxhash64(text).alias("page"), F.split(text, "\n").alias("lines"))
    keys = F.array_distinct(F.transform(F.filter("lines", lambda x: F.trim(x) != ""), _line_key))
    # A row for the page itself (line null) gives the site's total in the same pass.
    each = pages.select("site", "page", F.explode(F.concat(F.array(F.lit(None).cast("long")), keys)).alias("line")).distinct()
    least = min(min_pages, _SMALL_SITE_PAGES)
    counts = staged(each.groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")).where((F.col("pages") >= least) | F.col("line").isNull()), "line-counts")
    totals = counts.where("line is null").select("site", F.col("pages").alias("total"))
    often = _often(F.col("pages"), F.col("total"), max_ratio, min_pages)
    return counts.where("line is not null").join(totals, "site").where(often).select("site", "line")


def drop_frequent_lines(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = 0.05, min_pages: int = 5) -> DataFrame:
    """Remove frequent lines from every text and add ``dropped_lines``.

    A page that has only frequent lines becomes empty. Null texts stay null, a
    null site is a site of its own, and other columns stay as they are; one that
    is named ``dropped_lines`` is replaced. Equal rows stay equal rows.
    """
    found = staged(frequent_lines(docs, site, text, max_ratio, min_pages), "frequent-lines")
    rows = docs.withColumns({"__site": F.coalesce(F.col(site).cast("string"), F.lit("")), "__page": F.xxhash64(text)})
    if found.count() <= _BROADCAST_LINES:
        found = found.groupBy(F.col("site").alias("__site")).agg(F.collect_set("line").alias("__drop"))
        rows = rows.join(F.broadcast(found), "__site", "left")
    else:
        lines = rows.select("__site", "__page", F.explode(F.transform(F.split(text, "\n"), _line_key)).alias("line"))
        hits = lines.join(found, (lines["__site"] == found["site"]) & (lines["line"] == found["line"])).groupBy("__site", "__page").agg(F.collect_set(lines["line"]).alias("__drop"))
        rows = rows.join(hits, ["__site", "__page"], "left")
    lines = F.split(text, "\n")
    cut = F.col("__drop").isNotNull() & F.col(text).isNotNull()
    rows = rows.withColumn("__kept", F.when(cut, F.filter(lines, lambda x: ~F.array_contains("__drop", _line_key(x)))))
    rows = rows.withColumn("dropped_lines", F.when(cut, F.size(lines) - F.size("__kept")).otherwise(0))
    return rows.withColumn(text, F.when(cut, F.array_join("__kept", "\n")).otherwise(F.col(text))).select(*[c for c in docs.columns if c != "dropped_lines"], "dropped_lines")


def document_lines(spark, sf_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_frequent_lines(docs.select("doc_id", "source", "text")).select("doc_id", "text", "dropped_lines")
