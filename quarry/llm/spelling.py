"""Spelling variants: words one edit apart, grouped under the commonest form.

Two words of n and n or n - 1 letters that are one edit apart are found without
comparing all words. The longer one is cut into two chunks; an edit can only
spoil one of them, so the other stands in the other word, at its own place or
shifted by one. One half of the spoilt chunk is intact as well. So one word
gives its chunks, the other the parts it has at these places in either shift,
and words that share such a part are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.mapping import flat_map_texts
from quarry.llm.staging import staged
from quarry.llm.subwords import ragged
from quarry.llm.words import Words, byte_table, lower, runs, text_bytes

_LETTER = byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz\xc3")


def letter_runs(texts: pa.Array) -> Words:
    """Runs of A-Z, a-z and U+00C0 to U+00FF, A-Z folded. In UTF-8 the latter
    are the byte C3 and any byte after it."""
    data, offsets = text_bytes(texts)
    inside = _LETTER[data]
    inside[1:] |= data[:-1] == 0xC3
    return runs(data, offsets, inside, fold=True)


def letter_counts(words: Words) -> np.ndarray:
    """Code points of every word."""
    total = np.append(0, np.cumsum((words.data & 0xC0) != 0x80))
    return total[words.ends] - total[words.starts]


def word_counts(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """``(word, n)`` for the words of all texts that have enough letters and
    occurrences."""

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, object]:
        words = letter_runs(texts)
        _, first, n = np.unique(words.hashes, return_index=True, return_counts=True)
        long = letter_counts(words)[first] >= min_letters
        first, n = first[long], n[long]
        data, ends = ragged(lower(words.data), words.starts[first], words.ends[first] - words.starts[first])
        offsets = np.append(0, ends).astype(np.int32)
        return {"word": pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(data)), "n": n.astype(np.int64)}

    found = flat_map_texts(docs, run, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _parts(word: Column, letters: Column) -> Column:
    """What two words have in common if the longer one has ``letters`` letters
    and the edit is in its first, second, third or last quarter: the start and
    the end of the word up to that quarter."""
    half = F.floor(letters / 2).cast("int")
    first, third = F.floor(half / 2).cast("int"), half + F.floor((letters - half) / 2).cast("int")
    none = F.lit(0)
    ends = [(none, letters - first), (first, letters - half), (half, letters - third), (third, none)]
    return F.array(*[F.xxhash64(letters, F.lit(i), F.left(word, a), F.right(word, b)) for i, (a, b) in enumerate(ends)])


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``(a, na, b, nb)`` of the given ``(word, n)`` that differ by exactly
    one inserted, deleted or replaced code point, each pair once. Words have
    four letters at least. A word gives up to eight parts, so the tables of parts
    are many times the size of the words' files and are joined by a shuffle."""
    size = F.length("word")
    longer = words.select(F.col("word").alias("a"), F.col("n").alias("na"), F.explode(_parts(F.col("word"), size)).alias("part"))
    both = F.concat(_parts(F.col("word"), size), _parts(F.col("word"), size + 1))
    other = words.select(F.col("word").alias("b"), F.col("n").alias("nb"), F.explode(both).alias("part"))
    once = (F.length("a") > F.length("b")) | (F.col("a") > F.col("b"))
    near = F.levenshtein("a", "b", 1) == 1
    return longer.join(other.hint("merge"), "part").where(once & near).select("a", "na", "b", "nb").distinct()


def spelling_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """The words of all texts with the form they are a variant of.

    Words are runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) with A-Z
    folded, of at least ``min_letters`` code points (four or more) and
    ``min_count`` occurrences. ``form`` is the near word with the most
    occurrences, ties to the smallest in code-point order, if it has twice as
    many as the word itself; ``root`` is where forms lead in the end. Returns
    word, n, form, form_n, root and ``n_near``, the number of near words. Null
    and empty texts have no words; repeated rows count each. Only ``text`` is
    read.
    """
    if min_letters < 4:
        raise ValueError("words need four letters to be compared by quarters")
    words = staged(word_counts(docs, min_letters, min_count), "words")
    pairs = staged(near_words(words), "near-words")
    either = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("nb").alias("na"), F.col("a").alias("b"), F.col("na").alias("nb")))
    most = F.min(F.struct((-F.col("nb")).alias("less"), F.col("b").alias("form")))
    best = either.groupBy(F.col("a").alias("word"), F.col("na").alias("n")).agg(F.count(F.lit(1)).alias("n_near"), most.alias("best"))
    common = -F.col("best.less") >= 2 * F.col("n")
    best = staged(best.select("word", "n_near", F.when(common, F.col("best.form")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(best.where("form is not null").select("word", F.col("form").alias("root")))
    joined = words.join(best, "word", "left").join(roots, "word", "left")
    return joined.select("word", "n", "form", "form_n", F.coalesce("root", "word").alias("root"), F.coalesce("n_near", F.lit(0)).alias("n_near"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to their end. Each round doubles the steps taken; a form has
    twice the occurrences of its variants, so the rounds are few."""
    while True:
        far = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        forms = staged(forms.join(far, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if forms.where("moved").isEmpty():
            return forms.drop("moved")
        forms = forms.drop("moved")
