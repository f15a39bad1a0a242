"""License scans: find license texts by votes on alignment diagonals.

Every run of four words of a document is joined to the places where license
templates have the same run. Matches of one copy of a license share the
difference between both positions, the diagonal. Votes are summed by diagonal,
neighbouring diagonals (a few words added or left out) are merged, and a merged
span counts if its matched words cover enough of the template and the document
has, there, the words that tell the license from its siblings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.mapping import LETTERS, map_texts
from quarry.llm.staging import staged
from quarry.llm.words import Words, split, windows

#: Phrases that name a license wherever they stand, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Words that tell licenses apart, each with its spellings. Those of a template
#: must stand in the document too.
MARKS = {
    "mit": ["mit"],
    "apache": ["apache"],
    "gnu": ["gnu"],
    "mozilla": ["mozilla"],
    "creative commons": ["creative commons", "cc"],
    "version 2": ["version 2", "license 2", "v2", "v 2"],
    "version 3": ["version 3", "license 3", "v3", "v 3"],
    "noncommercial": ["noncommercial", "non commercial", "nc"],
    "sharealike": ["sharealike", "share alike", "sa"],
    "noderivatives": ["noderivatives", "noderivs", "no derivatives", "no derivs", "nd"],
    "lesser": ["lesser general"],
    "library": ["library general"],
    "affero": ["affero general"],
    "conditions": ["subject to"],
    "deal with": ["deal with"],
}

#: Marks that make another license of the same family; a family is all labels
#: that contain its name. A license without such a mark is not found beside it.
SIBLING_MARKS = {
    "cc-by": ["noncommercial", "sharealike", "noderivatives"],
    "gpl": ["lesser", "library", "affero"],
    "mit": ["conditions", "deal with"],
}

_CREATIVE_COMMONS = {
    "cc-by": ("BY", "Attribution"),
    "cc-by-sa": ("BY-SA", "Attribution-ShareAlike"),
    "cc-by-nd": ("BY-ND", "Attribution-NoDerivatives"),
    "cc-by-nc": ("BY-NC", "Attribution-NonCommercial"),
    "cc-by-nc-sa": ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "cc-by-nc-nd": ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
_GNU = {
    "gpl-2": ("General", "2"),
    "gpl-3": ("General", "3"),
    "lgpl-2": ("Library General", "2"),
    "lgpl-2.1": ("Lesser General", "2.1"),
    "lgpl-3": ("Lesser General", "3"),
    "agpl-3": ("Affero General", "3"),
}
_GNU_TEXTS = {
    "gpl-2": ("General", "2, June 1991"),
    "gpl-3": ("General", "3, 29 June 2007"),
    "lgpl-2": ("Library General", "2, June 1991"),
    "lgpl-2.1": ("Lesser General", "2.1, February 1999"),
    "lgpl-3": ("Lesser General", "3, 29 June 2007"),
    "agpl-3": ("Affero General", "3, 19 November 2007"),
}
_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal {} the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so{}"

#: Public license notices and opening paragraphs, with their labels. The opening
#: of the BSD licenses also opens licenses made from them.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", _GRANT.format("in", ", subject to the following conditions:")),
    ("mit-0", _GRANT.format("in", ".")),
    ("ncsa", _GRANT.format("with", ", subject to the following conditions:")),
    ("apache-2", "Licensed under the Apache License, Version 2.0."),
    ("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    *((label, f"Licensed under CC {short} 4.0.") for label, (short, _) in _CREATIVE_COMMONS.items()),
    *((label, f"This work is licensed under a Creative Commons {name} 4.0 International License.") for label, (_, name) in _CREATIVE_COMMONS.items()),
    *((label, f"This work is licensed under the GNU {name} Public License, version {version}.") for label, (name, version) in _GNU.items()),
    *((label, f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.") for label, (name, version) in _GNU.items()),
    *((label, f"GNU {name} Public License Version {version} Copyright (C) Free Software Foundation, Inc.") for label, (name, version) in _GNU_TEXTS.items()),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl-2", "Mozilla Public License Version 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain."),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("cc0", "This work is marked with CC0 1.0 Universal."),
]

_GRAM = 4
_SLACK = 3
_COVER = 0.6


def _words(texts: pa.Array) -> Words:
    return split(texts, ~LETTERS, fold=True)


def _phrase_places(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Index of the first word wherever the phrase's words stand in one row."""
    hit = np.flatnonzero(words.hashes == phrase[0])
    hit = hit[words.first[np.searchsorted(words.first, hit, "right")] - hit >= len(phrase)]
    for j in range(1, len(phrase)):
        hit = hit[words.hashes[hit + j] == phrase[j]]
    return hit


_MARK_HASHES = [(1 << i, _words(pa.array([x])).hashes) for i, spellings in enumerate(MARKS.values()) for x in spellings]


def word_marks(words: Words) -> np.ndarray:
    """For each word, a bit for every one of ``MARKS`` that starts there."""
    marks = np.zeros(len(words.hashes), np.int64)
    for bit, phrase in _MARK_HASHES:
        marks[_phrase_places(words, phrase)] |= bit
    return marks


def sibling_marks(label: str, templates: list[tuple[str, str]]) -> int:
    """Bits of the marks that a license's siblings have and none of its own
    templates has."""
    names = list(MARKS)
    others = {x for family, marks in SIBLING_MARKS.items() if family in label for x in marks}
    own = word_marks(_words(pa.array([text for x, text in templates if x == label], pa.string())))
    return sum(1 << names.index(x) for x in others) & ~int(np.bitwise_or.reduce(own))


def template_grams(spark: SparkSession, templates: list[tuple[str, str]]) -> tuple[DataFrame, np.ndarray]:
    """A row for each run of four template words (hash, template, label, its
    position, the template's length, the marks it needs and those of its
    siblings), and the hashes alone."""
    words = _words(pa.array([text for _, text in templates]))
    grams, at = windows(words, _GRAM)
    rows = words.rows[at]
    marks = word_marks(words)
    needs = [int(np.bitwise_or.reduce(marks[a:b])) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    bars = [sibling_marks(label, templates) for label, _ in templates]
    data = [(int(g), int(r), templates[r][0], int(p), int(n), needs[r], bars[r]) for g, r, p, n in zip(grams.view(np.int64), rows, at - words.first[rows], words.counts[rows], strict=True)]
    return spark.createDataFrame(data, "gram long, template int, label string, position int, size int, needs long, bars long"), grams


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row for each document: its words (letters and digits, A-Z folded),
    the places of exact phrases and their labels, the labels of both methods,
    and ``score``, the largest share of a template that was found (1 for an exact
    phrase). ``labels`` holds all of ``base_labels``, also where a phrase goes on
    as the name of a sibling license ("CC BY-NC" in "CC BY-NC-SA"), which is
    then a label beside it.

    Null and empty texts have no words, no labels and score 0. Repeated rows are
    scanned and returned each. Only ``doc_id`` and ``text`` are read.
    """
    grams, hashes = template_grams(docs.sparkSession, templates)
    known = np.zeros(1 << 16, bool)
    known[hashes & np.uint64(0xFFFF)] = True
    names = list(phrases.values())
    exact = [_words(pa.array([p])).hashes for p in phrases]

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, object]:
        words, n = _words(texts), len(texts)
        marks, of = word_marks(words), words.rows

        def marks_at(place: np.ndarray, step: int) -> np.ndarray:
            """Marks of the word ``step`` words on, if it is in the same row."""
            to = np.clip(place + step, 0, len(marks) - 1)
            return np.where((to == place + step) & (of[to] == of[place]), marks[to], 0)

        places, label = [], []
        for i, phrase in enumerate(exact):
            hit = _phrase_places(words, phrase)
            places.append(hit)
            label.append(np.full(len(hit), i))
        place, label = np.concatenate(places), np.concatenate(label)
        row = of[place]
        start = place - words.first[row]
        low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
        np.minimum.at(low, row, start)
        np.maximum.at(high, row, start)
        mask = np.zeros(n, np.int64)
        np.bitwise_or.at(mask, row, 1 << label)
        # A run whose low bits no template run has can't join, so it stays here.
        found, at = windows(words, _GRAM)
        near = known[found & np.uint64(0xFFFF)]
        found, at = found[near], at[near]
        around = np.zeros(len(at), np.int64)
        for step in range(-_SLACK, _GRAM + _SLACK) if len(at) else ():
            around |= marks_at(at, step)
        offsets = np.searchsorted(at, words.first).astype(np.int32)
        lists = lambda values: pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))
        none = high < 0
        return {
            "n_words": words.counts.astype(np.int64),
            "n_base": np.bincount(row, minlength=n),
            "first_word": pa.array(low, mask=none),
            "last_word": pa.array(high, mask=none),
            "mask": mask,
            "grams": lists(found.view(np.int64)),
            "places": lists((at - words.first[of[at]]).astype(np.int64)),
            "marks": lists(around),
        }

    fields = "n_words long, n_base long, first_word long, last_word long, mask long, grams array<long>, places array<long>, marks array<long>"
    read = staged(map_texts(docs, run, fields).withColumn("row", F.monotonically_increasing_id()), "license-grams")

    runs = read.select("row", F.explode(F.arrays_zip("grams", "places", "marks")).alias("g")).select("row", F.col("g.grams").alias("gram"), F.col("g.places").alias("place"), F.col("g.marks").alias("marks"))
    template = ["template", "label", "size", "needs", "bars"]
    votes = runs.join(F.broadcast(grams), "gram").groupBy("row", *template, (F.col("place") - F.col("position")).alias("diagonal")).agg(F.collect_set("position").alias("positions"), F.bit_or("marks").alias("marks"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    new = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(order) > _SLACK).cast("int"), F.lit(0))
    spans = votes.withColumn("new", new).withColumn("span", F.sum("new").over(order))
    spans = spans.groupBy("row", *template, "span").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("p"), F.bit_or("marks").alias("marks"))
    spans = spans.where("marks & needs = needs and marks & bars = 0")
    covered = F.expr(f"aggregate(p, named_struct('end', 0, 'n', 0), (s, x) -> named_struct('end', x + {_GRAM}, 'n', s.n + x + {_GRAM} - greatest(s.end, x)), s -> s.n)")
    good = spans.withColumn("share", covered / F.col("size")).where(F.col("share") >= _COVER)
    good = good.groupBy("row").agg(F.collect_set("label").alias("found"), F.max("share").alias("share"))

    named = lambda mask: F.filter(F.array(*[F.when(F.col(mask).bitwiseAND(1 << i) != 0, F.lit(x)) for i, x in enumerate(names)]), lambda x: x.isNotNull())
    joined = lambda x: F.array_join(F.sort_array(F.array_distinct(x)), ",")
    return read.join(good, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined(named("mask")).alias("base_labels"),
        joined(F.concat(named("mask"), F.coalesce("found", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("mask") != 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark, sf_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))
