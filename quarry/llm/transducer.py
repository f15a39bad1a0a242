"""BPE encoding and decoding with a minimal acyclic transducer as lexicon.

The corpus's frequent words are compiled into an automaton that shares common
prefixes and suffixes. Its edges carry numbers whose sum along a word is the
word's place in a table of token ids. The automaton is a few flat arrays in one
file that each Python worker maps into memory. Words outside it are merged
exactly, by the tokenizer's own merge rules.
"""

from __future__ import annotations

import functools
import hashlib
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.mapping import map_texts
from quarry.llm.subwords import FOLDABLE, Encoder, Merger, folds, merger, ragged, tokenizer_json
from quarry.llm.words import slices, split

_LEAST = 8
_BLOCK_IDS = 1 << 17


def frequent_words(docs: DataFrame, most: int = 65_536, text: str = "text") -> list[bytes]:
    """The words (A-Z folded where ids allow it) to compile, most frequent first. Words are counted
    over all texts in slices; one that a slice has under eight times isn't
    counted there. The choice affects speed only, never a result."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches, text):
            words = split(rows.column(0), fold=True, foldable=FOLDABLE)
            hashes = np.sort(words.hashes)
            new = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] + np.uint64(1)))
            count = np.diff(new, append=len(hashes))
            common = hashes[new][count >= _LEAST]
            if not len(common):
                continue
            at = np.minimum(np.searchsorted(common, words.hashes), len(common) - 1)
            last = np.full(len(common), -1)
            hit = common[at] == words.hashes
            last[at[hit]] = np.flatnonzero(hit)
            data = words.data.tobytes()
            made = [w.lower() if folds(w) else w for w in (data[a:b] for a, b in zip(words.starts[last].tolist(), words.ends[last].tolist(), strict=True))]
            yield pa.RecordBatch.from_pydict({"word": pa.array(made, pa.binary()), "n": pa.array(count[count >= _LEAST])})

    counted = docs.select(text).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return [bytes(r["word"]) for r in counted.orderBy(F.desc("n"), "word").limit(most).collect()]


def compile_lexicon(words: list[bytes], ids: list[np.ndarray]) -> bytes:
    """Build the minimal automaton from the words and their token ids.

    Words are added in byte order; once a word leaves a branch, the branch's
    states are final and are merged with equal ones. States are then numbered so
    that an edge's number is how many words come before those behind it."""
    order = sorted(range(len(words)), key=words.__getitem__)
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def close(node: list) -> int:
        key = (node[0], tuple(node[1]))
        if key not in known:
            known[key] = len(states)
            states.append(key)
        return known[key]

    path, before = [[False, []]], b""
    for i in order:
        word, same = words[i], 0
        while same < min(len(word), len(before)) and word[same] == before[same]:
            same += 1
        while len(path) > same + 1:
            done = close(path.pop())
            path[-1][1].append((before[len(path) - 1], done))
        path += [[False, []] for _ in word[same:]]
        path[-1][0], before = True, word
    while len(path) > 1:
        done = close(path.pop())
        path[-1][1].append((before[len(path) - 1], done))
    root = close(path[0])

    behind, keys, targets, adds = [], [], [], []
    for number, (final, edges) in enumerate(states):  # a state comes after those it leads to
        total = int(final)
        for byte, target in edges:
            keys.append(number << 8 | byte)
            targets.append(target)
            adds.append(total)
            total += behind[target]
        behind.append(total)
    length = [len(ids[i]) for i in order]
    parts = [keys, targets, adds, [s[0] for s in states], np.cumsum([0, *length]), np.concatenate([np.zeros(0, np.uint32), *(ids[i] for i in order)])]
    parts = [np.asarray(p, np.uint32) for p in parts]
    return np.concatenate([np.array([root, *map(len, parts)], np.uint32), *parts]).tobytes()


class Lexicon:
    """A compiled lexicon, mapped from a file."""

    def __init__(self, file) -> None:
        data = np.memmap(file, np.uint32, "r")
        self.root, cuts = int(data[0]), 7 + np.cumsum(data[1:7].astype(np.int64))
        self.keys, self.targets, self.adds, self.final, self.first, self.ids = np.split(data[: cuts[-1]], np.append(7, cuts[:-1]))[1:]

    def __call__(self, words: list[bytes]) -> list[np.ndarray | None]:
        """Token ids of each word, or None; all words take a step at a time."""
        out: list[np.ndarray | None] = [None] * len(words)
        if not len(self.keys) or not words:
            return out
        data = np.frombuffer(b"".join(words), np.uint8)
        length = np.array([len(w) for w in words])
        start = np.cumsum(length) - length
        alive, state, place = np.arange(len(words)), np.full(len(words), self.root, np.uint32), np.zeros(len(words), np.int64)
        fold, step = np.array([folds(w) for w in words]), 0
        while len(alive):
            over = length[alive] == step
            for i, p in zip(alive[over & (self.final[state] > 0)], place[over & (self.final[state] > 0)], strict=True):
                out[i] = self.ids[self.first[p] : self.first[p + 1]]
            alive, state, place = alive[~over], state[~over], place[~over]
            byte = data[start[alive] + step]
            key = state << np.uint32(8) | np.where(fold[alive] & (byte >= 65) & (byte <= 90), byte + 32, byte).astype(np.uint32)
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            on = self.keys[edge] == key
            alive, place, state = alive[on], place[on] + self.adds[edge[on]], self.targets[edge[on]]
            step += 1
        return out


@functools.lru_cache(maxsize=1)
def _encoder(source: str, lexicon: bytes) -> Encoder:
    """The worker's encoder. The lexicon's file has no name and ends with it."""
    file = tempfile.TemporaryFile()
    file.write(lexicon)
    file.flush()
    return Encoder(merger(source), Lexicon(file))


@functools.lru_cache(maxsize=1)
def _token_table(source: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """UTF-8 of every token and a space, with starts and lengths by id."""
    tokenizer = merger(source).tokenizer
    tokens = [f"{tokenizer.id_to_token(i) or ''} ".encode() for i in range(max(tokenizer.get_vocab().values()) + 1)]
    length = np.array([len(t) for t in tokens])
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length


def decode(source: str, ids: np.ndarray, first: np.ndarray) -> Iterator[bytes]:
    """The decoded text of each row, special tokens included. This tokenizer has
    no decoder of its own, so tokens are joined by single spaces."""
    table, start, length = _token_table(source)
    row = 0
    while row < len(first) - 1:
        stop = max(row + 1, int(np.searchsorted(first, first[row] + _BLOCK_IDS, "right")) - 1)
        own = ids[first[row] : first[stop]]
        data, ends = ragged(table, start[own], length[own])
        at = np.append(0, ends)[first[row : stop + 1] - first[row]]
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield data[a : max(a, b - 1)].tobytes()
        row = stop


def build_lexicon(docs: DataFrame, source: str, most: int = 65_536) -> bytes:
    """Compile the corpus's frequent words."""
    words = frequent_words(docs, most)
    return compile_lexicon(words, Merger(source)(words))


def encode_documents(docs: DataFrame, source: str, lexicon: bytes, keep: tuple[str, ...] = ("doc_id",), with_ids: bool = True) -> DataFrame:
    """Add ``n_tokens``, SHA-256 digests of the ids and of the decoded text, and
    with ``with_ids`` the ids themselves (``ids array<int>``).

    A null or empty text, or one of white space, has no tokens. Special tokens
    in a text are encoded as such. Repeated rows are encoded each. ``keep``
    names the columns to pass through; one with a result's name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((source, lexicon))

    def run(rows: pa.RecordBatch, texts: pa.Array) -> dict[str, object]:
        ids, first = _encoder(*shared.value).encode(texts)
        raw = ids.astype("<u4")
        out = {
            "n_tokens": np.diff(first).astype(np.int64),
            "ids_sha256": [hashlib.sha256(raw[a:b]).hexdigest() for a, b in zip(first[:-1], first[1:], strict=True)],
            "decoded_sha256": [hashlib.sha256(t).hexdigest() for t in decode(shared.value[0], ids, first)],
        }
        return out | ({"ids": pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids.astype(np.int32)))} if with_ids else {})

    return map_texts(docs, run, "n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids, keep, size=2 << 20)


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    docs, source = spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_json()
    return encode_documents(docs, source, build_lexicon(docs, source), with_ids=False)
