"""Token ids of whole text columns, a word at a time.

The tokenizer splits texts at white space before anything else, so a text's
ids are those of its words in order. Each different word is encoded once and
its ids are then copied with array operations.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from quarry.llm.words import byte_table, split

#: Encodes different words (UTF-8) to a list of id arrays, None if unknown.
Lookup = Callable[[list[bytes]], list[np.ndarray | None]]

#: Only words of these bytes have the same ids in any case. Special tokens are
#: written with others, and a letter can depend on a combining mark behind it.
_PLAIN = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789.,;:!?'\"()-"
FOLDABLE = byte_table(_PLAIN)

#: Places for recent words. With few, rare words push out common ones, which are
#: then merged again.
_SLOTS = 1 << 21
_MOST_IDS = 4_000_000
#: Words merged at once; the tokenizer keeps much more than ids for each.
_AT_ONCE = 5_000


def folds(word: bytes) -> bool:
    """Whether the word has the same ids in any case."""
    return not word.translate(None, _PLAIN)


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text, read where the job starts, so that only that
    machine needs the file. Default: word_bpe_49k.json in $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def merger(source: str) -> Merger:
    """The worker's tokenizer; it is parsed once per process. Spark runs a worker
    for each core, so the tokenizer starts no threads."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Merger(source)


class Merger:
    """Exact byte-pair merges of single words."""

    def __init__(self, source: str) -> None:
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, words: list[bytes]) -> list[np.ndarray]:
        out: list[np.ndarray] = []
        for i in range(0, len(words), _AT_ONCE):
            made = self.tokenizer.encode_batch_fast([w.decode() for w in words[i : i + _AT_ONCE]], add_special_tokens=False)
            out += [np.array(x.ids, np.uint32) for x in made]
        return out


class Encoder:
    """Ids of texts. Words are looked up with ``known`` first, the others are
    merged; recent results are kept in tables of bounded size."""

    def __init__(self, merge: Merger, known: Lookup | None = None) -> None:
        self.merge, self.known = merge, known
        self.clear()

    def clear(self) -> None:
        self.key, self.value = np.zeros(_SLOTS, np.uint64), np.full(_SLOTS, -1)
        self.ids, self.start, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _add(self, words: list[bytes]) -> np.ndarray:
        found = self.known(words) if self.known else [None] * len(words)
        rest = [i for i, x in enumerate(found) if x is None]
        for i, ids in zip(rest, self.merge([words[i] for i in rest]), strict=True):
            found[i] = ids
        length = np.array([len(x) for x in found], np.int64)
        start = len(self.ids) + np.cumsum(length) - length
        entry = np.arange(len(self.start), len(self.start) + len(words))
        self.ids = np.concatenate([self.ids, *found])
        self.start, self.length = np.append(self.start, start), np.append(self.length, length)
        return entry

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, and where each text's begin. A null text has none."""
        if len(self.ids) > _MOST_IDS:
            self.clear()
        words = split(texts, fold=True, foldable=FOLDABLE)
        slot = words.hashes & np.uint64(_SLOTS - 1)
        entry = np.where(self.key[slot] == words.hashes, self.value[slot], -1)
        new = np.flatnonzero(entry < 0)
        if len(new):
            hashes, first, back = np.unique(words.hashes[new], return_index=True, return_inverse=True)
            data, at = words.data.tobytes(), new[first]
            made = self._add([data[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)])
            entry[new] = made[back]
            slot = hashes & np.uint64(_SLOTS - 1)
            self.key[slot], self.value[slot] = hashes, made
        ids, ends = ragged(self.ids, self.start[entry], self.length[entry])
        return ids, np.append(0, ends)[words.first]


def ragged(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``values[start[i] : start[i] + length[i]]``; also the ends."""
    ends = np.cumsum(length)
    at = np.repeat(start - (ends - length), length)
    at += np.arange(len(at))
    return values[at], ends
