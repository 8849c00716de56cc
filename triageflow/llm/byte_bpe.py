"""Byte-level BPE encoding and decoding with a two-tier lookup.

A text is split into pre-tokens. A pre-token that is a vocabulary entry as a whole is resolved by
one minimal perfect hash lookup; any other is merged byte by byte, lowest rank first, with a heap
over a linked list of pieces. Results of recent words are remembered in each worker, up to a
fixed number of entries.
"""

from __future__ import annotations

import base64
import re
import sys
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_WORD_BORDER = re.compile(r"(?<=\S) ")
_MASK = (1 << 64) - 1


class PerfectHash:
    """A minimal perfect hash from byte strings to their ranks: one slot per entry.

    Entries are hashed into buckets; each bucket stores the displacement that sends its entries to
    free slots, or, for a single entry, its slot.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.size = n = len(ranks)
        self.slots: list[bytes | None] = [None] * n
        self.ranks = [0] * n
        self.moves = [0] * n
        buckets: dict[int, list[tuple[int, bytes]]] = {}
        for key in ranks:
            h = xxhash.xxh3_64_intdigest(key)
            buckets.setdefault(h % n, []).append((h, key))
        free = None
        for bucket, entries in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
            if len(entries) > 1:
                move, places = 0, []
                while not places:
                    move += 1
                    places = [self._place(h, move) for h, _ in entries]
                    if len(set(places)) < len(places) or any(self.slots[p] is not None for p in places):
                        places = []
            else:
                free = free or (i for i, s in enumerate(list(self.slots)) if s is None)
                places = [next(free)]
                move = -1 - places[0]
            self.moves[bucket] = move
            for place, (_, key) in zip(places, entries, strict=True):
                self.slots[place], self.ranks[place] = key, ranks[key]

    def _place(self, h: int, move: int) -> int:
        return (((h ^ move * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 & _MASK) >> 24) % self.size

    def get(self, key: bytes) -> int | None:
        h = xxhash.xxh3_64_intdigest(key)
        move = self.moves[h % self.size]
        place = -1 - move if move < 0 else self._place(h, move)
        return self.ranks[place] if self.slots[place] == key else None


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Merge a word's bytes by rank; of equal ranks the leftmost pair goes first.

    Pieces form a linked list by their starts. A heap entry holds a pair's rank, start and end in
    one integer; it is stale if a piece between these has changed since.
    """
    n, rank_of = len(word), ranks.get
    bits = (n + 1).bit_length()
    low, up = (1 << bits) - 1, 2 * bits
    after, before = list(range(1, n + 2)), list(range(-1, n))
    heap = []
    for i in range(n - 1):
        r = rank_of(word[i:i + 2])
        if r is not None:
            heap.append(r << up | i << bits | i + 2)
    heapify(heap)
    while heap:
        top = heappop(heap)
        i, end = top >> bits & low, top & low
        mid = after[i]
        if not i < mid < end or after[mid] != end:
            continue
        after[i], before[end], after[mid] = end, i, 0
        if end < n:
            far = after[end]
            r = rank_of(word[i:far])
            if r is not None:
                heappush(heap, r << up | i << bits | far)
        if i:
            start = before[i]
            r = rank_of(word[start:end])
            if r is not None:
                heappush(heap, r << up | start << bits | end)
    out, i = [], 0
    while i < n:
        out.append(ranks[word[i:after[i]]])
        i = after[i]
    return out


class RecentWords(dict):
    """Remembers what ``make`` returned for recent keys: two generations of ``limit`` short keys."""

    def __init__(self, make, limit: int = 120_000, longest: int = 64):
        super().__init__()
        self.make, self.limit, self.longest, self.old = make, limit, longest, {}

    def __missing__(self, key: str) -> bytes:
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
            if len(key) > self.longest:
                return value
        if len(self) >= self.limit:
            self.old = dict(self)
            self.clear()
        self[key] = value
        return value


class Encoder:
    """Encodes texts by a rank table and a split pattern, and decodes ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self.ranks, self.words, self.split = ranks, PerfectHash(ranks), regex.compile(pattern)
        self.tokens = {i: token for token, i in ranks.items()}
        self.marks = RecentWords(self._word_ids, limit=20_000)
        self.first = RecentWords(self._encode, limit=20_000)
        self.later = RecentWords(self._encode_later, limit=200_000)

    def _word_ids(self, word: str) -> bytes:
        raw = word.encode()
        rank = self.words.get(raw)
        return rank.to_bytes(4, sys.byteorder) if rank is not None else array("i", merge_bytes(raw, self.ranks)).tobytes()

    def _encode(self, text: str) -> bytes:
        return b"".join([self.later[t[1:]] if t[0] == " " and len(t) > 1 else self.marks[t] for t in self.split.findall(text)])

    def _encode_later(self, word: str) -> bytes:
        """Ids of a word and the space before it. Letters are one pre-token, which needs no pattern."""
        spaced = " " + word
        if word.isalpha():
            return self._word_ids(spaced)
        found = self.split.findall(spaced)
        return self._word_ids(spaced) if len(found) == 1 else self._encode(spaced)

    def encode(self, text: str) -> bytes:
        """Ids as 32-bit integers.

        No pre-token reaches across a space that follows a visible character, so the text is cut
        there and each piece, with its leading space, is looked up on its own.
        """
        pieces = _WORD_BORDER.split(text) if _SPACE_AFTER_SPACE.search(text) else text.split(" ")
        return self.first[pieces[0]] + b"".join(map(self.later.__getitem__, pieces[1:]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


_encoders: dict[tuple, Encoder] = {}


class BpeTokenizer:
    """Encoding and decoding by one vocabulary, which is sent to each worker once."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int], pattern: str):
        self._vocabulary = spark.sparkContext.broadcast((ranks, pattern))

    def encode(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", batch_ids: int = 1 << 20) -> DataFrame:
        """``doc_id`` and ``ids``, the token ids of each text, without special tokens.

        A null or empty text has none. Every row is encoded, repeated ones too. Results leave a
        worker in batches of about ``batch_ids`` ids.
        """
        encoder = self._encoder_of()

        def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = encoder()
            for batch in batches:
                ids, ends, first = bytearray(), [0], 0
                for i, text in enumerate(batch.column(1), 1):
                    if text.is_valid:
                        ids += own.encode(text.as_py())
                    ends.append(len(ids) // 4)
                    if ends[-1] >= batch_ids or i == len(batch):
                        lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, dtype=np.int32)))
                        yield pa.RecordBatch.from_arrays([batch.column(0)[first:i], lists], ["doc_id", "ids"])
                        ids, ends, first = bytearray(), [0], i

        return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(encode, "doc_id long, ids array<int>")

    def decode(self, ids: Column) -> Column:
        """The bytes of a list of token ids."""
        encoder = self._encoder_of()

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            own = encoder()
            return pa.array((own.decode(i.values.to_numpy().tolist()) if i.is_valid else b"" for i in lists), pa.binary())

        return decode(ids)

    def _encoder_of(self):
        vocabulary = self._vocabulary

        def own() -> Encoder:
            key = hash(vocabulary.value[1]), len(vocabulary.value[0]), id(vocabulary.value)
            if key not in _encoders:
                _encoders.clear()
                _encoders[key] = Encoder(*vocabulary.value)
            return _encoders[key]

        return own
