"""Spelling variants: every word of a corpus with the words one edit away from it.

Comparing all words with each other would grow with the square of the vocabulary. Instead every
word's possible edits are generated and probed against Bloom filters of the vocabulary, one filter
for each word length, which every task holds. Only edits that a filter claims to know leave the
task; an exact join with the vocabulary then drops the filters' false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.llm.url_rules import LOWER, UPPER
from triageflow.session import cut_lineage

#: Letters after A-Z are lower-cased, all of them in Latin-1.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], dtype=np.uint8)
WORD = "[a-zÀ-ÿ]+"
#: Words of this length and longer ones share a filter.
LONGEST_SHARD = 64
#: Filter blocks have 64 bits. Each word gets a quarter of one, unless that exceeds all filters' total of 32 MB.
BLOCKS_PER_WORD, MOST_BLOCKS = 0.25, 1 << 22
_RANDOM = np.random.default_rng(17).integers(1, 1 << 63, 258, dtype=np.uint64) | np.uint64(1)
_LETTERS, _STEP, _MIX = _RANDOM[:256], _RANDOM[256], _RANDOM[257]


def by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of words of equal length, and their letters as the rows of a matrix."""
    raw = [w.encode("latin-1") for w in words]
    lengths = np.array([len(w) for w in raw], dtype=np.int64)
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join([raw[i] for i in at]), dtype=np.uint8).reshape(len(at), length)


def _powers(length: int) -> np.ndarray:
    powers = np.full(length + 1, _STEP, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def _terms(letters: np.ndarray) -> np.ndarray:
    """What each letter adds to its word's hash: a value of its own times a power of its place."""
    return _LETTERS[letters] * _powers(letters.shape[1])[:-1]


@dataclass(frozen=True)
class WordFilter:
    """Bloom filters in one array: the shard of length n starts at ``first[n]``."""

    first: np.ndarray
    blocks: np.ndarray

    def places(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block and the bits in it of each hash."""
        shard = min(length, LONGEST_SHARD)
        mixed = (hashes ^ (hashes >> np.uint64(32))) * _MIX
        size = np.uint64(self.first[shard + 1] - self.first[shard])
        bits = np.zeros(mixed.shape, dtype=np.uint64)
        for shift in (2, 8, 14, 20):
            bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
        return ((mixed >> np.uint64(32)) * size >> np.uint64(32)).astype(np.int64) + self.first[shard], bits

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        if length < 0 or self.first[min(length, LONGEST_SHARD)] == self.first[min(length, LONGEST_SHARD) + 1]:
            return np.zeros(hashes.shape, dtype=bool)
        place, bits = self.places(length, hashes)
        return self.blocks[place] & bits == bits


def word_filter(words: DataFrame) -> WordFilter:
    """Filters of all values of ``word``. Their size is bounded, whatever the vocabulary."""
    counts = words.groupBy(F.least(F.length("word"), F.lit(LONGEST_SHARD)).alias("shard")).count().collect()
    sizes = np.zeros(LONGEST_SHARD + 2, dtype=np.int64)
    share = min(BLOCKS_PER_WORD, MOST_BLOCKS / max(1, sum(r["count"] for r in counts)))
    for r in counts:
        sizes[r["shard"] + 1] = math.ceil(r["count"] * share)
    empty = WordFilter(np.cumsum(sizes), np.zeros(0, dtype=np.uint64))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = np.zeros(int(sizes.sum()), dtype=np.uint64)
        for batch in batches:
            for _, letters in by_length(batch.column(0).to_pylist()):
                place, bits = empty.places(letters.shape[1], _terms(letters).sum(axis=1, dtype=np.uint64))
                np.bitwise_or.at(blocks, place, bits)
        used = np.flatnonzero(blocks)
        for i in range(0, len(used), 1 << 16):
            part = used[i:i + (1 << 16)]
            yield pa.RecordBatch.from_pydict({"place": pa.array(part), "bits": pa.array(blocks[part].view(np.int64))})

    filled = words.select("word").mapInArrow(fill, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    blocks = np.zeros(int(sizes.sum()), dtype=np.uint64)
    blocks[filled["place"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return WordFilter(empty.first, blocks)


def known_edits(letters: np.ndarray, words: WordFilter, cells: int = 1 << 20) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Rows of ``letters`` and edits of them that the filter may hold.

    An edit deletes a letter or replaces it by one later in the alphabet, so two words that are
    one edit apart meet from one side only, and once.
    """
    n, length = letters.shape
    powers, terms = _powers(length), _terms(letters)
    total = terms.sum(axis=1, dtype=np.uint64)
    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
    shorter = before + (total[:, None] - before - terms) * np.uint64(pow(int(_STEP), -1, 1 << 64))
    new = np.ones(letters.shape, dtype=bool)
    new[:, 1:] = letters[:, 1:] != letters[:, :-1]
    row, at = np.nonzero(new & words.may_hold(length - 1, shorter))
    yield row, [(letters[r, :i].tobytes() + letters[r, i + 1:].tobytes()).decode("latin-1") for r, i in zip(row, at, strict=True)]
    columns = max(1, cells // (n * len(ALPHABET)))
    for first in range(0, length, columns):
        own = slice(first, min(length, first + columns))
        row, at, letter = np.nonzero(letters[:, own, None] < ALPHABET)
        at += first
        other = ALPHABET[letter]
        held = words.may_hold(length, total[row] + _LETTERS[other] * powers[at] - terms[row, at])
        row, at, other = row[held], at[held], other[held]
        yield row, [(letters[r, :i].tobytes() + bytes((c,)) + letters[r, i + 1:].tobytes()).decode("latin-1")
                    for r, i, c in zip(row, at, other.tolist(), strict=True)]


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 6, least: int = 5) -> DataFrame:
    """``word`` and ``n``, its occurrences, of all words with ``shortest`` letters and ``least`` occurrences or more.

    Words are runs of Latin letters, A-Z lower-cased. A null or empty text has none.
    """
    words = F.regexp_extract_all(F.translate(F.col(text_col), UPPER, LOWER), F.lit(WORD), F.lit(0))
    return docs.select(F.explode(words).alias("word")).where(F.length("word") >= shortest).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """One row per row of ``words`` (``word``, once each, and ``n``): also ``form``, ``root``, ``n_near`` and ``form_n``.

    Two words are near if one inserted, deleted or replaced letter makes one of the other;
    ``n_near`` counts them. A word's ``form`` is its near word with the most occurrences (of equal ones the
    first in code-point order), if it has at least ``ratio`` times the word's own; else null, as
    is ``form_n``, the form's occurrences. ``root`` is where following the forms ends.
    """
    words = cut_lineage(words.select("word", "n"))
    probes = words.sparkSession.sparkContext.broadcast(word_filter(words))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_pylist()
            for at, letters in by_length(own):
                rows = max(1, (1 << 20) // (letters.shape[1] * len(ALPHABET)))
                for first in range(0, len(at), rows):
                    for row, edits in known_edits(letters[first:first + rows], probes.value):
                        source = pa.array(at[first:first + rows][row])
                        yield pa.RecordBatch.from_arrays([pa.array(edits, pa.string()), batch.column(0).take(source), batch.column(1).take(source)], ["near", "word", "n"])

    edits = words.mapInArrow(probe, "near string, word string, n long")
    pairs = edits.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    side = lambda word, n, near, near_n: F.struct(F.col(word).alias("word"), F.col(n).alias("n"), F.col(near).alias("near"), F.col(near_n).alias("near_n"))
    each = pairs.select(F.explode(F.array(side("word", "n", "near", "near_n"), side("near", "near_n", "word", "n"))).alias("p")).select("p.*")
    best = F.min(F.when(F.col("near_n") >= ratio * F.col("n"), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))))
    near = cut_lineage(each.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
                       .select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n")))

    # A form has several times the occurrences of its word, so chains are short; each step doubles what is followed.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = near.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1.0, math.log(most, ratio))))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = cut_lineage(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")))
    return (words.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
