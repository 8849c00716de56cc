"""Periodic runs: stretches of a text that repeat the same words over and over.

A run of period q is searched at the scale of q, the power of two next below it. The words are cut
into blocks of that size, and each block is compared with the words that follow it at every distance of the
scale at once: the sums of squared differences come from one convolution, computed exactly
in integers by a number-theoretic transform. A distance whose sum is zero repeats the whole block;
it seeds a run, which is then extended word by word in both directions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.llm.shingle_join import text_blocks

#: A prime with 2^23 as a factor of one less, and a generator of its residues.
PRIME, GENERATOR = np.uint64(998244353), 3
#: A run holds its period this often, and has this many words, or more.
PERIODS, SHORTEST = 4, 6
#: Longer blocks are compared by their first words only; extension does the rest.
LONGEST_BLOCK = 1 << 12
#: Numbers that one transform handles together.
TRANSFORM_SIZE = 1 << 19


def _transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, whose length is a power of two.

    Each step halves the stride and doubles the rows in place, so that results stay in order.
    """
    n, size = rows.shape
    root = pow(GENERATOR, (int(PRIME) - 1) // size, int(PRIME))
    if inverse:
        root = pow(root, -1, int(PRIME))
    powers = np.ones(max(1, size // 2), dtype=np.uint64)
    done = 1
    while done < len(powers):
        powers[done:2 * done] = powers[:done] * np.uint64(pow(root, done, int(PRIME))) % PRIME
        done *= 2
    parts, length = 1, size
    out = rows.reshape(n, size, 1)
    while length > 1:
        half = length // 2
        a, b = out[:, :half], out[:, half:]
        turned = (a + (PRIME - b)) * powers[::parts, None] % PRIME
        out = np.stack(((a + b) % PRIME, turned), axis=2).reshape(n, half, 2 * parts)
        parts, length = 2 * parts, half
    out = out.reshape(n, size)
    return out * np.uint64(pow(size, -1, int(PRIME))) % PRIME if inverse else out


def squared_differences(blocks: np.ndarray, follow: np.ndarray) -> np.ndarray:
    """Sums of squared differences, modulo ``PRIME``, of each block and its followers at every offset.

    ``follow`` has twice the columns of ``blocks``; offsets run from 0 to the block's length, exclusive.
    """
    size = blocks.shape[1]
    turned = np.zeros_like(follow)
    turned[:, 0], turned[:, :size:-1] = blocks[:, 0], blocks[:, 1:]
    product = _transform(_transform(turned) * _transform(follow) % PRIME, inverse=True)[:, :size]
    sums = np.concatenate((np.zeros((len(follow), 1), dtype=np.uint64), np.cumsum(follow * follow % PRIME, axis=1, dtype=np.uint64)), axis=1)
    squares = (blocks * blocks % PRIME).sum(axis=1, keepdims=True) + sums[:, size:2 * size] - sums[:, :size]
    return (squares + 2 * (PRIME - product)) % PRIME


def _next_distance(words: np.ndarray) -> np.ndarray:
    """How far ahead each word comes again; the text's length if never."""
    order = np.argsort(words, kind="stable")
    ahead = np.full(len(words), len(words), dtype=np.int64)
    same = words[order[1:]] == words[order[:-1]]
    ahead[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return ahead


def _equal_stretch(words: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The longest stretch around ``at`` whose words equal those ``distance`` after them."""
    step, lo = 64, at
    while lo > 0:
        first = max(0, lo - step)
        differ = np.flatnonzero(words[first:lo] != words[first + distance:lo + distance])
        if len(differ):
            lo = first + int(differ[-1]) + 1
            break
        lo, step = first, 2 * step
    step, hi, end = 64, at, len(words) - distance
    while hi < end:
        last = min(end, hi + step)
        differ = np.flatnonzero(words[hi:last] != words[hi + distance:last + distance])
        if len(differ):
            hi += int(differ[0])
            break
        hi, step = last, 2 * step
    return lo, hi


def _repeated_blocks(words: np.ndarray, starts: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks, by ``starts``, and distances from ``scale`` to ``2 * scale`` at which they seem to come again."""
    size = min(scale, LONGEST_BLOCK)
    padded = np.concatenate((words, np.full(3 * scale + size, len(words), dtype=np.int64))).astype(np.uint64)
    found = []
    rows = max(1, TRANSFORM_SIZE // (2 * size))
    for first in range(0, len(starts), rows):
        own = starts[first:first + rows]
        blocks = padded[own[:, None] + np.arange(size)]
        for distance in range(scale, 2 * scale, size):
            follow = padded[own[:, None] + distance + np.arange(2 * size)]
            block, offset = np.nonzero(squared_differences(blocks, follow) == 0)
            found.append((own[block], distance + offset))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Runs as rows of start, length and period, by start and period.

    ``words`` are numbers below ``PRIME``. A run holds its smallest period at least ``PERIODS`` times,
    has ``SHORTEST`` words or more and can't be extended. ``longest`` is an upper bound of its length.
    """
    ahead, runs, scale = _next_distance(words), np.zeros((0, 3), dtype=np.int64), 1
    while PERIODS * scale <= longest:
        known = runs[np.argsort(runs[:, 0])]
        reach = np.concatenate(([0], np.maximum.accumulate(known[:, 0] + known[:, 1])))
        inside = lambda lo, hi: reach[np.searchsorted(known[:, 0], lo, "right")] >= hi
        # A run repeats two neighbouring blocks at its period, so all their words come again soon.
        starts = np.arange(0, len(words) - scale + 1, scale)
        soon = np.concatenate(([False], np.maximum.reduceat(ahead[:starts[-1] + scale], starts) < 2 * scale, [False]))
        # Within a run of a smaller period, nothing but that run comes again.
        starts = starts[soon[1:-1] & (soon[:-2] | soon[2:]) & ~inside(starts, starts + 3 * scale)]
        new, last = set(), (0, 0)
        if len(starts):
            block, distance = _repeated_blocks(words, starts, scale)
            fresh = ~inside(block, block + distance + scale)
            place = np.sort(distance[fresh] * len(words) + block[fresh])
            place = place[np.isin(place + scale, place)]
            for far, at in zip((place // len(words)).tolist(), (place % len(words)).tolist(), strict=True):
                if last[0] != far or last[1] <= at:
                    lo, hi = _equal_stretch(words, at, far)
                    last = far, hi
                    if hi - lo + far >= max(SHORTEST, PERIODS * far):
                        new.add((lo, hi - lo + far, far))
        if new:
            runs = np.concatenate((runs, np.array(sorted(new), dtype=np.int64)))
        scale *= 2
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapse(texts: list[bytes]) -> Iterator[tuple[list[dict], bytes]]:
    """Each text's runs, and its words without the repetitions."""
    number = defaultdict(count().__next__)
    words = [t.split() for t in texts]
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    numbers = np.zeros(ends[-1] + 1, dtype=np.int64)
    text = np.ones(len(numbers), dtype=bool)
    text[ends] = False
    numbers[text] = np.fromiter((number[w] for own in words for w in own), np.int64, len(numbers) - len(ends))
    numbers[ends] = len(number) + np.arange(len(ends))  # a border equals no other word
    runs = find_runs(numbers, max(map(len, words)))
    cuts = np.searchsorted(runs[:, 0], np.concatenate(([0], ends)))
    for i, own in enumerate(words):
        mine = runs[cuts[i]:cuts[i + 1]] - [ends[i] - len(own), 0, 0]
        keep = np.ones(len(own), dtype=bool)
        for start, length, period in mine.tolist():
            keep[start + period:start + length] = False
        kept = [own[k] for k in np.flatnonzero(keep)] if len(mine) else own
        yield [dict(zip(("start", "length", "period"), run, strict=True)) for run in mine.tolist()], b" ".join(kept)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``runs`` and ``text``.

    ``runs`` lists ``(start, length, period)`` in words from 0, by start and period: every stretch of words
    that holds its smallest period four times or more, has at least six words and can't be
    extended. ``text`` holds the words, joined by spaces, without those that a run repeats: of each
    run its first period stays. Words end at ASCII white space. A null or empty text has no runs
    and becomes empty. Ids play no part, and extra columns are ignored.
    """
    fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for block in text_blocks(batch.column(1)):
                runs, texts = zip(*_collapse(block), strict=True)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(block)), pa.array(runs, pa.list_(fields)),
                                                  pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])
                at += len(block)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        collapse, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")
