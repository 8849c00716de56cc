"""Leaked passages, spelling variants and periodic runs against plain Python and DuckDB, on made-up rows with odd ones among them."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from compare import diff, duck, rows_of_duck, rows_of_spark
from triageflow.llm import periodic, queries, spellings, winnowing
from triageflow.llm.url_rules import LOWER, UPPER
from triageflow.session import ship_package

TO_LOWER = str.maketrans(UPPER, LOWER)


@pytest.fixture(scope="module")
def spark(spark):
    ship_package(spark)
    return spark


def rows(spark, texts):
    """Rows with columns whose names the operators also use inside."""
    made = [(i if i % 7 else None, t, "a", 1) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(made, "doc_id long, text string, word string, start int")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_leaked_passages_match_sql(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    df = queries.find_leaked_passages(spark, tables)
    cols, expected = rows_of_duck(duck(tables), winnowing.LEAKED_PASSAGES_SQL)
    got = rows_of_spark(df)
    assert df.columns == cols
    assert got == expected, diff(got, expected)


def leaked(text, items):
    """Hit words and items by sliding every window over the text."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(TO_LOWER))
    words, hit, found = split(text), set(), set()
    for item, t in items:
        own = split(t)
        size = min(10, len(own))
        for window in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ():
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) == window:
                    hit.update(range(i, i + size))
                    found |= {str(item)} if item is not None else set()
    return len(words), hit, sorted(found)


def test_leaks_with_short_items_and_few_words(spark):
    rng = random.Random(1)
    some = lambda n: [rng.choice(["a", "B", "ç", "d1"]) for _ in range(n)]
    items = [(i if i else None, " ".join(some(n)).replace("B ", "b, ")) for i, n in enumerate([12, 30, 14, 10, 7, 6, 11])] + [(3, None), (8, ""), (9, " .,\n"), (2, "x")]
    texts = [None, "", "...", "x", "X.x"]
    for _ in range(60):
        own = some(rng.randint(0, 40))
        if rng.random() < 0.5:
            own[3:3] = rng.choice(items[:7])[1].split(" ")[:rng.randint(5, 30)]
        texts.append(" ".join(own))
    texts += texts[-5:]
    tests = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, key int")
    got = winnowing.find_leaks(rows(spark, texts), tests).collect()
    key = lambda r: (r[0] or 0, r[1], r[2], r[3])
    mine = sorted(((r["doc_id"], r["n_words"], [w for s in r["spans"] for w in range(s["start"], s["end"])], r["items"]) for r in got), key=key)
    own = [(i if i % 7 else None, *leaked(t, items)) for i, t in enumerate(texts, 1)]
    assert mine == sorted(((i, n, sorted(hit), found) for i, n, hit, found in own), key=key)
    assert sum(bool(r[2]) for r in mine) > 10
    assert all(a["end"] < b["start"] for r in got for a, b in zip(r["spans"], r["spans"][1:], strict=False))
    assert winnowing.find_leaks(rows(spark, texts).limit(0), tests).count() == 0
    assert {len(r["spans"]) for r in winnowing.find_leaks(rows(spark, texts), tests.limit(0)).collect()} == {0}


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spellings_against_all_pairs(spark):
    rng, counts = random.Random(2), Counter()
    for _ in range(40):
        word = "".join(rng.choice("abéz") for _ in range(rng.randint(6, 9)))
        counts[word] += rng.choice([5, 30, 200, 200])
        for _ in range(rng.randint(0, 6)):
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "ÿ", word[i] * 2]) + word[i + 1:]
            counts[word] += rng.randint(1, 12)
    counts |= {"q" * 3000: 5, "q" * 2999: 25, "gghhii": 5, "gghhij": 30, "gghhkj": 200}
    texts = [" ".join([w.upper() if w.isascii() and rng.random() < 0.3 else w] * n) for w, n in counts.items()] + [None, "", "12, -", "short " * 9]
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit_apart(w, v)] for w in words}
    form = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 5 * words[w] else None for w, v in form.items()}
    expected = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        expected[w] = (form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None)
    got = spellings.group_spellings(spellings.count_words(rows(spark, texts))).collect()
    assert len(got) == len(expected) and {r["word"]: tuple(r)[1:] for r in got} == expected
    assert sum(form[w] is not None and form[form[w]] is not None for w in words) > 0
    assert spellings.group_spellings(spellings.count_words(rows(spark, texts).limit(0))).count() == 0


def runs_of(words):
    """All maximal runs, by trying every period from the smallest on."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, n, q) for (start, n), q in found.items())


def test_runs_against_every_period(spark):
    rng, texts = random.Random(3), [None, "", " \n", "one", "a " * 5, "a\t" * 6, "x y\x1c " * 4, "No no " * 8, "w " * 30_000]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(0, 150):
            part = [rng.choice("abc"[:rng.randint(1, 3)]) for _ in range(rng.randint(1, 12))]
            words += part * rng.choice([1, 1, 2, 3, 4, 5, 9]) + part[:rng.randint(0, len(part))]
        texts.append(" ".join(words))
    got = periodic.collapse_runs(rows(spark, texts)).collect()
    expected, total = [], 0
    for i, t in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = runs_of(words) if len(words) < 1000 else [(0, len(words), 1)]
        again = {w for start, n, q in runs for w in range(start + q, start + n)}
        expected.append((i if i % 7 else None, runs, " ".join(w for k, w in enumerate(words) if k not in again)))
        total += len(runs)
    assert sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["text"]) for r in got), key=str) == sorted(expected, key=str)
    assert total > 500
    assert periodic.collapse_runs(rows(spark, texts).limit(0)).count() == 0


def test_long_periods_and_transform():
    rng = np.random.default_rng(4)
    part = rng.integers(0, 10**6, 9000)
    words = np.concatenate((rng.integers(0, 10**6, 777), np.tile(part, 5)[:-1234], rng.integers(0, 10**6, 500)))
    assert periodic.find_runs(words, len(words)).tolist() == [[777, 5 * 9000 - 1234, 9000]]
    for size in (1, 4, 32):
        blocks, follow = rng.integers(0, 90, (3, size)), rng.integers(0, 90, (3, 2 * size))
        sums = [[((b - f[o:o + size]) ** 2).sum() for o in range(size)] for b, f in zip(blocks, follow, strict=True)]
        assert periodic.squared_differences(blocks.astype(np.uint64), follow.astype(np.uint64)).tolist() == sums
