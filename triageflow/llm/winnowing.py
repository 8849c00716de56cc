"""Benchmark decontamination: passages of test items found inside training texts by winnowing.

Texts are compared as words. Of every run of consecutive word groups only the smallest hash is
kept, in training texts and test items alike, so the two keep the same fingerprint wherever they
share a window of words. Fingerprints that meet are then extended: the windows around them are
compared word by word, so a result never rests on a hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triageflow.llm.credentials import text_key
from triageflow.llm.url_rules import LOWER, UPPER
from triageflow.session import stored

#: Everything between two words: ASCII other than letters and digits.
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same for texts that aren't lower-cased.
PLAIN_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: A fingerprint holds a hash in its upper bits and the place of its first word in the lower ones.
PLACE_BITS = 31

#: Words in leaked windows of ten words and the items they come from, for each document.
LEAKED_PASSAGES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents),
items AS (
  SELECT item_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM benchmark),
windows AS (
  SELECT DISTINCT item_id, m, array_to_string(words[s:s + m - 1], ' ') AS passage
  FROM (SELECT item_id, words, least(len(words), 10) AS m, unnest(range(1, len(words) - least(len(words), 10) + 2)) AS s
        FROM items WHERE len(words) > 0)),
places AS (
  SELECT doc_id, m, s, array_to_string(words[s:s + m - 1], ' ') AS passage
  FROM (SELECT doc_id, words, m, unnest(range(1, len(words) - m + 2)) AS s
        FROM texts, (SELECT DISTINCT m FROM windows) WHERE len(words) >= m)),
hits AS (SELECT doc_id, item_id, s, m FROM places JOIN windows USING (m, passage)),
covered AS (SELECT doc_id, count(DISTINCT w) AS n_hit FROM (SELECT doc_id, unnest(range(s, s + m)) AS w FROM hits) GROUP BY doc_id),
found AS (
  SELECT doc_id, count(*) AS n_items, string_agg(item, ',' ORDER BY item) AS items
  FROM (SELECT DISTINCT doc_id, CAST(item_id AS VARCHAR) AS item FROM hits) GROUP BY doc_id)
SELECT doc_id, CAST(len(words) AS BIGINT) AS n_words, CAST(coalesce(n_hit, 0) AS BIGINT) AS n_hit,
       CAST(coalesce(n_items, 0) AS BIGINT) AS n_items, sha256(coalesce(items, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN covered USING (doc_id) LEFT JOIN found USING (doc_id)
"""


def words_of(text: Column) -> Column:
    """The words of a text, A-Z lower-cased; a null text has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAK), "")


def _groups(size: int) -> Column:
    """A fingerprint of every ``size`` consecutive words, from their ``hashes``."""
    starts = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - (size - 1), F.lit(0)))
    together = lambda h, i: F.xxhash64(F.lit(size), h, *[F.get("hashes", i + k) for k in range(1, size)])
    return F.transform(starts, lambda h, i: together(h, i).bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(i.cast("long")))


def _smallest(run: int) -> Column:
    """The smallest of every ``run`` consecutive ``groups``, each once."""
    starts = F.slice("groups", F.lit(1), F.greatest(F.size("groups") - (run - 1), F.lit(0)))
    return F.array_distinct(F.transform(starts, lambda g, i: F.least(g, *[F.get("groups", i + k) for k in range(1, run)])))


def fingerprints(texts: DataFrame, length: int, window: int, group: int) -> DataFrame:
    """``print`` and ``place`` for each row of ``texts`` (``key``, ``words``).

    With ``length`` equal to ``window``, any two texts that share a window share a print inside it.
    A smaller ``length`` gives all groups of that many words.
    """
    hashed = texts.select("key", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    grouped = hashed.select("key", _groups(group if length == window else length).alias("groups"))
    kept = grouped.select("key", F.explode(_smallest(window - group + 1) if length == window else F.col("groups")).alias("mark"))
    return kept.select("key", F.shiftright("mark", PLACE_BITS).alias("print"),
                       F.col("mark").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int").alias("place"))


def find_leaks(docs: DataFrame, items: DataFrame, window: int = 10, group: int = 5, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    ``items`` lists the ids, as sorted strings, of test items of which the text holds ``window``
    consecutive words, or the whole item if it has fewer. ``spans`` lists the stretches of words in
    such passages, as ``(start, end)`` from 0, the end exclusive; overlapping and adjoining ones are
    one. Both are empty for a text without words or hits. An item without words is never found, and
    one without an id marks words only. Rows with equal texts are looked up once; ids play no part, so they
    may repeat or be null. Extra columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("key"), F.size(F.array_remove(F.split(text, PLAIN_BREAK), "")).alias("n_words"))
    texts = docs.select(text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text")).where(F.col("key.n") > 0)
    words = texts.select("key", words_of(F.col("text")).alias("words"))
    tests = items.select(F.col(item_col).cast("string").alias("key"), words_of(F.col(item_text_col)).alias("words")).where(F.size("words") > 0)
    lengths = [r[0] for r in tests.select(F.least(F.size("words"), F.lit(window))).distinct().collect()]

    near = None
    for length in lengths:
        same = tests.where(F.size("words") >= window if length == window else F.size("words") == length)
        wanted = fingerprints(same, length, window, group).select("print").distinct()
        met = fingerprints(words, length, window, group).join(wanted, "print", "left_semi")
        first = F.greatest(F.col("place") - (window - group if length == window else 0), F.lit(0))
        met = met.select("key", F.explode(F.sequence(first, "place")).alias("start"), F.lit(length).alias("length"))
        near = met if near is None else near.union(met)
    none = F.array().cast("array<struct<start:int,end:int>>"), F.array().cast("array<string>")
    if near is None:
        return rows.select("doc_id", "n_words", none[0].alias("spans"), none[1].alias("items"))

    # Few texts hold passages as a rule. Their keys are stored on their own, a small table that the optimizer
    # sends to the texts, so that all others stay in place.
    near = stored(near.groupBy("key").agg(F.collect_set(F.struct("start", "length")).alias("near")))
    passage = lambda start, length: F.array_join(F.slice("words", start + 1, length), " ")
    cut = lambda places: F.transform(places, lambda p: F.struct(p["start"].alias("start"), passage(p["start"], p["length"]).alias("passage")))
    held = texts.join(stored(near.select("key")), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    around = (held.join(near, "key").select("key", words_of(F.col("text")).alias("words"), "near")
              .select("key", F.explode(F.when(F.size("words") > 0, cut(F.col("near")))).alias("at")).select("key", "at.*"))
    own = tests.select("key", F.least(F.size("words"), F.lit(window)).alias("length"), "words")
    starts = F.transform(F.sequence(F.lit(0), F.size("words") - F.col("length")), lambda s: passage(s, F.col("length")))
    windows = own.select(F.col("key").alias("item"), "length", F.explode(starts).alias("passage")).distinct()

    hits = around.join(windows, "passage").groupBy("key").agg(
        F.collect_set(F.struct("start", "length")).alias("hits"), F.sort_array(F.collect_set("item")).alias("items"))
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1)))
    hits = hits.select("key", "items", F.sort_array(F.array_distinct(covered)).alias("covered"))
    starts = F.filter("covered", lambda w, i: (i == 0) | (F.get("covered", i - 1) != w - 1))
    ends = F.filter("covered", lambda w, i: (i == F.size("covered") - 1) | (F.get("covered", i + 1) != w + 1))
    hits = stored(hits.select("key", "items", F.zip_with(starts, ends, lambda s, e: F.struct(s.alias("start"), (e + 1).alias("end"))).alias("spans")))
    return (rows.join(hits, "key", "left")
            .select("doc_id", "n_words", F.coalesce("spans", none[0]).alias("spans"), F.coalesce("items", none[1]).alias("items")))
