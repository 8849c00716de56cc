"""Secret scan with corpus-wide ownership frequency.

Patterns find candidate credentials in every text. A candidate's value is then looked up across
the whole corpus: how many repositories and owners have it. A value that clearly many share is a
copied example (documentation, test fixtures); one that a single owner or a few have looks live,
however often they use it.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triageflow.session import cut_lineage

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_HEX_MARKS = bytes(1 if chr(i) in "0123456789abcdef" else 0 for i in range(256))
#: Kinds that count whoever owns the value.
BASE_KINDS = ("assign", "access", "hex")
#: Further kinds, reported only if the value looks live: a text every match holds, and the pattern.
FURTHER_KINDS = {
    "github": ("gh", re.compile(r"gh[pousr]_[A-Za-z0-9]{36,}")),
    "slack": ("xox", re.compile(r"xox[abprs]-[A-Za-z0-9-]{20,}")),
    "jwt": ("eyJ", re.compile(r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}")),
    "private_key": ("-----BEGIN", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----")),
    "url_login": ("://", re.compile(r"(?<=://)[A-Za-z0-9_.-]{1,64}:[^\s/@:]{6,128}(?=@)")),
}
KINDS = (*BASE_KINDS, *FURTHER_KINDS)
SPAN = "array<struct<start:int,kind:int,end:int,value_start:int,value:long>>"


def find_candidates(text: str) -> list[tuple[int, int, int, int, int]]:
    """``(start, kind, end, value_start, value hash)`` in code points, by start and kind."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end(), m.start(2)) for m in _ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    if b"\1" * 24 in text.encode("latin-1", "replace").translate(_HEX_MARKS):
        found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    for kind, (sign, pattern) in enumerate(FURTHER_KINDS.values(), len(BASE_KINDS)):
        if sign in text:
            found += [(m.start(), kind, m.end(), m.start()) for m in pattern.finditer(text)]
    hashed = lambda s, e: xxhash.xxh3_64_intdigest(text[s:e].encode("utf-8", "surrogatepass")) - (1 << 63)
    return [(start, kind, end, at, hashed(at, end)) for start, kind, end, at in sorted(found)]


def _candidates(texts: pd.Series) -> pd.Series:
    return pd.Series([find_candidates(t) if t else [] for t in texts], dtype=object)


def value_owners(candidates: DataFrame) -> DataFrame:
    """``repositories`` and ``owners`` of each ``value``; null ones count as one.

    Distinct texts are counted: one with copies elsewhere counts for its first owner and repository
    only, so a few copies of a text do not make its secrets common. If a single text has more
    owners than that gives, it is public itself, and its own numbers hold.

    Counted in steps, so that a value that very many share is never gathered in one task.
    """
    seen = candidates.select("value", "text_key", "owner", "repository").distinct()
    by_owner = seen.groupBy("value", "text_key", "owner").agg(F.count(F.lit(1)).alias("n"), F.min("repository").alias("repository"))
    by_text = by_owner.groupBy("value", "text_key").agg(
        F.sum("n").alias("repositories"), F.count(F.lit(1)).alias("owners"), F.min(F.struct("owner", "repository")).alias("first"))
    most = [F.max(c).alias(c) for c in ("repositories", "owners")]
    by_first = by_text.groupBy("value", "first").agg(*most).groupBy("value", "first.owner").agg(F.count(F.lit(1)).alias("n"), *most)
    return by_first.groupBy("value").agg(F.greatest(F.sum("n"), F.max("repositories")).alias("repositories"),
                                         F.greatest(F.count(F.lit(1)), F.max("owners")).alias("owners"))


def scan_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository: Column | None = None,
                     owner: Column | None = None, max_owners: int = 5, max_repositories: int = 5) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key`` and ``spans``.

    ``spans`` is an array of ``(start, kind, end, value_start, live)``, by start and kind; ``kind``
    numbers ``KINDS`` and places are code points, the end exclusive. A value is ``live`` unless more
    than ``max_owners`` owners and more than ``max_repositories`` repositories have it. Base kinds
    are always reported, further kinds only when live. ``repository`` defaults to the document and ``owner``
    to its ``source``. A null or empty text has no spans. ``text_key`` identifies the text.
    The patterns run once; what they find is checkpointed.
    """
    found = cut_lineage(docs.select(
        F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("text_key"),
        (F.col(id_col) if repository is None else repository).cast("string").alias("repository"),
        (F.col("source") if owner is None else owner).cast("string").alias("owner"),
        F.pandas_udf(_candidates, SPAN)(F.col(text_col)).alias("spans")).withColumn("row", F.monotonically_increasing_id()))
    each = found.select("row", "text_key", "repository", "owner", F.explode("spans").alias("s")).select("*", "s.*").drop("s")
    live = (F.col("owners") <= max_owners) | (F.col("repositories") <= max_repositories)
    judged = (each.join(value_owners(each), "value").withColumn("live", live)
              .where((F.col("kind") < len(BASE_KINDS)) | F.col("live"))
              .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "value_start", "live"))).alias("spans")))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value_start:int,live:boolean>>")
    return (found.drop("spans", "owner", "repository").join(judged, "row", "left")
            .select("doc_id", "text_key", F.coalesce("spans", none).alias("spans")))


def text_key(text: Column) -> Column:
    """Identifies a text: two hashes and its length."""
    return F.struct(F.xxhash64(text).alias("a"), F.xxhash64(F.lit("text"), text).alias("b"), F.length(text).alias("n"))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def _mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
    out = []
    for text, found in zip(texts, spans, strict=True):
        if text is not None and found is not None:
            pieces, at = [], 0
            for s in sorted(found, key=lambda s: s["value_start"]):
                if s["value_start"] >= at:
                    pieces += [text[at:s["value_start"]], "[credential]"]
                at = max(at, s["end"])
            text = "".join(pieces) + text[at:]
        out.append(text)
    return pd.Series(out, dtype=object)


def mask_live_credentials(docs: DataFrame, text_col: str = "text", **scan) -> DataFrame:
    """``docs`` with the value of every live-looking credential replaced by ``[credential]``.

    Copied examples stay readable. All rows and columns stay.
    """
    live = (scan_credentials(docs, text_col=text_col, **scan)
            .select(F.col("text_key").alias("_text_key"), F.filter("spans", lambda s: s["live"]).alias("_live_spans"))
            .where(F.size("_live_spans") > 0).dropDuplicates(["_text_key"]))
    mask = F.pandas_udf(_mask, "string")
    columns = [mask(F.col(c), F.col("_live_spans")).alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return docs.join(live, text_key(F.col(text_col)) == F.col("_text_key"), "left").select(*columns)
