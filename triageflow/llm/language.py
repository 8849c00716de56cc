"""Language identification with string kernels.

Two texts are as alike as the character n-grams they share: the blended-spectrum presence kernel
is the number of common n-grams of 2 to 4 letters over the root of the product of both counts.
A bounded set of landmark texts spans the feature space (Nyström), and one ridge regression per
language separates it from all others. As the kernel is linear in the n-gram presence vector, the
landmarks and the regression fold into one weight per n-gram and language; a batch of texts is
scored by one matrix product, with the same scores as through the kernel.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_SIZES = (2, 3, 4)
BUCKETS = 1 << 15
UNKNOWN = "und"
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 64


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Per code point its lower-case letter, or 0 if it is no letter."""
    return np.fromiter((ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)),
                       dtype=np.uint32, count=0x110000)


def gram_buckets(text: str) -> np.ndarray | None:
    """Hash buckets (with repeats) of the text's n-grams; None if it has no letter.

    Letters are lower-cased and every run of other characters counts as one word border.
    """
    codes = _letters()[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    if not codes.any():
        return None
    codes = np.concatenate(([0], codes, [0]))
    codes = codes[np.concatenate(([True], (codes[1:] != 0) | (codes[:-1] != 0)))].astype(np.uint64)
    found = []
    for size in GRAM_SIZES:
        if len(codes) >= size:
            h = np.full(len(codes) - size + 1, size, dtype=np.uint64)
            for k in range(size):
                h = (h ^ codes[k:len(codes) - size + 1 + k]) * _MIX
                h ^= h >> np.uint64(29)
            found.append((h * _MIX) >> np.uint64(64 - 15))
    return np.concatenate(found).astype(np.int64)


def presence(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The 0/1 n-gram matrix of some texts, and which of them have a letter."""
    out, has_letter = np.zeros((len(texts), BUCKETS), dtype=np.float32), np.zeros(len(texts), dtype=bool)
    for i, text in enumerate(texts):
        buckets = gram_buckets(text) if text else None
        if buckets is not None:
            out[i, buckets] = 1
            has_letter[i] = True
    return out, has_letter


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # n-gram buckets x languages


def fit_kernel_ridge(rows: np.ndarray, langs: np.ndarray, landmarks: int = 192, ridge: float = 1e-3) -> LanguageModel:
    """One-versus-rest kernel ridge regression on ``rows`` of packed n-gram presence bits.

    The first ``landmarks`` rows are the landmarks. Languages count alike, however many rows
    each has.
    """
    names = sorted(set(langs))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0), dtype=np.float32))

    def unit(packed: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(packed, axis=1).astype(np.float32)
        return bits / np.sqrt(np.maximum(bits.sum(1, keepdims=True), 1))

    marks = unit(rows[:landmarks])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values[-1]
    to_features = vectors[:, good] / np.sqrt(values[good])
    features = np.concatenate([unit(rows[i:i + _BLOCK]) @ marks.T for i in range(0, len(rows), _BLOCK)]) @ to_features
    target = (langs[:, None] == np.array(names)[None, :]).astype(np.float64)
    weight = (target / target.sum(0)).sum(1, keepdims=True)
    gram = features.T @ (features * weight) + ridge * np.eye(features.shape[1])
    coefficients = np.linalg.solve(gram, features.T @ (target * weight))
    return LanguageModel(names, (marks.T @ (to_features @ coefficients)).astype(np.float32))


def fit_languages(docs: DataFrame, text_col: str, lang_col: str, id_col: str, rows_per_language: int = 300) -> LanguageModel:
    """Learn the languages of ``lang_col`` from a bounded sample of its labelled rows.

    Each language gives about ``rows_per_language`` rows, chosen by a hash of the id (all rows if
    it has fewer); the total is bounded at twice the expected number. Only the n-gram bits of the
    sample, 4 KB a row, reach the driver. Rows without label, text or letter teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return fit_kernel_ridge(np.zeros((0, BUCKETS // 8), dtype=np.uint8), np.array([]))
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items()
                                        for x in (lang, min(1.0, rows_per_language / n))]), F.col(lang_col))
    order = F.xxhash64(F.lit("sample"), F.col(id_col).cast("string"))

    @F.pandas_udf("binary")
    def bits(texts: pd.Series) -> pd.Series:
        out = []
        for text in texts:
            row, has_letter = presence([text])
            out.append(np.packbits(row[0].astype(bool)).tobytes() if has_letter[0] else None)
        return pd.Series(out, dtype=object)

    sample = (labelled.where(F.pmod(order, F.lit(1 << 20)) < share * (1 << 20))
              .select(F.col(lang_col).alias("lang"), order.alias("place"), F.col(text_col).alias("text"))
              .limit(2 * rows_per_language * len(counts))
              .select("lang", "place", bits("text").alias("bits")).where(F.col("bits").isNotNull()).collect())
    sample.sort(key=lambda r: (r["place"], r["lang"], r["bits"]))
    rows = np.array([np.frombuffer(r["bits"], dtype=np.uint8) for r in sample]).reshape(-1, BUCKETS // 8)
    return fit_kernel_ridge(rows, np.array([r["lang"] for r in sample]))


def language_of(model: LanguageModel, text: Column) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    ``score`` is the winner's share of all positive one-versus-rest scores, 0 when no language
    claims the text. A text that is null or has no letter is ``und`` with score 0.
    """
    spark_model = model

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*spark_model.languages, UNKNOWN], dtype=object)
        for texts in batches:
            langs, scores = [], []
            for i in range(0, len(texts), _BLOCK):
                grams, has_letter = presence(list(texts.iloc[i:i + _BLOCK]))
                if len(names) == 1:
                    langs.append(np.full(len(grams), UNKNOWN, dtype=object))
                    scores.append(np.zeros(len(grams)))
                    continue
                claims = np.maximum((grams @ spark_model.weights).astype(np.float64), 0)
                total = claims.sum(1)
                best = np.where(has_letter, claims.argmax(1), len(names) - 1)
                langs.append(names[best])
                scores.append(np.where(has_letter & (total > 0), claims.max(1) / np.where(total > 0, total, 1), 0.0))
            yield pd.DataFrame({"lang": np.concatenate(langs) if langs else [],
                                "score": np.concatenate(scores) if scores else []})

    return predict(text)


def keep_known_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has letters and is claimed by a language, however many claim it.

    A model without languages can tell nothing about a text, so all rows stay.
    """
    return docs.where(language_of(model, F.col(text_col))["score"] > 0) if model.languages else docs
