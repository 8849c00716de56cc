"""Helpers for tables of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """Rows ``id``, ``vec`` (and ``others``) whose vector can be compared.

    Left out are null ids and vectors that are null, zero or hold a null or non-finite value, and
    those whose length is not the table's most frequent one (of equally frequent ones the longer).
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vec"), *others)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = rows.where(F.col("id").isNotNull() & (F.size("vec") > 0) & ~F.exists("vec", bad) & F.exists("vec", lambda x: x != 0))
    lengths = rows.groupBy(F.size("vec").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return rows.where(F.size("vec") == (lengths["n"] if lengths else 0))


def unit_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of length one, in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def sample_units(rows: DataFrame, total: int, most: int) -> np.ndarray:
    """About ``most`` of ``total`` vectors, chosen by a hash of the id, as rows of length one."""
    share = int(min(1.0, most / max(total, 1)) * (1 << 30))
    place = F.xxhash64(F.lit("sample"), "id")
    found = rows.where(F.pmod(place, F.lit(1 << 30)) <= share).select(place.alias("place"), "vec").limit(2 * most).toArrow()
    return unit_rows(found["vec"])[np.argsort(found["place"].to_numpy(), kind="stable")] if len(found) else np.zeros((0, 1))
