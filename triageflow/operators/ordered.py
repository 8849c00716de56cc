"""Ordered scans within a key (numbering, previous row, running maximum, last value), spread over
many tasks.

A window ``partitionBy(key).orderBy(...)`` runs each key in one task, so a key holding a third
of all rows (all empty files share one digest; one image path may be exported again and again;
one study may hold most runs) puts a third of the work in one task. Here rows are
range-partitioned on (key, order) instead: Spark samples the whole sort key, so a large key is
cut into several contiguous slices, each a separate task. Every slice is scanned on its own. A
table with one row per (key, slice) then supplies what the earlier slices of the same key
contribute: their row count, last row, maximum or last non-null value. These combine
associatively, so only that small table is windowed per key.

Range bounds come from sampling, which Spark does not promise to repeat, so the sliced rows are
checkpointed once and every later step reads the same slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triageflow.session import cut_lineage

SLICE = "_slice"


def slice_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                   slices: int | None = None) -> DataFrame:
    """``df`` range-partitioned on (keys, order), each row tagged with its slice index, materialised.

    Slices are contiguous in (keys, order): within one key, a lower slice holds earlier rows.
    ``slices`` defaults to the session's shuffle partition count.
    """
    n = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order)
    return cut_lineage(ranged.withColumn(SLICE, F.spark_partition_id()))


def scan_sliced(sliced: DataFrame, keys: Sequence[str], order: Sequence[Column], number: str | None = None,
                previous: Sequence[str] = (), max_before: Sequence[str] = (),
                last_non_null: Sequence[str] = (), keep_slice: bool = False) -> DataFrame:
    """Scan rows of ``slice_by_order`` within each key in ``order``, adding:

    * ``number``: the 1-based position of the row within its key;
    * ``previous_c`` for c in ``previous``: c of the row just before (null for a key's first row);
    * ``max_before_c`` for c in ``max_before``: the largest non-null c of earlier rows (or null);
    * ``last_c`` for c in ``last_non_null``: the last non-null c at or before the row (or null).

    Rows equal in keys and order take an arbitrary order, which a recomputation may change; end
    ``order`` with a unique column when numbers or previous values must name particular rows.
    Null keys form one key, as in a window.
    """
    keys = list(keys)
    inside = Window.partitionBy(*keys, SLICE).orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*keys, SLICE)
    rows = sliced.withColumn("_rn", F.row_number().over(inside)).withColumn("_sn", F.count(F.lit(1)).over(whole))
    for c in previous:
        rows = rows.withColumn(f"previous_{c}", F.lag(c).over(inside))
    for c in max_before:
        rows = rows.withColumn(f"max_before_{c}", F.max(c).over(before)).withColumn(f"_smax_{c}", F.max(c).over(whole))
    for c in last_non_null:
        rows = rows.withColumn(f"last_{c}", F.last(c, ignorenulls=True).over(upto))

    # One row per (key, slice): its last row, then what all earlier slices of the key contribute.
    kcols = [f"_key{i}" for i in range(len(keys))]
    lasts = rows.filter(F.col("_rn") == F.col("_sn")).select(
        *[F.col(k).alias(kc) for k, kc in zip(keys, kcols)], F.col(SLICE).alias("_kslice"), "_sn",
        *[F.col(c).alias(f"_end_{c}") for c in previous],
        *[F.col(f"_smax_{c}") for c in max_before],
        *[F.col(f"last_{c}").alias(f"_slast_{c}") for c in last_non_null],
    )
    earlier = Window.partitionBy(*kcols).orderBy("_kslice")
    earlier_all = earlier.rowsBetween(Window.unboundedPreceding, -1)
    carry = lasts.select(
        *kcols, "_kslice",
        F.coalesce(F.sum("_sn").over(earlier_all), F.lit(0)).alias("_off"),
        *[F.lag(f"_end_{c}").over(earlier).alias(f"_carry_prev_{c}") for c in previous],
        *[F.max(f"_smax_{c}").over(earlier_all).alias(f"_carry_max_{c}") for c in max_before],
        *[F.last(f"_slast_{c}", ignorenulls=True).over(earlier_all).alias(f"_carry_last_{c}")
          for c in last_non_null],
    )
    cond = [rows[k].eqNullSafe(carry[kc]) for k, kc in zip(keys, kcols)]
    cond.append(rows[SLICE] == carry["_kslice"])
    out = rows.join(carry, cond)
    if number:
        out = out.withColumn(number, F.col("_off") + F.col("_rn"))
    for c in previous:
        out = out.withColumn(
            f"previous_{c}", F.when(F.col("_rn") == 1, F.col(f"_carry_prev_{c}")).otherwise(F.col(f"previous_{c}"))
        )
    for c in max_before:
        out = out.withColumn(f"max_before_{c}", F.greatest(F.col(f"max_before_{c}"), F.col(f"_carry_max_{c}")))
    for c in last_non_null:
        out = out.withColumn(f"last_{c}", F.coalesce(F.col(f"last_{c}"), F.col(f"_carry_last_{c}")))
    helpers = kcols + ["_kslice", "_off", "_rn", "_sn"]
    helpers += [f"_carry_prev_{c}" for c in previous]
    helpers += [f"_smax_{c}" for c in max_before] + [f"_carry_max_{c}" for c in max_before]
    helpers += [f"_carry_last_{c}" for c in last_non_null]
    if not keep_slice:
        helpers.append(SLICE)
    return out.drop(*helpers)


def number_in_order(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str = "occurrence",
                    previous: Sequence[str] = (), slices: int | None = None) -> DataFrame:
    """Add ``out``, the 1-based position of each row within its key by ``order``, and for each
    column c of ``previous`` a column ``previous_c`` holding c of the row just before (null for
    the first row of a key)."""
    sliced = slice_by_order(df, keys, order, slices)
    return scan_sliced(sliced, keys, order, number=out, previous=previous)
